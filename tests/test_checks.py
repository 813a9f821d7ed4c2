"""Test that data quality checks pass on clean data and flag values just beyond their thresholds."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from closebook import Thresholds
from closebook.catalog import CHECKS
from closebook.plans import checks
from closebook.plans.ledger import gl_line_breaks
from tests.building import (
    CLEAN_DIMENSIONS,
    TODAY_LOAD_TIME,
    make_clean_facts,
    expense,
    line,
    posting,
)
from tests.comparing import values

YESTERDAY_LOAD_TIME = TODAY_LOAD_TIME - timedelta(days=1)


@pytest.mark.parametrize("check", CHECKS)
def test_clean_data_passes(spark, warehouse_of, check):
    assert check(spark, warehouse_of(**make_clean_facts())).collect() == []


@pytest.mark.parametrize(
    ("today", "flagged"), [(0, True), (8, True), (9, False), (11, False), (12, True)]
)
def test_load_size_thresholds(spark, warehouse_of, today, flagged):
    warehouse = warehouse_of(
        fact_revenue=[line(_loaded_at=YESTERDAY_LOAD_TIME)] * 10 + [line()] * today
    )
    for check in (checks.check_row_count_deviation, checks.check_load_size):
        assert (
            "fact_revenue" in values(check(spark, warehouse), "table_name")
        ) == flagged


def test_freshness_counts_hour_boundaries(spark, warehouse_of):
    warehouse = warehouse_of(
        fact_revenue=[line(_loaded_at=datetime(2026, 12, 8, 11, 59))],
        fact_opex=[expense(_loaded_at=datetime(2026, 12, 8, 12))],
    )
    stale_df = checks.check_load_freshness(spark, warehouse)
    assert values(stale_df, "table_name", "hours_since_refresh") == [
        ("fact_revenue", 19)
    ]


def test_reconciliation_uses_configured_tolerance(spark, warehouse_of):
    warehouse = warehouse_of(
        fact_revenue=[line(gross_amount=999), line(gross_amount=1, product_id="new")]
    )
    strict_warehouse = warehouse.with_settings(
        thresholds=Thresholds(reconciliation=Decimal("0.0009"))
    )
    assert checks.check_revenue_reconciliation(spark, warehouse).isEmpty()
    assert values(
        checks.check_revenue_reconciliation(spark, strict_warehouse),
        "difference",
        "pct_difference",
    ) == [(1, 0.001)]


def test_reconciliation_detects_join_fanout_from_duplicate_dimension_rows(
    spark, warehouse_of
):
    warehouse = warehouse_of(
        fact_revenue=[line()], dim_product=CLEAN_DIMENSIONS["dim_product"] * 2
    )
    assert values(
        checks.check_revenue_reconciliation(spark, warehouse),
        "view_revenue",
        "raw_revenue",
    ) == [(200, 100)]


def test_only_gap_check_flags_cost_center_with_no_budget(spark, warehouse_of):
    warehouse = warehouse_of(
        fact_opex=[
            row
            for row in make_clean_facts()["fact_opex"]
            if row["cost_center_id"] == "K1"
        ]
    )
    assert checks.check_budget_completeness(spark, warehouse).isEmpty()
    assert values(
        checks.check_budget_gaps(spark, warehouse),
        "cost_center_id",
        "months_with_budget",
    ) == [("K2", 0)]


def test_ledger_breaks_count_business_days(spark, warehouse_of):
    # The fifth business day after Friday, November 20 is November 30 because Thanksgiving is excluded.
    invoices = [
        line(20261120, transaction_id=txn_id)
        for txn_id in ("in time", "late", "twice", "unposted")
    ]
    fifth_business_day = date(2026, 11, 30)
    sixth_business_day = date(2026, 12, 1)
    postings = [
        posting(txn_id, fifth_business_day)
        for txn_id in ("in time", "twice", "twice", "stray", None)
    ]
    postings.append(posting("late", sixth_business_day))
    breaks_df = gl_line_breaks(
        spark, warehouse_of(fact_revenue=invoices, gl_extract=postings)
    )
    assert values(breaks_df, "transaction_id", "break_type", "business_days") == [
        ("late", "late", 6),
        ("stray", "not_invoiced", None),
        ("twice", "amount", 5),
        ("unposted", "not_posted", None),
    ]
