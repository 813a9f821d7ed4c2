"""Test audits and monitoring metrics on small datasets against manually calculated results."""

from datetime import date, datetime

from closebook.plans import audits, checks, ledger, monitoring
from tests.building import TODAY_LOAD_TIME, expense, line, posting, make_rows
from tests.comparing import values

EARLIER_TIME = datetime(2026, 11, 6)


def test_status_cards_handle_empty_fact_table(spark, warehouse_of):
    cards_df = monitoring.refresh_status_cards(
        spark,
        warehouse_of(
            fact_revenue=[line(is_test_data=True), line(_loaded_at=EARLIER_TIME)]
        ),
    )
    assert values(cards_df, *cards_df.columns) == [
        (TODAY_LOAD_TIME, TODAY_LOAD_TIME, None, 2, 0)
    ]


def test_null_rate_at_threshold_is_not_flagged(spark, warehouse_of):
    lines = [
        line(cogs=None, quantity=None),
        line(quantity=None),
        *(line() for _ in range(198)),
    ]
    warehouse = warehouse_of(fact_revenue=lines)
    null_rates_df = monitoring.null_rates_by_field(spark, warehouse).filter(
        "column_name IN ('cogs', 'quantity', 'actual_amount')"
    )
    assert values(
        null_rates_df, "column_name", "null_count", "null_rate", "over_limit"
    ) == [
        ("actual_amount", 0, None, False),
        ("cogs", 1, 0.005, False),
        ("quantity", 2, 0.01, True),
    ]
    assert values(checks.check_null_rates(spark, warehouse), "column_name") == [
        "quantity"
    ]


def test_deduplication_keeps_latest_line_per_transaction_across_months(
    spark, warehouse_of
):
    lines = [
        line(20261005, 70, transaction_id="A", _loaded_at=EARLIER_TIME),
        *[line(gross_amount=40, transaction_id="A")] * 2,
    ]
    inflation_df = audits.duplicate_revenue_inflation(
        spark, warehouse_of(fact_revenue=[*lines, line(gross_amount=60)])
    )
    assert values(inflation_df, *inflation_df.columns[2:]) == [
        (70, 0, 70, 1, None),
        (140, 100, 40, 1, 0.4),
    ]


def test_lines_loaded_at_or_after_close_are_classified_as_new_or_reloaded(
    spark, warehouse_of
):
    close_time = datetime(2026, 11, 10)
    lines = [
        line(
            20261005, 100, transaction_id="A", _loaded_at=datetime(2026, 11, 9, 23, 59)
        )
    ]
    lines += [
        line(20261005, 100, transaction_id="A", return_amount=-30),
        line(20261005, 5, _loaded_at=close_time),
    ]
    audit_df = audits.snapshot_restatement_audit(
        spark, warehouse_of(fact_revenue=lines)
    )
    assert values(audit_df, *audit_df.columns[2:]) == [(100, 5, 70, 175, -30, 2)]


def test_double_load_check_groups_by_month_and_excludes_test_data(spark, warehouse_of):
    rows = [
        expense(20261101, 1, expense_category=None, _loaded_at=EARLIER_TIME),
        expense(20261130, 2, expense_category=None),
    ]
    rows += [expense(20261001), expense(20261101), expense(20261101, is_test_data=True)]
    duplicates_df = checks.check_opex_double_loads(spark, warehouse_of(fact_opex=rows))
    assert values(duplicates_df, *duplicates_df.columns) == [
        ("K1", None, date(2026, 11, 1), 2, 3, EARLIER_TIME, TODAY_LOAD_TIME)
    ]


def test_view_grain_check_counts_null_as_distinct_region(spark, warehouse_of):
    divisions = make_rows(
        "dim_division", ("D1", "North", "Coast", None), ("D2", "North", None, None)
    )
    lines = [
        line(),
        line(division_id="D2"),
        line(20261005),
        line(20261006, product_id="P2"),
    ]
    violations_df = checks.check_view_grain(
        spark, warehouse_of(fact_revenue=lines, dim_division=divisions)
    )
    assert values(violations_df, *violations_df.columns) == [
        ("North", "Tablets", date(2026, 11, 1), 2, 2, 1)
    ]


def test_cutoff_walk_attributes_each_ledger_difference_to_one_reason(
    spark, warehouse_of
):
    posting_date = date(2026, 11, 6)
    invoices = {
        "differs": (20261105, 10),
        "posted later": (20261130, 20),
        "last year's": (20251231, 40),
        "lost": (20261105, 80),
    }
    lines = [
        line(*invoice, transaction_id=txn_id) for txn_id, invoice in invoices.items()
    ]
    postings = [
        posting("differs", posting_date, 9),
        posting("posted later", date(2026, 12, 1), 20),
        posting("last year's", posting_date, 40),
    ]
    postings += [
        posting("unknown", posting_date, 160),
        posting(None, posting_date, 320),
        posting("lost", posting_date, account="intercompany"),
    ]
    walk_df = ledger.gl_cutoff_walk(
        spark, warehouse_of(fact_revenue=lines, gl_extract=postings)
    )
    assert values(walk_df, *walk_df.columns) == [
        ("North", date(2026, 11, 1), 110, 320, -1, -20, 40, -80, 160, 529)
    ]
