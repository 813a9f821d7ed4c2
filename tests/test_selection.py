"""Tests that roles, slicers and marts apply to every report, including those not written with them in mind."""

from datetime import date

import pytest

from closebook import Slicers, User, Warehouse
from closebook.catalog import QUERIES, REPORTS
from closebook.functions.amounts import sum_measures
from closebook.functions.frames import create_local_df
from closebook.jobs.tables import conformed_invoice_lines, date_dimension_build
from closebook.operators.security import ANALYST, CFO, DIVISION_HEAD
from closebook.operators.star import aggregate_revenue, revenue_lines
from closebook.plans import (
    bridges,
    budgets,
    checks,
    currency,
    customers,
    expenses,
    forecast,
    margin,
    revenue,
    summary,
)
from closebook.plans.access import revenue_by_user
from tests.building import expense, line, plan_line
from tests.comparing import check_queries_concurrently, assert_same_result, values

DIVISION_HEAD_USER = User("Avrelin Care", DIVISION_HEAD)


def test_division_head_reports_match_single_division_warehouse(spark, dirty):
    warehouse = Warehouse(spark, str(dirty))
    division_warehouse = warehouse.with_frames(
        dim_division=warehouse.table("dim_division").filter(
            f"division = '{DIVISION_HEAD_USER.username}'"
        )
    )

    def check_report(report):
        assert_same_result(
            report(spark, warehouse.for_user(DIVISION_HEAD_USER)),
            report(spark, division_warehouse),
        )

    check_queries_concurrently(
        spark, set(REPORTS) - {summary.monthly_profit_and_loss}, check_report
    )


@pytest.mark.parametrize(
    "report",
    [
        bridges.bridge_period_toggle,
        bridges.returns_effect,
        bridges.sku_level_bridge,
        budgets.original_vs_reforecast_budget,
        currency.constant_currency_growth,
        currency.daily_rate_conversion,
        customers.approx_active_customers,
        customers.channel_revenue_yoy,
        expenses.opex_measures_by_cost_center,
        expenses.opex_trend_rolling_average,
        margin.margin_mix_shift,
        revenue.revenue_time_intelligence,
        summary.division_revenue_ranking,
        summary.monthly_profit_and_loss,
    ],
)
def test_period_slicer_filters_rows_without_changing_measures(spark, dirty, report):
    sliced_warehouse = Warehouse(spark, str(dirty)).sliced(
        Slicers(first_month=date(2026, 6, 1), last_month=date(2026, 8, 1))
    )
    expected_df = report(spark, dirty).filter(
        "month BETWEEN DATE '2026-06-01' AND DATE '2026-08-01'"
    )
    assert_same_result(report(spark, sliced_warehouse), expected_df)


@pytest.mark.usefixtures("either_join")
def test_line_totals_match_aggregates_under_all_slicers(spark, dirty):
    warehouse = Warehouse(spark, str(dirty))
    warehouse = warehouse.sliced(warehouse.settings.saved_slicers)
    line_totals_df = (
        revenue_lines(warehouse)
        .groupBy("division")
        .agg(*sum_measures(["net_revenue", "line_count"]))
    )
    assert not line_totals_df.isEmpty()
    assert_same_result(
        line_totals_df,
        aggregate_revenue(warehouse, ["division"], ["net_revenue", "line_count"]),
    )


def test_slicer_cannot_bypass_row_level_security(spark, warehouse_of):
    warehouse = warehouse_of(fact_revenue=[line(), line(division_id="D2")]).for_user(
        User("North", DIVISION_HEAD)
    )
    sliced_warehouse = warehouse.sliced(Slicers(divisions=["North", "South"]))
    assert values(
        summary.division_revenue_ranking(spark, sliced_warehouse), "division", "share"
    ) == [("North", 1)]


def test_role_persists_after_clearing_slicers_and_cannot_be_changed(
    spark, warehouse_of
):
    warehouse = warehouse_of(fact_revenue=[line(), line(division_id="D2")]).for_user(
        User("North", DIVISION_HEAD)
    )
    assert values(
        summary.division_revenue_ranking(spark, warehouse.unsliced()), "division"
    ) == ["North"]
    with pytest.raises(PermissionError):
        warehouse.for_user(User("ann", CFO))


def test_unknown_role_gets_no_fact_data_from_any_query(spark, dirty):
    warehouse = Warehouse(spark, str(dirty))
    empty_facts = {
        name: warehouse.table(name).limit(0)
        for name in ("fact_revenue", "fact_opex", "budget_versions")
    }
    guest_warehouse = warehouse.for_user(User(DIVISION_HEAD_USER.username, "Guest"))

    def check_query(query):
        if query in (*REPORTS, date_dimension_build):
            assert_same_result(
                query(spark, guest_warehouse),
                query(spark, warehouse.with_frames(**empty_facts)),
            )
        else:
            pytest.raises(PermissionError, query, spark, guest_warehouse)

    check_queries_concurrently(spark, QUERIES, check_query)


@pytest.mark.parametrize(
    "query", [checks.check_duplicate_transactions, conformed_invoice_lines]
)
def test_division_head_is_denied_access_to_full_revenue_table(spark, dirty, query):
    with pytest.raises(PermissionError):
        query(spark, Warehouse(spark, str(dirty)).for_user(DIVISION_HEAD_USER))


def test_operating_income_is_null_for_single_division(spark, warehouse_of):
    warehouse = warehouse_of(
        fact_revenue=[line(cogs=30), line(division_id="D2")],
        fact_opex=[expense(actual=20)],
    )
    columns = (
        "gross_profit",
        "opex",
        "operating_income",
        "operating_margin_pct",
        "operating_income_ytd",
    )
    assert values(summary.monthly_profit_and_loss(spark, warehouse), *columns) == [
        (170, 20, 150, 0.75, 150)
    ]
    division_pnl_df = summary.monthly_profit_and_loss(
        spark, warehouse.for_user(User("North", DIVISION_HEAD))
    )
    assert values(division_pnl_df, *columns) == [(70, None, None, None, None)]


@pytest.mark.parametrize(
    "report", [summary.revenue_ytd_vs_plan, forecast.revenue_outlook_vs_plan]
)
def test_plan_measures_are_null_below_division_grain(spark, warehouse_of, report):
    revenue_plan = plan_line(plan_kind="revenue", division_id="D1")
    warehouse = warehouse_of(
        fact_revenue=[line(), line(product_id="P3")], budget_versions=[revenue_plan]
    )
    assert values(report(spark, warehouse), "attainment")[0] >= 2
    syrups_df = report(spark, warehouse.sliced(Slicers(product_lines=["Syrups"])))
    assert values(syrups_df, "actual_ytd", "gap", "attainment") == [(100, None, None)]


def test_checks_ignore_slicers(spark, warehouse_of):
    warehouse = warehouse_of(fact_revenue=[line(), line(division_id="D2")]).sliced(
        Slicers(divisions=["North"])
    )
    assert checks.check_revenue_reconciliation(spark, warehouse).isEmpty()


def test_revenue_by_user_applies_row_level_security_per_user(spark, warehouse_of):
    # Synthetic accounts. One is duplicated, and one division head's username collides with the
    # audience name used for company-wide roles.
    accounts = [
        ("ann", CFO),
        ("ann", CFO),
        ("bo", ANALYST),
        ("South", DIVISION_HEAD),
        ("south", DIVISION_HEAD),
    ]
    accounts += [
        ("company", DIVISION_HEAD),
        (None, DIVISION_HEAD),
        ("North", "Guest"),
        ("North", None),
    ]
    users_df = create_local_df(spark, accounts, "username string, role string")
    user_revenue_df = revenue_by_user(
        spark, warehouse_of(fact_revenue=[line(), line(division_id="D2")]), users_df
    )
    assert values(user_revenue_df, "username", "division") == [
        ("South", "South"),
        ("ann", "North"),
        ("ann", "South"),
        ("bo", "North"),
        ("bo", "South"),
    ]
