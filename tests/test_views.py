"""Tests for the governed views against hand-calculated expected values."""

from datetime import date

from pytest import approx

from closebook import Slicers
from closebook.functions.calendar import Months
from closebook.plans import views
from closebook.plans.revenue import revenue_time_intelligence
from tests.building import expense, line, quote
from tests.comparing import values


def test_view_includes_only_reportable_lines_with_valid_dimension_keys(
    spark, warehouse_of
):
    excluded = [
        line(is_intercompany=True),
        line(is_test_data=None),
        line(division_id="d1"),
        line(product_id=None),
        line(date_key=20261131),
    ]
    included = [
        line(gross_amount=200, return_amount=-30, adjustment_amount=-10, cogs=40),
        line(return_amount=None),
    ]
    view_df = views.revenue_by_division_view(
        spark, warehouse_of(fact_revenue=excluded + included)
    )
    assert values(
        view_df, "gross_revenue", "net_revenue", "units_sold", "gross_margin_pct"
    ) == [(300, 160, 2, 0.75)]


def test_fiscal_ytd_resets_in_july(spark, warehouse_of):
    lines = [line(20260505, 1), line(20260605, 10), line(20260705, 100)]
    view_df = views.revenue_by_division_view(spark, warehouse_of(fact_revenue=lines))
    assert values(view_df, "net_revenue_r12m", "net_revenue_ytd") == [
        (1, 1),
        (11, 11),
        (111, 100),
    ]


def test_prior_year_lags_by_rows_in_view_and_by_months_in_measures(spark, warehouse_of):
    months = [
        month
        for month in Months.ending(date(2026, 11, 1), 14)
        if month != date(2026, 3, 1)
    ]
    warehouse = warehouse_of(
        fact_revenue=[
            line(int(f"{month:%Y%m%d}"), int(f"{month:%y%m}")) for month in months
        ]
    )
    november_filter = "month = DATE '2026-11-01'"
    assert values(
        views.revenue_by_division_view(spark, warehouse).filter(november_filter),
        "net_revenue_py",
    ) == [2510]
    assert values(
        revenue_time_intelligence(spark, warehouse).filter(november_filter),
        "net_revenue_py",
    ) == [2511]


def test_margin_bridge_for_new_growing_and_discontinued_product_line(
    spark, warehouse_of
):
    lines = [
        line(20260105, 100, quantity=10),
        line(20260305, 144, quantity=12),
        line(20260405, 0, quantity=0),
    ]
    bridge_df = views.margin_bridge_view(spark, warehouse_of(fact_revenue=lines))
    assert values(bridge_df, "month", "rate_effect", "volume_effect", "mix_effect") == [
        (date(2026, 1, 1), 0, 0, 100),
        (date(2026, 3, 1), 20, 20, 4),
        (date(2026, 4, 1), -144, -144, 144),
    ]


def test_opex_variance_with_null_and_zero_budget(spark, warehouse_of):
    rows = [
        expense(20260701, 110, 100),
        expense(20260801, 40, None),
        expense(20260901, 30, 0),
    ]
    view_df = views.opex_variance_view(spark, warehouse_of(fact_opex=rows))
    assert values(
        view_df,
        "actual_opex_ytd",
        "opex_variance",
        "opex_variance_pct",
        "actual_opex_3m_avg",
    ) == [
        (110, 10, 0.1, 110),
        (150, None, None, 75),
        (180, 30, None, 60),
    ]


def test_constant_currency_with_and_without_prior_rates(spark, warehouse_of):
    rates = [quote(month, 1) for month in Months.ending(date(2026, 11, 1), 13)] + [
        quote(date(2026, 11, 2), 1.5)
    ]
    lines = [
        line(20261105, 100, currency_id="E"),
        line(20261005, 200, currency_id="E"),
        line(20261105, 300),
    ]
    warehouse = warehouse_of(fact_revenue=lines, fact_fx_rates=rates)
    columns = (
        "net_revenue_local",
        "net_revenue_usd",
        "net_revenue_constant_currency",
        "fx_impact",
    )
    governed_rows = values(views.constant_currency_view(spark, warehouse), *columns)
    complete_rows = values(
        views.constant_currency_view(spark, warehouse, complete=True), *columns
    )
    assert governed_rows == [
        approx((100, 125, 100, 25)),
        (200, 200, None, 0),
        (300, None, None, None),
    ]
    assert complete_rows == [
        approx((100, 125, 100, 25)),
        (200, 200, 200, 0),
        (300, 300, 300, 0),
    ]


def test_prior_month_lookback_reads_outside_selected_period(spark, warehouse_of):
    warehouse = warehouse_of(fact_revenue=[line(20260605, 10), line(20260705, 30)])
    view_df = views.revenue_by_division_view(
        spark, warehouse.sliced(Slicers(fiscal_year=2027))
    )
    assert values(view_df, "net_revenue", "net_revenue_prior_month") == [(30, 10)]


def test_publishing_replaces_existing_views(spark, warehouse_of):
    for amount in (1, 2):
        views.publish_views(
            spark, warehouse_of(fact_revenue=[line(gross_amount=amount)])
        )
    assert values(spark.sql("SELECT * FROM v_rpt_margin_bridge"), "net_revenue") == [2]
    assert all(spark.catalog.tableExists(f"v_rpt_{name}") for name in views.VIEWS)
