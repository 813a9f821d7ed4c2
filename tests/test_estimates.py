"""Test approximate aggregates against exact results, and fitted models against known parameters or holdout data."""

import math
from datetime import date, datetime

import pytest
from pytest import approx

from closebook.definitions import prepend_shared_ctes
from closebook.functions.calendar import Months
from closebook.plans.customers import approx_active_customers
from closebook.plans.forecast import revenue_forecast_backtest, revenue_outlook_vs_plan
from closebook.plans.pricing import (
    QUANTILES,
    approx_unit_price_quantiles,
    price_elasticity_by_line,
)
from closebook.plans.summary import revenue_ytd_vs_plan
from tests.building import line, plan_line
from tests.comparing import assert_same_result, connect_duckdb, rows_of, values

DISTINCT_CUSTOMERS_SQL = """
    WITH buyers AS (SELECT division, month, customer_id, count(*) AS lines FROM product_lines GROUP BY ALL)
    SELECT shown.division, shown.month, sum(lines) FILTER (b.month = shown.month),
        count(DISTINCT customer_id) FILTER (b.month = shown.month), count(DISTINCT customer_id)
    FROM (SELECT DISTINCT division, month FROM buyers) AS shown
    JOIN buyers AS b ON b.division IS NOT DISTINCT FROM shown.division
        AND b.month BETWEEN shown.month - INTERVAL 11 MONTH AND shown.month
    GROUP BY ALL"""
SORTED_PRICES_SQL = """
    SELECT product_line, currency_code, fiscal_year, list_sort(list(net::DOUBLE / quantity))
    FROM product_lines LEFT JOIN dim_currency USING (currency_id)
    WHERE net IS NOT NULL AND quantity > 0
    GROUP BY ALL"""
HELD_OUT_MONTHS_SQL = """
    SELECT division, held_out::DATE, ifnull(sum(net) FILTER (month = held_out), 0),
        ifnull(sum(net) FILTER (month = held_out - INTERVAL 1 YEAR), 0)
    FROM product_lines, generate_series(DATE '2026-06-01', DATE '2026-11-01', INTERVAL 1 MONTH) AS months(held_out)
    GROUP BY division, held_out
    HAVING bool_or(month BETWEEN '2025-06-01' AND '2026-05-01')"""


@pytest.fixture(params=["large", "dirty", "empty"])
def folder(request, sample_data):
    return (
        sample_data / "sf0.1"
        if request.param == "large"
        else request.getfixturevalue(request.param)
    )


def index_by_key(rows, num_key_columns):
    return {row[:num_key_columns]: row[num_key_columns:] for row in rows}


def query_exact_results(folder, sql, num_key_columns):
    with connect_duckdb(folder) as connection:
        return index_by_key(
            connection.sql(prepend_shared_ctes(sql)).fetchall(), num_key_columns
        )


def test_customer_counts_are_within_five_percent(spark, folder):
    estimated = index_by_key(rows_of(approx_active_customers(spark, folder)), 2)
    exact = query_exact_results(folder, DISTINCT_CUSTOMERS_SQL, 2)
    assert estimated.keys() == exact.keys()
    for key, (line_count, *customer_counts) in exact.items():
        assert estimated[key] == (
            line_count,
            *(approx(n, rel=0.05, abs=2 if n else 0) for n in customer_counts),
        )


def test_price_quantiles_are_within_one_percent_rank_error(spark, folder):
    estimated = index_by_key(rows_of(approx_unit_price_quantiles(spark, folder)), 3)
    prices_by_key = query_exact_results(folder, SORTED_PRICES_SQL, 3)
    assert estimated.keys() == prices_by_key.keys()
    for key, (prices,) in prices_by_key.items():
        count, *estimates = estimated[key]
        assert count == len(prices)
        for prob, estimate in zip(QUANTILES.values(), estimates, strict=True):
            window = prices[
                max(math.floor((prob - 0.01) * count) - 1, 0) : math.ceil(
                    (prob + 0.01) * count
                )
                + 1
            ]
            assert window[0] <= estimate <= window[-1]


def test_forecast_is_finite_for_every_recently_active_division(spark, folder):
    rows = rows_of(revenue_forecast_backtest(spark, folder))
    assert index_by_key([row[:-1] for row in rows], 2) == query_exact_results(
        folder, HELD_OUT_MONTHS_SQL, 2
    )
    assert all(math.isfinite(row[-1]) for row in rows)


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_beats_prior_year_baseline_on_holdout(spark, sample_data, size):
    rows = values(
        revenue_forecast_backtest(spark, sample_data / size),
        "actual_net",
        "baseline_net",
        "forecast_net",
    )
    assert sum(abs(actual - forecast) for actual, _, forecast in rows) < sum(
        abs(a - b) for a, b, _ in rows
    )


def test_forecast_fits_trend_and_seasonality_without_holdout_leakage(
    spark, warehouse_of
):
    months = list(Months(date(2024, 1, 1), date(2026, 11, 1)))
    actuals = [
        round((1000 + 20 * n) * (1.3 if month.month == 10 else 1), 2)
        for n, month in enumerate(months)
    ]
    lines = [
        line(int(f"{month:%Y%m%d}"), amount)
        for month, amount in zip(months, actuals, strict=True)
    ]
    with_holdout, without_holdout = (
        [
            amount
            for _, amount in values(
                revenue_forecast_backtest(spark, warehouse), "month", "forecast_net"
            )
        ]
        for warehouse in (
            warehouse_of(fact_revenue=lines),
            warehouse_of(fact_revenue=lines[:-6]),
        )
    )
    assert with_holdout == without_holdout
    assert with_holdout == approx(actuals[-6:], rel=0.05)


def test_outlook_adds_forecast_to_completed_month_actuals(spark, warehouse_of):
    steady = [
        line(int(f"{month:%Y%m%d}"), 100)
        for month in Months.ending(date(2026, 11, 1), 24)
    ]
    inactive = [
        line(20260705, 30, division_id="D2"),
        line(20260706, None, division_id="D2"),
    ]
    plans = [
        plan_line(day, 750, plan_kind="revenue", division_id="D1")
        for day in (20260701, 20270601, 20270701)
    ]
    warehouse = warehouse_of(
        fact_revenue=[*steady, *inactive, line(20261202, 7)], budget_versions=plans
    )
    assert values(
        revenue_outlook_vs_plan(spark, warehouse),
        "division",
        "actual_ytd",
        "outlook",
        "attainment",
    ) == [
        ("North", 500, approx(1200), approx(0.8)),
        ("South", 30, 30, None),
    ]


def test_outlook_ytd_actuals_match_reported_revenue(spark, folder):
    outlook_df, reported_df = (
        query(spark, folder).select("division", "actual_ytd").filter("actual_ytd <> 0")
        for query in (revenue_outlook_vs_plan, revenue_ytd_vs_plan)
    )
    assert_same_result(outlook_df, reported_df)


def test_elasticity_uses_only_within_product_price_variation(spark, warehouse_of):
    def make_sales(product_id, base_price, base_quantity):
        pairs = [
            (base_price * factor, base_quantity // factor**2) for factor in (1, 2, 4)
        ]
        return [
            line(gross_amount=price * units, quantity=units, product_id=product_id)
            for price, units in pairs
        ]

    constant_price_lines = [
        line(gross_amount=7 * units, quantity=units, product_id="P3")
        for units in (1, 3)
    ]
    warehouse = warehouse_of(
        fact_revenue=make_sales("P1", 1, 16)
        + make_sales("P2", 50, 1600)
        + constant_price_lines
    )
    fitted = values(
        price_elasticity_by_line(spark, warehouse),
        "product_line",
        "elasticity",
        "r_squared",
    )
    assert fitted == [("Syrups", None, None), ("Tablets", approx(-2), approx(1))]


def test_forecast_trains_on_months_before_reporting_window(spark, warehouse_of):
    def run_forecast(oldest_amount):
        lines = [
            line(20240105, oldest_amount),
            *(line(20260005 + 100 * month) for month in range(1, 13)),
        ]
        warehouse = warehouse_of(fact_revenue=lines).with_settings(
            run_time=datetime(2027, 1, 15)
        )
        return values(revenue_outlook_vs_plan(spark, warehouse), "forecast_rest")

    assert run_forecast(100) != approx(run_forecast(900))
