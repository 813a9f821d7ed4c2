"""The four governed views queried by SQL users and BI tools.

The views use row-based windows: a lag of 12 is the twelfth preceding row in a series, which is not one
year earlier if months are missing or a month has multiple rows (see `checks.check_view_grain`). Reports
in the other modules use calendar-based offsets instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebook.functions.amounts import null_safe_subtract, cast_money, safe_divide
from closebook.functions.calendar import ALL_MONTHS
from closebook.functions.measures import bridge_columns, governed_margin_pct
from closebook.operators.periods import rolling_row_mean
from closebook.operators.rates import (
    with_base_currency_rate,
    constant_currency_rate,
    with_monthly_rates,
)
from closebook.operators.star import aggregate_expenses, aggregate_revenue
from closebook.sources.warehouse import Source, Warehouse

VIEW_PREFIX = "v_rpt_"
REVENUE_SERIES_KEYS = ("division", "product_line")
REVENUE_GRAIN = ("division", "region", "product_line", "therapeutic_class")
EXPENSE_GRAIN = ("cost_center", "department", "function_area", "expense_category")


def revenue_rank() -> Column:
    """Rank rows by descending net revenue within each month. Nulls sort first, and ties share a rank."""
    return F.rank().over(
        Window.partitionBy("month").orderBy(F.desc_nulls_first("net_revenue"))
    )


def revenue_by_division(warehouse: Warehouse) -> DataFrame:
    keys = (*REVENUE_GRAIN, "fiscal_year", "fiscal_quarter", "month")
    measures = (
        "gross_revenue",
        "returns",
        "adjustments",
        "net_revenue",
        "cogs",
        "units_sold",
    )
    sort_keys = (
        "month",
        F.asc_nulls_last("region"),
        F.asc_nulls_last("therapeutic_class"),
    )
    series_window = Window.partitionBy(*REVENUE_SERIES_KEYS).orderBy(*sort_keys)
    year_window = Window.partitionBy(*REVENUE_SERIES_KEYS, "fiscal_year").orderBy(
        *sort_keys
    )
    return aggregate_revenue(warehouse, keys, measures, ALL_MONTHS).withColumns(
        {
            "gross_margin_pct": governed_margin_pct(),
            "net_revenue_py": F.lag("net_revenue", 12).over(series_window),
            "net_revenue_r12m": cast_money(
                F.sum("net_revenue").over(series_window.rowsBetween(-11, 0))
            ),
            "net_revenue_ytd": cast_money(
                F.sum("net_revenue").over(
                    year_window.rowsBetween(Window.unboundedPreceding, 0)
                )
            ),
            "net_revenue_prior_month": F.lag("net_revenue").over(series_window),
            "division_revenue_rank": revenue_rank(),
        }
    )


def opex_variance(warehouse: Warehouse) -> DataFrame:
    monthly = aggregate_expenses(
        warehouse,
        (*EXPENSE_GRAIN, "month", "fiscal_year", "fiscal_quarter"),
        ALL_MONTHS,
    )
    sort_keys = (
        "month",
        F.asc_nulls_last("department"),
        F.asc_nulls_last("function_area"),
    )
    # Ordering by fiscal year first preserves the row order and lets both windows share one sort.
    series_window = Window.partitionBy("cost_center", "expense_category").orderBy(
        "fiscal_year", *sort_keys
    )
    year_window = Window.partitionBy(
        "cost_center", "expense_category", "fiscal_year"
    ).orderBy(*sort_keys)
    ytd_window = year_window.rowsBetween(Window.unboundedPreceding, 0)
    variance = cast_money(F.expr("actual_opex - budget_opex"))
    return monthly.withColumnsRenamed(
        {"actual": "actual_opex", "budget": "budget_opex"}
    ).withColumns(
        {
            "opex_variance": variance,
            "opex_variance_pct": safe_divide(variance, "budget_opex"),
            "actual_opex_ytd": cast_money(F.sum("actual_opex").over(ytd_window)),
            "budget_opex_ytd": cast_money(F.sum("budget_opex").over(ytd_window)),
            "actual_opex_py": F.lag("actual_opex", 12).over(series_window),
            "actual_opex_3m_avg": rolling_row_mean("actual_opex", series_window, 3),
        }
    )


def constant_currency_revenue(
    warehouse: Warehouse, complete: bool = False
) -> DataFrame:
    return convert_to_constant_currency(warehouse, complete).drop(
        "line_count", "lacks_rate"
    )


def convert_to_constant_currency(warehouse: Warehouse, complete: bool) -> DataFrame:
    """Return the constant currency view with line_count and a `lacks_rate` flag for missing monthly exchange rates."""
    keys = ("division", "month", "currency_code")
    local_revenue = aggregate_revenue(
        warehouse,
        keys,
        ["net_revenue", "line_count"],
        ALL_MONTHS,
        matching=["dim_currency"],
    )
    rate = F.col("rate")
    prior_rate = F.col("rate_12_back")
    if complete:
        rate = with_base_currency_rate(warehouse, "rate")
        prior_rate = constant_currency_rate(
            rate, with_base_currency_rate(warehouse, "rate_12_back")
        )
    net_revenue = F.col("net_revenue")
    return with_monthly_rates(warehouse, local_revenue).select(
        *keys,
        net_revenue.alias("net_revenue_local"),
        (net_revenue * rate).alias("net_revenue_usd"),
        (net_revenue * prior_rate).alias("net_revenue_constant_currency"),
        (net_revenue * (rate - F.coalesce(prior_rate, rate))).alias("fx_impact"),
        "line_count",
        rate.isNull().alias("lacks_rate"),
    )


def margin_bridge(warehouse: Warehouse) -> DataFrame:
    keys = (*REVENUE_SERIES_KEYS, "month")
    monthly = aggregate_revenue(
        warehouse, keys, ("net_revenue", "cogs", "units_sold"), ALL_MONTHS
    )
    series_window = Window.partitionBy(*REVENUE_SERIES_KEYS).orderBy("month")
    with_lags = monthly.filter(
        "division IS NOT NULL AND product_line IS NOT NULL"
    ).withColumns(
        {
            f"{measure}_pp": F.lag(measure).over(series_window)
            for measure in ("net_revenue", "cogs", "units_sold")
        }
    )
    effects = bridge_columns(
        "net_revenue", "units_sold", "net_revenue_pp", "units_sold_pp"
    )
    return with_lags.select(
        *keys,
        "net_revenue",
        "cogs",
        cast_money(F.expr("net_revenue - cogs")).alias("gross_profit"),
        "net_revenue_pp",
        "cogs_pp",
        null_safe_subtract("net_revenue_pp", "cogs_pp").alias("gross_profit_pp"),
        *(effect.alias(name) for name, effect in effects.items()),
    )


VIEWS: dict[str, Callable[..., DataFrame]] = {
    "revenue_by_division": revenue_by_division,
    "opex_variance": opex_variance,
    "constant_currency_revenue": constant_currency_revenue,
    "margin_bridge": margin_bridge,
}


def publish_view(
    spark: SparkSession, source: Source, name: str, **options
) -> DataFrame:
    """Create or replace the session-scoped temporary view `v_rpt_<name>`.

    The selected period filters the output rows, but comparisons still use earlier data. The morning import
    publishes the views as persistent tables for consumers outside the session.
    """
    warehouse = Warehouse.open(spark, source)
    view = VIEWS[name](warehouse, **options).filter(warehouse.period.contain())
    view.createOrReplaceTempView(VIEW_PREFIX + name)
    return view


def publish_views(spark: SparkSession, source: Source) -> None:
    for name in VIEWS:
        publish_view(spark, source, name)


def revenue_by_division_view(spark: SparkSession, source: Source) -> DataFrame:
    """Publish monthly revenue by division and product line, with margin, prior periods, running totals and rank.

    Amounts are summed in their invoice currencies, without conversion.
    """
    return publish_view(spark, source, "revenue_by_division")


def opex_variance_view(spark: SparkSession, source: Source) -> DataFrame:
    """Publish monthly expenses vs. budget by cost center and category, with YTD totals and a 3-month moving average.

    Variance is null for a month without a budget, whereas the expense reports treat a missing budget as zero.
    """
    return publish_view(spark, source, "opex_variance")


def constant_currency_view(
    spark: SparkSession, source: Source, complete: bool = False
) -> DataFrame:
    """Publish monthly revenue by division and currency at current and prior-year average rates, with FX impact.

    The base currency has no quoted rates, so its converted amounts are null. `complete=True` converts it
    at a rate of 1 and falls back to the month's own rate wherever the prior-year rate is missing.
    """
    return publish_view(spark, source, "constant_currency_revenue", complete=complete)


def margin_bridge_view(spark: SparkSession, source: Source) -> DataFrame:
    """Publish revenue changes by division and product line, decomposed into rate, volume and mix effects.

    Each change is measured against the previous month with sales.
    """
    return publish_view(spark, source, "margin_bridge")
