"""Measures aggregated to a caller-specified grain and filtered by a user's slicers.

Slicers default to the saved slicers in the settings, and the period defaults to the current fiscal year.
An empty `by` returns one row for the whole selection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.functions.amounts import null_safe_subtract, sum_money, sum_money_or_zero
from closebook.functions.calendar import ALL_MONTHS, Months
from closebook.functions.measures import (
    EXPENSE_MEASURES,
    budget_status,
    sum_bridge_effects,
    growth,
    margin_pct,
    sum_unexplained_change,
    variance_columns,
)
from closebook.operators.star import aggregate_expenses, aggregate_revenue
from closebook.plans.views import convert_to_constant_currency, margin_bridge
from closebook.settings import Slicers
from closebook.sources.warehouse import Source, Warehouse


def sliced_revenue_measures(
    spark: SparkSession,
    source: Source,
    slicers: Slicers | None = None,
    by: Sequence[str] = ("division",),
) -> DataFrame:
    """Return revenue, margin, growth and running totals grouped by any invoice line or dimension columns.

    Time intelligence measures override the period and keep the other slicers. Every group with sales at
    any time under these slicers gets a row, even if it has none in the selected period. See
    `revenue_time_intelligence` for the same measures by month.
    """
    warehouse = _apply_slicers(spark, source, slicers)
    period = warehouse.period
    monthly = aggregate_revenue(
        warehouse, [*by, "month"], ["net_revenue", "cogs"], ALL_MONTHS
    )
    net_revenue = sum_money("net_revenue", period.contain())
    cogs = sum_money("cogs", period.contain())
    prior_year_revenue = sum_money("net_revenue", period.shifted(-12).contain())
    return monthly.groupBy(*by).agg(
        net_revenue.alias("net_revenue"),
        cogs.alias("cogs"),
        margin_pct(net_revenue, cogs).alias("gross_margin_pct"),
        prior_year_revenue.alias("net_revenue_py"),
        growth(net_revenue, prior_year_revenue).alias("yoy_pct"),
        sum_money(
            "net_revenue", warehouse.settings.fiscal.year_to_date(period.last).contain()
        ).alias("net_revenue_ytd"),
        sum_money("net_revenue", Months.ending(period.last, 12).contain()).alias(
            "net_revenue_r12m"
        ),
    )


def sliced_expense_measures(
    spark: SparkSession,
    source: Source,
    slicers: Slicers | None = None,
    by: Sequence[str] = ("department",),
) -> DataFrame:
    """Return actuals, budget, YTD totals, variance and status by expense category or any cost center columns."""
    warehouse = _apply_slicers(spark, source, slicers)
    period = warehouse.period
    ytd_period = warehouse.settings.fiscal.year_to_date(period.last)
    monthly = aggregate_expenses(
        warehouse,
        [*by, "month"],
        Months(min(period.first, ytd_period.first), period.last),
    )
    totals = monthly.groupBy(*by).agg(
        *(
            sum_money(measure, period.contain()).alias(measure)
            for measure in EXPENSE_MEASURES
        ),
        *(
            sum_money(measure, ytd_period.contain()).alias(f"{measure}_ytd")
            for measure in EXPENSE_MEASURES
        ),
    )
    return totals.withColumns(
        {**variance_columns(), "status": budget_status(warehouse.settings.thresholds)}
    )


def sliced_bridge_measures(
    spark: SparkSession,
    source: Source,
    slicers: Slicers | None = None,
    by: Sequence[str] = ("division",),
) -> DataFrame:
    """Sum the governed bridge's rate, volume and mix effects over the period by division, product_line or month.

    The effects plus `unexplained` equal revenue_change, the sum of the month-over-month changes in the period.
    """
    warehouse = _apply_slicers(spark, source, slicers)
    bridge = margin_bridge(warehouse).filter(warehouse.period.contain())
    change = null_safe_subtract("net_revenue", "net_revenue_pp")
    aggregates = (
        sum_money_or_zero(change).alias("revenue_change"),
        *sum_bridge_effects(),
        sum_unexplained_change(change).alias("unexplained"),
    )
    return bridge.groupBy(*by).agg(*aggregates)


def sliced_currency_measures(
    spark: SparkSession,
    source: Source,
    slicers: Slicers | None = None,
    by: Sequence[str] = ("division",),
) -> DataFrame:
    """Return converted revenue, constant-currency revenue and FX impact by division, currency_code or month.

    The governed view is aggregated with `complete=True`, so base currency sales are included and FX impact
    equals the difference between the two revenue measures. `unconverted_lines` counts lines with no
    exchange rate, which are excluded from all three measures.
    """
    warehouse = _apply_slicers(spark, source, slicers)
    converted = convert_to_constant_currency(warehouse, complete=True).filter(
        warehouse.period.contain()
    )
    measures = ("net_revenue_usd", "net_revenue_constant_currency", "fx_impact")
    unconverted_count = F.expr(
        "coalesce(sum(line_count) FILTER (WHERE lacks_rate), 0) AS unconverted_lines"
    )
    return converted.groupBy(*by).agg(
        *(F.sum(measure).alias(measure) for measure in measures), unconverted_count
    )


def _apply_slicers(
    spark: SparkSession, source: Source, slicers: Slicers | None
) -> Warehouse:
    warehouse = Warehouse.open(spark, source)
    return warehouse.sliced(
        slicers or warehouse.settings.saved_slicers
    ).with_default_period()
