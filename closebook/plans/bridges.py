"""Variance bridges that decompose revenue changes into rate, volume, mix, FX and returns effects.

Rate, volume and mix fully explain the change in unconverted net revenue. FX and returns are
alternative views of the same change, so reports that show them offset them with a reconciling item.
Apart from the two margin waterfalls and `returns_effect`, which follow the governed view, bridges
compare calendar periods and include new and discontinued product lines.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebook.functions.amounts import (
    null_safe_subtract,
    coalesce_zero,
    safe_divide,
    sum_measures,
    sum_money_or_zero,
)
from closebook.functions.calendar import ALL_MONTHS, Months
from closebook.functions.measures import (
    BRIDGE_EFFECT_COLUMNS,
    bridge_columns,
    sum_bridge_effects,
    sum_unexplained_change,
)
from closebook.operators.periods import with_prior_period
from closebook.operators.rates import with_monthly_rates
from closebook.operators.star import aggregate_revenue
from closebook.plans.views import REVENUE_SERIES_KEYS, margin_bridge
from closebook.settings import Slicers
from closebook.sources.warehouse import Source, Warehouse

# Offset to the prior period in months, for month-over-month and year-over-year comparisons.
COMPARISONS = {"mom": 1, "yoy": 12}
PRICE_MEASURES = ("net_revenue", "units_sold")


def build_period_bridge(
    totals: DataFrame, keys: Sequence[str], next_period: Mapping[str, Column]
) -> DataFrame:
    """Compute the bridge effects for every key with sales in the current or prior period; see `with_prior_period`."""
    return _with_bridge_effects(
        with_prior_period(totals, keys, PRICE_MEASURES, next_period, empty_as_zero=True)
    )


def margin_waterfall(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate the governed bridge into rate, volume and mix bars for each month."""
    warehouse = Warehouse.open(spark, source)
    monthly = (
        margin_bridge(warehouse)
        .filter(warehouse.period.contain())
        .groupBy("month")
        .agg(*sum_bridge_effects())
    )
    return monthly.select(
        "month",
        _explode_waterfall_bars(
            {
                effect.removesuffix("_effect"): F.col(effect)
                for effect in BRIDGE_EFFECT_COLUMNS
            }
        ),
    )


def period_margin_waterfall(
    spark: SparkSession, source: Source, slicers: Slicers = Slicers()
) -> DataFrame:
    """Return rate, volume and mix bars for each selected fiscal quarter and full year.

    Together with the 'unexplained' bar, they sum to the period's revenue change.
    """
    warehouse = Warehouse.open(spark, source).sliced(slicers)
    monthly = margin_bridge(warehouse).filter(warehouse.period.contain())
    period_labels_sql = (
        "'Q' || fiscal_quarter"
        if warehouse.selection.fiscal_quarter
        else "'Q' || fiscal_quarter, 'Full Year'"
    )
    df = monthly.withColumns(warehouse.settings.fiscal.columns("month"))
    df = df.withColumn("period", F.expr(f"explode(array({period_labels_sql}))"))
    bars = {
        effect.removesuffix("_effect"): coalesce_zero(F.sum(effect))
        for effect in BRIDGE_EFFECT_COLUMNS
    }
    bars["unexplained"] = sum_unexplained_change(
        F.col("net_revenue") - coalesce_zero("net_revenue_pp")
    )
    totals = df.groupBy("fiscal_year", "period").agg(
        *(amount.alias(name) for name, amount in bars.items())
    )
    return totals.select(
        "fiscal_year",
        "period",
        _explode_waterfall_bars({name: F.col(name) for name in bars}),
    )


def bridge_period_toggle(spark: SparkSession, source: Source) -> DataFrame:
    """Return the bridge by division and product line for both period toggle options, 'mom' and 'yoy'."""
    warehouse = Warehouse.open(spark, source)
    report_period = warehouse.period.through(warehouse.report_month)
    keys = ["comparison", *REVENUE_SERIES_KEYS, "month"]
    month_offsets = F.map_from_arrays(
        F.lit(list(COMPARISONS)), F.lit(list(COMPARISONS.values()))
    )
    monthly = aggregate_revenue(
        warehouse,
        [*REVENUE_SERIES_KEYS, "month"],
        PRICE_MEASURES,
        report_period.reaching_back(12),
    )
    exploded = monthly.select(
        "*", F.explode(month_offsets).alias("comparison", "months_apart")
    )
    bridge = build_period_bridge(
        exploded, keys, {"month": F.add_months("month", "months_apart")}
    ).filter(report_period.contain())
    return bridge.selectExpr(
        *keys,
        "net_revenue",
        "prior_net_revenue AS net_revenue_pp",
        *BRIDGE_EFFECT_COLUMNS,
    )


def quarterly_board_bridge(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the year-over-year bridge per product line for completed fiscal quarters, aggregated to division."""
    warehouse = Warehouse.open(spark, source)
    fiscal = warehouse.settings.fiscal
    report_period = warehouse.period.through(
        fiscal.last_quarter_end(warehouse.report_month)
    )
    keys = [*REVENUE_SERIES_KEYS, "fiscal_year", "fiscal_quarter"]
    quarterly = aggregate_revenue(
        warehouse, keys, PRICE_MEASURES, report_period.reaching_back(14)
    )
    bridge = build_period_bridge(
        quarterly, keys, {"fiscal_year": F.col("fiscal_year") + 1}
    )
    completed_quarters = bridge.withColumn("month", fiscal.quarter_end()).filter(
        report_period.contain()
    )
    return _aggregate_bridge(
        completed_quarters, ["division", "fiscal_year", "fiscal_quarter"]
    )


def sku_level_bridge(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the year-over-year bridge per product and currency, aggregated to division and product line.

    This grain prevents a shift to cheaper products or another currency from appearing as a price
    change, as it would with a product line's average price.
    """
    warehouse = Warehouse.open(spark, source)
    report_period = warehouse.period.through(warehouse.report_month)
    keys = [*REVENUE_SERIES_KEYS, "product_id", "currency_id", "month"]
    monthly = aggregate_revenue(
        warehouse, keys, PRICE_MEASURES, report_period.reaching_back(12)
    )
    bridge = build_period_bridge(monthly, keys, {"month": F.add_months("month", 12)})
    return _aggregate_bridge(
        bridge.filter(report_period.contain()), [*REVENUE_SERIES_KEYS, "month"]
    )


def variance_by_division(
    spark: SparkSession, source: Source, comparison: str = "yoy"
) -> DataFrame:
    """Break down each division's revenue variance for the report month into rate, volume, mix, FX and returns."""
    variance = _compute_report_month_variance(Warehouse.open(spark, source), comparison)
    return variance.groupBy("division").agg(
        *(
            F.sum(effect).alias(effect.removesuffix("_effect"))
            for effect in BRIDGE_EFFECT_COLUMNS
        ),
        F.sum("fx").alias("fx"),
        sum_money_or_zero("returns_change").alias("returns"),
        _reconciling_amount().alias("reconciling_difference"),
        null_safe_subtract(F.sum("net_revenue"), F.sum("prior_net_revenue")).alias(
            "total_variance"
        ),
    )


def variance_waterfall(
    spark: SparkSession, source: Source, comparison: str = "mom"
) -> DataFrame:
    """Return the board waterfall from prior-period to report-month revenue. The last bar is the sum of the others."""
    variance = _compute_report_month_variance(Warehouse.open(spark, source), comparison)
    bars = {
        "prior": F.sum("prior_net_revenue"),
        **{
            effect.removesuffix("_effect"): F.sum(effect)
            for effect in BRIDGE_EFFECT_COLUMNS
        },
        "fx": F.sum("fx"),
        "returns": F.sum("returns_change"),
        "reconciling": _reconciling_amount(),
        "current": F.sum("net_revenue"),
    }
    company_totals = variance.agg(
        *(
            coalesce_zero(amount).cast("double").alias(name)
            for name, amount in bars.items()
        )
    )
    return company_totals.select(
        _explode_waterfall_bars({name: F.col(name) for name in bars})
    )


def returns_effect(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the change in returns since a product line's previous month with sales; negative when returns increase.

    Returns are attributed to the invoice month, regardless of load time.
    """
    warehouse = Warehouse.open(spark, source)
    keys = [*REVENUE_SERIES_KEYS, "month"]
    monthly = aggregate_revenue(
        warehouse, keys, ["gross_revenue", "returns"], ALL_MONTHS, empty_as_zero=True
    )
    window = Window.partitionBy(*REVENUE_SERIES_KEYS).orderBy("month")
    with_prior = monthly.withColumn("returns_pp", F.lag("returns").over(window))
    return with_prior.filter(warehouse.period.contain()).withColumns(
        {
            "returns_effect": null_safe_subtract("returns", "returns_pp"),
            "return_rate": safe_divide(-F.col("returns"), "gross_revenue"),
        }
    )


def _compute_report_month_variance(warehouse: Warehouse, comparison: str) -> DataFrame:
    """Compare the report month to its prior period by division and product line. FX is always year over year."""
    report_month = Months.ending(warehouse.report_month)
    months = [report_month, report_month.shifted(-COMPARISONS[comparison])]
    local_revenue = aggregate_revenue(
        warehouse,
        [*REVENUE_SERIES_KEYS, "currency_code", "month"],
        [*PRICE_MEASURES, "returns"],
        months,
    )
    is_current = report_month.contain()
    grouped = with_monthly_rates(warehouse, local_revenue).groupBy(*REVENUE_SERIES_KEYS)
    with_prior = grouped.agg(
        *(
            F.sum(F.when(is_current, coalesce_zero(name)).otherwise(0)).alias(name)
            for name in PRICE_MEASURES
        ),
        *(
            F.sum(F.when(~is_current, coalesce_zero(name)).otherwise(0)).alias(
                f"prior_{name}"
            )
            for name in PRICE_MEASURES
        ),
        sum_money_or_zero(
            F.when(is_current, F.col("returns")).otherwise(-F.col("returns"))
        ).alias("returns_change"),
        coalesce_zero(
            F.sum(F.when(is_current, F.expr("net_revenue * (rate - rate_py)")))
        ).alias("fx"),
    )
    return _with_bridge_effects(with_prior)


def _with_bridge_effects(df: DataFrame) -> DataFrame:
    return df.withColumns(
        bridge_columns(
            "net_revenue", "units_sold", "prior_net_revenue", "prior_units_sold"
        )
    )


def _aggregate_bridge(bridge: DataFrame, keys: Sequence[str]) -> DataFrame:
    renamed = bridge.withColumnRenamed("prior_net_revenue", "net_revenue_py")
    return renamed.groupBy(*keys).agg(
        *sum_measures(["net_revenue", "net_revenue_py"]), *sum_bridge_effects()
    )


def _reconciling_amount() -> Column:
    return F.expr("0 - (sum(fx) + sum(returns_change))")


def _explode_waterfall_bars(amounts: Mapping[str, Column]) -> Column:
    """Unpivot `amounts` into one row per waterfall bar, with position, component and amount columns."""
    bars = (
        F.struct(
            F.lit(position).alias("position"),
            F.lit(name).alias("component"),
            amount.alias("amount"),
        )
        for position, (name, amount) in enumerate(amounts.items(), start=1)
    )
    return F.inline(F.array(*bars))
