"""Margin analysis. Margins are always computed as a ratio of sums, never as an average of margins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebook.functions.amounts import coalesce_zero, safe_divide, sum_measures
from closebook.functions.calendar import Months
from closebook.functions.measures import margin_columns, margin_pct
from closebook.operators.periods import with_prior_period
from closebook.operators.ranking import rollup_subtotals
from closebook.operators.star import aggregate_revenue
from closebook.sources.warehouse import Source, Warehouse

MARGIN_MEASURES = ("net_revenue", "cogs", "units_sold")
PRODUCT_HIERARCHY = {
    "class": "therapeutic_class",
    "line": "product_line",
    "product": "product_id",
}


def margin_cards(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row with the report month's revenue, COGS, gross profit and margin."""
    warehouse = Warehouse.open(spark, source)
    month = Months.ending(warehouse.report_month)
    return aggregate_revenue(
        warehouse, [], ["net_revenue", "cogs"], month, empty_as_zero=True
    ).withColumns(margin_columns())


def margin_hierarchy_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue and margin by fiscal year and product, with product line and class subtotals and a grand total."""
    product_totals = aggregate_revenue(
        Warehouse.open(spark, source),
        ["fiscal_year", *PRODUCT_HIERARCHY.values()],
        MARGIN_MEASURES,
    )
    return rollup_subtotals(
        product_totals, "fiscal_year", PRODUCT_HIERARCHY, MARGIN_MEASURES
    ).withColumns(margin_columns())


def margin_trend_top_divisions(
    spark: SparkSession, source: Source, count: int = 5
) -> DataFrame:
    """Return monthly margin over the trailing year for the top divisions by revenue, grouping the rest as 'Other'."""
    warehouse = Warehouse.open(spark, source)
    measures = ["net_revenue", "cogs"]
    trailing_year = Months.ending(warehouse.report_month, 12)
    monthly = aggregate_revenue(
        warehouse, ["division", "month"], measures, trailing_year, empty_as_zero=True
    )
    with_division_total = monthly.withColumn(
        "size", F.sum("net_revenue").over(Window.partitionBy("division"))
    )
    # This window is unpartitioned, but its input is at most twelve rows per division.
    revenue_rank = F.dense_rank().over(
        Window.orderBy(F.desc("size"), F.asc_nulls_last("division"))
    )
    ranked = with_division_total.withColumn(
        "position", F.least(revenue_rank, F.lit(count + 1))
    )
    labeled = ranked.withColumn(
        "label",
        F.when(F.col("position") <= count, F.col("division")).otherwise("Other"),
    )
    totals = labeled.groupBy("position", "label", "month").agg(*sum_measures(measures))
    return totals.withColumn("gross_margin_pct", margin_pct())


def division_margin_scatter(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue, margin and units by division and fiscal year, for comparing size with profitability."""
    yearly = aggregate_revenue(
        Warehouse.open(spark, source), ["fiscal_year", "division"], MARGIN_MEASURES
    )
    return yearly.withColumns(margin_columns())


def margin_mix_shift(spark: SparkSession, source: Source) -> DataFrame:
    """Decompose each division's year-over-year margin change into rate and mix effects, in percentage points.

    A shift in sales between product lines changes a division's margin even if each line's margin is constant.
    The rate effect is the lines' margin changes weighted by prior-year revenue share, and the mix effect is
    the remainder. Only months with a margin in both years are returned.
    """
    warehouse = Warehouse.open(spark, source)
    keys = ["division", "product_line", "month"]
    measures = ["net_revenue", "cogs"]
    monthly = aggregate_revenue(
        warehouse, keys, measures, warehouse.period.reaching_back(12)
    )
    with_prior_year = with_prior_period(
        monthly, keys, measures, {"month": F.add_months("month", 12)}
    )
    margin = margin_pct()
    prior_margin = margin_pct("prior_net_revenue", "prior_cogs")
    division_totals = with_prior_year.groupBy("division", "month").agg(
        *sum_measures([*measures, "prior_net_revenue", "prior_cogs"]),
        coalesce_zero(
            F.sum((margin - prior_margin) * F.col("prior_net_revenue"))
        ).alias("from_line_margins"),
    )
    margin_change = 100 * (margin - prior_margin)
    rate_effect = 100 * safe_divide("from_line_margins", "prior_net_revenue")
    return division_totals.filter(
        margin_change.isNotNull() & warehouse.period.contain()
    ).select(
        "division",
        "month",
        margin.alias("gross_margin_pct"),
        prior_margin.alias("gross_margin_pct_py"),
        margin_change.alias("margin_change_pp"),
        rate_effect.alias("line_margin_pp"),
        (margin_change - rate_effect).alias("mix_pp"),
    )
