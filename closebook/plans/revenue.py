"""Revenue deep dive reports: revenue over time, by division and by product line."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebook.functions.amounts import cast_money, sum_measures, sum_money
from closebook.functions.calendar import Months
from closebook.functions.measures import growth, trend_status, unit_price
from closebook.operators.periods import (
    fill_missing_months,
    sum_by_fiscal_month,
    sum_trailing_months,
    sum_period_to_date,
    prior_year_value,
)
from closebook.operators.star import aggregate_revenue
from closebook.plans.summary import TREND_MONTHS
from closebook.sources.warehouse import Source, Warehouse


def revenue_time_intelligence(
    spark: SparkSession, source: Source, by: Sequence[str] = ("division",)
) -> DataFrame:
    """Return gap-filled monthly revenue with QTD, YTD and rolling 12-month totals, YoY growth and trend status."""
    warehouse = Warehouse.open(spark, source)
    settings = warehouse.settings
    report_period = (
        warehouse.period if warehouse.selection.has_period else settings.history
    )
    revenue = aggregate_revenue(
        warehouse, [*by, "month"], months=warehouse.period.reaching_back(12)
    )
    monthly = fill_missing_months(
        revenue, by, "net_revenue", report_period.reaching_back(12)
    )
    fiscal_cols = settings.fiscal.columns("month")
    with_measures = monthly.withColumns(
        {
            "net_revenue_qtd": sum_period_to_date(
                "net_revenue",
                [*by, fiscal_cols["fiscal_year"], fiscal_cols["fiscal_quarter"]],
            ),
            "net_revenue_ytd": sum_period_to_date(
                "net_revenue", [*by, fiscal_cols["fiscal_year"]]
            ),
            "net_revenue_r12m": sum_trailing_months("net_revenue", by, 11),
            "net_revenue_py": prior_year_value("net_revenue", by),
        }
    )
    return with_measures.filter(report_period.contain()).withColumns(
        {"yoy_pct": growth(), "trend_status": trend_status(settings.thresholds)}
    )


def product_line_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue by product line for the last 13 months, with monthly totals."""
    warehouse = Warehouse.open(spark, source)
    trend_period = Months.ending(warehouse.report_month, TREND_MONTHS)
    monthly = aggregate_revenue(
        warehouse, ["month", "product_line"], months=trend_period
    )
    return monthly.withColumn(
        "month_total",
        cast_money(F.sum("net_revenue").over(Window.partitionBy("month"))),
    )


def division_quarter_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Pivot each division's revenue by fiscal quarter, with the year's 12 monthly values for a sparkline."""
    monthly = aggregate_revenue(
        Warehouse.open(spark, source),
        ["fiscal_year", "division", "fiscal_quarter", "fiscal_month"],
    )
    return monthly.groupBy("fiscal_year", "division").agg(
        *(
            sum_money("net_revenue", F.col("fiscal_quarter") == quarter).alias(
                f"q{quarter}"
            )
            for quarter in range(1, 5)
        ),
        sum_money("net_revenue").alias("total"),
        sum_by_fiscal_month("net_revenue").alias("monthly_trend"),
    )


def drill_through_monthly(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly revenue, units and average price for each drill-through target (division or product line)."""
    measures = ["net_revenue", "units_sold"]
    monthly = aggregate_revenue(
        Warehouse.open(spark, source), ["division", "product_line", "month"], measures
    )
    selections = monthly.unpivot(
        ["month", *measures],
        ["division", "product_line"],
        "selection_type",
        "selection",
    )
    totals = selections.groupBy("selection_type", "selection", "month").agg(
        *sum_measures(measures)
    )
    return totals.withColumn("avg_price", unit_price())
