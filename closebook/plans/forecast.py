"""Monthly revenue forecasts: each division's trend multiplied by a company-wide seasonal index.

A few years of history are too little to separate a division's seasonality from noise, so seasonality
is estimated across all divisions. The model is fitted with window aggregates over the monthly totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from closebook.functions.amounts import (
    ColumnOrName,
    cast_money,
    coalesce_zero,
    safe_divide,
    sum_money,
    sum_money_or_zero,
)
from closebook.functions.calendar import Months, add_months, date_literal
from closebook.functions.frames import union_by_name
from closebook.operators.periods import fill_missing_months, prior_year_value
from closebook.operators.star import aggregate_revenue
from closebook.operators.versions import revenue_plan
from closebook.sources.warehouse import Source, Warehouse

# Ridge penalty on the trend slope. It shrinks the slope to about 10% of its unpenalized value with
# five months of history, and to about 90% with two years.
SLOPE_PENALTY = 100
# A division with no sales for this many months is treated as inactive.
DORMANT_MONTHS = 3


def revenue_outlook_vs_plan(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each division's fiscal-year revenue outlook with its latest approved plan.

    The outlook is actual revenue for completed months plus the forecast for the remaining months.
    """
    warehouse = Warehouse.open(spark, source)
    fiscal = warehouse.settings.fiscal
    next_month = add_months(warehouse.report_month, 1)
    fiscal_year = fiscal.year(fiscal.year_of(next_month))
    remaining_months = Months(next_month, fiscal_year.last)
    forecast = forecast_revenue(warehouse, remaining_months).filter(
        fiscal_year.contain()
    )
    grouped = union_by_name([forecast, revenue_plan(warehouse, fiscal_year)]).groupBy(
        "division"
    )
    totals = grouped.agg(
        sum_money_or_zero("actual_net", ~remaining_months.contain()).alias(
            "actual_ytd"
        ),
        coalesce_zero(F.sum("forecast_net")).alias("forecast_rest"),
        sum_money("amount").alias("plan"),
    )
    outlook = F.expr("actual_ytd + forecast_rest")
    gap = outlook - F.col("plan")
    return totals.withColumns(
        {"outlook": outlook, "gap": gap, "attainment": safe_divide(outlook, "plan")}
    )


def revenue_forecast_backtest(
    spark: SparkSession, source: Source, months: int = 6
) -> DataFrame:
    """Hold out the most recent complete months and forecast them to evaluate accuracy."""
    warehouse = Warehouse.open(spark, source)
    holdout_period = Months.ending(warehouse.report_month, months)
    return forecast_revenue(warehouse, holdout_period).filter(holdout_period.contain())


def forecast_revenue(warehouse: Warehouse, horizon: Months) -> DataFrame:
    """Return each division's monthly series through `horizon`, with forecast_net for the horizon fitted on earlier months.

    Also includes actual_net and baseline_net (the same month of the prior year). Divisions with no
    sales in the 12 months before the horizon are excluded.
    """
    division_window = _unbounded_window("division", order="month")
    with_trend = _build_monthly_history(warehouse, horizon, division_window).withColumn(
        "trend", _fit_ridge_trend(F.col("observed"), division_window)
    )

    seasonal_window = _unbounded_window(
        F.month("month"), order=F.struct("division", "month")
    )
    trend_total = F.sum(F.when(F.col("observed").isNotNull(), F.col("trend"))).over(
        seasonal_window
    )
    seasonal_index = safe_divide(F.sum("observed").over(seasonal_window), trend_total)
    with_seasonality = with_trend.withColumn(
        "season", F.when(seasonal_index > 0, seasonal_index).otherwise(1.0)
    )

    deseasonalized_trend = F.greatest(
        _fit_ridge_trend(F.expr("observed / season"), division_window), F.lit(0.0)
    )
    prediction = F.when(
        F.col("last_sale") <= DORMANT_MONTHS, deseasonalized_trend * F.col("season")
    ).otherwise(0.0)
    return (
        with_seasonality.withColumn(
            "forecast_net", F.when(horizon.contain(), prediction)
        )
        .filter("last_sale <= 12")
        .select("division", "month", "actual_net", "baseline_net", "forecast_net")
    )


def _build_monthly_history(
    warehouse: Warehouse, horizon: Months, division_window: WindowSpec
) -> DataFrame:
    """Build a gap-filled monthly series per division, with `age` as the number of months before the horizon.

    first_sale and last_sale are also expressed as ages. `observed` is the training target: revenue from
    the first sale through the last, with zero for months without sales.
    """
    revenue = aggregate_revenue(
        warehouse,
        ["division", "month"],
        months=Months(last=horizon.last),
        empty_as_zero=True,
    )
    monthly = fill_missing_months(
        revenue, ["division"], "net_revenue", horizon.reaching_back(12), from_first=True
    )
    sale_age = F.expr("if(age > 0 AND net_revenue IS NOT NULL, age, NULL)")
    history = monthly.withColumn(
        "age", F.months_between(date_literal(horizon.first), "month")
    ).withColumns(
        {
            "first_sale": F.max(sale_age).over(division_window),
            "last_sale": F.min(sale_age).over(division_window),
            "actual_net": cast_money(coalesce_zero("net_revenue")),
            "baseline_net": cast_money(
                coalesce_zero(prior_year_value("net_revenue", ["division"]))
            ),
        }
    )
    observed = F.expr(
        "if(age BETWEEN last_sale AND first_sale, CAST(actual_net AS double), NULL)"
    )
    return history.withColumn("observed", observed)


def _unbounded_window(partition_key: ColumnOrName, order: ColumnOrName) -> WindowSpec:
    """Return a window over the whole partition, ordered to keep floating-point sums and forecasts deterministic."""
    return (
        Window.partitionBy(partition_key)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )


def _fit_ridge_trend(value: Column, window: WindowSpec) -> Column:
    """Fit a ridge regression to the window's non-null values and return the fitted value at each row's age."""
    age = F.col("age")
    slope = F.regr_sxy(value, age).over(window) / (
        F.regr_sxx(value, age).over(window) + SLOPE_PENALTY
    )
    return F.regr_avgy(value, age).over(window) + slope * (
        age - F.regr_avgx(value, age).over(window)
    )
