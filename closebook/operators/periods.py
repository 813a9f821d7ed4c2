"""Calendar-based time intelligence on monthly aggregates: a missing month never shifts a comparison."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from closebook.functions.amounts import (
    ColumnOrName,
    cast_money,
    safe_divide,
    sum_measures,
)
from closebook.functions.calendar import Months, date_literal, to_month_index


def sum_trailing_months(
    measure: str, series_keys: Sequence[str], max_lag: int, min_lag: int = 0
) -> Column:
    """Sum a measure per series over the window from `max_lag` to `min_lag` calendar months before each row."""
    window = (
        Window.partitionBy(*series_keys)
        .orderBy(to_month_index())
        .rangeBetween(-max_lag, -min_lag)
    )
    return cast_money(F.sum(measure).over(window))


def prior_year_value(measure: str, series_keys: Sequence[str]) -> Column:
    return sum_trailing_months(measure, series_keys, 12, 12)


def sum_period_to_date(
    measure: ColumnOrName, period_keys: Sequence[ColumnOrName]
) -> Column:
    """Return the running total through each row's month, partitioned by `period_keys`."""
    return cast_money(
        F.sum(measure).over(Window.partitionBy(*period_keys).orderBy("month"))
    )


def rolling_row_mean(measure: str, window: WindowSpec, count: int) -> Column:
    """Return the unrounded mean of the last `count` rows. Unlike the other functions here, this skips missing months."""
    rolling_window = window.rowsBetween(1 - count, 0)
    return safe_divide(
        F.sum(measure).over(rolling_window), F.count(measure).over(rolling_window)
    )


def fill_missing_months(
    monthly_df: DataFrame,
    series_keys: Sequence[str],
    measure: str,
    months: Months,
    from_first: bool = False,
) -> DataFrame:
    """Return exactly one row per series for each month in `months`, with a null measure for missing months.

    With `from_first`, a series that starts before the range is filled from its own first month.
    Each series is collected into one map, whose size is bounded by the number of calendar months.
    """
    values_by_month = F.map_from_entries(F.collect_list(F.struct("month", measure)))
    start_month = (
        F.least(F.min("month"), date_literal(months.first))
        if from_first
        else date_literal(months.first)
    )
    month_spine = F.sequence(
        start_month, date_literal(months.last), F.expr("INTERVAL 1 MONTH")
    )
    series_df = monthly_df.groupBy(*series_keys).agg(
        values_by_month.alias("by_month"), month_spine.alias("shown")
    )
    filled_df = series_df.withColumn("month", F.explode("shown"))
    return filled_df.select(
        *series_keys, "month", F.try_element_at("by_month", "month").alias(measure)
    )


def with_prior_period(
    totals_df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    next_period: Mapping[str, Column],
    empty_as_zero: bool = False,
) -> DataFrame:
    """Return each period's measures alongside the prior period's, which are named `prior_<measure>`.

    `next_period` maps some of the `keys` to expressions that shift them forward one period. A key gets
    a row if it appears in either period, so new and discontinued keys are kept. This is equivalent to a
    full outer self-join, implemented as a single aggregation that scans `totals_df` once.
    """
    exploded_df = totals_df.withColumn(
        "is_prior", F.expr("explode(array(false, true))")
    )
    is_prior = F.col("is_prior")
    shifted_df = exploded_df.withColumns(
        {
            key: F.when(is_prior, expr).otherwise(F.col(key))
            for key, expr in next_period.items()
        }
    )
    comparison_df = shifted_df.selectExpr(
        *keys,
        *(f"if(is_prior, NULL, {measure}) AS {measure}" for measure in measures),
        *(f"if(is_prior, {measure}, NULL) AS prior_{measure}" for measure in measures),
    )
    return comparison_df.groupBy(*keys).agg(
        *sum_measures(
            [*measures, *(f"prior_{name}" for name in measures)], empty_as_zero
        )
    )


def sum_by_fiscal_month(measure: str) -> Column:
    """Aggregate a measure into an array of twelve totals in fiscal month order, with zero for missing months."""
    monthly_sums = (
        f"coalesce(sum({measure}) FILTER (WHERE fiscal_month = {month}), 0)"
        for month in range(1, 13)
    )
    return F.expr(f"CAST(array({', '.join(monthly_sums)}) AS array<decimal(25,2)>)")
