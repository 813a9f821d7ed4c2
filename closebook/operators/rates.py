"""Monthly and daily exchange rates into the base currency."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebook.functions.calendar import to_month_index, truncate_to_month
from closebook.functions.frames import union_by_name
from closebook.sources.warehouse import Warehouse


def get_fx_quotes(warehouse: Warehouse) -> DataFrame:
    """Return the `<currency_code>/<base currency>` quotes with a non-null date. The rate may still be null."""
    suffix = f"/{warehouse.settings.base_currency}"
    pair = F.col("currency_pair")
    quotes = warehouse.table("fact_fx_rates").filter(
        pair.endswith(suffix) & F.col("rate_date").isNotNull()
    )
    currency_code = F.left(pair, F.length(pair) - len(suffix))
    return quotes.select(
        currency_code.alias("currency_code"),
        "rate_date",
        truncate_to_month("rate_date").alias("month"),
        "rate",
    )


def mean_rate() -> Column:
    """Return an aggregate expression for the unrounded mean rate. `avg` would round a decimal column."""
    return F.expr("try_divide(CAST(sum(rate) AS double), count(rate))")


def monthly_rates(warehouse: Warehouse) -> DataFrame:
    """Return the mean `rate` per currency and month, with two variants of the prior-year rate.

    `rate_py` is the rate for the same calendar month a year earlier. `rate_12_back` lags by 12 months
    that have quotes, matching the governed view.
    """
    monthly_means = (
        get_fx_quotes(warehouse)
        .groupBy("currency_code", "month")
        .agg(mean_rate().alias("rate"))
    )
    window = Window.partitionBy("currency_code").orderBy(to_month_index())
    return monthly_means.withColumns(
        {
            "rate_py": F.max("rate").over(window.rangeBetween(-12, -12)),
            "rate_12_back": F.lag("rate", 12).over(window),
        }
    )


def with_monthly_rates(warehouse: Warehouse, totals: DataFrame) -> DataFrame:
    """Left join `monthly_rates` to totals on currency_code and month. Rates are null where there is no quote."""
    return totals.join(monthly_rates(warehouse), ["currency_code", "month"], "left")


def with_daily_rate(warehouse: Warehouse, totals: DataFrame) -> DataFrame:
    """Add `daily_rate`: the currency's mean rate on the latest quoted day on or before calendar_date.

    This as-of join unions quotes and totals into one timeline per currency and forward-fills the rate.
    `totals` must be aggregated by currency_code and calendar_date, so that window partitions do not
    grow with the fact table.
    """
    quotes_by_day = get_fx_quotes(warehouse).groupBy(
        "currency_code", F.col("rate_date").alias("calendar_date")
    )
    timeline = union_by_name(
        [
            totals,
            quotes_by_day.agg(mean_rate().alias("quoted")).filter("quoted IS NOT NULL"),
        ]
    )
    window = Window.partitionBy("currency_code").orderBy("calendar_date")
    forward_filled = timeline.withColumn(
        "daily_rate", F.last("quoted", ignorenulls=True).over(window)
    )
    return forward_filled.filter("quoted IS NULL").drop("quoted")


def with_base_currency_rate(warehouse: Warehouse, rate_col: str) -> Column:
    """Return 1 for the base currency, which has no quotes, and `rate_col` for all other currencies."""
    return F.when(
        F.col("currency_code") == warehouse.settings.base_currency, 1.0
    ).otherwise(F.col(rate_col))


def constant_currency_rate(rate: Column, prior_rate: Column) -> Column:
    """Return the prior-year rate, falling back to the current rate. Null if the current rate is null."""
    return F.when(rate.isNotNull(), F.coalesce(prior_rate, rate))
