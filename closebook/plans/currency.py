"""Revenue conversion to the base currency, and FX rate coverage.

Invoice lines must match a currency but need not match a product. Lines that share a rate are
aggregated before conversion, which avoids joining rates to individual lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebook.functions.amounts import coalesce_zero, safe_divide
from closebook.functions.calendar import to_month_index
from closebook.operators.rates import (
    with_base_currency_rate,
    constant_currency_rate,
    get_fx_quotes,
    with_daily_rate,
    with_monthly_rates,
)
from closebook.operators.star import aggregate_revenue
from closebook.sources.warehouse import Source, Warehouse

LOCAL_MEASURES = ("line_count", "net_revenue")
CURRENCY_DIMENSIONS = ("dim_currency",)


def constant_currency_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Return year-over-year base-currency growth by division and month, as reported and at constant currency.

    A currency with no prior-year rate falls back to its current rate, so it shows no FX impact.
    Lines with no rate for their month are counted but not converted.
    """
    warehouse = Warehouse.open(spark, source)
    keys = ["division", "month", "currency_code"]
    local_revenue = aggregate_revenue(
        warehouse,
        keys,
        LOCAL_MEASURES,
        warehouse.period.reaching_back(12),
        CURRENCY_DIMENSIONS,
    )
    rate = with_base_currency_rate(warehouse, "rate")
    prior_rate = constant_currency_rate(
        rate, with_base_currency_rate(warehouse, "rate_py")
    )
    net_revenue = F.col("net_revenue")
    grouped = with_monthly_rates(warehouse, local_revenue).groupBy("division", "month")
    converted = grouped.agg(
        coalesce_zero(F.sum(net_revenue * rate)).alias("net_usd"),
        coalesce_zero(F.sum(net_revenue * prior_rate)).alias("net_constant"),
        coalesce_zero(F.sum(net_revenue * (rate - prior_rate))).alias("fx_impact"),
        F.sum(F.when(rate.isNull(), F.col("line_count")).otherwise(0)).alias(
            "unconverted_lines"
        ),
    )
    prior_year_window = (
        Window.partitionBy("division").orderBy(to_month_index()).rangeBetween(-12, -12)
    )
    with_prior_year = converted.withColumn(
        "net_usd_py", coalesce_zero(F.sum("net_usd").over(prior_year_window))
    )
    return with_prior_year.filter(warehouse.period.contain()).select(
        "division",
        "month",
        "net_usd",
        "net_constant",
        "fx_impact",
        "net_usd_py",
        (safe_divide("net_usd", "net_usd_py") - 1).alias("reported_growth"),
        (safe_divide("net_constant", "net_usd_py") - 1).alias("constant_growth"),
        "unconverted_lines",
    )


def daily_rate_conversion(spark: SparkSession, source: Source) -> DataFrame:
    """Convert revenue at both the rate effective on each invoice date and the monthly average rate.

    The two diverge when revenue is concentrated in a few large invoices and the rate fluctuates.
    """
    warehouse = Warehouse.open(spark, source)
    keys = ["division", "currency_code", "month"]
    daily = aggregate_revenue(
        warehouse,
        [*keys, "calendar_date"],
        LOCAL_MEASURES,
        matching=CURRENCY_DIMENSIONS,
    )
    rate = with_base_currency_rate(warehouse, "daily_rate")
    grouped = with_daily_rate(warehouse, daily).groupBy(*keys)
    monthly = grouped.agg(
        F.sum("net_revenue").alias("net_revenue"),
        F.sum(F.col("net_revenue") * rate).alias("usd_daily"),
        F.sum(F.when(rate.isNull(), F.col("line_count")).otherwise(0)).alias(
            "unrated_lines"
        ),
    )
    usd_monthly = (
        F.col("net_revenue") * with_base_currency_rate(warehouse, "rate")
    ).alias("usd_monthly")
    return with_monthly_rates(warehouse, monthly).select(
        *keys, "usd_daily", usd_monthly, "unrated_lines"
    )


def fx_rate_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue exposure and FX quote coverage for each foreign currency and month with sales."""
    warehouse = Warehouse.open(spark, source)
    keys = ["currency_code", "month"]
    local_revenue = aggregate_revenue(
        warehouse,
        keys,
        LOCAL_MEASURES,
        matching=CURRENCY_DIMENSIONS,
        empty_as_zero=True,
    )
    foreign_revenue = local_revenue.filter(
        F.col("currency_code") != warehouse.settings.base_currency
    )
    daily_quotes = (
        get_fx_quotes(warehouse)
        .filter("rate IS NOT NULL")
        .groupBy(*keys, "rate_date")
        .agg(
            F.expr("sum(rate) AS rate_sum"),
            F.expr("count(*) AS quotes"),
            F.expr("min(rate) < max(rate) AS conflict"),
        )
    )
    monthly_rates = daily_quotes.groupBy(*keys).agg(
        F.count("*").alias("rated_days"),
        F.count_if("conflict").alias("conflicting_days"),
        safe_divide(F.sum("rate_sum"), F.sum("quotes")).alias("mean_rate"),
    )
    prior_year_rates = monthly_rates.selectExpr(
        "currency_code", "add_months(month, 12) AS month", "mean_rate AS mean_rate_py"
    )
    with_rates = foreign_revenue.join(monthly_rates, keys, "left").join(
        prior_year_rates, keys, "left"
    )
    return with_rates.selectExpr(
        *keys,
        "line_count",
        "net_revenue AS net_revenue_local",
        "coalesce(rated_days, 0) AS rated_days",
        "coalesce(conflicting_days, 0) AS conflicting_days",
        "mean_rate",
        "mean_rate_py IS NOT NULL AS has_prior_year",
    )
