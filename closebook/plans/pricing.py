"""Pricing review reports: unit price distribution and price elasticity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.operators.star import revenue_lines
from closebook.sources.warehouse import Source, Warehouse

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# A sum of squared deviations below this threshold is treated as floating-point noise.
MIN_VARIATION = 1e-9


def approx_unit_price_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate p10, p50 and p90 net unit prices by product line, currency and fiscal year using mergeable sketches."""
    lines = revenue_lines(Warehouse.open(spark, source), attributes=["currency_code"])
    unit_price = F.expr("CAST(net_revenue AS double) / quantity")
    keys = ["product_line", "currency_code", "fiscal_year"]
    grouped = lines.filter("net_revenue IS NOT NULL AND quantity > 0").groupBy(*keys)
    quantiles = grouped.agg(
        F.count("*").alias("line_count"),
        F.percentile_approx(
            unit_price, list(QUANTILES.values()), QUANTILE_ACCURACY
        ).alias("prices"),
    )
    return quantiles.select(
        *keys,
        "line_count",
        *(F.col("prices")[i].alias(name) for i, name in enumerate(QUANTILES)),
    )


def price_elasticity_by_line(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate price elasticity by product line: the percent change in order quantity per 1% price increase.

    Log quantity is regressed on log gross price with a fixed effect for each product and currency pair,
    so prices are only compared within a pair. The slope is computed from each group's second moments
    in a single pass over the invoice lines.
    """
    lines = revenue_lines(Warehouse.open(spark, source))
    observations = lines.filter(
        "gross_amount > 0 AND quantity > 0 AND currency_id IS NOT NULL"
    ).withColumns(
        {
            "x": F.expr("ln(CAST(gross_amount AS double) / quantity)"),
            "y": F.ln("quantity"),
        }
    )
    group_moments = observations.groupBy(
        "product_line", "product_id", "currency_id"
    ).agg(
        F.count("*").alias("line_count"),
        F.regr_sxx("y", "x").alias("sxx"),
        F.regr_sxy("y", "x").alias("sxy"),
        F.regr_syy("y", "x").alias("syy"),
    )
    pooled_moments = group_moments.groupBy("product_line").agg(
        F.count("*").alias("cell_count"),
        *(F.sum(name).alias(name) for name in ("line_count", "sxx", "sxy", "syy")),
    )
    prices_vary = F.col("sxx") >= MIN_VARIATION
    quantities_vary = F.col("syy") >= MIN_VARIATION
    return pooled_moments.select(
        "product_line",
        "line_count",
        "cell_count",
        F.when(prices_vary, F.expr("sxy / sxx")).alias("elasticity"),
        F.when(prices_vary & quantities_vary, F.expr("sxy * sxy / (sxx * syy)")).alias(
            "r_squared"
        ),
    )
