"""Revenue by customer and channel.

The customer dimension grows with the fact data, and a single wholesaler can heavily skew the join key,
so invoice lines are pre-aggregated before any shuffle join with the dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.functions.amounts import coalesce_zero, sum_money, sum_money_or_zero
from closebook.functions.calendar import Months
from closebook.functions.measures import growth, margin_columns
from closebook.operators.joins import broadcast_if_small
from closebook.operators.periods import prior_year_value
from closebook.operators.ranking import top_n_per_group
from closebook.operators.star import aggregate_revenue, revenue_lines
from closebook.sources.warehouse import Source, Warehouse

# A sketch of 2 ** 14 buckets has a standard error of about 0.8%.
SKETCH_BITS = 14


def channel_revenue_yoy(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly revenue and year-over-year growth by customer channel. Unknown customers have a null channel."""
    warehouse = Warehouse.open(spark, source)
    monthly = aggregate_revenue(
        warehouse, ["month", "channel"], months=warehouse.period.reaching_back(12)
    )
    with_prior_year = monthly.withColumn(
        "net_revenue_py", prior_year_value("net_revenue", ["channel"])
    )
    return with_prior_year.filter(warehouse.period.contain()).withColumn(
        "yoy_pct", growth()
    )


def top_customers(spark: SparkSession, source: Source, count: int = 20) -> DataFrame:
    """Return the top known customers by revenue in the report month, with a year-over-year comparison."""
    warehouse = Warehouse.open(spark, source)
    month = Months.ending(warehouse.report_month)
    lines = revenue_lines(warehouse, [month, month.shifted(-12)])
    totals = lines.groupBy("customer_id").agg(
        F.max("month").alias("month"),
        sum_money("net_revenue", month.contain()).alias("net_revenue"),
        sum_money("net_revenue", ~month.contain()).alias("net_revenue_py"),
    )
    customers = broadcast_if_small(warehouse.table("dim_customer"))
    active_customers = totals.filter("net_revenue IS NOT NULL").join(
        customers, "customer_id"
    )
    return top_n_per_group(
        active_customers, count, "month", "net_revenue", "customer_id"
    ).select(
        "position",
        "customer_id",
        "customer_name",
        "net_revenue",
        "net_revenue_py",
        growth().alias("yoy_pct"),
    )


def customer_mix_bridge(spark: SparkSession, source: Source) -> DataFrame:
    """Bridge each division's prior-year to current YTD revenue by won, growing, shrinking and lost customers.

    A customer is won or lost if the division sold to them in only one of the two periods. Lines with
    a null customer ID are treated as one customer so that the bridge reconciles.
    """
    warehouse = Warehouse.open(spark, source)
    period = warehouse.settings.fiscal.year_to_date(warehouse.report_month)
    lines = revenue_lines(warehouse, [period, period.shifted(-12)])
    net_revenue = coalesce_zero("net_revenue")
    customer_totals = lines.groupBy("division", "customer_id").agg(
        sum_money(net_revenue, period.contain()).alias("now"),
        sum_money(net_revenue, ~period.contain()).alias("before"),
    )
    current_ytd = F.col("now")
    prior_ytd = F.col("before")
    return customer_totals.groupBy("division").agg(
        sum_money_or_zero(prior_ytd).alias("net_revenue_py"),
        sum_money_or_zero(current_ytd, prior_ytd.isNull()).alias("won"),
        sum_money_or_zero(current_ytd - prior_ytd, current_ytd > prior_ytd).alias(
            "grown"
        ),
        sum_money_or_zero(current_ytd - prior_ytd, current_ytd < prior_ytd).alias(
            "shrunk"
        ),
        sum_money_or_zero(-prior_ytd, current_ytd.isNull()).alias("lost"),
        sum_money_or_zero(current_ytd).alias("net_revenue"),
        F.count_if(prior_ytd.isNull()).alias("customers_won"),
        F.count_if(current_ytd.isNull()).alias("customers_lost"),
    )


def customer_product_drill(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue and margin by division, month, customer and product, including unknown customers."""
    warehouse = Warehouse.open(spark, source)
    keys = ["division", "month", "customer_id", "product_id"]
    measures = ["net_revenue", "cogs", "units_sold"]
    totals = aggregate_revenue(warehouse, keys, measures)
    customers, products = (
        broadcast_if_small(warehouse.table(name))
        for name in ("dim_customer", "dim_product")
    )
    enriched = totals.join(customers, "customer_id", "left").join(
        products, "product_id"
    )
    return enriched.select(
        *keys, "customer_name", "product_name", *measures
    ).withColumns(margin_columns())


def approx_active_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct active customers per division, for each month and the trailing 12 months.

    Builds one HyperLogLog sketch per division and month and unions twelve sketches for the
    trailing count, which avoids shuffling customer IDs.
    """
    warehouse = Warehouse.open(spark, source)
    # Hash the ID first, because the sketch ignores empty strings.
    customer_hash = F.expr("if(customer_id IS NULL, NULL, xxhash64(customer_id))")
    monthly_sketches = (
        revenue_lines(warehouse, warehouse.period.reaching_back(11))
        .groupBy("division", "month")
        .agg(
            F.count("*").alias("line_count"),
            F.hll_sketch_agg(customer_hash, SKETCH_BITS).alias("customers"),
        )
    )
    trailing_sketches = monthly_sketches.withColumn(
        "age", F.expr("explode(sequence(0, 11))")
    )
    estimates = trailing_sketches.groupBy(
        "division", F.add_months("month", "age").alias("month")
    ).agg(
        F.expr("max(if(age = 0, line_count, NULL)) AS line_count"),
        F.expr(
            "max(if(age = 0, hll_sketch_estimate(customers), NULL)) AS customers_month"
        ),
        F.expr("hll_sketch_estimate(hll_union_agg(customers)) AS customers_r12m"),
    )
    return estimates.filter(
        F.col("line_count").isNotNull() & warehouse.period.contain()
    )
