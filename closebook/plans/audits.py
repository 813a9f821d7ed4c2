"""Audits that quantify issues found by the data quality checks: exclusions, duplicates and post-close changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.functions.amounts import (
    null_safe_subtract,
    safe_divide,
    sum_measures,
    sum_money,
    sum_money_or_zero,
)
from closebook.functions.calendar import open_month
from closebook.functions.frames import union_by_name
from closebook.functions.measures import HAS_NULL_AMOUNT, NET_AMOUNT
from closebook.operators.star import join_dimensions, aggregate_revenue, revenue_lines
from closebook.operators.versions import deduplicate_by_max
from closebook.sources.folders import materialize
from closebook.sources.schemas import DIMENSIONS, format_join_path, get_primary_key
from closebook.sources.warehouse import Source, Warehouse


def unmapped_codes(spark: SparkSession, source: Source) -> DataFrame:
    """List the orphaned foreign keys in the fact tables, including nulls, for master data cleanup.

    Each fact table is scanned once and aggregated by code first, so only distinct codes are looked up.
    """
    warehouse = Warehouse.open(spark, source)
    orphan_codes = materialize(
        union_by_name(
            _find_orphan_codes(warehouse, fact_table) for fact_table in DIMENSIONS
        )
    )
    # A window would shuffle all codes of a join path into one partition. The totals are only one row per path.
    path_totals = orphan_codes.groupBy("join_path").agg(
        F.sum("orphan_count").alias("path_orphans")
    )
    return orphan_codes.join(F.broadcast(path_totals), "join_path").select(
        "join_path",
        "code",
        "orphan_count",
        "path_orphans",
        "first_loaded_at",
        "last_loaded_at",
    )


def revenue_exclusion_walk(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile the raw fact table to reported revenue, with the row count and amount each rule excludes per month.

    Each row is attributed to the first rule that excludes it, so the outcomes sum to the whole table.
    """
    warehouse = Warehouse.open(spark, source)
    dimensions = ["dim_date", "dim_division", "dim_product"]
    df = join_dimensions(warehouse, warehouse.table("fact_revenue"), dimensions, "left")
    outcome = F.expr(f"""CASE WHEN is_test_data THEN 'test'
                 WHEN is_intercompany THEN 'intercompany'
                 WHEN is_test_data IS NULL OR is_intercompany IS NULL THEN 'null_flag'
                 WHEN in_dim_date IS NULL THEN 'unknown_date'
                 WHEN in_dim_division IS NULL THEN 'unknown_division'
                 WHEN in_dim_product IS NULL THEN 'unknown_product'
                 WHEN {HAS_NULL_AMOUNT} THEN 'null_amount'
                 ELSE 'reported' END AS outcome""")
    return df.groupBy("month", outcome).agg(
        F.count("*").alias("row_count"),
        sum_money_or_zero(F.expr(NET_AMOUNT)).alias("net_amount"),
    )


def duplicate_revenue_inflation(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each division's monthly revenue before and after deduplicating to the latest line per transaction ID."""
    warehouse = Warehouse.open(spark, source).company_wide()
    keys = ["division", "month"]
    # Shuffle only the columns needed to deduplicate, then rejoin the dimension attributes.
    order_cols = ["_loaded_at", "net_revenue", "date_key", "division_id"]
    deduplicated = deduplicate_by_max(
        revenue_lines(warehouse), ["transaction_id"], order_cols
    )
    deduplicated = join_dimensions(
        warehouse, deduplicated, ["dim_date", "dim_division"]
    )
    reported = aggregate_revenue(warehouse, keys, ["net_revenue", "line_count"])
    combined = union_by_name(
        [
            reported,
            deduplicated.selectExpr(*keys, "net_revenue AS kept", "-1L AS line_count"),
        ]
    )
    reported_net = sum_money_or_zero("net_revenue")
    deduplicated_net = sum_money_or_zero("kept")
    return combined.groupBy(*keys).agg(
        reported_net.alias("reported_net"),
        deduplicated_net.alias("kept_net"),
        null_safe_subtract(reported_net, deduplicated_net).alias("inflation"),
        F.sum("line_count").alias("surplus_lines"),
        safe_divide(reported_net - deduplicated_net, deduplicated_net).alias(
            "inflation_pct"
        ),
    )


def snapshot_restatement_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Break down each month's post-close revenue change into late-arriving invoices and reloaded lines.

    A late line is new if no row with its transaction ID was loaded earlier, and reloaded otherwise.
    Late returns arrive as reloaded lines.
    """
    warehouse = Warehouse.open(spark, source).company_wide()
    keys = ["division", "month"]
    measures = ["net_revenue", "returns", "line_count"]
    is_late = F.col("month") < open_month("_loaded_at", warehouse.settings.close_day)
    # Null out the ID and load time of on-time lines so they aggregate to one row per group before the shuffle.
    lines = revenue_lines(warehouse).withColumns(
        {
            name: F.when(is_late, F.col(name))
            for name in ("transaction_id", "_loaded_at")
        }
    )
    # Only an ID's earliest load in a month can be new, so even heavily duplicated IDs do not skew the join.
    loads = lines.groupBy(*keys, "transaction_id", "_loaded_at").agg(
        *sum_measures(measures)
    )
    earliest_load = F.min(F.struct("_loaded_at", "net_revenue", "returns")).alias(
        "earliest"
    )
    transactions = loads.groupBy(*keys, "transaction_id").agg(
        *sum_measures(measures), earliest_load
    )
    first_seen = (
        warehouse.table("fact_revenue")
        .groupBy("transaction_id")
        .agg(F.min("_loaded_at").alias("first_seen"))
    )
    is_late_txn = F.expr("transaction_id IS NOT NULL")
    is_new_txn = F.expr("earliest._loaded_at <= first_seen")
    grouped = transactions.join(first_seen, "transaction_id", "left").groupBy(*keys)
    return grouped.agg(
        sum_money_or_zero("net_revenue", ~is_late_txn).alias("net_at_close"),
        sum_money_or_zero("earliest.net_revenue", is_new_txn).alias("late_new_net"),
        null_safe_subtract(
            sum_money("net_revenue", is_late_txn),
            sum_money("earliest.net_revenue", is_new_txn),
        ).alias("reloaded_net"),
        sum_money_or_zero("net_revenue").alias("net_now"),
        null_safe_subtract(
            sum_money("returns", is_late_txn), sum_money("earliest.returns", is_new_txn)
        ).alias("reloaded_returns"),
        F.sum(F.when(is_late_txn, F.col("line_count")).otherwise(0)).alias(
            "late_lines"
        ),
    )


def _find_orphan_codes(warehouse: Warehouse, fact_table: str) -> DataFrame:
    def build_unpivot_expr(*dimensions: str) -> str:
        pairs = ", ".join(
            f"'{format_join_path(fact_table, name)}', CAST({get_primary_key(name)} AS string)"
            for name in dimensions
        )
        return f"stack({len(dimensions)}, {pairs}) AS (join_path, code)"

    grouped = (
        warehouse.table(fact_table)
        .selectExpr(build_unpivot_expr(*DIMENSIONS[fact_table]), "_loaded_at")
        .groupBy("join_path", "code")
    )
    fact_codes = grouped.agg(
        F.count("*").alias("orphan_count"),
        F.min("_loaded_at").alias("first_loaded_at"),
        F.max("_loaded_at").alias("last_loaded_at"),
    )
    dim_codes = union_by_name(
        warehouse.table(name).selectExpr(build_unpivot_expr(name), "true AS known")
        for name in DIMENSIONS[fact_table]
    )
    # Avoid an anti join: Spark would push it below the aggregation and look up every fact row.
    return (
        fact_codes.join(dim_codes, ["join_path", "code"], "left")
        .filter("known IS NULL")
        .drop("known")
    )
