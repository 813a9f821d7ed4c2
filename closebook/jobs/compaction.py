"""Compact daily changes into their base tables. Do not run concurrently with a merge or stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.functions.amounts import sum_money_or_zero
from closebook.functions.measures import NET_AMOUNT
from closebook.jobs.loads import REVENUE_UPSERT, UPSERTS
from closebook.operators.star import join_dimensions
from closebook.sources.store import Store
from closebook.sources.warehouse import Source, Warehouse
from closebook.streaming.revenue import LATEST_LINES
from closebook.streaming.sink import resolve_stream_folder


def fold_merged_changes(
    spark: SparkSession, source: Source, output_dir: str
) -> DataFrame:
    """Compact the changes accumulated by the three feed merges and return monthly revenue control totals."""
    warehouse = Warehouse.open(spark, source).company_wide()
    for upsert in UPSERTS:
        upsert.table.fold(upsert.store(spark, output_dir))
    return compact_revenue_store(warehouse, REVENUE_UPSERT.store(spark, output_dir))


def fold_streamed_changes(
    spark: SparkSession, source: Source, output_dir: str
) -> DataFrame:
    """Compact the micro-batches written by `stream_latest_invoice_lines` and return the resulting table."""
    Warehouse.open(spark, source).company_wide()
    store = Store(resolve_stream_folder(spark, output_dir, LATEST_LINES.name))
    LATEST_LINES.fold(store)
    return LATEST_LINES.read(store)


def compact_revenue_store(warehouse: Warehouse, store: Store) -> DataFrame:
    """Compact a stored copy of fact_revenue and return monthly control totals.

    `folded_rows` counts the rows that arrived as changes. Rows with no matching date have a null month.
    """
    warehouse = warehouse.company_wide()
    table = REVENUE_UPSERT.table
    table.fold(store)
    grouped_by_month = join_dimensions(
        warehouse, table.read(store), ["dim_date"], "left"
    ).groupBy("month")
    return grouped_by_month.agg(
        F.count("*").alias("row_count"),
        F.count("arrival").alias("folded_rows"),
        sum_money_or_zero(F.expr(NET_AMOUNT)).alias("net_amount"),
        F.max("_loaded_at").alias("last_loaded_at"),
    )
