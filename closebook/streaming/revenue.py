"""Streaming tables built from invoice lines.

These streams have no watermark: a return can restate an invoice month at any time, so late data is never
dropped. Aggregation state holds one row per division and month, or per hour, regardless of input volume.
Aggregations use the dimensions as of the stream's most recent start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.functions.calendar import truncate_to_hour, open_month
from closebook.functions.measures import HAS_NULL_AMOUNT, governed_margin_pct
from closebook.operators.merges import MergeOnReadTable
from closebook.operators.star import join_dimensions, aggregate_revenue
from closebook.sources.schemas import SCHEMAS
from closebook.sources.store import Store
from closebook.sources.warehouse import Source, Warehouse
from closebook.streaming.sink import (
    materialize_stream_aggregate,
    run_stream_to_store,
    resolve_stream_folder,
)

REVENUE_TOTALS = "revenue_totals"
HOURLY_LOADS = "hourly_loads"
LINE_COLUMNS = tuple(SCHEMAS["fact_revenue"])
# Keep the most recently loaded row. The other columns break ties, so the result is independent of batch boundaries.
LINE_ORDER_COLUMNS = (
    "_loaded_at",
    *(name for name in LINE_COLUMNS if name not in ("transaction_id", "_loaded_at")),
)
LATEST_LINES = MergeOnReadTable(
    "latest_lines",
    ("transaction_id",),
    LINE_ORDER_COLUMNS,
    {"versions": "sum(versions)"},
)


def stream_revenue_totals(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain monthly revenue and margin by division. A late-arriving line restates its invoice month."""
    warehouse = Warehouse.open(spark, source).company_wide()
    stream_warehouse = warehouse.with_frames(
        fact_revenue=warehouse.stream("fact_revenue")
    )
    measures = [
        "line_count",
        "gross_revenue",
        "returns",
        "net_revenue",
        "cogs",
        "units_sold",
    ]
    totals_df = aggregate_revenue(
        stream_warehouse, ["division", "month"], measures
    ).withColumn("gross_margin_pct", governed_margin_pct())
    return materialize_stream_aggregate(
        totals_df,
        resolve_stream_folder(spark, output_dir, REVENUE_TOTALS),
        REVENUE_TOTALS,
        interval,
    )


def stream_load_monitor(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain hourly counts of ingested revenue rows, orphan rows, rows with null amounts and late arrivals."""
    warehouse = Warehouse.open(spark, source)
    dimensions = ["dim_division", "dim_product", "dim_date"]
    joined_df = join_dimensions(
        warehouse, warehouse.stream("fact_revenue"), dimensions, "left"
    )
    hourly_df = joined_df.groupBy(
        truncate_to_hour("_loaded_at").alias("hour_start")
    ).agg(
        F.expr("count(*) AS row_count"),
        F.expr("count_if(in_dim_division IS NULL) AS orphan_divisions"),
        F.expr("count_if(in_dim_product IS NULL) AS orphan_products"),
        F.expr(f"count_if({HAS_NULL_AMOUNT}) AS null_amounts"),
        F.count_if(
            F.col("month") < open_month("_loaded_at", warehouse.settings.close_day)
        ).alias("late_rows"),
    )
    flagged_df = hourly_df.withColumn(
        "alert", F.expr("orphan_divisions + orphan_products + null_amounts > 0")
    )
    return materialize_stream_aggregate(
        flagged_df,
        resolve_stream_folder(spark, output_dir, HOURLY_LOADS),
        HOURLY_LOADS,
        interval,
    )


def stream_latest_invoice_lines(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Deduplicate reloaded lines, keeping the latest row per transaction ID and a count of its `versions`.

    There are too many IDs to hold in streaming state. Each micro-batch's latest rows are stored as
    merge-on-read changes, which `fold_streamed_changes` periodically compacts.
    """
    lines_df = (
        Warehouse.open(spark, source)
        .stream("fact_revenue")
        .withColumn("versions", F.lit(1).cast("bigint"))
    )
    store = run_stream_to_store(
        lines_df,
        resolve_stream_folder(spark, output_dir, LATEST_LINES.name),
        _upsert_lines,
        interval,
    )
    return LATEST_LINES.read(store).select(*LINE_COLUMNS, "versions")


def _upsert_lines(store: Store, batch: DataFrame) -> None:
    if LATEST_LINES.name in store:
        LATEST_LINES.change(store, batch)
    else:
        store.replace(LATEST_LINES.name, LATEST_LINES.winners(batch))
