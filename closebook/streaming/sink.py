"""An exactly-once `foreachBatch` sink for stored tables.

Without a trigger `interval`, such as '1 minute', a stream processes the available files and stops. The
checkpoint is stored next to the tables and tracks which files were read. Spark may replay the last
micro-batch after a restart, so the batch ID is committed atomically with its changes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from closebook.functions.frames import create_empty_df
from closebook.sources.folders import Location, resolve_output_folder
from closebook.sources.store import Store


def resolve_stream_folder(
    spark: SparkSession, output_dir: str | None, name: str
) -> Location:
    return resolve_output_folder(spark, output_dir) / "streams" / name


def run_stream_to_store(
    stream_df: DataFrame,
    root: Location,
    process_batch: Callable[[Store, DataFrame], None],
    interval: str | None = None,
    is_aggregate: bool = False,
) -> Store:
    """Run a streaming query, calling `process_batch` on each micro-batch, and return the updated store."""
    store = Store(root)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = store.notes.get("batch_id", -1)
        # A replayed aggregate must be evaluated to update its state. Writing its complete result is idempotent.
        if batch_id > last_batch_id or is_aggregate:
            process_batch(store, batch_df)
            store.notes["batch_id"] = batch_id
            store.commit()

    checkpoint = root / "checkpoint"
    if "batch_id" in store.notes and not checkpoint.exists():
        raise FileNotFoundError(
            f"{checkpoint} is gone, so there is no telling which files the tables have taken in"
        )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(commit_batch).trigger(**trigger)
    query = writer.start(
        outputMode="complete" if is_aggregate else "append",
        checkpointLocation=str(checkpoint),
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if store.version == 0:
        process_batch(store, create_empty_df(root.spark, stream_df.schema))
        store.commit()
    return Store(root)


def materialize_stream_aggregate(
    aggregate_df: DataFrame, root: Location, table: str, interval: str | None = None
) -> DataFrame:
    """Write a small streaming aggregation's complete result after each micro-batch and return the final result."""
    store = run_stream_to_store(
        aggregate_df,
        root,
        lambda store, df: store.replace(table, df),
        interval,
        is_aggregate=True,
    )
    return store.read(table)
