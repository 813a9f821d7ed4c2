"""Incremental loading: find the rows of a table that a job has not processed yet.

Progress is tracked per file rather than by load time, so late, backdated and repeated loads are all
ingested. A job's store keeps a ledger of the files it has seen and a hash of each of their rows. The hashes
are only used once a file is removed: rows that reappear in a new file, e.g. after a compaction or overwrite,
are not ingested twice. Rows that do not reappear are treated as archived and stay in the job's tables.
"""

from __future__ import annotations

import operator
import secrets
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.functions.calendar import timestamp_ntz_literal
from closebook.functions.frames import create_local_df
from closebook.operators.joins import lookup_join
from closebook.session import run_concurrently
from closebook.sources.store import Store
from closebook.sources.warehouse import Warehouse

# `taken_before` is a per-file watermark: rows loaded before it have been processed.
# `present` records whether the file existed as of the job's last completed run.
FILE_LEDGER_SCHEMA = "file_id bigint, taken_before timestamp_ntz, present boolean"
NOTHING, EVERYTHING = datetime.min, datetime.max
FILE_ID_EXPR = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"


def iter_pending_loads(
    store: Store, warehouse: Warehouse, table: str, cutoffs: Sequence[datetime] = ()
) -> Iterator[DataFrame]:
    """Yield batches of the table's rows that the store has not ingested yet, reading only new files.

    The initial backfill is split into batches at the load times in `cutoffs`. Each batch updates the
    ledger, and the caller commits that update together with the batch's changes, so an interruption never
    loses a row or applies it twice. An empty store gets a batch even if the table is empty.
    """
    source_df, file_ids = _with_file_ids(warehouse, table)
    ledger_table = f"{table}_files"
    hash_table = f"{table}_hashes"
    entries = store.read(ledger_table).collect() if ledger_table in store else []
    watermarks = {entry.file_id: entry.taken_before for entry in entries}
    removed_files = {entry.file_id for entry in entries if entry.present} - file_ids
    for cutoff in (
        [EVERYTHING]
        if EVERYTHING in watermarks.values()
        else [*sorted(cutoffs), EVERYTHING]
    ):
        pending_files = {
            file_id: watermark
            for file_id in file_ids
            if (watermark := watermarks.get(file_id, NOTHING)) < cutoff
        }
        if not pending_files and ledger_table in store:
            continue
        batch_df = source_df.filter(_is_pending(pending_files, cutoff))
        batch_df = batch_df.withColumn(
            "row_hash", _row_hash(batch_df.drop("file_id").columns)
        )
        new_df = (
            _exclude_moved_rows(
                batch_df, store.read(hash_table).filter(_in_files(removed_files))
            )
            if removed_files
            else batch_df
        )

        watermarks |= dict.fromkeys(pending_files, cutoff)
        present_files = file_ids if cutoff == EVERYTHING else file_ids | removed_files
        entries = create_local_df(
            warehouse.spark,
            [(*entry, entry[0] in present_files) for entry in watermarks.items()],
            FILE_LEDGER_SCHEMA,
        )
        writes = partial(store.replace, ledger_table, entries), partial(
            store.append, hash_table, batch_df["file_id", "row_hash"]
        )
        run_concurrently(warehouse.spark, writes)
        yield new_df.drop("file_id", "row_hash")


def _with_file_ids(warehouse: Warehouse, table: str) -> tuple[DataFrame, set[int]]:
    """Return the table with a `file_id` column, and the set of all file IDs.

    A table supplied as a DataFrame is treated as a single new file on every call.
    """
    if table in warehouse.frames:
        file_id = secrets.randbits(63)
        return warehouse.table(table).withColumn(
            "file_id", F.lit(file_id).cast("bigint")
        ), {file_id}
    # List files before opening the table, so a file that arrives in between is deferred to the next run.
    listing = warehouse.spark.read.load(
        str(warehouse.location(table)), "binaryFile", recursiveFileLookup=True
    )
    file_ids = {file_id for (file_id,) in listing.selectExpr(FILE_ID_EXPR).collect()}
    return warehouse.table(table).withColumn("file_id", F.expr(FILE_ID_EXPR)), file_ids


def _in_files(file_ids) -> Column:
    return F.expr(f"file_id IN ({', '.join(f'{file_id}L' for file_id in file_ids)})")


def _is_pending(pending_files: Mapping[int, datetime], cutoff: datetime) -> Column:
    """Match rows of pending files loaded at or after the file's watermark and before `cutoff`. Nulls count as earliest."""
    files_by_watermark = defaultdict(list)
    for file_id, watermark in pending_files.items():
        files_by_watermark[watermark].append(file_id)

    def loaded_before(timestamp: datetime) -> Column:
        if timestamp in (NOTHING, EVERYTHING):
            return F.lit(timestamp == EVERYTHING)
        return F.coalesce(
            F.col("_loaded_at") < timestamp_ntz_literal(timestamp), F.lit(True)
        )

    pending_conditions = (
        _in_files(file_ids) & ~loaded_before(watermark)
        for watermark, file_ids in files_by_watermark.items()
    )
    return reduce(operator.or_, pending_conditions, F.lit(False)) & loaded_before(
        cutoff
    )


def _row_hash(columns: Sequence[str]) -> Column:
    """Hash the columns together with their null flags, because Spark's hash functions skip nulls."""
    return F.xxhash64(*columns, *map(F.isnull, columns))


def _exclude_moved_rows(batch_df: DataFrame, removed_hashes: DataFrame) -> DataFrame:
    """Drop one copy of a row from the batch for each of its occurrences in the removed files."""
    new_hashes = batch_df.select("row_hash").exceptAll(
        removed_hashes.select("row_hash")
    )
    return lookup_join(new_hashes, batch_df.drop("file_id").distinct(), ["row_hash"])
