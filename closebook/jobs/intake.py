"""Ingest folders of CSV files into the landing table read by the file load jobs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebook.functions.frames import create_local_df, union_by_name
from closebook.operators.joins import lookup_join
from closebook.session import run_concurrently
from closebook.sources.feeds import FEEDS, Feed
from closebook.sources.folders import Location, materialize, resolve_output_folder
from closebook.sources.logs import JobRun, raise_alerts
from closebook.sources.schemas import SCHEMAS, build_schema_ddl
from closebook.sources.store import Store
from closebook.sources.warehouse import Source, Warehouse

LANDING_LINES = "landing_lines"
LANDED_FILES = "landed_files"
# Spark returns URI-encoded file names. A plus sign is literal in a URI, so escape it before decoding.
FILE_NAME_EXPR = "url_decode(replace(_metadata.file_name, '+', '%2B'))"


def take_in_csv_folders(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Append new files from the source's revenue, opex and fx folders to the landing table, and return the table.

    Files are identified by feed and name, so they must be delivered atomically. Names starting with _ or .
    are ignored. `received_at` is the file's modification time. A file that is empty or does not start with
    its feed's header raises an alert, and its lines have `header_ok` set to false.
    """
    warehouse = Warehouse.open(spark, source).company_wide()
    run = JobRun("take_in_csv_folders", resolve_output_folder(spark, output_dir))
    store = Store(run.folder / "landing")
    inbox = Location(spark, warehouse.root)
    seen = (
        set(map(tuple, store.read(LANDED_FILES)["feed", "file_name"].collect()))
        if LANDED_FILES in store
        else set()
    )
    pending = {
        feed: [
            name
            for name in (inbox / feed.name).names()
            if (feed.name, name) not in seen
        ]
        for feed in FEEDS
    }
    file_keys = [(feed.name, name) for feed, names in pending.items() for name in names]
    if file_keys:
        file_rows = [
            (*file_key, file_no)
            for file_no, file_key in enumerate(file_keys, start=len(seen))
        ]
        files = create_local_df(
            spark, file_rows, "feed string, file_name string, file_no bigint"
        )
        with store.root.scratch() as scratch:
            lines = union_by_name(
                _read_raw_lines(inbox, feed, names)
                for feed, names in pending.items()
                if names
            )
            lines = materialize(lines, scratch)
            splits = materialize(
                _compute_split_offsets(lines).join(
                    files, ["feed", "file_name"], "right"
                ),
                scratch,
            )
            header_alerts = splits.filter("header_ok IS NOT TRUE").selectExpr(
                "feed || '/' || file_name || ' has a wrong header'"
            )
            writes = (
                partial(store.append, LANDING_LINES, _add_line_numbers(lines, splits)),
                partial(store.append, LANDED_FILES, files),
                partial(
                    raise_alerts,
                    run,
                    warehouse.settings.run_time,
                    header_alerts.distinct(),
                ),
            )
            run_concurrently(spark, writes)
    elif LANDING_LINES not in store:
        store.append(
            LANDING_LINES,
            create_local_df(
                spark, [], f"{build_schema_ddl(LANDING_LINES)}, header_ok boolean"
            ),
        )
    store.commit_if_changed()
    return store.read(LANDING_LINES)


def _read_raw_lines(inbox: Location, feed: Feed, file_names: list[str]) -> DataFrame:
    """Read the given files as text lines. Large files span several splits; `place` is consecutive within a split."""
    lines = inbox.spark.read.text(str(inbox / feed.name), lineSep="\n").filter(
        F.expr(FILE_NAME_EXPR).isin(file_names)
    )
    line_text = F.regexp_replace("value", r"\r\z", "")
    mtime_micros = F.unix_micros("_metadata.file_modification_time")
    return lines.select(
        F.lit(feed.name).alias("feed"),
        F.expr(FILE_NAME_EXPR).alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"),
        line_text.alias("line_text"),
        (line_text == feed.header).alias("is_header"),
        (
            F.expr("TIMESTAMP_NTZ '1970-01-01'")
            + F.expr("INTERVAL 1 MICROSECOND") * mtime_micros
        ).alias("received_at"),
    )


def _compute_split_offsets(lines: DataFrame) -> DataFrame:
    """Return each split's offset (`shift`) from `place` to line number, and whether its file has a valid header."""
    splits = lines.groupBy("feed", "file_name", "split").agg(
        F.count("*").alias("lines"),
        F.max("place").alias("last"),
        F.min_by("is_header", "place").alias("is_header"),
    )
    file_window = Window.partitionBy("feed", "file_name").orderBy("split")
    offset = F.sum("lines").over(file_window) - F.col("last")
    header_ok = F.first("is_header").over(file_window)
    return splits.select(
        "feed",
        "file_name",
        "split",
        offset.alias("shift"),
        header_ok.alias("header_ok"),
    )


def _add_line_numbers(lines: DataFrame, splits: DataFrame) -> DataFrame:
    line_no = F.col("place") + F.col("shift")
    id_columns = {
        "line_no": line_no.cast("int"),
        "line_id": F.shiftleft("file_no", 32) + line_no,
    }
    lines_with_offsets = lookup_join(lines, splits, ["feed", "file_name", "split"])
    return lines_with_offsets.withColumns(id_columns).select(
        *SCHEMAS[LANDING_LINES], "header_ok"
    )
