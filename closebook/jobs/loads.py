"""Load each landed CSV file exactly once, routing malformed lines to a quarantine table.

Accepted rows, quarantined lines and file names are committed atomically, so the jobs are idempotent:
a rerun after either a failure or a success neither loses nor duplicates data.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.functions.frames import union_by_name
from closebook.operators.increments import iter_pending_loads
from closebook.operators.joins import lookup_join
from closebook.operators.merges import MergeOnReadTable
from closebook.session import run_concurrently
from closebook.sources.feeds import FX_FEED, OPEX_FEED, REVENUE_FEED, Feed
from closebook.sources.folders import Location, materialize
from closebook.sources.logs import JobRun, raise_alerts
from closebook.sources.schemas import SCHEMAS
from closebook.sources.store import Store
from closebook.sources.warehouse import Source, Warehouse

QUARANTINE = "quarantine"
LOADED_FILES = "loaded_files"
# A row's load timestamp and source line ID, used to pick the latest of several lines with the same key.
ARRIVAL_TYPE = "struct<_loaded_at: timestamp_ntz, line_id: bigint>"


@dataclass(frozen=True)
class UpsertSpec:
    """Defines how a feed is upserted into a stored copy of its fact table. `keys` maps names to SQL expressions.

    The latest line for each key replaces all fact rows with that key ('updated') or is added ('inserted').
    Rows with no matching line are 'unchanged'. The copy tracks each row's load timestamp, source line and
    whether its key exists in the fact table, so files and fact rows can be processed in any order.
    """

    feed: Feed
    keys: Mapping[str, str]

    @property
    def table(self) -> MergeOnReadTable:
        values = (name for name in SCHEMAS[self.feed.table] if name not in self.keys)
        return MergeOnReadTable(
            self.feed.table,
            tuple(self.keys),
            ("arrival", *values),
            {"in_fact": "max(in_fact)"},
        )

    def store(self, spark: SparkSession, output_dir: str | None) -> Store:
        return Store.open(spark, output_dir, f"{self.feed.name}_merge")

    def add_fact_rows(self, store: Store, df: DataFrame) -> None:
        table = self.table
        df = self._stored(df, arrival=F.lit(None))
        if store.notes.get("folded"):
            # A line already compacted into the base table must still supersede later fact rows with the same key.
            superseded, df = table.split(
                df, store.read(table.name).filter("arrival IS NOT NULL")
            )
            table.change(store, superseded)
        store.append(table.name, df)

    def add_lines(self, store: Store, lines: DataFrame) -> None:
        self.table.change(
            store, self._stored(lines, arrival=F.struct("_loaded_at", "line_id"))
        )

    def read(self, store: Store, scratch: Location | None = None) -> DataFrame:
        action = "CASE WHEN arrival IS NULL THEN 'unchanged' WHEN in_fact THEN 'updated' ELSE 'inserted' END AS action"
        return self.table.read(store, scratch).selectExpr(
            *SCHEMAS[self.feed.table], action
        )

    def merge(
        self,
        warehouse: Warehouse,
        output_dir: str | None,
        scratch: Location | None = None,
    ) -> DataFrame:
        """Merge new fact rows and new feed files into the stored copy, and return it.

        If the result will be queried repeatedly, pass a `scratch` folder that exists for as long as it is in use.
        """
        store = self.store(warehouse.spark, output_dir)

        def copy_new_fact_rows() -> None:
            for batch in iter_pending_loads(store, warehouse, self.feed.table):
                self.add_fact_rows(store, batch)

        ingest_files = partial(
            _ingest_new_files,
            warehouse,
            store,
            self.feed,
            partial(self.add_lines, store),
        )
        run_concurrently(warehouse.spark, [copy_new_fact_rows, ingest_files])
        store.commit_if_changed()
        return self.read(store, scratch)

    def _stored(self, df: DataFrame, arrival: Column) -> DataFrame:
        df = df.select(
            *SCHEMAS[self.feed.table], arrival.cast(ARRIVAL_TYPE).alias("arrival")
        )
        key_columns = {key: F.expr(sql) for key, sql in self.keys.items()}
        return df.withColumns({"in_fact": F.isnull("arrival"), **key_columns})


REVENUE_UPSERT = UpsertSpec(REVENUE_FEED, {"transaction_id": "transaction_id"})
FX_UPSERT = UpsertSpec(
    FX_FEED, {"currency_pair": "currency_pair", "rate_date": "rate_date"}
)
# The composite key is serialized as JSON so that null categories also match. Test rows replace only test rows.
OPEX_UPSERT = UpsertSpec(
    OPEX_FEED,
    {
        "cell": "to_json(struct(cost_center_id, expense_category, date_key DIV 100 AS month, is_test_data))"
    },
)
UPSERTS = (REVENUE_UPSERT, OPEX_UPSERT, FX_UPSERT)


def revenue_file_load(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Append new revenue files to a table, and return every line loaded so far with its values or its reject_reason."""
    store = _append_files(spark, source, output_dir, REVENUE_FEED)
    lines = union_by_name([store.read(REVENUE_FEED.table), store.read(QUARANTINE)])
    return lines.select("line_id", "reject_reason", *SCHEMAS[REVENUE_FEED.table])


def opex_file_load(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Append new expense files, whose fields may be quoted, to a table, and return that table."""
    return _append_files(spark, source, output_dir, OPEX_FEED).read(OPEX_FEED.table)


def late_returns_merge(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Upsert new revenue files into a stored copy of fact_revenue, and return it with each row's `action`.

    A sales return arrives as a full resend of the invoice line. It replaces the stored line, so it
    restates the invoice month rather than the return month. Each run writes only its new rows;
    use `fold_merged_changes` to compact the accumulated changes.
    """
    return REVENUE_UPSERT.merge(
        Warehouse.open(spark, source).company_wide(), output_dir
    )


def fx_file_upsert(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Upsert new FX rate files into a stored copy of fact_fx_rates, and return it with each row's `action`."""
    return FX_UPSERT.merge(Warehouse.open(spark, source).company_wide(), output_dir)


def _append_files(
    spark: SparkSession, source: Source, output_dir: str | None, feed: Feed
) -> Store:
    store = Store.open(spark, output_dir, f"{feed.name}_load")
    _ingest_new_files(
        Warehouse.open(spark, source), store, feed, partial(store.append, feed.table)
    )
    store.commit_if_changed()
    return store


def _ingest_new_files(
    warehouse: Warehouse, store: Store, feed: Feed, apply: Callable[[DataFrame], None]
) -> None:
    """Pass valid rows from unprocessed files to `apply`, quarantine rejected lines and alert on invalid headers."""
    lines = warehouse.table("landing_lines").filter(F.col("feed") == feed.name)
    with store.root.scratch() as scratch:
        if LOADED_FILES in store:
            lines = materialize(
                lookup_join(
                    lines, store.read(LOADED_FILES), ["file_name"], "left_anti"
                ),
                scratch,
            )
            if lines.isEmpty():
                return
        alerts = (
            feed.files(lines)
            .filter("NOT header_matches")
            .selectExpr("file_name || ' has a wrong header'")
        )
        writes = (
            partial(apply, feed.accepted(lines)),
            partial(store.append, QUARANTINE, feed.rejected(lines)),
            partial(store.append, LOADED_FILES, feed.files(lines)),
            partial(
                raise_alerts,
                JobRun(store.root.name, store.root.parent),
                warehouse.settings.run_time,
                alerts,
            ),
        )
        run_concurrently(warehouse.spark, writes)
