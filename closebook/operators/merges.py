"""Upserts into stored tables, at a cost that scales with the amount of changed data."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.operators.joins import (
    is_broadcastable,
    salted_join,
    split_by_bloom_filter,
)
from closebook.operators.versions import deduplicate_by_max
from closebook.sources.folders import Location, kept_in
from closebook.sources.store import Store


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table whose changes can affect any partition, so they are stored separately and merged at read time.

    Each changed key is deduplicated to its greatest row by `order`, and each column in `totals` is computed
    by its SQL aggregate over all rows of that key. `fold` compacts the changes into the base table, making
    reads cheap again.
    """

    name: str
    keys: tuple[str, ...]
    order: tuple[str, ...]
    totals: Mapping[str, str]

    @property
    def changes(self) -> str:
        return f"{self.name}_changes"

    def winners(self, df: DataFrame) -> DataFrame:
        return deduplicate_by_max(
            df,
            self.keys,
            self.order,
            **{name: F.expr(sql) for name, sql in self.totals.items()},
        )

    def change(self, store: Store, changes_df: DataFrame) -> None:
        """Append to the change table without reading or writing anything else."""
        store.append(self.changes, self.winners(changes_df))

    def read(self, store: Store, scratch: Location | None = None) -> DataFrame:
        """Read the table with its changes applied. With `scratch`, the merge runs once instead of on every query."""
        if not store.folders(self.changes):
            return store.read(self.name)
        changes_df = store.read(self.changes)
        affected_df, unchanged_df = self.split(
            store.read(self.name), changes_df, scratch
        )
        return unchanged_df.unionByName(
            kept_in(self.winners(affected_df.unionByName(changes_df)), scratch)
        )

    def split(
        self, df: DataFrame, other_df: DataFrame, scratch: Location | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Split `df` into rows with and without a matching key in `other_df`.

        If there are too many keys to broadcast, a Bloom filter limits the shuffle to possible matches.
        """
        keys_df = other_df.select(*self.keys, F.lit(True).alias("is_among")).distinct()
        if is_broadcastable(keys_df):
            return _split_by_match_flag(
                df.join(F.broadcast(keys_df), list(self.keys), "left")
            )
        candidates_df, pruned_df = split_by_bloom_filter(
            df, other_df, self.keys, scratch
        )
        matched_df, unmatched_df = _split_by_match_flag(
            kept_in(salted_join(candidates_df, keys_df, self.keys, "left"), scratch)
        )
        return matched_df, unmatched_df.unionByName(pruned_df)

    def fold(self, store: Store) -> None:
        """Compact any pending changes into the base table and commit. Readers see the same rows throughout."""
        if store.folders(self.changes):
            store.replace(self.name, self.read(store))
            store.clear(self.changes)
            store.notes["folded"] = True
            store.commit()
            store.discard_own_superseded()


def _split_by_match_flag(flagged_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    return flagged_df.filter("is_among").drop("is_among"), flagged_df.filter(
        "is_among IS NULL"
    ).drop("is_among")


def get_partition_values(df: DataFrame, partition_col: str) -> list:
    """Collect the distinct values of a partition column. Cardinality is bounded by the number of calendar months."""
    return [value for (value,) in df.select(partition_col).distinct().collect()]


def filter_partitions(df: DataFrame, partition_col: str, values: Sequence) -> DataFrame:
    is_selected = F.col(partition_col).isin(
        [value for value in values if value is not None]
    )
    return df.filter(
        is_selected | F.col(partition_col).isNull() if None in values else is_selected
    )


def rebalance_for_write(df: DataFrame, partition_col: str) -> DataFrame:
    """Rebalance for a partitioned write, so a small partition gets one file and a large one is split across tasks."""
    return df.hint("rebalance", partition_col)


def merge_months(
    store: Store, table: str, df: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
) -> list:
    """Upsert rows into a table whose key includes `month`, and return the months that were rewritten.

    `merge_fn` receives the union of the new rows and the existing rows for the same months, and returns
    the new contents of those partitions.
    """
    months = get_partition_values(df, "month")
    if table in store:
        df = df.unionByName(
            filter_partitions(store.read(table), "month", months),
            allowMissingColumns=True,
        )
    store.replace_partitions(
        table, rebalance_for_write(merge_fn(df), "month"), "month", months
    )
    return months
