"""Parquet tables with atomic multi-table commits.

Spark writes every change to a new folder. A small JSON commit file then lists each table's folders,
along with the job's progress metadata (`notes`). Changes are invisible until that file exists, so a
job that is interrupted or loses executors can safely be rerun. Files are never overwritten, data from
earlier runs is never deleted, and readers see a consistent version while the next is written.

    <root>/commits/0000000007.json
    <root>/<table>/write=<id>/[<partition column>=<value>/]part-*.parquet

A store supports one writer at a time. If two start from the same version, the second commit fails.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable
from datetime import date
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from closebook.functions.frames import create_empty_df
from closebook.sources.folders import Location, resolve_output_folder

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Store:
    """The tables under one folder as of the latest commit, plus this instance's uncommitted changes."""

    def __init__(self, root: Location) -> None:
        self.root = root
        commits = (root / "commits").names()
        manifest = (
            json.loads((root / "commits" / commits[-1]).read_text()) if commits else {}
        )
        self.version: int = manifest.get("version", 0)
        self.notes: dict = manifest.get("notes", {})
        self._tables: dict[str, dict] = manifest.get("tables", {})
        self._own_writes: list[Location] = []
        self._changed = False
        self._lock = Lock()

    @classmethod
    def open(cls, spark: SparkSession, output_dir: str | None, subfolder: str) -> Store:
        """Open a job's store in a subfolder of the output folder."""
        return cls(resolve_output_folder(spark, output_dir) / subfolder)

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def folders(self, name: str) -> list[str]:
        """Return the full paths of the table's active data folders."""
        return [str(self.root / name / folder) for folder in self._listed(name)]

    def read(self, name: str) -> DataFrame:
        if name not in self:
            raise KeyError(f"no job has stored {name} in {self.root}")
        spark = self.root.spark
        folders = self.folders(name)
        schema = StructType.fromJson(self._tables[name]["schema"])
        if not folders:
            return create_empty_df(spark, schema)
        df = (
            spark.read.schema(schema)
            .option("basePath", str(self.root / name))
            .parquet(*folders)
        )
        return df.select(*schema.names)

    def append(self, name: str, df: DataFrame, partition_by: str | None = None) -> None:
        """Append `df` to the table, creating the table if it does not exist."""
        self._write(name, df, partition_by, keeps=lambda folder: True)

    def replace(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> None:
        """Replace the table's contents with `df`."""
        self._write(name, df, partition_by, keeps=lambda folder: False)

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        partition_by: str,
        partition_values: Iterable[date | int | None],
    ) -> None:
        """Drop the partitions for `partition_values` and append all of `df`, including rows in other partitions."""
        dropped_partitions = {
            f"{partition_by}={NULL_PARTITION if value is None else value}"
            for value in partition_values
        }
        self._write(
            name,
            df,
            partition_by,
            keeps=lambda folder: folder.rpartition("/")[2] not in dropped_partitions,
        )

    def clear(self, name: str) -> None:
        """Truncate the table."""
        self._tables[name]["folders"], self._changed = [], True

    def commit(self) -> None:
        """Atomically commit all pending table changes together with `notes`."""
        manifest = {
            "version": self.version + 1,
            "notes": self.notes,
            "tables": self._tables,
        }
        (self.root / "commits" / f"{self.version + 1:010d}.json").create_text(
            json.dumps(manifest)
        )
        self.version, self._changed = self.version + 1, False

    def commit_if_changed(self) -> None:
        if self._changed:
            self.commit()

    def discard_own_superseded(self) -> None:
        """Delete superseded folders written by this instance. Call only after a commit."""
        superseded = set(self.superseded_folders())
        for folder in self._own_writes:
            if str(folder) in superseded:
                folder.remove()

    def superseded_folders(self) -> list[str]:
        """List folders that no current table references, for retention cleanup while no job is writing."""
        unreferenced = []
        for name, table in self._tables.items():
            active_folders = set(table["folders"])
            partitioned_writes = {
                folder.partition("/")[0] for folder in active_folders
            } - active_folders
            for write_folder in (self.root / name).names():
                partitions = (
                    (self.root / name / write_folder).names()
                    if write_folder in partitioned_writes
                    else []
                )
                folders = [
                    f"{write_folder}/{partition}" for partition in partitions
                ] or [write_folder]
                unreferenced += [
                    str(self.root / name / folder)
                    for folder in folders
                    if folder not in active_folders
                ]
        return unreferenced

    def _listed(self, name: str) -> list[str]:
        return self._tables[name]["folders"] if name in self else []

    def _write(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None,
        keeps: Callable[[str], bool],
    ) -> None:
        target = (self.root / name).fresh(f"write=v{self.version + 1}")
        df.write.parquet(str(target), partitionBy=partition_by)
        new_folders = (
            [f"{target.name}/{partition}" for partition in target.names()]
            if partition_by
            else [target.name]
        )
        schema = df.schema.toNullable().jsonValue()
        with self._lock:
            self._tables[name] = {
                "schema": schema,
                "folders": [*filter(keeps, self._listed(name)), *new_folders],
            }
            self._own_writes.append(target)
            self._changed = True
