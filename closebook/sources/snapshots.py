"""A folder of monthly CSV snapshots for the audit trail.

    <folder>/kpi_snapshot_YYYYMM/part-*.csv
    <folder>/superseded/kpi_snapshot_YYYYMM-<run id>/

Each snapshot is written to a staging folder and published with an atomic rename. A replaced snapshot
is archived under `superseded`, since an auditor may have seen it. If a job stops between those
two renames, the next job to open the store restores the archived snapshot.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from closebook.functions.frames import create_empty_df
from closebook.sources.folders import Location
from closebook.sources.logs import new_run_id

SNAPSHOT_PREFIX = "kpi_snapshot_"
SUPERSEDED_FOLDER = "superseded"
PROVISIONAL_MARKER = "_PROVISIONAL"
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}
WRITE_OPTIONS = {
    **CSV_OPTIONS,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Use a nullValue that never occurs, so unquoted empty fields read as null and quoted ones as empty strings.
READ_OPTIONS = {**CSV_OPTIONS, "multiLine": True, "nullValue": "\0", "mode": "FAILFAST"}


@dataclass(frozen=True)
class SnapshotStore:
    folder: Location

    @classmethod
    def open(cls, folder: Location) -> SnapshotStore:
        """Open the store, rolling back any interrupted snapshot replacement."""
        latest_archived = {
            name.partition("-")[0]: name
            for name in (folder / SUPERSEDED_FOLDER).names()
        }
        for missing_name in latest_archived.keys() - folder.names():
            (folder / SUPERSEDED_FOLDER / latest_archived[missing_name]).move_to(
                folder / missing_name
            )
        return cls(folder)

    def location(self, month: date) -> Location:
        return self.folder / f"{SNAPSHOT_PREFIX}{month:%Y%m}"

    def months(self) -> list[date]:
        names = (
            name for name in self.folder.names() if name.startswith(SNAPSHOT_PREFIX)
        )
        return [
            datetime.strptime(name, f"{SNAPSHOT_PREFIX}%Y%m").date() for name in names
        ]

    def final_months(self) -> list[date]:
        return [
            month
            for month in self.months()
            if not (self.location(month) / PROVISIONAL_MARKER).exists()
        ]

    def read(self, months: Iterable[date], schema: StructType) -> DataFrame:
        spark = self.folder.spark
        paths = [str(self.location(month)) for month in months]
        return (
            spark.read.options(**READ_OPTIONS).csv(paths, schema)
            if paths
            else create_empty_df(spark, schema)
        )

    def write_month(
        self, month: date, df: DataFrame, sort_columns: Sequence[str]
    ) -> None:
        """Write one month's snapshot. An empty DataFrame produces a header-only file."""
        with self.folder.scratch() as staging_folder:
            _repartition_by_month(df, sort_columns).write.options(**WRITE_OPTIONS).csv(
                str(staging_folder / "month")
            )
            self._put_in_place(staging_folder / "month", month)

    def write_months(
        self, df: DataFrame, sort_columns: Sequence[str], provisional_from: date
    ) -> None:
        """Write a snapshot per month in one Spark job, marking `provisional_from` and later months as provisional."""
        with self.folder.scratch() as staging_folder:
            partitioned_df = _repartition_by_month(
                df.withColumn("snapshot", F.col("month")), ["snapshot", *sort_columns]
            )
            partitioned_df.write.partitionBy("snapshot").options(**WRITE_OPTIONS).csv(
                str(staging_folder)
            )
            for name in staging_folder.names():
                month = date.fromisoformat(name.removeprefix("snapshot="))
                if month >= provisional_from:
                    (staging_folder / name / PROVISIONAL_MARKER).create_text("")
                self._put_in_place(staging_folder / name, month)

    def _put_in_place(self, staged_snapshot: Location, month: date) -> None:
        target = self.location(month)
        if target.exists():
            target.move_to(
                self.folder / SUPERSEDED_FOLDER / f"{target.name}-{new_run_id()}"
            )
        try:
            staged_snapshot.move_to(target)
        except BaseException:
            SnapshotStore.open(self.folder)
            raise


def _repartition_by_month(df: DataFrame, sort_columns: Sequence[str]) -> DataFrame:
    """Repartition by month and sort. A month has one row per division or product line, so it fits in one task."""
    return df.repartition("month").sortWithinPartitions(
        *map(F.asc_nulls_last, sort_columns)
    )
