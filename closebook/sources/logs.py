"""Append-only log tables: refresh runs, check results, findings and alerts.

Each run writes its own partition, so jobs that share a log have no write conflicts
and existing entries are never modified.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from closebook.functions.calendar import timestamp_ntz_literal
from closebook.functions.frames import create_local_df, create_empty_df
from closebook.settings import utc_now
from closebook.sources.folders import Location

logger = logging.getLogger(__name__)


def new_run_id() -> str:
    """Generate a unique run ID that sorts by creation time."""
    return f"{utc_now():%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


@dataclass(frozen=True)
class JobRun:
    """One execution of a job, with the output folder and run ID used for its log entries."""

    job: str
    folder: Location
    run_id: str = field(default_factory=new_run_id)


@dataclass(frozen=True)
class LogTable:
    """A log table's name and schema. It is stored at `<output folder>/logs/<name>` and created on first write."""

    name: str
    columns: str

    def append(self, run: JobRun, entries: DataFrame | Sequence[Sequence]) -> DataFrame:
        """Write the entries to the run's partition and return the written rows."""
        spark = run.folder.spark
        path = str(run.folder / "logs" / self.name / f"run_id={run.run_id}")
        if not isinstance(entries, DataFrame):
            entries = create_local_df(spark, entries, self.columns)
        entries.to(StructType.fromDDL(self.columns)).write.parquet(path)
        return spark.read.schema(self.columns).parquet(path)

    def read(self, folder: Location) -> DataFrame:
        """Read the entries of all runs, including the `run_id` partition column."""
        path = folder / "logs" / self.name
        schema = StructType.fromDDL(f"{self.columns}, run_id string")
        return (
            folder.spark.read.schema(schema).parquet(str(path))
            if path.exists()
            else create_empty_df(folder.spark, schema)
        )


REFRESH_LOG = LogTable(
    "refresh_log",
    "run_start timestamp_ntz, run_end timestamp_ntz, status string, rows_revenue bigint, rows_opex bigint, "
    "error_message string, validation_pass boolean",
)
VALIDATION_LOG = LogTable(
    "validation_log",
    "run_time timestamp_ntz, check_name string, passed boolean, row_count bigint, detail string",
)
FINDINGS_LOG = LogTable(
    "validation_findings", "run_time timestamp_ntz, check_name string, finding string"
)
LEDGER_LOG = LogTable(
    "ledger_differences",
    "run_time timestamp_ntz, division string, month date, reported_net decimal(25,2), gl_net decimal(25,2), "
    "difference decimal(25,2), pct_difference double",
)
ALERT_LOG = LogTable("alerts", "run_time timestamp_ntz, job string, message string")


def log_alert(run: JobRun, run_time: datetime, message: str) -> None:
    """Log a warning and append it to the alerts table, which paging and email tools monitor."""
    logger.warning("%s: %s", run.job, message)
    ALERT_LOG.append(run, [(run_time, run.job, message)])


def raise_alerts(run: JobRun, run_time: datetime, messages: DataFrame) -> None:
    """Append an alert for each row of the single-column `messages` DataFrame."""
    if not messages.isEmpty():
        alerts_df = messages.toDF("message").withColumns(
            {"run_time": timestamp_ntz_literal(run_time), "job": F.lit(run.job)}
        )
        logger.warning(
            "%s: %d alert(s)", run.job, ALERT_LOG.append(run, alerts_df).count()
        )
