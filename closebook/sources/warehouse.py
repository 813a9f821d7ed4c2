"""Access to the star schema's tables, with the settings and filters used to read them."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date
from os import PathLike

from pyspark.sql import DataFrame, SparkSession

from closebook.functions.calendar import Months
from closebook.operators.security import COMPANY_ROLES, User
from closebook.settings import Settings, Slicers
from closebook.sources.folders import Location
from closebook.sources.schemas import SCHEMAS, build_schema_ddl, cast_to_schema

# Reader options by file format. CSV extracts have a header, escape quotes by doubling them and may omit the
# trailing _loaded_at column. A header or field that does not match the schema raises an error.
FORMAT_OPTIONS = {
    "parquet": {},
    "orc": {},
    "csv": {
        "header": "true",
        "escape": '"',
        "enforceSchema": "false",
        "mode": "FAILFAST",
    },
}


@dataclass(frozen=True)
class Warehouse:
    """A folder with one `<table>.<file_format>` file or folder per table.

    `frames` override tables of the same name, so a table can also come from a catalog, a
    database or a job's output. Call `materialize` on dimensions read from a database, since Spark does not
    broadcast tables of unknown size. `slicers` filter the governed metrics; data quality checks ignore them.

    Without a `user`, access is limited only by file permissions. With one, slicers cannot widen the
    role's scope, and reading a table without full access to it raises PermissionError.
    """

    spark: SparkSession
    root: str | None = None
    settings: Settings = field(default_factory=Settings.load)
    file_format: str = "parquet"
    frames: Mapping[str, DataFrame] = field(default_factory=dict)
    slicers: Slicers = Slicers()
    user: User | None = None
    marts: Mapping[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def open(cls, spark: SparkSession, source: Source) -> Warehouse:
        return source if isinstance(source, Warehouse) else cls(spark, str(source))

    def with_settings(self, **overrides) -> Warehouse:
        return replace(self, settings=replace(self.settings, **overrides))

    def with_frames(self, **frames: DataFrame) -> Warehouse:
        """Return a copy with the given tables overridden, clearing the marts built from the previous tables."""
        return replace(self, frames={**self.frames, **frames}, marts={})

    def with_marts(self, **marts: DataFrame) -> Warehouse:
        """Return a copy whose reports read the given monthly aggregates, keyed by fact table. See marts.py."""
        return replace(self, marts={**self.marts, **marts})

    def sliced(self, slicers: Slicers) -> Warehouse:
        """Return a copy with additional slicers, which can only narrow the current selection."""
        return replace(self, slicers=slicers.within(self.slicers))

    def with_default_period(self) -> Warehouse:
        """Select the current fiscal year, unless a period is already selected."""
        if self.selection.has_period:
            return self
        return self.sliced(
            Slicers(fiscal_year=self.settings.fiscal.year_of(self.settings.run_month))
        )

    def unsliced(self) -> Warehouse:
        """Return a copy without slicers. The user's role restrictions still apply."""
        return replace(self, slicers=Slicers())

    def for_user(self, user: User) -> Warehouse:
        if user != self.user:
            self._require_company_role()
        return replace(self, user=user)

    def company_wide(self) -> Warehouse:
        """Return a copy without slicers, for audits and stored tables. Raise PermissionError for restricted roles."""
        self._require_company_role()
        return self.unsliced()

    def governed(self) -> Warehouse:
        """Return a copy with no access checks and the role converted to slicers, for operators that apply them."""
        return replace(self, slicers=self.selection, user=None)

    @property
    def selection(self) -> Slicers:
        """The effective slicers, restricted to the scope of the user's role."""
        return self.slicers.within(self.user.scope) if self.user else self.slicers

    @property
    def period(self) -> Months:
        return self.selection.period(self.settings)

    @property
    def report_month(self) -> date:
        """The end month for KPI cards and trends: the earlier of the last full month and the period's last month."""
        return min(self.settings.report_month, self.period.last)

    def location(self, table: str) -> Location:
        if self.root is None:
            raise KeyError(
                f"{table} was not given as a frame, and the warehouse has no folder"
            )
        return Location(self.spark, self.root) / f"{table}.{self.file_format}"

    def table(self, name: str) -> DataFrame:
        self._require_access(name)
        if name in self.frames:
            return cast_to_schema(name, self.frames[name])
        options = FORMAT_OPTIONS[self.file_format]
        df = self.spark.read.load(
            str(self.location(name)),
            self.file_format,
            self._stored_columns(name),
            **options,
        )
        return _with_load_time(name, df)

    def stream(self, name: str) -> DataFrame:
        """Read a table as a file stream, processing existing files first and then new ones as they arrive."""
        self._require_access(name)
        location = self.location(name)
        path = str(location)
        if location.is_file():
            # The file source requires a folder or a glob, so use a glob that matches only this file.
            path = re.sub(r"(\w)$", r"[\1]", path)
        options = {
            **FORMAT_OPTIONS[self.file_format],
            "maxBytesPerTrigger": self.settings.stream_batch_bytes,
        }
        stream_df = self.spark.readStream.load(
            path, self.file_format, self._stored_columns(name), **options
        )
        return _with_load_time(name, stream_df)

    def _stored_columns(self, name: str) -> str:
        if self.file_format == "csv" and "_loaded_at" in SCHEMAS[name]:
            header = self.spark.read.csv(str(self.location(name)), header=True).columns
            if header and "_loaded_at" not in header:
                return build_schema_ddl(name, without="_loaded_at")
        return build_schema_ddl(name)

    def _require_access(self, table: str) -> None:
        if self.user and not self.user.may_read_whole(table):
            raise PermissionError(
                f"the role {self.user.role!r} may not read all of {table}"
            )

    def _require_company_role(self) -> None:
        if self.user and self.user.role not in COMPANY_ROLES:
            raise PermissionError(
                f"the role {self.user.role!r} may not see the whole company"
            )


def _with_load_time(table: str, df: DataFrame) -> DataFrame:
    """Add a null `_loaded_at` column if the extract omits it."""
    if len(df.columns) == len(SCHEMAS[table]):
        return df
    return df.selectExpr("*", "CAST(NULL AS timestamp_ntz) AS _loaded_at")


Source = Warehouse | str | PathLike
