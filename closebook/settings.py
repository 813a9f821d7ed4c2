"""Settings for the run timestamp, fiscal calendar, alert thresholds and slicer selections."""

from __future__ import annotations

import os
import tomllib
from collections.abc import Sequence
from dataclasses import dataclass, field, fields, replace
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from importlib import resources
from pathlib import Path

from closebook.functions.calendar import ALL_MONTHS, FiscalCalendar, Months, add_months

SETTINGS_ENV_VAR = "CLOSEBOOK_SETTINGS"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching the warehouse's load timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for checks and status colors. Ratios are exact fractions, and a value equal to a threshold passes."""

    row_count_deviation: Decimal = Decimal("0.10")
    null_rate: Decimal = Decimal("0.005")
    reconciliation: Decimal = Decimal("0.001")
    stale_hours: int = 18
    opex_amber: Decimal = Decimal("0.02")
    opex_red: Decimal = Decimal("0.05")
    revenue_drop: Decimal = Decimal("0.10")
    posting_days: int = 5


@dataclass(frozen=True)
class Slicers:
    """User-selected report filters. `None` matches all values, and an empty selection matches none."""

    divisions: Sequence[str] | None = None
    product_lines: Sequence[str] | None = None
    channels: Sequence[str] | None = None
    departments: Sequence[str] | None = None
    expense_categories: Sequence[str] | None = None
    excluded_categories: Sequence[str] = ()
    fiscal_year: int | None = None
    fiscal_quarter: int | None = None
    first_month: date | None = None
    last_month: date | None = None

    def __post_init__(self) -> None:
        for slicer_field in fields(self):
            if isinstance(getattr(self, slicer_field.name), str):
                raise TypeError(f"{slicer_field.name} cannot be a single string")
        if (self.first_month is None) != (self.last_month is None):
            raise ValueError("a date range needs both first_month and last_month")
        if self.first_month and (self.fiscal_year or self.fiscal_quarter):
            raise ValueError("select either a date range or a fiscal period")
        if self.first_month and self.first_month > self.last_month:
            raise ValueError("the date range ends before it starts")

    @property
    def has_period(self) -> bool:
        return any(
            value is not None
            for value in (self.first_month, self.fiscal_year, self.fiscal_quarter)
        )

    @property
    def splits_divisions(self) -> bool:
        """Whether revenue is filtered below the division grain, where no plan exists."""
        return self.product_lines is not None or self.channels is not None

    @property
    def is_whole_company(self) -> bool:
        """Whether no filter other than the period is set, so revenue and expenses are comparable."""
        filters = (
            self.divisions,
            self.product_lines,
            self.channels,
            self.departments,
            self.expense_categories,
        )
        return (
            all(values is None for values in filters) and not self.excluded_categories
        )

    def within(self, outer: Slicers) -> Slicers:
        """Intersect these filters with `outer`, so a slicer can never expand a role's access.

        Use this selection's period if set, otherwise the period from `outer`.
        """
        return replace(
            self if self.has_period else outer,
            divisions=_intersect_filters(self.divisions, outer.divisions),
            product_lines=_intersect_filters(self.product_lines, outer.product_lines),
            channels=_intersect_filters(self.channels, outer.channels),
            departments=_intersect_filters(self.departments, outer.departments),
            expense_categories=_intersect_filters(
                self.expense_categories, outer.expense_categories
            ),
            excluded_categories=(*self.excluded_categories, *outer.excluded_categories),
        )

    def period(self, settings: Settings) -> Months:
        """Return the selected months (default: all). A quarter without a year uses the current fiscal year."""
        if not self.has_period:
            return ALL_MONTHS
        if self.first_month:
            return Months(
                self.first_month.replace(day=1), self.last_month.replace(day=1)
            )
        year = self.fiscal_year or settings.fiscal.year_of(settings.run_month)
        if self.fiscal_quarter is None:
            return settings.fiscal.year(year)
        return settings.fiscal.quarter(year, self.fiscal_quarter)


def _intersect_filters(
    first: Sequence[str] | None, second: Sequence[str] | None
) -> Sequence[str] | None:
    if first is None or second is None:
        return second if first is None else first
    return tuple(value for value in first if value in second)


@dataclass(frozen=True)
class Settings:
    """Configuration for a run. See settings.toml for a description of each value."""

    run_time: datetime = field(default_factory=utc_now)
    username: str | None = None
    role: str | None = None
    fiscal_year_end_month: int = 6
    close_day: int = 10
    base_currency: str = "USD"
    history_years: int = 2
    ledger_start: date | None = None
    reporting_schema: str | None = None
    stream_batch_bytes: int = 256 * 1024**3
    revenue_load_stops: Sequence[datetime] = ()
    opex_load_stops: Sequence[datetime] = ()
    thresholds: Thresholds = Thresholds()
    saved_slicers: Slicers = Slicers()

    def __post_init__(self) -> None:
        for timestamp in (
            self.run_time,
            *self.revenue_load_stops,
            *self.opex_load_stops,
        ):
            if not isinstance(timestamp, datetime) or timestamp.tzinfo:
                raise ValueError(
                    f"{timestamp} must be a date and time in UTC, written without a zone"
                )
        if not 1 <= self.close_day <= 28:
            raise ValueError(f"not every month has a day {self.close_day}")

    @classmethod
    def load(cls, path: str | None = None) -> Settings:
        """Load TOML settings from `path`, falling back to $CLOSEBOOK_SETTINGS and then the packaged file.

        Unknown keys raise an error.
        """
        path = path or os.environ.get(SETTINGS_ENV_VAR)
        settings_file = (
            Path(path) if path else resources.files("closebook") / "settings.toml"
        )
        values = tomllib.loads(
            settings_file.read_text(encoding="utf-8"), parse_float=Decimal
        )
        return cls(
            thresholds=Thresholds(**values.pop("thresholds", {})),
            saved_slicers=Slicers(**values.pop("saved_slicers", {})),
            **values,
        )

    @property
    def fiscal(self) -> FiscalCalendar:
        return FiscalCalendar(self.fiscal_year_end_month)

    @property
    def run_date(self) -> date:
        return self.run_time.date()

    @property
    def run_month(self) -> date:
        return self.run_date.replace(day=1)

    @property
    def report_month(self) -> date:
        """The last full month."""
        return add_months(self.run_month, -1)

    @property
    def open_month(self) -> date:
        """The earliest month that has not closed."""
        return (self.run_date - timedelta(days=self.close_day - 1)).replace(day=1)

    @property
    def history(self) -> Months:
        """The range over which reports gap-fill months without sales."""
        return Months(
            date(self.run_date.year - self.history_years, 1, 1), self.run_month
        )

    @property
    def ledger_months(self) -> Months:
        """The full months that the general ledger extract covers."""
        start_date = self.ledger_start or self.report_month.replace(month=1)
        return Months(start_date.replace(day=1), self.report_month)
