"""Month ranges, fiscal periods, business days and timestamp arithmetic.

A month is represented by its first day. Timestamps are timezone-naive and are never converted to
timezone-aware types here, so results do not depend on the session time zone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
MONTH_ABBREVIATIONS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)

# Fixed-date US federal holidays, as (month, day).
FIXED_HOLIDAYS = ((1, 1), (6, 19), (7, 4), (11, 11), (12, 25))
# Floating US federal holidays, as (month, weekday, earliest possible day of the month).
FLOATING_HOLIDAYS = (
    (1, "Monday", 15),
    (2, "Monday", 15),
    (5, "Monday", 25),
    (9, "Monday", 1),
    (10, "Monday", 8),
    (11, "Thursday", 22),
)
# Maximum range length, in months, for which a date key filter includes an explicit IN list.
LISTED_MONTHS = 15


def add_months(month: date, count: int) -> date:
    year, month_index = divmod(month.year * 12 + month.month - 1 + count, 12)
    return date(year, month_index + 1, 1)


def parse_month(text: str) -> date:
    """Parse a YYYY-MM string into the first day of that month."""
    return datetime.strptime(text, "%Y-%m").date()


def date_literal(day: date) -> Column:
    return F.expr(f"DATE '{day.isoformat()}'")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'")


def _date_key_literal(month: date, day: int) -> str:
    return f"{month.year * 10000 + month.month * 100 + day}L"


@dataclass(frozen=True)
class Months:
    """A contiguous, inclusive range of months. Omitting a bound leaves that end unbounded."""

    first: date = date(1, 1, 1)
    last: date = date(9999, 12, 1)

    @classmethod
    def ending(cls, last: date, count: int = 1) -> Months:
        return cls(add_months(last, 1 - count), add_months(last, 0))

    def shifted(self, count: int) -> Months:
        return Months(add_months(self.first, count), add_months(self.last, count))

    def reaching_back(self, count: int) -> Months:
        return (
            self
            if self.first == ALL_MONTHS.first
            else Months(add_months(self.first, -count), self.last)
        )

    def through(self, last: date) -> Months:
        return Months(self.first, min(self.last, last))

    @property
    def count(self) -> int:
        return (
            (self.last.year - self.first.year) * 12
            + self.last.month
            - self.first.month
            + 1
        )

    def __iter__(self) -> Iterator[date]:
        return (add_months(self.first, offset) for offset in range(self.count))

    def contain(self, column: str = "month") -> Column:
        if self == ALL_MONTHS:
            return F.lit(True)
        return F.expr(f"{column} BETWEEN DATE '{self.first}' AND DATE '{self.last}'")

    def contain_day(self, column: str) -> Column:
        return F.expr(
            f"{column} BETWEEN DATE '{self.first}' AND last_day(DATE '{self.last}')"
        )

    def contain_date_key(self) -> Column:
        """Build a range filter on a fact table's YYYYMMDD date key that supports predicate pushdown.

        An outlier key such as 99991231 widens a row group's min/max statistics and defeats pruning. Short
        ranges therefore also get an IN list, which Parquet checks against the row group's dictionary.
        """
        if self == ALL_MONTHS:
            return F.lit(True)
        condition = f"date_key BETWEEN {_date_key_literal(self.first, 1)} AND {_date_key_literal(self.last, 31)}"
        if 0 < self.count <= LISTED_MONTHS:
            date_keys = (
                _date_key_literal(month, day) for month in self for day in range(1, 32)
            )
            condition += f" AND date_key IN ({', '.join(date_keys)})"
        return F.expr(condition)

    def as_array(self) -> Column:
        return F.expr(
            f"sequence(DATE '{self.first}', DATE '{self.last}', INTERVAL 1 MONTH)"
        )


ALL_MONTHS = Months()


@dataclass(frozen=True)
class FiscalCalendar:
    """A fiscal calendar whose years end in `year_end_month` and are labeled by the calendar year they end in."""

    year_end_month: int = 6

    def __post_init__(self) -> None:
        if not 1 <= self.year_end_month <= 12:
            raise ValueError(f"no such month: {self.year_end_month}")

    @property
    def _lead(self) -> int:
        return 12 - self.year_end_month

    def year_of(self, month: date) -> int:
        return add_months(month, self._lead).year

    def quarter_of(self, month: date) -> int:
        return (add_months(month, self._lead).month + 2) // 3

    def year(self, fiscal_year: int) -> Months:
        return Months.ending(date(fiscal_year, self.year_end_month, 1), 12)

    def quarter(self, fiscal_year: int, fiscal_quarter: int) -> Months:
        if not 1 <= fiscal_quarter <= 4:
            raise ValueError(f"no such quarter: {fiscal_quarter}")
        return Months.ending(
            add_months(self.year(fiscal_year).first, 3 * fiscal_quarter - 1), 3
        )

    def year_to_date(self, month: date) -> Months:
        return Months(self.year(self.year_of(month)).first, month)

    def quarter_to_date(self, month: date) -> Months:
        return Months(
            self.quarter(self.year_of(month), self.quarter_of(month)).first, month
        )

    def last_quarter_end(self, month: date) -> date:
        """Return the latest fiscal quarter-end month on or before `month`."""
        return add_months(month, -(add_months(month, self._lead).month % 3))

    def month_abbreviations(self) -> list[str]:
        """Return the month abbreviations in fiscal year order."""
        return [
            MONTH_ABBREVIATIONS[(self.year_end_month + offset) % 12]
            for offset in range(12)
        ]

    def quarter_end(self) -> Column:
        """Derive the quarter-end month from the fiscal_year and fiscal_quarter columns."""
        return F.expr(
            f"add_months(make_date(fiscal_year, 3 * fiscal_quarter, 1), {-self._lead})"
        )

    def columns(self, date_col: str) -> dict[str, Column]:
        """Derive fiscal_year, fiscal_quarter and fiscal_month from a date column."""
        shifted = F.add_months(date_col, self._lead)
        return {
            "fiscal_year": F.year(shifted),
            "fiscal_quarter": F.quarter(shifted),
            "fiscal_month": F.month(shifted),
        }


def truncate_to_month(date_col: Column | str) -> Column:
    return F.trunc(date_col, "month")


def to_month_index(month_col: str = "month") -> Column:
    """Return a sequential month index, so that window range frames can count calendar months."""
    return F.expr(f"year({month_col}) * 12 + month({month_col})")


def open_month(loaded_at_col: str, close_day: int) -> Column:
    """Return the earliest open month at load time. A month closes at the start of `close_day` of the next month."""
    return truncate_to_month(
        F.date_sub(F.col(loaded_at_col).cast("date"), close_day - 1)
    )


def truncate_to_hour(ts_col: str) -> Column:
    return F.expr(
        f"make_timestamp_ntz(year({ts_col}), month({ts_col}), day({ts_col}), hour({ts_col}), 0, 0)"
    )


def count_hour_boundaries(start: Column, end: Column) -> Column:
    """Count the hour boundaries crossed between two timestamps, e.g. 1 from 00:59 to 01:01."""
    days = F.datediff(end.cast("date"), start.cast("date")).cast("bigint")
    return days * 24 + F.hour(end) - F.hour(start)


def weekday_name(date_col: Column) -> Column:
    return F.lit(list(WEEKDAYS))[F.weekday(date_col)]


def is_business_day(date_col: Column) -> Column:
    """Check whether a date is a business day, excluding weekends and observed US federal holidays.

    A fixed holiday on a Saturday is observed the Friday before, and one on a Sunday the Monday after.
    """
    weekday = weekday_name(date_col)

    def is_fixed_holiday(candidate: Column) -> Column:
        return (F.month(candidate) * 100 + F.day(candidate)).isin(
            [month * 100 + day for month, day in FIXED_HOLIDAYS]
        )

    is_closed = (
        weekday.isin("Saturday", "Sunday")
        | is_fixed_holiday(date_col)
        | ((weekday == "Friday") & is_fixed_holiday(F.date_add(date_col, 1)))
        | ((weekday == "Monday") & is_fixed_holiday(F.date_sub(date_col, 1)))
    )
    for month, day_name, min_day in FLOATING_HOLIDAYS:
        is_closed |= (
            (F.month(date_col) == month)
            & (weekday == day_name)
            & F.day(date_col).between(min_day, min_day + 6)
        )
    return ~is_closed
