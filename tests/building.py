"""Builders for small test warehouses. All names and amounts are synthetic."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from functools import cache
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pandas.tseries.holiday import USFederalHolidayCalendar

from closebook.sources.schemas import SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(15,2)": pa.decimal128(15, 2),
    "decimal(12,6)": pa.decimal128(12, 6),
}
RUN_TIME = datetime(2026, 12, 9, 6)
TODAY_LOAD_TIME = datetime(2026, 12, 9, 4)
_id_counter = count(1)


def make_rows(table: str, *values: Sequence) -> list[dict]:
    return [dict(zip(SCHEMAS[table], row, strict=True)) for row in values]


CLEAN_DIMENSIONS = {
    "dim_division": make_rows(
        "dim_division",
        ("D1", "North", "Coast", "Retail"),
        ("D2", "South", "Inland", "Retail"),
    ),
    "dim_product": make_rows(
        "dim_product",
        ("P1", "Small pack", "Tablets", "Pain"),
        ("P2", "Large pack", "Tablets", "Pain"),
        ("P3", "Bottle", "Syrups", "Cough"),
    ),
    "dim_customer": make_rows(
        "dim_customer",
        ("C1", "Clinic", "direct", "East"),
        ("C2", "Chemist", "retail", "West"),
    ),
    "dim_cost_center": make_rows(
        "dim_cost_center",
        ("K1", "Lab", "Research", "R&D", None),
        ("K2", "Desk", "Sales", "SG&A", None),
    ),
    "dim_currency": make_rows(
        "dim_currency", ("U", "USD", "Dollar"), ("E", "EUR", "Euro")
    ),
}


def line(
    date_key: int | None = 20261105, gross_amount: float | None = 100, **overrides
) -> dict:
    """Build a reportable invoice line with a unique transaction ID."""
    defaults = (
        f"T{next(_id_counter)}",
        "D1",
        "P1",
        "C1",
        "U",
        date_key,
        gross_amount,
        0,
        0,
        0,
        1,
        False,
        False,
        TODAY_LOAD_TIME,
    )
    return make_rows("fact_revenue", defaults)[0] | overrides


def expense(
    date_key: int = 20261101,
    actual: float | None = 100,
    budget: float | None = 100,
    **overrides,
) -> dict:
    return (
        make_rows(
            "fact_opex",
            ("K1", date_key, "Payroll", actual, budget, False, TODAY_LOAD_TIME),
        )[0]
        | overrides
    )


def plan_line(
    date_key: int = 20261101,
    amount: float | None = 100,
    version_no: int = 1,
    **overrides,
) -> dict:
    defaults = (
        next(_id_counter),
        "opex",
        "K1",
        "Payroll",
        None,
        date_key,
        version_no,
        amount,
        TODAY_LOAD_TIME,
    )
    return make_rows("budget_versions", defaults)[0] | overrides


def posting(
    transaction_id: str | None, day: date, amount: float | None = 100, **overrides
) -> dict:
    return (
        make_rows(
            "gl_extract",
            (next(_id_counter), transaction_id, day, "D1", "U", "sales", amount, None),
        )[0]
        | overrides
    )


def quote(day: date, rate: float | None, pair: str = "EUR/USD") -> dict:
    return make_rows("fact_fx_rates", (pair, day, rate))[0]


def make_landed_file(
    feed: str, lines: Sequence[str], received_at: datetime = datetime(2026, 12, 10)
) -> list[dict]:
    """Build the landing rows for a new file: a header followed by `lines`."""
    file_name = f"{feed}_{next(_id_counter)}.csv"
    numbered_lines = enumerate(["header", *lines], start=1)
    return make_rows(
        "landing_lines",
        *(
            (next(_id_counter), feed, file_name, line_no, text, received_at)
            for line_no, text in numbered_lines
        ),
    )


def make_clean_facts() -> dict[str, list[dict]]:
    """Build facts that pass every check: two equal-sized loads and a budget for every month since the start of fiscal 2026."""
    load_times = {"K1": TODAY_LOAD_TIME - timedelta(days=1), "K2": TODAY_LOAD_TIME}
    month_keys = [
        year * 10000 + month * 100 + 1
        for year in (2025, 2026)
        for month in range(1, 13)
    ]
    return {
        "fact_revenue": [
            line(_loaded_at=loaded_at) for loaded_at in load_times.values()
        ],
        "fact_opex": [
            expense(
                date_key, cost_center_id=cost_center, _loaded_at=load_times[cost_center]
            )
            for cost_center in load_times
            for date_key in month_keys
        ],
    }


@cache
def calendar(first_year: int = 2024, last_year: int = 2028) -> list[dict]:
    """Build the date dimension independently of closebook, using the pandas US federal holiday calendar."""
    start_date = date(first_year, 1, 1)
    end_date = date(last_year, 12, 31)
    holidays = set(
        USFederalHolidayCalendar()
        .holidays(start_date, end_date + timedelta(days=7))
        .date
    )

    def make_date_row(day: date) -> tuple:
        fiscal_month = (day.month + 5) % 12 + 1
        fiscal_fields = (
            day.year + (day.month > 6),
            (fiscal_month + 2) // 3,
            fiscal_month,
        )
        is_business_day = day.weekday() < 5 and day not in holidays
        return (
            int(f"{day:%Y%m%d}"),
            day,
            *fiscal_fields,
            day.month,
            (day.month + 2) // 3,
            f"{day:%A}",
            is_business_day,
        )

    return make_rows(
        "dim_date",
        *(
            make_date_row(start_date + timedelta(days=n))
            for n in range((end_date - start_date).days + 1)
        ),
    )


def append_parquet_file(
    folder: Path | str, table: str, rows: Sequence[Mapping]
) -> None:
    """Atomically add a Parquet file to a table's directory, as a real load does."""
    assert all(row.keys() == SCHEMAS[table].keys() for row in rows)
    columns = {}
    for name, data_type in SCHEMAS[table].items():
        values = [row[name] for row in rows]
        if data_type.startswith("decimal"):
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
        columns[name] = pa.array(values, ARROW_TYPES[data_type])
    path = Path(folder) / f"{table}.parquet"
    path.mkdir(exist_ok=True)
    pq.write_table(pa.table(columns), path / "_arriving")
    (path / "_arriving").rename(path / f"part-{next(_id_counter)}.parquet")


def write_tables(folder: Path, tables: Mapping[str, Sequence[Mapping]]) -> Path:
    """Write a full warehouse with up to three files per table. Omitted tables are empty, except for `dim_date`."""
    tables = {"dim_date": calendar(), **tables}
    for table in SCHEMAS:
        rows = tables.get(table, [])
        num_files = 3 if len(rows) > 100 else 1
        for part in range(num_files):
            append_parquet_file(folder, table, rows[part::num_files])
    return folder
