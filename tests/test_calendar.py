from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from closebook.functions.calendar import (
    FiscalCalendar,
    Months,
    add_months,
    truncate_to_hour,
    count_hour_boundaries,
    open_month,
)
from closebook.functions.frames import create_local_df
from closebook.jobs.tables import build_date_dimension, date_dimension_build
from tests.building import calendar
from tests.comparing import assert_same_rows, rows_of, values


def test_month_arithmetic_crosses_year_boundary():
    assert add_months(date(2027, 1, 31), -1) == date(2026, 12, 1)
    assert list(Months.ending(date(2027, 1, 9), 3)) == [
        date(2026, 11, 1),
        date(2026, 12, 1),
        date(2027, 1, 1),
    ]


@pytest.mark.parametrize(
    ("year_end", "month", "year", "quarter", "year_start"),
    [
        (6, date(2026, 6, 1), 2026, 4, date(2025, 7, 1)),
        (6, date(2026, 7, 1), 2027, 1, date(2026, 7, 1)),
        (12, date(2026, 11, 1), 2026, 4, date(2026, 1, 1)),
        (1, date(2026, 5, 1), 2027, 2, date(2026, 2, 1)),
    ],
)
def test_fiscal_year_is_labelled_by_end_year(
    year_end, month, year, quarter, year_start
):
    fiscal_calendar = FiscalCalendar(year_end)
    assert (fiscal_calendar.year_of(month), fiscal_calendar.quarter_of(month)) == (
        year,
        quarter,
    )
    assert fiscal_calendar.year_to_date(month) == Months(year_start, month)
    assert month in fiscal_calendar.quarter(year, quarter)


def test_date_dimension_matches_reference_calendar(spark):
    year_range_df = create_local_df(
        spark, [(2022, 2045)], "first_year int, last_year int"
    )
    expected = [tuple(day.values()) for day in calendar(2022, 2045)]
    assert_same_rows(
        rows_of(build_date_dimension(year_range_df, FiscalCalendar())), expected
    )


def test_date_dimension_supports_custom_fiscal_year_end(spark, warehouse_of, output):
    dates_df = date_dimension_build(
        spark, warehouse_of(), output, years=1, fiscal_year_end_month=3
    )
    year_boundary_df = dates_df.filter("date_key IN (20290331, 20290401)")
    assert dates_df.count() == 365
    assert values(
        year_boundary_df, "fiscal_year", "fiscal_quarter", "fiscal_month"
    ) == [(2029, 4, 12), (2030, 1, 1)]


def test_initial_date_dimension_spans_two_years_before_and_after_run_year(
    spark, warehouse_of
):
    dates_df = date_dimension_build(spark, warehouse_of(dim_date=[]))
    assert values(dates_df, "date_key") == [
        day["date_key"] for day in calendar(2024, 2028)
    ]


def test_timestamp_arithmetic_ignores_daylight_saving_time(spark):
    pairs = [
        (datetime(2026, 1, 1, 0, 59), datetime(2026, 1, 1, 1, 1)),
        (datetime(2026, 3, 8, 2, 30), datetime(2026, 3, 9, 2, 0)),
    ]
    timestamps_df = create_local_df(
        spark, pairs, "earlier timestamp_ntz, later timestamp_ntz"
    )
    result_df = timestamps_df.select(
        truncate_to_hour("earlier"),
        count_hour_boundaries(F.col("earlier"), F.col("later")),
    )
    assert rows_of(result_df) == [
        (datetime(2026, 1, 1), 1),
        (datetime(2026, 3, 8, 2), 24),
    ]


def test_month_closes_at_start_of_close_day(spark):
    loads_df = create_local_df(
        spark,
        [(datetime(2026, 12, 9, 23, 59),), (datetime(2026, 12, 10),)],
        "at timestamp_ntz",
    )
    assert rows_of(loads_df.select(open_month("at", 10))) == [
        (date(2026, 11, 1),),
        (date(2026, 12, 1),),
    ]
