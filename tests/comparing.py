"""Comparing a query's result with what DuckDB makes of its SQL definition."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from decimal import Decimal
from functools import partial
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from closebook.definitions import load_sql_definition
from closebook.session import run_concurrently
from closebook.sources.schemas import SCHEMAS


def connect_duckdb(folder: Path) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(folder) / f"{table}.parquet"
        connection.read_parquet(
            f"{path}/*.parquet" if path.is_dir() else str(path)
        ).create_view(table)
    return connection


def rows_of(frame: DataFrame) -> list[tuple]:
    return list(
        zip(*(column.to_pylist() for column in frame.toArrow().columns), strict=True)
    )


def values(frame: DataFrame, *columns: str) -> list:
    """Some columns of a result in sorted order, with money as floats so that they are short to write down."""
    rows = [
        tuple(float(v) if isinstance(v, Decimal) else v for v in row)
        for row in rows_of(frame.select(*columns))
    ]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return rows if len(columns) > 1 else [value for (value,) in rows]


def assert_same_result(actual: DataFrame, expected: DataFrame) -> None:
    assert actual.dtypes == expected.dtypes
    assert_same_rows(
        *run_concurrently(
            actual.sparkSession, [partial(rows_of, actual), partial(rows_of, expected)]
        )
    )


def assert_same_rows(actual: Sequence[Sequence], expected: Sequence[Sequence]) -> None:
    """The same rows in any order. Doubles may differ by rounding; everything else, money included, is exact."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    ):
        assert all(
            _values_equal(*values) for values in zip(got, wanted, strict=True)
        ), f"{got} instead of {wanted}"


def assert_matches_sql(frame: DataFrame, folder: Path, statement: str) -> None:
    with connect_duckdb(folder) as connection:
        expected = connection.sql(statement)
        assert frame.columns == expected.columns
        assert_same_rows(rows_of(frame), expected.fetchall())


def assert_matches_definition(frame: DataFrame, query: Callable, folder: Path) -> None:
    assert_matches_sql(frame, folder, load_sql_definition(query))


def check_queries_concurrently(
    spark: SparkSession, queries: Iterable[Callable], check: Callable[[Callable], None]
) -> None:
    """Check many queries side by side, since one on small tables leaves most cores idle."""

    def named(query: Callable) -> None:
        try:
            check(query)
        except BaseException as error:
            error.add_note(f"in {query.__name__}")
            raise

    run_concurrently(spark, [partial(named, query) for query in queries])


def count_stored_rows(folder: str) -> int:
    """The rows in all Parquet files below a folder."""
    return sum(
        pq.read_metadata(path).num_rows for path in Path(folder).rglob("part-*.parquet")
    )


def _values_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return type(got) is type(wanted) and got == wanted


def _sort_key(row: Sequence) -> list:
    """Exact columns decide before doubles do, so that rounding cannot change the order."""
    exact = [
        (0, 0) if value is None or isinstance(value, float) else (1, value)
        for value in row
    ]
    return [exact, [value if isinstance(value, float) else -math.inf for value in row]]
