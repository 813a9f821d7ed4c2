"""Monetary arithmetic. Sums use exact decimals; only ratios use doubles."""

from __future__ import annotations

from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(25,2)"
COUNT_MEASURES = frozenset({"units_sold", "prior_units_sold", "line_count"})

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def cast_money(amount: ColumnOrName) -> Column:
    return to_column(amount).cast(MONEY_TYPE)


def coalesce_zero(amount: ColumnOrName) -> Column:
    return F.coalesce(amount, F.lit(0))


def sum_money(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Sum a monetary column over the rows matching `where`. Returns null if there are no non-null values."""
    return F.sum(amount if where is None else F.when(where, to_column(amount))).cast(
        MONEY_TYPE
    )


def sum_money_or_zero(amount: ColumnOrName, where: Column | None = None) -> Column:
    return cast_money(coalesce_zero(sum_money(amount, where)))


def sum_measures(measures: Iterable[str], empty_as_zero: bool = False) -> list[Column]:
    """Build a sum for each measure, aliased to its name. Counts are cast to bigint and the rest to `MONEY_TYPE`."""
    template = "coalesce(sum({0}), 0)" if empty_as_zero else "sum({0})"
    return [
        F.expr(
            f"CAST({template.format(name)} AS {'bigint' if name in COUNT_MEASURES else MONEY_TYPE}) AS {name}"
        )
        for name in measures
    ]


def null_safe_subtract(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Subtract `right` from `left`, treating nulls as zero."""
    return cast_money(coalesce_zero(left) - coalesce_zero(right))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null if either operand is null or the denominator is zero."""
    return F.try_divide(
        to_column(numerator).cast("double"), to_column(denominator).cast("double")
    )


def divide_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning zero if the denominator is zero and otherwise propagating nulls."""
    return F.when(to_column(denominator) == 0, 0.0).otherwise(
        safe_divide(numerator, denominator)
    )


def sortable_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return a monetary ratio as a sort key. Dividing whole cents gives equal ratios the same double, preserving ties."""
    return safe_divide(to_column(numerator) * 100, to_column(denominator) * 100)


def ratio_exceeds(
    numerator: ColumnOrName, denominator: ColumnOrName, threshold: Decimal
) -> Column:
    """Check whether the ratio strictly exceeds `threshold` using decimal arithmetic. False if it is undefined."""
    numerator = to_column(numerator)
    denominator = to_column(denominator)
    bound = denominator * F.lit(threshold)
    return F.coalesce(
        F.when(denominator > 0, numerator > bound).when(
            denominator < 0, numerator < bound
        ),
        F.lit(False),
    )


def deviation_exceeds(
    value: ColumnOrName, expected: ColumnOrName, threshold: Decimal
) -> Column:
    """Check whether the absolute relative deviation of `value` from `expected` strictly exceeds `threshold`."""
    return F.abs(to_column(value) - to_column(expected)) > F.abs(expected) * F.lit(
        threshold
    )
