"""Governed star schema aggregation: fact table filters and required dimension joins.

Every report builds on this module so that metrics are defined consistently. A fact table is scanned once,
joined to its dimensions and aggregated before the first shuffle; downstream steps use those aggregates.
"""

from __future__ import annotations

import operator
from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.functions.amounts import sum_measures
from closebook.functions.calendar import ALL_MONTHS, Months
from closebook.functions.measures import EXPENSE_MEASURES, REVENUE_MEASURES
from closebook.operators.joins import is_broadcastable, lookup_join
from closebook.settings import Slicers
from closebook.sources.schemas import GROWING_DIMENSIONS, SCHEMAS, get_primary_key
from closebook.sources.warehouse import Warehouse

# Computed columns added to a dimension on read.
DERIVED_COLUMNS = {
    "dim_date": ("trunc(calendar_date, 'month') AS month",),
    "dim_cost_center": ("cost_center_name AS cost_center",),
}


def read_dimension(warehouse: Warehouse, dimension: str) -> DataFrame:
    """Read a dimension and add the match flag `in_<dimension>`, which is null for unmatched rows after a left join."""
    return warehouse.table(dimension).selectExpr(
        "*", *DERIVED_COLUMNS.get(dimension, ()), f"true AS in_{dimension}"
    )


def join_dimensions(
    warehouse: Warehouse, df: DataFrame, dimensions: Iterable[str], how: str = "inner"
) -> DataFrame:
    for name in dimensions:
        df = lookup_join(
            df,
            read_dimension(warehouse, name),
            [get_primary_key(name)],
            how,
            grows=name in GROWING_DIMENSIONS,
        )
    return df


def external_revenue(
    warehouse: Warehouse, months: Months | Sequence[Months] = ALL_MONTHS
) -> DataFrame:
    """Return invoice lines with their measures, excluding those whose intercompany or test flag is true or null."""
    date_filter = reduce(
        operator.or_,
        (month_range.contain_date_key() for month_range in _as_month_ranges(months)),
    )
    df = warehouse.table("fact_revenue").filter(
        F.expr("NOT is_intercompany AND NOT is_test_data") & date_filter
    )
    return _with_measures(df, REVENUE_MEASURES)


def reportable_revenue(
    warehouse: Warehouse, months: Months | Sequence[Months] = ALL_MONTHS
) -> DataFrame:
    """Return the `external_revenue` lines that match dim_date."""
    return join_dimensions(warehouse, external_revenue(warehouse, months), ["dim_date"])


def reportable_expenses(warehouse: Warehouse, months: Months = ALL_MONTHS) -> DataFrame:
    """Return expense rows that match dim_date, with their measures, excluding those whose test flag is true or null."""
    df = warehouse.table("fact_opex").filter(
        F.expr("NOT is_test_data") & months.contain_date_key()
    )
    return join_dimensions(
        warehouse, _with_measures(df, EXPENSE_MEASURES), ["dim_date"]
    )


def revenue_lines(
    warehouse: Warehouse,
    months: Months | Sequence[Months] | None = None,
    matching: Sequence[str] = ("dim_product",),
    attributes: Collection[str] = (),
) -> DataFrame:
    """Return the reportable lines that pass the slicers and match dim_division and the `matching` dimensions.

    `months` defaults to the selected period. `attributes` are additional dimension columns to look up;
    they are null where the line's foreign key has no match.
    """
    filters = revenue_filters(warehouse.selection)
    required_cols = {*attributes, *filters}
    join_types = dict.fromkeys(["dim_division", *matching], "inner")
    for name in ("dim_product", "dim_currency", "dim_customer"):
        if _get_attribute_columns(name) & required_cols:
            join_types.setdefault(name, "left")
    lines = reportable_revenue(warehouse.governed(), months or warehouse.period)
    # The customer join may shuffle. Run it last if filters reduce the row count, otherwise first while rows are narrow.
    for name in sorted(
        join_types, key=lambda name: name == "dim_customer", reverse=not filters
    ):
        lines = join_dimensions(warehouse, lines, [name], join_types[name])
        lines = apply_filters(
            lines,
            {
                column: predicate
                for column, predicate in filters.items()
                if column in SCHEMAS[name]
            },
        )
    return lines


def aggregate_revenue(
    warehouse: Warehouse,
    keys: Sequence[str],
    measures: Collection[str] = ("net_revenue",),
    months: Months | Sequence[Months] | None = None,
    matching: Sequence[str] = ("dim_product",),
    empty_as_zero: bool = False,
) -> DataFrame:
    """Sum the measures of `revenue_lines`, grouped by any fact or dimension columns."""
    months = months or warehouse.period
    filters = revenue_filters(warehouse.selection)
    required_cols = {*keys, *filters}
    mart = warehouse.marts.get("fact_revenue")
    if mart is not None and required_cols <= set(mart.columns):
        month_filter = reduce(
            operator.or_,
            (month_range.contain() for month_range in _as_month_ranges(months)),
        )
        df = mart.filter(
            reduce(
                operator.and_, (F.col(f"in_{name}") for name in matching), month_filter
            )
        )
    else:
        customer_cols = required_cols & _get_attribute_columns("dim_customer")
        df = revenue_lines(
            warehouse.unsliced(), months, matching, required_cols - customer_cols
        )
        if customer_cols:
            df = join_with_preaggregation(
                warehouse, df, "dim_customer", "left", required_cols, measures
            )
    return (
        apply_filters(df, filters)
        .groupBy(*keys)
        .agg(*sum_measures(measures, empty_as_zero))
    )


def aggregate_expenses(
    warehouse: Warehouse,
    keys: Sequence[str],
    months: Months | None = None,
    empty_as_zero: bool = False,
) -> DataFrame:
    """Sum `actual` and `budget` for the reportable expenses that pass the slicers and match dim_cost_center.

    Expenses are not scoped by division, so revenue slicers and the division head role do not filter them.
    """
    months = months or warehouse.period
    filters = expense_filters(warehouse.selection)
    required_cols = {*keys, *filters}
    mart = warehouse.marts.get("fact_opex")
    if mart is not None and required_cols <= set(mart.columns):
        df = mart.filter(months.contain())
    else:
        df = reportable_expenses(warehouse.governed(), months)
        df = join_with_preaggregation(
            warehouse, df, "dim_cost_center", "inner", required_cols, EXPENSE_MEASURES
        )
    return (
        apply_filters(df, filters)
        .groupBy(*keys)
        .agg(*sum_measures(EXPENSE_MEASURES, empty_as_zero))
    )


def join_with_preaggregation(
    warehouse: Warehouse,
    df: DataFrame,
    dimension: str,
    how: str,
    keys: Collection[str],
    measures: Collection[str],
) -> DataFrame:
    """Join a dimension that grows with the fact table to rows that will be aggregated by `keys`.

    If the dimension is too large to broadcast, the rows are pre-aggregated by the join key. This reduces
    the shuffle and avoids skew from large customers or cost centers.
    """
    dim_df = read_dimension(warehouse, dimension)
    join_key = get_primary_key(dimension)
    if is_broadcastable(dim_df):
        return df.join(F.broadcast(dim_df), join_key, how)
    group_cols = [
        column for column in df.columns if column == join_key or column in keys
    ]
    return (
        df.groupBy(*group_cols).agg(*sum_measures(measures)).join(dim_df, join_key, how)
    )


def revenue_filters(slicers: Slicers) -> dict[str, Column]:
    """Return the slicer predicates for invoice lines, keyed by the column each one filters."""
    return _build_isin_filters(
        division=slicers.divisions,
        product_line=slicers.product_lines,
        channel=slicers.channels,
    )


def expense_filters(slicers: Slicers) -> dict[str, Column]:
    """Return the slicer predicates for expenses, keyed by column. Excluding a category keeps rows with a null category."""
    filters = _build_isin_filters(
        department=slicers.departments, expense_category=slicers.expense_categories
    )
    if slicers.excluded_categories:
        is_excluded = (
            F.col("expense_category")
            .isin(list(slicers.excluded_categories))
            .eqNullSafe(True)
        )
        filters["expense_category"] = ~is_excluded & filters.get(
            "expense_category", True
        )
    return filters


def apply_filters(df: DataFrame, filters: Mapping[str, Column]) -> DataFrame:
    return df.filter(reduce(operator.and_, filters.values())) if filters else df


def _build_isin_filters(**allowed_values: Sequence[str] | None) -> dict[str, Column]:
    return {
        name: F.col(name).isin(list(values))
        for name, values in allowed_values.items()
        if values is not None
    }


def _with_measures(df: DataFrame, measures: dict[str, str]) -> DataFrame:
    return df.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in measures.items() if name != expr)
    )


def _get_attribute_columns(dimension: str) -> set[str]:
    return {*SCHEMAS[dimension], f"in_{dimension}"} - {get_primary_key(dimension)}


def _as_month_ranges(months: Months | Sequence[Months]) -> Sequence[Months]:
    return [months] if isinstance(months, Months) else months
