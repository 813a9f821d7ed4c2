"""Deduplicate versioned records to one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.functions.calendar import ALL_MONTHS, Months
from closebook.operators.star import join_dimensions, apply_filters, revenue_filters
from closebook.settings import Slicers
from closebook.sources.warehouse import Warehouse

EXPENSE_CELL_KEYS = ("cost_center_id", "expense_category", "month")


def deduplicate_by_max(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return one row per key, with the `order` columns of the row that sorts highest by them. Nulls sort lowest.

    Additional `aggregates` are computed over all rows of the key. This uses an aggregation instead of
    a window, so each task emits one row per key regardless of the number of duplicates.
    """
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    deduplicated = rows.groupBy(*keys).agg(
        F.max(F.struct(*order)).alias("winner"), *agg_exprs
    )
    return deduplicated.select(*keys, "winner.*", *aggregates)


def latest_expense_cells(rows: DataFrame) -> DataFrame:
    """Return the latest loaded row per cost center, category and month, breaking ties by the largest amounts."""
    cells = deduplicate_by_max(
        rows, EXPENSE_CELL_KEYS, ["_loaded_at", "actual_amount", "budget_amount"]
    )
    return cells.select(
        *EXPENSE_CELL_KEYS, "actual_amount", "budget_amount", "_loaded_at"
    )


def approved_plan_lines(
    warehouse: Warehouse, plan_kind: str, months: Months = ALL_MONTHS
) -> DataFrame:
    """Return all versions of the approved 'opex' or 'revenue' plan lines that have an amount and match dim_date."""
    is_approved = F.expr("approved_at IS NOT NULL AND amount IS NOT NULL")
    lines = warehouse.table("budget_versions").filter(
        (F.col("plan_kind") == plan_kind) & is_approved
    )
    return join_dimensions(
        warehouse, lines.filter(months.contain_date_key()), ["dim_date"]
    )


def latest_plan(
    lines: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the highest version_no and its amount for each key, breaking ties by the highest plan_line_id."""
    return deduplicate_by_max(
        lines, keys, ["version_no", "plan_line_id", "amount"], **aggregates
    ).drop("plan_line_id")


def revenue_plan(warehouse: Warehouse, months: Months) -> DataFrame:
    """Return the division and amount of each allocation in the latest approved revenue plan.

    Several cost centers each plan part of a division's revenue, with independent versions. Plans have
    no product line or channel, so the result is empty when either slicer is set.
    """
    divisions = (
        [] if warehouse.selection.splits_divisions else warehouse.selection.divisions
    )
    lines = join_dimensions(
        warehouse,
        approved_plan_lines(warehouse.governed(), "revenue", months),
        ["dim_division"],
    )
    lines = apply_filters(lines, revenue_filters(Slicers(divisions=divisions)))
    return latest_plan(
        lines, ["cost_center_id", "division_id", "division", "month"]
    ).select("division", "amount")


def original_amount() -> Column:
    """Return an aggregate expression for the lowest plan version's amount, breaking ties by the highest plan_line_id."""
    return F.expr(
        "max(struct(-CAST(version_no AS bigint), plan_line_id, amount)).amount"
    )
