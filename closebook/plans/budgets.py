"""Actual spending compared with the budget version history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from closebook.functions.amounts import null_safe_subtract, sum_measures
from closebook.functions.frames import union_by_name
from closebook.operators.star import (
    expense_filters,
    aggregate_expenses,
    join_with_preaggregation,
    apply_filters,
)
from closebook.operators.versions import (
    EXPENSE_CELL_KEYS,
    approved_plan_lines,
    latest_plan,
    original_amount,
)
from closebook.sources.warehouse import Source, Warehouse


def original_vs_reforecast_budget(spark: SparkSession, source: Source) -> DataFrame:
    """Compare actuals with the original budget and the latest reforecast for each department and budgeted month.

    fact_opex stores a single budget that each reforecast overwrites, so both come from the version history.
    """
    warehouse = Warehouse.open(spark, source)
    keys = ["department", "month"]
    budget_cols = ["original_budget", "latest_budget"]
    lines = approved_plan_lines(warehouse.governed(), "opex", warehouse.period)
    cells = latest_plan(lines, EXPENSE_CELL_KEYS, original_budget=original_amount())
    cells = cells.withColumnRenamed("amount", "latest_budget")
    budgets = join_with_preaggregation(
        warehouse, cells, "dim_cost_center", "inner", EXPENSE_CELL_KEYS, budget_cols
    )
    budgets = apply_filters(budgets, expense_filters(warehouse.selection)).select(
        *keys, *budget_cols
    )
    combined = union_by_name([aggregate_expenses(warehouse, keys), budgets])
    monthly = combined.groupBy(*keys).agg(
        *sum_measures(["actual"], empty_as_zero=True), *sum_measures(budget_cols)
    )
    return monthly.filter("latest_budget IS NOT NULL").withColumns(
        {
            "variance_to_original": null_safe_subtract("actual", "original_budget"),
            "variance_to_latest": null_safe_subtract("actual", "latest_budget"),
            "reforecast_change": null_safe_subtract("latest_budget", "original_budget"),
        }
    )
