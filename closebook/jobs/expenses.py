"""Incremental merges that apply monthly reloads and budget revisions to the stored expense tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.functions.amounts import MONEY_TYPE, sum_measures
from closebook.functions.frames import union_by_name
from closebook.operators.increments import iter_pending_loads
from closebook.operators.merges import merge_months
from closebook.operators.star import reportable_expenses
from closebook.operators.versions import (
    EXPENSE_CELL_KEYS,
    approved_plan_lines,
    latest_expense_cells,
)
from closebook.sources.store import Store
from closebook.sources.warehouse import Source, Warehouse

EXPENSE_CELLS = "expense_cells"
MONTHLY_EXPENSES = "monthly_expenses"


def upsert_expense_cells(store: Store, rows: DataFrame) -> list:
    """Upsert dated expense rows into the expense cells table and return the affected months.

    Existing and incoming rows are deduplicated together, so the upsert is idempotent and independent of load order.
    """
    updates_df = rows.select(
        *EXPENSE_CELL_KEYS, "actual_amount", "budget_amount", "_loaded_at"
    )
    return merge_months(store, EXPENSE_CELLS, updates_df, latest_expense_cells)


def opex_reload_merge(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Upsert one row per cost center, category and month, so reloading a month does not double-count actuals."""
    warehouse = Warehouse.open(spark, source)
    store = Store.open(spark, output_dir, "opex_reload")
    for load_df in iter_pending_loads(
        store, warehouse, "fact_opex", warehouse.settings.opex_load_stops
    ):
        upsert_expense_cells(
            store, reportable_expenses(warehouse.with_frames(fact_opex=load_df))
        )
        store.commit()
    return store.read(EXPENSE_CELLS)


def budget_reforecast_merge(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Merge approved budgets and expenses added since the last run into a monthly table.

    A reforecast overwrites budget_amount and leaves actuals unchanged. previous_budget retains the budget
    from the expense rows, so `action` always compares against that baseline and reruns are idempotent.
    Each key retains its latest plan line, so versions may arrive out of order. The history is never modified.
    """
    warehouse = Warehouse.open(spark, source)
    store = Store.open(spark, output_dir, "reforecast")
    expense_dfs = [
        reportable_expenses(warehouse.with_frames(fact_opex=load_df)).selectExpr(
            *EXPENSE_CELL_KEYS,
            "actual_amount",
            "budget_amount AS previous_budget",
            "'unchanged' AS action",
        )
        for load_df in iter_pending_loads(store, warehouse, "fact_opex")
    ]
    plan_dfs = [
        approved_plan_lines(
            warehouse.with_frames(budget_versions=load_df), "opex"
        ).selectExpr(
            *EXPENSE_CELL_KEYS, "struct(version_no, plan_line_id, amount) AS plan"
        )
        for load_df in iter_pending_loads(store, warehouse, "budget_versions")
    ]
    if expense_dfs or plan_dfs:
        merge_months(
            store,
            MONTHLY_EXPENSES,
            union_by_name(expense_dfs + plan_dfs),
            _apply_budgets,
        )
        store.commit()
    return store.read(MONTHLY_EXPENSES).drop("plan")


def _apply_budgets(rows: DataFrame) -> DataFrame:
    aggregated_df = rows.groupBy(*EXPENSE_CELL_KEYS).agg(
        *sum_measures(["actual_amount", "previous_budget"]),
        F.max("plan").alias("plan"),
        F.expr("count_if(action <> 'inserted') > 0 AS has_expenses"),
    )
    return aggregated_df.selectExpr(
        *EXPENSE_CELL_KEYS,
        "actual_amount",
        "previous_budget",
        f"CAST(coalesce(plan.amount, previous_budget) AS {MONEY_TYPE}) AS budget_amount",
        "plan.version_no",
        "plan",
        """CASE WHEN NOT has_expenses THEN 'inserted'
                WHEN plan IS NOT NULL AND plan.amount IS DISTINCT FROM previous_budget THEN 'updated'
                ELSE 'unchanged' END AS action""",
    )
