"""Streaming alerts for cost centers that are over budget."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.functions.amounts import sum_money_or_zero
from closebook.functions.measures import GREEN, budget_status, variance_columns
from closebook.jobs.expenses import EXPENSE_CELLS, upsert_expense_cells
from closebook.operators.merges import rebalance_for_write, filter_partitions
from closebook.operators.star import join_dimensions, reportable_expenses
from closebook.sources.store import Store
from closebook.sources.warehouse import Source, Warehouse
from closebook.streaming.sink import run_stream_to_store, resolve_stream_folder

BUDGET_ALERTS = "budget_alerts"


def stream_opex_budget_status(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain amber and red budget alerts by cost center and month as expense rows arrive or are reloaded.

    A reloaded row replaces its expense cell and can either raise or clear an alert. Each micro-batch is
    therefore upserted into the expense cells table, and alerts are recomputed for the affected months.
    """
    warehouse = Warehouse.open(spark, source)

    def process_batch(store: Store, batch_df: DataFrame) -> None:
        expenses_df = reportable_expenses(warehouse.with_frames(fact_opex=batch_df))
        affected_months = upsert_expense_cells(
            store,
            join_dimensions(warehouse, expenses_df, ["dim_cost_center"], "left_semi"),
        )
        cells_df = filter_partitions(
            store.read(EXPENSE_CELLS), "month", affected_months
        )
        totals_df = cells_df.groupBy("cost_center_id", "month").agg(
            sum_money_or_zero("actual_amount").alias("actual"),
            sum_money_or_zero("budget_amount").alias("budget"),
        )
        status_df = totals_df.withColumns(
            {
                "variance_pct": variance_columns()["variance_pct"],
                "status": budget_status(warehouse.settings.thresholds),
            }
        )
        alerts_df = status_df.filter(F.col("status") != GREEN)
        store.replace_partitions(
            BUDGET_ALERTS,
            rebalance_for_write(alerts_df, "month"),
            "month",
            affected_months,
        )

    root = resolve_stream_folder(spark, output_dir, BUDGET_ALERTS)
    return run_stream_to_store(
        warehouse.stream("fact_opex"), root, process_batch, interval
    ).read(BUDGET_ALERTS)
