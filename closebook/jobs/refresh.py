"""The daily refresh job, and the morning import job that publishes the governed views as tables."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from closebook.functions.amounts import sum_money_or_zero
from closebook.functions.frames import create_local_df, union_by_name
from closebook.operators.marts import revenue_mart
from closebook.plans.checks import find_duplicate_transactions
from closebook.plans.monitoring import orphan_counts_by_path
from closebook.plans.views import REVENUE_GRAIN, VIEW_PREFIX, VIEWS
from closebook.session import run_concurrently
from closebook.settings import utc_now
from closebook.sources.folders import Location, resolve_output_folder
from closebook.sources.logs import REFRESH_LOG, JobRun, log_alert
from closebook.sources.store import Store
from closebook.sources.warehouse import Source, Warehouse

logger = logging.getLogger(__name__)

REFRESH_RESULT_SCHEMA = (
    "status string, rows_revenue bigint, rows_opex bigint, error_message string, validation_pass boolean, "
    "message string"
)
# The column summed for each view's control total.
CONTROL_COLUMNS = {
    "revenue_by_division": "net_revenue",
    "opex_variance": "actual_opex",
    "constant_currency_revenue": "net_revenue_local",
    "margin_bridge": "net_revenue",
}


def daily_refresh_run(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Count rows in the revenue and expense views, check revenue for orphan and duplicate keys, and log the run."""
    warehouse = Warehouse.open(spark, source).company_wide()

    def count_view_rows(view_name: str) -> int:
        return VIEWS[view_name](warehouse).count()

    result = _run_and_log_refresh(
        warehouse,
        JobRun("daily_refresh_run", resolve_output_folder(spark, output_dir)),
        revenue_rows=partial(count_view_rows, "revenue_by_division"),
        opex_rows=partial(count_view_rows, "opex_variance"),
    )
    return create_local_df(spark, [result], REFRESH_RESULT_SCHEMA)


def morning_import_run(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Materialize the four views, validate, publish them atomically, and return their row counts and control totals.

    A validation failure is logged and raises an alert but does not block the import, because flagged
    data is more useful than stale data. Readers see the previous tables until the new ones are published.
    Every run reads the live fact tables, so a rerun on the same input produces the same output.
    """
    warehouse = Warehouse.open(spark, source).company_wide()
    run = JobRun("morning_import_run", resolve_output_folder(spark, output_dir))
    store = Store(run.folder / "reporting")
    result = _run_and_log_refresh(
        warehouse,
        run,
        revenue_rows=partial(_build_revenue_tables, warehouse, store),
        opex_rows=partial(_build_expense_table, warehouse, store),
    )
    store.notes.update(
        run_time=warehouse.settings.run_time.isoformat(),
        validation_pass=result.validation_pass,
    )
    store.commit()
    control_totals = (
        _publish_view(store, name, warehouse.settings.reporting_schema).agg(
            F.lit(name).alias("view_name"),
            F.count("*").alias("row_count"),
            sum_money_or_zero(column).alias("total"),
        )
        for name, column in CONTROL_COLUMNS.items()
    )
    return union_by_name(control_totals).withColumn(
        "validation_pass", F.lit(store.notes["validation_pass"])
    )


def _run_and_log_refresh(
    warehouse: Warehouse,
    run: JobRun,
    revenue_rows: Callable[[], int],
    opex_rows: Callable[[], int],
) -> Row:
    """Run the view tasks and key integrity checks concurrently, and log the outcome even if a task raises."""

    def count_orphans() -> int:
        counts = orphan_counts_by_path(
            warehouse.spark, warehouse, {"fact_revenue": ["dim_division"]}
        )
        return counts.first().orphan_count

    def count_dups() -> int:
        return find_duplicate_transactions(warehouse).count()

    started_at = utc_now()
    try:
        revenue, opex, orphans, dups = run_concurrently(
            warehouse.spark, [revenue_rows, opex_rows, count_orphans, count_dups]
        )
    except Exception as error:
        REFRESH_LOG.append(
            run, [(started_at, utc_now(), "failed", None, None, str(error), False)]
        )
        log_alert(run, warehouse.settings.run_time, str(error))
        raise
    passed = not (orphans or dups)
    log_entry = {
        "status": "success" if passed else "failed",
        "rows_revenue": revenue,
        "rows_opex": opex,
        "error_message": (
            None if passed else f"orphan_keys={orphans}, duplicates={dups}"
        ),
        "validation_pass": passed,
    }
    REFRESH_LOG.append(run, [(started_at, utc_now(), *log_entry.values())])
    if not passed:
        log_alert(run, warehouse.settings.run_time, log_entry["error_message"])
    result = Row(
        **log_entry,
        message=f"{log_entry['status']}: revenue_rows={revenue}, opex_rows={opex}",
    )
    logger.info("refresh %s", result.message)
    return result


def _build_revenue_tables(warehouse: Warehouse, store: Store) -> int:
    """Materialize the three revenue views from a single scan of the fact table."""
    with store.root.scratch() as scratch:
        marts = warehouse.with_marts(
            fact_revenue=revenue_mart(
                warehouse, [*REVENUE_GRAIN, "currency_code"], scratch
            )
        )
        view_names = (name for name in VIEWS if name != "opex_variance")
        run_concurrently(
            warehouse.spark,
            [partial(store.replace, name, VIEWS[name](marts)) for name in view_names],
        )
    return store.read("revenue_by_division").count()


def _build_expense_table(warehouse: Warehouse, store: Store) -> int:
    store.replace("opex_variance", VIEWS["opex_variance"](warehouse))
    return store.read("opex_variance").count()


def _publish_view(store: Store, name: str, schema: str | None) -> DataFrame:
    """Register a committed table as a temporary view, and also as a catalog view if `schema` is set."""
    spark, table = store.root.spark, store.read(name)
    table.createOrReplaceTempView(VIEW_PREFIX + name)
    if schema:
        (table_uri,) = (Location(spark, path).uri() for path in store.folders(name))
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}`")
        spark.sql(
            f"CREATE OR REPLACE VIEW `{schema}`.{VIEW_PREFIX}{name} AS SELECT * FROM parquet.`{table_uri}`"
        )
    return table
