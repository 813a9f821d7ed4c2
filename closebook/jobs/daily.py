"""End-to-end daily pipeline, from landed files to published views."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.jobs.loads import QUARANTINE, UPSERTS
from closebook.jobs.refresh import morning_import_run
from closebook.jobs.validation import post_refresh_validation, with_revenue_counts
from closebook.session import run_concurrently
from closebook.sources.folders import Location, resolve_output_folder
from closebook.sources.warehouse import Source, Warehouse


def landed_files_to_reports_run(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Upsert the three feeds into stored fact tables, validate them, and publish the four views.

    An incoming expense line replaces the rows with the same cost center, category and month. Each step is
    incremental and commits independently, so an interrupted run can be restarted. Returns the import's
    control rows, with counts of failed checks and quarantined lines.
    """
    warehouse = Warehouse.open(spark, source).company_wide()
    folder = str(resolve_output_folder(spark, output_dir))
    with Location(spark, folder).scratch() as temp_dir:
        merged_dfs = run_concurrently(
            spark,
            [partial(upsert.merge, warehouse, folder, temp_dir) for upsert in UPSERTS],
        )
        fact_tables = {
            upsert.feed.table: df.drop("action")
            for upsert, df in zip(UPSERTS, merged_dfs, strict=True)
        }
        updated_warehouse = with_revenue_counts(
            warehouse.with_frames(**fact_tables), temp_dir
        )
        failed_count = (
            post_refresh_validation(spark, updated_warehouse, folder)
            .filter("NOT passed")
            .count()
        )
        quarantined_count = sum(
            upsert.store(spark, folder).read(QUARANTINE).count() for upsert in UPSERTS
        )
        metrics = {
            "failed_checks": F.lit(failed_count),
            "quarantined_lines": F.lit(quarantined_count).cast("bigint"),
        }
        return morning_import_run(spark, updated_warehouse, folder).withColumns(metrics)
