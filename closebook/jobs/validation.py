"""Validation jobs that run data quality checks, log the results and raise alerts."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.functions.calendar import timestamp_ntz_literal
from closebook.functions.frames import create_local_df, union_by_name
from closebook.plans import checks
from closebook.plans.ledger import reconcile_ledger
from closebook.plans.monitoring import with_profiles
from closebook.session import run_concurrently
from closebook.sources.folders import Location, materialize, resolve_output_folder
from closebook.sources.logs import (
    FINDINGS_LOG,
    LEDGER_LOG,
    VALIDATION_LOG,
    JobRun,
    log_alert,
)
from closebook.sources.schemas import REQUIRED_DIMENSIONS
from closebook.sources.warehouse import Source, Warehouse

logger = logging.getLogger(__name__)

# Row count reported for a check that raised an error.
CHECK_ERROR_SENTINEL = -1
# Fields to profile in each fact table. The checks share a single profiling scan.
CHECKED_FIELDS = {
    fact: (*fields, *REQUIRED_DIMENSIONS[fact])
    for fact, fields in checks.REQUIRED_FIELDS.items()
}


@dataclass(frozen=True)
class Check:
    """A data quality check with a log name, a display title and a query that returns failing rows."""

    name: str
    title: str
    query: Callable[[SparkSession, Source], DataFrame]

    def findings(self, warehouse: Warehouse) -> DataFrame:
        """Return the failing rows serialized as JSON, so that all checks share one output schema."""
        failed_df = self.query(warehouse.spark, warehouse)
        row_json = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
        return failed_df.select(
            F.lit(self.name).alias("check_name"), row_json.alias("finding")
        )

    def outcome(self, warehouse: Warehouse) -> tuple[int, str]:
        """Return the finding count and a description, or the error sentinel and message if the check raises."""
        try:
            count, example = (
                self.findings(warehouse).agg(F.count("*"), F.min("finding")).first()
            )
        except Exception as error:
            logger.exception("check %s could not run", self.name)
            return CHECK_ERROR_SENTINEL, str(error)
        return count, f"{count} issue(s) found: {example}" if count else "clean"


# Revenue checks that run after each refresh, with their established display titles.
POST_REFRESH_CHECKS = (
    Check(
        "loaded_today",
        "Row count deviation",
        partial(checks.check_loaded_today, facts=["fact_revenue"]),
    ),
    Check(
        "orphan_division",
        "Orphan keys: revenue -> division",
        partial(checks.check_orphan_keys, paths={"fact_revenue": ["dim_division"]}),
    ),
    Check(
        "orphan_product",
        "Orphan keys: revenue -> product",
        partial(checks.check_orphan_keys, paths={"fact_revenue": ["dim_product"]}),
    ),
    Check(
        "null_amounts",
        "Null revenue amounts",
        partial(
            checks.check_required_nulls, required={"fact_revenue": ["net_revenue"]}
        ),
    ),
    Check(
        "duplicates",
        "Duplicate transaction IDs",
        partial(checks.check_duplicate_transactions, count=5),
    ),
    Check(
        "freshness",
        "Refresh freshness (>{limits.stale_hours} hours stale)",
        partial(checks.check_load_freshness, facts=["fact_revenue"]),
    ),
)
# Checks in the validation suite, covering both fact tables.
WAREHOUSE_CHECKS = (
    Check("row_count", "Size of today's load", checks.check_row_count_deviation),
    Check("orphans", "Orphan keys", checks.check_orphan_keys),
    Check("nulls", "Nulls in required fields", checks.check_required_nulls),
    Check(
        "reconciliation",
        "Reported against raw revenue",
        checks.check_revenue_reconciliation,
    ),
    Check(
        "duplicates", "Repeated transaction ids", checks.check_duplicate_transactions
    ),
    Check("budget", "Months without a budget", checks.check_budget_completeness),
    Check("freshness", "Age of the last load", checks.check_load_freshness),
)


def with_revenue_counts(warehouse: Warehouse, folder: Location) -> Warehouse:
    """Return the warehouse with the revenue profile and duplicate IDs materialized for validation and refresh jobs.

    On failure, return the warehouse unchanged so that each job encounters and logs the error itself.
    """
    tasks = (
        partial(
            with_profiles,
            warehouse,
            {"fact_revenue": CHECKED_FIELDS["fact_revenue"]},
            folder,
        ),
        partial(materialize, checks.find_duplicate_transactions(warehouse), folder),
    )
    try:
        profiled, duplicates_df = run_concurrently(warehouse.spark, tasks)
    except Exception:
        logger.exception("the shared counts could not be made")
        return warehouse
    return profiled.with_marts(fact_revenue_repeats=duplicates_df)


def post_refresh_validation(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Run the six post-refresh revenue checks, log the results, and return one row per check.

    The fact table is scanned twice: once for duplicates and once for all other checks. If the shared scan fails,
    the checks run independently so that errors are isolated. A check that raises reports a row_count of -1.
    """
    warehouse = Warehouse.open(spark, source).company_wide()
    run = JobRun("post_refresh_validation", resolve_output_folder(spark, output_dir))
    settings = warehouse.settings
    with run.folder.scratch() as scratch:
        try:
            warehouse = with_profiles(
                warehouse, {"fact_revenue": CHECKED_FIELDS["fact_revenue"]}, scratch
            )
        except Exception:
            logger.exception("the shared pass could not run")
        outcomes = run_concurrently(
            spark, [partial(check.outcome, warehouse) for check in POST_REFRESH_CHECKS]
        )
    results = {
        check: (count == 0, count, detail)
        for check, (count, detail) in zip(POST_REFRESH_CHECKS, outcomes, strict=True)
    }
    VALIDATION_LOG.append(
        run,
        [(settings.run_time, check.name, *result) for check, result in results.items()],
    )
    _report_validation_results(
        run, warehouse, {check: passed for check, (passed, _, _) in results.items()}
    )
    rows = [
        (check_no, check.title.format(limits=settings.thresholds), *result)
        for check_no, (check, result) in enumerate(results.items(), start=1)
    ]
    return create_local_df(
        spark,
        rows,
        "check_no int, check_name string, passed boolean, row_count bigint, detail string",
    )


def validation_query_suite(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Run the seven warehouse checks together, log all failing rows, and return the finding count per check."""
    warehouse = Warehouse.open(spark, source)
    run = JobRun("validation_query_suite", resolve_output_folder(spark, output_dir))
    warehouse = warehouse.with_settings(
        run_time=run_time or warehouse.settings.run_time
    )
    with run.folder.scratch() as scratch:
        profiled = with_profiles(warehouse, CHECKED_FIELDS, scratch)
        findings_df = union_by_name(
            check.findings(profiled) for check in WAREHOUSE_CHECKS
        )
        logged_df = FINDINGS_LOG.append(
            run,
            findings_df.withColumn(
                "run_time", timestamp_ntz_literal(warehouse.settings.run_time)
            ),
        )
    counts = dict(logged_df.groupBy("check_name").count().collect())
    _report_validation_results(
        run, warehouse, {check: check.name not in counts for check in WAREHOUSE_CHECKS}
    )
    rows = [
        (check.name, counts.get(check.name, 0), check.name not in counts)
        for check in WAREHOUSE_CHECKS
    ]
    return create_local_df(
        spark, rows, "check_name string, findings bigint, passed boolean"
    )


def gl_monthly_reconciliation(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Reconcile reported revenue with the general ledger by division and month, and log out-of-tolerance rows."""
    warehouse = Warehouse.open(spark, source)
    run = JobRun("gl_monthly_reconciliation", resolve_output_folder(spark, output_dir))
    reconciliation_df = materialize(reconcile_ledger(warehouse))
    run_time = warehouse.settings.run_time
    failed_df = reconciliation_df.filter("NOT passed").withColumn(
        "run_time", timestamp_ntz_literal(run_time)
    )
    if count := LEDGER_LOG.append(run, failed_df).count():
        log_alert(run, run_time, f"{count} division month(s) differ from the ledger")
    return reconciliation_df


def _report_validation_results(
    run: JobRun, warehouse: Warehouse, results: dict[Check, bool]
) -> None:
    settings = warehouse.settings
    failed_titles = [
        check.title.format(limits=settings.thresholds)
        for check, passed in results.items()
        if not passed
    ]
    logger.info(
        "%s: %d of %d checks passed",
        run.job,
        len(results) - len(failed_titles),
        len(results),
    )
    if failed_titles:
        log_alert(run, settings.run_time, "failed checks: " + "; ".join(failed_titles))
