"""Validation log queries: the latest result and recent failure count for each check."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebook.functions.calendar import count_hour_boundaries
from closebook.functions.frames import create_local_df, union_by_name
from closebook.functions.measures import HAS_NULL_AMOUNT
from closebook.jobs.validation import POST_REFRESH_CHECKS, post_refresh_validation
from closebook.operators.star import join_dimensions
from closebook.operators.versions import deduplicate_by_max
from closebook.plans.monitoring import MONITORED_DAYS
from closebook.sources.folders import Location, resolve_output_folder
from closebook.sources.logs import VALIDATION_LOG, JobRun
from closebook.sources.warehouse import Source, Warehouse

# The `detail` value of log entries backfilled for days on which the checks did not run.
REPLAYED = "replayed"


def check_results(spark: SparkSession, source: Source, folder: Location) -> DataFrame:
    """Return each check's latest status and detail for the run date, running validation first if none is logged."""
    warehouse = Warehouse.open(spark, source)
    run_date_filter = f"CAST(run_time AS date) = DATE '{warehouse.settings.run_date}' AND detail <> '{REPLAYED}'"
    if VALIDATION_LOG.read(folder).filter(run_date_filter).isEmpty():
        post_refresh_validation(spark, warehouse, str(folder))
    log_df = VALIDATION_LOG.read(folder).filter(run_date_filter)
    latest_df = deduplicate_by_max(
        log_df, ["check_name"], ["run_time", "run_id", "passed", "detail"]
    )
    return latest_df.selectExpr(
        "check_name", "if(passed, 'pass', 'fail') AS status", "detail", "run_time"
    )


def latest_validation_results(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    days: int = MONITORED_DAYS,
) -> DataFrame:
    """Return each post-refresh check's latest status and failure count over the lookback window.

    Days missing from the validation log are first backfilled by replaying the checks as of that day.
    """
    warehouse = Warehouse.open(spark, source).company_wide()
    run = JobRun("latest_validation_results", resolve_output_folder(spark, output_dir))
    run_times = [
        warehouse.settings.run_time - timedelta(days=offset)
        for offset in reversed(range(days))
    ]
    run_date = F.col("run_time").cast("date")
    is_recent = run_date.between(run_times[0].date(), run_times[-1].date())
    logged_dates = {
        day
        for (day,) in VALIDATION_LOG.read(run.folder)
        .filter(is_recent)
        .select(run_date)
        .distinct()
        .collect()
    }
    if missing_run_times := [
        run_time for run_time in run_times if run_time.date() not in logged_dates
    ]:
        VALIDATION_LOG.append(run, replay_validation_runs(warehouse, missing_run_times))
    recent_df = VALIDATION_LOG.read(run.folder).filter(is_recent)
    # If a run was retried, use its latest attempt.
    runs_df = recent_df.groupBy("check_name", "run_time").agg(
        F.max_by("passed", "run_id").alias("passed")
    )
    return runs_df.groupBy("check_name").agg(
        F.expr("if(max_by(passed, run_time), 'pass', 'fail') AS status"),
        F.expr("count_if(NOT passed) AS failed_runs"),
        F.max(F.when(~F.col("passed"), run_date)).alias("last_failed"),
    )


def replay_validation_runs(
    warehouse: Warehouse, run_times: list[datetime]
) -> DataFrame:
    """Reconstruct the post-refresh validation log entries as of each of `run_times`, which must be ascending.

    Each run covers all rows loaded up to its run time, so violations are cumulative. To avoid scanning the fact
    table once per run, each row is assigned to the first run that covers it and the totals are carried forward.
    """
    fact_df = warehouse.table("fact_revenue")
    ts_literals = [f"TIMESTAMP_NTZ '{run_time}'" for run_time in run_times]
    first_run = F.expr(
        f"CASE {' '.join(f'WHEN _loaded_at <= {ts} THEN {ts}' for ts in ts_literals)} END"
    )
    joined_df = join_dimensions(
        warehouse, fact_df, ["dim_division", "dim_product"], "left"
    )
    violations_df = joined_df.groupBy(first_run.alias("first_run")).agg(
        F.expr("max(_loaded_at) AS last_load"),
        F.expr("count_if(in_dim_division IS NULL) AS orphan_division"),
        F.expr("count_if(in_dim_product IS NULL) AS orphan_product"),
        F.expr(f"count_if({HAS_NULL_AMOUNT}) AS null_amounts"),
    )
    # An ID becomes a duplicate when its second row is loaded. Tasks keep only two rows per ID before the shuffle.
    row_num = F.row_number().over(
        Window.partitionBy("transaction_id").orderBy("_loaded_at")
    )
    duplicates_df = fact_df.withColumn("arrival", row_num).filter("arrival = 2")
    duplicate_counts_df = duplicates_df.groupBy(first_run.alias("first_run")).agg(
        F.count("*").alias("duplicates")
    )
    seed_df = create_local_df(
        warehouse.spark, [(run_times[0],)], "first_run timestamp_ntz"
    )

    affected_runs = F.expr(
        f"explode(filter(array({', '.join(ts_literals)}), moment -> moment >= first_run))"
    )
    metrics_df = union_by_name(
        [violations_df, duplicate_counts_df, seed_df]
    ).withColumn("run_time", affected_runs)
    age_hours = count_hour_boundaries(F.max("last_load"), F.col("run_time"))
    results_df = metrics_df.groupBy("run_time").agg(
        F.expr(
            "CAST(max(last_load) AS date) <=> CAST(run_time AS date) AS loaded_today"
        ),
        F.coalesce(
            age_hours <= warehouse.settings.thresholds.stale_hours, F.lit(True)
        ).alias("freshness"),
        *(
            F.expr(f"coalesce(sum({name}), 0) = 0 AS {name}")
            for name in (
                "orphan_division",
                "orphan_product",
                "null_amounts",
                "duplicates",
            )
        ),
    )
    log_df = results_df.unpivot(
        "run_time",
        [check.name for check in POST_REFRESH_CHECKS],
        "check_name",
        "passed",
    )
    return log_df.withColumns(
        {"row_count": F.when(F.col("passed"), 0), "detail": F.lit(REPLAYED)}
    )
