"""Monthly KPI snapshots for the audit trail."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.functions.amounts import cast_money, sum_measures, sum_money
from closebook.functions.calendar import (
    Months,
    add_months,
    timestamp_ntz_literal,
    open_month,
    parse_month,
)
from closebook.functions.measures import governed_margin_pct
from closebook.operators.star import aggregate_expenses, revenue_lines
from closebook.plans.views import REVENUE_GRAIN, revenue_by_division
from closebook.sources.folders import resolve_output_folder
from closebook.sources.snapshots import SnapshotStore
from closebook.sources.warehouse import Source, Warehouse

logger = logging.getLogger(__name__)


def kpi_snapshot_export(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    month: date | str | None = None,
) -> DataFrame:
    """Export and return a current snapshot of the revenue view for `month` (YYYY-MM, default: the last full month).

    Every row repeats the company's expense totals for the month, so those columns must not be summed.
    """
    warehouse = Warehouse.open(spark, source).company_wide()
    period = Months.ending(
        parse_month(month)
        if isinstance(month, str)
        else month or warehouse.report_month
    )
    month_start = period.first
    revenue = revenue_by_division(warehouse).filter(period.contain())
    snapshot = revenue.join(
        aggregate_expenses(warehouse, ["month"], period), "month", "left"
    ).select(
        *REVENUE_GRAIN,
        *(
            "month",
            "net_revenue",
            "cogs",
            "gross_margin_pct",
            "net_revenue_ytd",
            "net_revenue_r12m",
            "net_revenue_py",
        ),
        F.col("actual").alias("actual_opex_total"),
        F.col("budget").alias("budget_opex_total"),
        cast_money(F.expr("actual - budget")).alias("opex_variance"),
        timestamp_ntz_literal(warehouse.settings.run_time).alias("snapshot_timestamp"),
    )
    store = SnapshotStore.open(resolve_output_folder(spark, output_dir) / "snapshots")
    store.write_month(month_start, snapshot, REVENUE_GRAIN)
    exported = store.read([month_start], snapshot.schema)
    logger.info("exported %d rows to %s", exported.count(), store.location(month_start))
    return exported


def kpi_snapshot_backfill(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Backfill KPIs by division as of each month's close, and return all snapshots.

    Finalized snapshots are skipped, so a restart processes only the remaining months. The snapshot of
    a month that has not closed yet is provisional and is overwritten by the next run.
    """
    warehouse = Warehouse.open(spark, source).company_wide()
    store = SnapshotStore.open(
        resolve_output_folder(spark, output_dir) / "snapshots_at_close"
    )
    pending_snapshots = compute_close_snapshots(warehouse, skip=store.final_months())
    store.write_months(
        pending_snapshots, ["division"], provisional_from=warehouse.settings.open_month
    )
    return store.read(store.months(), pending_snapshots.schema)


def compute_close_snapshots(
    warehouse: Warehouse, skip: Sequence[date] = ()
) -> DataFrame:
    """Compute point-in-time KPIs by division and month, using only lines loaded before each month's close.

    A single scan covers all months not in `skip`. Lines are aggregated by invoice month and the first snapshot
    month that includes them. Each aggregate is then exploded to the snapshots (at most 13) whose lookback covers it.
    """
    settings = warehouse.settings
    is_target_month = Months(last=warehouse.report_month).contain() & ~F.col(
        "month"
    ).isin(list(skip))
    first_seen = F.greatest(
        "month", open_month("_loaded_at", settings.close_day)
    ).alias("first_seen")
    lines = revenue_lines(warehouse, _months_to_read(skip, warehouse.report_month))
    grouped = lines.groupBy(
        "division", "fiscal_year", F.col("month").alias("invoiced"), first_seen
    )
    snapshot_months = F.expr(
        "explode(sequence(invoiced, add_months(invoiced, 12), INTERVAL 1 MONTH))"
    )
    exploded = grouped.agg(*sum_measures(["net_revenue", "cogs"])).withColumn(
        "month", snapshot_months
    )
    exploded = exploded.filter(F.expr("month >= first_seen") & is_target_month)
    age_months = F.months_between("month", "invoiced")
    is_same_fiscal_year = (
        F.col("fiscal_year") == settings.fiscal.columns("month")["fiscal_year"]
    )
    kpis = exploded.groupBy("division", "month").agg(
        F.min(age_months).alias("least_age"),
        sum_money("net_revenue", age_months == 0).alias("net_revenue"),
        sum_money("cogs", age_months == 0).alias("cogs"),
        sum_money("net_revenue", is_same_fiscal_year).alias("net_revenue_ytd"),
        sum_money("net_revenue", age_months < 12).alias("net_revenue_r12m"),
        sum_money("net_revenue", age_months == 12).alias("net_revenue_py"),
    )
    return kpis.filter("least_age = 0").select(
        *("division", "month", "net_revenue", "cogs"),
        governed_margin_pct().alias("gross_margin_pct"),
        *("net_revenue_ytd", "net_revenue_r12m", "net_revenue_py"),
    )


def _months_to_read(skip: Sequence[date], last_month: date) -> list[Months]:
    """Return the ranges to scan: before the first skipped month, and from a year before the next pending month."""
    if not skip:
        return [Months(last=last_month)]
    next_pending = next(month for month in Months(first=min(skip)) if month not in skip)
    return [
        Months(last=add_months(min(skip), -1)),
        Months(next_pending, last_month).reaching_back(12),
    ]
