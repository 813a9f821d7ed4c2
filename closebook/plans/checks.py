"""Data quality checks. Each returns the failing rows, so an empty result means the check passed.

Checks run on the whole warehouse regardless of report filters, and read their thresholds from `Settings.thresholds`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.functions.amounts import (
    deviation_exceeds,
    ratio_exceeds,
    cast_money,
    coalesce_zero,
    safe_divide,
    sum_money,
)
from closebook.functions.calendar import (
    ALL_MONTHS,
    Months,
    timestamp_ntz_literal,
    date_literal,
    count_hour_boundaries,
)
from closebook.functions.frames import union_by_name
from closebook.operators.star import (
    join_dimensions,
    join_with_preaggregation,
    reportable_expenses,
    reportable_revenue,
    aggregate_revenue,
)
from closebook.operators.versions import EXPENSE_CELL_KEYS
from closebook.plans.monitoring import (
    daily_load_counts,
    null_rates_by_field,
    orphan_counts_by_path,
    aggregate_load_profiles,
    count_loaded_rows,
    count_missing_values,
)
from closebook.plans.views import REVENUE_GRAIN, REVENUE_SERIES_KEYS
from closebook.sources.schemas import LOADED_FACTS, REQUIRED_DIMENSIONS
from closebook.sources.warehouse import Source, Warehouse

# Columns that reports require to be non-null, by fact table.
REQUIRED_FIELDS = {
    "fact_revenue": ("net_revenue", "division_id"),
    "fact_opex": ("actual_amount",),
}


def check_row_count_deviation(spark: SparkSession, source: Source) -> DataFrame:
    """Return fact tables whose load today is empty or deviates too much from the total row count of earlier loads.

    Intended for tables that are fully refreshed each day. For incremental tables, see `check_load_size`.
    """
    warehouse = Warehouse.open(spark, source)
    exceeds_threshold = deviation_exceeds(
        "current_count",
        "prior_count",
        warehouse.settings.thresholds.row_count_deviation,
    )
    return _count_recent_loads(warehouse, LOADED_FACTS).filter(
        (F.col("current_count") == 0) | exceeds_threshold
    )


def check_loaded_today(
    spark: SparkSession, source: Source, facts: Sequence[str] = LOADED_FACTS
) -> DataFrame:
    """Return fact tables with no rows loaded since midnight."""
    return _count_recent_loads(Warehouse.open(spark, source), facts).filter(
        "current_count = 0"
    )


def check_load_size(spark: SparkSession, source: Source) -> DataFrame:
    """Return fact tables whose load today is empty or deviates too much in size from the previous non-empty daily load."""
    return daily_load_counts(spark, source, days=1).filter("flagged").drop("flagged")


def check_load_freshness(
    spark: SparkSession, source: Source, facts: Sequence[str] = LOADED_FACTS
) -> DataFrame:
    """Return fact tables whose latest load is stale, measured in hour boundaries crossed. Empty tables are not flagged."""
    warehouse = Warehouse.open(spark, source)
    settings = warehouse.settings
    latest_loads = aggregate_load_profiles(
        warehouse, facts, F.max("last_loaded_at").alias("last_refresh")
    )
    age_hours = count_hour_boundaries(
        F.col("last_refresh"), timestamp_ntz_literal(settings.run_time)
    )
    return latest_loads.withColumn("hours_since_refresh", age_hours).filter(
        age_hours > settings.thresholds.stale_hours
    )


def check_orphan_keys(
    spark: SparkSession,
    source: Source,
    paths: Mapping[str, Sequence[str]] = REQUIRED_DIMENSIONS,
) -> DataFrame:
    """Return join paths with orphaned fact rows, which match no dimension row and are dropped from reports."""
    return (
        orphan_counts_by_path(spark, source, paths)
        .filter("orphan_count > 0")
        .select("join_path", "orphan_count")
    )


def check_required_nulls(
    spark: SparkSession,
    source: Source,
    required: Mapping[str, Sequence[str]] = REQUIRED_FIELDS,
) -> DataFrame:
    """Return required columns that contain nulls, with their null counts."""
    warehouse = Warehouse.open(spark, source)

    def count_nulls(fact: str) -> DataFrame:
        labels = {name: f"{fact}.{name} nulls" for name in required[fact]}
        return count_missing_values(warehouse, fact, labels, "check_name", "null_count")

    return (
        union_by_name(map(count_nulls, required))
        .filter("null_count > 0")
        .drop("row_count")
    )


def check_null_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Return fact columns whose null rate exceeds the threshold."""
    return null_rates_by_field(spark, source).filter("over_limit").drop("over_limit")


def check_revenue_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Return last month's revenue before and after dimension joins if the difference exceeds the tolerance."""
    warehouse = Warehouse.open(spark, source).company_wide()
    month = Months.ending(warehouse.report_month)
    reported = aggregate_revenue(warehouse, [], months=month).selectExpr(
        "net_revenue AS reported"
    )
    raw = reportable_revenue(warehouse, month).select("net_revenue")
    totals = union_by_name([reported, raw]).agg(
        sum_money("reported").alias("view_revenue"),
        sum_money("net_revenue").alias("raw_revenue"),
    )
    with_difference = totals.withColumn(
        "difference", cast_money(F.expr("abs(view_revenue - raw_revenue)"))
    )
    mismatches = with_difference.filter(
        ratio_exceeds(
            "difference", "raw_revenue", warehouse.settings.thresholds.reconciliation
        )
    )
    return mismatches.withColumn(
        "pct_difference", safe_divide("difference", "raw_revenue")
    )


def find_duplicate_transactions(warehouse: Warehouse) -> DataFrame:
    """Return duplicate transaction IDs with their counts, using the precomputed mart if available."""
    if "fact_revenue_repeats" in warehouse.marts:
        return warehouse.marts["fact_revenue_repeats"]
    counts = (
        warehouse.table("fact_revenue")
        .groupBy("transaction_id")
        .agg(F.count("*").alias("occurrences"))
    )
    return counts.filter("occurrences > 1")


def check_duplicate_transactions(
    spark: SparkSession, source: Source, count: int = 20
) -> DataFrame:
    """Return the most frequently duplicated transaction IDs. Duplicates inflate revenue."""
    duplicates = find_duplicate_transactions(Warehouse.open(spark, source))
    return duplicates.orderBy(F.desc("occurrences"), "transaction_id").limit(count)


def check_opex_double_loads(spark: SparkSession, source: Source) -> DataFrame:
    """Return duplicate expense keys (cost center, category and month), which overstate actuals."""
    grouped = reportable_expenses(Warehouse.open(spark, source)).groupBy(
        *EXPENSE_CELL_KEYS
    )
    return grouped.agg(
        F.count("*").alias("occurrences"),
        sum_money("actual_amount").alias("actual_total"),
        F.min("_loaded_at").alias("first_loaded_at"),
        F.max("_loaded_at").alias("last_loaded_at"),
    ).filter("occurrences > 1")


def check_view_grain(spark: SparkSession, source: Source) -> DataFrame:
    """Return months in which the revenue view has multiple rows per division and product line.

    This happens when a division spans regions or a product line spans therapeutic classes. It distorts
    the view's prior-period values and running totals, which use row-based windows.
    """
    view_rows = aggregate_revenue(
        Warehouse.open(spark, source).company_wide(),
        [*REVENUE_GRAIN, "month"],
        months=ALL_MONTHS,
    )
    grain_counts = view_rows.groupBy(*REVENUE_SERIES_KEYS, "month").agg(
        F.count("*").alias("view_rows"),
        F.count_distinct(F.struct("region")).alias("regions"),
        F.count_distinct(F.struct("therapeutic_class")).alias("classes"),
    )
    return grain_counts.filter("view_rows > 1")


def check_budget_completeness(spark: SparkSession, source: Source) -> DataFrame:
    """Return cost center names with fewer budgeted months than the run date's calendar month number.

    Uses the run date's calendar year as the fiscal year, and misses cost centers with no budget
    at all. `check_budget_gaps` follows the fiscal calendar and detects those too.
    """
    warehouse = Warehouse.open(spark, source)
    today = warehouse.settings.run_date
    expenses = warehouse.table("fact_opex").filter(
        warehouse.settings.fiscal.year(today.year).contain_date_key()
    )
    budgeted = join_dimensions(
        warehouse, expenses.filter("budget_amount IS NOT NULL"), ["dim_date"]
    )
    with_cost_centers = join_with_preaggregation(
        warehouse,
        budgeted,
        "dim_cost_center",
        "inner",
        ["fiscal_month"],
        ["budget_amount"],
    )
    # Use a bitmask with one bit per month to count distinct months in a single aggregation.
    month_count = F.expr(
        "CAST(bit_count(bit_or(shiftleft(1, fiscal_month))) AS bigint) AS months_with_budget"
    )
    return (
        with_cost_centers.groupBy("cost_center_name")
        .agg(month_count)
        .filter(F.col("months_with_budget") < today.month)
    )


def check_budget_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Return cost centers missing a budget for any month of the fiscal year to date, with their unbudgeted spend."""
    warehouse = Warehouse.open(spark, source)
    expected_months = warehouse.settings.fiscal.year_to_date(
        warehouse.settings.run_month
    )
    grouped = reportable_expenses(warehouse, expected_months).groupBy(
        "cost_center_id", "month"
    )
    monthly = grouped.agg(
        F.expr("count(budget) > 0 AS has_budget"), sum_money("actual").alias("actual")
    )
    budget_coverage = monthly.groupBy("cost_center_id").agg(
        F.expr("collect_list(month) FILTER (WHERE has_budget) AS budgeted"),
        sum_money("actual", ~F.col("has_budget")).alias("unbudgeted"),
    )
    budgeted_months = F.expr("coalesce(budgeted, array())")
    all_cost_centers = warehouse.table("dim_cost_center").join(
        budget_coverage, "cost_center_id", "left"
    )
    return all_cost_centers.select(
        "cost_center_id",
        "cost_center_name",
        F.size(budgeted_months).alias("months_with_budget"),
        F.array_except(expected_months.as_array(), budgeted_months).alias(
            "missing_months"
        ),
        cast_money(coalesce_zero("unbudgeted")).alias("unbudgeted_actual"),
    ).filter("size(missing_months) > 0")


def _count_recent_loads(warehouse: Warehouse, facts: Sequence[str]) -> DataFrame:
    loaded_today = F.col("load_date") >= date_literal(warehouse.settings.run_date)
    counts = count_loaded_rows(loaded_today).alias("current_count"), count_loaded_rows(
        ~loaded_today
    ).alias("prior_count")
    return aggregate_load_profiles(warehouse, facts, *counts)
