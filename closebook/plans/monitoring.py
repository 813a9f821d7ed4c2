"""Load monitoring metrics for the data quality page. All fact rows are counted, including test rows and duplicates.

Every metric is derived from `build_load_profile`, so a job can compute many metrics from one scan of a fact table.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebook.functions.amounts import (
    deviation_exceeds,
    ratio_exceeds,
    coalesce_zero,
    safe_divide,
)
from closebook.functions.calendar import date_literal
from closebook.functions.frames import create_single_row_df, union_by_name
from closebook.functions.measures import HAS_NULL_AMOUNT
from closebook.operators.star import join_dimensions
from closebook.session import run_concurrently
from closebook.sources.folders import Location, materialize
from closebook.sources.schemas import (
    DIMENSIONS,
    LOADED_FACTS,
    REQUIRED_DIMENSIONS,
    SCHEMAS,
    format_join_path,
)
from closebook.sources.warehouse import Source, Warehouse

MONITORED_DAYS = 30


def build_load_profile(
    warehouse: Warehouse, fact: str, lacking: Collection[str] = ()
) -> DataFrame:
    """Return a fact table's row_count, last_loaded_at and missing value counts by load_date.

    Each name in `lacking` (a column, net_revenue or a dimension) adds a `without_<name>` count of null or
    unmatched rows. A materialized profile is reused if it contains all of these counts.
    """
    if _has_stored_profile(warehouse, fact, lacking):
        return warehouse.marts[f"{fact}_profile"]
    dimensions = [name for name in lacking if name in DIMENSIONS[fact]]
    null_predicates = {
        "net_revenue": HAS_NULL_AMOUNT,
        **{name: f"in_{name} IS NULL" for name in dimensions},
    }
    counts = (
        F.expr(
            f"count_if({null_predicates.get(name, f'{name} IS NULL')}) AS without_{name}"
        )
        for name in lacking
    )
    joined = join_dimensions(warehouse, warehouse.table(fact), dimensions, "left")
    by_day = joined.groupBy(F.col("_loaded_at").cast("date").alias("load_date"))
    return by_day.agg(
        F.count("*").alias("row_count"),
        F.max("_loaded_at").alias("last_loaded_at"),
        *counts,
    )


def with_profiles(
    warehouse: Warehouse,
    lacking: Mapping[str, Collection[str]],
    folder: Location | None = None,
) -> Warehouse:
    """Return the warehouse with a materialized load profile for each fact table in `lacking`."""
    tasks = {
        f"{fact}_profile": partial(
            materialize, build_load_profile(warehouse, fact, names), folder
        )
        for fact, names in lacking.items()
        if not _has_stored_profile(warehouse, fact, names)
    }
    return warehouse.with_marts(
        **dict(
            zip(tasks, run_concurrently(warehouse.spark, tasks.values()), strict=True)
        )
    )


def aggregate_load_profiles(
    warehouse: Warehouse, facts: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate each fact table's load profile to one row keyed by table_name, even if the table is empty."""
    return union_by_name(
        build_load_profile(warehouse, fact).agg(
            F.lit(fact).alias("table_name"), *aggregates
        )
        for fact in facts
    )


def count_loaded_rows(condition: Column | None = None) -> Column:
    """Return an aggregate expression that sums a load profile's row_count, optionally filtered by `condition`."""
    return coalesce_zero(
        F.sum(
            "row_count" if condition is None else F.when(condition, F.col("row_count"))
        )
    )


def count_missing_values(
    warehouse: Warehouse,
    fact: str,
    labels: Mapping[str, str],
    label_col: str,
    count: str,
) -> DataFrame:
    """Return the total row_count and the number of null or unmatched rows for each column or dimension in `labels`."""
    counts = F.array(*(coalesce_zero(F.sum(f"without_{name}")) for name in labels))
    counts_by_label = F.map_from_arrays(F.lit(list(labels.values())), counts).alias(
        "lacking"
    )
    totals = build_load_profile(warehouse, fact, labels).agg(
        count_loaded_rows().alias("row_count"), counts_by_label
    )
    return totals.select(
        F.explode("lacking").alias(label_col, count), "row_count"
    ).select(label_col, "row_count", count)


def refresh_status_cards(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row with the latest load timestamps and row counts of both fact tables."""
    warehouse = Warehouse.open(spark, source)
    load_stats = aggregate_load_profiles(
        warehouse,
        LOADED_FACTS,
        F.max("last_loaded_at").alias("loaded_at"),
        count_loaded_rows().alias("rows"),
    )
    return load_stats.agg(
        F.max("loaded_at").alias("last_refresh"),
        *(
            F.max(F.when(F.col("table_name") == fact, F.col(metric))).alias(
                f"{fact.removeprefix('fact_')}_{metric}"
            )
            for metric in ("loaded_at", "rows")
            for fact in LOADED_FACTS
        ),
    )


def null_rates_by_field(spark: SparkSession, source: Source) -> DataFrame:
    """Return the null rate of every column in both fact tables, flagging rates above the threshold."""
    warehouse = Warehouse.open(spark, source)

    def count_nulls(fact: str) -> DataFrame:
        counts = count_missing_values(
            warehouse,
            fact,
            {name: name for name in SCHEMAS[fact]},
            "column_name",
            "null_count",
        )
        return counts.select(F.lit(fact).alias("table_name"), "*")

    return union_by_name(map(count_nulls, LOADED_FACTS)).withColumns(
        {
            "null_rate": safe_divide("null_count", "row_count"),
            "over_limit": ratio_exceeds(
                "null_count", "row_count", warehouse.settings.thresholds.null_rate
            ),
        }
    )


def orphan_counts_by_path(
    spark: SparkSession,
    source: Source,
    paths: Mapping[str, Sequence[str]] = REQUIRED_DIMENSIONS,
) -> DataFrame:
    """Count fact rows with a null or unmatched foreign key per required join, including joins with no orphans."""
    warehouse = Warehouse.open(spark, source)

    def count_orphans(fact: str) -> DataFrame:
        labels = {name: format_join_path(fact, name) for name in paths[fact]}
        return count_missing_values(
            warehouse, fact, labels, "join_path", "orphan_count"
        )

    return union_by_name(map(count_orphans, paths)).withColumn(
        "orphan_rate", safe_divide("orphan_count", "row_count")
    )


def daily_load_counts(
    spark: SparkSession, source: Source, days: int = MONITORED_DAYS
) -> DataFrame:
    """Return recent daily load counts, flagging days with no rows or an excessive deviation from the previous load."""
    warehouse = Warehouse.open(spark, source)
    run_date = date_literal(warehouse.settings.run_date)
    start_date = F.date_sub(run_date, days - 1)
    profiles = (
        build_load_profile(warehouse, fact).withColumn("table_name", F.lit(fact))
        for fact in LOADED_FACTS
    )
    date_spine = (
        create_single_row_df(spark)
        .select(F.explode(F.lit(list(LOADED_FACTS))).alias("table_name"))
        .withColumn("load_date", F.explode(F.sequence(start_date, run_date)))
    )
    by_day = union_by_name([*profiles, date_spine]).groupBy("table_name", "load_date")
    counts = by_day.agg(count_loaded_rows().alias("row_count"))
    prior_days_window = (
        Window.partitionBy("table_name")
        .orderBy("load_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_prior_load = counts.withColumn(
        "prior_load_count",
        F.last(F.nullifzero("row_count"), ignorenulls=True).over(prior_days_window),
    )
    exceeds_threshold = deviation_exceeds(
        "row_count",
        "prior_load_count",
        warehouse.settings.thresholds.row_count_deviation,
    )
    return with_prior_load.filter(
        F.col("load_date").between(start_date, run_date)
    ).withColumns(
        {
            "deviation_pct": safe_divide(
                F.expr("row_count - prior_load_count"), "prior_load_count"
            ),
            "flagged": (F.col("row_count") == 0) | exceeds_threshold.eqNullSafe(True),
        }
    )


def _has_stored_profile(
    warehouse: Warehouse, fact: str, lacking: Collection[str]
) -> bool:
    profile = warehouse.marts.get(f"{fact}_profile")
    return profile is not None and all(
        f"without_{name}" in profile.columns for name in lacking
    )
