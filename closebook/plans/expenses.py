"""Operating expense reports: budget variances, overruns and trends.

Cost centers are identified by name. Unbudgeted spend counts entirely as variance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebook.functions.amounts import (
    null_safe_subtract,
    ratio_exceeds,
    sortable_ratio,
    sum_measures,
    sum_money,
)
from closebook.functions.calendar import (
    ALL_MONTHS,
    Months,
    date_literal,
    to_month_index,
)
from closebook.functions.measures import (
    EXPENSE_MEASURES,
    budget_status,
    over_budget,
    variance_columns,
)
from closebook.operators.joins import broadcast_if_small
from closebook.operators.periods import (
    sum_by_fiscal_month,
    rolling_row_mean,
    sum_trailing_months,
    sum_period_to_date,
)
from closebook.operators.ranking import (
    row_number_in_group,
    rollup_subtotals,
    top_n_per_group,
)
from closebook.operators.star import aggregate_expenses
from closebook.operators.succession import resolve_final_successors
from closebook.settings import Slicers
from closebook.sources.warehouse import Source, Warehouse

COST_HIERARCHY = {
    "function_area": "function_area",
    "department": "department",
    "cost_center": "cost_center",
}
WITHOUT_ONE_TIME_CHARGES = Slicers(excluded_categories=("Restructuring",))


def opex_measures_by_cost_center(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly actual, budget, variance, YTD totals and red/amber/green status for each cost center."""
    warehouse = Warehouse.open(spark, source)
    ytd_keys = ["cost_center", "fiscal_year"]
    monthly = aggregate_expenses(
        warehouse, [*ytd_keys, "month"], warehouse.period.reaching_back(11)
    )
    with_measures = monthly.withColumns(
        {
            **variance_columns(),
            "actual_ytd": sum_period_to_date("actual", ytd_keys),
            "budget_ytd": sum_period_to_date("budget", ytd_keys),
            "status": budget_status(warehouse.settings.thresholds),
        }
    )
    return with_measures.filter(warehouse.period.contain()).drop("fiscal_year")


def opex_hierarchy_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly variance by cost center, with department and function area subtotals and a grand total."""
    cost_center_totals = aggregate_expenses(
        Warehouse.open(spark, source), ["month", *COST_HIERARCHY.values()]
    )
    return rollup_subtotals(
        cost_center_totals, "month", COST_HIERARCHY, list(EXPENSE_MEASURES)
    ).withColumns(variance_columns())


def top_cost_centers_by_variance_pct(
    spark: SparkSession, source: Source, count: int = 5
) -> DataFrame:
    """Return each month's top cost centers by percentage variance, excluding those with no budget."""
    warehouse = Warehouse.open(spark, source)
    monthly = aggregate_expenses(
        warehouse, ["month", "cost_center"], empty_as_zero=True
    )
    budgeted = monthly.filter("budget <> 0").withColumns(variance_columns())
    top_cost_centers = top_n_per_group(
        budgeted, count, "month", sortable_ratio("variance", "budget"), "cost_center"
    )
    status = budget_status(warehouse.settings.thresholds).alias("status")
    return top_cost_centers.select(
        "month",
        "position",
        "cost_center",
        "actual",
        "budget",
        "variance",
        "variance_pct",
        status,
    )


def top_cost_centers_by_abs_variance(
    spark: SparkSession, source: Source, count: int = 10
) -> DataFrame:
    """Return each fiscal year's top cost centers by absolute variance, with their monthly variance trend."""
    warehouse = Warehouse.open(spark, source)
    monthly = aggregate_expenses(
        warehouse, ["fiscal_year", "cost_center", "fiscal_month"], empty_as_zero=True
    )
    yearly = monthly.groupBy("fiscal_year", "cost_center").agg(
        *sum_measures(EXPENSE_MEASURES),
        sum_by_fiscal_month("actual - budget").alias("trend"),
    )
    top_cost_centers = top_n_per_group(
        yearly.withColumns(variance_columns()),
        count,
        "fiscal_year",
        F.abs("variance"),
        "cost_center",
    )
    is_bold = over_budget(warehouse.settings.thresholds.opex_red).alias("is_bold")
    return top_cost_centers.select(
        "fiscal_year",
        "position",
        "cost_center",
        "actual",
        "budget",
        "variance",
        "variance_pct",
        "trend",
        is_bold,
    )


def department_actual_vs_budget(
    spark: SparkSession, source: Source, slicers: Slicers = WITHOUT_ONE_TIME_CHARGES
) -> DataFrame:
    """Rank departments by variance within each fiscal year, after applying department and category slicers."""
    yearly = aggregate_expenses(
        Warehouse.open(spark, source).sliced(slicers), ["fiscal_year", "department"]
    )
    with_variance = yearly.withColumns(variance_columns())
    return with_variance.withColumn(
        "position", row_number_in_group("fiscal_year", "variance", "department")
    )


def opex_trend_rolling_average(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly company and department actuals, with a three-month rolling average to smooth payment timing."""
    warehouse = Warehouse.open(spark, source)
    department_totals = aggregate_expenses(
        warehouse, ["month", "department"], ALL_MONTHS
    )
    monthly = rollup_subtotals(
        department_totals, "month", {"department": "department"}, ["actual"]
    )
    series_window = Window.partitionBy("level", "department").orderBy("month")
    return monthly.select(
        F.expr("level = 'total' AS is_total"),
        "department",
        "month",
        "actual",
        rolling_row_mean("actual", series_window, 3).alias("actual_3m_avg"),
    ).filter(warehouse.period.contain())


def opex_variance_heatmap(spark: SparkSession, source: Source) -> DataFrame:
    """Pivot variance as a fraction of budget to one row per cost center and fiscal year and one column per month."""
    warehouse = Warehouse.open(spark, source)
    settings = warehouse.settings
    monthly = aggregate_expenses(
        warehouse, ["fiscal_year", "cost_center", "fiscal_month"]
    ).withColumns(variance_columns())
    return monthly.groupBy("fiscal_year", "cost_center").agg(
        *(
            F.expr(
                f"max(variance_pct) FILTER (WHERE fiscal_month = {month_number}) AS pct_{month_name}"
            )
            for month_number, month_name in enumerate(
                settings.fiscal.month_abbreviations(), start=1
            )
        ),
        F.count_if(over_budget(settings.thresholds.opex_red))
        .cast("int")
        .alias("red_months"),
    )


def opex_overrun_episodes(spark: SparkSession, source: Source) -> DataFrame:
    """Group each cost center's consecutive amber or red months into episodes, and flag those still open.

    Only complete months count. `is_timing` marks a closed one-month episode that is within budget when combined
    with the adjacent months, e.g. an invoice paid early. A period filter keeps episodes that extend into the period.
    """
    warehouse = Warehouse.open(spark, source)
    thresholds = warehouse.settings.thresholds
    last_full_month = warehouse.report_month
    monthly = aggregate_expenses(
        warehouse,
        ["cost_center", "month"],
        Months(last=last_full_month),
        empty_as_zero=True,
    )
    centered_sums = (
        sum_trailing_months(measure, ["cost_center"], 1, -1)
        for measure in ("variance", "budget")
    )
    flagged = monthly.withColumns(variance_columns()).withColumn(
        "lasts", ratio_exceeds(*centered_sums, thresholds.opex_amber)
    )
    episode_id = to_month_index() - F.row_number().over(
        Window.partitionBy("cost_center").orderBy("month")
    )
    overruns = flagged.filter(over_budget(thresholds.opex_amber)).withColumn(
        "episode", episode_id
    )
    is_open = F.max("month") == date_literal(last_full_month)
    episodes = overruns.groupBy("cost_center", "episode").agg(
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.count("*").cast("int").alias("months"),
        F.count_if(over_budget(thresholds.opex_red)).cast("int").alias("red_months"),
        sum_money("variance").alias("overrun"),
        is_open.alias("is_open"),
        ((F.count("*") == 1) & ~is_open & ~F.max("lasts")).alias("is_timing"),
    )
    return episodes.filter(
        F.col("last_month") >= date_literal(warehouse.period.first)
    ).drop("episode")


def opex_reorg_restatement(spark: SparkSession, source: Source) -> DataFrame:
    """Restate expense history under the current cost centers, after all reorganizations.

    A cost center whose successor chain has a cycle keeps its own expenses, so yearly totals are preserved.
    """
    warehouse = Warehouse.open(spark, source)
    cost_centers = warehouse.table("dim_cost_center")
    yearly = aggregate_expenses(warehouse, ["cost_center_id", "fiscal_year"])
    with_successors = yearly.join(
        broadcast_if_small(resolve_final_successors(cost_centers)),
        "cost_center_id",
        "left",
    )
    restated = with_successors.groupBy(
        F.coalesce("final_id", "cost_center_id").alias("cost_center_id"), "fiscal_year"
    ).agg(
        *sum_measures(EXPENSE_MEASURES, empty_as_zero=True),
        F.count("*").alias("source_centers"),
        F.expr("CAST(coalesce(max(hops), 0) AS int) AS max_hops"),
    )
    return restated.join(broadcast_if_small(cost_centers), "cost_center_id").select(
        "cost_center_id",
        "fiscal_year",
        "cost_center_name",
        "actual",
        "budget",
        null_safe_subtract("actual", "budget").alias("variance"),
        "source_centers",
        "max_hops",
    )
