"""Refresh the data for all six report pages for one user."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from closebook.functions.frames import create_local_df
from closebook.jobs.history import check_results
from closebook.jobs.validation import CHECKED_FIELDS
from closebook.operators.marts import expense_mart, revenue_mart
from closebook.operators.security import User, find_user
from closebook.plans import (
    bridges,
    customers,
    expenses,
    margin,
    monitoring,
    revenue,
    summary,
)
from closebook.session import run_concurrently
from closebook.settings import Slicers
from closebook.sources.folders import Location, resolve_output_folder
from closebook.sources.schemas import SCHEMAS
from closebook.sources.store import Store
from closebook.sources.warehouse import Source, Warehouse

# Each page's queries, keyed by output table name. The data quality page also
# shows the check results, which come from the validation log.
PAGES = {
    "executive_summary": {
        "summary_cards": summary.summary_cards,
        "card_directions": summary.card_yoy_directions,
        "revenue_ytd_vs_plan": summary.revenue_ytd_vs_plan,
        "revenue_trend": summary.revenue_trend_vs_prior_year,
        "division_ranking": summary.division_revenue_ranking,
        "top_overruns": expenses.top_cost_centers_by_variance_pct,
    },
    "revenue_deep_dive": {
        "product_line_trend": revenue.product_line_trend,
        "division_quarter_matrix": revenue.division_quarter_matrix,
        "channel_treemap": customers.channel_revenue_yoy,
        "top_customers": customers.top_customers,
        "drill_through": revenue.drill_through_monthly,
    },
    "margin_analysis": {
        "margin_cards": margin.margin_cards,
        "margin_trend": margin.margin_trend_top_divisions,
        "margin_waterfall": bridges.margin_waterfall,
        "period_waterfall": bridges.period_margin_waterfall,
        "margin_scatter": margin.division_margin_scatter,
    },
    "opex_tracking": {
        "department_bars": partial(
            expenses.department_actual_vs_budget, slicers=Slicers()
        ),
        "opex_trend": expenses.opex_trend_rolling_average,
        "opex_heatmap": expenses.opex_variance_heatmap,
        "largest_variances": expenses.top_cost_centers_by_abs_variance,
    },
    "variance_bridge": {
        f"{query.__name__}_{comparison}": partial(query, comparison=comparison)
        for query in (bridges.variance_waterfall, bridges.variance_by_division)
        for comparison in bridges.COMPARISONS
    },
    "data_quality": {
        "refresh_cards": monitoring.refresh_status_cards,
        "null_rates": monitoring.null_rates_by_field,
        "daily_load_counts": monitoring.daily_load_counts,
        "orphan_counts": monitoring.orphan_counts_by_path,
    },
}
# Maps each page-level slicer to its page. The division and period slicers are report-level.
SLICER_PAGES = {
    "product_lines": "revenue_deep_dive",
    "channels": "revenue_deep_dive",
    "departments": "opex_tracking",
    "expense_categories": "opex_tracking",
    "excluded_categories": "opex_tracking",
}
# Mart grain: the dimensions that the visuals need in addition to month.
REVENUE_DETAIL = ("division", "product_line", "channel", "currency_code")
EXPENSE_DETAIL = ("department", "cost_center")


def get_user_pages_store(folder: Location, user: User) -> Store:
    """Return the store for a user's pages. Each user has a separate folder so file permissions can isolate them."""
    return Store(
        folder
        / "pages"
        / "+".join(quote(part, safe="") for part in (user.role, user.username))
    )


def scope_to_page(warehouse: Warehouse, page: str) -> Warehouse:
    """Return the warehouse with other pages' slicers reset to their defaults.

    The data quality page shows only row counts and check results, so it is unfiltered and the same for every user.
    """
    if page == "data_quality":
        return replace(warehouse.unsliced(), user=None)
    defaults = {
        name: getattr(Slicers(), name)
        for name, slicer_page in SLICER_PAGES.items()
        if slicer_page != page
    }
    return replace(warehouse, slicers=replace(warehouse.slicers, **defaults))


def with_page_marts(warehouse: Warehouse, folder: Location | None = None) -> Warehouse:
    """Attach the marts and load profiles that the pages read. The result can be reused across users' refreshes."""
    profile_columns = {
        fact: dict.fromkeys([*SCHEMAS[fact], *fields])
        for fact, fields in CHECKED_FIELDS.items()
    }
    mart_builders = {
        "fact_revenue": partial(revenue_mart, warehouse, REVENUE_DETAIL, folder),
        "fact_opex": partial(expense_mart, warehouse, EXPENSE_DETAIL, folder),
    }
    missing_marts = {
        name: builder
        for name, builder in mart_builders.items()
        if name not in warehouse.marts
    }
    add_profiles = partial(
        monitoring.with_profiles,
        scope_to_page(warehouse, "data_quality"),
        profile_columns,
        folder,
    )
    profiled_warehouse, *marts = run_concurrently(
        warehouse.spark, [add_profiles, *missing_marts.values()]
    )
    return warehouse.with_marts(
        **profiled_warehouse.marts, **dict(zip(missing_marts, marts, strict=True))
    )


def all_pages_refresh(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    user: User | str | None = None,
    slicers: Slicers | None = None,
    accounts: DataFrame | None = None,
) -> DataFrame:
    """Write each visual's table, filtered by the user's role and slicers, and return page, visual and row_count.

    `user` falls back to the warehouse's user, then to the one in the settings. If an `accounts` table
    (username, role) is given, a username is sufficient. No data is served without a user and a known role.

    The period defaults to the current fiscal year. Each fact table is aggregated once into a mart, and
    all financial visuals except top customers read from the marts. The tables are committed atomically,
    so all pages always show the same refresh.
    """
    warehouse = Warehouse.open(spark, source)
    user = (
        user
        or warehouse.user
        or User(warehouse.settings.username, warehouse.settings.role)
    )
    user = (
        find_user(user, None, accounts)
        if isinstance(user, str)
        else find_user(user.username, user.role, accounts)
    )
    warehouse = (
        warehouse.for_user(user).sliced(slicers or Slicers()).with_default_period()
    )
    folder = resolve_output_folder(spark, output_dir)
    store = get_user_pages_store(folder, user)

    def refresh_visual(
        marts: Warehouse, page: str, visual: str, query: Callable
    ) -> tuple[str, str, int]:
        observation = Observation()
        store.replace(
            visual,
            query(spark, scope_to_page(marts, page)).observe(
                observation, F.count("*").alias("rows")
            ),
        )
        return page, visual, observation.get["rows"]

    with store.root.scratch() as scratch:
        mart_warehouse = with_page_marts(warehouse, scratch)
        visuals = [
            ("data_quality", "check_results", partial(check_results, folder=folder))
        ]
        visuals += [
            (page, visual, query)
            for page, queries in PAGES.items()
            for visual, query in queries.items()
        ]
        row_counts = run_concurrently(
            spark,
            [partial(refresh_visual, mart_warehouse, *visual) for visual in visuals],
        )
    store.commit()
    return create_local_df(
        spark, row_counts, "page string, visual string, row_count bigint"
    )
