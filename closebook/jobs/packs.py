"""Publish the data for the five financial report pages for all user accounts."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.functions.amounts import sum_money_or_zero
from closebook.functions.frames import union_by_name
from closebook.functions.measures import margin_columns, variance_columns
from closebook.jobs.pages import scope_to_page
from closebook.operators.marts import revenue_mart
from closebook.operators.merges import rebalance_for_write
from closebook.operators.periods import with_prior_period
from closebook.operators.security import get_valid_accounts, shown_to_all, visible_to
from closebook.operators.star import aggregate_expenses, aggregate_revenue
from closebook.plans.bridges import PRICE_MEASURES, build_period_bridge
from closebook.plans.margin import MARGIN_MEASURES
from closebook.plans.views import EXPENSE_GRAIN, REVENUE_SERIES_KEYS
from closebook.session import run_concurrently
from closebook.settings import Slicers
from closebook.sources.store import Store
from closebook.sources.warehouse import Source, Warehouse

REVENUE_DETAIL = (*REVENUE_SERIES_KEYS, "channel")


@dataclass(frozen=True)
class PackPage:
    """A page's monthly query at the grain of its visuals, its row-level security and its control total expression."""

    name: str
    figures: Callable[[Warehouse], DataFrame]
    serve: Callable[[DataFrame, DataFrame], DataFrame]
    control: str


def _build_yoy_revenue(warehouse: Warehouse, by: tuple[str, ...]) -> DataFrame:
    keys = [*by, "month"]
    measures = ["net_revenue", "cogs"]
    monthly = aggregate_revenue(
        warehouse, keys, measures, warehouse.period.reaching_back(12)
    )
    return with_prior_period(
        monthly,
        keys,
        measures,
        {"month": F.add_months("month", 12)},
        empty_as_zero=True,
    )


def _build_margins(warehouse: Warehouse) -> DataFrame:
    return aggregate_revenue(
        warehouse, [*REVENUE_SERIES_KEYS, "month"], MARGIN_MEASURES
    ).withColumns(margin_columns())


def _build_expense_variance(warehouse: Warehouse) -> DataFrame:
    return aggregate_expenses(warehouse, [*EXPENSE_GRAIN, "month"]).withColumns(
        variance_columns()
    )


def _build_revenue_bridge(warehouse: Warehouse) -> DataFrame:
    keys = [*REVENUE_SERIES_KEYS, "month"]
    monthly = aggregate_revenue(
        warehouse, keys, PRICE_MEASURES, warehouse.period.reaching_back(12)
    )
    return build_period_bridge(monthly, keys, {"month": F.add_months("month", 12)})


PACK_PAGES = (
    PackPage(
        "executive_summary",
        partial(_build_yoy_revenue, by=("division",)),
        visible_to,
        "net_revenue",
    ),
    PackPage(
        "revenue_deep_dive",
        partial(_build_yoy_revenue, by=REVENUE_DETAIL),
        visible_to,
        "net_revenue",
    ),
    PackPage("margin_analysis", _build_margins, visible_to, "gross_profit"),
    PackPage("opex_tracking", _build_expense_variance, shown_to_all, "variance"),
    PackPage(
        "variance_bridge",
        _build_revenue_bridge,
        visible_to,
        "net_revenue - prior_net_revenue",
    ),
)


def publish_report_packs(
    spark: SparkSession,
    source: Source,
    accounts: DataFrame,
    output_dir: str | None = None,
    slicers: Slicers | None = None,
) -> DataFrame:
    """Write pages 1 to 5 for every account (username, role) with a known role, and return their control totals.

    The division and period slicers apply to all pages; other slicers apply only to their own page. The
    period defaults to the current fiscal year. Metrics are computed once and fanned out to the accounts,
    and each page's table is partitioned by account. All packs are replaced in one atomic commit.
    """
    warehouse = (
        Warehouse.open(spark, source)
        .company_wide()
        .sliced(slicers or Slicers())
        .with_default_period()
    )
    store = Store.open(spark, output_dir, "packs")
    valid_accounts = get_valid_accounts(accounts)
    account_key = F.concat_ws("+", F.url_encode("role"), F.url_encode("username"))

    def write_page(mart_warehouse: Warehouse, page: PackPage) -> None:
        metrics = page.figures(scope_to_page(mart_warehouse, page.name)).filter(
            warehouse.period.contain()
        )
        packs = page.serve(valid_accounts, metrics).withColumn("account", account_key)
        store.replace(
            page.name, rebalance_for_write(packs, "account"), partition_by="account"
        )

    with store.root.scratch() as scratch:
        mart_warehouse = warehouse.with_marts(
            fact_revenue=revenue_mart(warehouse, REVENUE_DETAIL, scratch)
        )
        run_concurrently(
            spark, [partial(write_page, mart_warehouse, page) for page in PACK_PAGES]
        )
    store.commit()
    control_amounts = [
        store.read(page.name).selectExpr(
            "username", "role", f"{page_no} AS page", f"{page.control} AS amount"
        )
        for page_no, page in enumerate(PACK_PAGES, start=1)
    ]
    account_pages = valid_accounts.withColumn(
        "page", F.explode(F.sequence(F.lit(1), F.lit(len(PACK_PAGES))))
    )
    grouped = union_by_name([*control_amounts, account_pages]).groupBy(
        "username", "role", "page"
    )
    return grouped.agg(sum_money_or_zero("amount").alias("control_total"))
