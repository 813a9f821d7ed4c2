"""Monthly aggregate marts that let many reports share one scan of each fact table.

A warehouse with a mart uses it for every report that needs no finer grain, with any filter on the
mart's columns. Other reports fall back to the fact table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from closebook.functions.calendar import ALL_MONTHS
from closebook.functions.measures import REVENUE_MEASURES
from closebook.operators.star import (
    expense_filters,
    aggregate_expenses,
    aggregate_revenue,
    revenue_filters,
)
from closebook.sources.folders import Location, materialize
from closebook.sources.warehouse import Warehouse


def revenue_mart(
    warehouse: Warehouse, by: Sequence[str], folder: Location | None = None
) -> DataFrame:
    """Aggregate all revenue by month, `by` and the active filter columns, for `Warehouse.with_marts(fact_revenue=...)`.

    Lines with an unknown product or currency are kept and flagged, since reports differ in which they need.
    """
    keys = dict.fromkeys(
        [
            *by,
            *revenue_filters(warehouse.selection),
            "in_dim_product",
            "in_dim_currency",
            "month",
        ]
    )
    monthly_df = aggregate_revenue(
        warehouse.unsliced(), list(keys), REVENUE_MEASURES, ALL_MONTHS, matching=()
    )
    return _materialize_mart(warehouse, monthly_df, folder)


def expense_mart(
    warehouse: Warehouse, by: Sequence[str], folder: Location | None = None
) -> DataFrame:
    """Aggregate all expenses by month, `by` and the active filter columns, for `Warehouse.with_marts(fact_opex=...)`."""
    keys = dict.fromkeys([*by, *expense_filters(warehouse.selection), "month"])
    return _materialize_mart(
        warehouse,
        aggregate_expenses(warehouse.unsliced(), list(keys), ALL_MONTHS),
        folder,
    )


def _materialize_mart(
    warehouse: Warehouse, monthly_df: DataFrame, folder: Location | None
) -> DataFrame:
    return materialize(
        monthly_df.withColumns(warehouse.settings.fiscal.columns("month")), folder
    )
