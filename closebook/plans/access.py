"""Revenue and slicer values available to each user under row-level security."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebook.functions.frames import create_single_row_df, union_by_name
from closebook.operators.security import get_valid_accounts, shown_to_all, visible_to
from closebook.operators.star import aggregate_expenses, aggregate_revenue
from closebook.sources.warehouse import Source, Warehouse

# Maps each slicer to the dimension that supplies its values, in a column of the same name.
SLICER_DIMENSIONS = {
    "product_line": "dim_product",
    "channel": "dim_customer",
    "department": "dim_cost_center",
    "fiscal_year": "dim_date",
}
QUARTER_CHOICES = ("Q1", "Q2", "Q3", "Q4", "Full Year")


def revenue_by_user(spark: SparkSession, source: Source, users: DataFrame) -> DataFrame:
    """Return the yearly revenue by division that is visible to each of the `users` (username, role).

    This evaluates many accounts at once, for example to review the access rules before
    publishing. To run any report as a single user, see `Warehouse.for_user`.
    """
    revenue = aggregate_revenue(
        Warehouse.open(spark, source),
        ["division", "fiscal_year"],
        ["net_revenue", "cogs"],
    )
    return visible_to(users.select("role", "username").distinct(), revenue)


def slicer_values(
    spark: SparkSession,
    source: Source,
    accounts: DataFrame,
    asking: DataFrame | None = None,
) -> DataFrame:
    """Return the values each user may select in every slicer, with their sort position.

    Roles come from `accounts` (username, role). `asking` optionally limits the result to the given users.
    Users without an account or a known role get no rows, and a division head sees only their own division.
    """
    warehouse = Warehouse.open(spark, source).company_wide()
    users = get_valid_accounts(accounts)
    if asking is not None:
        users = users.join(asking, "username", "left_semi")
    sources = {
        slicer: warehouse.table(table) for slicer, table in SLICER_DIMENSIONS.items()
    }
    sources["expense_category"] = aggregate_expenses(warehouse, ["expense_category"])
    sources["fiscal_quarter"] = create_single_row_df(spark).select(
        F.explode(F.lit(list(QUARTER_CHOICES))).alias("fiscal_quarter")
    )
    shared_values = union_by_name(
        df.selectExpr(f"'{name}' AS slicer", f"string({name}) AS value")
        for name, df in sources.items()
    )
    divisions = warehouse.table("dim_division").selectExpr(
        "'division' AS slicer", "division AS value", "division"
    )
    allowed_values = union_by_name(
        [
            shown_to_all(users, shared_values.distinct()),
            visible_to(users, divisions.distinct()),
        ]
    )
    window = Window.partitionBy("username", "role", "slicer").orderBy(
        F.asc_nulls_last("value")
    )
    return allowed_values.select(
        "username",
        "role",
        "slicer",
        "value",
        F.row_number().over(window).alias("position"),
    )
