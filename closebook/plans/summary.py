"""Executive summary reports: monthly company performance and variance to plan."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebook.functions.amounts import (
    null_safe_subtract,
    cast_money,
    coalesce_zero,
    safe_divide,
    sortable_ratio,
    sum_measures,
    sum_money,
    sum_money_or_zero,
)
from closebook.functions.calendar import Months
from closebook.functions.frames import create_single_row_df, union_by_name
from closebook.functions.measures import budget_status, growth, margin_pct
from closebook.operators.periods import (
    with_prior_period,
    sum_period_to_date,
    prior_year_value,
)
from closebook.operators.ranking import row_number_in_group
from closebook.operators.star import aggregate_expenses, aggregate_revenue
from closebook.operators.versions import revenue_plan
from closebook.plans.views import REVENUE_GRAIN, revenue_rank
from closebook.sources.warehouse import Source, Warehouse

TREND_MONTHS = 13


def summary_cards(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row of report month KPIs: revenue, growth, running totals, margin and expense variance to budget."""
    warehouse = Warehouse.open(spark, source)
    month = Months.ending(warehouse.report_month)
    ytd_period = warehouse.settings.fiscal.year_to_date(month.last)
    revenue = aggregate_revenue(
        warehouse, ["month"], ["net_revenue", "cogs"], month.reaching_back(12)
    )
    totals = union_by_name(
        [revenue, aggregate_expenses(warehouse, ["month"], month)]
    ).agg(
        sum_money_or_zero("net_revenue", month.contain()).alias("net_revenue"),
        sum_money_or_zero("cogs", month.contain()).alias("cogs"),
        sum_money_or_zero("net_revenue", month.shifted(-12).contain()).alias(
            "net_revenue_py"
        ),
        sum_money_or_zero("cogs", month.shifted(-12).contain()).alias("cogs_py"),
        sum_money_or_zero("net_revenue", ytd_period.contain()).alias("net_revenue_ytd"),
        sum_money_or_zero("net_revenue", month.reaching_back(11).contain()).alias(
            "net_revenue_r12m"
        ),
        *sum_measures(["actual", "budget"]),
    )
    return totals.select(
        "net_revenue",
        "net_revenue_py",
        growth().alias("yoy_pct"),
        "net_revenue_ytd",
        "net_revenue_r12m",
        null_safe_subtract("net_revenue", "cogs").alias("gross_profit"),
        margin_pct().alias("gross_margin_pct"),
        (100 * (margin_pct() - margin_pct("net_revenue_py", "cogs_py"))).alias(
            "margin_change_pp"
        ),
        null_safe_subtract("actual", "budget").alias("opex_variance"),
        budget_status(warehouse.settings.thresholds).alias("opex_status"),
    )


def card_yoy_directions(
    spark: SparkSession, source: Source, month: date | None = None
) -> DataFrame:
    """Compare each KPI card's value for `month` (default: the report month) with its prior-year value.

    `direction` is 1 if the value improved, -1 if it worsened and 0 if it is unchanged. Lower is better for
    expense variance. A value is null if its period has no rows.
    """
    warehouse = Warehouse.open(spark, source)
    current_period = Months.ending(month or warehouse.report_month)
    revenue = aggregate_revenue(
        warehouse,
        ["month"],
        ["net_revenue", "cogs"],
        current_period.reaching_back(23),
        empty_as_zero=True,
    )
    expenses = aggregate_expenses(
        warehouse, ["month"], current_period.reaching_back(12), empty_as_zero=True
    )

    def build_kpis(period: Months) -> dict[str, Column]:
        net_revenue = sum_money("net_revenue", period.contain())
        gross_profit = sum_money(F.expr("net_revenue - cogs"), period.contain())
        return {
            "net_revenue": net_revenue,
            "net_revenue_ytd": sum_money(
                "net_revenue",
                warehouse.settings.fiscal.year_to_date(period.last).contain(),
            ),
            "net_revenue_r12m": sum_money(
                "net_revenue", period.reaching_back(11).contain()
            ),
            "gross_profit": gross_profit,
            "gross_margin_pct": sortable_ratio(gross_profit, net_revenue),
            "opex_variance": sum_money(F.expr("actual - budget"), period.contain()),
        }

    def build_card(name: str, value: Column, prior_value: Column) -> Column:
        amounts = {
            "value": value,
            "value_py": prior_value,
            "change": value - prior_value,
        }
        amount_cols = (
            amount.cast("double").alias(key) for key, amount in amounts.items()
        )
        return F.struct(F.lit(name).alias("card"), *amount_cols)

    current_kpis = build_kpis(current_period)
    prior_kpis = build_kpis(current_period.shifted(-12))
    card_array = F.array(
        *(
            build_card(name, current_kpis[name], prior_kpis[name])
            for name in current_kpis
        )
    )
    cards = union_by_name([revenue, expenses]).agg(card_array.alias("cards"))
    direction = F.expr(
        "CAST(signum(change) AS int) * if(card = 'opex_variance', -1, 1)"
    )
    return cards.select(F.inline("cards")).withColumn("direction", direction)


def revenue_ytd_vs_plan(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each division's fiscal YTD revenue with the latest approved plan."""
    warehouse = Warehouse.open(spark, source)
    ytd_period = warehouse.settings.fiscal.year_to_date(warehouse.report_month)
    actuals_and_plan = union_by_name(
        [
            aggregate_revenue(warehouse, ["division"], months=ytd_period),
            revenue_plan(warehouse, ytd_period),
        ]
    )
    return (
        actuals_and_plan.groupBy("division")
        .agg(
            sum_money_or_zero("net_revenue").alias("actual_ytd"),
            sum_money("amount").alias("plan_ytd"),
        )
        .withColumns(
            {
                "gap": cast_money(F.expr("actual_ytd - plan_ytd")),
                "attainment": safe_divide("actual_ytd", "plan_ytd"),
            }
        )
    )


def revenue_trend_vs_prior_year(spark: SparkSession, source: Source) -> DataFrame:
    """Compare monthly company revenue year over year for the last 13 months, including months without sales."""
    warehouse = Warehouse.open(spark, source)
    trend_period = Months.ending(warehouse.report_month, TREND_MONTHS)
    month_spine = create_single_row_df(spark).select(
        F.explode(trend_period.as_array()).alias("month")
    )
    monthly = union_by_name(
        [
            aggregate_revenue(
                warehouse, ["month"], months=trend_period.reaching_back(12)
            ),
            month_spine,
        ]
    )
    with_prior_year = with_prior_period(
        monthly, ["month"], ["net_revenue"], {"month": F.add_months("month", 12)}
    )
    trend = with_prior_year.filter(trend_period.contain()).withColumnRenamed(
        "prior_net_revenue", "net_revenue_py"
    )
    return trend.withColumn("yoy_pct", growth())


def division_revenue_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Rank divisions by revenue within each month, with prior-year revenue and share of the monthly total."""
    warehouse = Warehouse.open(spark, source)
    months = warehouse.period.reaching_back(12)
    monthly = aggregate_revenue(
        warehouse, ["month", "division"], months=months, empty_as_zero=True
    )
    with_prior_year = monthly.withColumn(
        "net_revenue_py",
        cast_money(coalesce_zero(prior_year_value("net_revenue", ["division"]))),
    )
    return with_prior_year.filter(warehouse.period.contain()).withColumns(
        {
            "position": row_number_in_group("month", "net_revenue", "division"),
            "share": safe_divide(
                "net_revenue", F.sum("net_revenue").over(Window.partitionBy("month"))
            ),
        }
    )


def leading_lines_per_month(
    spark: SparkSession, source: Source, ranks: int = 3
) -> DataFrame:
    """Return the top-ranked rows of the revenue view for each month. Ties can yield more than `ranks` rows."""
    monthly = aggregate_revenue(
        Warehouse.open(spark, source), ["month", *REVENUE_GRAIN]
    )
    return monthly.withColumn("division_revenue_rank", revenue_rank()).filter(
        F.col("division_revenue_rank") <= ranks
    )


def monthly_profit_and_loss(spark: SparkSession, source: Source) -> DataFrame:
    """Return the company's monthly income statement, from gross revenue to operating income.

    Expenses are not allocated to divisions, products or channels, so expenses and the line items derived
    from them are null when a slicer or role selects only part of the company.
    """
    warehouse = Warehouse.open(spark, source)
    months = warehouse.period.reaching_back(11)
    line_items = ["gross_revenue", "returns", "adjustments", "net_revenue", "cogs"]
    expenses = aggregate_expenses(warehouse, ["month"], months).selectExpr(
        "month", "actual AS opex"
    )
    revenue_and_expenses = union_by_name(
        [aggregate_revenue(warehouse, ["month"], line_items, months), expenses]
    )
    operating_income = cast_money(F.expr("net_revenue - cogs - opex"))
    statement = revenue_and_expenses.groupBy("month").agg(
        *sum_measures([*line_items, "opex"], empty_as_zero=True)
    )
    if not warehouse.selection.is_whole_company:
        statement = statement.withColumn("opex", cast_money(F.lit(None)))
    return statement.select(
        "month",
        *line_items,
        null_safe_subtract("net_revenue", "cogs").alias("gross_profit"),
        "opex",
        operating_income.alias("operating_income"),
        safe_divide(operating_income, "net_revenue").alias("operating_margin_pct"),
        sum_period_to_date(
            operating_income,
            [warehouse.settings.fiscal.columns("month")["fiscal_year"]],
        ).alias("operating_income_ytd"),
    ).filter(warehouse.period.contain())
