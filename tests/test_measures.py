from decimal import Decimal

from pyspark.sql import functions as F
from pytest import approx

from closebook import Slicers, Thresholds
from closebook.functions.frames import create_local_df
from closebook.functions.measures import AMBER, GREEN, RED, budget_status, trend_status
from closebook.plans import audits, bridges, customers, margin, slicing, summary, views
from tests.building import expense, line
from tests.comparing import rows_of, values


def evaluate_statuses(spark, status_fn, columns, pairs):
    amounts = [
        [None if amount is None else Decimal(amount) for amount in pair]
        for pair in pairs
    ]
    df = create_local_df(
        spark, amounts, ", ".join(f"{name} decimal(25,2)" for name in columns)
    )
    return [value for (value,) in rows_of(df.select(status_fn(Thresholds())))]


def test_budget_status_thresholds_are_inclusive(spark):
    cases = {
        ("102", "100"): GREEN,
        ("102.01", "100"): AMBER,
        ("1.05", "1"): AMBER,
        ("1050000000000000000.01", "1000000000000000000"): RED,
        ("-106", "-100"): RED,
        ("50", "0"): GREEN,
        ("50", None): GREEN,
    }
    assert evaluate_statuses(spark, budget_status, ["actual", "budget"], cases) == list(
        cases.values()
    )


def test_revenue_trend_status(spark):
    cases = {
        ("100", "100"): GREEN,
        ("99.99", "100"): AMBER,
        ("0.90", "1"): AMBER,
        ("89.99", "100"): RED,
        (None, "100"): RED,
        ("100", None): AMBER,
    }
    assert evaluate_statuses(
        spark, trend_status, ["net_revenue", "net_revenue_py"], cases
    ) == list(cases.values())


def test_revenue_totals_reconcile_across_reports(spark, sample):
    reports = [
        views.revenue_by_division_view(spark, sample),
        summary.monthly_profit_and_loss(spark, sample),
        customers.channel_revenue_yoy(spark, sample),
        customers.customer_product_drill(spark, sample),
        margin.margin_hierarchy_rollup(spark, sample).filter("level = 'class'"),
        audits.revenue_exclusion_walk(spark, sample)
        .filter("outcome = 'reported'")
        .selectExpr("net_amount net_revenue"),
    ]
    assert (
        len({report_df.agg(F.sum("net_revenue")).first()[0] for report_df in reports})
        == 1
    )


def test_waterfall_steps_sum_to_current_revenue(spark, sample):
    cards = summary.summary_cards(spark, sample).first()
    bars = values(
        bridges.variance_waterfall(spark, sample, "yoy"), "position", "amount"
    )
    *steps, current = (amount for _, amount in bars)
    assert (steps[0], current) == (
        float(cards.net_revenue_py),
        float(cards.net_revenue),
    )
    assert sum(steps) == approx(current)


def test_product_mix_shift_has_no_rate_effect_at_sku_level(spark, warehouse_of):
    prior_lines = [
        line(20251105, 100, quantity=10),
        line(20251105, 300, quantity=10, product_id="P2"),
    ]
    current_lines = [
        line(20261105, 150, quantity=15),
        line(20261105, 150, quantity=5, product_id="P2"),
    ]
    warehouse = warehouse_of(fact_revenue=prior_lines + current_lines)
    sku_bridge_df = bridges.sku_level_bridge(spark, warehouse).filter(
        "month = DATE '2026-11-01'"
    )
    assert values(bridges.variance_by_division(spark, warehouse), "rate", "volume") == [
        (-100, 0)
    ]
    assert values(sku_bridge_df, "rate_effect", "volume_effect") == [(0, -100)]


def test_product_line_shift_attributes_margin_change_to_mix_only(spark, warehouse_of):
    prior_lines = [
        line(20251105, 100, cogs=80),
        line(20251105, 100, cogs=40, product_id="P3"),
    ]
    current_lines = [
        line(20261105, 100, cogs=80),
        line(20261105, 300, cogs=120, product_id="P3"),
    ]
    mix_shift_df = margin.margin_mix_shift(
        spark, warehouse_of(fact_revenue=prior_lines + current_lines)
    )
    assert values(mix_shift_df, "margin_change_pp", "line_margin_pp", "mix_pp") == [
        approx((10, 0, 10))
    ]


def test_customer_bridge_reconciles_to_ytd_revenue(spark, sample):
    df = customers.customer_mix_bridge(spark, sample)
    assert df.filter(
        "net_revenue_py + won + grown + shrunk + lost <> net_revenue"
    ).isEmpty()
    assert (
        df.agg(F.sum("net_revenue")).first()[0]
        == summary.summary_cards(spark, sample).first().net_revenue_ytd
    )


def test_time_measures_shift_period_and_preserve_other_slicers(spark, warehouse_of):
    retail = [
        line(day, amount, customer_id="C2")
        for day, amount in ((20250205, 50), (20250805, 7), (20260205, 60))
    ]
    warehouse = warehouse_of(
        fact_revenue=[*retail, line(20250205, 1000), line(20260205, 1000)]
    )
    slicers = Slicers(channels=["retail"], fiscal_year=2026, fiscal_quarter=3)
    measures_df = slicing.sliced_revenue_measures(
        spark, warehouse, slicers, by=["territory"]
    )
    assert values(
        measures_df, "territory", "net_revenue", "net_revenue_py", "net_revenue_ytd"
    ) == [("West", 60, 50, 67)]


def test_category_exclusion_keeps_null_categories(spark, warehouse_of):
    categories = {"Payroll": 1, "Restructuring": 20, None: 300}
    warehouse = warehouse_of(
        fact_opex=[
            expense(actual=n, expense_category=name) for name, n in categories.items()
        ]
    )

    def get_actuals(**filters):
        return values(
            slicing.sliced_expense_measures(
                spark, warehouse, Slicers(**filters), by=[]
            ),
            "actual",
        )

    assert get_actuals(excluded_categories=["Restructuring"]) == [301]
    assert get_actuals(
        excluded_categories=["Restructuring"],
        expense_categories=["Payroll", "Restructuring"],
    ) == [1]
    assert get_actuals(departments=[]) == [None]
