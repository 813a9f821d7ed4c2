"""Test reports on small inputs against hand-calculated results, covering ties, null names, zero budgets and gaps."""

from datetime import date

import pytest

from closebook import Slicers
from closebook.plans import (
    bridges,
    currency,
    expenses,
    margin,
    revenue,
    slicing,
    summary,
)
from tests.building import expense, line, quote, make_rows
from tests.comparing import values

JULY, AUGUST, SEPTEMBER, OCTOBER, NOVEMBER = (
    date(2026, month, 1) for month in range(7, 12)
)
DIVISIONS = make_rows(
    "dim_division",
    *(
        (f"D{n}", name, None, None)
        for n, name in enumerate(["North", "South", None], 1)
    ),
)


def test_sliced_bridge_reconciles_with_null_units_or_revenue(spark, warehouse_of):
    lines = [
        line(20260905, 100, quantity=10),
        line(20261005, 144, quantity=12),
        line(20261105, 150, quantity=None),
    ]
    lines += [
        line(20260905, 20, quantity=2, product_id="P3"),
        line(20261005, None, quantity=3, product_id="P3"),
    ]
    bridge_df = slicing.sliced_bridge_measures(
        spark, warehouse_of(fact_revenue=lines), Slicers(fiscal_quarter=2)
    )
    assert values(bridge_df, *bridge_df.columns) == [("North", 30, 20, 30, 4, -24)]


def test_sliced_conversion_counts_lines_with_missing_fx_rate(spark, warehouse_of):
    lines = [
        line(gross_amount=1),
        line(gross_amount=10, currency_id="E"),
        *[line(20261005, currency_id="E")] * 2,
    ]
    warehouse = warehouse_of(
        fact_revenue=lines, fact_fx_rates=[quote(date(2026, 11, 2), 1.5)]
    )
    converted_df = slicing.sliced_currency_measures(
        spark, warehouse, Slicers(fiscal_year=2027)
    )
    assert values(converted_df, *converted_df.columns) == [("North", 16, 16, 0, 2)]


def test_trend_spans_thirteen_months_including_months_without_sales(
    spark, warehouse_of
):
    lines = [line(20241105, 50), line(20251105, 100), line(20251005, 8), line(20261205)]
    trend_df = summary.revenue_trend_vs_prior_year(
        spark, warehouse_of(fact_revenue=lines)
    )
    months = values(trend_df, "month", "net_revenue", "net_revenue_py", "yoy_pct")
    assert len(months) == 13
    assert months[:2] == [
        (date(2025, 11, 1), 100, 50, 1),
        (date(2025, 12, 1), None, None, None),
    ]
    assert months[-2:] == [(OCTOBER, None, 8, -1), (NOVEMBER, None, 100, -1)]


def test_leading_lines_keep_ties_and_rank_null_revenue_first(spark, warehouse_of):
    amounts = {
        ("D1", "P1"): None,
        ("D1", "P3"): 9,
        ("D2", "P1"): 5,
        ("D2", "P3"): 5,
        ("D3", "P1"): 4,
    }
    lines = [
        line(gross_amount=amount, division_id=ids[0], product_id=ids[1])
        for ids, amount in amounts.items()
    ]
    top_lines_df = summary.leading_lines_per_month(
        spark, warehouse_of(fact_revenue=lines, dim_division=DIVISIONS)
    )
    assert values(top_lines_df, "division_revenue_rank", "net_revenue") == [
        (1, None),
        (2, 9),
        (3, 5),
        (3, 5),
    ]


def test_card_direction_indicates_yoy_improvement(spark, warehouse_of):
    lines = [
        line(20251105, 100, cogs=40),
        line(20250705, 500),
        line(20261105, 300, cogs=120),
    ]
    warehouse = warehouse_of(
        fact_revenue=lines, fact_opex=[expense(20251101, 130), expense(20261101, 90)]
    )
    assert values(
        summary.card_yoy_directions(spark, warehouse),
        "card",
        "value",
        "value_py",
        "direction",
    ) == [
        ("gross_margin_pct", 0.6, 0.6, 0),
        ("gross_profit", 180, 60, 1),
        ("net_revenue", 300, 100, 1),
        ("net_revenue_r12m", 300, 600, -1),
        ("net_revenue_ytd", 300, 600, -1),
        ("opex_variance", -10, 30, 1),
    ]
    assert set(
        values(
            summary.card_yoy_directions(spark, warehouse, date(2025, 11, 1)),
            "direction",
        )
    ) == {None}


def test_product_line_trend_covers_last_thirteen_months_with_monthly_totals(
    spark, warehouse_of
):
    lines = [
        line(20251031),
        line(20251101, 1),
        line(gross_amount=2),
        line(gross_amount=3, product_id="P3"),
        line(20261201),
    ]
    trend_df = revenue.product_line_trend(spark, warehouse_of(fact_revenue=lines))
    assert values(trend_df, "net_revenue", "product_line", "month_total") == [
        (1, "Tablets", 1),
        (2, "Tablets", 5),
        (3, "Syrups", 5),
    ]


def test_empty_quarter_is_null_and_empty_month_is_zero(spark, warehouse_of):
    lines = [line(20250705, 1), line(20250905, 2), line(20260630, 4)]
    matrix_df = revenue.division_quarter_matrix(spark, warehouse_of(fact_revenue=lines))
    assert values(matrix_df, *matrix_df.columns) == [
        (2026, "North", 3, None, None, 4, 7, [1, 0, 2, *[0] * 8, 4])
    ]


def test_drill_through_avg_price_is_zero_for_zero_units(spark, warehouse_of):
    lines = [
        line(gross_amount=30, quantity=2),
        line(gross_amount=-10, quantity=-2, product_id="P3"),
    ]
    detail_df = revenue.drill_through_monthly(spark, warehouse_of(fact_revenue=lines))
    assert values(
        detail_df, "selection_type", "selection", "net_revenue", "avg_price"
    ) == [
        ("division", "North", 20, 0),
        ("product_line", "Syrups", -10, 5),
        ("product_line", "Tablets", 30, 15),
    ]


def test_margin_trend_aggregates_other_divisions_and_breaks_ties_by_name(
    spark, warehouse_of
):
    lines = [
        line(cogs=10),
        line(cogs=20, division_id="D2"),
        line(cogs=80, division_id="D3"),
    ]
    df = margin.margin_trend_top_divisions(
        spark, warehouse_of(fact_revenue=lines, dim_division=DIVISIONS), count=1
    )
    assert values(df, "position", "label", "gross_margin_pct") == [
        (1, "North", 0.9),
        (2, "Other", 0.5),
    ]


def test_scatter_margin_is_null_for_zero_revenue(spark, warehouse_of):
    lines = [
        line(cogs=None, quantity=4),
        line(gross_amount=0, cogs=5, division_id="D3"),
    ]
    scatter_df = margin.division_margin_scatter(
        spark, warehouse_of(fact_revenue=lines, dim_division=DIVISIONS)
    )
    assert values(
        scatter_df, "division", "units_sold", "gross_profit", "gross_margin_pct"
    ) == [
        (None, 1, -5, None),
        ("North", 4, 100, 1),
    ]


def test_opex_rollup_level_distinguishes_subtotals_from_null_names(spark, warehouse_of):
    centers = make_rows(
        "dim_cost_center",
        ("K1", "Lab", None, "R&D", None),
        ("K2", "Desk", None, "R&D", None),
    )
    warehouse = warehouse_of(
        fact_opex=[
            expense(actual=120),
            expense(actual=30, budget=0, cost_center_id="K2"),
        ],
        dim_cost_center=centers,
    )
    rollup_df = expenses.opex_hierarchy_rollup(spark, warehouse)
    assert values(rollup_df, "level", "cost_center", "variance", "variance_pct") == [
        ("cost_center", "Desk", 30, None),
        ("cost_center", "Lab", 20, 0.2),
        ("department", None, 50, 0.5),
        ("function_area", None, 50, 0.5),
        ("total", None, 50, 0.5),
    ]


def test_department_variance_excludes_restructuring_and_keeps_null_categories(
    spark, warehouse_of
):
    rows = [expense(actual=110), expense(actual=999, expense_category="Restructuring")]
    rows += [
        expense(actual=10, budget=None, cost_center_id="K2", expense_category=None)
    ]
    ranked_df = expenses.department_actual_vs_budget(
        spark, warehouse_of(fact_opex=rows)
    )
    assert values(ranked_df, "position", "department", "variance", "variance_pct") == [
        (1, "Research", 10, 0.1),
        (2, "Sales", 10, None),
    ]


def test_heatmap_cells_require_budget_and_five_percent_is_not_red(spark, warehouse_of):
    rows = [expense(20260701, 105), expense(20260801, 106), expense(20261001, 50, 0)]
    heatmap_df = expenses.opex_variance_heatmap(spark, warehouse_of(fact_opex=rows))
    assert values(
        heatmap_df, "pct_jul", "pct_aug", "pct_sep", "pct_oct", "red_months"
    ) == [(0.05, 0.06, None, None, 1)]


def test_gap_ends_overrun_episode_and_offset_overrun_is_timing_variance(
    spark, warehouse_of
):
    actuals = {1: 120, 2: 80, 4: 120, 5: 102, 7: 103, 8: 110, 11: 103, 12: 500}
    rows = [
        expense(20260001 + 100 * month, actual) for month, actual in actuals.items()
    ]
    episodes_df = expenses.opex_overrun_episodes(spark, warehouse_of(fact_opex=rows))
    assert values(episodes_df, *episodes_df.columns[1:]) == [
        (date(2026, 1, 1), date(2026, 1, 1), 1, 1, 20, False, True),
        (date(2026, 4, 1), date(2026, 4, 1), 1, 1, 20, False, False),
        (JULY, AUGUST, 2, 1, 13, False, False),
        (NOVEMBER, NOVEMBER, 1, 0, 3, True, False),
    ]


@pytest.fixture
def two_months(warehouse_of):
    return warehouse_of(
        fact_revenue=[
            line(20260805, 100, quantity=10),
            line(20261005, 144, quantity=12),
        ]
    )


def test_margin_waterfall_attributes_first_month_to_mix_and_compares_across_gaps(
    spark, two_months
):
    assert values(
        bridges.margin_waterfall(spark, two_months), "month", "position", "amount"
    ) == [
        *((AUGUST, position, amount) for position, amount in enumerate([0, 0, 100], 1)),
        *(
            (OCTOBER, position, amount)
            for position, amount in enumerate([20, 20, 4], 1)
        ),
    ]


def test_period_waterfall_uses_baseline_from_before_period(spark, two_months):
    mix_df = bridges.period_margin_waterfall(spark, two_months).filter(
        "component = 'mix'"
    )
    assert values(mix_df, "period", "amount") == [
        ("Full Year", 104),
        ("Q1", 100),
        ("Q2", 4),
    ]
    q2_df = bridges.period_margin_waterfall(
        spark, two_months, Slicers(fiscal_quarter=2)
    )
    assert values(q2_df, "position", "period", "amount") == [
        (1, "Q2", 20),
        (2, "Q2", 20),
        (3, "Q2", 4),
        (4, "Q2", 0),
    ]


def test_board_bridge_covers_completed_quarters_and_discontinued_lines(
    spark, warehouse_of
):
    lines = [
        line(20250705, 100, quantity=10),
        line(20260905, 144, quantity=12),
        line(20261005),
    ]
    lines += [line(20250805, 7, product_id="P3")]
    bridge_df = bridges.quarterly_board_bridge(spark, warehouse_of(fact_revenue=lines))
    assert values(bridge_df, *bridge_df.columns[1:]) == [
        (2026, 1, 107, 0, 0, 0, 107),
        (2027, 1, 144, 107, 13, 13, 11),
    ]


def test_fx_rate_coverage_counts_days_and_conflicts_for_foreign_currencies(
    spark, warehouse_of
):
    rates = [
        quote(date(2026, 11, day), rate)
        for day, rate in ((2, 1), (2, 2), (3, 3), (4, None))
    ]
    lines = [line(), line(currency_id="E"), line(20261005, None, currency_id="E")]
    warehouse = warehouse_of(
        fact_revenue=lines, fact_fx_rates=[*rates, quote(date(2025, 10, 1), 1)]
    )
    coverage_df = currency.fx_rate_coverage(spark, warehouse)
    assert values(coverage_df, *coverage_df.columns) == [
        ("EUR", OCTOBER, 1, 0, 0, 0, None, True),
        ("EUR", NOVEMBER, 1, 100, 2, 1, 2, False),
    ]
