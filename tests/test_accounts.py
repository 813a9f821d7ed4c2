"""Tests for per-account report packs and slicer values. All accounts are synthetic."""

import pytest

from closebook import Slicers
from closebook.functions.frames import create_local_df
from closebook.jobs.packs import publish_report_packs
from closebook.operators.security import CFO, DIVISION_HEAD
from closebook.plans.access import slicer_values
from closebook.sources.store import Store
from tests.building import expense, line
from tests.comparing import values


@pytest.fixture
def accounts(spark):
    rows = [
        ("a/b é", CFO),
        ("South", DIVISION_HEAD),
        ("nobody", DIVISION_HEAD),
        ("North", "Guest"),
        (None, CFO),
    ]
    return create_local_df(spark, rows * 2, "username string, role string")


def test_report_packs_enforce_roles_and_scope_slicers_per_page(
    spark, warehouse_of, accounts, output
):
    lines = [
        line(cogs=30),
        line(gross_amount=8, division_id="D2", product_id="P3"),
        line(20251105, 5, division_id="D2"),
    ]
    warehouse = warehouse_of(
        fact_revenue=lines,
        fact_opex=[expense(actual=101), expense(actual=150, cost_center_id="K2")],
    )
    slicers = Slicers(product_lines=["Syrups"], departments=["Research"])
    totals = values(
        publish_report_packs(spark, warehouse, accounts, output, slicers),
        "username",
        "page",
        "control_total",
    )
    expected = {
        "South": [8, 8, 8, 1, 3],
        "a/b é": [108, 8, 78, 1, 103],
        "nobody": [0, 0, 0, 1, 0],
    }
    assert totals == [
        (user, *page)
        for user, page_totals in expected.items()
        for page in enumerate(page_totals, 1)
    ]

    publish_report_packs(
        spark, warehouse, accounts.filter("username = 'South'"), output
    )
    published_df = Store.open(spark, output, "packs").read("margin_analysis")
    assert values(published_df, "username", "division") == [("South", "South")]


def test_division_head_can_select_only_own_division(spark, warehouse_of, accounts):
    warehouse = warehouse_of(
        fact_opex=[
            expense(),
            expense(expense_category=None),
            expense(expense_category="x", is_test_data=True),
        ]
    )
    slicer_values_df = slicer_values(spark, warehouse, accounts)
    assert values(
        slicer_values_df.filter("slicer = 'division'"), "username", "position", "value"
    ) == [
        ("South", 1, "South"),
        ("a/b é", 1, "North"),
        ("a/b é", 2, "South"),
    ]
    requesters_df = create_local_df(
        spark, [("nobody",), ("North",), ("stranger",)], "username string"
    )
    categories_df = slicer_values(spark, warehouse, accounts, requesters_df).filter(
        "slicer = 'expense_category'"
    )
    assert values(categories_df, "username", "position", "value") == [
        ("nobody", 1, "Payroll"),
        ("nobody", 2, None),
    ]
