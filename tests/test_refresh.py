from datetime import timedelta

import pytest
from pyspark.errors import AnalysisException

from closebook import Settings, Slicers, User, Warehouse
from closebook.functions.frames import create_local_df
from closebook.jobs.pages import PAGES, all_pages_refresh, get_user_pages_store
from closebook.jobs.refresh import daily_refresh_run, morning_import_run
from closebook.jobs.validation import post_refresh_validation
from closebook.operators.marts import revenue_mart
from closebook.operators.security import CFO, DIVISION_HEAD, find_user
from closebook.plans.summary import division_revenue_ranking
from closebook.plans.views import VIEWS
from closebook.sources.folders import Location
from closebook.sources.logs import ALERT_LOG, REFRESH_LOG, VALIDATION_LOG
from closebook.sources.store import Store
from tests.building import RUN_TIME, append_parquet_file, expense, line
from tests.comparing import assert_same_result, values


def test_every_refresh_appends_log_row(spark, warehouse_of, output, logged):
    clean = warehouse_of(
        fact_revenue=[line()], fact_opex=[expense(), expense(20261001)]
    )
    assert values(daily_refresh_run(spark, clean, output), "message") == [
        "success: revenue_rows=1, opex_rows=2"
    ]
    daily_refresh_run(
        spark, warehouse_of(fact_revenue=[line(division_id=None)] * 3), output
    )
    with pytest.raises(AnalysisException):
        daily_refresh_run(spark, clean.with_frames(fact_opex=spark.range(1)), output)
    success, failure, error = logged(REFRESH_LOG).orderBy("run_id").collect()
    assert [run.status for run in (success, failure, error)] == [
        "success",
        "failed",
        "failed",
    ]
    assert failure.error_message == "orphan_keys=3, duplicates=1"
    assert "is_test_data" in error.error_message
    assert values(logged(ALERT_LOG), "run_id") == [failure.run_id, error.run_id]
    assert success.run_start < success.run_end <= failure.run_start


def test_import_publishes_views_even_if_validation_fails(spark, dirty, output, logged):
    warehouse = Warehouse(spark, str(dirty)).with_settings(reporting_schema="reporting")
    for _ in range(2):
        assert set(
            values(morning_import_run(spark, warehouse, output), "validation_pass")
        ) == {False}
    for name, view in VIEWS.items():
        assert_same_result(spark.table(f"reporting.v_rpt_{name}"), view(warehouse))
    assert values(logged(REFRESH_LOG), "status") == ["failed"] * 2
    assert values(logged(ALERT_LOG), "job") == ["morning_import_run"] * 2


def test_same_day_reimport_publishes_new_rows(spark, warehouse_of, output):
    warehouse = warehouse_of(fact_revenue=[line(gross_amount=1)])
    morning_import_run(spark, warehouse, output)
    append_parquet_file(warehouse.root, "fact_revenue", [line(gross_amount=50)])
    assert values(morning_import_run(spark, warehouse, output), "total") == [
        0,
        51,
        51,
        51,
    ]


def test_readers_see_previous_snapshot_until_import_commits(
    spark, warehouse_of, output, stopped_at_commit
):
    morning_import_run(spark, warehouse_of(fact_revenue=[line(gross_amount=1)]), output)
    next_day = warehouse_of(fact_revenue=[line(gross_amount=2)]).with_settings(
        run_time=RUN_TIME + timedelta(days=1)
    )
    with stopped_at_commit():
        morning_import_run(spark, next_day, output)
    assert values(
        Store.open(spark, output, "reporting").read("margin_bridge"), "net_revenue"
    ) == [1]
    assert values(spark.table("v_rpt_margin_bridge"), "net_revenue") == [1]
    assert set(
        values(morning_import_run(spark, next_day, output), "validation_pass")
    ) == {True}
    assert values(spark.table("v_rpt_margin_bridge"), "net_revenue") == [2]


def test_pages_from_marts_match_reports_from_fact_tables(spark, dirty, output, logged):
    user = User("Ørvund Biologics", DIVISION_HEAD)
    slicers = Slicers(
        channels=["direct"], excluded_categories=["Payroll"], fiscal_year=2027
    )
    post_refresh_validation(spark, dirty, output)
    row_counts = dict(
        values(
            all_pages_refresh(spark, dirty, output, user, slicers),
            "visual",
            "row_count",
        )
    )
    store = get_user_pages_store(Location(spark, output), user)
    warehouse = Warehouse(spark, str(dirty)).for_user(user)
    page_slicers = {
        "revenue_deep_dive": Slicers(channels=["direct"]),
        "opex_tracking": Slicers(excluded_categories=["Payroll"]),
    }
    for page, visuals in PAGES.items():
        filtered = warehouse.sliced(Slicers(fiscal_year=2027)).sliced(
            page_slicers.get(page, Slicers())
        )
        for visual, query in visuals.items():
            assert_same_result(
                store.read(visual),
                query(spark, dirty if page == "data_quality" else filtered),
            )
            assert row_counts[visual] == store.read(visual).count() > 0
    assert set(values(store.read("division_ranking"), "division")) == {user.username}
    assert row_counts["check_results"] == logged(VALIDATION_LOG).count() == 6


@pytest.mark.parametrize(
    "user", [None, User("someone", "Guest"), "a name without accounts"]
)
def test_page_refresh_requires_user_with_known_role(spark, dirty, output, user):
    with pytest.raises(PermissionError):
        all_pages_refresh(spark, Warehouse(spark, str(dirty), Settings()), output, user)


def test_role_is_resolved_from_accounts_table(spark, dirty, output):
    # Synthetic accounts: one is duplicated and one has conflicting roles.
    rows = [
        ("North", DIVISION_HEAD),
        ("North", DIVISION_HEAD),
        ("visitor", "Guest"),
        ("both", CFO),
        ("both", DIVISION_HEAD),
    ]
    accounts_df = create_local_df(spark, rows, "username string, role string")
    assert find_user("North", CFO, accounts_df) == User("North", DIVISION_HEAD)
    for user in ("visitor", "both", User("stranger", CFO)):
        with pytest.raises(PermissionError):
            all_pages_refresh(spark, dirty, output, user, accounts=accounts_df)


def test_mart_replaces_fact_table_only_when_it_has_required_columns(spark, dirty):
    warehouse = Warehouse(spark, str(dirty))
    mart_warehouse = warehouse.with_marts(
        fact_revenue=revenue_mart(warehouse, ["division"])
    )

    def reads_fact_table(slicers):
        report_df = division_revenue_ranking(spark, mart_warehouse.sliced(slicers))
        return any("fact_revenue" in path for path in report_df.inputFiles())

    assert not reads_fact_table(Slicers(divisions=["a"]))
    assert reads_fact_table(Slicers(channels=["direct"]))
    assert not mart_warehouse.with_frames(
        fact_revenue=warehouse.table("fact_revenue").limit(0)
    ).marts
