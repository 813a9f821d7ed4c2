from datetime import timedelta

import pytest

from closebook.jobs import validation
from closebook.jobs.history import latest_validation_results
from closebook.jobs.validation import CHECK_ERROR_SENTINEL, POST_REFRESH_CHECKS
from closebook.sources.logs import ALERT_LOG, FINDINGS_LOG, LEDGER_LOG, VALIDATION_LOG
from tests.building import RUN_TIME, make_clean_facts, line, posting
from tests.comparing import values


def repeats(num_ids):
    return [line(transaction_id=f"R{i}") for i in range(num_ids)] * 2


def test_clean_load_passes_without_alerts(spark, warehouse_of, output, logged, caplog):
    with caplog.at_level("INFO", "closebook"):
        results_df = validation.post_refresh_validation(
            spark, warehouse_of(fact_revenue=[line()]), output
        )
    assert values(results_df, "check_no", "passed", "row_count", "detail") == [
        (n, True, 0, "clean") for n in range(1, 7)
    ]
    assert values(logged(VALIDATION_LOG), "check_name") == sorted(
        check.name for check in POST_REFRESH_CHECKS
    )
    assert logged(ALERT_LOG).isEmpty()
    assert "6 of 6 checks passed" in caplog.text


@pytest.mark.parametrize(
    ("lines", "failures"),
    [
        ([], {"Row count deviation": 1}),
        ([line(division_id=None)], {"Orphan keys: revenue -> division": 1}),
        (
            [line(product_id="P1 "), line(product_id="new")],
            {"Orphan keys: revenue -> product": 1},
        ),
        ([line(adjustment_amount=None)], {"Null revenue amounts": 1}),
        (repeats(3), {"Duplicate transaction IDs": 3}),
        (repeats(8), {"Duplicate transaction IDs": 5}),
        (
            [line(_loaded_at=RUN_TIME - timedelta(hours=18, minutes=1))],
            {"Row count deviation": 1, "Refresh freshness (>18 hours stale)": 1},
        ),
    ],
)
def test_each_defect_fails_corresponding_check(
    spark, warehouse_of, output, logged, lines, failures
):
    failed_df = validation.post_refresh_validation(
        spark, warehouse_of(fact_revenue=lines), output
    ).filter("NOT passed")
    assert dict(values(failed_df, "check_name", "row_count")) == failures
    assert all(
        text.startswith(f"{count} issue(s) found: {{")
        for count, text in values(failed_df, "row_count", "detail")
    )
    assert logged(ALERT_LOG).count() == 1


def test_check_error_does_not_affect_other_checks(spark, warehouse_of, output):
    warehouse = warehouse_of(fact_revenue=[line()])
    broken_warehouse = warehouse.with_frames(
        dim_product=warehouse.table("dim_product").drop("product_id")
    )
    (failed_check,) = (
        validation.post_refresh_validation(spark, broken_warehouse, output)
        .filter("NOT passed")
        .collect()
    )
    assert (failed_check.check_no, failed_check.row_count) == (3, CHECK_ERROR_SENTINEL)
    assert "product_id" in failed_check.detail


def test_suite_uses_run_time_and_logs_findings(spark, warehouse_of, output, logged):
    warehouse = warehouse_of(**make_clean_facts())
    assert set(
        values(validation.validation_query_suite(spark, warehouse, output), "passed")
    ) == {True}
    assert logged(ALERT_LOG).isEmpty()
    next_day = RUN_TIME + timedelta(days=1)
    failed_df = validation.validation_query_suite(
        spark, warehouse, output, next_day
    ).filter("NOT passed")
    assert values(failed_df, "check_name", "findings") == [
        ("freshness", 2),
        ("row_count", 2),
    ]
    assert (
        values(logged(FINDINGS_LOG), "check_name")
        == ["freshness"] * 2 + ["row_count"] * 2
    )
    assert (
        '"hours_since_refresh":26'
        in values(logged(FINDINGS_LOG).filter("check_name = 'freshness'"), "finding")[0]
    )
    assert values(logged(ALERT_LOG), "run_time", "job") == [
        (next_day, "validation_query_suite")
    ]


def test_only_failed_ledger_reconciliations_are_logged(
    spark, warehouse_of, output, logged
):
    posting_date = RUN_TIME.date().replace(month=11)
    warehouse = warehouse_of(
        fact_revenue=[
            line(gross_amount=1001),
            line(gross_amount=1001.01, division_id="D2"),
        ],
        gl_extract=[
            posting(None, posting_date, 1000),
            posting(None, posting_date, 1000, division_id="D2"),
        ],
    )
    reconciliation_df = validation.gl_monthly_reconciliation(spark, warehouse, output)
    assert values(reconciliation_df, "division", "passed") == [
        ("North", True),
        ("South", False),
    ]
    assert values(logged(LEDGER_LOG), "division", "difference") == [("South", 1.01)]
    assert values(logged(ALERT_LOG), "job") == ["gl_monthly_reconciliation"]


def test_missing_days_are_backfilled_once_and_existing_runs_are_preserved(
    spark, warehouse_of, output, logged
):
    validation.post_refresh_validation(
        spark, warehouse_of(fact_revenue=repeats(1)), output
    )
    for _ in range(2):
        latest_df = latest_validation_results(
            spark, warehouse_of(fact_revenue=[line()]), output, days=3
        )
    assert logged(VALIDATION_LOG).count() == 3 * len(POST_REFRESH_CHECKS)
    assert values(
        latest_df.filter("failed_runs > 0"), "check_name", "status", "failed_runs"
    ) == [
        ("duplicates", "fail", 1),
        ("loaded_today", "pass", 2),
    ]
