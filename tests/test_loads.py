"""Test that landed files are loaded exactly once and malformed lines are quarantined.

All input lines are synthetic, and many are deliberately malformed.
"""

from datetime import date, datetime

import pytest

from closebook.jobs.compaction import fold_merged_changes
from closebook.jobs.daily import landed_files_to_reports_run
from closebook.jobs.loads import (
    QUARANTINE,
    REVENUE_UPSERT,
    fx_file_upsert,
    late_returns_merge,
    opex_file_load,
    revenue_file_load,
)
from closebook.plans.views import revenue_by_division_view
from closebook.sources.logs import ALERT_LOG
from closebook.sources.store import Store
from closebook.streaming.revenue import stream_latest_invoice_lines
from tests.building import append_parquet_file, expense, make_landed_file, line, quote
from tests.comparing import assert_same_result, count_stored_rows, values


def make_revenue_csv_line(
    transaction_id="A", date_key=20261105, gross="100", returned="0", flag="False"
):
    return (
        f"{transaction_id},D1,P1,C1,U,{date_key},{gross},{returned},0,0,1,{flag},False"
    )


def read_reject_reasons(spark, output, area):
    return dict(
        values(
            Store.open(spark, output, area).read(QUARANTINE),
            "line_text",
            "reject_reason",
        )
    )


def test_revenue_load_quarantines_malformed_lines(spark, warehouse_of, output):
    rejected = {
        "": "field_count",
        make_revenue_csv_line() + ",": "field_count",
        make_revenue_csv_line('"A,B"'): "field_count",
        make_revenue_csv_line("", gross="x"): "missing_id",
        **{
            make_revenue_csv_line(gross=amount): "bad_value"
            for amount in ("1e3", "1.234", " 1", "+1", "1.", "١", "9" * 14)
        },
        make_revenue_csv_line(date_key=2026115): "bad_value",
        make_revenue_csv_line(flag="yes"): "bad_value",
        make_revenue_csv_line(flag="falſe"): "bad_value",
    }
    accepted = [
        make_revenue_csv_line(" ", 20261399, "-0.5", flag="tRUE"),
        "B" + "," * 12,
    ]
    warehouse = warehouse_of(
        landing_lines=make_landed_file("revenue", [*accepted, *rejected])
    )
    valid_df = revenue_file_load(spark, warehouse, output).filter(
        "reject_reason IS NULL"
    )
    rows = values(
        valid_df, "transaction_id", "date_key", "gross_amount", "is_intercompany"
    )
    assert rows == [(" ", 20261399, -0.5, True), ("B", None, None, None)]
    assert read_reject_reasons(spark, output, "revenue_load") == rejected


def test_opex_load_accepts_fully_quoted_fields(spark, warehouse_of, output):
    rejected = {
        'K1,20261101,"Fees ""x""",1,2,False': "bad_quotes",
        'K1,20261101, "Fees",1,2,False': "bad_quotes",
        "K1,20261101,Fees, legal,1,2,False": "field_count",
        '"",20261101,Fees,1,2,False': "missing_id",
        'K1,20261101,Fees,"1,000",2,False': "bad_value",
        "error, " * 50_000: "field_count",
    }
    accepted = ['K1,20261101,"Fees, legal","1.5","",False', '"K2","20261101",,,,']
    loaded_df = opex_file_load(
        spark,
        warehouse_of(landing_lines=make_landed_file("opex", [*accepted, *rejected])),
        output,
    )
    assert values(
        loaded_df,
        "cost_center_id",
        "expense_category",
        "actual_amount",
        "budget_amount",
    ) == [
        ("K1", "Fees, legal", 1.5, None),
        ("K2", None, None, None),
    ]
    assert read_reject_reasons(spark, output, "opex_load") == rejected


def test_fx_upsert_replaces_all_rows_for_same_date(spark, warehouse_of, output):
    existing = [
        quote(date(2026, 12, 1), 1.1),
        quote(date(2026, 12, 1), 1.2),
        quote(None, 1.3),
        quote(None, 1.3),
    ]
    invalid = [
        "EUR/USD,2026-02-30,1",
        "eur/USD,2026-12-03,1",
        "EUR/USD,2026-12-03,0.000",
        "EUR/USD,2026-12-3,1",
    ]
    landed = make_landed_file(
        "fx",
        [
            "EUR/USD,2026-12-01,1.4",
            "EUR/USD,2026-12-01,1.5",
            "EUR/USD,2026-12-02,1.6",
            *invalid,
        ],
    )
    merged_df = fx_file_upsert(
        spark, warehouse_of(fact_fx_rates=existing, landing_lines=landed), output
    )
    assert values(merged_df, "rate", "action") == [(1.3, "unchanged")] * 2 + [
        (1.5, "updated"),
        (1.6, "inserted"),
    ]
    assert read_reject_reasons(spark, output, "fx_merge") == dict.fromkeys(
        invalid, "bad_value"
    )


def test_loaded_files_record_whether_header_matches(
    spark, warehouse_of, output, logged
):
    (invalid_header,), (valid_header,) = make_landed_file("fx", []), make_landed_file(
        "fx", []
    )
    valid_header["line_text"] = "currency_pair,rate_date,rate"
    fx_file_upsert(
        spark, warehouse_of(landing_lines=[invalid_header, valid_header]), output
    )
    files = dict(
        values(
            Store.open(spark, output, "fx_merge").read("loaded_files"),
            "file_name",
            "header_matches",
        )
    )
    assert files == {
        invalid_header["file_name"]: False,
        valid_header["file_name"]: True,
    }
    assert values(logged(ALERT_LOG), "message") == [
        f"{invalid_header['file_name']} has a wrong header"
    ]


def test_subsequent_run_loads_only_new_files(spark, warehouse_of, output):
    warehouse = warehouse_of(
        landing_lines=make_landed_file("revenue", [make_revenue_csv_line("A"), "junk"])
    )
    revenue_file_load(spark, warehouse, output)
    append_parquet_file(
        warehouse.root,
        "landing_lines",
        make_landed_file("revenue", [make_revenue_csv_line("B")]),
    )
    assert values(revenue_file_load(spark, warehouse, output), "transaction_id") == [
        None,
        "A",
        "B",
    ]


@pytest.mark.parametrize(
    "job", [revenue_file_load, opex_file_load, late_returns_merge, fx_file_upsert]
)
def test_reruns_are_idempotent_after_interrupted_commit(
    spark, dirty, output, stopped_at_commit, job
):
    with stopped_at_commit():
        job(spark, dirty, output)
    job(spark, dirty, output)
    assert_same_result(job(spark, dirty, output), job(spark, dirty))


def test_late_return_restates_invoice_month(spark, warehouse_of, output):
    warehouse = warehouse_of(
        fact_revenue=[line(20260105, transaction_id="A")] * 2,
        landing_lines=make_landed_file(
            "revenue", [make_revenue_csv_line("A", 20260105, returned="-40")]
        ),
    )
    restated = warehouse.with_frames(
        fact_revenue=late_returns_merge(spark, warehouse, output)
    )
    assert values(
        revenue_by_division_view(spark, restated), "month", "net_revenue"
    ) == [(date(2026, 1, 1), 60)]


@pytest.mark.parametrize(
    ("folds", "joins"), [(False, "without_broadcasts"), (True, "spark")]
)
def test_merge_handles_out_of_order_files_and_fact_rows(
    spark, warehouse_of, output, request, folds, joins
):
    request.getfixturevalue(joins)
    warehouse = warehouse_of(
        fact_revenue=[line(transaction_id="A"), line(transaction_id="B")],
        landing_lines=make_landed_file(
            "revenue",
            [make_revenue_csv_line(txn_id, gross="2") for txn_id in "CDE"],
            datetime(2026, 12, 12),
        ),
    )
    late_returns_merge(spark, warehouse, output)
    if folds:
        fold_merged_changes(spark, warehouse, output)
    # The first of these files has an earlier arrival time than the one above, so its update for C is stale.
    for txn_ids, day in (("AC", 11), ("D", 13)):
        lines = [make_revenue_csv_line(txn_id, gross=str(day)) for txn_id in txn_ids]
        append_parquet_file(
            warehouse.root,
            "landing_lines",
            make_landed_file("revenue", lines, datetime(2026, 12, day)),
        )
    append_parquet_file(
        warehouse.root,
        "fact_revenue",
        [line(transaction_id=txn_id) for txn_id in "BEF"],
    )
    assert values(
        late_returns_merge(spark, warehouse, output),
        "transaction_id",
        "gross_amount",
        "action",
    ) == [
        ("A", 11, "updated"),
        ("B", 100, "unchanged"),
        ("B", 100, "unchanged"),
        ("C", 2, "inserted"),
        ("D", 13, "inserted"),
        ("E", 2, "updated"),
        ("F", 100, "unchanged"),
    ]


def test_fx_upsert_picks_up_new_daily_rates(spark, warehouse_of, output):
    warehouse = warehouse_of(
        landing_lines=make_landed_file("fx", ["EUR/USD,2026-12-01,1.4"])
    )
    fx_file_upsert(spark, warehouse, output)
    append_parquet_file(
        warehouse.root,
        "fact_fx_rates",
        [quote(date(2026, 12, 1), 1.1), quote(date(2026, 12, 2), 1.2)],
    )
    assert values(fx_file_upsert(spark, warehouse, output), "rate", "action") == [
        (1.2, "unchanged"),
        (1.4, "updated"),
    ]


@pytest.mark.parametrize("job", [late_returns_merge, stream_latest_invoice_lines])
def test_updates_across_all_months_write_only_changed_rows(
    spark, warehouse_of, output, job
):
    lines = [
        line(20260105 + 100 * (i % 12), transaction_id=f"L{i}") for i in range(1200)
    ]
    warehouse = warehouse_of(fact_revenue=lines)
    job(spark, warehouse, output)
    count_before = count_stored_rows(output)
    append_parquet_file(
        warehouse.root,
        "landing_lines",
        make_landed_file(
            "revenue", [make_revenue_csv_line(f"L{i}") for i in range(12)]
        ),
    )
    append_parquet_file(warehouse.root, "fact_revenue", lines[:12])
    assert job(spark, warehouse, output).count() == 1200
    assert count_stored_rows(output) - count_before < 50


def test_compaction_is_transparent_to_readers(
    spark, warehouse_of, output, stopped_at_commit
):
    lines = [line(transaction_id="A")] * 2 + [line(None, 7)] * 2
    warehouse = warehouse_of(
        fact_revenue=lines,
        landing_lines=make_landed_file(
            "revenue",
            [make_revenue_csv_line("A", gross="3"), make_revenue_csv_line("N")],
        ),
    )
    uncompacted_df = late_returns_merge(spark, warehouse, output)
    with stopped_at_commit():
        fold_merged_changes(spark, warehouse, output)
    for _ in range(2):
        totals_df = fold_merged_changes(spark, warehouse, output)
        assert values(totals_df, *totals_df.columns[:4]) == [
            (None, 2, 0, 14),
            (date(2026, 11, 1), 2, 2, 103),
        ]
    store = REVENUE_UPSERT.store(spark, output)
    assert_same_result(REVENUE_UPSERT.read(store), uncompacted_df)
    assert (store.version, store.folders(REVENUE_UPSERT.table.changes)) == (2, [])
    assert len(store.superseded_folders()) == 3


def test_daily_pipeline_loads_landed_files_and_publishes_views(
    spark, warehouse_of, output, stopped_at_commit
):
    feeds = {
        "revenue": ["A,D1,P1,C1,E,20261105,100,-40,0,0,1,False,False", "junk"],
        "opex": ["K1,20261130,,70,100,False"],
        "fx": ["EUR/USD,2026-11-02,2"],
    }
    warehouse = warehouse_of(
        fact_revenue=[line(transaction_id="A")] * 2,
        fact_opex=[expense(expense_category=None), expense(actual=5)],
        landing_lines=[
            row
            for feed, csv_lines in feeds.items()
            for row in make_landed_file(feed, csv_lines)
        ],
    )
    with stopped_at_commit(2):
        landed_files_to_reports_run(spark, warehouse, output)
    control_totals_df = landed_files_to_reports_run(spark, warehouse, output)
    assert values(
        control_totals_df,
        "total",
        "validation_pass",
        "failed_checks",
        "quarantined_lines",
    ) == [
        *[(60, True, 0, 1)] * 3,
        (75, True, 0, 1),
    ]
    assert values(
        spark.table("v_rpt_constant_currency_revenue"), "net_revenue_usd"
    ) == [120]
