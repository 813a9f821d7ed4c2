"""Incremental jobs must match a full rebuild, regardless of interruptions and reruns."""

import os
from datetime import datetime
from pathlib import Path

import pytest

from closebook.jobs.expenses import budget_reforecast_merge, opex_reload_merge
from closebook.jobs.tables import conformed_invoice_lines, incremental_revenue_refresh
from tests.building import append_parquet_file, expense, line, plan_line, make_rows
from tests.comparing import assert_matches_definition, count_stored_rows, values

TOMORROW_LOAD_TIME = datetime(2026, 12, 10, 4)


@pytest.mark.parametrize(
    ("job", "commit"),
    [
        (incremental_revenue_refresh, 2),
        (opex_reload_merge, 2),
        (budget_reforecast_merge, 1),
    ],
)
def test_resumes_after_interrupted_commit(
    spark, dirty, output, stopped_at_commit, job, commit
):
    with stopped_at_commit(commit):
        job(spark, dirty, output)
    for _ in range(2):
        assert_matches_definition(job(spark, dirty, output), job, dirty)


def test_refresh_adds_late_arriving_lines_without_source_history(
    spark, warehouse_of, output
):
    incremental_revenue_refresh(
        spark,
        warehouse_of(fact_revenue=[line(20260805, 10), line(20260905, 20)]),
        output,
    )
    increment = warehouse_of(
        fact_revenue=[line(20260805, 5, _loaded_at=TOMORROW_LOAD_TIME)]
    )
    refreshed_df = incremental_revenue_refresh(spark, increment, output)
    assert values(refreshed_df, "net_revenue", "net_revenue_ytd", "line_count") == [
        (15, 15, 2),
        (20, 35, 1),
    ]


@pytest.mark.parametrize(
    "job", [incremental_revenue_refresh, opex_reload_merge, budget_reforecast_merge]
)
def test_out_of_order_tied_and_duplicate_loads_match_full_rebuild(
    spark, warehouse_of, output, job
):
    initial_tables = {
        "fact_revenue": [line(gross_amount=10)],
        "fact_opex": [expense(actual=None)],
    }
    warehouse = warehouse_of(
        **initial_tables, budget_versions=[plan_line(amount=7, version_no=2)]
    )
    job(spark, warehouse, output)
    old_ts = datetime(2026, 3, 1)
    append_parquet_file(
        warehouse.root,
        "fact_revenue",
        [line(gross_amount=5), line(gross_amount=1, _loaded_at=old_ts)],
    )
    append_parquet_file(
        warehouse.root,
        "fact_opex",
        [expense(20261001, 5), expense(actual=500, _loaded_at=old_ts)],
    )
    append_parquet_file(warehouse.root, "budget_versions", [plan_line(amount=9)])
    for table, rows in initial_tables.items():
        append_parquet_file(warehouse.root, table, rows)
    assert_matches_definition(job(spark, warehouse, output), job, warehouse.root)

    count_before = count_stored_rows(output)
    assert_matches_definition(job(spark, warehouse, output), job, warehouse.root)
    assert count_stored_rows(output) == count_before


def test_refresh_includes_lines_after_late_arriving_product(
    spark, warehouse_of, output
):
    warehouse = warehouse_of(
        fact_revenue=[line(20260805, 10, product_id="P9"), line(20260905, 20)]
    )
    assert values(
        incremental_revenue_refresh(spark, warehouse, output), "net_revenue_ytd"
    ) == [20]
    append_parquet_file(
        warehouse.root,
        "dim_product",
        make_rows("dim_product", ("P9", "New pack", "Tablets", "Pain")),
    )
    assert values(
        incremental_revenue_refresh(spark, warehouse, output), "net_revenue_ytd"
    ) == [10, 30]


def test_division_rename_restates_archived_lines(
    spark, warehouse_of, output, stopped_at_commit
):
    incremental_revenue_refresh(
        spark, warehouse_of(fact_revenue=[line(gross_amount=10)]), output
    )
    renamed_divisions = make_rows("dim_division", ("D1", "Nordic", "Coast", "Retail"))
    warehouse = warehouse_of(
        fact_revenue=[line(gross_amount=5)], dim_division=renamed_divisions
    )
    with stopped_at_commit(2):
        incremental_revenue_refresh(spark, warehouse, output)
    assert values(
        incremental_revenue_refresh(spark, warehouse, output), "division", "net_revenue"
    ) == [("Nordic", 15)]


def test_refresh_reads_only_new_files(spark, warehouse_of, output):
    warehouse = warehouse_of(fact_revenue=[line(gross_amount=1)])
    incremental_revenue_refresh(spark, warehouse, output)
    (old_file,) = Path(warehouse.root, "fact_revenue.parquet").iterdir()
    # Corrupt the file so that reading it would raise, but preserve its size and modification time.
    original_stat = old_file.stat()
    old_file.write_bytes(bytes(original_stat.st_size))
    os.utime(old_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    append_parquet_file(warehouse.root, "fact_revenue", [line(gross_amount=2)])
    assert values(
        incremental_revenue_refresh(spark, warehouse, output), "net_revenue"
    ) == [3]


def test_rows_in_rewritten_files_are_not_double_counted(spark, warehouse_of, output):
    duplicate = line(gross_amount=1)
    new_line = line(gross_amount=10)
    incremental_revenue_refresh(
        spark, warehouse_of(fact_revenue=[duplicate, duplicate]), output
    )
    rewritten = warehouse_of(fact_revenue=[duplicate, duplicate, duplicate, new_line])
    assert values(
        incremental_revenue_refresh(spark, rewritten, output), "net_revenue"
    ) == [13]
    append_parquet_file(rewritten.root, "fact_revenue", [duplicate])
    assert values(
        incremental_revenue_refresh(spark, rewritten, output), "net_revenue"
    ) == [14]


def test_refresh_supports_in_memory_fact_table(spark, warehouse_of, output):
    warehouse = warehouse_of(
        fact_revenue=[line(), line(_loaded_at=datetime(2026, 11, 6))]
    )
    in_memory = warehouse.with_frames(
        fact_revenue=spark.createDataFrame(warehouse.table("fact_revenue").toArrow())
    )
    for _ in range(2):
        assert values(
            incremental_revenue_refresh(spark, in_memory, output), "line_count"
        ) == [2]


def test_refresh_ingests_rows_with_null_load_time(spark, warehouse_of, output):
    warehouse = warehouse_of(fact_revenue=[line(), line(_loaded_at=None)])
    assert values(
        incremental_revenue_refresh(spark, warehouse, output), "line_count"
    ) == [2]


def test_reforecast_replaces_budget_and_preserves_actuals(spark, warehouse_of, output):
    warehouse = warehouse_of(
        fact_opex=[expense(actual=90)],
        budget_versions=[plan_line(), plan_line(20261201, 50)],
    )
    columns = (
        "budget_amount",
        "previous_budget",
        "actual_amount",
        "version_no",
        "action",
    )
    assert values(budget_reforecast_merge(spark, warehouse, output), *columns) == [
        (50, None, None, 1, "inserted"),
        (100, 100, 90, 1, "unchanged"),
    ]
    draft = plan_line(amount=999, version_no=3, approved_at=None)
    append_parquet_file(
        warehouse.root, "budget_versions", [plan_line(amount=120, version_no=2), draft]
    )
    append_parquet_file(
        warehouse.root,
        "fact_opex",
        [expense(20261201, 30, None, _loaded_at=TOMORROW_LOAD_TIME)],
    )
    assert values(budget_reforecast_merge(spark, warehouse, output), *columns) == [
        (50, None, 30, 1, "updated"),
        (120, 100, 90, 2, "updated"),
    ]


def test_conformed_lines_overwrite_preserves_snapshot_for_existing_readers(
    spark, warehouse_of, output
):
    previous_df, current_df = (
        conformed_invoice_lines(
            spark, warehouse_of(fact_revenue=[line(day, amount)]), output
        )
        for day, amount in ((20250105, 1), (20261105, 2))
    )
    assert (values(previous_df, "net_revenue"), values(current_df, "net_revenue")) == (
        [1],
        [2],
    )
