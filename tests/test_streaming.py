"""Tests that streaming output tables do not depend on micro-batch boundaries or restart points."""

import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest

from closebook import Warehouse
from closebook.catalog import STREAMS
from closebook.jobs.compaction import fold_streamed_changes
from closebook.sources.store import Store
from closebook.streaming.expenses import stream_opex_budget_status
from closebook.streaming.revenue import (
    REVENUE_TOTALS,
    stream_latest_invoice_lines,
    stream_revenue_totals,
)
from closebook.streaming.sink import resolve_stream_folder
from tests.building import append_parquet_file, expense, line
from tests.comparing import assert_matches_definition, values


@pytest.fixture
def file_by_file(spark, dirty):
    return Warehouse(spark, str(dirty)).with_settings(stream_batch_bytes=1)


@pytest.mark.parametrize("stream", STREAMS)
def test_output_is_exactly_once_with_failures_around_commit(
    spark, file_by_file, output, stopped_at_commit, stream
):
    with stopped_at_commit(2):
        stream(spark, file_by_file, output)
    with stopped_at_commit(1, made=True):
        stream(spark, file_by_file, output)
    assert_matches_definition(
        stream(spark, file_by_file, output), stream, file_by_file.root
    )


def test_reload_clears_alert(spark, warehouse_of, output):
    warehouse = warehouse_of(fact_opex=[expense(20261001, 103), expense(20261101, 200)])
    assert values(
        stream_opex_budget_status(spark, warehouse, output), "actual", "status"
    ) == [(103, 0), (200, -1)]
    append_parquet_file(
        warehouse.root,
        "fact_opex",
        [expense(20261101, 102, _loaded_at=datetime(2026, 12, 10))],
    )
    assert values(
        stream_opex_budget_status(spark, warehouse, output), "actual", "status"
    ) == [(103, 0)]


def test_stream_resumes_after_compaction(spark, warehouse_of, output):
    warehouse = warehouse_of(fact_revenue=[line(gross_amount=1, transaction_id="A")])
    for amount, expected in ((3, (1, 1)), (2, (3, 2)), (0, (3, 3))):
        for job in (stream_latest_invoice_lines, fold_streamed_changes):
            assert values(
                job(spark, warehouse, output), "gross_amount", "versions"
            ) == [expected]
        append_parquet_file(
            warehouse.root,
            "fact_revenue",
            [line(gross_amount=amount, transaction_id="A")],
        )


def test_stream_rejects_existing_tables_without_checkpoint(
    spark, warehouse_of, output, tmp_path
):
    warehouse = warehouse_of(fact_revenue=[line()])
    stream_latest_invoice_lines(spark, warehouse, output)
    restored_output = shutil.copytree(
        output, tmp_path / "restored", ignore=shutil.ignore_patterns("checkpoint")
    )
    with pytest.raises(FileNotFoundError):
        stream_latest_invoice_lines(spark, warehouse, str(restored_output))


def test_running_stream_ingests_new_files(spark, warehouse_of, output):
    warehouse = warehouse_of(fact_revenue=[line(20240105, 1)])

    def wait_for_batch_revenue(batch_id):
        deadline = time.monotonic() + 120
        while (
            store := Store(resolve_stream_folder(spark, output, REVENUE_TOTALS))
        ).notes.get("batch_id") != batch_id:
            assert time.monotonic() < deadline and not stream_future.done()
            time.sleep(0.1)
        return values(store.read(REVENUE_TOTALS), "net_revenue")

    with ThreadPoolExecutor() as pool:
        stream_future = pool.submit(
            stream_revenue_totals, spark, warehouse, output, "100 milliseconds"
        )
        try:
            assert wait_for_batch_revenue(0) == [1]
            append_parquet_file(warehouse.root, "fact_revenue", [line(20240106, 2)])
            assert wait_for_batch_revenue(1) == [3]
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
