import csv
from datetime import date, datetime
from pathlib import Path

import pytest

from closebook.jobs.snapshots import kpi_snapshot_backfill, kpi_snapshot_export
from closebook.sources.folders import Location
from tests.building import append_parquet_file, line
from tests.comparing import assert_matches_definition, values


def read_csv(folder):
    (path,) = folder.glob("*.csv")
    with path.open(newline="", encoding="utf-8") as file:
        return list(csv.reader(file))


def test_export_writes_single_sorted_csv_named_for_previous_month(
    spark, warehouse_of, output, caplog
):
    with caplog.at_level("INFO", "closebook"):
        exported_df = kpi_snapshot_export(
            spark, warehouse_of(fact_revenue=[line(division_id="D2"), line()]), output
        )
    header, *rows = read_csv(Path(output, "snapshots", "kpi_snapshot_202611"))
    assert header == exported_df.columns
    assert [(row[0], row[-1]) for row in rows] == [
        ("North", "2026-12-09 06:00:00"),
        ("South", "2026-12-09 06:00:00"),
    ]
    assert "exported 2 rows" in caplog.text


def test_empty_month_exports_header_only(spark, warehouse_of, output):
    exported_df = kpi_snapshot_export(
        spark, warehouse_of(fact_revenue=[line()]), output, "2025-03"
    )
    assert read_csv(Path(output, "snapshots", "kpi_snapshot_202503")) == [
        exported_df.columns
    ]


def test_rerun_replaces_month_and_archives_previous_snapshot(
    spark, warehouse_of, output
):
    for month, amount in (("2026-10", 1), ("2026-11", 2), ("2026-11", 3)):
        warehouse = warehouse_of(
            fact_revenue=[line(20261005, amount), line(20261105, amount)]
        )
        kpi_snapshot_export(spark, warehouse, output, month)
    folders = sorted(Path(output, "snapshots").glob("**/kpi_snapshot_*"))
    assert [(folder.parent.name, read_csv(folder)[1][5]) for folder in folders] == [
        ("snapshots", "1.00"),
        ("snapshots", "3.00"),
        ("superseded", "2.00"),
    ]


def test_snapshot_is_restored_after_interrupted_replacement(
    spark, warehouse_of, output
):
    warehouse = warehouse_of(fact_revenue=[line()])
    folder = Path(output, "snapshots")
    kpi_snapshot_export(spark, warehouse, output)
    (folder / "superseded").mkdir()
    (folder / "kpi_snapshot_202611").rename(
        folder / "superseded" / "kpi_snapshot_202611-stopped"
    )
    kpi_snapshot_export(spark, warehouse, output, "2026-10")
    assert read_csv(folder / "kpi_snapshot_202611")[1][5] == "100.00"


def test_interrupted_backfill_resumes_and_keeps_completed_months(
    spark, dirty, output, monkeypatch
):
    original_move_to = Location.move_to

    def failing_move_to(source, target):
        if target.name == "kpi_snapshot_202603":
            raise OSError("stopped for the test")
        original_move_to(source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Location, "move_to", failing_move_to)
        kpi_snapshot_backfill(spark, dirty, output)
    completed_files = set(Path(output).glob("**/*.csv"))
    assert len(completed_files) == 26
    assert_matches_definition(
        kpi_snapshot_backfill(spark, dirty, output), kpi_snapshot_backfill, dirty
    )
    assert completed_files < set(Path(output).glob("**/*.csv"))


def test_snapshot_updates_until_month_close_then_is_immutable(
    spark, warehouse_of, output
):
    warehouse = warehouse_of(fact_revenue=[line(20261105, 1)])

    def backfill_november_revenue(run_time, *new_lines):
        append_parquet_file(warehouse.root, "fact_revenue", new_lines)
        snapshots_df = kpi_snapshot_backfill(
            spark, warehouse.with_settings(run_time=run_time), output
        )
        return dict(values(snapshots_df, "month", "net_revenue"))[date(2026, 11, 1)]

    post_close_line = line(20261105, 100, _loaded_at=datetime(2026, 12, 10))
    assert backfill_november_revenue(datetime(2026, 12, 9, 6)) == 1
    assert (
        backfill_november_revenue(
            datetime(2026, 12, 10, 6), line(20261105, 10), post_close_line
        )
        == 11
    )
    assert (
        backfill_november_revenue(datetime(2026, 12, 11, 6), line(20261105, 1000)) == 11
    )
