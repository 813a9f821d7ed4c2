import subprocess
import sys
from pathlib import Path

import pytest

import closebook
from closebook.catalog import QUERIES, TOOLS
from closebook.cli import build_parser, main
from closebook.functions.frames import create_local_df
from closebook.settings import SETTINGS_ENV_VAR
from tests.building import RUN_TIME, expense, line
from tests.comparing import values


def build_cli_args(command, warehouse, *options):
    return [
        command,
        "--warehouse",
        warehouse.root,
        "--run-time",
        RUN_TIME.isoformat(),
        *options,
    ]


def test_every_query_is_a_command():
    help_text = build_parser().format_help()
    assert all(query.__name__ in help_text for query in (*QUERIES, *TOOLS))


@pytest.mark.parametrize(("copies", "status"), [(1, 0), (2, 1)])
def test_exit_status_reflects_validation_result(warehouse_of, output, copies, status):
    warehouse = warehouse_of(fact_revenue=[line()] * copies)
    assert main(build_cli_args("check_duplicate_transactions", warehouse)) == status
    assert (
        main(build_cli_args("post_refresh_validation", warehouse, "--output", output))
        == status
    )
    assert (
        main(build_cli_args("morning_import_run", warehouse, "--output", output)) == 0
    )


def test_package_runs_as_main_module(warehouse_of, output):
    args = build_cli_args(
        "daily_refresh_run", warehouse_of(fact_revenue=[line()] * 2), "--output", output
    )
    command = [sys.executable, "-m", "closebook", *args]
    result = subprocess.run(
        command,
        cwd=Path(closebook.__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert result.returncode == 1
    assert "orphan_keys=0, duplicates=1" in result.stdout


def test_exports_snapshot_for_specified_month(warehouse_of, output):
    main(
        build_cli_args(
            "kpi_snapshot_export",
            warehouse_of(fact_revenue=[line()]),
            "--output",
            output,
            "--month",
            "2026-02",
        )
    )
    assert [path.name for path in Path(output, "snapshots").iterdir()] == [
        "kpi_snapshot_202602"
    ]


def test_report_applies_role_and_slicers(spark, warehouse_of, output):
    lines = [
        line(gross_amount=1),
        line(gross_amount=2, product_id="P3"),
        line(division_id="D2"),
        line(20260805),
    ]
    options = [
        "--role",
        "Division Head",
        "--username",
        "North",
        "--fiscal-quarter",
        "2",
        "--by",
        "product_line",
    ]
    main(
        build_cli_args(
            "sliced_revenue_measures",
            warehouse_of(fact_revenue=lines),
            *options,
            "--save",
            output,
        )
    )
    assert values(spark.read.parquet(output), "product_line", "net_revenue") == [
        ("Syrups", 2),
        ("Tablets", 1),
    ]


def test_report_requires_user_and_resolves_role_from_accounts_table(
    spark, warehouse_of, output, tmp_path, monkeypatch
):
    monkeypatch.delenv(SETTINGS_ENV_VAR)
    report_args = build_cli_args(
        "margin_cards",
        warehouse_of(fact_revenue=[line(gross_amount=1), line(division_id="D2")]),
    )
    with pytest.raises(PermissionError):
        main(report_args)
    # Synthetic test account.
    create_local_df(
        spark, [("North", "Division Head")], "username string, role string"
    ).write.parquet(f"{tmp_path}/accounts")
    main(
        [
            *report_args,
            "--accounts",
            f"{tmp_path}/accounts",
            "--username",
            "North",
            "--save",
            output,
        ]
    )
    assert values(spark.read.parquet(output), "net_revenue") == [1]


def test_settings_file_sets_thresholds_and_run_time(warehouse_of, tmp_path):
    warehouse = warehouse_of(fact_revenue=[line()], fact_opex=[expense()])
    settings_path = tmp_path / "own.toml"
    for stale_hours, status in ((2, 0), (1, 1)):
        settings_path.write_text(
            f"run_time = {RUN_TIME.isoformat()}\n[thresholds]\nstale_hours = {stale_hours}\n"
        )
        assert (
            main(
                [
                    "check_load_freshness",
                    "--warehouse",
                    warehouse.root,
                    "--settings",
                    str(settings_path),
                ]
            )
            == status
        )


@pytest.mark.parametrize("options", [[], ["--output", "out", "--month", "2026-13"]])
def test_rejects_invalid_arguments(options):
    with pytest.raises(SystemExit, match="2"):
        main(["kpi_snapshot_export", "--warehouse", "tables", *options])
