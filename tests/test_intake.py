"""Test ingestion of CSV folders into the landing table. The files are synthetic, and some are deliberately malformed."""

import os
from datetime import datetime

import pytest

from closebook import Warehouse
from closebook.jobs.intake import take_in_csv_folders
from closebook.jobs.loads import opex_file_load
from closebook.session import configured
from closebook.sources.feeds import FX_FEED, OPEX_FEED
from closebook.sources.logs import ALERT_LOG
from tests.comparing import values


@pytest.fixture
def inbox(tmp_path):
    for feed in ("opex", "fx"):
        (tmp_path / "inbox" / feed).mkdir(parents=True)
    return tmp_path / "inbox"


def test_ingests_each_file_once_and_alerts_on_header_mismatch(
    spark, inbox, output, logged
):
    assert take_in_csv_folders(spark, inbox, output).isEmpty()
    (inbox / "opex" / "a b+%[1].csv").write_bytes(
        f"{OPEX_FEED.header}\r\nK1,20261101,é,1,,\r\n\r\n a\rb".encode()
    )
    os.utime(inbox / "opex" / "a b+%[1].csv", (86_400, 86_400))
    take_in_csv_folders(spark, inbox, output)
    for name, text in (
        ("headless.csv", f"EUR/USD\n{FX_FEED.header}\n"),
        ("empty.csv", ""),
        ("_arriving.csv", "x"),
    ):
        (inbox / "fx" / name).write_text(text)
    for _ in range(2):
        landing_df = take_in_csv_folders(spark, inbox, output)
    assert values(landing_df, "feed", "line_no", "line_text", "header_ok") == [
        ("fx", 1, "EUR/USD", False),
        ("fx", 2, FX_FEED.header, False),
        ("opex", 1, OPEX_FEED.header, True),
        ("opex", 2, "K1,20261101,é,1,,", True),
        ("opex", 3, "", True),
        ("opex", 4, " a\rb", True),
    ]
    assert len(set(values(landing_df, "line_id"))) == 6
    assert values(logged(ALERT_LOG), "message") == [
        f"fx/{name}.csv has a wrong header" for name in ("empty", "headless")
    ]
    loaded_df = opex_file_load(
        spark, Warehouse(spark, frames={"landing_lines": landing_df})
    )
    assert values(loaded_df, "file_name", "expense_category", "_loaded_at") == [
        ("a b+%[1].csv", "é", datetime(1970, 1, 2))
    ]


def test_split_file_preserves_line_numbers_after_interrupted_commit(
    spark, inbox, output, stopped_at_commit
):
    (inbox / "fx" / "long.csv").write_text(
        "".join(f"{line_no}\n" for line_no in range(1, 3001))
    )
    with configured(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        with stopped_at_commit():
            take_in_csv_folders(spark, inbox, output)
        landing_df = take_in_csv_folders(spark, inbox, output)
    assert values(landing_df, "line_no", "line_text") == [
        (line_no, str(line_no)) for line_no in range(1, 3001)
    ]
