from pathlib import Path
from types import SimpleNamespace

import pytest

from closebook import Warehouse
from closebook.functions.frames import create_local_df
from closebook.plans.views import margin_bridge_view
from closebook.sources.folders import (
    SHARED_FOLDER_CONFIG_KEY,
    Location,
    get_shared_folder,
)
from closebook.sources.schemas import SCHEMAS
from closebook.sources.store import Store
from tests.comparing import assert_same_result, values

BRIDGE_TABLES = ("fact_revenue", "dim_division", "dim_product", "dim_date")


def make_numbers_df(spark, *rows):
    return create_local_df(spark, rows, "part int, value int")


@pytest.mark.parametrize("file_format", ["csv", "orc"])
def test_other_file_formats_match_parquet_results(spark, sample, tmp_path, file_format):
    write_options = {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    for table in BRIDGE_TABLES:
        df = Warehouse(spark, str(sample)).table(table)
        df.write.save(f"{tmp_path}/{table}.{file_format}", file_format, **write_options)
    converted_warehouse = Warehouse(spark, str(tmp_path), file_format=file_format)
    assert_same_result(
        margin_bridge_view(spark, converted_warehouse),
        margin_bridge_view(spark, sample),
    )


def test_load_timestamp_is_optional_in_csv_extract(spark, tmp_path):
    header = ",".join(name for name in SCHEMAS["fact_opex"] if name != "_loaded_at")
    (tmp_path / "fact_opex.csv").write_text(f"{header}\nK1,20261101,Rent,1.50,,False\n")
    opex_df = Warehouse(spark, str(tmp_path), file_format="csv").table("fact_opex")
    assert values(opex_df, *opex_df.columns) == [
        ("K1", 20261101, "Rent", 1.5, None, False, None)
    ]


@pytest.mark.parametrize(
    ("amounts", "fields", "error"),
    [
        ("actual_amount,budget_amount", "1O0,1", "MALFORMED_RECORD"),
        ("budget_amount,actual_amount", "2,1", "CSV header"),
    ],
)
def test_csv_extract_with_invalid_amount_or_header_raises(
    spark, tmp_path, amounts, fields, error
):
    # Deliberately malformed CSV.
    text = f"cost_center_id,date_key,expense_category,{amounts},is_test_data\nK1,20261101,Rent,{fields},False\n"
    (tmp_path / "fact_opex.csv").write_text(text)
    with pytest.raises(Exception, match=error):
        Warehouse(spark, str(tmp_path), file_format="csv").table("fact_opex").collect()


def test_warehouse_accepts_dataframes_instead_of_folder(spark, sample):
    table_dfs = {
        table: spark.read.parquet(str(sample / f"{table}.parquet"))
        for table in BRIDGE_TABLES
    }
    assert_same_result(
        margin_bridge_view(spark, Warehouse(spark, frames=table_dfs)),
        margin_bridge_view(spark, sample),
    )


def test_changes_are_visible_only_after_commit(spark, output):
    store = Store.open(spark, output, "area")
    store.append("table", make_numbers_df(spark, (1, 10)))
    store.notes["mark"] = 1
    assert "table" not in Store.open(spark, output, "area")
    store.commit()
    reader = Store.open(spark, output, "area")
    assert (values(reader.read("table"), "value"), reader.notes) == ([10], {"mark": 1})


def test_second_concurrent_writer_fails_to_commit(spark, output):
    first_writer = Store.open(spark, output, "area")
    second_writer = Store.open(spark, output, "area")
    first_writer.commit()
    with pytest.raises(FileExistsError):
        second_writer.commit()


def test_replaced_partitions_are_listed_for_retention_and_not_removed(spark, output):
    store = Store.open(spark, output, "area")
    store.replace("table", make_numbers_df(spark, (1, 10), (2, 20), (None, 30)), "part")
    original_folders = set(store.folders("table"))
    store.replace_partitions(
        "table", make_numbers_df(spark, (2, 21), (3, 40)), "part", [2, None]
    )
    assert values(store.read("table"), "part", "value") == [(1, 10), (2, 21), (3, 40)]
    assert set(store.superseded_folders()) == original_folders - set(
        store.folders("table")
    )
    assert all(Path(folder).is_dir() for folder in original_folders)


def test_store_discards_only_its_own_superseded_folders(spark, output):
    previous_store = Store.open(spark, output, "area")
    previous_store.replace("table", make_numbers_df(spark, (1, 10)))
    previous_store.commit()
    store = Store.open(spark, output, "area")
    for value in (20, 30):
        store.replace("table", make_numbers_df(spark, (1, value)))
    store.commit()
    store.discard_own_superseded()
    assert store.superseded_folders() == previous_store.folders("table")
    assert values(store.read("table"), "value") == [30]


def test_scratch_folder_cleanup_preserves_other_files(spark, tmp_path):
    folder = Location(spark, str(tmp_path))
    (folder / "kept").create_text("text")
    with pytest.raises(RuntimeError), folder.scratch() as scratch:
        (scratch / "file").create_text("")
        raise RuntimeError
    assert folder.names() == ["kept"]


def test_cluster_requires_shared_folder_config():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_spark = SimpleNamespace(
        sparkContext=cluster_context, conf={SHARED_FOLDER_CONFIG_KEY: "hdfs:///shared"}
    )
    assert str(get_shared_folder(configured_spark)) == "hdfs:///shared"
    with pytest.raises(ValueError, match=SHARED_FOLDER_CONFIG_KEY):
        get_shared_folder(SimpleNamespace(sparkContext=cluster_context, conf={}))
