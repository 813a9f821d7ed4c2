"""Scalability tests: query plan shape and the code paths used for large tables on a cluster."""

import re
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from closebook import Warehouse
from closebook.catalog import AUDITS, CHECKS, REPORTS
from closebook.functions.frames import create_local_df
from closebook.jobs.daily import landed_files_to_reports_run
from closebook.jobs.history import latest_validation_results
from closebook.jobs.loads import fx_file_upsert, late_returns_merge
from closebook.jobs.pages import all_pages_refresh
from closebook.jobs.tables import conformed_invoice_lines
from closebook.jobs.validation import post_refresh_validation, validation_query_suite
from closebook.operators.joins import (
    is_broadcastable,
    salted_join,
    split_by_bloom_filter,
)
from closebook.operators.merges import MergeOnReadTable
from closebook.operators.succession import resolve_final_successors
from closebook.plans import (
    audits,
    budgets,
    checks,
    customers,
    expenses,
    margin,
    slicing,
    views,
)
from closebook.session import configured
from closebook.sources.folders import Location, materialize
from closebook.sources.store import Store
from closebook.streaming.expenses import stream_opex_budget_status
from closebook.streaming.revenue import stream_load_monitor
from tests.building import make_landed_file, line
from tests.comparing import assert_matches_definition, assert_same_result, values


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the keys are 0 and a third are null."""
    return spark.range(9000, numPartitions=16).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )


@pytest.fixture
def revenue_scans(spark, dirty):
    """Return a function that runs a job and counts its full scans of fact_revenue."""
    warehouse = Warehouse(spark, str(dirty))
    rows_read = spark.sparkContext.accumulator(0)
    fact_df = warehouse.table("fact_revenue")

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    def count_scans(job, output):
        rows_before = rows_read.value
        job(
            spark,
            warehouse.with_frames(
                fact_revenue=fact_df.mapInArrow(count_rows, fact_df.schema)
            ),
            output,
        ).collect()
        return (rows_read.value - rows_before) / fact_df.count()

    return count_scans


@pytest.mark.parametrize(
    ("job", "scans"),
    [(post_refresh_validation, 2), (validation_query_suite, 4), (all_pages_refresh, 4)],
)
def test_checks_and_pages_share_scans(revenue_scans, output, job, scans):
    """Two of the suite's scans are the two sides of the reconciliation, which read only one month on file sources."""
    assert revenue_scans(job, output) == scans


def test_complete_validation_log_skips_fact_scan(revenue_scans, output):
    assert [revenue_scans(latest_validation_results, output) for _ in range(2)] == [
        2,
        0,
    ]


def test_table_small_only_on_disk_is_not_broadcast(spark):
    customers_df = materialize(
        spark.range(100_000).selectExpr(
            "id", "repeat('long name ', 100) AS customer_name"
        )
    )
    assert is_broadcastable(customers_df, grows=False)
    assert not is_broadcastable(customers_df)


@pytest.mark.parametrize("query", [*REPORTS, *AUDITS, *CHECKS])
def test_plans_avoid_cross_joins_and_python_udfs(spark, sample, plan_of, query):
    plan = plan_of(query(spark, sample))
    assert not re.search("CartesianProduct|NestedLoopJoin|Python|InPandas", plan)
    assert plan.count("fact_revenue.parquet") <= (1 if query in REPORTS else 2)


@pytest.mark.parametrize(
    "report",
    [
        customers.top_customers,
        expenses.top_cost_centers_by_abs_variance,
        expenses.top_cost_centers_by_variance_pct,
    ],
)
def test_top_n_reports_apply_partial_limit_before_shuffle(
    spark, sample, plan_of, report
):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(report(spark, sample)))


def test_monthly_report_pushes_down_date_filter_and_prunes_columns(
    spark, sample, plan_of
):
    plan = plan_of(margin.margin_cards(spark, sample))
    assert (
        "GreaterThanOrEqual(date_key,20261101), LessThanOrEqual(date_key,20261131), In(date_key, [20261101,"
        in plan
    )
    assert not re.search("transaction_id|customer_id|_loaded_at|product_name", plan)


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize(
    "query",
    [
        audits.unmapped_codes,
        budgets.original_vs_reforecast_budget,
        checks.check_budget_completeness,
        checks.check_orphan_keys,
        conformed_invoice_lines,
        customers.channel_revenue_yoy,
        customers.customer_product_drill,
        customers.top_customers,
        expenses.opex_reorg_restatement,
        fx_file_upsert,
        late_returns_merge,
        slicing.sliced_revenue_measures,
        stream_load_monitor,
        stream_opex_budget_status,
        views.opex_variance_view,
    ],
)
def test_results_are_unchanged_without_broadcast_joins(spark, dirty, query):
    assert_matches_definition(query(spark, dirty), query, dirty)


@pytest.mark.usefixtures("without_broadcasts")
def test_large_dimension_is_not_broadcast(spark, sample, plan_of):
    assert "Broadcast" not in plan_of(customers.customer_product_drill(spark, sample))


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = spark.range(0, 9000, 2).selectExpr("id AS key", "-id AS value")
    assert_same_result(
        salted_join(skewed, lookup_df, ["key"], how), skewed.join(lookup_df, "key", how)
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_salted_join_spreads_hot_and_null_keys_across_partitions(spark, skewed):
    with configured(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "64"},
    ):
        joined_df = salted_join(skewed, spark.range(9000).toDF("key"), ["key"], "left")
        assert (
            max(values(joined_df.groupBy(F.spark_partition_id()).count(), "count"))
            < 9000 / 8
        )


def count_shuffled_rows(plan) -> int:
    """Return the total shuffle records written by an executed plan. The plan must not use AQE."""
    node_rows = (
        plan.metrics().apply("shuffleRecordsWritten").value()
        if plan.nodeName() == "Exchange"
        else 0
    )
    return node_rows + sum(
        count_shuffled_rows(plan.children().apply(i))
        for i in range(plan.children().size())
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_merge_does_not_shuffle_unchanged_rows(spark, warehouse_of):
    # The landed lines are synthetic test data.
    returns = [f"L{i},D1,P1,C1,U,20261105,100,-40,0,0,1,False,False" for i in range(20)]
    lines = [line(transaction_id=f"L{i}") for i in range(10_000)]
    warehouse = warehouse_of(
        fact_revenue=lines, landing_lines=make_landed_file("revenue", returns)
    )
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        action_counts_df = (
            late_returns_merge(spark, warehouse).groupBy("action").count()
        )
        assert dict(action_counts_df.collect()) == {"updated": 20, "unchanged": 9980}
        assert (
            count_shuffled_rows(action_counts_df._jdf.queryExecution().executedPlan())
            < 1000
        )


@pytest.mark.parametrize(
    ("joins", "scans"), [("spark", 4), ("without_broadcasts", 4 + 7)]
)
def test_daily_run_merges_and_aggregates_once(
    spark, dirty, output, monkeypatch, request, joins, scans
):
    """Expect one scan each for the merge, profiling, duplicate detection and aggregation.

    Without broadcasts, seven joins each add a scan to detect hot keys.
    """
    request.getfixturevalue(joins)
    rows_read = spark.sparkContext.accumulator(0)
    original_read = Store.read

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    def read_with_row_count(store, name):
        df = original_read(store, name)
        return df.mapInArrow(count_rows, df.schema) if name == "fact_revenue" else df

    monkeypatch.setattr(Store, "read", read_with_row_count)
    warehouse = Warehouse(spark, str(dirty))
    landed_files_to_reports_run(spark, warehouse, output).collect()
    assert rows_read.value / warehouse.table("fact_revenue").count() == scans
    assert not list(Path(output).rglob("scratch-*"))
    merged_warehouse = warehouse.with_frames(
        fact_revenue=late_returns_merge(spark, warehouse)
    )
    assert_same_result(
        spark.table("v_rpt_revenue_by_division"),
        views.revenue_by_division(merged_warehouse),
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidates_df, unmatched_df = split_by_bloom_filter(
        spark.range(100_000), spark.range(0, 100_000, 20), ["id"]
    )
    assert unmatched_df.where("id % 20 = 0").isEmpty()
    assert 100_000 - unmatched_df.count() == candidates_df.count() < 6000


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize("kept", [False, True])
def test_split_is_exact_when_bloom_filter_is_saturated(
    spark, skewed, output, monkeypatch, kept
):
    monkeypatch.setattr("closebook.operators.joins.MAX_FILTER_BLOCKS", 1)
    keys_df = spark.range(150).selectExpr("nullif(id, 1) AS key")
    splits = MergeOnReadTable("keys", ("key",), (), {}).split(
        skewed, keys_df, Location(spark, output) if kept else None
    )
    for split_df, how in zip(splits, ["left_semi", "left_anti"], strict=True):
        assert_same_result(split_df, skewed.join(keys_df, "key", how))


@pytest.mark.usefixtures("either_join")
def test_task_retries_do_not_lose_or_duplicate_rows(spark, dirty):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("died for the test")

    warehouse = Warehouse(spark, str(dirty))
    fact_df = warehouse.table("fact_revenue")
    flaky_warehouse = warehouse.with_frames(
        fact_revenue=fact_df.mapInArrow(fail_on_first_attempt, fact_df.schema)
    )
    assert_matches_definition(
        late_returns_merge(spark, flaky_warehouse), late_returns_merge, dirty
    )


def test_successor_resolution_handles_long_chains_and_cycles(spark):
    successors = {f"chain{n}": f"chain{n + 1}" for n in range(300)}
    successors |= {f"loop{n}": f"loop{(n + 1) % 16}" for n in range(16)}
    successors |= {
        "into loop": "loop3",
        "itself": "itself",
        "alone": None,
        "side": "chain298",
    }

    def traverse_chain(cost_center_id):
        path = [cost_center_id]
        while successors[path[-1]] in successors and len(path) <= len(successors):
            path.append(successors[path[-1]])
        return cost_center_id, path[-1], len(path) - 1

    cost_centers_df = create_local_df(
        spark, list(successors.items()), "cost_center_id string, successor_id string"
    )
    expected = sorted(
        row for row in map(traverse_chain, successors) if 0 < row[2] < len(successors)
    )
    assert (
        values(
            resolve_final_successors(cost_centers_df),
            "cost_center_id",
            "final_id",
            "hops",
        )
        == expected
    )
