"""Tests for the corpus pipeline and invariants shared by all queries. The injected documents are synthetic."""

import re

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

import corpus_pipeline
from closebook.llm import queries
from closebook.llm.corpus import read_table
from closebook.sources.folders import materialize
from tests.comparing import check_queries_concurrently, assert_same_result, values
from tests.llm.corpora import generate_text, write_corpus

JUNK, COPY, NEAR_COPY, QUOTING, LEAKED = range(100, 105)


def chat_digests(spark, corpus):
    return queries.compute_conversation_digests(
        read_table(spark, corpus, "conversations")
    )


def fingerprints(spark, corpus):
    docs = read_table(spark, corpus, "documents")
    return queries.compare_fingerprints(
        docs.selectExpr("*", "lang AS edited_text", "source AS next_text")
    )


NATIVE_QUERIES = (queries.document_licenses, chat_digests, fingerprints)
SCAN_QUERIES = (
    queries.quality_scores,
    queries.toxicity_scores,
    queries.token_counts,
    queries.benchmark_overlap,
)


def test_each_stage_removes_only_its_target_documents(
    spark, tmp_path, choices, tokenizer_dir
):
    clean = {
        doc_id: generate_text(choices, 3000 if doc_id == 1 else 80)
        for doc_id in range(40)
    }
    low_quality = {
        doc_id: " >> ".join(generate_text(choices, 50).split())
        for doc_id in (*range(40, 60), JUNK)
    }
    benchmark_text = generate_text(choices, 30)
    unique_text = generate_text(choices, 60)
    injected = {COPY: clean[0], NEAR_COPY: clean[1] + " mu"}
    injected |= {
        QUOTING: f"{unique_text} {clean[2]}",
        LEAKED: f"{generate_text(choices, 60)} {benchmark_text}",
    }
    texts = clean | low_quality | injected
    corpus = write_corpus(
        tmp_path,
        documents=[
            (doc_id, text, None, None, len(text))
            for doc_id, text in [*texts.items(), (3, clean[3])]
        ],
        labels=[(doc_id, int(doc_id in clean)) for doc_id in range(60)],
        benchmark=[(1, benchmark_text)],
    )
    docs = read_table(spark, corpus, "documents").withColumns(
        dict.fromkeys(["score", "repeats", "n_hit"], F.lit("mine"))
    )
    expected_dtypes, removed_ids = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_ids = set(values(docs, "doc_id"))
        docs = materialize(stage(spark, docs, corpus))
        removed_ids.append(input_ids - set(values(docs, "doc_id")))
        assert docs.dtypes == expected_dtypes
    assert removed_ids == [set(low_quality), {COPY, NEAR_COPY}, set(), {LEAKED}]
    expected_texts = clean | {QUOTING: f"{unique_text} "}
    assert values(docs, "doc_id", "text", "n_chars", "score") == [
        (*row, len(row[1]), "mine") for row in expected_texts.items()
    ]


def test_task_retries_do_not_drop_or_duplicate_rows(spark, sample, tokenizer_dir):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("died for the test")

    docs = read_table(spark, str(sample), "documents")
    flaky_docs = docs.mapInArrow(fail_on_first_attempt, docs.schema)

    def check(stage):
        assert_same_result(
            stage(spark, flaky_docs, str(sample)), stage(spark, docs, str(sample))
        )

    check_queries_concurrently(spark, dict(corpus_pipeline.STAGES).values(), check)


def test_pipeline_handles_null_and_empty_texts(spark, tmp_path, tokenizer_dir):
    corpus = write_corpus(
        tmp_path,
        documents=[(1, None), (2, ""), (None, "no id"), (3, "a b"), (3, "a b")],
    )
    corpus_pipeline.main([corpus, f"{tmp_path}/sequences"])
    assert values(
        spark.read.parquet(f"{tmp_path}/sequences"), "doc_ids", "lengths"
    ) == [([None, 3, 1], [3, 3, 1])]


def test_empty_tables_produce_empty_results(spark, tmp_path, tokenizer_dir):
    corpus = write_corpus(tmp_path)

    def check(query):
        assert query(spark, corpus).collect() == []

    shuffle_queries = [
        queries.repeated_passages,
        queries.simhash_groups,
        queries.spot_signature_groups,
        queries.packed_pieces,
    ]
    check_queries_concurrently(
        spark,
        [corpus_pipeline.run, *shuffle_queries, *NATIVE_QUERIES, *SCAN_QUERIES],
        check,
    )


@pytest.mark.parametrize("query", NATIVE_QUERIES)
def test_native_query_plans_have_no_python_operators(spark, tmp_path, capsys, query):
    query(spark, write_corpus(tmp_path)).explain()
    assert not re.search(
        "Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", capsys.readouterr().out
    )


@pytest.mark.parametrize("query", SCAN_QUERIES)
def test_scan_queries_use_one_python_udf_and_no_shuffle(
    spark, tmp_path, capsys, tokenizer_dir, query
):
    query(spark, write_corpus(tmp_path)).explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan
    assert len(set(re.findall(r"pythonUDF\d+#\d+", plan))) == 1
