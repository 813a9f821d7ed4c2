"""Tests for benchmark decontamination. All benchmark items are synthetic."""

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from closebook.definitions import load_sql_definition
from closebook.functions.frames import create_local_df
from closebook.llm import arrays
from closebook.llm.decontamination import (
    WindowIndex,
    WordBatch,
    remove_overlap,
    drop_contaminated,
    find_overlap,
)
from closebook.llm.queries import benchmark_overlap
from tests.comparing import assert_same_rows, rows_of, values
from tests.llm.corpora import make_documents_df, generate_text, write_corpus

BENCHMARK_TEXT = " ".join(f"w{i}" for i in range(15))
BENCHMARK_ITEMS = [
    (9, BENCHMARK_TEXT),
    (9, BENCHMARK_TEXT),
    (10, BENCHMARK_TEXT[3:]),
    (2, "Très court"),
    (3, None),
    (4, "?!"),
    (None, "nameless item"),
]


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return create_local_df(spark, items, "item_id long, text string")


@pytest.mark.parametrize("block_bytes", [1 << 20, 60])
def test_reports_hit_counts_matched_items_and_contamination_flag(spark, block_bytes):
    ngram = " ".join(BENCHMARK_TEXT.split()[:13])
    rows = [
        (1, "é " + BENCHMARK_TEXT.upper().replace(" ", ", ")),
        (2, ngram.rpartition(" ")[0]),
        (3, ngram + " x" * 247),
        (4, ngram + " x" * 248),
        (5, "TRèS-court, TRÈS court"),
        (5, "a nameless_item"),
        (6, None),
        (7, ""),
        (None, "y " * 600_000 + BENCHMARK_TEXT),
    ]
    overlap_df = find_overlap(
        make_documents_df(spark, rows, "n_hit", "earlier", "fields"),
        make_benchmark_df(spark),
        block_bytes=block_bytes,
    )
    assert values(
        overlap_df,
        "doc_id",
        "n_words",
        "n_hit",
        "item_ids",
        "contaminated",
        "earlier",
        "fields",
    ) == [
        (*row, "mine", "mine")
        for row in [
            (None, 600_015, 15, ["10", "9"], False),
            (1, 16, 15, ["10", "9"], True),
            (2, 12, 0, [], False),
            (3, 260, 13, ["9"], True),
            (4, 261, 13, ["9"], False),
            (5, 3, 2, [], True),
            (5, 4, 2, ["2"], True),
            (6, 0, 0, [], False),
            (7, 0, 0, [], False),
        ]
    ]


def test_hash_collision_is_not_a_match(monkeypatch):
    monkeypatch.setattr(
        arrays,
        "span_hashes",
        lambda data, starts, ends: np.ones(len(starts), np.uint64),
    )
    hits = WindowIndex([("1", b"red fox")], 13).hits(
        WordBatch.of(pa.array(["blue fox, red", "fox", "Red Fox"]))
    )
    assert list(hits) == [(2, 0, 7, {"1"})]


def test_removes_contaminated_documents_or_overlapping_spans(spark):
    rows = [
        (1, f"é: {BENCHMARK_TEXT}!"),
        (2, "très court" + " x" * 50),
        (3, None),
        (4, "clean"),
        (4, "clean"),
    ]
    docs = make_documents_df(spark, rows, "contaminated", "row", "hit_spans")
    filtered_df = drop_contaminated(docs, make_benchmark_df(spark))
    stripped_df = remove_overlap(docs, make_benchmark_df(spark))
    assert filtered_df.columns == stripped_df.columns == docs.columns
    assert values(filtered_df, "doc_id", "text") == rows[1:]
    assert values(stripped_df, "doc_id", "text") == [
        (1, "é: !"),
        (2, " x" * 50),
        *rows[2:],
    ]


def test_empty_benchmark_drops_no_documents(spark):
    assert values(
        drop_contaminated(
            make_documents_df(spark, [(1, BENCHMARK_TEXT)]),
            make_benchmark_df(spark, []),
        ),
        "doc_id",
    ) == [1]


@pytest.fixture
def quoting(tmp_path, choices):
    """Write a corpus whose documents contain excerpts from benchmark items of varying lengths."""
    items = [
        (num_words, generate_text(choices, num_words)) for num_words in range(2, 30)
    ]
    excerpts = (
        choices.choice(items)[1][choices.choice([0, 0, 20]) :] for _ in range(100)
    )
    docs = [
        (doc_id, f"{generate_text(choices, 3 * doc_id)} {excerpt}")
        for doc_id, excerpt in enumerate(excerpts)
    ]
    return write_corpus(tmp_path, documents=[*docs, (-1, None)], benchmark=items)


@pytest.mark.parametrize("corpus", ["sample", "quoting"])
def test_query_matches_sql_definition(spark, request, corpus):
    corpus_dir = request.getfixturevalue(corpus)
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{corpus_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(load_sql_definition(benchmark_overlap)).fetchall()
    assert any(row[-1] for row in expected)
    assert_same_rows(rows_of(benchmark_overlap(spark, str(corpus_dir))), expected)
