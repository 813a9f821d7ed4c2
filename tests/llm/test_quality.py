"""Tests for the quality classifier. Negative examples are deliberately corrupted synthetic text."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from closebook.functions.frames import create_local_df
from closebook.llm.corpus import sample_labelled_docs, read_table
from closebook.llm.quality import FeatureHasher, FtrlOptimizer, train_quality_model
from closebook.llm.queries import quality_scores
from tests.comparing import values
from tests.llm.corpora import make_documents_df, generate_text, write_corpus


def generate_labelled_texts(rng: random.Random, count: int) -> list[tuple[str, int]]:
    def corrupt_text(words: list[str]) -> str:
        return rng.choice(
            [
                " >> ".join(words),
                " ".join(words).upper(),
                f"{''.join(words[:2]).strip(',.')} " * 40,
            ]
        )

    texts = [generate_text(rng, rng.randint(20, 80)) for _ in range(count)]
    return [
        (text, 1) if i % 3 else (corrupt_text(text.split()), 0)
        for i, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def model(spark):
    examples = [*generate_labelled_texts(random.Random(1), 600), ("no label", None)]
    return train_quality_model(
        create_local_df(spark, examples, "text string, label int"), shard_examples=200
    )


def test_single_ftrl_update_matches_manual_calculation():
    weights = FtrlOptimizer(alpha=2, beta=1, l1=0.1, l2=0.5, epochs=1).fit(
        [(np.array([0, 2]), np.array([1.0, 0.1]), 1)], 3
    )
    assert weights.tolist() == pytest.approx(
        [(0.5 - 0.1) / ((1 + 0.5) / 2 + 0.5), 0, 0]
    )


def test_features_are_independent_of_other_texts_in_batch():
    texts = ["one two", None, "two two, Three", "", "Three"]
    rows, indices, weights = FeatureHasher().vectors(pa.array(texts))
    for row, text in enumerate(texts):
        _, expected_indices, expected_weights = FeatureHasher().vectors(
            pa.array([text], pa.string())
        )
        assert (indices[rows == row].tolist(), weights[rows == row].tolist()) == (
            expected_indices.tolist(),
            expected_weights.tolist(),
        )


def test_accuracy_on_unseen_texts(spark, model, choices):
    scored_df = model.score(
        create_local_df(
            spark, generate_labelled_texts(choices, 300), "text string, label int"
        )
    )
    assert (
        np.mean(
            [
                (score >= 0.5) == label
                for score, label in values(scored_df, "score", "label")
            ]
        )
        >= 0.98
    )


def test_scores_edge_case_rows_and_does_not_truncate_long_text(spark, model, choices):
    clean_text = generate_text(choices, 3000)
    rows = [
        (None, clean_text),
        (1, None),
        (2, ""),
        (3, clean_text),
        (3, clean_text),
        (4, clean_text + " >> junk" * 300_000),
    ]
    scores = [
        score
        for _, score in values(
            model.score(make_documents_df(spark, rows, "score")), "doc_id", "score"
        )
    ]
    assert 0 <= scores[1] == scores[2] <= 1
    assert scores[0] == scores[3] == scores[4] > 0.5 > scores[5]


def test_empty_training_set_gives_neutral_score(spark):
    model = train_quality_model(create_local_df(spark, [], "text string, label int"))
    assert values(
        model.score(make_documents_df(spark, [(1, "any text")])), "score"
    ) == [0.5]


def test_sample_is_bounded_and_contains_only_labelled_documents(spark):
    docs_df = make_documents_df(
        spark,
        [(1, "one"), (2, None), (3, "three"), (4, "four"), (None, "five")],
        "label",
    )
    rows = [
        (1, 0),
        (1, 1),
        (2, 0),
        (3, None),
        (None, 1),
        *((unmatched_id, 1) for unmatched_id in range(10, 60)),
    ]
    labels_df = create_local_df(spark, rows, "doc_id long, quality int")
    assert values(
        sample_labelled_docs(docs_df, labels_df, "quality", 2), "text", "label"
    ) == [("", 0), ("one", 1)]
    assert sample_labelled_docs(docs_df, labels_df, "quality", 1).count() == 1


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path_factory, choices):
    examples = list(enumerate(generate_labelled_texts(choices, 60)))
    held_out_ids = {
        doc_id for doc_id, _ in examples if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }

    def compute_scores(flipped_ids: set[int]) -> list[tuple]:
        docs = [(doc_id, text) for doc_id, (text, _) in examples]
        labels = [
            (doc_id, label ^ (doc_id in flipped_ids)) for doc_id, (_, label) in examples
        ]
        corpus = write_corpus(
            tmp_path_factory.mktemp("corpus"), documents=docs, labels=labels
        )
        return values(quality_scores(spark, corpus), "doc_id", "held_out", "score")

    baseline = compute_scores(flipped_ids=set())
    assert baseline == compute_scores(flipped_ids=held_out_ids)
    assert {
        doc_id for doc_id, is_held_out, _ in baseline if is_held_out
    } == held_out_ids


def test_held_out_accuracy_on_sample_corpus(spark, sample_data):
    corpus = str(sample_data / "sf0.01")
    held_out_df = (
        quality_scores(spark, corpus)
        .filter("held_out")
        .join(read_table(spark, corpus, "labels"), "doc_id")
    )
    assert (
        np.mean(
            [
                predicted == label
                for predicted, label in values(held_out_df, "predicted", "quality")
            ]
        )
        >= 0.97
    )
