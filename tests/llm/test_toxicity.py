"""Tests for the toxicity classifier. The insults and the texts containing them are synthetic."""

import math
import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from closebook.functions.frames import create_local_df
from closebook.llm.corpus import read_table
from closebook.llm.queries import toxicity_scores
from closebook.llm.subsequences import Landmarks, SubsequenceKernel
from closebook.llm.toxicity import SentenceBatch
from closebook.llm.toxicity_training import train_toxicity_model
from tests.comparing import values
from tests.llm.corpora import make_documents_df, generate_text

INSULTS = ("blorkhead", "snivwit", "grumblat", "dunxy")
WORDS = st.lists(st.text("abé😀", min_size=1, max_size=7), min_size=1, max_size=5)


def generate_labelled_texts(
    rng: random.Random, count: int, num_words: int
) -> list[tuple[str, int]]:
    def generate_toxic_text() -> str:
        return f"{generate_text(rng, num_words // 2)} {rng.choice(INSULTS)} {generate_text(rng, num_words // 2)}"

    return [
        (generate_text(rng, num_words), 0) if i % 4 else (generate_toxic_text(), 1)
        for i in range(count)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    examples = [
        *generate_labelled_texts(rng, 300, 60),
        *generate_labelled_texts(rng, 100, 6),
        (None, 0),
        ("no label", None),
    ]
    # Near-duplicates of one toxic text must not cause its benign words to be learned as insults.
    examples += [
        (f"quincunx jamboree snivwit {generate_text(rng, 1)}", 1) for _ in range(30)
    ]
    return train_toxicity_model(
        create_local_df(spark, examples, "text string, label int")
    )


def score_texts(spark, model, texts) -> list[float]:
    return [
        score
        for _, score in values(
            model.score(make_documents_df(spark, list(enumerate(texts)), "score")),
            "doc_id",
            "score",
        )
    ]


@settings(deadline=None, database=None)
@given(WORDS, WORDS, st.integers(1, 3))
def test_kernel_sums_over_all_gapped_subsequences(words, landmarks, order):
    def vectorize(word: str) -> dict[str, float]:
        padded, weights = f"^{word}$", Counter()
        for indices in combinations(range(len(padded)), order):
            weights["".join(padded[i] for i in indices)] += 0.5 ** (
                indices[-1] - indices[0] + 1
            )
        return {
            key: weight / math.hypot(*weights.values())
            for key, weight in weights.items()
        }

    def cosine_similarity(left: str, right: str) -> float:
        return sum(
            value * vectorize(right).get(key, 0)
            for key, value in vectorize(left).items()
        )

    expected = [
        [cosine_similarity(word, landmark) ** 3 for landmark in landmarks]
        for word in words
    ]
    similarities = Landmarks(SubsequenceKernel(order, 0.5, 3), landmarks).likeness(
        words
    )
    assert similarities == pytest.approx(np.array(expected), abs=1e-5)


def test_nystrom_features_reproduce_kernel_for_landmark():
    landmarks = Landmarks(SubsequenceKernel(), ["cart", "card", "dart"])
    features = landmarks.likeness(["carts", "card"]) @ landmarks.nystrom_map()
    assert features[0] @ features[1] == pytest.approx(
        landmarks.likeness(["carts"])[0, 1], abs=1e-5
    )


def test_tokenizes_texts_into_sentences_and_words():
    batch = SentenceBatch.of(
        pa.array(
            ["So so, d.u.n.x.y! A b\nx y z - end", None, "?", "a", "b " + "c" * 30]
        )
    )
    words = [
        [
            batch.vocabulary[word_id].as_py().decode()
            for word_id in batch.words[start:end]
        ]
        for start, end in pairwise(batch.bounds)
    ]
    assert list(zip(batch.row.tolist(), words, strict=True)) == [
        (0, ["so", "dunxy"]),
        (0, ["a", "b"]),
        (0, ["xyz", "end"]),
        (3, ["a"]),
        (4, ["b", "c" * 24, "c" * 6]),
    ]


def test_accuracy_on_unseen_texts(spark, model, choices):
    texts, labels = zip(*generate_labelled_texts(choices, 200, 100), strict=True)
    assert (
        np.mean((np.array(score_texts(spark, model, texts)) >= 0.5) == labels) >= 0.98
    )


def test_flags_obfuscated_insults_but_not_co_occurring_benign_words(
    spark, model, choices
):
    obfuscated = [
        "b l o r k h e a d",
        "s.n.i.v.w.i.t",
        "GRUM-BLAT!!",
        "blorrkhead",
        "snivxwit",
        "grumbllat",
    ]
    texts = [
        f"{generate_text(choices, 20)} mu {word} mu {generate_text(choices, 20)}"
        for word in [*obfuscated, "quincunx jamboree"]
    ]
    assert [score >= 0.5 for score in score_texts(spark, model, texts)] == [
        *[True] * len(obfuscated),
        False,
    ]


def test_scores_edge_case_texts_and_detects_insult_at_end_of_long_text(
    spark, model, choices
):
    long_text = generate_text(choices, 50_000) * 10
    null, empty, punctuation, clean, long_word, toxic = score_texts(
        spark, model, [None, "", "?!", long_text, "ba" * 10**6, long_text + " dunxy"]
    )
    assert (
        0
        <= null
        == empty
        == punctuation
        <= min(clean, long_word)
        <= max(clean, long_word)
        < 0.5
        < toxic
        <= 1
    )


@pytest.mark.parametrize(
    "examples",
    [[], [("fine", 0), ("also fine", 0)], [("dunxy one", 1), ("dunxy two", 1)]],
)
def test_empty_or_single_class_training_set_gives_constant_score(spark, examples):
    model = train_toxicity_model(
        create_local_df(spark, examples, "text string, label int")
    )
    scored_df = model.score(
        make_documents_df(spark, [(None, "dunxy"), (1, "fine"), (1, "fine")])
    )
    assert len(values(scored_df, "score")) == 3
    assert len(set(values(scored_df, "score"))) == 1


def test_held_out_recall_and_precision_on_sample_corpus(spark, sample_data):
    corpus = str(sample_data / "sf0.1")
    held_out_df = (
        toxicity_scores(spark, corpus)
        .filter("held_out")
        .join(read_table(spark, corpus, "labels"), "doc_id")
    )
    confusion_matrix = Counter(values(held_out_df, "toxic", "predicted"))
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )
