"""Train and calibrate the license classifier.

The training set consists of synthetic notices built from `license_texts`, plus any labelled paragraphs
supplied by the caller. Spark extracts their n-grams with the same expressions used at inference time.
This yields a few thousand small vectors regardless of corpus size, so training runs on the driver.
"""

from __future__ import annotations

import random
from collections.abc import Iterator, Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.functions.frames import create_single_row_df
from closebook.llm import license_texts as texts
from closebook.llm.columns import nested_literal
from closebook.llm.license_texts import NONE, UNKNOWN
from closebook.llm.licenses import LicenseModel, LicenseTemplate, explode_ngrams

HOLDOUT_FRACTION = 0.2
STEPS = 120
LEARNING_RATE = 0.5
WEIGHT_DECAY = 0.02


class Example(NamedTuple):
    text: str
    label: str
    held_out: bool


def train_license_model(
    spark: SparkSession, labelled_df: DataFrame | None = None, max_examples: int = 2000
) -> LicenseModel:
    """Train the classifier on the built-in examples plus up to `max_examples` (text, label) rows of `labelled_df`.

    The softmax temperature and the probability threshold below which a family is reported as unknown are
    tuned on a holdout set, which includes licenses not seen during training.
    """
    rng = random.Random(0)
    examples = list(_generate_builtin_examples(rng))
    if labelled_df is not None:
        sample_df = (
            labelled_df.select("text", "label")
            .dropna()
            .orderBy(F.xxhash64("text"), "label")
            .limit(max_examples)
        )
        examples += [
            Example(*row, rng.random() < HOLDOUT_FRACTION)
            for row in sample_df.collect()
        ]
    templates = sorted(set(_iter_templates()))
    ngram_sets = _extract_ngram_sets(
        spark,
        [*(example.text for example in examples), *(text for _, text in templates)],
    )

    train_mask = np.array([not example.held_out for example in examples])
    notice_ngrams = (
        ngrams
        for ngrams, example in zip(ngram_sets, examples)
        if not example.held_out and example.label != NONE
    )
    ngrams = sorted(set().union(*notice_ngrams, *ngram_sets[len(examples) :]))
    ngram_to_feature = {ngram: feature for feature, ngram in enumerate(ngrams)}
    features = [
        sorted(
            ngram_to_feature[ngram] for ngram in ngram_set if ngram in ngram_to_feature
        )
        for ngram_set in ngram_sets
    ]
    vectors = np.zeros((len(examples), len(ngrams) + 1), np.float32)
    for vector, feature_ids in zip(vectors, features):
        vector[[*feature_ids, -1]] = 1

    classes = sorted({example.label for example in examples})
    labels = np.array([classes.index(example.label) for example in examples])
    weights = _fit_logistic_regression(
        vectors[train_mask], labels[train_mask], len(classes)
    )
    weights /= _fit_temperature(vectors[~train_mask] @ weights, labels[~train_mask])
    is_family = ~np.isin(classes, [UNKNOWN, NONE])
    min_probability = _select_threshold(
        _softmax(vectors[~train_mask] @ weights), labels[~train_mask], is_family
    )
    weights = weights.astype(float).round(4).tolist()
    return LicenseModel(
        classes,
        ngrams,
        weights=weights[:-1],
        bias=weights[-1],
        min_probability=min_probability,
        templates=[
            LicenseTemplate(*template, ids)
            for template, ids in zip(templates, features[len(examples) :], strict=True)
        ],
    )


def _iter_templates() -> Iterator[tuple[str, str]]:
    for family, names in texts.LICENSE_NAMES.items():
        yield from ((family, name.partition("|")[0]) for name in names)
    for family, identifiers in texts.SPDX_IDENTIFIERS.items():
        yield from (
            (family, texts.SPDX_FORMAT.format(name.partition("|")[0]))
            for name in identifiers
        )
    for family, clauses in texts.LICENSE_CLAUSES.items():
        yield from ((family, clause) for clause in clauses)


def _generate_builtin_examples(rng: random.Random) -> Iterator[Example]:
    """Yield notices, templates and negative examples (including empty text), with and without a non-license prefix."""

    def make_prefixed_example(text: str, label: str, held_out: bool) -> Example:
        return Example(
            f"{rng.choice(texts.NON_LICENSE_SENTENCES)} {text}", label, held_out
        )

    for family, names in texts.LICENSE_NAMES.items():
        for name, notice_format in product(names, texts.NOTICE_FORMATS):
            held_out = rng.random() < HOLDOUT_FRACTION
            yield Example(
                notice_format.format(name.partition("|")[0]), family, held_out
            )
            yield make_prefixed_example(
                notice_format.format(name.replace("|", "")), family, held_out
            )
    for family, template in _iter_templates():
        yield from [Example(template, family, False)] * 3
        yield from (
            make_prefixed_example(template, family, held_out)
            for held_out in (False, False, False, True)
        )
    for index, name in enumerate(texts.OTHER_LICENSE_NAMES):
        for notice in (
            notice_format.format(name)
            for notice_format in (*texts.NOTICE_FORMATS, texts.SPDX_FORMAT)
        ):
            make_example = make_prefixed_example if rng.random() < 0.3 else Example
            yield make_example(notice, UNKNOWN, index % 3 == 1)
    for sentence in texts.NON_LICENSE_SENTENCES:
        words = sentence.split()
        for length in range(len(words) + 1):
            start = rng.randrange(len(words) - length + 1)
            held_out = 0 < length < len(words) and rng.random() < HOLDOUT_FRACTION
            fragment = " ".join(words[start : start + length])
            yield from (
                Example(fragment, NONE, held_out),
                make_prefixed_example(fragment, NONE, held_out),
            )
    for _ in range(40):
        yield Example(".".join(rng.choices("01234", k=4)), NONE, False)


def _extract_ngram_sets(
    spark: SparkSession, paragraphs: Sequence[str]
) -> list[list[int]]:
    indexed_df = create_single_row_df(spark).select(
        F.posexplode(nested_literal(paragraphs, "array<string>")).alias(
            "number", "text"
        )
    )
    stop_words = sorted(texts.STOP_WORDS)
    ngrams_df = explode_ngrams(indexed_df).filter(
        ~(F.col("first").isin(stop_words) & F.col("last").isin(stop_words))
    )
    ngrams_by_paragraph = dict(
        ngrams_df.groupBy("number").agg(F.collect_set("ngram")).collect()
    )
    return [ngrams_by_paragraph.get(index, []) for index in range(len(paragraphs))]


def _fit_logistic_regression(
    vectors: np.ndarray, labels: np.ndarray, num_classes: int
) -> np.ndarray:
    """Fit a multinomial logistic regression with AdaGrad and return its weights."""
    targets = np.eye(num_classes, dtype=np.float32)[labels]
    weights = np.zeros((vectors.shape[1], num_classes), np.float32)
    grad_sq_sum = np.ones_like(weights)
    for _ in range(STEPS):
        gradient = (
            vectors.T @ (_softmax(vectors @ weights) - targets) + WEIGHT_DECAY * weights
        )
        grad_sq_sum += gradient**2
        weights -= LEARNING_RATE * gradient / np.sqrt(grad_sq_sum)
    return weights


def _fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    def log_loss(temperature: float) -> float:
        return -np.log(
            _softmax(logits / temperature)[np.arange(len(labels)), labels] + 1e-12
        ).mean()

    return min(np.geomspace(0.5, 4, 31), key=log_loss)


def _select_threshold(
    probabilities: np.ndarray, labels: np.ndarray, is_family: np.ndarray
) -> float:
    """Return the confidence threshold that minimises false accepts plus false rejects among family predictions."""
    predicted = probabilities.argmax(axis=1)
    confidence = probabilities.max(axis=1)

    def count_errors(threshold: float) -> int:
        return np.sum(
            is_family[predicted] & ((confidence >= threshold) != (predicted == labels))
        )

    return float(min(np.linspace(0.5, 0.99, 50), key=count_errors))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
