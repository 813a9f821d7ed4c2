"""Toxicity model training on labelled texts, which may be single sentences or whole documents.

Every sentence of a clean text is clean, but so are most sentences of a toxic document. Training therefore
starts by using Spark to find the words and stems that are significantly overrepresented in toxic texts.
Sentences containing these toxic words become the positive examples, and the words become the initial
landmarks. The SVM is fitted to a bounded training set of sentences. Hard negative mining then adds the
highest-scoring clean words to the training set, and the top ones among them to the landmarks.
"""

from __future__ import annotations

import math
import random
import string
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.llm import arrays
from closebook.llm.columns import coalesce_empty
from closebook.llm.subsequences import Landmarks, SubsequenceKernel
from closebook.llm.toxicity import (
    SentenceBatch,
    SentenceSvm,
    ToxicityModel,
    calibration_inputs,
    spelling,
)
from closebook.sources.folders import materialize, get_shared_folder

STEM_LENGTHS = (5, 7)
# A toxic word must have at least this fraction of its occurrences in toxic texts.
MIN_TOXIC_FRACTION = 0.75
# A term that co-occurs with a single stronger term in this fraction of its toxic texts is treated as part of a duplicated text.
EXPLAINED_FRACTION = 0.8
# Misclassification cost of a toxic word with an inserted character, relative to that of a real sentence.
OBFUSCATED_COST = 0.3
SENTENCE_BATCH_SIZE = 1000
CALIBRATION_STEPS = 5000


@dataclass(frozen=True)
class TrainingConfig:
    """The kernel, the SVM's misclassification `cost`, and limits on all data collected to the driver for training."""

    kernel: SubsequenceKernel = SubsequenceKernel()
    cost: float = 4.0
    candidates: int = 20_000
    insult_landmarks: int = 256
    sentences_per_label: int = 8000
    mining_rounds: int = 2
    lookalikes_per_round: int = 3000
    landmarks_per_round: int = 64
    calibration_texts: int = 4000


class TrainingSentence(NamedTuple):
    words: Sequence[str]
    is_toxic: bool
    cost: float = 1.0


def train_toxicity_model(
    examples: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on a bounded DataFrame of (text, label), such as the output of `sample_labelled_docs`.

    Rows are deduplicated and unlabelled rows are ignored. If no toxic words are found, for example when
    there are no toxic examples, every text gets the same score.
    """
    deduplicated = (
        examples.filter("label IS NOT NULL")
        .select(coalesce_empty("text").alias("text"), "label")
        .distinct()
    )
    with get_shared_folder(examples.sparkSession).scratch() as scratch:
        texts = materialize(
            deduplicated.withColumn("example", F.xxhash64("text", "label")), scratch
        )
        sentences = materialize(_split_sentences(texts), scratch)
        word_counts = materialize(_count_words_by_label(sentences), scratch)
        toxic_words = _find_toxic_words(texts, sentences, word_counts, config)
        svm = SentenceSvm(config.kernel)
        if toxic_words:
            train_set, landmarks = (
                _sample_labelled_sentences(sentences, toxic_words, config)
                + _generate_obfuscated_examples(toxic_words),
                toxic_words,
            )
            svm = fit_svm(train_set, landmarks, config)
            for _ in range(config.mining_rounds):
                hard_negatives = _mine_hard_negatives(
                    word_counts, svm, config.lookalikes_per_round
                )
                train_set += [
                    TrainingSentence([word], False) for word in hard_negatives
                ]
                landmarks = list(dict.fromkeys(landmarks + hard_negatives))[
                    : len(landmarks) + config.landmarks_per_round
                ]
                svm = fit_svm(train_set, landmarks, config)
        return _calibrate_model(svm, texts, config.calibration_texts)


def fit_svm(
    sentences: Sequence[TrainingSentence],
    landmark_words: Sequence[str],
    config: TrainingConfig,
) -> SentenceSvm:
    """Minimise the squared hinge loss on the sentences' Nyström features using Newton's method (Chapelle, 2007)."""
    landmarks = Landmarks(config.kernel, landmark_words)
    projection = landmarks.nystrom_map()
    features = np.ones((len(sentences), projection.shape[1] + 1), np.float32)
    for start in range(0, len(sentences), SENTENCE_BATCH_SIZE):
        batch = sentences[start : start + SENTENCE_BATCH_SIZE]
        unique_words, word_indices = np.unique(
            [word for sentence in batch for word in sentence.words], return_inverse=True
        )
        sentence_starts = arrays.sizes_to_offsets(
            [len(sentence.words) for sentence in batch]
        )[:-1]
        similarities = np.add.reduceat(
            landmarks.likeness(unique_words)[word_indices], sentence_starts
        )
        features[start : start + len(batch), :-1] = similarities @ projection
    features *= np.array(
        [[1 if sentence.is_toxic else -1] for sentence in sentences], np.float32
    )
    costs = config.cost * np.array(
        [sentence.cost for sentence in sentences], np.float32
    )

    def loss(weights: np.ndarray) -> float:
        return weights @ weights + costs @ (1 - features @ weights).clip(min=0) ** 2

    weights = np.zeros(features.shape[1], np.float32)
    while True:
        violates_margin = features @ weights < 1
        scaled = features[violates_margin] * costs[violates_margin, None]
        newton_weights = np.linalg.solve(
            np.eye(len(weights)) + scaled.T @ features[violates_margin],
            scaled.sum(axis=0),
        )
        next_weights = min(
            (
                weights + (newton_weights - weights).astype(np.float32) / 2**k
                for k in range(12)
            ),
            key=loss,
        )
        if loss(next_weights) >= 0.9999 * loss(weights):
            break
        weights = next_weights
    landmark_weights = tuple((projection @ weights[:-1]).tolist())
    return SentenceSvm(
        config.kernel, tuple(landmark_words), landmark_weights, float(weights[-1])
    )


def _split_sentences(texts: DataFrame) -> DataFrame:
    """Return one (example, label, words, alone) row per sentence. `alone` flags single-sentence texts."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            batch[batch_slice]
            for batch in batches
            for batch_slice in arrays.slice_by_bytes(batch["text"])
        ):
            sentences = SentenceBatch.of(batch["text"])
            normalised_words = map(
                spelling, sentences.vocabulary.to_numpy(zero_copy_only=False)
            )
            words = pa.array(normalised_words, pa.string()).take(sentences.words)
            rows = batch.select(["example", "label"]).take(sentences.row)
            rows = rows.append_column(
                "words",
                pa.ListArray.from_arrays(sentences.bounds.astype(np.int32), words),
            )
            yield rows.append_column(
                "alone", pa.array(np.bincount(sentences.row)[sentences.row] == 1)
            )

    labelled = texts.withColumn("label", F.col("label").cast("int"))
    return labelled.mapInArrow(
        split_batches, "example long, label int, words array<string>, alone boolean"
    )


def _count_words_by_label(sentences: DataFrame) -> DataFrame:
    """Count each word's occurrences in toxic and in clean texts."""
    words = sentences.select("label", F.explode("words").alias("word"))
    return words.groupBy("word").agg(
        F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")
    )


def _find_toxic_words(
    texts: DataFrame,
    sentences: DataFrame,
    word_counts: DataFrame,
    config: TrainingConfig,
) -> list[str]:
    """Return the words that indicate toxicity, directly or through their stem, most frequent first."""
    stems = (
        F.when(F.length("word") > n, F.concat(F.substring("word", 1, n), F.lit("-")))
        for n in STEM_LENGTHS
    )
    terms = F.array_compact(F.array("word", *stems))
    is_mostly_toxic = F.col("toxic") >= MIN_TOXIC_FRACTION * (
        F.col("toxic") + F.col("clean")
    )
    term_counts = word_counts.withColumn("clue", F.explode(terms)).groupBy("clue")
    term_counts = term_counts.agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    eligible_terms = term_counts.filter(is_mostly_toxic & (F.col("toxic") > 1))
    candidates = eligible_terms.orderBy(F.desc("toxic"), "clue").limit(
        config.candidates
    )
    occurrences = sentences.filter("label = 1").select(
        "example", F.explode("words").alias("word")
    )
    examples_by_term = (
        occurrences.select("example", F.explode(terms).alias("clue"))
        .join(F.broadcast(candidates), "clue")
        .groupBy("clue", "clean")
        .agg(F.collect_set("example").alias("examples"))
    )
    selected_terms = _select_significant_terms(
        examples_by_term, texts.agg(F.avg("label")).first()[0], word_counts.count()
    )
    toxic_words = word_counts.filter(
        is_mostly_toxic & F.exists(terms, lambda term: term.isin(selected_terms))
    )
    return [
        row.word
        for row in toxic_words.orderBy(F.desc("toxic"), "word")
        .limit(config.insult_landmarks)
        .collect()
    ]


def _select_significant_terms(
    candidates: DataFrame, toxic_rate: float | None, vocabulary_size: int
) -> list[str]:
    """Greedily select terms that are statistically significant or cover texts that no selected term does.

    Terms are ranked by descending log-likelihood ratio against the null hypothesis of independence from the
    label. They are read one partition at a time, so the driver never loads all example lists at once.
    """
    toxic_count = F.size("examples")
    clean_count = F.col("clean")
    base_rate = F.lit(toxic_rate).cast("double")

    def llr_component(count: Column, expected_fraction: Column) -> Column:
        return F.when(
            count > 0,
            count * F.log(count / (toxic_count + clean_count) / expected_fraction),
        ).otherwise(0.0)

    llr = (
        llr_component(toxic_count, base_rate)
        + llr_component(clean_count, 1 - base_rate)
    ).alias("evidence")
    scored_terms = candidates.filter(
        toxic_count >= MIN_TOXIC_FRACTION * (toxic_count + clean_count)
    ).select(llr, "clue", "examples")
    selected_terms = []
    terms_by_example = defaultdict(list)
    for score, term, examples in scored_terms.orderBy(
        F.desc("evidence"), "clue"
    ).toLocalIterator():
        cooccurrences = Counter(
            other_term
            for example in examples
            for other_term in terms_by_example[example]
        )
        uncovered_count = sum(not terms_by_example[example] for example in examples)
        has_low_overlap = max(
            cooccurrences.values(), default=0
        ) < EXPLAINED_FRACTION * len(examples)
        if has_low_overlap and (
            score > math.log(vocabulary_size)
            or uncovered_count >= max(3, len(examples) / 2)
        ):
            selected_terms.append(term)
            for example in examples:
                terms_by_example[example].append(term)
    return selected_terms


def _sample_labelled_sentences(
    sentences: DataFrame, toxic_words: list[str], config: TrainingConfig
) -> list[TrainingSentence]:
    """Sample a bounded number of sentences per label, by hash.

    In multi-sentence toxic documents, sentences without a toxic word are treated as unlabelled and skipped.
    """
    is_toxic = (F.col("label") == 1) & (
        F.col("alone") | F.exists("words", lambda word: word.isin(toxic_words))
    )
    labelled = []
    for label, condition in ((False, F.col("label") == 0), (True, is_toxic)):
        sample_df = (
            sentences.filter(condition)
            .orderBy(F.xxhash64("example", "words"))
            .limit(config.sentences_per_label)
        )
        labelled += [
            TrainingSentence(row.words, label)
            for row in sample_df.select("words").collect()
        ]
    return labelled


def _generate_obfuscated_examples(toxic_words: list[str]) -> list[TrainingSentence]:
    """Generate three examples per toxic word: unchanged, with a letter doubled, and with a random letter inserted."""
    rng, sentences = random.Random(0), []
    for word in toxic_words:
        pos = rng.randrange(len(word)) + 1
        variants = (
            word[:pos] + letter + word[pos:]
            for letter in (word[pos - 1], rng.choice(string.ascii_lowercase))
        )
        sentences += [
            TrainingSentence([word], True),
            *(
                TrainingSentence([variant], True, OBFUSCATED_COST)
                for variant in variants
            ),
        ]
    return sentences


def _mine_hard_negatives(
    word_counts: DataFrame, svm: SentenceSvm, count: int
) -> list[str]:
    """Return the `count` clean words that the SVM scores as most toxic."""
    clean_words = word_counts.filter("clean >= toxic AND word != ''").withColumn(
        "share", F.round(svm.word_share("word"), 3)
    )
    return [
        row.word
        for row in clean_words.orderBy(F.desc("share"), "word").limit(count).collect()
    ]


def _calibrate_model(svm: SentenceSvm, texts: DataFrame, count: int) -> ToxicityModel:
    """Fit Platt scaling on a sample of texts, with non-negative slopes, regularised towards the SVM's decision boundary."""
    sample_df = texts.join(
        F.broadcast(texts.select("example").orderBy("example").limit(count)), "example"
    )
    calibration_df = sample_df.select(
        *calibration_inputs(svm, "text"), F.lit(1.0), "label"
    )
    features, labels = np.hsplit(
        np.array(calibration_df.collect(), float).reshape(
            -1, len(calibration_df.columns)
        ),
        [-1],
    )
    prior = weights = 2 * np.eye(features.shape[1])[0]
    # The curvature of the logistic loss is at most 1/4, so this step size guarantees descent.
    step_size = 1 / np.linalg.norm(features.T @ features / 4 + np.eye(len(prior)), 2)
    for _ in range(CALIBRATION_STEPS):
        weights = weights - step_size * (
            features.T @ (arrays.sigmoid(features @ weights) - labels[:, 0])
            + weights
            - prior
        )
        weights[:-1] = weights[:-1].clip(min=0)
    *slopes, intercept = weights.tolist()
    return ToxicityModel(svm, tuple(slopes), intercept)
