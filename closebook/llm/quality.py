"""Quality classifier: logistic regression on hashed word n-grams, trained with follow-the-regularised-leader.

Tokens are words and runs of punctuation. The features are token n-grams and word-shape n-grams; shapes
let the model detect all-caps text, symbols and repetition even in unseen words. Each shard of the
training set is fitted with FTRL-Proximal (McMahan et al., 2013) in a separate task, and Spark averages
the weights across shards.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.llm import arrays
from closebook.llm.columns import coalesce_empty
from closebook.sources.folders import materialize, get_shared_folder

SPACE, PUNCTUATION, WORD = range(3)
TOKEN_CLASSES = arrays.build_byte_class_table(
    string.whitespace.encode(), string.punctuation.encode(), others=WORD
)
LETTER_CASES = arrays.build_byte_class_table(
    string.ascii_uppercase.encode(), string.digits.encode(), others=2
)
# Lookback window, in tokens, used to flag a repeated word in its shape feature.
REPETITION_TOKENS = 4
MAX_HASH_BITS = 24


@dataclass(frozen=True)
class FeatureHasher:
    """Hash n-grams of up to `longest` tokens into 2 ** `hash_bits` slots, with one extra slot for the bias term."""

    longest: int = 2
    hash_bits: int = 20

    def __post_init__(self) -> None:
        if not 1 <= self.hash_bits <= MAX_HASH_BITS:
            raise ValueError(
                f"the weights are broadcast, so hash_bits must be between 1 and {MAX_HASH_BITS}"
            )

    @property
    def size(self) -> int:
        return (1 << self.hash_bits) + 1

    def vectors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse feature vectors for `texts` as (row, slot, value) arrays, sorted by row.

        Each value is the square root of the slot's relative frequency in the text, which normalises for length.
        """
        data, offsets = arrays.flatten_text_bytes(texts)
        starts, ends = arrays.find_class_runs(TOKEN_CLASSES[data], offsets)
        token_rows, _ = arrays.get_ragged_indices(
            np.diff(np.searchsorted(starts, offsets))
        )
        word_hashes = arrays.span_hashes(
            np.frombuffer(data.tobytes().lower(), np.uint8), starts, ends
        )
        is_repeat = np.zeros(len(word_hashes), bool)
        for lag in range(1, REPETITION_TOKENS + 1):
            is_repeat[lag:] |= (word_hashes[lag:] == word_hashes[:-lag]) & (
                token_rows[lag:] == token_rows[:-lag]
            )
        shape_codes = (
            1
            + LETTER_CASES[data[starts]]
            + 3 * LETTER_CASES[data[ends - 1]]
            + 9 * is_repeat
        )
        shape_hashes = arrays.mix_hash64(
            np.where(
                TOKEN_CLASSES[data[starts]] == WORD,
                shape_codes.astype(np.uint64),
                word_hashes,
            )
        )

        coords = [(np.arange(len(texts)) << 32) + self.size - 1]
        for tokens in (word_hashes, shape_hashes):
            for n, hashes in arrays.ngram_hashes(tokens, self.longest):
                ngram_rows = token_rows[: len(hashes)]
                coords.append(
                    (
                        (ngram_rows << 32)
                        + (hashes >> 64 - self.hash_bits).view(np.int64)
                    )[ngram_rows == token_rows[n - 1 :]]
                )
        coords, counts = np.unique(np.concatenate(coords), return_counts=True)
        rows = coords >> 32
        slots = coords.astype(np.int32)
        values = np.sqrt(counts / np.bincount(rows, counts)[rows]).astype(np.float32)
        values[slots == self.size - 1] = 1
        return rows, slots, values


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL-Proximal optimizer.

    The per-slot learning rate is `alpha / (beta + sqrt(sum of squared gradients))`; `l1` keeps the model sparse.
    """

    alpha: float = 1.0
    beta: float = 0.05
    l1: float = 0.02
    l2: float = 0.001
    epochs: int = 6

    def fit(
        self, examples: list[tuple[np.ndarray, np.ndarray, int]], num_features: int
    ) -> np.ndarray:
        """Return the weights after `epochs` deterministically shuffled passes over (slots, values, label) examples."""
        linear_term = np.zeros(num_features)
        grad_sq_sum = np.zeros(num_features)
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for index in rng.permutation(len(examples)):
                slots, values, label = examples[index]
                old_sq_sum = grad_sq_sum[slots]
                weights = self._weights(linear_term[slots], old_sq_sum)
                gradient = (arrays.sigmoid(weights @ values) - label) * values
                grad_sq_sum[slots] = new_sq_sum = old_sq_sum + gradient**2
                linear_term[slots] += (
                    gradient
                    - (np.sqrt(new_sq_sum) - np.sqrt(old_sq_sum)) / self.alpha * weights
                )
        return self._weights(linear_term, grad_sq_sum)

    def _weights(self, linear_term: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        return (linear_term.clip(-self.l1, self.l1) - linear_term) / (
            (self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class QualityModel:
    """Trained quality classifier, stored as its non-zero weights and their slots."""

    features: FeatureHasher
    slots: np.ndarray
    weights: np.ndarray

    def score(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add the probability of label 1 as `output_col`. Null or empty text is scored using only the bias term."""
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        @F.arrow_udf("double")
        def quality_score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model = broadcast_model.value
            weights = np.bincount(model.slots, model.weights, model.features.size)
            for texts in batches:
                for row_slice in arrays.slice_by_bytes(texts):
                    rows, slots, values = model.features.vectors(texts[row_slice])
                    yield pa.array(
                        arrays.sigmoid(np.bincount(rows, weights[slots] * values))
                    )

        return docs.withColumn(output_col, quality_score("text"))


def train_quality_model(
    examples_df: DataFrame,
    hasher: FeatureHasher = FeatureHasher(),
    optimizer: FtrlOptimizer = FtrlOptimizer(),
    shard_examples: int = 2000,
) -> QualityModel:
    """Train on (text, label) rows, e.g. from `sample_labelled_docs`, in shards of about `shard_examples` rows.

    Rows are deduplicated so that large groups of duplicates cannot bias the model, and rows with a null
    label are ignored. If there are no training examples, every text scores 0.5.
    """

    def fit_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("text", "ascending"), ("label", "ascending")])
        texts, vectors = shard["text"].combine_chunks(), []
        for row_slice in arrays.slice_by_bytes(texts):
            rows, slots, values = hasher.vectors(texts[row_slice])
            vectors += [
                (slots[start:end], values[start:end])
                for start, end in pairwise(arrays.sizes_to_offsets(np.bincount(rows)))
            ]
        examples = [
            (*vector, label)
            for vector, label in zip(vectors, shard["label"].to_pylist(), strict=True)
        ]
        weights = optimizer.fit(examples, hasher.size)
        return pa.table(
            {"slot": np.flatnonzero(weights), "weight": weights[weights != 0]}
        )

    distinct_df = (
        examples_df.filter("label IS NOT NULL")
        .select(coalesce_empty("text").alias("text"), "label")
        .distinct()
    )
    with get_shared_folder(examples_df.sparkSession).scratch() as scratch:
        distinct_df = materialize(distinct_df, scratch)
        num_shards = max(1, math.ceil(distinct_df.count() / shard_examples))
        avg_weights = (
            distinct_df.withColumn(
                "shard", F.pmod(F.xxhash64("text"), F.lit(num_shards))
            )
            .repartition(num_shards, "shard")
            .groupBy("shard")
            .applyInArrow(fit_shard, "slot long, weight double")
            .groupBy("slot")
            .agg((F.sum("weight") / num_shards).alias("weight"))
            .toArrow()
        )
    return QualityModel(
        hasher, avg_weights["slot"].to_numpy(), avg_weights["weight"].to_numpy()
    )
