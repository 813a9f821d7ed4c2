"""Toxicity scoring with a sentence-level string-kernel support vector machine (SVM).

The kernel between two sentences is the sum of the subsequence kernel over their word pairs, so a toxic
word still matches when obfuscated with inserted characters. The Nyström landmarks are one-word sentences,
which makes a sentence's margin a sum over its words: each worker compares a word with the landmarks once
and caches its contribution. A text's score is a logistic function of its highest margins.

See `toxicity_training` for model fitting.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.llm import arrays
from closebook.llm.memo import ArrowCache
from closebook.llm.subsequences import Landmarks, SubsequenceKernel

NOT_SPACE = arrays.build_byte_class_table(bytes(range(0x21)), others=1)
IS_LETTER = arrays.build_byte_class_table(
    bytes(range(0x21)) + string.punctuation.encode(), others=1
).view(bool)
ENDS_SENTENCE = arrays.build_byte_class_table(b".!?", others=1) == 0
# Longer words and sentences are split into chunks, which keeps the cost linear and the margins comparable.
MAX_WORD_BYTES = 24
MAX_SENTENCE_WORDS = 32
# Only the top sentence and the top k words determine a text's score, so length alone does not raise it.
TOP_K_WORDS = 3
BATCH_BYTES = 2 << 20


@dataclass(frozen=True)
class SentenceBatch:
    """The sentences of a batch of texts. `words` holds indices into `vocabulary`, and `bounds` holds sentence offsets.

    Punctuation inside a word is dropped, runs of three or more single letters are merged into one word,
    and consecutive duplicate words count once.
    """

    vocabulary: pa.Array
    words: np.ndarray
    bounds: np.ndarray
    row: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> SentenceBatch:
        raw_bytes, text_offsets = arrays.flatten_text_bytes(texts)
        data = np.frombuffer(raw_bytes.tobytes().lower(), np.uint8)
        starts, ends = arrays.find_class_runs(NOT_SPACE[data], text_offsets)
        row_ids = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(starts, text_offsets))
        )
        is_line_start = arrays.changes(row_ids) | (data[starts - 1] == ord("\n"))
        line_ids, sentence_ids = np.cumsum(is_line_start), np.cumsum(
            is_line_start | np.roll(ENDS_SENTENCE[data[ends - 1]], 1)
        )
        is_letter = IS_LETTER[data]
        sizes = np.add.reduceat(is_letter, starts, dtype=np.int64)
        row_ids, line_ids, sentence_ids, sizes = (
            values[sizes > 0] for values in (row_ids, line_ids, sentence_ids, sizes)
        )

        extends_letter_run = (
            (sizes == 1) & (np.roll(sizes, 1) == 1) & ~arrays.changes(line_ids)
        )
        word_starts = np.flatnonzero(
            ~(
                extends_letter_run
                & (np.roll(extends_letter_run, 1) | np.roll(extends_letter_run, -1))
            )
        )
        token_idx, chunk_idx = arrays.get_ragged_indices(
            -(-np.add.reduceat(sizes, word_starts) // MAX_WORD_BYTES)
        )
        letters = data[is_letter]
        token_idx = word_starts[token_idx]
        word_offsets = np.append(
            arrays.sizes_to_offsets(sizes)[token_idx] + chunk_idx * MAX_WORD_BYTES,
            len(letters),
        )
        dict_encoded = arrays.to_binary_array(letters, word_offsets).dictionary_encode()

        word_ids = dict_encoded.indices.to_numpy()
        dedup_mask = arrays.changes(word_ids) | arrays.changes(sentence_ids[token_idx])
        word_ids = word_ids[dedup_mask]
        token_idx = token_idx[dedup_mask]
        _, word_positions = arrays.get_ragged_indices(
            np.bincount(sentence_ids[token_idx])
        )
        sentence_starts = np.flatnonzero(word_positions % MAX_SENTENCE_WORDS == 0)
        return cls(
            dict_encoded.dictionary,
            word_ids,
            np.append(sentence_starts, len(word_ids)),
            row_ids[token_idx[sentence_starts]],
        )


def spelling(word: bytes) -> str:
    """Decode and lowercase a word for the kernel."""
    return word.decode(errors="ignore").lower()


@dataclass(frozen=True)
class SentenceSvm:
    """An SVM whose sentence margin is `bias` plus each word's landmark similarities, weighted by `weights`."""

    kernel: SubsequenceKernel
    landmarks: tuple[str, ...] = ()
    weights: tuple[float, ...] = ()
    bias: float = -1.0

    def word_share(self, word: Column | str) -> Column:
        """Return a word's contribution to the sentence margin. The word must not be empty."""

        @F.arrow_udf("double")
        def word_share(words: pa.Array) -> pa.Array:
            return _get_word_margin_cache(self).of(words)

        return word_share(word)

    def worst_margins(self, text: Column | str) -> Column:
        """Return a text's highest sentence margin, followed by the margins of its top words as one-word sentences.

        Every margin is at least `bias`, the margin of an empty sentence.
        """

        @F.arrow_udf("array<double>")
        def worst_margins(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            margin_cache = _get_word_margin_cache(self)
            for texts in (
                batch[batch_slice]
                for batch in batches
                for batch_slice in arrays.slice_by_bytes(batch, BATCH_BYTES)
            ):
                sentences = SentenceBatch.of(texts)
                word_scores = margin_cache.of(sentences.vocabulary).to_numpy()[
                    sentences.words
                ]
                top_sentence = _top_k_per_row(
                    np.add.reduceat(word_scores, sentences.bounds[:-1]),
                    sentences.row,
                    len(texts),
                    1,
                )
                top_words = _top_k_per_row(
                    word_scores,
                    np.repeat(sentences.row, np.diff(sentences.bounds)),
                    len(texts),
                    TOP_K_WORDS,
                )
                yield pa.array(
                    (self.bias + np.hstack([top_sentence, top_words])).tolist()
                )

        return worst_margins(text)


@dataclass(frozen=True)
class ToxicityModel:
    """An SVM with Platt scaling parameters for a text's `calibration_inputs`."""

    svm: SentenceSvm
    slopes: tuple[float, ...]
    intercept: float

    def score(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add a column with the probability that each text is toxic. Null and empty texts get the lowest score."""
        features = calibration_inputs(self.svm, "text")
        logit = (
            sum(
                slope * feature
                for slope, feature in zip(self.slopes, features, strict=True)
            )
            + self.intercept
        )
        return docs.withColumn(output_col, 0.5 + 0.5 * F.tanh(logit / 2))


def calibration_inputs(svm: SentenceSvm, text: Column | str) -> list[Column]:
    """Return a text's highest margins, asinh-transformed to reduce the influence of outliers."""
    margins = svm.worst_margins(text)
    return [F.asinh(margins[rank]) for rank in range(1 + TOP_K_WORDS)]


def _top_k_per_row(
    values: np.ndarray, row_ids: np.ndarray, row_count: int, count: int
) -> np.ndarray:
    """Return each row's top `count` positive values in descending order, padded with zeros."""
    top_values = np.zeros((count, row_count))
    values, row_ids = values[values > 0], row_ids[values > 0]
    for row_max in top_values:
        np.maximum.at(row_max, row_ids, values)
        max_indices = np.flatnonzero(values == row_max[row_ids])
        values[max_indices[arrays.changes(row_ids[max_indices])]] = 0
    return top_values.T


@lru_cache(maxsize=1)
def _get_word_margin_cache(svm: SentenceSvm) -> ArrowCache:
    """Return the cache of per-word margin contributions. Each Python worker has one, reused across tasks."""
    landmarks = Landmarks(svm.kernel, svm.landmarks)
    weights = np.array(svm.weights)
    return ArrowCache(
        lambda words: pa.array(
            landmarks.weighted_likeness(list(map(spelling, words)), weights)
        )
    )
