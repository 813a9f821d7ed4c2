"""Detect benchmark contamination in training documents using a broadcast hash index of word windows (n-grams).

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each document window
is looked up by hash, and each hit is verified against the actual words to rule out hash collisions.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.functions.frames import get_unique_column_name, union_by_name
from closebook.llm import arrays, spans
from closebook.llm.columns import expand_struct
from closebook.llm.corpus import text_key, join_findings
from closebook.sources.folders import materialize

WORD_PATTERN = re.compile(rb"[0-9a-z\x80-\xff]+")
IS_WORD_BYTE = np.array(
    [bool(WORD_PATTERN.match(bytes([byte]))) for byte in range(256)]
)
OVERLAP_TYPE = (
    f"n_words long, n_hit long, hit_spans {spans.SPANS_TYPE}, item_ids array<string>"
)
WINDOW_DTYPE = np.dtype(
    [("hash", "u8"), ("n_words", "i4"), ("item", "i4"), ("start", "i4"), ("end", "i4")]
)
# Maximum number of leading hash bits used to index the prefilter, which quickly rejects most windows.
MAX_FILTER_BITS = 25


@dataclass(frozen=True)
class WordBatch:
    """A batch of texts tokenized into words. Word `starts` and `ends` and text `bounds` are byte offsets into `data`."""

    data: bytes
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray
    row: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordBatch:
        raw, offsets = arrays.flatten_text_bytes(texts)
        data = raw.tobytes().lower()
        lowercased = np.frombuffer(data, np.uint8)
        starts, ends = arrays.find_class_runs(IS_WORD_BYTE[lowercased], offsets)
        counts = np.diff(np.searchsorted(starts, offsets))
        hashes = arrays.span_hashes(lowercased, starts, ends)
        return cls(
            data,
            offsets,
            starts,
            ends,
            hashes,
            counts,
            np.repeat(np.arange(len(texts)), counts),
        )

    def window_spans(
        self, word_idx: np.ndarray, n: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row and text-relative start and end offsets of each `n`-word window starting at `word_idx`."""
        row = self.row[word_idx]
        return (
            row,
            self.starts[word_idx] - self.bounds[row],
            self.ends[word_idx + n - 1] - self.bounds[row],
        )


class WindowIndex:
    """An index of the word windows in a block of benchmark items, sorted by hash."""

    def __init__(
        self, items: list[tuple[str | None, bytes]], window_words: int
    ) -> None:
        self.item_ids = [item_id for item_id, _ in items]
        self.texts = [text.lower() for _, text in items]
        texts = pa.array(self.texts, pa.large_binary())
        window_arrays = [np.empty(0, WINDOW_DTYPE)]
        for batch_slice in arrays.slice_by_bytes(texts):
            words = WordBatch.of(texts[batch_slice])
            window_sizes = np.minimum(words.counts, window_words)[words.row]
            for n, hashes in arrays.ngram_hashes(words.hashes, window_words):
                word_idx = np.flatnonzero(
                    (window_sizes[: len(hashes)] == n)
                    & (words.row[: len(hashes)] == words.row[n - 1 :])
                )
                row, start, end = words.window_spans(word_idx, n)
                window_arrays.append(
                    np.rec.fromarrays(
                        [
                            hashes[word_idx],
                            window_sizes[word_idx],
                            row + batch_slice.start,
                            start,
                            end,
                        ],
                        WINDOW_DTYPE,
                    )
                )
        windows = np.concatenate(window_arrays)
        self.windows = windows[np.argsort(windows["hash"])]
        self.hashes = self.windows["hash"].copy()
        self.lengths = set(np.unique(windows["n_words"]).tolist())
        self.filter_bits = min(len(windows).bit_length() + 7, MAX_FILTER_BITS)
        self.filter = np.zeros(1 << self.filter_bits, bool)
        self.filter[self.hashes >> 64 - self.filter_bits] = True

    def hits(self, words: WordBatch) -> Iterator[tuple[int, int, int, frozenset]]:
        """Yield (row, start, end, matching item IDs) for each occurrence of an indexed window."""
        match_cache: dict[bytes, frozenset] = {}
        for n, hashes in arrays.ngram_hashes(
            words.hashes, max(self.lengths, default=0)
        ):
            if n not in self.lengths:
                continue
            word_idx = np.flatnonzero(
                self.filter[(hashes >> 64 - self.filter_bits).view(np.int64)]
            )
            low, high = (
                np.searchsorted(self.hashes, hashes[word_idx], side)
                for side in ("left", "right")
            )
            is_candidate = (low < high) & (
                words.row[word_idx] == words.row[word_idx + n - 1]
            )
            for row, start, end, *candidate_range in np.stack(
                [*words.window_spans(word_idx, n), low, high], axis=1
            )[is_candidate].tolist():
                text = words.data[words.bounds[row] + start : words.bounds[row] + end]
                if text not in match_cache:
                    match_cache[text] = self._items_with(
                        WORD_PATTERN.findall(text),
                        self.windows[slice(*candidate_range)],
                    )
                if match_cache[text]:
                    yield row, start, end, match_cache[text]

    def _items_with(self, words: list[bytes], candidates: np.ndarray) -> frozenset:
        item_spans = candidates[["item", "start", "end"]].tolist()
        return frozenset(
            self.item_ids[item]
            for item, start, end in item_spans
            if WORD_PATTERN.findall(self.texts[item], start, end) == words
        )


def find_overlap(
    docs_df: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_share: Fraction = Fraction(1, 20),
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Add columns describing each document's overlap with the benchmark's (item_id, text) rows.

    A window is `window_words` consecutive words of an item, or the entire item if it is shorter. The added
    columns are `n_words`; `n_hit`, the number of words in matching windows; `hit_spans`, their merged byte
    spans; `item_ids`, as sorted strings; and `contaminated`, true if there are hits and they cover at
    least `min_share` of the words. Null and empty texts have no words. Each row is evaluated on its own
    text. Duplicate items count once, and items with a null ID produce hits but are omitted from `item_ids`.

    Each broadcast holds at most `block_bytes` of benchmark text, or a single oversized item. A benchmark that
    fits in one block needs one scan and no shuffle; a larger one needs one scan per block plus a join.
    """
    sc = docs_df.sparkSession.sparkContext
    previous_dfs = []
    broadcast_index = None
    null_spans = F.lit(None).cast(spans.SPANS_TYPE)
    for items in _iter_item_blocks(benchmark, block_bytes):
        if broadcast_index is not None:
            overlap_df = docs_df.select(
                "doc_id",
                text_key().alias("text_key"),
                _compute_block_overlap(broadcast_index, null_spans).alias("found"),
            )
            previous_dfs.append(
                materialize(overlap_df.filter("found.n_hit > 0").distinct())
            )
            broadcast_index.destroy()
        broadcast_index = sc.broadcast(WindowIndex(items, window_words))

    if previous_dfs:
        previous_col = get_unique_column_name(docs_df, "earlier")
        agg_exprs = (
            F.flatten(F.collect_list(f"found.{field}")).alias(field)
            for field in ("hit_spans", "item_ids")
        )
        aggregated_df = (
            union_by_name(previous_dfs)
            .groupBy("doc_id", "text_key")
            .agg(F.struct(*agg_exprs).alias(previous_col))
        )
        docs_df = expand_struct(
            join_findings(docs_df, aggregated_df, previous_col),
            _compute_block_overlap(broadcast_index, F.col(previous_col)["hit_spans"]),
        )
        item_ids = F.array_union(
            "item_ids", F.coalesce(F.col(previous_col)["item_ids"], F.array())
        )
        docs_df = docs_df.withColumn("item_ids", F.sort_array(item_ids)).drop(
            previous_col
        )
    else:
        docs_df = expand_struct(
            docs_df, _compute_block_overlap(broadcast_index, null_spans)
        )
    meets_threshold = (
        F.col("n_hit") * min_share.denominator >= F.col("n_words") * min_share.numerator
    )
    return docs_df.withColumn("contaminated", (F.col("n_hit") > 0) & meets_threshold)


def drop_contaminated(docs_df: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the documents that `find_overlap` flags as contaminated and return the rest unchanged."""
    return (
        _find_overlap_preserving_rows(docs_df, benchmark, options)
        .filter("NOT contaminated")
        .select("row.*")
    )


def remove_overlap(docs_df: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return all documents, with the `hit_spans` found by `find_overlap` removed from `text`."""
    cleaned_text = F.when(F.col("n_hit") == 0, F.col("text")).otherwise(
        spans.remove_spans_from_text("text", "hit_spans")
    )
    overlap_df = _find_overlap_preserving_rows(docs_df, benchmark, options)
    return overlap_df.select(
        F.col("row").withField("text", cleaned_text).alias("row")
    ).select("row.*")


def _find_overlap_preserving_rows(
    docs_df: DataFrame, benchmark: DataFrame, options: dict
) -> DataFrame:
    return find_overlap(
        docs_df.select("doc_id", "text", F.struct("*").alias("row")),
        benchmark,
        **options,
    )


def _iter_item_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[list[tuple[str | None, bytes]]]:
    """Yield benchmark items in size-limited blocks. An empty benchmark yields one empty block."""
    items_df = benchmark.filter("text != ''").select(
        F.col("item_id").cast("string"), F.col("text").cast("binary")
    )
    block, size = [], 0
    for item_id, text in items_df.toLocalIterator():
        if block and size + len(text) > block_bytes:
            yield block
            block, size = [], 0
        block.append((item_id, bytes(text)))
        size += len(text)
    yield block


def _compute_block_overlap(
    broadcast_index: Broadcast[WindowIndex], previous_spans: Column
) -> Column:
    """Compute the overlap of `text` with one block. `n_hit` and `hit_spans` include spans from previous blocks."""

    @F.arrow_udf(OVERLAP_TYPE)
    def benchmark_overlap(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, previous_hits in batches:
            for batch_slice in arrays.slice_by_bytes(texts):
                yield _scan_for_overlap(
                    WordBatch.of(texts[batch_slice]),
                    broadcast_index.value,
                    previous_hits[batch_slice],
                )

    # Mark the UDF as nondeterministic so that Spark does not evaluate it twice when filtering on the result.
    return benchmark_overlap.asNondeterministic()("text", previous_spans)


def _scan_for_overlap(
    words: WordBatch, index: WindowIndex, previous_spans: pa.Array
) -> pa.StructArray:
    hits = []
    id_sets_by_row = [set() for _ in words.counts]
    for row, start, end, item_ids in index.hits(words):
        hits.append((row, start, end))
        id_sets_by_row[row].add(item_ids)
    hits = np.hstack(
        [np.array(hits, np.int64).reshape(-1, 3).T, spans.flatten_spans(previous_spans)]
    )
    hit_spans = spans.merged_spans(*hits, len(words.counts))

    row, start, end = spans.flatten_spans(hit_spans)
    words_per_span = np.diff(
        np.searchsorted(words.starts, words.bounds[row] + [start, end]), axis=0
    )[0]
    n_hit = np.bincount(row, words_per_span, len(words.counts)).astype(np.int64)
    item_ids = pa.array(
        [sorted(set().union(*id_sets) - {None}) for id_sets in id_sets_by_row],
        pa.list_(pa.string()),
    )
    return pa.StructArray.from_arrays(
        [words.counts, n_hit, hit_spans, item_ids],
        ["n_words", "n_hit", "hit_spans", "item_ids"],
    )
