"""Exact substring deduplication using a distributed, sparse suffix array.

A *window* is a substring of `min_bytes` bytes within one text. Its *anchor* (minimizer) is the position
with the lowest hash, so identical windows have anchors at the same offset and with the same prefix.
Only the suffixes that start at anchors, about one in 35, therefore need sorting, each stored with the
bytes of the windows it represents. Hashes only select anchors; matches always compare the actual bytes.

1. Sample the suffixes to compute boundaries that range-partition them into buckets by prefix.
   Skewed prefixes that exceed one bucket are split further by document and position.
2. Sort each bucket with multikey quicksort. If a suffix equals an earlier one, all its windows are
   duplicates. If suffixes share only their prefix, their individual windows are sorted as well.
3. If a prefix spans a bucket boundary, each bucket emits its first occurrence of every window with that
   prefix, and those are compared across buckets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebook.functions.frames import get_unique_column_name, union_by_name
from closebook.llm import arrays, spans
from closebook.llm.corpus import text_key, join_findings
from closebook.llm.multikey import multikey_quicksort
from closebook.session import configured
from closebook.sources.folders import Location, materialize, get_shared_folder

# Caps the broadcast bucket boundaries at 46 MB. Beyond about 4 TB of text, buckets grow instead.
MAX_BUCKETS = 1 << 20
SAMPLES_PER_BUCKET = 64
# Per-task batch sizes: bytes scanned for anchors at once, and suffixes assigned to buckets at once.
SCAN_BYTES = 1 << 16
BLOCK_SUFFIXES = 1 << 18
# Delete the suffix shuffle files as soon as the bucket results are materialized, to free disk space.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

LOCATION_DTYPE = np.dtype([("doc_id", "i8"), ("text_key", "i4"), ("position", "i4")])
FINDINGS_SCHEMA = "doc_id long, text_key int, start int, end int, window binary"


@dataclass(frozen=True)
class SuffixLayout:
    """Binary layout of the suffix records for windows of `length` bytes.

    A record represents the windows that start between `nearest` and `farthest` bytes before its anchor.
    Its `bytes` field stores those windows with the anchor at offset `reach`, and is zero elsewhere.
    """

    length: int

    def __post_init__(self) -> None:
        if not 8 <= self.length <= 1024:
            raise ValueError("min_bytes must be between 8 and 1024")

    @property
    def lead(self) -> int:
        """Prefix length: the number of bytes, starting at the anchor, that every window is guaranteed to contain."""
        return 8 * min(4, max(1, self.length // 24))

    @property
    def reach(self) -> int:
        return self.length - self.lead

    @cached_property
    def suffix(self) -> np.dtype:
        return np.dtype(
            [
                ("bytes", "u1", self.reach + self.length),
                ("nearest", "i2"),
                ("farthest", "i2"),
            ]
        )

    @cached_property
    def window_keys(self) -> np.ndarray:
        return np.minimum(np.arange(0, self.length, 8), self.length - 8)

    @cached_property
    def suffix_keys(self) -> np.ndarray:
        """Sort key offsets: the suffix itself, then the bytes before it, then its `nearest` and `farthest` fields."""
        return np.concatenate(
            [
                self.reach + self.window_keys,
                np.arange(0, self.reach, 8),
                [self.suffix.itemsize - 8],
            ]
        )

    @cached_property
    def window_masks(self) -> np.ndarray:
        """Byte masks in which row d selects the window that starts d bytes before the anchor."""
        window_offsets = (
            np.arange(self.reach + self.length) - np.arange(self.reach, -1, -1)[:, None]
        )
        return np.uint8(255) * ((window_offsets >= 0) & (window_offsets < self.length))


@dataclass(frozen=True)
class AnchorBlock:
    """A block of anchors from a batch of texts. `surroundings[at]` gives the context bytes around each anchor."""

    layout: SuffixLayout
    surroundings: np.ndarray
    at: np.ndarray
    nearest: np.ndarray
    farthest: np.ndarray
    places: np.ndarray

    def sort_keys(self, selection=slice(None)) -> np.ndarray:
        """Build binary keys that sort the selected suffixes by prefix, document and position."""
        locations = self.places[selection]
        doc_id = (locations["doc_id"] ^ np.int64(-(1 << 63))).astype(">i8")
        location_bytes = [
            column[:, None].view(np.uint8)
            for column in (doc_id, locations["position"].astype(">i4"))
        ]
        return np.hstack(
            [
                self.surroundings[
                    self.at[selection], self.layout.reach : self.layout.length
                ],
                *location_bytes,
            ]
        )

    def suffixes(self, indices: np.ndarray) -> np.ndarray:
        suffixes = np.empty(len(indices), self.layout.suffix)
        masks = self.layout.window_masks
        suffixes["nearest"], suffixes["farthest"] = nearest, farthest = (
            self.nearest[indices],
            self.farthest[indices],
        )
        suffixes["bytes"] = self.surroundings[self.at[indices]] & (
            masks[nearest] | masks[farthest]
        )
        return suffixes


def find_repeats(
    docs: DataFrame,
    min_bytes: int = 100,
    bucket_suffixes: int = 1 << 17,
    passes: int = 2,
    name: str = "repeats",
) -> DataFrame:
    """Add a column of the maximal byte spans covered by windows of `min_bytes` bytes that also occur earlier.

    Occurrences are ordered by document id, then by position. Windows may overlap but never cross documents.
    Duplicate rows therefore get the same spans and do not count as repeats of each other. Null, empty and
    short texts have no spans. Rows with a null id cannot be ordered, so they get no spans and do not affect
    other rows.

    Each task sorts about `bucket_suffixes` suffixes. The suffixes take two to four times the space of the
    text, so sorting is split into `passes`, each of which rescans the text and shuffles only its own buckets.
    """
    spark = docs.sparkSession
    layout = SuffixLayout(min_bytes)
    texts = docs.filter("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"), text_key().alias("text_key"), "text"
    )
    with get_shared_folder(spark).scratch() as scratch, configured(
        spark, SHUFFLE_CLEANUP_CONF
    ):
        boundaries = _compute_bucket_boundaries(
            texts,
            layout,
            bucket_suffixes,
            passes * spark.sparkContext.defaultParallelism,
            scratch,
        )
        boundaries_bc = spark.sparkContext.broadcast(boundaries)
        buckets = range(len(boundaries) + 1)
        buckets_per_pass = math.ceil(len(buckets) / passes)
        bucket_ranges = (
            buckets[start : start + buckets_per_pass]
            for start in buckets[::buckets_per_pass]
        )
        findings = union_by_name(
            materialize(
                _sort_buckets(texts, layout, boundaries_bc, bucket_range), scratch
            )
            for bucket_range in bucket_ranges
        )
        repeats = materialize(
            findings.filter("window IS NULL")
            .unionByName(
                _find_cross_bucket_repeats(findings.filter("window IS NOT NULL"))
            )
            .repartition("doc_id", "text_key")
            .groupBy("doc_id", "text_key")
            .agg(spans.merge(F.collect_set(F.struct("start", "end"))).alias(name))
        )
    return join_findings(docs, repeats, name).withColumn(
        name, F.coalesce(name, F.array().cast(spans.SPANS_TYPE))
    )


def remove_repeats(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Remove the spans found by `find_repeats` from `text`, dropping documents whose entire text is removed."""
    spans_col = get_unique_column_name(docs, "repeats")
    annotated = find_repeats(docs, min_bytes, name=spans_col)
    has_no_repeats = F.size(spans_col) == 0
    retained_docs = annotated.filter(
        has_no_repeats | (spans.count_covered_bytes(spans_col) < F.octet_length("text"))
    )
    cleaned_text = F.when(has_no_repeats, F.col("text")).otherwise(
        spans.remove_spans_from_text("text", spans_col)
    )
    return retained_docs.withColumn("text", cleaned_text).drop(spans_col)


def _compute_bucket_boundaries(
    texts: DataFrame,
    layout: SuffixLayout,
    bucket_suffixes: int,
    min_buckets: int,
    scratch: Location,
) -> np.ndarray:
    """Compute the start key of every bucket but the first. Only these keys, not the sample, go to the driver."""
    stride = max(1, bucket_suffixes // SAMPLES_PER_BUCKET)

    def sample_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for anchors in _iter_anchor_blocks(batches, layout):
            doc_id, position = (
                anchors.places[field].astype(np.uint64)
                for field in ("doc_id", "position")
            )
            keys = anchors.sort_keys(
                arrays.mix_hash64(doc_id * arrays.GOLDEN + position) % stride == 0
            )
            yield pa.record_batch(
                {"key": pa.array([key.tobytes() for key in keys], pa.binary())}
            )

    samples = materialize(texts.mapInArrow(sample_keys, "key binary"), scratch)
    num_samples = samples.count()
    num_buckets = max(math.ceil(num_samples * stride / bucket_suffixes), min_buckets)
    step = max(1, math.ceil(num_samples / min(num_buckets, MAX_BUCKETS)))
    indexed_samples = samples.orderBy("key").withColumn(
        "number", F.monotonically_increasing_id()
    )
    keys = sorted(
        {
            bytes(row.key)
            for row in indexed_samples.filter(
                F.col("number") % step == step - 1
            ).collect()
        }
    )

    # Truncating a boundary to its prefix (no document or position) keeps suffixes with that prefix together.
    keys = np.array(keys, f"S{layout.lead + 12}")
    prefixes = keys.astype(f"S{layout.lead}")
    return np.where(arrays.changes(prefixes), prefixes, keys)


def _iter_anchor_blocks(
    batches: Iterator[pa.RecordBatch], layout: SuffixLayout
) -> Iterator[AnchorBlock]:
    """Yield the anchors of all texts in blocks of bounded size, even for very long or repetitive texts."""
    for batch in batches:
        data, text_offsets = arrays.flatten_text_bytes(batch["text"])
        contexts = sliding_window_view(
            np.pad(data, (layout.reach, layout.length)), layout.reach + layout.length
        )
        scan_offsets, pending = range(0, len(data) - layout.length + 1, SCAN_BYTES), []
        for offset in scan_offsets:
            pending.append(_find_anchor_runs(data, text_offsets, offset, layout))
            if (
                offset == scan_offsets[-1]
                or sum(runs.shape[1] for runs in pending) >= BLOCK_SUFFIXES
            ):
                (row, anchor_pos, first_start, last_start), pending = (
                    np.hstack(pending),
                    [],
                )
                ids = (
                    batch[column].to_numpy()[row] for column in ("doc_id", "text_key")
                )
                locations = np.rec.fromarrays(
                    [*ids, anchor_pos - text_offsets[row]], LOCATION_DTYPE
                ).view(np.ndarray)
                yield AnchorBlock(
                    layout,
                    contexts,
                    anchor_pos,
                    anchor_pos - last_start,
                    anchor_pos - first_start,
                    locations,
                )


def _find_anchor_runs(
    data: np.ndarray, text_offsets: np.ndarray, offset: int, layout: SuffixLayout
) -> np.ndarray:
    """Return (row, anchor, first start, last start) per run of windows sharing an anchor in the chunk at `offset`."""
    chunk = data[offset : offset + SCAN_BYTES + layout.length - 1]
    num_candidates = len(chunk) - layout.lead + 1
    # Pack the hash into the high 32 bits and the position into the low 32, so ties resolve to the leftmost position.
    minimizers = arrays.sliding_uint64_view(chunk)[
        :num_candidates
    ] * arrays.GOLDEN >> 32 << 32 | np.arange(num_candidates, dtype=np.uint64)
    width = 1
    while width <= layout.reach:
        step = min(width, layout.reach + 1 - width)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width = width + step

    is_run_start = arrays.changes(minimizers)
    local_offsets = (
        text_offsets[
            slice(*np.searchsorted(text_offsets, [offset, offset + len(chunk)]))
        ]
        - offset
    )
    split_points = np.append(local_offsets, local_offsets - layout.length + 1)
    is_run_start[
        split_points[(split_points >= 0) & (split_points < len(is_run_start))]
    ] = True
    run_starts = np.flatnonzero(is_run_start)
    runs = offset + np.stack(
        [
            minimizers[run_starts].astype(np.uint32),
            run_starts,
            np.append(run_starts[1:], len(is_run_start)) - 1,
        ]
    )
    row = np.searchsorted(text_offsets, runs[1], "right") - 1
    return np.vstack([row, runs])[:, runs[1] + layout.length <= text_offsets[row + 1]]


def _sort_buckets(
    texts: DataFrame,
    layout: SuffixLayout,
    boundaries: Broadcast[np.ndarray],
    buckets: range,
) -> DataFrame:
    """Return the repeated spans within each given bucket, plus the windows (with bytes) to compare across buckets."""

    def partition_suffixes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Emit one compressed row per block and bucket, which is half the size of one row per suffix."""
        compress = zstandard.ZstdCompressor(level=1).compress
        for anchors in _iter_anchor_blocks(batches, layout):
            bucket_ids = np.searchsorted(
                boundaries.value,
                anchors.sort_keys().view(boundaries.value.dtype).ravel(),
                "right",
            )
            order = np.flatnonzero(
                (buckets.start <= bucket_ids) & (bucket_ids < buckets.stop)
            )
            order = order[np.argsort(bucket_ids[order], kind="stable")]
            bucket_starts = np.flatnonzero(arrays.changes(bucket_ids[order]))
            indices_by_bucket = np.split(order, bucket_starts)[1:]
            locations = [
                compress(anchors.places[indices, None].view(np.uint8).T.tobytes())
                for indices in indices_by_bucket
            ]
            suffixes = [
                compress(anchors.suffixes(indices).tobytes())
                for indices in indices_by_bucket
            ]
            columns = [
                bucket_ids[order[bucket_starts]].astype(np.int32),
                *(pa.array(c, pa.binary()) for c in (locations, suffixes)),
            ]
            yield pa.record_batch(columns, ["bucket", "places", "suffixes"])

    def sort_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompress = zstandard.ZstdDecompressor().decompress
        locations = bytearray()
        suffixes = bytearray()
        for row in (row for batch in batches for row in batch.to_pylist()):
            locations += (
                np.frombuffer(decompress(row["places"]), np.uint8)
                .reshape(LOCATION_DTYPE.itemsize, -1)
                .T.tobytes()
            )
            suffixes += decompress(row["suffixes"])
        if locations:
            bucket_bounds = boundaries.value[
                max(row["bucket"] - 1, 0) : row["bucket"] + 1
            ]
            split_prefixes = [
                bound[: layout.lead]
                for bound in bucket_bounds
                if len(bound) > layout.lead
            ]
            locations = np.frombuffer(locations, LOCATION_DTYPE)
            suffixes = np.frombuffer(suffixes, layout.suffix)
            yield from _find_bucket_repeats(locations, suffixes, layout, split_prefixes)

    compressed_blocks = texts.mapInArrow(
        partition_suffixes, "bucket int, places binary, suffixes binary"
    )
    return compressed_blocks.repartitionById(
        len(buckets), F.col("bucket") - buckets.start
    ).mapInArrow(sort_bucket, FINDINGS_SCHEMA)


def _find_bucket_repeats(
    locations: np.ndarray,
    suffixes: np.ndarray,
    layout: SuffixLayout,
    split_prefixes: list[bytes],
) -> Iterator[pa.RecordBatch]:
    """Sort one bucket and yield its repeats, plus unresolved windows for `split_prefixes`, which span buckets."""
    doc_id = locations["doc_id"]
    position = locations["position"]
    location_order = np.lexsort((position, doc_id))
    rank = np.empty_like(location_order)
    rank[location_order] = np.cumsum(
        arrays.changes(doc_id[location_order])
        | arrays.changes(position[location_order])
    )

    order, lcp_lengths = multikey_quicksort(
        suffixes.view(np.uint8), location_order * suffixes.itemsize, layout.suffix_keys
    )
    order = location_order[order]
    is_duplicate = _is_later_duplicate(
        rank[order], lcp_lengths == len(layout.suffix_keys)
    )
    duplicates = order[is_duplicate]
    yield _build_span_batch(
        locations[duplicates],
        suffixes["farthest"][duplicates],
        suffixes["nearest"][duplicates],
        layout,
    )

    order, prefix_ids = (
        order[~is_duplicate],
        np.cumsum(lcp_lengths < layout.lead // 8)[~is_duplicate],
    )
    prefixes = (
        suffixes["bytes"][order, layout.reach : layout.length]
        .view(f"S{layout.lead}")
        .ravel()
    )
    is_split = np.isin(prefixes, np.array(split_prefixes, prefixes.dtype))
    candidates = np.flatnonzero(is_split | (np.bincount(prefix_ids)[prefix_ids] > 1))
    candidates = candidates[
        np.lexsort((rank[order[candidates]], prefix_ids[candidates]))
    ]
    locations, suffixes, rank = (
        values[order[candidates]] for values in (locations, suffixes, rank)
    )
    has_window, is_repeated = _find_repeated_windows(
        suffixes, prefix_ids[candidates], rank, layout
    )

    # All windows of a suffix overlap, so its repeated windows merge into a single span.
    has_repeats = is_repeated.any(axis=1)
    yield _build_span_batch(
        locations[has_repeats],
        layout.reach - is_repeated[has_repeats, ::-1].argmax(1),
        is_repeated[has_repeats].argmax(1),
        layout,
    )

    is_unresolved = has_window & ~is_repeated & is_split[candidates, None]
    for chunk in arrays.slice_by_weight(
        is_unresolved.sum(axis=1), arrays.BATCH_BYTES // layout.length
    ):
        suffix_idx, distance = np.nonzero(is_unresolved[chunk])
        windows = sliding_window_view(suffixes["bytes"][chunk], layout.length, axis=1)[
            suffix_idx, layout.reach - distance
        ]
        windows = arrays.to_binary_array(
            windows.ravel(), np.arange(len(suffix_idx) + 1) * layout.length
        )
        yield _build_span_batch(
            locations[chunk][suffix_idx], distance, distance, layout, windows
        )


def _find_repeated_windows(
    suffixes: np.ndarray, prefix_ids: np.ndarray, rank: np.ndarray, layout: SuffixLayout
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the windows each suffix contains and of those that duplicate an earlier window.

    Both masks are indexed by suffix and distance before the anchor. The suffixes must be sorted by
    `prefix_ids` and `rank`. Only windows with the same prefix and distance can be equal.
    """
    all_distances = np.arange(layout.reach + 1)
    has_window = (suffixes["nearest"][:, None] <= all_distances) & (
        all_distances <= suffixes["farthest"][:, None]
    )
    is_repeated = np.zeros_like(has_window)
    for chunk in arrays.slice_by_weight(has_window.sum(axis=0), BLOCK_SUFFIXES):
        distance, suffix_idx = np.nonzero(has_window[:, chunk].T)
        distance += chunk.start
        group_sizes = np.diff(
            np.flatnonzero(
                arrays.changes(distance) | arrays.changes(prefix_ids[suffix_idx])
            ),
            append=len(suffix_idx),
        )
        starts = suffix_idx * suffixes.itemsize + layout.reach - distance
        order, lcp_lengths = multikey_quicksort(
            suffixes.view(np.uint8), starts, layout.window_keys, group_sizes
        )
        is_repeated[suffix_idx[order], distance[order]] = _is_later_duplicate(
            rank[suffix_idx[order]], lcp_lengths == len(layout.window_keys)
        )
    return has_window, is_repeated


def _is_later_duplicate(rank: np.ndarray, equals_previous: np.ndarray) -> np.ndarray:
    """Flag the strings in a sorted list that occur later than the first string in their run of equal values."""
    return (
        rank
        > rank[
            np.maximum.accumulate(np.where(equals_previous, 0, np.arange(len(rank))))
        ]
    )


def _build_span_batch(
    locations: np.ndarray,
    farthest: np.ndarray,
    nearest: np.ndarray,
    layout: SuffixLayout,
    windows: pa.Array | None = None,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "doc_id": locations["doc_id"].copy(),
            "text_key": locations["text_key"].copy(),
            "start": (locations["position"] - farthest).astype(np.int32),
            "end": (locations["position"] - nearest + layout.length).astype(np.int32),
            "window": (pa.nulls(len(locations)) if windows is None else windows).cast(
                pa.binary()
            ),
        }
    )


def _find_cross_bucket_repeats(windows: DataFrame) -> DataFrame:
    """Return the windows that occur earlier in another bucket. The input has only each bucket's first occurrence."""
    location = F.struct("doc_id", "start")
    earliest = F.min(location).over(Window.partitionBy("window"))
    return (
        windows.withColumn("is_repeat", location > earliest)
        .filter("is_repeat")
        .drop("is_repeat")
    )
