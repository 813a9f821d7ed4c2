"""Vectorized byte-level helpers for processing Arrow text batches within a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 1 << 20
# Odd multipliers from the SplitMix64 generator.
GOLDEN, MIX_FIRST, MIX_SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most `limit`. An oversized element gets its own slice."""
    prefix_sums = np.cumsum(weights)
    start = 0
    while start < len(prefix_sums):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    prefix_sums, prefix_sums[start] - weights[start] + limit, "right"
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def slice_by_bytes(texts: pa.Array, limit: int = BATCH_BYTES) -> Iterator[slice]:
    """Split rows into slices of at most `limit` bytes. An oversized row gets its own slice."""
    return slice_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64), limit
    )


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the `len(texts) + 1` offsets that delimit them."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array without copying the bytes. This is the inverse of `flatten_text_bytes`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive group, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def get_ragged_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the group index and within-group index of each element, given consecutive group sizes."""
    group_idx = np.repeat(np.arange(len(sizes)), sizes)
    return group_idx, np.arange(len(group_idx)) - sizes_to_offsets(sizes)[group_idx]


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from the previous value. The first entry is always True."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def build_byte_class_table(*byte_groups: bytes, others: int) -> np.ndarray:
    """Build a lookup table that maps each byte to the index of its group, or to `others` if it has no group."""
    table = np.full(256, others, np.uint8)
    for class_id, byte_group in enumerate(byte_groups):
        table[list(byte_group)] = class_id
    return table


def find_class_runs(
    classes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of maximal runs of the same nonzero class, splitting runs at `offsets`."""
    boundaries = np.append(changes(classes), True)
    boundaries[offsets] = True
    boundaries = np.flatnonzero(boundaries)
    is_nonzero = classes[boundaries[:-1]] != 0
    return boundaries[:-1][is_nonzero], boundaries[1:][is_nonzero]


def sliding_uint64_view(data: np.ndarray, order: str = "<") -> np.ndarray:
    """Return a sliding view whose i-th element is `data[i : i + 8]` interpreted as a uint64."""
    return np.ndarray(max(len(data) - 7, 0), f"{order}u8", data, strides=(1,))


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to uint64 values, so that each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * MIX_FIRST
    values = (values ^ (values >> 27)) * MIX_SECOND
    return values ^ (values >> 31)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span. Spans must be non-empty."""
    chunk_counts = (ends - starts + 7) >> 3
    span_idx, chunk_idx = get_ragged_indices(chunk_counts)
    chunk_starts = starts[span_idx] + 8 * chunk_idx
    remaining_bytes = ends[span_idx] - chunk_starts
    chunks = (
        sliding_uint64_view(np.pad(data, (0, 8)))[chunk_starts]
        & LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    )
    return np.add.reduceat(
        mix_hash64(chunks + remaining_bytes.astype(np.uint64) * GOLDEN),
        sizes_to_offsets(chunk_counts)[:-1],
    )


def ngram_hashes(
    word_hashes: np.ndarray, max_n: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield n and the hashes of all word n-grams, for each n from 1 to `max_n`."""
    hashes = word_hashes
    for n in range(1, max_n + 1):
        yield n, hashes
        hashes = hashes[:-1] * GOLDEN + word_hashes[n:]


def sigmoid(logits):
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
