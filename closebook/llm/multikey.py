"""Multikey quicksort (Bentley and Sedgewick, 1997) for the suffixes of one bucket."""

from __future__ import annotations

import numpy as np

from closebook.llm.arrays import (
    sizes_to_offsets,
    sliding_uint64_view,
    get_ragged_indices,
)


def multikey_quicksort(
    data: np.ndarray,
    starts: np.ndarray,
    key_offsets: np.ndarray,
    sizes: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the strings at `starts`, using the eight bytes at relative offset `key_offsets[k]` as the k-th key.

    Each iteration applies a three-way partition to every unsorted range, and only the partition equal to the
    pivot advances to the next key. If `sizes` is given, consecutive ranges of those sizes are sorted independently.

    Returns the stable sort order and, for each string in that order, the length in keys of its longest
    common prefix (LCP) with the previous string in its range.
    """
    key_view = sliding_uint64_view(data, ">")
    range_sizes = np.array([len(starts)]) if sizes is None else sizes
    range_starts = sizes_to_offsets(range_sizes)[:-1]
    depths = np.zeros(len(range_sizes), np.int64)
    indices = np.arange(len(starts))
    order = np.empty_like(indices)
    lcp = np.full(len(indices), len(key_offsets))
    lcp[range_starts[range_sizes > 0]] = 0
    rng = np.random.default_rng(0)
    while True:
        done = (range_sizes <= 1) | (depths == len(key_offsets))
        is_sorted = np.repeat(done, range_sizes)
        range_ids, positions = get_ragged_indices(range_sizes[done])
        order[range_starts[done][range_ids] + positions] = indices[is_sorted]
        indices, range_sizes, range_starts, depths = (
            indices[~is_sorted],
            range_sizes[~done],
            range_starts[~done],
            depths[~done],
        )
        if not len(indices):
            return order, lcp

        active_offsets = sizes_to_offsets(range_sizes)[:-1]
        keys = key_view[
            starts[indices] + np.repeat(key_offsets[depths], range_sizes)
        ].astype(np.uint64)
        a, b, c = (
            keys[active_offsets + (range_sizes * fraction).astype(np.int64)]
            for fraction in rng.random(3)
        )
        pivots = np.repeat(
            np.maximum(np.minimum(a, b), np.minimum(np.maximum(a, b), c)), range_sizes
        )
        is_less, is_greater = keys < pivots, keys > pivots
        indices = indices[
            np.argsort(is_greater.view(np.int8) - is_less.view(np.int8), kind="stable")
        ]

        num_less, num_greater = (
            np.add.reduceat(mask, active_offsets, dtype=np.int64)
            for mask in (is_less, is_greater)
        )
        for split in (num_less, range_sizes - num_greater):
            is_interior = (split > 0) & (split < range_sizes)
            lcp[(range_starts + split)[is_interior]] = depths[is_interior]
        range_starts = np.concatenate(
            [
                range_starts,
                range_starts + num_less,
                range_starts + range_sizes - num_greater,
            ]
        )
        range_sizes = np.concatenate(
            [num_less, range_sizes - num_less - num_greater, num_greater]
        )
        depths = np.concatenate([depths, depths + 1, depths])
