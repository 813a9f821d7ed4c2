"""Worker-local caches for the results of expensive per-word computations."""

from __future__ import annotations

import gc
from collections.abc import Callable, Hashable, Iterator
from contextlib import contextmanager
from functools import lru_cache, wraps
from threading import Timer

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from closebook.llm import arrays

SLOT_BITS = 22
# Fits about a million words, using a quarter of the memory of an equivalent dict.
MAX_BYTES = 36 << 20
IDLE_SECONDS = 3


def kept_between_tasks(build: Callable) -> Callable:
    """Wrap `build(key)` in a context manager that caches its result across tasks on a Python worker.

    Workers outlive a job, so the cached object is evicted once it has been unused for `IDLE_SECONDS`.
    """
    cached_build, eviction_timer = lru_cache(maxsize=1)(build), None

    def evict() -> None:
        cached_build.cache_clear()
        gc.collect()
        pa.default_memory_pool().release_unused()

    @contextmanager
    @wraps(build)
    def wrapper(key: Hashable) -> Iterator:
        nonlocal eviction_timer
        if eviction_timer:
            eviction_timer.cancel()
        try:
            yield cached_build(key)
        finally:
            pa.default_memory_pool().release_unused()
            eviction_timer = Timer(IDLE_SECONDS, evict)
            eviction_timer.daemon = True
            eviction_timer.start()

    return wrapper


class ArrowCache:
    """Direct-mapped cache backed by Arrow arrays. Keys are compared on lookup, so a hash collision is a miss."""

    def __init__(self, compute: Callable[[list[bytes]], pa.Array]) -> None:
        self._compute = compute
        self._entry_of_slot = np.zeros(1 << SLOT_BITS, np.int32)
        # Unused slots point to entry 0, a sentinel whose empty key is never looked up.
        self._keys = pa.array([b""], pa.large_binary())
        self._values = pa.nulls(1, compute([]).type)

    def of(self, keys: pa.Array) -> pa.Array:
        """Return the value for each key, computing and caching any misses. Keys must be distinct and non-empty."""
        keys = keys.cast(pa.large_binary())
        data, offsets = arrays.flatten_text_bytes(keys)
        slots = (
            arrays.span_hashes(data, offsets[:-1], offsets[1:]) >> 64 - SLOT_BITS
        ).view(np.int64)
        entries = self._entry_of_slot[slots]
        misses = np.flatnonzero(
            pc.not_equal(self._keys.take(entries), keys).to_numpy(zero_copy_only=False)
        )
        new_keys = keys.take(misses)
        new_values = self._compute(new_keys.to_numpy(zero_copy_only=False).tolist())

        self._entry_of_slot[slots[misses]] = entries[misses] = len(
            self._keys
        ) + np.arange(len(misses))
        self._keys = pa.concat_arrays([self._keys, new_keys])
        self._values = pa.concat_arrays([self._values, new_values])
        values = self._values.take(entries)
        self._forget_newest()
        return values

    def _forget_newest(self) -> None:
        """Shrink the cache to `MAX_BYTES`, evicting the newest entries because frequent words tend to appear first."""
        while self._keys.nbytes + self._values.nbytes > MAX_BYTES:
            num_retained = max(1, len(self._keys) * 3 // 4)
            self._keys, self._values = (
                self._keys[:num_retained],
                self._values[:num_retained],
            )
            self._entry_of_slot[self._entry_of_slot >= num_retained] = 0
