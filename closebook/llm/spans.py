"""Utilities for merging and removing spans: zero-based, half-open ranges of a text's UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from closebook.llm.arrays import sizes_to_offsets, get_ragged_indices

SPANS_TYPE = "array<struct<start: int, end: int>>"


def flatten_spans(spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten a column of span lists into arrays of row indices, starts and ends."""
    rows, _ = get_ragged_indices(spans.value_lengths().fill_null(0).to_numpy())
    starts, ends = (
        field.to_numpy().astype(np.int64) for field in spans.flatten().flatten()
    )
    return rows, starts, ends


def merged_spans(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray, row_count: int
) -> pa.ListArray:
    """Sort each row's spans and merge those that overlap or are adjacent."""
    starts = np.sort((rows << 32) + starts)
    ends = np.sort((rows << 32) + ends)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    starts = np.append(starts[:1], starts[gaps + 1])
    ends = np.append(ends[gaps], ends[-1:])
    spans = pa.StructArray.from_arrays(
        [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
    )
    return pa.ListArray.from_arrays(
        sizes_to_offsets(np.bincount(starts >> 32, minlength=row_count)).astype(
            np.int32
        ),
        spans,
    )


def merge(spans: Column | str) -> Column:
    @F.arrow_udf(SPANS_TYPE)
    def merge_spans(span_lists: pa.Array) -> pa.Array:
        return merged_spans(*flatten_spans(span_lists), len(span_lists))

    return merge_spans(spans)


def count_covered_bytes(spans: Column | str) -> Column:
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def remove_spans_from_bytes(text: Column | str, spans: Column | str) -> Column:
    """Remove already merged spans and return the remaining bytes, which may not be valid UTF-8."""

    @F.arrow_udf("binary")
    def remove_byte_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            [
                b"".join(segments)
                for segments in _iter_uncovered_segments(texts, span_lists)
            ],
            pa.binary(),
        )

    return remove_byte_spans(text, spans)


def remove_spans_from_text(text: Column | str, spans: Column | str) -> Column:
    """Remove already merged spans from the text. Partially covered multi-byte characters are dropped entirely."""

    @F.arrow_udf("string")
    def remove_text_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        cleaned_texts = [
            "".join(segment.decode(errors="ignore") for segment in segments)
            for segments in _iter_uncovered_segments(texts, span_lists)
        ]
        return pa.array(cleaned_texts, pa.string())

    return remove_text_spans(text, spans)


def _iter_uncovered_segments(
    texts: pa.Array, span_lists: pa.Array
) -> Iterator[list[bytes]]:
    for text, spans in zip(texts.cast(pa.large_binary()), span_lists, strict=True):
        text = text.as_py() or b""
        offsets = [
            0,
            *(offset for span in spans.as_py() or () for offset in span.values()),
            len(text),
        ]
        yield [
            text[start:end]
            for start, end in zip(offsets[::2], offsets[1::2], strict=True)
        ]
