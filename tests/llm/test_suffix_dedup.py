"""Test repeated passage detection against a brute-force, sliding-window reference implementation."""

from collections import Counter
from hashlib import sha256
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from closebook.llm.multikey import multikey_quicksort
from closebook.llm.queries import repeated_passages
from closebook.llm.suffix_dedup import find_repeats, remove_repeats
from tests.comparing import rows_of, values
from tests.llm.corpora import make_documents_df, generate_text, read_corpus_texts


def reference_removal_masks(rows: list[tuple], length: int) -> list[bytearray]:
    """Return a mask for each row that flags the bytes to remove."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_occurrence = {}
    for doc_id, text in encoded:
        for start in range(len(text) - length + 1) if doc_id is not None else ():
            window = text[start : start + length]
            first_occurrence[window] = min(
                first_occurrence.get(window, (doc_id, start)), (doc_id, start)
            )
    masks = [bytearray(len(text)) for _, text in encoded]
    for (doc_id, text), mask in zip(encoded, masks, strict=True):
        for start in range(len(text) - length + 1) if doc_id is not None else ():
            if first_occurrence[text[start : start + length]] < (doc_id, start):
                mask[start : start + length] = b"\1" * length
    return masks


def flags_to_spans(flags: bytearray) -> tuple[tuple[int, int], ...]:
    runs = (
        list(offsets)
        for is_removed, offsets in groupby(range(len(flags)), flags.__getitem__)
        if is_removed
    )
    return tuple((offsets[0], offsets[-1] + 1) for offsets in runs)


def assert_repeats_match_reference(spark, rows, length, bucket_suffixes):
    actual = find_repeats(
        make_documents_df(spark, rows), length, bucket_suffixes
    ).collect()
    expected = Counter(
        (*row, flags_to_spans(mask))
        for row, mask in zip(rows, reference_removal_masks(rows, length), strict=True)
    )
    assert (
        Counter(
            (row.doc_id, row.text, tuple(map(tuple, row.repeats))) for row in actual
        )
        == expected
    )


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from([0, 0, 0, 0, 1, 255]), min_size=23, max_size=300))
def test_multikey_quicksort_is_stable_and_returns_common_prefix_lengths(symbols):
    text = bytes(symbols)
    keys = [
        (text[i : i + 8], text[i + 8 : i + 16], text[i + 16 : i + 24])
        for i in range(len(text) - 23)
    ]
    order, prefix_lengths = multikey_quicksort(
        np.frombuffer(text, np.uint8), np.arange(len(keys)), np.array([0, 8, 16])
    )
    assert order.tolist() == sorted(range(len(keys)), key=keys.__getitem__)
    for previous, current, prefix_length in zip(
        order, order[1:], prefix_lengths[1:], strict=False
    ):
        assert prefix_length == max(
            n for n in range(4) if keys[previous][:n] == keys[current][:n]
        )


@pytest.mark.parametrize("bucket_suffixes", [100, 100_000])
def test_finds_repeats_in_duplicates_edited_copies_and_frequent_passage(
    spark, choices, bucket_suffixes
):
    passage, texts = generate_text(choices, 30), []
    for i in range(360):
        prefix = generate_text(choices, choices.randint(0, 12))
        texts.append(
            prefix + passage[choices.randint(0, 9) :] + generate_text(choices, 2)
            if i % 3
            else prefix
        )
    original = generate_text(choices, 150)
    texts += [
        original,
        original,
        original[:400] + "x" + original[401:],
        original[123:223],
        original[500:560],
    ]
    ids = choices.sample(range(-500, 500), len(texts))
    assert_repeats_match_reference(
        spark, list(zip(ids, texts, strict=True)), 100, bucket_suffixes
    )


@pytest.mark.parametrize(
    ("length", "bucket_suffixes"), [(8, 500), (21, 150), (50, 200), (100, 200)]
)
def test_finds_repeats_when_skewed_prefixes_span_many_buckets(
    spark, choices, length, bucket_suffixes
):
    def generate_low_entropy_text(rare_weight: float) -> str:
        return "".join(
            choices.choices("\0é", [1, rare_weight], k=choices.randint(90, 300))
        )

    texts = [
        *(
            generate_low_entropy_text(rare_weight)
            for rare_weight in (0.01, 0.03, 0.5) * 8
        ),
        "ab" * 150,
        "\0" * 101,
    ]
    assert_repeats_match_reference(
        spark, list(enumerate(texts)), length, bucket_suffixes
    )


def test_handles_null_duplicate_and_extreme_ids_and_long_text(spark, choices):
    text = generate_text(choices, 60)
    other_text = generate_text(choices, 60)
    long_text = generate_text(choices, 30_000)
    rows = [
        (None, text),
        (4, text),
        (4, text),
        (4, "x" + text),
        (4, other_text),
        (2**63 - 1, other_text),
        (5, None),
        (6, ""),
    ]
    rows += [
        (-(2**63), long_text[70_000:70_200]),
        (7, long_text + long_text[60_000:140_000]),
    ]
    assert_repeats_match_reference(spark, rows, 100, 2000)


def test_matches_do_not_cross_document_boundaries(spark, choices):
    text = generate_text(choices, 60).encode("ascii", "ignore").decode()[:160]
    docs_df = (
        make_documents_df(spark, [(1, text[:80]), (2, text[80:]), (3, text)])
        .coalesce(1)
        .sortWithinPartitions("doc_id")
    )
    assert values(find_repeats(docs_df), "repeats") == [[], [], []]


def test_removal_preserves_other_columns_and_utf8_boundaries(spark, choices):
    text = generate_text(choices, 40)
    rows = [
        (1, text + "é"),
        (2, text),
        (3, "new " + text + "è end"),
        (4, None),
        (5, ""),
    ]
    docs_df = make_documents_df(spark, rows, "repeats", "text_key", "found_id", "start")
    deduplicated_df = remove_repeats(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert values(deduplicated_df, "doc_id", "text", "repeats") == [
        (1, text + "é", "mine"),
        (3, "new  end", "mine"),
        (4, None, "mine"),
        (5, "", "mine"),
    ]


def test_sample_corpus_digests_match_reference(spark, sample):
    rows, expected = read_corpus_texts(sample), []
    for (doc_id, text), mask in zip(
        rows, reference_removal_masks(rows, 100), strict=True
    ):
        retained_bytes = bytes(
            byte
            for byte, is_removed in zip(text.encode(), mask, strict=True)
            if not is_removed
        )
        expected.append(
            (
                doc_id,
                len(mask),
                sum(mask),
                len(flags_to_spans(mask)),
                sha256(retained_bytes).hexdigest(),
            )
        )
    assert sorted(rows_of(repeated_passages(spark, str(sample)))) == sorted(expected)
