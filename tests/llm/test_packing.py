"""Tests that sequence packing preserves all tokens, leaves no gaps and matches a naive best-fit algorithm."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from closebook.functions.frames import create_local_df
from closebook.llm.packing import (
    BestFitPacker,
    assemble_sequences,
    pack_pieces,
    tokenize_into_pieces,
)
from closebook.llm.queries import packed_pieces
from closebook.llm.tokens import Vocabulary
from tests.comparing import values
from tests.llm.corpora import make_documents_df, read_corpus_texts
from tests.llm.test_tokens import WORD_LEVEL, whole_text_encoder


def get_sequence_lengths(packed_df, capacity: int) -> list[int]:
    """Return each sequence's token count, asserting that its pieces are contiguous from offset 0 and fit within `capacity`."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in values(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


@settings(deadline=None, database=None)
@given(st.sampled_from([13, 16]), st.lists(st.integers(1, 13), max_size=80))
def test_places_each_piece_in_best_fit_sequence(capacity, lengths):
    packer = BestFitPacker(capacity)
    sequence_lengths = defaultdict(int)
    for length in lengths:
        expected_offset = max(
            (
                total
                for total in sequence_lengths.values()
                if total + length <= capacity
            ),
            default=0,
        )
        sequence_id, offset = packer.place(length)
        assert offset == sequence_lengths[sequence_id] == expected_offset
        sequence_lengths[sequence_id] += length


@pytest.mark.parametrize("length", [0, 17])
def test_rejects_empty_or_oversized_piece(length):
    with pytest.raises(ValueError, match="cannot go into"):
        BestFitPacker(16).place(length)


def test_sharding_wastes_about_one_sequence_per_shard_and_preserves_columns(
    spark, choices
):
    rows = [
        (doc_id, 0, min(512, 1 + int(choices.expovariate(1 / 90))), "mine", "mine")
        for doc_id in range(6000)
    ]
    pieces_df = create_local_df(
        spark, rows, "doc_id long, piece int, length long, shard string, offset string"
    )
    packed_df = pack_pieces(pieces_df, 512, shard_pieces=1000)
    sequence_lengths = get_sequence_lengths(packed_df, 512)
    assert sum(sequence_lengths) == sum(row[2] for row in rows)
    assert len(sequence_lengths) <= sum(sequence_lengths) / 512 + 8
    assert set(values(packed_df, "shard")) == {"mine"}


def test_skewed_key_is_distributed_across_shards(spark, choices, either_join):
    rows = [(doc_id, 0, choices.randint(1, 200)) for doc_id in range(4000)] + [
        (None, 0, 77)
    ] * 2000
    pieces_df = create_local_df(spark, rows, "doc_id long, piece int, length long")
    pieces_df = pieces_df.selectExpr(
        "*",
        *(f"'mine' AS {name}" for name in ("place", "repeats", "_metadata", "_salt")),
    )
    packed_df = pack_pieces(pieces_df, 512, shard_pieces=500)
    assert sum(get_sequence_lengths(packed_df, 512)) == sum(row[2] for row in rows)
    assert (
        max(
            Counter(
                sequence_id >> 32 for sequence_id in values(packed_df, "sequence_id")
            ).values()
        )
        < 600
    )
    assert set(values(packed_df, "place", "repeats", "_metadata", "_salt")) == {
        ("mine",) * 4
    }


def test_splits_only_long_documents_and_preserves_tokens_in_sequences(
    spark, tokenizer_dir
):
    rows = [
        (None, "a"),
        (1, None),
        (2, ""),
        (3, "a " * 7),
        (4, "a " * 8),
        (5, "a b"),
        (5, "a b"),
        (6, "a b " * 9),
    ]
    pieces_df = tokenize_into_pieces(
        make_documents_df(spark, rows, "ids", "piece"),
        Vocabulary.load(WORD_LEVEL, tokenizer_dir),
        1,
        8,
    )
    packed_df = pack_pieces(pieces_df, 8)
    assert values(packed_df, "doc_id", "piece", "start", "length") == [
        (None, 0, 0, 2),
        (1, 0, 0, 1),
        (2, 0, 0, 1),
        (3, 0, 0, 8),
        (4, 0, 0, 8),
        (4, 1, 8, 1),
        (5, 0, 0, 3),
        (5, 0, 0, 3),
        (6, 0, 0, 8),
        (6, 1, 8, 8),
        (6, 2, 16, 3),
    ]
    a, b = whole_text_encoder(tokenizer_dir, WORD_LEVEL)("a b")
    sequences = {
        tuple(row.doc_ids): np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed_df).collect()
    }
    assert sorted(get_sequence_lengths(packed_df, 8)) == [6, 8, 8, 8, 8, 8]
    assert sequences[5, 5, None] == [a, b, 1, a, b, 1, a, 1]
    assert sequences[6, 1, 2, 4] == [a, b, 1, 1, 1, 1]


def test_packs_very_long_document(spark, tokenizer_dir):
    pieces_df = tokenize_into_pieces(
        make_documents_df(spark, [(1, "word " * 500_000)]),
        Vocabulary.load(WORD_LEVEL, tokenizer_dir),
        1,
    )
    assert sorted(get_sequence_lengths(pack_pieces(pieces_df), 4096)) == [
        500_001 % 4096,
        *[4096] * 122,
    ]


def test_sample_corpus_pieces_match_reference(spark, sample, tokenizer_dir):
    expected = []
    for doc_id, text in read_corpus_texts(sample):
        token_ids = np.array(
            [*whole_text_encoder(tokenizer_dir, WORD_LEVEL)(text), 1], "<u4"
        )
        for piece, start in enumerate(range(0, len(token_ids), 4096)):
            piece_tokens = token_ids[start : start + 4096]
            expected.append(
                (
                    doc_id,
                    piece,
                    start,
                    len(piece_tokens),
                    zlib.crc32(piece_tokens.tobytes()),
                )
            )
    packed_df = packed_pieces(spark, str(sample))
    assert values(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == sorted(expected)
    sequence_lengths = get_sequence_lengths(packed_df, 4096)
    assert len(sequence_lengths) <= math.ceil(sum(sequence_lengths) / 4096) + 1
