"""Test that piecewise encoding matches the tokenizer library's output for whole texts."""

import time
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from closebook.llm import memo, tokens
from closebook.llm.queries import token_counts
from closebook.llm.tokens import Encoder, Vocabulary, count_tokens
from tests.comparing import rows_of, values
from tests.llm.corpora import make_documents_df, generate_text, read_corpus_texts

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"
SENTENCE_PIECE = "piece_bpe_32k.model"
FRAGMENTS = [
    *"   \n\n\t\r\0\x1c\x85     　",
    *"aAzé́ßΣİ日😀09.,!?#)'~’…",
    *(
        "'s",
        "'re",
        "the",
        "Word",
        " ~",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
    ),
]


@cache
def whole_text_encoder(folder: str, name: str):
    if name == SENTENCE_PIECE:
        processor = SentencePieceProcessor(model_file=f"{folder}/{name}")
        return lambda text: processor.encode(text or "")
    tokenizer = Tokenizer.from_file(f"{folder}/{name}")
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@cache
def piecewise_encoder(folder: str, name: str) -> Encoder:
    return Encoder(Vocabulary.load(name, folder))


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL, SENTENCE_PIECE])
@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_splitting_preserves_token_ids(tokenizer_dir, name, texts):
    encoder = piecewise_encoder(tokenizer_dir, name)
    text_array = pa.array(texts, pa.string())
    expected = list(map(whole_text_encoder(tokenizer_dir, name), texts))
    token_ids, offsets = encoder.ids(text_array)
    assert encoder.splits == (name != SENTENCE_PIECE)
    assert [part.tolist() for part in np.split(token_ids, offsets[1:-1])] == expected
    assert encoder.lengths(text_array).tolist() == list(map(len, expected))


def test_token_ids_are_unaffected_by_small_batches_small_cache_and_hash_collisions(
    tokenizer_dir, choices, monkeypatch
):
    monkeypatch.setattr(tokens, "BATCH_BYTES", 300)
    monkeypatch.setattr(memo, "MAX_BYTES", 2000)
    monkeypatch.setattr(memo, "SLOT_BITS", 4)
    text = generate_text(choices, 2000) + "x" * 1000
    token_ids, _ = Encoder(Vocabulary.load(BYTE_LEVEL, tokenizer_dir)).ids(
        pa.array([text])
    )
    assert token_ids.tolist() == whole_text_encoder(tokenizer_dir, BYTE_LEVEL)(text)


def test_worker_caches_encoder_until_idle_timeout(monkeypatch):
    def run_task(idle_seconds):
        monkeypatch.setattr(memo, "IDLE_SECONDS", idle_seconds)
        with get_cached("key") as instance:
            return instance

    get_cached = memo.kept_between_tasks(lambda key: object())
    first_instance = run_task(idle_seconds=60)
    assert run_task(idle_seconds=0) is first_instance
    time.sleep(1)
    assert run_task(idle_seconds=0) is not first_instance


def test_counts_tokens_for_edge_case_rows_and_long_text(spark, tokenizer_dir):
    rows = [
        (None, "one two"),
        (1, None),
        (2, ""),
        (3, "a<|endoftext|>"),
        (3, "a<|endoftext|>"),
        (4, " word" * 700_000),
    ]
    counts_df = count_tokens(
        make_documents_df(spark, rows, "n_tokens"),
        Vocabulary.load(BYTE_LEVEL, tokenizer_dir),
    )
    assert values(counts_df, "doc_id", "n_tokens") == [
        (None, 2),
        (1, 0),
        (2, 0),
        (3, 2),
        (3, 2),
        (4, 700_000),
    ]


def test_sample_corpus_token_counts_match_reference(spark, sample, tokenizer_dir):
    encode = whole_text_encoder(tokenizer_dir, BYTE_LEVEL)
    expected = [
        (doc_id, len(text.encode()), n := len(encode(text)), n > 512)
        for doc_id, text in read_corpus_texts(sample)
    ]
    assert sorted(rows_of(token_counts(spark, str(sample)))) == sorted(expected)
