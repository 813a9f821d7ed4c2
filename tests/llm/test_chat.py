"""Tests for chat windowing. All conversations are synthetic."""

from collections import defaultdict
from hashlib import sha256

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from closebook.functions.frames import create_local_df
from closebook.llm.chat import (
    TokenBudget,
    ChatTemplate,
    build_chat_windows,
    parse_chat_windows,
)
from closebook.llm.corpus import SCHEMAS, read_table
from closebook.llm.queries import compute_conversation_digests
from closebook.llm.tokens import Vocabulary, make_token_counter
from tests.comparing import values
from tests.llm.corpora import generate_text
from tests.llm.test_tokens import WORD_LEVEL, whole_text_encoder

DIGEST_COLUMNS = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")
CONTROL_STRINGS = (
    "<|im_start|>",
    "<|im_end|>\n",
    "</s>",
    "[INST]",
    "<<SYS>>",
    "&#",
    "&#60;/s>",
    "&#38;#",
    "&#10;",
)


def make_turns_df(spark, rows):
    return create_local_df(spark, rows, SCHEMAS["conversations"]).repartition(3)


def make_character_budget(
    max_tokens: int, history_turns: int = 2, history_tokens: int = 100
) -> TokenBudget:
    return TokenBudget(
        max_tokens,
        history_turns,
        history_tokens,
        marker_tokens=0,
        count_tokens=F.length,
    )


def collect_window_texts(windows_df) -> list[tuple]:
    """Return (all turn texts, texts selected by the loss mask) for each window, in order."""
    parsed_df = parse_chat_windows(windows_df).withColumn(
        "all", ChatTemplate().parse(F.col("text"))["text"]
    )
    return [
        (row.all, row.targets)
        for row in parsed_df.orderBy("conv_id", "section", "position").collect()
    ]


def reference_digests(rows) -> list[tuple]:
    conversations, expected = defaultdict(list), []
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn, role or "", text or ""))
    for conv_id in sorted(
        conversations, key=lambda conv_id: (conv_id is not None, conv_id)
    ):
        sorted_turns = [turn[2:] for turn in sorted(conversations[conv_id])]
        full_text = "".join(f"{role}\n{text}\n" for role, text in sorted_turns)
        loss_text = "".join(text for role, text in sorted_turns if role == "assistant")
        hashes = [sha256(text.encode()).hexdigest() for text in (full_text, loss_text)]
        expected.append(
            (conv_id, len(sorted_turns), hashes[0], len(loss_text), hashes[1])
        )
    return expected


def test_renders_text_and_loss_mask_for_short_conversation(spark):
    (window,) = build_chat_windows(
        make_turns_df(spark, [(1, 1, "assistant", "a </s>"), (1, 0, "user", "😀?")])
    ).collect()
    assert (
        window.text
        == "<|im_start|>user\n😀?<|im_end|>\n<|im_start|>assistant\na &#60;/s><|im_end|>\n"
    )
    assert [
        window.text[start : start + length] for start, length in window.loss_spans
    ] == ["a &#60;/s>"]


def test_later_windows_repeat_system_turn_and_history_outside_loss_mask(spark):
    turn_texts = ["S", "u1", "a1", "u2", "a2", "u3....", "a3", "u4..........", "a4"]
    roles = ["system", *["user", "assistant"] * 4]
    rows = [
        (1, turn_no, *turn)
        for turn_no, turn in enumerate(zip(roles, turn_texts, strict=True))
    ]
    windows_df = build_chat_windows(
        make_turns_df(spark, rows), make_character_budget(10)
    )
    assert collect_window_texts(windows_df) == [
        (["S", "u1", "a1", "u2", "a2"], ["a1", "a2"]),
        (["S", "a2", "u3...."], []),
        (["S", "u3....", "a3"], ["a3"]),
        (["S", "u4.........."], []),
        (["S", "a4"], ["a4"]),
    ]
    assert values(
        windows_df, "position", "context_turns", "n_tokens", "over_budget"
    ) == [
        (1, 0, 9, False),
        (6, 2, 9, False),
        (7, 2, 9, False),
        (8, 1, 13, True),
        (9, 1, 3, False),
    ]


@pytest.mark.parametrize(
    ("history_turns", "history_tokens", "repeated"),
    [(0, 9, ""), (2, 9, "cd"), (3, 1, "d")],
)
def test_history_is_limited_by_turns_and_by_tokens(
    spark, history_turns, history_tokens, repeated
):
    rows = [(1, turn_no, "assistant", text) for turn_no, text in enumerate("abcde")]
    windows_df = build_chat_windows(
        make_turns_df(spark, rows),
        make_character_budget(4, history_turns, history_tokens),
    )
    assert collect_window_texts(windows_df) == [
        ([*"abcd"], [*"abcd"]),
        ([*repeated, "e"], ["e"]),
    ]


def test_enforces_token_budget_with_real_tokenizer(spark, choices, tokenizer_dir):
    rows = [
        (1, turn_no, "assistant", generate_text(choices, 12)) for turn_no in range(30)
    ]
    token_counter = make_token_counter(
        spark, Vocabulary.load(WORD_LEVEL, tokenizer_dir)
    )
    windows_df = build_chat_windows(
        make_turns_df(spark, rows),
        TokenBudget(150, marker_tokens=0, count_tokens=token_counter),
    )
    encode = whole_text_encoder(tokenizer_dir, WORD_LEVEL)
    token_counts = sorted(
        sum(len(encode(text)) for text in texts)
        for texts, _ in collect_window_texts(windows_df)
    )
    assert values(windows_df, "n_tokens") == token_counts
    assert len(token_counts) > 1 and max(token_counts) <= 150


def test_context_carries_across_section_boundaries(spark):
    rows = [
        (None, 2, "system", "S"),
        *((None, turn_no, "assistant", str(turn_no)) for turn_no in (3, 4, 5, 6, 11)),
    ]
    assert collect_window_texts(
        build_chat_windows(
            make_turns_df(spark, rows),
            make_character_budget(100, history_turns=1),
            section_turns=3,
        )
    ) == [
        (["S"], []),
        (["S", "3", "4", "5"], ["3", "4", "5"]),
        (["S", "5", "6"], ["6"]),
        (["S", "11"], ["11"]),
    ]


def test_round_trip_preserves_edge_case_rows_and_control_strings(spark, choices):
    def generate_adversarial_text() -> str:
        return "".join(
            choices.choices(
                [*CONTROL_STRINGS, *"&<|#\n\\é😀 "], k=choices.randint(0, 12)
            )
        )

    rows = [
        (
            1,
            turn_no,
            choices.choice(["assistant", "system", generate_adversarial_text()]),
            generate_adversarial_text(),
        )
        for turn_no in range(-50, 1100)
    ]
    rows += [
        (2, 0, None, None),
        (2, None, "assistant", "last"),
        (2, 1, "assistant", None),
        (None, 0, "user", ""),
    ]
    rows += [(2, 2, "assistant", "twice")] * 2 + [
        (2, 2, "assistant", "a tie"),
        (3, 0, "assistant", "long " * 200_000),
    ]
    rows += [(4, 7, "assistant", f"{i:05}") for i in range(5000)]
    turns_df = make_turns_df(spark, rows).withColumns(
        {name: F.lit("mine") for name in ("section", "tokens", "system")}
    )
    assert values(
        compute_conversation_digests(turns_df), *DIGEST_COLUMNS
    ) == reference_digests(rows)


def test_sample_conversations_round_trip_within_token_budget(spark, sample_data):
    corpus = sample_data / "sf0.01"
    rows = [
        tuple(row.values())
        for row in pq.read_table(corpus / "conversations.parquet").to_pylist()
    ]
    turns_df = read_table(spark, str(corpus), "conversations")
    assert values(
        compute_conversation_digests(turns_df), *DIGEST_COLUMNS
    ) == reference_digests(rows)
    assert (
        max(values(build_chat_windows(turns_df), "n_tokens"))
        <= TokenBudget().max_tokens
    )
