"""Format conversations into bounded-length training windows using only built-in Spark functions.

Prefix sums of token counts determine which spans of complete turns fit the budget. Each window after the
first repeats the system turn and recent history as context. Its loss mask covers only new assistant
messages, so every target is trained on exactly once.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebook.llm.columns import bind_once, coalesce_empty

SYSTEM, ASSISTANT = "system", "assistant"
ESCAPE_PREFIX = "&#"
SECTION_TURNS = 1024


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as `start`, role, newline, text, `end`, newline.

    Within roles and texts, the first character of a marker or `reserved` string is escaped as a numeric
    character reference, which prevents injection of turns or tokenizer special tokens.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    # Special tokens used by other common templates and tokenizers.
    reserved: tuple[str, ...] = (
        "<|endoftext|>",
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
    )

    def escape(self, text: Column, *extra_reserved: str) -> Column:
        for raw, escaped in self._escapes(*extra_reserved):
            text = F.replace(text, F.lit(raw), F.lit(escaped))
        return text

    def unescape(self, text: Column, *extra_reserved: str) -> Column:
        for raw, escaped in reversed(self._escapes(*extra_reserved)):
            text = F.replace(text, F.lit(escaped), F.lit(raw))
        return text

    def header(self, role: Column) -> Column:
        return F.concat(F.lit(self.start), self.escape(role, "\n"), F.lit("\n"))

    @property
    def footer(self) -> str:
        return f"{self.end}\n"

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of (role, text) structs, one per turn."""

        def parse_turn(block: Column) -> Column:
            parts = F.split(F.substr(block, F.lit(len(self.start) + 1)), "\n", 2)
            return F.struct(
                self.unescape(parts[0], "\n").alias("role"),
                self.unescape(parts[1]).alias("text"),
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.footer)), ""), parse_turn
        )

    def _escapes(self, *extra_reserved: str) -> list[tuple[str, str]]:
        reserved_strings = (
            ESCAPE_PREFIX,
            self.start,
            self.end,
            *self.reserved,
            *extra_reserved,
        )
        return [
            (raw, f"{ESCAPE_PREFIX}{ord(raw[0])};{raw[1:]}") for raw in reserved_strings
        ]


def approximate_tokens(text: Column) -> Column:
    """Estimate subword tokens by counting runs of up to four letters or three digits, and other non-space characters."""
    return F.regexp_count(text, F.lit(r"[a-zA-Z]{1,4}|\d{1,3}|[^ ]"))


@dataclass(frozen=True)
class TokenBudget:
    """Per-window limits: `max_tokens` in total, with repeated history capped by `history_turns` and `history_tokens`.

    Each turn costs `count_tokens` of its text plus `marker_tokens` for its role and markers. The default counter
    is an estimate that needs no Python UDF; use `tokens.make_token_counter` to count with a real tokenizer.
    """

    max_tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512
    marker_tokens: int = 5
    count_tokens: Callable[[Column], Column] = approximate_tokens


def build_chat_windows(
    turns_df: DataFrame,
    budget: TokenBudget = TokenBudget(),
    template: ChatTemplate = ChatTemplate(),
    section_turns: int = SECTION_TURNS,
) -> DataFrame:
    """Format (conv_id, turn, role, text) rows into training windows, with (`section`, `position`) as the sort key.

    Each window has `text`, `n_tokens`, `context_turns` (the number of leading turns repeated as context) and
    `loss_spans`, the zero-based (start, length) of each new assistant message in code points.

    Turns are never truncated: a turn that does not fit alongside the system turn gets an `over_budget` window.
    Null roles and texts are treated as empty. Rows with duplicate turn numbers are kept and ordered by role and
    text, and null turn numbers sort last. Rows with a null `conv_id` form a single conversation.

    Conversations are partitioned into sections of `section_turns` turn numbers, so that no task has to hold an
    entire long conversation. Each section starts a new window with the usual context.
    """
    if budget.history_turns > section_turns:
        raise ValueError("the history cannot be longer than a section")
    section_window = Window.partitionBy("conv_id", "section").orderBy(
        "turn", "role", "text"
    )
    cumulative_window = section_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    rendered_df = _add_context_turns(
        turns_df, budget.history_turns, section_turns
    ).repartition("conv_id", "section")
    rendered_df = rendered_df.withColumns(
        {
            "header": template.header(F.col("role")),
            "body": template.escape(F.col("text")),
        }
    )
    rendered_df = rendered_df.withColumns(
        {
            "formatted": F.concat("header", "body", F.lit(template.footer)),
            "tokens": budget.count_tokens(F.col("body")) + budget.marker_tokens,
            "is_target": F.col("role") == ASSISTANT,
            "header": F.length("header"),
            "body": F.length("body"),
        }
    )
    cumulative_df = rendered_df.withColumns(
        {
            "position": F.row_number().over(section_window),
            "tokens_before": F.sum("tokens").over(cumulative_window) - F.col("tokens"),
            "chars_before": F.sum(F.length("formatted")).over(cumulative_window)
            - F.length("formatted"),
        }
    )
    system_turn = F.when(
        F.col("role") == SYSTEM, F.struct("position", "tokens", "formatted")
    )
    turn_struct = F.struct(
        "position",
        *cumulative_df.drop(
            "conv_id", "section", "position", "turn", "role", "text"
        ).columns,
    )
    # A section is split into multiple chunks only if it has a very large number of duplicate turn numbers.
    chunks_df = (
        cumulative_df.withColumn(
            "system", F.first(system_turn, ignorenulls=True).over(cumulative_window)
        )
        .groupBy("conv_id", "section", F.floor(F.col("position") / (4 * section_turns)))
        .agg(
            F.sort_array(F.collect_list(turn_struct)).alias("turns"),
            F.min("system").alias("system"),
        )
    )
    spans_df = chunks_df.withColumn(
        "span",
        F.explode(_compute_window_spans(F.col("turns"), F.col("system"), budget)),
    )
    return _render_windows(spans_df, budget)


def parse_chat_windows(
    windows_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse each window's text, adding its new `turns` as (role, text) and the `targets` covered by its loss mask."""

    def extract_target(span: Column) -> Column:
        return template.unescape(F.substr("text", span["start"] + 1, span["length"]))

    new_turns = F.filter(
        template.parse(F.col("text")), lambda _, idx: idx >= F.col("context_turns")
    )
    return windows_df.withColumns(
        {"turns": new_turns, "targets": F.transform("loss_spans", extract_target)}
    )


def _add_context_turns(
    turns_df: DataFrame, history_turns: int, section_turns: int
) -> DataFrame:
    """Assign turns to sections and copy context turns into later sections with `is_new` set to false."""
    last_section = (1 << 63) - 1
    sectioned_df = turns_df.select(
        "conv_id",
        F.coalesce(F.floor(F.col("turn") / section_turns), F.lit(last_section)).alias(
            "section"
        ),
        "turn",
        coalesce_empty("role").alias("role"),
        coalesce_empty("text").alias("text"),
    )

    def is_next_section_history(turn_col: str) -> Column:
        return F.coalesce(
            F.pmod(turn_col, F.lit(section_turns)) >= section_turns - history_turns,
            F.lit(False),
        ).cast("int")

    system_turns_df = sectioned_df.filter(F.col("role") == SYSTEM).groupBy(
        F.col("conv_id").alias("of")
    )
    system_turns_df = system_turns_df.agg(
        F.min(F.struct("section", "turn", "role", "text")).alias("first")
    )
    needs_system_copy = F.col("section") - is_next_section_history(
        "first.turn"
    ) > F.col("first.section")
    sections_df = sectioned_df.select("conv_id", "section").distinct()
    system_copies_df = sections_df.join(
        system_turns_df, F.col("conv_id").eqNullSafe(F.col("of")) & needs_system_copy
    ).select(
        "conv_id",
        "section",
        "first.turn",
        "first.role",
        "first.text",
        F.lit(False).alias("is_new"),
    )
    exploded_df = sectioned_df.withColumn(
        "ahead", F.explode(F.sequence(F.lit(0), is_next_section_history("turn")))
    )
    exploded_df = exploded_df.withColumns(
        {"section": F.col("section") + F.col("ahead"), "is_new": F.col("ahead") == 0}
    )
    return exploded_df.drop("ahead").unionByName(system_copies_df)


def _compute_window_spans(
    turns: Column, system_turn: Column, budget: TokenBudget
) -> Column:
    """Compute each window's turn indices: the start of its `history`, and its `first` and `last` new turns."""

    def tokens_between(start: Column, stop: Column) -> Column:
        return turns[stop]["tokens_before"] - turns[start]["tokens_before"]

    def fits_budget(start: Column, last: Column) -> Column:
        system_tokens = F.when(
            system_turn["position"] < turns[start]["position"], system_turn["tokens"]
        ).otherwise(0)
        return (
            system_tokens + tokens_between(start, last) + turns[last]["tokens"]
            <= budget.max_tokens
        )

    def start_window(first: Column) -> Column:
        starts = F.sequence(F.greatest(first - budget.history_turns, F.lit(0)), first)
        starts = F.filter(
            starts,
            lambda idx: fits_budget(idx, first)
            & (tokens_between(idx, first) <= budget.history_tokens),
        )
        return F.struct(
            F.coalesce(F.get(starts, 0), first).alias("history"), first.alias("first")
        )

    def add_turn(acc: Column, idx: Column) -> Column:
        fits_current = fits_budget(F.try_element_at(acc, F.lit(-1))["history"], idx)
        return F.when(fits_current | ~turns[idx]["is_new"], acc).otherwise(
            F.concat(acc, F.array(start_window(idx)))
        )

    def finalize_spans(acc: Column) -> Column:
        def with_last_index(span: Column, idx: Column) -> Column:
            return span.withField(
                "last", F.coalesce(F.get(acc, idx + 1)["first"], F.size(turns)) - 1
            )

        return F.transform(acc, with_last_index)

    empty_spans = F.array().cast("array<struct<history: int, first: int>>")
    return F.aggregate(
        F.sequence(F.lit(0), F.size(turns) - 1), empty_spans, add_turn, finalize_spans
    )


def _render_windows(spans_df: DataFrame, budget: TokenBudget) -> DataFrame:
    span = F.col("span")
    window_turns = F.col("shown")
    system_turn = F.col("system")
    spans_df = spans_df.select(
        "conv_id",
        "section",
        F.col("turns")[span["first"]]["position"].alias("position"),
        F.slice("turns", span["history"] + 1, span["last"] - span["history"] + 1).alias(
            "shown"
        ),
        F.when(
            system_turn["position"] < F.col("turns")[span["history"]]["position"],
            system_turn,
        ).alias("system"),
        (span["first"] - span["history"]).alias("history_turns"),
    )
    system_prefix = coalesce_empty(system_turn["formatted"])

    def build_loss_spans(offset: Column) -> Column:
        def build_loss_span(turn: Column) -> Column:
            start = offset + turn["chars_before"] + turn["header"]
            return F.struct(
                start.cast("int").alias("start"), turn["body"].alias("length")
            )

        targets = F.filter(
            window_turns,
            lambda turn, idx: turn["is_target"] & (idx >= F.col("history_turns")),
        )
        return F.transform(targets, build_loss_span)

    n_tokens = F.aggregate(
        window_turns["tokens"],
        F.coalesce(system_turn["tokens"], F.lit(0)).cast("long"),
        lambda acc, x: acc + x,
    )
    return spans_df.select(
        "conv_id",
        "section",
        "position",
        F.concat(system_prefix, F.array_join(window_turns["formatted"], "")).alias(
            "text"
        ),
        bind_once(
            F.length(system_prefix) - window_turns[0]["chars_before"], build_loss_spans
        ).alias("loss_spans"),
        (F.col("history_turns") + system_turn.isNotNull().cast("int")).alias(
            "context_turns"
        ),
        n_tokens.alias("n_tokens"),
        (n_tokens > budget.max_tokens).alias("over_budget"),
    )
