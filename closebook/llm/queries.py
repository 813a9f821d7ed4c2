"""Queries that run each operator over a full corpus with its production parameters.

A corpus is a directory containing the tables in `corpus.SCHEMAS`. Long outputs are reduced to digests so
that two runs, or two implementations, can be compared row by row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.llm import spans
from closebook.llm.chat import SECTION_TURNS, build_chat_windows, parse_chat_windows
from closebook.llm.columns import coalesce_empty
from closebook.llm.corpus import (
    limit_arrow_batch_size,
    in_fold,
    sample_labelled_docs,
    read_table,
)
from closebook.llm.decontamination import find_overlap
from closebook.llm.license_training import train_license_model
from closebook.llm.licenses import scan_licenses
from closebook.llm.packing import pack_pieces, tokenize_into_pieces
from closebook.llm.quality import QualityModel, train_quality_model
from closebook.llm.simhash import find_near_duplicate_groups
from closebook.llm.spotsigs import SpotSigs, fingerprint, likeness, find_matching_groups
from closebook.llm.suffix_dedup import find_repeats
from closebook.llm.tokens import Vocabulary, count_tokens
from closebook.llm.toxicity import ToxicityModel
from closebook.llm.toxicity_training import train_toxicity_model
from closebook.operators.joins import lookup_join
from closebook.sources.folders import materialize

# Maximum number of labelled training documents per classifier. The holdout (fold, folds) below is excluded.
MAX_EXAMPLES = 16_000
QUALITY_HELD_OUT = (1, 3)
TOXICITY_HELD_OUT = (0, 5)
MIN_SCORE = 0.5
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
PACKING_TOKENIZER = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_TOKENS = 4096


def quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    train_labels_df = labels.filter(~in_fold(*QUALITY_HELD_OUT))
    return train_quality_model(
        sample_labelled_docs(docs, train_labels_df, "quality", MAX_EXAMPLES)
    )


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    train_labels_df = labels.filter(~in_fold(*TOXICITY_HELD_OUT))
    return train_toxicity_model(
        sample_labelled_docs(docs, train_labels_df, "toxic", MAX_EXAMPLES)
    )


def quality_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it was held out of training."""
    return _score_documents(spark, corpus, quality_model, in_fold(*QUALITY_HELD_OUT))


def toxicity_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's probability of being toxic and whether it was held out of training."""
    return _score_documents(spark, corpus, toxicity_model, in_fold(*TOXICITY_HELD_OUT))


def document_licenses(spark: SparkSession, corpus: str) -> DataFrame:
    """Return the license families detected in each document, with the supporting notices."""
    return scan_licenses(_read_documents(spark, corpus), train_license_model(spark))


def repeated_passages(spark: SparkSession, corpus: str) -> DataFrame:
    """Count the bytes and spans in each document that duplicate earlier text, and hash the remaining text."""
    return find_repeats(_read_documents(spark, corpus), min_bytes=100).select(
        "doc_id",
        _byte_count(),
        spans.count_covered_bytes("repeats").alias("n_removed"),
        F.size("repeats").cast("long").alias("n_spans"),
        F.sha2(spans.remove_spans_from_bytes("text", "repeats"), 256).alias(
            "kept_sha256"
        ),
    )


def simhash_groups(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's SimHash and the first document in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(
        _read_documents(spark, corpus), shingle_words=3, max_distance=3
    )
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def spot_signature_groups(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's SpotSigs fingerprint and the first document in its connected component of matches."""
    return find_matching_groups(_read_documents(spark, corpus))


def token_counts(
    spark: SparkSession, corpus: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the short-context `TOKEN_LIMIT`."""
    counts_df = count_tokens(
        _read_documents(spark, corpus),
        Vocabulary.load(COUNTING_TOKENIZER, tokenizer_dir),
    )
    return counts_df.select(
        "doc_id",
        _byte_count(),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def benchmark_overlap(spark: SparkSession, corpus: str) -> DataFrame:
    """Count the words in each document that overlap the benchmark, with a digest of the matching item ids."""
    return find_overlap(
        _read_documents(spark, corpus), read_table(spark, corpus, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def packed_pieces(
    spark: SparkSession, corpus: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the training sequence and offset of each document piece, with a checksum of its token ids."""
    pieces_df = build_training_pieces(_read_documents(spark, corpus), tokenizer_dir)
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    return tokenize_into_pieces(
        docs, Vocabulary.load(PACKING_TOKENIZER, tokenizer_dir), END_ID, SEQUENCE_TOKENS
    )


def compute_conversation_digests(turns_df: DataFrame) -> DataFrame:
    """Format conversations into windows, parse them back, and hash each conversation's turns and targets.

    A conversation that fits in its first section is hashed in the partition where it was formatted. SHA-256
    cannot be computed from partial aggregates, so the texts of a longer one are shuffled again into one row.
    """
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    text_exprs = {"turns": F.array_join(lines, ""), "loss": F.array_join("targets", "")}
    count_exprs = {
        "n_turns": F.size("turns"),
        "loss_chars": F.length(text_exprs["loss"]),
        "formatted_chars": F.length("text"),
        "n_windows": F.lit(1),
    }

    def merge_parts(
        parts_df: DataFrame, group_keys: list[str], order_col: str
    ) -> DataFrame:
        sorted_parts = F.sort_array(
            F.collect_list(F.struct(order_col, *text_exprs))
        ).alias("parts")
        merged_df = parts_df.groupBy(*group_keys).agg(
            sorted_parts, *(F.sum(name).alias(name) for name in count_exprs)
        )
        return merged_df.withColumns(
            {name: F.array_join(f"parts.{name}", "") for name in text_exprs}
        )

    def hash_texts(df: DataFrame, condition: Column) -> DataFrame:
        return df.withColumns(
            {
                name: F.when(condition, F.sha2(name, 256)).otherwise(F.col(name))
                for name in text_exprs
            }
        )

    overflow_turns_df = turns_df.filter(
        F.isnull("turn") | ~F.col("turn").between(0, SECTION_TURNS - 1)
    )
    long_convs_df = materialize(
        overflow_turns_df.select("conv_id", F.lit(True).alias("is_long")).distinct()
    )
    windows_df = parse_chat_windows(build_chat_windows(turns_df)).withColumns(
        text_exprs | count_exprs
    )
    sections_df = lookup_join(
        merge_parts(windows_df, ["conv_id", "section"], "position"),
        long_convs_df,
        ["conv_id"],
        "left",
    )
    sections_df = sections_df.withColumn(
        "is_long", F.coalesce("is_long", F.isnull("conv_id"))
    )
    conversations_df = merge_parts(
        hash_texts(sections_df, ~F.col("is_long")), ["conv_id", "is_long"], "section"
    )
    return hash_texts(conversations_df, F.col("is_long")).selectExpr(
        "conv_id",
        "n_turns",
        "turns AS turns_sha256",
        "loss_chars",
        "loss AS loss_sha256",
        "formatted_chars",
        "n_windows",
    )


def compare_fingerprints(versions_df: DataFrame) -> DataFrame:
    """Fingerprint (doc_id, text, edited_text, next_text) rows and compute the similarity of `text` to the other two."""
    spot_sigs = SpotSigs()
    signatures_df = versions_df.select(
        "doc_id",
        F.length(coalesce_empty("text")).cast("long").alias("n_chars"),
        F.sha2(coalesce_empty("edited_text"), 256).alias("edited_sha256"),
        spot_sigs.signatures("text").alias("own"),
        spot_sigs.signatures("edited_text").alias("edited"),
        spot_sigs.signatures("next_text").alias("next"),
    )
    return signatures_df.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        fingerprint("own").alias("fingerprint"),
        fingerprint("edited").alias("edited_fingerprint"),
        likeness("own", "edited").alias("near_edited"),
        likeness("own", "next").alias("near_next"),
        spot_sigs.length_class(F.size("own")).alias("length_class"),
        spot_sigs.match("own", "edited").alias("matches_edited"),
        spot_sigs.match("own", "next").alias("matches_next"),
    )


def _read_documents(spark: SparkSession, corpus: str) -> DataFrame:
    limit_arrow_batch_size(spark)
    return read_table(spark, corpus, "documents")


def _score_documents(
    spark: SparkSession, corpus: str, train_fn: Callable, is_held_out: Column
) -> DataFrame:
    docs = _read_documents(spark, corpus)
    scored_df = train_fn(docs, read_table(spark, corpus, "labels")).score(docs)
    predicted = (F.col("score") >= MIN_SCORE).cast("int")
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def _byte_count() -> Column:
    return F.octet_length(coalesce_empty("text")).cast("long").alias("n_bytes")
