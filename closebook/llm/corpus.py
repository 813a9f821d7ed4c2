"""Helpers for reading corpus tables, sampling labelled documents and joining findings back to documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.functions.frames import get_unique_column_name
from closebook.llm.columns import coalesce_empty

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "conversations": "conv_id long, turn long, role string, text string",
}
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 8 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size unless already configured, since several copies of each batch are held in memory."""
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet`, which is expected to have at least the columns in `SCHEMAS`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether `doc_id` hashes to the given fold, using CRC32 so that other tools can reproduce the split."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def sample_labelled_docs(
    docs_df: DataFrame, labels_df: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return (text, label) for at most `max_examples` labelled documents, sampled by a hash of their IDs.

    The limit allows the IDs to be broadcast, which avoids shuffling text. Null IDs and labels are ignored.
    If an ID has multiple labels, the maximum is used.
    """
    sampled_df = (
        labels_df.filter(F.col(label_col).isNotNull())
        .groupBy("doc_id")
        .agg(F.max(label_col).cast("int").alias("label"))
        .join(docs_df.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    return (
        docs_df.select("doc_id", coalesce_empty("text").alias("text"))
        .join(F.broadcast(sampled_df), "doc_id")
        .drop("doc_id")
    )


def text_key() -> Column:
    """Return a text hash used as a join key to distinguish rows with the same `doc_id`."""
    return F.hash(coalesce_empty("text"))


def join_findings(
    docs_df: DataFrame, findings_df: DataFrame, finding_col: str
) -> DataFrame:
    """Left join `finding_col` onto the documents. `findings_df` must have at most one row per (doc_id, text_key)."""
    id_col = get_unique_column_name(docs_df, "found_id")
    key_col = get_unique_column_name(docs_df, "found_key")
    lookup_df = findings_df.select(
        F.col("doc_id").alias(id_col), F.col("text_key").alias(key_col), finding_col
    )
    join_condition = F.col("doc_id").eqNullSafe(F.col(id_col)) & (
        text_key() == F.col(key_col)
    )
    return (
        docs_df.drop(finding_col)
        .join(lookup_df, join_condition, "left")
        .drop(id_col, key_col)
    )
