"""Pipeline that converts raw documents into packed training sequences.

Each stage consumes the previous stage's output. All but the last preserve the input columns,
and each result is materialized before the next stage reads it. `sf_dir` is the corpus folder,
which also contains the `labels` and `benchmark` tables.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.functions.frames import get_unique_column_name
from closebook.llm.corpus import limit_arrow_batch_size, read_table
from closebook.llm.decontamination import drop_contaminated
from closebook.llm.packing import assemble_sequences, pack_pieces
from closebook.llm.queries import (
    MIN_SCORE,
    SEQUENCE_TOKENS,
    quality_model,
    build_training_pieces,
)
from closebook.llm.simhash import drop_near_duplicates
from closebook.llm.suffix_dedup import remove_repeats
from closebook.session import build_session
from closebook.sources.folders import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier and drop documents scoring below `MIN_SCORE`. Keep all if there are no labels."""
    limit_arrow_batch_size(spark)
    score_column = get_unique_column_name(docs, "score")
    scored_df = quality_model(docs, read_table(spark, sf_dir, "labels")).score(
        docs, score_column
    )
    return scored_df.filter(F.col(score_column) >= MIN_SCORE).drop(score_column)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one copy of the first document in each SimHash cluster. Documents with no words form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages of at least 100 bytes, keeping the first occurrence. Drop documents this leaves empty."""
    deduplicated_df = remove_repeats(docs, min_bytes=100)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token `ids` and its position in a training sequence."""
    return pack_pieces(build_training_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate_documents),
    ("suffix_array_dedup", deduplicate_passages),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the corpus documents."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        description="Filter, deduplicate and pack a corpus into training sequences."
    )
    parser.add_argument(
        "corpus", help="the folder with the documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new Parquet folder for the sequences")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    assemble_sequences(run(spark, args.corpus)).write.parquet(args.output)


if __name__ == "__main__":
    main()
