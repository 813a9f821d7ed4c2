"""Builders for small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from closebook.functions.frames import create_local_df
from closebook.llm.corpus import SCHEMAS

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va wé zö".split()
COMMON_WORDS = "the of and to a in is".split()


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate random text from pseudo-words mixed with English stop words."""

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(COMMON_WORDS)
        return "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) + rng.choice(
            ["", "", "", "", ",", "."]
        )

    return " ".join(generate_word() for _ in range(num_words))


def make_documents_df(
    spark: SparkSession, rows: Sequence[tuple], *extra_columns: str
) -> DataFrame:
    """Build a multi-partition (doc_id, text) DataFrame. Extra columns are set to "mine" to test for name collisions."""
    docs = create_local_df(spark, rows, "doc_id long, text string").repartition(3)
    return docs.withColumns({name: F.lit("mine") for name in extra_columns})


def write_corpus(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write a corpus from the given rows and return its path. Omitted tables are empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            dict(zip(schema.names, row, strict=False)) for row in tables.get(name, ())
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def read_corpus_texts(corpus_dir: Path) -> list[tuple[int, str | None]]:
    table = pq.read_table(corpus_dir / "documents.parquet")
    return list(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


def find_connected_components(ids: Sequence, has_edge) -> list:
    """Return the minimum ID in each row's connected component. `has_edge` takes two row indices."""
    labels = list(range(len(ids)))
    for row in range(len(ids)):
        for other_row in range(row):
            if labels[row] != labels[other_row] and has_edge(row, other_row):
                old_label, new_label = labels[row], labels[other_row]
                labels = [
                    new_label if label == old_label else label for label in labels
                ]
    components = {
        label: [
            i for i, row_label in zip(ids, labels, strict=True) if row_label == label
        ]
        for label in set(labels)
    }
    return [
        min((i for i in components[label] if i is not None), default=None)
        for label in labels
    ]
