"""Column expressions shared by the text operators."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.functions.frames import get_unique_column_name


def coalesce_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def extract_lowercase_words(text: Column | str) -> Column:
    """Tokenize text into lowercase alphanumeric words."""
    return F.regexp_extract_all(
        F.lower(coalesce_empty(text)), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Spark would otherwise re-evaluate it per element in a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def nested_literal(value, data_type: str) -> Column:
    """Build a single literal from nested lists and dicts, avoiding the per-element expressions that `lit` creates."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct to the DataFrame as a top-level column."""
    temp_col = get_unique_column_name(df, "fields")
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: df[temp_col][field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)
