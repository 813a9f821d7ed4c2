"""Many-to-one joins that handle skewed keys and lookup tables of any size."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.functions.frames import get_unique_column_name
from closebook.sources.folders import Location, kept_in

BROADCAST_LIMIT_SETTING = "spark.closebook.broadcastLimitBytes"
BROADCAST_LIMIT_BYTES = 10 * 1024 * 1024
# Repeated text can compress to almost nothing on disk, so the decoded size must also fit this multiple of the limit.
DECODED_SIZE_FACTOR = 6
# Keys with a smaller fraction of the rows are left to adaptive query execution.
HOT_KEY_FRACTION = 0.001
# A stream cannot be scanned for hot keys, so every key is salted across this many buckets.
STREAM_SALT_BUCKETS = 16
# A key sets one bit in each 64-bit word of its Bloom filter block. The false positive rate is about 1 in 300.
BLOCK_WORDS, KEYS_PER_BLOCK = 4, 16
# The filter is capped at 32 MB, enough for 16 million keys. Beyond that, the false positive rate increases.
MAX_FILTER_BLOCKS = 2**20


def is_broadcastable(df: DataFrame, grows: bool = True) -> bool:
    """Return whether a DataFrame is small enough to broadcast, or False if its size is unknown.

    Spark's on-disk size estimate must be within the limit. If the table `grows` with the fact data and
    has variable-width columns, one small job then measures its decoded size.
    """
    limit = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(BROADCAST_LIMIT_BYTES))
    )
    if int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) > limit:
        return False
    variable_width_cols = [
        name
        for name, dtype in df.dtypes
        if dtype.startswith(("string", "binary", "array", "map", "struct"))
    ]
    if not (grows and variable_width_cols):
        return True
    lengths = (
        F.coalesce(F.octet_length(df[name].cast("string")), F.lit(0))
        for name in variable_width_cols
    )
    (decoded_bytes,) = (
        df.coalesce(1).agg(F.sum(sum(lengths, start=8 * len(df.columns)))).first()
    )
    return (decoded_bytes or 0) <= DECODED_SIZE_FACTOR * limit


def broadcast_if_small(df: DataFrame, grows: bool = True) -> DataFrame:
    """Add a broadcast hint if `df` is small. Use when the other side is already aggregated by the join key, so has no skew."""
    return F.broadcast(df) if is_broadcastable(df, grows) else df


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    grows: bool = True,
) -> DataFrame:
    """Use a broadcast join if `lookup_df` is small, and otherwise a shuffle join that salts the hot keys.

    `how` is inner, left, left_semi or left_anti.
    """
    if is_broadcastable(lookup_df, grows):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, how)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run a shuffle join that salts each hot key, including null, to spread its rows across tasks.

    One pass over the key columns finds the hot keys, of which there are at most 1 / HOT_KEY_FRACTION, and
    only their rows in `lookup_df` are replicated. The salt is the input partition ID: unlike a random
    number it is stable across task retries, and unlike a hash it also spreads exact duplicates.
    """
    salt_count = (
        F.lit(STREAM_SALT_BUCKETS) if df.isStreaming else _get_salt_count(df, keys)
    )
    salt_col = get_unique_column_name(df, "_salt")
    salted_df = df.withColumn(salt_col, F.spark_partition_id() % salt_count)
    replicated_df = lookup_df.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return salted_df.join(replicated_df, [*keys, salt_col], how).drop(salt_col)


def split_by_bloom_filter(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    scratch: Location | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible matches and definite non-matches for `lookup_df`. Only the former need a join.

    The lookup keys are broadcast as a Bloom filter of bounded size, so `df` is not shuffled. Keys are
    hashed, so their types must match on both sides. With `scratch`, the filter is built only once.
    """
    hash_col = get_unique_column_name(df, "_hash")
    block_col = get_unique_column_name(df, "_block")
    block_count = min(lookup_df.count() // KEYS_PER_BLOCK + 1, MAX_FILTER_BLOCKS)
    # Six hash bits select the bit position in each word, and the remaining bits select the block.
    bit_positions = {
        get_unique_column_name(
            df, f"_word{n}"
        ): f"int(shiftright({hash_col}, {6 * n}) & 63)"
        for n in range(BLOCK_WORDS)
    }

    def with_hash_and_block(keyed_df: DataFrame) -> DataFrame:
        keyed_df = keyed_df.withColumn(hash_col, F.xxhash64(*keys))
        return keyed_df.withColumn(
            block_col, F.shiftrightunsigned(hash_col, 6 * BLOCK_WORDS) % block_count
        )

    word_aggs = (
        F.expr(f"bit_or(shiftleft(1L, {position})) AS {word_col}")
        for word_col, position in bit_positions.items()
    )
    bloom_filter = kept_in(
        with_hash_and_block(lookup_df.select(*keys)).groupBy(block_col).agg(*word_aggs),
        scratch,
    )
    bit_checks = (
        F.expr(f"getbit({word_col}, {position}) <=> 1")
        for word_col, position in bit_positions.items()
    )
    probed_df = with_hash_and_block(df).join(
        F.broadcast(bloom_filter), block_col, "left"
    )
    might_match = reduce(operator.and_, bit_checks)
    return probed_df.filter(might_match).select(*df.columns), probed_df.filter(
        ~might_match
    ).select(*df.columns)


def _get_salt_count(df: DataFrame, keys: Sequence[str]) -> Column:
    key_hash = F.xxhash64(*keys)
    hot_hashes = (
        df.select(key_hash.alias("key_hash"))
        .freqItems(["key_hash"], HOT_KEY_FRACTION)
        .first()[0]
    )
    salt_count = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return F.when(key_hash.isin(hot_hashes), salt_count).otherwise(1)
