"""Pack documents into training sequences using best-fit decreasing (Ding et al., 2024).

Only documents longer than a sequence are split. Pieces are hash-partitioned into shards, which Spark
sorts by length, and each shard is packed independently. Every shard has roughly the same length
distribution as the full dataset, so sharding costs about one partially filled sequence per shard.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from closebook.functions.frames import get_unique_column_name
from closebook.llm import arrays
from closebook.llm.tokens import BATCH_BYTES, TOKEN_ID_DTYPE, Vocabulary, worker_encoder
from closebook.operators.joins import lookup_join
from closebook.sources.folders import materialize

# To avoid skew, salt any (doc_id, piece, length) key whose rows would exceed this fraction of a shard.
MAX_DUPLICATE_FRACTION = 1 / 32


class BestFitPacker:
    """Best-fit bin packer that indexes open sequences by remaining capacity in a segment tree.

    A leaf stores its capacity if any sequence has exactly that much space left, and an internal node stores
    the maximum of its children, so the best fit is found in a single root-to-leaf traversal.
    """

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.opened = 0
        self._leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._with_room: dict[int, list[int]] = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to the fullest sequence that can hold it, or a new one. Return (sequence_id, offset)."""
        if not 0 < length <= self.capacity:
            raise ValueError(
                f"a piece of {length} tokens cannot go into sequences of {self.capacity}"
            )
        if self._tree[1] < length:
            sequence_id = self.opened
            remaining = self.capacity
            self.opened += 1
        else:
            node = 1
            while node < self._leaves:
                node = 2 * node + (self._tree[2 * node] < length)
            remaining = node - self._leaves
            sequence_id = self._with_room[remaining].pop()
            self._update(remaining)
        if remaining > length:
            self._with_room[remaining - length].append(sequence_id)
            self._update(remaining - length)
        return sequence_id, self.capacity - remaining

    def _update(self, remaining: int) -> None:
        tree, node = self._tree, self._leaves + remaining
        tree[node] = remaining if self._with_room[remaining] else 0
        while node := node // 2:
            tree[node] = max(tree[2 * node], tree[2 * node + 1])


def tokenize_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, end_id: int, capacity: int = 4096
) -> DataFrame:
    """Tokenize each row, append `end_id`, and split the result into pieces of at most `capacity` tokens.

    Returns (doc_id, piece, start, length, ids), with `ids` encoded as little-endian uint32. Null or empty
    text yields the single token `end_id`. Rows with null or duplicate ids are encoded like any other.
    """
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with worker_encoder(broadcast_vocabulary.value) as encoder:
            for chunk in (
                batch[row_slice]
                for batch in batches
                for row_slice in arrays.slice_by_bytes(batch["text"], BATCH_BYTES)
            ):
                ids, offsets = encoder.ids(chunk["text"])
                ids, token_counts = (
                    np.insert(ids, offsets[1:], end_id),
                    np.diff(offsets) + 1,
                )
                row_indices, piece_indices = arrays.get_ragged_indices(
                    -(-token_counts // capacity)
                )
                lengths = np.minimum(
                    token_counts[row_indices] - piece_indices * capacity, capacity
                )
                binary_ids = arrays.to_binary_array(
                    ids, arrays.sizes_to_offsets(lengths) * TOKEN_ID_DTYPE.itemsize
                )
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"].take(row_indices),
                        "piece": piece_indices.astype(np.int32),
                        "start": piece_indices * capacity,
                        "length": lengths,
                        "ids": binary_ids.cast(pa.binary()),
                    }
                )

    texts_df = docs.select(F.col("doc_id").cast("long"), "text")
    return texts_df.mapInArrow(
        encode_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_pieces(
    pieces_df: DataFrame, capacity: int = 4096, shard_pieces: int = 1 << 15
) -> DataFrame:
    """Add `sequence_id` and `offset` to (doc_id, piece, length) rows. Lengths must be between 1 and `capacity`.

    Ties on length are broken by document and piece, so task retries are deterministic. Rows are streamed
    through the packer, which stores only the ids of a shard's open sequences. Duplicate rows and rows with
    a null id are all packed, and are spread across shards regardless of how many there are.
    """
    pieces_df = materialize(pieces_df.drop("sequence_id", "offset"))
    num_shards = max(1, math.ceil(pieces_df.count() / shard_pieces))
    shard_col = get_unique_column_name(pieces_df, "shard")

    def pack_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = BestFitPacker(capacity)
        for batch in batches:
            sequence_ids, offsets = np.array(
                [packer.place(length) for length in batch["length"].to_pylist()]
            ).T.copy()
            sequence_ids += batch[shard_col].to_numpy().astype(np.int64) << 32
            yield batch.drop_columns(shard_col).append_column(
                "sequence_id", sequence_ids
            ).append_column("offset", offsets)

    return (
        _add_salted_hash(pieces_df, shard_col, MAX_DUPLICATE_FRACTION * shard_pieces)
        .withColumn(shard_col, F.pmod(shard_col, F.lit(num_shards)).cast("int"))
        .repartitionById(num_shards, shard_col)
        .sortWithinPartitions(F.desc("length"), "doc_id", "piece")
        .mapInArrow(
            pack_shard,
            StructType([*pieces_df.schema])
            .add("sequence_id", "long")
            .add("offset", "long"),
        )
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Build (sequence_id, ids, doc_ids, lengths) rows from packed `tokenize_into_pieces` output.

    `lengths` defines the attention mask.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def _add_salted_hash(
    materialized_df: DataFrame, hash_col: str, max_duplicates: float
) -> DataFrame:
    """Add a hash of each piece, salting hot keys with the row's index in its materialized file."""
    salt_col = get_unique_column_name(materialized_df, "place")
    count_col = get_unique_column_name(materialized_df, "repeats")
    row_index = materialized_df.metadataColumn("_metadata")["row_index"]
    hashed_df = materialized_df.withColumns(
        {hash_col: F.xxhash64("doc_id", "piece", "length"), salt_col: row_index}
    )
    hot_keys_df = materialize(
        hashed_df.groupBy(hash_col)
        .agg(F.count("*").alias(count_col))
        .filter(F.col(count_col) > max_duplicates)
    )
    salted_hash = F.when(F.isnull(count_col), F.col(hash_col)).otherwise(
        F.xxhash64(hash_col, salt_col)
    )
    return lookup_join(hashed_df, hot_keys_df, [hash_col], "left").select(
        materialized_df["*"], salted_hash.alias(hash_col)
    )
