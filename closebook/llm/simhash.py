"""Near-duplicate detection using 64-bit SimHash, a byte-position inverted index and count filtering.

Fingerprints within Hamming distance d have equal bytes in at least 8 - d positions. The index maps each
(position, byte) to a posting list of fingerprints. Pairs that share at least that many posting lists
become candidates, which are then verified by their exact Hamming distance.

A single global index would put 1/256 of the corpus in each posting list, so the index is sharded. Two
near-duplicate fingerprints differ in at most d // 2 bytes in one of their halves, so they share a shard
keyed by the other bytes of that half. The key bytes count as matches, and the shard indexes the rest.

Shards that are still oversized, due to a large corpus or many near-duplicates, are split again. The bits
that vary within a shard are assigned round-robin to d + 1 sets, each of which keys smaller shards. Any
near-duplicate pair agrees on at least one set. Each round fixes a fraction of the varying bits, so a few
rounds are enough to bound the size of every shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from closebook.functions.frames import union_by_name
from closebook.llm import arrays
from closebook.llm.columns import nested_literal
from closebook.llm.components import connected_components
from closebook.operators.joins import lookup_join
from closebook.sources.folders import Location, materialize, get_shared_folder

SEED = 42
# Bound task memory by limiting how many shingles or candidate pairs are processed at once.
SHINGLE_BATCH_SIZE = 1 << 15
PAIR_BATCH_SIZE = 1 << 18
SINGLE_BIT_MASKS = (np.int64(1) << np.arange(64)).tolist()


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash: a bit is set if it is set in more than half of the shingles' XXH64 hashes.

    The text is split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than `shingle_words`
    words forms a single shingle. A null text or one without words has fingerprint 0.
    """

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        binary_texts = texts.cast(pa.large_binary())
        return pa.array(
            [
                _compute_fingerprint(text.as_py() or b"", shingle_words)
                for text in binary_texts
            ],
            pa.int64(),
        )

    return fingerprint(text)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_size: int = 512,
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) per row, connecting fingerprints within `max_distance` bits.

    `component_id` is the smallest id in the row's connected component, including its own. Texts without
    words get no special treatment. Each row is evaluated on its own text, even if ids are duplicated, and a
    component whose ids are all null gets null. Fingerprints are deduplicated before indexing, and shards with
    more than `shard_size` fingerprints are split on more bits, which bounds task size without losing edges.
    """
    if not 0 <= max_distance <= 7:
        raise ValueError(
            "max_distance must be between 0 and 7, or near fingerprints need not share a byte"
        )
    fingerprints = materialize(
        docs.select("doc_id", simhash("text", shingle_words).alias("fingerprint"))
    )
    with get_shared_folder(docs.sparkSession).scratch() as scratch:
        distinct = fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("rows")
        )
        distinct = materialize(distinct, scratch)
        edges = find_near_duplicate_edges(distinct, max_distance, shard_size, scratch)
        roots = connected_components(edges, scratch).withColumnRenamed(
            "node", "fingerprint"
        )
        members = distinct.join(roots, "fingerprint", "left").withColumn(
            "root", F.coalesce("root", "fingerprint")
        )
        members = materialize(members, scratch)
        groups = members.groupBy("root").agg(
            F.min("first_id").alias("component_id"), F.sum("rows").alias("size")
        )
        groups = materialize(groups.filter("size > 1").drop("size"), scratch)
        assignments = materialize(
            lookup_join(members, groups, ["root"]).select("fingerprint", "component_id")
        )
    component_id = F.coalesce("component_id", "doc_id").alias("component_id")
    return lookup_join(fingerprints, assignments, ["fingerprint"], "left").select(
        "doc_id", "fingerprint", component_id
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one copy of the document with the smallest id in each near-duplicate group.

    An id shared by several texts is kept if it is the smallest in any group. Rows with a null id are kept,
    one per distinct text. Only these two cases are deduplicated by text; all other rows are filtered by id.
    """
    by_id = find_near_duplicate_groups(docs, shingle_words, max_distance).groupBy(
        "doc_id"
    )
    by_id = by_id.agg(
        F.expr("max(component_id) < doc_id AS follows"), F.count("*").alias("rows")
    )
    flagged_ids = materialize(by_id.filter("follows OR rows > 1").drop("rows"))
    with_id = docs.filter("doc_id IS NOT NULL")
    without_id = docs.filter("doc_id IS NULL")
    unique_id_docs = lookup_join(
        with_id, flagged_ids.select("doc_id"), ["doc_id"], "left_anti"
    )
    shared_id_docs = lookup_join(
        with_id,
        materialize(flagged_ids.filter("NOT follows").select("doc_id")),
        ["doc_id"],
        "left_semi",
    )
    deduplicated = unique_id_docs.unionByName(
        shared_id_docs.unionByName(without_id).dropDuplicates(["doc_id", "text"])
    )
    return deduplicated.to(docs.schema.toNullable())


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, shard_size: int, scratch: Location
) -> DataFrame:
    """Return edges (left, right) between distinct fingerprints, with the same components as all near-duplicate pairs."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["members"].value_lengths().to_numpy().astype(np.int64)
            edges = []
            for chunk in arrays.slice_by_weight(sizes * sizes // 2, PAIR_BATCH_SIZE):
                shard_ids, _ = arrays.get_ragged_indices(sizes[chunk])
                members = batch["members"][chunk].flatten().to_numpy()
                masks = batch["mask"][chunk].to_numpy()
                edges.append(
                    _find_spanning_edges(
                        *_find_near_pairs(
                            members, shard_ids, masks[shard_ids], max_distance
                        )
                    )
                )
            yield pa.record_batch(
                _find_spanning_edges(*np.hstack(edges)), ["left", "right"]
            )

    shards = union_by_name(
        _iter_bounded_shards(fingerprints, max_distance, shard_size, scratch)
    )
    return shards.mapInArrow(find_edges, "left long, right long")


def _iter_bounded_shards(
    fingerprints: DataFrame, max_distance: int, shard_size: int, scratch: Location
) -> Iterator[DataFrame]:
    """Yield each round's shards that need no further splitting, as `members` that agree on the bits in `mask`."""
    shard_key = F.col("fingerprint").bitwiseAND(F.col("mask"))
    varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
    needs_split = (F.col("size") > shard_size) & (F.bit_count("varying") > max_distance)
    refined_masks = F.when(
        needs_split, _refine_masks(F.col("varying"), max_distance + 1)
    )
    pending = fingerprints.withColumn(
        "masks",
        nested_literal(_build_shard_masks(max_distance).tolist(), "array<long>"),
    )
    while True:
        entries = pending.select(
            "fingerprint", F.explode("masks").alias("mask")
        ).withColumn("key", shard_key)
        shards = entries.groupBy("mask", "key").agg(
            F.count("*").alias("size"), varying_bits.alias("varying")
        )
        shards = materialize(
            shards.filter("varying != 0").select(
                "mask", "key", refined_masks.alias("masks")
            ),
            scratch,
        )
        assigned = lookup_join(entries, shards, ["mask", "key"])
        final_shards = assigned.filter("masks IS NULL").groupBy("mask", "key")
        yield final_shards.agg(F.collect_set("fingerprint").alias("members")).drop(
            "key"
        )
        if shards.filter("masks IS NOT NULL").isEmpty():
            return
        pending = materialize(
            assigned.filter("masks IS NOT NULL").select("fingerprint", "masks"), scratch
        )


def _refine_masks(varying_bits: Column, count: int) -> Column:
    """Build `count` masks, each containing all constant bits and every `count`-th varying bit."""
    bits = F.filter(
        nested_literal(SINGLE_BIT_MASKS, "array<long>"),
        lambda bit: bit.bitwiseAND(varying_bits) != 0,
    )

    def build_mask(mask_idx: Column) -> Column:
        assigned_bits = F.filter(bits, lambda _, i: i % count == mask_idx)
        return F.aggregate(
            assigned_bits,
            F.bitwise_not(varying_bits),
            lambda mask, bit: mask.bitwiseOR(bit),
        )

    return F.transform(F.sequence(F.lit(0), F.lit(count - 1)), build_mask)


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, start, None)
            for start in range(min(shingle_words, len(words)))
        ),
        strict=False,
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def _build_shard_masks(max_distance: int) -> np.ndarray:
    """Build the byte masks for the shard keys. Any near-duplicate pair agrees under at least one mask."""
    key_positions = (
        positions
        for half in (range(4), range(4, 8))
        for positions in combinations(half, 4 - max_distance // 2)
    )
    return np.array(
        [sum(0xFF << 8 * i for i in positions) for positions in key_positions],
        np.uint64,
    ).view(np.int64)


def _find_near_pairs(
    members: np.ndarray, shard_ids: np.ndarray, masks: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find near-duplicate fingerprint pairs within each shard. A shard's members must agree on its masked bits."""
    is_key_byte = masks[:, None].view(np.uint8) == 0xFF
    member_idx, position = np.nonzero(~is_key_byte)
    posting_keys = (shard_ids[member_idx] * 8 + position) * 256 + members[:, None].view(
        np.uint8
    )[member_idx, position]
    order = np.argsort(posting_keys, kind="stable")
    member_idx = member_idx[order]
    posting_keys = posting_keys[order]

    entry, offset = arrays.get_ragged_indices(
        np.searchsorted(posting_keys, posting_keys, "right")
        - np.arange(len(posting_keys))
        - 1
    )
    pairs, match_counts = np.unique(
        member_idx[entry] * len(members) + member_idx[entry + offset + 1],
        return_counts=True,
    )
    left, right = np.divmod(pairs, len(members))
    is_candidate = match_counts + is_key_byte.sum(axis=1)[left] >= 8 - max_distance
    left = members[left[is_candidate]]
    right = members[right[is_candidate]]
    is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
    return left[is_match], right[is_match]


def _find_spanning_edges(left: np.ndarray, right: np.ndarray) -> list[np.ndarray]:
    """Reduce the pairs to one edge per non-root node, preserving the connected components."""
    nodes, endpoints = np.unique(np.stack([left, right]), return_inverse=True)
    root = np.arange(len(nodes))
    while np.any(root[endpoints[0]] != root[endpoints[1]]):
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while np.any(root != root[root]):
            root = root[root]
    is_non_root = root != np.arange(len(nodes))
    return [nodes[is_non_root], nodes[root[is_non_root]]]
