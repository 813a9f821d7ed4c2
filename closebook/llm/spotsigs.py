"""SpotSigs document fingerprinting (Theobald et al., 2008), using only built-in Spark functions.

A spot signature is a stop word (the anchor) plus the chain of content words that follows it. Stop words
are frequent in prose and rare in menus and advertisements, so a text's signature set represents its main
content. Sets are compared by Jaccard similarity. Only sets of similar size can match, so the search is
partitioned by set size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebook.llm.columns import bind_once, extract_lowercase_words
from closebook.llm.components import connected_components
from closebook.operators.joins import lookup_join
from closebook.sources.folders import Location, materialize, get_shared_folder

# Articles, prepositions, conjunctions and auxiliary verbs of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be by can do for from had has have in is it of on that the this to was were will with
    als auf das dem den der des die ein eine für hat im ist mit nicht sich sind und von wird zu
    au avec dans de du en est et la le les par pas pour que qui sont sur un une
    al con del el es las lo los no para por se son su una y
    """.split())
# Prevents floating-point error from pruning a pair that is exactly at the threshold.
EPSILON = 1e-9


@dataclass(frozen=True)
class SpotSigs:
    """Builds chains of `chain_words` content words with stride `spot_distance`, and matches sets at `threshold`."""

    anchors: frozenset[str] = STOP_WORDS
    chain_words: int = 2
    spot_distance: int = 1
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")

    def signatures(self, text: Column | str) -> Column:
        """Return a text's distinct signatures as sorted 64-bit hashes.

        The result is empty if the text is null or has no words. The start of the text also counts as an
        anchor. If the text has no stop words (e.g. it is in another language), a chain starts at every word.
        """
        anchors = sorted(self.anchors)

        def build_chain(content: Column, offset: Column) -> list[Column]:
            return [
                F.get(content, offset + self.spot_distance * (n + 1) - 1)
                for n in range(self.chain_words)
            ]

        def hash_chains(words: Column, content: Column) -> Column:
            anchor_positions = F.array_compact(
                F.transform(words, lambda word, i: F.when(word.isin(anchors), i))
            )
            # The n-th anchor (zero-based) at position i is preceded by n anchors and i - n content words.
            anchor_hashes = F.transform(
                anchor_positions,
                lambda i, n: F.xxhash64(words[i], *build_chain(content, i - n)),
            )
            start_hash = F.array(F.xxhash64(*build_chain(content, F.lit(0))))
            fallback_hashes = F.transform(
                content, lambda _, i: F.xxhash64(*build_chain(content, i))
            )
            return F.when(
                F.size(content) < F.size(words), F.concat(start_hash, anchor_hashes)
            ).otherwise(fallback_hashes)

        def extract_signatures(words: Column) -> Column:
            return bind_once(
                F.filter(words, lambda word: ~word.isin(anchors)),
                lambda content: hash_chains(words, content),
            )

        return F.sort_array(
            F.array_distinct(
                bind_once(extract_lowercase_words(text), extract_signatures)
            )
        )

    def length_class(self, size: Column) -> Column:
        """Bucket sets by size so that matching sets fall in the same or adjacent buckets."""
        return F.floor(
            F.log(F.greatest(size, F.lit(1))) / (EPSILON - math.log(self.threshold))
        )

    def lengths_allow(self, size: Column, other_size: Column) -> Column:
        """Apply the length filter: Jaccard similarity cannot exceed the ratio of the smaller size to the larger."""
        return F.least(size, other_size) >= (self.threshold - EPSILON) * F.greatest(
            size, other_size
        )

    def overlap_allows(
        self, overlap: Column, size: Column, other_size: Column
    ) -> Column:
        """Check whether sets of these sizes can match if they share at most `overlap` signatures."""
        return overlap >= (self.threshold - EPSILON) * (size + other_size - overlap)

    def match(self, left: Column | str, right: Column | str) -> Column:
        """Check whether two sets meet the threshold. They are intersected only if they pass the length filter."""
        return self.lengths_allow(F.size(left), F.size(right)) & (
            likeness(left, right) >= self.threshold
        )


def fingerprint(signatures: Column | str) -> Column:
    """Hash a sorted signature set to a SHA-256 hex digest, so equal sets have equal fingerprints."""
    return F.sha2(F.array_join(F.coalesce(signatures).cast("array<string>"), ","), 256)


def likeness(left: Column | str, right: Column | str) -> Column:
    """Return the Jaccard similarity of two sets, from 0 to 1. Two empty sets have similarity 1."""
    total_size = F.size(left) + F.size(right)
    intersection_size = F.size(F.array_intersect(left, right))
    return bind_once(
        intersection_size,
        lambda overlap: F.when(
            total_size > 0, overlap / (total_size - overlap)
        ).otherwise(1.0),
    )


def find_matching_groups(docs: DataFrame, spots: SpotSigs = SpotSigs()) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) per row, labelling each connected component with its smallest id.

    The result is exact. Texts without words form one group. Each row is evaluated on its own text, even
    if ids are duplicated.

    Identical sets are deduplicated first. Two sets are candidates if they share a size bucket and one of
    their rarest signatures (prefix filter), and have enough more frequent signatures left to match
    (positional filter). Each set is first compared only with a representative of each of its posting lists,
    which merges a large group of near-duplicates in linear time. A second pass compares only the candidates
    that are still in different components.
    """
    doc_signatures = docs.select("doc_id", spots.signatures("text").alias("signatures"))
    with get_shared_folder(docs.sparkSession).scratch() as scratch:
        fingerprints = materialize(
            doc_signatures.withColumn("fingerprint", fingerprint("signatures")), scratch
        )
        sets = fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first_id"), F.first("signatures").alias("set")
        )
        sets = materialize(
            sets.withColumn("node", F.monotonically_increasing_id()), scratch
        )
        postings = materialize(_build_postings(sets, spots, scratch), scratch)
        leader_edges = _verified(
            _join_posting_leaders(postings, spots, scratch), sets, spots, scratch
        )
        roots = connected_components(leader_edges, scratch)
        remaining_edges = _verified(
            _find_unmerged_candidates(postings, roots, spots, scratch),
            sets,
            spots,
            scratch,
        )
        roots = connected_components(remaining_edges.union(roots), scratch)

        members = (
            sets.drop("set")
            .join(roots, "node", "left")
            .withColumn("root", F.coalesce("root", "node"))
        )
        members = materialize(members, scratch)
        groups = lookup_join(
            members,
            members.groupBy("root").agg(F.min("first_id").alias("component_id")),
            ["root"],
        )
        groups = materialize(groups.select("fingerprint", "component_id"), scratch)
        return materialize(
            lookup_join(fingerprints, groups, ["fingerprint"]).select(
                "doc_id", "fingerprint", "component_id"
            )
        )


def _build_postings(sets: DataFrame, spots: SpotSigs, scratch: Location) -> DataFrame:
    """Build the prefix-filtered inverted index as (list, node, size, rank) rows.

    Each set is indexed under enough of its rarest signatures that any matching set must share one of them.
    `rank` numbers a set's signatures from most to least frequent. In the posting list of the rarest
    signature that two sets share, both ranks are upper bounds on their overlap.
    """
    entries = sets.select(
        "node", F.size("set").alias("size"), F.explode("set").alias("signature")
    )
    shared_signatures = materialize(
        entries.groupBy("signature").count().filter("count > 1"), scratch
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "signature")
    ranked = lookup_join(entries, shared_signatures, ["signature"]).withColumn(
        "rank", F.row_number().over(frequency_window)
    )
    prefix_entries = ranked.filter(
        F.col("rank") >= (spots.threshold - EPSILON) * F.col("size")
    )
    size_bucket = spots.length_class(F.col("size"))
    partitioned = prefix_entries.withColumn(
        "partition", F.explode(F.array(size_bucket, size_bucket + 1))
    )
    return partitioned.select(
        F.xxhash64("partition", "signature").alias("list"), "node", "size", "rank"
    )


def _join_posting_leaders(
    postings: DataFrame, spots: SpotSigs, scratch: Location
) -> DataFrame:
    """Pair each set with the leader of each of its posting lists: the set with the highest rank-to-size ratio."""
    posting = F.struct(
        *(F.col(name).alias(f"other_{name}") for name in ("node", "size", "rank"))
    )
    leader = F.max_by(posting, F.struct(F.col("rank") / F.col("size"), "node"))
    leaders = materialize(
        postings.groupBy("list").agg(leader.alias("leader")).select("list", "leader.*"),
        scratch,
    )
    return lookup_join(postings, leaders, ["list"]).filter(
        _passes_positional_filter(spots)
    )


def _find_unmerged_candidates(
    postings: DataFrame, roots: DataFrame, spots: SpotSigs, scratch: Location
) -> DataFrame:
    """Find candidate pairs that are still in different components.

    The smaller set in a match has a rank high enough to match a set of its own size, so only those postings
    are probed. Each set is first checked against a group's maximum rank and minimum size, and is joined only
    to members of the groups that pass. This avoids pairing texts that merely share a long passage.
    """
    postings = postings.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    postings = materialize(postings, scratch)
    smaller_sets = postings.filter(
        spots.overlap_allows(F.col("rank"), F.col("size"), F.col("size"))
    )
    smaller_sets = smaller_sets.withColumnsRenamed(
        {name: f"other_{name}" for name in ("root", "node", "size", "rank")}
    )
    bound_aggs = F.min("other_size").alias("other_size"), F.max("other_rank").alias(
        "other_rank"
    )
    group_bounds = materialize(
        smaller_sets.groupBy("list", "other_root").agg(*bound_aggs), scratch
    )
    can_match = (F.col("other_size") <= F.col("size")) & _passes_positional_filter(
        spots
    )
    probes = lookup_join(postings, group_bounds, ["list"]).filter(
        (F.col("root") != F.col("other_root")) & can_match
    )
    probes = materialize(probes.drop("other_size", "other_rank"), scratch)
    return lookup_join(smaller_sets, probes, ["list", "other_root"]).filter(can_match)


def _passes_positional_filter(spots: SpotSigs) -> Column:
    return spots.overlap_allows(
        F.least("rank", "other_rank"), F.col("size"), F.col("other_size")
    )


def _verified(
    candidates: DataFrame, sets: DataFrame, spots: SpotSigs, scratch: Location
) -> DataFrame:
    """Verify candidate pairs (node, other_node) against their full sets and return the matches as (left, right)."""
    endpoints = F.least("node", "other_node").alias("left"), F.greatest(
        "node", "other_node"
    ).alias("right")
    pairs = materialize(
        candidates.filter("node != other_node").select(*endpoints).distinct(), scratch
    )
    for side in ("right", "left"):
        pairs = lookup_join(
            pairs,
            sets.select(F.col("node").alias(side), F.col("set").alias(f"{side}_set")),
            [side],
        )
    return pairs.filter(spots.match("left_set", "right_set")).select("left", "right")
