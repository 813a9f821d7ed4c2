"""Test SimHash grouping against a brute-force, all-pairs reference implementation."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from closebook.functions.frames import create_local_df, union_by_name
from closebook.llm.components import connected_components
from closebook.llm.queries import simhash_groups
from closebook.llm.simhash import (
    _iter_bounded_shards,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_near_duplicate_edges,
    simhash,
)
from closebook.sources.folders import Location
from tests.comparing import rows_of, values
from tests.llm.corpora import (
    find_connected_components,
    make_documents_df,
    generate_text,
    read_corpus_texts,
)


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def reference_clusters(rows: list[tuple]) -> list[tuple]:
    ids = [doc_id for doc_id, _ in rows]
    fingerprints = [reference_simhash(text) for _, text in rows]
    return list(
        zip(
            ids,
            fingerprints,
            find_connected_components(
                ids, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
            ),
            strict=True,
        )
    )


def test_single_shingle_fingerprint_equals_shingle_hash(spark):
    docs_df = make_documents_df(spark, [(1, " One\tTWO\x0bÉ x ")])
    assert docs_df.select(simhash("text") == F.xxhash64(F.lit("one two É x"))).first()[
        0
    ]


@pytest.mark.parametrize(("max_distance", "shard_size"), [(3, 256), (3, 8), (6, 40)])
def test_index_matches_brute_force_components_for_any_shard_size(
    spark, choices, tmp_path, max_distance, shard_size
):
    fingerprints = set()
    for cluster_size in (200, 30, 5, 2, 2, 2, 2, 1):
        centre = choices.getrandbits(64)
        for _ in range(cluster_size):
            fingerprints.add(
                centre
                ^ sum(
                    1 << bit
                    for bit in choices.sample(
                        range(64), choices.randint(1, max_distance + 1)
                    )
                )
            )
    fingerprints = sorted(fingerprints)
    nodes = [to_signed_int64(value) for value in fingerprints]
    scratch = Location(spark, tmp_path)
    roots = find_connected_components(
        nodes,
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance,
    )
    edges_df = find_near_duplicate_edges(
        create_local_df(spark, list(zip(nodes)), "fingerprint long"),
        max_distance,
        shard_size,
        scratch,
    )
    expected = {
        node: root for node, root in zip(nodes, roots, strict=True) if node != root
    }
    assert dict(rows_of(connected_components(edges_df, scratch))) == expected


def test_skewed_fingerprints_are_split_into_bounded_shards(
    spark, choices, tmp_path, either_join
):
    base_hashes = [choices.getrandbits(32) << 32 for _ in range(1500)]
    fingerprints = sorted(
        {
            *base_hashes,
            *(
                value ^ sum(1 << bit for bit in choices.sample(range(32, 64), 3))
                for value in base_hashes
            ),
        }
    )
    nodes = [to_signed_int64(value) for value in fingerprints]
    scratch = Location(spark, tmp_path)
    fingerprints_df = create_local_df(spark, list(zip(nodes)), "fingerprint long")
    shard_sizes = [
        len(members)
        for _, members in rows_of(
            union_by_name(_iter_bounded_shards(fingerprints_df, 3, 64, scratch))
        )
    ]
    assert max(shard_sizes) <= 64
    assert sum(size * size for size in shard_sizes) < len(fingerprints) ** 2 / 20
    roots = find_connected_components(
        nodes, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    )
    expected = {
        node: root for node, root in zip(nodes, roots, strict=True) if node != root
    }
    assert (
        dict(
            rows_of(
                connected_components(
                    find_near_duplicate_edges(fingerprints_df, 3, 64, scratch), scratch
                )
            )
        )
        == expected
    )


def test_shard_splitting_terminates_when_all_members_are_near_duplicates(
    spark, tmp_path
):
    scratch = Location(spark, tmp_path)
    edges_df = find_near_duplicate_edges(
        spark.range(8).toDF("fingerprint"), 3, 2, scratch
    )
    assert dict(rows_of(connected_components(edges_df, scratch))) == dict.fromkeys(
        range(1, 8), 0
    )


def test_connected_components_on_path_and_star_graphs(
    spark, choices, tmp_path, either_join
):
    path_nodes = choices.sample(range(40), 40)
    edges = [
        *zip(path_nodes, path_nodes[1:], strict=False),
        *((999, leaf) for leaf in range(100, 200)),
        (5000, 5000),
    ]
    components_df = connected_components(
        create_local_df(spark, edges * 2, "left long, right long"),
        Location(spark, tmp_path),
    )
    assert dict(rows_of(components_df)) == dict.fromkeys(
        range(1, 40), 0
    ) | dict.fromkeys([*range(101, 200), 999], 100)


def test_grouping_handles_edge_case_rows_near_duplicates_and_long_text(spark, choices):
    text = generate_text(choices, 900)
    long_text = generate_text(choices, 40_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "One"),
        (5, "one"),
        (6, "one two"),
        (9, text),
        (9, text),
        (9, "other"),
    ]
    rows += [
        (8, text + " more"),
        (None, text),
        (None, "alone"),
        (20, long_text),
        *((100 + n, "same") for n in range(30)),
    ]
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, rows, "fingerprint", "component_id", "root")
    )
    assert Counter(rows_of(groups_df)) == Counter(
        (doc_id, to_signed_int64(value), root)
        for doc_id, value, root in reference_clusters(rows)
    )


def test_deduplication_keeps_one_document_per_group(spark, choices, either_join):
    text = generate_text(choices, 2000)
    rows = [
        (3, text),
        (3, text),
        (7, text + " more"),
        (5, "other"),
        (8, None),
        (9, ""),
        (None, "nameless"),
    ]
    docs_df = make_documents_df(spark, rows, "component_id", "leader").select(
        "leader", "text", "component_id", "doc_id"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert values(deduplicated_df, "doc_id") == [None, 3, 5, 8]


def test_rows_with_duplicate_or_null_ids_are_deduplicated_by_text(spark):
    rows = [
        (1, "a"),
        (2, "a"),
        (2, "a"),
        (3, "a"),
        (3, "b"),
        (3, "b"),
        (None, "a"),
        (None, "a"),
        (None, "c"),
    ]
    deduplicated_df = drop_near_duplicates(
        make_documents_df(spark, rows, "follows", "rows")
    )
    assert values(deduplicated_df, "doc_id", "text") == [
        (None, "a"),
        (None, "c"),
        (1, "a"),
        (3, "a"),
        (3, "b"),
    ]


def test_sample_corpus_groups_match_reference(spark, sample):
    expected = [
        (doc_id, f"{value:016x}", root)
        for doc_id, value, root in reference_clusters(read_corpus_texts(sample))
    ]
    assert sorted(rows_of(simhash_groups(spark, str(sample)))) == sorted(expected)
