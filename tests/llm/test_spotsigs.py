"""Test SpotSigs signatures and grouping against a brute-force, all-pairs reference implementation."""

import re
from collections import Counter

import pytest

from closebook.functions.frames import create_local_df
from closebook.llm import spotsigs
from closebook.llm.queries import compare_fingerprints
from closebook.llm.spotsigs import STOP_WORDS, SpotSigs, likeness, find_matching_groups
from tests.comparing import rows_of, values
from tests.llm.corpora import (
    find_connected_components,
    make_documents_df,
    generate_text,
)


def signatures(text: str | None, chain_words: int = 2, distance: int = 1) -> set[tuple]:
    words = re.findall(r"[^\W_]+", (text or "").lower())

    def build_chain(start: int) -> list[str]:
        content_words = [
            word for word in words[start : start + 60] if word not in STOP_WORDS
        ]
        return content_words[distance - 1 :: distance][:chain_words]

    spot_signatures = {
        (word, *build_chain(i)) for i, word in enumerate(words) if word in STOP_WORDS
    }
    return spot_signatures | {
        tuple(build_chain(i)) for i in ([0] if spot_signatures else range(len(words)))
    }


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right) if left | right else 1.0


def apply_random_edits(rng, text: str, num_edits: int) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = generate_text(rng, 1)
    return " ".join(words)


@pytest.mark.parametrize(("chain_words", "distance"), [(2, 1), (3, 2)])
def test_similarity_matches_jaccard_of_reference_signatures(
    spark, choices, chain_words, distance
):
    text = generate_text(choices, 200)
    long_text = generate_text(choices, 100_000)
    pairs = [
        (text, apply_random_edits(choices, text, num_edits))
        for num_edits in (0, 3, 30, 200)
    ]
    pairs += [
        (None, ""),
        (None, "the"),
        ("The CAT, sat", "the cat sat"),
        ("x y z w", "x y z v"),
        (long_text, long_text[:300_000]),
    ]
    extractor = SpotSigs(chain_words=chain_words, spot_distance=distance)
    pairs_df = create_local_df(spark, pairs, "one string, other string")
    signatures_df = pairs_df.select(
        extractor.signatures("one").alias("one"),
        extractor.signatures("other").alias("other"),
    )
    expected = [
        jaccard(*(signatures(text, chain_words, distance) for text in pair))
        for pair in pairs
    ]
    assert [
        value for (value,) in rows_of(signatures_df.select(likeness("one", "other")))
    ] == pytest.approx(expected)


def test_navigation_boilerplate_does_not_change_fingerprint(spark):
    text = "Early news: the river rose to new heights on Monday night."
    rows = [
        (1, text, f"{text} Home | Sport | Weather", "A dry spell ended."),
        (2, None, "", text),
    ]
    versions_df = create_local_df(
        spark, rows, "doc_id long, text string, edited_text string, next_text string"
    )
    comparison_df = compare_fingerprints(versions_df).selectExpr(
        "*", "fingerprint = edited_fingerprint AS same"
    )
    columns = (
        "doc_id",
        "n_chars",
        "same",
        "near_edited",
        "near_next",
        "matches_edited",
        "matches_next",
    )
    assert values(comparison_df, *columns) == [
        (1, len(text), True, 1.0, 0.0, True, False),
        (2, 0, True, 1.0, 0.0, True, False),
    ]


def test_groups_match_brute_force_reference(spark, choices):
    texts = [None, "", "?"]
    for num_words, num_copies in ((40, 60), (100, 20), (300, 8), (12, 10)):
        variants = [generate_text(choices, num_words)]
        for _ in range(num_copies):
            variants.append(
                apply_random_edits(
                    choices, choices.choice(variants), choices.randint(0, 3)
                )
                + " "
                + generate_text(choices, 3)
            )
        texts += variants
    rows = [
        *zip(choices.sample(range(999), len(texts)), texts, strict=True),
        (None, texts[5]),
        (7, "one"),
        (7, "one"),
    ]
    ids = [doc_id for doc_id, _ in rows]
    signature_sets = [signatures(text) for _, text in rows]
    expected = Counter(
        zip(
            ids,
            find_connected_components(
                ids, lambda a, b: jaccard(signature_sets[a], signature_sets[b]) >= 0.8
            ),
            strict=True,
        )
    )
    groups_df = find_matching_groups(
        make_documents_df(spark, rows, "signatures", "node", "component_id")
    )
    assert Counter(rows_of(groups_df.select("doc_id", "component_id"))) == expected


def test_long_shared_passage_does_not_produce_quadratic_candidate_pairs(
    spark, choices, monkeypatch, either_join
):
    passage = generate_text(choices, 300)
    original_verify = spotsigs._verified
    candidate_counts = []
    rows = [
        (n, passage + "".join(f" the own{n} word{k}" for k in range(6 + n % 17)))
        for n in range(400)
    ]

    def count_and_verify(candidates_df, *args):
        candidate_counts.append(
            candidates_df.select("node", "other_node").distinct().count()
        )
        return original_verify(candidates_df, *args)

    monkeypatch.setattr(spotsigs, "_verified", count_and_verify)
    signature_sets = [signatures(text) for _, text in rows]
    expected = find_connected_components(
        range(len(rows)),
        lambda a, b: jaccard(signature_sets[a], signature_sets[b]) >= 0.8,
    )
    assert 10 < len(set(expected)) < len(rows) / 2
    assert values(
        find_matching_groups(make_documents_df(spark, rows)), "doc_id", "component_id"
    ) == list(enumerate(expected))
    assert sum(candidate_counts) < 2 * len(rows)
