from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from tallyrail.llm import jaccard, shingles
from tallyrail.llm.jaccard import choose_prefixes, near_duplicate_classes, similar_pairs
from tallyrail.llm.queries import near_duplicates
from tests.llm.support import (
    corpus,
    collect_sorted,
    lower_ascii,
    generate_text,
    read_column_by_key,
    split_words,
    table,
)


def brute_force_components(texts: dict, threshold_percent=80, length=5):
    """Return (doc_id, n_shingles, component_id) rows and all edges of the similarity graph."""
    shingle_sets = {}
    for doc_id, text in texts.items():
        words = split_words(lower_ascii(text))
        starts = range(max(len(words) - length + 1, min(len(words), 1)))
        shingle_sets[doc_id] = {
            " ".join(words[start : start + length]) for start in starts
        }
    edges, components = set(), {doc_id: {doc_id} for doc_id in shingle_sets}
    for (id_a, set_a), (id_b, set_b) in combinations(shingle_sets.items(), 2):
        if set_a and 100 * min(len(set_a), len(set_b)) >= threshold_percent * max(
            len(set_a), len(set_b)
        ):
            if (100 + threshold_percent) * len(set_a & set_b) >= threshold_percent * (
                len(set_a) + len(set_b)
            ):
                edges.add((id_a, id_b))
                if id_b not in components[id_a]:
                    merged = components[id_a] | components[id_b]
                    components |= dict.fromkeys(merged, merged)
    return [
        (doc_id, len(shingle_sets[doc_id]), min(components[doc_id]))
        for doc_id in shingle_sets
    ], edges


def apply_random_edits(rng: Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randint(0, 1)] = generate_text(
            rng, rng.randint(0, 2)
        ).split()
    return " ".join(words)


def generate_near_duplicates(seed: int) -> list[str]:
    """Generate clusters of near-duplicates by randomly editing earlier variants.

    Many pairs fall close to any similarity threshold, and some texts share a footer.
    """
    rng = Random(seed)
    footer, texts = generate_text(rng, 25), []
    for n_words in (3, 6, 12, 30, 60, 100, 150):
        variants = [generate_text(rng, n_words)]
        for _ in range(25):
            variants.append(
                apply_random_edits(rng, rng.choice(variants), rng.randint(0, 3))
            )
        texts += [
            f"{text} {footer}" if rng.random() < 0.4 else text for text in variants
        ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize("percent, length", [(80, 5), (50, 2)])
def test_components_match_brute_force(
    spark, monkeypatch, no_broadcast, percent, length
):
    monkeypatch.setattr(shingles, "HOT_SHINGLES", 40)
    monkeypatch.setattr(shingles, "FAN_OUT", 6)
    monkeypatch.setattr(jaccard, "PAIRS_PER_TILE", 50)
    texts = generate_near_duplicates(percent)
    actual = collect_sorted(
        near_duplicate_classes(corpus(spark, texts), percent / 100, length)
    )
    assert [row[:3] for row in actual] == brute_force_components(
        dict(enumerate(texts)), percent, length
    )[0]


def test_pairs_and_membership_cover_all_edges(spark):
    texts = generate_near_duplicates(1)
    pairs_df, membership_df = similar_pairs(corpus(spark, texts))
    representative_by_id = dict(membership_df.collect())
    edges = {
        tuple(sorted(map(representative_by_id.get, edge)))
        for edge in brute_force_components(dict(enumerate(texts)))[1]
    }
    assert sorted(row[:2] for row in pairs_df.collect()) == sorted(
        (a, b) for a, b in edges if a != b
    )


def test_large_near_duplicate_cluster_avoids_all_pairs_join(spark, monkeypatch):
    rng = Random(0)
    pair_counts = []
    original_verified = jaccard._PrefixJoin.verified

    def count_and_verify(prefix_join, pairs_df):
        pair_counts.append(pairs_df.select("x.doc_id", "y.doc_id").distinct().count())
        return original_verified(prefix_join, pairs_df)

    monkeypatch.setattr(jaccard._PrefixJoin, "verified", count_and_verify)
    base_text = generate_text(rng, 200)
    texts = [
        *(apply_random_edits(rng, base_text, 1 + n % 3) for n in range(1500)),
        base_text,
    ]
    components_df = (
        near_duplicate_classes(corpus(spark, texts)).select("component_id").distinct()
    )
    assert components_df.collect() == [(0,)]
    assert 0 < sum(pair_counts) < 10 * len(texts)


def test_extends_prefixes_only_when_cost_is_low(spark):
    rare_shingles = [(2, n) for n in range(100)]
    common_shingles = [(10_000, n) for n in range(100)]
    rows = [
        (0, 100, rare_shingles),
        (1, 100, rare_shingles[:21] + common_shingles[21:]),
        (2, 100, rare_shingles[:79]),
    ]
    shingle_sets_df = table(
        spark,
        "doc_id long, size long, shared array<struct<count: long, shingle: long>>",
        rows,
    )
    low_cost_row, high_cost_row = collect_sorted(
        choose_prefixes(shingle_sets_df, Fraction(4, 5))
    )
    assert low_cost_row.matches > 3 and low_cost_row.prefix == 20 + low_cost_row.matches
    assert (high_cost_row.matches, high_cost_row.prefix) == (1, 21)


def test_handles_edge_case_rows_and_similarity_at_threshold(spark):
    long_text = generate_text(Random(0), 100_000)
    rows = [
        (1, "a b c d e f g h"),
        (1, "a b c d e f g h"),
        (2, "A b\nc d e f g h i"),
        (3, "é short"),
        (4, "é  SHORT"),
        (5, "É short"),
        (6, None),
        (7, ""),
        (8, " "),
        (9, long_text),
        (10, long_text[1000:]),
        (None, "é short"),
    ]
    documents_df = table(
        spark, "doc_id long, text string, size int, component_id int", rows
    )
    actual = collect_sorted(near_duplicate_classes(documents_df))
    assert [row.component_id for row in actual] == [1, 1, 3, 3, 5, 6, 7, 8, 9, 9]
    assert [row.n_shingles for row in actual[:8]] == [4, 5, 1, 1, 1, 0, 0, 0]
    assert near_duplicate_classes(corpus(spark, [])).collect() == []


def test_recorded_documents_match_brute_force(spark, recorded):
    expected, edges = brute_force_components(read_column_by_key(recorded, "documents"))
    assert (
        edges
        and [row[:3] for row in collect_sorted(near_duplicates(spark, recorded))]
        == expected
    )
