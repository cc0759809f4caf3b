"""Test MinHash signatures against expected collision rates, and clusters against brute force."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from meterspark.llm import near_duplicates, similar_sets
from meterspark.llm.components import connected_components
from meterspark.llm.darts import compute_signature
from meterspark.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_duplicate_clusters,
)
from meterspark.llm.queries import near_duplicate_classes
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    mutate_words,
    prose,
    stored_rows,
)
from tests.support import frame, collect_sorted_tuples


def cluster_by_brute_force(rows, weighted=True):
    def build_shingle_set(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        counts = Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
        return {
            (shingle, n)
            for shingle, count in counts.items()
            for n in range(count if weighted else 1)
        }

    shingles, labels = [build_shingle_set(text) for _, text in rows], list(
        range(len(rows))
    )
    for a, b in combinations(range(len(rows)), 2):
        if labels[a] != labels[b] and 9 * len(shingles[a] & shingles[b]) >= 4 * (
            len(shingles[a]) + len(shingles[b])
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    members = {
        cluster: [rows[n][0] for n, label in enumerate(labels) if label == cluster]
        for cluster in labels
    }
    return sorted(
        (row[0], min(members[label]), len(members[label]))
        for row, label in zip(rows, labels)
    )


@pytest.mark.parametrize("count", [1, 30, 5000])
def test_signature_collision_rate_matches_weighted_jaccard(count):
    rng = np.random.default_rng(count)
    elements = rng.integers(0, 2**64, count, np.uint64)
    weights_a = rng.exponential(3, count) + 0.05
    weights_b = weights_a * rng.uniform(0.4, 1.8, count)
    similarity = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    collision_rate = np.mean(
        compute_signature(elements, weights_a, 4000)
        == compute_signature(elements, weights_b, 4000)
    )
    assert collision_rate == pytest.approx(similarity, abs=0.03)
    assert np.array_equal(
        compute_signature(elements, weights_a, 64),
        compute_signature(elements[::-1], weights_a[::-1], 64),
    )


def test_connected_components_handles_chains_stars_and_pairs(spark):
    edges = (
        [(n, n + 1) for n in range(200)]
        + [(900, n) for n in range(500, 600)]
        + [(-1, -2)]
    )
    component_by_node = dict(
        connected_components(frame(spark, edges, "a long, b long")).collect()
    )
    assert sorted(Counter(component_by_node.values()).values()) == [2, 101, 201]
    assert all(component_by_node[a] == component_by_node[b] for a, b in edges)


def test_clusters_match_brute_force_on_variants_chains_boilerplate_and_edge_cases(
    spark,
):
    rng = random.Random(0)
    base_text = prose("base", 150)
    long_text = prose("long", 60_000)
    texts = [
        mutate_words(base_text, rng.sample(range(150), rng.randrange(6)), f"{n}")
        for n in range(150)
    ]
    texts += [mutate_words(prose("chain"), range(0, 5 * n, 5)) for n in range(20)]
    texts += [f"{prose('passage', 100)} {prose(n, 8 + n // 2)}" for n in range(40)]
    texts += [
        prose("edge", 104),
        prose("edge", 84),
        prose("miss", 104),
        prose("miss", 83),
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "A  B",
        long_text,
        mutate_words(long_text, {7}),
        base_text.upper(),
        *[base_text] * 20,
    ]
    rows = list(enumerate(texts))
    assert collect_sorted_tuples(
        find_duplicate_clusters(documents(spark, rows))
    ) == cluster_by_brute_force(rows)


def test_large_clusters_and_shared_passages_avoid_all_pairs_comparison(
    spark, monkeypatch
):
    pair_counts = []
    original_confirm = similar_sets.confirm

    def confirm_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_confirm(pairs, *args)

    for module in (near_duplicates, similar_sets):
        monkeypatch.setattr(module, "confirm", confirm_spy)
    # Three groups of variants, two of them just similar enough to merge, plus a fourth group near
    # the similarity threshold whose base text is absent.
    base_texts = (
        prose("base"),
        mutate_words(prose("base"), {30, 60}),
        f"{prose('base', 95)} {prose(0, 25)}",
    )
    texts = [
        mutate_words(base_text, {n % 120}, f"{n}")
        for base_text in base_texts
        for n in range(300)
    ]
    rng = random.Random(0)
    texts += [
        mutate_words(prose(1, 100), rng.sample(range(4, 96), 1 + n % 2), f"{n}")
        for n in range(400)
    ]
    texts += [f"{prose('passage', 80)} {prose(n, 40)}" for n in range(400)]
    rows = list(enumerate(texts))
    assert collect_sorted_tuples(
        find_duplicate_clusters(documents(spark, rows))
    ) == cluster_by_brute_force(rows)
    assert sum(pair_counts) < 3 * len(texts)


def test_repeated_shingles_count_only_when_weighted(spark, without_broadcasts):
    rows = [(1, f"{prose(1, 60)} " * 3), (2, prose(1, 60))]
    assert cluster_by_brute_force(rows) == [(1, 1, 1), (2, 2, 1)]
    clusters_df = find_duplicate_clusters(
        documents(spark, rows), SimilarityConfig(weighted=False)
    )
    assert (
        collect_sorted_tuples(clusters_df)
        == cluster_by_brute_force(rows, weighted=False)
        == [(1, 1, 2), (2, 1, 2)]
    )


def test_sample_clusters_match_brute_force(spark, sample_dir):
    rows = stored_rows(sample_dir, "documents", "doc_id", "text")
    assert collect_sorted_tuples(
        near_duplicate_classes(spark, sample_dir)
    ) == cluster_by_brute_force(rows)


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    a, b, c, d = map(prose, "abcd")
    rows = [
        (5, a),
        (5, a),
        (None, a),
        (6, mutate_words(a, {3})),
        (5, b),
        (None, c),
        (None, c),
        (None, d),
    ]
    docs = documents(spark, [*rows, (8, None), (9, "")])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        [(5, a), (5, b), (None, c), (None, d), (8, None)]
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
