"""Test the generic operators against brute-force reference implementations."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pytest
import regex

from storelens.operators import neighbours
from storelens.operators.components import connected_components
from storelens.operators.name_matching import match_closest_names
from storelens.plans.wording import query_similar_apps_by_reviews
from tests.building import PADDING, create_df
from tests.comparing import assert_rows, fetch_sql_rows

WEIGHTS_SCHEMA = "item string, feature bigint, weight double"


def test_connected_components_of_chains_stars_and_random_edges(spark):
    rng = random.Random(2)
    nodes = [f"n{i:03}" for i in range(400)]
    rng.shuffle(nodes)
    edges = [
        *zip(nodes[:99], nodes[1:100]),
        *[(nodes[100], leaf) for leaf in nodes[101:200]] * 2,
        *[tuple(rng.sample(nodes[200:], 2)) for _ in range(100)],
    ]
    components = {node: {node} for edge in edges for node in edge}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    result_df = connected_components(
        create_df(spark, "node string, other string", [*edges, ("x", "x")])
    )
    assert_rows(
        result_df, [(node, min(component)) for node, component in components.items()]
    )


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def test_matches_closest_name_among_many_similar_candidates(spark):
    names = [
        "".join(name)
        for n in range(1, 6)
        for name in itertools.product("aAbÉé🌟", repeat=n)
    ]
    rng = random.Random(4)
    candidates = rng.sample(names[6:], 250) + ["b"]
    query_names = set(rng.sample(names, 400) + names[:42])
    expected = []
    for name in query_names:
        normalized = name.replace("A", "a")
        distances = (
            edit_distance(normalized, candidate.replace("A", "a"))
            for candidate in candidates
        )
        distance, match = min(zip(distances, candidates))
        if distance <= 1:
            expected.append((name, match, distance))
    input_dfs = (
        create_df(spark, "name string", zip(side)) for side in (query_names, candidates)
    )
    assert_rows(match_closest_names(*input_dfs, "name"), expected)


def assert_good_neighbours(rows, vectors, k, min_quality):
    """Assert that (item, rank, neighbour, similarity) rows form a near-optimal top k with exact cosines."""
    index = {item: i for i, item in enumerate(vectors)}
    matrix = np.array(list(vectors.values()), dtype=float)
    matrix /= np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300)
    cosines = matrix @ matrix.T
    np.fill_diagonal(cosines, -1)
    k = min(k, len(index) - 1)
    assert len(rows) == k * len(index)
    for item, item_rows in itertools.groupby(sorted(rows), key=lambda row: row[0]):
        _, ranks, neighbour_ids, similarities = zip(*item_rows)
        assert ranks == tuple(range(1, k + 1)) and len(set(neighbour_ids)) == k
        assert similarities == tuple(sorted(similarities, reverse=True))
        expected = [
            cosines[index[item], index[neighbour_id]] for neighbour_id in neighbour_ids
        ]
        assert similarities == pytest.approx(expected)
    assert (
        sum(row[3] for row in rows)
        >= min_quality * np.sort(cosines)[:, -k:].sum() - 1e-9
    )


def collect_neighbours(spark, vectors, k, min_quality):
    weight_rows = [
        (item, n, float(w))
        for item, vector in vectors.items()
        for n, w in enumerate(vector)
    ]
    weights_df = create_df(spark, WEIGHTS_SCHEMA, weight_rows)
    items_df = create_df(spark, "item string", zip(vectors))
    neighbours_df = neighbours.find_nearest_neighbours(
        items_df, weights_df, k, min_quality
    )
    return neighbours_df.select("item", "place", "other", "similarity").collect()


def test_search_expands_for_vectors_without_dominant_features(spark):
    rng = np.random.default_rng(1)
    vectors = {f"i{n}": rng.random(120) * (rng.random(120) < 0.3) for n in range(150)}
    assert_good_neighbours(
        collect_neighbours(spark, vectors, 5, 0.99), vectors, 5, 0.99
    )


@pytest.fixture
def scored_pairs(monkeypatch):
    """Record how many candidate pairs get an exact cosine similarity in each search pass."""
    counts, original_cosines = [], neighbours._cosines

    def spy_cosines(pairs, vectors):
        counts.append(pairs.count())
        return original_cosines(pairs, vectors)

    monkeypatch.setattr(neighbours, "_cosines", spy_cosines)
    return counts


@pytest.mark.parametrize("size", [240, 960])
def test_search_scales_linearly_with_high_weight_unique_features(
    spark, scored_pairs, size
):
    unique_weights = [
        (f"{n}", 1000 * n + k, 3.0) for n in range(size) for k in range(130)
    ]
    shared_weights = [
        (f"{n}", -1 - 20 * (n // 6) - k, 1.0) for n in range(size) for k in range(20)
    ]
    weights_df = create_df(spark, WEIGHTS_SCHEMA, unique_weights + shared_weights)
    neighbours_df = neighbours.find_nearest_neighbours(
        weights_df.select("item").distinct(), weights_df, 5, 0.9
    )
    assert (
        neighbours_df.filter("int(item) div 6 = int(other) div 6").count() == 5 * size
    )
    assert sum(scored_pairs) <= 20 * size


def test_later_passes_search_only_unresolved_items(spark, scored_pairs):
    rng = np.random.default_rng(3)
    one_hot_vectors = np.hstack([np.repeat(np.eye(50), 6, axis=0), np.zeros((300, 30))])
    random_vectors = np.hstack([np.zeros((30, 50)), rng.random((30, 30))])
    vectors = {
        f"i{n}": vector for n, vector in enumerate([*one_hot_vectors, *random_vectors])
    }
    assert_good_neighbours(collect_neighbours(spark, vectors, 5, 1.0), vectors, 5, 1.0)
    assert scored_pairs[0] <= 8 * 330 and 0 < sum(scored_pairs[1:]) <= 32 * 30


def test_small_input_returns_all_neighbours_including_zero_vectors(spark):
    vectors = {"a": [1, 2, 0], "b": [2, 4, 0], "apart": [0, 0, 1], "": [0, 0, 0]}
    assert_good_neighbours(collect_neighbours(spark, vectors, 5, 1.0), vectors, 5, 1.0)


def test_cosine_similarity_is_exact_across_vector_densities(spark):
    rng = np.random.default_rng(4)
    vectors = {
        f"i{n}": rng.random(3000) * (rng.random(3000) < density)
        for n, density in enumerate([0.01, 0.1, 0.3, 0.6, 1.0] * 2)
    }
    all_pairs = collect_neighbours(spark, vectors, 9, 0.0)
    assert_good_neighbours(all_pairs, vectors, 9, 1.0)


def test_similar_apps_are_near_optimal(spark, sample_dir):
    review_counts, term_counts = Counter(), Counter()
    for name, text in fetch_sql_rows(
        "SELECT app, translated_review FROM app_reviews", sample_dir
    ):
        app = (name or "").strip(PADDING)
        terms = {word.lower() for word in regex.findall(r"\p{L}+", text or "")}
        if terms and text != "nan":
            review_counts[app] += 1
            term_counts.update((app, term) for term in terms)
    apps = [app for app, count in review_counts.items() if count >= 50]
    terms = list({term for app, term in term_counts if review_counts[app] >= 50})
    tf = np.array([[term_counts[app, term] for term in terms] for app in apps])
    tfidf = tf * np.log(len(apps) / (tf > 0).sum(axis=0))
    rows = query_similar_apps_by_reviews(spark, sample_dir).collect()
    assert_good_neighbours(rows, dict(zip(apps, tfidf)), 5, 0.95)
