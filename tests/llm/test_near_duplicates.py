"""Test SimHash and embedding clustering against brute-force pairwise comparison."""

from __future__ import annotations

import math
import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from storelens.llm import expected_sql, simhash
from storelens.llm.embedding_dedup import embedding_groups
from storelens.llm.linking import UnionFind
from storelens.llm.queries import query_embedding_groups, query_simhash_groups
from storelens.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    find_fingerprint_representatives,
    assign_simhash_groups,
)
from tests.comparing import assert_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_matches_corpus_sql,
    documents,
    label_connected_components,
    prose,
    write_tables,
)


def plain_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_clusters(fingerprints, max_distance):
    pairs = combinations(range(len(fingerprints)), 2)
    edges = (
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    )
    return label_connected_components(len(fingerprints), edges)


def assert_leaders_equal_brute_force(spark, fingerprints, config):
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    df = spark.createDataFrame(list(enumerate(signed)), "key long, fingerprint long")
    expected = set(zip(signed, brute_force_clusters(fingerprints, config.max_distance)))
    assert_rows(find_fingerprint_representatives(df, config), expected)


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(
        2
    )


def test_union_find_matches_connected_components_of_edge_list():
    edges = np.random.default_rng(0).integers(0, 300, (2, 250))
    union_find = UnionFind(300)
    for batch in np.array_split(edges, 5, axis=1):
        union_find.link(*batch)
    assert union_find.roots.tolist() == label_connected_components(
        300, edges.T.tolist()
    )


@pytest.mark.parametrize("density", [0, 0.01, 0.03, 1])
def test_union_find_matches_connected_components_of_adjacency_matrix(density):
    left = np.arange(70)
    right = np.arange(50, 110)
    union_find = UnionFind(120)
    adjacency = np.random.default_rng(18).random((70, 60)) < density
    union_find.link_where(left, right, adjacency)
    assert union_find.roots.tolist() == label_connected_components(
        120, (np.argwhere(adjacency) + [0, 50]).tolist()
    )


def test_fingerprints_and_groups_match_brute_force(spark, tmp_path):
    rng = random.Random(5)
    originals = [prose("fr", 400, rng) for _ in range(8)]
    texts = [
        *EDGE_CASE_TEXTS,
        "a b",
        "A\x0b\tB",
        "a\xa0b",
        "É",
        "é",
        "a b c d e",
        "w " * 70_000,
    ]
    texts += [
        f"{rng.choice(originals)} {prose('en', rng.randint(0, 9), rng)}"
        for _ in range(60)
    ]
    fingerprints = list(map(plain_fingerprint, texts))
    groups = brute_force_clusters(fingerprints, 4)
    assert len(set(groups)) < len(set(fingerprints))
    result = query_simhash_groups(
        spark, write_tables(tmp_path, documents=documents(spark, texts))
    )
    assert_rows(
        result, zip(range(len(texts)), map("{:016x}".format, fingerprints), groups)
    )


@pytest.mark.parametrize(
    "rules",
    [
        SimHashConfig(list_size=16),
        SimHashConfig(list_size=2),
        SimHashConfig(max_distance=7),
    ],
    ids=["split_lists", "intersected_lists", "one_shared_byte"],
)
def test_simhash_index_has_no_false_negatives(spark, settings, rules):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "97"})
    rng = random.Random(6)
    fingerprints = [rng.getrandbits(64) for _ in range(40)]
    while len(fingerprints) < 700:
        changed_bytes = rng.sample(range(8), rules.max_distance + rng.randint(0, 1))
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << 8 * i + rng.randrange(8) for i in changed_bytes)
        )
    assert_leaders_equal_brute_force(spark, fingerprints, rules)


def test_large_near_duplicate_cluster_avoids_quadratic_shuffle(spark, monkeypatch):
    original_links_within = simhash._links_within
    shuffle_counts = []

    def spy_links_within(cells_df, config):
        shuffle_counts.append(cells_df.count())
        return original_links_within(cells_df, config)

    monkeypatch.setattr(simhash, "_links_within", spy_links_within)
    # The cluster shares all five posting lists with one borderline match and a pair out of range.
    cluster = [i << 40 for i in range(1024)]
    fingerprints = [*cluster, cluster[700] ^ 0x0F << 56, 0xF8 << 56, 0xFC << 56]
    assert_leaders_equal_brute_force(spark, fingerprints, SimHashConfig(list_size=64))
    assert sum(shuffle_counts) < 3 * 5 * len(fingerprints)


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    rows = [
        (2, "a b"),
        (2, "a b"),
        (5, "A  b"),
        (None, "a b"),
        (None, "c"),
        (None, "c"),
    ]
    rows += [(7, None), (8, ""), (2, "other")]
    docs = spark.createDataFrame(
        [(*row, 1) for row in rows], "doc_id long, text string, key int"
    )
    expected_rows = [(2, "a b", 1), (None, "c", 1), (7, None, 1), (2, "other", 1)]
    assert_rows(drop_near_duplicates(docs), expected_rows)
    expected_groups = [(2, 2)] * 3 + [
        (5, 2),
        (None, 2),
        (None, None),
        (None, None),
        (7, 7),
        (8, 7),
    ]
    assert_rows(assign_simhash_groups(docs).drop("fingerprint"), expected_groups)


def test_drop_near_duplicates_shuffles_text_once(spark, settings, capsys):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    drop_near_duplicates(documents(spark, ["a", "a"])).explain()
    text_plan = capsys.readouterr().out.partition("Scan ExistingRDD")[0]
    assert text_plan.count("Exchange") == 1 and "row_number(), 1, Partial" in text_plan


def test_rejects_max_distance_above_byte_index_limit():
    with pytest.raises(ValueError, match="max_distance"):
        SimHashConfig(max_distance=8)


@pytest.mark.parametrize(
    "tile_values", [1 << 20, 4000], ids=["few_tiles", "many_tiles"]
)
def test_embedding_groups_match_brute_force(spark, tile_values):
    rng = np.random.default_rng(7)
    centroids = (
        rng.normal(size=(150, 24))
        * np.geomspace(4, 0.5, 24)
        @ rng.normal(size=(24, 24))
    )
    cluster_ids = np.concatenate([np.zeros(400, int), rng.integers(0, 150, 800)])
    matrix = centroids[cluster_ids] + 2.5 * rng.normal(size=(1200, 24))
    matrix = rng.permutation(np.vstack([matrix, matrix[::20], 3 * matrix[::50]]))
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = (normalized @ normalized.T >= 0.9) & ~np.eye(
        len(normalized), dtype=bool
    )
    groups = label_connected_components(
        len(normalized), np.argwhere(np.triu(adjacency)).tolist()
    )
    df = vectors(spark, list(enumerate(matrix.tolist())))
    assert_rows(
        embedding_groups(df, tile_values=tile_values, wave=3),
        [
            (i, int(adjacency[i].sum()), group, i == group)
            for i, group in enumerate(groups)
        ],
    )


def test_invalid_vectors_have_no_links_and_query_matches_sql(spark, tmp_path):
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]]
    valid = [
        [1.0, 0.0],
        [1.0, 0.3],
        [1.0, 0.7],
        [1.0, -0.0],
        [-1.0, 0.0],
        [1.0, 0.0, 0.0],
        [2.0],
    ]
    df = vectors(spark, list(enumerate([*invalid, *invalid, *valid, [5.0]])))
    result = query_embedding_groups(spark, write_tables(tmp_path, embeddings=df))
    assert_matches_corpus_sql(result, expected_sql.EMBEDDING_GROUPS, embeddings=df)
    assert [row.n_links for row in sorted(result.collect())] == [0] * 12 + [
        2,
        3,
        1,
        2,
        0,
        0,
        1,
        1,
    ]


def test_handles_duplicate_rows_null_ids_extreme_magnitudes_and_conflicting_columns(
    spark,
):
    rows = [
        (1, [1e300, 1e300]),
        (1, [1e300, 1e300]),
        (None, [1e-300, 1e-300]),
        (None, [1.0, -1.0]),
    ]
    conflicting_df = vectors(spark, rows).selectExpr(
        "*", "0 AS id", "0 AS vector", "0 AS n_links"
    )
    expected = [
        (1, 2, 1, True),
        (1, 2, 1, True),
        (None, 2, 1, False),
        (None, 0, None, True),
    ]
    assert_rows(embedding_groups(conflicting_df), expected)


def test_empty_tables_have_no_groups(spark):
    assert embedding_groups(vectors(spark, [])).collect() == []
    assert assign_simhash_groups(documents(spark, [])).collect() == []
