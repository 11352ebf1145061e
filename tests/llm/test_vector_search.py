"""Test both vector search indexes against a brute-force baseline."""

import math

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from fitrate.llm import queries, shards, sql, vector_search
from fitrate.llm.block_max_search import (
    block_bounds,
    build_block_max_index,
    search_top_k,
)
from fitrate.llm.permutation_index import (
    build_permutation_index,
    footrule_distances,
    build_inverted_files,
    nearest_pivots,
)
from tests.builders import multiset, collect_multiset
from tests.comparison import assert_same_rows
from tests.llm.corpus import create_df, run_sql

RNG = np.random.default_rng(4)
VALID_ROWS = list(enumerate(RNG.normal(size=(200, 4)).tolist()))
VALID_ROWS += [(vec_id, [1.0, 1.0, 1.0, 1.0]) for vec_id in range(200, 300)] + [
    (300, [2.0, -1.0])
]
ZERO_VECTOR_ROWS = [(400, [0.0] * 4), (401, [])]
INVALID_ROWS = [
    (500, None),
    (501, [None, 1.0]),
    (502, [math.nan]),
    (503, [math.inf]),
    (None, [1.0]),
]


def vectors(spark, rows):
    df = create_df(spark, rows, "vec_id long, embedding array<double>")
    return df.withColumns(
        {name: lit("extra") for name in ("score", "shard", "query_id")}
    )


def brute_force(rows, query_step, k, cost_fn):
    dim = max(len(vector) for _, vector in rows)
    ids = np.array([vec_id for vec_id, _ in rows])
    matrix = np.array([[*vector, *[0] * (dim - len(vector))] for _, vector in rows])
    for query_id, query in zip(
        ids[ids % query_step == 0].tolist(), matrix[ids % query_step == 0]
    ):
        is_candidate = ids != query_id
        top_k = sorted(
            zip(
                cost_fn(matrix[is_candidate], query).tolist(),
                ids[is_candidate].tolist(),
            )
        )[:k]
        yield from (
            (query_id, rank, vec_id, cost)
            for rank, (cost, vec_id) in enumerate(top_k, 1)
        )


def distances(matrix, query):
    return np.linalg.norm(matrix - query, axis=1)


def test_inverted_files_compute_footrule_distance():
    pivot_ids = nearest_pivots(
        RNG.normal(size=(50, 6)), RNG.normal(size=(20, 6)), prefix=5
    )
    ranks = np.full((50, 20), 5)
    np.put_along_axis(ranks, pivot_ids, np.arange(5), axis=1)
    actual = footrule_distances(build_inverted_files(pivot_ids, 20), pivot_ids[7])
    assert actual.tolist() == np.abs(ranks - ranks[7]).sum(axis=1).tolist()


def test_full_reranking_is_exact_with_ties_duplicates_and_invalid_vectors(spark):
    df = vectors(spark, VALID_ROWS + VALID_ROWS[:5] + ZERO_VECTOR_ROWS + INVALID_ROWS)
    index = build_permutation_index(df, pivots=32, prefix=8, components_per_shard=400)
    result_df = index.search(
        df.filter("vec_id % 50 = 0 OR vec_id IS NULL"), 10, first_share=1.0
    )
    assert collect_multiset(result_df) == multiset(
        *brute_force(VALID_ROWS, 50, 10, distances)
    )


def test_recall_is_high_on_mixed_unclustered_and_densely_clustered_vectors(spark):
    points = RNG.normal(size=(6000, 64))
    points[:2000] = points[0] + points[:2000] / 1000
    rows = list(
        enumerate((points / np.linalg.norm(points, axis=1, keepdims=True)).tolist())
    )
    df = vectors(spark, rows)
    index = build_permutation_index(df)
    query_df = df.filter("vec_id % 100 = 0")
    expected = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force(rows, 100, 10, distances)
    }
    recall = len(
        expected & set(collect_multiset(index.search(query_df), "query_id vec_id"))
    ) / len(expected)
    assert recall >= 0.95
    assert index.recall(query_df) == pytest.approx(recall)


def test_top_scores_are_exact_with_ties_duplicates_and_invalid_vectors(spark):
    df = vectors(spark, VALID_ROWS + VALID_ROWS[:5] + ZERO_VECTOR_ROWS + INVALID_ROWS)
    index = build_block_max_index(df, scale=4, components_per_shard=400)
    quantized = [
        (vec_id, [math.floor(4 * x) for x in vector])
        for vec_id, vector in VALID_ROWS + ZERO_VECTOR_ROWS
    ]
    expected = brute_force(quantized, 50, 5, lambda matrix, query: -matrix @ query)
    result_df = index.search(df.filter("vec_id % 50 = 0"))
    assert collect_multiset(result_df) == multiset(
        *((*hit, -cost) for *hit, cost in expected)
    )


def test_large_norm_vectors_score_exactly_and_overflow_raises_only_in_top_k(spark):
    rows = [(0, [1.0, 1.0]), (1, [3e6, 0.0]), (2, [0.5, 0.5]), (50, [0.0, 3e6])]
    rows += [(3, [0.0, 2.0**25 + 2.0**-8]), (4, [0.0, -1e300]), (5, [1e30, -1e30])]
    df = vectors(spark, rows)
    index = build_block_max_index(df, components_per_shard=8)
    assert collect_multiset(
        index.search(df.filter("vec_id % 50 = 0"), k=4)
    ) == multiset(
        (0, 1, 3, 256 * (2**33 + 1)),
        (0, 2, 1, 256 * 768_000_000),
        (0, 3, 50, 256 * 768_000_000),
        (0, 4, 2, 256 * 256),
        (50, 1, 3, 768_000_000 * (2**33 + 1)),
        (50, 2, 0, 768_000_000 * 256),
        (50, 3, 2, 768_000_000 * 128),
        (50, 4, 1, 0),
    )
    with pytest.raises(PySparkException, match="score of 5 for 4 exceeds 64 bits"):
        index.search(df.filter("vec_id = 4"), k=1).collect()
    with pytest.raises(PySparkException, match="score of 4 for 0 exceeds 64 bits"):
        index.search(df.filter("vec_id = 0"), k=6).collect()


@pytest.mark.parametrize("build", [build_permutation_index, build_block_max_index])
def test_search_prunes_shards_of_other_clusters_and_preserves_recall(
    spark, monkeypatch, build
):
    request_counts = []

    def spy_serve_in_lanes(shards_df, requests_df, *args):
        request_counts.append(
            sum(shards.thawed(row.payload).num_rows for row in requests_df.collect())
        )
        return shards.serve_in_lanes(shards_df, requests_df, *args)

    monkeypatch.setattr(vector_search, "serve_in_lanes", spy_serve_in_lanes)
    monkeypatch.setattr(shards, "_BYTES_PER_LANE", 1000)
    centroids = RNG.choice([-1, 1], (20, 32))
    points = 256 * centroids[RNG.integers(20, size=4000)]
    points = np.round(points + RNG.normal(0, 20, points.shape))
    df = vectors(spark, enumerate((points / 256).tolist()))
    result_df = build(df, components_per_shard=200 * 33).search(
        df.filter("vec_id % 50 = 0"), k=5
    )
    cost_fn = (
        distances
        if build is build_permutation_index
        else lambda matrix, query: -matrix @ query
    )
    expected = multiset(
        *((q, v) for q, _, v, _ in brute_force(list(enumerate(points)), 50, 5, cost_fn))
    )
    recall = (
        collect_multiset(result_df, "query_id vec_id") & expected
    ).total() / expected.total()
    assert recall >= (0.95 if build is build_permutation_index else 1)
    assert request_counts[0] == 80 and request_counts[1] < 80 * 21 / 4


def test_search_prunes_most_blocks_for_sparse_vectors():
    weights = RNG.integers(-99, 100, size=(4000, 300)) * (
        RNG.random((4000, 300)) < 0.02
    )
    shard = {
        "ids": np.arange(4000),
        "vectors": weights * 1.0,
        **block_bounds(weights * 1.0, 8),
    }
    hits, blocks_scored = search_top_k(
        shard, 8, weights[:1] * 1.0, np.array([0]), np.array([-math.inf]), 5
    )
    assert (-hits.costs).tolist() == sorted(
        (weights[1:] @ weights[0]).tolist(), reverse=True
    )[:5]
    assert blocks_scored < 500 / 5


@pytest.mark.parametrize("build", [build_permutation_index, build_block_max_index])
def test_search_handles_fewer_than_k_rows_and_empty_input(spark, build):
    small_df = vectors(spark, VALID_ROWS[:3])
    empty_df = vectors(spark, [])
    assert collect_multiset(build(small_df).search(small_df), "rank") == multiset(
        *[(1,), (2,)] * 3
    )
    assert build(empty_df).search(small_df).isEmpty()
    assert build(empty_df).search(empty_df).isEmpty()


def test_nearest_neighbours_has_exact_distances_and_high_recall(spark, data_dir):
    table = run_sql("SELECT vec_id, embedding FROM embeddings", data_dir)
    rows = [tuple(row.values()) for row in table.to_pylist()]
    expected = multiset(
        *((q, v, d) for q, _, v, d in brute_force(rows, 100, 10, distances))
    )
    actual = collect_multiset(
        queries.nearest_neighbours(spark, data_dir), "query_id vec_id score"
    )
    assert (
        actual.total() == expected.total()
        and (actual & expected).total() >= 0.9 * expected.total()
    )


def test_top_inner_products_matches_reference_sql(spark, data_dir):
    actual = queries.top_inner_products(spark, data_dir).toArrow()
    assert_same_rows(actual, run_sql(sql.TOP_INNER_PRODUCTS, data_dir))
