"""Compare metric tree search with brute-force scoring of every query-vector pair."""

import math

import numpy as np
import pytest

from creditloom.llm.metric_tree import NO_SCORE, TopScores, build_pages, search_pages
from creditloom.llm.vector_search import VectorIndex, quantize
from creditloom.operators.small import create_local_table
from tests.llm import brute_force


def make_vector_table(spark, rows):
    rows = [(*row, "clash", "clash") for row in rows]
    return create_local_table(
        spark, rows, "vec_id long, vector array<long>, id string, tree string"
    )


def test_search_matches_brute_force_across_many_subtrees(spark, rng):
    centroids = [[rng.randint(-60, 60) for _ in range(6)] for _ in range(8)]
    clustered = [
        [x * rng.randint(1, 3) + rng.randint(-2, 2) for x in centroid]
        for centroid in centroids * 110
    ]
    edge_cases = [[], [0] * 6, [5], [1] * 9, [2**30, 1], [2**30, 2]]
    all_vectors = edge_cases + clustered + centroids[:1] * 400
    vectors = dict(
        zip(rng.sample(range(-50, 2000), len(all_vectors)), all_vectors, strict=True)
    )
    queries = {
        n: vector
        for n, vector in vectors.items()
        if n % 20 == 0 or vector in edge_cases
    }
    invalid_rows = [(None, [1]), (3000, None), (3020, [1, None]), (3040, [2**31])]

    rows = [*vectors.items(), *queries.items(), *invalid_rows]
    index = VectorIndex.build(make_vector_table(spark, rows), tree_rows=200)
    actual = index.search(
        make_vector_table(spark, [*queries.items(), *invalid_rows]), k=7, block_rows=30
    )
    assert sorted(actual.collect()) == brute_force.top_k_inner_products(
        vectors, queries, 7
    )


def test_handles_external_queries_and_fewer_than_k_candidates(spark):
    vectors = {1: [1, 0], 2: [-3, 1]}
    queries = {1: [2, 5, 9]}
    index = VectorIndex.build(make_vector_table(spark, vectors.items()))
    actual = index.search(
        make_vector_table(spark, queries.items()), k=5, skip_own_id=False
    )
    assert sorted(actual.collect()) == [(1, 1, 1, 2), (1, 2, 2, -1)]
    assert index.search(make_vector_table(spark, []), k=5).collect() == []


def test_empty_index_returns_no_results(spark):
    index = VectorIndex.build(make_vector_table(spark, []))
    assert index.search(make_vector_table(spark, [(1, [1])]), k=3).collect() == []


@pytest.mark.parametrize("n_queries", [1, 30])
def test_stored_bounds_prune_most_inner_products_on_clustered_vectors(n_queries):
    rng = np.random.default_rng(0)
    centroids = rng.choice([-100, 100], (150, 16))
    vectors = (
        centroids[rng.integers(0, 150, 40_000)] + rng.integers(-4, 5, (40_000, 16))
    ) * 1.0
    top_k = TopScores(None, np.full(n_queries, NO_SCORE), 10)
    search_pages(
        build_pages(np.arange(len(vectors)), vectors), vectors[:n_queries], top_k
    )

    expected = np.argsort(-vectors[:n_queries] @ vectors.T, kind="stable")[:, :10]
    assert top_k.ids.tolist() == expected.tolist()
    assert top_k.n_computed < 0.5 * n_queries * len(vectors)


def test_quantize_rounds_down_and_maps_invalid_values_to_null(spark):
    row = [[0.5, -0.01, 0.0, None, math.nan, -math.inf, 1e30]]
    embeddings = create_local_table(spark, [row], "embedding array<float>")
    assert embeddings.select(quantize("embedding")).first()[0] == [
        32,
        -1,
        0,
        *[None] * 4,
    ]


@pytest.mark.parametrize("n_vectors", [0, 60])
def test_index_save_load_round_trip(spark, out, n_vectors):
    vectors = enumerate(
        np.random.default_rng(1).integers(-9, 9, (n_vectors, 3)).tolist()
    )
    vectors_df = create_local_table(spark, vectors, "vec_id long, vector array<long>")
    index = VectorIndex.build(vectors_df, tree_rows=16)
    with pytest.raises(FileNotFoundError):
        VectorIndex.load(spark, out)
    index.save(out)
    loaded = VectorIndex.load(spark, out)
    for name in ("pages", "cells"):
        assert sorted(getattr(loaded, name).collect()) == sorted(
            getattr(index, name).collect()
        )
    for name in ("routers", "radii", "top_squares"):
        assert np.array_equal(getattr(loaded, name), getattr(index, name))
