"""Tests for large-k search and reranking when the catalog is too large to broadcast."""

import numpy as np
import pytest

from shelfrank.operators.search import (
    DotProduct,
    SearchSettings,
    pivots,
    ranked,
    rerank,
    strategies,
)
from tests.test_search import (
    WIDTH,
    brute_force_top_k,
    clustered_vectors,
    run_search,
    create_vectors_table,
)

SETTINGS = SearchSettings(broadcast_bytes=20 * 8 * WIDTH, tile_side=100)


@pytest.fixture
def stored(monkeypatch) -> list:
    """Capture every DataFrame that a search materializes."""
    dfs, materialize = [], strategies.materialize
    monkeypatch.setattr(
        strategies, "materialize", lambda df: dfs.append(materialize(df)) or dfs[-1]
    )
    return dfs


def test_large_k_search_is_exact_without_materializing_matches(
    spark, monkeypatch, stored
):
    monkeypatch.setattr(pivots, "MAX_HEAD", 150)
    queries = clustered_vectors(300, 1)
    products = clustered_vectors(600, 2)
    products[::7], queries[5] = products[0], 0
    seen = {
        (query, product) for query in range(300) for product in range(query % 9, 600, 9)
    }
    seen_df = spark.createDataFrame(
        [(f"{q:05}", f"{p:05}") for q, p in seen], ["query", "asin"]
    )
    actual = run_search(spark, queries, products, 60, seen=seen_df, settings=SETTINGS)
    assert actual == brute_force_top_k(queries, products, 60, seen)
    assert not any("matches" in df.columns for df in stored)


def test_rerank_does_not_materialize_a_vector_per_candidate_pair(spark, stored):
    queries = clustered_vectors(1000, 1)
    products = clustered_vectors(300, 2)
    candidates = [
        [f"{product:05}" for product in range(query % 3, 300, 3)]
        for query in range(1000)
    ]
    candidates[0], candidates[1] = [], ["gone"]
    inputs = create_vectors_table("query", queries).append_column(
        "links", [candidates]
    ), create_vectors_table("asin", products)
    top_k_df = rerank(
        *map(spark.createDataFrame, inputs), DotProduct(WIDTH), 4, SETTINGS
    )
    excluded = {
        (query, product)
        for query, product in np.ndindex(1000, 300)
        if query < 2 or (query - product) % 3
    }
    assert set(
        map(tuple, ranked(top_k_df).drop("score").collect())
    ) == brute_force_top_k(queries, products, 4, excluded)
    num_vectors = sum(
        df.count() for df in stored if any("vector" in name for name in df.columns)
    )
    assert num_vectors < sum(map(len, candidates)) / 2
