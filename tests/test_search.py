"""Tests comparing each search strategy with brute-force scoring of all pairs."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfrank.functions.arrays import WORK_CELLS, from_matrix, to_matrix
from shelfrank.operators.catalog import distinct_ids
from shelfrank.operators.search import (
    APPROXIMATE,
    EXACT,
    DotProduct,
    SearchSettings,
    matching,
    pairs,
    ranked,
    search,
    strategies,
)
from shelfrank.operators.search.shortlists import Shortlists
from shelfrank.recommenders.by_model import recommend_by_model, recommend_in_two_stages

TILED_SETTINGS = SearchSettings(broadcast_bytes=0, tile_side=4)
BROADCAST_FIVE_SETTINGS = replace(TILED_SETTINGS, broadcast_bytes=5 * 8 * 128)
WIDTH = 17


def clustered_vectors(count: int, seed: int) -> np.ndarray:
    centroids = np.random.default_rng(0).normal(size=(12, WIDTH))
    rng = np.random.default_rng(seed)
    return centroids[rng.integers(12, size=count)] + rng.normal(0, 0.2, (count, WIDTH))


def create_vectors_table(key_col: str, matrix: np.ndarray) -> pa.Table:
    return pa.table(
        {
            key_col: [f"{i:05}" for i in range(len(matrix))],
            "vector": from_matrix(matrix),
        }
    )


def brute_force_top_k(
    queries: np.ndarray, products: np.ndarray, k: int, seen=frozenset()
) -> set[tuple]:
    scores = np.round(
        queries[:, 1:] @ products[:, 1:].T + queries[:, :1] + products[:, 0], 9
    )
    top_matches = set()
    for query, row in enumerate(scores):
        ranking = [
            product
            for product in np.argsort(-row, kind="stable")
            if (query, product) not in seen
        ]
        top_matches |= {
            (f"{query:05}", rank, f"{product:05}")
            for rank, product in enumerate(ranking[:k], start=1)
        }
    return top_matches


def run_search(spark, queries, products, k, **options) -> set[tuple]:
    input_dfs = map(
        spark.createDataFrame,
        [
            create_vectors_table("query", queries),
            create_vectors_table("asin", products),
        ],
    )
    results = search(*input_dfs, DotProduct(WIDTH), k, **options)
    return {tuple(row) for row in ranked(results).drop("score").collect()}


@pytest.mark.parametrize(
    "settings",
    [EXACT, replace(TILED_SETTINGS, tile_side=100)],
    ids=["broadcast", "tiles"],
)
@pytest.mark.parametrize("with_seen", [False, True])
def test_exact_search_matches_brute_force_with_duplicate_vectors(
    spark, settings, with_seen
):
    queries = clustered_vectors(150, 1)
    products = clustered_vectors(900, 2)
    products[::3], products[1], queries[5] = products[0], 0, 0
    seen = {(0, product) for product in range(900)} | {
        (1, product) for product in range(3, 900)
    }
    seen |= {(query, product) for query in range(150) for product in range(0, query, 2)}
    seen_df = spark.createDataFrame(
        [(f"{q:05}", f"{p:05}") for q, p in seen] + [("00002", "gone")],
        ["query", "asin"],
    )
    actual = run_search(
        spark,
        queries,
        products,
        7,
        seen=seen_df if with_seen else None,
        settings=settings,
    )
    assert actual == brute_force_top_k(
        queries, products, 7, seen if with_seen else set()
    )


@pytest.mark.parametrize("k", [1, 7, 400])
@pytest.mark.parametrize(
    "bias_scale", [0, 20], ids=["nothing to skip", "most stripes skipped"]
)
def test_matcher_finds_top_k_across_stripes(monkeypatch, k, bias_scale):
    monkeypatch.setattr(matching, "STRIPE_PRODUCTS", 32)
    monkeypatch.setattr(matching, "WORK_CELLS", 5000)
    queries = clustered_vectors(300, 5)
    products = clustered_vectors(350, 6)
    queries *= np.linspace(0, 3, len(queries))[:, None]
    products[:, 0] *= bias_scale
    products[::3] = products[0]
    seen = {
        (query, product)
        for query in range(300)
        for product in range(query % 5, query, 3)
    }
    seen_asins = [
        [f"{product:05}" for product in range(350) if (query, product) in seen]
        for query in range(300)
    ]
    query_table = (
        create_vectors_table("query", queries)
        .append_column("links", [seen_asins])
        .append_column("floor", [[-np.inf] * 300])
    )

    result_batches = matching.TopKMatcher(DotProduct(WIDTH), k, ("query",)).match(
        query_table.to_batches(), create_vectors_table("asin", products)
    )
    actual = {
        (row["query"], rank, match["asin"])
        for row in pa.Table.from_batches(result_batches).to_pylist()
        for rank, match in enumerate(row["matches"], start=1)
    }
    assert actual == brute_force_top_k(queries, products, k, seen)


def test_identical_products_need_only_k_exact_scores_per_query():
    class CountingDotProduct(DotProduct):
        pairs = 0

        def raw(self, queries, products):
            self.pairs += len(queries)
            return super().raw(queries, products)

    scorer = CountingDotProduct(WIDTH)
    identical_vectors = np.ones((10_000, WIDTH))
    queries = create_vectors_table("query", identical_vectors[:20]).append_column(
        "floor", [[-np.inf] * 20]
    )
    (result_batch,) = matching.TopKMatcher(scorer, 2, ("query",)).match(
        queries.to_batches(), create_vectors_table("asin", identical_vectors)
    )
    assert (
        result_batch["matches"].flatten().field("asin").to_pylist()
        == ["00000", "00001"] * 20
    )
    assert scorer.pairs == 2 * 20


def test_tiled_search_does_not_chain_python_workers(spark, monkeypatch):
    plans, materialize = [], strategies.materialize

    def materialize_spy(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df)

    monkeypatch.setattr(strategies, "materialize", materialize_spy)
    queries = clustered_vectors(150, 1)
    products = clustered_vectors(900, 2)
    actual = run_search(
        spark, queries, products, 7, settings=replace(TILED_SETTINGS, tile_side=100)
    )
    assert actual == brute_force_top_k(queries, products, 7)
    assert (
        max(plan.count("MapInArrow") + plan.count("ArrowEvalPython") for plan in plans)
        == 1
    )


def test_score_bounds_prune_most_pairs(spark, monkeypatch):
    queries = clustered_vectors(1500, 3)
    products = clustered_vectors(3000, 4)
    candidate_fractions = []
    match_in_tiles = strategies.match_in_tiles

    def match_in_tiles_spy(groups, candidates, *args):
        num_pairs = sum(
            size * candidates.size(group) for group, size in groups.sizes.items()
        )
        candidate_fractions.append(num_pairs / len(queries) / len(products))
        return match_in_tiles(groups, candidates, *args)

    monkeypatch.setattr(strategies, "match_in_tiles", match_in_tiles_spy)
    actual = run_search(
        spark, queries, products, 10, settings=replace(TILED_SETTINGS, tile_side=50)
    )
    assert actual == brute_force_top_k(queries, products, 10)
    assert 0 < sum(candidate_fractions) < 0.25


def test_shortlist_fraction_shrinks_with_catalog_size_and_tiling_preserves_results(
    spark, monkeypatch
):
    shortlists, calibrated = [], Shortlists.calibrated
    monkeypatch.setattr(
        Shortlists,
        "calibrated",
        lambda *args: shortlists.append(calibrated(*args)) or shortlists[-1],
    )
    shortlist_fractions = []
    for size in (3000, 150):
        queries, products = clustered_vectors(size, 3), clustered_vectors(size, 4)
        approximate = run_search(spark, queries, products, 10, settings=APPROXIMATE)
        expected, actual = (
            {row[::2] for row in rows}
            for rows in (brute_force_top_k(queries, products, 10), approximate)
        )
        assert len(actual) == len(expected) and len(actual & expected) >= 0.98 * len(
            expected
        )
        shortlist_fractions.append(shortlists[-1].listed(products).mean())
    assert 3 * shortlist_fractions[0] < shortlist_fractions[1] < 0.3
    small_tile_settings = replace(APPROXIMATE, broadcast_bytes=0, tile_side=10)
    assert (
        run_search(spark, queries, products, 10, settings=small_tile_settings)
        == approximate
    )


def test_identical_products_yield_each_pair_once_in_bounded_batches(spark):
    products = create_vectors_table("asin", np.ones((3000, WIDTH)))
    similar_pairs = pairs.find_similar_pairs(
        spark.createDataFrame(products), DotProduct(WIDTH), 1.0, tile_side=2000
    )
    per_product = (
        similar_pairs.groupBy("asin_a")
        .agg(F.count("*"), F.sum(F.col("asin_b").cast("int")))
        .collect()
    )
    assert sorted(per_product) == [
        (f"{a:05}", 2999 - a, sum(range(a + 1, 3000))) for a in range(2999)
    ]

    tile = pa.record_batch(
        {
            **products.to_pydict(),
            **dict.fromkeys(["chunk", "left", "right"], [0] * 3000),
        }
    )
    assert (
        max(map(len, pairs._score_tile_pairs(DotProduct(WIDTH), 1.0, tile)))
        <= WORK_CELLS
    )


@pytest.mark.parametrize("name", ["ncf", "deepfm"])
def test_single_precision_screening_stays_within_error_bound(awkward_data, name):
    model = awkward_data.model(name)
    users, items = (
        to_matrix(df.toArrow()["vector"], model.shape.width)
        for df in (model.user_vectors(), model.item_vectors())
    )
    approx_scores, error_bound = model.network.screen(items)(users, None)
    exact_scores = model.network.raw(
        np.repeat(users, len(items), axis=0), np.tile(items, (len(users), 1))
    )
    assert np.all(
        np.abs(approx_scores - exact_scores.reshape(approx_scores.shape))
        <= error_bound[:, None]
    )


def test_search_rejects_zero_k(spark):
    with pytest.raises(ValueError, match="at least one product"):
        run_search(spark, clustered_vectors(1, 0), clustered_vectors(1, 0), 0)
