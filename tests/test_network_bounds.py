"""Tests that pruning skips the forward pass only for pairs outside the top k. All weights and vectors are random."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from shelfrank.functions.arrays import from_matrix, to_matrix
from shelfrank.models.architecture import ARCHITECTURES
from shelfrank.models.dense import DenseStack
from shelfrank.models.envelope import fit_envelope
from shelfrank.models.network import Network
from shelfrank.operators.search import SearchSettings, ranked, search, strategies


def cartesian_pairs(
    users: np.ndarray, products: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.repeat(users, len(products), axis=0), np.tile(products, (len(users), 1))


@pytest.mark.parametrize("hidden", [(1,), (9,), (2, 2), (12, 6), (2, 2, 2), (12, 8, 4)])
@pytest.mark.parametrize(
    ("sampled", "share_of_zeros"), [(100, 0), (100, 0.5), (100, 1), (1, 0)]
)
def test_upper_bound_holds_for_out_of_distribution_vectors(
    hidden, sampled, share_of_zeros
):
    rng = np.random.default_rng(0)
    sizes = (8, *hidden, 1)
    params = DenseStack.initial_values(sizes, rng)
    stack = DenseStack(sizes, 3 * params * (rng.random(len(params)) >= share_of_zeros))
    users, products = (
        rng.normal(size=(2, 300, 4))
        * np.repeat([1, 0, 5, 1000], [150, 10, 130, 10])[:, None]
    )
    bounds = fit_envelope(stack, users[:sampled], products[:sampled]).over(products)(
        users
    )
    outputs, _ = stack.forward(np.hstack(cartesian_pairs(users, products)))
    assert (
        np.all(bounds.ravel() >= outputs)
        and np.isfinite(bounds[:sampled, :sampled]).all()
    )


@pytest.mark.parametrize("name", ["ncf", "deepfm"])
def test_large_catalog_search_is_exact_and_prunes_most_pairs(spark, monkeypatch, name):
    rng = np.random.default_rng(1)
    arch = replace(ARCHITECTURES[name], dim=8, hidden=(16, 8))
    network = Network(
        arch,
        np.concatenate(
            [[0], np.ones(8), DenseStack.initial_values(arch.stack_sizes, rng)]
        ),
    )
    users = rng.normal(0, 0.7, (120, arch.width))
    products = rng.normal(0, 0.7, (900, arch.width))
    products[::9], users[3] = products[0], 0
    scores = network.score(network.raw(*cartesian_pairs(users, products))).reshape(
        len(users), -1
    )
    rankings = np.argsort(-scores, axis=1, kind="stable")
    seen = [
        (f"{user:03}", f"{product:03}")
        for user, row in enumerate(rankings)
        for product in row[: user % 4]
    ]
    scored_fractions = []
    match_in_tiles = strategies.match_in_tiles

    def spy_match_in_tiles(groups, candidates, links, matcher, side):
        queries = groups.rows.toArrow()
        thresholds = network.lowest_raw(queries["floor"].to_numpy())
        raw_scores, _ = matcher.scorer.screen(products)(
            to_matrix(queries["vector"], arch.width), None, thresholds
        )
        scored_fractions.append(np.isfinite(raw_scores).mean())
        return match_in_tiles(groups, candidates, links, matcher, side)

    monkeypatch.setattr(strategies, "match_in_tiles", spy_match_in_tiles)
    input_dfs = [
        spark.createDataFrame(
            pa.table(
                {
                    key: [f"{i:03}" for i in range(len(vectors))],
                    "vector": from_matrix(vectors),
                }
            )
        )
        for key, vectors in (("user", users), ("asin", products))
    ]
    seen_df = spark.createDataFrame(seen, ["user", "asin"])
    top_k_df = search(
        *input_dfs, network, 5, seen=seen_df, settings=SearchSettings(tile_side=150)
    )
    assert sorted(map(tuple, ranked(top_k_df).collect())) == [
        (f"{user:03}", rank, f"{product:03}", scores[user, product])
        for user, row in enumerate(rankings)
        for rank, product in enumerate(row[user % 4 :][:5], start=1)
    ]
    assert 0 < sum(scored_fractions) < 0.5


def test_user_with_null_key_gets_matches_beyond_head_block(spark):
    rng = np.random.default_rng(2)
    arch = replace(ARCHITECTURES["ncf"], dim=4, hidden=(6,))
    network = Network(
        arch,
        np.concatenate(
            [[0], np.ones(4), DenseStack.initial_values(arch.stack_sizes, rng)]
        ),
    )
    keys = {"user": range(12), "name": [None, *"abcdefghijk"]}, {
        "asin": list("abcdefghijkl")
    }
    input_dfs = [
        spark.createDataFrame(
            pa.table(cols | {"vector": from_matrix(rng.normal(size=(12, 8)))})
        )
        for cols in keys
    ]
    top_k_df = search(*input_dfs, network, 10, settings=SearchSettings(tile_side=4))
    assert [len(row.matches) for row in top_k_df.collect()] == [10] * 12


def random_network(name: str, rng: np.random.Generator, **overrides) -> Network:
    arch = replace(ARCHITECTURES[name], **overrides)
    return Network(
        arch,
        np.concatenate(
            [[0], np.ones(arch.dim), DenseStack.initial_values(arch.stack_sizes, rng)]
        ),
    )


@pytest.mark.parametrize(("name", "deviations"), [("ncf", 10), ("deepfm", 3.65)])
def test_upper_bound_is_tight_with_few_features_per_unit(name, deviations):
    rng = np.random.default_rng(3)
    network, (users, products) = random_network(name, rng), rng.normal(
        0, 0.2, (2, 300, 64)
    )
    outputs, _ = network.stack.forward(np.hstack(cartesian_pairs(users, products)))
    envelope = fit_envelope(network.stack, users, products)
    slack = envelope.over(products)(users).ravel() - outputs
    assert slack.min() >= 0 and slack.mean() < deviations * outputs.std()
    assert len(envelope.users.units) <= 3 * sum(network.shape.hidden)


def test_head_block_is_sorted_best_first_and_pruned(spark, monkeypatch):
    rng = np.random.default_rng(4)
    network = random_network("deepfm", rng, dim=4, hidden=(8, 4))
    users, products = (
        rng.normal(size=(count, 5)) * [3, 0.3, 0.3, 0.3, 0.3] for count in (40, 400)
    )
    broadcast_calls = []
    match_broadcast = strategies.match_broadcast

    def spy_match_broadcast(queries, block, matcher, schema):
        broadcast_calls.append(
            (to_matrix(block["vector"], network.width), matcher.scorer)
        )
        return match_broadcast(queries, block, matcher, schema)

    monkeypatch.setattr(strategies, "match_broadcast", spy_match_broadcast)
    input_dfs = [
        spark.createDataFrame(
            pa.table(
                {
                    key: [f"{i:03}" for i in range(len(vectors))],
                    "vector": from_matrix(vectors),
                }
            )
        )
        for key, vectors in (("user", users), ("asin", products))
    ]
    search(*input_dfs, network, 5, settings=SearchSettings(tile_side=100))
    [(head_vectors, scorer)] = broadcast_calls
    exact_scores = network.raw(*cartesian_pairs(users, head_vectors)).reshape(
        len(users), -1
    )
    thresholds = np.sort(exact_scores[:, :10], axis=1)[:, -5]
    is_scored = np.isfinite(scorer.screen(head_vectors)(users, None, thresholds)[0])
    assert (
        is_scored[exact_scores >= thresholds[:, None]].all() and is_scored.mean() < 0.15
    )


def test_user_batch_too_small_for_band_still_uses_pruning(spark, monkeypatch):
    rng = np.random.default_rng(5)
    network, users, products = random_network(
        "ncf", rng, dim=2, hidden=(4, 2)
    ), *rng.normal(size=(2, 1100, 4))
    broadcast_scorers = []
    match_broadcast = strategies.match_broadcast

    def spy_match_broadcast(queries, block, matcher, schema):
        broadcast_scorers.append(matcher.scorer)
        return match_broadcast(queries, block, matcher, schema)

    monkeypatch.setattr(strategies, "match_broadcast", spy_match_broadcast)
    input_dfs = [
        spark.createDataFrame(
            pa.table(
                {
                    key: [f"{i:04}" for i in range(len(vectors))],
                    "vector": from_matrix(vectors),
                }
            )
        )
        for key, vectors in (("user", users), ("asin", products[:50]))
    ]
    top_k_df = ranked(
        search(*input_dfs, network, 1, settings=SearchSettings(broadcast_bytes=64))
    ).orderBy("user")
    scores = network.score(network.raw(*cartesian_pairs(users, products[:50]))).reshape(
        len(users), -1
    )
    assert [int(row.asin) for row in top_k_df.collect()] == scores.argmax(
        axis=1
    ).tolist()
    assert [scorer.envelope is not None for scorer in broadcast_scorers] == [True]


def create_vectors_df(spark, key_col: str, vectors: np.ndarray):
    keys = [f"{i:03}" for i in range(len(vectors))]
    return spark.createDataFrame(
        pa.table({key_col: keys, "vector": from_matrix(vectors)})
    )


def test_tiers_of_similar_users_get_tighter_bounds_and_exact_top_k(spark, monkeypatch):
    rng = np.random.default_rng(6)
    network = random_network("ncf", rng, dim=2, hidden=(8, 4))
    users = rng.normal(size=(600, 4)) * [0.01, 0.01, 3, 0.01]
    products = rng.normal(size=(400, 4))
    median_slacks = []
    match_in_tiles = strategies.match_in_tiles

    def spy_match_in_tiles(groups, candidates, links, matcher, side):
        global_scorer = network.fitted(users, products)
        for tier, scorer in enumerate(matcher.scorers):
            tier_users = to_matrix(
                groups.rows.filter(f"group = {tier}").toArrow()["vector"], 4
            )[:, 2:]
            outputs, _ = network.stack.forward(
                np.hstack(cartesian_pairs(tier_users, products[:, 2:]))
            )
            bounds = [
                fitted.envelope.over(products[:, 2:])(tier_users).ravel()
                for fitted in (scorer, global_scorer)
            ]
            median_slacks.append(np.median(bounds - outputs, axis=1))
        return match_in_tiles(groups, candidates, links, matcher, side)

    monkeypatch.setattr(strategies, "match_in_tiles", spy_match_in_tiles)
    scores = network.score(network.raw(*cartesian_pairs(users, products))).reshape(
        len(users), -1
    )
    rankings = np.argsort(-scores, axis=1, kind="stable")
    seen_df = spark.createDataFrame(
        [(f"{user:03}", f"{row[0]:03}") for user, row in enumerate(rankings)],
        ["user", "asin"],
    )
    input_dfs = create_vectors_df(spark, "user", users), create_vectors_df(
        spark, "asin", products
    )
    top_k_df = ranked(
        search(
            *input_dfs, network, 5, seen=seen_df, settings=SearchSettings(tile_side=160)
        )
    )
    assert [
        int(row.asin) for row in top_k_df.orderBy("user", "rank").collect()
    ] == rankings[:, 1:6].ravel().tolist()
    tier_slack, global_slack = np.mean(median_slacks, axis=0)
    assert len(median_slacks) == 4 and tier_slack < 0.75 * global_slack


@pytest.mark.parametrize(
    "settings",
    [SearchSettings(), SearchSettings(tile_side=20), SearchSettings(64, 400)],
)
def test_search_is_exact_with_per_user_k(spark, settings):
    rng = np.random.default_rng(7)
    network = random_network("ncf", rng, dim=2, hidden=(4,))
    users = rng.normal(size=(30, 4))
    products = rng.normal(size=(900, 4))
    scores = network.score(network.raw(*cartesian_pairs(users, products))).reshape(
        len(users), -1
    )
    queries_df = create_vectors_df(spark, "user", users).selectExpr(
        "*", "int(user) % 10 + 1 AS wanted"
    )
    top_k_df = search(
        queries_df,
        create_vectors_df(spark, "asin", products),
        network,
        10,
        length="wanted",
        settings=settings,
    )
    assert [
        [int(match.asin) for match in matches]
        for _, matches in sorted(top_k_df.collect())
    ] == [
        row[: user % 10 + 1].tolist()
        for user, row in enumerate(np.argsort(-scores, axis=1, kind="stable"))
    ]
