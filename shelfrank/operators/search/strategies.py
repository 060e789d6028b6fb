"""Exact and approximate top-k search, and the execution strategies they choose from."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.arrays import to_matrix
from shelfrank.operators.ordering import sample_by_hash, top_k
from shelfrank.operators.search.matching import TopKMatcher
from shelfrank.operators.search.pivots import PIVOT_ASSIGNMENT_SCHEMA, Pivots
from shelfrank.operators.search.routing import (
    FinalPassMatcher,
    FirstPassMatcher,
    group_queries,
    route_to_groups,
)
from shelfrank.operators.search.scorers import DotProduct, Scorer, vector_norms
from shelfrank.operators.search.shortlists import ShortlistMatcher, Shortlists
from shelfrank.operators.search.tiers import (
    MAX_TIERS,
    TieredMatcher,
    assign_tiers,
    fit_scorers,
)
from shelfrank.operators.search.tiles import (
    SHARD_LENGTH,
    GroupedRows,
    match_broadcast,
    match_in_tiles,
    build_matches_schema,
)
from shelfrank.operators.skew import lookup
from shelfrank.runtime import (
    collect_at_most,
    run_concurrently,
    cores,
    estimated_bytes,
    materialize,
    shuffle_partitions,
)

# Number of queries sampled by strategies that depend on the query distribution, such as approximate search.
NUM_TRIAL_QUERIES = 2048
# Number of sampled queries scored against every product to select the catalog head for a neural scorer.
NUM_EVAL_QUERIES = 128
# Above this many queries, pruning a large catalog saves a neural scorer more than head selection and bound fitting cost.
PRUNING_THRESHOLD = 1024
# Target mean band size as a fraction of `tile_side`. Hashing fills bands unevenly, and this headroom makes splits rare.
BAND_FILL_RATIO = 0.95


@dataclass(frozen=True)
class SearchSettings:
    """Per-task size limits and the target recall of a search.

    With a `recall` of 1 the search is exact: a catalog of up to `broadcast_bytes` is broadcast, and a larger one is
    searched in tiles of about `tile_side` queries. Below 1, the search uses shortlists calibrated to that recall.
    """

    broadcast_bytes: int = 64 << 20
    tile_side: int = 16_384
    recall: float = 1.0

    @property
    def shipping_cost(self) -> int:
        """The number of queries needed to justify the cost of shuffling a product to them."""
        return math.ceil(self.tile_side / 4)

    def broadcast_rows(self, scorer: Scorer) -> int:
        """Return the number of double-precision vectors that fit in the broadcast budget."""
        return self.broadcast_bytes // (8 * scorer.width)


EXACT = SearchSettings()
APPROXIMATE = SearchSettings(broadcast_bytes=32 << 20, recall=0.98)


def search(
    queries: DataFrame,
    products: DataFrame,
    scorer: Scorer,
    k: int,
    *,
    min_score: float = float("-inf"),
    seen: DataFrame | None = None,
    repeat_if_all_seen: bool = False,
    length: str | None = None,
    settings: SearchSettings = EXACT,
) -> DataFrame:
    """Return each query's top `k` products that score at least `min_score`, as a `matches` array.

    `seen` holds query key columns and each `asin` to exclude for that query; with `repeat_if_all_seen` it is ignored for
    queries that have seen every product. `length` names a query column with a per-query result limit, from 1 to
    `k`. A lower limit raises the score threshold, which prunes more products.
    """
    if k < 1:
        raise ValueError(f"A list needs room for at least one product, not {k}")
    matcher = TopKMatcher(
        scorer, k, tuple(queries.drop("vector").columns), length=length
    )
    strategy = _search_exact if settings.recall == 1 else _search_shortlists
    queries_with_floor = queries.withColumn("floor", F.lit(min_score))
    results = strategy(
        queries_with_floor, products, matcher, seen, repeat_if_all_seen, settings
    )
    return (
        results.withColumn("matches", F.slice("matches", 1, length)).drop(length)
        if length
        else results
    )


def rerank(
    queries: DataFrame,
    products: DataFrame,
    scorer: Scorer,
    k: int,
    settings: SearchSettings = EXACT,
) -> DataFrame:
    """Return each query's top `k` products among the asins in its `links`, as a `matches` array.

    For a large catalog, the products linked most often in a query sample are broadcast. Each remaining product is
    replicated once per band of queries that links to it, which avoids shuffling a vector for every link.
    """
    key_cols = tuple(queries.drop("vector", "links").columns)
    matcher = TopKMatcher(scorer, k, key_cols, links_only=True)
    queries = queries.withColumn("floor", F.lit(float("-inf")))
    schema = build_matches_schema(queries, products, matcher)
    products, block = _collect_if_small(products, scorer, settings)
    if block is not None:
        return match_broadcast(queries, block, matcher, schema)

    queries = materialize(queries)
    num_queries = queries.count()
    sampled_links = sample_by_hash(
        queries, key_cols, NUM_TRIAL_QUERIES, num_queries
    ).select(F.explode("links").alias("asin"))
    most_linked = (
        sampled_links.groupBy("asin")
        .count()
        .orderBy(F.desc("count"))
        .limit(settings.broadcast_rows(scorer))
    )
    head = (
        products.join(F.broadcast(most_linked), "asin", "left_semi")
        .select(products.columns)
        .toArrow()
    )

    num_bands = max(
        math.ceil(num_queries / (BAND_FILL_RATIO * settings.tile_side)),
        cores(queries.sparkSession),
    )
    banded_queries = queries.withColumn(
        "group",
        F.pmod(F.xxhash64(F.lit("band"), *key_cols), F.lit(num_bands)).cast("int"),
    )
    links = banded_queries.select(*key_cols, "group", F.explode("links").alias("asin"))
    tail_links = materialize(
        links.join(F.broadcast(_block_asins(head, products)), "asin", "left_anti")
    )
    replicated_tail = materialize(
        products.join(tail_links.select("group", "asin").distinct(), "asin")
    )
    tile_inputs = GroupedRows.counted(
        banded_queries.drop("links")
    ), GroupedRows.counted(replicated_tail.select(*products.columns, "group"))
    tail_results = _merged(
        match_in_tiles(*tile_inputs, tail_links, matcher, settings.tile_side), k
    )
    return _merge_candidates(
        match_broadcast(queries, head, matcher, schema), tail_results, k
    )


def ranked(results: DataFrame) -> DataFrame:
    """Explode the `matches` arrays into one row per match, with a 1-based `rank`."""
    key_cols = results.drop("matches").columns
    exploded = results.select(
        *key_cols, F.posexplode("matches").alias("place", "match")
    )
    return exploded.select(*key_cols, (F.col("place") + 1).alias("rank"), "match.*")


def _search_exact(
    queries: DataFrame,
    products: DataFrame,
    matcher: TopKMatcher,
    seen: DataFrame | None,
    repeat_if_all_seen: bool,
    settings: SearchSettings,
) -> DataFrame:
    """Run an exact search. Catalog size affects the choice of strategy, but never the results."""
    products, block = _collect_if_small(products, matcher.scorer, settings)
    is_dot_product = isinstance(matcher.scorer, DotProduct)
    if block is not None and (
        is_dot_product or block.num_rows <= SHARD_LENGTH * settings.tile_side
    ):
        return _search_broadcast(
            queries, products, block, matcher, seen, repeat_if_all_seen
        )

    queries = materialize(queries)
    num_queries = queries.count()
    has_many_queries = num_queries > settings.shipping_cost
    if block is not None and not has_many_queries:
        return _search_broadcast(
            queries, products, block, matcher, seen, repeat_if_all_seen
        )

    if seen is None:
        products = materialize(_limit_duplicate_vectors(products, matcher.k))
    elif repeat_if_all_seen:
        seen = _drop_exhausted_queries(seen, products)
    if has_many_queries or (not is_dot_product and num_queries > PRUNING_THRESHOLD):
        return (_search_in_groups if is_dot_product else _search_with_pruning)(
            queries, products, matcher, seen, settings
        )
    return _search_in_tiles(
        GroupedRows.as_one(queries),
        GroupedRows.as_one(products),
        matcher,
        seen,
        settings,
    )


def _search_shortlists(
    queries: DataFrame,
    products: DataFrame,
    matcher: TopKMatcher,
    seen: DataFrame | None,
    repeat_if_all_seen: bool,
    settings: SearchSettings,
) -> DataFrame:
    """Search each query's cell shortlist at any input size. Queries with under `k` matches fall back to exact search."""
    if not isinstance(matcher.scorer, DotProduct):
        raise ValueError("Only a dot product can be searched approximately")
    spark = queries.sparkSession
    key_cols = list(matcher.carried)
    queries, products = run_concurrently(
        spark, partial(materialize, queries), partial(materialize, products)
    )

    def run_exact_search(query_subset: DataFrame) -> DataFrame:
        seen_subset = (
            None
            if seen is None
            else seen.join(query_subset, seen.drop("asin").columns, "left_semi")
        )
        return _search_exact(
            query_subset, products, matcher, seen_subset, repeat_if_all_seen, settings
        )

    def run_trials() -> DataFrame:
        sample = materialize(
            sample_by_hash(queries, key_cols, NUM_TRIAL_QUERIES, num_queries)
        )
        return materialize(run_exact_search(sample).join(sample, key_cols))

    if not (num_queries := queries.count()):
        return run_exact_search(queries)
    fit_pivots = partial(
        Pivots.fit, queries, num_queries, math.isqrt(num_queries), matcher.scorer
    )
    shortlists = Shortlists.calibrated(
        *run_concurrently(spark, fit_pivots, run_trials), products, settings.recall
    )

    num_groups = min(
        max(math.ceil(2 * num_queries / settings.tile_side), cores(spark)),
        len(shortlists.pivots),
    )
    grouped_queries = queries.withColumn("group", shortlists.group_of_query(num_groups))
    routed_products = products.withColumn(
        "groups", shortlists.groups_of_product(num_groups)
    )
    grouped_queries, routed_products = run_concurrently(
        spark,
        partial(materialize, grouped_queries),
        partial(materialize, routed_products),
    )
    candidates = routed_products.withColumn("group", F.explode("groups")).drop("groups")
    shortlist_matcher = ShortlistMatcher(
        matcher.scorer, matcher.k, matcher.carried, shortlists=shortlists
    )
    results = _search_in_tiles(
        GroupedRows.counted(grouped_queries),
        GroupedRows.counted(candidates),
        shortlist_matcher,
        seen,
        settings,
    )

    complete_results = materialize(results.filter(F.size("matches") == matcher.k))
    if complete_results.count() == num_queries:
        return complete_results
    return complete_results.union(
        run_exact_search(
            materialize(queries.join(complete_results, key_cols, "left_anti"))
        )
    )


def _collect_if_small(
    products: DataFrame, scorer: Scorer, settings: SearchSettings
) -> tuple[DataFrame, pa.Table | None]:
    """Return the products and their collected rows, or the materialized products and None if too large to broadcast."""
    max_rows = settings.broadcast_rows(scorer)
    if (
        estimated_bytes(products) <= settings.broadcast_bytes
        and (block := collect_at_most(products, max_rows)) is not None
    ):
        return products, block
    materialized = materialize(products)
    return materialized, (
        materialized.toArrow() if materialized.count() <= max_rows else None
    )


def _search_broadcast(
    queries: DataFrame,
    products: DataFrame,
    block: pa.Table,
    matcher: TopKMatcher,
    seen: DataFrame | None,
    repeat_if_all_seen: bool = False,
    details: DataFrame | None = None,
) -> DataFrame:
    """Match all queries against the broadcast `block`, whose size also bounds each query's set of seen products.

    `details` holds extra columns that are left-joined to the queries on the columns they have in common.
    """
    key_cols = matcher.carried if seen is None else seen.drop("asin").columns
    queries = queries.repartition(shuffle_partitions(queries.sparkSession), *key_cols)
    if seen is not None:
        seen_in_block = seen.join(
            F.broadcast(_block_asins(block, products)), "asin", "left_semi"
        )
        links = seen_in_block.groupBy(*key_cols).agg(
            F.collect_set("asin").alias("links")
        )
        if repeat_if_all_seen:
            links = links.filter(F.size("links") < block.num_rows)
        queries = queries.join(links, key_cols, "left")
    if details is not None:
        queries = queries.join(
            details,
            [name for name in details.columns if name in queries.columns],
            "left",
        )
    return match_broadcast(
        queries, block, matcher, build_matches_schema(queries, products, matcher)
    )


def _search_in_groups(
    queries: DataFrame,
    products: DataFrame,
    matcher: TopKMatcher,
    seen: DataFrame | None,
    settings: SearchSettings,
) -> DataFrame:
    """Match all queries against the catalog head, then each query group against its candidates from the tail.

    If `k` exceeds the vector width, the head matches are recomputed in a final pass instead of stored and shuffled.
    """
    scorer = matcher.scorer
    k = matcher.k
    key_cols = list(matcher.carried)
    num_queries = queries.count()
    pivots = Pivots.fit(
        queries, num_queries, math.ceil(num_queries / settings.shipping_cost), scorer
    )
    head = pivots.likely_winners(products, k)
    tail = products.join(
        F.broadcast(_block_asins(head, products)), "asin", "left_anti"
    ).select(products.columns)
    mean_head_norm = float(vector_norms(to_matrix(head["vector"], scorer.width)).mean())

    first_pass_matcher = FirstPassMatcher(
        scorer, k, (*key_cols, "vector", "floor", "standing"), pivots=pivots
    )
    unassigned_queries = queries.withColumn(
        "standing", F.lit(None).cast(PIVOT_ASSIGNMENT_SCHEMA)
    )
    head_results = _search_broadcast(
        unassigned_queries, products, head, first_pass_matcher, seen
    )
    recompute_head = k > scorer.width
    head_results = materialize(
        head_results.drop("matches") if recompute_head else head_results
    )
    grouped_queries, bounds = group_queries(head_results, pivots, mean_head_norm)
    query_groups, candidates = route_to_groups(
        grouped_queries, tail, bounds.groups_wanting("vector"), settings.shipping_cost
    )
    if recompute_head:
        tile_results = _top_k_per_tile(
            query_groups, candidates, matcher, seen, settings
        ).filter(F.size("matches") > 0)
        tail_candidates = tile_results.groupBy(*key_cols).agg(
            F.flatten(F.collect_list("matches")).alias("challengers")
        )
        final_pass_matcher = FinalPassMatcher(scorer, k, (*key_cols, "challengers"))
        return _search_broadcast(
            queries, products, head, final_pass_matcher, seen, details=tail_candidates
        ).drop("challengers")
    tail_results = _search_in_tiles(query_groups, candidates, matcher, seen, settings)
    return _merge_candidates(
        query_groups.rows.select(*key_cols, "matches"), tail_results, k
    )


def _search_with_pruning(
    queries: DataFrame,
    products: DataFrame,
    matcher: TopKMatcher,
    seen: DataFrame | None,
    settings: SearchSettings,
) -> DataFrame:
    """Match all queries against the catalog head, then score only the tail pairs that could enter the top `k`.

    The head is scanned best first. Its distribution differs from the tail's, so it gets its own fitted scorer.
    For the tail, one scorer is fitted per tier of similar queries.
    """
    scorer = matcher.scorer
    k = matcher.k
    key_cols = list(matcher.carried)
    num_tiers = min(
        math.ceil(queries.count() / (BAND_FILL_RATIO * settings.tile_side)), MAX_TIERS
    )
    query_sample, product_sample = (
        to_matrix(
            sample_by_hash(df, keys, size, df.count())
            .select("vector")
            .toArrow()["vector"],
            scorer.width,
        )
        for df, keys, size in (
            (queries, key_cols, num_tiers * NUM_TRIAL_QUERIES),
            (products, ["asin"], NUM_TRIAL_QUERIES),
        )
    )
    eval_queries = query_sample[:NUM_EVAL_QUERIES]
    baseline_scores = np.quantile(
        scorer.screen(product_sample)(eval_queries, None)[0],
        0.99,
        axis=1,
        keepdims=True,
    )

    @F.arrow_udf("double")
    def compute_priority(vectors: pa.Array) -> pa.Array:
        raw_scores, _ = scorer.screen(to_matrix(vectors, scorer.width))(
            eval_queries, None
        )
        return pa.array(
            np.quantile(raw_scores - baseline_scores, 0.98, axis=0), pa.float64()
        )

    ranked_products = products.select(
        "asin", compute_priority("vector").alias("appeal")
    ).orderBy(F.desc("appeal"), "asin")
    head_df = products.join(
        F.broadcast(ranked_products.limit(settings.tile_side).dropDuplicates(["asin"])),
        "asin",
    )
    head = (
        head_df.toArrow()
        .sort_by([("appeal", "descending"), ("asin", "ascending")])
        .select(products.columns)
    )
    tail = products.join(
        F.broadcast(_block_asins(head, products)), "asin", "left_anti"
    ).select(products.columns)

    head_sample = to_matrix(head["vector"], scorer.width)[
        :: max(len(head) // NUM_TRIAL_QUERIES, 1)
    ]
    tier_col, tier_samples = assign_tiers(
        scorer, query_sample, product_sample, num_tiers
    )
    samples = [
        (query_sample[::num_tiers], head_sample),
        *[(tier_sample, product_sample) for tier_sample in tier_samples],
    ]
    head_scorer, *tier_scorers = fit_scorers(queries.sparkSession, scorer, samples)

    head_matcher = replace(
        matcher, scorer=head_scorer, carried=(*key_cols, "vector", "floor", "tier")
    )
    result_limit = F.col(matcher.length) if matcher.length else k
    score_floor = F.greatest("floor", F.get(F.col("matches.score"), result_limit - 1))
    head_results = _search_broadcast(
        queries.withColumn("tier", tier_col), products, head, head_matcher, seen
    )
    head_results = materialize(head_results.withColumn("floor", score_floor))

    tiered_matcher = TieredMatcher(
        tier_scorers[0],
        k,
        (*key_cols, "tier"),
        length=matcher.length,
        scorers=tier_scorers,
    )
    query_groups = GroupedRows.counted(head_results.withColumn("group", F.col("tier")))
    candidates = GroupedRows.counted(
        tail.withColumn("group", F.explode(F.lit(list(range(num_tiers)))))
    )
    tail_results = _search_in_tiles(
        query_groups, candidates, tiered_matcher, seen, settings
    )
    return _merge_candidates(
        head_results.select(*key_cols, "matches"), tail_results.drop("tier"), k
    )


def _search_in_tiles(
    queries: GroupedRows,
    products: GroupedRows,
    matcher: TopKMatcher,
    seen: DataFrame | None,
    settings: SearchSettings,
) -> DataFrame:
    """Return each query's top matches among the unseen products of its group."""
    return _merged(
        _top_k_per_tile(queries, products, matcher, seen, settings), matcher.k
    )


def _top_k_per_tile(
    queries: GroupedRows,
    products: GroupedRows,
    matcher: TopKMatcher,
    seen: DataFrame | None,
    settings: SearchSettings,
) -> DataFrame:
    links = None if seen is None else _filter_pairs_in_group(seen, queries, products)
    return match_in_tiles(queries, products, links, matcher, settings.tile_side)


def _merged(partial_results: DataFrame, k: int) -> DataFrame:
    """Merge each query's partial `matches` arrays into a single top-`k` array."""
    key_cols = partial_results.drop("matches").columns
    matches = partial_results.repartition(*key_cols).select(
        *key_cols, F.explode("matches").alias("match")
    )
    top_matches = top_k(matches, key_cols, [F.desc("match.score"), "match.asin"], k)
    return top_matches.groupBy(*key_cols).agg(
        F.sort_array(F.collect_list(F.struct("rank", "match")))["match"].alias(
            "matches"
        )
    )


def _merge_candidates(results: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Merge each query's `candidates`, if any, into its results and keep the top `k`. The join is null-safe."""
    key_cols = results.drop("matches").columns
    sortable_matches = F.transform(
        F.concat("matches", "challengers"),
        lambda match: F.struct(-match.score, match.asin, match.alias("match")),
    )
    merged_matches = F.coalesce(
        F.slice(F.sort_array(sortable_matches)["match"], 1, k), "matches"
    ).alias("matches")
    key_aliases = {key: f"challenged_{key}" for key in key_cols}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    candidates = candidates.withColumnsRenamed(key_aliases | {"matches": "challengers"})
    return results.join(candidates, join_condition, "left").select(
        *key_cols, merged_matches
    )


def _block_asins(block: pa.Table, products: DataFrame) -> DataFrame:
    return products.sparkSession.createDataFrame(block.select(["asin"]))


def _limit_duplicate_vectors(products: DataFrame, k: int) -> DataFrame:
    """Keep the first `k` products by asin for each distinct vector, since the rest always lose the tie-break."""
    hashed_products = products.withColumn("digest", F.xxhash64("vector"))
    return top_k(hashed_products, ["digest", "vector"], ["asin"], k).select(
        products.columns
    )


def _drop_exhausted_queries(seen: DataFrame, products: DataFrame) -> DataFrame:
    """Remove from `seen` the pairs of queries that have seen every product."""
    key_cols = seen.drop("asin").columns
    num_products = products.count()

    def find_exhausted_queries(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy(*key_cols).count().filter(F.col("count") >= num_products)

    if find_exhausted_queries(seen).isEmpty():
        return seen
    pairs = materialize(
        lookup(
            seen.distinct(),
            products.select("asin"),
            ["asin"],
            spread_by=key_cols,
            keys_like=seen,
        )
    )
    flagged_pairs = lookup(
        pairs, find_exhausted_queries(pairs), key_cols, spread_by=["asin"], how="left"
    )
    return materialize(flagged_pairs.filter(F.col("count").isNull()).drop("count"))


def _filter_pairs_in_group(
    pairs: DataFrame, queries: GroupedRows, products: GroupedRows
) -> DataFrame:
    """Return the distinct `pairs` of these queries whose product is in the query's `group`."""
    key_cols = pairs.drop("asin").columns
    candidates = products.rows.filter(
        F.col("group").isin([group for group, size in queries.sizes.items() if size])
    )
    query_groups = queries.rows.select(*key_cols, "group").distinct()
    grouped_pairs = materialize(
        lookup(
            pairs.distinct(),
            query_groups,
            key_cols,
            spread_by=["asin"],
            keys_like=pairs,
        )
    )
    return lookup(
        grouped_pairs,
        candidates.select("group", "asin"),
        ["group", "asin"],
        spread_by=key_cols,
    )
