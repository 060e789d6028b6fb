"""Recommendations ranked by collaborative filtering model scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.models.model import Model
from shelfrank.operators.catalog import distinct_ids, get_seen_pairs
from shelfrank.operators.requests import LIST_LENGTH
from shelfrank.operators.search import (
    EXACT,
    DotProduct,
    SearchSettings,
    pair_score,
    ranked,
    rerank,
    search,
)
from shelfrank.operators.skew import lookup
from shelfrank.runtime import materialize

SHORTLIST_SIZE = 500


def filter_catalog_items(items: DataFrame, train: DataFrame) -> DataFrame:
    """Filter `items` to products in the catalog. The catalog itself may be passed as `train`."""
    return items.join(distinct_ids(train, "asin"), "asin", "left_semi")


def count_candidates(users: DataFrame, items: DataFrame, train: DataFrame) -> DataFrame:
    """Count each user's seen and candidate rankable products. If a user has seen them all, all are candidates."""
    products = materialize(filter_catalog_items(items.select("asin"), train))
    product_count = products.count()
    seen_pairs = get_seen_pairs(train)
    seen = lookup(
        seen_pairs.distinct(),
        products,
        ["asin"],
        spread_by=["reviewer_id"],
        keys_like=seen_pairs,
    )
    seen_counts = seen.groupBy("reviewer_id").agg(F.count("*").alias("seen_count"))
    unseen_count = product_count - F.col("seen_count")
    return (
        users.join(seen_counts, "reviewer_id", "left")
        .fillna({"seen_count": 0})
        .select(
            "user_id",
            "seen_count",
            F.when(unseen_count > 0, unseen_count)
            .otherwise(product_count)
            .alias("candidate_count"),
            (unseen_count == 0).alias("fallback"),
        )
    )


def recommend_by_model(
    model: Model,
    train: DataFrame,
    k: int = LIST_LENGTH,
    exclude_seen: bool = True,
    settings: SearchSettings = EXACT,
) -> DataFrame:
    """Return the top `k` catalog products for each model user. Products they reviewed in `train` count as seen."""
    seen = get_seen_pairs(train) if exclude_seen else None
    return recommend_unseen(
        model, filter_catalog_items(model.item_vectors(), train), seen, k, settings
    )


def recommend_unseen(
    model: Model,
    products: DataFrame,
    seen: DataFrame | None,
    k: int,
    settings: SearchSettings = EXACT,
    list_lengths: DataFrame | None = None,
) -> DataFrame:
    """Return each user's top `k` of `products`, excluding pairs in `seen` unless the user has seen every product.

    `list_lengths`, one row per `reviewer_id`, restricts the output to those users and sets their `length`, up to `k`.
    """
    users, length = model.user_vectors(), None
    if list_lengths is not None:
        users = users.join(list_lengths, "reviewer_id")
        length = "length"
    return ranked(
        search(
            users,
            products,
            model.scorer,
            k,
            seen=seen,
            repeat_if_all_seen=True,
            length=length,
            settings=settings,
        )
    )


def recommend_in_two_stages(
    retriever: Model,
    reranker: Model,
    train: DataFrame,
    k: int = LIST_LENGTH,
    shortlist_size: int = SHORTLIST_SIZE,
    settings: SearchSettings = EXACT,
) -> DataFrame:
    """Retrieve unseen candidates with `retriever` (scored as `shortlist_score`), then rerank them with `reranker`."""
    users = retriever.user_vectors()
    items = filter_catalog_items(retriever.item_vectors(), train).select(
        "asin", "vector"
    )
    seen = get_seen_pairs(train)
    hits = search(
        users,
        items,
        retriever.scorer,
        shortlist_size,
        seen=seen,
        repeat_if_all_seen=True,
        settings=settings,
    )
    queries = hits.select("reviewer_id", F.col("matches.asin").alias("links")).join(
        reranker.user_vectors().select("reviewer_id", "vector").hint("shuffle_hash"),
        "reviewer_id",
    )
    top_k = ranked(
        rerank(
            queries,
            reranker.item_vectors().select("asin", "vector"),
            reranker.scorer,
            k,
            settings,
        )
    )
    return with_model_score(retriever, top_k, "shortlist_score")


def with_model_score(model: Model, recs: DataFrame, score_col: str) -> DataFrame:
    """Add the model's score for each (`reviewer_id`, `asin`) pair as `score_col`, and the user ID if missing."""
    items = model.item_vectors().select("asin", F.col("vector").alias("item_vector"))
    users = model.user_vectors().drop(*recs.drop("reviewer_id").columns)
    pairs = lookup(materialize(recs), items, ["asin"], spread_by=["reviewer_id"]).join(
        users, "reviewer_id"
    )
    return pairs.withColumn(
        score_col, pair_score(model.scorer, "vector", "item_vector")
    ).drop("vector", "item_vector")


def recommend_by_factors(
    users: DataFrame, items: DataFrame, train: DataFrame, dim: int, k: int = LIST_LENGTH
) -> DataFrame:
    """Return each user's top `k` unreviewed products by dot product of `dim`-dimensional `factors`, with no bias."""
    vector = F.array_prepend("factors", F.lit(0).cast("float")).alias("vector")
    queries = users.select("reviewer_id", vector)
    products = items.select("asin", vector)
    return ranked(
        search(queries, products, DotProduct(dim + 1), k, seen=get_seen_pairs(train))
    )
