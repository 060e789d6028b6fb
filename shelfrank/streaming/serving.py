"""Incremental updates to the serving tables and model from user interactions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.numbers import is_liked
from shelfrank.models import online
from shelfrank.models.model import Model
from shelfrank.models.ordered_steps import ordered_steps
from shelfrank.models.versions import ModelVersions, Version
from shelfrank.operators.catalog import get_seen_pairs
from shelfrank.operators.interactions import (
    filter_valid_messages,
    period_number,
    filter_rating_messages,
)
from shelfrank.operators.ordering import top_k
from shelfrank.operators.requests import LIST_LENGTH
from shelfrank.operators.skew import lookup
from shelfrank.recommenders.by_model import recommend_unseen, filter_catalog_items
from shelfrank.runtime import run_concurrently, materialize
from shelfrank.sources.files import read_or_build_table
from shelfrank.sources.versioned import VersionedTable
from shelfrank.streaming.messages import deduplicate_messages, run_foreach_batch

RECOMMENDATIONS_SCHEMA = (
    "user_id bigint, rank int, asin string, score double, last_interaction_at timestamp"
)
SEEN_ITEMS_SCHEMA = "reviewer_id string, asin string"
CATALOG_SCHEMA = (
    "asin string, avg_rating double, num_reviews bigint, positive_ratio double, live_ratings bigint, "
    "stars double, likes bigint"
)
SUM_COLUMNS = ("num_reviews", "live_ratings", "stars", "likes")
LIVE_RATINGS_SCHEMA = "user_id bigint, item_id bigint, received_at timestamp, message_id bigint, rating double"
STEP_SECONDS = 1


def refresh_recommendations(
    messages: DataFrame,
    model: Model,
    train: DataFrame,
    output_dir: str,
    every: str | None = None,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Store recommendations for all users, then refresh them for active users, excluding rated products.

    The job only computes set unions and maxima, so duplicate messages need no deduplication state. Candidate
    products and each user's seen items are also persisted, so batches never rescan the training split.
    """
    spark = messages.sparkSession
    recommendations = VersionedTable(
        spark, f"{output_dir}/table", RECOMMENDATIONS_SCHEMA, ["user_id"]
    )
    seen = VersionedTable(
        spark, f"{output_dir}/seen", SEEN_ITEMS_SCHEMA, ["reviewer_id", "asin"]
    )
    users = model.users.select("user_id", "reviewer_id")
    items = model.items.select("item_id", "asin")
    recommendation_columns = ["user_id", "rank", "asin", "score"]
    null_timestamp = F.lit(None).cast("timestamp").alias("last_interaction_at")
    products = read_or_build_table(
        spark,
        f"{output_dir}/products",
        lambda: filter_catalog_items(model.item_vectors(), train),
    )
    seen.start_with(lambda: get_seen_pairs(train).distinct())
    recommendations.start_with(
        lambda: recommend_unseen(model, products, seen.read(), k).select(
            *recommendation_columns, null_timestamp
        )
    )

    def refresh_batch(batch: DataFrame, batch_id: int) -> None:
        def get_active_users() -> DataFrame:
            activity = (
                batch.groupBy("user_id")
                .agg(F.max("received_at").alias("acted_at"))
                .join(users, "user_id")
            )
            stored = recommendations.read(
                before=batch_id, matching=batch.select("user_id")
            ).filter(F.col("rank") == 1)
            latest = F.greatest("acted_at", "last_interaction_at").alias(
                "last_interaction_at"
            )
            return materialize(
                activity.join(stored, "user_id", "left").select(
                    "user_id", "reviewer_id", latest
                )
            )

        def upsert_seen_items() -> None:
            pairs = (
                batch.filter(F.col("interaction_type") == "rate")
                .select("user_id", "item_id")
                .distinct()
            )
            with_user = lookup(pairs, users, ["user_id"], spread_by=["item_id"])
            matched_pairs = lookup(
                with_user, items, ["item_id"], spread_by=["user_id"], keys_like=pairs
            )
            seen.upsert(batch_id, matched_pairs.select("reviewer_id", "asin"))

        active_users, _ = run_concurrently(spark, get_active_users, upsert_seen_items)
        active_user_model = model.for_users(active_users.select("user_id"))
        seen_pairs = seen.read_unmerged(
            before=batch_id + 1, matching=active_users.select("reviewer_id")
        )
        refreshed = recommend_unseen(active_user_model, products, seen_pairs, k)
        recommendations.upsert(
            batch_id,
            refreshed.select(recommendation_columns).join(
                active_users.drop("reviewer_id"), "user_id"
            ),
        )

    run_foreach_batch(filter_valid_messages(messages), refresh_batch, output_dir, every)
    return recommendations.read()


def merge_live_ratings(
    messages: DataFrame,
    items: DataFrame,
    catalog: DataFrame,
    output_dir: str,
    every: str | None = None,
) -> DataFrame:
    """Store the catalog, then merge in live ratings, counting only the latest rating per user and product.

    The table also stores running sums. Each batch subtracts superseded ratings and adds the new ones, so its
    cost does not depend on how many ratings a product already has.
    """
    spark = messages.sparkSession
    rating_keys = ["user_id", "item_id"]
    products = VersionedTable(spark, f"{output_dir}/table", CATALOG_SCHEMA, ["asin"])
    live_ratings = VersionedTable(
        spark, f"{output_dir}/live_ratings", LIVE_RATINGS_SCHEMA, rating_keys
    )
    products.start_with(lambda: _with_averages(_catalog_to_sums(catalog)))

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        previous = materialize(
            live_ratings.read(before=batch_id, matching=batch.select(rating_keys))
        )
        candidates = batch.select(previous.columns).union(previous)
        latest = materialize(
            top_k(
                candidates,
                rating_keys,
                [F.desc("received_at"), F.desc("message_id")],
                1,
            ).drop("rank")
        )
        live_ratings.upsert(batch_id, latest)

        item_deltas = _aggregate_sums(
            _ratings_to_sums(latest, sign=1).union(_ratings_to_sums(previous, sign=-1)),
            "item_id",
        )
        deltas = materialize(
            item_deltas.join(items, "item_id").select("asin", *SUM_COLUMNS)
        )
        stored = products.read(before=batch_id, matching=deltas.select("asin")).select(
            deltas.columns
        )
        products.upsert(
            batch_id, _with_averages(_aggregate_sums(stored.union(deltas), "asin"))
        )

    run_foreach_batch(filter_rating_messages(messages), merge_batch, output_dir, every)
    return products.read().drop("stars", "likes")


def fine_tune_continuously(
    messages: DataFrame,
    model: Model,
    output_dir: str,
    every: str | None = None,
    step_seconds: float = STEP_SECONDS,
    rate: float = online.LEARNING_RATE,
) -> DataFrame:
    """Fine-tune on new ratings in time order, with one gradient step per non-empty `step_seconds` interval.

    In-order batches give the same weights as long as batch boundaries fall between steps. A late rating is
    applied in the batch it arrives in. Each batch saves a model version in `models` for other jobs to load,
    and a replayed batch starts from the previous version. Returns the weights.
    """
    versions = ModelVersions.starting_from(model, f"{output_dir}/models")
    update = partial(ordered_steps, width=model.shape.width, rate=rate)

    def train_on_batch(batch: DataFrame, batch_id: int) -> None:
        pairs = materialize(
            online.count_examples(batch, period_number(step_seconds).alias("step"))
        )
        versions.add(Version(number=batch_id + 1, stored_as=batch_id), pairs, update)

    run_foreach_batch(
        deduplicate_messages(
            filter_rating_messages(messages), "user_id", "item_id", "rating"
        ),
        train_on_batch,
        output_dir,
        every,
    )
    return versions.weights()


def _catalog_to_sums(catalog: DataFrame) -> DataFrame:
    count = F.col("num_reviews")
    likes = F.round(count * F.col("positive_ratio")).cast("bigint")
    totals = (count, F.lit(0).cast("bigint"), count * F.col("avg_rating"), likes)
    return catalog.select("asin", *totals).toDF("asin", *SUM_COLUMNS)


def _ratings_to_sums(ratings: DataFrame, sign: int) -> DataFrame:
    deltas = (
        F.lit(sign),
        F.lit(sign),
        sign * F.col("rating"),
        sign * is_liked("rating"),
    )
    return ratings.select("item_id", *deltas).toDF("item_id", *SUM_COLUMNS)


def _aggregate_sums(sums: DataFrame, key: str) -> DataFrame:
    return sums.groupBy(key).agg(*[F.sum(name).alias(name) for name in SUM_COLUMNS])


def _with_averages(sums: DataFrame) -> DataFrame:
    count = F.col("num_reviews")
    return sums.withColumns(
        {"avg_rating": F.col("stars") / count, "positive_ratio": F.col("likes") / count}
    )
