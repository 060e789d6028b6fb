"""Product catalog and serving lookups built from the train split."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.ordering import with_running_totals
from shelfrank.operators.skew import lookup
from shelfrank.runtime import materialize

HISTORY_PAGE_SIZE = 1000


def build_product_catalog(train: DataFrame) -> DataFrame:
    """Aggregate rating statistics for each recommendable product."""
    return (
        train.filter(F.col("asin").isNotNull())
        .groupBy("asin")
        .agg(
            F.avg("overall").alias("avg_rating"),
            F.count("*").alias("num_reviews"),
            F.avg("is_positive").alias("positive_ratio"),
        )
    )


def with_catalog_details(
    recommendations: DataFrame, catalog: DataFrame, list_keys: Sequence[str]
) -> DataFrame:
    """Add `avg_rating` and `num_reviews` to lists keyed by `list_keys`, using 0 for products not in the catalog."""
    details = catalog.select("asin", "avg_rating", "num_reviews")
    enriched = lookup(
        materialize(recommendations), details, ["asin"], spread_by=list_keys, how="left"
    )
    return enriched.fillna(0, ["avg_rating", "num_reviews"])


def distinct_ids(df: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null values of `key`."""
    return df.select(key).dropna().distinct()


def get_seen_pairs(train: DataFrame) -> DataFrame:
    """Return the (`reviewer_id`, `asin`) pair of each train review that has both keys."""
    return train.select("reviewer_id", "asin").dropna()


def get_item_details(
    item_ids: DataFrame, items: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Look up catalog statistics for each distinct `item_id`, with a `found` flag for products in the catalog."""
    known_items = items.select("item_id", "asin").join(catalog, "asin", "left")
    return item_ids.join(known_items, "item_id", "left").select(
        "item_id",
        "asin",
        F.col("num_reviews").isNotNull().alias("found"),
        "avg_rating",
        "num_reviews",
        "positive_ratio",
    )


def user_profiles(user_ids: DataFrame, users: DataFrame, train: DataFrame) -> DataFrame:
    """Compute review statistics for each distinct `user_id`, using 0 for users who are unknown or have no reviews."""
    review_stats = train.groupBy("reviewer_id").agg(
        F.count("*").alias("total_reviews"),
        F.avg("overall").alias("avg_rating"),
        F.sum("is_positive").alias("positive_reviews"),
    )
    known_users = users.select("user_id", "reviewer_id").join(
        review_stats, "reviewer_id", "left"
    )
    profiles = user_ids.join(known_users, "user_id", "left").fillna(0)
    return profiles.select(
        "user_id",
        F.col("reviewer_id").isNotNull().alias("known"),
        "total_reviews",
        "avg_rating",
        "positive_reviews",
        (100 * F.col("positive_reviews") / F.greatest("total_reviews", F.lit(1))).alias(
            "engagement_pct"
        ),
    )


def paginate_user_history(
    user_ids: DataFrame,
    users: DataFrame,
    train: DataFrame,
    page_size: int = HISTORY_PAGE_SIZE,
) -> DataFrame:
    """Return each user's reviewed products, oldest first, paginated to bound row size for very active users."""
    requested_users = users.select("user_id", "reviewer_id").join(
        user_ids, "user_id", "left_semi"
    )
    reviews = train.select("row_no", "reviewer_id", "asin").dropna()
    user_reviews = lookup(
        reviews, requested_users, ["reviewer_id"], spread_by=["row_no"]
    ).drop("reviewer_id")
    numbered = with_running_totals(
        user_reviews, ["user_id"], ["row_no"], {"place": F.lit(1)}
    )
    page = F.floor((F.col("place") - 1) / page_size).cast("int")
    return numbered.groupBy("user_id", page.alias("page")).agg(
        F.sort_array(F.collect_list(F.struct("row_no", "asin")))["asin"].alias(
            "reviewed_asins"
        )
    )


def with_full_history(profiles: DataFrame, pages: DataFrame) -> DataFrame:
    """Add `reviewed_asins` as one array per user by concatenating the pre-sorted pages.

    A user's full history must fit in a single row. If it might not, use the pages directly.
    """
    full_history = F.flatten(
        F.sort_array(F.collect_list(F.struct("page", "reviewed_asins")))[
            "reviewed_asins"
        ]
    )
    histories = pages.groupBy("user_id").agg(full_history.alias("reviewed_asins"))
    return profiles.join(histories, "user_id", "left").withColumn(
        "reviewed_asins", F.coalesce("reviewed_asins", F.array().cast("array<string>"))
    )
