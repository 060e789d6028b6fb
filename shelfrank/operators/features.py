"""Feature engineering for reviews, users and products."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.numbers import (
    MAX_STARS,
    MIN_STARS,
    count_distinct_with_null,
    is_liked,
)
from shelfrank.operators.ids import join_user_and_item_columns
from shelfrank.operators.ordering import with_row_number
from shelfrank.runtime import run_concurrently

FEATURE_COLUMNS = (
    "is_positive",
    "rating_normalized",
    "review_length",
    "review_word_count",
    "summary_length",
    "helpfulness_ratio",
    "recency_score",
    "is_recent",
    "engagement_score",
)

# A review counts as recent for 30 days. Reviews from an export without dates get a recency score of 0.5.
RECENT_DAYS = 30
DEFAULT_RECENCY_SCORE = 0.5
# Weight of each component of the engagement score.
ENGAGEMENT_WEIGHTS = {
    "rating_normalized": 0.5,
    "helpfulness_ratio": 0.3,
    "recency_score": 0.2,
}


def rating_normalized() -> Column:
    """Return the star rating min-max scaled to [0, 1]."""
    return (F.col("overall") - MIN_STARS) / (MAX_STARS - MIN_STARS)


def with_rating_features(reviews: DataFrame) -> DataFrame:
    """Add the features derived from the ratings and vote counts of valid reviews."""
    helpfulness = F.when(
        F.col("total_vote") > 0, F.try_divide("helpful_yes", "total_vote")
    )
    return reviews.withColumns(
        {
            "is_positive": is_liked("overall"),
            "rating_normalized": rating_normalized(),
            "helpfulness_ratio": helpfulness.otherwise(0.0),
        }
    )


def with_review_features(reviews: DataFrame, dated: Column | None = None) -> DataFrame:
    """Add all row-level features to valid reviews. `dated` is false for rows whose export has no `day_diff` values."""
    recency = F.try_divide(F.lit(1.0), 1 + F.col("day_diff") / RECENT_DAYS)
    features = with_rating_features(reviews).withColumns(
        {
            "recency_score": (
                recency
                if dated is None
                else F.when(dated, recency).otherwise(DEFAULT_RECENCY_SCORE)
            ),
            "is_recent": F.when(F.col("day_diff") <= RECENT_DAYS, 1).otherwise(0),
        }
    )
    engagement = sum(
        weight * F.col(name) for name, weight in ENGAGEMENT_WEIGHTS.items()
    )
    return features.withColumn("engagement_score", engagement)


def user_features(features: DataFrame) -> DataFrame:
    """Aggregate rating, activity and review length features per `reviewer_id`, and assign a dense index."""
    return _aggregate_with_index(
        features,
        "reviewer_id",
        "user_idx",
        *_rating_aggregates(),
        F.count("*").alias("total_reviews"),
        F.avg("is_positive").alias("positive_ratio"),
        count_distinct_with_null("asin").alias("unique_items"),
        F.sum("helpful_yes").alias("total_helpful_votes"),
        F.avg("review_word_count").alias("avg_review_length"),
    )


def item_features(features: DataFrame) -> DataFrame:
    """Aggregate rating, popularity and helpfulness features per `asin`, and assign a dense index."""
    return _aggregate_with_index(
        features,
        "asin",
        "item_idx",
        *_rating_aggregates(),
        F.count("*").alias("review_count"),
        count_distinct_with_null("reviewer_id").alias("unique_users"),
        F.avg("is_positive").alias("positive_ratio"),
        F.sum("helpful_yes").alias("total_helpful"),
        F.avg("helpfulness_ratio").alias("avg_helpfulness"),
    )


def build_training_examples(
    splits: DataFrame, fit_splits: tuple[str, ...] = ("train",)
) -> DataFrame:
    """Build model input rows, computing user and product aggregates on `fit_splits` only to avoid label leakage."""
    in_fit_split = F.col("split").isin(*fit_splits)

    def aggregate_by(key: str, prefix: str) -> DataFrame:
        return _aggregate_with_index(
            splits,
            key,
            f"{prefix}_idx",
            F.count_if(in_fit_split).alias(f"{prefix}_reviews"),
            F.avg(F.when(in_fit_split, F.col("overall"))).alias(f"{prefix}_avg_rating"),
            F.avg(F.when(in_fit_split, F.col("is_positive"))).alias(
                f"{prefix}_positive_ratio"
            ),
        )

    users, items = run_concurrently(
        splits.sparkSession,
        lambda: aggregate_by("reviewer_id", "user"),
        lambda: aggregate_by("asin", "item"),
    )
    return join_user_and_item_columns(splits, users, items).select(
        "row_no",
        "split",
        "user_idx",
        "item_idx",
        F.col("is_positive").alias("label"),
        rating_normalized().alias("rating_normalized"),
        *users.drop("user_idx", "reviewer_id").columns,
        *items.drop("item_idx", "asin").columns,
    )


def _rating_aggregates() -> list[Column]:
    rating_std = F.coalesce(F.stddev_samp("overall"), F.lit(0.0))
    return [F.avg("overall").alias("avg_rating"), rating_std.alias("rating_std")]


def _aggregate_with_index(
    reviews: DataFrame, key: str, index_col: str, *aggregates: Column
) -> DataFrame:
    """Aggregate by `key` and, in the same pass, index the keys in order of first occurrence."""
    aggregated = reviews.groupBy(key).agg(
        *aggregates, F.min("row_no").alias("first_row_no")
    )
    return with_row_number(aggregated, ["first_row_no"], index_col).select(
        index_col, *aggregated.drop("first_row_no").columns
    )
