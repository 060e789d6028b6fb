"""Integer surrogate keys for users and products."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.ordering import with_row_number
from shelfrank.operators.skew import lookup
from shelfrank.runtime import run_concurrently


def find_first_occurrences(reviews: DataFrame, key: str) -> DataFrame:
    """Return each distinct value of `key`, including null, with the `first_row_no` at which it occurs."""
    return reviews.groupBy(key).agg(F.min("row_no").alias("first_row_no"))


def build_index_tables(reviews: DataFrame) -> list[DataFrame]:
    """Assign a dense `user_idx` per `reviewer_id` and `item_idx` per `asin`, in order of first occurrence."""
    return run_concurrently(
        reviews.sparkSession,
        lambda: with_row_number(
            find_first_occurrences(reviews, "reviewer_id"), ["first_row_no"], "user_idx"
        ),
        lambda: with_row_number(
            find_first_occurrences(reviews, "asin"), ["first_row_no"], "item_idx"
        ),
    )


def build_dense_ids(reviews: DataFrame) -> DataFrame:
    """Union the user and item index tables as (`kind`, `idx`, `natural_key`, `first_row_no`)."""
    users, items = build_index_tables(reviews)
    return (
        users.select(F.lit("user"), "user_idx", "reviewer_id", "first_row_no")
        .union(items.select(F.lit("item"), "item_idx", "asin", "first_row_no"))
        .toDF("kind", "idx", "natural_key", "first_row_no")
    )


def join_user_and_item_columns(
    reviews: DataFrame, users: DataFrame, items: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join reviews to `users` on `reviewer_id` and to `items` on `asin`."""
    with_user = lookup(reviews, users, ["reviewer_id"], spread_by=["row_no"], how=how)
    return lookup(
        with_user, items, ["asin"], spread_by=["row_no"], how=how, keys_like=reviews
    )


def synthetic_item_id() -> Column:
    """Derive a synthetic product id from the floored rating and helpful votes. It leaks the label: never train on it."""
    return F.floor("overall") * 1000 + F.pmod("helpful_yes", F.lit(100))


def fallback_item_id() -> Column:
    """Derive a product id for exports without `asin`. Unlike `synthetic_item_id`, it preserves half stars."""
    return F.floor(F.col("overall") * 1000 + F.pmod("helpful_yes", F.lit(100)))


def build_synthetic_ids(reviews: DataFrame) -> DataFrame:
    """Assign synthetic ids to each clean review: a user id from its position, product ids from its rating and votes."""
    items = reviews.select(
        "row_no",
        synthetic_item_id().alias("synthetic_item"),
        fallback_item_id().alias("fallback_item"),
    )
    numbered = with_row_number(items, ["row_no"], "synthetic_user")
    return numbered.select(
        "row_no", "synthetic_user", "synthetic_item", "fallback_item"
    )
