"""Recommendation requests: validation, fallbacks for unknown users and cache hit detection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.interactions import filter_valid_messages
from shelfrank.operators.ordering import with_running_totals
from shelfrank.operators.skew import lookup

METHODS = ("ml", "nlp", "hybrid")
DEFAULT_METHOD = "hybrid"
# Default and maximum number of recommendations per request.
LIST_LENGTH, MAX_LIST_LENGTH = 10, 50
# Maps each policy for users outside the model's id range to the `resolve_users` column holding the fallback id.
FALLBACK_ID_COLUMNS = {
    "popular": "user_id",
    "zero": "zero_user_id",
    "modulo": "modulo_user_id",
}


def validate_requests(requests: DataFrame) -> DataFrame:
    """Fill in defaults, and add a `valid` flag and the `reason` for the first failed validation rule."""
    reason = (
        F.when(F.col("user_id").isNull(), "missing_user")
        .when(~F.col("num_recommendations").between(1, MAX_LIST_LENGTH), "bad_count")
        .when(~F.col("rec_method").isin(*METHODS), "bad_method")
    )
    with_defaults = requests.fillna(
        {"num_recommendations": LIST_LENGTH, "rec_method": DEFAULT_METHOD}
    )
    return with_defaults.withColumns({"valid": reason.isNull(), "reason": reason})


def filter_invalid_requests(validated_requests: DataFrame) -> DataFrame:
    """Return the requests that failed validation, with their `reason`."""
    return validated_requests.filter(~F.col("valid")).drop("valid")


def resolve_users(user_ids: DataFrame, users: DataFrame) -> DataFrame:
    """Flag whether each distinct `user_id` is `known`, and add fallback ids for those above the maximum id."""
    max_user_id = max(users.agg(F.max("user_id")).first()[0] or 0, 0)
    user_id = F.col("user_id")
    is_out_of_range = F.col("user_id") > max_user_id
    modulo_id = user_id % F.try_add(F.lit(max_user_id).cast("bigint"), F.lit(1))
    with_fallbacks = user_ids.withColumns(
        {
            "zero_user_id": F.when(is_out_of_range, 0).otherwise(user_id),
            "modulo_user_id": F.when(is_out_of_range, modulo_id).otherwise(user_id),
        }
    )
    known_users = users.select(
        user_id.alias("modulo_user_id"), F.lit(True).alias("modulo_known")
    )
    joined = lookup(
        with_fallbacks,
        known_users,
        ["modulo_user_id"],
        spread_by=["user_id"],
        how="left",
    ).fillna(False)
    is_known = (F.col("modulo_known") & ~is_out_of_range).alias("known")
    return joined.select(
        "user_id", is_known, "zero_user_id", "modulo_user_id", "modulo_known"
    )


def flag_cache_hits(valid_requests: DataFrame, interactions: DataFrame) -> DataFrame:
    """Add `from_cache`: whether the user made the same request before and has not interacted since.

    Each interaction invalidates the user's cache, so a running count of interactions splits their requests into
    cache epochs (`spell`). Within an epoch, only the first request with a given count and method is a miss.
    """
    columns = [
        "user_id",
        "received_at",
        "request_id",
        "num_recommendations",
        "rec_method",
    ]
    invalidations = (
        filter_valid_messages(interactions).select("user_id", "received_at").distinct()
    )
    events = valid_requests.select(columns).unionByName(
        invalidations, allowMissingColumns=True
    )
    is_invalidation = F.col("request_id").isNull()
    order_by = ["received_at", F.asc_nulls_first("request_id")]
    requests = with_running_totals(
        events, ["user_id"], order_by, {"spell": is_invalidation.cast("int")}
    ).filter(~is_invalidation)
    first_request_id = F.min(F.struct("received_at", "request_id"))["request_id"].alias(
        "request_id"
    )
    first_requests = requests.groupBy(
        "user_id", "spell", "num_recommendations", "rec_method"
    ).agg(first_request_id)
    misses = first_requests.select("request_id", F.lit(False).alias("from_cache"))
    return valid_requests.join(misses, "request_id", "left").fillna(
        {"from_cache": True}
    )


def compute_hourly_hit_rate(flagged_requests: DataFrame) -> DataFrame:
    """Compute requests, cache hits and hit rate per UTC hour and method from the output of `flag_cache_hits`."""
    counts = flagged_requests.groupBy(
        F.window("received_at", "1 hour"), "rec_method"
    ).agg(
        F.count("*").alias("num_requests"), F.count_if("from_cache").alias("num_hits")
    )
    hit_rate = (F.col("num_hits") / F.col("num_requests")).alias("hit_rate")
    return counts.select(
        F.col("window.start").alias("hour"),
        "rec_method",
        "num_requests",
        "num_hits",
        hit_rate,
    )
