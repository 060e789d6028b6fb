"""Validation and windowing of interaction messages, shared by streaming and batch jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.numbers import is_valid_rating

REQUIRED_FIELDS = ("user_id", "item_id", "interaction_type")


def first_missing_field() -> Column:
    """Return the name of the first missing required field, or null if all are present."""
    return F.coalesce(*[F.when(F.col(name).isNull(), name) for name in REQUIRED_FIELDS])


def filter_valid_messages(messages: DataFrame) -> DataFrame:
    """Keep messages that have all required fields. Unknown ids and interaction types are accepted."""
    return messages.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_FIELDS)
    )


def filter_rating_messages(messages: DataFrame) -> DataFrame:
    """Keep valid `rate` messages with a rating of one to five stars."""
    return filter_valid_messages(messages).filter(
        (F.col("interaction_type") == "rate") & is_valid_rating("rating")
    )


def period_number(window_seconds: float) -> Column:
    """Return the index of the tumbling window containing `received_at`, counted from the Unix epoch."""
    received_micros = F.unix_micros("received_at")
    window_micros = F.lit(round(window_seconds * 1_000_000))
    return F.call_function(
        "div", received_micros - F.pmod(received_micros, window_micros), window_micros
    )
