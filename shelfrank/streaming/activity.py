"""Streaming user activity metrics. Each valid message is counted exactly once, no matter how late it arrives."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.operators.interactions import filter_valid_messages
from shelfrank.runtime import materialize
from shelfrank.sources.versioned import VersionedTable
from shelfrank.streaming.messages import (
    deduplicate_stream,
    upsert_aggregates,
    deduplicate_messages,
    run_foreach_batch,
)

WINDOW, SLIDE = "1 hour", "15 minutes"
SESSION_GAP_MINUTES = 30
# Maps each per-type session count column to the interaction type it counts.
TYPE_COUNT_COLUMNS = {"num_views": "view", "num_clicks": "click", "num_rates": "rate"}
SESSION_COUNT_COLUMNS = ("num_interactions", *TYPE_COUNT_COLUMNS)
SESSIONS_SCHEMA = (
    "user_id bigint, session_start timestamp, session_end timestamp, "
    + ", ".join(f"{name} bigint" for name in SESSION_COUNT_COLUMNS)
)


def count_interactions(
    messages: DataFrame, output_dir: str, every: str | None = None
) -> DataFrame:
    """Count messages per interaction type and add the total across all types."""
    counts = (
        deduplicate_messages(filter_valid_messages(messages), "interaction_type")
        .groupBy("interaction_type")
        .agg(_interaction_count())
    )
    table = upsert_aggregates(counts, ["interaction_type"], output_dir, every)
    return table.withColumn(
        "interactions_logged", table.agg(F.sum("num_interactions")).scalar()
    )


def track_active_users(
    messages: DataFrame, output_dir: str, every: str | None = None
) -> DataFrame:
    """Track users with stale recommendations: their interaction count, first and last timestamps, and last item."""
    latest = F.max(F.struct("received_at", "message_id", "item_id"))
    by_user = deduplicate_messages(
        filter_valid_messages(messages), "user_id", "item_id"
    ).groupBy("user_id")
    active_users = by_user.agg(
        _interaction_count(),
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
        latest["item_id"].alias("last_item_id"),
    )
    return upsert_aggregates(active_users, ["user_id"], output_dir, every)


def tumbling_activity(
    messages: DataFrame, output_dir: str, every: str | None = None
) -> DataFrame:
    """Count messages and exact distinct users per hourly tumbling window and interaction type.

    Structured Streaming does not support exact distinct counts, so each message is exploded into two rows, one
    with its message ID and one with its user ID. Deduplicating and counting these per window gives both metrics.
    """
    id_structs = F.array(
        F.struct(F.lit(False).alias("is_user"), F.col("message_id").alias("id")),
        F.struct(F.lit(True).alias("is_user"), F.col("user_id").alias("id")),
    )
    exploded = filter_valid_messages(messages).select(
        F.window("received_at", WINDOW), "interaction_type", F.inline(id_structs)
    )
    by_window = deduplicate_stream(exploded, exploded.columns).groupBy(
        "window", "interaction_type"
    )
    counts = by_window.agg(
        F.count_if(~F.col("is_user")).alias("num_interactions"),
        F.count_if("is_user").alias("num_users"),
    )
    return upsert_aggregates(
        _with_window_bounds(counts),
        ["window_start", "interaction_type"],
        output_dir,
        every,
    )


def track_sliding_window_activity(
    messages: DataFrame, output_dir: str, every: str | None = None
) -> DataFrame:
    """Count messages per interaction type over a one-hour window that slides every 15 minutes."""
    deduplicated = deduplicate_messages(
        filter_valid_messages(messages), "interaction_type"
    )
    counts = deduplicated.groupBy(
        F.window("received_at", WINDOW, SLIDE), "interaction_type"
    ).agg(_interaction_count())
    return upsert_aggregates(
        _with_window_bounds(counts),
        ["window_start", "interaction_type"],
        output_dir,
        every,
    )


def track_sessions(
    messages: DataFrame,
    output_dir: str,
    every: str | None = None,
    gap_minutes: int = SESSION_GAP_MINUTES,
) -> DataFrame:
    """Sessionize each user's messages, starting a new session after more than `gap_minutes` of inactivity.

    Each batch is pre-aggregated to one fragment per user and `gap_minutes` window, so even the most active user
    contributes only a few rows. Fragments are merged with the user's stored sessions, so a late message can
    merge two sessions. Only changed sessions are written, plus a tombstone for each one merged into another.
    """
    table = VersionedTable(
        messages.sparkSession,
        f"{output_dir}/table",
        SESSIONS_SCHEMA,
        ["user_id", "session_start"],
    )
    is_current = F.col("num_interactions").isNotNull()

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        windowed = batch.groupBy(
            "user_id", F.window("received_at", f"{gap_minutes} minutes")
        ).agg(
            F.min("received_at").alias("session_start"),
            F.max("received_at").alias("session_end"),
            _interaction_count(),
            *[
                F.count_if(F.col("interaction_type") == interaction_type).alias(name)
                for name, interaction_type in TYPE_COUNT_COLUMNS.items()
            ],
        )
        fragments = materialize(windowed.drop("window"))
        stored = table.read(
            before=batch_id, matching=fragments.select("user_id")
        ).filter(is_current)
        sessions = merge_session_fragments(fragments.unionByName(stored), gap_minutes)
        tombstones = stored.select(table.keys).join(sessions, table.keys, "left_anti")
        changed = sessions.join(stored, sessions.columns, "left_anti")
        table.upsert(
            batch_id, changed.unionByName(tombstones, allowMissingColumns=True)
        )

    run_foreach_batch(
        deduplicate_messages(
            filter_valid_messages(messages), "user_id", "interaction_type"
        ),
        merge_batch,
        output_dir,
        every,
    )
    return table.read().filter(is_current)


def merge_session_fragments(fragments: DataFrame, gap_minutes: int) -> DataFrame:
    """Merge each user's session fragments that overlap or are at most `gap_minutes` apart."""
    user_window = Window.partitionBy("user_id").orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    after_gap = (
        F.unix_micros("session_start") - F.unix_micros(max_previous_end)
        > gap_minutes * 60_000_000
    )
    return (
        fragments.withColumn("after_gap", after_gap)
        .withColumn("session", F.count_if("after_gap").over(user_window))
        .groupBy("user_id", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *[F.sum(name).alias(name) for name in SESSION_COUNT_COLUMNS],
        )
        .drop("session")
    )


def _interaction_count() -> Column:
    return F.count("*").alias("num_interactions")


def _with_window_bounds(counts: DataFrame) -> DataFrame:
    bounds = [
        F.col(f"window.{bound}").alias(f"window_{bound}") for bound in ("start", "end")
    ]
    return counts.select(*bounds, *counts.drop("window").columns)
