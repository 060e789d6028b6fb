"""Format stored conversations as training text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.chat.layouts import (
    LAYOUTS,
    Layout,
    normalize_turns,
    fingerprint,
    detect_layout,
)
from shelfrank.llm.chat.template import Template
from shelfrank.llm.frames import broadcast_if_small
from shelfrank.operators.ordering import with_running_totals
from shelfrank.runtime import materialize

ADDED_COLUMNS = ("fingerprint", "layout", "formatted", "loss_spans")


def gather_turns(turns_df: DataFrame, max_turns_per_part: int = 4096) -> DataFrame:
    """Aggregate one-row-per-turn data into `messages` (`role` and `content`) per `conv_id`, ordered by `turn`.

    Each conversation is split into `n_parts` rows of at most `max_turns_per_part` turns, with a zero-based `part`
    index, so no task holds all of a very long conversation. Null roles and texts become empty strings. Null `turn`
    values sort last, ties are broken by role and then text, and duplicate rows are kept. Rows with a null `conv_id`
    form one conversation. Other columns are ignored, and empty input returns no rows.
    """
    if max_turns_per_part < 1:
        raise ValueError("A part needs at least one turn")
    message = F.struct(
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("content"),
    )
    sortable_turn = F.struct(
        F.col("turn").isNull().alias("is_last"), "turn", message.alias("message")
    )
    rows = turns_df.select(
        F.struct("conv_id").alias("chat"), sortable_turn.alias("placed")
    )
    long_chats = broadcast_if_small(
        materialize(
            rows.groupBy("chat").count().filter(F.col("count") > max_turns_per_part)
        )
    )

    def collect_messages(turns: DataFrame, part: Column, n_parts: Column) -> DataFrame:
        keyed = turns.select(
            "chat.conv_id", part.alias("part"), n_parts.alias("n_parts"), "placed"
        )
        messages = F.sort_array(F.collect_list("placed"))["message"]
        return keyed.groupBy("conv_id", "part", "n_parts").agg(
            messages.alias("messages")
        )

    numbered = with_running_totals(
        rows.join(long_chats, "chat", "left_semi"),
        ["chat"],
        ["placed"],
        {"place": F.lit(1)},
    )
    long_chat_parts = collect_messages(
        numbered,
        F.ceil(F.col("place") / max_turns_per_part) - 1,
        F.ceil(F.col("place_total") / max_turns_per_part),
    )
    return collect_messages(
        rows.join(long_chats, "chat", "left_anti"), F.lit(0), F.lit(1)
    ).union(long_chat_parts)


def format_chats(
    records: DataFrame,
    column: str = "record",
    *,
    layouts: Sequence[Layout] = LAYOUTS,
    template: Template = Template(),
    trained_role: str = "assistant",
) -> DataFrame:
    """Format the JSON conversation in `column` using whichever of `layouts` it matches. Requires no shuffle.

    Adds or replaces the columns `fingerprint`, `layout`, `formatted` (the rendered text) and `loss_spans` (the spans
    of `trained_role` text). All rows are kept, including duplicates, and text is never truncated.
    Null records, invalid JSON and unknown layouts produce nulls; count those rows by fingerprint to see which layout
    to add next. A conversation with no turns renders as just the template's `begin` token.
    """
    parsed = records.select(
        F.struct("*").alias("row"), F.try_parse_json(column).alias("record")
    )
    with_fingerprint = parsed.withColumn(
        "fingerprint", fingerprint(F.col("record"), layouts)
    )
    with_layout = with_fingerprint.withColumn(
        "layout", detect_layout(F.col("fingerprint"), layouts)
    )
    with_segments = with_layout.withColumn(
        "pieces",
        template.pieces(normalize_turns(F.col("record"), F.col("layout"), layouts)),
    )
    return with_segments.select(
        *[
            F.col("row")[name].alias(name)
            for name in records.drop(*ADDED_COLUMNS).columns
        ],
        "fingerprint",
        "layout",
        template.render(F.col("pieces")).alias("formatted"),
        template.loss_spans(F.col("pieces"), trained_role).alias("loss_spans"),
    )
