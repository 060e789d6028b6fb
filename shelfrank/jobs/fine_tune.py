"""Jobs that fine-tune stored models on logged ratings, in a single gradient step or incrementally by day."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.models import online
from shelfrank.models.model import Model, save_model
from shelfrank.models.online_networks import train_network_step
from shelfrank.models.versions import ModelVersions, Version
from shelfrank.operators.interactions import period_number, filter_rating_messages
from shelfrank.runtime import unique_temp_path, create_local_table, materialize
from shelfrank.sources.files import write_report, write_table

SECONDS_PER_DAY = 86_400


def fine_tune_once(
    interactions_df: DataFrame,
    model: Model,
    output_dir: str,
    rate: float = online.LEARNING_RATE,
) -> DataFrame:
    """Apply one gradient step on all ratings to the factor model, checkpoint it to `models` and return the weights."""
    examples_df = materialize(online.count_examples(_distinct_ratings(interactions_df)))
    weights_df = materialize(
        online.gradient_step(
            online.initial_weights(model), examples_df, model.shape.width, rate
        )
    )
    save_model(online.weights_to_model(weights_df), f"{output_dir}/models")
    return weights_df


def fine_tune_all_layers(
    interactions_df: DataFrame,
    model: Model,
    output_dir: str,
    rate: float = online.LEARNING_RATE,
) -> DataFrame:
    """Apply one gradient step on all logged ratings to a model of any architecture and return the updated parameters.

    The new version is checkpointed to `models`, and the step's mean loss is written to `fine_tuning/<name>`.
    """
    name = model.shape.name
    examples_df = materialize(online.count_examples(_distinct_ratings(interactions_df)))
    result = train_network_step(model, examples_df, rate)
    save_model(result.model, f"{output_dir}/models")
    rows = [(name, result.num_examples, result.loss)]
    summary_df = create_local_table(
        examples_df.sparkSession, rows, "model string, num_examples bigint, loss double"
    )
    write_report(summary_df, f"{output_dir}/fine_tuning/{name}")
    return result.changes.select(F.lit(name).alias("model"), "*")


def fine_tune_daily(
    interactions_df: DataFrame,
    model: Model,
    output_dir: str,
    rate: float = online.LEARNING_RATE,
) -> DataFrame:
    """Apply one gradient step to the factor model per UTC day with ratings and return the final weights.

    Each day is saved as a version in `models`, with its example count and checksum. A rerun keeps earlier versions and
    reprocesses from the first new or changed day (e.g. after a late-arriving rating), so it matches a single full run.
    """
    versions = ModelVersions.starting_from(model, f"{output_dir}/models")
    counts_df = online.count_examples(
        _distinct_ratings(interactions_df), period_number(SECONDS_PER_DAY).alias("day")
    )
    matched_df = online.join_embeddings(
        materialize(counts_df), online.embeddings_to_weights(model)
    ).select(counts_df.columns)
    temp_path = unique_temp_path(interactions_df.sparkSession, "daily-examples")
    examples_df = write_table(
        matched_df.hint("rebalance", "day"), temp_path, partition_by="day"
    )
    daily_stats = sorted(
        examples_df.groupBy("day")
        .agg(F.sum("examples"), F.bit_xor(F.xxhash64(*examples_df.columns)))
        .collect()
    )

    history = versions.history()
    applied_stats = {
        (version.day, version.examples, version.checksum) for version in history
    }
    if changed_days := [
        row.day for row in daily_stats if tuple(row) not in applied_stats
    ]:
        retained_versions = [
            version
            for version in history
            if version.day is None or version.day < changed_days[0]
        ]
        first_storage_id = versions.continue_from(retained_versions[-1])
        step_fn = partial(online.gradient_step, width=model.shape.width, rate=rate)
        for index, row in enumerate(
            row for row in daily_stats if row.day >= changed_days[0]
        ):
            version = Version(
                len(retained_versions) + index, first_storage_id + index, *row
            )
            versions.add(version, examples_df.filter(F.col("day") == row.day), step_fn)
    return versions.weights()


def _distinct_ratings(interactions_df: DataFrame) -> DataFrame:
    return (
        filter_rating_messages(interactions_df)
        .select("message_id", "received_at", "user_id", "item_id", "rating")
        .distinct()
    )
