"""Tests for online updates against a reference implementation that processes one example at a time."""

from collections import defaultdict
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from shelfrank.jobs.fine_tune import fine_tune_daily
from shelfrank.models import online
from shelfrank.models.ordered_steps import ordered_steps
from shelfrank.models.versions import ModelVersions
from shelfrank.operators.interactions import period_number, filter_rating_messages
from shelfrank.runtime import materialize
from tests.comparing import assert_same_rows, auc


def reference_fine_tune(tables, steps: list[list[dict]]) -> pa.Table:
    """Return the updated weights after one step per message batch, using only each message's first occurrence."""
    (global_layer,) = tables.query(
        "FROM model_layers WHERE layer_name = 'mf.global'"
    ).to_pylist()
    weights = {("global", 0): np.array(global_layer["bias"])}
    for kind in ("user", "item"):
        for row in tables.query(f"FROM {kind}_embeddings").to_pylist():
            weights[kind, row[f"{kind}_id"]] = np.array(
                [row["mf_bias"], *row["mf_vec"]]
            )

    example_counts = defaultdict(int)
    applied_ids = set()
    for messages in steps:
        gradients = defaultdict(list)
        for message in messages:
            user = ("user", message["user_id"])
            item = ("item", message["item_id"])
            rating = message["rating"] or 0
            is_valid = (
                message["interaction_type"] == "rate"
                and 1 <= rating <= 5
                and {user, item} <= set(weights)
            )
            if is_valid and message["message_id"] not in applied_ids:
                applied_ids.add(message["message_id"])
                logit = (
                    weights[user][1:] @ weights[item][1:]
                    + weights[user][0]
                    + weights[item][0]
                )
                error = 1 / (1 + np.exp(min(-logit - weights["global", 0][0], 700))) - (
                    rating >= 4
                )
                gradients[user].append(error * np.append(1, weights[item][1:]))
                gradients[item].append(error * np.append(1, weights[user][1:]))
                gradients["global", 0].append([error])
        for key, rows in gradients.items():
            mean_gradient = np.mean(rows, axis=0)
            weights[key] = weights[key] - 0.0001 * mean_gradient / (
                np.abs(mean_gradient) + 1e-8
            )
            example_counts[key] += len(rows)
    rows = [
        (*key, count, weights[key][0], list(weights[key][1:]))
        for key, count in example_counts.items()
    ]
    return pa.table(list(zip(*rows)), ["kind", "id", "num_examples", "bias", "vec"])


def group_by_day(tables) -> list[list[dict]]:
    messages = tables.query("FROM interactions ORDER BY received_at").to_pylist()
    return [
        list(group)
        for _, group in groupby(messages, lambda message: message["received_at"].date())
    ]


def group_by_second(messages: pa.Table) -> list[list[dict]]:
    ordered = messages.sort_by("received_at").to_pylist()
    return [
        list(group)
        for _, group in groupby(
            ordered, lambda message: message["received_at"].replace(microsecond=0)
        )
    ]


def reference_scores(
    tables, updated_weights: pa.Table, pairs: pd.DataFrame
) -> np.ndarray:
    """Score user-item pairs with the stored matrix factorization model after applying `updated_weights`."""
    weights = {
        ("global", 0): tables.query("FROM model_layers WHERE layer_name = 'mf.global'")[
            "bias"
        ][0].as_py()
    }
    for kind in ("user", "item"):
        for row in tables.query(f"FROM {kind}_embeddings").to_pylist():
            weights[kind, row[f"{kind}_id"]] = [row["mf_bias"], *row["mf_vec"]]
    weights |= {
        (row["kind"], row["id"]): [row["bias"], *row["vec"]]
        for row in updated_weights.to_pylist()
    }
    users, items = (
        np.array([weights[kind, key] for key in pairs[f"{kind}_id"]])
        for kind in ("user", "item")
    )
    logits = (
        np.vecdot(users[:, 1:], items[:, 1:])
        + users[:, 0]
        + items[:, 0]
        + weights["global", 0]
    )
    return np.round(1 / (1 + np.exp(-logits)), 9)


def test_resuming_mid_day_and_after_late_ratings_matches_single_run(
    spark, awkward, awkward_data, tmp_path
):
    interactions_df = awkward_data.table("interactions")
    model = awkward_data.model("mf")
    days = group_by_day(awkward)
    mid_day_cutoff = days[1][len(days[1]) // 2]["received_at"]
    second_day_start = days[1][0]["received_at"]
    is_late = (F.col("received_at") < second_day_start) & (F.col("message_id") % 2 == 0)
    for is_delivered in (
        ~is_late & (F.col("received_at") < mid_day_cutoff),
        ~is_late,
        F.lit(True),
    ):
        weights = fine_tune_daily(
            interactions_df.where(is_delivered), model, str(tmp_path)
        )
    assert_same_rows(
        online.get_updated_weights(weights), reference_fine_tune(awkward, days)
    )
    history = ModelVersions(spark, f"{tmp_path}/models").history()
    assert [version.number for version in history] == list(range(len(days) + 1))

    files_before_replay = sorted(tmp_path.rglob("*.parquet"))
    fine_tune_daily(
        interactions_df.union(interactions_df).where(
            F.col("received_at") >= second_day_start
        ),
        model,
        str(tmp_path),
    )
    assert sorted(tmp_path.rglob("*.parquet")) == files_before_replay


def test_ordered_steps_match_reference_with_small_batches_and_no_broadcast(
    awkward, awkward_data, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    ratings_df = filter_rating_messages(awkward_data.table("interactions")).distinct()
    model = awkward_data.model("mf")
    pairs_df = materialize(
        online.count_examples(ratings_df, period_number(86_400).alias("step"))
    )
    weights = ordered_steps(
        materialize(online.initial_weights(model)), pairs_df, model.shape.width
    )
    assert_same_rows(
        online.get_updated_weights(weights),
        reference_fine_tune(awkward, group_by_day(awkward)),
    )


def test_ordered_steps_propagate_weights_across_spans_and_large_steps(
    awkward, awkward_data, monkeypatch
):
    model = awkward_data.model("mf")
    examples = (
        filter_rating_messages(awkward_data.table("interactions"))
        .distinct()
        .orderBy("message_id")
        .toArrow()
        .to_pylist()
    )
    steps = [
        examples[:2],
        examples[2:4],
        examples[4:6],
        examples[6:-4],
        examples[-4:-2],
        examples[-2:],
    ]
    rows = [
        (i, row["user_id"], row["item_id"], row["rating"])
        for i, step in enumerate(steps)
        for row in step
    ]
    ratings_df = awkward_data.spark.createDataFrame(
        rows, "step long, user_id long, item_id long, rating double"
    )
    for name, value in {
        "SPAN_PAIRS": 4,
        "BUCKET_PAIRS": 2,
        "LARGE_STEP_PAIRS": 3,
    }.items():
        monkeypatch.setattr(f"shelfrank.models.ordered_steps.{name}", value)
    pairs_df = materialize(online.count_examples(ratings_df, "step"))
    weights = ordered_steps(
        materialize(online.initial_weights(model)), pairs_df, model.shape.width
    )
    assert_same_rows(
        online.get_updated_weights(weights), reference_fine_tune(awkward, steps)
    )


def test_online_updates_reject_non_mf_model(awkward_data):
    with pytest.raises(ValueError, match="Only the factor model"):
        online.initial_weights(awkward_data.model("ncf"))
