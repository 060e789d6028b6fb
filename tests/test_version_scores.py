"""Tests comparing incremental scoring of model versions with full scoring of each version."""

from pyspark.sql import functions as F

from shelfrank.jobs import evaluate
from shelfrank.jobs.fine_tune import fine_tune_daily
from shelfrank.models.scoring import score_reviews
from shelfrank.models.versions import ModelVersions
from shelfrank.operators.evaluation import (
    count_labels_by_score,
    compute_validation_metrics,
)
from shelfrank.operators.splits import filter_splits
from tests.comparing import assert_same_rows


def test_incremental_scoring_matches_full_scoring_after_rollback(
    spark, awkward_data, tmp_path, monkeypatch
):
    model = awkward_data.model("mf")
    splits = awkward_data.splits
    user_ids = [row.user_id for row in sorted(model.users.collect())[:4]]
    item_id = min(model.items.collect()).item_id
    rows = [
        (message_id, day, user_id)
        for message_id, (day, user_id) in enumerate(zip([0, 1, 2, 1], user_ids))
    ]
    messages = spark.createDataFrame(
        rows, "message_id long, day long, user_id long"
    ).withColumns(
        {
            "received_at": F.timestamp_seconds(F.col("day") * 86_400),
            "item_id": F.lit(item_id).cast("bigint"),
            "interaction_type": F.lit("rate"),
            "rating": F.lit(5.0),
        }
    )
    for delivered_messages in (messages.filter("message_id < 3"), messages):
        fine_tune_daily(delivered_messages, model, str(tmp_path), rate=0.1)
    versions = ModelVersions(spark, f"{tmp_path}/models")
    history = versions.history()
    assert versions.model_since(*history[:2]).users.count() == 1

    monkeypatch.setattr(evaluate, "VERSIONS_PER_PASS", 3)
    metrics = evaluate.evaluate_versions(splits, versions, str(tmp_path))
    for version in history[2:]:
        scored = score_reviews(
            filter_splits(splits, *evaluate.HOLDOUT_SPLITS), versions.model(version)
        )
        expected = compute_validation_metrics(
            count_labels_by_score(scored, ["split"]), ["split"]
        )
        assert_same_rows(
            metrics.filter(F.col("version") == version.number).select(expected.columns),
            expected,
        )
