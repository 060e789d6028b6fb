"""Tests for evaluation metrics, using cases small enough to verify by hand."""

import math

import pytest

from shelfrank.operators import evaluation
from shelfrank.operators.exploration import compute_histograms


def scored(spark, *rows):
    numbered_rows = [("m", row_no, *row) for row_no, row in enumerate(rows)]
    return spark.createDataFrame(
        numbered_rows, "model string, row_no long, label int, score double"
    )


def test_ties_count_half_in_auc_and_follow_row_order_in_rankings(spark):
    scored_df = scored(spark, (1, 0.9), (0, 0.5), (1, 0.5), (0, 0.1))
    metrics = evaluation.compute_model_metrics(scored_df, ["m"]).first()
    assert (metrics.auc, metrics.mean_ap) == pytest.approx((3.5 / 4, (1 + 2 / 3) / 2))
    assert (metrics.accuracy, metrics.precision, metrics.recall) == (0.75, 1.0, 0.5)
    assert (metrics.precision_at_5, metrics.recall_at_5) == (0.4, 1.0)


def test_auc_and_tpr_are_null_without_positive_labels(spark):
    scored_df = scored(spark, (0, 0.9), (0, 0.2))
    metrics = evaluation.compute_model_metrics(scored_df, ["m"]).first()
    assert (metrics.auc, metrics.recall, metrics.f1, metrics.mean_ap) == (None, 0, 0, 0)
    assert sorted(evaluation.roc_points(scored_df).collect()) == [
        (0, None, 0, None),
        (1, 0.9, 0.5, None),
        (2, 0.2, 1, None),
    ]
    assert {
        row.average_precision for row in evaluation.pr_points(scored_df).collect()
    } == {0}


def test_log_loss_is_clipped_for_confident_wrong_predictions(spark):
    counts_df = evaluation.count_labels_by_score(
        scored(spark, (1, 0.0), (0, 1.0), (1, 1.0), (1, 0.5))
    )
    assert evaluation.compute_validation_metrics(
        counts_df
    ).first().loss == pytest.approx((200 + math.log(2)) / 4)


def test_quartiles_interpolate_between_repeated_scores(spark):
    scored_df = scored(spark, (1, 0.1), (1, 0.1), (1, 0.3), (1, 0.7), (0, 0.4))
    negative_stats, positive_stats = sorted(
        evaluation.score_quantiles(scored_df).collect()
    )
    assert tuple(negative_stats) == (0, 1, 0.4, 0.4, 0.4, 0.4, 0.4)
    assert tuple(positive_stats) == pytest.approx((1, 4, 0.1, 0.1, 0.2, 0.4, 0.7))


def test_histogram_of_constant_column_uses_middle_bin_of_unit_range(spark):
    bins = sorted(
        compute_histograms(
            scored(spark, (1, 0.25), (0, 0.25)), ["score"], bins=4
        ).collect()
    )
    assert [row.num_rows for row in bins] == [0, 0, 2, 0]
    assert (bins[0].bin_low, bins[-1].bin_high) == (-0.25, 0.75)
