"""Evaluation jobs: score the test split with trained models and write their metrics."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.models.model import Model
from shelfrank.models.scoring import count_scores_by_version, score_reviews
from shelfrank.models.versions import ModelVersions
from shelfrank.operators.evaluation import (
    METRIC_TITLES,
    classification_report,
    confusion_matrix,
    compute_model_metrics,
    pr_points,
    roc_points,
    score_quantiles,
    compute_validation_metrics,
)
from shelfrank.operators.exploration import score_histogram
from shelfrank.operators.splits import filter_splits
from shelfrank.runtime import run_concurrently, create_local_table, materialize
from shelfrank.sources.files import write_report, write_table

HOLDOUT_SPLITS = ("val", "test")
# Number of model versions scored per pass over the reviews. Bounds the embeddings each task holds in memory.
VERSIONS_PER_PASS = 16
DIAGNOSTICS = {
    "confusion_matrix": confusion_matrix,
    "roc_points": roc_points,
    "pr_points": pr_points,
    "score_histogram": score_histogram,
    "score_quantiles": score_quantiles,
}


def compare_models(
    splits: DataFrame,
    models: Sequence[Model],
    output_dir: str,
    keep_unknown: bool = False,
) -> DataFrame:
    """Evaluate models on the test split and return one row of twelve metrics per model.

    Each model's `metrics` (a single-row CSV) and `classification_report` are written to `evaluation/<name>`.
    If `keep_unknown` is set, reviews whose user or item is unknown to the model are included.
    """
    spark = splits.sparkSession
    names = [model.shape.name for model in models]
    scored_df = _score_test_split(splits, models, keep_unknown)

    def write_classification_report(name: str) -> None:
        report_df = classification_report(scored_df.filter(F.col("model") == name))
        write_report(report_df, f"{output_dir}/evaluation/{name}/classification_report")

    def write_metrics() -> DataFrame:
        all_metrics_df = materialize(compute_model_metrics(scored_df, names))
        for name in names:
            report_df = (
                all_metrics_df.filter(F.col("model") == name)
                .drop("model")
                .withColumnsRenamed(METRIC_TITLES)
            )
            write_report(report_df, f"{output_dir}/evaluation/{name}/metrics")
        return all_metrics_df

    metrics_df, *_ = run_concurrently(
        spark,
        write_metrics,
        *[partial(write_classification_report, name) for name in names],
    )
    return metrics_df


def evaluate_model(
    splits: DataFrame, model: Model, output_dir: str, keep_unknown: bool = False
) -> DataFrame:
    """Run `compare_models` for a single model and unpivot the result to (`metric`, `value`) rows."""
    metrics_df = compare_models(splits, [model], output_dir, keep_unknown)
    return metrics_df.withColumnsRenamed(METRIC_TITLES).unpivot(
        [], list(METRIC_TITLES.values()), "metric", "value"
    )


def diagnose_model(
    splits: DataFrame, model: Model, output_dir: str
) -> dict[str, DataFrame]:
    """Score the test split once, write each `DIAGNOSTICS` table to `evaluation/<name>` and return them by name."""
    scored_df = _score_test_split(splits, [model], keep_unknown=False)

    def write_diagnostic(name: str) -> DataFrame:
        return write_table(
            DIAGNOSTICS[name](scored_df),
            f"{output_dir}/evaluation/{model.shape.name}/{name}",
        )

    return dict(
        zip(
            DIAGNOSTICS,
            run_concurrently(
                splits.sparkSession,
                *[partial(write_diagnostic, name) for name in DIAGNOSTICS],
            ),
        )
    )


def evaluate_versions(
    splits: DataFrame, versions: ModelVersions, output_dir: str
) -> DataFrame:
    """Write holdout metrics for each version of the fine-tuned factor model to `evaluation/versions`.

    Each row includes the UTC day of the version's update (daily versions only) and the cumulative example count.
    """
    spark = splits.sparkSession
    history = versions.history()
    group_cols = ["version", "split"]
    holdout_df = filter_splits(splits, *HOLDOUT_SPLITS).dropna(
        subset=["reviewer_id", "asin"]
    )

    def count_scores(start: int) -> DataFrame:
        batch = history[start : start + VERSIONS_PER_PASS]
        models = run_concurrently(
            spark,
            *[
                partial(versions.model_since, *pair)
                for pair in pairwise([None, *batch])
            ],
        )
        return materialize(
            count_scores_by_version(
                holdout_df, dict(zip([version.number for version in batch], models))
            )
        )

    counts_df = reduce(
        DataFrame.union, map(count_scores, range(0, len(history), VERSIONS_PER_PASS))
    )
    cumulative_examples = accumulate(version.examples for version in history)
    rows = [
        (version.number, split, version.day, total)
        for version, total in zip(history, cumulative_examples)
        for split in HOLDOUT_SPLITS
    ]
    versions_df = create_local_table(
        spark, rows, "version int, split string, last_day date, examples_applied bigint"
    )
    metrics_df = versions_df.join(
        compute_validation_metrics(counts_df, group_cols), group_cols, "left"
    )
    report_df = metrics_df.fillna(0, ["num_rows", "precision", "recall", "f1"]).orderBy(
        *group_cols
    )
    return write_report(report_df, f"{output_dir}/evaluation/versions")


def _score_test_split(
    splits: DataFrame, models: Sequence[Model], keep_unknown: bool
) -> DataFrame:
    test_df = filter_splits(splits, "test").dropna(subset=["reviewer_id", "asin"])
    scored_dfs = [
        score_reviews(test_df, model, keep_unknown).select(
            "model", "row_no", "label", "score"
        )
        for model in models
    ]
    return materialize(reduce(DataFrame.union, scored_dfs))
