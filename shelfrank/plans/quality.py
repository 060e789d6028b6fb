"""Queries that score held-out reviews with the saved models and compute evaluation metrics."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from shelfrank.dataset import Dataset
from shelfrank.jobs import evaluate
from shelfrank.models.architecture import ARCHITECTURES, DEFAULT_MODEL
from shelfrank.models.model import load_model, model_size, save_model
from shelfrank.operators import evaluation, exploration, ranking_quality
from shelfrank.operators.splits import stratified_split
from shelfrank.recommenders.comparison import compare_recommenders
from shelfrank.runtime import run_concurrently, unique_temp_path

SCORE_COLUMNS = ("row_no", "user_id", "item_id", "label", "score", "predicted")


def score_mf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test reviews with the saved biased matrix factorization (MF) model."""
    return Dataset(spark, data_dir).scored("mf").select(*SCORE_COLUMNS)


def score_ncf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test reviews with the saved neural collaborative filtering (NCF) model."""
    return Dataset(spark, data_dir).scored("ncf").select(*SCORE_COLUMNS)


def score_deepfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test reviews with the saved deep factorization machine (DeepFM) model."""
    return Dataset(spark, data_dir).scored("deepfm").select(*SCORE_COLUMNS)


def evaluate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the evaluation job and return the twelve test metrics of the saved default model."""
    dataset = Dataset(spark, data_dir)
    splits_df, model = run_concurrently(
        spark, lambda: dataset.splits, lambda: dataset.model(DEFAULT_MODEL)
    )
    return evaluate.evaluate_model(
        splits_df, model, unique_temp_path(spark, "evaluate")
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the comparison job and return the twelve test metrics of all three saved models."""
    dataset = Dataset(spark, data_dir)
    model_loaders = [partial(dataset.model, name) for name in ARCHITECTURES]
    splits_df, *models = run_concurrently(spark, lambda: dataset.splits, *model_loaders)
    return evaluate.compare_models(
        splits_df, models, unique_temp_path(spark, "compare")
    )


def checkpoint_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each saved model to its own checkpoint, reload it and return its size."""
    dataset = Dataset(spark, data_dir)
    models_dir = unique_temp_path(spark, "models")

    def compute_roundtrip_size(name: str) -> DataFrame:
        save_model(dataset.model(name), models_dir)
        return model_size(load_model(spark, models_dir, name))

    size_dfs = run_concurrently(
        spark, *[partial(compute_roundtrip_size, name) for name in ARCHITECTURES]
    )
    return reduce(DataFrame.union, size_dfs)


def validation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MF model's log loss, AUC, precision, recall and F1 on the validation split."""
    return evaluation.compute_validation_metrics(
        evaluation.count_labels_by_score(Dataset(spark, data_dir).scored("mf", "val"))
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MF model's confusion matrix on the test split."""
    return evaluation.confusion_matrix(Dataset(spark, data_dir).scored("mf"))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the MF model's precision, recall, F1 and support per class, with averages and accuracy."""
    return evaluation.classification_report(Dataset(spark, data_dir).scored("mf"))


def roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC curve of the MF model's test scores."""
    return evaluation.roc_points(Dataset(spark, data_dir).scored("mf"))


def pr_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact precision-recall curve and average precision of the MF model's test scores."""
    return evaluation.pr_points(Dataset(spark, data_dir).scored("mf"))


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 50-bin histogram of the MF model's test scores."""
    return exploration.score_histogram(Dataset(spark, data_dir).scored("mf"))


def score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact five-number summary of the MF model's test scores per true label."""
    return evaluation.score_quantiles(Dataset(spark, data_dir).scored("mf"))


def score_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five-number summary of the MF model's test scores per true label, with approximate quartiles."""
    return evaluation.estimate_score_quantiles(Dataset(spark, data_dir).scored("mf"))


def auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the MF model's test AUC to within 0.001 without sorting the scores."""
    return evaluation.estimate_auc(Dataset(spark, data_dir).scored("mf"))


def user_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MF model's ranking metrics over each user's test reviews at cutoffs 5, 10 and 20."""
    return ranking_quality.compute_user_ranking_metrics(
        Dataset(spark, data_dir).scored("mf")
    )


def recommendation_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the top-10 recommendations of four methods against the items users liked in the test split."""
    dataset = Dataset(spark, data_dir)
    model, text_model, _ = dataset.recommender_inputs("mf")
    return compare_recommenders(model, text_model, dataset.splits)


def leak_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure label leakage through the item ID, for both real and synthetic IDs."""
    reviews = Dataset(spark, data_dir).valid_reviews.select(
        "row_no", "asin", "overall", "helpful_yes"
    )
    return ranking_quality.check_label_leakage(stratified_split(reviews))
