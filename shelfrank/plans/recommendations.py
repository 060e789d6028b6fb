"""Queries that generate product recommendations and serve recommendation requests."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.dataset import Dataset
from shelfrank.jobs import recommend as jobs
from shelfrank.models.architecture import DEFAULT_MODEL
from shelfrank.models.model import save_model
from shelfrank.operators import requests
from shelfrank.operators.catalog import distinct_ids
from shelfrank.operators.search import APPROXIMATE, EXACT, SearchSettings
from shelfrank.recommenders import by_model, by_text, comparison, hybrid, popular
from shelfrank.runtime import run_concurrently, unique_temp_path

LIST_COLUMNS = ("user_id", "rank", "asin", "score")


def recommend_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job: top 10 catalog products per user by matrix factorization (MF), including reviewed ones."""
    dataset = Dataset(spark, data_dir)
    top_items_df = jobs.recommend_top_items(
        dataset.model("mf"), dataset.train, unique_temp_path(spark, "top-items")
    )
    return top_items_df.select("user_id", "rank", "item_id", "asin", "score")


def recommend_hybrid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hybrid job: blend neural scores and text similarity 70/30 and add catalog details."""
    return jobs.recommend_hybrid(
        Dataset(spark, data_dir), unique_temp_path(spark, "hybrid")
    )


def serve_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the serving job: serve each valid request using its requested method and list length."""
    return jobs.serve_requests(
        Dataset(spark, data_dir), unique_temp_path(spark, "serve")
    )


def serve_from_stored_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the serving cycle from saved splits and a saved model, using the stored list as of each request's time."""
    dataset = Dataset(spark, data_dir)
    output_dir = unique_temp_path(spark, "serve-stored")
    if model := dataset.model_if_present(DEFAULT_MODEL):
        save_model(model, f"{output_dir}/models")
    saved_dataset = replace(
        dataset.with_saved_splits(f"{output_dir}/processed"),
        models_dir=f"{output_dir}/models",
    )
    return jobs.serve_from_stored_lists(saved_dataset, output_dir)


def candidate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the seen and candidate products for each user."""
    dataset = Dataset(spark, data_dir)
    return by_model.count_candidates(dataset.users, dataset.items, dataset.train)


def recommend_mf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 10 unreviewed products using the saved MF model."""
    return _recommend_with_model(Dataset(spark, data_dir), "mf")


def recommend_mf_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's MF top 10 using a high-recall approximate search that prunes most of a large catalog."""
    return _recommend_with_model(Dataset(spark, data_dir), "mf", APPROXIMATE).select(
        "user_id", "asin", "rank", "score"
    )


def recommend_ncf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 10 unreviewed products using the saved neural collaborative filtering (NCF) model."""
    return _recommend_with_model(Dataset(spark, data_dir), "ncf")


def recommend_deepfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 10 unreviewed products using the saved DeepFM model."""
    return _recommend_with_model(Dataset(spark, data_dir), "deepfm")


def recommend_two_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve 500 candidates per user with MF, rerank them with NCF and return the top 10."""
    dataset = Dataset(spark, data_dir)
    inputs = run_concurrently(
        spark,
        lambda: dataset.model("mf"),
        lambda: dataset.model("ncf"),
        lambda: dataset.train,
    )
    recs_df = by_model.recommend_in_two_stages(*inputs)
    return recs_df.select(*LIST_COLUMNS, F.col("shortlist_score").alias("mf_score"))


def recommend_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each user with a liked product, return the top 10 products by review text similarity to their likes."""
    dataset = Dataset(spark, data_dir)
    return by_text.recommend_by_text(
        *run_concurrently(spark, dataset.text_model, lambda: dataset.train)
    )


def recommend_hybrid_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend MF and text recommendations 70/30 after min-max scaling each method's scores per user."""
    rec_dfs = hybrid.lists_to_blend(*Dataset(spark, data_dir).recommender_inputs("mf"))
    return hybrid.blend(*rec_dfs, ["user_id"], rescale=True).select(*LIST_COLUMNS)


def recommend_popular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most popular unreviewed products per user, as a fallback that needs no model."""
    dataset = Dataset(spark, data_dir)
    return popular.recommend_popular(
        distinct_ids(dataset.splits, "reviewer_id"), dataset.train
    )


def compare_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 5 from the NCF, text and hybrid methods side by side."""
    dataset = Dataset(spark, data_dir)
    return comparison.methods_side_by_side(
        dataset.users, *hybrid.lists_to_blend(*dataset.recommender_inputs("ncf"))
    )


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request with defaults applied and the first validation rule it fails, if any."""
    return requests.validate_requests(
        Dataset(spark, data_dir).table("rec_requests")
    ).drop("received_at")


def resolve_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each requested user is known to the model and map out-of-range IDs to fallback users."""
    dataset = Dataset(spark, data_dir)
    return requests.resolve_users(
        distinct_ids(dataset.table("rec_requests"), "user_id"), dataset.users
    )


def request_cache_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the valid requests that could have been served from the cache."""
    return _load_cache_hits(Dataset(spark, data_dir)).select(
        "request_id", "user_id", "from_cache"
    )


def cache_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cache hit rate per hour and method."""
    return requests.compute_hourly_hit_rate(_load_cache_hits(Dataset(spark, data_dir)))


def _recommend_with_model(
    dataset: Dataset, name: str, settings: SearchSettings = EXACT
) -> DataFrame:
    model, train_df = run_concurrently(
        dataset.spark, lambda: dataset.model(name), lambda: dataset.train
    )
    return by_model.recommend_by_model(model, train_df, settings=settings).select(
        *LIST_COLUMNS
    )


def _load_cache_hits(dataset: Dataset) -> DataFrame:
    valid_df = requests.validate_requests(dataset.table("rec_requests")).filter("valid")
    return requests.flag_cache_hits(valid_df, dataset.table("interactions"))
