"""Queries for catalogs, profiles, summary statistics and distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfrank.dataset import Dataset
from shelfrank.operators import catalog, exploration
from shelfrank.operators.features import with_rating_features
from shelfrank.operators.interactions import filter_valid_messages


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recommendable products with their rating statistics from the train split."""
    return catalog.build_product_catalog(Dataset(spark, data_dir).train)


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review statistics and the full review history of each user who requested recommendations."""
    dataset = Dataset(spark, data_dir)
    inputs = (
        catalog.distinct_ids(dataset.table("rec_requests"), "user_id"),
        dataset.users,
        dataset.train,
    )
    return catalog.with_full_history(
        catalog.user_profiles(*inputs), catalog.paginate_user_history(*inputs)
    )


def user_history_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review history of each user who requested recommendations, in pages of 1,000 products."""
    dataset = Dataset(spark, data_dir)
    user_ids_df = catalog.distinct_ids(dataset.table("rec_requests"), "user_id")
    return catalog.paginate_user_history(user_ids_df, dataset.users, dataset.train)


def item_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up catalog details for every item with an interaction, flagging those not found."""
    dataset = Dataset(spark, data_dir)
    item_ids_df = catalog.distinct_ids(dataset.table("interactions"), "item_id")
    return catalog.get_item_details(
        item_ids_df, dataset.items, catalog.build_product_catalog(dataset.train)
    )


def dataset_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of summary statistics for the cleaned reviews."""
    return exploration.dataset_stats(
        with_rating_features(Dataset(spark, data_dir).valid_reviews)
    )


def dataset_stats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw export using approximate distinct counts and an approximate median review age."""
    return exploration.estimate_dataset_stats(Dataset(spark, data_dir).reviews)


def item_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's review count and approximate distinct reviewer count."""
    return exploration.estimate_item_reach(Dataset(spark, data_dir).reviews)


def system_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of size metrics for the serving system."""
    dataset = Dataset(spark, data_dir)
    return exploration.compute_system_stats(
        dataset.splits, filter_valid_messages(dataset.table("interactions"))
    )


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cleaned reviews by star rating and by positive or negative class."""
    return exploration.compute_rating_distribution(
        Dataset(spark, data_dir).valid_reviews
    )


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 50-bin histograms of review length, helpfulness and engagement."""
    return exploration.compute_feature_histograms(Dataset(spark, data_dir).features)


def recency_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a uniform sample of up to 1,000 cleaned reviews for plotting rating against review age."""
    return exploration.sample_age_and_rating(Dataset(spark, data_dir).features)
