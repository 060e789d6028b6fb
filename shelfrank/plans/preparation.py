"""Queries that load, clean, featurize and split reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfrank.dataset import Dataset
from shelfrank.jobs import preprocess
from shelfrank.operators import cleaning, features, ids, splits
from shelfrank.runtime import unique_temp_path, materialize


def preprocess_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the preprocessing job and return the saved splits with indexes and features."""
    input_path = Dataset(spark, data_dir).path("reviews")
    output_df = preprocess.preprocess_reviews(
        spark, input_path, unique_temp_path(spark, "preprocess")
    )
    return output_df.drop("unix_review_time", *cleaning.TEXT_COLUMNS)


def preprocess_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features for each raw CSV export independently, with fallbacks for missing columns."""
    files_df = Dataset(spark, data_dir).table("review_files")
    return preprocess.preprocess_review_files(
        files_df, unique_temp_path(spark, "preprocess-files")
    )


def load_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV exports with differing headers into a single typed schema."""
    files_df = Dataset(spark, data_dir).table("review_files")
    return preprocess.load_review_files(files_df, unique_temp_path(spark, "load-files"))


def dedupe_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate identical reviews, keeping the first occurrence and the number of copies."""
    deduped_df = cleaning.dedupe_reviews(Dataset(spark, data_dir).reviews)
    return deduped_df.select("row_no", "reviewer_id", "asin", "copies")


def parse_helpful_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's vote counts, parsing them from the bracketed string where the columns are missing."""
    filled_df = cleaning.fill_missing_votes(Dataset(spark, data_dir).reviews)
    return filled_df.select("row_no", "helpful_yes", "total_vote", "well_formed")


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated reviews that have a valid rating and text, with missing values filled."""
    return cleaning.clean_reviews(Dataset(spark, data_dir).reviews)


def clean_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many rows each cleaning rule removes and how many remain."""
    return cleaning.clean_report(
        cleaning.dedupe_reviews(Dataset(spark, data_dir).reviews)
    )


def dense_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign contiguous indexes to users and products in order of first appearance."""
    keys_df = Dataset(spark, data_dir).valid_reviews.select(
        "row_no", "reviewer_id", "asin"
    )
    return ids.build_dense_ids(materialize(keys_df))


def synthetic_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic user and item IDs for exports that lack natural keys."""
    return ids.build_synthetic_ids(Dataset(spark, data_dir).valid_reviews)


def review_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and the length, helpfulness, recency and engagement features of each clean review."""
    return Dataset(spark, data_dir).features.select("row_no", *features.FEATURE_COLUMNS)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deterministic 70/10/20 split with exact sizes per label."""
    return Dataset(spark, data_dir).splits.drop("unix_review_time")


def hash_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an approximate 70/10/20 split whose assignments stay stable when data is added."""
    return splits.hash_split(Dataset(spark, data_dir).valid_reviews).select(
        "row_no", "is_positive", "split"
    )


def split_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size, share and positive rate of each split."""
    return splits.split_report(Dataset(spark, data_dir).splits)


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating, activity and review length features per user."""
    return features.user_features(
        features.with_rating_features(Dataset(spark, data_dir).valid_reviews)
    )


def item_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating, reviewer and review helpfulness features per product."""
    return features.item_features(
        features.with_rating_features(Dataset(spark, data_dir).valid_reviews)
    )


def training_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build model input rows with user and product aggregates fitted on the train split only."""
    return features.build_training_examples(Dataset(spark, data_dir).splits)
