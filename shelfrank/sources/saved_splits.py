"""Saved train, validation and test splits, which let downstream jobs skip cleaning the reviews again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfrank.sources.files import require_path, write_table

SAVED_SPLITS_SCHEMA = (
    "row_no bigint, split string, reviewer_id string, asin string, user_idx bigint, item_idx bigint, overall double, "
    "helpful_yes int, total_vote int, day_diff double, is_positive int, rating_normalized double, review_length int, "
    "review_word_count int, summary_length int, helpfulness_ratio double, recency_score double, is_recent int, "
    "engagement_score double, unix_review_time bigint, review_text string, summary string"
)


def write_splits(splits_df: DataFrame, processed_dir: str) -> DataFrame:
    """Write some or all columns of `SAVED_SPLITS_SCHEMA`, partitioned by `split`, and return the saved rows."""
    return write_table(splits_df, f"{processed_dir}/splits", partition_by="split")


def read_splits(spark: SparkSession, processed_dir: str) -> DataFrame:
    """Read the saved splits. Filtering on `split` enables partition pruning."""
    require_path(spark, f"{processed_dir}/splits/_SUCCESS", "preprocessed splits")
    return spark.read.schema(SAVED_SPLITS_SCHEMA).parquet(f"{processed_dir}/splits")
