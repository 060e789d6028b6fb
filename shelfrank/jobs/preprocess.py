"""Preprocess raw review exports into dataset splits, feature tables and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfrank.operators import cleaning, features, ids
from shelfrank.operators.exploration import dataset_stats
from shelfrank.operators.splits import split_report, stratified_split
from shelfrank.runtime import run_concurrently, materialize
from shelfrank.sources.csv_exports import (
    select_parsed_reviews,
    filter_overlong_records,
    read_reviews,
    split_records,
)
from shelfrank.sources.files import write_csv, write_report, write_table
from shelfrank.sources.saved_splits import (
    SAVED_SPLITS_SCHEMA,
    read_splits,
    write_splits,
)

EXPORT_RESULT_COLUMNS = (
    "file_id",
    "reviewer_id",
    "product_key",
    "overall",
    "is_positive",
    "review_word_count",
    "helpfulness_ratio",
    "recency_score",
    "is_recent",
    "engagement_score",
)


def preprocess_reviews(
    spark: SparkSession, reviews_path: str, output_dir: str, synthetic_ids: bool = False
) -> DataFrame:
    """Clean, featurize and split the reviews at a Parquet or CSV path, and return the saved splits.

    Writes `splits` (text and features, partitioned by split), `user_features`, `item_features` and three `reports`.
    Text columns are excluded from intermediate steps and joined back only for the write. Set `synthetic_ids` to
    generate surrogate keys for exports that lack real ones. CSV records with more fields than their header are
    written to `overlong_records`.
    """
    reviews = read_reviews(
        spark, reviews_path, set_aside=f"{output_dir}/overlong_records"
    )
    deduped = materialize(cleaning.dedupe_reviews(reviews))
    cleaned = cleaning.valid_reviews(cleaning.impute_ages(deduped))
    splits = stratified_split(
        features.with_review_features(
            _with_synthetic_keys(cleaned) if synthetic_ids else cleaned
        )
    )

    def write_features_and_splits() -> DataFrame:
        users, items = run_concurrently(
            spark,
            lambda: write_table(
                features.user_features(splits), f"{output_dir}/user_features"
            ),
            lambda: write_table(
                features.item_features(splits), f"{output_dir}/item_features"
            ),
        )
        indexed = ids.join_user_and_item_columns(
            splits,
            users.select("reviewer_id", "user_idx"),
            items.select("asin", "item_idx"),
        )
        texts = reviews.select("row_no", *cleaning.TEXT_COLUMNS).fillna({"summary": ""})
        splits_with_text = indexed.join(texts, "row_no").to(
            StructType.fromDDL(SAVED_SPLITS_SCHEMA)
        )
        return write_splits(splits_with_text, output_dir)

    saved_splits, *_ = run_concurrently(
        spark,
        write_features_and_splits,
        lambda: write_report(
            cleaning.clean_report(deduped), f"{output_dir}/reports/cleaning"
        ),
        lambda: write_report(split_report(splits), f"{output_dir}/reports/splits"),
        lambda: write_report(dataset_stats(splits), f"{output_dir}/reports/dataset"),
    )
    return saved_splits


def export_csv(spark: SparkSession, processed_dir: str, output_dir: str) -> DataFrame:
    """Export the saved splits and feature tables to `csv` for tools that cannot read Parquet, and return the splits."""
    splits = read_splits(spark, processed_dir)
    write_csv(splits, f"{output_dir}/csv/splits", partition_by="split")
    for table_name in ("user_features", "item_features"):
        write_csv(
            spark.read.parquet(f"{processed_dir}/{table_name}"),
            f"{output_dir}/csv/{table_name}",
        )
    return splits


def load_review_files(
    files: DataFrame, output_dir: str, *extra_columns: str
) -> DataFrame:
    """Parse CSV files with differing headers into typed reviews, writing skipped rows to `overlong_records`."""
    records = split_records(files)
    parsed = materialize(
        records.withColumn("record", F.when(F.col("overlong"), F.col("record")))
    )
    write_table(filter_overlong_records(parsed), f"{output_dir}/overlong_records")
    return select_parsed_reviews(parsed, *extra_columns)


def preprocess_review_files(files: DataFrame, output_dir: str) -> DataFrame:
    """Clean and featurize each CSV file as an independent dataset, and write the result to `processed`.

    Missing columns are handled per file: without review text the empty-text filter is skipped, without review age
    the recency is neutral, and without product IDs surrogate product keys are generated.
    """
    reviews = load_review_files(
        files, output_dir, "record_no", "has_review_text", "has_day_diff", "has_asin"
    )
    deduped = materialize(
        cleaning.dedupe_reviews(reviews.withColumnRenamed("record_no", "row_no"))
    )
    imputed = cleaning.impute_ages_by_group(deduped, "file_id")
    cleaned = cleaning.valid_reviews(
        imputed.withColumn("has_text", F.col("has_text") | ~F.col("has_review_text"))
    )
    product_key = F.when(F.col("has_asin"), F.col("asin")).otherwise(
        ids.fallback_item_id().cast("string")
    )
    featurized = features.with_review_features(
        cleaned, dated=F.col("has_day_diff")
    ).withColumn("product_key", product_key)
    return write_table(
        featurized.select(*EXPORT_RESULT_COLUMNS), f"{output_dir}/processed"
    )


def _with_synthetic_keys(reviews: DataFrame) -> DataFrame:
    synthetic_keys = ids.build_synthetic_ids(reviews).select(
        "row_no",
        F.col("synthetic_user").cast("string").alias("reviewer_id"),
        F.col("synthetic_item").cast("string").alias("asin"),
    )
    return reviews.drop("reviewer_id", "asin").join(synthetic_keys, "row_no")
