"""Exploratory data analysis job for the cleaned reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfrank.operators import exploration
from shelfrank.runtime import run_concurrently
from shelfrank.sources.files import write_report, write_table


def explore_reviews(features_df: DataFrame, output_dir: str) -> DataFrame:
    """Write summary statistics and chart data for the review features to `exploration`, and return the summary."""
    exploration_dir = f"{output_dir}/exploration"
    summary_df, *_ = run_concurrently(
        features_df.sparkSession,
        lambda: write_report(
            exploration.dataset_stats(features_df), f"{exploration_dir}/summary"
        ),
        lambda: write_table(
            exploration.compute_rating_distribution(features_df),
            f"{exploration_dir}/rating_distribution",
        ),
        lambda: write_table(
            exploration.compute_feature_histograms(features_df),
            f"{exploration_dir}/feature_histograms",
        ),
        lambda: write_table(
            exploration.sample_age_and_rating(features_df),
            f"{exploration_dir}/recency_sample",
        ),
    )
    return summary_df
