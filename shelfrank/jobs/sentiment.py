"""Sentiment analysis job: label each review and write the annotated table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfrank.functions.lexicon import Lexicon
from shelfrank.operators.sentiment import compute_label_distribution, with_annotations
from shelfrank.sources.files import write_report, write_table


def analyze_sentiment(
    reviews: DataFrame,
    lexicon: Lexicon,
    output_dir: str,
    text_column: str = "review_text",
    method: str = "polarity",
) -> DataFrame:
    """Write `annotated_reviews` and a label distribution report, and return the annotated reviews."""
    annotated = write_table(
        with_annotations(reviews, lexicon, text_column, method),
        f"{output_dir}/annotated_reviews",
    )
    write_report(
        compute_label_distribution(annotated), f"{output_dir}/reports/sentiment"
    )
    return annotated
