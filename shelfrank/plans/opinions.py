"""Queries for review text cleaning, keyword extraction and sentiment analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.dataset import Dataset
from shelfrank.functions.lexicon import count_word_list_hits
from shelfrank.functions.text import clean_text
from shelfrank.jobs.sentiment import analyze_sentiment
from shelfrank.operators import keywords, sentiment
from shelfrank.operators.cleaning import dedupe_reviews, valid_reviews
from shelfrank.runtime import unique_temp_path, spread

COMPOUND_SCORE_COLUMNS = (
    "compound",
    "positive_share",
    "negative_share",
    "neutral_share",
)


def clean_review_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each review's text and strip URLs, email addresses, tags and special characters."""
    reviews = spread(Dataset(spark, data_dir).reviews, "row_no")
    return reviews.select("row_no", clean_text("review_text").alias("cleaned_text"))


def lexicon_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct words from the fixed positive and negative word lists in each review."""
    reviews = spread(Dataset(spark, data_dir).reviews, "row_no")
    return reviews.withColumn("hits", count_word_list_hits("review_text")).select(
        "row_no", "hits.*"
    )


def review_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the ten most frequent keywords of each review."""
    return keywords.extract_review_keywords(Dataset(spark, data_dir).reviews)


def product_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the ten most frequent keywords across each product's reviews."""
    return keywords.product_keywords(Dataset(spark, data_dir).reviews)


def corpus_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the ten most frequent keywords across all reviews."""
    return keywords.corpus_keywords(Dataset(spark, data_dir).reviews)


def sentiment_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each review's mean word polarity and subjectivity, and its polarity-based label."""
    label = F.col("polarity_sentiment").alias("sentiment")
    return _load_scored_reviews(Dataset(spark, data_dir)).select(
        "row_no", "polarity", "subjectivity", label
    )


def sentiment_compound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each review's normalized valence sum, its positive, negative and neutral shares, and its label."""
    label = F.col("compound_sentiment").alias("sentiment")
    return _load_scored_reviews(Dataset(spark, data_dir)).select(
        "row_no", *COMPOUND_SCORE_COLUMNS, label
    )


def sentiment_both(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each review with both methods; polarity determines the label and confidence."""
    label_columns = [
        F.col("polarity_sentiment").alias("sentiment"),
        F.abs("polarity").alias("confidence"),
    ]
    scored_df = _load_scored_reviews(Dataset(spark, data_dir))
    return scored_df.select(
        "row_no", "polarity", "subjectivity", *COMPOUND_SCORE_COLUMNS, *label_columns
    )


def sentiment_with_modifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each review's polarity, applying negations and degree modifiers to the following opinion word."""
    return _load_scored_reviews(Dataset(spark, data_dir)).select(
        "row_no",
        F.col("modified_polarity").alias("polarity"),
        "modified_words",
        F.col("modified_sentiment").alias("sentiment"),
    )


def sentiment_full_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each review with the full rule set: negation scope, contrasts, idioms, degree modifiers and emphasis."""
    dataset = Dataset(spark, data_dir)
    return sentiment.with_rule_scores(
        dataset.reviews, dataset.lexicon, idioms=dataset.idioms
    ).select(
        "row_no",
        "compound",
        "sentiment",
        "opinion_words",
        "negated_words",
        "idioms",
        "contrasts",
    )


def analyze_review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sentiment job and return the saved label, confidence and word counts of each review."""
    dataset = Dataset(spark, data_dir)
    output_df = analyze_sentiment(
        dataset.reviews, dataset.lexicon, unique_temp_path(spark, "sentiment")
    )
    return output_df.select("row_no", "asin", *sentiment.ANNOTATION_COLUMNS)


def sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and ratio of each label, and the mean confidence, across all reviews."""
    return _load_annotated_reviews(Dataset(spark, data_dir)).agg(
        *sentiment.summary_aggregates()
    )


def sentiment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per label with its count and share."""
    return sentiment.compute_label_distribution(
        _load_annotated_reviews(Dataset(spark, data_dir))
    )


def top_sentiment_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five positive and top five negative reviews by confidence."""
    dataset = Dataset(spark, data_dir)
    return sentiment.get_most_confident_reviews(
        _load_annotated_reviews(dataset), dataset.reviews
    )


def product_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sentiment summary of each product."""
    return sentiment.product_sentiment(
        _load_annotated_reviews(Dataset(spark, data_dir))
    )


def compare_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sentiment summaries of the products on each comparison list, with their list positions."""
    lists_df = Dataset(spark, data_dir).table("comparison_lists")
    return sentiment.compare_products(lists_df, product_sentiment(spark, data_dir))


def sentiment_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily share of reviews with positive sentiment."""
    return sentiment.aggregate_sentiment_by_period(
        _load_annotated_reviews(Dataset(spark, data_dir))
    ).drop("period_start")


def sentiment_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sentiment method's label distribution by star rating over deduplicated, valid reviews."""
    dataset = Dataset(spark, data_dir)
    labeled_df = _load_scored_reviews(dataset).select(
        *dataset.reviews.columns, "polarity_sentiment", "compound_sentiment"
    )
    return sentiment.aggregate_sentiment_by_rating(
        valid_reviews(dedupe_reviews(labeled_df))
    )


def product_review_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per product with its sentiment, keywords and most confident positive and negative reviews."""
    dataset = Dataset(spark, data_dir)
    return sentiment.build_product_digest(
        _load_annotated_reviews(dataset), keywords.product_keywords(dataset.reviews)
    )


def _load_scored_reviews(dataset: Dataset) -> DataFrame:
    return sentiment.with_scores(dataset.reviews, dataset.lexicon)


def _load_annotated_reviews(dataset: Dataset) -> DataFrame:
    return sentiment.with_annotations(dataset.reviews, dataset.lexicon)
