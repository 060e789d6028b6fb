"""Review sentiment: per-review scores and labels, and the aggregations built on them.

Scoring is stateless and needs no shuffle, so the `with_*` functions also work on streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.functions.lexicon import Lexicon, compute_lexicon_stats
from shelfrank.functions.numbers import safe_divide, round_score
from shelfrank.functions.valence_rules import IDIOMS, compute_valence_stats
from shelfrank.operators.ordering import top_k
from shelfrank.operators.skew import lookup
from shelfrank.runtime import create_local_table, materialize, spread

LABELS = ("positive", "negative", "neutral")
ANNOTATION_COLUMNS = (
    "sentiment",
    "sentiment_confidence",
    "positive_words_count",
    "negative_words_count",
)
# The score column that determines the label and confidence for each method.
SCORE_COLUMN_BY_METHOD = {
    "polarity": "polarity",
    "compound": "compound",
    "both": "polarity",
}

# Label thresholds, the default subjectivity for empty text and the normalization constant for valence sums.
POLARITY_THRESHOLD = 0.1
COMPOUND_THRESHOLD = 0.05
DEFAULT_SUBJECTIVITY = 0.5
COMPOUND_ALPHA = 15
# Valence added per exclamation mark and per question mark (only if there are several), and the cap on each count.
EXCLAMATION_EMPHASIS = 0.292
QUESTION_EMPHASIS = 0.18
MAX_MARKS = 4

PERIOD_SECONDS = {"second": 1, "hour": 3600, "day": 86400}
MAX_EPOCH_SECONDS = 253402300799  # the end of the year 9999


def with_scores(
    reviews: DataFrame, lexicon: Lexicon, text: str = "review_text"
) -> DataFrame:
    """Add all lexicon-based scores for the `text` column.

    * `polarity`, `subjectivity`: means over the opinion words, with `polarity_sentiment`.
    * `compound`: the normalized sum of valences, with `compound_sentiment` and the three `*_share` columns.
    * `modified_polarity`: polarity after applying negations and degree modifiers, with `modified_sentiment` and
      `modified_words`.
    * `positive_words_count`, `negative_words_count`: distinct matches against the fixed word lists.
    """
    stats = F.col("tallies")
    polarity = safe_divide(stats.polarity_sum, stats.polarity_words)
    subjectivity = safe_divide(stats.subjectivity_sum, stats.subjectivity_words)
    modified_polarity = safe_divide(stats.modified_sum, stats.polarity_words)
    compound = _normalize_valence(stats.valence_sum)
    total_mass = stats.positive_mass + stats.negative_mass + stats.neutral_words
    score_columns = {
        "polarity": polarity,
        "subjectivity": F.when(stats.is_empty, DEFAULT_SUBJECTIVITY).otherwise(
            subjectivity
        ),
        "polarity_sentiment": _polarity_label(polarity),
        "compound": compound,
        "positive_share": safe_divide(stats.positive_mass, total_mass),
        "negative_share": safe_divide(stats.negative_mass, total_mass),
        "neutral_share": safe_divide(stats.neutral_words, total_mass),
        "compound_sentiment": _compound_label(compound),
        "modified_polarity": modified_polarity,
        "modified_words": stats.modified_words,
        "modified_sentiment": _polarity_label(modified_polarity),
        "positive_words_count": stats.positive_words_count,
        "negative_words_count": stats.negative_words_count,
    }
    stats_df = spread(reviews, "row_no").withColumn(
        "tallies", compute_lexicon_stats(text, lexicon)
    )
    return stats_df.withColumns(score_columns).drop("tallies")


def with_annotations(
    reviews: DataFrame,
    lexicon: Lexicon,
    text: str = "review_text",
    method: str = "polarity",
) -> DataFrame:
    """Add the four `ANNOTATION_COLUMNS`: the label and confidence from `method`, and the word list match counts."""
    if method not in SCORE_COLUMN_BY_METHOD:
        raise ValueError(
            f"Unknown sentiment method {method!r}; choose from {', '.join(SCORE_COLUMN_BY_METHOD)}"
        )
    score_column = SCORE_COLUMN_BY_METHOD[method]
    label_columns = {
        "sentiment": F.col(f"{score_column}_sentiment"),
        "sentiment_confidence": F.abs(score_column),
    }
    input_columns = reviews.drop(*ANNOTATION_COLUMNS).columns
    return (
        with_scores(reviews, lexicon, text)
        .withColumns(label_columns)
        .select(*input_columns, *ANNOTATION_COLUMNS)
    )


def with_rule_scores(
    reviews: DataFrame,
    lexicon: Lexicon,
    text: str = "review_text",
    idioms: Mapping[str, float] = IDIOMS,
) -> DataFrame:
    """Add `compound` and `sentiment` using the full rule set, plus counts of how often each rule applied."""
    stats = F.col("tallies")
    exclamations = F.least(stats.exclamation_marks, F.lit(MAX_MARKS))
    questions = F.when(
        stats.question_marks > 1, F.least(stats.question_marks, F.lit(MAX_MARKS))
    ).otherwise(0)
    emphasis = EXCLAMATION_EMPHASIS * exclamations + QUESTION_EMPHASIS * questions
    compound = _normalize_valence(
        stats.valence_sum + F.signum(round_score(stats.valence_sum)) * emphasis
    )
    rule_counts = {
        name: stats[name]
        for name in ("opinion_words", "negated_words", "idioms", "contrasts")
    }
    stats_df = spread(reviews, "row_no").withColumn(
        "tallies", compute_valence_stats(text, lexicon, idioms)
    )
    score_columns = {
        "compound": compound,
        "sentiment": _compound_label(compound),
        **rule_counts,
    }
    return stats_df.withColumns(score_columns).drop("tallies")


def summary_aggregates() -> list[Column]:
    """Return aggregate expressions for the review count, each label's count and ratio, and the mean confidence."""
    label_counts = {label: F.count_if(F.col("sentiment") == label) for label in LABELS}
    return [
        F.count("*").alias("total_reviews"),
        *[count.alias(f"{label}_count") for label, count in label_counts.items()],
        *[
            F.try_divide(count, F.count("*")).alias(f"{label}_ratio")
            for label, count in label_counts.items()
        ],
        F.avg("sentiment_confidence").alias("avg_confidence"),
    ]


def compute_label_distribution(annotated_df: DataFrame) -> DataFrame:
    """Return one row per label with its count and share, including labels with no reviews."""
    label_structs = [
        F.struct(
            F.lit(label).alias("sentiment"),
            F.col(f"{label}_count").alias("num_reviews"),
            F.col(f"{label}_ratio").alias("share"),
        )
        for label in LABELS
    ]
    return annotated_df.agg(*summary_aggregates()).select(
        F.inline(F.array(*label_structs))
    )


def product_sentiment(annotated_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute `summary_aggregates` and any `extra_aggs` per product."""
    return (
        annotated_df.filter(F.col("asin").isNotNull())
        .groupBy("asin")
        .agg(*summary_aggregates(), *extra_aggs)
    )


def compare_products(lists_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Join each list entry to its product's metrics and add its 1-based `position`. Unknown products are dropped."""
    entries_df = lists_df.select(
        "list_id", F.posexplode("asins").alias("place", "asin")
    )
    matched_df = lookup(
        entries_df, materialize(products_df), ["asin"], spread_by=["list_id", "place"]
    )
    return matched_df.select(
        "list_id", (F.col("place") + 1).alias("position"), *products_df.columns
    )


def get_most_confident_reviews(
    annotated_df: DataFrame, reviews: DataFrame, k: int = 5
) -> DataFrame:
    """Return the top `k` positive and top `k` negative reviews by confidence. Text is fetched only for those rows."""
    non_neutral_df = annotated_df.filter(F.col("sentiment") != "neutral")
    order_by = [round_score("sentiment_confidence").desc(), "row_no"]
    ranked_df = top_k(non_neutral_df, ["sentiment"], order_by, k)
    top_rows = ranked_df.select(
        "sentiment", "rank", "row_no", "sentiment_confidence"
    ).collect()
    schema = "sentiment string, rank int, row_no bigint, sentiment_confidence double"
    return (
        reviews.filter(F.col("row_no").isin([row.row_no for row in top_rows]))
        .join(create_local_table(reviews.sparkSession, top_rows, schema), "row_no")
        .select(
            "sentiment", "rank", "row_no", "asin", "sentiment_confidence", "review_text"
        )
    )


def aggregate_sentiment_by_period(
    annotated_df: DataFrame, period: str = "day"
) -> DataFrame:
    """Compute the review count and positive ratio per UTC second, hour or day, excluding out-of-range timestamps."""
    epoch_seconds = F.col("unix_review_time")
    period_start = (epoch_seconds - epoch_seconds % PERIOD_SECONDS[period]).alias(
        "start"
    )
    is_positive = (F.col("sentiment") == "positive").cast("int")
    return (
        annotated_df.filter(epoch_seconds.between(0, MAX_EPOCH_SECONDS))
        .groupBy(period_start)
        .agg(
            F.count("*").alias("total_reviews"),
            F.avg(is_positive).alias("positive_ratio"),
        )
        .select(
            F.date_from_unix_date(
                (F.col("start") / PERIOD_SECONDS["day"]).cast("int")
            ).alias("review_date"),
            F.timestamp_seconds("start").alias("period_start"),
            "total_reviews",
            "positive_ratio",
        )
    )


def aggregate_sentiment_by_rating(scored_df: DataFrame) -> DataFrame:
    """Compute the label distribution of both methods for each star rating, rounded down to an integer."""
    labels_df = scored_df.select(
        F.floor("overall").cast("int").alias("stars"),
        F.col("polarity_sentiment").alias("polarity"),
        F.col("compound_sentiment").alias("compound"),
    ).unpivot("stars", ["polarity", "compound"], "method", "sentiment")
    counts_df = labels_df.groupBy("method", "stars", "sentiment").agg(
        F.count("*").alias("num_reviews")
    )
    rating_total = F.sum("num_reviews").over(Window.partitionBy("method", "stars"))
    return counts_df.withColumn("share", F.col("num_reviews") / rating_total)


def build_product_digest(annotated_df: DataFrame, keywords_df: DataFrame) -> DataFrame:
    """Summarize each product: sentiment ratios, ranked keywords and most confident positive and negative reviews."""

    def most_confident_row_no(label: str) -> Column:
        sort_key = F.struct(-round_score("sentiment_confidence"), "row_no")
        return F.min(F.when(F.col("sentiment") == label, sort_key))["row_no"].alias(
            f"top_{label}_row"
        )

    ranked_keywords = F.sort_array(F.collect_list(F.struct("rank", "word")))["word"]
    keyword_lists_df = keywords_df.groupBy("asin").agg(
        ranked_keywords.alias("keywords")
    )
    products_df = product_sentiment(
        annotated_df,
        most_confident_row_no("positive"),
        most_confident_row_no("negative"),
    )
    return products_df.join(keyword_lists_df, "asin", "left").select(
        "asin",
        "total_reviews",
        "positive_ratio",
        "negative_ratio",
        F.coalesce("keywords", F.array().cast("array<string>")).alias("keywords"),
        "top_positive_row",
        "top_negative_row",
    )


def _normalize_valence(valence_sum: Column) -> Column:
    return valence_sum / F.sqrt(valence_sum * valence_sum + COMPOUND_ALPHA)


def _polarity_label(polarity: Column) -> Column:
    return _label(polarity, round_score(F.abs(polarity)) > POLARITY_THRESHOLD)


def _compound_label(compound: Column) -> Column:
    return _label(compound, F.abs(compound) >= COMPOUND_THRESHOLD)


def _label(score: Column, meets_threshold: Column) -> Column:
    return (
        F.when(~meets_threshold, "neutral")
        .when(score > 0, "positive")
        .otherwise("negative")
    )
