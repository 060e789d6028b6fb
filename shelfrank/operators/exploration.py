"""Summary statistics, distributions and samples for exploratory data analysis."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.numbers import count_distinct_with_null, is_liked, round_score
from shelfrank.operators.splits import SEED
from shelfrank.runtime import create_local_table, materialize

NUM_BINS = 50
CHARTED_FEATURES = ("review_word_count", "helpfulness_ratio", "engagement_score")
SAMPLE_SIZE = 1000
# A HyperLogLog sketch with 2^15 registers estimates distinct counts with a standard error of 0.6%.
SKETCH_BITS = 15


def dataset_stats(features: DataFrame) -> DataFrame:
    """Compute a single row of summary statistics for the clean reviews."""
    return features.agg(
        F.count("*").alias("total_reviews"),
        count_distinct_with_null("reviewer_id").alias("num_users"),
        count_distinct_with_null("asin").alias("num_items"),
        F.avg("is_positive").alias("positive_rate"),
        F.avg("overall").alias("avg_rating"),
        F.avg("review_word_count").alias("avg_review_length"),
    )


def estimate_dataset_stats(reviews: DataFrame) -> DataFrame:
    """Profile a raw export in one pass with fixed-size sketches, without reading the text columns."""

    def approx_distinct(key: str) -> Column:
        # Hash the key first because the sketch ignores empty strings.
        hashed = F.when(F.col(key).isNotNull(), F.xxhash64(key))
        return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, SKETCH_BITS))

    return reviews.agg(
        F.count("*").alias("total_rows"),
        approx_distinct("reviewer_id").alias("num_users"),
        approx_distinct("asin").alias("num_items"),
        F.percentile_approx("day_diff", 0.5, 1000)
        .cast("double")
        .alias("median_day_diff"),
    )


def estimate_item_reach(reviews: DataFrame) -> DataFrame:
    """Compute the exact review count and approximate distinct reviewer count per product.

    Reviewers are identified by a 32-bit hash. Most products have few reviewers, so this shuffles far less
    data than one sketch per product.
    """
    reviewer_hash = F.when(
        F.col("reviewer_id").isNotNull(), F.hash("reviewer_id")
    ).alias("author")
    per_reviewer = (
        reviews.filter(F.col("asin").isNotNull()).groupBy("asin", reviewer_hash).count()
    )
    # Linear counting corrects for hash collisions.
    approx_reviewers = F.round(
        -(2.0**32) * F.log1p(-F.count("author") / 2.0**32)
    ).cast("bigint")
    return per_reviewer.groupBy("asin").agg(
        F.sum("count").alias("review_count"), approx_reviewers.alias("unique_users")
    )


def compute_system_stats(splits: DataFrame, interaction_log: DataFrame) -> DataFrame:
    """Count users and items across all splits, reviews and products in the train split, and logged messages."""
    in_train = F.col("split") == "train"
    counts = splits.agg(
        count_distinct_with_null("reviewer_id").alias("total_users"),
        count_distinct_with_null("asin").alias("total_items"),
        F.count_if(in_train).alias("total_reviews"),
        F.count_distinct(F.when(in_train, F.col("asin"))).alias("available_items"),
    )
    return counts.withColumn(
        "interactions_logged",
        interaction_log.agg(F.count_distinct("message_id")).scalar(),
    )


def compute_rating_distribution(reviews: DataFrame) -> DataFrame:
    """Compute the count and share of each star rating and of its class (positive or negative)."""
    rating_counts = reviews.groupBy("overall").agg(F.count("*").alias("num_reviews"))
    labeled_counts = materialize(
        rating_counts.withColumn("is_positive", is_liked("overall"))
    )
    class_sizes = dict(
        labeled_counts.groupBy("is_positive").sum("num_reviews").collect()
    )
    total = F.lit(sum(class_sizes.values()))
    class_reviews = F.when(F.col("is_positive") == 1, class_sizes.get(1, 0)).otherwise(
        class_sizes.get(0, 0)
    )
    return labeled_counts.select(
        "overall",
        "num_reviews",
        F.try_divide("num_reviews", total).alias("share"),
        "is_positive",
        class_reviews.cast("bigint").alias("class_reviews"),
        F.try_divide(class_reviews, total).alias("class_share"),
    )


def compute_histograms(
    df: DataFrame, columns: Sequence[str], bins: int = NUM_BINS
) -> DataFrame:
    """Compute equal-width histograms of `columns` as (`feature`, `bin`, `bin_low`, `bin_high`, `num_rows`).

    Empty bins are kept and the last bin includes the maximum. `df` is read twice.
    """
    numeric_df = df.select(*[F.col(name).cast("double") for name in columns])
    values = numeric_df.unpivot([], list(columns), "feature", "value").dropna()
    bounds = values.groupBy("feature").agg(F.min("value"), F.max("value")).collect()
    ranges = create_local_table(
        df.sparkSession,
        [
            (name, low, high) if low < high else (name, low - 0.5, high + 0.5)
            for name, low, high in bounds
        ],
        "feature string, low double, high double",
    )
    range_width = F.col("high") - F.col("low")
    bin_index = F.least(
        F.floor(round_score(bins * (F.col("value") - F.col("low")) / range_width)),
        F.lit(bins - 1),
    )
    binned_values = values.join(ranges, "feature").select(
        *ranges.columns, bin_index.cast("int"), F.lit(1)
    )
    empty_bins = ranges.select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))), F.lit(0)
    )
    return (
        binned_values.union(empty_bins)
        .toDF(*ranges.columns, "bin", "rows")
        .groupBy(*ranges.columns, "bin")
        .agg(F.sum("rows").alias("num_rows"))
        .select(
            "feature",
            "bin",
            (F.col("low") + F.col("bin") * range_width / bins).alias("bin_low"),
            (F.col("low") + (F.col("bin") + 1) * range_width / bins).alias("bin_high"),
            "num_rows",
        )
    )


def compute_feature_histograms(features: DataFrame) -> DataFrame:
    """Compute histograms of review length, helpfulness and engagement."""
    return compute_histograms(features, CHARTED_FEATURES).withColumnRenamed(
        "num_rows", "num_reviews"
    )


def score_histogram(scored: DataFrame) -> DataFrame:
    """Compute the histogram of a model's scores."""
    return compute_histograms(materialize(scored.select("score")), ["score"]).drop(
        "feature"
    )


def sample_age_and_rating(
    features: DataFrame, size: int = SAMPLE_SIZE, seed: int = SEED
) -> DataFrame:
    """Return the age and rating of a deterministic uniform sample of up to `size` reviews.

    Each task retains at most `size` rows.
    """
    points = features.select("row_no", "day_diff", "overall")
    return points.orderBy(
        F.xxhash64(F.lit(f"sample:{seed}"), "row_no"), "row_no"
    ).limit(size)
