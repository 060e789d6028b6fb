"""Clean the raw review export: deduplicate, impute missing values and drop invalid rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.numbers import count_distinct_with_null, is_valid_rating
from shelfrank.functions.text import fingerprint, word_count
from shelfrank.operators.skew import lookup

TEXT_COLUMNS = ("review_text", "summary")
CLEAN_COLUMNS = (
    "row_no",
    "reviewer_id",
    "asin",
    "overall",
    "review_text",
    "summary",
    "helpful_yes",
    "total_vote",
    "day_diff",
    "unix_review_time",
)

# Matches a bracketed list of counts such as "[3, 5]" and captures its first two entries.
VOTE_LIST_PATTERN = r"\A *+\[ *+(?:([0-9]{1,9}) *+(?:, *+([0-9]{1,9}) *+(?:, *+[0-9]{1,9} *+)*+)?)?\] *+\z"


def dedupe_reviews(reviews: DataFrame, keep_texts: bool = False) -> DataFrame:
    """Deduplicate on all columns except `row_no`, keeping the first occurrence and the row count as `copies`.

    Most jobs need only the text statistics, so by default these are computed before the shuffle and
    a hash is shuffled instead of the text columns. Statistics that a query does not use are pruned.
    """
    text_stats = {
        "review_length": F.length("review_text"),
        "review_word_count": word_count("review_text"),
        "summary_length": F.coalesce(F.length("summary"), F.lit(0)),
    }
    non_text_keys = [
        name for name in reviews.columns if name not in ("row_no", *TEXT_COLUMNS)
    ]
    text_keys = (
        TEXT_COLUMNS if keep_texts else [fingerprint(*TEXT_COLUMNS).alias("digest")]
    )
    has_text = F.coalesce(F.col("review_text") != "", F.lit(False))
    return (
        reviews.withColumns(text_stats)
        .groupBy(*non_text_keys, *text_keys, has_text.alias("has_text"))
        .agg(
            F.min("row_no").alias("row_no"),
            F.count("*").alias("copies"),
            *[F.max(name).alias(name) for name in text_stats],
        )
        .drop("digest")
    )


def fill_missing_votes(reviews: DataFrame) -> DataFrame:
    """Fill null vote counts from the `helpful` string, defaulting to 0, and flag whether it is `well_formed`."""

    def extract_vote_count(group_index: int) -> Column:
        return F.concat(
            F.lit("0"), F.regexp_extract("helpful", VOTE_LIST_PATTERN, group_index)
        ).cast("int")

    return reviews.withColumns(
        {
            "helpful_yes": F.coalesce("helpful_yes", extract_vote_count(1), F.lit(0)),
            "total_vote": F.coalesce("total_vote", extract_vote_count(2), F.lit(0)),
            "well_formed": F.coalesce(
                F.col("helpful").rlike(VOTE_LIST_PATTERN), F.lit(False)
            ),
        }
    )


def compute_median_age(deduped: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the exact median of `day_diff` as `median_age`, using pre-aggregated counts per distinct day."""
    day_counts = deduped.groupBy(*group_cols, "day_diff").count()
    return day_counts.groupBy(*group_cols).agg(
        F.percentile("day_diff", 0.5, F.col("count")).alias("median_age")
    )


def impute_ages(deduped: DataFrame, median_of: DataFrame | None = None) -> DataFrame:
    """Fill null `day_diff` with the median, optionally computed from `median_of`, a cheaper copy of the same rows."""
    median = compute_median_age(deduped if median_of is None else median_of).scalar()
    return deduped.withColumn("day_diff", F.coalesce("day_diff", median))


def impute_ages_by_group(deduped: DataFrame, group_col: str) -> DataFrame:
    """Fill null `day_diff` with the median of the row's group."""
    with_median = lookup(
        deduped,
        compute_median_age(deduped, group_col),
        [group_col],
        spread_by=["row_no"],
    )
    return with_median.withColumn(
        "day_diff", F.coalesce("day_diff", "median_age")
    ).drop("median_age")


def valid_reviews(deduped: DataFrame) -> DataFrame:
    """Keep deduplicated reviews with a valid rating and non-empty text, and fill their missing vote counts."""
    return fill_missing_votes(
        deduped.filter(is_valid_rating("overall") & F.col("has_text"))
    )


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """Run all cleaning steps, keeping the text columns. The median age is computed before invalid rows are dropped."""
    deduped = impute_ages(
        dedupe_reviews(reviews, keep_texts=True), median_of=dedupe_reviews(reviews)
    )
    return valid_reviews(deduped).fillna({"summary": ""}).select(*CLEAN_COLUMNS)


def clean_report(deduped: DataFrame) -> DataFrame:
    """Count input, dropped and clean rows, attributing each dropped row to the first rule that removes it."""
    is_rating_missing = F.col("overall").isNull() | F.isnan("overall")
    has_valid_rating = ~is_rating_missing & is_valid_rating("overall")
    is_clean = has_valid_rating & F.col("has_text")
    input_rows = F.coalesce(F.sum("copies"), F.lit(0))
    return deduped.agg(
        input_rows.alias("input_rows"),
        (input_rows - F.count("*")).alias("duplicates_removed"),
        F.count_if(is_rating_missing).alias("missing_rating"),
        F.count_if(~is_rating_missing & ~has_valid_rating).alias("bad_rating"),
        F.count_if(has_valid_rating & ~is_clean).alias("empty_text"),
        F.count_if(is_clean).alias("clean_rows"),
        count_distinct_with_null("reviewer_id", is_clean).alias("num_users"),
        count_distinct_with_null("asin", is_clean).alias("num_items"),
    )
