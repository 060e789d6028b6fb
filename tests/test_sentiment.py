import math

import pytest
from pyspark.sql import functions as F

from shelfrank.functions.lexicon import load_lexicon, count_word_list_hits
from shelfrank.operators import sentiment
from shelfrank.plans import opinions
from shelfrank.sources import schemas
from tests.comparing import assert_same_rows, auc
from tests.tables import LEXICON, create_df, create_reviews_df

# Expected valence sum per text under the full rule set, given good 2, great 3, bad -2.5, not -0.5, very 1.5.
VALENCE_SUMS = {
    "good": 2,
    "very good": 3,
    "very big good": 2 * (1 + 0.5 * 0.95),
    "not good": -1,
    "not very good": -1.5,
    "not at all good": -1,
    "not that it is good": 2,
    "it is not. good": 2,
    "no, good": 2,
    "doesn't look good": -1.48,
    "good but bad": 2 * 0.5 - 2.5 * 1.5,
    "great. good but bad. great": 3 + 1 - 3.75 + 3,
    "it fell apart": -2.5,
    "it fell. apart": 0,
    "not a waste of money": 1.5,
    "well worth it": 2,
    "it does the": 0,
    "good!!": 2 + 2 * 0.292,
    "bad!!!!!!!!": -2.5 - 4 * 0.292,
    "bad?": -2.5,
    "bad??": -2.5 - 2 * 0.18,
    "drill!!!": 0,
    "not": 0,
    "": 0,
    None: 0,
}


@pytest.fixture(scope="module")
def lexicon(spark):
    return load_lexicon(create_df(spark, "sentiment_lexicon", LEXICON))


def test_each_rule_changes_the_score_as_documented(spark, lexicon):
    scored = sentiment.with_rule_scores(
        create_reviews_df(spark, list(VALENCE_SUMS)).coalesce(1), lexicon
    )
    expected = {
        text: total / math.sqrt(total * total + 15)
        for text, total in VALENCE_SUMS.items()
    }
    assert dict(scored.select("review_text", "compound").collect()) == pytest.approx(
        expected
    )


def test_longest_custom_idiom_matches_and_overrides_negation_and_contrast(
    spark, lexicon
):
    idioms = {"not bad": 1.0, "not bad at all": 3.0, "last but not least": 0.0}
    reviews = create_reviews_df(
        spark, ["not bad", "not bad at all", "last but not least good"]
    ).coalesce(1)
    scored_rows = sentiment.with_rule_scores(reviews, lexicon, idioms=idioms).collect()
    assert [row.compound for row in scored_rows] == pytest.approx(
        [total / math.sqrt(total**2 + 15) for total in (1, 3, 2)]
    )


def test_rules_do_not_cross_review_boundaries(spark, lexicon):
    reviews = create_reviews_df(
        spark, ["very not", "good", "but", "good", "it fell", "apart"]
    ).coalesce(1)
    scored_rows = sentiment.with_rule_scores(reviews, lexicon).collect()
    assert [row.compound for row in scored_rows] == pytest.approx(
        [0, 2 / math.sqrt(19)] * 2 + [0, 0]
    )
    assert [
        row.modified_words for row in sentiment.with_scores(reviews, lexicon).collect()
    ] == [0] * 6


def test_full_rules_have_higher_auc_than_compound_baseline(spark, sample, sample_data):
    labels = sample_data.splits.select("row_no", "is_positive")

    def compute_auc(query):
        scored_pdf = query(spark, sample.folder).join(labels, "row_no").toPandas()
        return auc(scored_pdf.is_positive, scored_pdf.compound)

    assert (
        compute_auc(opinions.sentiment_full_rules)
        > compute_auc(opinions.sentiment_compound)
        > 0.6
    )


def test_full_rules_score_all_edge_case_texts(spark, awkward, awkward_data):
    scored = opinions.sentiment_full_rules(spark, awkward.folder)
    assert (
        scored.where(F.col("compound").between(-1, 1)).count()
        == awkward_data.reviews.count()
    )


def test_method_and_text_column_are_configurable(spark, lexicon):
    reviews = create_df(
        spark, "reviews", [{"row_no": 1, "review_text": "great", "summary": "poor"}]
    )

    def classify(**options):
        row = sentiment.with_annotations(reviews, lexicon, **options).first()
        return row.sentiment, row.sentiment_confidence

    assert classify() == classify(method="both") == ("positive", 1.0)
    assert classify(method="compound") == ("positive", pytest.approx(3 / math.sqrt(24)))
    assert classify(text="summary") == ("negative", 0.25)
    with pytest.raises(ValueError, match="Unknown sentiment method"):
        classify(method="guess")


def test_punctuation_prevents_word_list_match_unless_stripped(spark):
    reviews = create_reviews_df(spark, ["Good! good, GREAT great bad."])
    assert tuple(reviews.select(count_word_list_hits("review_text")).first()[0]) == (
        1,
        0,
    )
    assert tuple(
        reviews.select(
            count_word_list_hits("review_text", strip_punctuation=True)
        ).first()[0]
    ) == (2, 1)


@pytest.mark.parametrize(
    ("period", "sizes"),
    [("second", [1, 1, 1, 1]), ("hour", [2, 1, 1]), ("day", [3, 1])],
)
def test_trend_period_is_configurable(spark, period, sizes):
    rows = [(seconds, "positive") for seconds in (0, 3599, 3600, 86400, -1, None)]
    annotated = spark.createDataFrame(rows, "unix_review_time long, sentiment string")
    trend = sentiment.aggregate_sentiment_by_period(annotated, period)
    assert [
        row.total_reviews for row in trend.orderBy("period_start").collect()
    ] == sizes


def test_streaming_annotations_match_batch(spark, awkward, lexicon, tmp_path):
    stream = spark.readStream.schema(schemas.REVIEWS).parquet(
        f"{awkward.folder}/reviews*"
    )
    annotated = sentiment.with_annotations(stream, lexicon).select(
        "row_no", "asin", *sentiment.ANNOTATION_COLUMNS
    )
    writer = annotated.writeStream.option(
        "checkpointLocation", f"{tmp_path}/checkpoint"
    ).trigger(availableNow=True)
    writer.start(f"{tmp_path}/out").awaitTermination()
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out"), awkward["analyze_review_sentiment"]
    )
