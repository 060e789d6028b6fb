"""Tests that approximate and sampling queries stay within their documented error bounds."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfrank.operators import evaluation, exploration, splits
from shelfrank.plans import content, preparation, quality, recommendations, reporting
from tests.comparing import assert_same_rows, auc


@pytest.fixture(params=["sample", "awkward"])
def tables(request):
    return request.getfixturevalue(request.param)


def assert_approximate_top_k(
    actual, exact_top_k, exact_scores, query_col, item_col, score_col
):
    """Assert that results are unique, correctly scored and ranked, and reach 90% recall, allowing for ties."""
    actual = actual.merge(
        exact_scores, on=[query_col, item_col], suffixes=("", "_true"), how="left"
    )
    assert np.allclose(
        actual[score_col], actual[f"{score_col}_true"], rtol=0, atol=2e-9
    )
    ordered = actual.sort_values(
        [query_col, score_col, item_col], ascending=[True, False, True]
    )
    assert list(ordered["rank"]) == list(ordered.groupby(query_col).cumcount() + 1)
    assert not actual.duplicated([query_col, item_col]).any()
    assert (
        actual[score_col]
        >= actual[query_col].map(exact_top_k.groupby(query_col)[score_col].min())
    ).sum() >= 0.9 * len(exact_top_k)


def test_approx_similar_products_meet_recall_target(spark, tables):
    exact_top_k = tables["similar_products"].to_pandas()
    exact_scores = tables["text_similarities"].to_pandas()
    actual = content.similar_products_approx(spark, tables.folder).toPandas()
    assert_approximate_top_k(
        actual, exact_top_k, exact_scores, "asin", "neighbor_asin", "similarity"
    )


def test_approx_item_reach_is_within_tolerance(spark, tables):
    reviews_by_asin = tables.query("FROM reviews").to_pandas().groupby("asin")
    rows = reporting.item_reach_approx(spark, tables.folder).collect()
    assert {
        row.asin: row.review_count for row in rows
    } == reviews_by_asin.size().to_dict()
    expected_reach = reviews_by_asin.reviewer_id.nunique().to_dict()
    assert {row.asin: row.unique_users for row in rows} == pytest.approx(
        expected_reach, rel=0.1, abs=3
    )


def test_approx_dataset_stats_are_within_tolerance(spark, tables):
    stats = reporting.dataset_stats_approx(spark, tables.folder).first()
    reviews = tables.query("FROM reviews").to_pandas()
    assert stats.total_rows == len(reviews)
    assert stats.num_users == pytest.approx(
        reviews.reviewer_id.nunique(), rel=0.05, abs=2
    )
    assert stats.num_items == pytest.approx(reviews.asin.nunique(), rel=0.05, abs=2)
    ages = reviews.day_diff.dropna()
    assert (
        max(
            (ages < stats.median_day_diff).mean(), (ages > stats.median_day_diff).mean()
        )
        <= 0.51
    )


def test_approx_item_reach_is_accurate_and_ignores_duplicates(spark):
    cardinalities = {
        "none": 0,
        "one": 1,
        "few": 30,
        "many": 3000,
        "mid": 12_000,
        "hot": 150_000,
    }
    reviews_df = (
        spark.createDataFrame(cardinalities.items(), ["asin", "size"])
        .select("asin", F.explode(F.sequence(F.lit(0), "size")).alias("number"))
        .select(
            "asin",
            F.when(F.col("number") > 0, F.concat("asin", "number")).alias(
                "reviewer_id"
            ),
        )
    )
    reach_df = exploration.estimate_item_reach(reviews_df)
    assert {row.asin: row.unique_users for row in reach_df.collect()} == pytest.approx(
        cardinalities, rel=0.1
    )
    assert {
        row.asin: row.review_count - 1 for row in reach_df.collect()
    } == cardinalities
    reach_with_duplicates_df = exploration.estimate_item_reach(
        reviews_df.union(reviews_df).repartition(5)
    )
    assert_same_rows(
        reach_with_duplicates_df.drop("review_count"), reach_df.drop("review_count")
    )


@pytest.mark.parametrize(
    "spread", [1.0, 1e-6, 0.0], ids=["wide", "crowded", "all tied"]
)
def test_exact_and_approx_auc_across_score_distributions(spark, spread):
    rng = np.random.default_rng(0)
    labels = rng.integers(2, size=6000)
    scores = np.round(0.5 + spread * (rng.beta(2 + labels, 2) - 0.5), 9)
    scores[::3] = scores[0]
    scored_df = spark.createDataFrame(
        pa.table({"label": labels, "score": scores})
    ).repartition(4)
    estimate = evaluation.estimate_auc(scored_df).first()
    assert (estimate.positives, estimate.negatives) == (
        labels.sum(),
        6000 - labels.sum(),
    )
    assert estimate.auc == pytest.approx(auc(labels, scores), abs=0.001)
    exact = evaluation.compute_validation_metrics(
        evaluation.count_labels_by_score(scored_df)
    ).first()
    assert exact.auc == pytest.approx(auc(labels, scores))


def test_approx_auc_and_quartiles_of_stored_model(spark, tables):
    scored = tables["score_mf"].to_pandas()
    estimate = quality.auc_approx(spark, tables.folder).first()
    assert estimate.auc == pytest.approx(auc(scored.label, scored.score), abs=0.001)
    for row in quality.score_quantiles_approx(spark, tables.folder).collect():
        scores = scored.score[scored.label == row.label]
        assert (row.num_rows, row.min_score, row.max_score) == (
            len(scores),
            scores.min(),
            scores.max(),
        )
        for name, quantile in evaluation.QUARTILES.items():
            assert (scores < row[name]).mean() <= quantile + 0.01 and (
                scores > row[name]
            ).mean() <= 1.01 - quantile


def test_hash_split_has_expected_proportions_and_stable_assignments(
    spark, sample, sample_data
):
    full_df = preparation.hash_split(spark, sample.folder)
    rows = full_df.toPandas().sort_values("row_no")
    halves = rows[: len(rows) // 2], rows[len(rows) // 2 :]
    for group in (*halves, rows[rows.is_positive == 0], rows[rows.is_positive == 1]):
        for name, ratio in zip(splits.SPLITS, (0.7, 0.1, 0.2)):
            assert abs(
                (group.split == name).sum() - len(group) * ratio
            ) <= 4 * math.sqrt(len(group) * ratio * (1 - ratio))
    subset_df = splits.hash_split(
        sample_data.valid_reviews.where("overall > 2").repartition(3)
    )
    assert subset_df.select(full_df.columns).exceptAll(full_df).isEmpty()


def test_recency_sample_is_uniform_subset_of_clean_reviews(spark, tables):
    sampled = reporting.recency_sample(spark, tables.folder).toPandas()
    clean = (
        tables["clean_reviews"].to_pandas().assign(place=lambda pdf: pdf.row_no.rank())
    )
    matched = sampled.merge(clean)
    assert (
        len(matched)
        == matched.row_no.nunique()
        == len(sampled)
        == min(1000, len(clean))
    )
    for column in ("overall", "day_diff", "place"):
        assert abs(matched[column].mean() - clean[column].mean()) <= 4 * clean[
            column
        ].std() / math.sqrt(len(sampled))


def test_approx_queries_handle_empty_input(spark, empty):
    assert tuple(reporting.dataset_stats_approx(spark, empty.folder).first()) == (
        0,
        0,
        0,
        None,
    )
    assert tuple(quality.auc_approx(spark, empty.folder).first()) == (0, 0, None)
    for query in (
        content.similar_products_approx,
        recommendations.recommend_mf_approx,
        reporting.recency_sample,
    ):
        assert query(spark, empty.folder).isEmpty()
