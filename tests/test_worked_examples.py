"""Small test cases with expected results computed by hand, independently of the SQL queries."""

from datetime import timedelta
from math import log2

import pytest

from shelfrank.operators.ranking_quality import (
    evaluate_recommendations,
    compute_user_ranking_metrics,
)
from shelfrank.operators.requests import flag_cache_hits, validate_requests
from shelfrank.runtime import create_local_table
from tests.tables import START_TIME, create_df


def test_repeated_request_hits_cache_until_invalidated_by_interaction(spark):
    request_specs = [
        (0, 1, 10, "hybrid"),
        (1, 1, None, None),
        (2, 1, 5, "hybrid"),
        (3, 1, 10, "hybrid"),
        (3, 1, 10, "hybrid"),
    ]
    request_specs += [(4, 2, 10, "hybrid"), (6, 2, 10, "hybrid")]
    requests = [
        (request_id, START_TIME + timedelta(minutes=minute), *rest)
        for request_id, (minute, *rest) in enumerate(request_specs)
    ]
    interactions = [
        (1, START_TIME + timedelta(minutes=3), 1, 7, "view"),
        (2, START_TIME + timedelta(minutes=5), 2, None, "view"),
    ]
    flagged_df = flag_cache_hits(
        validate_requests(create_df(spark, "rec_requests", requests)),
        create_df(spark, "interactions", interactions),
    )
    assert [
        row.request_id
        for row in flagged_df.filter("from_cache").orderBy("request_id").collect()
    ] == [1, 4, 6]


def test_ranking_metrics_for_single_user(spark):
    rows = [
        (1, 1, 0, 0.9),
        (1, 2, 1, 0.8),
        (1, 3, 1, 0.5),
        (1, 4, 1, 0.5),
        (2, 5, 0, 0.9),
    ]
    scored = create_local_table(
        spark, rows, "user_id bigint, row_no bigint, label int, score double"
    )
    (metrics,) = compute_user_ranking_metrics(scored, cutoffs=[3]).collect()
    ndcg = (1 / log2(3) + 1 / 2) / (1 + 1 / log2(3) + 1 / 2)
    assert tuple(metrics) == pytest.approx(
        (1, 3, 2 / 3, 2 / 3, (1 / 2 + 2 / 3) / 3, ndcg)
    )


def test_evaluation_includes_users_without_recommendations(spark):
    rows = [("ann", 1, "x"), ("ann", 2, "y"), ("ann", 3, "z"), ("unjudged", 1, "w")]
    recommendations = create_local_table(
        spark, rows, "reviewer_id string, rank int, asin string"
    )
    relevant_items = create_local_table(
        spark,
        [("ann", "y"), ("ann", "z"), ("bob", "x")],
        "reviewer_id string, asin string",
    )
    relevant_counts = create_local_table(
        spark, [("ann", 2), ("bob", 1)], "reviewer_id string, relevant bigint"
    )
    (metrics,) = evaluate_recommendations(
        {"mine": recommendations}, relevant_items, relevant_counts, k=2
    ).collect()
    assert tuple(metrics) == pytest.approx(
        ("mine", 2, 1 / 4, 1 / 4, 1 / (log2(3) + 1) / 2, 2)
    )
