"""Tests for operator correctness and partition balance under skew, with one key holding a third of the rows."""

import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfrank.models import implicit
from shelfrank.operators.grouping import map_groups
from shelfrank.operators.keywords import product_keywords
from shelfrank.operators.ordering import (
    sample_by_hash,
    with_row_number,
    with_running_totals,
    top_k,
)
from shelfrank.operators.skew import lookup, estimate_salt_buckets
from shelfrank.operators.tfidf import fit_text_model
from shelfrank.plans.index import all_queries
from shelfrank.runtime import collect_at_most, collect_bounded, spread
from tests.comparing import assert_same_rows
from tests.tables import create_df

NUM_ROWS = 60_000


@pytest.fixture
def cluster_like(configure):
    """Disable automatic broadcast joins and shuffle partition coalescing."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


def create_skewed_df(spark, hot_key=7):
    key = F.when(F.col("id") % 3 == 0, F.lit(hot_key)).otherwise(F.col("id") % 1000)
    return spark.range(NUM_ROWS, numPartitions=6).select(
        "id", key.alias("key"), (F.hash("id") % 50).alias("amount")
    )


def largest_partition_fraction(df) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    ("hot_key", "how"), [(7, "inner"), (None, "inner"), (5000, "left")]
)
def test_lookup_salts_hot_key_without_dropping_rows(spark, cluster_like, hot_key, how):
    fact_df = create_skewed_df(spark, hot_key)
    dim_rows = [(key, copy) for key in [None, *range(900)] for copy in "ab"]
    dim_df = spark.createDataFrame(dim_rows, "key long, copy string")
    salted_df = lookup(fact_df, dim_df, ["key"], spread_by=["id"], how=how)
    unsalted_df = fact_df.join(dim_df, fact_df.key.eqNullSafe(dim_df.key), how).drop(
        dim_df.key
    )
    assert (
        salted_df.exceptAll(unsalted_df).isEmpty()
        and salted_df.count() == unsalted_df.count()
    )
    assert (
        largest_partition_fraction(salted_df)
        < 0.22
        < largest_partition_fraction(unsalted_df)
    )


def test_only_hot_keys_are_salted(spark):
    df = create_skewed_df(spark)
    salt_buckets = df.select(
        "key", estimate_salt_buckets(df, ["key"]).alias("pieces")
    ).distinct()
    salted_keys = dict(salt_buckets.filter("pieces > 1").collect())
    assert list(salted_keys) == [7] and salted_keys[7] > 8


def test_hot_product_keyword_and_term_counts_merge_across_tasks_and_batches(
    spark, cluster_like, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 200)
    word = F.concat(F.lit("word"), F.abs("amount"))
    reviews = create_skewed_df(spark).select(
        F.col("id").alias("row_no"),
        F.col("key").cast("string").alias("asin"),
        word.alias("review_text"),
        F.lit("").alias("summary"),
    )
    counts = reviews.groupBy("asin", "review_text").agg(
        F.count("*").alias("freq"), F.min("row_no").alias("first")
    )
    top_words = top_k(counts, ["asin"], [F.desc("freq"), "first"], 3).withColumnRenamed(
        "review_text", "word"
    )
    assert_same_rows(
        product_keywords(reviews, count=3),
        top_words.select("asin", "rank", "word", "freq"),
    )

    weights = fit_text_model(reviews, create_df(spark, "stop_words", [])).weights()
    assert_same_rows(
        weights.drop("weight"), counts.drop("first").toDF("asin", "term", "term_count")
    )


@pytest.mark.parametrize("count", [0, 10, 50_000])
def test_hash_sample_has_requested_size_regardless_of_partitioning(spark, count):
    single_partition, multi_partition = (
        sample_by_hash(spark.range(count, numPartitions=n), ["id"], 64, count).collect()
        for n in (1, 7)
    )
    assert single_partition == multi_partition and len(single_partition) == min(
        count, 64
    )


def test_running_totals_split_hot_key_across_partitions(spark, cluster_like):
    df = create_skewed_df(spark)
    totals = with_running_totals(
        df, ["key"], [F.desc("id")], {"so_far": F.col("amount")}
    )
    window = Window.partitionBy("key")
    expected = df.withColumns(
        {
            "so_far": F.sum("amount").over(window.orderBy(F.desc("id"))),
            "so_far_total": F.sum("amount").over(window),
        }
    )
    assert_same_rows(totals.select(expected.columns), expected)
    assert largest_partition_fraction(totals) < 0.22


@pytest.mark.parametrize("count", [0, 1, 3, 5000])
def test_row_numbers_have_no_gaps(spark, cluster_like, count):
    numbered = with_row_number(
        spark.range(count).select(F.xxhash64("id").alias("value")), ["value"], "number"
    )
    assert [row.number for row in sorted(numbered.collect())] == list(range(count))


def test_top_k_applies_group_limit_before_shuffle(spark):
    plan = get_physical_plan(top_k(create_skewed_df(spark), ["key"], ["id"], 500))
    assert re.search(r"Exchange.*WindowGroupLimit[^\n]*Partial", plan, re.DOTALL)


def test_partial_aggregation_of_hot_product_preserves_implicit_factors(
    spark, monkeypatch
):
    train = create_skewed_df(spark).selectExpr(
        "string(hash(id) % 900) reviewer_id", "string(key) asin", "1 is_positive"
    )
    monkeypatch.setattr(implicit, "ITERATIONS", 1)

    def fit_user_factors(max_gathered_likes):
        monkeypatch.setattr(implicit, "MAX_GATHERED_LIKES", max_gathered_likes)
        return [
            row.factors
            for row in sorted(implicit.fit_implicit_factors(train, dim=4)[0].collect())
        ]

    assert np.allclose(fit_user_factors(100), fit_user_factors(NUM_ROWS), atol=1e-6)


def test_implicit_factors_shuffle_vectors_per_block_not_per_interaction(
    spark, monkeypatch
):
    train = spark.range(40_000).selectExpr(
        "string(id % 200) reviewer_id", "string(id div 200) asin", "1 is_positive"
    )
    joined_row_counts = []

    def lookup_spy(*args, **kwargs):
        joined = lookup(*args, **kwargs)
        joined_row_counts.append(joined.count())
        return joined

    monkeypatch.setattr(implicit, "ITERATIONS", 1)
    monkeypatch.setattr(implicit, "cores", lambda _: 4)
    monkeypatch.setattr(implicit, "lookup", lookup_spy)
    users, items = implicit.fit_implicit_factors(train, dim=4)
    assert users.count() == items.count() == 200 and joined_row_counts == [
        4 * 200,
        4 * 200,
    ]


def test_spread_repartitions_only_small_inputs(spark):
    assert "Exchange" in get_physical_plan(spread(spark.range(100_000), "id"))
    assert "Exchange" not in get_physical_plan(spread(spark.range(10**10), "id"))


def test_collect_helpers_enforce_row_limit(spark):
    assert collect_at_most(spark.range(5), 5).num_rows == 5
    assert collect_at_most(spark.range(10**12), 5) is None
    with pytest.raises(ValueError, match="at most 5 rows in a word list"):
        collect_bounded(spark.range(6), 5, "a word list")


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("parse_helpful_votes", {"row_no", "helpful", "helpful_yes", "total_vote"}),
        ("dataset_stats_approx", {"reviewer_id", "asin", "day_diff"}),
        ("product_sentiment", {"row_no", "asin", "review_text"}),
    ],
)
def test_scans_prune_unused_columns(spark, sample, name, columns):
    (schema,) = re.findall(
        r"ReadSchema: struct<(.*)>",
        get_physical_plan(all_queries()[name](spark, sample.folder)),
    )
    assert set(re.findall(r"(\w+):", schema)) == columns


def test_deduplication_avoids_shuffling_text_and_prunes_unused_metrics(spark, sample):
    plan = get_physical_plan(all_queries()["hash_split"](spark, sample.folder))
    assert "review_text" not in plan[: plan.index("partial_min")]
    assert "ArrowEvalPython" not in plan
    assert "GreaterThanOrEqual(overall,1.0)" in plan


def test_map_groups_reassembles_groups_split_across_batches(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)

    def count_rows(group):
        yield pa.record_batch({"key": group["key"][:1], "rows": [len(group)]})

    df = spark.range(100).select((F.col("id") % 4).alias("key"))
    counts = map_groups(df, ["key"], count_rows, "key bigint, rows bigint")
    assert sorted(counts.collect()) == [(key, 25) for key in range(4)]
