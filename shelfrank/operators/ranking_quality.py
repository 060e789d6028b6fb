"""Quality metrics for rankings and recommendation lists, and a check for label leakage through item ids."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.functions.numbers import round_score
from shelfrank.operators.evaluation import CUTOFFS, compute_validation_metrics
from shelfrank.operators.ids import synthetic_item_id
from shelfrank.operators.ordering import top_k
from shelfrank.runtime import create_local_table, materialize


def compute_user_ranking_metrics(
    scored: DataFrame, cutoffs: Sequence[int] = CUTOFFS
) -> DataFrame:
    """Compute precision, recall, average precision and NDCG at each cutoff for each user with a positive label."""
    predictions = materialize(scored.select("user_id", "row_no", "label", "score"))
    relevant_counts = (
        predictions.filter(F.col("label") == 1)
        .groupBy("user_id")
        .agg(F.count("*").alias("relevant"))
    )
    top_ranked = top_k(
        predictions, ["user_id"], [F.desc("score"), "row_no"], max(cutoffs)
    ).withColumn(
        "found", F.sum("label").over(Window.partitionBy("user_id").orderBy("rank"))
    )
    hit = F.when(F.col("rank") <= F.col("k"), F.col("label")).otherwise(0)
    max_hits = F.least("relevant", "k")
    return (
        top_ranked.join(relevant_counts, "user_id")
        .withColumn("k", F.explode(F.lit(list(cutoffs))))
        .groupBy("user_id", "k", "relevant")
        .agg(
            (F.sum(hit) / F.col("k")).alias("precision_at_k"),
            (F.sum(hit) / F.col("relevant")).alias("recall_at_k"),
            (F.sum(hit * F.col("found") / F.col("rank")) / max_hits).alias("ap_at_k"),
            (
                F.sum(hit * _discounted_gain()) / _ideal_dcg(max_hits, max(cutoffs))
            ).alias("ndcg_at_k"),
        )
        .drop("relevant")
    )


def evaluate_recommendations(
    recs_by_method: Mapping[str, DataFrame],
    ground_truth: DataFrame,
    eval_users: DataFrame,
    k: int,
) -> DataFrame:
    """Compute mean precision, recall and NDCG at `k` and the number of distinct recommended products per method.

    `eval_users` holds each evaluated `reviewer_id` and its number of `relevant` pairs in `ground_truth`. Per-user
    metrics are sums over hits, so the means can be computed without grouping by user.
    """
    tagged_recs = [
        df.select(F.lit(name).alias("method"), "reviewer_id", "rank", "asin")
        for name, df in recs_by_method.items()
    ]
    top_recs = (
        reduce(DataFrame.union, tagged_recs)
        .filter(F.col("rank") <= k)
        .join(eval_users, "reviewer_id")
    )
    labeled_recs = top_recs.join(
        ground_truth.withColumn("hit", F.lit(1)), ["reviewer_id", "asin"], "left"
    )
    hit = F.col("hit")
    metric_terms = {
        f"precision_at_{k}": hit / k,
        f"recall_at_{k}": hit / F.col("relevant"),
        f"ndcg_at_{k}": hit
        * _discounted_gain()
        / _ideal_dcg(F.least("relevant", F.lit(k)), k),
    }
    sums = labeled_recs.groupBy("method").agg(
        *[F.sum(term).alias(name) for name, term in metric_terms.items()],
        F.count_distinct("asin").alias("products_listed"),
    )
    num_users = F.lit(eval_users.count()).cast("bigint")
    methods = create_local_table(
        ground_truth.sparkSession, [(name,) for name in recs_by_method], "method string"
    )
    means = [F.try_divide(name, num_users).alias(name) for name in metric_terms]
    method_totals = methods.join(sums, "method", "left").fillna(0)
    return method_totals.select(
        "method", num_users.alias("num_users"), *means, "products_listed"
    )


def check_label_leakage(splits: DataFrame) -> DataFrame:
    """Compute the test AUC of predicting the label from the item id alone, for natural and synthetic ids."""
    id_modes = {
        "natural": F.col("asin"),
        "synthetic": synthetic_item_id().cast("string"),
    }
    reviews = splits.withColumns(id_modes).unpivot(
        ["split", "is_positive"], list(id_modes), "id_mode", "item"
    )
    is_train = F.col("split") == "train"
    is_test = F.col("split") == "test"
    is_positive = F.col("is_positive") == 1
    item_stats = materialize(
        reviews.groupBy("id_mode", "item").agg(
            F.avg(F.when(is_train, F.col("is_positive"))).alias("train_rate"),
            F.count_if(is_test & is_positive).alias("positives"),
            F.count_if(is_test & ~is_positive).alias("negatives"),
        )
    )
    overall_rate = splits.filter(is_train).agg(F.avg("is_positive")).first()[0]
    label_counts = item_stats.groupBy(
        "id_mode",
        round_score(F.coalesce("train_rate", F.lit(overall_rate))).alias("score"),
    ).agg(F.sum("positives").alias("positives"), F.sum("negatives").alias("negatives"))
    item_counts = item_stats.groupBy("id_mode").agg(
        F.count("train_rate").alias("num_items")
    )
    return (
        create_local_table(
            splits.sparkSession, [(mode,) for mode in id_modes], "id_mode string"
        )
        .join(item_counts, "id_mode", "left")
        .join(
            compute_validation_metrics(label_counts, ["id_mode"]).select(
                "id_mode", "auc"
            ),
            "id_mode",
            "left",
        )
        .fillna({"num_items": 0})
    )


def _discounted_gain() -> Column:
    return 1 / F.log2(F.col("rank") + 1)


def _ideal_dcg(num_hits: Column, max_rank: int) -> Column:
    """Return the DCG of a ranking whose first `num_hits` positions are all hits."""
    cumulative_gains = accumulate(
        1 / math.log2(rank + 1) for rank in range(1, max_rank + 1)
    )
    return F.element_at(F.lit(list(cumulative_gains)), num_hits.cast("int"))
