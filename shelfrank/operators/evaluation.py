"""Exact evaluation metrics and curves over scored rows (`model`, `row_no`, `label`, `score`).

Scores are probabilities with nine decimal places. Tied scores are aggregated before sorting, and the
distinct scores are sorted within 1,001 buckets of at most one million values each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.functions.numbers import double_array, safe_divide
from shelfrank.operators.ordering import with_running_totals
from shelfrank.runtime import create_local_table, materialize

NUM_SCORE_BUCKETS = 1000
CUTOFFS = (5, 10, 20)
MAX_ROW_LOSS = 100.0
QUARTILES = {
    "min_score": 0.0,
    "q1_score": 0.25,
    "median_score": 0.5,
    "q3_score": 0.75,
    "max_score": 1.0,
}
# The error of the estimated AUC is at most 1 / AUC_QUANTILES + 2 / SKETCH_ACCURACY.
AUC_QUANTILES, SKETCH_ACCURACY = 2000, 10_000

# Maps the column name of each of the twelve model metrics to its title in reports.
METRIC_TITLES = {
    "auc": "AUC",
    "accuracy": "Accuracy",
    "precision": "Precision",
    "recall": "Recall",
    "f1": "F1 Score",
    **{
        f"{name}_at_{k}": f"{name.title()}@{k}"
        for k in CUTOFFS
        for name in ("precision", "recall")
    },
    "mean_ap": "MAP",
}


def predicts_positive() -> Column:
    """Return whether `score` predicts label 1. A score of exactly 0.5 predicts label 0."""
    return F.col("score") > 0.5


def count_labels_by_score(
    scored: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count the `positives` and `negatives` for each distinct score."""
    return scored.groupBy(*group_cols, "score").agg(
        F.count_if(F.col("label") == 1).alias("positives"),
        F.count_if(F.col("label") == 0).alias("negatives"),
    )


def compute_validation_metrics(
    label_counts: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute `num_rows`, log `loss`, `auc`, `precision`, `recall` and `f1` in one pass.

    `label_counts` is the output of `count_labels_by_score`. AUC counts concordant pairs (`wins`): a positive
    outranks the lower-scored negatives in its own score bucket (`slice`) and all negatives in lower buckets.
    """
    positives = F.col("positives")
    negatives = F.col("negatives")
    score = F.col("score")
    cumulative_window = Window.partitionBy(*group_cols, "slice").orderBy("score")
    bucket_totals = (
        label_counts.withColumn("slice", _score_bucket())
        .withColumn(
            "wins",
            positives * (F.sum(negatives).over(cumulative_window) - negatives / 2),
        )
        .groupBy(*group_cols, "slice")
        .agg(
            *_confusion_sums(),
            F.sum("wins").alias("wins"),
            F.sum(
                positives * _capped_log_loss(score)
                + negatives * _capped_log_loss(1 - score)
            ).alias("loss"),
        )
    )
    cross_bucket_concordant_pairs = F.aggregate(
        F.sort_array(F.collect_list(F.struct("slice", "positives", "negatives"))),
        F.struct(F.lit(0.0).alias("wins"), F.lit(0.0).alias("lower")),
        lambda acc, bucket: F.struct(
            (acc.wins + bucket.positives * acc["lower"]).alias("wins"),
            (acc["lower"] + bucket.negatives).alias("lower"),
        ),
    )["wins"]
    totals = bucket_totals.groupBy(*group_cols).agg(
        *[
            F.sum(name).alias(name)
            for name in ("positives", "negatives", "hits", "false_alarms", "loss")
        ],
        (F.sum("wins") + cross_bucket_concordant_pairs).alias("wins"),
    )
    return totals.select(
        *group_cols,
        F.coalesce(positives + negatives, F.lit(0)).alias("num_rows"),
        F.try_divide("loss", positives + negatives).alias("loss"),
        *[
            metric.alias(name)
            for name, metric in _threshold_metrics().items()
            if name != "accuracy"
        ],
    )


def compute_model_metrics(scored: DataFrame, model_names: Sequence[str]) -> DataFrame:
    """Compute the twelve metrics, one row per model. Rows are ranked by descending score, then by `row_no`.

    `scored` is read twice.
    """
    predictions = scored.select("model", "row_no", "label", "score")
    increments = {"position": F.lit(1), "found": F.col("label")}
    ranked = with_running_totals(
        predictions, ["model"], [F.desc("score"), "row_no"], increments
    )
    label = F.col("label")
    position = F.col("position")
    cumulative_positives = F.col("found")
    ranking_terms = {
        "precision_sum": label * cumulative_positives / position,
        **{f"found_at_{k}": F.when(position <= k, label) for k in CUTOFFS},
    }
    per_score = ranked.groupBy("model", "score").agg(
        F.sum(label).alias("positives"),
        F.sum(1 - label).alias("negatives"),
        F.max(cumulative_positives).alias("found"),
        *[F.sum(term).alias(name) for name, term in ranking_terms.items()],
    )
    totals = per_score.groupBy("model").agg(
        *_confusion_sums(),
        F.sum(
            F.col("negatives") * (cumulative_positives - F.col("positives") / 2)
        ).alias("wins"),
        *[F.sum(name).alias(name) for name in ranking_terms],
    )
    metrics = {
        **_threshold_metrics(),
        **{
            f"precision_at_{k}": safe_divide(f"found_at_{k}", F.lit(k)) for k in CUTOFFS
        },
        **{
            f"recall_at_{k}": safe_divide(f"found_at_{k}", "positives") for k in CUTOFFS
        },
        "mean_ap": safe_divide("precision_sum", "positives"),
    }
    models_df = create_local_table(
        scored.sparkSession, [(model,) for model in model_names], "model string"
    )
    return models_df.join(totals, "model", "left").select(
        "model", *[metrics[n].alias(n) for n in METRIC_TITLES]
    )


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """Return the count and percentage for all four combinations of true and predicted label."""
    cells = [
        F.struct(
            F.lit(label).alias("label"),
            F.lit(predicted).alias("predicted"),
            _confusion_count(label, predicted).alias("num_rows"),
            safe_divide(100 * _confusion_count(label, predicted), F.count("*")).alias(
                "percentage"
            ),
        )
        for label in (0, 1)
        for predicted in (0, 1)
    ]
    return scored.agg(F.array(*cells).alias("cells")).select(F.inline("cells"))


def classification_report(scored: DataFrame) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, their macro and weighted averages, and accuracy."""

    def class_metrics(label: int) -> Column:
        tp = _confusion_count(label, label)
        fn = _confusion_count(label, 1 - label)
        fp = _confusion_count(1 - label, label)
        return F.struct(
            safe_divide(tp, tp + fp).alias("precision"),
            safe_divide(tp, tp + fn).alias("recall"),
            safe_divide(2 * tp, 2 * tp + fn + fp).alias("f1"),
            (tp + fn).alias("support"),
        )

    summary = scored.agg(
        class_metrics(0).alias("negative"),
        class_metrics(1).alias("positive"),
        safe_divide(
            _confusion_count(0, 0) + _confusion_count(1, 1), F.count("*")
        ).alias("accuracy"),
        F.count("*").alias("all_rows"),
    )
    neg = F.col("negative")
    pos = F.col("positive")
    total_rows = F.col("all_rows")
    metric_names = ("precision", "recall", "f1")
    null_double = F.lit(None).cast("double")
    weighted_avgs = [
        safe_divide(neg[name] * neg.support + pos[name] * pos.support, total_rows)
        for name in metric_names
    ]
    report_rows = {
        "Negative": [*(neg[name] for name in metric_names), neg.support],
        "Positive": [*(pos[name] for name in metric_names), pos.support],
        "accuracy": [null_double, null_double, F.col("accuracy"), total_rows],
        "macro avg": [
            *((neg[name] + pos[name]) / 2 for name in metric_names),
            total_rows,
        ],
        "weighted avg": [*weighted_avgs, total_rows],
    }
    cells = [
        cell
        for entry, values in report_rows.items()
        for cell in (F.lit(entry), *values)
    ]
    return summary.select(F.stack(F.lit(len(report_rows)), *cells)).toDF(
        "entry", *metric_names, "support"
    )


def roc_points(scored: DataFrame) -> DataFrame:
    """Compute one model's ROC curve: the origin, then one point per distinct score, numbered from the highest."""
    label_counts = materialize(count_labels_by_score(scored, ["model"]))
    points = _cumulative_counts(label_counts).select(
        "point",
        F.col("score").alias("threshold"),
        F.try_divide("false_alarms", "false_alarms_total").alias("fpr"),
        F.try_divide("hits", "hits_total").alias("tpr"),
    )
    origin_rates = [F.when(F.sum(name) > 0, 0.0) for name in ("negatives", "positives")]
    return points.union(label_counts.agg(F.lit(0), F.lit(None), *origin_rates))


def pr_points(scored: DataFrame) -> DataFrame:
    """Compute one model's precision-recall curve, with its step-wise `average_precision` on every row."""
    curve = materialize(
        _cumulative_counts(
            materialize(count_labels_by_score(scored, ["model"]))
        ).select(
            "point",
            F.col("score").alias("threshold"),
            safe_divide("hits", F.col("hits") + F.col("false_alarms")).alias(
                "precision"
            ),
            safe_divide("hits", "hits_total").alias("recall"),
            safe_divide("positives", "hits_total").alias("recall_gain"),
        )
    )
    average_precision = curve.agg(
        F.coalesce(F.sum(F.col("precision") * F.col("recall_gain")), F.lit(0.0))
    ).first()[0]
    schema = "point bigint, threshold double, precision double, recall double"
    origin = create_local_table(scored.sparkSession, [(0, None, 1.0, 0.0)], schema)
    return origin.union(curve.drop("recall_gain")).withColumn(
        "average_precision", F.lit(average_precision)
    )


def score_quantiles(scored: DataFrame) -> DataFrame:
    """Compute the exact five-number summary of the scores per label, using linear interpolation."""
    counts = materialize(scored.groupBy("label", "score").count())
    cumulative = with_running_totals(
        counts, ["label"], ["score"], {"passed": F.col("count")}, _score_bucket()
    )
    num_rows = F.max("passed_total")

    def quantile(q: float) -> Column:
        position = q * (F.col("passed_total") - 1)
        lower, upper = (
            F.min(F.when(F.col("passed") > round_fn(position), F.col("score")))
            for round_fn in (F.floor, F.ceil)
        )
        return lower + (upper - lower) * (q * (num_rows - 1) % 1)

    quartiles = [quantile(q).alias(name) for name, q in QUARTILES.items()]
    return cumulative.groupBy("label").agg(num_rows.alias("num_rows"), *quartiles)


def estimate_score_quantiles(scored: DataFrame) -> DataFrame:
    """Approximate `score_quantiles` in one pass with fixed-size sketches. Count, min and max remain exact."""
    inner_quartiles = {name: q for name, q in QUARTILES.items() if 0 < q < 1}
    estimates = F.percentile_approx(
        "score", list(inner_quartiles.values()), SKETCH_ACCURACY
    )
    return scored.groupBy("label").agg(
        F.count("*").alias("num_rows"),
        F.min("score").alias("min_score"),
        *[estimates[index].alias(name) for index, name in enumerate(inner_quartiles)],
        F.max("score").alias("max_score"),
    )


def estimate_auc(scored: DataFrame) -> DataFrame:
    """Return exact label counts and an AUC estimated from evenly spaced quantiles of each label's scores.

    Unlike fixed-width bins, quantiles adapt to skewed score distributions, so the error bound always holds.
    """
    quantile_levels = double_array(
        (i + 0.5) / AUC_QUANTILES for i in range(AUC_QUANTILES)
    )
    sketches = materialize(
        scored.groupBy("label").agg(
            F.count("*").alias("size"),
            F.percentile_approx("score", quantile_levels, SKETCH_ACCURACY).alias(
                "scores"
            ),
        )
    )
    class_sizes = dict(sketches.select("label", "size").collect())
    quantile_scores = sketches.select("label", F.explode("scores").alias("score"))
    return compute_validation_metrics(count_labels_by_score(quantile_scores)).select(
        F.lit(class_sizes.get(1, 0)).cast("bigint").alias("positives"),
        F.lit(class_sizes.get(0, 0)).cast("bigint").alias("negatives"),
        "auc",
    )


def _score_bucket() -> Column:
    return F.floor(F.col("score") * NUM_SCORE_BUCKETS)


def _cumulative_counts(label_counts: DataFrame) -> DataFrame:
    increments = {
        "point": F.lit(1),
        "hits": F.col("positives"),
        "false_alarms": F.col("negatives"),
    }
    return with_running_totals(
        label_counts, ["model"], [F.desc("score")], increments, -_score_bucket()
    )


def _confusion_count(label: int, predicted: int) -> Column:
    return F.count_if(
        (F.col("label") == label) & (predicts_positive() == bool(predicted))
    )


def _capped_log_loss(probability: Column) -> Column:
    """Return the capped log loss for the true label's probability. log(0) is null, so `least` returns the cap."""
    return F.least(-F.log(probability), F.lit(MAX_ROW_LOSS))


def _confusion_sums() -> list[Column]:
    predicted = predicts_positive().cast("int")
    return [
        F.sum("positives").alias("positives"),
        F.sum("negatives").alias("negatives"),
        F.sum(predicted * F.col("positives")).alias("hits"),
        F.sum(predicted * F.col("negatives")).alias("false_alarms"),
    ]


def _threshold_metrics() -> dict[str, Column]:
    """Return the metrics derived from `_confusion_sums` and `wins`, the number of concordant pairs."""
    positives, negatives, tp, fp = map(
        F.col, ("positives", "negatives", "hits", "false_alarms")
    )
    return {
        "auc": F.try_divide("wins", positives.cast("double") * negatives),
        "accuracy": safe_divide(tp + negatives - fp, positives + negatives),
        "precision": safe_divide(tp, tp + fp),
        "recall": safe_divide(tp, positives),
        "f1": safe_divide(2 * tp, tp + fp + positives),
    }
