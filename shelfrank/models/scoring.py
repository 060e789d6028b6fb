"""Score reviews with a model."""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.arrays import iter_row_chunks, to_matrix
from shelfrank.models.model import ITEM_KEYS, USER_KEYS, Model
from shelfrank.operators.evaluation import predicts_positive
from shelfrank.operators.ids import join_user_and_item_columns
from shelfrank.operators.ordering import partition_by_range
from shelfrank.operators.search import pair_score
from shelfrank.operators.skew import lookup
from shelfrank.runtime import cores, materialize, shuffle_partitions

# Approximate number of user-product pairs per slice. A task scores each slice against every model version.
PAIRS_PER_SLICE = 75_000
SCORE_COUNTS_SCHEMA = (
    "split string, positives bigint, negatives bigint, version int, score double"
)


def score_reviews(
    reviews: DataFrame, model: Model, keep_unknown: bool = False
) -> DataFrame:
    """Add `model`, `label`, `score`, `predicted` and the model's ids to rows of a split.

    Reviews whose user or product has no embedding are dropped, unless `keep_unknown` is set, in which case
    the missing embedding defaults to zeros.
    """
    users = model.user_vectors().withColumnRenamed("vector", "user_vector")
    items = model.item_vectors().withColumnRenamed("vector", "item_vector")
    pairs = join_user_and_item_columns(
        reviews, users, items, how="left" if keep_unknown else "inner"
    )
    zero_vector = model.blank_embedding()
    score = pair_score(
        model.network,
        F.coalesce("user_vector", zero_vector),
        F.coalesce("item_vector", zero_vector),
    )
    return (
        pairs.withColumns(
            {
                "model": F.lit(model.shape.name),
                "label": F.col("is_positive"),
                "score": score,
            }
        )
        .withColumn("predicted", predicts_positive().cast("int"))
        .drop("user_vector", "item_vector")
    )


def count_scores_by_version(
    reviews: DataFrame, models: Mapping[int, Model]
) -> DataFrame:
    """Compute `count_labels_by_score` per `split` and `version` for consecutive versions of a model with service ids.

    The first model must be a full snapshot; later versions need only their changed embeddings. Each slice of reviews
    receives an embedding once, followed by its changes, regardless of how many reviews and versions use it. Reviews
    with unknown keys are dropped.
    """
    networks = {version: model.network for version, model in models.items()}
    base_model = next(iter(models.values()))
    width = base_model.shape.width
    labels = {"positives": 1, "negatives": 0}

    def score_slice(pairs: pa.Table, embeddings: pa.Table) -> pa.Table:
        key_index = {
            kind: np.unique(pairs[f"{kind}_id"], return_inverse=True)
            for kind in ("user", "item")
        }
        vectors = {
            kind: np.zeros((len(keys), width)) for kind, (keys, _) in key_index.items()
        }
        results = []
        for version, network in networks.items():
            for kind, (keys, _) in key_index.items():
                changed = embeddings.filter(
                    (pc.field("version") == version) & (pc.field("kind") == kind)
                )
                vectors[kind][np.searchsorted(keys, changed["key"])] = to_matrix(
                    changed["vector"], width
                )
            logits = np.empty(len(pairs))
            for chunk in iter_row_chunks(len(pairs), 16 * width):
                logits[chunk] = network.raw(
                    *[
                        vectors[kind][inverse[chunk]]
                        for kind, (_, inverse) in key_index.items()
                    ]
                )
            versioned = pairs.select(["split", *labels]).append_column(
                "version", pa.repeat(np.int32(version), len(pairs))
            )
            results.append(
                versioned.append_column("score", pa.array(network.score(logits)))
            )
        return pa.concat_tables(results)

    matched_reviews = join_user_and_item_columns(
        reviews,
        base_model.users.select(*USER_KEYS),
        base_model.items.select(*ITEM_KEYS),
    )
    label_counts = [
        F.count_if(F.col("is_positive") == label).alias(name)
        for name, label in labels.items()
    ]
    pairs = materialize(
        matched_reviews.groupBy("user_id", "item_id", "split").agg(*label_counts)
    )
    num_slices = max(
        math.ceil(pairs.count() / PAIRS_PER_SLICE), cores(reviews.sparkSession)
    )
    pairs = partition_by_range(pairs, ["user_id", "item_id"], num_slices)

    embedding_versions = [
        df.select(F.lit(version), F.lit(kind), f"{kind}_id", "vector").toDF(
            "version", "kind", "key", "vector"
        )
        for version, model in models.items()
        for kind, df in (("user", model.user_vectors()), ("item", model.item_vectors()))
    ]
    renamed_pairs = pairs.withColumnsRenamed({"user_id": "user", "item_id": "item"})
    slice_keys = materialize(
        renamed_pairs.unpivot("slice", ["user", "item"], "kind", "key").distinct()
    )
    slice_embeddings = lookup(
        slice_keys,
        reduce(DataFrame.union, embedding_versions),
        ["kind", "key"],
        spread_by=["slice"],
    )
    num_partitions = min(num_slices, shuffle_partitions(reviews.sparkSession))
    left, right = (
        df.toDF(*df.columns).repartitionById(num_partitions, "slice")
        for df in (pairs, slice_embeddings)
    )
    scored = (
        left.groupBy("slice")
        .cogroup(right.groupBy("slice"))
        .applyInArrow(score_slice, SCORE_COUNTS_SCHEMA)
    )
    return scored.groupBy("version", "split", "score").agg(
        *[F.sum(name).alias(name) for name in labels]
    )
