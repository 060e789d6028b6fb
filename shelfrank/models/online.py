"""Fine-tune the matrix factorisation model on live ratings, one gradient step at a time.

Weights are stored in one table with a row per user, a row per item and a row for the global bias. Element 0 of each
`vector` is the bias. Every step is the first step of a newly initialised Adam optimiser, so each weight used by an
example changes by about the learning rate, in the opposite direction to its mean gradient.
"""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.arrays import from_matrix, sigmoid, to_matrix
from shelfrank.functions.numbers import is_liked
from shelfrank.models.architecture import get_architecture
from shelfrank.models.model import ITEM_KEYS, USER_KEYS, Model, embedding_columns
from shelfrank.models.network import Network
from shelfrank.models.updates import apply_updates, summed_per_task, weighted_means
from shelfrank.operators.search import DotProduct
from shelfrank.operators.skew import lookup
from shelfrank.runtime import create_local_table
from shelfrank.sources import schemas

LEARNING_RATE = 0.0001
EPSILON = 1e-8
REPORTED_DECIMALS = 10
# `key` is the service id, and `name` is the corresponding natural key (reviewer id or asin).
WEIGHTS_SCHEMA = (
    "kind string, key bigint, name string, num_examples bigint, vector array<double>"
)


def embeddings_to_weights(model: Model) -> DataFrame:
    """Convert a model's user and item embeddings to `WEIGHTS_SCHEMA` rows with `num_examples` set to 0."""
    initial_columns = (F.lit(0).cast("bigint"), F.col("vector").cast("array<double>"))
    users = model.user_vectors().select(F.lit("user"), *USER_KEYS, *initial_columns)
    items = model.item_vectors().select(F.lit("item"), *ITEM_KEYS, *initial_columns)
    return users.union(items).toDF("kind", "key", "name", "num_examples", "vector")


def initial_weights(model: Model) -> DataFrame:
    """Return the weights table of a matrix factorisation model before fine-tuning."""
    if model.shape.deep_column:
        raise ValueError(
            f"Only the factor model can be fine-tuned step after step, not {model.shape.name!r}"
        )
    global_row = (
        "global",
        0,
        None,
        0,
        [model.network.offset.item(), *[0.0] * model.shape.dim],
    )
    return create_local_table(
        model.users.sparkSession, [global_row], WEIGHTS_SCHEMA
    ).union(embeddings_to_weights(model))


def count_examples(ratings: DataFrame, *group_columns: Column | str) -> DataFrame:
    """Aggregate already deduplicated rating messages into `examples` and `likes` counts per user and item."""
    return ratings.groupBy(*group_columns, "user_id", "item_id").agg(
        F.count("*").alias("examples"), F.sum(is_liked("rating")).alias("likes")
    )


def get_weight_keys(pairs: DataFrame, *extra_columns: str) -> DataFrame:
    """Unpivot each pair into `extra_columns` plus the `kind` and `key` of its user, item and global weights."""
    keys = [
        F.col("user_id").alias("user"),
        F.col("item_id").alias("item"),
        F.lit(0).alias("global"),
    ]
    return pairs.unpivot(list(extra_columns), keys, "kind", "key")


def join_embeddings(
    pairs: DataFrame, weights: DataFrame, *extra_join_keys: str
) -> DataFrame:
    """Add `user_vector` and `item_vector` to `pairs`, which is read repeatedly. Drop pairs with an unknown id."""
    joined = pairs
    for kind, other_kind in (("user", "item"), ("item", "user")):
        embeddings = weights.filter(F.col("kind") == kind).select(
            "key", "vector", *extra_join_keys
        )
        embeddings = embeddings.toDF(f"{kind}_id", f"{kind}_vector", *extra_join_keys)
        joined = lookup(
            joined,
            embeddings,
            [f"{kind}_id", *extra_join_keys],
            spread_by=[f"{other_kind}_id"],
            keys_like=pairs,
        )
    return joined


def compute_weight_update(mean_gradient: np.ndarray, rate: float) -> np.ndarray:
    """Return the weight delta of one step for the given mean gradient."""
    return -rate * mean_gradient / (np.abs(mean_gradient) + EPSILON)


def compute_pair_gradients(
    pairs: pa.RecordBatch, width: int, global_bias: float | np.ndarray
) -> dict[str, tuple]:
    """Return, per weight kind, each pair's key and a row of its bias gradient, vector gradient and example count."""
    users = to_matrix(pairs["user_vector"], width)
    items = to_matrix(pairs["item_vector"], width)
    examples = pairs["examples"].to_numpy()
    errors = (
        examples * sigmoid(DotProduct(width).raw(users, items) + global_bias)
        - pairs["likes"].to_numpy()
    )

    def build_gradient_rows(other_vectors: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [errors, errors[:, None] * other_vectors[:, 1:], examples]
        )

    return {
        "user": (pairs["user_id"].to_numpy(), build_gradient_rows(items)),
        "item": (pairs["item_id"].to_numpy(), build_gradient_rows(users)),
        "global": (np.zeros_like(examples), build_gradient_rows(np.zeros_like(users))),
    }


def gradient_step(
    weights: DataFrame, pairs: DataFrame, width: int, rate: float = LEARNING_RATE
) -> DataFrame:
    """Return all `weights` after one gradient step on the aggregated examples. Pairs with an unknown id are ignored."""
    global_bias = sum(
        row.vector[0] for row in weights.filter(F.col("kind") == "global").collect()
    )

    def apply_gradients(rows: pa.RecordBatch, sums: np.ndarray) -> dict[str, pa.Array]:
        return {
            "num_examples": pa.array(
                rows["num_examples"].to_numpy() + sums[:, -1].astype(np.int64)
            ),
            "vector": from_matrix(
                to_matrix(rows["vector"], width)
                + compute_weight_update(weighted_means(sums), rate)
            ),
        }

    updates = summed_per_task(
        join_embeddings(pairs, weights),
        lambda batch: compute_pair_gradients(batch, width, global_bias),
    )
    return apply_updates(weights, updates, width + 1, apply_gradients)


def round_for_report(values: Column | str) -> Column:
    """Round an array of weights to `REPORTED_DECIMALS` decimal places."""
    return F.transform(values, lambda value: F.round(value, REPORTED_DECIMALS))


def get_updated_weights(weights: DataFrame) -> DataFrame:
    """Return the `bias` and `vec` of every row updated by at least one example."""
    length = F.when(F.col("kind") == "global", 0).otherwise(F.size("vector") - 1)
    return (
        weights.filter(F.col("num_examples") > 0)
        .withColumn("vector", round_for_report("vector"))
        .select(
            "kind",
            F.col("key").alias("id"),
            "num_examples",
            F.col("vector")[0].alias("bias"),
            F.slice("vector", 2, length).alias("vec"),
        )
    )


def weights_to_model(weights: DataFrame) -> Model:
    """Convert `WEIGHTS_SCHEMA` rows to a matrix factorisation model that can be saved, evaluated or served."""
    global_bias, *padding = weights.filter(F.col("kind") == "global").first().vector
    shape = replace(get_architecture("mf"), dim=len(padding))
    network = Network(shape, np.array([global_bias, *[1.0] * shape.dim]))
    layers = create_local_table(
        weights.sparkSession, network.to_layers(), schemas.MODEL_LAYERS_DOUBLE
    )
    return Model(*build_embedding_tables(weights, network), layers, network)


def build_embedding_tables(weights: DataFrame, network: Network) -> list[DataFrame]:
    """Build a model's user and item embedding tables from `WEIGHTS_SCHEMA` rows."""
    columns = embedding_columns(network.shape, "vector")
    return [
        weights.filter(F.col("kind") == kind).select(
            F.col("key").alias(key), F.col("name").alias(name), *columns
        )
        for kind, (key, name) in (("user", USER_KEYS), ("item", ITEM_KEYS))
    ]
