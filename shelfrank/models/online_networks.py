"""Run one fine-tuning step for any model type, including dense layers and batch normalisation.

The update rule is the same as in `shelfrank.models.online`. Layer gradients are split into embedding-width chunks and
aggregated by the tasks like embedding gradients, so only their total is collected to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.arrays import from_matrix, to_matrix
from shelfrank.models import online
from shelfrank.models.model import LAYER_COLUMNS, Model
from shelfrank.models.network import BATCH_NORM_EPSILON, Network
from shelfrank.models.updates import (
    SHARED,
    apply_updates,
    summed_per_task,
    weighted_means,
)
from shelfrank.runtime import create_local_table, materialize
from shelfrank.sources import schemas

MAX_EXAMPLE_LOSS = 100
CHANGES_SCHEMA = "kind string, id bigint, field string, num_examples bigint, loss double, new_values array<double>"


@dataclass(frozen=True)
class StepResult:
    """The updated `model`, a `CHANGES_SCHEMA` row per updated field, and the mean example loss before the step."""

    model: Model
    changes: DataFrame
    num_examples: int
    loss: float | None


def train_network_step(
    model: Model, pairs: DataFrame, rate: float = online.LEARNING_RATE
) -> StepResult:
    """Run one gradient step on the aggregated examples in `pairs`, which is read repeatedly.

    Dropout is disabled and the batch normalisation running statistics are frozen.
    """
    spark = pairs.sparkSession
    network = model.network
    width = model.shape.width
    shared_chunks = spark.range(
        -(-len(network.values) // width), numPartitions=1
    ).select(
        F.lit(SHARED).alias("kind"),
        F.col("id").alias("key"),
        F.array_repeat(F.lit(0.0), width).alias("vector"),
    )
    weights = (
        online.embeddings_to_weights(model)
        .unionByName(shared_chunks, allowMissingColumns=True)
        .withColumn("loss", F.lit(0.0))
    )
    updates = summed_per_task(
        online.join_embeddings(pairs, weights), partial(_compute_gradients, network)
    )
    updated_weights = materialize(
        apply_updates(
            weights, updates, width + 2, partial(_apply_gradients, width, rate)
        )
    )

    shared_rows = (
        updated_weights.filter(F.col("kind") == SHARED).toArrow().sort_by("key")
    )
    num_examples = shared_rows["num_examples"][0].as_py()
    loss = shared_rows["loss"][0].as_py() if num_examples else None
    gradient = Network(
        model.shape,
        to_matrix(shared_rows["vector"], width).ravel()[: len(network.values)],
    )

    layers = {
        layer["layer_name"]: layer for layer in model.layers.toArrow().to_pylist()
    }
    layer_changes = []
    for name, field_gradients in (
        _compute_layer_gradients(gradient, layers).items() if num_examples else ()
    ):
        for field, mean_gradient in field_gradients.items():
            params = (
                layers[name] if field in layers[name] else layers[name]["batch_norm"]
            )
            params[field] = (
                params[field]
                + online.compute_weight_update(mean_gradient.ravel(), rate)
            ).tolist()
            layer_changes.append((name, 0, field, num_examples, loss, params[field]))

    updated_network = Network.from_layers(model.shape, layers)
    layer_rows = [
        [layer[column] for column in LAYER_COLUMNS] for layer in layers.values()
    ]
    layer_table = create_local_table(spark, layer_rows, schemas.MODEL_LAYERS_DOUBLE)
    changes = _get_embedding_changes(updated_weights, model).union(
        create_local_table(spark, layer_changes, CHANGES_SCHEMA)
    )
    report = changes.filter(F.size("new_values") > 0).withColumn(
        "new_values", online.round_for_report("new_values")
    )
    return StepResult(
        Model(
            *online.build_embedding_tables(updated_weights, updated_network),
            layer_table,
            updated_network,
        ),
        report,
        num_examples,
        loss,
    )


def _compute_gradients(network: Network, pairs: pa.RecordBatch) -> dict[str, tuple]:
    """Return, per weight kind, the keys and their rows of gradient, loss and example count."""
    users, items = (
        to_matrix(pairs[f"{kind}_vector"], network.width) for kind in ("user", "item")
    )
    examples = pairs["examples"].to_numpy()
    likes = pairs["likes"].to_numpy()
    logits, errors, shared_gradient, embedding_grads = network.differentiate(
        users, items, likes, examples, None
    )
    positive_loss, negative_loss = (
        np.minimum(np.logaddexp(0, sign * logits), MAX_EXAMPLE_LOSS) for sign in (-1, 1)
    )
    loss_and_count = np.column_stack(
        [likes * positive_loss + (examples - likes) * negative_loss, examples]
    )

    chunks = np.pad(
        shared_gradient, (0, -len(shared_gradient) % network.width)
    ).reshape(-1, network.width)
    return {
        "user": (
            pairs["user_id"].to_numpy(),
            np.hstack([errors[:, None] * embedding_grads[0], loss_and_count]),
        ),
        "item": (
            pairs["item_id"].to_numpy(),
            np.hstack([errors[:, None] * embedding_grads[1], loss_and_count]),
        ),
        SHARED: (
            np.arange(len(chunks)),
            np.hstack([chunks, np.tile(loss_and_count.sum(axis=0), (len(chunks), 1))]),
        ),
    }


def _apply_gradients(
    width: int, rate: float, rows: pa.RecordBatch, sums: np.ndarray
) -> dict[str, pa.Array]:
    """Update the embeddings. Shared chunks keep their mean gradient, as stored layers are parameterised differently."""
    means = weighted_means(sums)
    updated_vectors = to_matrix(rows["vector"], width) + online.compute_weight_update(
        means[:, :-1], rate
    )
    is_shared = rows["kind"].to_numpy(zero_copy_only=False) == SHARED
    return {
        "vector": from_matrix(
            np.where(is_shared[:, None], means[:, :-1], updated_vectors)
        ),
        "loss": pa.array(means[:, -1]),
        "num_examples": pa.array(sums[:, -1].astype(np.int64)),
    }


def _compute_layer_gradients(
    gradient: Network, layers: dict[str, dict]
) -> dict[str, dict[str, np.ndarray]]:
    """Map a network's gradient to its stored layer fields, applying the chain rule to folded parameters."""
    if gradient.shape.weighs_product:
        # This architecture has no global bias. Zero its gradient, or it would be added to that of the output bias.
        gradient.offset[:] = 0
    gradients = {}
    for name, n_out, n_in, weight_grad, bias_grad, _ in gradient.to_layers():
        layer = layers[name]
        weight_grad = np.reshape(weight_grad, (n_out, n_in))
        bias_grad = np.array(bias_grad)
        gradients[name] = {"weights": weight_grad, "bias": bias_grad}
        if batch_norm := layer["batch_norm"]:
            std = np.sqrt(np.add(batch_norm["running_var"], BATCH_NORM_EPSILON))
            weight_term = (
                weight_grad * np.reshape(layer["weights"], (n_out, n_in))
            ).sum(axis=1)
            gamma_grad = (
                weight_term
                + bias_grad * np.subtract(layer["bias"], batch_norm["running_mean"])
            ) / std
            scale = batch_norm["gamma"] / std
            gradients[name] = {
                "weights": weight_grad * scale[:, None],
                "bias": bias_grad * scale,
                "gamma": gamma_grad,
                "beta": bias_grad,
            }
    return gradients


def _get_embedding_changes(weights: DataFrame, model: Model) -> DataFrame:
    fields = [
        F.struct(
            F.lit(name).alias("field"),
            F.slice("vector", span.start + 1, span.stop - span.start).alias("values"),
        )
        for name, span in model.shape.columns.items()
    ]
    updated = weights.filter((F.col("kind") != SHARED) & (F.col("num_examples") > 0))
    return updated.select("*", F.inline(F.array(*fields))).select(
        "kind",
        F.col("key").alias("id"),
        "field",
        "num_examples",
        "loss",
        F.col("values").alias("new_values"),
    )
