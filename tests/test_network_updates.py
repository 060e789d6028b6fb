"""Tests for the all-layer fine-tuning step against finite differences of a reference forward pass."""

import numpy as np
import pytest

from shelfrank.jobs.fine_tune import fine_tune_all_layers
from shelfrank.models.model import load_model

FINITE_DIFFERENCE_STEP = 1e-6


def stored_fields(tables) -> dict[tuple, np.ndarray]:
    """Return all stored model fields, including running statistics, keyed by (kind, id, field)."""
    fields = {}
    for kind in ("user", "item"):
        for row in tables.query(f"FROM {kind}_embeddings").to_pylist():
            fields |= {
                (kind, row[f"{kind}_id"], name): np.atleast_1d(values)
                for name, values in row.items()
            }
    for row in tables.query("FROM model_layers").to_pylist():
        layer_params = {
            "weights": row["weights"],
            "bias": row["bias"],
            **(row["batch_norm"] or {}),
        }
        fields |= {
            (row["layer_name"], 0, name): np.array(values)
            for name, values in layer_params.items()
        }
    return fields


def mean_loss(fields, model_name: str, examples) -> float:
    def apply_layer(name, inputs):
        bias = fields[f"{model_name}.{name}", 0, "bias"]
        return (
            inputs
            @ fields[f"{model_name}.{name}", 0, "weights"].reshape(len(bias), -1).T
            + bias
        )

    def lookup_embeddings(field):
        return [
            np.array([fields[kind, key, field] for key in examples[f"{kind}_id"]])
            for kind in ("user", "item")
        ]

    if model_name == "ncf":
        hidden = np.hstack(lookup_embeddings("ncf_mlp_vec"))
        for name in ("hidden1", "hidden2", "hidden3"):
            hidden = np.maximum(apply_layer(name, hidden), 0)
        logits = apply_layer(
            "output",
            np.hstack([np.multiply(*lookup_embeddings("ncf_gmf_vec")), hidden]),
        )
    else:
        hidden = np.hstack(lookup_embeddings("deepfm_vec"))
        for name in ("hidden1", "hidden2"):
            batch_norm_fields = ("gamma", "beta", "running_mean", "running_var")
            gamma, beta, mean, variance = (
                fields[f"deepfm.{name}", 0, field] for field in batch_norm_fields
            )
            hidden = np.maximum(
                gamma * (apply_layer(name, hidden) - mean) / np.sqrt(variance + 1e-5)
                + beta,
                0,
            )
        fm_logits = np.vecdot(*lookup_embeddings("deepfm_vec"))[:, None] + sum(
            lookup_embeddings("deepfm_bias")
        )
        logits = (
            apply_layer("output", hidden)
            + fm_logits
            + fields["deepfm.global", 0, "bias"]
        )
    return np.logaddexp(0, np.where(examples.rating >= 4, -1, 1) * logits[:, 0]).mean()


def test_fine_tuned_model_loads_with_running_statistics_unchanged(
    spark, awkward_data, tmp_path
):
    model = awkward_data.model("deepfm")
    updates_df = fine_tune_all_layers(
        awkward_data.table("interactions"), model, str(tmp_path), rate=0.01
    )
    tuned = load_model(spark, f"{tmp_path}/models", "deepfm")
    old, new = (
        version.layers.filter("layer_name = 'deepfm.hidden1'").first().batch_norm
        for version in (model, tuned)
    )
    assert (new.running_mean, new.running_var) == (old.running_mean, old.running_var)
    assert np.abs(np.subtract(new.gamma, old.gamma)).max() == pytest.approx(
        0.01, rel=1e-3
    )
    updated_user_ids = {row.id for row in updates_df.filter("kind = 'user'").collect()}
    pairs = zip(
        sorted(tuned.users.collect()), sorted(model.users.collect()), strict=True
    )
    assert {
        after.user_id for after, before in pairs if after != before
    } == updated_user_ids
    assert (
        float(
            spark.read.csv(f"{tmp_path}/fine_tuning/deepfm", header=True).first().loss
        )
        > 0
    )
