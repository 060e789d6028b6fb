"""Tests for model checkpoints, gradients and distributed updates."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from shelfrank.models.architecture import ARCHITECTURES
from shelfrank.models.dense import DenseStack, log_loss
from shelfrank.models.model import LAYER_COLUMNS, load_model, save_model, select_model
from shelfrank.models.network import Network


def small_network(name: str, rng: np.random.Generator) -> Network:
    base_arch = ARCHITECTURES[name]
    arch = replace(base_arch, dim=3, hidden=(5, 4) if base_arch.hidden else ())
    product_weights = rng.normal(size=3) if arch.weighs_product else np.ones(3)
    return Network(
        arch,
        np.concatenate(
            [[0.3], product_weights, DenseStack.initial_values(arch.stack_sizes, rng)]
        ),
    )


def finite_difference_gradients(params: np.ndarray, loss_fn) -> np.ndarray:
    gradients = np.zeros(params.shape)
    for index in np.ndindex(params.shape):
        base_loss = loss_fn()
        params[index] += 1e-7
        gradients[index] = (loss_fn() - base_loss) / 1e-7
        params[index] -= 1e-7
    return gradients


@pytest.mark.parametrize("name", ARCHITECTURES)
def test_gradients_match_finite_differences(name):
    rng = np.random.default_rng(0)
    network = small_network(name, rng)
    embeddings = rng.normal(size=(2, 6, network.width))
    positives = np.array([0, 1, 1, 0, 2, 1.0])
    counts = np.array([1, 1, 2, 3, 2, 1.0])

    def run_forward_backward():
        return network.differentiate(
            *embeddings, positives, counts, np.random.default_rng(1)
        )

    def compute_loss():
        return log_loss(run_forward_backward()[0], positives, counts)

    _, errors, param_grads, logit_grads = run_forward_backward()
    expected = finite_difference_gradients(network.values, compute_loss)
    if not network.shape.weighs_product:
        expected[1:4] = 0
    assert param_grads == pytest.approx(expected, abs=1e-4)
    assert errors[:, None] * logit_grads == pytest.approx(
        finite_difference_gradients(embeddings, compute_loss), abs=1e-4
    )


@pytest.mark.parametrize("name", ARCHITECTURES)
def test_layer_serialization_round_trip_preserves_scores(name):
    rng = np.random.default_rng(2)
    network = small_network(name, rng)
    layers = {row[0]: dict(zip(LAYER_COLUMNS, row)) for row in network.to_layers()}
    assert {
        name: (row["n_out"], row["n_in"]) for name, row in layers.items()
    } == network.shape.layer_shapes
    embeddings = rng.normal(size=(2, 9, network.width))
    assert Network.from_layers(network.shape, layers).raw(*embeddings) == pytest.approx(
        network.raw(*embeddings)
    )


@pytest.mark.parametrize("name", ARCHITECTURES)
def test_checkpoint_round_trip_preserves_weights_and_ids(
    spark, awkward_data, tmp_path, name
):
    model = awkward_data.model(name)
    save_model(model, str(tmp_path))
    loaded = load_model(spark, str(tmp_path), name)
    assert loaded.shape == model.shape
    for part in ("users", "items", "layers"):
        assert sorted(getattr(loaded, part).collect()) == sorted(
            getattr(model, part).collect()
        )


def test_unknown_or_missing_model_raises_descriptive_error(
    spark, awkward_data, tmp_path
):
    with pytest.raises(ValueError, match="Unknown model 'svd'"):
        load_model(spark, str(tmp_path), "svd")
    with pytest.raises(FileNotFoundError, match="checkpoint of the model 'mf'"):
        load_model(spark, str(tmp_path), "mf")
    model = awkward_data.model("mf")
    with pytest.raises(LookupError, match="'mf' is missing"):
        select_model(model.shape, model.users, model.items, model.layers.limit(0))


@pytest.mark.parametrize(
    ("part", "column"), [("items", "ncf_mlp_vec"), ("layers", "weights")]
)
def test_load_model_validates_shapes(spark, awkward_data, tmp_path, part, column):
    model = awkward_data.model("ncf")
    truncated_df = getattr(model, part).withColumn(column, F.slice(column, 1, 10))
    save_model(replace(model, **{part: truncated_df}), str(tmp_path))
    with pytest.raises(ValueError, match="shape"):
        load_model(spark, str(tmp_path), "ncf")
