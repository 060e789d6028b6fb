"""A stack of dense ReLU layers and its optimiser, as tasks apply them to their batches of rows."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

ADAM_DECAYS = (0.9, 0.999)
ADAM_EPSILON = 1e-8


class DenseStack:
    """`layers` are (input x output weights, biases) views of one flat vector, so tasks can average it."""

    def __init__(self, sizes: Sequence[int], values: np.ndarray) -> None:
        self.layers = []
        for n_in, n_out in pairwise(sizes):
            weights, bias, values = np.split(values, [n_in * n_out, (n_in + 1) * n_out])
            self.layers.append((weights.reshape(n_in, n_out), bias))

    @staticmethod
    def initial_values(sizes: Sequence[int], rng: np.random.Generator) -> np.ndarray:
        parts = [np.empty(0)]
        for n_in, n_out in pairwise(sizes):
            parts += [
                rng.normal(0, np.sqrt(1 / n_in), n_in * n_out),
                np.full(n_out, 0.1 if n_out > 1 else 0),
            ]
        return np.concatenate(parts)

    def forward(
        self,
        inputs: np.ndarray,
        dropout: float = 0.0,
        rng: np.random.Generator | None = None,
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """The single output for each row, and what went into each layer."""
        fed = [inputs]
        for weights, bias in self.layers[:-1]:
            hidden = np.maximum(fed[-1] @ weights + bias, 0)
            if dropout:
                hidden *= (
                    rng.random(hidden.shape, np.float32) >= dropout
                ) / np.float32(1 - dropout)
            fed.append(hidden)
        weights, bias = self.layers[-1]
        return (fed[-1] @ weights + bias)[:, 0], fed

    def backward(
        self, fed: list[np.ndarray], errors: np.ndarray, dropout: float = 0.0
    ) -> tuple[np.ndarray, np.ndarray]:
        """The flat gradient of the outputs weighted by `errors`, and each output's slope along its inputs."""
        slopes = np.ones((len(errors), 1), errors.dtype)
        gradient: list[np.ndarray] = []
        for depth in reversed(range(len(self.layers))):
            weighted = slopes * errors[:, None]
            gradient[:0] = [(fed[depth].T @ weighted).ravel(), weighted.sum(axis=0)]
            slopes = slopes @ self.layers[depth][0].T
            if depth:
                slopes *= (fed[depth] > 0) / np.float32(1 - dropout)
        return np.concatenate(gradient), slopes


class Adam:
    """Updates a flat vector in place (Kingma and Ba, 2015), going on from a `state`: both moments and the steps."""

    def __init__(self, values: np.ndarray, rate: float, state: np.ndarray) -> None:
        self.values = values
        self.rate = rate
        self.steps = round(float(state[-1]))
        self.mean, self.square = np.split(state[:-1].astype(values.dtype), 2)

    @staticmethod
    def initial_state(values: np.ndarray) -> np.ndarray:
        return np.zeros(2 * len(values) + 1)

    def values_and_state(self) -> np.ndarray:
        """Both as one flat vector, so that tasks can average them together."""
        return np.concatenate([self.values, self.mean, self.square, [self.steps]])

    def step(self, gradient: np.ndarray) -> None:
        self.steps += 1
        mean_gain, square_gain = (
            (1 - decay) / (1 - decay**self.steps) for decay in ADAM_DECAYS
        )
        self.mean += mean_gain * (gradient - self.mean)
        self.square += square_gain * (gradient * gradient - self.square)
        self.values -= self.rate * self.mean / (np.sqrt(self.square) + ADAM_EPSILON)


def iter_mini_batches(
    num_rows: int, batch_size: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """All row numbers in random order, in batches of nearly equal size."""
    yield from np.array_split(rng.permutation(num_rows), -(-num_rows // batch_size))


def log_loss(
    logits: np.ndarray, positives: np.ndarray, rows: np.ndarray | int
) -> float:
    """The summed log loss of `rows` examples per logit, of which `positives` have label 1."""
    return float(
        np.sum(rows * np.logaddexp(0, logits) - positives * logits, dtype=np.float64)
    )
