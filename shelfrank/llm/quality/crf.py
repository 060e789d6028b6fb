"""A linear-chain conditional random field over lines (Lafferty et al., 2001) with two labels, good and bad.

A line's unary score is linear in its own features and those of the previous and next line. Adjacent lines with the
same label add the pairwise score `coupling`. A text's quality is the expected fraction of its bytes in good lines.

Labels are only available per text, so training minimizes the log loss of that fraction and treats line labels as
latent. Gradients of the marginals use finite differences, rerunning inference with perturbed scores (Domke, 2010).
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from shelfrank.functions.arrays import sigmoid
from shelfrank.llm.quality.lines import FEATURES, LineFeatures
from shelfrank.llm.words import counts_to_offsets, expand_runs

# Clip scores to avoid overflow in exp(). Probabilities are already saturated at this magnitude.
MAX_SCORE = 50.0
# The prior favours the good label for every line.
PRIOR_BIAS, PRIOR_COUPLING = 1.0, 1.0
REGULARIZATION_STRENGTH = 0.5
EPSILON = 1e-6
# Assumed fraction of incorrect labels, which keeps a single text from dominating the loss.
LABEL_NOISE = 0.002
MAX_STEPS = 60
REMEMBERED_STEPS = 10
TOLERANCE = 1e-4


class LinearChainBatch:
    """Vectorized forward-backward inference over a batch of texts, with one chain per text."""

    def __init__(self, line_counts: np.ndarray) -> None:
        self.text, position = expand_runs(line_counts)
        self.has_previous, self.has_next = (
            position > 0,
            position < line_counts[self.text] - 1,
        )
        split_indices = counts_to_offsets(np.bincount(position))[1:-1]
        self.forward_steps = np.split(
            np.argsort(position, kind="stable"), split_indices
        )[1:]
        self.backward_steps = np.split(
            np.argsort(line_counts[self.text] - position, kind="stable"), split_indices
        )[1:]

    def marginals(
        self, scores: np.ndarray, coupling: float
    ) -> tuple[np.ndarray, float]:
        """Return each line's probability of being good and the expected number of adjacent pairs with equal labels."""
        odds = np.exp(scores.clip(-MAX_SCORE, MAX_SCORE))
        pairwise_potential = np.exp(np.clip(coupling, -MAX_SCORE, MAX_SCORE))
        forward = self._pass(odds, pairwise_potential, self.forward_steps, -1)
        backward = self._pass(odds, pairwise_potential, self.backward_steps, 1)
        left = forward[self.has_next]
        right = backward[self.has_previous]
        agreement_weight = pairwise_potential * (1 + left * right)
        return sigmoid(np.log(forward * backward / odds)), float(
            (agreement_weight / (agreement_weight + left + right)).sum()
        )

    def neighbourhood(self, features: np.ndarray) -> np.ndarray:
        """Concatenate each line's features with those of the previous and next line, zero-padded at text boundaries."""
        previous = np.roll(features, 1, axis=0) * self.has_previous[:, None]
        return np.hstack(
            [features, previous, np.roll(features, -1, axis=0) * self.has_next[:, None]]
        )

    def shares(self, sizes: np.ndarray) -> np.ndarray:
        """Return each line's size as a fraction of its text's total size."""
        return sizes / np.bincount(self.text, sizes)[self.text]

    @staticmethod
    def _pass(
        odds: np.ndarray,
        pairwise_potential: float,
        steps: list[np.ndarray],
        neighbour_offset: int,
    ) -> np.ndarray:
        """Pass messages in one direction, returning each line's odds of being good given itself and the lines on one side."""
        odds = odds.copy()
        for line_indices in steps:
            neighbour_odds = odds[line_indices + neighbour_offset]
            odds[line_indices] *= (pairwise_potential * neighbour_odds + 1) / (
                neighbour_odds + pairwise_potential
            )
        return odds


@dataclass(frozen=True)
class LineModel:
    """CRF parameters. `weights` apply to the standardized features of a line and its two neighbours."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float = PRIOR_BIAS
    coupling: float = PRIOR_COUPLING

    def infer(self, lines: LineFeatures) -> tuple[np.ndarray, np.ndarray]:
        """Return each line's probability of being good and each text's quality score."""
        chains = LinearChainBatch(lines.counts)
        inputs = chains.neighbourhood((lines.features - self.mean) / self.scale)
        good_probs, _ = chains.marginals(
            (inputs * self.weights).sum(axis=1) + self.bias, self.coupling
        )
        return good_probs, np.bincount(
            chains.text, good_probs * chains.shares(lines.sizes)
        ).clip(0, 1)


def fit_line_model(lines: LineFeatures, labels: np.ndarray) -> LineModel:
    """Fit the CRF to texts labelled 1 (good) or 0 (bad). With no labels, return a model that accepts every text."""
    num_features = len(FEATURES)
    if not len(labels):
        return LineModel(
            np.zeros(num_features), np.ones(num_features), np.zeros(3 * num_features)
        )
    features = lines.features.astype(np.float64)
    mean = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), 0.05)
    chains = LinearChainBatch(lines.counts)
    inputs = np.column_stack(
        [chains.neighbourhood((features - mean) / scale), np.ones(len(features))]
    )
    byte_fractions = chains.shares(lines.sizes)
    prior = np.array([*np.zeros(3 * num_features), PRIOR_BIAS, PRIOR_COUPLING])

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        scores = inputs @ parameters[:-1]
        coupling = parameters[-1]
        good_probs, agreements = chains.marginals(scores, coupling)
        quality = LABEL_NOISE + (1 - 2 * LABEL_NOISE) * np.bincount(
            chains.text, good_probs * byte_fractions
        )
        likelihood = np.where(labels == 1, quality, 1 - quality)
        marginal_grads = ((1 - 2 * labels) * (1 - 2 * LABEL_NOISE) / likelihood)[
            chains.text
        ] * byte_fractions
        perturbed_probs, perturbed_agreements = chains.marginals(
            scores + EPSILON * marginal_grads, coupling
        )
        gradient = (
            np.append(
                (perturbed_probs - good_probs) @ inputs,
                perturbed_agreements - agreements,
            )
            / EPSILON
        )
        deviation = parameters - prior
        return (
            REGULARIZATION_STRENGTH * deviation @ deviation / 2
            - np.log(likelihood).sum(),
            gradient + REGULARIZATION_STRENGTH * deviation,
        )

    *weights, bias, coupling = _minimize_lbfgs(objective, prior)
    return LineModel(mean, scale, np.array(weights), float(bias), float(coupling))


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray
) -> np.ndarray:
    """Minimize `objective` starting from `x`, using L-BFGS with a backtracking line search."""
    loss, gradient = objective(x)
    history = deque(maxlen=REMEMBERED_STEPS)
    for _ in range(MAX_STEPS):
        inverse_hessian = np.eye(len(x)) / max(np.linalg.norm(gradient), 1)
        if history:
            delta_x, delta_grad = history[-1]
            inverse_hessian = (
                np.eye(len(x)) * (delta_x @ delta_grad) / (delta_grad @ delta_grad)
            )
        for delta_x, delta_grad in history:
            projection = np.eye(len(x)) - np.outer(delta_x, delta_grad) / (
                delta_x @ delta_grad
            )
            inverse_hessian = projection @ inverse_hessian @ projection.T + np.outer(
                delta_x, delta_x
            ) / (delta_x @ delta_grad)

        step = -inverse_hessian @ gradient
        while (trial := objective(x + step))[0] > loss + TOLERANCE * step @ gradient:
            step /= 2
            if np.abs(step).max() < EPSILON:
                return x
        if step @ (trial[1] - gradient) > 0:
            history.append((step, trial[1] - gradient))
        x, improvement, (loss, gradient) = x + step, loss - trial[0], trial
        if improvement <= TOLERANCE * loss:
            break
    return x
