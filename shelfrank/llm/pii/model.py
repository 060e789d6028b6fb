"""Label model and span classifier for PII, trained only on agreement between labelers.

Both models depend on the corpus only through the count of each combination of PII type, votes and span features. Spark
aggregates these counts over all spans. The number of combinations is bounded by the labelers and features, so fitting
on the driver is cheap at any corpus size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.arrays import sigmoid

# Prior accuracy of a labeler, and the strength of that prior as a pseudo-count of votes.
PRIOR_RELIABILITY, PRIOR_VOTES = 0.85, 20
# Bounds on estimated accuracy: labelers are assumed to be better than chance but never perfect.
LEAST_RELIABILITY, MOST_RELIABILITY = 0.6, 0.97
# Prior probability that a candidate is PII when every labeler abstains.
CANDIDATE_PRIOR = 0.25
EM_STEPS, NEWTON_STEPS = 100, 25
# Ridge penalties per span. PII type and span features are penalized more so that they only adjust the votes.
VOTE_PENALTY, TRAIT_PENALTY = 1e-4, 1e-2


@dataclass(frozen=True)
class SpanModel:
    """Estimated labeler accuracies and the weights of the logistic regression span classifier."""

    reliabilities: dict[str, float]
    intercept: float
    weights: dict[str, float]

    def probability(self) -> Column:
        """Return the probability that a span is PII. The row must contain all feature columns."""
        logit = sum(
            (F.col(name) * weight for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )
        return 1 / (1 + F.exp(-logit))


def fit_span_model(
    features_df: DataFrame, vote_cols: Sequence[str], feature_cols: Sequence[str]
) -> SpanModel:
    """Fit both models on all rows of `features_df`. On empty input, the labelers keep their prior reliability."""
    input_cols = [*vote_cols, *feature_cols]
    frequency_table = np.array(
        sorted(features_df.groupBy(*input_cols).count().collect()), float
    ).reshape(-1, len(input_cols) + 1)
    patterns = frequency_table[:, :-1]
    counts = frequency_table[:, -1]
    votes = patterns[:, : len(vote_cols)]

    reliabilities = estimate_reliabilities(votes, counts)
    soft_labels = sigmoid(_logit(CANDIDATE_PRIOR) + votes @ _logit(reliabilities))

    inputs = np.column_stack([np.ones(len(patterns)), patterns])
    prior = np.array(
        [
            _logit(CANDIDATE_PRIOR),
            *[_logit(PRIOR_RELIABILITY)] * len(vote_cols),
            *[0.0] * len(feature_cols),
        ]
    )
    penalties = np.array(
        [VOTE_PENALTY] * (1 + len(vote_cols)) + [TRAIT_PENALTY] * len(feature_cols)
    )
    intercept, *weights = _fit_logistic_regression(
        inputs, soft_labels, counts / max(counts.sum(), 1), prior, penalties
    ).tolist()
    return SpanModel(
        dict(zip(vote_cols, reliabilities.tolist())),
        intercept,
        dict(zip(input_cols, weights)),
    )


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate labeler accuracies by expectation-maximization, assuming independent errors (Dawid and Skene, 1979).

    `votes` has one row per vote pattern, and `counts` holds each pattern's frequency. Patterns with a single vote are
    ignored because they carry no information about agreement.
    """
    has_voted = votes != 0
    multi_vote_counts = counts * (has_voted.sum(axis=1) > 1)
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    for _ in range(EM_STEPS):
        pii_posterior = sigmoid(votes @ _logit(reliabilities))[:, None]
        expected_correct = multi_vote_counts @ (
            (votes > 0) * pii_posterior + (votes < 0) * (1 - pii_posterior)
        )
        estimates = (expected_correct + PRIOR_RELIABILITY * PRIOR_VOTES) / (
            multi_vote_counts @ has_voted + PRIOR_VOTES
        )
        reliabilities = estimates.clip(LEAST_RELIABILITY, MOST_RELIABILITY)
    return reliabilities


def _logit(probability):
    return np.log(probability / (1 - probability))


def _fit_logistic_regression(
    inputs: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    prior: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Minimize the expected log loss under soft labels with Newton's method, regularizing weights towards `prior`."""
    weights = prior.copy()
    for _ in range(NEWTON_STEPS):
        predicted = sigmoid(inputs @ weights)
        gradient = inputs.T @ (sample_weights * (predicted - targets)) + penalties * (
            weights - prior
        )
        hessian = (
            inputs.T * (sample_weights * predicted * (1 - predicted))
        ) @ inputs + np.diag(penalties)
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(np.abs(step).max(), 1)
    return weights
