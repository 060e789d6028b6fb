"""Tests for early stopping and for model quality against simple baselines on held-out reviews."""

from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pytest
from pyspark.sql import Row
from shelfrank.models.dense import Adam
from tests.comparing import auc


@dataclass(frozen=True)
class StubLearner:
    """Learner stub that returns preset validation AUCs and records the learning rate of each epoch."""

    aucs: list
    rates: list
    epoch: int = 0
    train_loss: float = 0.5

    def trained(self, epoch, learning_rate):
        self.rates.append(learning_rate)
        return replace(self, epoch=epoch)

    def validate(self):
        return Row(
            loss=0.5, auc=self.aucs[self.epoch - 1], precision=0.0, recall=0.0, f1=0.0
        )


def test_resumed_optimizer_matches_uninterrupted_run():
    initial_values = np.ones(5)
    uninterrupted, resumed = (
        Adam(initial_values.copy(), 0.1, Adam.initial_state(initial_values))
        for _ in range(2)
    )
    for gradient in np.random.default_rng(0).normal(size=(6, 5)):
        values, state = np.split(resumed.values_and_state(), [len(initial_values)])
        resumed = Adam(values, 0.1, state)
        resumed.step(gradient)
        uninterrupted.step(gradient)
    assert resumed.values.tolist() == uninterrupted.values.tolist()


def product_mean_auc(sample) -> float:
    reviews = sample["stratified_split"].to_pandas().dropna()
    train = reviews[reviews.split == "train"]
    test = reviews[reviews.split == "test"]
    product_means = train.groupby("asin").is_positive.mean()
    return auc(
        test.is_positive, test.asin.map(product_means).fillna(train.is_positive.mean())
    )
