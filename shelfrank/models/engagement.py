"""A neural network that predicts whether a review is positive from its length, votes and age rather than from IDs.

Training is data-parallel: each block of rows trains a model replica for one pass, and the replicas' weights and
optimiser moments are averaged after every epoch.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.arrays import from_matrix, sigmoid, to_matrix
from shelfrank.functions.numbers import SCORE_DECIMALS
from shelfrank.models.blocks import count_blocks
from shelfrank.models.dense import Adam, DenseStack, log_loss, iter_mini_batches
from shelfrank.models.early_stopping import TrainSettings
from shelfrank.models.updates import (
    UPDATES,
    apply_updates,
    collect_shared,
    shared_rows,
    shared_updates,
    weighted_means,
)
from shelfrank.operators.evaluation import (
    count_labels_by_score,
    compute_validation_metrics,
)
from shelfrank.operators.splits import filter_splits
from shelfrank.runtime import create_local_table, shuffle_partitions
from shelfrank.sources.files import read_table, write_table

# To avoid label leakage, no feature is derived from the star rating, which defines the label.
INPUT_FEATURES = (
    "review_length",
    "review_word_count",
    "summary_length",
    "helpfulness_ratio",
    "recency_score",
    "is_recent",
    "helpful_yes",
    "total_vote",
)
LAYER_SIZES = (len(INPUT_FEATURES), 256, 128, 64, 32, 1)
DROPOUT = 0.3
PIECE_WIDTH = 256
CHECKPOINT_SCHEMA = "means array<double>, spreads array<double>, values array<double>"


@dataclass(frozen=True)
class EngagementModel:
    """The feature means and standard deviations used for standardization, and the network's flattened weights."""

    means: np.ndarray
    spreads: np.ndarray
    values: np.ndarray

    def scaled(self, inputs: pa.Array) -> np.ndarray:
        return (to_matrix(inputs, len(INPUT_FEATURES)) - self.means) / self.spreads

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add a `label` column and a `score` column with the predicted probability of a positive review."""

        @F.arrow_udf("double")
        def predict_proba(inputs: pa.Array) -> pa.Array:
            logits, _ = DenseStack(LAYER_SIZES, self.values).forward(
                self.scaled(inputs)
            )
            return pa.array(np.round(sigmoid(logits), SCORE_DECIMALS))

        return features_df.withColumns(
            {
                "label": F.col("is_positive"),
                "score": predict_proba(F.array(*_log_scaled_inputs())),
            }
        )

    def save(self, spark: SparkSession, path: str) -> None:
        write_table(
            create_local_table(
                spark, [(self.means, self.spreads, self.values)], CHECKPOINT_SCHEMA
            ),
            path,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> EngagementModel:
        return cls(
            *map(
                np.array,
                read_table(spark, path, CHECKPOINT_SCHEMA, "engagement model").first(),
            )
        )


@dataclass(frozen=True)
class EngagementLearner:
    """A snapshot of the training state for `model`. `splits` must contain the `INPUT_FEATURES` columns."""

    splits: DataFrame
    settings: TrainSettings
    num_examples: int
    model: EngagementModel
    optimiser_state: np.ndarray
    train_loss: float | None = None

    @classmethod
    def untrained(
        cls, splits_df: DataFrame, settings: TrainSettings
    ) -> EngagementLearner:
        """Create a learner with random weights and feature scaling fitted on the train split."""
        means = F.array(
            *[
                F.coalesce(F.avg(feature), F.lit(0.0))
                for feature in _log_scaled_inputs()
            ]
        )
        stddevs = F.array(
            *[
                F.when(stddev > 1e-9, stddev).otherwise(1.0)
                for stddev in map(F.stddev_pop, _log_scaled_inputs())
            ]
        )
        num_examples, *scaling = (
            filter_splits(splits_df, "train").agg(F.count("*"), means, stddevs).first()
        )
        params = DenseStack.initial_values(
            LAYER_SIZES, np.random.default_rng(settings.seed)
        )
        return cls(
            splits_df,
            settings,
            num_examples,
            EngagementModel(*np.array(scaling), params),
            Adam.initial_state(params),
        )

    def trained(self, epoch: int, learning_rate: float) -> EngagementLearner:
        if not self.num_examples:
            return self
        spark = self.splits.sparkSession
        state = self.optimiser_state
        num_values = len(self.model.values) + len(state)
        num_blocks = count_blocks(self.num_examples, self.settings.block_rows)
        block_id = F.pmod(F.hash("row_no"), F.lit(num_blocks)).alias("block")
        updates_df = (
            filter_splits(self.splits, "train")
            .select(
                block_id,
                "row_no",
                "is_positive",
                F.array(*_log_scaled_inputs()).alias("inputs"),
            )
            .repartitionById(min(num_blocks, shuffle_partitions(spark)), "block")
            .groupBy("block")
            .applyInArrow(
                _make_block_trainer(
                    self.model, state, self.settings, epoch, learning_rate
                ),
                UPDATES,
            )
        )
        averaged_df = apply_updates(
            shared_rows(spark, num_values, PIECE_WIDTH),
            updates_df,
            PIECE_WIDTH + 1,
            _average_weights,
        )
        params_and_state, loss = collect_shared(averaged_df, num_values, PIECE_WIDTH)
        params, state = np.split(params_and_state, [len(self.model.values)])
        return replace(
            self,
            model=replace(self.model, values=params),
            optimiser_state=state,
            train_loss=loss,
        )

    def validate(self) -> Row:
        return compute_validation_metrics(
            count_labels_by_score(self.model.score(filter_splits(self.splits, "val")))
        ).first()


def _make_block_trainer(
    model: EngagementModel,
    optimiser_state: np.ndarray,
    settings: TrainSettings,
    epoch: int,
    learning_rate: float,
) -> Callable[[pa.Table], pa.Table]:
    def train_block(block: pa.Table) -> pa.Table:
        rows = block.sort_by("row_no")
        rng = np.random.default_rng([settings.seed, epoch, rows["block"][0].as_py()])
        inputs = model.scaled(rows["inputs"]).astype(np.float32)
        labels = rows["is_positive"].to_numpy().astype(np.float32)
        optimiser = Adam(
            model.values.astype(np.float32), learning_rate, optimiser_state
        )
        stack = DenseStack(LAYER_SIZES, optimiser.values)
        loss = 0.0
        for batch in iter_mini_batches(len(rows), settings.batch_size, rng):
            logits, activations = stack.forward(inputs[batch], DROPOUT, rng)
            gradient, _ = stack.backward(
                activations, (sigmoid(logits) - labels[batch]) / len(batch), DROPOUT
            )
            optimiser.step(gradient + settings.weight_decay * optimiser.values)
            loss += log_loss(logits, labels[batch], 1)
        return shared_updates(
            optimiser.values_and_state(), loss / len(rows), len(rows), PIECE_WIDTH
        )

    return train_block


def _average_weights(_: pa.RecordBatch, sums: np.ndarray) -> dict[str, pa.Array]:
    return {"vector": from_matrix(weighted_means(sums).astype(np.float32))}


def _log_scaled_inputs() -> list[Column]:
    """Apply a signed log transform to the input features to compress their long tails. Nulls are treated as 0."""
    features = [
        F.coalesce(F.col(name).cast("double"), F.lit(0.0)) for name in INPUT_FEATURES
    ]
    return [F.signum(feature) * F.log1p(F.abs(feature)) for feature in features]
