"""End-to-end pipeline from raw reviews to recommendations. Each stage can resume from saved outputs."""

from __future__ import annotations

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from shelfrank.jobs.evaluate import evaluate_model
from shelfrank.jobs.preprocess import preprocess_reviews
from shelfrank.jobs.recommend import recommend_top_items
from shelfrank.jobs.train import train_model
from shelfrank.models.architecture import DEFAULT_MODEL, get_architecture
from shelfrank.models.early_stopping import TrainSettings
from shelfrank.models.model import Model, load_model
from shelfrank.operators.requests import LIST_LENGTH
from shelfrank.operators.splits import filter_splits
from shelfrank.sources.saved_splits import read_splits

STAGES = ("preprocess", "train", "evaluate", "recommend")

log = logging.getLogger(__name__)


def run_stages(
    spark: SparkSession,
    reviews_path: str,
    output_dir: str,
    stages: Collection[str] = (),
    model_name: str = DEFAULT_MODEL,
    settings: TrainSettings = TrainSettings(),
    k: int = LIST_LENGTH,
    synthetic_ids: bool = False,
) -> DataFrame:
    """Run the selected stages (all by default) in pipeline order and return the result of the last one.

    Stages share data only through `output_dir`. If a stage fails, its exception propagates and later stages do not run.
    """
    architecture = get_architecture(model_name)
    processed_dir = f"{output_dir}/processed"
    if unknown_stages := sorted(set(stages) - set(STAGES)):
        raise ValueError(
            f"Unknown stages {unknown_stages}; choose from {', '.join(STAGES)}"
        )

    def load_splits() -> DataFrame:
        return read_splits(spark, processed_dir)

    def load_trained_model() -> Model:
        return load_model(spark, f"{output_dir}/models", model_name)

    def recommend() -> DataFrame:
        train = filter_splits(load_splits(), "train")
        return recommend_top_items(
            load_trained_model().covering(train), train, output_dir, k
        )

    stage_runners = {
        "preprocess": lambda: preprocess_reviews(
            spark, reviews_path, processed_dir, synthetic_ids
        ),
        "train": lambda: train_model(
            load_splits(), output_dir, architecture, settings
        ).history,
        "evaluate": lambda: evaluate_model(
            load_splits(), load_trained_model(), output_dir, keep_unknown=True
        ),
        "recommend": recommend,
    }
    for stage in STAGES:
        if stage in stages or not stages:
            log.info("Stage %s", stage)
            result = stage_runners[stage]()
    return result
