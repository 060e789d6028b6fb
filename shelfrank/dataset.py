"""Access to the input tables and to the intermediate results shared across queries."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shelfrank.functions.lexicon import MAX_LEXICON_WORDS, Lexicon, load_lexicon
from shelfrank.functions.valence_rules import IDIOMS
from shelfrank.models.architecture import get_architecture
from shelfrank.models.model import Model, select_model
from shelfrank.models.scoring import score_reviews
from shelfrank.models.versions import load_latest_model
from shelfrank.operators.cleaning import dedupe_reviews, impute_ages, valid_reviews
from shelfrank.operators.features import with_review_features
from shelfrank.operators.splits import filter_splits, stratified_split
from shelfrank.operators.tfidf import (
    UNIGRAM_SETTINGS,
    TextModel,
    TextSettings,
    fit_text_model,
)
from shelfrank.runtime import collect_bounded, run_concurrently, materialize
from shelfrank.sources.files import glob_paths, read_table
from shelfrank.sources.saved_splits import read_splits, write_splits
from shelfrank.sources.schemas import SENTIMENT_IDIOMS_SCHEMA, TABLE_SCHEMAS

RATING_COLUMNS = ("row_no", "reviewer_id", "asin", "overall", "unix_review_time")

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Dataset:
    """Reads tables from `<folder>/<table>.parquet` and caches intermediate results per instance.

    Models are loaded from the input tables, or from their latest version in `models_dir` if it is set. Splits
    are derived from the raw reviews, or read from `processed_dir` if it is set.
    """

    spark: SparkSession
    folder: str
    models_dir: str | None = None
    processed_dir: str | None = None

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return read_table(
            self.spark, self.path(name), TABLE_SCHEMAS[name], f"table {name}"
        )

    @cached_property
    def reviews(self) -> DataFrame:
        """The raw reviews table."""
        return self.table("reviews")

    @cached_property
    def valid_reviews(self) -> DataFrame:
        """Deduplicated, valid reviews without the text and review age columns."""
        return valid_reviews(dedupe_reviews(self.reviews)).drop("day_diff")

    @cached_property
    def features(self) -> DataFrame:
        """Cleaned reviews with all feature columns and without the text columns."""
        return with_review_features(
            valid_reviews(impute_ages(materialize(dedupe_reviews(self.reviews))))
        )

    @cached_property
    def splits(self) -> DataFrame:
        """Keys, rating, timestamp, label and stratified split assignment of each cleaned review."""
        if self.processed_dir:
            return read_splits(self.spark, self.processed_dir).select(
                *RATING_COLUMNS, "is_positive", "split"
            )
        return stratified_split(self.valid_reviews.select(*RATING_COLUMNS))

    def with_saved_splits(self, processed_dir: str) -> Dataset:
        """Write the splits to `processed_dir` and return a dataset that reads them from there."""
        write_splits(self.splits, processed_dir)
        return replace(self, processed_dir=processed_dir)

    @property
    def train(self) -> DataFrame:
        return filter_splits(self.splits, "train")

    @cached_property
    def users(self) -> DataFrame:
        """The `user_id` to `reviewer_id` mapping for all users in the stored models."""
        return self.table("user_embeddings").select("user_id", "reviewer_id")

    @cached_property
    def items(self) -> DataFrame:
        """The `item_id` to `asin` mapping for all items in the stored models."""
        return self.table("item_embeddings").select("item_id", "asin")

    @cached_property
    def lexicon(self) -> Lexicon:
        return load_lexicon(self.table("sentiment_lexicon"))

    @cached_property
    def idioms(self) -> dict[str, float]:
        """Idiom valences: the built-in defaults, extended and overridden by `sentiment_idioms` if it exists."""
        path = self.path("sentiment_idioms")
        if not glob_paths(self.spark, path):
            return IDIOMS
        rows = collect_bounded(
            read_table(self.spark, path, SENTIMENT_IDIOMS_SCHEMA),
            MAX_LEXICON_WORDS,
            "the idioms",
        )
        return IDIOMS | dict(zip(*rows.to_pydict().values()))

    def model(self, name: str) -> Model:
        """Load a model by name. If its checkpoint has no service IDs, they are taken from the input tables."""
        if self.models_dir:
            return load_latest_model(
                self.spark, self.models_dir, name
            ).with_service_ids(self.users, self.items)
        tables = map(self.table, ("user_embeddings", "item_embeddings", "model_layers"))
        return select_model(get_architecture(name), *tables)

    def model_if_present(self, name: str) -> Model | None:
        """Like `model`, but log a warning and return None if the checkpoint, tables or layers are missing."""
        try:
            return self.model(name)
        except (FileNotFoundError, LookupError) as error:
            log.warning("%s", error)
            return None

    def text_model(self, settings: TextSettings = UNIGRAM_SETTINGS) -> TextModel:
        """Fit a TF-IDF model on all review texts."""
        return fit_text_model(self.reviews, self.table("stop_words"), settings)

    def recommender_inputs(self, name: str) -> tuple[Model, TextModel, DataFrame]:
        """Return a stored model, the text model and the train split, prepared concurrently."""
        return tuple(
            run_concurrently(
                self.spark,
                lambda: self.model(name),
                self.text_model,
                lambda: self.train,
            )
        )

    def scored(self, name: str, split: str = "test") -> DataFrame:
        """Score one split with a stored model, dropping reviews whose user or item is unknown to the model."""
        splits, model = run_concurrently(
            self.spark, lambda: self.splits, lambda: self.model(name)
        )
        return score_reviews(filter_splits(splits, split), model)
