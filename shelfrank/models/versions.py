"""Version store for a fine-tuned matrix factorization model. Any saved version can be loaded as a model."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shelfrank.models import online
from shelfrank.models.model import Model, load_model
from shelfrank.runtime import create_local_table, materialize
from shelfrank.sources.files import glob_paths, write_table
from shelfrank.sources.versioned import INITIAL_VERSION, VersionedTable

VERSION_LOG_SCHEMA = (
    "number int, stored_as bigint, day int, examples bigint, checksum bigint"
)


class Version(NamedTuple):
    """A version log entry: model version `number` is the weights table as of table version `stored_as`.

    Daily versions also record their day and the count and checksum of its training examples.
    """

    number: int
    stored_as: int
    day: int | None = None
    examples: int = 0
    checksum: int = 0


class ModelVersions:
    """Store model versions as weight deltas. A version is committed once its version log entry is written.

    The log is append-only: an entry that reuses a number supersedes that version and all later ones.
    """

    def __init__(self, spark: SparkSession, models_dir: str) -> None:
        self.spark = spark
        self.folder = f"{models_dir}/mf_versions"
        self.table = VersionedTable(
            spark, f"{self.folder}/weights", online.WEIGHTS_SCHEMA, ["key", "kind"]
        )

    @classmethod
    def starting_from(cls, model: Model, models_dir: str) -> ModelVersions:
        """Open the version store in `models_dir`, initializing it with `model` as version 0 on first use."""
        versions = cls(model.users.sparkSession, models_dir)
        versions.table.start_with(lambda: online.initial_weights(model))
        return versions

    def exist(self) -> bool:
        return self.table.latest_version() is not None

    def history(self) -> list[Version]:
        """Return the committed versions that have not been superseded, in order from version 0."""
        if not self.exist():
            raise FileNotFoundError(f"Found no model versions at {self.folder}")
        history = [Version(0, INITIAL_VERSION)]
        if success_markers := glob_paths(
            self.spark, f"{self.folder}/ledger/*/_SUCCESS"
        ):
            log_df = self.spark.read.schema(VERSION_LOG_SCHEMA).parquet(
                *[marker.removesuffix("/_SUCCESS") for marker in success_markers]
            )
            for entry in sorted(log_df.collect(), key=lambda entry: entry.stored_as):
                history[entry.number :] = [Version(*entry)]
        return history

    def weights(self, version: Version | None = None) -> DataFrame:
        """Read the weights of `version`, defaulting to the latest."""
        return self.table.read(before=(version or self.history()[-1]).stored_as + 1)

    def model(self, version: Version | None = None) -> Model:
        """Load `version` as a model, defaulting to the latest."""
        return online.weights_to_model(materialize(self.weights(version)))

    def model_since(self, base_version: Version | None, version: Version) -> Model:
        """Load `version` with only the embeddings updated since `base_version`, or all of them if that is None."""
        model = online.weights_to_model(self.weights(version))
        if base_version is None:
            return model
        changed_weights = self.table.written_after(
            base_version.stored_as, before=version.stored_as + 1
        )
        users, items = online.build_embedding_tables(changed_weights, model.network)
        return replace(model, users=users, items=items)

    def continue_from(self, version: Version) -> int:
        """Roll back any writes after `version` and return the `stored_as` value for the next version."""
        latest_table_version = self.table.latest_version()
        if latest_table_version != version.stored_as:
            latest_table_version += 1
            self.table.replace(latest_table_version, self.weights(version))
        return max(latest_table_version + 1, 0)

    def add(
        self,
        version: Version,
        pairs: DataFrame,
        update_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Upsert `update_fn(weights, pairs)` for the weights that `pairs` affect, then commit `version`. Idempotent."""
        affected_weights = self.table.read(
            before=version.stored_as, matching=online.get_weight_keys(pairs)
        )
        self.table.upsert(
            version.stored_as, update_fn(materialize(affected_weights), pairs)
        )
        write_table(
            create_local_table(self.spark, [version], VERSION_LOG_SCHEMA),
            f"{self.folder}/ledger/{version.stored_as}",
        )


def load_latest_model(spark: SparkSession, models_dir: str, name: str) -> Model:
    """Load the latest fine-tuned version of a model from `models_dir`, falling back to its checkpoint."""
    versions = ModelVersions(spark, models_dir)
    return (
        versions.model()
        if name == "mf" and versions.exist()
        else load_model(spark, models_dir, name)
    )
