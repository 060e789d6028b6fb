"""A keyed, versioned Parquet table used as the sink for incremental jobs."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfrank.runtime import estimated_bytes, create_local_table, shuffle_partitions
from shelfrank.sources.files import glob_paths

# Version of a table's initial load, lower than any batch ID or day number.
INITIAL_VERSION = -(10**9)

COMMITTED_PATH_PATTERN = re.compile(
    r"(.*/buckets=(\d+)/content=(\w+)/version=(-?\d+))/_SUCCESS$"
)


class _VersionFolder(NamedTuple):
    version: int
    content: str
    buckets: int
    path: str


@dataclass(frozen=True)
class VersionedTable:
    """A merge-on-read table where each version is a folder holding a full snapshot or a delta of the changed keys.

    Rows are hash-bucketed by the first key; the bucket count is the shuffle partition count at the first write. Each
    batch reads only the affected buckets and writes only its changes. Rewriting a version, as in a micro-batch replay,
    is idempotent. Uncommitted folders are ignored; cleanup of old ones is left to the owner's retention policy.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    max_changes: int = 16

    def latest_version(self) -> int | None:
        """Return the highest committed version, or None if the table has never been written."""
        return max(
            (folder.version for folder in self._current_folders(None)), default=None
        )

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the table's current state, or its state prior to version `before`.

        `matching` holds the keys to filter on, as either the first key column or all of them. Unlike a join on the
        result, the filter is applied before versions are merged and prunes the other buckets.
        """
        return self._merged(self._current_folders(before), matching)

    def read_unmerged(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the same versions as `read` without merging them. This is sufficient for an append-only set."""
        return self._scan(self._current_folders(before), matching).drop("version")

    def written_after(self, version: int, before: int) -> DataFrame:
        """Return the rows of `read(before)` written after `version`, a superset of those changed since then."""
        return self._merged(
            [
                folder
                for folder in self._current_folders(before)
                if folder.version > version
            ]
        )

    def start_with(self, rows: Callable[[], DataFrame]) -> None:
        """Initialize the table at `INITIAL_VERSION` unless a committed version already exists."""
        if self.latest_version() is None:
            self.replace(INITIAL_VERSION, rows())

    def replace(self, version: int, rows: DataFrame) -> None:
        """Replace the table's contents by writing `rows` as a full snapshot."""
        self._write("whole", version, rows)

    def upsert(self, version: int, rows: DataFrame) -> None:
        """Replace all existing rows for the keys in `rows` and insert the new keys.

        To limit read amplification, deltas are compacted into one when there are more than `max_changes`. Compaction
        rewrites the full table only once the deltas reach half the size of the base version.
        """
        self._write("changes", version, rows)
        base, *deltas = self._current_folders(version + 1)
        if len(deltas) > self.max_changes:
            if 2 * estimated_bytes(self._scan(deltas)) < estimated_bytes(
                self._scan([base])
            ):
                self._write("merged", version, self._merged(deltas))
            else:
                self.replace(version, self._merged([base, *deltas]))

    def _merged(
        self, folders: list[_VersionFolder], matching: DataFrame | None = None
    ) -> DataFrame:
        df = self._scan(folders, matching)
        if len(folders) > 1:
            version_window = Window.partitionBy(*self.keys).orderBy(F.desc("version"))
            df = df.withColumn("age", F.rank().over(version_window)).filter(
                F.col("age") == 1
            )
        return df.drop("version", "age")

    def _scan(
        self, folders: list[_VersionFolder], matching: DataFrame | None = None
    ) -> DataFrame:
        schema = f"{self.schema}, version bigint"
        if not folders:
            return create_local_table(self.spark, [], schema)
        reader = self.spark.read.schema(f"{schema}, bucket int").option(
            "basePath", self.path
        )
        df = reader.parquet(*[folder.path for folder in folders])
        if matching is not None:
            bucket_ids = [
                bucket
                for (bucket,) in matching.select(self._bucket(folders[0].buckets))
                .distinct()
                .collect()
            ]
            df = df.filter(F.col("bucket").isin(bucket_ids)).join(
                matching.distinct(), matching.columns, "left_semi"
            )
        return df.select(StructType.fromDDL(schema).names)

    def _write(self, content: str, version: int, rows: DataFrame) -> None:
        folders = self._current_folders(None)
        num_buckets = folders[0].buckets if folders else shuffle_partitions(self.spark)
        writer = (
            rows.withColumn("bucket", self._bucket(num_buckets))
            .hint("rebalance", "bucket")
            .write
        )
        version_path = (
            f"{self.path}/buckets={num_buckets}/content={content}/version={version}"
        )
        writer.option("partitionOverwriteMode", "static").parquet(
            version_path, mode="overwrite", partitionBy="bucket"
        )

    def _bucket(self, num_buckets: int) -> Column:
        key_field = StructType.fromDDL(self.schema)[self.keys[0]]
        return F.pmod(
            F.xxhash64(F.col(key_field.name).cast(key_field.dataType)),
            F.lit(num_buckets),
        ).cast("int")

    def _current_folders(self, before: int | None) -> list[_VersionFolder]:
        """Return the latest full snapshot (or the first version if there is none) and the subsequent deltas."""
        markers = glob_paths(
            self.spark, f"{self.path}/buckets=*/content=*/version=*/_SUCCESS"
        )
        parsed = [COMMITTED_PATH_PATTERN.match(marker).groups() for marker in markers]
        committed = [
            _VersionFolder(int(version), content, int(buckets), path)
            for path, buckets, content, version in parsed
        ]
        folders: list[_VersionFolder] = []
        for folder in sorted(committed):
            if before is None or folder.version < before:
                num_retained = {"whole": 0, "merged": 1, "changes": len(folders)}[
                    folder.content
                ]
                folders[num_retained:] = [folder]
        return folders
