"""Helpers for reading and deduplicating interaction messages and running streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from shelfrank.sources import schemas
from shelfrank.sources.files import read_stream
from shelfrank.sources.versioned import VersionedTable

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
# Prevents queries that start concurrently from mistaking each other's temporary override for a user setting.
_CONF_LOCK = Lock()


def read_messages(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the interaction messages at `path` as a stream."""
    return read_stream(
        spark, path, schemas.INTERACTIONS, "interactions", files_per_batch
    )


def deduplicate_stream(stream: DataFrame, keys: list[str]) -> DataFrame:
    """Deduplicate the stream on `keys`.

    Duplicates can arrive arbitrarily late, so state is kept indefinitely. Each Arrow batch is deduplicated before
    the shuffle so that a hot key does not overload a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat_keys = pa.table(batch.select(keys)).flatten()
            indexed = flat_keys.append_column(
                "place", pa.array(np.arange(batch.num_rows))
            )
            first_indices = indexed.group_by(
                flat_keys.column_names, use_threads=False
            ).aggregate([("place", "min")])
            yield batch.take(first_indices["place_min"].combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(keys)


def deduplicate_messages(messages: DataFrame, *columns: str) -> DataFrame:
    """Return `message_id`, `received_at` and `columns` for the first delivery of each message."""
    dedup_keys = ["message_id", "received_at"]
    return deduplicate_stream(messages.select(*dedup_keys, *columns), dedup_keys)


def run_query(
    spark: SparkSession, writer: DataStreamWriter, output_dir: str, every: str | None
) -> None:
    """Run the query until all available input is processed or, given a trigger interval, until it is stopped."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with _default_to_rocksdb_state_store(spark):
        query = (
            writer.option("checkpointLocation", f"{output_dir}/checkpoint")
            .trigger(**trigger)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    every: str | None,
) -> None:
    """Pass each micro-batch of new or changed rows to `process_batch`, which must be idempotent on replay."""
    run_query(
        stream.sparkSession,
        stream.writeStream.outputMode("update").foreachBatch(process_batch),
        output_dir,
        every,
    )


def upsert_aggregates(
    aggregated: DataFrame, keys: list[str], output_dir: str, every: str | None
) -> DataFrame:
    """Upsert the changed rows of a streaming aggregation into `table`, and return that table."""
    table = VersionedTable(
        aggregated.sparkSession, f"{output_dir}/table", aggregated.schema.toDDL(), keys
    )
    run_foreach_batch(
        aggregated,
        lambda changes, batch_id: table.upsert(batch_id, changes),
        output_dir,
        every,
    )
    return table.read()


@contextmanager
def _default_to_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use off-heap RocksDB state for queries started in this block, unless the session configures a provider."""
    with _CONF_LOCK:
        if spark.conf.get(STATE_STORE_PROVIDER_KEY, None):
            yield
            return
        spark.conf.set(STATE_STORE_PROVIDER_KEY, ROCKSDB_STATE_STORE_PROVIDER)
        try:
            yield
        finally:
            spark.conf.unset(STATE_STORE_PROVIDER_KEY)
