"""Streaming ingestion into the durable interaction log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.operators.interactions import REQUIRED_FIELDS, first_missing_field
from shelfrank.sources.files import read_table
from shelfrank.streaming.messages import deduplicate_messages, run_query

LOG_SCHEMA = (
    "message_id bigint, user_id bigint, item_id bigint, interaction_type string, rating double, "
    "logged_at timestamp, missing_field string, outcome string"
)


def ingest_interactions(
    messages: DataFrame, output_dir: str, every: str | None = None
) -> DataFrame:
    """Append deduplicated messages to `log` with their server timestamps, and return the accepted ones.

    Accepted and rejected messages are two partitions of one file sink, so a single commit covers both.
    """
    entries = deduplicate_messages(messages, *REQUIRED_FIELDS, "rating").select(
        "message_id",
        *REQUIRED_FIELDS,
        "rating",
        F.col("received_at").alias("logged_at"),
        first_missing_field().alias("missing_field"),
        F.when(first_missing_field().isNull(), "accepted")
        .otherwise("rejected")
        .alias("outcome"),
    )
    writer = (
        entries.writeStream.format("parquet")
        .partitionBy("outcome")
        .option("path", f"{output_dir}/log")
    )
    run_query(messages.sparkSession, writer, output_dir, every)
    return read_log(messages.sparkSession, output_dir)


def read_log(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the accepted messages."""
    return _read_by_outcome(spark, output_dir, "accepted").drop("missing_field")


def read_rejects(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the rejected messages, with the first missing required field in `missing_field`."""
    return _read_by_outcome(spark, output_dir, "rejected")


def _read_by_outcome(spark: SparkSession, output_dir: str, outcome: str) -> DataFrame:
    log = read_table(spark, f"{output_dir}/log", LOG_SCHEMA, "interaction log")
    return log.filter(F.col("outcome") == outcome).drop("outcome")
