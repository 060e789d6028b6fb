"""I/O helpers for Parquet tables, Parquet file streams and small reports on any Spark-supported file system."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfrank.functions.text import named
from shelfrank.runtime import collect_bounded

MAX_REPORT_ROWS = 10_000
MAX_BATCH_BYTES = 16 << 30

log = logging.getLogger(__name__)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the existing paths that match a glob pattern."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    statuses = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return [status.getPath().toString() for status in statuses or ()]


def require_path(spark: SparkSession, path: str, description: str) -> None:
    """Raise FileNotFoundError if nothing exists at `path`."""
    if not glob_paths(spark, path):
        raise FileNotFoundError(f"Found no {description} at {path}")


def read_table(
    spark: SparkSession, path: str, schema: str, description: str = "table"
) -> DataFrame:
    """Read Parquet with an explicit schema; columns missing from the files are null."""
    require_path(spark, path, description)
    return spark.read.schema(schema).parquet(path)


def read_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    description: str = "table",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory, or a single file, in micro-batches of bounded size."""
    require_path(spark, path, description)
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": MAX_BATCH_BYTES}
    )
    # The file source treats a plain path as a directory, whereas a glob can also match a single file.
    pattern = re.sub(r"([^/]+)/*$", r"{\1}", path)
    return spark.readStream.schema(schema).options(**rate_limit).parquet(pattern)


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write `df` as Parquet, overwriting all existing output at `path`, and read it back."""
    df.write.option("partitionOverwriteMode", "static").parquet(
        path, mode="overwrite", partitionBy=partition_by
    )
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(path)
        .select(*map(named, df.columns))
    )


def read_or_build_table(
    spark: SparkSession, path: str, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Read the table at `path`, building and writing it first if it has no `_SUCCESS` marker."""
    return (
        spark.read.parquet(path)
        if glob_paths(spark, f"{path}/_SUCCESS")
        else write_table(build_fn(), path)
    )


def write_csv(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write `df` as standard CSV with headers, escaping quotes by doubling them and preserving whitespace."""
    writer = df.write.options(
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        escape='"',
        header=True,
    )
    writer.save(
        path,
        format="csv",
        mode="overwrite",
        partitionBy=partition_by,
        partitionOverwriteMode="static",
    )


def write_report(summary_df: DataFrame, path: str) -> DataFrame:
    """Log a small summary, write it as a single CSV file with a header and return it."""
    table = collect_bounded(summary_df, MAX_REPORT_ROWS, "a report")
    log.info("%s\n%s", path, table.to_pandas().to_string(index=False))
    report_df = summary_df.sparkSession.createDataFrame(table, summary_df.schema)
    report_df.coalesce(1).write.csv(path, header=True, mode="overwrite")
    return report_df
