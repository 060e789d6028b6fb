"""Spark runtime utilities: shared storage, size estimates and bounded collects."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Below this input size per core, a scan has too few row groups to keep every core busy.
TARGET_BYTES_PER_CORE = 4 << 20
# Minimum input size that justifies the overhead of a separate task.
MIN_TASK_BYTES = 128 << 10
MAX_CONCURRENT_ACTIONS = 8


def get_shared_dir(spark: SparkSession) -> str:
    """The folder, named by `spark.checkpoint.dir`, that every executor can reach.

    A local session that names none gets a temporary folder, which is removed when the program ends.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="shelfrank-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def unique_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint `frame` to the shared directory so that it is computed once and survives executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def materialize_loop_state(frame: DataFrame) -> DataFrame:
    """Materialize loop state and drop its size estimate, which would otherwise compound with every join."""
    jdf = materialize(frame)._jdf
    spark = frame.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.javaRDD(), jdf.schema()), spark
    )


class Snapshot:
    """The checkpointed `rows` of one loop iteration, kept on disk until released.

    Spark retains shuffle files until driver garbage collection and, by default, never deletes checkpoints. A snapshot
    cleans up its shuffle files immediately, so a loop that releases its snapshots stores only one or two iterations.
    """

    def __init__(self, frame: DataFrame) -> None:
        frame_copy = frame.select("*")
        self.rows = materialize(frame_copy)
        self._folder = (
            self.rows._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
        )
        frame_copy._jdf.queryExecution().toRdd().cleanShuffleDependencies(False)

    def release(self) -> None:
        """Delete this snapshot's checkpoint. Its `rows` cannot be read afterwards."""
        spark = self.rows.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def estimated_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size estimate, which is close for stored tables but far too high after joins."""
    return int(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(frame: DataFrame) -> bool:
    """Return whether the estimated size of `frame` is within the auto-broadcast join threshold."""
    return (
        estimated_bytes(frame) <= frame.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def cores(spark: SparkSession) -> int:
    """Return the default parallelism, used as the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for a large shuffle, at least one per core."""
    return max(cores(spark), int(spark.conf.get("spark.sql.shuffle.partitions")))


def spread(frame: DataFrame, key: str) -> DataFrame:
    """Repartition a small input by `key` to parallelize expensive per-row work. Large inputs are not shuffled."""
    if frame.isStreaming:
        return frame
    size = estimated_bytes(frame)
    num_cores = cores(frame.sparkSession)
    num_tasks = min(num_cores, size // MIN_TASK_BYTES)
    return (
        frame.repartition(num_tasks, key)
        if num_tasks > 1 and size < num_cores * TARGET_BYTES_PER_CORE
        else frame
    )


def collect_at_most(frame: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect `frame` as an Arrow table, or return None if it exceeds `max_rows`."""
    table = frame.limit(max_rows + 1).toArrow()
    return table.combine_chunks() if table.num_rows <= max_rows else None


def collect_bounded(frame: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect a table of bounded size, such as a word list. Raise ValueError if it exceeds `max_rows`."""
    table = collect_at_most(frame, max_rows)
    if table is None:
        raise ValueError(f"Expected at most {max_rows} rows in {description}")
    return table


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small local relation from literal rows, so that the optimizer knows its size."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(min(len(actions), MAX_CONCURRENT_ACTIONS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
