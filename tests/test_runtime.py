"""Tests for intermediate result storage and concurrent Spark actions."""

from unittest.mock import Mock

import pytest

from shelfrank.runtime import (
    run_concurrently,
    unique_temp_path,
    materialize,
    get_shared_dir,
)
from shelfrank.sources.files import glob_paths


def mock_cluster_session(conf: dict[str, str]) -> Mock:
    """Mock a new cluster session, since a running session's checkpoint setting cannot be changed."""
    context = Mock(master="yarn")
    context.getCheckpointDir.return_value = None
    return Mock(sparkContext=context, conf=conf)


def test_temp_paths_are_unique_and_use_configured_checkpoint_dir():
    session = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    first = unique_temp_path(session, "job")
    second = unique_temp_path(session, "job")
    assert first != second and first.startswith("hdfs:///shared/job-")
    session.sparkContext.setCheckpointDir.assert_called_with("hdfs:///shared/")


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match="Set spark.checkpoint.dir"):
        get_shared_dir(mock_cluster_session({}))


def test_materialize_writes_partitions_to_checkpoint_dir(spark):
    get_shared_dir(spark)
    pattern = f"{spark.sparkContext.getCheckpointDir()}/rdd-*/part-*"
    existing_paths = set(glob_paths(spark, pattern))
    df = materialize(spark.range(6, numPartitions=3))
    assert len(set(glob_paths(spark, pattern)) - existing_paths) == 3
    assert df.count() == 6


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(1000).count, lambda: "quick") == [
        1000,
        "quick",
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
