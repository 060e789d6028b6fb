"""Tests that iterative jobs free the disk space used by earlier iterations."""

import os
import time
from contextlib import suppress
from pathlib import Path
from urllib.parse import urlparse
from shelfrank.runtime import Snapshot, materialize


def list_checkpoints(spark) -> set[Path]:
    return set(Path(urlparse(spark.sparkContext.getCheckpointDir()).path).iterdir())


def test_snapshot_release_deletes_only_its_own_checkpoint(spark):
    source_df = materialize(spark.range(100))
    initial_checkpoints = list_checkpoints(spark)
    snapshot = Snapshot(source_df.repartition(3))
    assert (
        snapshot.rows.count() == 100
        and len(list_checkpoints(spark) - initial_checkpoints) == 1
    )
    snapshot.release()
    assert (
        not list_checkpoints(spark) - initial_checkpoints and source_df.count() == 100
    )


def get_shuffle_file_sizes(spark) -> dict[str, int]:
    sizes = {}
    for local_dir in (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    ):
        for dirpath, _, filenames in os.walk(local_dir):
            for name in filenames:
                with suppress(FileNotFoundError):
                    sizes[name] = os.path.getsize(f"{dirpath}/{name}")
    return {name: size for name, size in sizes.items() if name.startswith("shuffle")}
