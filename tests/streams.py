"""Test helpers for writing streaming input files and simulating a crash."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq


def write_input_batches(input_dir: Path, *batches: pa.Table) -> None:
    """Add one Parquet file per batch, with increasing modification times so the stream reads them in order."""
    input_dir.mkdir(exist_ok=True)
    for index, batch in enumerate(batches, start=len(list(input_dir.iterdir()))):
        pq.write_table(batch, input_dir / f"{index}.parquet")
        os.utime(input_dir / f"{index}.parquet", (1_700_000_000 + index,) * 2)


def delete_last_commit(output_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash after writing a batch but before committing it."""
    commits_dir = output_dir / "checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
