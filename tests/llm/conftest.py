from __future__ import annotations

import os

import duckdb
import pytest

from shelfrank.llm import frames
from shelfrank.llm.tables import CORPUS_SCHEMAS


@pytest.fixture(scope="session")
def corpus_folder() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def corpus_database(corpus_folder: str) -> duckdb.DuckDBPyConnection:
    database = duckdb.connect()
    for table in CORPUS_SCHEMAS:
        database.read_parquet(f"{corpus_folder}/{table}.parquet").create_view(table)
    return database


@pytest.fixture
def without_broadcasts(monkeypatch: pytest.MonkeyPatch, configure) -> None:
    """Disable broadcast joins so that every join uses the large-table code path."""
    monkeypatch.setattr(frames, "BROADCAST_ROWS", -1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
