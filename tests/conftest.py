from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from shelfrank.dataset import Dataset
from shelfrank.session import build_session
from tests.comparing import Expected
from tests.tables import build_edge_case_tables, build_fixed_size_tables, write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Build a session with a time zone far from UTC to catch time-zone-dependent results."""
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session("local[*]", settings)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def set_conf(name: str, value: object) -> None:
        original_settings.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="session")
def sample() -> Expected:
    return Expected(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Expected:
    return Expected(
        write_tables(tmp_path_factory.mktemp("awkward"), build_edge_case_tables())
    )


@pytest.fixture(scope="session")
def empty(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Expected:
    return Expected(
        write_tables(tmp_path_factory.mktemp("empty"), build_fixed_size_tables())
    )


@pytest.fixture(scope="session")
def sample_data(spark: SparkSession, sample: Expected) -> Dataset:
    return Dataset(spark, sample.folder)


@pytest.fixture(scope="session")
def awkward_data(spark: SparkSession, awkward: Expected) -> Dataset:
    return Dataset(spark, awkward.folder)
