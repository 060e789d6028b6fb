"""Helpers for running the reference SQL queries and comparing tables."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfrank.plans import sql
from shelfrank.sources.schemas import TABLE_SCHEMAS

TOLERANCE = 2e-9


class Expected:
    """Expected results from running the SQL files in DuckDB on one directory of tables. Results are cached."""

    def __init__(self, folder: str) -> None:
        self.folder = folder
        self.database = duckdb.connect()
        self.database.execute("SET TimeZone = 'UTC'")
        for table in TABLE_SCHEMAS:
            self.database.read_parquet(f"{folder}/{table}.parquet").create_view(table)

    def __getitem__(self, name: str) -> pa.Table:
        for table_name, statement in sql.load_with_dependencies(name).items():
            self.database.execute(
                f"CREATE TABLE IF NOT EXISTS {table_name} AS\n{statement}"
            )
        return self.query(f"FROM {name}")

    def query(self, statement: str) -> pa.Table:
        return self.database.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} instead of {_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual.column_names}\n found {actual_row}\nwanted {expected_row}"


def auc(labels, scores) -> float:
    """Compute ROC AUC by brute force as the fraction of correctly ranked positive-negative pairs."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, float)
    return (
        np.sign(scores[labels == 1, None] - scores[None, labels == 0]).mean() + 1
    ) / 2


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {normalize_type(data_type.value_type)}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[list]:
    def sort_key(row: list) -> tuple[str, str]:
        floats = [round(value, 6) + 0.0 for value in row if isinstance(value, float)]
        return repr(
            [None if isinstance(value, float | list) else value for value in row]
        ), repr(floats)

    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table
    ]
    return sorted(
        map(list, zip(*[column.to_pylist() for column in columns])), key=sort_key
    )


def _is_close(found, wanted) -> bool:
    if isinstance(found, list) and isinstance(wanted, list):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-11, abs_tol=TOLERANCE)
    return found == wanted
