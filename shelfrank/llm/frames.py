"""Size-aware join and literal DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfrank.operators.skew import lookup

# Maximum row count for broadcasting a narrow table (a few numeric columns).
BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a narrow, materialized DataFrame and add a broadcast hint if it has at most `BROADCAST_ROWS` rows."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def skew_safe_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    key: str,
    *,
    spread_by: str,
    how: str = "inner",
    at_most: int | None = None,
) -> DataFrame:
    """Inner or left join `fact_df` to the narrow table `dim_df`, handling join key skew in `fact_df`.

    Broadcasts `dim_df` if it is small, based on the upper bound `at_most` if given or on a row count. Otherwise, salts
    hot keys using the `spread_by` column of `fact_df`. Join keys in `dim_df` must not be null.
    """
    if (dim_df.count() if at_most is None else at_most) <= BROADCAST_ROWS:
        return fact_df.join(F.broadcast(dim_df), key, how)
    return lookup(fact_df, dim_df, [key], spread_by=[spread_by], how=how)


def create_local_relation(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame whose rows are embedded in the query plan, so reading it starts no Python worker."""
    column_names = StructType.fromDDL(schema).names
    rows_json = json.dumps([dict(zip(column_names, row)) for row in rows])
    return spark.range(0, 1, 1, 1).select(
        F.inline(F.from_json(F.lit(rows_json), f"array<struct<{schema}>>"))
    )
