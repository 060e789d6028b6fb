"""Partition arbitrarily large groups into bounded-size tiles for pairwise comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.frames import skew_safe_join
from shelfrank.runtime import materialize


def assign_chunk(key_col: str, num_chunks: Column | str) -> Column:
    """Return a member's chunk index by hashing `key_col` uniformly into `num_chunks` buckets."""
    return F.pmod(F.xxhash64(F.lit("chunk"), key_col), num_chunks)


def assign_tiles(
    members: DataFrame,
    group_col: str,
    key_col: str,
    weight: Column,
    chunk_capacity: int,
) -> DataFrame:
    """Replicate each member to every tile that needs it, adding its `chunk` and the tile's `left` and `right` chunks.

    A chunk holds members of one group whose integer `weight` sums to about `chunk_capacity`. Pairs of `settled`
    members are already known to be linked and are skipped; every other pair is covered by exactly one tile.
    The cost of a large near-duplicate group is therefore driven by its unsettled members.
    """
    is_settled = F.col("settled")
    chunk_counts = members.groupBy(group_col).agg(
        F.ceil(F.sum(F.when(is_settled, 0).otherwise(weight)) / chunk_capacity).alias(
            "open_chunks"
        ),
        F.ceil(F.sum(F.when(is_settled, weight).otherwise(0)) / chunk_capacity).alias(
            "settled_chunks"
        ),
    )
    num_open_chunks = F.col("open_chunks")
    chunk = F.when(
        is_settled, num_open_chunks + assign_chunk(key_col, "settled_chunks")
    ).otherwise(assign_chunk(key_col, num_open_chunks))
    num_tiles = F.when(is_settled, num_open_chunks).otherwise(
        num_open_chunks + F.col("settled_chunks")
    )
    return (
        skew_safe_join(
            members,
            materialize(chunk_counts.filter(num_open_chunks > 0)),
            group_col,
            spread_by=key_col,
        )
        .withColumns(
            {"chunk": chunk, "partner": F.explode(F.sequence(F.lit(0), num_tiles - 1))}
        )
        .withColumns(
            {
                "left": F.least("chunk", "partner"),
                "right": F.greatest("chunk", "partner"),
            }
        )
        .drop("open_chunks", "settled_chunks", "partner")
    )
