"""Connected components of an edge list, using the large-star/small-star algorithm of Kiveris et al. (2014)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.frames import skew_safe_join
from shelfrank.runtime import materialize_loop_state

EDGES_SCHEMA = "low bigint, high bigint"


def make_edge_batch(src_ids: np.ndarray, dst_ids: np.ndarray) -> pa.RecordBatch:
    """Build an `EDGES_SCHEMA` batch from pairs of vertex IDs, dropping self-loops."""
    low = np.minimum(src_ids, dst_ids)
    high = np.maximum(src_ids, dst_ids)
    return pa.record_batch({"low": low[low < high], "high": high[low < high]})


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each vertex (`member`) to the smallest ID in its component (`component_id`), omitting that root vertex.

    `edges` must satisfy `low` < `high`. Each iteration rewires edges toward smaller IDs, without increasing the edge
    count, until every component is a star. Minimums are aggregated map-side before the shuffle, so no task has to
    process all edges of one vertex.
    """
    edges = materialize_loop_state(edges.select("low", "high"))
    while True:
        num_edges, num_unconverged = _convergence_stats(edges)
        if not num_unconverged:
            return edges.select(
                F.col("high").alias("member"), F.col("low").alias("component_id")
            )
        edges = materialize_loop_state(
            _small_star(
                materialize_loop_state(_large_star(edges, num_edges)), num_edges
            )
        )


def _convergence_stats(edges: DataFrame) -> tuple[int, int]:
    """Return the edge count and the number of vertices that are neither the center nor a leaf of a star."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.sum("is_high").alias("downward"), F.count("*").alias("degree")
    )
    return degrees.agg(
        F.sum("downward"), F.count_if((F.col("downward") > 0) & (F.col("degree") > 1))
    ).first()


def _with_min_neighbor(edges: DataFrame, join_key: str, num_edges: int) -> DataFrame:
    min_neighbors = edges.groupBy(F.col("high").alias(join_key)).agg(
        F.min("low").alias("lowest")
    )
    return skew_safe_join(
        edges,
        min_neighbors,
        join_key,
        spread_by="high" if join_key == "low" else "low",
        how="left",
        at_most=num_edges,
    )


def _large_star(edges: DataFrame, num_edges: int) -> DataFrame:
    """Connect each vertex's larger neighbors to the minimum of its neighborhood, including the vertex itself."""
    joined = _with_min_neighbor(edges, "low", num_edges)
    return joined.select(F.coalesce("lowest", "low").alias("low"), "high").distinct()


def _small_star(edges: DataFrame, num_edges: int) -> DataFrame:
    """Connect each vertex and its smaller neighbors to the smallest of those neighbors."""
    high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = _with_min_neighbor(edges, "high", num_edges)
    return joined.select(F.col("lowest").alias("low"), high.alias("high")).distinct()
