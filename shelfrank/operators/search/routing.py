"""Determine which products each group of similar queries must be scored against.

By the Cauchy-Schwarz inequality, a product adds to a query's bias at most its affinity to the query's pivot, plus its
norm times the query's distance from that pivot. This gives each query a minimum affinity that a product of typical
norm needs to reach the query's score threshold (`floor`). Each pivot's queries are bucketed into tiers by that value.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.arrays import (
    positions_within_runs,
    iter_row_chunks,
    to_list_array,
    to_matrix,
)
from shelfrank.operators.search.matching import TopKMatcher
from shelfrank.operators.search.pivots import Pivots
from shelfrank.operators.search.scorers import vector_norms
from shelfrank.operators.search.tiles import FULL_CATALOG_GROUP, GroupedRows
from shelfrank.runtime import materialize

# Size of each tier relative to the next more selective one, so outliers only weaken pruning for other outliers.
TIER_SHARE = 0.25


@dataclass(frozen=True, kw_only=True)
class FirstPassMatcher(TopKMatcher):
    """Also raises `floor` to the k-th score for queries with `k` matches, and sets the pivot assignment (`standing`).

    A separate UDF would start a second Python worker per core, and each worker would later hold a tile in memory.
    """

    pivots: Pivots

    def match(
        self, batches: Iterable[pa.RecordBatch], products: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        for batch in TopKMatcher.match(self, batches, products):
            matches = batch["matches"]
            thresholds = batch["floor"].to_numpy().copy()
            offsets = matches.offsets.to_numpy()
            is_full = np.diff(offsets) == self.k
            thresholds[is_full] = matches.values.field("score").to_numpy()[
                offsets[1:][is_full] - 1
            ]
            updated_columns = {
                "floor": pa.array(thresholds),
                "standing": self.pivots.standing(batch["vector"], thresholds),
            }
            yield pa.record_batch(
                {
                    name: updated_columns.get(name, batch[name])
                    for name in batch.column_names
                }
            )


@dataclass(frozen=True)
class FinalPassMatcher(TopKMatcher):
    """Also merges the nullable `challengers` column, a query's matches among other products, into its top `k`."""

    def match(
        self, batches: Iterable[pa.RecordBatch], products: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        for batch in TopKMatcher.match(self, batches, products):
            match_columns = batch["matches"], batch["challengers"].cast(
                batch["matches"].type
            )
            lengths = np.concatenate(
                [pc.list_value_length(column).fill_null(0) for column in match_columns]
            )
            rows = np.repeat(
                np.tile(np.arange(len(batch)), len(match_columns)), lengths
            )
            candidates = pa.concat_arrays(
                [column.flatten() for column in match_columns]
            )
            sort_keys = pa.record_batch(
                {
                    "row": rows,
                    "score": candidates.field("score"),
                    "asin": candidates.field("asin"),
                }
            )
            order = pc.sort_indices(
                sort_keys,
                [("row", "ascending"), ("score", "descending"), ("asin", "ascending")],
            )
            selected = order.to_numpy()[positions_within_runs(rows[order]) < self.k]
            merged = to_list_array(
                rows[selected], candidates.take(selected), len(batch)
            )
            yield batch.drop_columns("matches").append_column("matches", merged)


@dataclass(frozen=True)
class GroupBounds:
    """Pruning bounds for the sorted `groups`: lowest minimum affinity (`bars`), and min and max pivot distance."""

    pivots: Pivots
    typical_length: float
    groups: np.ndarray
    bars: np.ndarray
    nearest: np.ndarray
    farthest: np.ndarray

    def surplus(self, vectors: pa.Array) -> np.ndarray:
        """Return an upper bound on the margin over the threshold per product and group. Negative means prunable."""
        products = to_matrix(vectors, self.pivots.scorer.width)
        excess_norm = vector_norms(products)[:, None] - self.typical_length
        affinities = self.pivots.affinities(products)[self.groups % len(self.pivots)].T
        return (
            affinities
            + np.maximum(excess_norm * self.nearest, excess_norm * self.farthest)
            - self.bars
        )

    def groups_wanting(self, vector_col: str) -> Column:
        """Return an array column of the groups for which each product is a candidate."""

        @F.arrow_udf("array<int>")
        def find_candidate_groups(vectors: pa.Array) -> pa.Array:
            group_lists = []
            for rows in iter_row_chunks(len(vectors), len(self.groups)):
                product_idx, group_idx = np.nonzero(self.surplus(vectors[rows]) >= 0)
                group_lists.append(
                    to_list_array(
                        product_idx, self.groups[group_idx], rows.stop - rows.start
                    )
                )
            return pa.concat_arrays(group_lists)

        return find_candidate_groups(vector_col)


def group_queries(
    queries: DataFrame, pivots: Pivots, typical_norm: float
) -> tuple[GroupedRows, GroupBounds]:
    """Group queries by pivot and tier using `standing`. Queries without a threshold go to the full-catalog group."""
    pivot, distance, required = (
        F.col("standing")[name] for name in ("pivot", "distance", "required")
    )
    min_affinity = required - distance * typical_norm
    has_threshold = min_affinity > float("-inf")
    num_tiers = 1 + math.floor(math.log(len(pivots), 1 / TIER_SHARE))
    quantiles = [TIER_SHARE**level for level in range(1, num_tiers + 1)]
    boundaries = (
        queries.filter(has_threshold)
        .select(min_affinity.alias("bar"))
        .approxQuantile("bar", quantiles, quantiles[-1] / 4)
    )
    tier = sum((min_affinity >= boundary).cast("int") for boundary in boundaries)
    grouped = queries.withColumn(
        "group",
        F.when(has_threshold, tier * len(pivots) + pivot).otherwise(FULL_CATALOG_GROUP),
    )

    group_stats = grouped.groupBy("group").agg(
        F.count("*"), F.min(min_affinity), F.min(distance), F.max(distance)
    )
    groups, sizes, *extrema = (
        column.to_numpy() for column in group_stats.toArrow().sort_by("group").columns
    )
    bounds = GroupBounds(
        pivots,
        typical_norm,
        *[values[groups != FULL_CATALOG_GROUP] for values in (groups, *extrema)],
    )
    return GroupedRows(grouped, dict(zip(groups.tolist(), sizes.tolist()))), bounds


def route_to_groups(
    queries: GroupedRows,
    products: DataFrame,
    candidate_groups: Column,
    shuffle_cost: int,
) -> tuple[GroupedRows, GroupedRows]:
    """Return the queries in their final groups, and the products replicated to each of their `candidate_groups`.

    Shuffling a product to a group costs as much as scoring it against `shuffle_cost` queries. Groups whose pruning
    saves less than that overhead are merged into the full-catalog group.
    """
    with_groups = materialize(
        products.withColumn(
            "groups", F.array_append(candidate_groups, FULL_CATALOG_GROUP)
        )
    )
    replicated = GroupedRows.counted(
        with_groups.withColumn("group", F.explode("groups")).drop("groups")
    )
    sizes = {
        group: size
        for group, size in queries.sizes.items()
        if replicated.size(group) * (size + shuffle_cost)
        < replicated.size(FULL_CATALOG_GROUP) * size
    }
    final_group = F.when(F.col("group").isin(list(sizes)), F.col("group")).otherwise(
        FULL_CATALOG_GROUP
    )
    sizes[FULL_CATALOG_GROUP] = sum(queries.sizes.values()) - sum(sizes.values())
    return GroupedRows(queries.rows.withColumn("group", final_group), sizes), replicated
