"""Pivots: k-means centroids that each represent a cluster of nearby queries.

Clustering the queries rather than the products follows Abuzaid et al., "To Index or Not to Index: Optimizing Exact
Maximum Inner Product Search" (ICDE 2019).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.arrays import iter_row_chunks, sum_rows_by_key, to_matrix
from shelfrank.operators.ordering import sample_by_hash, top_k
from shelfrank.operators.search.scorers import DotProduct, vector_norms

# Pivots are fitted on the driver and sent to every task, so their number and the sample size are capped.
MAX_PIVOTS, MAX_SAMPLE = 1 << 14, 1 << 18
SAMPLES_PER_PIVOT = 64
REFINEMENT_ITERATIONS = 10
# The catalog head holds the top HEAD_DEPTH * k products of each pivot, capped at MAX_HEAD in total.
HEAD_DEPTH, MAX_HEAD = 4, 16_384
PIVOT_ASSIGNMENT_SCHEMA = "struct<pivot: int, distance: double, required: double>"


@dataclass(frozen=True)
class Pivots:
    """Query centroids (`centres`) with zero bias. A product's affinity to a pivot is the raw score of the pair."""

    centres: np.ndarray
    scorer: DotProduct

    @classmethod
    def fit(
        cls, queries: DataFrame, num_queries: int, count: int, scorer: DotProduct
    ) -> Pivots:
        """Fit up to `count` k-means centroids on a bounded sample of the queries."""
        count = min(count, MAX_PIVOTS)
        sample_df = sample_by_hash(
            queries,
            queries.drop("vector").columns,
            min(count * SAMPLES_PER_PIVOT, MAX_SAMPLE),
            num_queries,
        )
        sample = to_matrix(sample_df.select("vector").toArrow()["vector"], scorer.width)
        sample[:, 0] = 0
        pivots = cls(sample[:count].copy(), scorer)
        for _ in range(REFINEMENT_ITERATIONS):
            assignments = pivots.nearest(sample)
            pivot_ids, sums = sum_rows_by_key(assignments, sample)
            pivots.centres[pivot_ids] = sums / np.bincount(assignments)[pivot_ids, None]
        return pivots

    def __len__(self) -> int:
        return len(self.centres)

    def nearest(self, queries: np.ndarray) -> np.ndarray:
        """Return the index of each query's nearest pivot."""
        half_sq_norms = np.vecdot(self.centres, self.centres) / 2
        chunks = iter_row_chunks(len(queries), len(self))
        return np.concatenate(
            [
                np.argmax(queries[rows] @ self.centres.T - half_sq_norms, axis=1)
                for rows in chunks
            ]
        )

    def affinities(self, products: np.ndarray) -> np.ndarray:
        """Return the affinity matrix, with one row per pivot and one column per product."""
        return self.scorer.grid(self.centres, products)

    def standing(self, vectors: pa.Array, thresholds: np.ndarray) -> pa.Array:
        """Return each query's nearest `pivot` and its `distance` from it, as a `PIVOT_ASSIGNMENT_SCHEMA` struct.

        The `required` field is the amount a product must add to the query's bias to reach the query's threshold.
        """
        queries = to_matrix(vectors, self.scorer.width)
        assignments = self.nearest(queries)
        fields = {
            "pivot": assignments.astype(np.int32),
            "distance": vector_norms(queries - self.centres[assignments]),
            "required": self.scorer.lowest_raw(thresholds) - queries[:, 0],
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def leaders(
        self, depth: int, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the products of each batch that enter a pivot's running top `depth` by affinity.

        The number of pivots grows with the number of queries, so each batch is scored against them in chunks.
        """
        top_affinities = np.full((len(self), depth), -np.inf)
        for batch in batches:
            vectors = to_matrix(batch["vector"], self.scorer.width)
            for chunk in iter_row_chunks(len(self), depth + len(batch)):
                candidates = np.hstack(
                    [
                        top_affinities[chunk],
                        self.scorer.grid(self.centres[chunk], vectors),
                    ]
                )
                top_indices = np.argpartition(candidates, -depth, axis=1)[:, -depth:]
                top_affinities[chunk] = np.take_along_axis(
                    candidates, top_indices, axis=1
                )
                new_entries = np.nonzero(top_indices >= depth)
                pivot_ids = (chunk.start + new_entries[0]).astype(np.int32)
                asins = batch["asin"].take(top_indices[new_entries] - depth)
                yield pa.record_batch(
                    {
                        "pivot": pivot_ids,
                        "asin": asins,
                        "affinity": top_affinities[chunk][new_entries],
                    }
                )

    def likely_winners(self, products: DataFrame, k: int) -> pa.Table:
        """Collect the catalog head: the products with the highest affinity to at least one pivot."""
        depth = min(HEAD_DEPTH * k, MAX_HEAD)
        find_candidates = partial(self.leaders, depth)
        candidates = products.select("asin", "vector").mapInArrow(
            find_candidates, "pivot int, asin string, affinity double"
        )
        ranked = top_k(candidates, ["pivot"], [F.desc("affinity"), "asin"], depth)
        head = (
            ranked.groupBy("asin")
            .agg(F.min("rank").alias("rank"))
            .orderBy("rank", "asin")
            .limit(MAX_HEAD)
        )
        return (
            products.join(F.broadcast(head), "asin", "left_semi")
            .select(products.columns)
            .toArrow()
        )
