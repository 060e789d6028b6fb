"""Bucketing of similar queries into tiers, so that a separate scorer can be fitted to each tier.

Bounds are tighter when fitted to a narrower query distribution. All fitted scorers produce identical scores, so a
query's tier affects the cost of its search but not the results.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.arrays import to_matrix
from shelfrank.operators.search.matching import TopKMatcher
from shelfrank.operators.search.scorers import Scorer

MAX_TIERS = 8
# Queries are tiered by their mean raw score over roughly this many probe products.
NUM_PROBES = 96


@dataclass(frozen=True, kw_only=True)
class TieredMatcher(TopKMatcher):
    """Matches each batch using the entry of `scorers` indexed by the carried `tier` of the batch's first query."""

    scorers: Sequence[Scorer]

    def match(
        self, batches: Iterable[pa.RecordBatch], products: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        for tier, tier_batches in groupby(
            filter(len, batches), lambda batch: batch["tier"][0].as_py()
        ):
            yield from TopKMatcher(
                self.scorers[tier], self.k, self.carried, length=self.length
            ).match(tier_batches, products)


def assign_tiers(
    scorer: Scorer, query_sample: np.ndarray, product_sample: np.ndarray, num_tiers: int
) -> tuple[Column, list[np.ndarray]]:
    """Return a column that maps a query's `vector` to its tier, and the query sample split by tier."""
    probes = product_sample[:: max(len(product_sample) // NUM_PROBES, 1)]

    def compute_mean_scores(vectors: np.ndarray) -> np.ndarray:
        return scorer.screen(probes)(vectors, None)[0].mean(axis=1)

    sample_scores = compute_mean_scores(query_sample)
    order = np.argsort(sample_scores)
    split_indices = np.arange(1, num_tiers) * len(query_sample) // num_tiers
    boundaries = sample_scores[order[split_indices]]

    @F.arrow_udf("int")
    def assign_tier(vectors: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(
                boundaries,
                compute_mean_scores(to_matrix(vectors, scorer.width)),
                side="right",
            ),
            pa.int32(),
        )

    return assign_tier("vector"), np.split(query_sample[order], split_indices)


def fit_scorers(
    spark: SparkSession,
    scorer: Scorer,
    samples: Sequence[tuple[np.ndarray, np.ndarray]],
) -> list[Scorer]:
    """Fit `scorer` to each of a small number of (queries, products) samples, using one Spark task per sample."""
    return (
        spark.sparkContext.parallelize(samples, len(samples))
        .map(lambda sample: scorer.fitted(*sample))
        .collect()
    )
