"""Approximate search that clusters queries into cells, each with a shortlist of candidate products.

The number of cells grows with the number of queries, so cells get tighter and their shortlists cover less of the
catalog. The shortlist length needed for a target recall is calibrated by exact search on a sample of queries.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.arrays import iter_row_chunks, to_list_array, to_matrix
from shelfrank.operators.ordering import sample_by_hash
from shelfrank.operators.search.matching import TopKMatcher
from shelfrank.operators.search.pivots import Pivots
from shelfrank.operators.search.scorers import vector_norms

# Number of products sampled to estimate each cell's cutoff.
PRODUCT_SAMPLE_SIZE = 32_768
# A product's optimistic score is the score it reaches for a query this many standard deviations from the pivot.
OPTIMISM_FACTOR = 2.0
# Exceeds the floating-point variation that summation order can cause in an optimistic score.
ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Shortlists:
    """Per-cell candidate lists. A product is shortlisted if its optimistic score is at least the cell's cutoff."""

    pivots: Pivots
    spread: float
    cutoffs: np.ndarray | None = None

    @classmethod
    def calibrated(
        cls,
        pivots: Pivots,
        trial_results: DataFrame,
        products: DataFrame,
        recall: float,
    ) -> Shortlists:
        """Build equal-length shortlists that reach `recall` on the exact `matches` in the small `trial_results`.

        The target recall is raised by two standard errors because the trial queries are only a sample.
        """
        width = pivots.scorer.width
        exact_matches = trial_results.select(
            F.col("vector").alias("query"), F.explode("matches.asin").alias("asin")
        )
        pairs = (
            products.join(F.broadcast(exact_matches), "asin")
            .select("query", "vector")
            .toArrow()
        )
        if not pairs.num_rows:
            return cls(pivots, 0.0, np.full(len(pivots), -np.inf))
        queries = to_matrix(pairs["query"], width)
        match_vectors = to_matrix(pairs["vector"], width)
        cells = pivots.nearest(queries)
        distances = vector_norms(queries - pivots.centres[cells])
        uncalibrated = cls(pivots, float(np.median(distances)) / math.sqrt(width))

        sample = to_matrix(
            sample_by_hash(
                products, ["asin"], PRODUCT_SAMPLE_SIZE, products.count()
            ).toArrow()["vector"],
            width,
        )
        chunks = list(iter_row_chunks(len(pivots), len(sample)))
        ranks = []
        for chunk in chunks:
            for cell, sorted_neg_scores in enumerate(
                np.sort(-uncalibrated.promise(sample, chunk)), chunk.start
            ):
                ranks.append(
                    np.searchsorted(
                        sorted_neg_scores,
                        -uncalibrated.promise(match_vectors[cells == cell], [cell])[0]
                        - ROUNDING_TOLERANCE,
                    )
                )
        target_recall = min(
            recall + 2 * math.sqrt(recall * (1 - recall) / trial_results.count()), 1
        )
        cutoff_rank = int(
            np.quantile(np.concatenate(ranks), target_recall, method="higher")
        )
        if cutoff_rank >= len(sample):
            return replace(uncalibrated, cutoffs=np.full(len(pivots), -np.inf))
        chunk_cutoffs = [
            -np.partition(-uncalibrated.promise(sample, chunk), cutoff_rank)[
                :, cutoff_rank
            ]
            for chunk in chunks
        ]
        return replace(
            uncalibrated, cutoffs=np.concatenate(chunk_cutoffs) - ROUNDING_TOLERANCE
        )

    def promise(
        self, products: np.ndarray, cells: slice | list[int] | np.ndarray
    ) -> np.ndarray:
        """Return optimistic scores by cell and product: the pivot's raw score plus a margin for query spread."""
        margin = OPTIMISM_FACTOR * self.spread * vector_norms(products)
        return self.pivots.scorer.grid(self.pivots.centres[cells], products) + margin

    def listed(
        self, products: np.ndarray, cells: slice | np.ndarray = slice(None)
    ) -> np.ndarray:
        """Return a boolean mask with one row per cell that marks the products on its shortlist."""
        return self.promise(products, cells) >= self.cutoffs[cells, None]

    def group_of_query(self, num_groups: int) -> Column:
        """Return each query's cell group. Grouping shuffles a product once per group and does not affect results."""

        @F.arrow_udf("int")
        def assign_group(vectors: pa.Array) -> pa.Array:
            cells = self.pivots.nearest(to_matrix(vectors, self.pivots.scorer.width))
            return pa.array((cells % num_groups).astype(np.int32))

        return assign_group("vector")

    def groups_of_product(self, num_groups: int) -> Column:
        """Return, for each product, the groups in which at least one cell shortlists it."""

        @F.arrow_udf("array<int>")
        def assign_groups(vectors: pa.Array) -> pa.Array:
            group_arrays = []
            for chunk in iter_row_chunks(len(vectors), len(self.pivots)):
                mask = self.listed(to_matrix(vectors[chunk], self.pivots.scorer.width))
                mask = np.pad(mask, [(0, -len(mask) % num_groups), (0, 0)])
                product_indices, group_ids = np.nonzero(
                    mask.reshape(-1, num_groups, mask.shape[1]).any(axis=0).T
                )
                group_arrays.append(
                    to_list_array(
                        product_indices, group_ids.astype(np.int32), mask.shape[1]
                    )
                )
            return pa.concat_arrays(group_arrays)

        return assign_groups("vector")


@dataclass(frozen=True, kw_only=True)
class ShortlistMatcher(TopKMatcher):
    """Matches each query in a tile against only the tile's products that are shortlisted for the query's cell."""

    shortlists: Shortlists

    def match(
        self, batches: Iterable[pa.RecordBatch], products: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        if not (batches := list(filter(len, batches))):
            return
        queries = pa.concat_batches(batches)
        product_vectors = to_matrix(products["vector"], self.scorer.width)
        query_cells = self.shortlists.pivots.nearest(
            to_matrix(queries["vector"], self.scorer.width)
        )
        cells = np.unique(query_cells)
        for chunk in iter_row_chunks(len(cells), len(product_vectors)):
            for cell, mask in zip(
                cells[chunk], self.shortlists.listed(product_vectors, cells[chunk])
            ):
                yield from TopKMatcher.match(
                    self, [queries.filter(query_cells == cell)], products.filter(mask)
                )
