"""Task-level search: match batches of queries against a bounded block of products.

The block is processed in stripes, highest priority first. Each stripe raises the score threshold that a query's
later products must reach, and a query skips the stripes whose upper bound is below its threshold.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfrank.functions.arrays import (
    WORK_CELLS,
    positions_within_runs,
    positions_in,
    iter_row_chunks,
    to_list_array,
    to_matrix,
)
from shelfrank.operators.search.scorers import (
    UpperBoundFunction,
    Scorer,
    PrefilterFunction,
)

STRIPE_PRODUCTS = 4096
# Each score row is split into this many times `k` lanes. The k-th largest lane maximum is a lower bound on its k-th best.
LANES_PER_RANK = 8


class CandidatePairs(NamedTuple):
    """Pairs of a query row index and a product column index."""

    rows: np.ndarray
    columns: np.ndarray


class ScoredPairs(NamedTuple):
    """Query-product index pairs with their exact scores."""

    rows: np.ndarray
    columns: np.ndarray
    scores: np.ndarray


class Stripe(NamedTuple):
    """A range of a block's columns, with its prefilter and upper bound functions."""

    columns: slice
    screen: PrefilterFunction
    ceiling: UpperBoundFunction


class ProductBlock:
    """A task's products, split into stripes.

    `tie_order` is each product's rank by asin, and `earlier_copies` is the number of products with an identical
    vector that precede it in that order.
    """

    def __init__(self, products: pa.Table, scorer: Scorer, stripe_size: int) -> None:
        order, self.vectors = _sort_by_priority(products["vector"], scorer)
        self.details = {
            name: products[name].take(order).combine_chunks()
            for name in _detail_columns(products)
        }
        self.tie_order = pc.rank(self.details["asin"]).to_numpy()
        self.earlier_copies = _count_preceding_duplicates(self.vectors, self.tie_order)
        spans = [
            slice(start, start + stripe_size)
            for start in range(0, len(order), stripe_size)
        ]
        self.stripes = [
            Stripe(
                span,
                scorer.screen(self.vectors[span]),
                scorer.ceiling(self.vectors[span]),
            )
            for span in spans
        ]

    def locate(self, links: pa.Array) -> CandidatePairs:
        """Return the query row and product column of each linked asin present in this block."""
        rows = np.repeat(
            np.arange(len(links)), pc.list_value_length(links).fill_null(0)
        )
        columns = positions_in(links.flatten(), self.details["asin"])
        return CandidatePairs(rows[columns >= 0], columns[columns >= 0])

    def lists(self, matches: ScoredPairs, num_queries: int) -> pa.Array:
        """Build one list per query with the product details and scores of its matches."""
        fields = [
            *(column.take(matches.columns) for column in self.details.values()),
            matches.scores,
        ]
        return to_list_array(
            matches.rows,
            pa.StructArray.from_arrays(fields, [*self.details, "score"]),
            num_queries,
        )


@dataclass(frozen=True)
class TopKMatcher:
    """Finds each query's top `k` products that score at least its threshold (`floor`).

    A query may have `links`, a list of asins that acts as an exclusion list or, with `links_only`, as an
    allowlist. The output has the query's `carried` columns and its `matches`, sorted by descending score, then asin.
    Products are prefiltered in single precision, and the remaining candidates are scored exactly.

    `length` names a column with the number of matches each query needs, up to `k`. Matches beyond that are unreliable.
    """

    scorer: Scorer
    k: int
    carried: tuple[str, ...]
    links_only: bool = False
    length: str | None = None

    def match(
        self, batches: Iterable[pa.RecordBatch], products: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        # Workers are reused, and NumPy cannot allocate from memory that earlier tasks left in Arrow's pool.
        pa.default_memory_pool().release_unused()
        block = ProductBlock(
            products,
            self.scorer,
            max(len(products), 1) if self.links_only else STRIPE_PRODUCTS,
        )
        for batch in batches:
            thresholds = batch["floor"].to_numpy()
            has_links = "links" in batch.column_names
            links = block.locate(
                batch["links"] if has_links else pa.array([], pa.list_(pa.string()))
            )
            lengths = (
                batch[self.length].to_numpy()
                if self.length
                else np.full(len(batch), self.k)
            )
            for rows in iter_row_chunks(len(batch), STRIPE_PRODUCTS):
                link_range = slice(
                    *np.searchsorted(links.rows, [rows.start, rows.stop])
                )
                chunk_links = CandidatePairs(
                    links.rows[link_range] - rows.start, links.columns[link_range]
                )
                queries = to_matrix(batch["vector"][rows], self.scorer.width)
                matches = self._winners(
                    block, queries, thresholds[rows], lengths[rows], chunk_links
                )
                passthrough = batch.select(self.carried)[rows]
                yield passthrough.append_column(
                    "matches", block.lists(matches, len(passthrough))
                )

    def _winners(
        self,
        block: ProductBlock,
        queries: np.ndarray,
        thresholds: np.ndarray,
        lengths: np.ndarray,
        links: CandidatePairs,
    ) -> ScoredPairs:
        found = [ScoredPairs(np.empty(0, int), np.empty(0, int), np.empty(0))]
        # Pre-fill the slots a query does not need with +inf so that its threshold rises sooner.
        top_scores = np.where(np.arange(self.k) < lengths[:, None], -np.inf, np.inf)
        duplicate_limits = self._copies_in_reach(links, len(queries))
        for stripe in block.stripes:
            is_active = stripe.ceiling(queries) >= self.scorer.lowest_raw(thresholds)
            if not is_active.any():
                continue
            rows, columns = self._contenders(
                stripe, is_active, queries, thresholds, links
            )
            within_limit = block.earlier_copies[columns] < duplicate_limits[rows]
            scored = self._score(
                block,
                queries,
                CandidatePairs(rows[within_limit], columns[within_limit]),
            )
            found.append(scored)
            top_scores = np.hstack(
                [
                    top_scores,
                    _to_padded_matrix(
                        scored.rows, scored.scores, len(queries), -np.inf
                    ),
                ]
            )
            top_scores = np.partition(top_scores, -self.k, axis=1)[:, -self.k :]
            thresholds = np.maximum(thresholds, top_scores[:, 0])
            if sum(len(pairs.rows) for pairs in found) > WORK_CELLS:
                found = [self._best(block, found, thresholds)]
        return self._best(block, found, thresholds)

    def _copies_in_reach(self, links: CandidatePairs, num_queries: int) -> np.ndarray:
        """Return how many products with identical vectors each query must consider: its exclusions plus `k`."""
        if self.links_only:
            return np.full(num_queries, np.inf)
        return self.k + np.bincount(links.rows, minlength=num_queries)

    def _contenders(
        self,
        stripe: Stripe,
        is_active: np.ndarray,
        queries: np.ndarray,
        thresholds: np.ndarray,
        links: CandidatePairs,
    ) -> CandidatePairs:
        """Return the pairs of an active query and a product in the stripe that may rank in the top `k`."""
        start = stripe.columns.start
        stop = stripe.columns.stop
        in_stripe = (
            is_active[links.rows] & (links.columns >= start) & (links.columns < stop)
        )
        stripe_links = CandidatePairs(
            np.cumsum(is_active)[links.rows[in_stripe]] - 1,
            links.columns[in_stripe] - start,
        )

        allowed = (
            _to_padded_matrix(*stripe_links, is_active.sum(), -1)
            if self.links_only
            else None
        )
        raw_scores, error = stripe.screen(
            queries[is_active], allowed, self.scorer.lowest_raw(thresholds[is_active])
        )
        raw_scores[stripe_links if allowed is None else allowed < 0] = -np.inf
        rows, positions = self._near_the_top(raw_scores, error, thresholds[is_active])
        return CandidatePairs(
            np.flatnonzero(is_active)[rows],
            start + (positions if allowed is None else allowed[rows, positions]),
        )

    def _near_the_top(
        self, raw_scores: np.ndarray, error: np.ndarray, thresholds: np.ndarray
    ) -> CandidatePairs:
        min_scores = thresholds
        width = raw_scores.shape[1]
        if self.k < width:
            num_lanes = width // max(width // (LANES_PER_RANK * self.k), 1)
            lane_maxima = (
                raw_scores[:, : width - width % num_lanes]
                .reshape(len(raw_scores), -1, num_lanes)
                .max(axis=1)
            )
            kth_largest = np.partition(lane_maxima, -self.k, axis=1)[:, -self.k]
            min_scores = np.maximum(thresholds, self.scorer.score(kth_largest - error))
        raw_cutoffs = np.maximum(
            self.scorer.lowest_raw(min_scores) - error, np.finfo(raw_scores.dtype).min
        )
        return CandidatePairs(
            *np.divmod(
                np.flatnonzero(
                    raw_scores >= raw_cutoffs.astype(raw_scores.dtype)[:, None]
                ),
                max(width, 1),
            )
        )

    def _score(
        self, block: ProductBlock, queries: np.ndarray, candidates: CandidatePairs
    ) -> ScoredPairs:
        raw_scores = np.empty(len(candidates.rows))
        for chunk in iter_row_chunks(len(raw_scores), 16 * self.scorer.width):
            raw_scores[chunk] = self.scorer.raw(
                queries[candidates.rows[chunk]],
                block.vectors[candidates.columns[chunk]],
            )
        return ScoredPairs(*candidates, self.scorer.score(raw_scores))

    def _best(
        self, block: ProductBlock, found: list[ScoredPairs], thresholds: np.ndarray
    ) -> ScoredPairs:
        """Return each query's top `k` pairs that reach its threshold, in rank order."""
        rows, columns, scores = map(np.concatenate, zip(*found))
        selected = np.flatnonzero(scores >= thresholds[rows])
        selected = selected[
            np.lexsort(
                (block.tie_order[columns[selected]], -scores[selected], rows[selected])
            )
        ]
        selected = selected[positions_within_runs(rows[selected]) < self.k]
        return ScoredPairs(rows[selected], columns[selected], scores[selected])


def _detail_columns(products: pa.Table) -> list[str]:
    return [name for name in products.column_names if name != "vector"]


def _sort_by_priority(
    column: pa.ChunkedArray, scorer: Scorer
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row order by descending priority and the sorted vectors. One matrix is filled twice to avoid a copy."""
    vectors = np.empty((len(column), scorer.width))

    def fill_vectors(positions: np.ndarray) -> np.ndarray:
        for rows in iter_row_chunks(len(vectors), 16 * scorer.width):
            vectors[positions[rows]] = to_matrix(column[rows], scorer.width)
        return vectors

    order = np.argsort(
        -scorer.promise(fill_vectors(np.arange(len(vectors)))), kind="stable"
    )
    return order, fill_vectors(np.argsort(order))


def _count_preceding_duplicates(
    vectors: np.ndarray, tie_order: np.ndarray
) -> np.ndarray:
    as_bytes = vectors.view(f"S{8 * vectors.shape[1]}")[:, 0]
    vector_ids = np.searchsorted(as_bytes, as_bytes, sorter=np.argsort(as_bytes))
    order = np.lexsort((tie_order, vector_ids))
    return positions_within_runs(vector_ids[order])[np.argsort(order)]


def _to_padded_matrix(
    rows: np.ndarray, values: np.ndarray, num_rows: int, fill_value: float
) -> np.ndarray:
    """Pack `values` into a matrix by row index, padding with `fill_value`. `rows` must be sorted ascending."""
    positions = positions_within_runs(rows)
    matrix = np.full((num_rows, positions.max(initial=-1) + 1), fill_value)
    matrix[rows, positions] = values
    return matrix
