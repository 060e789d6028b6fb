"""Scoring functions that compare query vectors with product vectors."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfrank.functions.arrays import sigmoid, to_matrix
from shelfrank.functions.numbers import SCORE_DECIMALS

# Takes query vectors and an optional matrix of the product indices to score for each query. Returns the
# approximate raw score of each query-product pair and an error bound per query.
# If per-query thresholds are also given, it may return -inf for pairs whose exact raw score is below the threshold.
PrefilterFunction = Callable[..., tuple[np.ndarray, np.ndarray]]
# Takes query vectors and returns, for each, an upper bound on its raw score over a fixed set of products.
UpperBoundFunction = Callable[[np.ndarray], np.ndarray]

# The error of a float32 dot product with n terms is below n * epsilon * the sum of the terms' magnitudes.
PREFILTER_EPSILON = float(np.finfo(np.float32).eps)


class Scorer(ABC):
    """Scores pairs of vectors of size `width`. The final score is the raw score or its sigmoid, rounded."""

    def __init__(self, width: int, logistic: bool) -> None:
        self.width = width
        self.logistic = logistic

    @abstractmethod
    def raw(self, queries: np.ndarray, products: np.ndarray) -> np.ndarray:
        """Return the exact raw score of each query with the product in the same row."""

    @abstractmethod
    def screen(self, products: np.ndarray) -> PrefilterFunction:
        """Build a prefilter that approximately scores batches of queries against `products`."""

    def fitted(self, queries: np.ndarray, products: np.ndarray) -> Scorer:
        """Return a scorer with identical scores whose prefilter is tuned for vectors similar to these samples."""
        return self

    def ceiling(self, products: np.ndarray) -> UpperBoundFunction:
        """Build an upper bound function for the raw scores of `products`. The default bound is infinite."""
        return lambda queries: np.full(len(queries), np.inf)

    def promise(self, products: np.ndarray) -> np.ndarray:
        """Return a priority per product. Products with a higher priority should be scored first."""
        return np.zeros(len(products))

    def score(self, raw_scores: np.ndarray) -> np.ndarray:
        return np.round(
            sigmoid(raw_scores) if self.logistic else raw_scores, SCORE_DECIMALS
        )

    def lowest_raw(self, score: np.ndarray) -> np.ndarray:
        """Return a lower bound on the raw scores whose final, rounded score is at least `score`."""
        lower_bound = score - 10.0**-SCORE_DECIMALS
        if not self.logistic:
            return lower_bound
        probability = np.maximum(lower_bound, 0)
        with np.errstate(divide="ignore"):
            return np.log(probability) - np.log1p(-probability)


class DotProduct(Scorer):
    """Scores a pair as its dot product plus both biases and an `offset`. Element 0 of a vector is its bias."""

    def __init__(self, width: int, offset: float = 0.0, logistic: bool = False) -> None:
        super().__init__(width, logistic)
        self.offset = offset

    def raw(self, queries: np.ndarray, products: np.ndarray) -> np.ndarray:
        return (
            np.vecdot(queries[:, 1:], products[:, 1:])
            + queries[:, 0]
            + products[:, 0]
            + self.offset
        )

    def grid(self, queries: np.ndarray, products: np.ndarray) -> np.ndarray:
        """Return the matrix of exact raw scores for all query-product pairs."""
        return (
            queries[:, 1:] @ products[:, 1:].T
            + (queries[:, :1] + self.offset)
            + products[:, 0]
        )

    def promise(self, products: np.ndarray) -> np.ndarray:
        """Return each product's maximum score contribution for a query whose norm is the mean product norm."""
        norms = vector_norms(products)
        return products[:, 0] + norms * norms.sum() / max(len(norms), 1)

    def ceiling(self, products: np.ndarray) -> UpperBoundFunction:
        """Build an upper bound from the highest product priority, adjusted for each query's actual norm."""
        norms = vector_norms(products)
        max_priority = self.promise(products).max()
        mean_norm = norms.mean()
        min_norm = norms.min()
        max_norm = norms.max()

        def upper_bound(queries: np.ndarray) -> np.ndarray:
            norm_diff = vector_norms(queries) - mean_norm
            return (
                queries[:, 0]
                + self.offset
                + max_priority
                + np.maximum(norm_diff * min_norm, norm_diff * max_norm)
            )

        return upper_bound

    def screen(self, products: np.ndarray) -> PrefilterFunction:
        """Build a prefilter that uses one float32 matrix multiplication, pairing each bias with a constant 1."""
        product_matrix = np.column_stack([np.ones(len(products)), products]).astype(
            np.float32
        )
        max_abs = np.abs(product_matrix).max(axis=0, initial=0)

        def prefilter(
            queries: np.ndarray,
            indices: np.ndarray | None,
            thresholds: np.ndarray | None = None,
        ) -> tuple[np.ndarray, np.ndarray]:
            query_matrix = np.column_stack(
                [queries[:, 0] + self.offset, np.ones(len(queries)), queries[:, 1:]]
            )
            query_f32 = query_matrix.astype(np.float32)
            raw_scores = (
                query_f32 @ product_matrix.T
                if indices is None
                else np.vecdot(query_f32[:, None], product_matrix[indices])
            )
            return (
                raw_scores,
                np.abs(query_matrix) @ max_abs * (self.width + 2) * PREFILTER_EPSILON,
            )

        return prefilter


def pair_score(
    scorer: Scorer, query_vector: Column | str, product_vector: Column | str
) -> Column:
    """Return a column that scores each row's query and product vectors in double precision."""

    @F.arrow_udf("double")
    def score(queries: pa.Array, products: pa.Array) -> pa.Array:
        return pa.array(
            scorer.score(
                scorer.raw(
                    to_matrix(queries, scorer.width), to_matrix(products, scorer.width)
                )
            )
        )

    return score(query_vector, product_vector)


def vector_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row, excluding its bias."""
    return np.sqrt(np.vecdot(vectors[:, 1:], vectors[:, 1:]))
