"""Top-k product search for query vectors, without materializing the full cross join.

Queries and products are DataFrames with a `vector` column; products are identified by `asin`. All their other
columns are passed through to the result.

* A catalog that fits a fixed byte budget is broadcast, and each task scores its own queries against it.
* For a larger catalog, only the head (the likely top products) is broadcast, giving each query a score threshold.
  Similar queries are then grouped, and each group is scored against a subset of the remaining products, in tiles of
  bounded size. Products are pruned using upper bounds, so the result is exact.
* A neural network scorer also starts with the head. It then scans all remaining products in tiles, but runs the
  forward pass only for pairs whose upper bound reaches the threshold.
* Approximate search builds a candidate shortlist for each cluster of similar queries, regardless of catalog size.
"""

from shelfrank.operators.search.scorers import DotProduct, Scorer, pair_score
from shelfrank.operators.search.strategies import (
    APPROXIMATE,
    EXACT,
    SearchSettings,
    ranked,
    rerank,
    search,
)

__all__ = [
    "APPROXIMATE",
    "EXACT",
    "DotProduct",
    "Scorer",
    "SearchSettings",
    "pair_score",
    "ranked",
    "rerank",
    "search",
]
