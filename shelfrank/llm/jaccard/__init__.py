"""Exact Jaccard similarity join of documents on their word shingle sets.

`shingles` converts texts to sets, `cells` assigns potentially similar sets to the same cell, `rtree` finds candidate
pairs in each cell using count vectors, and `join` verifies the candidates and groups the documents.
"""

from shelfrank.llm.jaccard.join import (
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from shelfrank.llm.jaccard.shingles import Similarity

__all__ = [
    "Similarity",
    "drop_near_duplicates",
    "near_duplicate_groups",
    "similar_pairs",
]
