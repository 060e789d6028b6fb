"""Similarity self-join: find all product pairs whose score reaches a threshold, visiting each pair once."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.arrays import iter_row_chunks, to_matrix
from shelfrank.operators.grouping import map_groups
from shelfrank.operators.search.scorers import DotProduct
from shelfrank.runtime import cores


def find_similar_pairs(
    products: DataFrame, scorer: DotProduct, min_score: float, tile_side: int
) -> DataFrame:
    """Return `asin_a` < `asin_b` and `score` for each qualifying pair of the materialized `asin` and `vector` rows.

    Products are hashed into chunks of up to roughly `tile_side` rows, and each pair of chunks forms one tile. Tiles
    stream their pairs in small batches, so memory use stays bounded even if all products are identical.
    """
    num_chunks = max(
        math.ceil(products.count() / tile_side),
        math.isqrt(2 * cores(products.sparkSession)),
    )
    replicated = products.select(
        "asin",
        "vector",
        F.pmod(F.xxhash64("asin"), F.lit(num_chunks)).alias("chunk"),
        F.explode(F.sequence(F.lit(0), F.lit(num_chunks - 1))).alias("partner"),
    )
    tiled = replicated.withColumns(
        {"left": F.least("chunk", "partner"), "right": F.greatest("chunk", "partner")}
    )
    score_tile = partial(_score_tile_pairs, scorer, min_score)
    pairs = map_groups(
        tiled, ["left", "right"], score_tile, "one string, other string, score double"
    )
    return pairs.select(
        F.least("one", "other").alias("asin_a"),
        F.greatest("one", "other").alias("asin_b"),
        "score",
    )


def _score_tile_pairs(
    scorer: DotProduct, min_score: float, tile: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    left, right = (
        tile.filter(tile["chunk"].to_numpy() == tile[side][0].as_py())
        for side in ("left", "right")
    )
    on_diagonal = tile["left"][0] == tile["right"][0]
    left_vectors = to_matrix(left["vector"], scorer.width)
    right_vectors = to_matrix(right["vector"], scorer.width)
    for rows in iter_row_chunks(len(left_vectors), len(right_vectors)):
        right_start = rows.start if on_diagonal else 0
        raw_scores = scorer.grid(left_vectors[rows], right_vectors[right_start:])
        left_idx, right_idx = np.nonzero(raw_scores >= scorer.lowest_raw(min_score))
        scores = scorer.score(raw_scores[left_idx, right_idx])
        mask = (scores >= min_score) & ((left_idx < right_idx) | (not on_diagonal))
        left_asins = left["asin"].take(rows.start + left_idx[mask])
        right_asins = right["asin"].take(right_start + right_idx[mask])
        yield pa.record_batch(
            {"one": left_asins, "other": right_asins, "score": scores[mask]}
        )
