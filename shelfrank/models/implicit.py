"""Implicit-feedback matrix factorization of likes using alternating least squares (Hu, Koren and Volinsky, 2008).

MLlib's solver puts all of a key's likes in one block, which would overflow for a product with a third of all likes.
To handle that skew, low-frequency keys are solved in blocks that receive each required vector once, while the normal
equations of hot keys are aggregated across all tasks. Both paths solve the same equations, so the factors do not
depend on the hot-key threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.arrays import (
    from_matrix,
    positions_in,
    iter_row_chunks,
    sum_rows_by_key,
    to_matrix,
)
from shelfrank.operators.grouping import aggregate_batches
from shelfrank.operators.skew import lookup
from shelfrank.operators.splits import SEED
from shelfrank.runtime import (
    cores,
    materialize,
    materialize_loop_state,
    shuffle_partitions,
)

FACTOR_DIM = 64
ITERATIONS = 5
# Extra weight of a like relative to an unobserved pair, and the L2 penalty per like. Both tuned on validation hits.
CONFIDENCE, SHRINKAGE = 10.0, 2.5
MAX_GATHERED_LIKES = 2000
OTHER_KEY = {"reviewer_id": "asin", "asin": "reviewer_id"}
# Approximate maximum number of likes per block.
LIKES_PER_BLOCK = 250_000


class PartitionedLikes(NamedTuple):
    """Likes split by key frequency.

    `few` holds the likes of low-frequency keys, each assigned to a `block`. `needs` lists the opposite-side keys
    required by each block. `many` holds the likes of hot keys, or is None if there are no hot keys.
    """

    few: DataFrame
    needs: DataFrame
    num_blocks: int
    many: DataFrame | None


def fit_implicit_factors(
    train: DataFrame, dim: int = FACTOR_DIM
) -> tuple[DataFrame, DataFrame]:
    """Fit `factors` for each `reviewer_id` and `asin` with a like, such that liked pairs have higher dot products."""
    likes_df = materialize(
        train.filter(F.col("is_positive") == 1).select(*OTHER_KEY).dropna().distinct()
    )
    likes_by_user, likes_by_item = (
        _partition_by_frequency(likes_df, key) for key in OTHER_KEY
    )
    hashes = F.transform(
        F.sequence(F.lit(1), F.lit(dim)),
        lambda index: F.hash(F.lit(SEED), "reviewer_id", index),
    )
    initial_factors = F.transform(
        hashes, lambda hash_value: (hash_value / 2**31 * (3 / dim) ** 0.5).cast("float")
    )
    user_factors_df = (
        likes_df.select("reviewer_id").distinct().withColumn("factors", initial_factors)
    )
    for _ in range(ITERATIONS):
        item_factors_df = _solve_factors("asin", likes_by_item, user_factors_df, dim)
        user_factors_df = _solve_factors(
            "reviewer_id", likes_by_user, item_factors_df, dim
        )
    return user_factors_df, item_factors_df


def _partition_by_frequency(likes_df: DataFrame, key: str) -> PartitionedLikes:
    """Separate the likes of hot keys and hash-partition the remaining likes into blocks by `key`."""
    low_freq_df = likes_df
    hot_df = None
    num_cores = cores(likes_df.sparkSession)
    hot_keys_df = materialize(
        likes_df.groupBy(key).count().filter(F.col("count") > MAX_GATHERED_LIKES)
    )
    if not hot_keys_df.isEmpty():
        flagged_df = materialize(
            lookup(likes_df, hot_keys_df, [key], spread_by=[OTHER_KEY[key]], how="left")
        )
        low_freq_df = flagged_df.filter(F.isnull("count"))
        hot_df = flagged_df.filter(F.isnotnull("count"))
    num_blocks = num_cores * max(
        math.ceil(low_freq_df.count() / LIKES_PER_BLOCK / num_cores), 1
    )
    low_freq_df = low_freq_df.select(
        *OTHER_KEY,
        F.pmod(F.xxhash64(key), F.lit(num_blocks)).cast("int").alias("block"),
    )
    return PartitionedLikes(
        low_freq_df,
        materialize(low_freq_df.drop(key).distinct().toDF(OTHER_KEY[key], "block")),
        num_blocks,
        hot_df,
    )


def _solve_factors(
    key: str, likes: PartitionedLikes, fixed_factors_df: DataFrame, dim: int
) -> DataFrame:
    """Solve for the least-squares `factors` of each `key`, holding the opposite side's factors fixed."""
    global_row = _sum_moments_by_key(
        fixed_factors_df.withColumn(key, F.lit("")), key, dim
    ).first()
    solve = partial(
        _solve_normal_equations,
        global_row and np.reshape(global_row.moments, (dim + 1, dim + 1)),
    )

    def solve_block(pairs: pa.Table, fixed_factors: pa.Table) -> pa.Table:
        other_key = OTHER_KEY[key]
        vectors = to_matrix(fixed_factors["factors"], dim, np.float32)
        pairs = pairs.sort_by([(key, "ascending"), (other_key, "ascending")])
        runs = pc.run_end_encode(pairs[key].combine_chunks())
        indices_by_key = np.split(
            positions_in(pairs[other_key], fixed_factors[other_key]),
            runs.run_ends.to_numpy()[:-1],
        )
        chunks = iter_row_chunks(len(indices_by_key), dim * dim)
        factors = [
            solve(
                _compute_moments(vectors[indices] for indices in indices_by_key[rows])
            )
            for rows in chunks
        ]
        return pa.table({key: runs.values, "factors": pa.concat_arrays(factors)})

    def solve_from_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    key: batch[key],
                    "factors": solve(to_matrix(batch["moments"], (dim + 1) ** 2)),
                }
            )

    schema = f"{key} string, factors array<float>"
    num_partitions = min(
        likes.num_blocks, shuffle_partitions(fixed_factors_df.sparkSession)
    )
    block_factors_df = lookup(
        likes.needs, fixed_factors_df, [OTHER_KEY[key]], spread_by=["block"]
    )
    left, right = (
        df.repartitionById(num_partitions, "block").groupBy("block")
        for df in (likes.few, block_factors_df)
    )
    factors_df = left.cogroup(right).applyInArrow(solve_block, schema)
    if likes.many is not None:
        hot_likes_df = lookup(
            likes.many, fixed_factors_df, [OTHER_KEY[key]], spread_by=[key]
        )
        factors_df = factors_df.union(
            _sum_moments_by_key(hot_likes_df, key, dim).mapInArrow(
                solve_from_moments, schema
            )
        )
    return materialize_loop_state(factors_df)


def _compute_moments(groups: Iterable[np.ndarray]) -> np.ndarray:
    """Return each group's flattened Gram matrix of `[1, vector]` rows: the count, sum and summed outer products."""
    augmented = (
        np.column_stack([np.ones(len(vectors)), vectors]) for vectors in groups
    )
    return np.array([(rows.T @ rows).ravel() for rows in augmented])


def _solve_normal_equations(everyone: np.ndarray, moments: np.ndarray) -> pa.Array:
    per_key = moments.reshape(-1, *everyone.shape)
    lhs = (
        everyone[1:, 1:]
        + CONFIDENCE * per_key[:, 1:, 1:]
        + SHRINKAGE * per_key[:, :1, :1] * np.eye(len(everyone) - 1)
    )
    return from_matrix(
        np.linalg.solve(lhs, (1 + CONFIDENCE) * per_key[:, 1:, :1])[:, :, 0].astype(
            np.float32
        )
    )


def _sum_moments_by_key(rows: DataFrame, key: str, dim: int) -> DataFrame:
    """Sum the `moments` of each key's `factors`, with partial aggregation before the shuffle."""

    def aggregate_partial(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoded_keys = batch[key].dictionary_encode()
        vectors = to_matrix(batch["factors"], dim)
        groups = (
            vectors[encoded_keys.indices.to_numpy() == code]
            for code in range(len(encoded_keys.dictionary))
        )
        return pa.record_batch(
            {
                key: encoded_keys.dictionary,
                "moments": from_matrix(_compute_moments(groups)),
            }
        )

    def merge_partials(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoded_keys = batch[key].dictionary_encode()
        _, sums = sum_rows_by_key(
            encoded_keys.indices.to_numpy(), to_matrix(batch["moments"], (dim + 1) ** 2)
        )
        return pa.record_batch(
            {key: encoded_keys.dictionary, "moments": from_matrix(sums)}
        )

    sorted_df = rows.select(key, "factors").sortWithinPartitions(key)
    return aggregate_batches(
        sorted_df,
        [key],
        aggregate_partial,
        merge_partials,
        f"{key} string, moments array<double>",
    )
