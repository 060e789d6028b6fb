"""Near-duplicate embedding detection with multi-pass random-projection LSH (Charikar, 2002).

Each pass sorts the vectors of a label by signature (the sign bits of random projections, packed into an integer) and
compares each vector with a sliding window of its successors. Vectors that share a fixed-length signature prefix form a
range, and ranges too dense for the window are compared exhaustively. The probability that a pair is compared therefore
has a lower bound that depends only on its angle, regardless of the data distribution. Verified pairs from all passes
are merged into connected components, and the edges within each component are then counted exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.arrays import from_matrix, to_matrix
from shelfrank.llm.components import EDGES_SCHEMA, connected_components, make_edge_batch
from shelfrank.llm.frames import (
    skew_safe_join,
    broadcast_if_small,
    create_local_relation,
)
from shelfrank.llm.tiles import assign_tiles
from shelfrank.operators.grouping import map_groups
from shelfrank.operators.ordering import sample_by_hash, with_row_number
from shelfrank.operators.skew import lookup
from shelfrank.runtime import materialize

SIGNATURE_BITS = 63
# Each pass shuffles all vectors, so this caps scratch space regardless of the total number of passes.
MAX_CONCURRENT_PASSES = 12
# Windows per comparison block. Each block also includes the first window of the next block.
WINDOWS_PER_BLOCK = 2
# Approximate number of vectors per chunk when comparing a dense range.
RANGE_CHUNK_VECTORS = 2048
# Sample size for estimating range density. The sample affects search cost but not recall.
VECTOR_SAMPLE_SIZE = 1024
# Approximate number of vectors per chunk when counting the edges of a component.
CHUNK_VECTORS = 1024
# Safety margin for the angular triangle inequality, well above floating-point error.
ANGLE_MARGIN = 1e-6


def estimate_num_passes(
    group_size: int, threshold: float, window: int, recall: float
) -> int:
    """Estimate the passes needed to find a pair with cosine `threshold` with probability `recall`.

    Assumes uniformly distributed vectors. Two vectors collide if they share a signature prefix long enough to select
    half a window of vectors. More similar pairs are more likely to collide.
    """
    if group_size <= window:
        return 1
    collision_prob = (1 - math.acos(threshold) / math.pi) ** math.log2(
        2 * group_size / window
    )
    return math.ceil(math.log1p(-recall) / math.log1p(-collision_prob))


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.93,
    *,
    window: int = 256,
    recall: float = 0.999,
    seed: int = 0,
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns one row per input row, with `vec_id`, `n_links` (its number of edges), `component_id` (the smallest id in
    its component) and `kept` (whether the row has that id).

    Two vectors share an edge if they have the same `label` and length, and a double-precision cosine similarity of at
    least `threshold`. A row has no edges if its id or label is null, or if its `embedding` is null, empty, all zeros or
    contains a null or non-finite value. Identical vectors are searched once and count as neighbors of each other. Ids
    must be unique, except that exact duplicate rows count as one. Other columns are ignored, and empty input gives an
    empty result. Each edge is found with probability at least `recall`, even in dense clusters.
    """
    if not 0 < threshold < 1 or not 0 < recall < 1 or window < 1:
        raise ValueError(
            "Threshold and recall must lie between 0 and 1, and the window must be positive"
        )
    membership, vectors = _deduplicate_vectors(embeddings)
    prefix_bits, passes = _plan_search(vectors, threshold, window, recall)
    edges = create_local_relation(embeddings.sparkSession, [], EDGES_SCHEMA)
    for start in passes[::MAX_CONCURRENT_PASSES]:
        ranked = _rank_by_signature(
            vectors, passes[start : start + MAX_CONCURRENT_PASSES], seed
        )
        edges = edges.union(_find_window_edges(vectors, ranked, threshold, window))
        dense_ranges = _find_dense_ranges(ranked, prefix_bits, window)
        if not dense_ranges.isEmpty():
            edges = _add_range_edges(edges, vectors, dense_ranges, threshold)

    endpoints = F.explode(F.array("member", "component_id")).alias("first_id")
    components = (
        connected_components(edges).select(endpoints, "component_id").distinct()
    )
    component_vectors = materialize(vectors.join(components, "first_id"))
    vector_stats = materialize(
        vectors.select("first_id", "copies")
        .join(_count_neighbors(component_vectors, threshold), "first_id", "left")
        .select(
            "first_id",
            "component_id",
            (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
        )
        .filter(F.col("n_links") > 0)
    )
    row_stats = materialize(
        skew_safe_join(membership, vector_stats, "first_id", spread_by="vec_id")
    )
    rows = (
        embeddings.select("vec_id")
        .join(broadcast_if_small(row_stats), "vec_id", "left")
        .fillna({"n_links": 0})
    )
    component_id = F.coalesce("component_id", "first_id", "vec_id")
    is_kept = component_id.eqNullSafe(F.col("vec_id"))
    return rows.select(
        "vec_id", "n_links", component_id.alias("component_id"), is_kept.alias("kept")
    )


def _deduplicate_vectors(embeddings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Drop invalid rows and deduplicate identical vectors.

    Returns a mapping from `vec_id` to `first_id` (the smallest id among its duplicates), and the `vector`, `copies`
    and `space` of each `first_id`.
    """
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists(vector, lambda value: value != 0)
    valid_rows = (
        embeddings.select("vec_id", "label", vector)
        .dropna()
        .filter(is_finite & is_nonzero)
    )
    rows = valid_rows.select(
        F.col("vec_id").cast("bigint"),
        F.struct("label", F.size(vector).alias("length")).alias("space"),
        vector.alias("vector"),
        F.struct(F.xxhash64("label", vector), F.xxhash64(F.lit(1), vector, "label"))
        .cast("string")
        .alias("digest"),
    )
    ids = materialize(rows.select("vec_id", "digest").distinct())
    groups = materialize(
        ids.groupBy("digest").agg(
            F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
        )
    )
    membership = skew_safe_join(ids, groups, "digest", spread_by="vec_id").select(
        "vec_id", "first_id"
    )
    vectors = rows.select(
        F.col("vec_id").alias("first_id"), "space", "vector"
    ).dropDuplicates(["first_id"])
    return membership, materialize(vectors.join(groups.drop("digest"), "first_id"))


def _l2_normalize(vectors: pa.Array) -> np.ndarray:
    matrix = to_matrix(vectors, len(vectors[0]))
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _plan_search(
    vectors: DataFrame, threshold: float, window: int, recall: float
) -> tuple[int, range]:
    """Return the signature prefix length that defines a range, and the passes needed to reach `recall` with it.

    Each bit beyond what uniformly distributed vectors need shrinks dense ranges but requires more passes. Chooses the
    length that shuffles the fewest vectors, based on the per-bit collision probability of sampled non-matching pairs.
    """
    max_group_size, total = (
        vectors.groupBy("space").count().agg(F.max("count"), F.sum("count")).first()
    )
    if (max_group_size or 0) <= window:
        return 0, range(1)
    sample_df = sample_by_hash(vectors, ["first_id"], VECTOR_SAMPLE_SIZE, total)
    sample = sample_df.select(F.xxhash64("space").alias("space"), "vector").toArrow()
    spaces = sample["space"].to_numpy()
    collision_probs = []
    for space in np.unique(spaces):
        unit_vectors = _l2_normalize(sample["vector"].filter(spaces == space))
        cosines = (unit_vectors @ unit_vectors.T)[np.triu_indices(len(unit_vectors), 1)]
        collision_probs.append(
            1 - np.arccos(cosines[cosines < threshold].clip(-1)) / math.pi
        )

    def estimate_passes(bits: int) -> int:
        return estimate_num_passes(window << (bits - 1), threshold, window, recall)

    def estimate_cost(bits: int) -> float:
        range_size = (
            2
            * total
            * sum((probs**bits).sum() for probs in collision_probs)
            / len(sample) ** 2
        )
        return estimate_passes(bits) * (
            1 + 1 / WINDOWS_PER_BLOCK + range_size / RANGE_CHUNK_VECTORS
        )

    best_bits = min(
        range(math.ceil(math.log2(2 * max_group_size / window)), SIGNATURE_BITS + 1),
        key=estimate_cost,
    )
    return best_bits, range(estimate_passes(best_bits))


def _rank_by_signature(vectors: DataFrame, passes: range, seed: int) -> DataFrame:
    """Return the `space`, `signature` and sort `rank` for each `first_id` and `pass`."""

    @F.arrow_udf("array<bigint>")
    def compute_signatures(batch: pa.Array) -> pa.Array:
        lengths = batch.value_lengths().to_numpy()
        signatures = np.zeros((len(batch), len(passes)), np.int64)
        for length in np.unique(lengths).tolist():
            matrix = to_matrix(batch.filter(lengths == length), length)
            for column, pass_id in enumerate(passes):
                hyperplanes = np.random.default_rng([seed, pass_id]).standard_normal(
                    (length, SIGNATURE_BITS)
                )
                signatures[lengths == length, column] = (matrix @ hyperplanes > 0) @ (
                    1 << np.arange(SIGNATURE_BITS)
                )
        return from_matrix(signatures)

    # Sort only the keys. The vectors are joined back afterwards and shuffled once per pass.
    keys = vectors.select(
        "first_id",
        "space",
        F.posexplode(compute_signatures("vector")).alias("pass", "signature"),
    )
    return with_row_number(keys, ["pass", "space", "signature", "first_id"], "rank")


def _find_window_edges(
    vectors: DataFrame, ranked: DataFrame, threshold: float, window: int
) -> DataFrame:
    """Return edges that give the same components as all verified pairs within `window` ranks in any pass."""
    block_size = WINDOWS_PER_BLOCK * window
    block_id = F.expr(f"rank div {block_size:d}")
    blocks = F.when(
        F.col("rank") % block_size < window, F.array(block_id, block_id - 1)
    ).otherwise(F.array(block_id))
    assignments = ranked.select(
        "first_id", "pass", "rank", F.explode(blocks).alias("block")
    )
    rows = assignments.join(vectors.hint("merge"), "first_id").select(
        "block",
        "pass",
        F.xxhash64("space").alias("space"),
        "rank",
        "first_id",
        "vector",
    )
    compare = partial(_compare_windows, threshold, window)
    return materialize(
        map_groups(rows, ["block", "pass", "space"], compare, EDGES_SCHEMA)
    )


def _compare_windows(
    threshold: float, window: int, block: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield an edge from each vector to the smallest id in its connected component within this block."""
    block = block.sort_by("rank")
    ids = block["first_id"].to_numpy()
    unit_vectors = _l2_normalize(block["vector"])
    adjacency = np.tril(np.triu(unit_vectors @ unit_vectors.T >= threshold, 1), window)
    adjacency |= adjacency.T
    roots = ids.copy()
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        visited = frontier = np.arange(len(ids)) == unvisited.argmax()
        while (frontier := adjacency[frontier].any(axis=0) & ~visited).any():
            visited = visited | frontier
        roots[visited], unvisited[visited] = ids[visited].min(), False
    yield make_edge_batch(ids, roots)


def _find_dense_ranges(ranked: DataFrame, prefix_bits: int, window: int) -> DataFrame:
    """Return `range` and `first_id` for the members of ranges whose endpoints are more than `window` ranks apart."""
    prefix = F.shiftright("signature", SIGNATURE_BITS - prefix_bits)
    members = ranked.select(
        F.xxhash64("pass", "space", prefix).alias("range"), "first_id"
    )
    dense_ranges = materialize(
        members.groupBy("range")
        .count()
        .filter(F.col("count") > window + 1)
        .select("range")
    )
    return materialize(
        skew_safe_join(members, dense_ranges, "range", spread_by="first_id")
    )


def _add_range_edges(
    edges: DataFrame, vectors: DataFrame, dense_ranges: DataFrame, threshold: float
) -> DataFrame:
    """Return edges that give the same components as `edges` plus all verified pairs within each dense range.

    Members of a range's largest component are already connected, so they are compared only with the other members.
    """
    components = connected_components(edges).withColumnRenamed("member", "first_id")
    members = skew_safe_join(
        dense_ranges, components, "first_id", spread_by="range", how="left"
    )
    members = members.withColumn("component_id", F.coalesce("component_id", "first_id"))
    sizes = members.groupBy("range", "component_id").count()
    largest = sizes.groupBy("range").agg(
        F.max(F.struct("count", "component_id"))["component_id"].alias("largest")
    )
    flagged = skew_safe_join(
        members, materialize(largest), "range", spread_by="first_id"
    )
    flagged = flagged.withColumn("settled", F.col("component_id") == F.col("largest"))

    keys = ["range", "left", "right"]
    tiled = assign_tiles(flagged, "range", "first_id", F.lit(1), RANGE_CHUNK_VECTORS)
    rows = tiled.join(vectors.hint("merge"), "first_id").select(
        *keys, "chunk", "component_id", "vector"
    )
    new_edges = materialize(
        map_groups(rows, keys, partial(_find_tile_edges, threshold), EDGES_SCHEMA)
    )
    return new_edges.union(components.select("component_id", "first_id"))


def _find_tile_edges(
    threshold: float, tile: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield an edge for each pair of components connected by a verified pair in this tile."""
    components = tile["component_id"].to_numpy()
    left, right, is_similar = _compare_tile_chunks(threshold, tile)
    left_idx, right_idx = np.nonzero(
        is_similar & (components[left, None] != components[right])
    )
    yield make_edge_batch(
        *np.unique([components[left[left_idx]], components[right[right_idx]]], axis=1)
    )


def _compare_tile_chunks(
    threshold: float, tile: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices of a tile's left and right chunks, and a mask that marks each similar pair once."""
    chunks = tile["chunk"].to_numpy()
    unit_vectors = _l2_normalize(tile["vector"])
    left, right = (
        np.flatnonzero(chunks == tile[side][0].as_py()) for side in ("left", "right")
    )
    is_similar = unit_vectors[left] @ unit_vectors[right].T >= threshold
    return (
        left,
        right,
        np.triu(is_similar, 1) if tile["left"][0] == tile["right"][0] else is_similar,
    )


def _count_neighbors(vectors: DataFrame, threshold: float) -> DataFrame:
    """Return each `first_id` with its `component_id` and `links`, its neighbor count excluding exact duplicates.

    Vectors within half the threshold angle of their component's centroid are all mutual neighbors, so they are counted
    without being compared. Only the remaining vectors are compared with their whole component, in tiles.
    """
    flagged = materialize(_flag_central_vectors(vectors, threshold))
    central = flagged.filter("settled").select("component_id", "first_id", "copies")
    totals = materialize(
        central.groupBy("component_id").agg(F.sum("copies").alias("total"))
    )
    central_counts = skew_safe_join(
        central, totals, "component_id", spread_by="first_id"
    )
    central_counts = central_counts.select(
        "component_id", "first_id", (F.col("total") - F.col("copies")).alias("links")
    )

    tiled = assign_tiles(flagged, "component_id", "first_id", F.lit(1), CHUNK_VECTORS)
    schema = "component_id bigint, first_id bigint, links bigint"
    tile_counts = map_groups(
        tiled,
        ["component_id", "left", "right"],
        partial(_count_tile_neighbors, threshold),
        schema,
    )
    counts = central_counts.unionByName(tile_counts)
    return counts.groupBy("first_id").agg(
        F.min("component_id").alias("component_id"), F.sum("links").alias("links")
    )


def _flag_central_vectors(vectors: DataFrame, threshold: float) -> DataFrame:
    def dot(left: str, right: str):
        products = F.zip_with(left, right, lambda x, y: x.cast("double") * y)
        return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)

    values = vectors.select(
        "component_id", F.posexplode("vector").alias("axis", "value")
    )
    sums = values.groupBy("component_id", "axis").agg(F.sum("value").alias("value"))
    centroid = F.array_sort(F.collect_list(F.struct("axis", "value")))["value"]
    centroids = materialize(sums.groupBy("component_id").agg(centroid.alias("mean")))
    cosine = F.try_divide(
        dot("vector", "mean"), F.sqrt(dot("vector", "vector") * dot("mean", "mean"))
    )
    is_central = F.coalesce(
        cosine >= math.cos(math.acos(threshold) / 2) + ANGLE_MARGIN, F.lit(False)
    )
    with_centroid = lookup(vectors, centroids, ["component_id"], spread_by=["first_id"])
    return with_centroid.select(
        "component_id", "first_id", "copies", "vector", is_central.alias("settled")
    )


def _count_tile_neighbors(
    threshold: float, tile: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    copies = tile["copies"].to_numpy()
    left, right, is_similar = _compare_tile_chunks(threshold, tile)
    counts = np.zeros(len(tile), np.int64)
    counts[left] += is_similar @ copies[right]
    counts[right] += copies[left] @ is_similar
    yield tile.select(["component_id", "first_id"]).append_column(
        "links", pa.array(counts)
    ).filter(counts > 0)
