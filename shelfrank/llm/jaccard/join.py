"""Find similar pairs within each cell and group documents into connected components.

Text is split into words on ASCII whitespace, with A-Z lowercased. Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.components import EDGES_SCHEMA, connected_components, make_edge_batch
from shelfrank.llm.frames import skew_safe_join, broadcast_if_small
from shelfrank.llm.jaccard.cells import assign_cells, build_set_profiles
from shelfrank.llm.jaccard.rtree import PackedRTree, build_count_vectors
from shelfrank.llm.jaccard.shingles import (
    Similarity,
    intersection_size,
    compute_shingle_sets,
)
from shelfrank.llm.tiles import assign_chunk, assign_tiles
from shelfrank.llm.words import rebatch_by_text_size
from shelfrank.operators.grouping import map_groups
from shelfrank.runtime import materialize

# Approximate number of shingles per chunk when searching a cell. Each set counts as at least `MIN_SET_WEIGHT`.
CHUNK_SHINGLES = 1 << 20
MIN_SET_WEIGHT = 1 << 11


def near_duplicate_groups(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component.

    No similar pair is missed, and texts are never truncated. A null or blank text has no shingles and matches nothing.
    Rows with the same id are treated as one document with the matches of all its texts. A row with a null id matches
    nothing and has a null component. Other columns are ignored, and empty input gives an empty result.
    """
    membership, cell_members, sets = _prepare_join_inputs(documents, similarity)
    duplicates = membership.filter(F.col("representative") < F.col("doc_id"))
    duplicate_edges = duplicates.select(
        F.col("representative").alias("low"), F.col("doc_id").alias("high")
    )
    components = connected_components(
        _find_spanning_edges(cell_members, sets, similarity).unionByName(
            duplicate_edges
        )
    )
    grouped = membership.join(
        broadcast_if_small(components.withColumnRenamed("member", "doc_id")),
        "doc_id",
        "left",
    )
    return grouped.select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the document with the smallest id in each group from `near_duplicate_groups`, preserving all columns.

    Rows with no words or a null id are retained. Rows with the same id and text are deduplicated.
    """
    groups = (
        near_duplicate_groups(documents, similarity)
        .groupBy("doc_id", "component_id")
        .count()
    )
    is_canonical = F.col("doc_id") == F.col("component_id")
    duplicates = materialize(
        groups.filter(~is_canonical | is_canonical & (F.col("count") > 1))
    )
    deduplicated = documents.join(
        broadcast_if_small(duplicates.select("doc_id")), "doc_id", "left_anti"
    )
    repeated_ids = duplicates.filter(is_canonical).select("doc_id")
    if not repeated_ids.isEmpty():
        repeated_rows = documents.join(
            broadcast_if_small(repeated_ids), "doc_id", "left_semi"
        )
        deduplicated = deduplicated.unionByName(
            repeated_rows.dropDuplicates(["doc_id", "text"])
        )
    return deduplicated.to(documents.schema)


def similar_pairs(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the mapping from documents to sets.

    Pairs are (`low`, `high`) representative ids. The mapping has each row's `doc_id`, `n_shingles` and
    `representative`, the smallest id with an identical set (null for rows without shingles). Edge cases are handled
    as in `near_duplicate_groups`, which is much cheaper when groups are large.
    """
    membership, cell_members, sets = _prepare_join_inputs(documents, similarity)
    pairs = _search_tiles(
        _assign_cell_tiles(cell_members.withColumn("settled", F.lit(False))),
        sets,
        similarity,
        spanning=False,
    )
    return pairs.select("low", "high").distinct(), membership


def _prepare_join_inputs(
    documents: DataFrame, similarity: Similarity
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the row-to-set mapping, the set-to-cell assignments and the shingles of sets assigned to a cell."""
    profiles = build_set_profiles(documents, similarity)
    valid_profiles = profiles.filter(
        (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    )
    groups = valid_profiles.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    duplicate_groups = materialize(
        groups.filter(F.col("first_id") < F.col("last_id")).drop("last_id")
    )
    rows = skew_safe_join(
        profiles, duplicate_groups, "digest", spread_by="doc_id", how="left"
    )
    rows = rows.withColumn(
        "representative",
        F.when(F.col("n_shingles") > 0, F.coalesce("first_id", "doc_id")),
    )
    cell_members = assign_cells(
        rows.filter(F.col("doc_id") == F.col("representative")), similarity
    )

    def serialize_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            shingles, offsets = compute_shingle_sets(batch["text"], similarity.words)
            serialized = pa.array(
                [segment.tobytes() for segment in np.split(shingles, offsets[1:-1])],
                pa.binary(),
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "shingles": serialized}
            ).filter(np.diff(offsets) > 0)

    texts = documents.select(F.col("doc_id").cast("bigint"), "text")
    candidate_texts = texts.join(
        broadcast_if_small(cell_members.select("doc_id")), "doc_id", "left_semi"
    )
    sets = materialize(
        candidate_texts.mapInArrow(serialize_shingles, "doc_id bigint, shingles binary")
    )
    return rows.select("doc_id", "n_shingles", "representative"), cell_members, sets


def _find_spanning_edges(
    cell_members: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return a sparse edge set with the same connected components as all similar pairs.

    Each chunk of a cell is first searched independently, together with the cell's leader. Sets connected to the leader
    are marked `settled`. In multi-chunk cells, only the remaining sets are then searched against the other chunks.
    """
    chunk_counts = cell_members.groupBy("cell").agg(
        F.ceil(F.sum(_set_weight()) / CHUNK_SHINGLES).alias("chunks")
    )
    large_cells = materialize(chunk_counts.filter(F.col("chunks") > 1))
    num_large = large_cells.count()
    members = skew_safe_join(
        cell_members,
        large_cells,
        "cell",
        spread_by="doc_id",
        how="left",
        at_most=num_large,
    ).fillna({"chunks": 1})

    is_leader = F.col("doc_id") == F.col("cell")
    all_chunks = F.sequence(F.lit(0), F.col("chunks") - 1)
    own_chunk = F.array(assign_chunk("doc_id", "chunks"))
    diagonal_tiles = members.withColumn(
        "chunk", F.explode(F.when(is_leader, all_chunks).otherwise(own_chunk))
    )
    diagonal_tiles = diagonal_tiles.withColumns(
        {"left": F.col("chunk"), "right": F.col("chunk"), "settled": is_leader}
    )
    edges = materialize(_search_tiles(diagonal_tiles, sets, similarity, spanning=True))

    if num_large:
        leader_edges = edges.filter(F.col("cell").isin(F.col("low"), F.col("high")))
        connected = leader_edges.select(
            "cell", F.explode(F.array("low", "high")).alias("doc_id")
        ).distinct()
        settled = connected.withColumn("settled", F.lit(True))
        flagged = members.filter(F.col("chunks") > 1).join(
            settled, ["cell", "doc_id"], "left"
        )
        flagged = materialize(flagged.fillna({"settled": False}))
        large_cell_sets = sets.join(
            broadcast_if_small(flagged.select("doc_id")), "doc_id", "left_semi"
        )
        edges = edges.unionByName(
            _search_tiles(
                _assign_cell_tiles(flagged), large_cell_sets, similarity, spanning=True
            )
        )
    return edges.select("low", "high")


def _set_weight() -> Column:
    return F.greatest("n_shingles", F.lit(MIN_SET_WEIGHT))


def _assign_cell_tiles(cell_members: DataFrame) -> DataFrame:
    return assign_tiles(cell_members, "cell", "doc_id", _set_weight(), CHUNK_SHINGLES)


def _search_tiles(
    tiled: DataFrame, sets: DataFrame, similarity: Similarity, spanning: bool
) -> DataFrame:
    keys = ["cell", "left", "right"]
    rows = tiled.select(*keys, "chunk", "settled", "doc_id").join(
        sets.hint("merge"), "doc_id"
    )
    return map_groups(
        rows,
        keys,
        partial(_search_tile, similarity, spanning),
        f"{EDGES_SCHEMA}, cell bigint",
    )


def _search_tile(
    similarity: Similarity, spanning: bool, tile: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Index the right side of a tile, probe it with the left side and verify the candidate pairs.

    If `spanning` is true, skip pairs that are already connected and emit an edge from each set to the root of its
    component. The root is a `settled` set if the component has one.
    """
    ids = tile["doc_id"].to_numpy()
    chunks = tile["chunk"].to_numpy()
    left = tile["left"][0].as_py()
    right = tile["right"][0].as_py()
    probes = np.flatnonzero(chunks == left)
    targets = np.flatnonzero(chunks == right)
    if not len(probes) or not len(targets):
        return
    sets = [
        np.frombuffer(serialized, np.uint64)
        for serialized in tile["shingles"].to_pylist()
    ]
    points = build_count_vectors(sets)
    tree = PackedRTree(points[targets])

    is_settled = tile["settled"].to_numpy(zero_copy_only=False)
    roots = np.where(is_settled, is_settled.argmax(), np.arange(len(ids)))
    pairs = []
    for probe in probes:
        target_mask = roots[targets] != roots[probe]
        if left == right:
            target_mask &= targets > probe
        for target in targets[tree.search(points[probe], target_mask, similarity)]:
            probe_set, target_set = sets[probe], sets[target]
            if roots[target] == roots[probe] or not similarity.reached(
                intersection_size(probe_set, target_set),
                len(probe_set),
                len(target_set),
            ):
                continue
            if spanning:
                old_root, new_root = sorted(
                    roots[[probe, target]],
                    key=lambda root: (is_settled[root], -int(ids[root])),
                )
                roots[roots == old_root] = new_root
            else:
                pairs.append((probe, target))

    edges = (
        make_edge_batch(ids, ids[roots])
        if spanning
        else make_edge_batch(*ids[np.array(pairs, int).reshape(-1, 2).T])
    )
    yield edges.append_column("cell", pa.repeat(tile["cell"][0], len(edges)))
