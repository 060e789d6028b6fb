"""Prefix-filter blocking: split a corpus into overlapping cells so that any two similar sets share a cell.

Under a global shingle ordering, similar sets share at least one shingle in their prefixes. Rare shingles sort first,
so boilerplate seldom appears in a prefix. Extending both prefixes by one shingle guarantees one more shared shingle
(Wang, Li and Feng, 2012), which filters out texts that only have a line in common.

Each shared prefix shingle is then assigned a leader, the most typical document that contains it, and a cell consists
of the documents assigned to the same leader. Near duplicates are therefore compared in one or two cells rather than
once per shared shingle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.llm.jaccard.shingles import (
    LENGTH_BITS,
    MAX_ENCODED_LENGTH,
    Similarity,
    compute_shingle_sets,
    sort_segments,
)
from shelfrank.llm.words import counts_to_offsets, expand_runs, rebatch_by_text_size
from shelfrank.operators.skew import lookup
from shelfrank.runtime import materialize

# Shingles are counted in slots keyed by this many leading hash bits. The most frequent slots are treated as common.
SLOT_BITS = 24
COMMON_SLOTS = 1 << 19
# A batch only reports shingles that occur in at least this many of its distinct sets.
MIN_REPEATS = 3
FREQUENCY_COUNT_BYTES = 16 << 20
# A token packs a shingle's log frequency, inverted length and hash, and sorts by them in that order.
# Long words tend to be rare, so unrelated texts seldom share a long shingle by chance.
HASH_BITS = 51
FIRST_COMMON_TOKEN = 1 << (LENGTH_BITS + HASH_BITS)
SHINGLES_PER_EXTRA_TOKEN = 25


def build_set_profiles(documents: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, set `digest`, `prefix` and `typical` (scaled mean log frequency)."""
    texts = documents.select(F.col("doc_id").cast("bigint"), "text")
    log_freqs_broadcast = texts.sparkSession.sparkContext.broadcast(
        _estimate_log_frequencies(texts, similarity)
    )

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            shingles, offsets = compute_shingle_sets(batch["text"], similarity.words)
            sizes = np.diff(offsets)
            log_freqs = log_freqs_broadcast.value[_to_slot_indices(shingles)].astype(
                np.int64
            )
            length_and_hash = (
                ~shingles & MAX_ENCODED_LENGTH
            ) << HASH_BITS | shingles >> (64 - HASH_BITS)
            tokens = log_freqs * FIRST_COMMON_TOKEN + length_and_hash.view(np.int64)
            sort_segments(tokens, offsets)
            min_prefix_lengths = sizes - similarity.smallest_partner(sizes) + 1
            prefix_lengths = np.minimum(
                min_prefix_lengths + sizes // SHINGLES_PER_EXTRA_TOKEN, sizes
            )
            row_idx, positions = expand_runs(prefix_lengths)
            columns = {
                "doc_id": batch["doc_id"],
                "n_shingles": sizes,
                "digest": pa.array(
                    _compute_set_digests(shingles, offsets), pa.binary()
                ),
                "typical": (
                    1000
                    * np.diff(counts_to_offsets(log_freqs)[offsets])
                    // np.maximum(sizes, 1)
                ).astype(np.int32),
                "prefix": pa.ListArray.from_arrays(
                    counts_to_offsets(prefix_lengths).astype(np.int32),
                    tokens[offsets[row_idx] + positions],
                ),
            }
            yield pa.record_batch(columns)

    schema = "doc_id bigint, n_shingles bigint, digest binary, typical int, prefix array<bigint>"
    return materialize(texts.mapInArrow(profile_batches, schema))


def assign_cells(profiles: DataFrame, similarity: Similarity) -> DataFrame:
    """Return `cell`, `doc_id` and `n_shingles` for the distinct sets in `profiles`. A cell's id is its leader's id.

    Similar sets share more prefix tokens than the overlap threshold of either set. Each set can therefore prune up to
    half its threshold in tokens, starting with the cells it is assigned to through the fewest tokens.
    """
    postings = _non_leader_postings(
        materialize(_shared_postings(profiles, similarity)), similarity
    )
    token_counts = postings.groupBy("doc_id", "n_shingles", "leader").agg(
        F.count("*").alias("tokens")
    )
    pruning_window = Window.partitionBy("doc_id").orderBy("tokens", "leader")
    assignments = token_counts.withColumn(
        "given_up", F.sum("tokens").over(pruning_window)
    )
    assignments = assignments.filter(
        2 * F.col("given_up") > _overlap_threshold(similarity)
    )
    doc_and_leader = F.array(
        F.struct("doc_id", "n_shingles"), F.struct("leader.doc_id", "leader.n_shingles")
    )
    return materialize(
        assignments.select(
            F.col("leader.doc_id").alias("cell"), F.inline(doc_and_leader)
        ).distinct()
    )


def _overlap_threshold(similarity: Similarity) -> Column:
    """Return a strict lower bound on the number of prefix tokens a set shares with any similar set."""
    return F.floor(
        F.col("n_shingles") * similarity.percent / (100 * SHINGLES_PER_EXTRA_TOKEN)
    )


def _shared_postings(profiles: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each potentially shared prefix `token` and its position (`place`), for sets above the overlap threshold.

    Rare tokens have few enough postings to count in a single task. Common tokens are assumed to be shared.
    """
    postings = profiles.select("doc_id", F.posexplode("prefix").alias("place", "token"))
    is_rare = F.col("token") < FIRST_COMMON_TOKEN
    rare = postings.filter(is_rare).withColumn(
        "holders", F.count("*").over(Window.partitionBy("token"))
    )
    shared = (
        rare.filter(F.col("holders") > 1)
        .drop("holders")
        .union(postings.filter(~is_rare))
    )

    with_counts = shared.withColumn(
        "shared", F.count("*").over(Window.partitionBy("doc_id"))
    )
    enriched = with_counts.join(
        profiles.select("doc_id", "n_shingles", "typical").distinct().hint("merge"),
        "doc_id",
    )
    return enriched.filter(F.col("shared") > _overlap_threshold(similarity)).drop(
        "shared"
    )


def _non_leader_postings(postings: DataFrame, similarity: Similarity) -> DataFrame:
    """Attach each token's `leader` to its postings, apply a positional filter and drop the leader's own postings.

    Two sets can only overlap from their first shared token onward, and the shared tokens they rely on follow it by at
    most the prefix extension. This bounds the size of a matching set, so a posting is dropped if no set containing its
    token satisfies the bound.
    """
    size = F.col("n_shingles")
    max_overlap = size - F.greatest(
        F.col("place") - F.floor(size / SHINGLES_PER_EXTRA_TOKEN), F.lit(0)
    )
    max_match_size = (
        F.floor((100 + similarity.percent) * max_overlap / similarity.percent) - size
    )
    postings = postings.withColumn("reach", max_match_size)
    token_stats = postings.groupBy("token").agg(
        F.count("*").alias("holders"),
        F.max(F.struct("typical", "doc_id", size)).alias("leader"),
        F.min(size).alias("least_size"),
        F.max("reach").alias("most_reach"),
    )
    with_leader = lookup(
        postings,
        token_stats.filter(F.col("holders") > 1),
        ["token"],
        spread_by=["doc_id"],
    )
    is_size_compatible = (F.col("reach") >= F.col("least_size")) & (
        size <= F.col("most_reach")
    )
    return with_leader.filter(
        is_size_compatible & (F.col("doc_id") != F.col("leader.doc_id"))
    )


def _estimate_log_frequencies(texts: DataFrame, similarity: Similarity) -> np.ndarray:
    """Estimate the log2 document frequency of each hash slot, using 0 for slots that are not common.

    Scans every document. The estimates only determine shingle order, so errors affect run time but never recall.
    """

    def count_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, FREQUENCY_COUNT_BYTES):
            sets_by_digest = {}
            for sub_batch in rebatch_by_text_size([batch]):
                shingles, offsets = compute_shingle_sets(
                    sub_batch["text"], similarity.words
                )
                sets_by_digest.update(
                    zip(
                        _compute_set_digests(shingles, offsets),
                        np.split(shingles, offsets[1:-1]),
                    )
                )
            sorted_shingles = np.concatenate(list(sets_by_digest.values()))
            sorted_shingles.sort()
            shifted = sorted_shingles[MIN_REPEATS - 1 :]
            repeated, counts = np.unique(
                shifted[shifted == sorted_shingles[: len(shifted)]], return_counts=True
            )
            yield pa.record_batch(
                {"slot": _to_slot_indices(repeated), "sets": counts + MIN_REPEATS - 1}
            )

    partial_counts = texts.select("text").mapInArrow(
        count_repeats, "slot bigint, sets bigint"
    )
    totals = partial_counts.groupBy("slot").agg(F.sum("sets").alias("sets"))
    top_slots = totals.orderBy(F.desc("sets"), "slot").limit(COMMON_SLOTS).toArrow()
    log_freqs = np.zeros(1 << SLOT_BITS, np.uint8)
    log_freqs[top_slots["slot"].to_numpy()] = np.log2(top_slots["sets"].to_numpy())
    return log_freqs


def _to_slot_indices(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> (64 - SLOT_BITS)).view(np.int64)


def _compute_set_digests(shingles: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    return [
        hashlib.sha256(shingles[start:end]).digest()[:16]
        for start, end in pairwise(offsets.tolist())
    ]
