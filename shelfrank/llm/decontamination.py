"""Detect benchmark contamination in training documents using spaced seeds (Ma, Tromp and Li, 2002).

A seed is the hash of the words that a mask selects from a window, so it tolerates substitutions at other positions.
Seeds shared by a document and a benchmark item give candidate alignments. Each candidate is then verified word by
word: it is an overlap if some window of `WINDOW` aligned words contains at least `MATCHES` matching words.

Items of `MATCHES` words or fewer must match exactly and in full, and there is no minimum item length.
An item that is a common word or phrase therefore matches every document that contains it.

Matching ignores case and punctuation.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.arrays import iter_row_chunks
from shelfrank.llm.frames import skew_safe_join, broadcast_if_small
from shelfrank.llm.words import (
    PUNCTUATION_TRANSLATION,
    SPACE,
    Words,
    hash_windows,
    concat_utf8,
    split_words,
    rebatch_by_text_size,
)
from shelfrank.operators.skew import lookup
from shelfrank.runtime import materialize

WINDOW, MATCHES = 15, 12
# For any three substitutions in a window, at least one of these masks avoids them all, so no overlap is missed.
SEED_MASKS = ("11011111", "1110101011", "11100011101", "11010100111", "1110010010011")
# Items with fewer words than this get a single seed from a contiguous mask that covers the whole item.
MIN_MASK_LENGTH = min(map(len, SEED_MASKS))

# A Bloom filter of the benchmark seeds drops nearly all non-matching corpus seeds before the join.
FILTER_BITS_PER_SEED, MAX_FILTER_BITS = 256, 28
BLOOM_PROBE_SHIFTS = (36, 24, 12, 0)

ITEM_SEEDS_SCHEMA = "seed bigint, item bigint, item_place bigint"
OVERLAPS_SCHEMA = "doc_id bigint, item_id bigint, first_word bigint, last_word bigint, matched_words bigint, item_words bigint"


def find_benchmark_overlaps(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return one row per document passage that aligns with a benchmark item.

    The columns are `doc_id`, `item_id`, `first_word` and `last_word` (zero-based positions in the document),
    `matched_words` and `item_words` (the item's length). Texts are never truncated. Null or empty texts and documents
    with a null ID never match. Results are deduplicated, and other input columns are ignored.
    """
    items = materialize(_hash_benchmark_items(benchmark))
    masks = _select_masks(items)
    item_seeds = materialize(
        items.mapInArrow(partial(_generate_item_seeds, masks), ITEM_SEEDS_SCHEMA)
    )
    num_seeds = item_seeds.count()

    texts = documents.select(F.col("doc_id").cast("bigint"), "text").filter(
        F.col("doc_id").isNotNull()
    )
    candidate_seeds = materialize(
        _find_candidate_seeds(texts, masks, _build_bloom_filter(item_seeds, num_seeds))
    )
    seed_matches = skew_safe_join(
        candidate_seeds, item_seeds, "seed", spread_by="doc_id", at_most=num_seeds
    )
    shift = F.col("place") - F.col("item_place")
    alignments = materialize(
        seed_matches.groupBy("doc_id", "item").agg(F.collect_set(shift).alias("shifts"))
    )

    candidates = lookup(alignments, items, ["item"], spread_by=["doc_id"])
    candidates_by_doc = candidates.groupBy("doc_id").agg(
        F.collect_list(F.struct("item_id", "words", "shifts")).alias("trials")
    )
    candidate_docs = texts.join(
        broadcast_if_small(alignments.select("doc_id")), "doc_id", "left_semi"
    )
    return (
        candidate_docs.join(candidates_by_doc.hint("merge"), "doc_id")
        .mapInArrow(_verify_candidates, OVERLAPS_SCHEMA)
        .distinct()
    )


def contamination_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return `doc_id`, `contaminated`, the matched item count `n_items` and the maximum `matched_words` per input row.

    Rows with the same ID share the overlaps of all their texts. If the benchmark is empty, no document is flagged.
    """
    overlap_stats = (
        find_benchmark_overlaps(documents, benchmark)
        .groupBy("doc_id")
        .agg(
            F.size(F.collect_set(F.struct("item_id"))).cast("bigint").alias("n_items"),
            F.max("matched_words").alias("matched_words"),
        )
    )
    report = documents.select("doc_id").join(
        broadcast_if_small(materialize(overlap_stats)), "doc_id", "left"
    )
    flagged = report.select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        "n_items",
        "matched_words",
    )
    return flagged.fillna(0, ["n_items", "matched_words"])


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the rows of `documents` that `contamination_report` would flag, preserving the input schema."""
    contaminated_ids = materialize(
        find_benchmark_overlaps(documents, benchmark).select("doc_id")
    )
    return documents.join(
        broadcast_if_small(contaminated_ids), "doc_id", "left_anti"
    ).to(documents.schema)


def _tokenize_normalized(texts: pa.Array) -> Words:
    """Lowercase texts and split on whitespace and punctuation (ASCII, Latin-1 and the General Punctuation block)."""
    data, bounds = concat_utf8(pc.utf8_lower(texts))
    utf8_bytes = np.frombuffer(data, np.uint8).copy()
    latin1_starts = np.flatnonzero(utf8_bytes == 0xC2)
    general_punct_starts = np.flatnonzero(utf8_bytes == 0xE2)
    utf8_bytes[latin1_starts[:, None] + np.arange(2)] = SPACE
    utf8_bytes[
        general_punct_starts[utf8_bytes[general_punct_starts + 1] <= 0x81, None]
        + np.arange(3)
    ] = SPACE
    return split_words(utf8_bytes.tobytes(), bounds, PUNCTUATION_TRANSLATION)


def _generate_seeds(
    hashes: np.ndarray,
    bounds: np.ndarray,
    masks: Sequence[str],
    bloom_filter: np.ndarray | None = None,
) -> Iterator[tuple[np.ndarray, ...]]:
    """For each mask, yield the seeds that pass the optional Bloom filter, their text indices and word positions."""
    for mask_index, mask in enumerate(masks):
        seeds = hash_windows(
            hashes, (offset for offset, bit in enumerate(mask) if bit == "1")
        ).view(np.int64)
        seeds += mask_index
        starts = (
            np.arange(len(seeds))
            if bloom_filter is None
            else _probe_bloom_filter(seeds, bloom_filter)
        )
        text_indices = np.searchsorted(bounds, starts, side="right") - 1
        in_bounds = starts + len(mask) <= bounds[text_indices + 1]
        starts = starts[in_bounds]
        text_indices = text_indices[in_bounds]
        yield seeds[starts], text_indices, starts - bounds[text_indices]


def _hash_benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Return the distinct non-empty items with `item_id`, hashed `words` and a non-null surrogate key `item`."""

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            words = _tokenize_normalized(batch["text"])
            word_hashes = pa.ListArray.from_arrays(
                words.bounds.astype(np.int32), words.hashes.view(np.int64)
            )
            yield pa.record_batch({"item_id": batch["item_id"], "words": word_hashes})

    texts = benchmark.select(F.col("item_id").cast("bigint"), "text").distinct()
    items = texts.mapInArrow(
        tokenize_batches, "item_id bigint, words array<bigint>"
    ).filter(F.size("words") > 0)
    return items.withColumn("item", F.xxhash64("item_id", "words"))


def _select_masks(items: DataFrame) -> tuple[str, ...]:
    """Return `SEED_MASKS` plus a contiguous mask for each distinct item length below `MIN_MASK_LENGTH`."""
    lengths = (
        items.select(F.size("words").alias("length"))
        .filter(F.col("length") < MIN_MASK_LENGTH)
        .distinct()
    )
    return (*SEED_MASKS, *sorted("1" * length for (length,) in lengths.collect()))


def _generate_item_seeds(
    masks: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = batch["words"].flatten().to_numpy().view(np.uint64)
        offsets = batch["words"].offsets.to_numpy()
        for mask, (seeds, item_indices, positions) in zip(
            masks, _generate_seeds(hashes, offsets - offsets[0], masks)
        ):
            seed_batch = pa.record_batch(
                {
                    "seed": seeds,
                    "item": batch["item"].take(item_indices),
                    "item_place": positions,
                }
            )
            yield (
                seed_batch
                if mask in SEED_MASKS
                else seed_batch.filter(np.diff(offsets)[item_indices] == len(mask))
            )


def _build_bloom_filter(item_seeds: DataFrame, num_seeds: int) -> np.ndarray:
    """Build the Bloom filter as bytes. Its size is capped; a larger benchmark only raises the false positive rate."""
    num_bits = 1 << min(
        (FILTER_BITS_PER_SEED * max(num_seeds, 1)).bit_length(), MAX_FILTER_BITS
    )
    probes = F.array(
        *[
            F.shiftright("seed", shift).bitwiseAND(num_bits - 1)
            for shift in BLOOM_PROBE_SHIFTS
        ]
    )
    bits = item_seeds.select(F.explode(probes).alias("bit"))
    nonzero_blocks = (
        bits.groupBy(F.shiftright("bit", 6))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit & 63)))"))
        .toArrow()
    )
    bloom_filter = np.zeros(num_bits // 64, "<i8")
    bloom_filter[nonzero_blocks[0].to_numpy()] = nonzero_blocks[1].to_numpy()
    return bloom_filter.view(np.uint8)


def _probe_bloom_filter(seeds: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    """Return the indices of seeds whose bits are all set. A zero-byte check on the first probe rejects most seeds."""
    indices = np.flatnonzero(
        bloom_filter[(seeds >> (BLOOM_PROBE_SHIFTS[0] + 3)) & (len(bloom_filter) - 1)]
        > 0
    )
    for shift in BLOOM_PROBE_SHIFTS:
        bits = (seeds[indices] >> shift) & (8 * len(bloom_filter) - 1)
        indices = indices[(bloom_filter[bits >> 3] >> (bits & 7)) & 1 == 1]
    return indices


def _find_candidate_seeds(
    texts: DataFrame, masks: Sequence[str], bloom_filter: np.ndarray
) -> DataFrame:
    bloom_broadcast = texts.sparkSession.sparkContext.broadcast(bloom_filter)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            words = _tokenize_normalized(batch["text"])
            seeds, row_indices, positions = map(
                np.concatenate,
                zip(
                    *_generate_seeds(
                        words.hashes, words.bounds, masks, bloom_broadcast.value
                    )
                ),
            )
            yield pa.record_batch(
                {
                    "seed": seeds,
                    "doc_id": batch["doc_id"].take(row_indices),
                    "place": positions,
                }
            )

    return texts.mapInArrow(scan_batches, "seed bigint, doc_id bigint, place bigint")


def _verify_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        [(column.split()[0], pa.int64()) for column in OVERLAPS_SCHEMA.split(",")]
    )
    for batch in rebatch_by_text_size(batches):
        words = _tokenize_normalized(batch["text"])
        overlaps = []
        documents = np.split(words.hashes.view(np.int64), words.bounds[1:-1])
        for doc_id, document, candidates in zip(
            batch["doc_id"].to_pylist(), documents, batch["trials"]
        ):
            for candidate in candidates.values:
                item = candidate["words"].values.to_numpy()
                shifts = candidate["shifts"].values.to_numpy()
                for passage in _find_aligned_passages(document, item, shifts):
                    overlaps.append(
                        dict(
                            zip(
                                schema.names,
                                (
                                    doc_id,
                                    candidate["item_id"].as_py(),
                                    *passage,
                                    len(item),
                                ),
                            )
                        )
                    )
        yield pa.RecordBatch.from_pylist(overlaps, schema)


def _find_aligned_passages(
    document: np.ndarray, item: np.ndarray, shifts: np.ndarray
) -> Iterator[tuple[int, int, int]]:
    """Yield `(first_word, last_word, matched_words)` for each shift at which the item overlaps the document."""
    window_size = min(WINDOW, len(item))
    min_matches = min(MATCHES, len(item))
    for chunk in iter_row_chunks(len(shifts), len(item)):
        positions = shifts[chunk, None] + np.arange(len(item))
        is_match = (
            (document.take(positions, mode="clip") == item)
            & (positions >= 0)
            & (positions < len(document))
        )
        meets_threshold = (
            sliding_window_view(is_match, window_size, axis=1).sum(axis=2)
            >= min_matches
        )
        for row in np.flatnonzero(meets_threshold.any(axis=1)):
            matched_positions = positions[
                row,
                is_match[row]
                & np.convolve(meets_threshold[row], np.ones(window_size, bool)),
            ]
            yield int(matched_positions[0]), int(matched_positions[-1]), len(
                matched_positions
            )
