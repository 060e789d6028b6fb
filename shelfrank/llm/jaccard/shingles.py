"""Hashed word shingle sets and the Jaccard similarity threshold used to compare them."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from shelfrank.llm.words import (
    WHITESPACE_TRANSLATION,
    counts_to_offsets,
    hash_windows,
    concat_utf8,
    splitmix64,
    split_words,
)

# The low bits of a shingle hash encode the shingle's length in bytes, capped at `MAX_ENCODED_LENGTH`.
LENGTH_BITS = 6
MAX_ENCODED_LENGTH = (1 << LENGTH_BITS) - 1


@dataclass(frozen=True)
class Similarity:
    """Jaccard threshold: two texts match if their `words`-word shingle sets are at least `percent` percent similar."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the similarity must be from 1 to 100 percent"
            )

    def reached(self, overlap, size, other_size):
        """Return whether two sets of the given sizes with `overlap` shingles in common meet the threshold."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def smallest_partner(self, size):
        """Return the minimum size of a set that can match one of `size`, which is also the minimum overlap."""
        return -(-self.percent * size // 100)


def sort_segments(values: np.ndarray, offsets: np.ndarray) -> None:
    """Sort each segment of `values` between consecutive offsets in place."""
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, and the offsets that delimit the texts.

    A text with fewer than `width` words yields one shingle containing all of them. A null or blank text yields none.
    """
    words = split_words(*concat_utf8(texts), WHITESPACE_TRANSLATION)
    word_counts = np.diff(words.bounds)
    padding = np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0)
    hashes, lengths = (
        np.insert(arr, np.repeat(words.bounds[1:], padding), 0)
        for arr in (words.hashes, words.lengths)
    )
    byte_offsets = counts_to_offsets(lengths).view(np.uint64)
    window_bytes = np.minimum(
        byte_offsets[width:] - byte_offsets[:-width], MAX_ENCODED_LENGTH
    )
    window_hashes = (
        splitmix64(hash_windows(hashes, range(width))) << LENGTH_BITS | window_bytes
    )

    shingle_counts = np.maximum(word_counts + padding - width + 1, 0)
    offsets = counts_to_offsets(shingle_counts)
    skipped_windows = (counts_to_offsets(word_counts + padding) - offsets)[:-1]
    shingles = window_hashes[
        np.arange(offsets[-1]) + np.repeat(skipped_windows, shingle_counts)
    ]
    sort_segments(shingles, offsets)

    is_first = shingles != np.roll(shingles, 1)
    is_first[offsets[:-1][shingle_counts > 0]] = True
    return shingles[is_first], offsets - np.searchsorted(
        np.flatnonzero(~is_first), offsets
    )


def intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Return the size of the intersection of two shingle sets."""
    merged = np.sort(np.concatenate([left, right]), kind="stable")
    return int(np.count_nonzero(merged[1:] == merged[:-1]))
