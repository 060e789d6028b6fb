"""Tokenize batches of text into hashed words using only vectorized operations on the raw bytes."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process text in batches of roughly this size to keep temporary arrays small.
TEXT_BATCH_BYTES = 1 << 20
SPACE = ord(" ")
# An odd constant with well-distributed bits: 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def make_translation_table(separators: str) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps the given ASCII separators to spaces."""
    from_chars = string.ascii_uppercase + separators
    to_chars = string.ascii_lowercase + " " * len(separators)
    return bytes.maketrans(from_chars.encode(), to_chars.encode())


WHITESPACE_TRANSLATION = make_translation_table(string.whitespace)
PUNCTUATION_TRANSLATION = make_translation_table(string.whitespace + string.punctuation)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, in order. The words of text `i` are at `bounds[i]:bounds[i + 1]`."""

    hashes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit values."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_runs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        run_indices,
        np.arange(len(run_indices)) - counts_to_offsets(counts)[run_indices],
    )


def iter_text_slices(
    texts: pa.Array, target_bytes: int = TEXT_BATCH_BYTES
) -> Iterator[slice]:
    """Yield consecutive row slices of roughly `target_bytes` each. Individual texts are never split."""
    byte_offsets = counts_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[
        :-1
    ]
    slice_starts = np.unique(byte_offsets // target_bytes, return_index=True)[1]
    return (
        slice(start, end)
        for start, end in pairwise([*slice_starts.tolist(), len(texts)])
    )


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int = TEXT_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that the `text` column of each holds roughly `target_bytes`."""
    return (
        batch[rows]
        for batch in batches
        for rows in iter_text_slices(batch["text"], target_bytes)
    )


def concat_utf8(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Concatenate texts as newline-terminated UTF-8 and return the bytes and offsets. Nulls are treated as empty."""
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), "", "\n"
    )
    offsets = counts_to_offsets(pc.binary_length(terminated).to_numpy())
    return terminated.buffers()[2][: offsets[-1]].to_pybytes(), offsets


def split_words(data: bytes, offsets: np.ndarray, translation_table: bytes) -> Words:
    """Translate the output of `concat_utf8`, split it on spaces and hash each word in 8-byte chunks."""
    byte_values = np.frombuffer(data.translate(translation_table) + b" " * 8, np.uint8)
    boundaries = np.flatnonzero(np.diff(byte_values != SPACE, prepend=False))
    starts, ends = boundaries[0::2], boundaries[1::2]
    lengths = ends - starts
    uint64_windows = np.ndarray(len(byte_values) - 7, "<u8", byte_values, strides=(1,))

    unused_bits = (64 - 8 * np.minimum(lengths, 8)).view(np.uint64)
    hashes = splitmix64(uint64_windows[starts] << unused_bits) + lengths.view(np.uint64)

    long_word_idx = np.flatnonzero(lengths > 8)
    word_idx, chunk_idx = expand_runs((lengths[long_word_idx] - 1) // 8)
    word_idx = long_word_idx[word_idx]
    chunk_idx = chunk_idx + 1
    tail_chunks = uint64_windows[
        np.minimum(starts[word_idx] + 8 * chunk_idx, ends[word_idx] - 8)
    ]
    np.add.at(
        hashes,
        word_idx,
        splitmix64(tail_chunks + chunk_idx.view(np.uint64) * HASH_MULTIPLIER),
    )
    return Words(hashes, starts, lengths, np.searchsorted(starts, offsets))


def hash_windows(hashes: np.ndarray, positions: Iterable[int]) -> np.ndarray:
    """Hash every complete sliding window by combining the word hashes at the ascending `positions` within it."""
    positions = list(positions)
    num_windows = max(len(hashes) - positions[-1], 0)
    window_hashes = np.zeros(num_windows, np.uint64)
    for position in positions:
        window_hashes += hashes[position : position + num_windows]
        window_hashes *= HASH_MULTIPLIER
    return window_hashes
