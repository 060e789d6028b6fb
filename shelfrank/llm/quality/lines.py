"""Per-line features for a batch of texts. They need no vocabulary, so they apply to any space-delimited language."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shelfrank.llm.words import (
    WHITESPACE_TRANSLATION,
    Words,
    hash_windows,
    concat_utf8,
    splitmix64,
    split_words,
)

CHARACTER_CLASSES = {
    "upper_case": string.ascii_uppercase,
    "digits": string.digits,
    "spaces": " \t\r",
    "stops_and_commas": ".,",
    "exclamations": "!?",
    "symbols": "#$%&*+<=>@[\\]^_`{|}~",
}
FEATURES = (
    *CHARACTER_CLASSES,
    "short_words",
    "long_words",
    "stuttered_words",
    "repeated_words",
    "repeated_phrases",
    "word_length",
    "line_length",
    "ends_sentence",
    "is_repeated",
)
SHORT_WORD_BYTES = 3
LONG_WORD_BYTES = 16
PHRASE_WORDS = 4


@dataclass(frozen=True)
class LineFeatures:
    """Per-line `features` and byte `sizes` for a batch of texts, in order, with the line `counts` per text."""

    features: np.ndarray
    sizes: np.ndarray
    counts: np.ndarray


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Split texts on line feeds and compute the features of each line.

    A line's size includes its terminator, so a null or empty text yields one line of size 1.
    """
    data, text_offsets = concat_utf8(texts)
    byte_values = np.frombuffer(data, np.uint8)
    line_offsets = np.concatenate([[0], np.flatnonzero(byte_values == ord("\n")) + 1])
    sizes = np.diff(line_offsets)
    line_counts = np.diff(np.searchsorted(line_offsets, text_offsets))
    line_to_text = np.repeat(np.arange(len(texts)), line_counts)

    columns = {}
    for name, characters in CHARACTER_CLASSES.items():
        mask = np.frombuffer(
            data.translate(bytes(chr(code) in characters for code in range(256))), bool
        )
        columns[name] = np.sqrt(_count_per_segment(mask, line_offsets) / sizes)
    columns |= _extract_word_features(
        split_words(data, line_offsets, WHITESPACE_TRANSLATION), line_to_text
    )
    columns["line_length"] = np.log(sizes)
    columns["ends_sentence"] = (sizes > 1) & np.isin(
        byte_values[line_offsets[1:] - 2], list(b'.!?"')
    )
    return LineFeatures(
        np.column_stack([columns[name] for name in FEATURES]).astype(np.float32),
        sizes,
        line_counts,
    )


def _count_per_segment(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def _is_duplicate_in_scope(hashes: np.ndarray, scopes: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes that occur more than once within their scope."""
    index_bits = max(len(hashes).bit_length(), 1)
    keys = (
        hashes + splitmix64(scopes.view(np.uint64))
    ) >> index_bits << index_bits | np.arange(len(hashes), dtype=np.uint64)
    keys.sort()
    match_indices = np.flatnonzero((keys[1:] ^ keys[:-1]) >> index_bits == 0)
    is_duplicate = np.zeros(len(hashes), bool)
    is_duplicate[
        np.concatenate([keys[match_indices], keys[match_indices + 1]])
        & ((1 << index_bits) - 1)
    ] = True
    return is_duplicate


def _extract_word_features(
    words: Words, line_to_text: np.ndarray
) -> dict[str, np.ndarray]:
    word_counts = np.diff(words.bounds)
    word_to_line = np.repeat(np.arange(len(word_counts)), word_counts)
    phrase_hashes = hash_windows(words.hashes, range(PHRASE_WORDS))
    phrase_starts = np.flatnonzero(
        word_to_line[: len(phrase_hashes)] == word_to_line[PHRASE_WORDS - 1 :]
    )
    starts_repeated_phrase = np.zeros(len(word_to_line), bool)
    starts_repeated_phrase[phrase_starts] = _is_duplicate_in_scope(
        phrase_hashes[phrase_starts], line_to_text[word_to_line[phrase_starts]]
    )

    masks = {
        "short_words": words.lengths <= SHORT_WORD_BYTES,
        "long_words": words.lengths >= LONG_WORD_BYTES,
        "stuttered_words": (words.hashes[1:] == words.hashes[:-1])
        & (word_to_line[1:] == word_to_line[:-1]),
        "repeated_words": _is_duplicate_in_scope(words.hashes, word_to_line),
        "repeated_phrases": starts_repeated_phrase,
    }
    features = {
        name: _count_per_segment(mask, words.bounds) / np.maximum(word_counts, 1)
        for name, mask in masks.items()
    }
    features["word_length"] = np.log1p(
        np.bincount(word_to_line, words.lengths, len(word_counts))
        / np.maximum(word_counts, 1)
    )
    line_hashes = np.diff(np.insert(np.cumsum(words.hashes), 0, 0)[words.bounds])
    features["is_repeated"] = (word_counts > 0) & _is_duplicate_in_scope(
        line_hashes, line_to_text
    )
    return features
