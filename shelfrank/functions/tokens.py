"""Vectorized text cleaning and tokenization, for use on executors.

A batch has far fewer distinct words than tokens, so it is split on spaces and dictionary-encoded first. Per-word
operations (lowercasing, special character removal, lookups) then run once per distinct word.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfrank.functions.arrays import positions_in

# Unicode whitespace plus the separators U+001C to U+001F, for use inside a regex character class.
NON_SPACE_WHITESPACE = r"\x09-\x0d\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
WHITESPACE = f" {NON_SPACE_WHITESPACE}"
PUNCTUATION = ".!?,'-"

# Patterns removed from lowercased text, in this order: URLs, email addresses, HTML tags, special characters.
URL_PATTERN = f"(?:http|www)[^{WHITESPACE}]+"
EMAIL_PATTERN = f"[^{WHITESPACE}]+@[^{WHITESPACE}]+"
HTML_TAG_PATTERN = r"<[^>\n]*>"
SPECIAL_CHARS_PATTERN = f"[^a-z0-9{WHITESPACE}{PUNCTUATION}]+"
# Prefilter: text that does not match cannot contain a URL, email address or HTML tag.
MARKUP_HINT_PATTERN = "http|www|@|<"
# Matches any whitespace run other than a single space. Assumes special characters have already been removed.
IRREGULAR_WHITESPACE_PATTERN = f" [{WHITESPACE}]+|[^ -~][{WHITESPACE}]*"

# Any character other than a letter, number or underscore separates terms.
TERM_SEPARATOR_PATTERN = r"[^\pL\pN_ ]+"


class Tokens(NamedTuple):
    """Dictionary-encoded tokens of a batch, in text order. Token i is `words[codes[i]]` and is in text `rows[i]`."""

    rows: np.ndarray
    codes: np.ndarray
    words: pa.Array

    def per_text(self, num_texts: int) -> np.ndarray:
        """Return the number of tokens in each text."""
        return np.diff(
            np.searchsorted(self.rows, np.arange(num_texts + 1, dtype=np.int32))
        ).astype(np.int32)

    def each(self, word_values: pa.Array) -> np.ndarray:
        """Expand an array aligned with `words` to one value per token."""
        return word_values.to_numpy(zero_copy_only=False).take(self.codes)

    def positions_in(self, vocabulary: pa.Array | Sequence[str]) -> np.ndarray:
        """Return the index of each token in `vocabulary`, or -1 if it is not found."""
        return positions_in(self.words, pa.array(vocabulary, self.words.type)).take(
            self.codes
        )

    def without_punctuation(self) -> Tokens:
        """Strip leading and trailing punctuation from each token. Some tokens may become empty."""
        return self._replace(words=pc.ascii_trim(self.words, PUNCTUATION))

    def non_empty(self) -> Tokens:
        is_non_empty = self.each(pc.not_equal(self.words, ""))
        return Tokens(self.rows[is_non_empty], self.codes[is_non_empty], self.words)

    def with_pairs(self) -> Tokens:
        """Append a bigram for each pair of adjacent tokens in the same text."""
        starts = np.flatnonzero(self.rows[:-1] == self.rows[1:])
        bigram_keys = (
            self.codes[starts].astype(np.int64) * len(self.words)
            + self.codes[starts + 1]
        )
        bigrams = pa.array(bigram_keys).dictionary_encode()
        unigrams = [
            self.words.take(codes)
            for codes in np.divmod(bigrams.dictionary.to_numpy(), len(self.words))
        ]
        bigram_strings = pc.binary_join_element_wise(
            *unigrams, pa.scalar(" ", self.words.type)
        )
        return Tokens(
            np.append(self.rows, self.rows[starts]),
            np.append(self.codes, bigrams.indices.to_numpy() + len(self.words)),
            pa.concat_arrays([self.words, bigram_strings]),
        )


def cleaned_texts(texts: pa.Array) -> pa.Array:
    """Lowercase texts, remove URLs, email addresses, HTML tags and special characters, and normalize whitespace."""
    cleaned = _remove_special_chars(_lowercase_and_strip_markup(texts))
    return pc.ascii_trim(
        pc.replace_substring_regex(cleaned, IRREGULAR_WHITESPACE_PATTERN, " "), " "
    )


def tokenize_words(
    texts: pa.Array, ignored: Sequence[str] = (), min_length: int = 1
) -> Tokens:
    """Tokenize texts with the same cleaning as `cleaned_texts`, keeping punctuation attached to the words."""
    return _tokenize(
        _lowercase_and_strip_markup(texts), _remove_special_chars, ignored, min_length
    )


def tokenize_terms(texts: pa.Array, ignored: Sequence[str], min_length: int) -> Tokens:
    """Tokenize texts into lowercase runs of Unicode letters, numbers and underscores."""

    def normalize_terms(segments: pa.Array) -> pa.Array:
        # Arrow lowercases one code point at a time, which mishandles the final sigma and the dotted capital I.
        lowered = pa.array(
            [segment.lower() for segment in segments.to_numpy(zero_copy_only=False)],
            segments.type,
        )
        return pc.replace_substring_regex(lowered, TERM_SEPARATOR_PATTERN, " ")

    return _tokenize(texts, normalize_terms, ignored, min_length)


def word_counts(texts: pa.Array) -> pa.Array:
    """Count the whitespace-separated words in each text. Return null for null input."""
    offsets, data = _to_offsets_and_bytes(
        pc.replace_substring_regex(texts, f"[{NON_SPACE_WHITESPACE}]", " ")
    )
    after_space = np.append(True, data == ord(" "))
    after_space[offsets] = True
    word_starts = np.flatnonzero(after_space[:-1] & (data != ord(" ")))
    return pc.if_else(
        texts.is_valid(),
        np.diff(np.searchsorted(word_starts, offsets)).astype(np.int32),
        None,
    )


def _lowercase_and_strip_markup(texts: pa.Array) -> pa.Array:
    lowered = pc.utf8_lower(texts.fill_null(""))
    has_markup = pc.match_substring_regex(lowered, MARKUP_HINT_PATTERN)
    stripped = lowered.filter(has_markup)
    for pattern in (URL_PATTERN, EMAIL_PATTERN, HTML_TAG_PATTERN):
        stripped = pc.replace_substring_regex(stripped, pattern, "")
    return pc.replace_with_mask(lowered, has_markup, stripped)


def _remove_special_chars(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, SPECIAL_CHARS_PATTERN, "")


def _tokenize(
    texts: pa.Array,
    normalize: Callable[[pa.Array], pa.Array],
    ignored: Sequence[str],
    min_length: int,
) -> Tokens:
    """Tokenize texts, using `normalize` to map each distinct segment to zero or more whitespace-separated words."""
    segments = _split_on_spaces(texts)
    word_lists = pc.utf8_split_whitespace(normalize(segments.words))
    meets_min_length = pc.greater_equal(pc.utf8_length(word_lists.values), min_length)
    keep_mask = pc.and_not(
        meets_min_length, pc.is_in(word_lists.values, pa.array(ignored, pa.string()))
    )
    words = word_lists.values.filter(keep_mask).dictionary_encode()
    words_per_segment = np.bincount(
        pc.list_parent_indices(word_lists).filter(keep_mask), minlength=len(word_lists)
    )

    counts = words_per_segment.take(segments.codes)
    segment_indices = np.repeat(np.arange(len(counts)), counts)
    shifts = np.cumsum(words_per_segment).take(segments.codes) - np.cumsum(counts)
    codes = words.indices.to_numpy().take(
        shifts.take(segment_indices) + np.arange(len(segment_indices))
    )
    return Tokens(segments.rows.take(segment_indices), codes, words.dictionary)


def _split_on_spaces(texts: pa.Array) -> Tokens:
    """Split before each space. This only builds new offsets into the byte buffer, so it is faster than Arrow's split."""
    offsets, data = _to_offsets_and_bytes(texts)
    is_boundary = np.append(data == ord(" "), True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    segments = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    ).dictionary_encode()
    rows = np.repeat(
        np.arange(len(texts), dtype=np.int32),
        np.diff(np.searchsorted(boundaries, offsets)),
    )
    return Tokens(
        rows, segments.indices.to_numpy(), segments.dictionary.cast(pa.string())
    )


def _to_offsets_and_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the `len(texts) + 1` byte offsets and the concatenated UTF-8 bytes. Nulls are treated as empty."""
    _, offsets_buffer, data = pa.concat_arrays(
        [texts.fill_null("").cast(pa.large_string())]
    ).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1)
    return offsets, np.frombuffer(data, np.uint8, offsets[-1])
