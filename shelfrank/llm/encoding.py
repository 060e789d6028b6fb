"""Batch encoding of text into token ids using a `tokenizers` vocabulary file."""

from __future__ import annotations

import json
import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from shelfrank.functions.arrays import positions_in
from shelfrank.llm.words import counts_to_offsets

# Maximum number of words cached per task. The first words seen tend to be the frequent ones and are never evicted.
REMEMBERED_WORDS = 1 << 20
WORDS_PER_CALL = 10_000
# The tokenizer's per-text overhead far exceeds the cost of a short word, so words are batched into lines of this size.
WORDS_PER_LINE = 256
END_OF_WORD_SUFFIX = "</w>"

# Settings of word-level BPE vocabularies: lowercase, drop whitespace and split letters from punctuation.
WORD_LEVEL_SETTINGS = {
    "truncation": None,
    "padding": None,
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}
# With these settings, a word's Latin-1 letters and trailing punctuation can be encoded separately with the same result.
CLOSING_PUNCTUATION = '!"#$%&)*,.:;?'
LETTERS_PATTERN = "[A-Za-zÀ-ÖØ-öø-ÿ]+"
PLAIN_WORD_PATTERN = f"^{LETTERS_PATTERN}[{CLOSING_PUNCTUATION}]*$"


class TextEncoder:
    """Encodes whole texts without adding special tokens."""

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. `texts` must not contain nulls."""
        parts = [pa.array([], pa.list_(pa.int32()))]
        for start in range(0, len(texts), WORDS_PER_CALL):
            batch = texts[start : start + WORDS_PER_CALL].to_pylist()
            encodings = self.tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            parts.append(
                pa.array([encoding.ids for encoding in encodings], parts[0].type)
            )
        return pa.concat_arrays(parts)


class WordEncoder(TextEncoder):
    """Encoder for word-level vocabularies that encodes each distinct word once.

    Produces the same ids as `TextEncoder`, several times faster.
    """

    def __init__(self, tokenizer_json: str) -> None:
        super().__init__(tokenizer_json)
        self.known = pa.array([], pa.string())
        self.known_ids = pa.array([], pa.list_(pa.int32()))
        # Normalization and byte-level mapping leave a-z unchanged, so such words only need the BPE merges.
        self.merges_only = Tokenizer(self.tokenizer.model)
        self.merges_only.pre_tokenizer = WhitespaceSplit()
        vocab = self.tokenizer.get_vocab()
        self.word_ends = np.array(
            [
                token_id
                for token, token_id in vocab.items()
                if token.endswith(END_OF_WORD_SUFFIX)
            ]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words = pc.ascii_split_whitespace(texts)
        dict_array = words.flatten().dictionary_encode()
        return _concat_lists(
            self._word_ids(dict_array.dictionary).take(dict_array.indices),
            words.offsets.to_numpy(),
        )

    def _word_ids(self, words: pa.Array) -> pa.ListArray:
        is_plain = pc.match_substring_regex(words, PLAIN_WORD_PATTERN)
        stripped = pc.if_else(
            is_plain, pc.ascii_rtrim(words, CLOSING_PUNCTUATION), words
        )
        stripped_bytes = pc.binary_length(stripped).to_numpy()
        total_bytes = pc.binary_length(words).to_numpy()
        offsets = counts_to_offsets(
            np.column_stack([stripped_bytes, total_bytes - stripped_bytes]).ravel()
        ).astype(np.int32)
        lowercased = pc.if_else(is_plain, pc.ascii_lower(words), words)
        parts = pa.StringArray.from_buffers(
            2 * len(words), pa.py_buffer(offsets), lowercased.buffers()[2]
        )
        return _concat_lists(self._remembered(parts), np.arange(0, len(parts) + 1, 2))

    def _remembered(self, parts: pa.Array) -> pa.ListArray:
        """Look up token ids in the cache, encoding any misses and caching them while there is room.

        The cache quickly outgrows a batch, so the hash table is built on the batch and probed with the cached words.
        """
        dict_array = parts.dictionary_encode()
        dict_indices = positions_in(self.known, dict_array.dictionary)
        cache_indices = np.full(len(dict_array.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        misses = dict_array.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.known) + np.arange(len(misses))
        ids = pa.concat_arrays([self.known_ids, self._new_ids(misses)])
        self.known, self.known_ids = (
            pa.concat_arrays([self.known, misses])[:REMEMBERED_WORDS],
            ids[:REMEMBERED_WORDS],
        )
        return ids.take(cache_indices[dict_array.indices.to_numpy()])

    def _new_ids(self, parts: pa.Array) -> pa.ListArray:
        is_ascii_lower, is_letters = (
            pc.match_substring_regex(parts, f"^{pattern}$").to_numpy(
                zero_copy_only=False
            )
            for pattern in ("[a-z]+", LETTERS_PATTERN)
        )
        ascii_idx, accented_idx, other_idx = map(
            np.flatnonzero, (is_ascii_lower, is_letters & ~is_ascii_lower, ~is_letters)
        )
        ids = [
            self._in_lines(parts.take(ascii_idx), self.merges_only),
            self._in_lines(parts.take(accented_idx), self.tokenizer),
            super().encode(parts.take(other_idx)),
        ]
        return pa.concat_arrays(ids).take(
            np.argsort(np.concatenate([ascii_idx, accented_idx, other_idx]))
        )

    def _in_lines(self, words: pa.Array, tokenizer: Tokenizer) -> pa.ListArray:
        """Encode alphabetic words as space-joined lines, then split the ids after each end-of-word token.

        Falls back to encoding words individually if the vocabulary lacks the end-of-word token for a final letter.
        """
        line_offsets = np.append(
            np.arange(0, len(words), WORDS_PER_LINE), len(words)
        ).astype(np.int32)
        lines = pc.binary_join(
            pa.ListArray.from_arrays(line_offsets, words), " "
        ).to_pylist()
        encodings = (
            tokenizer.encode_batch_fast([line], add_special_tokens=False)[0]
            for line in lines
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        end_offsets = np.flatnonzero(np.isin(ids, self.word_ends)) + 1
        if len(end_offsets) != len(words):
            return super().encode(words)
        return pa.ListArray.from_arrays(np.append(0, end_offsets).astype(np.int32), ids)


def select_encoder_class(tokenizer_json: str) -> type[TextEncoder]:
    """Return the fastest encoder class that exactly reproduces the tokenizer defined by `tokenizer_json`."""
    settings = json.loads(tokenizer_json)
    is_word_level = all(
        settings.get(name) == value for name, value in WORD_LEVEL_SETTINGS.items()
    )
    added_tokens = [token["content"] for token in settings["added_tokens"]]
    added_tokens_safe = all(
        token.startswith("<") and len(token.split()) == 1 for token in added_tokens
    )
    return WordEncoder if is_word_level and added_tokens_safe else TextEncoder


def _concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)
