"""Rule-based valence scoring with idioms, degree modifiers, negation scope and contrastive conjunctions.

The rules and constants follow VADER (Hutto and Gilbert, "A Parsimonious Rule-based Model for Sentiment
Analysis of Social Media Text", ICWSM 2014), except that rules never cross a sentence boundary.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfrank.functions.lexicon import Lexicon
from shelfrank.functions.tokens import Tokens, tokenize_words

# Built-in negation words. Lexicon entries with a negative multiplier also act as negations.
NEGATIONS = """
    no not never none nor neither nothing without cannot ain't aren't can't couldn't didn't doesn't don't
    hadn't hasn't haven't isn't shouldn't wasn't weren't won't wouldn't
""".split()
NEGATION_FACTOR = -0.74
# Decay of a degree modifier's effect at distances of 1, 2 and 3 tokens. Negations use the same window.
DISTANCE_WEIGHTS = (1.0, 0.95, 0.9)
# Contrastive conjunctions, and the weights applied to opinion words before and after them.
CONTRAST_WORDS = ["but", "however"]
BEFORE_CONTRAST, AFTER_CONTRAST = 0.5, 1.5
# Default idiom valences, usable without an idioms table. Multi-word lexicon entries are merged into them.
IDIOMS = {
    "bang for the buck": 2.0,
    "does the job": 1.5,
    "falls apart": -2.5,
    "fell apart": -2.5,
    "hit or miss": -1.0,
    "let down": -2.0,
    "rip off": -3.0,
    "second to none": 3.0,
    "stay away": -2.5,
    "waste of money": -3.0,
    "works like a charm": 3.0,
    "worth every penny": 3.0,
}

VALENCE_STATS_SCHEMA = (
    "valence_sum double, opinion_words int, negated_words int, idioms int, contrasts int, "
    "exclamation_marks int, question_marks int"
)


def compute_valence_stats(
    text: Column | str, lexicon: Lexicon, idioms: Mapping[str, float] = IDIOMS
) -> Column:
    """Return a struct with the text's rule-adjusted valence sum and the number of matches for each rule."""
    phrases = dict(idioms) | {
        word: valence
        for word, valence in zip(lexicon.words.to_pylist(), lexicon.valence)
        if re.fullmatch(r"\S+( \S+)+", word) and not np.isnan(valence)
    }

    @F.arrow_udf(VALENCE_STATS_SCHEMA)
    def valence_stats_udf(texts: pa.Array) -> pa.Array:
        tokens = tokenize_words(texts)
        rows = tokens.rows
        words = tokens.without_punctuation()
        sentence_ids = _assign_span_ids(tokens, ".!?")
        clause_ids = _assign_span_ids(tokens, ".!?,")

        word_ids = words.positions_in(lexicon.words)
        idiom_valence, in_idiom = _find_phrases(words, clause_ids, phrases)
        valence = np.where(
            in_idiom, idiom_valence, np.nan_to_num(lexicon.valence[word_ids])
        )
        default_multiplier = np.where(
            words.positions_in(NEGATIONS) >= 0, NEGATION_FACTOR, 1.0
        )
        multiplier = np.where(
            np.isnan(lexicon.multiplier[word_ids]),
            default_multiplier,
            lexicon.multiplier[word_ids],
        )
        is_contrast = (words.positions_in(CONTRAST_WORDS) >= 0) & ~in_idiom

        opinion_indices = np.flatnonzero(valence)
        factor = _modifier_factors(
            opinion_indices, np.where(in_idiom, 1.0, multiplier), clause_ids
        )
        weighted = (
            valence[opinion_indices]
            * factor
            * _contrast_weights(opinion_indices, is_contrast, sentence_ids)
        )

        def count_per_text(selection: np.ndarray) -> np.ndarray:
            return np.bincount(rows[selection], minlength=len(texts)).astype(np.int32)

        def count_punctuation(char: str) -> np.ndarray:
            return np.bincount(
                rows, tokens.each(pc.count_substring(tokens.words, char)), len(texts)
            ).astype(np.int32)

        fields = {
            "valence_sum": np.bincount(
                rows[opinion_indices], weighted, len(texts)
            ).astype(np.float64),
            "opinion_words": count_per_text(opinion_indices),
            "negated_words": count_per_text(opinion_indices[factor < 0]),
            "idioms": count_per_text(idiom_valence != 0),
            "contrasts": count_per_text(is_contrast),
            "exclamation_marks": count_punctuation("!"),
            "question_marks": count_punctuation("?"),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    # The UDF is pure; marking it nondeterministic stops the optimizer from duplicating it in pushed-down filters.
    return valence_stats_udf.asNondeterministic()(text)


def _assign_span_ids(tokens: Tokens, delimiters: str) -> np.ndarray:
    """Assign each token a span ID that increases after each trailing delimiter and at the start of each text."""
    is_span_end = tokens.each(
        pc.match_substring_regex(tokens.words, f"[{delimiters}]$")
    )
    return tokens.rows + np.cumsum(is_span_end) - is_span_end


def _find_phrases(
    words: Tokens, clause_ids: np.ndarray, phrases: dict[str, float]
) -> tuple[np.ndarray, np.ndarray]:
    """Match phrases, longest first. Return each match's valence at its first token and a mask of matched tokens."""
    vocabulary = sorted({word for phrase in phrases for word in phrase.split()})
    codes = words.positions_in(vocabulary)
    candidates = np.flatnonzero(codes >= 0)
    valence = np.zeros(len(codes))
    in_phrase = np.zeros(len(codes), bool)
    for phrase in sorted(phrases, key=lambda phrase: (-phrase.count(" "), phrase)):
        phrase_codes = np.searchsorted(vocabulary, phrase.split())
        starts = candidates[
            (codes[candidates] == phrase_codes[0])
            & (candidates + len(phrase_codes) <= len(codes))
        ]
        spans = starts[:, None] + np.arange(len(phrase_codes))
        is_match = (
            (codes[spans] == phrase_codes)
            & ~in_phrase[spans]
            & (clause_ids[spans] == clause_ids[starts, None])
        )
        spans = spans[is_match.all(axis=1)]
        valence[spans[:, 0]], in_phrase[spans] = phrases[phrase], True
    return valence, in_phrase


def _modifier_factors(
    opinion_indices: np.ndarray, multiplier: np.ndarray, clause_ids: np.ndarray
) -> np.ndarray:
    """Combine the negations and degree modifiers in each opinion word's lookback window, within the same clause."""
    factor = np.ones(len(opinion_indices))
    for distance, decay in enumerate(DISTANCE_WEIGHTS, start=1):
        prev_indices = np.maximum(opinion_indices - distance, 0)
        in_scope = (opinion_indices >= distance) & (
            clause_ids[prev_indices] == clause_ids[opinion_indices]
        )
        effect = np.where(in_scope, multiplier[prev_indices], 1.0)
        factor *= np.where(effect < 0, effect, 1 + (effect - 1) * decay)
    return factor


def _contrast_weights(
    opinion_indices: np.ndarray, is_contrast: np.ndarray, sentence_ids: np.ndarray
) -> np.ndarray:
    """Weight each opinion word by whether it precedes or follows the last contrastive conjunction in its sentence."""
    last_contrast = np.full(sentence_ids.max(initial=0) + 1, -1)
    np.maximum.at(last_contrast, sentence_ids[is_contrast], np.flatnonzero(is_contrast))
    contrast_pos = last_contrast[sentence_ids[opinion_indices]]
    return np.where(
        contrast_pos < 0,
        1.0,
        np.where(opinion_indices < contrast_pos, BEFORE_CONTRAST, AFTER_CONTRAST),
    )
