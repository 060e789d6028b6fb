"""Lexicon-based sentiment statistics and word list matching."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.tokens import Tokens, tokenize_words
from shelfrank.runtime import collect_bounded

# Built-in positive and negative word lists. Each word counts at most once per text.
POSITIVE_WORDS = """
    good great excellent amazing love best perfect awesome fantastic wonderful outstanding superb brilliant
    impressive incredible spectacular delightful fabulous exceptional remarkable quality recommend satisfied
    happy beautiful nice pleasant enjoyable comfortable reliable sturdy durable efficient effective helpful
    useful powerful fast quick easy simple convenient affordable
""".split()
NEGATIVE_WORDS = """
    bad poor worst terrible hate awful disappointing useless broken defective horrible pathetic waste garbage
    junk cheap failed returned refund complaint avoid never disgusting unacceptable frustrating annoying
    difficult hard complicated confusing slow expensive overpriced uncomfortable unreliable flimsy weak
    fragile
""".split()

# Lexicon size is bounded by the language's vocabulary and does not grow with the number of reviews.
MAX_LEXICON_WORDS = 1_000_000

WORD_HITS_SCHEMA = "positive_words_count int, negative_words_count int"
LEXICON_STATS_SCHEMA = (
    "is_empty boolean, polarity_sum double, polarity_words int, subjectivity_sum double, "
    "subjectivity_words int, valence_sum double, positive_mass double, negative_mass double, "
    f"neutral_words int, modified_sum double, modified_words int, {WORD_HITS_SCHEMA}"
)


@dataclass(frozen=True)
class Lexicon:
    """Per-word score arrays. Missing scores are NaN, and index -1 is a NaN sentinel for out-of-vocabulary words."""

    words: pa.Array
    polarity: np.ndarray
    subjectivity: np.ndarray
    valence: np.ndarray
    multiplier: np.ndarray


def load_lexicon(lexicon_df: DataFrame) -> Lexicon:
    """Collect a sentiment lexicon to the driver so that it can be shipped to executors with the UDFs."""
    table = collect_bounded(lexicon_df, MAX_LEXICON_WORDS, "the sentiment lexicon")
    score_cols = ("polarity", "subjectivity", "valence", "multiplier")
    return Lexicon(
        table["word"].combine_chunks(),
        *[np.append(table[name], np.nan) for name in score_cols],
    )


def count_word_list_hits(text: Column | str, strip_punctuation: bool = False) -> Column:
    """Return a struct of distinct positive and negative word counts. By default, "good!" does not match "good"."""

    @F.arrow_udf(WORD_HITS_SCHEMA)
    def word_hits_udf(texts: pa.Array) -> pa.Array:
        tokens = tokenize_words(texts)
        counts = _count_distinct_hits(
            tokens.without_punctuation() if strip_punctuation else tokens, len(texts)
        )
        return pa.StructArray.from_arrays(list(counts.values()), list(counts))

    return word_hits_udf(text)


def compute_lexicon_stats(text: Column | str, lexicon: Lexicon) -> Column:
    """Return a struct of the sums and counts needed for all lexicon scores, computed in one pass over the text."""

    @F.arrow_udf(LEXICON_STATS_SCHEMA)
    def lexicon_stats_udf(texts: pa.Array) -> pa.Array:
        tokens = tokenize_words(texts)
        fields = {
            "is_empty": tokens.per_text(len(texts)) == 0,
            **_sum_lexicon_scores(
                tokens.without_punctuation().non_empty(), lexicon, len(texts)
            ),
            **_count_distinct_hits(tokens, len(texts)),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    # The UDF is pure; marking it nondeterministic stops the optimizer from duplicating it in pushed-down filters.
    return lexicon_stats_udf.asNondeterministic()(text)


def _count_distinct_hits(tokens: Tokens, num_texts: int) -> dict[str, np.ndarray]:
    word_ids = tokens.positions_in(POSITIVE_WORDS + NEGATIVE_WORDS)
    hit_positions = np.flatnonzero(word_ids >= 0)
    has_word = np.zeros((num_texts, len(POSITIVE_WORDS) + len(NEGATIVE_WORDS)), bool)
    has_word[tokens.rows[hit_positions], word_ids[hit_positions]] = True
    return {
        "positive_words_count": has_word[:, : len(POSITIVE_WORDS)].sum(
            axis=1, dtype=np.int32
        ),
        "negative_words_count": has_word[:, len(POSITIVE_WORDS) :].sum(
            axis=1, dtype=np.int32
        ),
    }


def _sum_lexicon_scores(
    tokens: Tokens, lexicon: Lexicon, num_texts: int
) -> dict[str, np.ndarray]:
    all_word_ids = tokens.positions_in(lexicon.words)
    hit_positions = np.flatnonzero(all_word_ids >= 0)
    rows = tokens.rows[hit_positions].astype(int)
    word_ids = all_word_ids[hit_positions].astype(int)

    def sum_per_text(word_scores: np.ndarray) -> np.ndarray:
        return np.bincount(
            rows, np.nan_to_num(word_scores)[word_ids], num_texts
        ).astype(np.float64)

    def count_per_text(word_mask: np.ndarray) -> np.ndarray:
        return sum_per_text(word_mask).astype(np.int32)

    is_opinion = ~np.isnan(lexicon.polarity)
    # Modifiers are lexicon entries too, so only the previous match needs to be checked.
    is_adjacent = (np.diff(hit_positions, prepend=-2) == 1) & (
        np.diff(rows, prepend=-1) == 0
    )
    prev_multiplier = lexicon.multiplier[
        np.where(is_adjacent, np.roll(word_ids, 1), -1)
    ]
    modified_indices = np.flatnonzero(is_opinion[word_ids] & ~np.isnan(prev_multiplier))
    factor = prev_multiplier[modified_indices] * np.nan_to_num(
        prev_multiplier[modified_indices - 1], nan=1
    )
    polarity = np.nan_to_num(lexicon.polarity)[word_ids]
    polarity[modified_indices] *= factor

    valence = np.nan_to_num(lexicon.valence)
    return {
        "polarity_sum": sum_per_text(lexicon.polarity),
        "polarity_words": count_per_text(is_opinion),
        "subjectivity_sum": sum_per_text(lexicon.subjectivity),
        "subjectivity_words": count_per_text(~np.isnan(lexicon.subjectivity)),
        "valence_sum": sum_per_text(valence),
        "positive_mass": sum_per_text((valence > 0) * (valence + 1)),
        "negative_mass": sum_per_text((valence < 0) * (1 - valence)),
        "neutral_words": tokens.per_text(num_texts) - count_per_text(valence != 0),
        "modified_sum": np.bincount(rows, np.clip(polarity, -1, 1), num_texts).astype(
            np.float64
        ),
        "modified_words": np.bincount(
            rows[modified_indices], minlength=num_texts
        ).astype(np.int32),
    }
