"""Top keywords by frequency per review, per product or for the whole corpus. Ties are broken by first occurrence."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.arrays import positions_within_runs
from shelfrank.functions.tokens import tokenize_words
from shelfrank.operators.ordering import top_k
from shelfrank.operators.skew import estimate_salt_buckets
from shelfrank.runtime import shuffle_partitions, spread

NUM_KEYWORDS = 10
MIN_KEYWORD_LENGTH = 3
# Words excluded from keywords. Shorter stop words are already filtered out by MIN_KEYWORD_LENGTH.
STOP_WORDS = """
    the and but for with from was are were been have has had does did will would could should may might can
    this that these those you she they your his her its our their what which who when where why how all each
    every both few more most other some such nor not only own same than too very just don now
""".split()

# A word's count in a subset of a product's reviews, with the review and token position of its first occurrence.
PARTIAL_COUNTS_SCHEMA = (
    "asin string, row_no bigint, rank int, word string, freq bigint, place bigint"
)


def extract_review_keywords(reviews: DataFrame, count: int = NUM_KEYWORDS) -> DataFrame:
    """Return the top keywords of each review. Ranking is partition-local and needs no shuffle."""

    def rank_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _rank_keywords_by_group(
                batch, np.arange(len(batch)), count
            ).drop_columns("place")

    texts = spread(reviews, "row_no").select("row_no", "review_text")
    return texts.mapInArrow(
        rank_batches, "row_no bigint, rank int, word string, freq bigint"
    )


def product_keywords(reviews: DataFrame, count: int = NUM_KEYWORDS) -> DataFrame:
    """Return the top keywords across all reviews of each product.

    Texts are smaller than their (product, word) counts, so the texts are shuffled, with hot products salted. A
    product contained in a single batch is truncated to its top words there; only the others emit all partial counts.
    """

    def rank_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            product_ids = batch["asin"].dictionary_encode().indices.to_numpy()
            salted_ids = product_ids[batch["pieces"].to_numpy() > 1]
            incomplete_ids = np.append(salted_ids, product_ids[[0, -1]])
            yield _rank_keywords_by_group(
                batch.drop_columns("pieces"),
                product_ids,
                count,
                keep_all_of=incomplete_ids,
            )

    with_asin = reviews.filter(F.col("asin").isNotNull())
    texts = with_asin.select(
        "asin",
        "row_no",
        "review_text",
        estimate_salt_buckets(with_asin, ["asin"]).alias("pieces"),
    )
    salt = F.pmod(F.xxhash64("row_no"), "pieces")
    by_product = texts.repartition(
        shuffle_partitions(reviews.sparkSession), "asin", salt
    )
    partial_counts = by_product.sortWithinPartitions("asin", "row_no").mapInArrow(
        rank_batches, PARTIAL_COUNTS_SCHEMA
    )
    ranked = top_k(
        _merge_partial_counts(partial_counts),
        ["asin"],
        [F.desc("freq"), "row_no", "place"],
        count,
    )
    return ranked.select("asin", "rank", "word", "freq")


def corpus_keywords(reviews: DataFrame, count: int = NUM_KEYWORDS) -> DataFrame:
    """Return the top keywords across all reviews. Each batch is pre-aggregated to one count per distinct word."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _rank_keywords_by_group(
                batch.sort_by("row_no"),
                np.zeros(len(batch), int),
                count,
                keep_all_of=[0],
            )

    texts = spread(reviews, "row_no").select(
        F.lit("").alias("asin"), "row_no", "review_text"
    )
    totals = _merge_partial_counts(texts.mapInArrow(count_words, PARTIAL_COUNTS_SCHEMA))
    sort_key = F.struct(-F.col("freq"), "row_no", "place", "word", "freq").alias(
        "standing"
    )
    top_words = totals.select(sort_key).orderBy("standing").limit(count)
    ranked = top_words.select(F.posexplode(F.sort_array(F.collect_list("standing"))))
    return ranked.select((F.col("pos") + 1).alias("rank"), "col.word", "col.freq")


def _merge_partial_counts(partial_counts: DataFrame) -> DataFrame:
    """Sum `freq` per `asin` and `word`, keeping the `row_no` and `place` of the first occurrence."""
    return partial_counts.groupBy("asin", "word").agg(
        F.sum("freq").alias("freq"),
        F.min("row_no").alias("row_no"),
        F.min_by("place", "row_no").alias("place"),
    )


def _rank_keywords_by_group(
    batch: pa.RecordBatch,
    group_ids: np.ndarray,
    count: int,
    keep_all_of: Sequence[int] = (),
) -> pa.RecordBatch:
    """Return the top `count` keywords per group, with the columns of the review in which each first occurs."""
    tokens = tokenize_words(batch["review_text"], STOP_WORDS, MIN_KEYWORD_LENGTH)
    token_groups = group_ids.astype(np.int64).take(tokens.rows)
    # Dictionary codes are assigned in order of first occurrence.
    pair_codes = (
        pa.array(token_groups * len(tokens.words) + tokens.codes)
        .dictionary_encode()
        .indices.to_numpy()
    )
    positions = np.flatnonzero(np.diff(np.maximum.accumulate(pair_codes), prepend=-1))
    freq = np.bincount(pair_codes)

    order = np.lexsort((-freq, token_groups[positions]))
    positions, freq = positions[order], freq[order]
    ranks = positions_within_runs(token_groups[positions]).astype(np.int32) + 1
    selected = np.flatnonzero(
        (ranks <= count) | np.isin(token_groups[positions], keep_all_of)
    )
    positions = positions[selected]

    reviews = batch.drop_columns("review_text").take(tokens.rows[positions])
    keyword_columns = {
        "rank": ranks[selected],
        "word": tokens.words.take(tokens.codes[positions]),
        "freq": freq[selected],
        "place": positions,
    }
    return pa.record_batch(
        dict(zip(reviews.column_names, reviews.columns)) | keyword_columns
    )
