"""The text model: L2-normalized TF-IDF weights per product over a capped vocabulary.

The texts are scanned twice and never shuffled. The first pass computes corpus-wide term counts to select the
vocabulary; the second counts only those terms per product. A single pass would shuffle every (product, term) pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.arrays import from_matrix, iter_row_chunks, to_list_array
from shelfrank.functions.numbers import double_array
from shelfrank.functions.tokens import Tokens, tokenize_terms
from shelfrank.operators.cleaning import TEXT_COLUMNS
from shelfrank.operators.grouping import aggregate_batches
from shelfrank.runtime import collect_bounded, create_local_table, materialize, spread

MAX_STOP_WORDS = 100_000
MIN_TERM_LENGTH = 2
# Sentinel term added to every product, so the document frequency aggregation also yields the product count.
ANY_TERM = -1

VOCABULARY_SCHEMA = (
    "term_no int, term string, total_count bigint, doc_freq bigint, idf double"
)
TERM_COUNTS_SCHEMA = "asin string, term_nos array<int>, term_counts array<bigint>"

Tokenizer = Callable[[pa.Array], Tokens]


@dataclass(frozen=True)
class TextSettings:
    """Vocabulary settings. The size is capped at `max_terms` and at `terms_per_product` times the product count."""

    max_terms: int = 100
    terms_per_product: int = 5
    word_pairs: bool = False


UNIGRAM_SETTINGS = TextSettings()
BIGRAM_SETTINGS = TextSettings(max_terms=1000, terms_per_product=1000, word_pairs=True)


@dataclass(frozen=True)
class TextModel:
    """A fitted TF-IDF model: `vocabulary`, `idf` indexed by `term_no`, and one `counts` row per product with text."""

    vocabulary: DataFrame
    idf: np.ndarray
    counts: DataFrame

    @property
    def size(self) -> int:
        """The number of terms in the vocabulary."""
        return len(self.idf)

    def weights(self) -> DataFrame:
        """Return TF-IDF weights with one row per product and vocabulary term that occurs in its texts."""
        idf = double_array(self.idf)
        raw_weights = F.zip_with(
            "term_nos",
            "term_counts",
            lambda term_no, count: count * F.get(idf, term_no),
        )
        norm = F.sqrt(
            F.aggregate(
                F.array_compact(raw_weights), F.lit(0.0), lambda acc, x: acc + x * x
            )
        )
        return (
            self.counts.withColumn("norm", norm)
            .select(
                "asin",
                "norm",
                F.inline(F.arrays_zip("term_nos", "term_counts")).alias(
                    "term_no", "term_count"
                ),
            )
            .join(F.broadcast(self.vocabulary), "term_no")
            .select(
                "asin",
                "term",
                "term_count",
                (F.col("term_count") * F.col("idf") / F.col("norm")).alias("weight"),
            )
        )

    def vectors(self) -> DataFrame:
        """Return a dense TF-IDF `vector` for each product that has at least one vocabulary term."""
        idf = self.idf

        @F.arrow_udf("array<double>")
        def to_unit_vector(term_nos: pa.Array, term_counts: pa.Array) -> pa.Array:
            rows = pc.list_parent_indices(term_nos).to_numpy()
            columns = term_nos.flatten().to_numpy()
            in_vocab = columns < len(idf)
            tfidf = np.zeros((len(term_nos), len(idf)))
            tfidf[rows[in_vocab], columns[in_vocab]] = (
                term_counts.flatten().to_numpy()[in_vocab] * idf[columns[in_vocab]]
            )
            return from_matrix(tfidf / np.linalg.norm(tfidf, axis=1, keepdims=True))

        non_empty_df = self.counts.filter(F.array_min("term_nos") < self.size)
        return non_empty_df.select(
            "asin", to_unit_vector("term_nos", "term_counts").alias("vector")
        )


def fit_text_model(
    reviews: DataFrame, stop_words: DataFrame, settings: TextSettings = UNIGRAM_SETTINGS
) -> TextModel:
    """Fit TF-IDF on all review bodies and summaries. The model is empty if fewer than two products have text."""
    stop_word_list = collect_bounded(stop_words, MAX_STOP_WORDS, "the stop word list")[
        "word"
    ].to_pylist()

    def tokenize(batch: pa.Array) -> Tokens:
        unigrams = tokenize_terms(batch, stop_word_list, MIN_TERM_LENGTH)
        return unigrams.with_pairs() if settings.word_pairs else unigrams

    texts_df = (
        spread(reviews, "row_no")
        .filter(F.col("asin").isNotNull())
        .select("asin", *TEXT_COLUMNS)
    )
    term_totals = _most_frequent_terms(texts_df, tokenize, settings.max_terms)
    counts_df = materialize(
        _count_terms_per_product(texts_df, tokenize, list(term_totals))
    )

    product_terms_df = counts_df.select(
        F.explode(F.array_append("term_nos", ANY_TERM)).alias("term_no")
    )
    doc_freq = dict(product_terms_df.groupBy("term_no").count().collect())
    num_products = doc_freq.get(ANY_TERM, 0)
    vocab = (
        list(term_totals)[: settings.terms_per_product * num_products]
        if num_products >= 2
        else []
    )
    idf = (
        np.log(
            [
                (1 + num_products) / (1 + doc_freq[term_no])
                for term_no in range(len(vocab))
            ]
        )
        + 1
    )
    rows = [
        (term_no, term, term_totals[term], doc_freq[term_no], idf[term_no])
        for term_no, term in enumerate(vocab)
    ]
    return TextModel(
        create_local_table(reviews.sparkSession, rows, VOCABULARY_SCHEMA),
        idf,
        counts_df,
    )


def _most_frequent_terms(
    texts_df: DataFrame, tokenize: Tokenizer, limit: int
) -> dict[str, int]:
    """Return the total counts of the `limit` most frequent terms, in descending order."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = tokenize(_extract_non_blank_texts(batch)["text"])
            yield pa.record_batch(
                {"term": tokens.words, "count": np.bincount(tokens.codes)}
            )

    partial_counts_df = texts_df.mapInArrow(count_terms, "term string, count bigint")
    totals_df = partial_counts_df.groupBy("term").agg(F.sum("count").alias("total"))
    return dict(totals_df.orderBy(F.desc("total"), "term").limit(limit).collect())


def _count_terms_per_product(
    texts_df: DataFrame, tokenize: Tokenizer, vocab: list[str]
) -> DataFrame:
    """Return sparse term counts per `asin`: the `vocab` indices of its terms and the count of each."""
    stride = len(vocab) + 1

    def build_counts_batch(
        asins: pa.Array, flat_indices: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        product_indices, term_nos = np.divmod(flat_indices, stride)
        list_arrays = [
            to_list_array(product_indices, values, len(asins))
            for values in (term_nos.astype(np.int32), counts)
        ]
        return pa.record_batch(
            [asins, *list_arrays], ["asin", "term_nos", "term_counts"]
        )

    def count_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
        non_blank = _extract_non_blank_texts(batch)
        products = non_blank["asin"].dictionary_encode()
        tokens = tokenize(non_blank["text"])
        term_nos = tokens.positions_in(vocab)
        in_vocab = np.flatnonzero(term_nos >= 0)
        product_indices = products.indices.to_numpy().astype(np.int64)[
            tokens.rows[in_vocab]
        ]
        return build_counts_batch(
            products.dictionary,
            *np.unique(
                product_indices * stride + term_nos[in_vocab], return_counts=True
            ),
        )

    def merge_counts(batch: pa.RecordBatch) -> pa.RecordBatch:
        products = batch["asin"].dictionary_encode()
        product_indices = products.indices.to_numpy().astype(np.int64)
        merged_batches = []
        for chunk in iter_row_chunks(len(products.dictionary), 4 * stride):
            row_indices = np.flatnonzero(
                (product_indices >= chunk.start) & (product_indices < chunk.stop)
            )
            rows = batch.take(row_indices)
            local_indices = (product_indices[row_indices] - chunk.start)[
                pc.list_parent_indices(rows["term_nos"]).to_numpy()
            ]
            totals = np.bincount(
                local_indices * stride + rows["term_nos"].flatten(),
                rows["term_counts"].flatten(),
            )
            flat_indices = np.flatnonzero(totals)
            merged_batches.append(
                build_counts_batch(
                    products.dictionary[chunk],
                    flat_indices,
                    totals[flat_indices].astype(np.int64),
                )
            )
        return pa.concat_batches(merged_batches) if merged_batches else batch

    return aggregate_batches(
        texts_df, ["asin"], count_terms, merge_counts, TERM_COUNTS_SCHEMA
    )


def _extract_non_blank_texts(reviews: pa.RecordBatch) -> pa.RecordBatch:
    """Return one (`asin`, `text`) row for each non-blank review body and summary."""
    texts = pa.concat_arrays([reviews[name] for name in TEXT_COLUMNS])
    asins = pa.concat_arrays([reviews["asin"]] * len(TEXT_COLUMNS))
    is_non_blank = pc.and_not(pc.not_equal(texts, ""), pc.utf8_is_space(texts))
    return pa.record_batch({"asin": asins, "text": texts}).filter(is_non_blank)
