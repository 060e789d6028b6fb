"""Tests comparing text functions with pure Python references. All URLs and email addresses are synthetic."""

import math
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfrank.functions.text import clean_text, fingerprint, is_non_blank, word_count
from shelfrank.functions.tokens import (
    Tokens,
    cleaned_texts,
    tokenize_words,
    tokenize_terms,
    word_counts,
)
from shelfrank.operators.keywords import (
    corpus_keywords,
    product_keywords,
    extract_review_keywords,
)
from shelfrank.operators.product_text import build_product_documents
from shelfrank.operators.tfidf import BIGRAM_SETTINGS, fit_text_model
from tests.comparing import assert_same_rows
from tests.tables import create_df, create_reviews_df

FRAGMENTS = [*"aZ9@<> \n\r\t\x1f\x85 　​.!'-_İΣK\U0001f44d", "http", "WWW"]
BATCHES = st.lists(
    st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
    max_size=4,
)


def reference_clean_text(text: str) -> str:
    def strip_url_or_email(token: str) -> str:
        url_starts = [
            token.find(prefix) for prefix in ("http", "www") if prefix in token[:-1]
        ]
        remainder = token[: min(url_starts)] if url_starts else token
        return "" if "@" in remainder[1:-1] else remainder

    stripped_text = re.sub(
        r"\S+", lambda match: strip_url_or_email(match.group()), text.lower()
    )
    cleaned_lines = []
    for line in stripped_text.split("\n"):
        *parts, tail = line.split(">")
        cleaned_lines.append("".join(part.partition("<")[0] for part in parts) + tail)
    allowed = set("abcdefghijklmnopqrstuvwxyz0123456789.!?,'-")
    return " ".join(
        "".join(
            char
            for char in " ".join(cleaned_lines)
            if char in allowed or char.isspace()
        ).split()
    )


def decode_tokens(tokens: Tokens) -> list[tuple[int, str]]:
    return list(zip(tokens.rows.tolist(), tokens.words.take(tokens.codes).to_pylist()))


@settings(max_examples=500, deadline=None, database=None)
@given(BATCHES)
def test_text_cleaning_matches_reference(texts):
    batch = pa.array(["sliced off", *texts])[1:]
    expected = [reference_clean_text(text or "") for text in texts]
    words = [(row, word) for row, text in enumerate(expected) for word in text.split()]
    assert cleaned_texts(batch).to_pylist() == expected
    assert decode_tokens(tokenize_words(batch)) == words


@settings(max_examples=500, deadline=None, database=None)
@given(BATCHES)
def test_tokenize_terms_matches_regex_reference(texts):
    terms = [
        (row, term)
        for row, text in enumerate(texts)
        for term in re.findall(r"\w\w+", (text or "").lower())
    ]
    actual = tokenize_terms(
        pa.array(["sliced off", *texts])[1:], ignored=["http"], min_length=2
    )
    assert decode_tokens(actual) == [
        (row, term) for row, term in terms if term != "http"
    ]


@settings(max_examples=500, deadline=None, database=None)
@given(BATCHES)
def test_word_counts_match_str_split(texts):
    expected = [None if text is None else len(text.split()) for text in texts]
    assert word_counts(pa.array(["sliced off", *texts])[1:]).to_pylist() == expected


def test_clean_text_avoids_catastrophic_backtracking(spark):
    texts = ["<" * 500_000 + " ok", "x" * 500_000 + " end", None]
    cleaned = (
        create_reviews_df(spark, texts)
        .orderBy("row_no")
        .select(clean_text("review_text"))
    )
    assert [row[0] for row in cleaned.collect()] == ["ok", texts[1], ""]


def test_text_functions_handle_whitespace_consistently(spark):
    chars = [chr(code) for code in [*range(0x3100), 0xFEFF]]
    text = F.col("review_text")
    wrapped_text = F.concat(F.lit("a"), text, F.lit("b"))
    actual = create_reviews_df(spark, chars).select(
        text, is_non_blank(text), word_count(wrapped_text), clean_text(wrapped_text)
    )
    for char, non_blank, num_words, cleaned in actual.collect():
        assert (not non_blank, num_words == 2, cleaned == "a b") == (
            char.isspace(),
        ) * 3, hex(ord(char))


def test_fingerprints_differ_for_inputs_with_same_concatenation(spark):
    pairs = [
        ("a:b", "c"),
        ("a", "b:c"),
        ("a", ""),
        ("a", None),
        (None, "a"),
        ("", "a"),
        (None, None),
        ("", ""),
    ]
    digests = spark.createDataFrame(pairs, "a string, b string").select(
        fingerprint("a", "b")
    )
    assert digests.distinct().count() == len(pairs)


def test_keyword_ties_are_broken_by_first_occurrence(spark):
    ranked = extract_review_keywords(
        create_reviews_df(spark, ["zebra the apple, mango of mango apple"]), count=3
    )
    assert ranked.orderBy("rank").select("word", "freq").collect() == [
        ("mango", 2),
        ("zebra", 1),
        ("apple,", 1),
    ]


def test_keywords_do_not_depend_on_batches_or_row_order(
    awkward, awkward_data, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    repartitioned_df = awkward_data.reviews.repartition(5)
    assert_same_rows(product_keywords(repartitioned_df), awkward["product_keywords"])
    assert_same_rows(corpus_keywords(repartitioned_df), awkward["corpus_keywords"])


def test_segments_concatenate_to_full_document(awkward, awkward_data):
    segments = (
        build_product_documents(awkward_data.reviews, segment_pieces=7)
        .orderBy("asin", "segment")
        .toPandas()
    )
    documents = awkward["product_text"].to_pandas().sort_values(["asin", "segment"])
    assert segments.num_pieces.max() == 7
    actual, expected = (
        pdf.groupby("asin").combined_text.agg(" ".join) for pdf in (segments, documents)
    )
    assert actual.equals(expected)


def test_terms_are_lowercased_with_full_unicode_case_mapping(spark):
    texts = ["ΟΔΟΣ οδος ΣΟΦΙΑ", "İSTANBUL istanbul STRAẞE", "the A_b x"]
    model = fit_text_model(
        create_reviews_df(spark, texts), create_df(spark, "stop_words", [("the",)])
    )
    expected = Counter(
        term
        for text in texts
        for term in re.findall(r"\w\w+", text.lower())
        if term != "the"
    )
    assert dict(model.vocabulary.select("term", "total_count").collect()) == expected


@pytest.mark.parametrize(("other_text", "size"), [(" ", 0), ("?", 10)])
def test_vocabulary_size_is_capped_by_non_blank_document_count(spark, other_text, size):
    texts = [" ".join(f"word{i}" for i in range(30)), other_text]
    model = fit_text_model(
        create_reviews_df(spark, texts), create_df(spark, "stop_words", [])
    )
    assert (model.size, model.weights().count()) == (size, size)


def test_idf_excludes_whitespace_only_documents(spark):
    chars = [chr(code) for code in range(0x3100)]
    model = fit_text_model(
        create_reviews_df(spark, [*chars, "word"]), create_df(spark, "stop_words", [])
    )
    num_documents = sum(not char.isspace() for char in chars) + 1
    assert list(model.idf) == pytest.approx(
        [math.log((1 + num_documents) / 2) + 1], abs=1e-12
    )


def test_bigrams_skip_stop_words_but_never_span_texts(spark):
    rows = [
        {"row_no": n, "asin": str(n), "review_text": "red the a tent", "summary": "dry"}
        for n in (1, 2)
    ]
    model = fit_text_model(
        create_df(spark, "reviews", rows),
        create_df(spark, "stop_words", [("the",)]),
        BIGRAM_SETTINGS,
    )
    assert {row.term for row in model.vocabulary.collect()} == {
        "red",
        "tent",
        "dry",
        "red tent",
    }
