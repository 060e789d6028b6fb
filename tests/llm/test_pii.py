"""All names, addresses, numbers and keys in these tests are synthetic."""

import hashlib
import random
import re

import numpy as np

from shelfrank.llm import queries
from shelfrank.llm.pii import find_personal_data, redact, spans_by_document
from shelfrank.llm.pii.candidates import find_candidate_spans, text_key
from shelfrank.llm.pii.model import estimate_reliabilities
from shelfrank.runtime import create_local_table
from tests.llm.corpus import (
    sort_rows,
    uses_python_udf,
    create_texts_df,
    collect_sorted_tuples,
    with_conflicting_columns,
)


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 16 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_pii_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_personal_data_query_reports_all_validated_spans_and_ignores_plain_prose(
    spark, corpus_folder, corpus_database
):
    texts = dict(corpus_database.sql("SELECT doc_id, text FROM documents").fetchall())
    rows = queries.personal_data(spark, corpus_folder).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = reference_pii_spans(texts[row.doc_id])
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert row.base_sha256 == hashlib.sha256(
            serialized.encode()
        ).hexdigest() and row.spans.startswith(serialized)
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PII_RULES
        ]
        assert ("secret" in row.spans) == bool(
            re.search(r'(?i)token = "\w{40}"', texts[row.doc_id])
        )
        assert not row.spans or re.search("[0-9]", texts[row.doc_id])


def test_validated_spans_match_reference_regexes_on_fuzzed_text(spark):
    rng = random.Random(0)
    fragments = [
        *"@.-+ ()\n😀é",
        "a",
        "b.c",
        "x@y.z",
        "0",
        "12",
        "255.",
        "256.",
        "007.",
        "+44 20",
        "5555",
    ]
    fragments.append("4111 1111 1111 1111")
    texts = ["".join(rng.choices(fragments, k=80)) for _ in range(400)] + [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8.9",
    ]
    candidates = find_candidate_spans(create_texts_df(spark, enumerate(texts)))
    expected = [
        (doc_id, *span)
        for doc_id, text in enumerate(texts)
        for span in reference_pii_spans(text)
    ]
    assert collect_sorted_tuples(
        candidates.filter("check").select("doc_id", "kind", "start", "end")
    ) == sort_rows(expected)
    assert {span[1] for span in expected} == set(
        REFERENCE_PII_RULES
    ) and not uses_python_udf(candidates)


def test_voting_classifies_spans_without_validation_rules(spark):
    expected_redactions = {
        "Ask Dr. Zorblat Quenn today.": "Ask Dr. [NAME] today.",
        "We met Maria Examplova there.": "We met [NAME] there.",
        "Call me on (212) 555-0123 tonight.": "Call me on [LOCALPHONE] tonight.",
        "Their SSN is 219-09-9999.": "Their SSN is [SSN].",
        "They live at 12 Madeup Street now.": "They live at [ADDRESS] now.",
        'password: "abcd1234efgh5678ijkl9012"': 'password: "[SECRET]"',
        "Use +1 (212) 555-0123 or jo@example.com!": "Use [PHONE] or [EMAIL]!",
    }
    clean_texts = [
        "The General Public License.",
        "See commit 0123456789abcdef0123456789abcdef.",
        "Order 212-555-0123 left.",
    ]
    documents = create_texts_df(spark, enumerate([*expected_redactions, *clean_texts]))
    spans, _ = find_personal_data(documents)
    assert [text for _, text in collect_sorted_tuples(redact(documents, spans))] == [
        *expected_redactions.values(),
        *clean_texts,
    ]


def test_reliabilities_are_recovered_without_labels():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.95, 0.85, 0.75, 0.65, 0.9])
    labels = rng.choice([-1, 1], (50_000, 1))
    votes = (
        labels
        * np.where(rng.random((50_000, 5)) < true_reliabilities, 1, -1)
        * (rng.random((50_000, 5)) < 0.6)
    )
    assert (
        np.abs(
            estimate_reliabilities(*np.unique(votes, axis=0, return_counts=True))
            - true_reliabilities
        ).max()
        < 0.015
    )


def test_handles_edge_case_rows(spark):
    repetitive_lines = [
        "a" * 300_000,
        "7" * 300_000,
        "1 " * 100_000,
        "Aa " * 50_000,
        "@" + "b." * 50_000,
    ]
    long_text = "\n".join([*repetitive_lines, "10.0.0.1"])
    rows = [
        (None, "a@b.c"),
        (1, None),
        (2, ""),
        (3, "😀 a@b.c"),
        (3, "😀 a@b.c"),
        (3, "nothing"),
        (4, long_text),
    ]
    documents = with_conflicting_columns(create_texts_df(spark, rows))
    spans, _ = find_personal_data(documents)
    actual = spans_by_document(documents, spans).orderBy("doc_id", "text").collect()
    email = ("email", 2, 7, True)
    ip = ("ip", len(long_text) - 8, len(long_text), True)
    assert [row.spans for row in actual] == [
        [("email", 0, 5, True)],
        [],
        [],
        [],
        [email],
        [email],
        [ip],
    ]
    assert {row["a.b"] for row in actual} == {"mine"}
    redacted = redact(documents, spans)
    assert redacted.columns == documents.columns
    assert [row[1] for row in collect_sorted_tuples(redacted)[:5]] == [
        "[EMAIL]",
        None,
        "",
        "nothing",
        "😀 [EMAIL]",
    ]


def test_handles_empty_table(spark):
    documents = create_texts_df(spark, [])
    assert (
        spans_by_document(documents, find_personal_data(documents)[0]).collect() == []
    )


def test_redacting_nested_and_adjacent_spans_preserves_surrounding_text(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("aé😀\ufeff\ufffe\n", k=length))
        for length in (1, 2, 9, 40, 40, 200_000)
    ]
    spans, expected = [], []
    for doc_id, text in enumerate(texts):
        starts = sorted(rng.sample(range(len(text)), len(text) // 10 + 1))
        segments, max_end = [], 0
        for start in starts:
            end = min(start + rng.randint(1, 12), len(text))
            spans.append((doc_id, "email", start, end, True))
            segments += [text[max_end:start], "[EMAIL]"] if start >= max_end else []
            max_end = max(max_end, end)
        expected.append("".join([*segments, text[max_end:]]))

    documents = create_texts_df(spark, enumerate(texts))
    spans_df = create_local_table(
        spark,
        spans,
        "doc_id bigint, kind string, start bigint, end bigint, checked boolean",
    )
    keyed_spans_df = spans_df.join(
        documents.select("doc_id", text_key().alias("text_key")), "doc_id"
    )
    assert [
        text for _, text in collect_sorted_tuples(redact(documents, keyed_spans_df))
    ] == expected
