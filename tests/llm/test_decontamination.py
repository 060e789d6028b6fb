import random
import re
from itertools import combinations

from shelfrank.llm import queries
from shelfrank.llm.decontamination import (
    SEED_MASKS,
    MATCHES,
    WINDOW,
    find_benchmark_overlaps,
    contamination_report,
    drop_contaminated,
)
from tests.llm.corpus import (
    replace_random_words,
    random_words,
    create_texts_df,
    collect_sorted_tuples,
    with_conflicting_columns,
)


def overlaps(document, item):
    for shift in range(-len(item), len(document)):
        word_matches = [
            0 <= position < len(document) and document[position] == word
            for position, word in enumerate(item, shift)
        ]
        if any(
            sum(word_matches[start : start + WINDOW]) >= MATCHES
            for start in range(len(item))
        ):
            return True
    return False


def test_seed_masks_cover_all_allowed_substitution_patterns():
    placements = [
        {start + offset for offset, bit in enumerate(mask) if bit == "1"}
        for mask in SEED_MASKS
        for start in range(WINDOW - len(mask) + 1)
    ]
    for substituted in combinations(range(WINDOW), WINDOW - MATCHES):
        assert any(placement.isdisjoint(substituted) for placement in placements)


def test_overlaps_match_brute_force_alignment(spark, without_broadcasts):
    rng = random.Random(0)
    items = [random_words(rng, rng.randint(20, 40)) for _ in range(4)]
    passages = [
        replace_random_words(rng, rng.choice(items), rng.randint(0, 14))[
            rng.randint(0, 10) :
        ]
        for _ in range(120)
    ]
    documents = [
        random_words(rng, rng.randint(0, 9))
        + words
        + random_words(rng, rng.randint(0, 9))
        for words in passages
    ]
    expected = {
        (doc_id, item_id)
        for doc_id, words in enumerate(documents)
        for item_id, item in enumerate(items)
        if overlaps(words, item)
    }

    actual = find_benchmark_overlaps(
        create_texts_df(spark, enumerate(map(" ".join, documents))),
        create_texts_df(spark, enumerate(map(" ".join, items)), "item_id"),
    )
    assert {(row.doc_id, row.item_id) for row in actual.collect()} == expected
    assert 30 < len(expected) < 110


def test_query_flags_documents_containing_benchmark_items(
    spark, corpus_folder, corpus_database
):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [
        normalize(text)
        for (text,) in corpus_database.sql("SELECT text FROM benchmark").fetchall()
    ]
    documents = corpus_database.sql("SELECT doc_id, text FROM documents").fetchall()
    expected = {
        doc_id: any(map(normalize(text).__contains__, items))
        for doc_id, text in documents
    }
    report = queries.benchmark_contamination(spark, corpus_folder)
    assert {row.doc_id: row.contaminated for row in report.collect()} == expected
    assert any(expected.values())


def test_short_items_require_full_match(spark):
    items = {
        length: [f"item{length}word{position}" for position in range(length)]
        for length in range(1, MATCHES + 1)
    }
    documents, expected = [], []
    for length, words in items.items():
        expected += [(len(documents), length, 0, length - 1, length, length)]
        expected += [(len(documents) + 1, length, 2, length + 1, length, length)]
        documents += [
            words,
            ["some", "start", *words, "end"],
            [*words[:-1], "other"],
            words[:-1],
            words[1:][-1:],
        ]

    actual = find_benchmark_overlaps(
        create_texts_df(spark, enumerate(map(" ".join, documents))),
        create_texts_df(
            spark,
            [(length, " ".join(words)) for length, words in items.items()],
            "item_id",
        ),
    )
    assert collect_sorted_tuples(actual) == expected


def test_handles_edge_case_rows(spark):
    rng = random.Random(1)
    item = random_words(rng, 20)
    short = random_words(rng, 9)
    tiny = random_words(rng, 4)
    items = [(None, " ".join(item))] * 2 + [
        (2, " ".join(short)),
        (3, " ".join(tiny)),
        (4, None),
        (5, ""),
    ]
    benchmark = with_conflicting_columns(create_texts_df(spark, items, "item_id"))
    rows = [
        (1, None),
        (2, ""),
        (3, " ".join(random_words(rng, 200_000) + item)),
        (4, "“" + "!!\xa0".join(item).upper() + "”"),
        (5, " ".join(short)),
        (5, " ".join(short)),
        (6, " ".join(short[:-1] + tiny)),
        (7, " ".join(short[:-1] + tiny[:-1])),
        (None, " ".join(item)),
    ]
    documents = with_conflicting_columns(create_texts_df(spark, rows))

    expected = [
        (3, None, 200_000, 200_019, 20, 20),
        (4, None, 0, 19, 20, 20),
        (5, 2, 0, 8, 9, 9),
        (6, 3, 8, 11, 4, 4),
    ]
    assert (
        collect_sorted_tuples(find_benchmark_overlaps(documents, benchmark)) == expected
    )
    assert [
        row[2]
        for row in collect_sorted_tuples(contamination_report(documents, benchmark))
    ] == [0, 0, 0, 1, 1, 1, 1, 1, 0]
    decontaminated = drop_contaminated(documents, benchmark)
    assert decontaminated.columns == documents.columns and [
        row[0] for row in collect_sorted_tuples(decontaminated)
    ] == [None, 1, 2, 7]


def test_handles_empty_input(spark):
    text = " ".join(random_words(random.Random(2), 30))
    assert (
        contamination_report(
            create_texts_df(spark, []), create_texts_df(spark, [(1, text)], "item_id")
        ).collect()
        == []
    )
    report = contamination_report(
        create_texts_df(spark, [(1, text)]), create_texts_df(spark, [], "item_id")
    )
    assert collect_sorted_tuples(report) == [(1, False, 0, 0)]
