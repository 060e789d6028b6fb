import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shelfrank.llm import queries, sql
from shelfrank.llm.jaccard import (
    Similarity,
    drop_near_duplicates,
    join,
    near_duplicate_groups,
    similar_pairs,
)
from shelfrank.llm.jaccard.cells import assign_cells, build_set_profiles
from shelfrank.llm.jaccard.rtree import PackedRTree, build_count_vectors
from shelfrank.llm.jaccard.shingles import intersection_size, compute_shingle_sets
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    replace_random_words,
    reference_connected_components,
    random_words,
    create_texts_df,
    collect_sorted_tuples,
    with_conflicting_columns,
    words_of,
)


def build_shingles(text, width=5):
    words = [word.encode().lower() for word in words_of(text)]
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
        if words
    }


def brute_force_similar_pairs(texts, similarity):
    sets = [build_shingles(text, similarity.words) for text in texts]
    pairs = combinations(
        [doc_id for doc_id, shingles in enumerate(sets) if shingles], 2
    )
    return [
        (a, b)
        for a, b in pairs
        if 100 * len(sets[a] & sets[b]) >= similarity.percent * len(sets[a] | sets[b])
    ]


@pytest.fixture(scope="module")
def texts():
    """Edited copies above and below the similarity threshold, overlapping windows, and unrelated texts sharing a long header."""
    rng = random.Random(1)
    base = random_words(rng, 120)
    header = random_words(rng, 60)
    chain_words = random_words(rng, 400)
    word_lists = [
        replace_random_words(rng, base, rng.randint(0, 4))[: rng.randint(95, 130)]
        for _ in range(150)
    ]
    word_lists += [chain_words[start : start + 100] for start in range(0, 300, 9)]
    word_lists += [header + random_words(rng, rng.randint(0, 40)) for _ in range(80)]
    rng.shuffle(word_lists)
    return [" ".join(words) for words in word_lists]


def test_near_duplicates_query_matches_reference_sql(
    spark, corpus_folder, corpus_database
):
    expected = corpus_database.sql(sql.TEXT_NEAR_DUPLICATES_SQL).to_arrow_table()
    assert_same_rows(queries.text_near_duplicates(spark, corpus_folder), expected)


def test_tiling_cells_preserves_connected_components(
    spark, texts, monkeypatch, without_broadcasts
):
    monkeypatch.setattr(join, "CHUNK_SHINGLES", 12 * join.MIN_SET_WEIGHT)
    expected = reference_connected_components(
        range(len(texts)), brute_force_similar_pairs(texts, Similarity())
    )
    actual = near_duplicate_groups(create_texts_df(spark, enumerate(texts)))
    assert collect_sorted_tuples(actual) == [
        (doc_id, len(build_shingles(text)), expected[doc_id])
        for doc_id, text in enumerate(texts)
    ]
    assert 20 < len(set(expected.values())) < len(texts) - 100


def test_distinct_set_pairs_match_brute_force_at_custom_threshold(
    spark, texts, monkeypatch
):
    monkeypatch.setattr(join, "CHUNK_SHINGLES", 40 * join.MIN_SET_WEIGHT)
    similarity = Similarity(words=3, percent=70)
    pairs, membership = similar_pairs(
        create_texts_df(spark, enumerate(texts)), similarity
    )
    representatives = {doc_id: texts.index(text) for doc_id, text in enumerate(texts)}
    assert {
        row.doc_id: row.representative for row in membership.collect()
    } == representatives
    assert collect_sorted_tuples(pairs) == [
        (a, b)
        for a, b in brute_force_similar_pairs(texts, similarity)
        if (representatives[a], representatives[b]) == (a, b)
    ]


def test_pairs_exactly_at_threshold_are_not_pruned(spark):
    rng, texts = random.Random(4), []
    vocabulary = [f"stock{i}" for i in range(3000)]
    for pair_index in range(60):
        union = rng.sample(vocabulary, 5 * rng.randint(1, 80))
        offset = rng.randint(0, len(union) // 5)
        texts += [
            " ".join(union[offset:]),
            " ".join(union[: len(union) * 4 // 5 + offset - pair_index % 2]),
        ]
    similarity = Similarity(words=1)
    pairs, _ = similar_pairs(create_texts_df(spark, enumerate(texts)), similarity)
    assert (
        collect_sorted_tuples(pairs)
        == brute_force_similar_pairs(texts, similarity)
        == [(doc_id, doc_id + 1) for doc_id in range(0, 120, 4)]
    )


def test_rtree_prunes_candidates_without_false_negatives(texts):
    shingles, bounds = compute_shingle_sets(pa.array(texts), 5)
    sets = np.split(shingles, bounds[1:-1])
    similarity = Similarity()
    points = build_count_vectors(sets)
    tree, candidate_count = PackedRTree(points), 0
    for point, query_set in zip(points, sets):
        candidates = set(tree.search(point, np.ones(len(sets), bool), similarity))
        is_similar = [
            similarity.reached(
                intersection_size(query_set, other), len(query_set), len(other)
            )
            for other in sets
        ]
        assert candidates >= set(np.flatnonzero(is_similar))
        candidate_count += len(candidates)
    assert candidate_count < len(sets) ** 2 / 4


def test_header_shared_by_all_documents_produces_no_cells(spark):
    rng = random.Random(2)
    header = random_words(rng, 60)
    documents = create_texts_df(
        spark,
        [
            (doc_id, " ".join(header + replace_random_words(rng, header, 60)))
            for doc_id in range(200)
        ],
    )
    assert assign_cells(
        build_set_profiles(documents, Similarity()), Similarity()
    ).isEmpty()


def test_handles_edge_case_rows(spark):
    rng = random.Random(3)
    long_doc_words = random_words(rng, 60_000)
    nine_word_text = "a b c d e f g h i"
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \t\n"),
        (5, "Two Words"),
        (6, "two\nwords "),
        (7, "É"),
        (8, "é"),
    ]
    rows += [
        (9, nine_word_text),
        (10, nine_word_text[:-2]),
        (11, nine_word_text[:-4]),
        (12, " ".join(long_doc_words)),
        (13, " ".join(replace_random_words(rng, long_doc_words, 500))),
    ]
    rows += [(14, "twice"), (14, "twice"), (None, nine_word_text)]
    documents = with_conflicting_columns(create_texts_df(spark, rows))

    groups = collect_sorted_tuples(near_duplicate_groups(documents))
    assert [component for *_, component in groups] == [
        None,
        1,
        2,
        3,
        4,
        5,
        5,
        7,
        8,
        9,
        9,
        11,
        12,
        12,
        14,
        14,
    ]
    assert [size for _, size, _ in groups[:12]] == [5, 0, 0, 0, 0, 1, 1, 1, 1, 5, 4, 3]
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert [row[0] for row in collect_sorted_tuples(deduplicated)] == [
        None,
        1,
        2,
        3,
        4,
        5,
        7,
        8,
        9,
        11,
        12,
        14,
    ]


def test_handles_empty_table(spark):
    assert near_duplicate_groups(create_texts_df(spark, [])).collect() == []
