import random
from collections import Counter
from itertools import combinations, pairwise

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfrank.llm.components import EDGES_SCHEMA, connected_components
from shelfrank.llm.tiles import assign_tiles
from shelfrank.llm.words import (
    WHITESPACE_TRANSLATION,
    concat_utf8,
    split_words,
    iter_text_slices,
)
from shelfrank.runtime import create_local_table
from tests.llm.corpus import reference_connected_components, words_of


@given(
    st.lists(
        st.none()
        | st.text("aAb\0é \n\x0b\xa0", max_size=60)
        | st.text("ab", max_size=30),
        min_size=1,
    )
)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = split_words(
        *concat_utf8(pa.array(texts, pa.string())), WHITESPACE_TRANSLATION
    )
    expected_words = [
        word.replace("A", "a") for text in texts for word in words_of(text)
    ]
    assert [end - start for start, end in pairwise(words.bounds)] == [
        len(words_of(text)) for text in texts
    ]
    assert (
        len(set(expected_words))
        == len(set(words.hashes))
        == len(set(zip(expected_words, words.hashes)))
    )


def test_slices_cover_every_text_once():
    texts = pa.array([None, "a" * 50, "", "b" * 5, "c" * 5, None])
    assert [
        text
        for row_slice in iter_text_slices(texts, 8)
        for text in texts[row_slice].to_pylist()
    ] == texts.to_pylist()
    assert list(iter_text_slices(texts[:0])) == []


def test_connected_components_handles_shuffled_path_star_and_duplicate_edges(spark):
    path = random.Random(0).sample(range(-20, 40), 60)
    edges = [
        *map(sorted, pairwise(path)),
        *([leaf, 500] for leaf in range(100, 300)),
        [600, 601],
        [600, 601],
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = dict(
        connected_components(create_local_table(spark, edges, EDGES_SCHEMA)).collect()
    )
    assert actual == {node: root for node, root in expected.items() if node != root}


def test_each_pair_with_unsettled_member_is_assigned_to_exactly_one_tile(spark):
    members = spark.range(90).select(
        "id", F.lit(7).alias("group"), (F.col("id") >= 30).alias("settled")
    )
    by_tile = {}
    for row in assign_tiles(members, "group", "id", F.lit(1), 10).collect():
        by_tile.setdefault((row.left, row.right), []).append(row)
    pair_counts = Counter(
        frozenset((row_a.id, row_b.id))
        for tile, rows in by_tile.items()
        for row_a, row_b in combinations(rows, 2)
        if {row_a.chunk, row_b.chunk} == set(tile)
    )
    assert pair_counts == Counter(
        frozenset(pair) for pair in combinations(range(90), 2) if min(pair) < 30
    )
    assert max(map(len, by_tile.values())) < 40
