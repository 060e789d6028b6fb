from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfrank.llm import queries
from shelfrank.llm.mixing import (
    compute_capped_targets,
    select_mixed_documents,
    plan_mix,
    cyclic_weights,
    interleave_sources,
)
from shelfrank.runtime import create_local_table
from tests.llm.corpus import (
    uses_python_udf,
    collect_sorted_tuples,
    with_conflicting_columns,
    words_of,
)

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"


def reference_capped_allocation(sizes, weights):
    """Cap targets at three times the source size and redistribute the excess until none exceeds its cap."""
    capped = {}
    while True:
        remaining, uncapped_weight = sum(sizes) - sum(capped.values()), sum(
            w for i, w in enumerate(weights) if i not in capped
        )
        targets = [
            capped.get(i, Fraction(remaining * w, uncapped_weight))
            for i, w in enumerate(weights)
        ]
        newly_capped = {
            i: 3 * size for i, size in enumerate(sizes) if targets[i] > 3 * size
        }
        if not newly_capped:
            return targets
        capped |= newly_capped


@given(
    st.lists(
        st.tuples(st.integers(0, 10**6), st.integers(1, 9)), min_size=1, max_size=12
    )
)
def test_capped_targets_match_iterative_redistribution(sources):
    sizes, weights = zip(*sources)
    assert compute_capped_targets(
        sizes, weights, Fraction(sum(sizes)), 3
    ) == reference_capped_allocation(sizes, weights)


def test_interleaving_maintains_target_proportions_throughout_schedule(spark):
    block_counts = [5000, 0, 2000, 1000, 1, 37]
    slots = collect_sorted_tuples(interleave_sources(spark, block_counts))
    assert [slot for slot, *_ in slots] == list(range(sum(block_counts)))
    assert sorted(row[1:] for row in slots) == [
        (n, block) for n, total in enumerate(block_counts) for block in range(total)
    ]
    for source, total in enumerate(block_counts):
        cumulative_counts = np.cumsum([row[1] == source for row in slots])
        assert (
            np.abs(
                cumulative_counts - np.arange(1, len(slots) + 1) * total / len(slots)
            ).max()
            < 6
        )


def test_source_mix_query_matches_target_word_counts(
    spark, corpus_folder, corpus_database
):
    documents = corpus_database.sql(
        "SELECT doc_id, text, source FROM documents"
    ).fetchall()
    sources = sorted({source for *_, source in documents})
    sizes = [
        sum(len(words_of(text)) for _, text, source in documents if source == name)
        for name in sources
    ]
    targets = reference_capped_allocation(
        sizes, [(5, 2, 1)[i % 3] for i in range(len(sources))]
    )

    result = queries.source_mix(spark, corpus_folder)
    rows = result.collect()
    assert {row.doc_id: row.size for row in rows} == {
        doc_id: len(words_of(text)) for doc_id, text, _ in documents
    }
    assert {(row.source, row.source_size, row.target) for row in rows} == set(
        zip(sources, sizes, map(float, targets))
    )
    assert [
        sum(row.taken for row in rows if row.source == name) for name in sources
    ] == list(map(round, targets))
    assert all(0 <= row.taken <= 3 * row.size for row in rows)
    assert not uses_python_udf(result)


def test_blocks_are_full_and_independent_of_partitioning(spark):
    rows = [
        (doc_id, "w " * (doc_id % 37), "ab"[doc_id % 5 == 0]) for doc_id in range(200)
    ]
    documents = create_local_table(spark, rows, DOCUMENTS_SCHEMA)
    pieces = plan_mix(documents, {"a": 1, "b": 1}, block_words=50).pieces
    assert collect_sorted_tuples(pieces) == collect_sorted_tuples(
        plan_mix(documents.repartition(7), {"a": 1, "b": 1}, block_words=50).pieces
    )
    words_per_slot = Counter()
    for piece in pieces.orderBy("slot", "offset").collect():
        assert (
            piece.offset == words_per_slot[piece.slot]
            and piece.first_word + piece.words <= piece.doc_id % 37
        )
        words_per_slot[piece.slot] += piece.words
    assert (
        sorted(words_per_slot) == list(range(len(words_per_slot)))
        and sum(count != 50 for count in words_per_slot.values()) <= 2
    )


def test_mixed_documents_match_planned_counts_and_preserve_partitions(spark):
    source_expr = "element_at(array('a', 'a', 'a', 'a', 'b', 'c', 'd', 'unused', null), int(id % 9) + 1) AS source"
    documents = spark.range(900, numPartitions=3).selectExpr(
        "id AS doc_id", "repeat('w ', id % 23) AS text", source_expr
    )
    mix = plan_mix(documents, {"a": 2, "b": 50, "c": 5, "d": 3, None: 1}, seed=7)
    expected = Counter(
        {
            row.doc_id: int(row.taken / row.size + 0.5)
            for row in mix.documents.collect()
            if row.size
        }
    )
    assert set(expected.values()) == {0, 1, 2, 3}

    mixed = (
        select_mixed_documents(documents, mix)
        .select("doc_id", F.spark_partition_id())
        .collect()
    )
    assert Counter(doc_id for doc_id, _ in mixed) == expected
    assert all(partition == doc_id // 300 for doc_id, partition in mixed)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "a b", "Z"),
        (1, "a b", "Z"),
        (2, None, "a"),
        (3, " ", "a"),
        (None, "x", None),
    ]
    rows.append((4, "w " * 300_000, "é"))
    documents = with_conflicting_columns(
        create_local_table(spark, rows, DOCUMENTS_SCHEMA)
    )
    mix = plan_mix(documents, cyclic_weights(5, 2, 1))
    expected = [
        (None, 1, 3.0, 3),
        (1, 2, 6.0, 6),
        (2, 0, 0.0, 0),
        (3, 0, 0.0, 0),
        (4, 300_000, 299_994.0, 299_994),
    ]
    assert (
        collect_sorted_tuples(mix.documents.select("doc_id", "size", "target", "taken"))
        == expected
    )
    mixed = select_mixed_documents(documents, mix)
    assert mixed.columns == documents.columns
    assert Counter(row.doc_id for row in mixed.collect()) == {None: 3, 1: 3, 4: 1}


@pytest.mark.parametrize("rows", [[], [(1, None, "a")]])
def test_handles_table_without_words(spark, rows):
    mix = plan_mix(create_local_table(spark, rows, DOCUMENTS_SCHEMA), {"a": 1})
    assert mix.pieces.collect() == [] and [
        row.taken for row in mix.documents.collect()
    ] == [0] * len(rows)
