import random
import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from shelfrank.llm import queries
from shelfrank.llm.quality import (
    classifier,
    drop_low_quality,
    fit_quality_model,
    label_lines,
    score_quality,
)
from shelfrank.llm.quality.crf import LinearChainBatch
from shelfrank.llm.quality.lines import FEATURES, extract_line_features
from shelfrank.runtime import create_local_table
from tests.comparing import auc
from tests.llm.corpus import (
    random_prose,
    create_texts_df,
    collect_sorted_tuples,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def corrupted_prose(rng, num_lines=5):
    """Generate deliberately corrupted prose to use as low-quality test data."""
    return random_prose(rng, num_lines).replace(" ", "$$$ ")


@pytest.fixture(scope="module")
def examples(spark):
    """Training documents and labels. A good document may contain a corrupted line, and a bad one a clean line."""
    rng = random.Random(0)
    document_parts = [
        (
            [corrupted_prose(rng), random_prose(rng, 1)]
            if n % 4 == 0
            else [random_prose(rng, 8), corrupted_prose(rng, 1)]
        )
        for n in range(400)
    ]
    texts = ["\n".join(parts[: rng.randint(1, 2)]) for parts in document_parts]
    return create_texts_df(spark, enumerate(texts)), create_local_table(
        spark, [(n, int(n % 4 > 0)) for n in range(400)], LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(examples):
    return fit_quality_model(*examples)


def test_marginals_match_brute_force_enumeration():
    counts, coupling = np.array([1, 5, 2, 7]), 0.8
    scores = np.random.default_rng(0).normal(0, 2, counts.sum())
    expected_marginals, expected_agreements = [], 0
    for chain in np.split(scores, np.cumsum(counts)[:-1]):
        labellings = np.array(list(product([0, 1], repeat=len(chain))))
        agreements = (labellings[:, 1:] == labellings[:, :-1]).sum(axis=1)
        weights = np.exp(labellings @ chain + coupling * agreements)
        expected_marginals.extend(weights @ labellings / weights.sum())
        expected_agreements += weights @ agreements / weights.sum()
    marginals, agreements = LinearChainBatch(counts).marginals(scores, coupling)
    assert np.allclose(marginals, expected_marginals) and agreements == pytest.approx(
        expected_agreements
    )


def test_line_features_are_independent_of_other_texts_in_batch():
    texts = ["a a b.\nAB 12!\na a b.", None, "a a b.", "x y z w x y z w\n"]
    batch = extract_line_features(pa.array(texts))
    assert batch.counts.tolist() == [3, 1, 1, 2] and batch.sizes.tolist() == [
        7,
        7,
        7,
        1,
        7,
        16,
        1,
    ]
    per_text_features = [
        extract_line_features(pa.array([text], pa.string())).features for text in texts
    ]
    assert np.array_equal(batch.features, np.vstack(per_text_features))
    first_line_features = dict(zip(FEATURES, batch.features[0]))
    repetition = [
        first_line_features[name]
        for name in ("stuttered_words", "repeated_words", "is_repeated")
    ]
    assert repetition == pytest.approx([1 / 3, 2 / 3, 1])


def test_document_quality_query_is_accurate_on_held_out_labels(
    spark, corpus_folder, corpus_database
):
    labels = dict(corpus_database.sql("SELECT doc_id, quality FROM labels").fetchall())
    rows = queries.document_quality(spark, corpus_folder).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    held_out = [row for row in rows if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in held_out]) >= 0.97
    assert (
        auc([labels[row.doc_id] for row in held_out], [row.score for row in held_out])
        >= 0.99
    )


def test_classifies_lines_in_mixed_quality_document(spark, model):
    rng = random.Random(1)
    documents = create_texts_df(
        spark,
        [
            (
                1,
                "\n".join(
                    [
                        random_prose(rng, 4),
                        corrupted_prose(rng, 4),
                        random_prose(rng, 4),
                    ]
                ),
            )
        ],
    )
    lines = label_lines(documents, model).orderBy("line_no").collect()
    assert [lines[i].is_good for i in (0, 1, 2, 5, 6, 9, 10, 11)] == [True] * 3 + [
        False
    ] * 2 + [True] * 3
    expected_score = np.average(
        [line.probability for line in lines],
        weights=[len(line.line.encode()) + 1 for line in lines],
    )
    assert score_quality(documents, model).first().score == pytest.approx(
        expected_score
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(
    examples, monkeypatch
):
    monkeypatch.setattr(classifier, "fit_line_model", lambda lines, _: lines)
    documents, labels = examples
    assert len(fit_quality_model(documents, labels, max_documents=50).counts) == 50
    sample, repartitioned_sample = (
        fit_quality_model(df, labels, max_lines=300)
        for df in (documents, documents.repartition(5))
    )
    assert 290 < len(sample.sizes) <= 300 and np.array_equal(
        sample.features, repartitioned_sample.features
    )


def test_handles_edge_case_rows(spark, model):
    rng = random.Random(2)
    clean_text = random_prose(rng)
    rows = [(None, clean_text), (1, None), (2, ""), (3, clean_text), (3, clean_text)]
    rows += [
        (4, random_prose(rng, 1000) + corrupted_prose(rng, 5000)),
        (5, "\n" * 20_000),
    ]
    documents = with_conflicting_columns(create_texts_df(spark, rows))
    scores = [
        score
        for _, score in collect_sorted_tuples(
            score_quality(documents, model).select("doc_id", "score")
        )
    ]
    assert all(0 <= score <= 1 for score in scores)
    assert (
        scores[1] == scores[2]
        and scores[0] == scores[3] == scores[4] > 0.9
        and scores[5] < 0.3
    )
    filtered = drop_low_quality(documents, model)
    assert filtered.columns == documents.columns and {
        row.score for row in filtered.collect()
    } == {"mine"}


def test_accepts_all_documents_when_no_labels_are_usable(spark):
    documents = create_texts_df(spark, [(1, "a"), (2, "$$$"), (3, None)])
    unusable_labels = create_local_table(
        spark, [(1, None), (2, 0), (2, 1), (None, 0), (9, 0)], LABELS_SCHEMA
    )
    model = fit_quality_model(
        with_conflicting_columns(documents), with_conflicting_columns(unusable_labels)
    )
    assert drop_low_quality(documents, model).count() == 3
    assert score_quality(create_texts_df(spark, []), model).collect() == []
