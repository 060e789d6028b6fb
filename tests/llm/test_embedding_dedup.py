import math

import numpy as np

from shelfrank.llm import embedding_dedup, queries, sql
from shelfrank.llm.embedding_dedup import (
    find_near_duplicate_vectors,
    estimate_num_passes,
)
from shelfrank.llm.tables import CORPUS_SCHEMAS
from shelfrank.runtime import create_local_table
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    reference_connected_components,
    collect_sorted_tuples,
    with_conflicting_columns,
)


def create_embeddings_df(spark, rows):
    return create_local_table(spark, rows, CORPUS_SCHEMAS["embeddings"])


def brute_force_dedup(vectors, labels):
    unit_vectors = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(labels), dtype=bool)
    )
    roots = reference_connected_components(
        range(len(labels)), np.argwhere(adjacency).tolist()
    )
    return [
        (vec_id, int(adjacency[vec_id].sum()), root, vec_id == root)
        for vec_id, root in roots.items()
    ]


def test_query_matches_reference_sql(spark, corpus_folder, corpus_database):
    expected = corpus_database.sql(sql.EMBEDDING_NEAR_DUPLICATES_SQL).to_arrow_table()
    assert_same_rows(queries.embedding_near_duplicates(spark, corpus_folder), expected)


def test_link_counts_are_exact_for_clusters_much_larger_than_window(
    spark, monkeypatch, without_broadcasts
):
    monkeypatch.setattr(embedding_dedup, "CHUNK_VECTORS", 60)
    rng = np.random.default_rng(0)
    centres = rng.standard_normal((300, 32))
    cluster = centres[0] + rng.standard_normal((400, 32)) * rng.uniform(
        0.02, 0.3, (400, 1)
    )
    neighbours = centres[1:100] + 0.35 * rng.standard_normal((99, 32))
    vectors = np.vstack(
        [centres, cluster, neighbours, cluster[:20], np.tile(centres[200], (50, 1))]
    ).astype(np.float32)
    labels = (rng.random(len(vectors)) < 0.2).astype(int)

    df = create_embeddings_df(
        spark, zip(range(len(labels)), vectors.tolist(), labels.tolist())
    )
    assert collect_sorted_tuples(
        find_near_duplicate_vectors(df, window=32, recall=0.99999)
    ) == brute_force_dedup(vectors, labels)


def test_meets_target_recall_at_similarity_threshold(spark):
    rng = np.random.default_rng(1)
    orthonormal_bases = np.linalg.qr(rng.standard_normal((1500, 64, 2))).Q
    vectors = np.vstack(
        [
            orthonormal_bases[..., 0],
            orthonormal_bases @ [0.931, math.sqrt(1 - 0.931**2)],
        ]
    )
    df = create_embeddings_df(
        spark, [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]
    )
    actual = find_near_duplicate_vectors(df, window=64, recall=0.98).collect()
    assert all(row.component_id in (row.vec_id, row.vec_id - 1500) for row in actual)
    assert np.mean([row.n_links for row in actual]) >= 0.97


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def random_vectors_at_cosine(rng, unit_vectors, cosine):
    """For each unit vector, return a random unit vector with the given cosine similarity to it."""
    noise = rng.standard_normal(unit_vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_meets_target_recall_in_dense_cluster(spark):
    rng = np.random.default_rng(2)
    cluster = random_vectors_at_cosine(
        rng, np.tile(l2_normalize(rng.standard_normal(64)), (2500, 1)), math.sqrt(0.8)
    )
    vectors = np.vstack(
        [cluster, random_vectors_at_cosine(rng, cluster[:500], 0.931)]
    ).astype(np.float32)
    df = create_embeddings_df(
        spark, [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]
    )
    actual = np.array(
        collect_sorted_tuples(find_near_duplicate_vectors(df, window=16, recall=0.98))
    )[:, 1]
    expected = np.array(brute_force_dedup(vectors, np.zeros(len(vectors))))[:, 1]
    assert (actual <= expected).all()
    assert actual.sum() / expected.sum() >= 0.97


def test_finds_single_link_to_large_near_duplicate_cluster(spark):
    rng = np.random.default_rng(3)
    centre = l2_normalize(rng.standard_normal(64))
    near_duplicates = random_vectors_at_cosine(
        rng, np.tile(centre, (3000, 1)), math.cos(0.02)
    )
    angle = 0.02 + math.acos(0.9305)
    outliers = math.cos(angle) * centre + math.sin(angle) * l2_normalize(
        near_duplicates[:40] - math.cos(0.02) * centre
    )
    vectors = np.vstack([near_duplicates, outliers]).astype(np.float32)
    df = create_embeddings_df(
        spark, [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]
    )
    expected = brute_force_dedup(vectors, np.zeros(len(vectors)))
    assert [row[1] for row in expected[3000:]] == [1] * 40
    assert (
        collect_sorted_tuples(
            find_near_duplicate_vectors(df, window=64, recall=0.99999)
        )
        == expected
    )


def test_num_passes_grows_slowly_with_largest_label_size():
    assert [
        estimate_num_passes(size, 0.93, 256, 0.9) for size in (256, 10**4, 10**6, 10**9)
    ] == [1, 4, 11, 42]


def test_handles_edge_case_rows(spark):
    valid = [1.0, 2.0, 3.0]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0, 0.0],
        [1.0, None, 3.0],
        [1.0, math.nan, 3.0],
        [math.inf, 1.0, 1.0],
    ]
    rows = [
        (1, valid, 0),
        (1, valid, 0),
        (2, valid, 0),
        (3, [3e37, 6e37, 9e37], 0),
        (4, valid, 1),
        (5, valid + [0.0], 0),
    ]
    rows += [(6, valid, None), (7, valid, None), (None, valid, 0)]
    rows += [(10 + i, vector, 0) for i, vector in enumerate(2 * invalid_vectors)]
    actual = collect_sorted_tuples(
        find_near_duplicate_vectors(
            with_conflicting_columns(create_embeddings_df(spark, rows))
        )
    )
    assert actual[:5] == [
        (None, 0, None, True),
        (1, 2, 1, True),
        (1, 2, 1, True),
        (2, 2, 1, False),
        (3, 2, 1, False),
    ]
    assert actual[5:] == [
        (vec_id, 0, vec_id, True) for vec_id in (*range(4, 8), *range(10, 22))
    ]


def test_handles_empty_input(spark):
    assert find_near_duplicate_vectors(create_embeddings_df(spark, [])).collect() == []
