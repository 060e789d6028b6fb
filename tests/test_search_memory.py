"""Tests that a search task's memory usage does not grow with the number of queries."""

import tracemalloc

import numpy as np
import pyarrow as pa

from shelfrank.functions.arrays import WORK_CELLS, from_matrix
from shelfrank.operators import tfidf
from shelfrank.operators.search import DotProduct
from shelfrank.operators.search.matching import TopKMatcher
from shelfrank.operators.search.pivots import Pivots
from tests.test_search import WIDTH, clustered_vectors, create_vectors_table


def test_top_products_per_pivot_are_found_within_memory_budget():
    pivots = Pivots(clustered_vectors(1500, 1), DotProduct(WIDTH))
    products = clustered_vectors(12_000, 2)
    batches = create_vectors_table("asin", products).to_batches(10_000)
    tracemalloc.start()
    result_batches = list(pivots.leaders(3, batches))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 6 * 8 * WORK_CELLS

    top_products = (
        pa.Table.from_batches(result_batches)
        .to_pandas()
        .sort_values(["pivot", "affinity"])
        .groupby("pivot")
        .tail(3)
    )
    assert (
        top_products.asin.astype(int).tolist()
        == np.argsort(pivots.affinities(products))[:, -3:].ravel().tolist()
    )


def test_matcher_copies_products_once_per_precision_and_queries_in_slices():
    vectors = np.random.default_rng(0).normal(size=(20_000, 101))
    products = pa.table(
        {"asin": np.arange(len(vectors)).astype(str), "vector": from_matrix(vectors)}
    )
    queries = products.append_column(
        "floor", pa.repeat(1e6, len(products))
    ).to_batches()
    tracemalloc.start()
    num_results = sum(
        map(len, TopKMatcher(DotProduct(101), 3, ("asin",)).match(queries, products))
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert num_results == len(products) and peak_bytes < 2 * vectors.nbytes


def test_partial_term_counts_are_merged_within_memory_budget(monkeypatch):
    monkeypatch.setattr(
        tfidf, "aggregate_batches", lambda frame, keys, summarize, merge, schema: merge
    )
    merge_counts = tfidf._count_terms_per_product(
        None, None, list(map(str, range(100)))
    )
    asins = np.arange(30_000).astype(str)
    counts = np.random.default_rng(0).integers(1, 9, (2, 30_000, 20))
    terms = from_matrix(
        (np.arange(30_000)[:, None] % 80 + np.arange(20)).astype(np.int32)
    )
    partials = [
        pa.record_batch(
            {"asin": asins, "term_nos": terms, "term_counts": from_matrix(matrix)}
        )
        for matrix in counts
    ]
    combined_batch = pa.concat_batches(partials)
    tracemalloc.start()
    totals = merge_counts(combined_batch)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        totals.columns == [pa.array(asins), terms, from_matrix(counts.sum(axis=0))]
        and peak_bytes < 3 * 8 * WORK_CELLS
    )
    assert len(merge_counts(combined_batch[:0])) == 0
