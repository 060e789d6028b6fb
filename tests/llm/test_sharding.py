import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfrank.llm import queries
from shelfrank.llm.sharding import (
    FeistelPermutation,
    assign_shards,
    row_number_at,
    write_shards,
)
from tests.llm.corpus import (
    uses_python_udf,
    create_texts_df,
    collect_sorted_tuples,
    with_conflicting_columns,
)


@pytest.mark.parametrize("size", [1, 2, 3, 7, 16, 31, 1000, 40_201])
def test_permutation_is_bijective_and_round_trips(spark, size):
    permutation = FeistelPermutation(size, seed=size)
    permuted = spark.range(size).withColumn(
        "position", permutation.forward(F.col("id"))
    )
    table = permuted.withColumn(
        "back", permutation.backward(F.col("position"))
    ).toArrow()
    assert sorted(table["position"].to_pylist()) == list(range(size))
    assert table["back"] == table["id"]


def test_positions_are_uncorrelated_with_ids_other_seeds_and_adjacent_rows(spark):
    positions = spark.range(20_000).select(
        "id",
        *[FeistelPermutation(20_000, seed).forward(F.col("id")) for seed in (0, 1)],
    )
    ids, seed0_positions, seed1_positions = np.array(positions.collect()).T
    for x, y in [
        (ids, seed0_positions),
        (seed0_positions, seed1_positions),
        (seed0_positions[1:], seed0_positions[:-1]),
    ]:
        assert abs(np.corrcoef(x, y)[0, 1]) < 0.03


def test_shard_manifest_query_assigns_balanced_shards_without_gaps(
    spark, corpus_folder, corpus_database
):
    manifest = queries.shard_manifest(spark, corpus_folder)
    rows = manifest.collect()
    texts = corpus_database.sql("SELECT doc_id, encode(text) FROM documents").fetchall()
    assert {row[:3] for row in rows} == {
        (doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in texts
    }
    assert sorted(row.slot * 40 + row.shard for row in rows) == list(range(len(texts)))
    assert {(row.law, row.grown_shard) for row in rows} == {("rows", None)}
    assert not uses_python_udf(manifest)


def test_shard_assignment_is_invertible_and_independent_of_input_order(spark):
    documents = spark.range(103).select((F.col("id") * 7).alias("doc_id"))
    assigned = assign_shards(documents, 5, seed=3)
    reordered = documents.repartition(11).sortWithinPartitions(F.desc("doc_id"))
    assert collect_sorted_tuples(assigned) == collect_sorted_tuples(
        assign_shards(reordered, 5, seed=3)
    )
    assert assigned.filter(
        row_number_at(F.col("shard"), F.col("slot"), 5, 103, seed=3) * 7
        != F.col("doc_id")
    ).isEmpty()


def test_written_shards_are_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(100).toDF("doc_id"), 3), str(tmp_path / "shards")
    )
    files = sorted((tmp_path / "shards" / "shard=0").glob("*.parquet"))
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(34))


def test_handles_edge_case_rows(spark):
    rows = [
        (None, None),
        (None, "a"),
        (1, ""),
        (1, ""),
        (1, "other"),
        (2, "x" * 3_000_000),
        (3, None),
    ]
    documents = with_conflicting_columns(create_texts_df(spark, rows)).withColumn(
        "tags", F.create_map(F.lit(1), F.lit(2))
    )
    assigned = assign_shards(documents, 3).collect()
    assert Counter((row.doc_id, row.text) for row in assigned) == Counter(rows)
    assert sorted(row.slot * 3 + row.shard for row in assigned) == list(range(7))
    assert {row["a.b"] for row in assigned} == {"mine"}


def test_handles_empty_table_and_rejects_zero_shards(spark):
    assert assign_shards(create_texts_df(spark, []), 4).collect() == []
    with pytest.raises(ValueError):
        assign_shards(create_texts_df(spark, []), 0)
