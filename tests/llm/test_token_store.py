import json
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfrank.llm import encoding, queries
from shelfrank.llm.encoding import TextEncoder, WordEncoder, select_encoder_class
from shelfrank.llm.token_store import (
    read_tokens,
    resolve_tokenizer_path,
    with_start_offsets,
    write_tokens,
)
from tests.llm.corpus import (
    sort_rows,
    random_prose,
    create_texts_df,
    collect_sorted_tuples,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"aJéÉßΣσİ中1.,!?'\"€<|>😀 \n\t\x1c\x85\xa0\0̸́̌",
    "'s",
    "'LL",
    "The",
    "<|endoftext|>",
]


def reference_token_ids(tokenizer_name, texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for text in texts
    ]


@pytest.fixture(scope="module")
def word_encoder():
    tokenizer_json = Path(resolve_tokenizer_path(queries.TOKENIZER)).read_text()
    assert select_encoder_class(tokenizer_json) is WordEncoder
    return WordEncoder(tokenizer_json)


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_word_encoder_matches_text_encoder(word_encoder, texts):
    texts = pa.array(["left out", *texts])[1:]
    assert (
        word_encoder.encode(texts).to_pylist()
        == TextEncoder.encode(word_encoder, texts).to_pylist()
    )


def test_full_word_cache_does_not_change_token_ids(word_encoder, monkeypatch):
    monkeypatch.setattr(encoding, "REMEMBERED_WORDS", 10)
    for seed in range(3):
        texts = pa.array([random_prose(random.Random(seed))])
        assert (
            word_encoder.encode(texts).to_pylist()
            == TextEncoder.encode(word_encoder, texts).to_pylist()
        )
    assert len(word_encoder.known) == 10


def test_batched_word_encoding_splits_at_word_boundaries(word_encoder):
    rng = random.Random(0)
    letters = [chr(code) for code in range(256) if chr(code).isalpha()]
    accented_words = [
        "".join(rng.choices(letters, k=rng.randint(1, 9)))
        for _ in range(4 * encoding.WORDS_PER_LINE)
    ]
    texts = pa.array(
        [*letters, *accented_words, *random_prose(rng, 100).split(), "ab" * 5000]
    )
    assert (
        word_encoder.encode(texts).to_pylist()
        == TextEncoder.encode(word_encoder, texts).to_pylist()
    )


def test_word_encoder_handles_vocabulary_with_missing_end_of_word_tokens():
    config = json.loads(Path(resolve_tokenizer_path(queries.TOKENIZER)).read_text())
    config["model"] |= {"vocab": {"a": 0, "b": 1, "a</w>": 2}, "merges": []}
    encoder = WordEncoder(json.dumps(config | {"added_tokens": []}))
    texts = pa.array(["ab ba", "bb", "a"])
    assert (
        encoder.encode(texts).to_pylist()
        == TextEncoder.encode(encoder, texts).to_pylist()
        == [[0, 1, 2], [1], [2]]
    )


def test_stored_tokens_query_matches_reference_tokenizer(
    spark, corpus_folder, corpus_database
):
    doc_ids, texts = zip(
        *corpus_database.sql(
            "SELECT doc_id, text FROM documents ORDER BY doc_id"
        ).fetchall()
    )
    expected, offset = [], 0
    for doc_id, ids in zip(doc_ids, reference_token_ids(queries.TOKENIZER, texts)):
        expected.append((doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        offset += len(ids)
    assert (
        collect_sorted_tuples(queries.stored_tokens(spark, corpus_folder)) == expected
    )


def test_orc_files_are_sorted_splittable_and_support_predicate_pushdown(
    spark, tmp_path, configure
):
    documents = spark.range(6000).selectExpr(
        "12000 - 2 * id AS doc_id", "sha2(string(id), 512) AS text"
    )
    store_path = str(tmp_path / "store")
    write_tokens(
        documents,
        store_path,
        resolve_tokenizer_path(queries.TOKENIZER),
        2,
        stripe_bytes=64 << 10,
    )
    files = [orc.ORCFile(path) for path in sorted(Path(store_path).glob("*.orc"))]
    assert [
        doc_id for file in files for doc_id in file.read(["doc_id"])[0].to_pylist()
    ] == list(range(2, 12_001, 2))
    assert sum(file.nstripes for file in files) > len(files) and {
        file.row_index_stride for file in files
    } == {1000}

    def count_scanned_rows(doc_id):
        filtered = read_tokens(spark, store_path).filter(F.col("doc_id") == doc_id)
        filtered.collect()
        scan = filtered._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert 0 < count_scanned_rows(5000) <= 1000
    assert count_scanned_rows(5001) == 0
    configure("spark.sql.files.maxPartitionBytes", 32 << 10)
    assert read_tokens(spark, store_path).select(
        F.spark_partition_id()
    ).distinct().count() > len(files)


def test_file_count_depends_on_text_size_not_shuffle_partitions(
    spark, tmp_path, configure
):
    configure("spark.sql.shuffle.partitions", 2)
    documents = spark.range(1000).selectExpr(
        "id AS doc_id", "repeat('ab ', 28) AS text"
    )
    write_tokens(
        documents,
        str(tmp_path / "store"),
        resolve_tokenizer_path(queries.TOKENIZER),
        2,
        file_text_bytes=20_000,
    )
    row_counts = [orc.ORCFile(path).nrows for path in tmp_path.glob("store/*.orc")]
    assert len(row_counts) == 5 and sum(row_counts) == 1000 and max(row_counts) < 300


@pytest.mark.parametrize("name", [queries.TOKENIZER, "byte_bpe_50k.json"])
def test_handles_edge_case_rows(spark, tmp_path, name):
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Twice."),
        (4, "Twice."),
    ]
    rows.append((5, random_prose(random.Random(0), 3000)))
    store_path = str(tmp_path / "store")
    write_tokens(
        with_conflicting_columns(create_texts_df(spark, rows[::-1])),
        store_path,
        resolve_tokenizer_path(name),
        2,
    )
    expected = [
        (doc_id, len(ids), ids)
        for (doc_id, _), ids in zip(
            rows, reference_token_ids(name, [text for _, text in rows])
        )
    ]
    assert collect_sorted_tuples(read_tokens(spark, store_path)) == sort_rows(expected)
    offsets = [
        offset
        for *_, offset in collect_sorted_tuples(
            with_start_offsets(read_tokens(spark, store_path).drop("token_ids"))
        )
    ]
    assert (
        offsets == np.cumsum([0] + [length for _, length, _ in expected])[:-1].tolist()
    )


def test_handles_empty_table(spark, tmp_path):
    write_tokens(
        create_texts_df(spark, []),
        str(tmp_path / "store"),
        resolve_tokenizer_path(queries.TOKENIZER),
        2,
    )
    assert (
        with_start_offsets(read_tokens(spark, str(tmp_path / "store"))).collect() == []
    )
