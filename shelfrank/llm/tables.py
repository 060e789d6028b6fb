"""Schemas and reader for the corpus input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfrank.sources.files import read_table

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet` with its declared schema."""
    return read_table(
        spark, f"{folder}/{name}.parquet", CORPUS_SCHEMAS[name], f"table {name}"
    )
