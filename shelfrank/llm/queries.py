"""Predefined queries that run each corpus operator on a folder of tables and return per-row results."""

from __future__ import annotations

import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.chat import Template, format_chats
from shelfrank.llm.decontamination import contamination_report
from shelfrank.llm.embedding_dedup import find_near_duplicate_vectors
from shelfrank.llm.jaccard import near_duplicate_groups
from shelfrank.llm.mixing import plan_mix, cyclic_weights
from shelfrank.llm.pii import find_personal_data, spans_by_document
from shelfrank.llm.pii.candidates import VALIDATED_PII_TYPES
from shelfrank.llm.quality import (
    LineModel,
    fit_quality_model,
    is_held_out,
    score_quality,
)
from shelfrank.llm.sharding import assign_shards
from shelfrank.llm.tables import read_corpus_table
from shelfrank.llm.token_store import (
    read_tokens,
    resolve_tokenizer_path,
    with_start_offsets,
    write_tokens,
)
from shelfrank.llm.warc.archives import parse_page_id, read_archives, write_archives
from shelfrank.runtime import unique_temp_path, materialize

NUM_SHARDS = 40
# Storage overhead per document, in addition to its text.
RECORD_OVERHEAD_BYTES = 16
SOURCE_WEIGHTS = cyclic_weights(5, 2, 1)
TOKENIZER, END_ID = "word_bpe_49k.json", 2


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each document contains a benchmark passage, verbatim or with a few words substituted."""
    return contamination_report(
        read_corpus_table(spark, folder, "documents"),
        read_corpus_table(spark, folder, "benchmark"),
    )


def shard_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's size, checksum, shard and slot. Shards are balanced by row count (`law` is `rows`)."""
    text = F.coalesce("text", F.lit(""))
    size = (F.octet_length(text).cast("bigint") + RECORD_OVERHEAD_BYTES).alias("size")
    entries = read_corpus_table(spark, folder, "documents").select(
        "doc_id", size, F.crc32(text).alias("text_crc32")
    )
    return assign_shards(materialize(entries), NUM_SHARDS).select(
        *entries.columns,
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def text_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group, linking texts whose five-word shingles have Jaccard similarity >= 0.8."""
    return near_duplicate_groups(read_corpus_table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Report PII per document: counts by kind and a digest of the validated spans, plus all spans as `kind:start:end`."""

    def serialize_spans(spans: Column) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    documents = read_corpus_table(spark, folder, "documents")
    spans, _ = find_personal_data(documents)
    return spans_by_document(documents, spans).select(
        "doc_id",
        *map(count_spans, VALIDATED_PII_TYPES),
        F.sha2(
            serialize_spans(F.filter("spans", lambda span: span["checked"])), 256
        ).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's link count and group, linking vectors with the same label and cosine similarity >= 0.93."""
    return find_near_duplicate_vectors(
        read_corpus_table(spark, folder, "embeddings"), 0.93
    )


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to a token store, then read back each one's start offset, token count and checksum."""

    def compute_checksums(batches):
        for batch in batches:
            ids, offsets = (
                batch["token_ids"].values.to_numpy().astype("<u4"),
                batch["token_ids"].offsets.to_pylist(),
            )
            checksums = pa.array(
                [zlib.crc32(ids[start:end]) for start, end in pairwise(offsets)],
                pa.int64(),
            )
            yield batch.drop_columns("token_ids").append_column("ids_crc32", checksums)

    store_path = unique_temp_path(spark, "tokens")
    write_tokens(
        read_corpus_table(spark, folder, "documents"),
        store_path,
        resolve_tokenizer_path(TOKENIZER),
        END_ID,
    )
    checksums_df = read_tokens(spark, store_path).mapInArrow(
        compute_checksums, "doc_id bigint, n_tokens bigint, ids_crc32 bigint"
    )
    return with_start_offsets(checksums_df).select(
        "doc_id", "start", "n_tokens", "ids_crc32"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words taken from each document for a corpus-sized mix with cyclic source weights 5, 2, 1."""
    mix = plan_mix(read_corpus_table(spark, folder, "documents"), SOURCE_WEIGHTS)
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def chat_digests(records: DataFrame) -> DataFrame:
    """Format each JSON `record`, then return counts and digests of the parsed turns and loss spans per `conv_id`.

    A record is one `part` of a conversation's `n_parts`. Parts are formatted independently and merged only for the digests.
    """
    template = Template()
    formatted = F.col("formatted")
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    parsed_df = format_chats(records, template=template).withColumn(
        "turns", template.parse(formatted)
    )
    parts_df = parsed_df.select(
        "conv_id",
        "part",
        "n_parts",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.array_join(lines, "").alias("lines"),
        F.array_join(template.texts_under(formatted, F.col("loss_spans")), "").alias(
            "trained"
        ),
        F.length(formatted).cast("bigint").alias("formatted_chars"),
    )

    def concat_parts(name: str) -> Column:
        return F.array_join(
            F.sort_array(F.collect_list(F.struct("part", name)))[name], ""
        ).alias(name)

    is_single_part = F.col("n_parts") == 1
    sums = [F.sum(name).alias(name) for name in ("n_turns", "formatted_chars")]
    merged_df = (
        parts_df.filter(~is_single_part)
        .groupBy("conv_id")
        .agg(concat_parts("lines"), concat_parts("trained"), *sums)
    )
    return merged_df.union(
        parts_df.filter(is_single_part).select(merged_df.columns)
    ).select(
        "conv_id",
        "n_turns",
        F.sha2("lines", 256).alias("turns_sha256"),
        F.length("trained").cast("bigint").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def quality_model(spark: SparkSession, documents: DataFrame, folder: str) -> LineModel:
    """Fit the line model on the labelled `documents`, excluding the holdout set."""
    return fit_quality_model(
        documents, read_corpus_table(spark, folder, "labels").filter(~is_held_out())
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    documents = read_corpus_table(spark, folder, "documents")
    scored_df = score_quality(documents, quality_model(spark, documents, folder))
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC files, then read back each page's payload size, verified digest and record type."""
    archive_path = unique_temp_path(spark, "archives")
    write_archives(read_corpus_table(spark, folder, "pages"), archive_path)
    status_error = F.raise_error(
        F.format_string("%s at byte %d of %s", "status", "offset", "file")
    )
    digest = F.when(
        F.col("status") == "ok", F.substring_index("payload_digest", ":", -1)
    ).otherwise(status_error)
    return read_archives(spark, archive_path, with_payload=False).select(
        parse_page_id("record_id").alias("page_id"),
        "payload_bytes",
        digest.alias("payload_digest"),
        "record_type",
        parse_page_id("refers_to").alias("refers_to"),
    )
