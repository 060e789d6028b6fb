"""Read and write folders of WARC files, with each task processing one file at a time.

Tasks stream the files through PyArrow, so the folder must be on a file system that it supports: a shared mount, HDFS,
S3, GCS or Azure.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfrank.llm.frames import skew_safe_join
from shelfrank.llm.warc.records import (
    Record,
    compress_record,
    serialize_headers,
    read_records,
)
from shelfrank.operators.skew import lookup
from shelfrank.runtime import materialize
from shelfrank.sources.files import glob_paths, require_path

RECORDS_SCHEMA = (
    "file string, offset bigint, length bigint, status string, record_type string, record_id string, url string,"
    " date string, refers_to string, payload_digest string, payload_bytes bigint, payload binary"
)
RECORD_ID_TEMPLATE = "<urn:shelfrank:page:{}>"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Characters that need no percent-encoding in a URI, in addition to letters, digits and "_.-~".
URI_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"
BUFFER_BYTES = 4 << 20
BATCH_BYTES = 8 << 20
BATCH_RECORDS = 5000


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
    compression_level: int = 3,
) -> DataFrame:
    """Write one record for each row of `page_id`, `url` and `html` to the new `folder`; return `file` and `records`.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest id is written as a response
    and the others as revisit records. Null HTML is treated as empty, a null URL becomes `about:blank`, and invalid URI
    characters are percent-encoded. A row with a null id is always a response. Duplicate rows are all written, and
    pages are never truncated. Other columns are ignored, and an empty input produces a folder with no archives.

    Each file is renamed to its final name only once complete, and a retried task writes to the same name.
    """
    spark = pages.sparkSession
    if glob_paths(spark, folder):
        raise FileExistsError(f"{folder} exists already")
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    file_system.mkdirs(path)

    payload = F.coalesce("html", F.lit("")).cast("binary")
    payloads_df = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("digest"),
    )
    id_aggs = [F.min("page_id").alias("original_id"), F.max("page_id").alias("last_id")]
    digest_groups_df = (
        payloads_df.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(*id_aggs)
    )
    originals_df = materialize(
        digest_groups_df.where(F.col("original_id") < F.col("last_id")).drop("last_id")
    )

    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_partition,
        file_system.makeQualified(path).toUri().toASCIIString(),
        date,
        compression_level,
    )
    joined_df = skew_safe_join(
        payloads_df, originals_df, "digest", spread_by="page_id", how="left"
    )
    return materialize(
        joined_df.mapInArrow(write_partition, "file string, records bigint")
    )


def read_archives(
    spark: SparkSession, path: str, *, with_payload: bool = True
) -> DataFrame:
    """Read the `.warc.gz` files at or below `path` into one `RECORDS_SCHEMA` row per record, verifying digests.

    A corrupt record does not fail the job: `status` describes the error. A revisit record has no `payload`, but
    carries the original's digest and, if declared in its HTTP headers, its length. `with_payload` only controls
    whether payloads are returned; they are verified either way.
    """
    require_path(spark, path, "web archives")
    files_df = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
        .load(path)
    )
    schema = to_arrow_schema(StructType.fromDDL(RECORDS_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in chain.from_iterable(batch["uri"].to_pylist() for batch in batches):
            file_system, file_path = FileSystem.from_uri(uri)
            with io.BufferedReader(
                file_system.open_input_file(file_path), BUFFER_BYTES
            ) as stream:
                yield from _to_record_batches(
                    (
                        _record_to_row(uri, record, with_payload)
                        for record in read_records(stream)
                    ),
                    schema,
                )

    return files_df.select(F.col("_metadata.file_path").alias("uri")).mapInArrow(
        read_partition, RECORDS_SCHEMA
    )


def restore_payloads(records: DataFrame) -> DataFrame:
    """Fill in the payload of each revisit record in the output of `read_archives`, where its original is present."""
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits_df = records.where(is_revisit).drop("payload")
    payloads_df = records.where(~is_revisit & (F.col("status") == "ok")).select(
        "payload_digest", "payload"
    )
    revisit_digests_df = revisits_df.select("payload_digest").distinct()
    referenced_payloads_df = payloads_df.join(
        revisit_digests_df, "payload_digest"
    ).dropDuplicates(["payload_digest"])
    restored_df = lookup(
        revisits_df,
        referenced_payloads_df,
        ["payload_digest"],
        spread_by=["file", "offset"],
        how="left",
    )
    return records.where(~is_revisit).unionByName(restored_df)


def parse_page_id(record_id_col: str) -> Column:
    """Extract the page id from a record id generated by `write_archives`, or return null for any other id."""
    return F.regexp_extract(
        record_id_col, f"^{RECORD_ID_TEMPLATE.format('(-?[0-9]+)')}$", 1
    ).try_cast("bigint")


def _write_partition(
    folder: str, date: str, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = chain.from_iterable(batch.to_pylist() for batch in batches)
    if (first_page := next(pages, None)) is None:
        return
    file_system, root = FileSystem.from_uri(folder)
    file_name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
    temp_path = f"{root}/.{file_name}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=BUFFER_BYTES
    ) as stream:
        for record_count, page in enumerate(chain([first_page], pages), 1):
            stream.write(_build_page_record(page, date, level))
    file_system.move(temp_path, f"{root}/{file_name}")
    yield pa.record_batch(
        {"file": [f"{folder}/{file_name}"], "records": [record_count]}
    )


def _build_page_record(page: dict, date: str, level: int) -> bytes:
    page_id = page["page_id"]
    original_id = page["original_id"]
    payload = page["payload"]
    is_revisit = None not in (page_id, original_id) and original_id < page_id
    warc_headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": (
            f"<{uuid.uuid4().urn}>"
            if page_id is None
            else RECORD_ID_TEMPLATE.format(page_id)
        ),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", URI_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha256:{page['digest'].hex()}",
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        warc_headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": RECORD_ID_TEMPLATE.format(original_id),
        }
    http_headers = serialize_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    return compress_record(
        warc_headers, http_headers if is_revisit else http_headers + payload, level
    )


def _record_to_row(file_uri: str, record: Record, with_payload: bool) -> dict:
    content_length = record.http_headers.get("content-length", "")
    declared_bytes = (
        int(content_length)
        if content_length.isdecimal() and len(content_length) < 19
        else None
    )
    return {
        "file": file_uri,
        "offset": record.offset,
        "length": record.length,
        "status": record.status,
        "record_type": record.headers.get("warc-type"),
        "record_id": record.headers.get("warc-record-id"),
        "url": record.headers.get("warc-target-uri"),
        "date": record.headers.get("warc-date"),
        "refers_to": record.headers.get("warc-refers-to"),
        "payload_digest": record.headers.get("warc-payload-digest"),
        "payload_bytes": (
            declared_bytes if record.payload is None else len(record.payload)
        ),
        "payload": record.payload if with_payload else None,
    }


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += len(row["payload"] or b"")
        if batch_bytes >= BATCH_BYTES or len(batch) >= BATCH_RECORDS:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(batch, schema)
