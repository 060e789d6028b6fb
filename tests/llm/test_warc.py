import base64
import gzip
import hashlib
import io
import random
from pathlib import Path

import pytest

from shelfrank.llm import queries, sql
from shelfrank.llm.tables import CORPUS_SCHEMAS
from shelfrank.llm.warc import read_archives, records, restore_payloads, write_archives
from shelfrank.llm.warc.archives import parse_page_id
from shelfrank.llm.warc.records import read_records
from shelfrank.runtime import create_local_table
from tests.comparing import assert_same_rows
from tests.llm.corpus import collect_sorted_tuples, with_conflicting_columns


def build_warc_member(block, *headers, length=None):
    """Build a gzipped WARC record manually to simulate output from another tool."""
    lines = [
        "WARC/1.0",
        "warc-type: resource",
        *headers,
        f"Content-Length: {len(block) if length is None else length}",
    ]
    return gzip.compress(
        "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"
    )


def test_archived_pages_query_matches_reference_sql(
    spark, corpus_folder, corpus_database
):
    expected = corpus_database.sql(sql.ARCHIVED_PAGES_SQL).to_arrow_table()
    assert_same_rows(queries.archived_pages(spark, corpus_folder), expected)


@pytest.mark.parametrize("piece", [1, 7, 1 << 20])
def test_records_are_framed_by_content_length_for_any_buffer_size(monkeypatch, piece):
    monkeypatch.setattr(records, "READ_BYTES", piece)
    monkeypatch.setattr(records, "INFLATE_BYTES", piece)
    blocks = [
        b"",
        b"\r\n\r\nWARC/1.0\r\nContent-Length: 1\r\n\r\n",
        random.Random(0).randbytes(3000),
        b"a" * 20_000,
    ]
    digests = [
        base64.b32encode(hashlib.sha1(block).digest()).decode() for block in blocks
    ]
    members = [
        build_warc_member(block, f"WARC-Block-Digest: sha1:{digest}")
        for block, digest in zip(blocks, digests)
    ]
    data = b"".join(members)
    parsed_records = list(read_records(io.BytesIO(data)))
    assert [(record.status, record.payload) for record in parsed_records] == [
        ("ok", block) for block in blocks
    ]
    assert [
        data[record.offset : record.offset + record.length] for record in parsed_records
    ] == members


# These records are deliberately corrupted for the test.
CORRUPT_RECORDS = [
    (
        "block_digest_mismatch",
        build_warc_member(b"abc", "WARC-Block-Digest: sha256:00"),
    ),
    (
        "payload_digest_mismatch",
        build_warc_member(b"abc", "WARC-Payload-Digest:\r\n sha1:AAAA"),
    ),
    ("bad_length", build_warc_member(b"abc", length=2)),
    ("bad_length", build_warc_member(b"abc", length=10**12)),
    ("bad_header", build_warc_member(b"abc", length="many")),
    ("bad_header", gzip.compress(b"no record")),
    ("bad_gzip", build_warc_member(b"abc")[:-8] + bytes(8)),
    ("bad_gzip", b"noise \x1f\x8b\x08\xff noise"),
]


@pytest.mark.parametrize(
    "status, damaged", CORRUPT_RECORDS, ids=[status for status, _ in CORRUPT_RECORDS]
)
def test_reader_reports_corrupt_records_and_continues(status, damaged):
    parsed_records = list(
        read_records(
            io.BytesIO(
                build_warc_member(b"first")
                + damaged
                + build_warc_member(b"last")
                + build_warc_member(b"cut off")[:-9]
            )
        )
    )
    assert [record.status for record in parsed_records] == [
        "ok",
        status,
        "ok",
        "truncated",
    ]
    assert (
        parsed_records[1].length == len(damaged)
        and parsed_records[2].payload == b"last"
    )


def test_edge_case_pages_round_trip(spark, tmp_path, without_broadcasts):
    duplicate_html = "é" * 50
    short_html = "x" * 99
    long_html = "<p>\r\n\r\nWARC/1.1\r\n" * 200_000
    pages = [
        (None, "u", duplicate_html),
        (1, None, None),
        (2, "", ""),
        (3, "http://a.example/b c\r\nX: é", short_html),
    ]
    pages += [
        (4, "u", short_html),
        (5, "u", duplicate_html),
        (5, "u", duplicate_html),
        (6, "u", duplicate_html),
        (7, "u", long_html),
    ]
    archive_dir = str(tmp_path / "web archives")
    write_summary = write_archives(
        with_conflicting_columns(
            create_local_table(spark, pages, CORPUS_SCHEMAS["pages"])
        ),
        archive_dir,
    )
    assert sum(row.records for row in write_summary.collect()) == len(pages)
    assert all(
        gzip.decompress(path.read_bytes()).startswith(b"WARC/1.1\r\n")
        for path in Path(archive_dir).iterdir()
    )

    restored = restore_payloads(read_archives(spark, archive_dir))
    rows = collect_sorted_tuples(
        restored.select(
            parse_page_id("record_id"),
            "payload",
            "payload_bytes",
            parse_page_id("refers_to"),
            "url",
        )
    )
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    assert [row[:4] for row in rows] == [
        (page_id, payload, len(payload), 5 if page_id == 6 else None)
        for page_id, payload in payloads
    ]
    assert [row[4] for row in rows[1:4]] == [
        "about:blank",
        "about:blank",
        "http://a.example/b%20c%0D%0AX:%20%C3%A9",
    ]


def test_handles_empty_table_and_rejects_reused_output_dir(spark, tmp_path):
    pages = create_local_table(spark, [], CORPUS_SCHEMAS["pages"])
    archive_dir = str(tmp_path / "archives")
    write_archives(pages, archive_dir)
    assert read_archives(spark, archive_dir).collect() == []
    with pytest.raises(FileExistsError):
        write_archives(pages, archive_dir)
