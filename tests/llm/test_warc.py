"""Test WARC I/O and capture assembly. All pages and records are synthetic, and some are deliberately malformed."""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    in_order,
    prose,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tickspark.llm import plans, warc
from tickspark.llm.captures import archived_pages, assemble_captures
from tickspark.llm.specifications import ARCHIVED_PAGES_SQL
from tickspark.llm.warc import read_records, write_archives
from tickspark.operators import lookup

SCHEMA = "page_id long, url string, html string"
LARGE_TEXT = prose("large", 300)


def record(
    kind: str, name: str | None, block: bytes = b"", *extra_headers: str
) -> bytes:
    id_header = [f"WARC-Record-ID: <urn:{name}>"] if name else []
    header = [
        "WARC/1.0",
        f"WARC-Type: {kind}",
        *id_header,
        f"content-length: {len(block)}",
        *extra_headers,
    ]
    return "\r\n".join(header).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def response(name: str, body: bytes, *extra_headers: str) -> bytes:
    return record(
        "response",
        name,
        b"HTTP/1.1 404 Gone\r\n\r\n" + body,
        "Content-Type: application/http",
        *extra_headers,
    )


def make_concurrent_to_headers(*names: str) -> list[str]:
    return [f"WARC-Concurrent-To: <urn:{name}>" for name in names]


def read_gzip_members(path: Path) -> list[tuple[dict, bytes]]:
    """Return the header fields and content block of each gzip member, without using the reader under test."""
    records, remaining = [], path.read_bytes()
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        header, _, block = decompressor.decompress(remaining).partition(b"\r\n\r\n")
        version, *lines = header.decode("ascii").split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert (
            decompressor.eof
            and version == "WARC/1.1"
            and block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        )
        records.append((fields, block[:-4]))
        remaining = decompressor.unused_data
    return records


def round_trip(spark, output_dir: Path, rows):
    write_archives(
        with_conflicting_columns(spark.createDataFrame(rows, SCHEMA)), str(output_dir)
    )
    return archived_pages(plans.web_captures(spark, str(output_dir)))


def test_writes_standard_warc_files_with_one_gzip_member_per_record(spark, tmp_path):
    rows = [
        (1, "http://example.com/a b?q=é#top", LARGE_TEXT),
        (2, "http://example.com/copy", LARGE_TEXT),
    ]
    timestamp = datetime(2024, 5, 6, 7, 8, 9, tzinfo=timezone.utc)
    write_archives(
        spark.createDataFrame(rows, SCHEMA), str(tmp_path / "out"), timestamp
    )
    records = [
        member
        for path in (tmp_path / "out").glob("*.warc.gz")
        for member in read_gzip_members(path)
    ]
    records_by_key = {
        (fields["WARC-Type"], "copy" in fields["WARC-Target-URI"]): (fields, block)
        for fields, block in records
    }
    (original, response_block), (revisit, revisit_block) = (
        records_by_key["response", True],
        records_by_key["revisit", False],
    )
    request, request_block = records_by_key["request", False]
    digest = (
        "sha1:" + base64.b32encode(hashlib.sha1(LARGE_TEXT.encode()).digest()).decode()
    )
    assert (
        len({fields["WARC-Record-ID"] for fields, _ in records})
        == len(records_by_key)
        == 6
    )
    assert {fields["WARC-Date"] for fields, _ in records} == {"2024-05-06T07:08:09Z"}
    assert response_block == revisit_block + LARGE_TEXT.encode()
    assert original["WARC-Payload-Digest"] == revisit["WARC-Payload-Digest"] == digest
    assert revisit["WARC-Refers-To"] == original["WARC-Record-ID"]
    assert revisit["WARC-Refers-To-Target-URI"] == "http://example.com/copy"
    assert request["WARC-Concurrent-To"] == revisit["WARC-Record-ID"]
    assert request_block == b"GET /a%20b?q=%C3%A9 HTTP/1.1\r\nHost: example.com\r\n\r\n"


@pytest.mark.parametrize(
    "broadcast_bytes", [lookup.BROADCAST_BYTES, 0], ids=["broadcast", "salted"]
)
def test_edge_case_pages_round_trip(spark, tmp_path, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(lookup, "ROWS_PER_SALT", 10)
    injected_record = record("response", "forged", b"x").decode()
    originals = [
        (0, None, None),
        (1, "", ""),
        (2, "http://example.com/\r\nWARC-Type: revisit\r\n\r\n+%41", injected_record),
        (3, "not a url", "\r\n\r\n\r\n"),
        (4, "http://example.com/日本語", "﻿\x00😀\r"),
        (5, "http://example.com/long", prose("long", 40_000) * 80),
        *((page_id, "http://example.com/small", "x" * 999) for page_id in (6, 7, 7)),
        (9, "http://example.com/bytes", "é" * 500),
        (99, "http://example.com/hot", LARGE_TEXT),
    ]
    revisits = [
        (8, "http://example.com/bytes", "é" * 500),
        *((n, None, LARGE_TEXT) for n in (None, -1, *range(20, 60))),
    ]
    revisits.append(originals[-1])

    def make_expected_row(page_id, url, html, kind, refers_to):
        payload = (html or "").encode()
        return (
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            kind,
            refers_to,
            url,
            html or "",
        )

    assert collect_sorted_tuples(
        round_trip(spark, tmp_path / "out", originals + revisits)
    ) == in_order(
        [make_expected_row(*page, "response", None) for page in originals]
        + [
            make_expected_row(*page, "revisit", 99 if page[2] == LARGE_TEXT else 9)
            for page in revisits
        ]
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert round_trip(spark, tmp_path / "out", []).count() == 0


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                [b"\r\n", b"\r", b"\n", b"x", b" ", record("request", "inner")]
            ),
            max_size=6,
        )
    )
)
def test_splits_records_by_content_length_regardless_of_block_content(block_fragments):
    blocks = [b"".join(fragments) for fragments in block_fragments]
    records = [
        record("resource", str(index), block) for index, block in enumerate(blocks)
    ]
    parsed = list(warc._iter_raw_records(iter(b"".join(records).split(b"\r\n\r\n"))))
    assert [(offset, block, error) for offset, _, block, error in parsed] == [
        (sum(map(len, records[:index])), block, None)
        for index, block in enumerate(blocks)
    ]


def test_reports_corrupt_records_and_continues_reading(spark, tmp_path):
    binary_payload = bytes(range(256))
    digest_header = (
        f"WARC-Payload-Digest: sha1:{hashlib.sha1(binary_payload).hexdigest()}"
    )
    content = [
        response("binary", binary_payload, "X-Note: one\r\n two", digest_header),
        b"stray bytes\r\n\r\n",
        response("altered", b"body", "WARC-Payload-Digest: sha1:" + "A" * 32),
        record("resource", "overlong", b"12345").replace(b"length: 5", b"length: 3"),
        response("cut", b"x" * 50)[:-30],
    ]
    (tmp_path / "damaged.warc").write_bytes(b"".join(content))
    records = read_records(spark, str(tmp_path)).orderBy("offset").collect()
    assert [(row.record_id, row.problem) for row in records] == [
        ("urn:binary", None),
        (None, "not_a_record"),
        ("urn:altered", "wrong_digest"),
        ("urn:overlong", "wrong_length"),
        (None, "not_a_record"),
        ("urn:cut", "truncated"),
    ]
    assert (records[0].payload, records[0].http_status) == (binary_payload, 404)
    assert dict(records[0].headers)["x-note"] == "one two"


def test_assembles_captures_regardless_of_link_direction(spark, tmp_path):
    first_archive = [
        record("warcinfo", "info"),
        record("request", "ask-a", b"", *make_concurrent_to_headers("a")),
        record("request", "ask-b"),
        record(
            "metadata",
            "far-note",
            b"hops: 3\r\n",
            *make_concurrent_to_headers("note-b"),
        ),
        record("metadata", "shared-note", b"", *make_concurrent_to_headers("b", "a")),
        record(
            "request",
            "ask-nobody",
            b"",
            *make_concurrent_to_headers("absent"),
            "WARC-Target-URI: http://example.com/lost",
        ),
        record("request", None),
        record("revisit", "again", b"", "WARC-Refers-To: <urn:a>"),
        record("revisit", "dangling", b"", "WARC-Refers-To: <urn:absent>"),
        response("a", b"alpha")[:-7],
    ]
    second_archive = [
        response("a", b"alpha"),
        response("b", b"beta", *make_concurrent_to_headers("ask-b")),
        first_archive[1],
    ]
    second_archive.append(
        record(
            "metadata", "note-b", b"", *make_concurrent_to_headers("ask-b", "far-note")
        )
    )
    (tmp_path / "first.warc").write_bytes(b"".join(first_archive))
    (tmp_path / "second.warc.gz").write_bytes(gzip.compress(b"".join(second_archive)))
    captures = assemble_captures(
        with_conflicting_columns(read_records(spark, str(tmp_path)))
    )
    columns = (
        "response.payload",
        "response.problem",
        "requests.record_id",
        "metadata.record_id",
    )
    generated_id_row, *explicit_id_rows = collect_sorted_tuples(
        captures, "capture_id", *columns
    )
    assert (
        generated_id_row[1:] == (None, None, [generated_id_row[0]], [])
        and "first.warc#" in generated_id_row[0]
    )
    assert explicit_id_rows == [
        ("urn:a", b"alpha", None, ["urn:ask-a"], ["urn:shared-note"]),
        ("urn:again", b"alpha", None, [], []),
        ("urn:ask-nobody", None, None, ["urn:ask-nobody"], []),
        ("urn:b", b"beta", None, ["urn:ask-b"], ["urn:far-note", "urn:note-b"]),
        ("urn:dangling", None, "missing_original", [], []),
    ]
    assert collect_sorted_tuples(
        captures.filter("target_uri IS NOT NULL"), "capture_id"
    ) == [("urn:ask-nobody",)]


def test_archive_plan_matches_reference_sql_on_sample(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW pages AS FROM '{sample_dir}/pages.parquet'")
        expected = in_order(connection.sql(ARCHIVED_PAGES_SQL).fetchall())
    assert (
        collect_sorted_tuples(plans.pages_through_archives(spark, sample_dir))
        == expected
    )
