"""Write pages to web archives (WARC 1.1, ISO 28500) and read records from them.

All I/O goes through Spark's text source, so any file system Spark supports works and task retries leave no duplicate
output. Records are built and parsed with column expressions. Python is only used to compress records on write and to
find record boundaries from their declared lengths on read. Regardless of archive size, a task holds one batch of
records in memory at a time, plus a few copies of its largest payload.
"""

from __future__ import annotations

import itertools
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from datetime import datetime, timezone
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickspark.functions import evaluate_once
from tickspark.llm.columns import text_bytes
from tickspark.llm.scratch import Workspace
from tickspark.operators.lookup import LookupTable
from tickspark.sources.folders import HadoopDirectory

RESPONSE_RECORD_TYPES = ("response", "revisit", "resource")
MIN_REVISIT_BYTES = 1000
SUFFIX = ".warc.gz"

# The standard WARC profile for a revisit whose payload is identical to an earlier record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_PLACEHOLDER_URL = "about:blank"
_LINE_END, _BLANK_LINE = "\r\n", b"\r\n\r\n"
_HEADER = re.compile(
    rb"\s*WARC/\d.*?\r\ncontent-length:[ \t]*(\d{1,18})[ \t]*(?:\r\n|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_BATCH_BYTES = 2**22
# Records are small and compressed individually, so a higher level is much slower and saves only about 1%.
_GZIP_OPTIONS = {"level": 4, "wbits": 16 + zlib.MAX_WBITS}
_RAW_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "header": pa.string(),
        "block": pa.binary(),
        "problem": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    directory: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Write request, response and metadata records for each (page_id, url, html) row to a new directory.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id keeps its response and
    the others get a revisit record that refers to it. Each record is a separate gzip member.

    A null html becomes an empty payload, and a null id sorts lowest. Duplicate rows are separate captures, one of
    which is chosen as the original. The metadata record preserves the id and the exact url, including nulls; the target
    URI has whitespace and control characters escaped. Other columns are ignored, and empty input writes no records.
    """
    spark = pages.sparkSession
    payload = text_bytes(F.col("html"))
    date = f"{(captured_at or datetime.now(timezone.utc)).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    captures = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    capture_key = F.struct(
        "page_id", "url", "content", F.monotonically_increasing_id(), F.lit(date)
    )
    with Workspace(spark) as workspace:
        captures = workspace.table(
            captures.withColumn("capture", F.md5(F.to_json(capture_key)))
        )
        by_digest = captures.filter(F.length("payload") >= min_revisit_bytes).groupBy(
            "content"
        )
        counts = by_digest.agg(
            F.max(F.struct("page_id", "capture", "url")).alias("first"),
            F.count("*").alias("n"),
        )
        originals = counts.filter("n > 1").select(
            "content",
            F.col("first.capture").alias("original"),
            F.col("first.url").alias("original_url"),
        )
        records = _build_capture_records(
            LookupTable(originals).joined_to(captures, ["content"], "left"), date
        )
        gzip_members = records.mapInArrow(_compress, "value binary").select(
            F.col("value").cast("string")
        )
        gzip_members.write.text(directory, compression="none", lineSep="\0")
    output_dir = HadoopDirectory(spark, directory)
    for name in output_dir.names("part-"):
        (output_dir / name).move_to(output_dir / (name.removesuffix(".txt") + SUFFIX))


def read_records(
    spark: SparkSession, directory: str, *, bodies: bool = True
) -> DataFrame:
    """Read the ``.warc.gz`` and ``.warc`` files under a directory, returning one row per record.

    Columns are file, offset (in the uncompressed file), record_id, record_type, target_uri, captured_at, concurrent_to,
    refers_to, headers, http_status, http_head, payload, payload_bytes, payload_digest (SHA-1 in hex) and problem.
    Payloads are returned as transferred. Corrupt records are reported, not skipped: ``problem`` is "not_a_record" for
    bytes outside a record, "truncated" or "wrong_length" for a block that differs from its declared length, and
    "wrong_digest" for a digest mismatch. Each plain ``.warc`` file must fit in memory.

    With ``bodies=False``, response payloads are still read, measured, hashed and validated, but are omitted from the
    output and can be located by file and offset. The result is an index that is cheap to join.
    """
    reader = spark.read.option("recursiveFileLookup", "true")
    columns = (
        F.col("_metadata.file_path").alias("file"),
        F.col("value").cast("binary").alias("piece"),
    )
    # Neither file type is split across tasks, so each file's chunks arrive together and in order.
    compressed = reader.text(
        directory, lineSep=_BLANK_LINE.decode(), pathGlobFilter=f"*{SUFFIX}"
    ).select(*columns)
    uncompressed = reader.text(
        directory, wholetext=True, pathGlobFilter="*.warc"
    ).select(*columns)
    schema = "file string, offset long, header string, block binary, problem string"
    records = _parse_records(
        compressed.unionByName(uncompressed).mapInArrow(_frame, schema)
    )
    is_response = F.coalesce(
        F.col("record_type").isin(*RESPONSE_RECORD_TYPES), F.lit(False)
    )
    return (
        records
        if bodies
        else records.withColumn("payload", F.when(~is_response, F.col("payload")))
    )


def parse_named_fields(text: Column) -> Column:
    """Parse ``name: value`` lines into an array of structs, lowercasing names and unfolding continuation lines."""
    lines = F.regexp_extract_all(
        F.regexp_replace(text, r"\r\n[ \t]+", " "), F.lit(r"(?dm)^[^:\s]+:[^\r\n]*"), 0
    )

    def parse_field(line: Column) -> Column:
        name = F.substring_index(line, ":", 1)
        value = F.substr(line, F.instr(line, ":") + 1)
        return F.struct(
            F.lower(name).alias("name"), F.btrim(value, F.lit(" \t")).alias("value")
        )

    return F.transform(lines, parse_field)


def field_values(fields: Column, name: str) -> Column:
    """Return all values for a lowercase field name from the output of :func:`parse_named_fields`."""
    return F.filter(fields, lambda field: field["name"] == name)["value"]


def _escape_url(url: Column) -> Column:
    parts = F.regexp_extract_all(
        F.coalesce(F.nullif(url, F.lit("")), F.lit(_PLACEHOLDER_URL)),
        F.lit("[!-~]+|[^!-~]+"),
        0,
    )
    escaped = F.transform(
        parts,
        lambda part: F.when(part.rlike("^[!-~]"), part).otherwise(
            F.regexp_replace(F.hex(part), "..", "%$0")
        ),
    )
    return F.array_join(escaped, "")


def _record_id(capture_col: str, record_type: str) -> Column:
    """Build a name-based UUID, so any task can derive the id of another capture's record."""
    digest = F.md5(F.concat(F.col(capture_col), F.lit(record_type)))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _lines(fields: Mapping[str, Column | str]) -> Column:
    """Format each non-null field as a ``name: value`` line."""
    return F.concat_ws(
        "",
        *(
            F.concat(F.lit(f"{name}: "), F.lit(v), F.lit(_LINE_END))
            for name, v in fields.items()
        ),
    )


def _message(
    start_line: Column | str, fields: Mapping[str, Column | str], body: Column
) -> Column:
    header = F.concat(
        F.lit(start_line), F.lit(_LINE_END), _lines(fields), F.lit(_LINE_END)
    )
    return F.concat(header.cast("binary"), body)


def _build_capture_records(pages: DataFrame, date: str) -> DataFrame:
    """Build three records per page. The request and metadata refer to the response via ``WARC-Concurrent-To``."""
    is_revisit = F.coalesce(F.col("original") != F.col("capture"), F.lit(False))
    host, path = (
        F.regexp_extract("uri", r"^[^/?#]*//(?:[^/?#]*@)?([^/?#]*)/?([^#]*)", group)
        for group in (1, 2)
    )
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": F.length("payload"),
    }
    body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    blocks = {
        "request": _message(
            F.format_string("GET /%s HTTP/1.1", path), {"Host": host}, F.lit(b"")
        ),
        "response": _message("HTTP/1.1 200 OK", http_headers, body),
        "metadata": _lines(
            {"page-id": F.col("page_id"), "page-url": F.url_encode("url")}
        ).cast("binary"),
    }

    def build_record(
        record_type: str, content_type: str, fields: Mapping[str, Column]
    ) -> Column:
        common = {
            "WARC-Type": record_type,
            "WARC-Record-ID": _record_id("capture", record_type),
            "WARC-Date": date,
        }
        content = {
            "WARC-Target-URI": F.col("uri"),
            "Content-Type": content_type,
            "Content-Length": F.length(record_type),
        }
        return _message(
            "WARC/1.1",
            {**common, **fields, **content},
            F.concat(F.col(record_type), F.lit(_BLANK_LINE)),
        )

    concurrent_fields = {"WARC-Concurrent-To": _record_id("capture", "response")}
    response_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), _base32(F.col("sha1"))),
        "WARC-Profile": F.when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id("original", "response")),
        "WARC-Refers-To-Target-URI": F.when(
            is_revisit, _escape_url(F.col("original_url"))
        ),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
    }
    return (
        pages.withColumns({"uri": _escape_url(F.col("url")), "sha1": F.sha1("payload")})
        .withColumns(blocks)
        .select(
            build_record(
                "request", "application/http;msgtype=request", concurrent_fields
            ).alias("request"),
            build_record(
                "response", "application/http;msgtype=response", response_fields
            ).alias("response"),
            build_record(
                "metadata", "application/warc-fields", concurrent_fields
            ).alias("metadata"),
        )
    )


def _base32(sha1: Column) -> Column:
    """Convert a 40-digit hex digest to Base32 (RFC 4648), the conventional encoding for WARC digests."""
    groups = (
        F.lpad(F.conv(F.substring(sha1, start, 10), 16, 32), 8, "0")
        for start in range(1, 41, 10)
    )
    return F.translate(
        F.concat(*groups),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def _compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gzip each capture's records, dropping the final byte, which the text writer restores as its line separator.

    This is the most significant byte of the last member's size, so it is zero for a metadata record or an empty member.
    """

    def compress_records(records: Iterable[pa.Scalar]) -> bytes:
        compressed = b"".join(
            zlib.compress(record.as_py(), **_GZIP_OPTIONS) for record in records
        )
        return (
            compressed + zlib.compress(b"", **_GZIP_OPTIONS)
            if compressed[-1]
            else compressed
        )[:-1]

    for batch in batches:
        yield pa.record_batch(
            {"value": pa.array(map(compress_records, zip(*batch.columns)), pa.binary())}
        )


def _iter_raw_records(
    chunks: Iterator[bytes],
) -> Iterator[tuple[int, str, bytes, str | None]]:
    """Yield (offset, header, block, problem) for each record, given a file's chunks split on blank lines."""
    offset = 0
    sep_len = len(_BLANK_LINE)
    remainder = b""
    while (chunk := remainder or next(chunks, None)) is not None:
        start = offset + len(chunk) - len(chunk.lstrip())
        offset = offset + len(chunk) + sep_len
        remainder = b""
        if not (header_match := _HEADER.match(chunk)):
            if chunk.strip():
                yield start, "", chunk.lstrip(), "not_a_record"
            continue
        content_length = int(header_match[1])
        parts = []
        size = -sep_len
        while size < content_length and (part := next(chunks, None)) is not None:
            parts.append(part)
            size += len(part) + sep_len
        block = _BLANK_LINE.join(parts)
        # If a block ends in a line break, the separator matches early and the remainder contains the next header.
        block, remainder = block[:content_length], block[content_length:]
        offset += len(block) + (0 if remainder else sep_len)
        problem = (
            "truncated"
            if size < content_length
            else "wrong_length" if remainder[:sep_len].strip() else None
        )
        yield start, chunk.lstrip().decode(errors="replace"), block, problem


def _frame(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(batch["file"].to_pylist(), batch["piece"].to_pylist())
    )
    buffer, buffer_size = [], 0
    for file, file_rows in itertools.groupby(rows, itemgetter(0)):
        chunks = (
            chunk for _, content in file_rows for chunk in content.split(_BLANK_LINE)
        )
        for offset, header, block, problem in _iter_raw_records(chunks):
            buffer.append((file, offset, header, block, problem))
            buffer_size += len(file) + len(header) + len(block)
            if buffer_size >= _BATCH_BYTES:
                yield pa.record_batch(list(zip(*buffer)), schema=_RAW_RECORD_SCHEMA)
                buffer, buffer_size = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=_RAW_RECORD_SCHEMA)


def _parse_records(raw_records: DataFrame) -> DataFrame:
    def get_header(name: str) -> Column:
        return F.get(field_values(F.col("headers"), name), 0)

    def strip_brackets(uri: Column) -> Column:
        return F.btrim(uri, F.lit("<>"))

    head_bytes = F.substring_index(
        F.col("block").cast("string"), _BLANK_LINE.decode(), 1
    ).cast("binary")
    http_body = F.substr("block", F.length("http_head") + len(_BLANK_LINE) + 1)
    records = (
        raw_records.select(
            "*", evaluate_once(parse_named_fields(F.col("header")).alias("headers"))
        )
        .withColumn(
            "http_head",
            F.when(
                F.lower(get_header("content-type")).startswith("application/http"),
                head_bytes,
            ),
        )
        .withColumn("payload", F.coalesce(http_body, "block"))
        .withColumns(
            {
                "payload_digest": F.sha1("payload"),
                "record_type": F.lower(get_header("warc-type")),
            }
        )
    )
    declared_digest = F.nullif(
        F.regexp_extract(F.upper(get_header("warc-payload-digest")), "^SHA-?1:(.+)", 1),
        F.lit(""),
    )
    digest_matches = declared_digest.isin(
        _base32(F.col("payload_digest")), F.upper("payload_digest")
    )
    wrong_digest = F.when(
        (F.col("record_type") != "revisit") & ~digest_matches, "wrong_digest"
    )
    http_head = F.decode("http_head", "ISO-8859-1")
    status = F.get(F.regexp_extract_all(http_head, F.lit(r"\AHTTP/\S+ (\d{3})")), 0)
    return records.select(
        "file",
        "offset",
        strip_brackets(get_header("warc-record-id")).alias("record_id"),
        "record_type",
        get_header("warc-target-uri").alias("target_uri"),
        get_header("warc-date").try_cast("timestamp").alias("captured_at"),
        F.transform(
            field_values(F.col("headers"), "warc-concurrent-to"), strip_brackets
        ).alias("concurrent_to"),
        strip_brackets(get_header("warc-refers-to")).alias("refers_to"),
        "headers",
        status.cast("int").alias("http_status"),
        http_head.alias("http_head"),
        "payload",
        F.length("payload").cast("long").alias("payload_bytes"),
        "payload_digest",
        F.coalesce("problem", wrong_digest).alias("problem"),
    )
