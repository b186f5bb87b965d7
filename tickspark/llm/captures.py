"""Assemble WARC records into captures, with one nested row per fetch.

A crawler writes the request, response and metadata as separate records, in any order and possibly in different
files, linked by ``WARC-Concurrent-To``. Crawlers differ in which record references the other, and a metadata
record may reference only the request, so links are followed transitively in both directions.
The traversal uses only ids; payloads are joined once, at the end.

Unmatched records are preserved. A request or metadata record that is not linked to a response becomes its own
capture with a null response. A record without an id is assigned one from its file and offset. A record linked to
several responses goes to the nearest, with ties broken by the smallest id. Records are deduplicated by id.
Other columns are ignored, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickspark.llm.scratch import Workspace, saved
from tickspark.llm.warc import RESPONSE_RECORD_TYPES, field_values, parse_named_fields
from tickspark.operators.lookup import LookupTable

COMPANION_TYPES = ("request", "metadata")

_PAYLOAD_COLUMNS = ("payload", "payload_bytes", "payload_digest")
_LOCATION_COLUMNS = ("record_id", "file", "offset", "problem")
_RESPONSE_COLUMNS = (
    *_LOCATION_COLUMNS,
    "record_type",
    "refers_to",
    "http_status",
    "http_head",
    *_PAYLOAD_COLUMNS,
)


def assemble_captures(records: DataFrame) -> DataFrame:
    """Group the output of :func:`tickspark.llm.warc.read_records` into one row per response, revisit or resource.

    Returns capture_id (that record's id), target_uri, captured_at, the ``response`` struct, and the ``requests``
    and ``metadata`` arrays sorted by record id. A revisit takes the payload of the record it refers to. If that
    record is missing, the payload is null and the problem is "missing_original".
    """
    record_id = F.coalesce("record_id", F.concat_ws("#", "file", "offset"))
    capture_records = records.filter(
        F.col("record_type").isin(*RESPONSE_RECORD_TYPES, *COMPANION_TYPES)
    ).select(*_RESPONSE_COLUMNS, "target_uri", "captured_at", "concurrent_to")
    records = _deduplicate_records(
        saved(
            capture_records.withColumns(
                {"record_id": record_id, "row": F.monotonically_increasing_id()}
            )
        )
    )
    is_response = F.col("record_type").isin(*RESPONSE_RECORD_TYPES)
    responses = records.filter(is_response)
    companions = records.filter(~is_response)
    assigned_companions = companions.join(
        _resolve_capture_ids(records, responses, companions), "record_id", "left"
    )

    def collect_records(record_type: str, *content_cols: Column | str) -> Column:
        return F.sort_array(
            F.collect_list(
                F.when(
                    F.col("record_type") == record_type,
                    F.struct(*_LOCATION_COLUMNS, *content_cols),
                )
            )
        )

    companions_by_capture = assigned_companions.groupBy(
        F.coalesce("capture_id", "record_id").alias("capture_id")
    ).agg(
        F.min("target_uri").alias("asked_uri"),
        F.min("captured_at").alias("asked_at"),
        collect_records("request", "http_head", "payload").alias("requests"),
        collect_records(
            "metadata",
            parse_named_fields(F.col("payload").cast("string")).alias("fields"),
            "payload",
        ).alias("metadata"),
    )
    responses_by_capture = _resolve_revisit_payloads(responses).select(
        F.col("record_id").alias("capture_id"),
        "target_uri",
        "captured_at",
        F.struct(*_RESPONSE_COLUMNS).alias("response"),
    )
    return responses_by_capture.join(
        companions_by_capture, "capture_id", "full"
    ).select(
        "capture_id",
        F.coalesce("target_uri", "asked_uri").alias("target_uri"),
        F.coalesce("captured_at", "asked_at").alias("captured_at"),
        "response",
        *(F.coalesce(name, F.array()).alias(name) for name in ("requests", "metadata")),
    )


def archived_pages(captures: DataFrame) -> DataFrame:
    """Reconstruct the pages written by :func:`tickspark.llm.warc.write_archives` from their assembled captures.

    Returns page_id, payload_bytes, payload_digest, record_type, refers_to (for a revisit, its original's page_id), url
    and html. The id and url come from the capture's metadata record, and the other columns from its response.
    """

    def get_metadata_field(name: str) -> Column:
        return F.get(field_values(F.flatten("metadata.fields"), name), 0)

    pages = saved(
        captures.filter(F.col("response").isNotNull()).select(
            "capture_id",
            get_metadata_field("page-id").try_cast("long").alias("page_id"),
            F.try_url_decode(get_metadata_field("page-url")).alias("url"),
            *(
                f"response.{name}"
                for name in ("record_type", "refers_to", *_PAYLOAD_COLUMNS)
            ),
        )
    )
    original_ids = pages.select(
        F.col("capture_id").alias("refers_to"), F.col("page_id").alias("original_id")
    )
    return _join_originals(pages, original_ids).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("original_id").alias("refers_to"),
        "url",
        F.col("payload").cast("string").alias("html"),
    )


def _deduplicate_records(records: DataFrame) -> DataFrame:
    """Keep one record per id, preferring valid records over corrupt ones, then the first by file and offset."""
    duplicate_ids = LookupTable(
        records.groupBy("record_id").count().filter("count > 1").drop("count")
    )
    if not duplicate_ids.count:
        return records
    first_row = F.min(F.struct("problem", "file", "offset", "row"))["row"].alias(
        "first"
    )
    first_row_lookup = LookupTable(
        duplicate_ids.joined_to(records, ["record_id"])
        .groupBy("record_id")
        .agg(first_row)
    )
    return first_row_lookup.joined_to(records, ["record_id"], "left").filter(
        "first IS NULL OR first = row"
    )


def _resolve_capture_ids(
    records: DataFrame, responses: DataFrame, companions: DataFrame
) -> DataFrame:
    """Find the ``capture_id`` of each request or metadata record linked to a response, using breadth-first search."""
    directed_edges = records.select(
        "record_id", F.explode("concurrent_to").alias("other")
    )
    undirected_edges = directed_edges.union(directed_edges.select("other", "record_id"))
    edges = undirected_edges.join(companions, "record_id", "left_semi")
    frontier = responses.select("record_id", F.col("record_id").alias("capture_id"))
    assignments = frontier.limit(0)
    with Workspace(records.sparkSession) as workspace:
        edges = workspace.table(edges)
        while not edges.isEmpty() and not frontier.isEmpty():
            candidates = edges.join(
                frontier.withColumnRenamed("record_id", "other"), "other"
            )
            frontier = saved(
                candidates.groupBy("record_id").agg(
                    F.min("capture_id").alias("capture_id")
                )
            )
            assignments = assignments.unionByName(frontier)
            edges = workspace.table(edges.join(frontier, "record_id", "left_anti"))
    return assignments


def _join_originals(df: DataFrame, originals: DataFrame) -> DataFrame:
    """Left-join revisits to their originals on ``refers_to``. The key may be skewed, with many revisits per original."""
    is_revisit = (F.col("record_type") == "revisit") & F.col("refers_to").isNotNull()
    revisits = df.filter(is_revisit)
    originals_lookup = LookupTable(
        originals.join(
            revisits.select("refers_to").distinct(), "refers_to", "left_semi"
        )
    )
    enriched_revisits = originals_lookup.joined_to(revisits, ["refers_to"], "left")
    return df.filter(~is_revisit).unionByName(
        enriched_revisits, allowMissingColumns=True
    )


def _resolve_revisit_payloads(responses: DataFrame) -> DataFrame:
    is_revisit = F.col("record_type") == "revisit"
    originals = responses.filter(~is_revisit).select(
        F.col("record_id").alias("refers_to"),
        *(F.col(name).alias(f"original_{name}") for name in _PAYLOAD_COLUMNS),
    )
    resolved_cols = {
        name: F.when(is_revisit, F.col(f"original_{name}")).otherwise(F.col(name))
        for name in _PAYLOAD_COLUMNS
    }
    problem = F.coalesce(
        "problem",
        F.when(
            is_revisit & F.col("original_payload_bytes").isNull(), "missing_original"
        ),
    )
    return _join_originals(responses, originals).withColumns(
        {**resolved_cols, "problem": problem}
    )
