"""Strict JSON parsing with an explicit schema, plus a fast path for payloads with a known layout.

Nearly all payloads in a feed share the same layout. A payload that matches the layout's regex needs no further
validation, and extracting its values as substrings is several times faster than parsing it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickspark.functions import as_column

# Regexes for values that need no further validation: strings without escapes and numbers that fit their types.
STRING_PATTERN = r'"[^"\\\x00-\x1f]*"'
AMOUNT_PATTERN = r'"\d{1,20}\.\d{1,8}"'
INTEGER_PATTERN = r"[1-9]\d{0,17}"
MILLIS_PATTERN = r"[1-9]\d{0,13}"
BOOLEAN_PATTERN = "(?:true|false)"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def build_object_pattern(field_patterns: Mapping[str, str]) -> str:
    """Build a regex for a JSON object with exactly the given keys and value patterns, in order."""
    return (
        r"\{"
        + ", ?".join(f'"{key}": ?{pattern}' for key, pattern in field_patterns.items())
        + r"\}"
    )


def matches_object_pattern(column: str, pattern: str) -> Column:
    """Return whether the entire string matches a pattern from :func:`build_object_pattern`; false for null."""
    return F.coalesce(F.col(column).rlike(rf"\A{pattern}\z"), F.lit(False))


def extract_field(column: str, key: str, data_type: str, *, quoted: bool) -> Column:
    """Extract a key's value and cast it to ``data_type``. The string must satisfy :func:`matches_object_pattern`."""
    after_key = f"""substring_index({column}, '"{key}":', -1)"""
    quoted_value = f"""substring_index(substring_index({after_key}, '"', 2), '"', -1)"""
    unquoted_value = f"substring_index(substring_index({after_key}, ',', 1), '}}', 1)"
    return F.expr(f"CAST({quoted_value if quoted else unquoted_value} AS {data_type})")


def with_parsed_json(
    df: DataFrame, output_col: str, payload: Column, fields_ddl: str
) -> DataFrame:
    """Add a struct column parsed from ``payload``, or null if the payload is not exactly one complete JSON object.

    Keys are case-sensitive. A field with a mismatched JSON type becomes null without affecting other fields.
    Spark ignores content after the object's closing brace. To detect it, the payload is also parsed as the first
    element of an array, followed by a sentinel containing the payload's own hash, which the payload cannot forge.
    """
    sentinel = F.md5(payload)
    parsed_array = F.from_json(
        F.concat(F.lit("["), payload, F.lit(',{"seal":"'), sentinel, F.lit('"}]')),
        "array<struct<seal: string>>",
        _STRICT_JSON_OPTIONS,
    )
    is_single_object = F.exists(
        F.array(parsed_array),
        lambda arr: (F.size(arr) == 2) & (F.get(arr, 1)["seal"] == sentinel),
    )
    return df.withColumn(
        output_col,
        F.when(
            payload.rlike(r"^[ \t\r\n]*\{") & is_single_object,
            F.from_json(payload, f"struct<{fields_ddl}>", _STRICT_JSON_OPTIONS),
        ),
    )


def variant_as_string(value: Column | str) -> Column:
    """Return a ``variant`` value as a string if it holds a JSON string, otherwise null."""
    value = as_column(value)
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))
