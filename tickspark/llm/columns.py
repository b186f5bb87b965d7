"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The six ASCII whitespace characters, for use inside a regex character class.
WHITESPACE_CHARS = r"\x20\x09-\x0D"


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Null text yields an empty array."""
    return F.array_remove(
        F.split(F.coalesce(text, F.lit("")), f"[{WHITESPACE_CHARS}]+"), ""
    )


def text_bytes(text: Column) -> Column:
    """Encode text as UTF-8, treating null as empty."""
    return F.coalesce(text.cast("binary"), F.lit(b""))


def document_key() -> Column:
    """Hash ``doc_id`` and ``text`` into a 16-byte join key that works even if ids are null or duplicated."""
    id_prefix = F.concat(
        F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":")
    )
    return F.unhex(F.md5(F.concat(id_prefix.cast("binary"), text_bytes(F.col("text")))))


def row_struct() -> Column:
    """Pack all columns into a struct named ``row`` to avoid name collisions with helper columns."""
    return F.struct("*").alias("row")


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, even when ``func`` uses it inside a higher-order array function."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def constant(value: object, data_type: str) -> Column:
    """Build a nested literal, sent to Spark as a single JSON string."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def div(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division that stays exact beyond double precision."""
    return F.call_function("div", dividend, F.lit(divisor))


def uniform(*cols: Column | str) -> Column:
    """Hash the columns to a pseudorandom number in [0, 1). It is deterministic, so task retries get the same value."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / float(2**53)


def with_exclusive_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    group_col: str,
    bucket: Column,
    order_cols: Sequence[str],
) -> DataFrame:
    """Add the sum of ``value`` over the preceding rows of each group, ordered by ``bucket``, then ``order_cols``.

    To avoid loading a whole group into one task, one window runs within each bucket and another over the bucket totals.
    """
    df = df.withColumns({"_cell": bucket, "_value": value})
    bucket_totals = df.groupBy(group_col, "_cell").agg(F.sum("_value").alias("_total"))
    bucket_offset = F.sum("_total").over(
        Window.partitionBy(group_col).orderBy("_cell")
    ) - F.col("_total")
    bucket_window = (
        Window.partitionBy(group_col, "_cell")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        df.withColumn(output_col, F.sum("_value").over(bucket_window) - F.col("_value"))
        .join(
            bucket_totals.select(group_col, "_cell", bucket_offset.alias("_before")),
            [group_col, "_cell"],
        )
        .withColumn(output_col, F.col(output_col) + F.col("_before"))
        .drop("_cell", "_value", "_before")
    )
