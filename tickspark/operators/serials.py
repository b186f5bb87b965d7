"""Consecutive row numbering without moving all rows to a single partition."""

from __future__ import annotations

import itertools
import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickspark.session import materialize_with_metrics

# monotonically_increasing_id() stores the per-partition row index in this many low bits, and the partition id above.
_ROW_INDEX_BITS = 33


@dataclass(frozen=True)
class NumberedRows:
    """A materialized DataFrame and the count of rows that were assigned a number."""

    rows: DataFrame
    count: int


def add_row_numbers(
    df: DataFrame, name: str, only: Column | None = None, slot: str | None = None
) -> NumberedRows:
    """Add a column of consecutive row numbers starting at 1, following the input order if it is sorted.

    Rows are indexed within each partition during materialization, then offset by the row counts of earlier partitions.
    Only one count per partition is collected to the driver. If ``only`` is given, rows that do not match it get null.
    """
    condition = F.lit(True) if only is None else only
    df = df if only is None else df.sortWithinPartitions(only.desc())
    row_id = F.col(name)
    indexed = df.withColumn(name, F.monotonically_increasing_id()).withColumn(
        name, F.when(condition, row_id)
    )
    pid = F.shiftright(row_id, _ROW_INDEX_BITS).cast("int")
    stored, stats = materialize_with_metrics(
        indexed, slot, count=F.count(row_id), first=F.min(pid), last=F.max(pid)
    )
    offset = F.lit(0)
    if stats["first"] != stats["last"]:
        partition_sizes = dict(stored.groupBy(pid).count().collect())
        offsets = itertools.accumulate(
            (partition_sizes.get(index, 0) for index in range(stats["last"])), initial=0
        )
        offset = F.get(
            F.from_json(F.lit(json.dumps(list(offsets))), "array<bigint>"), pid
        )
    return NumberedRows(
        stored.withColumn(name, offset + row_id.bitwiseAND(2**_ROW_INDEX_BITS - 1) + 1),
        stats["count"],
    )
