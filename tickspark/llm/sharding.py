"""Size-balanced sharding by sample-based range partitioning. Uses only DataFrame functions.

A size-weighted sample of the keys gives quantile boundaries for many more ranges than shards. Exact range sizes
are then computed, oversized ranges are resampled and split, and consecutive ranges are grouped into shards.
Only the sample and the boundaries are collected to the driver, and both are bounded by the requested number
of ranges.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickspark.llm.columns import bind, constant, uniform, row_struct
from tickspark.llm.scratch import Workspace

Key = tuple[int, int]

_MIN_INT64 = -(2**63)
# A range is oversized when it exceeds this multiple of the target range size.
_MAX_RANGE_SKEW = 2


class _Range(NamedTuple):
    number: int
    size: int
    rows: int
    lowest: Key
    highest: Key


def assign_shards(
    records: DataFrame,
    group: Column,
    member: Column,
    size: Column,
    n_shards: int,
    ranges_per_shard: int = 64,
    samples_per_range: int = 16,
) -> DataFrame:
    """Add ``shard`` and a contiguous ``slot`` index within it, ordered by the integer keys ``group`` and ``member``.

    A shard's total ``size`` differs from the mean by at most twice the target range size, or by one record if that
    is larger. Initial boundaries fall between groups; a group is split only if it makes a range oversized, so one
    that holds a third of the data spans a third of the shards. Null keys sort first, and a size that is null or
    below 1 counts as 1. Rows that match on both keys share a shard and get adjacent slots. Existing ``shard`` and
    ``slot`` columns are overwritten; all others are preserved regardless of name. Record contents of any length
    pass through unchanged. Empty input gives empty output.
    """
    null_key = F.lit(_MIN_INT64)
    key = F.struct(
        F.coalesce(group.cast("long"), null_key).alias("major"),
        F.coalesce(member.cast("long"), null_key).alias("minor"),
    )
    with Workspace(records.sparkSession) as workspace:
        keys = workspace.table(
            records.select(
                key.alias("key"), F.greatest(size.cast("long"), F.lit(1)).alias("size")
            )
        )
        bounds, ranges = _compute_balanced_ranges(
            keys, n_shards * ranges_per_shard, samples_per_range
        )
    assignments = constant(
        _assign_ranges_to_shards(ranges, len(bounds) + 1, n_shards),
        "array<array<long>>",
    )
    assignment = assignments[F.col("range")]
    rank = F.row_number().over(Window.partitionBy("range").orderBy("key")) - 1
    keyed = records.select(row_struct(), key.alias("key")).withColumn(
        "range", _range_index(F.col("key"), bounds)
    )
    sharded = keyed.select(
        "row",
        assignment[0].cast("int").alias("shard"),
        (assignment[1] + rank).alias("slot"),
    )
    row = (
        F.col("row").withField("shard", F.col("shard")).withField("slot", F.col("slot"))
    )
    return sharded.select(row.alias("row")).select("row.*")


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write the result of :func:`assign_shards` as Parquet, partitioned by shard, with each file sorted by slot."""
    file_index = F.floor(F.col("slot") / rows_per_file)
    ordered = sharded.repartition("shard", file_index).sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)


def _range_index(key: Column, bounds: Sequence[Key]) -> Column:
    """Return the number of range bounds less than or equal to the key, using binary search."""
    bound_structs = [{"major": major, "minor": minor} for major, minor in bounds]
    bounds_array = constant(bound_structs, "array<struct<major:long,minor:long>>")
    steps = constant(
        [2**bit for bit in reversed(range(len(bounds).bit_length()))], "array<int>"
    )

    def binary_search(value: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            return F.when(
                F.get(bounds_array, index + step - 1) <= value, index + step
            ).otherwise(index)

        return F.aggregate(steps, F.lit(0), advance)

    return bind(key, binary_search)


def _compute_balanced_ranges(
    keys: DataFrame, n_ranges: int, samples_per_range: int
) -> tuple[list[Key], list[_Range]]:
    target_size = (keys.agg(F.sum("size")).first()[0] or 1) / n_ranges
    initial_bounds = _sample_range_bounds(keys, target_size, samples_per_range, seed=0)
    bounds = sorted({(major, _MIN_INT64) for major, _ in initial_bounds})
    for attempt in itertools.count(1):
        bucketed_keys = keys.withColumn("range", _range_index(F.col("key"), bounds))
        range_stats = bucketed_keys.groupBy("range").agg(
            F.sum("size"), F.count("*"), F.min("key"), F.max("key")
        )
        ranges = sorted(
            _Range(n, size, n_rows, tuple(low), tuple(high))
            for n, size, n_rows, low, high in range_stats.collect()
        )
        oversized = [
            r
            for r in ranges
            if r.size > _MAX_RANGE_SKEW * target_size and r.lowest != r.highest
        ]
        if not oversized:
            return bounds, ranges
        keys_to_resample = bucketed_keys.filter(
            F.array_contains(
                constant([r.number for r in oversized], "array<int>"), F.col("range")
            )
        )
        refined_bounds = _sample_range_bounds(
            keys_to_resample, target_size, samples_per_range, seed=attempt
        )
        # Splitting at each oversized range's maximum key guarantees progress regardless of the sample.
        bounds = sorted({*bounds, *refined_bounds, *(r.highest for r in oversized)})


def _sample_range_bounds(
    keys: DataFrame, target_size: float, samples_per_range: int, seed: int
) -> list[Key]:
    """Estimate the start keys of ranges of ``target_size`` from a size-weighted sample.

    A hot key that fills a range by itself gets a boundary on both sides.
    """
    stride = target_size / samples_per_range
    sampled_keys = keys.filter(uniform("key", F.lit(seed)) * stride < F.col("size"))
    key_weights = sampled_keys.groupBy("key").agg(
        F.sum(F.greatest(F.col("size").cast("double"), F.lit(stride)))
    )
    bounds, current_size = [], 0.0
    for (major, minor), weight in sorted(key_weights.collect()):
        if current_size >= target_size or weight >= target_size:
            bounds.append((major, minor))
            current_size = 0.0
        current_size += weight
        if weight > _MAX_RANGE_SKEW * target_size and minor < -_MIN_INT64 - 1:
            bounds.append((major, minor + 1))
    return bounds


def _assign_ranges_to_shards(
    ranges: Sequence[_Range], n_ranges: int, n_shards: int
) -> list[tuple[int, int]]:
    """Return, for each range, the shard containing its midpoint and the slot of its first row."""
    total_size = sum(r.size for r in ranges)
    assignments = [(0, 0)] * n_ranges
    next_slot = [0] * n_shards
    cumulative_size = 0
    for key_range in ranges:
        shard = (2 * cumulative_size + key_range.size) * n_shards // (2 * total_size)
        assignments[key_range.number] = (shard, next_slot[shard])
        next_slot[shard] += key_range.rows
        cumulative_size += key_range.size
    return assignments
