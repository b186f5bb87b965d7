"""Sessionisation: merge each key's events into runs, splitting wherever inactivity exceeds a maximum gap."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickspark.functions.clock import DAY, bucket_number, elapsed, offset_in_bucket

Folds = Mapping[str, Callable[[str], Column]]


def _merged(
    intervals: DataFrame,
    keys: Sequence[str],
    partition: Column,
    max_gap: int,
    agg_funcs: Folds,
) -> DataFrame:
    window = Window.partitionBy(*keys, "_part").orderBy("first_at", "last_at")
    previous_max_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    # Intervals with equal sort keys share a range frame, so they always get the same run number.
    return (
        intervals.withColumn("_part", partition)
        .withColumn(
            "_opens", (elapsed(previous_max_end, "first_at") > max_gap).cast("int")
        )
        .withColumn("_run", F.sum("_opens").over(window))
        .groupBy(*keys, "_part", F.coalesce("_run", F.lit(0)).alias("_run"))
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items()),
        )
        .drop("_part", "_run")
    )


def daily_runs(
    intervals: DataFrame, keys: Sequence[str], max_gap: int, agg_funcs: Folds
) -> DataFrame:
    """Merge intervals (``first_at`` to ``last_at``, within one UTC day) into runs that do not cross midnight.

    ``agg_funcs`` maps each other column to its aggregate function. Runs are also intervals and can be merged again.
    """
    return _merged(intervals, keys, bucket_number("first_at", DAY), max_gap, agg_funcs)


def near_midnight(max_gap: int) -> Column:
    """Return whether a daily run is within ``max_gap`` of midnight and could extend into an adjacent day."""
    return (offset_in_bucket("first_at", DAY) <= max_gap) | (
        offset_in_bucket("last_at", DAY) >= DAY - max_gap
    )


def across_days(
    runs: DataFrame, keys: Sequence[str], max_gap: int, agg_funcs: Folds
) -> DataFrame:
    """Merge daily runs across days. Only a key's runs near midnight, at most two per day, share a window partition."""
    return _merged(
        runs,
        keys,
        F.when(~near_midnight(max_gap), F.col("first_at")),
        max_gap,
        agg_funcs,
    )
