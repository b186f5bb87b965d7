"""Check that a task's memory usage does not grow with the number of weeks it processes."""

from __future__ import annotations

import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows
from tickspark.operators.recurrences import map_weeks

MINUTES = 7 * 24 * 60
MEGABYTE = 1024 * 1024


def trace_weekly_memory(spark, num_weeks: int, compute):
    """Run ``compute`` on each week in a single task, returning its ``values`` and the bytes then in use (``held``)."""

    def compute_with_tracing(row) -> tuple[np.ndarray, int]:
        if row.week == 0:
            tracemalloc.start()
        values, (allocated_bytes, _) = compute(row), tracemalloc.get_traced_memory()
        if row.week == num_weeks - 1:
            tracemalloc.stop()
        return values, allocated_bytes

    weeks_df = spark.range(num_weeks, numPartitions=1).select(
        F.lit("A").alias("symbol"), F.col("id").alias("week")
    )
    return map_weeks(
        weeks_df, compute_with_tracing, "values array<double>, held bigint"
    )


def test_returned_array_view_does_not_retain_base_array(spark):
    result_df = trace_weekly_memory(
        spark, 50, lambda row: np.full((40, MINUTES), float(row.week))[:, -1]
    )
    weeks, values, allocated_bytes = zip(
        *collect_sorted_rows(
            result_df.select("week", F.array_min("values").alias("value"), "held")
        )
    )
    assert weeks == values == tuple(range(50))
    assert max(allocated_bytes) < 8 * MEGABYTE


def test_full_week_results_do_not_accumulate_in_memory(spark):
    result_df = trace_weekly_memory(
        spark, 300, lambda row: np.full(MINUTES, float(row.week))
    )
    rows = collect_sorted_rows(
        result_df.select(
            "week",
            F.size("values").alias("size"),
            F.array_min("values").alias("value"),
            "held",
        )
    )
    assert [row[:3] for row in rows] == [(week, MINUTES, week) for week in range(300)]
    assert max(allocated_bytes for *_, allocated_bytes in rows) < 8 * MEGABYTE
