"""Reproduce the live detector's scores for recorded candle revisions without running a job per batch.

A revision's baseline is its symbol's latest candles as of that batch. Consecutive batches are grouped
into segments (the ``stretch`` column). Candles are never deleted, so the latest candles after a segment
depend only on the latest ones before it and within it. Segments are therefore summarised in parallel,
the summaries are scanned in order, and each segment is then replayed from its exact initial state.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickspark.functions.amounts import SCALE
from tickspark.functions.clock import floor_div
from tickspark.operators.detector import (
    DEFAULT_RULE,
    METRICS,
    SCORED_COLUMNS,
    DetectionRule,
    anomalies,
    get_latest_candles,
    filter_scorable,
    score_against_baselines,
)
from tickspark.operators.lookup import LookupTable
from tickspark.operators.series import top_n_per_key
from tickspark.session import run_concurrently, materialize

# Batches per segment, by count rather than id range. About one day at one batch every 20 seconds.
STRETCH_BATCHES = 4_096


def _select_replay_columns(candles: DataFrame, *extra: Column | str) -> DataFrame:
    """Select the columns needed for replay, converting ``window_start`` to epoch microseconds."""
    return candles.select(*SCORED_COLUMNS, *extra).withColumn(
        "window_start", F.unix_micros("window_start")
    )


def _newest_after_each_step(
    table: pa.Table, step_col: str, lookback: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each step's first row index and the row indices of its latest candles, padded with -1.

    ``table`` must be sorted by ``step_col``. The search runs from newest to oldest candle and is vectorised
    across steps, each of which skips candles that first appear in a later step.
    """
    steps = table[step_col].fill_null(np.iinfo(np.int64).min).to_numpy()
    step_starts = np.flatnonzero(np.append(True, steps[1:] != steps[:-1]))
    step_ends = np.append(step_starts[1:], len(steps)) - 1
    _, first_seen, candle_ids = np.unique(
        table["window_start"].to_numpy(), return_index=True, return_inverse=True
    )
    versions = np.sort(candle_ids * len(steps) + np.arange(len(steps)))
    row_indices, cursors = (
        np.full((len(step_starts), lookback), -1),
        np.maximum.accumulate(candle_ids)[step_ends],
    )

    def filter_not_yet_visible(indices: np.ndarray) -> np.ndarray:
        return indices[
            (cursors[indices] >= 0)
            & (first_seen[np.maximum(cursors[indices], 0)] > step_ends[indices])
        ]

    for rank in range(lookback):
        pending = np.arange(len(step_starts))
        while len(pending := filter_not_yet_visible(pending)):
            cursors[pending] -= 1
        latest_version = versions[
            np.searchsorted(versions, cursors * len(steps) + step_ends, "right") - 1
        ] % len(steps)
        row_indices[:, rank], cursors = (
            np.where(cursors >= 0, latest_version, -1),
            cursors - 1,
        )
    return step_starts, row_indices


def _segment_initial_states(summaries: pa.Table, lookback: int) -> pa.Table:
    """Return the latest candles preceding each segment of a single symbol."""
    ordered = summaries.sort_by("batch_id", null_placement="at_start")
    segment_starts, row_indices = _newest_after_each_step(ordered, "stretch", lookback)
    previous_segments, ranks = np.nonzero(row_indices[:-1] >= 0)
    initial_candles = ordered.take(row_indices[previous_segments, ranks]).select(
        SCORED_COLUMNS
    )
    return initial_candles.append_column(
        "stretch", ordered["stretch"].take(segment_starts[previous_segments + 1])
    )


def _offsets(amounts: pa.ChunkedArray, row_indices: np.ndarray) -> np.ndarray:
    """Return each amount minus the first in its baseline, subtracting exactly on the decimals' two 64-bit words."""
    words = np.frombuffer(
        pa.concat_arrays(amounts.chunks).buffers()[1], np.int64, 2 * len(amounts)
    )
    low = words[::2].view(np.uint64)[row_indices]
    high = words[1::2][row_indices]
    low_diff = (low - low[:, :1]).view(np.int64)
    high_diff = high - high[:, :1] - (low < low[:, :1]) + (low_diff < 0)
    return np.where(
        row_indices >= 0, (high_diff * 2.0**64 + low_diff) / 10**SCALE, np.nan
    )


def _baselines_per_batch(segment: pa.Table, lookback: int) -> pa.Table:
    """Compute a single symbol's baseline after each batch in a segment, relative to its latest candle."""
    ordered = segment.sort_by("batch_id", null_placement="at_start")
    batch_starts, row_indices = _newest_after_each_step(ordered, "batch_id", lookback)
    columns = {
        name: ordered[name].take(batch_starts) for name in ("symbol", "batch_id")
    }
    columns["candle_count"] = (row_indices >= 0).sum(axis=1)
    for metric, value_col in METRICS.items():
        offsets = _offsets(ordered[value_col], row_indices)
        columns[f"{metric}_anchor"] = ordered[value_col].take(row_indices[:, 0])
        columns[f"{metric}_centre"] = np.nanmean(offsets, axis=1)
        columns[f"{metric}_deviation"] = np.nanstd(offsets, axis=1)
    return pa.table(columns)


def revision_anomalies(
    updates: DataFrame, stored: DataFrame, rule: DetectionRule = DEFAULT_RULE
) -> DataFrame:
    """Detect anomalies in candle updates, scoring each against the table state as of the end of its batch."""
    segment_id = floor_div(
        F.row_number().over(Window.orderBy("batch_id")).cast("bigint"), STRETCH_BATCHES
    )
    revisions, segment_lookup = run_concurrently(
        updates.sparkSession,
        lambda: materialize(
            filter_scorable(
                updates, "batch_id", F.col("batch_time").alias("detected_at")
            ).distinct()
        ),
        lambda: LookupTable(
            updates.select("batch_id").distinct().withColumn("stretch", segment_id)
        ),
    )
    # Only a batch's latest candles can be part of a baseline, which bounds the segment size.
    candidates = top_n_per_key(
        revisions, ["symbol", "batch_id"], [F.desc("window_start")], rule.lookback
    )
    candidates = _select_replay_columns(
        segment_lookup.joined_to(candidates, ["batch_id"]), "batch_id", "stretch"
    )
    recency_rank = F.dense_rank().over(
        Window.partitionBy("symbol", "stretch").orderBy(F.desc("window_start"))
    )
    summaries = (
        candidates.withColumn("age", recency_rank)
        .filter(F.col("age") <= rule.lookback)
        .drop("age")
    )
    initial_candles = _select_replay_columns(
        get_latest_candles(filter_scorable(stored), rule.lookback)
    )
    history = summaries.unionByName(initial_candles, allowMissingColumns=True)
    initial_states = history.groupBy("symbol").applyInArrow(
        lambda table: _segment_initial_states(table, rule.lookback),
        history.select(*SCORED_COLUMNS, "stretch").schema,
    )
    segments = candidates.unionByName(initial_states, allowMissingColumns=True)
    metric_fields = (
        f"{metric}_anchor {segments.schema[value_col].dataType.simpleString()},"
        f" {metric}_centre double, {metric}_deviation double"
        for metric, value_col in METRICS.items()
    )
    baselines = segments.groupBy("symbol", "stretch").applyInArrow(
        lambda table: _baselines_per_batch(table, rule.lookback),
        f"symbol string, batch_id bigint, candle_count bigint, {', '.join(metric_fields)}",
    )
    scores = score_against_baselines(
        revisions, baselines, rule, keys=("symbol", "batch_id")
    )
    return anomalies(scores, rule, keep=("batch_id", "detected_at"))
