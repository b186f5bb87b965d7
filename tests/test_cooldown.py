"""Tests comparing the time-sliced cooldown with a sequential reference implementation."""

from __future__ import annotations

import random
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import at, frame, collect_sorted_rows
from tickspark.functions.clock import MINUTE, SECOND
from tickspark.operators import cooldown
from tickspark.session import materialize, overridden
from tickspark.sources.tables import ANOMALIES


def reference_cooldown(
    batches: list[list[tuple]], cooldown_period: timedelta
) -> list[tuple]:
    alerts, state = [], {}
    for batch in batches:
        for anomaly_id, symbol, detected_at, anomaly_type, *_ in sorted(
            batch, key=lambda row: (row[2], row[0])
        ):
            last_alert_at, suppressed = state.get((symbol, anomaly_type), (None, 0))
            if last_alert_at is None or detected_at >= last_alert_at + cooldown_period:
                alerts.append((anomaly_id, detected_at, suppressed))
                state[symbol, anomaly_type] = detected_at, 0
            else:
                state[symbol, anomaly_type] = last_alert_at, suppressed + 1
    return sorted(alerts)


def make_overlapping_batches(seed: int) -> list[list[tuple]]:
    """Generate two batches of detections with skewed symbols, duplicate timestamps and overlapping time ranges."""
    rng = random.Random(seed)

    def make_detection(anomaly_id: int, first_minute: int) -> tuple:
        symbol = rng.choices("ABC", [30, 4, 1])[0]
        minute = first_minute + rng.randrange(1_200) / 2
        return anomaly_id, symbol, at(minute), rng.choice(["price", "volume"]), 3, None

    return [
        [make_detection(1_000 * batch_id + i, 500 * batch_id) for i in range(900)]
        for batch_id in range(2)
    ]


@pytest.mark.parametrize(
    ("per_slice", "chunk_rows"), [(1, 10_000), (3, 7), (64, 10_000)]
)
def test_matches_reference_across_slice_chunk_and_batch_boundaries(
    spark, monkeypatch, per_slice, chunk_rows
):
    monkeypatch.setattr(cooldown, "COOLDOWNS_PER_SLICE", per_slice)
    batches, alerts = make_overlapping_batches(per_slice), []
    state_df = (
        ANOMALIES.empty(spark).drop("ohlcv_ref").withColumn("held_back", F.expr("0L"))
    )
    with overridden(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(chunk_rows)}
    ):
        for batch in batches:
            throttled_df = materialize(
                cooldown.throttle_detections(
                    frame(spark, ANOMALIES, batch), state_df, 5 * MINUTE
                )
            )
            alerts += collect_sorted_rows(
                throttled_df.filter("id IS NOT NULL"), "id", "detected_at", "held_back"
            )
            state_df = throttled_df.filter("id IS NULL")
    assert sorted(alerts) == reference_cooldown(batches, timedelta(minutes=5))
    suppressed_in_state = sum(
        suppressed for (suppressed,) in collect_sorted_rows(state_df, "held_back")
    )
    assert sum(
        suppressed + 1 for *_, suppressed in alerts
    ) + suppressed_in_state == sum(map(len, batches))


def test_dense_slice_emits_entry_points_only_for_first_cooldown_period():
    seconds = np.arange(cooldown.COOLDOWNS_PER_SLICE * 300)
    timestamps = seconds * SECOND
    zeros = np.zeros_like(seconds)
    columns = {
        "id": seconds,
        "at": timestamps,
        "last_at": timestamps,
        "held_back": zeros,
        "passed": zeros,
        "resumes": zeros > 0,
    }
    entry_points = cooldown._compute_entry_points(pa.table(columns), 5 * MINUTE)
    assert entry_points["id"].to_pylist() == list(range(301))
    assert (entry_points["held_back"].to_numpy() + 1).sum() == len(seconds)
    assert entry_points["last_at"].to_pylist() == [*timestamps[-300:], timestamps[-300]]
