"""Tests for alert quality: robust scores, scores on cleaned ticks, and price alerts as a trading signal."""

from __future__ import annotations

import random

import pytest

from tests.support import at, frame, collect_sorted_rows
from tickspark.jobs.backfill import CLEANED_CANDLES, REMOVED_TICKS, restate_anomalies
from tickspark.operators.backtest import mean_reversion_positions
from tickspark.sources.file_store import FileStore
from tickspark.sources.tables import RAW_TICKS, STORED_CANDLES


def test_restatement_retracts_adds_and_upholds_anomalies_idempotently(spark, tmp_path):
    """A bad print causes a price anomaly and masks the next one, and a duplicate trade causes a volume anomaly."""
    baseline_ticks = [(minute, "A", 100, 1, at(minute)) for minute in range(6)]
    invalid_ticks = [(10, "A", 1_000, 1, at(5.5)), (11, "A", 1_000, 1, at(5.5))]
    invalid_ticks += [(12, "A", 0, 0, at(5.2)), (13, "A", 9, 0, at(5.3))]
    later_ticks = [
        (14, None, 1, 1, at(5)),
        (20, "A", 104, 50, at(6)),
        (21, "LAST", 1, 1, at(0)),
        (22, "LAST", 9, 1, at(1)),
    ]
    store = FileStore(spark, str(tmp_path))
    for _ in range(2):
        restated_df = restate_anomalies(
            store, frame(spark, RAW_TICKS, baseline_ticks + invalid_ticks + later_ticks)
        )
        assert collect_sorted_rows(
            restated_df, "ohlcv_ref", "anomaly_type", "status", "z_after"
        ) == [
            (at(5), "price", "retracted", None),
            (at(5), "volume", "retracted", None),
            (at(6), "price", "added", pytest.approx(6**0.5)),
            (at(6), "volume", "upheld", pytest.approx(6**0.5)),
        ]
        assert collect_sorted_rows(
            store.read(REMOVED_TICKS), "id", "reject_reason"
        ) == [
            (10, "bad_print"),
            (11, "repeat"),
            (12, "non_positive_price"),
            (13, "non_positive_quantity"),
            (14, "missing_symbol"),
        ]
    assert collect_sorted_rows(store.read(CLEANED_CANDLES))[5] == (
        "A",
        at(5),
        100,
        100,
        100,
        100,
        1,
    )


def test_position_reverses_across_gap_and_signal_without_next_candle_is_dropped(spark):
    """Z-scores from the sixth candle on: 2.24 (short), 1.58, -2.2 (cover and go long), 0.9 (sell), then above 2."""
    closes = [100] * 5 + [110, 110, 80, 108, 100, 200, 200]
    minutes = [*range(7), *range(30_000, 30_005)]
    rows = [
        ("A", at(minute), 50 + i, 1, 1, close, None)
        for i, (minute, close) in enumerate(zip(minutes, closes))
    ]
    rows += [("A", at(7), 0, 1, 1, 5, 1), *(("LAPSES", *row[1:]) for row in rows[:6])]
    short_return = 1 - 58 / 56
    long_return = 59 / 58 - 1
    assert collect_sorted_rows(
        mean_reversion_positions(frame(spark, STORED_CANDLES, rows))
    ) == [
        (
            "A",
            at(6),
            "short",
            56,
            at(30_001),
            58,
            pytest.approx(short_return),
            pytest.approx(short_return),
        ),
        (
            "A",
            at(30_001),
            "long",
            58,
            at(30_002),
            59,
            pytest.approx(long_return),
            pytest.approx(short_return + long_return),
        ),
        ("A", at(30_004), "short", 61, None, None, None, None),
    ]
