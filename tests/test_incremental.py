"""Check that incremental jobs match a full refresh without reading unrelated day partitions."""

from __future__ import annotations

import json
import random

import pytest

from tests.support import (
    assert_same_rows,
    at,
    make_flat_candles,
    frame,
    millis,
    collect_sorted_rows,
)
from tickspark.jobs import models
from tickspark.jobs.chain import run_incremental_pipeline
from tickspark.jobs.rescoring import rescore_affected_candles
from tickspark.operators.candles import hourly_candles
from tickspark.operators.detector import DetectionRule, rolling_anomalies
from tickspark.session import unique_name
from tickspark.sources.file_store import FileStore
from tickspark.sources.sinks import open_store
from tickspark.sources.tables import (
    ANOMALY_SUMMARY,
    CANDLES,
    FEED_FRAMES,
    HOURLY_CANDLES,
    TRADING_PAIRS,
)

MINUTES_PER_DAY = 24 * 60


def day(day_offset: int) -> str:
    return at(days=day_offset).date().isoformat()


class ReadTrackingStore(FileStore):
    """File store that records which day partitions were read; ``None`` denotes a full table scan."""

    days_read = frozenset()

    def read(self, table, days=None):
        self.days_read |= {None} if days is None else set(days)
        return super().read(table, days)


def test_rescoring_reads_enough_partitions_for_sparse_symbol_baseline(spark, tmp_path):
    rng, rows = random.Random(3), []
    for day_offset in range(12):
        for symbol, count in (("BUSY", 8), ("QUIET", 2)):
            rows += make_flat_candles(
                symbol,
                rng.sample(range(1, 999), count),
                first_minute=day_offset * MINUTES_PER_DAY,
            )
    store = ReadTrackingStore(spark, str(tmp_path))
    candles_df = frame(spark, CANDLES, rows)
    rule = DetectionRule(6, 3, 0.0)
    store.upsert(CANDLES, candles_df)
    last_affected_window = {"BUSY": at(4, days=6), "QUIET": at(days=8)}
    all_anomalies = rolling_anomalies(candles_df, rule).toArrow()
    affected_mask = [
        at(days=5) <= row["ohlcv_ref"] <= last_affected_window[row["symbol"]]
        for row in all_anomalies.to_pylist()
    ]
    assert sum(affected_mask) == 8 + 5 + 2 + 5
    assert_same_rows(
        rescore_affected_candles(store, [day(5)], rule).toArrow(),
        all_anomalies.filter(affected_mask),
    )
    assert store.days_read == {day(day_offset) for day_offset in range(2, 9)}


@pytest.mark.parametrize("sink", ["parquet", "catalog", "jdbc"])
def test_refresh_model_builds_requested_and_missing_days(
    spark, tmp_path, derby_url, sink
):
    store = open_store(
        spark,
        sink,
        derby_url if sink == "jdbc" else str(tmp_path / unique_name("store")),
    )
    store.create(CANDLES)
    for closes, day_offsets, refresh_days in (
        ([1, 2], (0, 1), []),
        ([7], (1, 2), [day(1)]),
        ([], (), []),
    ):
        rows = [
            row
            for day_offset in day_offsets
            for row in make_flat_candles(
                "A", closes, first_minute=day_offset * MINUTES_PER_DAY
            )
        ]
        store.upsert(CANDLES, frame(spark, CANDLES, rows))
        hourly_df = models.refresh_model(store, models.HOURLY_MODEL, refresh_days)
    assert collect_sorted_rows(hourly_df) == collect_sorted_rows(
        hourly_candles(store.read(CANDLES))
    )


def test_daily_incremental_runs_match_single_full_run(spark, tmp_path):
    def make_trade_frame(minute: int) -> tuple:
        # Synthetic feed frame with a price spike every ninth minute.
        price = 100 + minute % 3 + 50 * (minute % 9 == 1)
        data = {
            "e": "trade",
            "s": "A",
            "p": str(price),
            "q": "1",
            "T": millis(at(minute)),
        }
        return minute, at(minute), json.dumps({"data": data})

    def run_pipeline(store: FileStore, minutes: range) -> list[tuple]:
        pairs_df = frame(spark, TRADING_PAIRS, [("A", "A", "DOLR", True)])
        return collect_sorted_rows(
            run_incremental_pipeline(
                store,
                frame(
                    spark, FEED_FRAMES, [make_trade_frame(minute) for minute in minutes]
                ),
                pairs_df,
            )
        )

    full_store, daily_store = (
        FileStore(spark, str(tmp_path / name)) for name in ("whole", "daily")
    )
    minutes = range(MINUTES_PER_DAY - 30, MINUTES_PER_DAY + 30)
    assert run_pipeline(daily_store, minutes[:30]) + run_pipeline(
        daily_store, minutes[30:]
    ) + run_pipeline(daily_store, range(0)) == run_pipeline(full_store, minutes)
    for table in (HOURLY_CANDLES, ANOMALY_SUMMARY):
        assert len(expected := collect_sorted_rows(full_store.read(table))) == 2
        assert collect_sorted_rows(daily_store.read(table)) == expected
