"""Tests for candle aggregation and anomaly detection, using cases small enough to verify by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import at, make_flat_candles, frame, collect_sorted_rows
from tickspark.operators import detector
from tickspark.operators.alerts import alert_body
from tickspark.operators.candles import build_candles, resample_candles, hourly_candles
from tickspark.operators.ticks import ARRIVAL_ORDER, TICK_ORDER
from tickspark.sources.tables import (
    ANOMALIES,
    CANDLE_KEY,
    OHLCV_COLUMNS,
    RAW_TICKS,
    STORED_CANDLES,
)

TICKS = [
    (1, "AAA", 100, 1, at(0)),
    (2, "AAA", 105, 2, at(seconds=20)),
    (3, "AAA", 102, 1.5, at(milliseconds=59_999)),
    (4, "AAA", 95, 0.5, at(seconds=40)),
    (5, "AAA", 103, 1, at(1)),
    (6, "AAA", 99, 2, at(60, milliseconds=-1)),
    (7, "AAA", 110, 1, at(60)),
    (8, "BBB", 11, 3, at(seconds=30)),
    (9, "BBB", 10, 4, at(seconds=30)),
]

# Case name -> (close prices in time order, expected z-score of the last close, whether it is an anomaly).
CASES = {
    "warming up": ([10] * 3 + [20], None, False),
    "five candles cannot exceed two": ([10] * 4 + [20], 2.0, False),
    "first possible alert": ([10] * 5 + [20], 2.236068, True),
    "negative": ([10] * 5 + [5], -2.236068, True),
    "population deviation": ([10] * 4 + [13, 20], 2.134160, True),
    "flat": ([0.1] * 20, None, False),
    "outlier still in the baseline": ([1000] + [10] * 18 + [20], -0.185476, False),
    "outlier just left the baseline": ([1000] + [10] * 19 + [20], 4.358899, True),
    "tie at the threshold": (["61700.00"] * 16 + ["61700.01"] * 4, 2.0, False),
    "smallest step on a huge price": (
        ["1e19"] * 5 + ["10000000000000000000.00000001"],
        2.236068,
        True,
    ),
}


def test_candles_order_ticks_by_trade_time_and_break_ties_by_id(spark):
    candles_df = build_candles(frame(spark, RAW_TICKS, TICKS), TICK_ORDER)
    assert collect_sorted_rows(candles_df, *CANDLE_KEY, *OHLCV_COLUMNS) == [
        ("AAA", at(0), 100, 105, 95, 102, 5),
        ("AAA", at(1), 103, 103, 103, 103, 1),
        ("AAA", at(59), 99, 99, 99, 99, 2),
        ("AAA", at(60), 110, 110, 110, 110, 1),
        ("BBB", at(0), 11, 11, 10, 10, 7),
    ]


def test_candles_support_arrival_order(spark):
    candles_df = build_candles(frame(spark, RAW_TICKS, TICKS), ARRIVAL_ORDER)
    assert collect_sorted_rows(candles_df, *CANDLE_KEY, "close_price")[0] == (
        "AAA",
        at(0),
        95,
    )


def test_hourly_rollup_matches_direct_aggregation(spark):
    ticks_df = frame(spark, RAW_TICKS, TICKS)
    expected_df = build_candles(ticks_df, TICK_ORDER, width="1 hour")
    assert collect_sorted_rows(
        hourly_candles(build_candles(ticks_df, TICK_ORDER))
    ) == collect_sorted_rows(expected_df, *CANDLE_KEY, *OHLCV_COLUMNS)


def test_resample_rejects_intervals_that_are_not_multiples(spark):
    with pytest.raises(ValueError, match="multiple"):
        resample_candles(STORED_CANDLES.empty(spark), [5, 12])


@pytest.fixture(scope="module")
def last_scores(spark):
    """Score each case's last close against both baselines. The series cross midnight, so they span two time slices."""
    rows = [
        row
        for name, (closes, _, _) in CASES.items()
        for row in make_flat_candles(name, closes, first_minute=2 - len(closes))
    ]
    candles_df = frame(spark, STORED_CANDLES, rows)
    is_last_price = (F.col("anomaly_type") == "price") & (
        F.col("window_start") == at(1)
    )
    baselines_df = detector.latest_baselines(detector.get_latest_candles(candles_df))
    scores_by_baseline = {
        "rolling": detector.rolling_scores(candles_df),
        "latest": detector.score_against_baselines(
            detector.filter_scorable(candles_df), baselines_df
        ),
    }
    return {
        baseline: (
            dict(
                collect_sorted_rows(
                    scores_df.filter(is_last_price), "symbol", "z_score"
                )
            ),
            collect_sorted_rows(
                detector.anomalies(scores_df.filter(is_last_price)), "symbol"
            ),
        )
        for baseline, scores_df in scores_by_baseline.items()
    }


@pytest.mark.parametrize("baseline", ["rolling", "latest"])
@pytest.mark.parametrize("name", CASES)
def test_z_scores_and_anomaly_flags(last_scores, baseline, name):
    scores, flagged_symbols = last_scores[baseline]
    _, expected_score, is_anomaly = CASES[name]
    assert scores[name] == (expected_score and pytest.approx(expected_score, abs=1e-6))
    assert ((name,) in flagged_symbols) == is_anomaly


def test_only_latest_baseline_scores_late_candle_against_newer_candles(spark):
    candles_df = frame(
        spark, STORED_CANDLES, make_flat_candles("AAA", [50] + [9, 11] * 10)
    )
    assert collect_sorted_rows(detector.latest_baseline_anomalies(candles_df)) == [
        ("AAA", at(0), "price", pytest.approx(40.0))
    ]
    assert collect_sorted_rows(detector.rolling_anomalies(candles_df)) == []


def test_z_scores_are_shift_invariant(spark):
    closes = [Decimal(i * i % 17) / 10**8 for i in range(30)]
    original_df, shifted_df = (
        frame(
            spark,
            STORED_CANDLES,
            make_flat_candles("A", [close + shift for close in closes]),
        )
        for shift in (0, 10**15)
    )
    columns = ("window_start", "anomaly_type", "z_score")
    assert collect_sorted_rows(
        detector.rolling_scores(original_df), *columns
    ) == collect_sorted_rows(detector.rolling_scores(shifted_df), *columns)


def test_alert_body(spark):
    anomalies_df = frame(
        spark,
        ANOMALIES,
        [(1, "AAA", at(6), "price", "2.2360675", at(5, microseconds=999_999))],
    )
    expected = '{"content":"Symbol: AAA\\nAnomaly Type: price\\nZ-Score: 2.236068\\nWindow Start: 2024-01-01 00:05:00"}'
    assert collect_sorted_rows(anomalies_df.select(alert_body().alias("body"))) == [
        (expected,)
    ]
