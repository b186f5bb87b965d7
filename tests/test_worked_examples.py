"""End-to-end plan tests on small inputs, with results computed by hand independently of the SQL specifications."""

from __future__ import annotations

import json
import math
from decimal import Decimal

import pytest

from tests.support import (
    at,
    make_flat_candles,
    make_message,
    millis,
    collect_sorted_rows,
    write_recording,
)
from tickspark.plans.catalog import all_plans
from tickspark.sources.sinks import open_job_store
from tickspark.sources.tables import (
    ANOMALIES,
    FEED_FRAMES,
    RAW_TICKS,
    TRADE_MESSAGES,
    get_quarantine_table,
)

PLANS = all_plans()
OHLCV = ("open_price", "high_price", "low_price", "close_price", "volume")


@pytest.fixture
def recording(tmp_path):
    return lambda **rows_by_table: write_recording(
        tmp_path / "recording", **rows_by_table
    )


@pytest.fixture
def store(spark, tmp_path):
    return open_job_store(spark, str(tmp_path / "store"))


def test_each_revision_is_scored_against_its_batch_snapshot_and_logged_once(
    spark, recording, store
):
    price_spike = (1, at(6), "A", at(5), 16, 16, 16, 16, 1)
    volume_spike = (4, at(7), "A", at(5), 10, 16, 10, 10, 7)
    unmatched_updates = [
        (1, at(6), symbol, at(5), 99, 99, 99, 99, 99) for symbol in (None, "a")
    ]
    data_dir = recording(
        stored_candles=make_flat_candles("A", [10] * 5),
        candle_updates=[price_spike, price_spike, volume_spike, *unmatched_updates],
    )
    # In a set of five equal values and one outlier, the outlier has a z-score of sqrt(5).
    expected_z_score = pytest.approx(math.sqrt(5))
    for _ in range(2):
        actual = collect_sorted_rows(
            PLANS["score_candle_updates"](spark, data_dir, store.root)
        )
        assert actual == [
            (1, "A", at(5), "price", expected_z_score, at(6)),
            (4, "A", at(5), "volume", expected_z_score, at(7)),
        ]
        assert store.count(ANOMALIES) == 2


def test_bad_print_must_strictly_exceed_threshold_against_both_adjacent_ticks(
    spark, recording
):
    prices = [200, 100, 105, 100, 106, 100, 100, 94, 100, 95, 100, 300]
    ticks = [
        (n, "A", price, None, at(days=n // 2)) for n, price in enumerate(prices)
    ] + [(99, "A", 0, 1, at(days=1))]
    bad_prints_df = PLANS["bad_price_prints"](spark, recording(raw_ticks=ticks))
    assert collect_sorted_rows(
        bad_prints_df, "id", "previous_price", "price", "next_price", "direction"
    ) == [
        (4, 100, 106, 100, "up"),
        (7, 100, 94, 100, "down"),
        (8, 94, 100, 95, "up"),
    ]


def test_rolling_ticker_excludes_candles_after_exactly_24h_and_ignores_nulls(
    spark, recording
):
    candles = [
        ("A", at(0), 10, 50, 5, 20, 1),
        ("A", at(1439), 20, 30, 15, 25, 2),
        ("A", at(1440), 25, None, 18, 30, None),
        ("A", at(4000), None, None, None, None, None),
    ]
    assert collect_sorted_rows(
        PLANS["rolling_24h_ticker"](spark, recording(stored_candles=candles))
    ) == [
        ("A", at(0), 1, 50, 5, 1, 1.0),
        ("A", at(1439), 2, 50, 5, 3, 1.5),
        ("A", at(1440), 2, 30, 15, 2, 0.5),
        ("A", at(4000), 1, None, None, None, None),
    ]


def test_indicators_carry_their_state_across_weeks(spark, recording):
    candles = [
        ("A", at(days=10 * n), close, close, close, close, 1)
        for n, close in enumerate([10, 23, None, 9])
    ]
    indicators_df = PLANS["smoothed_indicators"](
        spark, recording(stored_candles=candles)
    )
    slow_ema = 10 + 26 / 27
    assert [
        row[1:]
        for row in collect_sorted_rows(
            indicators_df, "window_start", "ema_12", "ema_26", "rsi_14", "atr_14"
        )
    ] == [
        (10, 10, None, None),
        pytest.approx((12, slow_ema, 100, 13)),
        pytest.approx(
            (
                12 - 6 / 13,
                slow_ema + (9 - slow_ema) * 2 / 27,
                100 * 169 / 183,
                13 + 1 / 14,
            )
        ),
    ]


def test_asset_valuation_uses_shortest_conversion_path_and_breaks_ties_by_symbol(
    spark, recording
):
    closes_by_symbol = {
        "X/DOLR": [3, 2, 0],
        "W/DOLR": [5],
        "Y/X": [7],
        "Y/W": [3],
        "X/Y": [1],
        "P/Q": [1],
        "Z/DOLR": [0],
    }
    pairs = [(symbol, *symbol.split("/"), False) for symbol in closes_by_symbol]
    candles = [
        row
        for symbol, closes in closes_by_symbol.items()
        for row in make_flat_candles(symbol, closes)
    ]
    assert collect_sorted_rows(
        PLANS["asset_dollar_values"](
            spark, recording(trading_pairs=pairs, stored_candles=candles)
        )
    ) == [
        ("DOLR", 0, None, 1),
        ("P", None, None, None),
        ("Q", None, None, None),
        ("W", 1, "W/DOLR", 5),
        ("X", 1, "X/DOLR", 2),
        ("Y", 2, "Y/W", 15),
    ]


def test_gap_is_outage_only_if_no_symbol_traded(spark, recording):
    minutes_by_symbol = {"A": (0, 1, 4, 10), "B": (2, 3)}
    candles = [
        (symbol, at(minute), *[None] * 5)
        for symbol, minutes in minutes_by_symbol.items()
        for minute in minutes
    ]
    assert collect_sorted_rows(
        PLANS["candle_gaps"](spark, recording(stored_candles=candles))
    ) == [
        ("A", at(2), at(4), 2, 2, False),
        ("A", at(5), at(10), 5, 0, True),
    ]


def test_refresh_rolls_up_affected_hours_and_excludes_superseded_volume(
    spark, recording
):
    candles = [
        ("A", at(0), 1, 5, 1, 2, 10),
        ("A", at(1), 2, 3, 2, 3, 10),
        ("A", at(60), 3, 3, 3, 3, 10),
    ]
    updates = [
        (1, at(2), "A", at(1), 2, 9, 2, 9, 11),
        (2, at(121), "A", at(1), 2, 4, "0.5", 4, 12),
        (2, at(121), "A", at(120), 7, 7, 7, None, 1),
        (2, at(121), None, at(60), 8, 8, 8, 8, 8),
    ]
    data_dir = recording(stored_candles=candles, candle_updates=updates)
    assert collect_sorted_rows(PLANS["refresh_hourly_candles"](spark, data_dir)) == [
        ("A", at(0), 1, 5, Decimal("0.5"), 4, 22, False),
        ("A", at(120), 7, 7, 7, None, 1, True),
    ]


@pytest.mark.parametrize("deliveries", [1, 3])
def test_suppressed_alerts_do_not_extend_cooldown_regardless_of_batching(
    spark, recording, deliveries
):
    anomalies = [
        (minute, "A", at(minute), "price", 3, None)
        for minute in (0, 3, 4, 5, 9, 10, 14)
    ]
    anomalies += [
        (20, "A", at(1), "volume", None, None),
        (21, None, at(1), "price", 3, None),
    ]
    sent_alerts_df = PLANS["stream_alert_cooldown"](
        spark, recording(anomaly_log=anomalies), deliveries=deliveries
    )
    assert collect_sorted_rows(sent_alerts_df, "id", "held_back") == [
        (0, 0),
        (5, 2),
        (10, 1),
        (20, 0),
    ]


def test_undecodable_messages_are_quarantined_with_reject_reason(
    spark, recording, store
):
    # The truncated payload is synthetic test data.
    messages = [
        make_message(0, "A", 1, 1, at(0)),
        make_message(1, "A", "n/a", 1, at(0)),
        (0, 2, at(0), '{"symbol": "A"'),
    ]
    PLANS["decode_trade_messages"](
        spark, recording(trade_messages=messages), store.root
    )
    assert collect_sorted_rows(store.read(get_quarantine_table(TRADE_MESSAGES))) == [
        (*messages[1], "bad_price"),
        (*messages[2], "malformed_json"),
    ]


def test_unpublishable_frames_are_quarantined_with_reject_reason(
    spark, recording, store
):
    def make_trade_payload(price: str | None) -> str:
        return json.dumps(
            {
                "stream": "a@trade",
                "data": {
                    "e": "trade",
                    "s": "A",
                    "p": price,
                    "q": "1",
                    "T": millis(at(0)),
                },
            }
        )

    # The feed frames are synthetic test data.
    feed_frames = [
        (n, at(0), payload)
        for n, payload in enumerate(
            [make_trade_payload("as written"), make_trade_payload(None), "not JSON"]
        )
    ]
    data_dir = recording(
        feed_frames=feed_frames, trading_pairs=[("A", "X", "DOLR", True)]
    )
    assert collect_sorted_rows(
        PLANS["publish_trade_feed"](spark, data_dir, store.root), "price", "copies"
    ) == [("as written", 1)]
    assert collect_sorted_rows(store.read(get_quarantine_table(FEED_FRAMES))) == [
        (*feed_frames[1], "bad_price"),
        (*feed_frames[2], "malformed_json"),
    ]


def test_incomplete_ticks_are_quarantined_with_reject_reason(spark, recording, store):
    ticks = [(0, "A", 0, -1, at(0)), (1, None, 1, 1, at(0)), (2, "A", 1, None, at(0))]
    assert collect_sorted_rows(
        PLANS["replay_ticks_to_topic"](spark, recording(raw_ticks=ticks), store.root),
        "id",
    ) == [(0,)]
    assert collect_sorted_rows(store.read(get_quarantine_table(RAW_TICKS))) == [
        (*ticks[1], "missing_symbol"),
        (*ticks[2], "missing_quantity"),
    ]


def test_incomplete_anomalies_are_quarantined_with_reject_reason(
    spark, recording, store
):
    anomalies = [
        (0, "A", at(1), "price", 3, at(0)),
        (1, "A", at(1), "price", None, at(0)),
        (2, "A", at(1), "price", 3, None),
    ]
    assert collect_sorted_rows(
        PLANS["deliver_alerts"](spark, recording(anomaly_log=anomalies), store.root),
        "id",
    ) == [(0,)]
    assert collect_sorted_rows(store.read(get_quarantine_table(ANOMALIES))) == [
        (*anomalies[1], "missing_z_score"),
        (*anomalies[2], "missing_ohlcv_ref"),
    ]
