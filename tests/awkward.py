"""Generate a small recording of edge cases that are rare in real data.

All data is synthetic, including the deliberately corrupted JSON. It covers tied timestamps, nulls, duplicates,
late-arriving rows, candles not aligned to the minute, constant-price and sparse symbols, and periods around day
boundaries, a week boundary and a daylight saving time transition.
"""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

from tests.support import millis, write_recording

# Includes a Thursday (epoch week boundary) and the following Sunday (North American DST transition).
TRADING_DAY_STARTS = [
    datetime(2024, 3, day, tzinfo=timezone.utc) for day in (6, 7, 8, 10, 15)
]
PRICES = {
    "AAADOLR": 40_000,
    "BBBDOLR": 2_000,
    "CCCDOLR": 0.003,
    "DDDDOLR": 7,
    "EEEDOLR": 90,
    "AAABBB": 20,
    "FFFAAA": 0.5,
}
MALFORMED_SYMBOLS = ["aaadolr", "AAADOLR ", "ＡＡＡＤＯＬＲ", 'A"\\\n😀', ""]
PAIRS = [
    *((symbol, symbol[:3], symbol[3:], symbol != "EEEDOLR") for symbol in PRICES),
    ("AAADOLR2", "AAA", "DOLR", True),
    ("PEGDOLR", "PEG", "DOLR", True),
    ("FLATDOLR", "FLAT", "DOLR", True),
    ("GGGFFF", "GGG", "FFF", True),
    ("FFFGGG", "FFF", "GGG", False),
    ("XXXYYY", "XXX", "YYY", True),
    ("NEVERDOLR", "NEVER", "DOLR", True),
]
MALFORMED_PAYLOADS = [
    None,
    "",
    "pong",
    "[]",
    "null",
    "7",
    "{",
    '{"a": 1} x',
    '{"a": 1}{"a": 1}',
    "{'a': 1}",
    "{}",
]


def _maybe_corrupt(rng: random.Random, value, *replacements):
    return rng.choice(replacements) if rng.random() < 0.04 else value


def _generate_candles(rng: random.Random) -> list[tuple]:
    minutes = [
        midnight + timedelta(minutes=step)
        for midnight in TRADING_DAY_STARTS
        for step in range(-30, 30)
        if step not in (11, 12)
    ]
    market_returns = [rng.gauss(0, 0.002) for _ in minutes]
    rows = []
    for symbol, price in {**PRICES, "AAADOLR2": 40_010}.items():
        for start, log_return in zip(minutes, market_returns):
            open_price = price
            price = price * math.exp(
                log_return * (symbol != "DDDDOLR") + rng.gauss(0, 0.001)
            )
            values = [
                open_price,
                max(open_price, price) * 1.001,
                min(open_price, price) * 0.999,
                price,
                rng.lognormvariate(2, 1),
            ]
            if rng.random() < 0.9:
                rows.append(
                    (
                        symbol,
                        start,
                        *(
                            _maybe_corrupt(rng, value, None, 0, -value, value * 10)
                            for value in values
                        ),
                    )
                )
    rows += [
        ("PEGDOLR", start, 1, 1.0001, 1, rng.choice([1, 1, 1, 1, 1.0001]), 5)
        for start in minutes
    ]
    rows += [("FLATDOLR", start, 0.1, 0.1, 0.1, 0.1, 0.3) for start in minutes[:90]]
    for symbol in [*MALFORMED_SYMBOLS, "GGGFFF", "FFFGGG", "XXXYYY"]:
        rows += [
            (symbol, start, 3, 4, 2, rng.uniform(2, 4), rng.randint(1, 9))
            for start in rng.sample(minutes, 9)
        ]
    rows += [
        (
            "BBBDOLR",
            start + timedelta(seconds=30),
            2e3,
            2e3,
            2e3,
            rng.uniform(1990, 2010),
            3,
        )
        for start in minutes[25:35]
    ]
    return rows


def _generate_trades(
    rng: random.Random, count: int, day_starts: list[datetime]
) -> list[tuple]:
    """Return (symbol, price, quantity, trade time, arrival time) tuples sorted by arrival time."""
    rows = []
    for _ in range(count):
        symbol = _maybe_corrupt(
            rng, rng.choice(["AAADOLR"] * 4 + [*PRICES, "AAADOLR2"]), *MALFORMED_SYMBOLS
        )
        max_jitter = rng.choice([20, 900])
        traded_at = rng.choice(day_starts) + timedelta(
            seconds=rng.randint(-max_jitter, max_jitter)
        )
        price = round(PRICES.get(symbol, 50) * rng.uniform(0.999, 1.001), 8)
        quantity = rng.choice([0.25, round(rng.lognormvariate(0, 2), 8)])
        delay = _maybe_corrupt(
            rng,
            rng.randint(0, 900_000),
            -5_000_000,
            120_000_000,
            400_000_000,
            90_000_000_000,
        )
        row = (
            symbol,
            _maybe_corrupt(rng, price, 0, price * 10, price / 10),
            _maybe_corrupt(rng, quantity, 0, -1),
            traded_at,
        )
        rows += [(*row, traded_at + timedelta(microseconds=delay))] * _maybe_corrupt(
            rng, 1, 2, 3
        )
    return sorted(rows, key=lambda row: row[-1])


def _generate_ticks(rng: random.Random) -> list[tuple]:
    rows = []
    for index, (symbol, price, quantity, traded_at, _) in enumerate(
        _generate_trades(rng, 2_500, TRADING_DAY_STARTS[1:4])
    ):
        values = (
            _maybe_corrupt(rng, value, None) for value in (symbol, price, quantity)
        )
        rows.append(
            (
                index * 997 - 50_000,
                *values,
                traded_at + timedelta(microseconds=_maybe_corrupt(rng, 0, 1, 999)),
            )
        )
    return [
        *rows,
        *(
            (
                10**7 + step,
                "WHALE",
                5,
                "90000000000000000.12345678",
                TRADING_DAY_STARTS[2],
            )
            for step in range(3)
        ),
    ]


def _generate_messages(rng: random.Random) -> list[tuple]:
    rows = []
    offsets = {0: 2**32, 1: 65_000, 70_000: 5}
    for symbol, price, quantity, traded_at, appended_at in _generate_trades(
        rng, 900, TRADING_DAY_STARTS[4:]
    ):
        fields = {
            "symbol": _maybe_corrupt(rng, symbol, None, 12),
            "price": _maybe_corrupt(
                rng,
                f"{price:.8f}",
                price,
                "n/a",
                "NaN",
                "1,5",
                "",
                "1e30",
                "1.000000005",
            ),
            "quantity": _maybe_corrupt(rng, f"{quantity:.8f}", None, [1], "2e-3"),
            "timestamp": _maybe_corrupt(
                rng, millis(traded_at), str(millis(traded_at)), 1.5, 10**15, None
            ),
        }
        fields = _maybe_corrupt(
            rng,
            fields,
            dict(reversed(fields.items())),
            {"Symbol": "X", **fields, "extra": {"price": 1}},
        )
        partition = rng.choice(list(offsets))
        offsets[partition] += _maybe_corrupt(rng, 1, 2, 70_000)
        rows.append(
            (
                partition,
                offsets[partition],
                appended_at,
                _maybe_corrupt(rng, json.dumps(fields), *MALFORMED_PAYLOADS),
            )
        )
    return rows


def _generate_frames(rng: random.Random) -> list[tuple]:
    rows, trade_ids = [], {}
    for index, (symbol, price, quantity, traded_at, received_at) in enumerate(
        _generate_trades(rng, 1_200, TRADING_DAY_STARTS[1:3])
    ):
        trade_id = trade_ids[symbol] = trade_ids.get(symbol, 65_500) + _maybe_corrupt(
            rng, 1, 0, -40, 3, 200_000
        )
        data = {
            "e": "trade",
            "E": millis(received_at),
            "s": symbol,
            "t": trade_id,
            "p": f"{price:.8f}",
            "q": f"{quantity:.8f}",
        }
        data |= {
            "b": trade_id // 4,
            "a": trade_id // 3,
            "T": millis(traded_at),
            "m": rng.random() < 0.5,
            "M": True,
        }
        key = rng.choice(list(data))
        data = _maybe_corrupt(
            rng, data, None, [1], "x", {**data, "e": "depth", "b": [["1", "2"]]}
        )
        if isinstance(data, dict) and rng.random() < 0.1:
            data[key] = rng.choice([None, str(data[key]), 1.5, "n/a", {"t": 1}])
        payload = json.dumps({"stream": "made-up", "data": data})
        rows.append(
            (
                index * 3,
                received_at,
                _maybe_corrupt(
                    rng, payload, payload[:-1], payload[:40], *MALFORMED_PAYLOADS
                ),
            )
        )
    return rows


def _generate_updates(rng: random.Random) -> list[tuple]:
    rows = []
    for step in range(240):
        now = TRADING_DAY_STARTS[4] + timedelta(minutes=20, seconds=20 * step)
        batch = (step * 129 - 5_000, now - timedelta(hours=_maybe_corrupt(rng, 0, 5)))
        for symbol in rng.sample(
            ["AAADOLR", "BBBDOLR", "PEGDOLR", "NEWDOLR", "AAADOLR ", None], 3
        ):
            lags = (
                range(30)
                if step == 100
                else {0, _maybe_corrupt(rng, 0, 1, 25, 9 * 24 * 60)}
            )
            for lag in lags:
                close = (
                    rng.choice([1, 1, 1, 1.0001])
                    if symbol == "PEGDOLR"
                    else round(rng.gauss(2_000, 3), 2)
                )
                values = (
                    _maybe_corrupt(rng, value, None)
                    for value in (1, 3, 1, close, rng.choice([5, 5, 5, 7, 60]))
                )
                rows += [
                    (
                        *batch,
                        symbol,
                        now.replace(second=0) - timedelta(minutes=lag),
                        *values,
                    )
                ] * _maybe_corrupt(rng, 1, 2)
    return rows


def _anomalies(rng: random.Random) -> list[tuple]:
    rows = []
    for index in range(700):
        event_time = rng.choice(TRADING_DAY_STARTS) + timedelta(
            minutes=rng.randint(-35, 35), seconds=_maybe_corrupt(rng, 0, 30)
        )
        detected_at = event_time + timedelta(
            seconds=_maybe_corrupt(rng, rng.choice([20, 40, 60]), -0.5, 90_000.000001)
        )
        symbol = _maybe_corrupt(
            rng,
            rng.choice(["AAADOLR", "AAADOLR", "BBBDOLR", "CCCDOLR"]),
            None,
            *MALFORMED_SYMBOLS,
        )
        anomaly_type = _maybe_corrupt(
            rng, rng.choice(["price", "volume"]), None, "Price"
        )
        score = _maybe_corrupt(
            rng,
            rng.uniform(-5, 5),
            None,
            0,
            "-0.0000004",
            "2.0000005",
            "-2.0000005",
            10**15,
        )
        rows.append(
            (
                rng.randint(0, 9) * 1_000 + index,
                symbol,
                detected_at,
                anomaly_type,
                score,
                _maybe_corrupt(rng, event_time, None),
            )
        )
    return rows


def write_edge_case_recording(output_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    return write_recording(
        output_dir,
        trading_pairs=PAIRS,
        stored_candles=_generate_candles(rng),
        raw_ticks=_generate_ticks(rng),
        trade_messages=_generate_messages(rng),
        feed_frames=_generate_frames(rng),
        candle_updates=_generate_updates(rng),
        anomaly_log=_anomalies(rng),
    )
