"""Tests for message and frame decoding. All payloads are synthetic, and many are deliberately malformed."""

from __future__ import annotations

import json
from datetime import datetime, timezone
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import at, frame, collect_sorted_rows
from tickspark.operators.frames import FRAME_KEYS, parse_frames
from tickspark.operators.messages import (
    TRADE_COLUMNS,
    decode_messages,
    encode_ticks,
    find_invalid_messages,
    tick_id,
)
from tickspark.sources.tables import FEED_FRAMES, RAW_TICKS, TRADE_MESSAGES


def payload(
    symbol='"A"',
    price='"1.50000000"',
    quantity='"2.00000000"',
    timestamp="1704067200000",
) -> str:
    return f'{{"symbol": {symbol}, "price": {price}, "quantity": {quantity}, "timestamp": {timestamp}}}'


REJECT_REASON_CASES = [
    (payload(), None),
    (payload(symbol='""'), None),
    (payload(price="1.5", quantity="-3e-2"), None),
    (payload(timestamp="-62135596800000"), None),
    (payload(timestamp="253402300799999"), None),
    (f" {payload()}\n", None),
    (None, "malformed_json"),
    ("", "malformed_json"),
    ("null", "malformed_json"),
    (f"[{payload()}]", "malformed_json"),
    (payload()[:-1], "malformed_json"),
    (payload() + "}", "malformed_json"),
    (payload() + " x", "malformed_json"),
    (payload() * 2, "malformed_json"),
    (f"{payload()},{payload()}", "malformed_json"),
    (payload().replace('"', "'"), "malformed_json"),
    (payload(price="NaN"), "malformed_json"),
    (payload(symbol='"A\tB"'), "malformed_json"),
    (payload(timestamp="01"), "malformed_json"),
    (payload(timestamp='"1", "extra": [1,'), "malformed_json"),
    ("{}", "missing_symbol"),
    (payload().replace("symbol", "Symbol"), "missing_symbol"),
    (payload(symbol="12"), "missing_symbol"),
    (payload(symbol="null", price="null"), "missing_symbol"),
    *(
        (payload(price=text), "bad_price")
        for text in (
            '"NaN"',
            '""',
            '"1,5"',
            '"１"',
            '"1e20"',
            '"1e-999999999"',
            "true",
            "[1]",
        )
    ),
    (payload(price='"99999999999999999999.999999995"'), "bad_price"),
    (payload(quantity="null"), "bad_quantity"),
    *(
        (payload(timestamp=text), "bad_timestamp")
        for text in ('"1"', "1.0", "1e3", "253402300800000", "9" * 25, "{}")
    ),
]


def messages(spark, payloads):
    return frame(
        spark,
        TRADE_MESSAGES,
        [(0, offset, at(), text) for offset, text in enumerate(payloads)],
    )


def test_assigns_first_matching_reject_reason(spark):
    messages_df = messages(spark, [text for text, _ in REJECT_REASON_CASES])
    reasons = [
        reason
        for _, reason in collect_sorted_rows(
            decode_messages(messages_df), "topic_offset", "reject_reason"
        )
    ]
    assert (
        list(zip([text for text, _ in REJECT_REASON_CASES], reasons))
        == REJECT_REASON_CASES
    )
    assert collect_sorted_rows(find_invalid_messages(messages_df), "topic_offset") == [
        (index,) for index, (_, reason) in enumerate(REJECT_REASON_CASES) if reason
    ]


def test_amounts_round_half_away_from_zero_at_full_precision(spark):
    messages_df = messages(
        spark,
        [payload(price="12345678901234567890.123456785", quantity='"-0.000000005"')],
    )
    assert collect_sorted_rows(decode_messages(messages_df), "price", "quantity") == [
        (Decimal("12345678901234567890.12345679"), Decimal("-0.00000001"))
    ]


AMOUNTS = st.integers(-(10**28) + 1, 10**28 - 1).map(
    lambda unscaled: Decimal(f"{unscaled}E-8")
)
INSTANTS = st.datetimes(
    datetime(1900, 1, 1), datetime(2500, 1, 1), timezones=st.just(timezone.utc)
)
TICKS = st.lists(
    st.tuples(st.text(max_size=8), AMOUNTS, AMOUNTS, INSTANTS), min_size=30, max_size=60
)


@settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(TICKS)
def test_encode_decode_round_trip(spark, ticks):
    encoded_df = encode_ticks(
        frame(spark, RAW_TICKS, [(index, *tick) for index, tick in enumerate(ticks)])
    )
    expected = [
        (
            index,
            *tick[:3],
            tick[3].replace(microsecond=tick[3].microsecond // 1000 * 1000),
        )
        for index, tick in enumerate(ticks)
    ]
    # A leading space bypasses the fast path, which must produce the same result as the full parser.
    for messages_df in (
        encoded_df,
        encoded_df.withColumn("payload", F.concat(F.lit(" "), "payload")),
    ):
        assert (
            collect_sorted_rows(
                decode_messages(messages_df), "topic_offset", *TRADE_COLUMNS
            )
            == expected
        )


def test_encodes_small_amounts_without_scientific_notation_in_either_ansi_mode(spark):
    session = spark.newSession()
    for ansi_enabled in ("true", "false"):
        session.conf.set("spark.sql.ansi.enabled", ansi_enabled)
        encoded_df = encode_ticks(
            frame(
                session, RAW_TICKS, [(1, "Ａ", "0.0000005", 0, at(microseconds=1999))]
            )
        )
        expected = '{"symbol":"Ａ","price":"0.00000050","quantity":"0.00000000","timestamp":1704067200001}'
        assert collect_sorted_rows(encoded_df, "payload") == [(expected,)]


def test_frame_keys_are_case_sensitive(spark):
    data = {
        "M": True,
        "m": False,
        "T": 1704067200000,
        "t": 7,
        "E": 1704067260000,
        "e": "trade",
        "s": "A",
        "p": "1.5",
        "q": 2,
    }
    raw_frames = [
        json.dumps({"data": fields})
        for fields in (data, {**data, "T": "1"}, {**data, "e": "Trade"}, [data])
    ]
    fields = (
        "trade_id",
        "trade_time",
        "event_time",
        "buyer_is_maker",
        "price",
        "quantity",
    )
    parsed_df = parse_frames(
        frame(
            spark,
            FEED_FRAMES,
            [(index, at(), text) for index, text in enumerate(raw_frames)],
        ),
        *fields,
    )
    assert collect_sorted_rows(parsed_df, "frame_id", "status", *fields) == [
        (0, "trade", 7, at(0), at(1), False, Decimal("1.5"), None),
        (1, "trade", 7, None, at(1), False, Decimal("1.5"), None),
        (2, "other_event", *[None] * 6),
        (3, "missing_data", *[None] * 6),
    ]


def test_frame_fast_path_matches_full_parser(spark):
    base_event = {
        "e": "trade",
        "E": 1,
        "s": "A",
        "t": 2,
        "p": "1.5",
        "q": "0.00000001",
        "b": 3,
        "a": 4,
        "T": 5,
        "m": False,
        "M": True,
    }
    overrides = [
        {},
        {"m": True},
        {"s": ""},
        {"s": "t"},
        {"s": ",}: Ａ"},
        {"s": '"t":9,'},
        {"p": "1.123456789"},
        {"q": "-1.0"},
    ]
    overrides += [
        {key: value}
        for key in "EtbaT"
        for value in (0, -1, 10**14, 10**18 - 1, 2**63 - 1, 2**63)
    ]
    raw_frames = [
        json.dumps(
            {"stream": "T", "data": base_event | override},
            separators=separators,
            ensure_ascii=False,
        )
        for override in overrides
        for separators in ((",", ":"), (", ", ": "))
    ]
    frames_df = frame(
        spark,
        FEED_FRAMES,
        [(index, at(), text) for index, text in enumerate(raw_frames)],
    )
    fields = [name for key, (name, *_) in FRAME_KEYS.items() if key != "e"] + [
        "price",
        "quantity",
        "trade_time",
    ]
    fast_path_df, full_parser_df = (
        parse_frames(
            frames_df.withColumn("frame", F.concat(F.lit(prefix), "frame")), *fields
        )
        for prefix in ("", " ")
    )
    assert collect_sorted_rows(fast_path_df.drop("frame")) == collect_sorted_rows(
        full_parser_df.drop("frame")
    )


def test_tick_ids_are_unique_and_ordered_by_partition_and_offset(spark):
    positions = [
        (0, 0),
        (0, 2**48 - 1),
        (1, 0),
        (2**14 - 1, 2**48 - 1),
        (2**14, 0),
        (0, 2**48),
        (-1, 5),
    ]
    messages_df = frame(
        spark,
        TRADE_MESSAGES,
        [(*position, at(index), None) for index, position in enumerate(positions)],
    )
    ids = [
        row_id
        for _, row_id in collect_sorted_rows(
            messages_df.select("appended_at", tick_id().alias("id"))
        )
    ]
    assert len(set(ids)) == len(ids)
    assert ids[:4] == sorted(ids[:4])
