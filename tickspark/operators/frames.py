"""Exchange frames: the raw JSON that the exchange's trade feed sends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickspark.functions import evaluate_once, json_text
from tickspark.functions.amounts import AMOUNT_TYPE, parse_amount
from tickspark.functions.clock import from_epoch_millis
from tickspark.functions.json_text import (
    extract_field,
    matches_object_pattern,
    variant_as_string,
    with_parsed_json,
)
from tickspark.operators.messages import encode_message

TRADE_EVENT = "trade"

# The exchange's one-letter keys under "data", in its order: each one's name and type here, and its usual form.
FRAME_KEYS = {
    "e": ("event", "string", f'"{TRADE_EVENT}"'),
    "E": ("event_millis", "bigint", json_text.INTEGER_PATTERN),
    "s": ("symbol", "variant", json_text.STRING_PATTERN),
    "t": ("trade_id", "bigint", json_text.INTEGER_PATTERN),
    "p": ("price_text", "variant", json_text.AMOUNT_PATTERN),
    "q": ("quantity_text", "variant", json_text.AMOUNT_PATTERN),
    "b": ("buyer_order_id", "bigint", json_text.INTEGER_PATTERN),
    "a": ("seller_order_id", "bigint", json_text.INTEGER_PATTERN),
    "T": ("trade_millis", "bigint", json_text.INTEGER_PATTERN),
    "m": ("buyer_is_maker", "boolean", json_text.BOOLEAN_PATTERN),
    "M": ("unused", "boolean", json_text.BOOLEAN_PATTERN),
}
_FAST_PATH_LAYOUT = json_text.build_object_pattern(
    {
        "stream": json_text.STRING_PATTERN,
        "data": json_text.build_object_pattern(
            {key: form for key, (*_, form) in FRAME_KEYS.items()}
        ),
    }
)
# Typed fields, and the field as the exchange wrote it that each is made from.
_AMOUNT_FIELDS = {"price": "price_text", "quantity": "quantity_text"}
_TIME_FIELDS = {"trade_time": "trade_millis", "event_time": "event_millis"}


def _parse_frame_json(frames: DataFrame) -> DataFrame:
    """Add ``_usual``, ``status`` and, for trades of another layout, their fields as the struct ``_trade``."""
    by_key = ", ".join(f"{key}: {kind}" for key, (_, kind, _) in FRAME_KEYS.items())
    by_name = ", ".join(f"{name}: {kind}" for name, kind, _ in FRAME_KEYS.values())
    usual = F.col("_usual")
    data = F.col("_frame.data")
    is_trade = data["event"] == TRADE_EVENT
    status = (
        F.when(usual | is_trade, TRADE_EVENT)
        .when(F.col("_frame").isNull(), "malformed_json")
        .when(data.isNull(), "missing_data")
        .otherwise("other_event")
    )
    sorted_out = frames.withColumn(
        "_usual", matches_object_pattern("frame", _FAST_PATH_LAYOUT)
    )
    return (
        with_parsed_json(
            sorted_out,
            "_frame",
            F.when(~usual, F.col("frame")),
            f"data: struct<{by_key}>",
        )
        # Column names ignore case and the keys don't, so a cast renames the fields by position.
        .withColumn(
            "_frame", F.col("_frame").cast(f"struct<data: struct<{by_name}>>")
        ).withColumns({"status": status, "_trade": F.when(is_trade, data)})
    )


def _raw_field(key: str) -> Column:
    name, kind, _ = FRAME_KEYS[key]
    is_text = kind == "variant"
    quick = extract_field("frame", key, "string" if is_text else kind, quoted=is_text)
    return F.when(F.col("_usual"), quick).otherwise(
        variant_as_string(f"_trade.{name}") if is_text else F.col(f"_trade.{name}")
    )


def _typed_field(name: str) -> Column:
    if name in _AMOUNT_FIELDS:
        return F.when(
            F.col("_usual"), F.col(_AMOUNT_FIELDS[name]).cast(AMOUNT_TYPE)
        ).otherwise(parse_amount(_AMOUNT_FIELDS[name]))
    return (
        from_epoch_millis(_TIME_FIELDS[name]) if name in _TIME_FIELDS else F.col(name)
    )


def parse_frames(frames: DataFrame, *fields: str) -> DataFrame:
    """Add each frame's ``status`` and, for trades, the named fields. A bad field is null on its own.

    Fields are those of ``FRAME_KEYS``, and ``price``, ``quantity``, ``trade_time`` and ``event_time``.
    """
    needed = {(_AMOUNT_FIELDS | _TIME_FIELDS).get(name, name) for name in fields}
    written = {
        name: _raw_field(key)
        for key, (name, *_) in FRAME_KEYS.items()
        if name in needed
    }
    typed = evaluate_once(
        "status", *(_typed_field(name).alias(name) for name in fields)
    )
    return _parse_frame_json(frames).withColumns(written).select(*frames.columns, typed)


def _validate_frames(
    frames: DataFrame, pairs: DataFrame, price: str, quantity: str, time: str
) -> DataFrame:
    reason = (
        F.when(F.col("status") != TRADE_EVENT, F.col("status"))
        .when(F.col("symbol").isNull(), "missing_symbol")
        .when(F.col(price).isNull(), "bad_price")
        .when(F.col(quantity).isNull(), "bad_quantity")
        .when(F.col(time).isNull(), "bad_timestamp")
        .when(F.col("subscribed").isNull(), "not_subscribed")
    )
    subscription = pairs.filter("subscribed").select("symbol", "subscribed")
    parsed = parse_frames(frames, "symbol", price, quantity, time)
    return parsed.join(subscription, "symbol", "left").withColumn(
        "reject_reason", reason
    )


def frames_to_messages(frames: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add the topic message of each subscribed trade, or else a ``reject_reason``.

    Amounts pass as written; judging them is left to the topic's readers.
    """
    payload = encode_message("symbol", "price_text", "quantity_text", "trade_millis")
    return _validate_frames(
        frames, pairs, "price_text", "quantity_text", "trade_millis"
    ).select(
        "frame_id",
        "received_at",
        _frame_if_rejected(),
        "reject_reason",
        F.lit(0).cast("bigint").alias("topic_partition"),
        F.col("frame_id").alias("topic_offset"),
        F.col("received_at").alias("appended_at"),
        F.when(F.col("reject_reason").isNull(), payload).alias("payload"),
    )


def frames_to_trades(frames: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add the typed trade of each subscribed trade frame, or else a ``reject_reason``."""
    return _validate_frames(frames, pairs, "price", "quantity", "trade_time").select(
        "frame_id",
        "received_at",
        _frame_if_rejected(),
        "reject_reason",
        "symbol",
        "price",
        "quantity",
        F.col("trade_time").alias("trade_timestamp"),
    )


def _frame_if_rejected() -> Column:
    return F.when(F.col("reject_reason").isNotNull(), F.col("frame")).alias("frame")


def extract_valid_trades(frames: DataFrame, *required: str) -> DataFrame:
    """Trade frames with an id, a time, positive amounts and any further required fields. Repeats stay."""
    fields = ["symbol", "trade_id", "price", "quantity", "trade_time", *required]
    complete = parse_frames(frames, *fields).dropna(subset=fields)
    return complete.filter((F.col("price") > 0) & (F.col("quantity") > 0)).select(
        "frame_id", *fields
    )


def deduplicate_trades(trades: DataFrame, *extra: Column) -> DataFrame:
    """One row per symbol and trade id: that of the lowest frame id. Copies collapse before the shuffle."""
    key = ("symbol", "trade_id")
    firsts = (
        F.min_by(name, "frame_id").alias(name)
        for name in trades.columns
        if name not in key
    )
    return trades.groupBy(*key).agg(*firsts, *extra)
