"""Encode, decode and repair trade messages, the four-field JSON objects on the trade topic."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickspark.functions import as_column, evaluate_once, json_text
from tickspark.functions.amounts import AMOUNT_TYPE, parse_amount, to_plain_string
from tickspark.functions.clock import MILLISECOND, bucket_number, from_epoch_millis
from tickspark.functions.json_text import (
    extract_field,
    matches_object_pattern,
    variant_as_string,
    with_parsed_json,
)
from tickspark.sources.tables import TOPIC_POSITION_COLUMNS

# The variant type distinguishes quoted from unquoted values and preserves the full precision of unquoted numbers.
MESSAGE_SCHEMA = "symbol variant, price variant, quantity variant, timestamp bigint"
TRADE_COLUMNS = ("symbol", "price", "quantity", "trade_timestamp")

# Messages have no trade id, so topic partition and offset break timestamp ties.
MESSAGE_ORDER = ("trade_timestamp", *TOPIC_POSITION_COLUMNS)
APPEND_ORDER = ("appended_at", *TOPIC_POSITION_COLUMNS)

_OFFSET_BITS = 48
# Topic-derived ids start at this bit, far above any sequential row id in a log.
_FIRST_ARCHIVED_BIT = 62

_FAST_PATH_LAYOUT = json_text.build_object_pattern(
    {
        "symbol": json_text.STRING_PATTERN,
        "price": json_text.AMOUNT_PATTERN,
        "quantity": json_text.AMOUNT_PATTERN,
        "timestamp": json_text.MILLIS_PATTERN,
    }
)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode each ``payload`` into typed trade columns. Invalid payloads get a ``reject_reason`` and never raise."""
    is_fast_path = F.col("_usual")
    message = F.col("_message")

    def decode_field(
        key: str, data_type: str, fallback: Column, quoted: bool = True
    ) -> Column:
        return F.when(
            is_fast_path, extract_field("payload", key, data_type, quoted=quoted)
        ).otherwise(fallback)

    fields = {
        "symbol": decode_field(
            "symbol", "string", variant_as_string(message["symbol"])
        ),
        "price": decode_field(
            "price", AMOUNT_TYPE, parse_amount(message["price"].cast("string"))
        ),
        "quantity": decode_field(
            "quantity", AMOUNT_TYPE, parse_amount(message["quantity"].cast("string"))
        ),
        "millis": decode_field(
            "timestamp", "bigint", message["timestamp"], quoted=False
        ),
    }
    reject_reason = (
        F.when(~is_fast_path & message.isNull(), "malformed_json")
        .when(F.col("symbol").isNull(), "missing_symbol")
        .when(F.col("price").isNull(), "bad_price")
        .when(F.col("quantity").isNull(), "bad_quantity")
        .when(F.col("trade_timestamp").isNull(), "bad_timestamp")
    )
    trade_columns = (
        F.when(F.col("reject_reason").isNull(), F.col(name)).alias(name)
        for name in TRADE_COLUMNS
    )
    flagged = messages.withColumn(
        "_usual", matches_object_pattern("payload", _FAST_PATH_LAYOUT)
    )
    return (
        with_parsed_json(
            flagged, "_message", F.when(~is_fast_path, F.col("payload")), MESSAGE_SCHEMA
        )
        .withColumns(fields)
        .withColumn("trade_timestamp", from_epoch_millis("millis"))
        .withColumn("reject_reason", reject_reason)
        .select(*messages.columns, evaluate_once(*trade_columns, "reject_reason"))
    )


def find_invalid_messages(messages: DataFrame) -> DataFrame:
    """Return the messages that :func:`decode_messages` rejects, without decoding fast-path payloads."""
    return rejected(
        decode_messages(
            messages.filter(~matches_object_pattern("payload", _FAST_PATH_LAYOUT))
        )
    )


def repair_messages(messages: DataFrame) -> DataFrame:
    """Re-encode each ``payload`` that is a single JSON object, fixing three formatting errors.

    Lowercase ASCII letters in keys, unquote timestamps made of ASCII digits, and replace decimal commas in amounts
    with points. Payloads that are not a single JSON object, or whose keys collide once lowercased, become null.
    """

    def to_ascii_lower(key: Column) -> Column:
        return F.translate(key, string.ascii_uppercase, string.ascii_lowercase)

    def get_field(name: str) -> Column:
        return F.get(
            F.map_values(
                F.map_filter("_members", lambda key, _: to_ascii_lower(key) == name)
            ),
            0,
        )

    def repair_amount(name: str) -> Column:
        return F.regexp_replace(
            get_field(name).cast("string"), r"\A([0-9]+),([0-9]+)\z", "$1.$2"
        )

    timestamp = get_field("timestamp")
    is_integer = (F.schema_of_variant(timestamp) == "BIGINT") | variant_as_string(
        timestamp
    ).rlike(r"\A[0-9]+\z")
    millis = F.when(is_integer, timestamp.cast("string").try_cast("bigint"))
    repaired = encode_message(
        variant_as_string(get_field("symbol")),
        repair_amount("price"),
        repair_amount("quantity"),
        millis,
    )
    keys = F.transform(F.json_object_keys("payload"), to_ascii_lower)
    is_repairable = F.col("_object").isNotNull() & (
        F.size(F.array_distinct(keys)) == F.size(keys)
    )
    parsed = with_parsed_json(messages, "_object", F.col("payload"), MESSAGE_SCHEMA)
    parsed = parsed.withColumn(
        "_members", F.from_json("payload", "map<string,variant>")
    )
    return parsed.withColumn("payload", F.when(is_repairable, repaired)).select(
        *messages.columns
    )


def filter_valid(df: DataFrame) -> DataFrame:
    """Return the rows without a ``reject_reason``, dropping that column."""
    return df.filter(F.col("reject_reason").isNull()).drop("reject_reason")


def rejected(df: DataFrame) -> DataFrame:
    """Return the rows with a ``reject_reason``."""
    return df.filter(F.col("reject_reason").isNotNull())


def encode_message(
    symbol: Column | str,
    price: Column | str,
    quantity: Column | str,
    millis: Column | str,
) -> Column:
    """Serialize a symbol, price and quantity strings, and an epoch-millisecond timestamp as a JSON message."""
    fields = {
        "symbol": symbol,
        "price": price,
        "quantity": quantity,
        "timestamp": millis,
    }
    return F.to_json(
        F.struct(*(as_column(value).alias(name) for name, value in fields.items()))
    )


def encode_ticks(ticks: DataFrame) -> DataFrame:
    """Encode complete ticks as topic messages, using each tick's id as its offset."""
    millis = bucket_number("trade_timestamp", MILLISECOND)
    return ticks.select(
        F.lit(0).cast("bigint").alias("topic_partition"),
        F.col("id").alias("topic_offset"),
        F.col("trade_timestamp").alias("appended_at"),
        encode_message(
            "symbol", to_plain_string("price"), to_plain_string("quantity"), millis
        ).alias("payload"),
    )


def tick_id() -> Column:
    """Build a surrogate tick id that sorts by topic partition and offset.

    This ensures that candles rebuilt from the tick log match the streamed ones. Falls back to a negative hash
    if the partition or offset is too large to bit-pack.
    """
    partition, offset = map(F.col, TOPIC_POSITION_COLUMNS)
    is_packable = partition.between(
        0, 2 ** (_FIRST_ARCHIVED_BIT - _OFFSET_BITS) - 1
    ) & offset.between(0, 2**_OFFSET_BITS - 1)
    hashed_id = F.bitwise_not(F.shiftrightunsigned(F.xxhash64(partition, offset), 1))
    return F.when(
        is_packable,
        2**_FIRST_ARCHIVED_BIT + F.shiftleft(partition, _OFFSET_BITS) + offset,
    ).otherwise(hashed_id)
