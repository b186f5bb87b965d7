"""Ingestion plans that publish exchange frames to the topic and decode topic messages into typed trades."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickspark.functions.clock import utc_day
from tickspark.jobs.loading import quarantine_rejected_rows
from tickspark.operators.frames import parse_frames
from tickspark.operators.messages import (
    decode_messages,
    encode_ticks,
    find_invalid_messages,
)
from tickspark.operators.ticks import filter_complete_ticks, validate_ticks
from tickspark.session import run_concurrently, new_scratch_path
from tickspark.sources.recording import read_table
from tickspark.sources.sinks import open_job_store
from tickspark.sources.tables import (
    FEED_FRAMES,
    RAW_TICKS,
    TICK_LOG,
    TOPIC_POSITION_COLUMNS,
    TRADE_MESSAGES,
    TRADING_PAIRS,
)
from tickspark.sources.topics import FolderTopic
from tickspark.streaming.ingest import (
    UNIQUE_TRADES,
    deduplicator,
    build_publisher_job,
    build_tick_archive_job,
)
from tickspark.streaming.replay import TableReplay

TOPIC_FOLDER = "trade_topic"


def parse_exchange_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each frame's status and any typed trade fields, including the IDs and side that topic messages omit."""
    trade_fields = (
        "symbol",
        "trade_id",
        "price",
        "quantity",
        "buyer_order_id",
        "seller_order_id",
        "trade_time",
        "event_time",
    )
    return parse_frames(
        read_table(spark, data_dir, FEED_FRAMES), *trade_fields, "buyer_is_maker"
    ).drop("received_at", "frame")


def decode_trade_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Decode each topic message into a typed trade or a reject reason, and quarantine the rejected messages."""
    messages = read_table(spark, data_dir, TRADE_MESSAGES)
    quarantine_rejected_rows(
        open_job_store(spark, out_dir), TRADE_MESSAGES, find_invalid_messages(messages)
    )
    trade_time = F.col("trade_timestamp").alias("trade_time")
    return decode_messages(messages).select(
        *TOPIC_POSITION_COLUMNS,
        "symbol",
        "price",
        "quantity",
        trade_time,
        "reject_reason",
    )


def publish_trade_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, deliveries: int = 2
) -> DataFrame:
    """Stream the frames through the publisher, and return each distinct topic message with its occurrence count."""
    store = open_job_store(spark, out_dir)
    topic = FolderTopic(spark, f"{store.root}/{TOPIC_FOLDER}")
    replay = TableReplay.in_order(
        read_table(spark, data_dir, FEED_FRAMES),
        FEED_FRAMES,
        F.col("frame_id"),
        deliveries,
    )
    pairs = read_table(spark, data_dir, TRADING_PAIRS)
    replay.play(
        build_publisher_job(
            replay.stream, pairs, topic, store, new_scratch_path(spark, "progress")
        )
    )
    fields = F.from_json(
        "payload", "symbol string, price string, quantity string, timestamp bigint"
    )
    messages = (
        topic.read()
        .select(F.inline(F.array(fields)))
        .withColumnRenamed("timestamp", "timestamp_ms")
    )
    return messages.groupBy(*messages.columns).agg(F.count("*").alias("copies"))


def archive_raw_ticks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, deliveries: int = 2
) -> DataFrame:
    """Archive the topic to the tick log, so candles can be rebuilt after topic retention expires. Return the log."""
    store = open_job_store(spark, out_dir)
    messages = read_table(spark, data_dir, TRADE_MESSAGES)
    replay = TableReplay.in_order(
        messages, TRADE_MESSAGES, F.unix_micros("appended_at"), deliveries
    )
    replay.play(
        build_tick_archive_job(
            replay.stream, store, new_scratch_path(spark, "progress")
        )
    )
    trade_day = utc_day("trade_timestamp").alias("trade_day")
    return store.read(TICK_LOG).select(
        *TOPIC_POSITION_COLUMNS,
        "symbol",
        "price",
        "quantity",
        "trade_timestamp",
        trade_day,
    )


def replay_ticks_to_topic(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Republish the tick log as trade messages, quarantining incomplete ticks. Return the published payloads."""
    store = open_job_store(spark, out_dir)
    topic = FolderTopic(spark, f"{store.root}/{TOPIC_FOLDER}")
    ticks = read_table(spark, data_dir, RAW_TICKS)
    run_concurrently(
        spark,
        lambda: topic.publish(encode_ticks(filter_complete_ticks(ticks))),
        lambda: quarantine_rejected_rows(store, RAW_TICKS, validate_ticks(ticks)),
    )
    return topic.read().select(F.col("topic_offset").alias("id"), "payload")


def stream_dedupe_feed_trades(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, deliveries: int = 2
) -> DataFrame:
    """Stream the frames and deduplicate trades that the exchange redelivers after a reconnect."""
    store = open_job_store(spark, out_dir)
    replay = TableReplay.in_order(
        read_table(spark, data_dir, FEED_FRAMES),
        FEED_FRAMES,
        F.col("frame_id"),
        deliveries,
    )
    replay.play(deduplicator(replay.stream, store, new_scratch_path(spark, "progress")))
    return store.read(UNIQUE_TRADES)
