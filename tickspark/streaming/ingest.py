"""Streaming ingestion jobs: publish frames to the topic, archive messages to the tick log, and deduplicate trades."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickspark.functions.amounts import AMOUNT_TYPE
from tickspark.jobs.loading import quarantine_rejected_rows
from tickspark.jobs.tick_log import TickLog
from tickspark.operators.frames import (
    deduplicate_trades,
    extract_valid_trades,
    frames_to_messages,
)
from tickspark.operators.messages import (
    filter_valid,
    decode_messages,
    find_invalid_messages,
)
from tickspark.session import run_concurrently
from tickspark.sources.store import Store
from tickspark.sources.tables import FEED_FRAMES, TRADE_MESSAGES, Table
from tickspark.sources.topics import Topic
from tickspark.streaming.runner import Batch, StreamJob

UNIQUE_TRADES = Table(
    "unique_trades",
    {
        "symbol": "string",
        "trade_id": "bigint",
        "frame_id": "bigint",
        "price": AMOUNT_TYPE,
        "quantity": AMOUNT_TYPE,
        "trade_time": "timestamp",
    },
    key=("symbol", "trade_id", "trade_time"),
    time_column="trade_time",
)


def build_publisher_job(
    frames: DataFrame, pairs: DataFrame, topic: Topic, store: Store, progress: str
) -> StreamJob:
    """Publish trade frames for the subscribed pairs as messages, and quarantine all other frames with a reason."""

    def write_batch(batch: Batch) -> dict[str, int]:
        quarantined_count, _ = run_concurrently(
            batch.rows.sparkSession,
            lambda: quarantine_rejected_rows(
                store, FEED_FRAMES, batch.rows, known_new=batch.is_new
            ),
            lambda: topic.publish(filter_valid(batch.rows), known_new=batch.is_new),
        )
        return {"unpublished": quarantined_count}

    return StreamJob(frames_to_messages(frames, pairs), progress, write_batch)


def build_tick_archive_job(
    messages: DataFrame, store: Store, progress: str
) -> StreamJob:
    """Append valid messages to the tick log, partitioned by trade date, and quarantine invalid ones."""
    tick_log = TickLog(store)

    def write_batch(batch: Batch) -> dict[str, int]:
        appended_count, quarantined_count = run_concurrently(
            batch.rows.sparkSession,
            lambda: tick_log.append(
                filter_valid(decode_messages(batch.rows)), known_new=batch.is_new
            ),
            lambda: quarantine_rejected_rows(
                store,
                TRADE_MESSAGES,
                find_invalid_messages(batch.rows),
                known_new=batch.is_new,
            ),
        )
        return {"ticks": appended_count, "rejected": quarantined_count}

    return StreamJob(messages, progress, write_batch, cache=False)


def deduplicator(frames: DataFrame, store: Store, progress: str) -> StreamJob:
    """Append only the first occurrence of each exchange trade, no matter how late its duplicates arrive.

    Spark's built-in deduplication would keep an arbitrary duplicate within a batch. An aggregation keeps the lowest
    frame id instead, and a trade is new if and only if all its occurrences have the same batch time.
    """
    store.create(UNIQUE_TRADES)
    valid_trades = extract_valid_trades(frames).withColumn(
        "batch_time", F.current_timestamp()
    )
    unique_trades = deduplicate_trades(
        valid_trades, (F.min("batch_time") == F.max("batch_time")).alias("is_first")
    )

    def write_batch(batch: Batch) -> dict[str, int]:
        return {
            "trades": store.append(UNIQUE_TRADES, batch.rows, known_new=batch.is_new)
        }

    return StreamJob(
        unique_trades.filter("is_first"), progress, write_batch, mode="update"
    )
