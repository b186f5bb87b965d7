"""Candle streaming jobs run on a recorded topic, including restart and recovery scenarios."""

from __future__ import annotations

import logging
import math

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickspark.functions.clock import utc_day
from tickspark.jobs.outbox import OUTBOX, Outbox
from tickspark.jobs.redrive import CORRECTED_CANDLES, redrive_messages
from tickspark.operators.alerts import body_content
from tickspark.operators.lookup import LookupTable
from tickspark.plans.ingest import TOPIC_FOLDER
from tickspark.plans.storage import create_store_with_candles
from tickspark.session import run_concurrently, new_scratch_path
from tickspark.sources.recording import read_table
from tickspark.sources.sinks import open_job_store, open_store
from tickspark.sources.tables import (
    CANDLE_KEY,
    CANDLES,
    CANDLES_WITH_TRADE_COUNT,
    OHLCV_COLUMNS,
    STORED_CANDLES,
    TRADE_MESSAGES,
)
from tickspark.sources.topics import FolderTopic
from tickspark.sources.transports import FolderTransport
from tickspark.streaming import candles
from tickspark.streaming.backlog import OffsetTracker, consumed_offsets, open_feed
from tickspark.streaming.detection import build_alerting_job, build_delivery_job
from tickspark.streaming.monitoring import StateMonitor, recorded_measurements
from tickspark.streaming.recovery import RECOVERED_CANDLES, RecoverySeed, TickLogger
from tickspark.streaming.replay import TableReplay
from tickspark.streaming.runner import Batch, StreamJob, resolve_checkpoint_dir

_log = logging.getLogger(__name__)


def _replay_topic_by_day(spark: SparkSession, data_dir: str) -> TableReplay:
    return TableReplay.by_day(
        read_table(spark, data_dir, TRADE_MESSAGES), TRADE_MESSAGES
    )


def _replay_topic_in_order(
    spark: SparkSession, data_dir: str, deliveries: int
) -> TableReplay:
    return TableReplay.in_order(
        read_table(spark, data_dir, TRADE_MESSAGES),
        TRADE_MESSAGES,
        F.unix_micros("appended_at"),
        deliveries,
    )


def _with_offset_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the messages and add the ``quarter`` (25%) and ``midpoint`` (50%) of each partition's offset range."""
    messages = read_table(spark, data_dir, TRADE_MESSAGES)
    min_offset = F.min("topic_offset").cast("decimal(20,0)")
    max_offset = F.max("topic_offset")
    cutoffs = {
        "quarter": (3 * min_offset + max_offset) / 4,
        "midpoint": (min_offset + max_offset) / 2,
    }
    cutoff_columns = (
        F.floor(cutoff).cast("bigint").alias(name) for name, cutoff in cutoffs.items()
    )
    return LookupTable(
        messages.groupBy("topic_partition").agg(*cutoff_columns)
    ).joined_to(messages, ["topic_partition"])


def _replay_topic_in_halves(spark: SparkSession, data_dir: str) -> TableReplay:
    """Build a two-batch replay, split at the midpoint of each partition's offset range."""
    return TableReplay(
        _with_offset_quartiles(spark, data_dir),
        TRADE_MESSAGES,
        F.col("topic_offset") > F.col("midpoint"),
    )


def _alerts_by_day(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    sink: str,
    **detector_options,
) -> DataFrame:
    store = open_store(spark, sink, out_dir or new_scratch_path(spark, "store"))
    _, replay = run_concurrently(
        spark,
        lambda: store.append(CANDLES, read_table(spark, data_dir, STORED_CANDLES)),
        lambda: _replay_topic_by_day(spark, data_dir),
    )
    replay.play(
        build_alerting_job(
            replay.stream,
            store,
            new_scratch_path(spark, "progress"),
            clock="last_appended_at",
            **detector_options,
        )
    )
    return store.read(OUTBOX).select(
        utc_day("detected_at").alias("batch_day"),
        "symbol",
        "ohlcv_ref",
        "anomaly_type",
        "z_score",
    )


def stream_candles_to_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, deliveries: int = 2
) -> DataFrame:
    """Build one-minute candles from the topic, upsert them into the candle table and return the table."""
    store, replay = run_concurrently(
        spark,
        lambda: create_store_with_candles(spark, data_dir, out_dir),
        lambda: _replay_topic_in_order(spark, data_dir, deliveries),
    )
    replay.play(
        candles.build_candle_job(
            replay.stream, store, new_scratch_path(spark, "progress")
        )
    )
    return store.read(CANDLES)


def stream_anomalies_to_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sink: str = "parquet",
) -> DataFrame:
    """Run the full streaming job with one batch per arrival day, and return the anomalies it alerts on."""
    return _alerts_by_day(spark, data_dir, out_dir, sink)


def stream_first_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sink: str = "parquet",
) -> DataFrame:
    """Run the full streaming job, alerting only on the first detection per candle and anomaly type."""
    return _alerts_by_day(spark, data_dir, out_dir, sink, once_per_candle=True)


def catch_up_topic_backlog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_limit: int | None = None,
) -> DataFrame:
    """Consume the topic backlog, by default a quarter per batch, and return each batch's offsets and counts.

    The checkpoint is kept under the store root, so a rerun in the same directory resumes where the last run stopped.
    """
    store = open_job_store(spark, out_dir)
    messages = read_table(spark, data_dir, TRADE_MESSAGES)
    topic = FolderTopic(spark, f"{store.root}/{TOPIC_FOLDER}")
    checkpoint_dir = f"{store.root}/progress"
    *_, backlog_size = run_concurrently(
        spark,
        lambda: create_store_with_candles(spark, data_dir, store.root),
        lambda: topic.publish(messages),
        messages.count,
    )
    feed = open_feed(
        topic, checkpoint_dir, batch_limit or math.ceil(backlog_size / 4) or 1
    )
    feed.work_off(
        candles.build_candle_job(
            feed.stream,
            store,
            checkpoint_dir,
            companions=[OffsetTracker(store, checkpoint_dir)],
        )
    )
    offset_columns = (
        "topic_partition",
        "first_offset",
        "last_offset",
        "message_count",
        "rejected",
    )
    return consumed_offsets(store, checkpoint_dir).select(
        (F.col("batch") + 1).alias("batch_number"),
        *offset_columns,
        "table_rows",
        "table_volume",
    )


def stream_candles_with_lateness(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lateness: str = "2 minutes",
) -> DataFrame:
    """Upsert candles by arrival day, including partial ones, and finalize each window after the allowed lateness."""
    store, replay = run_concurrently(
        spark,
        lambda: create_store_with_candles(spark, data_dir, out_dir),
        lambda: _replay_topic_by_day(spark, data_dir),
    )
    checkpoint_dir = new_scratch_path(spark, "progress")
    job = candles.build_candle_job(
        replay.stream,
        store,
        checkpoint_dir,
        lateness=lateness,
        table=CANDLES_WITH_TRADE_COUNT,
    )
    replay.play(job)
    _log.info("Dropped %d trades as late.", job.total("late"))
    return store.read(CANDLES_WITH_TRADE_COUNT)


def monitor_stream_state(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lateness: str = "2 minutes",
) -> DataFrame:
    """Run the candle stream with one batch per arrival day, and return each batch's watermark and state size."""
    store = open_job_store(spark, out_dir)
    replay = _replay_topic_by_day(spark, data_dir)
    checkpoint_dir = new_scratch_path(spark, "progress")
    monitor = StateMonitor(store, checkpoint_dir)
    replay.play(
        candles.build_candle_job(
            replay.stream,
            store,
            checkpoint_dir,
            lateness=lateness,
            companions=[monitor],
        )
    )
    metric_columns = (
        "message_count",
        "oldest_trade_at",
        "newest_trade_at",
        "watermark",
        "held_candles",
    )
    return recorded_measurements(store, checkpoint_dir).select(
        utc_day("last_appended_at").alias("batch_day"), *metric_columns
    )


def live_topic_to_webhook(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, deliveries: int = 2
) -> DataFrame:
    """Replay the recording through a long-running streaming job, as in production, and return the posted alerts.

    Directories simulate the broker and the webhook, and alert delivery runs as a second query. Both queries are
    stopped once the replay finishes, and any pending alerts are then flushed.
    """
    store, replay = run_concurrently(
        spark,
        lambda: create_store_with_candles(spark, data_dir, out_dir),
        lambda: _replay_topic_in_order(spark, data_dir, deliveries),
    )
    webhook = FolderTransport(spark, f"{store.root}/webhook")
    alerting_query = build_alerting_job(
        replay.stream, store, new_scratch_path(spark, "progress")
    ).start()
    delivery_query = build_delivery_job(
        store, webhook, new_scratch_path(spark, "progress")
    ).start(processingTime="5 seconds")
    try:
        while replay.waiting:
            replay.deliver_next()
            alerting_query.processAllAvailable()
    finally:
        alerting_query.stop()
        delivery_query.stop()
    Outbox(store).deliver(webhook)
    posted_alerts = (
        webhook.received()
        .distinct()
        .select("id", body_content("body").alias("content"))
    )
    return (
        store.read(OUTBOX)
        .join(posted_alerts, "id")
        .select("id", "symbol", "ohlcv_ref", "anomaly_type", "z_score", "content")
    )


def stream_resume_after_stop(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stop the candle stream halfway and resume it from its checkpoint. No trade is lost or counted twice."""
    store = open_job_store(spark, out_dir)
    replay = _replay_topic_in_halves(spark, data_dir)
    checkpoint_root = new_scratch_path(spark, "progress")
    for _ in range(2):
        upsert = candles.upsert_step(store, CANDLES_WITH_TRADE_COUNT)
        job = StreamJob(
            candles.build_candle_stream(replay.stream),
            resolve_checkpoint_dir(spark, checkpoint_root),
            upsert,
            mode="update",
        )
        replay.play(job, deliveries=1)
    return store.read(CANDLES_WITH_TRADE_COUNT)


def stream_fresh_restart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Restart the stream halfway with a new checkpoint. The second run's partial candles overwrite the first's."""
    store = open_job_store(spark, out_dir)
    replay = _replay_topic_in_halves(spark, data_dir)
    checkpoint_root = new_scratch_path(spark, "progress")
    table = CANDLES.with_columns(last_run="int")
    for run in (1, 2):
        replay.follow_anew()
        stream = candles.build_candle_stream(replay.stream).withColumn(
            "last_run", F.lit(run)
        )
        job = StreamJob(
            stream,
            resolve_checkpoint_dir(spark, checkpoint_root, fresh=True),
            candles.upsert_step(store, table),
            mode="update",
        )
        replay.play(job, deliveries=1)
    return store.read(table)


def recover_stream_from_tick_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Simulate losing the checkpoint and the topic's oldest quarter halfway through, then recover from the tick log.

    The resulting candles match an uninterrupted run. Each includes the number of trades recovered from the log.
    """
    store = open_job_store(spark, out_dir)
    checkpoint_root = new_scratch_path(spark, "progress")
    messages = _with_offset_quartiles(spark, data_dir)
    first_half_replay, retained_replay = run_concurrently(
        spark,
        lambda: TableReplay(
            messages.filter("topic_offset <= midpoint"), TRADE_MESSAGES, F.lit(0)
        ),
        lambda: TableReplay(
            messages.filter("topic_offset > quarter"), TRADE_MESSAGES, F.lit(0)
        ),
    )
    checkpoint_dir = resolve_checkpoint_dir(spark, checkpoint_root)
    tick_loggers = [TickLogger(store)]
    first_half_replay.play(
        candles.build_candle_job(
            first_half_replay.stream,
            store,
            checkpoint_dir,
            table=CANDLES_WITH_TRADE_COUNT,
            companions=tick_loggers,
        )
    )

    checkpoint_dir = resolve_checkpoint_dir(spark, checkpoint_root, fresh=True)
    tick_loggers = [TickLogger(store)]
    seed = RecoverySeed(store, checkpoint_dir).prepare()
    new_messages = seed.beyond(retained_replay.stream)
    job = candles.build_candle_job(
        new_messages,
        store,
        checkpoint_dir,
        table=RECOVERED_CANDLES,
        seed=seed.trades(),
        companions=tick_loggers,
    )
    retained_replay.play(job)
    streamed_count = F.coalesce("streamed_trades", F.lit(0))
    return store.read(RECOVERED_CANDLES).select(
        *CANDLES.columns,
        (F.col("trade_count") - streamed_count).alias("seeded_trades"),
        streamed_count.alias("streamed_trades"),
    )


def redrive_rejected_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the topic, then repair and retry its quarantined messages. Return the corrected candles."""
    store = open_job_store(spark, out_dir)
    topic = FolderTopic(spark, f"{store.root}/{TOPIC_FOLDER}")
    checkpoint_dir = f"{store.root}/progress"
    topic.publish(read_table(spark, data_dir, TRADE_MESSAGES))
    tick_loggers = [TickLogger(store)]
    candles.build_candle_job(
        topic.follow(),
        store,
        checkpoint_dir,
        table=CANDLES_WITH_TRADE_COUNT,
        companions=tick_loggers,
    ).catch_up()
    redrive_messages(store)
    return store.read(CORRECTED_CANDLES).filter("recovered_count > 0")


def stream_candle_revisions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the candle changelog with one batch per arrival day: a full row and revision number for each update."""
    store = open_job_store(spark, out_dir)
    replay = _replay_topic_by_day(spark, data_dir)
    replay.play(
        candles.revision_logger(
            replay.stream, store, new_scratch_path(spark, "progress")
        )
    )
    revision = F.row_number().over(
        Window.partitionBy(*CANDLE_KEY).orderBy("trade_count")
    )
    changelog = store.read(candles.CANDLE_REVISIONS)
    return changelog.select(
        utc_day("last_appended_at").alias("batch_day"),
        *CANDLE_KEY,
        *OHLCV_COLUMNS,
        revision.alias("revision"),
    )


def stream_closed_candles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, deliveries: int = 2
) -> DataFrame:
    """Emit each candle once, after two minutes of allowed lateness, so that the stream's state stays bounded."""
    store = open_job_store(spark, out_dir)
    replay = _replay_topic_in_order(spark, data_dir, deliveries)
    job = candles.closed_candle_job(
        replay.stream, store, new_scratch_path(spark, "progress")
    )
    replay.play(job)
    _log.info("Dropped %d trades as late.", job.total("late"))
    return store.read(candles.CLOSED_CANDLES)


class _SimulatedCrash:
    """Final batch step that raises after all writes complete but before the checkpoint is committed."""

    def __init__(self):
        self.happened = False

    def __call__(self, batch: Batch) -> dict[str, int]:
        self.happened = True
        raise RuntimeError(
            f"Drill: crashing on purpose after the writes of batch {batch.number}."
        )


def stream_batch_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Audit the candle stream in daily batches, inject a crash after the last batch's writes, and replay that batch."""
    store, replay = run_concurrently(
        spark,
        lambda: create_store_with_candles(spark, data_dir, out_dir),
        lambda: _replay_topic_by_day(spark, data_dir),
    )
    checkpoint_dir = new_scratch_path(spark, "progress")
    replay.play(
        candles.audited_candle_job(replay.stream, store, checkpoint_dir), deliveries=-1
    )
    crash = _SimulatedCrash()
    try:
        replay.play(
            candles.audited_candle_job(replay.stream, store, checkpoint_dir, crash)
        )
    except StreamingQueryException:
        if not crash.happened:
            raise
        candles.audited_candle_job(replay.stream, store, checkpoint_dir).catch_up()
    count_columns = (
        "message_count",
        "rejected",
        "candles_written",
        "candles_inserted",
        "table_rows",
    )
    audit = store.read(candles.BATCH_AUDIT).filter(F.col("progress") == checkpoint_dir)
    return audit.select(utc_day("last_appended_at").alias("batch_day"), *count_columns)
