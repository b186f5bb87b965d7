"""Run the streaming jobs that consume the tick log and the anomaly log against a recording.

The input is replayed in ``num_batches`` batches, and each query is stopped and resumed between batches.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickspark.session import new_scratch_path
from tickspark.sources.recording import read_table
from tickspark.sources.sinks import open_job_store
from tickspark.sources.store import Store
from tickspark.sources.tables import ANOMALY_LOG, RAW_TICKS
from tickspark.streaming import alerting, detection, market
from tickspark.streaming.replay import TableReplay
from tickspark.streaming.runner import StreamJob

JobFactory = Callable[[DataFrame, Store, str], StreamJob]


def _run(
    spark: SparkSession,
    replay: TableReplay,
    job_factory: JobFactory,
    out_dir: str | None,
) -> Store:
    store = open_job_store(spark, out_dir)
    replay.play(job_factory(replay.stream, store, new_scratch_path(spark, "progress")))
    return store


def _ticks(spark: SparkSession, data_dir: str, num_batches: int) -> TableReplay:
    return TableReplay.in_order(
        read_table(spark, data_dir, RAW_TICKS), RAW_TICKS, F.col("id"), num_batches
    )


def _anomalies(spark: SparkSession, data_dir: str, num_batches: int) -> TableReplay:
    return TableReplay.in_order(
        read_table(spark, data_dir, ANOMALY_LOG),
        ANOMALY_LOG,
        F.unix_micros("detected_at"),
        num_batches,
    )


def stream_finished_candle_anomalies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, num_batches: int = 2
) -> DataFrame:
    """Score each candle once, after it closes, against its rolling baseline."""
    store = _run(
        spark,
        _ticks(spark, data_dir, num_batches),
        detection.finished_candle_detector,
        out_dir,
    )
    return store.read(detection.FINISHED_CANDLE_ANOMALIES)


def stream_sliding_vwap(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, num_batches: int = 2
) -> DataFrame:
    """Compute each symbol's volume-weighted average price over a five-minute window that slides every minute."""
    store = _run(
        spark, _ticks(spark, data_dir, num_batches), market.sliding_vwap_job, out_dir
    )
    return store.read(market.SLIDING_VWAP)


def stream_trade_bursts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, num_batches: int = 2
) -> DataFrame:
    """Detect trade bursts: sessions of at least five ticks with no gap longer than two seconds."""
    store = _run(spark, _ticks(spark, data_dir, num_batches), market.burst_job, out_dir)
    return market.get_trade_bursts(store)


def stream_latest_ticker(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, num_batches: int = 2
) -> DataFrame:
    """Maintain one row per symbol with its latest trade and that day's statistics."""
    store = _run(
        spark, _ticks(spark, data_dir, num_batches), market.ticker_job, out_dir
    )
    return store.read(market.TICKER)


def stream_anomaly_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, num_batches: int = 2
) -> DataFrame:
    """Incrementally update the daily anomaly summary, counting detections and distinct candles."""
    store = _run(
        spark, _anomalies(spark, data_dir, num_batches), alerting.summary_job, out_dir
    )
    return store.read(alerting.LIVE_SUMMARY)


def stream_price_volume_confirmations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    num_batches: int = 2,
    lateness: str = "10 minutes",
) -> DataFrame:
    """Return price anomalies confirmed by a volume anomaly for the same symbol within two minutes.

    ``lateness`` bounds the streaming state. The recording is replayed in detection order, so no rows are dropped.
    """
    job_factory = partial(alerting.confirmation_job, lateness=lateness)
    return _run(
        spark, _anomalies(spark, data_dir, num_batches), job_factory, out_dir
    ).read(alerting.CONFIRMATIONS)


def stream_alert_cooldown(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, num_batches: int = 2
) -> DataFrame:
    """Return the alerts sent after applying a five-minute cooldown per symbol and anomaly type."""
    store = _run(
        spark, _anomalies(spark, data_dir, num_batches), alerting.cooldown_job, out_dir
    )
    return store.read(alerting.THROTTLED_ALERTS)
