"""Anomaly detection on stored candles, and alert delivery for logged anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickspark.functions.clock import HOUR
from tickspark.jobs import backfill
from tickspark.jobs.anomaly_log import AnomalyLog
from tickspark.jobs.digests import DIGESTED_ALERTS, deliver_digests
from tickspark.jobs.loading import quarantine_rejected_rows
from tickspark.jobs.outbox import OUTBOX, Outbox
from tickspark.operators import backtest, detector, indicators, outliers, tuning
from tickspark.operators.alerts import body_content, validate_anomalies
from tickspark.operators.messages import filter_valid
from tickspark.operators.revision_scores import revision_anomalies
from tickspark.session import run_concurrently, materialize
from tickspark.sources.recording import read_table
from tickspark.sources.sinks import open_job_store
from tickspark.sources.tables import (
    ANOMALIES,
    ANOMALY_LOG,
    CANDLE_KEY,
    CANDLE_UPDATES,
    RAW_TICKS,
    STORED_CANDLES,
    TRADING_PAIRS,
)
from tickspark.sources.transports import FolderTransport


def latest_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest 20 candles, which form the live detector's lookback window."""
    latest = detector.get_latest_candles(read_table(spark, data_dir, STORED_CANDLES))
    return latest.select(*CANDLE_KEY, "recency", "close_price", "volume")


def latest_baseline_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live detector's current baseline per symbol and metric, and whether it is ready for scoring."""
    return detector.baseline_status(read_table(spark, data_dir, STORED_CANDLES))


def rolling_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling close and volume z-scores for every candle, flagged or not, for charts and tuning."""
    return detector.rolling_scores(read_table(spark, data_dir, STORED_CANDLES))


def backlog_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return what the live detector would flag if all candles arrived in one batch, e.g. after an outage or replay."""
    return detector.latest_baseline_anomalies(
        read_table(spark, data_dir, STORED_CANDLES)
    )


def detector_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts that each lookback and threshold combination would have raised over the full history."""
    return tuning.sweep_rules(read_table(spark, data_dir, STORED_CANDLES))


def score_candle_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score each recorded revision against the latest 20 candles stored as of its batch, and log the anomalies."""
    anomalies = revision_anomalies(
        read_table(spark, data_dir, CANDLE_UPDATES),
        read_table(spark, data_dir, STORED_CANDLES),
    )
    entries = (
        AnomalyLog(open_job_store(spark, out_dir))
        .record(materialize(anomalies))
        .entries
    )
    return entries.select(
        "batch_id", "symbol", "ohlcv_ref", "anomaly_type", "z_score", "detected_at"
    )


def backfill_anomalies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the rolling detector over all candles and backfill missing anomalies into a copy of the log."""
    store = open_job_store(spark, out_dir)
    store.append(ANOMALIES, read_table(spark, data_dir, ANOMALY_LOG))
    entries = backfill.backfill_anomalies(
        store, read_table(spark, data_dir, STORED_CANDLES)
    ).entries
    return entries.select(
        "symbol", "ohlcv_ref", "anomaly_type", "z_score", "already_logged"
    )


def deliver_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deliver an alert for each valid logged anomaly to a file-based webhook stub. Return the message contents."""
    store = open_job_store(spark, out_dir)
    outbox = Outbox(store)
    webhook = FolderTransport(spark, f"{store.root}/webhook")
    validated = validate_anomalies(read_table(spark, data_dir, ANOMALY_LOG))
    run_concurrently(
        spark,
        lambda: outbox.queue(filter_valid(validated)),
        lambda: quarantine_rejected_rows(store, ANOMALIES, validated),
    )
    outbox.deliver(webhook)
    return (
        webhook.received()
        .distinct()
        .select("id", body_content("body").alias("content"))
    )


def deliver_alerts_after_outage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Simulate a webhook outage until the last detection, then send one digest per symbol for alerts over an hour old.

    Newer alerts are sent individually. Return each message's content and the number of alerts it covers.
    """
    store = open_job_store(spark, out_dir)
    outbox = Outbox(store)
    webhook = FolderTransport(spark, f"{store.root}/webhook")
    validated = validate_anomalies(read_table(spark, data_dir, ANOMALY_LOG))
    run_concurrently(
        spark,
        lambda: outbox.queue(filter_valid(validated)),
        lambda: quarantine_rejected_rows(store, ANOMALIES, validated),
    )
    outage_end_micros = (
        store.read(OUTBOX).agg(F.unix_micros(F.max("detected_at"))).first()[0] or 0
    )
    deliver_digests(store, webhook, F.timestamp_micros(F.lit(outage_end_micros - HOUR)))
    outbox.deliver(webhook)
    digest_counts = (
        store.read(DIGESTED_ALERTS).groupBy(F.col("digest_id").alias("id")).count()
    )
    messages = webhook.received().distinct().join(digest_counts, "id", "left")
    alert_count = F.coalesce("count", F.lit(1)).alias("alert_count")
    return messages.select("id", alert_count, body_content("body").alias("content"))


def robust_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag candles using the median and median absolute deviation, so that one outlier does not mask the next."""
    return outliers.robust_anomalies(read_table(spark, data_dir, STORED_CANDLES))


def seasonal_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect volume anomalies against a seasonal baseline: the same hour of day over the previous week."""
    return outliers.seasonal_anomalies(read_table(spark, data_dir, STORED_CANDLES))


def market_adjusted_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect price moves not explained by the market, so that a market-wide move does not alert on every symbol."""
    return outliers.market_adjusted_anomalies(
        read_table(spark, data_dir, STORED_CANDLES),
        read_table(spark, data_dir, TRADING_PAIRS),
    )


def sigma_clipped_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily volume baseline by sigma clipping until no outliers remain."""
    return outliers.clipped_baselines(read_table(spark, data_dir, STORED_CANDLES))


def cusum_price_drifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use CUSUM to detect sustained price drifts that per-candle scores miss."""
    return indicators.detect_cusum_drifts(read_table(spark, data_dir, STORED_CANDLES))


def restate_after_tick_cleaning(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild candles from the cleaned tick log. Report which anomalies remain and which bad ticks caused or masked."""
    return backfill.restate_anomalies(
        open_job_store(spark, out_dir), read_table(spark, data_dir, RAW_TICKS)
    )


def backtest_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a mean-reversion strategy on flagged price moves, and list the positions and their returns."""
    return backtest.mean_reversion_positions(
        read_table(spark, data_dir, STORED_CANDLES)
    )
