"""Incident analysis and reports on the anomaly log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickspark.operators import anomaly_reports
from tickspark.sources.recording import read_table
from tickspark.sources.tables import ANOMALY_LOG, RAW_TICKS, STORED_CANDLES


def first_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the log by candle and anomaly type, since each candle revision may log the same anomaly again."""
    return anomaly_reports.first_detections(read_table(spark, data_dir, ANOMALY_LOG))


def alert_confirmation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which partial-candle alerts the final candles confirmed, and which anomalies were never logged."""
    return anomaly_reports.confirmation_rates(
        read_table(spark, data_dir, ANOMALY_LOG),
        read_table(spark, data_dir, STORED_CANDLES),
    )


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each symbol's anomalies on nearby candles into episodes."""
    return anomaly_reports.group_into_episodes(read_table(spark, data_dir, ANOMALY_LOG))


def market_wide_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten minutes by number of anomalous symbols."""
    return anomaly_reports.market_wide_minutes(read_table(spark, data_dir, ANOMALY_LOG))


def anomaly_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 5-, 15- and 60-minute forward returns for each logged anomaly."""
    return anomaly_reports.forward_returns(
        read_table(spark, data_dir, ANOMALY_LOG),
        read_table(spark, data_dir, STORED_CANDLES),
    )


def trades_behind_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three largest trades in the minute of each logged volume anomaly."""
    return anomaly_reports.top_trades_per_volume_anomaly(
        read_table(spark, data_dir, ANOMALY_LOG), read_table(spark, data_dir, RAW_TICKS)
    )
