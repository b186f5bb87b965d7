"""Data quality checks for every stage, from the feed to the candle table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickspark.operators import quality
from tickspark.sources.recording import read_table
from tickspark.sources.tables import (
    FEED_FRAMES,
    RAW_TICKS,
    STORED_CANDLES,
    TRADE_MESSAGES,
    TRADING_PAIRS,
)


def feed_trade_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect trades lost between the exchange and the receiver from gaps in each symbol's trade IDs."""
    return quality.trade_id_gaps(read_table(spark, data_dir, FEED_FRAMES))


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing topic offsets, which the stream skips silently because it does not fail on data loss."""
    return quality.offset_gaps(read_table(spark, data_dir, TRADE_MESSAGES))


def trade_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile trade arrival delays, to tune allowed lateness and see how many trades revise a completed candle."""
    return quality.lateness_profile(read_table(spark, data_dir, TRADE_MESSAGES))


def tick_log_daily_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the tick log by day for missing and invalid values, unknown symbols and duplicate trades."""
    return quality.daily_tick_profile(
        read_table(spark, data_dir, RAW_TICKS),
        read_table(spark, data_dir, TRADING_PAIRS),
    )


def bad_price_prints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades priced far from both adjacent trades. These distort highs and lows and cause false alerts."""
    return quality.find_bad_prints(read_table(spark, data_dir, RAW_TICKS))


def arrival_order_candle_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candles whose open or close is wrong when trades are ordered by arrival instead of event time."""
    return quality.arrival_order_drift(read_table(spark, data_dir, RAW_TICKS))


def candle_integrity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored candles that violate OHLCV constraints, before they reach rollups and baselines."""
    return quality.find_ohlcv_violations(
        read_table(spark, data_dir, STORED_CANDLES),
        read_table(spark, data_dir, TRADING_PAIRS),
    )


def candle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each symbol's candle history, distinguishing inactive pairs from feed-wide outages."""
    return quality.candle_gaps(read_table(spark, data_dir, STORED_CANDLES))


def reconcile_candles_with_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the candle table against the tick log over the period that both cover."""
    return quality.reconcile(
        read_table(spark, data_dir, STORED_CANDLES),
        read_table(spark, data_dir, RAW_TICKS),
    )


def subscription_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which subscribed pairs have stopped producing candles or never produced any."""
    return quality.subscription_freshness(
        read_table(spark, data_dir, TRADING_PAIRS),
        read_table(spark, data_dir, STORED_CANDLES),
    )
