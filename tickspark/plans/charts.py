"""Time series and rankings for charts and tickers, derived from the candle table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickspark.operators import candles, indicators, market
from tickspark.sources.recording import read_table
from tickspark.sources.tables import STORED_CANDLES


def multi_resolution_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample one-minute candles to 5-minute, 15-minute, 4-hour and daily intervals."""
    return candles.resample_candles(read_table(spark, data_dir, STORED_CANDLES))


def hour_candle_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank candles in each hour by time, ascending and descending, to trace an hourly open or close to its minute."""
    return candles.hour_positions(read_table(spark, data_dir, STORED_CANDLES))


def gap_filled_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert sparse candles to a regular one-minute series, forward-filling the last close for up to an hour."""
    return candles.fill_gaps(read_table(spark, data_dir, STORED_CANDLES))


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top five gainers and losers."""
    return market.top_movers(read_table(spark, data_dir, STORED_CANDLES))


def rolling_24h_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 24-hour ticker statistics (high, low, volume and price change) for each candle."""
    return market.trailing_day_ticker(read_table(spark, data_dir, STORED_CANDLES))


def daily_realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily volatility from one-minute returns and from candle ranges."""
    return market.daily_volatility(read_table(spark, data_dir, STORED_CANDLES))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's maximum drawdown over its full history, and when it recovered."""
    return market.max_drawdowns(read_table(spark, data_dir, STORED_CANDLES))


def smoothed_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the recursive indicators EMA, RSI and ATR over each symbol's full history."""
    return indicators.smoothed_indicators(read_table(spark, data_dir, STORED_CANDLES))
