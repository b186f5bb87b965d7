"""Market metrics from the candle table: top movers, tickers, volatility and drawdowns."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickspark.functions.amounts import safe_divide, relative_change
from tickspark.functions.clock import DAY, bucket_number, offset_in_bucket, utc_day
from tickspark.operators.lookup import LookupTable
from tickspark.operators.returns import with_returns
from tickspark.operators.series import Series, top_n_per_key
from tickspark.sources.tables import CANDLE_KEY

COMPARED_DECIMALS = 9


def top_movers(candles: DataFrame, top: int = 5) -> DataFrame:
    """Return each UTC day's top gainers and losers by relative change from first open to last close."""
    daily_changes = (
        candles.filter((F.col("open_price") > 0) & (F.col("close_price") > 0))
        .groupBy(utc_day("window_start").alias("trade_day"), "symbol")
        .agg(
            F.min_by("open_price", "window_start").alias("open_price"),
            F.max_by("close_price", "window_start").alias("close_price"),
        )
        .filter(F.col("open_price") != F.col("close_price"))
        .withColumn("price_change", relative_change("open_price", "close_price"))
        .withColumn(
            "side", F.when(F.col("price_change") > 0, "gainer").otherwise("loser")
        )
    )
    abs_change = F.round(F.abs("price_change"), COMPARED_DECIMALS)
    ranked = top_n_per_key(
        daily_changes, ["trade_day", "side"], [abs_change.desc(), "symbol"], top
    )
    return ranked.select(
        "trade_day",
        "side",
        "place",
        "symbol",
        "open_price",
        "close_price",
        "price_change",
    )


def trailing_day_ticker(candles: DataFrame) -> DataFrame:
    """Compute the trailing 24-hour candle count, high, low, volume and price change at each candle.

    The window is split into the start of the candle's day and the end of the previous day. Both parts are
    running aggregates, so each row costs two updates instead of the 1,440 a sliding frame would need.
    """
    exploded = candles.withColumn("days_back", F.explode(F.lit([0, 1]))).withColumns(
        {
            "day": bucket_number("window_start", DAY) + F.col("days_back"),
            "clock": offset_in_bucket("window_start", DAY),
        }
    )
    day_window = Window.partitionBy("symbol", "day")
    windows = {
        0: day_window.orderBy("clock").rowsBetween(Window.unboundedPreceding, 0),
        1: day_window.orderBy(F.desc("clock"), "days_back").rowsBetween(
            Window.unboundedPreceding, 0
        ),
    }
    aggregates = {}
    for days_back, window in windows.items():
        masked = {
            name: F.when(F.col("days_back") == days_back, F.col(name))
            for name in candles.columns
        }
        aggregates |= {
            f"count_{days_back}": F.count(masked["window_start"]).over(window),
            f"high_{days_back}": F.max(masked["high_price"]).over(window),
            f"low_{days_back}": F.min(masked["low_price"]).over(window),
            f"volume_{days_back}": F.sum(masked["volume"]).over(window),
            f"open_{days_back}": F.min_by("open_price", masked["window_start"]).over(
                window
            ),
        }
    volume_today, volume_yesterday = (
        F.col(f"volume_{day_offset}").cast("decimal(37,8)") for day_offset in windows
    )
    first_open = F.when(F.col("count_1") > 0, F.col("open_1")).otherwise(
        F.col("open_0")
    )
    both_positive = (first_open > 0) & (F.col("close_price") > 0)
    return (
        exploded.withColumns(aggregates)
        .filter(F.col("days_back") == 0)
        .select(
            *CANDLE_KEY,
            (F.col("count_0") + F.col("count_1")).alias("candle_count"),
            F.greatest("high_0", "high_1").alias("high_24h"),
            F.least("low_0", "low_1").alias("low_24h"),
            F.coalesce(
                volume_today + volume_yesterday, volume_today, volume_yesterday
            ).alias("volume_24h"),
            F.when(both_positive, relative_change(first_open, "close_price")).alias(
                "change_24h"
            ),
        )
    )


def daily_volatility(candles: DataFrame) -> DataFrame:
    """Compute realized volatility and Parkinson's (1980) range-based estimate per symbol and UTC day."""
    is_valid_range = (F.col("low_price") > 0) & (
        F.col("high_price") >= F.col("low_price")
    )
    log_range = F.when(is_valid_range, F.log(safe_divide("high_price", "low_price")))
    return (
        with_returns(candles)
        .groupBy("symbol", utc_day("window_start").alias("trade_day"))
        .agg(
            F.count("log_return").alias("return_count"),
            F.sqrt(F.sum(F.col("log_return") ** 2)).alias("realized_vol"),
            F.max(F.abs("log_return")).alias("largest_move"),
            F.sqrt(F.sum(log_range**2) / (4 * math.log(2))).alias("range_vol"),
        )
    )


def max_drawdowns(candles: DataFrame) -> DataFrame:
    """Return each symbol's maximum close-price drawdown and its recovery time. Ties go to the earliest drawdown."""
    closes = candles.filter(F.col("close_price") > 0).select(*CANDLE_KEY, "close_price")
    tiebreaker = -F.unix_micros("window_start")
    peak = F.struct(F.col("close_price").alias("price"), tiebreaker.alias("earliness"))
    drawdowns = (
        Series.of_minutes(closes)
        .with_running("peak", F.max, peak, inclusive=True)
        .select(
            "symbol",
            F.abs(relative_change("peak.price", "close_price")).alias("drawdown"),
            F.timestamp_micros(-F.col("peak.earliness")).alias("peak_at"),
            F.col("peak.price").alias("peak_price"),
            F.col("window_start").alias("trough_at"),
            F.col("close_price").alias("trough_price"),
        )
    )
    sort_key = F.struct(
        F.round("drawdown", COMPARED_DECIMALS), -F.unix_micros("trough_at")
    )
    max_drawdown_lookup = LookupTable(
        drawdowns.groupBy("symbol")
        .agg(F.max_by(F.struct(*drawdowns.columns[1:]), sort_key).alias("worst"))
        .select("symbol", "worst.*")
    )
    recoveries = (
        max_drawdown_lookup.joined_to(closes, ["symbol"])
        .filter(
            (F.col("window_start") > F.col("trough_at"))
            & (F.col("close_price") >= F.col("peak_price"))
        )
        .groupBy("symbol")
        .agg(F.min("window_start").alias("recovered_at"))
    )
    return max_drawdown_lookup.rows.join(recoveries, "symbol", "left")
