"""One-minute log returns, used as input to the volatility and co-movement measures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickspark.functions.amounts import as_double
from tickspark.functions.clock import MINUTE, shift_timestamp
from tickspark.sources.tables import CANDLE_KEY


def _positive_close() -> Column:
    return F.when(F.col("close_price") > 0, as_double("close_price"))


def with_returns(candles: DataFrame) -> DataFrame:
    """Add ``log_return``: ln(close / close exactly one minute earlier), or null unless both are positive.

    The join key is the unique candle key, so no symbol can cause skew.
    """
    lagged = candles.filter(F.col("close_price") > 0).select(
        "symbol",
        shift_timestamp("window_start", MINUTE).alias("window_start"),
        as_double("close_price").alias("earlier_close"),
    )
    joined = candles.join(lagged, list(CANDLE_KEY), "left")
    return joined.withColumn(
        "log_return", F.log(_positive_close() / F.col("earlier_close"))
    ).drop("earlier_close")


def minute_returns(candles: DataFrame) -> DataFrame:
    """Return ``symbol``, ``window_start`` and ``log_return`` for candles with a non-null return."""
    returns = with_returns(candles.filter(F.col("close_price") > 0))
    return returns.filter(F.col("log_return").isNotNull()).select(
        *CANDLE_KEY, "log_return"
    )


def return_statistics(returns: DataFrame, min_count: int) -> DataFrame:
    """Compute ``return_count``, ``mean`` and ``deviation`` per symbol.

    Symbols with constant returns or fewer than ``min_count`` returns are excluded.
    """
    statistics = returns.groupBy("symbol").agg(
        F.count("*").alias("return_count"),
        F.avg("log_return").alias("mean"),
        F.stddev_pop("log_return").alias("deviation"),
        varies("log_return").alias("varies"),
    )
    return statistics.filter(
        (F.col("return_count") >= min_count) & F.col("varies")
    ).drop("varies")


def standardised_return() -> Column:
    """Return the z-score of ``log_return``. Requires the columns from :func:`return_statistics`."""
    return (F.col("log_return") - F.col("mean")) / F.col("deviation")


def varies(column: str) -> Column:
    """Return an aggregate expression that is true unless all values are equal."""
    return F.min(column) < F.max(column)
