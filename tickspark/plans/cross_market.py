"""Cross-symbol analysis: dollar valuation, price consistency and co-movement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickspark.operators import comovement, factor, patterns, valuation
from tickspark.sources.recording import read_table
from tickspark.sources.tables import RAW_TICKS, STORED_CANDLES, TRADING_PAIRS


def hourly_dollar_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly dollar turnover using the rate as of each trade, so that volume is comparable across pairs."""
    return valuation.hourly_turnover(
        read_table(spark, data_dir, RAW_TICKS),
        read_table(spark, data_dir, TRADING_PAIRS),
    )


def triangular_price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minutes where a cross pair's price deviates from the price implied by its two dollar legs."""
    return valuation.triangular_gaps(
        read_table(spark, data_dir, STORED_CANDLES),
        read_table(spark, data_dir, TRADING_PAIRS),
    )


def asset_dollar_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each asset in dollars along its conversion path, so that candles are comparable across quote assets."""
    return valuation.dollar_values(
        read_table(spark, data_dir, TRADING_PAIRS),
        read_table(spark, data_dir, STORED_CANDLES),
    )


def return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the symbols' one-minute returns."""
    return comovement.return_correlations(read_table(spark, data_dir, STORED_CANDLES))


def comoving_symbol_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group co-moving symbols, so that their simultaneous alerts can be treated as one event."""
    return comovement.find_comoving_groups(read_table(spark, data_dir, STORED_CANDLES))


def leading_market_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the leading common factor of all symbols' returns and each symbol's factor loading."""
    return factor.leading_factor(read_table(spark, data_dir, STORED_CANDLES))


def similar_price_patterns(
    spark: SparkSession, data_dir: str, reach: float = 1.0
) -> DataFrame:
    """For each symbol's latest 20 candles, find the five most similar windows in the history of other symbols."""
    return patterns.find_similar_patterns(
        read_table(spark, data_dir, STORED_CANDLES), reach=reach
    )
