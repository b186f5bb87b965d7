"""Dollar valuation of pairs and assets using the exchange's listed trading pairs."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickspark.functions.amounts import as_double, notional, safe_divide
from tickspark.functions.clock import HOUR, bucket_start
from tickspark.functions.scores import exceeds_threshold
from tickspark.operators.series import Series
from tickspark.operators.ticks import filter_positive_ticks
from tickspark.session import materialize, materialize_with_metrics, unique_name

DOLLAR = "DOLR"


def hourly_turnover(
    ticks: DataFrame, pairs: DataFrame, dollar_asset: str = DOLLAR
) -> DataFrame:
    """Compute dollar turnover per listed pair and UTC hour, using the exchange rate as of each trade.

    This is an as-of join. A dollar-quoted trade sets the rate of its base asset, while any other trade needs the
    rate of its quote asset, so both are combined into one series per asset and the rate is forward-filled.
    """
    needs_rate = F.col("quote_asset") != dollar_asset
    asset_lookup = pairs.select(
        "symbol",
        needs_rate.alias("needs_rate"),
        F.when(needs_rate, F.col("quote_asset"))
        .otherwise(F.col("base_asset"))
        .alias("asset"),
    )
    trades = filter_positive_ticks(ticks).join(asset_lookup, "symbol")
    trades = trades.select(
        "asset",
        "trade_timestamp",
        "needs_rate",
        "id",
        "symbol",
        as_double("price").alias("price"),
        notional().alias("value"),
    )
    series = Series.of_ticks(
        trades, keys=["asset"], order=["trade_timestamp", "needs_rate", "id"]
    )
    quote = F.when(~F.col("needs_rate"), F.struct("trade_timestamp", "id", "price"))
    rate = F.when(F.col("needs_rate"), F.col("latest.price")).otherwise(1.0)
    return (
        series.with_running("latest", F.max, quote)
        .groupBy("symbol", bucket_start("trade_timestamp", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("trade_count"),
            F.count_if(rate.isNull()).alias("unpriced_count"),
            F.sum(F.col("value") * rate).alias("turnover"),
        )
    )


def triangular_gaps(
    candles: DataFrame,
    pairs: DataFrame,
    tolerance: float = 0.0003,
    dollar_asset: str = DOLLAR,
) -> DataFrame:
    """Find minutes where a cross pair's close deviates from the price implied by its two dollar legs."""
    closes = (
        candles.filter(F.col("close_price") > 0)
        .select("symbol", "window_start", "close_price")
        .join(pairs, "symbol")
    )
    crosses = closes.filter(F.col("quote_asset") != dollar_asset).select(
        F.col("symbol").alias("cross_symbol"),
        "base_asset",
        "quote_asset",
        "window_start",
        F.col("close_price").alias("cross_price"),
    )
    legs = closes.filter(F.col("quote_asset") == dollar_asset).select(
        "base_asset", "window_start", "symbol", "close_price"
    )
    return (
        crosses.join(
            legs.toDF("base_asset", "window_start", "base_symbol", "base_price"),
            ["base_asset", "window_start"],
        )
        .join(
            legs.toDF("quote_asset", "window_start", "quote_symbol", "quote_price"),
            ["quote_asset", "window_start"],
        )
        .select(
            "cross_symbol",
            "base_symbol",
            "quote_symbol",
            "window_start",
            "cross_price",
            safe_divide("base_price", "quote_price").alias("implied_price"),
        )
        .withColumn("price_gap", safe_divide("cross_price", "implied_price") - 1)
        .filter(exceeds_threshold("price_gap", tolerance, decimals=9))
    )


def dollar_values(
    pairs: DataFrame, candles: DataFrame, dollar_asset: str = DOLLAR
) -> DataFrame:
    """Value each asset in dollars using the latest closes along its shortest conversion path, or null if unreachable.

    Runs a breadth-first search from the dollar asset with one join per hop, stopping when no new asset is reached.
    """
    rates = (
        candles.filter(F.col("close_price") > 0)
        .groupBy("symbol")
        .agg(as_double(F.max_by("close_price", "window_start")).alias("rate"))
    )
    edges = materialize(
        pairs.join(rates, "symbol").select(
            "symbol", "base_asset", "quote_asset", "rate"
        )
    )
    is_dollar = F.col("asset") == dollar_asset
    assets = (
        edges.select(F.explode(F.array("base_asset", "quote_asset")).alias("asset"))
        .distinct()
        .withColumns(
            {
                "hops": F.when(is_dollar, 0),
                "via_symbol": F.lit(None).cast("string"),
                "dollar_value": F.when(is_dollar, 1.0),
            }
        )
    )
    scratch_name = unique_name("assets")
    for hops in itertools.count(1):
        frontier = assets.filter(F.col("hops") == hops - 1).select(
            F.col("asset").alias("quote_asset"), "dollar_value"
        )
        candidates = (
            edges.join(frontier, "quote_asset")
            .groupBy(F.col("base_asset").alias("asset"))
            .agg(
                F.min(
                    F.struct(
                        "symbol", (F.col("rate") * F.col("dollar_value")).alias("value")
                    )
                ).alias("step")
            )
        )
        new_valuation = F.when(F.col("hops").isNull(), F.col("step"))
        assets, metrics = materialize_with_metrics(
            assets.join(candidates, "asset", "left").select(
                "asset",
                F.coalesce("hops", F.when(new_valuation.isNotNull(), hops)).alias(
                    "hops"
                ),
                F.coalesce("via_symbol", new_valuation["symbol"]).alias("via_symbol"),
                F.coalesce("dollar_value", new_valuation["value"]).alias(
                    "dollar_value"
                ),
            ),
            f"{scratch_name}/{hops % 2}",
            reached=F.count_if(F.col("hops") == hops),
            open=F.count_if(F.col("hops").isNull()),
        )
        if not metrics["reached"] or not metrics["open"]:
            return assets
