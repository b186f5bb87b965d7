"""Approximate aggregates using mergeable sketches, whose size does not grow with the number of trades."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickspark.functions.amounts import AMOUNT_TYPE, as_double
from tickspark.functions.clock import utc_day
from tickspark.operators.frames import parse_frames
from tickspark.operators.lookup import LookupTable
from tickspark.operators.ticks import filter_positive_ticks
from tickspark.operators.trading import SYMBOL_DAY, dated_ticks
from tickspark.session import materialize

SIZE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The rank error is at most 0.1% of the group size.
QUANTILE_ACCURACY = 1_000
# 2^14 registers give distinct counts a standard error of 0.8%.
REGISTER_BITS = 14
# With this many counters, the error in an item's count is under 0.2% of the group size.
TRACKED_SIZES = 1_500
# Amounts below this have at most 15 digits and round-trip through a double without losing precision.
_EXACT_IN_DOUBLE = 10**7


def trade_size_quantiles(ticks: DataFrame) -> DataFrame:
    """Return the trade count and approximate size quantiles per symbol and UTC day. Each quantile is a traded size."""
    trades = dated_ticks(ticks)
    sketch = F.percentile_approx(
        as_double("quantity"), list(SIZE_QUANTILES.values()), QUANTILE_ACCURACY
    )
    daily = materialize(
        trades.groupBy(*SYMBOL_DAY).agg(
            F.count("*").alias("trade_count"),
            *(sketch[index].alias(name) for index, name in enumerate(SIZE_QUANTILES)),
        )
    )
    may_be_inexact = F.greatest(*SIZE_QUANTILES) >= _EXACT_IN_DOUBLE
    exact = daily.filter(~may_be_inexact).withColumns(
        {name: F.col(name).cast(AMOUNT_TYPE) for name in SIZE_QUANTILES}
    )
    original_sizes = (
        F.min(F.when(as_double("quantity") == F.col(name), F.col("quantity"))).alias(
            name
        )
        for name in SIZE_QUANTILES
    )
    # Join back to the trades to recover decimal sizes only for groups that may have lost precision.
    affected_trades = LookupTable(daily.filter(may_be_inexact)).joined_to(
        trades, SYMBOL_DAY
    )
    recovered = affected_trades.groupBy(*SYMBOL_DAY, "trade_count").agg(*original_sizes)
    return exact.unionByName(recovered)


def daily_order_sketches(frames: DataFrame) -> DataFrame:
    """Return the trade frame count and a HyperLogLog sketch of order ids per symbol and UTC day."""
    order_id_cols = ["buyer_order_id", "seller_order_id"]
    fields = ["symbol", "trade_time", *order_id_cols]
    trades = parse_frames(frames, *fields).dropna(subset=fields)
    buyer_sketch, seller_sketch = (
        F.hll_sketch_agg(name, REGISTER_BITS) for name in order_id_cols
    )
    return trades.groupBy("symbol", utc_day("trade_time").alias("trade_day")).agg(
        F.count("*").alias("frame_count"),
        F.hll_union(buyer_sketch, seller_sketch).alias("orders"),
    )


def estimate_distinct_orders(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct order counts using only the daily sketches."""
    cumulative_window = (
        Window.partitionBy("symbol")
        .orderBy("trade_day")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return sketches.select(
        *SYMBOL_DAY,
        "frame_count",
        F.hll_sketch_estimate("orders").alias("day_orders"),
        F.hll_sketch_estimate(F.hll_union_agg("orders").over(cumulative_window)).alias(
            "orders_to_date"
        ),
    )


def frequent_sizes(
    ticks: DataFrame, min_share: float = 0.015, min_trades: int = 100
) -> DataFrame:
    """Find quantities that make up at least ``min_share`` of a symbol's trades, using a Misra-Gries sketch."""
    top_k = F.lit(int(2 / min_share))
    sketch = F.call_function(
        "approx_top_k", F.col("quantity"), top_k, F.lit(TRACKED_SIZES)
    )
    return (
        filter_positive_ticks(ticks)
        .groupBy("symbol")
        .agg(F.count("*").alias("trade_count"), sketch.alias("sizes"))
        .filter(F.col("trade_count") >= min_trades)
        .select(
            "symbol",
            F.inline("sizes").alias("quantity", "estimated_count"),
            "trade_count",
        )
        .filter(F.col("estimated_count") >= F.col("trade_count") * min_share)
    )
