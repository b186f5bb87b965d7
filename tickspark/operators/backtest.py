"""Backtest the price alert as a trading signal.

The strategy is defined sequentially over a symbol's candles, but is computed without a loop. A position closes exactly
when the z-score changes sign, so each run of same-sign scores has at most one position: from its first flagged score
to the start of the next run. Runs are identified with window functions partitioned by day and then aggregated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickspark.functions.amounts import relative_change
from tickspark.functions.clock import WEEK
from tickspark.functions.scores import COMPARISON_DECIMALS
from tickspark.operators.detector import DEFAULT_RULE, DetectionRule, rolling_scores
from tickspark.operators.series import Series
from tickspark.session import materialize
from tickspark.sources.tables import CANDLE_KEY


def _compute_signals(candles: DataFrame, rule: DetectionRule) -> DataFrame:
    """Compute rounded price z-scores, lagged by one candle to align each signal with the open price it fills at."""
    tradable = candles.filter((F.col("open_price") > 0) & (F.col("close_price") > 0))
    scores = rolling_scores(
        tradable.withColumn("volume", F.lit(0)), rule, keep=["open_price"]
    )
    price_scores = scores.filter(F.col("anomaly_type") == "price")
    scored = materialize(
        price_scores.select(
            *CANDLE_KEY,
            "open_price",
            F.round("z_score", COMPARISON_DECIMALS).alias("z"),
        )
    )
    lagged = Series.of_minutes(scored).with_previous("z")
    return lagged.select(
        *CANDLE_KEY, "open_price", F.col("previous_z").alias("z")
    ).filter(F.col("z").isNotNull())


def _aggregate_sign_runs(signals: DataFrame, rule: DetectionRule) -> DataFrame:
    """Aggregate each run of same-sign scores to its starting fill price and the ``entry`` at its first flagged score."""
    sign_changed = ~F.signum("z").eqNullSafe(F.signum("previous_z"))
    is_flagged = F.abs("z") > rule.threshold
    events = materialize(
        Series.of_minutes(signals).with_previous("z").filter(sign_changed | is_flagged)
    )
    run_start = F.when(sign_changed, F.col("window_start"))
    events = Series.of_minutes(events, width=WEEK).with_running(
        "started_at", F.max, run_start, inclusive=True
    )
    side = F.when(F.col("z") < 0, "long").otherwise("short").alias("side")
    entry = F.struct(
        F.col("window_start").alias("entry_at"),
        side,
        F.col("open_price").alias("entry_price"),
    )
    return events.groupBy("symbol", "started_at").agg(
        F.min_by("open_price", "window_start").alias("start_price"),
        F.min(F.when(is_flagged, entry)).alias("entry"),
    )


def mean_reversion_positions(
    candles: DataFrame, rule: DetectionRule = DEFAULT_RULE
) -> DataFrame:
    """Return the positions from trading against each flagged close until the price reverts to its rolling mean.

    Orders fill at the open of the symbol's next candle and expire if there is none. ``trade_return`` excludes fees,
    and ``running_return`` is its cumulative sum per symbol. Both are null for open positions.
    """
    runs = materialize(
        _aggregate_sign_runs(materialize(_compute_signals(candles, rule)), rule)
    )
    lagged_runs = Series.of_minutes(
        runs, order=["started_at"], width=WEEK
    ).with_previous("entry")
    closed = lagged_runs.filter(F.col("previous_entry").isNotNull()).select(
        "symbol",
        "previous_entry.*",
        F.col("started_at").alias("exit_at"),
        F.col("start_price").alias("exit_price"),
    )
    price_change = relative_change("entry_price", "exit_price")
    trade_return = F.when(F.col("side") == "long", price_change).otherwise(
        0 - price_change
    )
    series = Series.of_minutes(
        materialize(closed.withColumn("trade_return", trade_return)),
        order=["entry_at"],
        width=WEEK,
    )
    closed_with_returns = series.with_running(
        "running_return", F.sum, F.col("trade_return"), inclusive=True
    )
    latest_runs = runs.groupBy("symbol").agg(
        F.max_by("entry", "started_at").alias("entry")
    )
    open_positions = latest_runs.filter(F.col("entry").isNotNull()).select(
        "symbol", "entry.*"
    )
    return closed_with_returns.unionByName(
        open_positions, allowMissingColumns=True
    ).drop(*series.slices)
