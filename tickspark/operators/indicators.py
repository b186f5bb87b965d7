"""Recursive indicators over each symbol's full history: EMA, RSI, ATR and CUSUM."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickspark.functions.amounts import as_double, exact_subtract
from tickspark.functions.clock import WEEK
from tickspark.functions.scores import COMPARISON_DECIMALS
from tickspark.operators.lookup import LookupTable
from tickspark.operators.recurrences import (
    WEEK_KEY,
    linear_states,
    map_weeks,
    pack_weeks,
    with_incoming_state,
)
from tickspark.operators.returns import (
    minute_returns,
    return_statistics,
    standardised_return,
)
from tickspark.operators.series import Series
from tickspark.session import materialize, materialize_with_metrics, unique_name
from tickspark.sources.tables import CANDLE_KEY

# Smoothing factor (alpha) for each series: the weight given to the latest value.
SMOOTHING = {
    "ema_12": 2 / 13,
    "ema_26": 2 / 27,
    "gain": 1 / 14,
    "loss": 1 / 14,
    "atr_14": 1 / 14,
}


def _smoothing_inputs(candles: DataFrame) -> DataFrame:
    """Return each candle's weighted smoothing inputs, packed by week. Each series' first value is unweighted."""
    price_columns = ["high_price", "low_price", "close_price"]
    series = Series.of_minutes(
        candles.select(*CANDLE_KEY, *price_columns).dropna(subset=price_columns),
        width=WEEK,
    )
    lags = {
        "previous": F.lag("close_price", 1).over(series.window),
        "second_previous": F.lag("close_price", 2).over(series.window),
    }
    lagged = series.own_rows(series.with_lead_in(2).withColumns(lags))

    def subtract(left: str, right: str) -> Column:
        return as_double(exact_subtract(left, right))

    is_first = F.col("previous").isNull()
    is_second = F.col("second_previous").isNull()
    price_change = subtract("close_price", "previous")
    true_range = F.greatest(
        subtract("high_price", "low_price"),
        F.abs(subtract("high_price", "previous")),
        F.abs(subtract("low_price", "previous")),
    )
    ema_inputs = {
        name: as_double("close_price")
        * F.when(is_first, 1.0).otherwise(SMOOTHING[name])
        for name in ("ema_12", "ema_26")
    }
    changes = {
        "gain": F.greatest(price_change, F.lit(0.0)),
        "loss": F.greatest(-price_change, F.lit(0.0)),
        "atr_14": true_range,
    }
    rsi_atr_inputs = {
        name: F.when(is_first, 0.0)
        .when(is_second, value)
        .otherwise(value * SMOOTHING[name])
        for name, value in changes.items()
    }
    inputs = lagged.withColumns({**ema_inputs, **rsi_atr_inputs, "is_first": is_first})
    return pack_weeks(inputs, "is_first", *SMOOTHING, week=F.col(series.slices[0]))


def smoothed_indicators(candles: DataFrame) -> DataFrame:
    """Compute EMA(12), EMA(26), RSI(14) and ATR(14) for every candle with a high, low and close, ignoring time gaps."""
    decays = 1 - np.array(list(SMOOTHING.values()))

    def get_inputs(week) -> np.ndarray:
        return np.array([getattr(week, name) for name in SMOOTHING])

    def smooth(week) -> tuple:
        return (
            week.starts,
            week.is_first,
            *linear_states(decays, get_inputs(week), week.incoming),
        )

    weeks = with_incoming_state(
        materialize(_smoothing_inputs(candles)), decays, get_inputs
    )
    fields = ", ".join(f"{name} array<double>" for name in SMOOTHING)
    smoothed = map_weeks(
        weeks, smooth, f"starts array<bigint>, is_first array<boolean>, {fields}"
    )
    return smoothed.select(
        "symbol", F.inline(F.arrays_zip("starts", "is_first", *SMOOTHING))
    ).select(
        "symbol",
        F.timestamp_micros("starts").alias("window_start"),
        "ema_12",
        "ema_26",
        (100 * F.try_divide("gain", F.col("gain") + F.col("loss"))).alias("rsi_14"),
        F.when(~F.col("is_first"), F.col("atr_14")).alias("atr_14"),
    )


def _advance_cusum(
    scores: np.ndarray,
    lengths: np.ndarray,
    sums: np.ndarray,
    slack: float,
    limit: float,
) -> np.ndarray:
    """Run CUSUM, vectorised across the weeks concatenated in ``scores``, updating upper and lower ``sums`` in place.

    Return one value per score: the sum that triggered an alarm (negative for downward drift), or 0 if none did.
    """
    longest_first = np.argsort(-lengths, kind="stable")
    offsets = (np.cumsum(lengths) - lengths)[longest_first]
    state = sums[longest_first]
    signs = np.array([1.0, -1.0])
    alarm_scores = np.zeros(len(scores))
    for step, n_active in enumerate(
        np.searchsorted(-lengths[longest_first], -np.arange(lengths.max())).tolist()
    ):
        indices = offsets[:n_active] + step
        active_state = state[:n_active]
        np.maximum(
            active_state + scores[indices, None] * signs - slack, 0.0, out=active_state
        )
        if active_state.max() > limit:
            week_idx, side_idx = np.nonzero(
                active_state.round(COMPARISON_DECIMALS) > limit
            )
            alarm_scores[indices[week_idx]] = (
                active_state[week_idx, side_idx] * signs[side_idx]
            )
            active_state[week_idx] = 0.0
    sums[longest_first] = state
    return alarm_scores


def _cusum(
    batches: Iterator[pa.RecordBatch], slack: float, limit: float
) -> Iterator[pa.RecordBatch]:
    """Run CUSUM on each week from its assumed initial state; yield that state, the final state and the alarms."""
    for batch in filter(len, batches):
        lengths = batch["scores"].value_lengths().to_numpy().astype(np.int64)
        sums = batch["assumed"].flatten().to_numpy().reshape(-1, 2).copy()
        alarm_scores = _advance_cusum(
            batch["scores"].flatten().to_numpy(zero_copy_only=False),
            lengths,
            sums,
            slack,
            limit,
        )
        offsets = np.append(0, np.cumsum(lengths))
        alarm_idx = np.flatnonzero(alarm_scores)
        alarms = {
            "start": batch["starts"].flatten().take(alarm_idx),
            "position": alarm_idx
            - offsets[np.searchsorted(offsets, alarm_idx, "right") - 1]
            + 1,
            "direction": pa.array(["down", "up"]).take(
                (alarm_scores[alarm_idx] > 0).astype(np.int8)
            ),
            "score": np.abs(alarm_scores[alarm_idx]),
        }
        alarm_offsets = np.searchsorted(alarm_idx, offsets).astype(np.int32)
        yield pa.record_batch(
            {
                **{name: batch[name] for name in (*WEEK_KEY, "assumed")},
                "steps": lengths,
                "final": pa.ListArray.from_arrays(
                    np.arange(0, sums.size + 1, 2, np.int32), sums.ravel()
                ),
                "alarms": pa.ListArray.from_arrays(
                    alarm_offsets, pa.record_batch(alarms).to_struct_array()
                ),
            }
        )


def detect_cusum_drifts(
    candles: DataFrame, slack: float = 0.5, limit: float = 5.0, min_returns: int = 5
) -> DataFrame:
    """Detect drift in standardised returns with a two-sided CUSUM (Page 1954) that resets after each alarm.

    The sums quickly become independent of their initial state, so all weeks first run in parallel from zero. A week
    is recomputed only while its initial state differs from the previous week's final state. The fixed point is exact.
    """
    returns = materialize(minute_returns(candles))
    returns_with_stats = LookupTable(return_statistics(returns, min_returns)).joined_to(
        returns, ["symbol"]
    )
    weeks = materialize(
        pack_weeks(
            returns_with_stats.withColumn("scores", standardised_return()), "scores"
        )
    )

    symbol_window = Window.partitionBy("symbol").orderBy("week")
    zero_state = F.array(F.lit(0.0), F.lit(0.0))
    schema = (
        "symbol string, week bigint, assumed array<double>, steps bigint, final array<double>, "
        "alarms array<struct<start: bigint, position: bigint, direction: string, score: double>>"
    )
    is_stale = F.col("assumed") != F.col("actual")
    pending = weeks.withColumn("assumed", zero_state)
    converged = None
    scratch_prefix = unique_name("cusum")
    for iteration in itertools.count():
        results = pending.mapInArrow(partial(_cusum, slack=slack, limit=limit), schema)
        results = results if converged is None else results.unionByName(converged)
        results, metrics = materialize_with_metrics(
            results.withColumn(
                "actual", F.coalesce(F.lag("final").over(symbol_window), zero_state)
            ),
            f"{scratch_prefix}/{iteration % 2}",
            stale=F.count_if(is_stale),
        )
        if not metrics["stale"]:
            break
        pending = weeks.join(
            results.filter(is_stale).select(
                *WEEK_KEY, F.col("actual").alias("assumed")
            ),
            list(WEEK_KEY),
        )
        converged = results.filter(~is_stale).drop("actual")

    preceding_weeks = symbol_window.rowsBetween(Window.unboundedPreceding, -1)
    last_alarm_position = F.col("offset") + F.array_max("alarms.position")
    alarms = (
        results.withColumn(
            "offset", F.coalesce(F.sum("steps").over(preceding_weeks), F.lit(0))
        )
        .withColumn(
            "alarm_before",
            F.coalesce(F.max(last_alarm_position).over(preceding_weeks), F.lit(0))
            - F.col("offset"),
        )
        .select(
            "symbol",
            "alarm_before",
            F.col("alarms.position").alias("positions"),
            F.posexplode("alarms").alias("index", "alarm"),
        )
    )
    previous_position = F.coalesce(
        F.get("positions", F.col("index") - 1), "alarm_before"
    )
    return alarms.select(
        "symbol",
        F.timestamp_micros("alarm.start").alias("window_start"),
        "alarm.direction",
        "alarm.score",
        (F.col("alarm.position") - previous_position).alias("returns_since"),
    )
