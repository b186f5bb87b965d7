"""Parameter sweep of anomaly detector rules over the full candle history."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickspark.functions.clock import WEEK
from tickspark.functions.scores import COMPARISON_DECIMALS
from tickspark.operators.detector import (
    DEFAULT_RULE,
    METRICS,
    filter_scorable,
    with_deltas,
)
from tickspark.operators.recurrences import map_weeks, pack_weeks
from tickspark.operators.series import OVERLAP_COLUMN, Series


def _abs_rolling_scores(
    deltas: np.ndarray, lookbacks: Sequence[int], min_history: int
) -> dict[int, np.ndarray]:
    """Compute absolute rolling z-scores per lookback from consecutive deltas, with NaN where undefined.

    Each baseline is centered on the value being scored, which avoids catastrophic cancellation and makes the sums
    all zero if and only if the baseline is constant. Longer lookbacks reuse the running sums of shorter ones.
    """
    (diffs, sum_diffs, sum_squares), scores = np.zeros((3, len(deltas))), {}
    for lag in range(max(lookbacks)):
        if 0 < lag < len(deltas):
            diffs[lag:] -= deltas[1 : len(deltas) - lag + 1]
            sum_diffs[lag:] += diffs[lag:]
            sum_squares[lag:] += diffs[lag:] ** 2
        if lag + 1 in lookbacks:
            n = np.minimum(np.arange(1, len(deltas) + 1), lag + 1)
            scaled_var = np.where(
                (n >= min_history) & (sum_squares > 0),
                n * sum_squares - sum_diffs * sum_diffs,
                np.nan,
            )
            scores[lag + 1] = np.round(
                np.abs(sum_diffs) / np.sqrt(scaled_var), COMPARISON_DECIMALS
            )
    return scores


def sweep_rules(
    candles: DataFrame,
    lookbacks: Sequence[int] = (10, 20, 50, 100),
    thresholds: Sequence[float] = (2.0, 2.5, 3.0, 4.0),
    min_history: int = DEFAULT_RULE.min_history,
) -> DataFrame:
    """Count scored candles, flagged candles and flagged symbols per lookback, threshold and anomaly type.

    Spark's sliding window frames would recompute the baseline for every row and lookback. Instead, each symbol's
    week is processed as arrays, including the preceding lookback candles, and tasks return only the counts.
    """
    rules = list(itertools.product(lookbacks, thresholds, METRICS))

    def count_per_rule(week) -> tuple[list[int], list[int]]:
        scores = {
            metric: _abs_rolling_scores(
                getattr(week, f"{metric}_step"), lookbacks, min_history
            )
            for metric in METRICS
        }
        rule_scores = [
            (scores[metric][lookback][week.own], threshold)
            for lookback, threshold, metric in rules
        ]
        return [np.isfinite(z).sum() for z, _ in rule_scores], [
            (z > threshold).sum() for z, threshold in rule_scores
        ]

    series = Series.of_minutes(filter_scorable(candles), width=WEEK)
    deltas = with_deltas(
        series.with_lead_in(max(lookbacks) - 1), series.window
    ).withColumn("own", ~F.col(OVERLAP_COLUMN))
    delta_columns = [f"{metric}_step" for metric in METRICS]
    weeks = pack_weeks(
        deltas.fillna(0.0, delta_columns),
        "own",
        *delta_columns,
        week=F.col(series.slices[0]),
    )
    totals = (
        map_weeks(weeks, count_per_rule, "scored array<bigint>, flagged array<bigint>")
        .select(
            "symbol",
            F.posexplode(F.arrays_zip("scored", "flagged")).alias("rule", "counts"),
        )
        .groupBy("symbol", "rule")
        .agg(
            F.sum("counts.scored").alias("scored"),
            F.sum("counts.flagged").alias("flagged"),
        )
        .groupBy("rule")
        .agg(
            F.sum("scored").alias("scored"),
            F.sum("flagged").alias("flagged"),
            F.count_if(F.col("flagged") > 0).alias("symbols_flagged"),
        )
    )
    values_sql = ", ".join(
        f"({index}, {lookback}, {threshold}, '{metric}')"
        for index, (lookback, threshold, metric) in enumerate(rules)
    )
    grid = candles.sparkSession.sql(
        f"VALUES {values_sql} AS rules(rule, lookback, threshold, anomaly_type)"
    )
    return (
        grid.join(totals, "rule", "left")
        .fillna(0)
        .drop("rule")
        .withColumn("threshold", F.col("threshold").cast("decimal(3,1)"))
    )
