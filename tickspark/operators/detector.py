"""Z-score anomaly detection.

A candle's close and volume are each scored against a baseline of 20 candles, using the population
standard deviation. Two baselines are supported:

* *rolling*: the candle and the 19 before it. Use this for finalized candles and historical data.
* *latest*: the symbol's latest 20 stored candles, regardless of the scored candle's timestamp. Use this for
  streaming, where a candle is stored first and rescored on every revision.

Values are converted to offsets from an anchor within their baseline, using decimal subtraction before the cast
to double. This preserves precision for small moves on large prices, and ensures that candles outside a baseline
cannot affect its score.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickspark.functions import evaluate_once
from tickspark.functions.amounts import as_double, exact_subtract
from tickspark.functions.scores import exceeds_threshold, z_score
from tickspark.operators.series import Series, top_n_per_key
from tickspark.sources.tables import CANDLE_KEY

# Maps each anomaly type to the candle column it scores.
METRICS = {"price": "close_price", "volume": "volume"}
SCORED_COLUMNS = (*CANDLE_KEY, *METRICS.values())


@dataclass(frozen=True)
class DetectionRule:
    """Detector settings: baseline size, minimum candle count, and the z-score threshold an anomaly must exceed."""

    lookback: int = 20
    min_history: int = 5
    threshold: float = 2.0


DEFAULT_RULE = DetectionRule()


def filter_scorable(candles: DataFrame, *extra: str) -> DataFrame:
    """Filter to candles with a non-null symbol, close and volume, selecting the scored columns and ``extra``."""
    is_scorable = (
        F.col("symbol").isNotNull()
        & F.col("close_price").isNotNull()
        & F.col("volume").isNotNull()
    )
    return candles.filter(is_scorable).select(*SCORED_COLUMNS, *extra)


def get_latest_candles(
    candles: DataFrame, count: int = DEFAULT_RULE.lookback
) -> DataFrame:
    """Return the latest ``count`` candles per symbol, ranked by ``recency`` with 1 as the most recent."""
    return top_n_per_key(
        candles, ["symbol"], [F.desc("window_start")], count
    ).withColumnRenamed("place", "recency")


def explode_metrics(**fields) -> Column:
    """Unpivot each row into one row per ``anomaly_type``.

    Each keyword argument defines an output column as a function of the anomaly type and its value column name.
    """
    return F.inline(
        F.array(
            *(
                F.struct(
                    F.lit(metric).alias("anomaly_type"),
                    *(
                        build_field(metric, value_col).alias(name)
                        for name, build_field in fields.items()
                    ),
                )
                for metric, value_col in METRICS.items()
            )
        )
    )


def with_deltas(
    df: DataFrame, window: WindowSpec, metrics: Sequence[str] = tuple(METRICS)
) -> DataFrame:
    """Add ``<type>_step``, the delta from the previous value. Summing deltas gives offsets within any baseline."""
    return df.withColumns(
        {
            f"{metric}_step": as_double(
                exact_subtract(METRICS[metric], F.lag(METRICS[metric]).over(window))
            )
            for metric in metrics
        }
    )


def deltas_in_window(
    metric: str, window: WindowSpec, count: int, back: int = 0
) -> Column:
    """Collect the deltas between the ``count`` values ending ``back`` rows before the current row, oldest first."""
    if count < 2:
        return F.array().cast("array<double>")
    return F.collect_list(f"{metric}_step").over(
        window.rowsBetween(2 - count - back, -back)
    )


def offsets_from_last(deltas: Column) -> Column:
    """Convert consecutive deltas to each value's offset from the last value, newest first."""
    return F.aggregate(
        F.reverse(deltas),
        F.array(F.lit(0.0)),
        lambda acc, delta: F.array_append(acc, F.element_at(acc, -1) - delta),
    )


def moments_from_last(deltas: Column) -> Column:
    """Compute the mean (``centre``) and population standard deviation (``deviation``) of :func:`offsets_from_last`.

    One offset is always 0, which prevents catastrophic cancellation.
    """

    def merge(acc: Column, delta: Column) -> Column:
        offset = acc[0] - delta
        return F.array(offset, acc[1] + offset, acc[2] + offset * offset)

    def finish(acc: Column) -> Column:
        count = F.size(deltas) + 1
        mean = acc[1] / count
        return F.struct(
            mean.alias("centre"),
            F.sqrt(acc[2] / count - mean * mean).alias("deviation"),
        )

    return F.aggregate(F.reverse(deltas), F.array_repeat(F.lit(0.0), 3), merge, finish)


def _score(metric: str, offset: Column, rule: DetectionRule) -> Column:
    return z_score(
        offset - F.col(f"{metric}_centre"),
        f"{metric}_deviation",
        "candle_count",
        rule.min_history,
    )


def rolling_scores(
    candles: DataFrame, rule: DetectionRule = DEFAULT_RULE, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the value, rolling baseline and ``z_score`` (null if undefined) per scorable candle and anomaly type."""
    series = Series.of_minutes(filter_scorable(candles, *keep))
    df = with_deltas(series.with_lead_in(rule.lookback - 1), series.window)
    df = series.own_rows(
        df.withColumns(
            {
                metric + "s": deltas_in_window(metric, series.window, rule.lookback)
                for metric in METRICS
            }
        )
    )
    moments = (
        moments_from_last(F.col(metric + "s")).alias(f"{metric}_moments")
        for metric in METRICS
    )
    df = df.select(
        *SCORED_COLUMNS,
        *keep,
        (F.size("prices") + 1).alias("candle_count"),
        evaluate_once(*moments),
    )
    df = df.withColumns(
        {
            f"{metric}_{name}": F.col(f"{metric}_moments")[name]
            for metric in METRICS
            for name in ("centre", "deviation")
        }
    )
    return df.select(
        *CANDLE_KEY,
        *keep,
        explode_metrics(
            metric_value=lambda metric, value_col: F.col(value_col),
            candle_count=lambda metric, value_col: F.col("candle_count"),
            mean=lambda metric, value_col: as_double(value_col)
            + F.col(f"{metric}_centre"),
            deviation=lambda metric, value_col: F.col(f"{metric}_deviation"),
            z_score=lambda metric, value_col: _score(metric, F.lit(0.0), rule),
        ),
    )


def latest_baselines(latest_candles: DataFrame, *extra: Column) -> DataFrame:
    """Compute one baseline per symbol from :func:`get_latest_candles` output, anchored at each metric's minimum."""
    anchors = {
        f"{metric}_anchor": F.min(value_col).over(Window.partitionBy("symbol"))
        for metric, value_col in METRICS.items()
    }
    aggregates = [F.count("*").alias("candle_count")]
    for metric, value_col in METRICS.items():
        offset = as_double(exact_subtract(value_col, f"{metric}_anchor"))
        aggregates += [
            F.avg(offset).alias(f"{metric}_centre"),
            F.stddev_pop(offset).alias(f"{metric}_deviation"),
        ]
    return (
        latest_candles.withColumns(anchors)
        .groupBy("symbol", *anchors)
        .agg(*aggregates, *extra)
    )


def _score_value(metric: str, value_col: str, rule: DetectionRule) -> Column:
    return _score(
        metric, as_double(exact_subtract(value_col, f"{metric}_anchor")), rule
    )


def score_against_baselines(
    candles: DataFrame,
    baselines: DataFrame,
    rule: DetectionRule = DEFAULT_RULE,
    keys: Sequence[str] = ("symbol",),
) -> DataFrame:
    """Join candles to baselines on ``keys`` and return a ``z_score`` per candle and anomaly type."""
    passthrough_cols = (
        name for name in candles.columns if name not in METRICS.values()
    )
    scores = explode_metrics(
        z_score=lambda metric, value_col: _score_value(metric, value_col, rule)
    )
    return candles.join(baselines, list(keys)).select(*passthrough_cols, scores)


def baseline_status(
    candles: DataFrame, rule: DetectionRule = DEFAULT_RULE
) -> DataFrame:
    """Return the latest baseline, its readiness and the latest candle's z-score per symbol and anomaly type."""
    latest_candles = get_latest_candles(filter_scorable(candles), rule.lookback)
    baselines = latest_baselines(
        latest_candles,
        *(
            F.min_by(value_col, "recency").alias(value_col)
            for value_col in METRICS.values()
        ),
    )

    def get_status(metric: str, value_col: str) -> Column:
        warming_up = F.when(F.col("candle_count") < rule.min_history, "warming_up")
        return warming_up.when(F.col(f"{metric}_deviation") == 0, "flat").otherwise(
            "armed"
        )

    return baselines.select(
        "symbol",
        explode_metrics(
            candle_count=lambda metric, value_col: F.col("candle_count").cast("int"),
            mean=lambda metric, value_col: as_double(f"{metric}_anchor")
            + F.col(f"{metric}_centre"),
            deviation=lambda metric, value_col: F.col(f"{metric}_deviation"),
            status=get_status,
            latest_z=lambda metric, value_col: _score_value(metric, value_col, rule),
        ),
    )


def anomalies(
    scores: DataFrame, rule: DetectionRule = DEFAULT_RULE, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the scores that exceed the threshold, each referencing its candle through ``ohlcv_ref``."""
    flagged = scores.filter(exceeds_threshold("z_score", rule.threshold))
    return flagged.select(
        "symbol",
        F.col("window_start").alias("ohlcv_ref"),
        "anomaly_type",
        "z_score",
        *keep,
    )


def rolling_anomalies(
    candles: DataFrame, rule: DetectionRule = DEFAULT_RULE
) -> DataFrame:
    """Detect anomalies against the rolling baseline."""
    return anomalies(rolling_scores(candles, rule), rule)


def latest_baseline_anomalies(
    candles: DataFrame, rule: DetectionRule = DEFAULT_RULE
) -> DataFrame:
    """Detect anomalies against the latest baseline, as if all candles had been updated in one batch."""
    scorable = filter_scorable(candles)
    return anomalies(
        score_against_baselines(
            scorable,
            latest_baselines(get_latest_candles(scorable, rule.lookback)),
            rule,
        ),
        rule,
    )
