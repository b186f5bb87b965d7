"""Reports on the anomaly log. A candle may appear multiple times, since each revision can log it again."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickspark.functions.amounts import as_double, safe_divide, relative_change
from tickspark.functions.clock import (
    DAY,
    MINUTE,
    SECOND,
    bucket_start,
    elapsed,
    floor_div,
    shift_timestamp,
    utc_day,
)
from tickspark.functions.scores import exceeds_threshold
from tickspark.operators.candles import ohlcv_of_candles
from tickspark.operators.detector import (
    DEFAULT_RULE,
    METRICS,
    DetectionRule,
    rolling_scores,
)
from tickspark.operators.lookup import LookupTable
from tickspark.operators.runs import across_days, daily_runs
from tickspark.operators.series import Series, top_n_per_key
from tickspark.operators.ticks import filter_positive_ticks

FLAGGED_CANDLE_KEY = ("symbol", "anomaly_type", "ohlcv_ref")


def _peak_score() -> Column:
    return F.max(F.abs("z_score"))


def _drop_incomplete(
    log: DataFrame, columns: Sequence[str] = FLAGGED_CANDLE_KEY
) -> DataFrame:
    for name in columns:
        log = log.filter(F.col(name).isNotNull())
    return log


def flagged_candles(log: DataFrame) -> DataFrame:
    """Return the distinct combinations of symbol, anomaly type and candle in the log."""
    return _drop_incomplete(log).select(*FLAGGED_CANDLE_KEY).distinct()


def daily_summary(log: DataFrame) -> DataFrame:
    """Compute the count, signed mean z-score and maximum absolute z-score per symbol, type and UTC detection day."""
    return log.groupBy(
        "symbol", "anomaly_type", bucket_start("detected_at", DAY).alias("day")
    ).agg(
        F.count("*").alias("anomaly_count"),
        safe_divide(F.sum("z_score"), F.count("z_score")).alias("avg_z_score"),
        _peak_score().alias("max_z_score"),
    )


def daily_overview(hourly_candles: DataFrame, summary: DataFrame) -> DataFrame:
    """Compute the daily candle and anomaly totals across all types for each symbol and UTC day in either input."""
    combined = hourly_candles.unionByName(summary, allowMissingColumns=True)
    return combined.groupBy(
        "symbol", utc_day(F.coalesce("hour_start", "day")).alias("report_day")
    ).agg(
        F.count("hour_start").alias("hour_count"),
        *ohlcv_of_candles("hour_start"),
        F.coalesce(F.sum("anomaly_count"), F.lit(0)).alias("anomaly_count"),
        F.max("max_z_score").alias("max_z_score"),
    )


def first_detections(log: DataFrame) -> DataFrame:
    """Return the first and last z-score and the delay to first detection for each flagged candle and type."""
    detection = F.struct("detected_at", "id", "z_score")
    grouped = _drop_incomplete(log).groupBy(*FLAGGED_CANDLE_KEY)
    return grouped.agg(
        F.count("*").alias("detection_count"),
        F.min(detection)["id"].alias("first_id"),
        F.min("detected_at").alias("first_detected_at"),
        F.min(detection)["z_score"].alias("first_z"),
        F.max(detection)["z_score"].alias("last_z"),
        _peak_score().alias("peak_z"),
    ).withColumn(
        "delay_seconds", floor_div(elapsed("ohlcv_ref", "first_detected_at"), SECOND)
    )


def confirmation_rates(
    log: DataFrame, candles: DataFrame, rule: DetectionRule = DEFAULT_RULE
) -> DataFrame:
    """Count confirmed, unconfirmed and missed anomalies per symbol and type, checked against the rolling detector."""
    detector_results = rolling_scores(candles, rule).select(
        "symbol",
        "anomaly_type",
        F.col("window_start").alias("ohlcv_ref"),
        F.coalesce(exceeds_threshold("z_score", rule.threshold), F.lit(False)).alias(
            "anomalous"
        ),
    )
    is_logged = F.col("logged").isNotNull()
    is_anomalous = F.col("anomalous")
    return (
        detector_results.join(
            flagged_candles(log).withColumn("logged", F.lit(True)),
            list(FLAGGED_CANDLE_KEY),
            "left",
        )
        .groupBy("symbol", "anomaly_type")
        .agg(
            F.count_if(is_logged & is_anomalous).alias("confirmed"),
            F.count_if(is_logged & ~is_anomalous).alias("unconfirmed"),
            F.count_if(~is_logged & is_anomalous).alias("missed"),
        )
        .withColumn(
            "confirmed_share",
            safe_divide("confirmed", F.col("confirmed") + F.col("unconfirmed")),
        )
    )


def group_into_episodes(log: DataFrame, max_gap: int = 5 * MINUTE) -> DataFrame:
    """Sessionize each symbol's flagged candles into episodes, splitting on gaps longer than ``max_gap``."""
    type_flags = {
        f"has_{metric}": F.bool_or(F.col("anomaly_type").eqNullSafe(metric))
        for metric in METRICS
    }
    candles = (
        _drop_incomplete(log, ["symbol", "ohlcv_ref"])
        .groupBy("symbol", F.col("ohlcv_ref").alias("first_at"))
        .agg(
            F.count("*").alias("detection_count"),
            *(flag.alias(name) for name, flag in type_flags.items()),
            _peak_score().alias("peak_z"),
        )
        .withColumns({"last_at": F.col("first_at"), "candle_count": F.lit(1)})
    )
    agg_fns = {
        "candle_count": F.sum,
        "detection_count": F.sum,
        **dict.fromkeys(type_flags, F.bool_or),
        "peak_z": F.max,
    }
    episodes = across_days(
        daily_runs(candles, ["symbol"], max_gap, agg_fns), ["symbol"], max_gap, agg_fns
    )
    return episodes.withColumnsRenamed({"first_at": "first_ref", "last_at": "last_ref"})


def market_wide_minutes(
    log: DataFrame, top: int = 10, min_symbols: int = 2
) -> DataFrame:
    """Return the minutes with the most flagged symbols per day and type, with counts by direction."""
    minute_counts = (
        _drop_incomplete(log)
        .groupBy(*FLAGGED_CANDLE_KEY)
        .agg(F.max("z_score").alias("highest"), F.min("z_score").alias("lowest"))
        .groupBy("anomaly_type", "ohlcv_ref")
        .agg(
            F.count("*").alias("symbol_count"),
            F.count_if(F.col("highest") > 0).alias("up_count"),
            F.count_if(F.col("lowest") < 0).alias("down_count"),
        )
        .filter(F.col("symbol_count") >= min_symbols)
        .withColumn("trade_day", utc_day("ohlcv_ref"))
    )
    ranked = top_n_per_key(
        minute_counts,
        ["trade_day", "anomaly_type"],
        [F.desc("symbol_count"), "ohlcv_ref"],
        top,
    )
    return ranked.select(
        "trade_day",
        "anomaly_type",
        "place",
        "ohlcv_ref",
        "symbol_count",
        "up_count",
        "down_count",
    )


def forward_returns(
    log: DataFrame, candles: DataFrame, horizons: Sequence[int] = (5, 15, 60)
) -> DataFrame:
    """Compute the return from each flagged candle to the last close within each horizon, given in minutes.

    This is an as-of join: horizon ends are unioned with the candles, ordered by time and given the latest close.
    """
    closes = candles.filter(F.col("close_price") > 0).select(
        "symbol", F.col("window_start").alias("at"), "close_price"
    )
    start_prices = closes.toDF("symbol", "ohlcv_ref", "start_price")
    horizon_ends = (
        flagged_candles(log)
        .join(start_prices, ["symbol", "ohlcv_ref"])
        .withColumn("horizon_minutes", F.explode(F.lit(list(horizons))))
        .withColumn(
            "at",
            shift_timestamp(
                "ohlcv_ref", F.col("horizon_minutes").cast("bigint") * MINUTE
            ),
        )
    )
    # Candles have a null horizon, so they sort before horizon ends with the same timestamp.
    series = Series.of_minutes(
        closes.unionByName(horizon_ends, allowMissingColumns=True),
        order=("at", "horizon_minutes"),
    )
    close = F.when(F.col("close_price").isNotNull(), F.struct("at", "close_price"))
    end_close = F.when(F.col("latest.at") > F.col("ohlcv_ref"), F.col("latest"))
    return (
        series.with_running("latest", F.max, close)
        .filter(F.col("horizon_minutes").isNotNull())
        .select(
            *FLAGGED_CANDLE_KEY,
            "horizon_minutes",
            "start_price",
            end_close["at"].alias("end_at"),
            end_close["close_price"].alias("end_price"),
        )
        .withColumn("forward_return", relative_change("start_price", "end_price"))
    )


def top_trades_per_volume_anomaly(
    log: DataFrame, ticks: DataFrame, top: int = 3
) -> DataFrame:
    """Return the largest trades in each candle flagged for volume, with their share of the minute's volume."""
    candle_key = ["symbol", "ohlcv_ref"]
    end = shift_timestamp("ohlcv_ref", MINUTE)
    buckets = F.array_distinct(
        F.array(
            bucket_start("ohlcv_ref", MINUTE),
            bucket_start(shift_timestamp(end, -1), MINUTE),
        )
    )
    volume_anomalies = flagged_candles(
        log.filter(F.col("anomaly_type") == "volume")
    ).select(*candle_key, F.explode(buckets).alias("minute"))
    trades = (
        LookupTable(volume_anomalies)
        .joined_to(
            filter_positive_ticks(ticks).withColumn(
                "minute", bucket_start("trade_timestamp", MINUTE)
            ),
            ["symbol", "minute"],
        )
        .filter(
            (F.col("trade_timestamp") >= F.col("ohlcv_ref"))
            & (F.col("trade_timestamp") < end)
        )
        .select(*candle_key, F.col("id").alias("tick_id"), "price", "quantity")
    )
    totals = trades.groupBy(*candle_key).agg(
        F.count("*").alias("trade_count"), as_double(F.sum("quantity")).alias("volume")
    )
    return (
        top_n_per_key(trades, candle_key, [F.desc("quantity"), "tick_id"], top)
        .join(totals, candle_key)
        .select(
            *candle_key,
            "place",
            "tick_id",
            "price",
            "quantity",
            "trade_count",
            safe_divide("quantity", "volume").alias("volume_share"),
        )
    )
