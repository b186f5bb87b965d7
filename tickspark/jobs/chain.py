"""End-to-end batch pipeline from recorded frames to candles, anomalies and tested models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickspark.functions.clock import (
    HOUR,
    MINUTE,
    bucket_start,
    shift_timestamp,
    utc_day,
)
from tickspark.jobs.anomaly_log import AnomalyLog
from tickspark.jobs.loading import quarantine_rejected_rows
from tickspark.jobs.models import (
    HOURLY_MODEL,
    SUMMARY_MODEL,
    check_models,
    refresh_model,
    require_checks_passed,
)
from tickspark.jobs.rescoring import rescore_affected_candles
from tickspark.operators.anomaly_reports import FLAGGED_CANDLE_KEY
from tickspark.operators.candles import build_candles
from tickspark.operators.detector import DEFAULT_RULE, METRICS, DetectionRule
from tickspark.operators.frames import frames_to_trades
from tickspark.operators.messages import filter_valid
from tickspark.session import run_concurrently, materialize, materialize_with_metrics
from tickspark.sources.store import Store, count_rows_by_day
from tickspark.sources.tables import CANDLES, FEED_FRAMES, HOURLY_CANDLES


def run_incremental_pipeline(
    store: Store,
    frames_df: DataFrame,
    pairs_df: DataFrame,
    rule: DetectionRule = DEFAULT_RULE,
) -> DataFrame:
    """Ingest frames into the store and return the affected hourly candles with their counts of anomalous minutes.

    Only affected days are rescored and re-aggregated, so the cost of a run is roughly proportional to its input.
    ``detected_at`` is the candle's end time rather than wall-clock time, so reruns produce identical tables.
    """
    validated_df = materialize(frames_to_trades(frames_df, pairs_df))

    def write_candles() -> tuple[DataFrame, list[str]]:
        new_candles_df = build_candles(
            filter_valid(validated_df), ("trade_timestamp", "frame_id")
        )
        new_candles_df, metrics = materialize_with_metrics(
            new_candles_df, days=F.collect_set(utc_day("window_start").cast("string"))
        )
        store.upsert(CANDLES, new_candles_df)
        return new_candles_df, metrics["days"]

    _, (candles_df, affected_days) = run_concurrently(
        store.spark,
        lambda: quarantine_rejected_rows(store, FEED_FRAMES, validated_df),
        write_candles,
    )

    def log_and_summarise_anomalies() -> DataFrame:
        anomalies_df = rescore_affected_candles(store, affected_days, rule).withColumn(
            "detected_at", shift_timestamp("ohlcv_ref", MINUTE)
        )
        entries_df = (
            AnomalyLog(store).record(anomalies_df, same=FLAGGED_CANDLE_KEY).entries
        )
        refresh_model(
            store, SUMMARY_MODEL, list(count_rows_by_day(entries_df, "detected_at"))
        )
        return entries_df

    hourly_df, entries_df = run_concurrently(
        store.spark,
        lambda: refresh_model(store, HOURLY_MODEL, affected_days),
        log_and_summarise_anomalies,
    )
    require_checks_passed(check_models(store))

    count_exprs = {
        f"{anomaly_type}_anomalies": F.count_if(F.col("anomaly_type") == anomaly_type)
        for anomaly_type in METRICS
    }
    anomaly_counts_df = entries_df.groupBy(
        "symbol", bucket_start("ohlcv_ref", HOUR).alias("hour_start")
    ).agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    hour_key = list(HOURLY_CANDLES.key)
    affected_hours_df = candles_df.select(
        "symbol", bucket_start("window_start", HOUR).alias("hour_start")
    ).distinct()
    return (
        hourly_df.join(affected_hours_df, hour_key, "left_semi")
        .join(anomaly_counts_df, hour_key, "left")
        .fillna(0, list(count_exprs))
    )
