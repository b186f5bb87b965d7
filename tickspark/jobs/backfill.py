"""Backfill the candle table and the anomaly log from historical data."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickspark.functions.clock import HOUR, bucket_start
from tickspark.jobs.anomaly_log import AnomalyLog, LoggedAnomalies
from tickspark.jobs.loading import quarantine_rejected_rows
from tickspark.jobs.tick_log import build_candles_from_log
from tickspark.operators.anomaly_reports import FLAGGED_CANDLE_KEY
from tickspark.operators.candles import (
    build_candles,
    hourly_candles,
    get_latest_revisions,
    upsert_candles,
)
from tickspark.operators.cleaning import clean_ticks, restated_anomalies
from tickspark.operators.detector import DEFAULT_RULE, DetectionRule, rolling_anomalies
from tickspark.operators.ticks import TICK_ORDER, filter_complete_ticks, validate_ticks
from tickspark.session import run_concurrently, materialize
from tickspark.sources.store import Store
from tickspark.sources.tables import (
    CANDLE_KEY,
    CANDLE_UPDATES,
    CANDLES,
    HOURLY_CANDLES,
    RAW_TICKS,
    Table,
    get_quarantine_table,
)

_log = logging.getLogger(__name__)

REVISED_CANDLES = CANDLES.with_optional(last_batch_id="bigint")
CLEANED_CANDLES = CANDLES.named("cleaned_ohlcv_1m")
REMOVED_TICKS = get_quarantine_table(RAW_TICKS).named("removed_ticks")
RESTATED_ANOMALIES = Table(
    "restated_anomalies",
    {
        "symbol": "string",
        "ohlcv_ref": "timestamp",
        "anomaly_type": "string",
        "z_before": "double",
        "z_after": "double",
        "status": "string",
    },
    key=FLAGGED_CANDLE_KEY,
    time_column="ohlcv_ref",
)


def backfill_candles(store: Store, ticks_df: DataFrame) -> DataFrame:
    """Rebuild candles from ticks and upsert them. Return them with an ``action`` of inserted or replaced."""
    store.create(CANDLES)
    existing_df = store.read(CANDLES).select(
        *CANDLE_KEY, F.lit("replaced").alias("action")
    )
    rebuilt_df = build_candles_from_log(ticks_df).join(
        existing_df, list(CANDLE_KEY), "left"
    )
    candles_df, quarantined_count = run_concurrently(
        store.spark,
        lambda: materialize(rebuilt_df.fillna({"action": "inserted"})),
        lambda: quarantine_rejected_rows(store, RAW_TICKS, validate_ticks(ticks_df)),
    )
    _log.info(
        "Wrote %d candles and set %d ticks aside.",
        store.upsert(CANDLES, candles_df),
        quarantined_count,
    )
    return candles_df


def backfill_anomalies(
    store: Store, candles_df: DataFrame, rule: DetectionRule = DEFAULT_RULE
) -> LoggedAnomalies:
    """Run the rolling detector on candles and append any anomalies that are not already logged."""
    anomalies_df = rolling_anomalies(candles_df, rule).withColumn(
        "detected_at", F.current_timestamp()
    )
    return AnomalyLog(store).record(anomalies_df, same=FLAGGED_CANDLE_KEY)


def restate_anomalies(
    store: Store, ticks_df: DataFrame, rule: DetectionRule = DEFAULT_RULE
) -> DataFrame:
    """Clean the ticks, then write the cleaned candles, removed ticks and restated anomalies.

    All three tables are fully overwritten. The tick log, live candles and anomaly log are not modified.
    """
    cleaning_result, original_candles_df = run_concurrently(
        store.spark,
        lambda: clean_ticks(ticks_df),
        lambda: materialize(build_candles(filter_complete_ticks(ticks_df), TICK_ORDER)),
    )
    run_concurrently(
        store.spark,
        lambda: store.replace(
            CLEANED_CANDLES, build_candles(cleaning_result.kept, TICK_ORDER)
        ),
        lambda: store.replace(REMOVED_TICKS, cleaning_result.set_aside),
    )
    store.replace(
        RESTATED_ANOMALIES,
        restated_anomalies(original_candles_df, store.read(CLEANED_CANDLES), rule),
    )
    return store.read(RESTATED_ANOMALIES)


def merge_revisions(store: Store, updates_df: DataFrame) -> int:
    """Upsert candle updates, keeping the highest batch ID per candle. Return the number of candles written."""
    validated_df = updates_df.withColumn(
        "reject_reason", F.when(F.col("symbol").isNull(), "missing_symbol")
    )
    revisions_df, _ = run_concurrently(
        store.spark,
        lambda: materialize(get_latest_revisions(updates_df)),
        lambda: quarantine_rejected_rows(
            store,
            CANDLE_UPDATES,
            validated_df.filter(F.col("symbol").isNull()).distinct(),
        ),
    )
    applied_df = store.read_matching(REVISED_CANDLES, revisions_df).select(
        *CANDLE_KEY, F.col("last_batch_id").alias("applied")
    )
    pending_df = revisions_df.join(applied_df, list(CANDLE_KEY), "left").filter(
        F.col("applied").isNull() | (F.col("applied") < F.col("last_batch_id"))
    )
    written_count = store.upsert(REVISED_CANDLES, pending_df)
    _log.info("Wrote %d candles.", written_count)
    return written_count


def refresh_hours(
    store: Store, candles_df: DataFrame, updates_df: DataFrame
) -> DataFrame:
    """Recompute and upsert the hourly candles affected by the updates. Return them with an ``is_new`` flag."""
    hour_key = list(HOURLY_CANDLES.key)
    hour_start = bucket_start("window_start", HOUR)
    revisions_df = get_latest_revisions(updates_df).withColumn("hour_start", hour_start)
    existing_df = candles_df.withColumn("hour_start", hour_start).join(
        revisions_df, hour_key, "left_semi"
    )
    existing_hours_df = (
        existing_df.select(*hour_key).distinct().withColumn("is_new", F.lit(False))
    )
    hourly_df = materialize(
        hourly_candles(upsert_candles(existing_df, revisions_df))
        .join(existing_hours_df, hour_key, "left")
        .fillna({"is_new": True})
    )
    _log.info("Refreshed %d hours.", store.upsert(HOURLY_CANDLES, hourly_df))
    return hourly_df
