"""Streaming jobs that consume the anomaly log: a live summary, anomaly confirmation and alert throttling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickspark.functions.amounts import AMOUNT_TYPE, TOTAL_TYPE, safe_divide
from tickspark.functions.clock import (
    DAY,
    MINUTE,
    SECOND,
    bucket_number,
    bucket_start,
    shift_timestamp,
)
from tickspark.operators.cooldown import CHANNEL_KEY, throttle_detections
from tickspark.session import unique_name
from tickspark.sources.store import Store
from tickspark.sources.tables import ANOMALY_SUMMARY, Table
from tickspark.streaming.meter import WATERMARK_SHIFT
from tickspark.streaming.runner import (
    Batch,
    BatchStateTable,
    StreamJob,
    count_late,
    union_with_deadlines,
    with_shifted_watermark,
)

LIVE_SUMMARY = Table(
    "live_anomaly_summary",
    {
        "symbol": "string",
        "anomaly_type": "string",
        "day": "timestamp",
        "anomaly_count": "bigint",
        "candle_count": "bigint",
        "avg_z_score": "double",
        "max_z_score": AMOUNT_TYPE,
        "last_detected_at": "timestamp",
    },
    key=ANOMALY_SUMMARY.key,
    time_column="day",
    nullable_key=ANOMALY_SUMMARY.nullable_key,
)
SUMMARY_BY_CANDLE = Table(
    "live_anomaly_summary_by_candle",
    {
        "symbol": "string",
        "anomaly_type": "string",
        "day": "timestamp",
        "ohlcv_ref": "timestamp",
        "anomaly_count": "bigint",
        "score_count": "bigint",
        "score_sum": TOTAL_TYPE,
        "max_z_score": AMOUNT_TYPE,
        "last_detected_at": "timestamp",
        "batch": "bigint",
    },
    key=(*ANOMALY_SUMMARY.key, "ohlcv_ref"),
    time_column="day",
    nullable_key=(*ANOMALY_SUMMARY.nullable_key, "ohlcv_ref"),
)
CONFIRMATIONS = Table(
    "confirmed_anomalies",
    {
        "price_id": "bigint",
        "volume_id": "bigint",
        "symbol": "string",
        "confirmed_at": "timestamp",
        "price_z": AMOUNT_TYPE,
        "volume_z": AMOUNT_TYPE,
        "same_candle": "boolean",
    },
    key=("price_id", "volume_id", "confirmed_at"),
    time_column="confirmed_at",
)
THROTTLED_ALERTS = Table(
    "throttled_alert_outbox",
    {
        "id": "bigint",
        "symbol": "string",
        "anomaly_type": "string",
        "detected_at": "timestamp",
        "z_score": AMOUNT_TYPE,
        "held_back": "bigint",
    },
    key=("id", "detected_at"),
    time_column="detected_at",
)
# A batch's sent alerts, plus a null-id state row per channel: its last alert time and the count suppressed since.
_COOLDOWNS = THROTTLED_ALERTS.named("cooldowns")


def summary_job(log: DataFrame, store: Store, progress: str) -> StreamJob:
    """Incrementally update the daily anomaly summary, counting both detections and distinct candles.

    Streaming aggregations do not support distinct counts, so state is kept per candle and each batch
    rolls it up into the affected summary rows.
    """
    store.create(LIVE_SUMMARY)
    by_candle = log.groupBy(
        "symbol",
        "anomaly_type",
        bucket_start("detected_at", DAY).alias("day"),
        "ohlcv_ref",
    ).agg(
        F.count("*").alias("anomaly_count"),
        F.count("z_score").alias("score_count"),
        F.sum("z_score").alias("score_sum"),
        F.max(F.abs("z_score")).alias("max_z_score"),
        F.max("detected_at").alias("last_detected_at"),
    )

    key_hash_matches = F.hash(*LIVE_SUMMARY.key) == F.col("touched")

    def write_batch(batch: Batch) -> dict[str, int]:
        store.upsert(
            SUMMARY_BY_CANDLE, batch.rows.withColumn("batch", F.lit(batch.number))
        )
        summary = (
            store.read_matching(SUMMARY_BY_CANDLE, batch.rows)
            .join(
                batch.rows.select(
                    F.hash(*LIVE_SUMMARY.key).alias("touched")
                ).distinct(),
                key_hash_matches,
                "left_semi",
            )
            .groupBy(*LIVE_SUMMARY.key)
            .agg(
                F.sum("anomaly_count").alias("anomaly_count"),
                F.count("ohlcv_ref").alias("candle_count"),
                safe_divide(F.sum("score_sum"), F.sum("score_count")).alias(
                    "avg_z_score"
                ),
                F.max("max_z_score").alias("max_z_score"),
                F.max("last_detected_at").alias("last_detected_at"),
                F.bool_or(F.col("batch") == batch.number).alias("changed"),
            )
        )
        return {"summary_rows": store.upsert(LIVE_SUMMARY, summary.filter("changed"))}

    return StreamJob(by_candle, progress, write_batch, mode="update")


def confirmation_job(
    log: DataFrame,
    store: Store,
    progress: str,
    within: int = 2 * MINUTE,
    lateness: str = "10 minutes",
) -> StreamJob:
    """Append each pair of price and volume anomalies detected for the same symbol at most ``within`` apart.

    The stream-stream join is keyed on symbol and time bucket, so only rows close in time are compared and a
    hot symbol is spread across all partitions. State is evicted once ``lateness`` has passed, and each batch
    reports the number of anomalies that arrived after that as ``late``.
    """
    store.create(CONFIRMATIONS)
    log = log.filter(
        F.col("symbol").isNotNull() & F.col("anomaly_type").isin("price", "volume")
    )

    def build_join_side(anomaly_type: str) -> DataFrame:
        rows = log.filter(F.col("anomaly_type") == anomaly_type)
        column_suffixes = {
            "symbol": "symbol",
            "id": "id",
            "detected_at": "at",
            "z_score": "z",
            "ohlcv_ref": "ref",
        }
        renamed = rows.select(
            *(
                F.col(name).alias(f"{anomaly_type}_{suffix}")
                for name, suffix in column_suffixes.items()
            )
        )
        return with_shifted_watermark(renamed, f"{anomaly_type}_at", lateness)

    # A volume row's match interval is one bucket wide, so it overlaps exactly two buckets.
    candidate_buckets = F.array(
        *(
            bucket_number(shift_timestamp("volume_at", offset), 2 * within)
            for offset in (-within, within)
        )
    )
    prices = build_join_side("price").withColumn(
        "price_bucket", bucket_number("price_at", 2 * within)
    )
    volumes = build_join_side("volume").withColumn(
        "volume_bucket", F.explode(candidate_buckets)
    )
    tolerance = F.expr(f"INTERVAL {within // SECOND} SECONDS")
    pairs = prices.join(
        volumes,
        (F.col("price_symbol") == F.col("volume_symbol"))
        & (F.col("price_bucket") == F.col("volume_bucket"))
        & (F.col("price_at") >= F.col("volume_at") - tolerance)
        & (F.col("price_at") <= F.col("volume_at") + tolerance),
    ).withColumns(
        {
            "symbol": F.col("price_symbol"),
            "confirmed_at": shift_timestamp(
                F.greatest("price_at", "volume_at"), -WATERMARK_SHIFT
            ),
            "same_candle": F.coalesce(
                F.col("price_ref") == F.col("volume_ref"), F.lit(False)
            ),
        }
    )

    def write_batch(batch: Batch) -> dict[str, int]:
        return {
            "pairs": store.append(
                CONFIRMATIONS,
                batch.rows.filter("deadline IS NULL"),
                known_new=batch.is_new,
            )
        }

    stream = union_with_deadlines(
        CONFIRMATIONS.conform(pairs), log, F.col("detected_at")
    )
    return StreamJob(stream, progress, write_batch, count_late, measured=True)


def cooldown_job(
    log: DataFrame, store: Store, progress: str, cooldown: int = 5 * MINUTE
) -> StreamJob:
    """Throttle alerts so that those with the same symbol and anomaly type are at least ``cooldown`` apart."""
    store.create(THROTTLED_ALERTS)
    state_table = BatchStateTable(store.spark, progress, _COOLDOWNS)
    slot = unique_name("cooldown")

    def write_batch(batch: Batch) -> dict[str, int]:
        cooldowns = state_table.before(batch).filter(F.col("id").isNull())
        alerts = state_table.save(
            batch, throttle_detections(batch.rows, cooldowns, cooldown, slot)
        ).filter(F.col("id").isNotNull())
        return {
            "alerts": store.append(THROTTLED_ALERTS, alerts, known_new=batch.is_new)
        }

    return StreamJob(log.dropna(subset=list(CHANNEL_KEY)), progress, write_batch)
