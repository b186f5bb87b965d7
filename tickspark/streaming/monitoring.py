"""Persistent health metrics for the candle stream, with one row per batch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickspark.sources.folders import HadoopDirectory
from tickspark.sources.store import Store
from tickspark.sources.tables import Table
from tickspark.streaming.candles import CandleJobHook, extract_messages
from tickspark.streaming.meter import BatchMetrics
from tickspark.streaming.runner import Batch

STREAM_METRICS = Table(
    "stream_measurements",
    {
        "progress": "string",
        "batch": "bigint",
        "last_appended_at": "timestamp",
        "message_count": "bigint",
        **dict.fromkeys(
            ("oldest_trade_at", "newest_trade_at", "watermark"), "timestamp"
        ),
        **dict.fromkeys(("held_candles", "state_bytes", "duration_ms"), "bigint"),
    },
    key=("progress", "batch", "last_appended_at"),
    time_column="last_appended_at",
)


class StateMonitor(CandleJobHook):
    """Records each batch's input statistics, watermark, duration and resulting state size.

    Spark reports metrics only after a batch commits, when it can no longer be replayed. The row is therefore written
    during the batch and updated when the metrics arrive. A crash in between leaves those metrics null but never
    loses the row, and a replayed batch overwrites its own row.
    """

    wants_measurements = True

    def __init__(self, store: Store, progress: str):
        self._store = store
        self._progress = HadoopDirectory(store.spark, progress).uri
        self._entry: dict[str, int | None] = {}
        store.create(STREAM_METRICS)

    def after_upsert(self, batch: Batch) -> dict[str, int]:
        input_stats = extract_messages(batch).agg(
            F.lit(batch.number).alias("batch"),
            F.count("*").alias("message_count"),
            F.unix_micros(F.max("appended_at")).alias("last_appended_at"),
            F.unix_micros(F.min("trade_timestamp")).alias("oldest_trade_at"),
            F.unix_micros(F.max("trade_timestamp")).alias("newest_trade_at"),
        )
        self._entry = input_stats.first().asDict()
        self._write()
        return {"messages": self._entry["message_count"]}

    def measured(self, metrics: BatchMetrics) -> None:
        self._entry.update(
            watermark=metrics.watermark,
            held_candles=metrics.state_rows,
            state_bytes=metrics.state_bytes,
            duration_ms=metrics.duration_ms,
        )
        self._write()

    def _write(self) -> None:
        def build_column(name: str, data_type: str) -> Column:
            literal = F.lit(
                self._progress if name == "progress" else self._entry.get(name)
            )
            return (
                F.timestamp_micros(literal.cast("bigint"))
                if data_type == "timestamp"
                else literal
            )

        if self._entry["message_count"]:
            columns = {
                name: build_column(name, data_type)
                for name, data_type in STREAM_METRICS.columns.items()
            }
            self._store.upsert(
                STREAM_METRICS,
                self._store.spark.range(1, numPartitions=1).withColumns(columns),
            )


def recorded_measurements(store: Store, progress: str) -> DataFrame:
    """Return the recorded metrics for one stream, which may still be running.

    ``lag_seconds`` is how far the watermark lags behind the batch's latest topic append time.
    """
    lag = (F.unix_millis("last_appended_at") - F.unix_millis("watermark")) / 1000
    metrics = store.read(STREAM_METRICS).filter(
        F.col("progress") == HadoopDirectory(store.spark, progress).uri
    )
    return metrics.drop("progress").withColumn("lag_seconds", lag)
