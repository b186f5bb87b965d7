"""Streaming anomaly detection, either on every candle revision or once per finished candle."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickspark.functions.amounts import AMOUNT_TYPE, TOTAL_TYPE
from tickspark.functions.clock import (
    MINUTE,
    bucket_number,
    bucket_start,
    shift_timestamp,
)
from tickspark.jobs.anomaly_log import AlertedCandleIndex, AnomalyLog
from tickspark.jobs.outbox import OutboxRelay, Outbox
from tickspark.operators.anomaly_reports import FLAGGED_CANDLE_KEY
from tickspark.operators.candles import upsert_candles
from tickspark.operators.detector import (
    DEFAULT_RULE,
    SCORED_COLUMNS,
    DetectionRule,
    anomalies,
    latest_baselines,
    get_latest_candles,
    rolling_scores,
    filter_scorable,
    score_against_baselines,
)
from tickspark.operators.lookup import LookupTable
from tickspark.operators.messages import MESSAGE_ORDER
from tickspark.operators.ticks import TICK_ORDER, filter_complete_ticks
from tickspark.session import run_concurrently, materialize, unique_name
from tickspark.sources.store import Store, count_rows_by_day
from tickspark.sources.tables import CANDLE_KEY, CANDLES, Table
from tickspark.sources.transports import Transport
from tickspark.streaming.candles import build_candle_job, extract_candles
from tickspark.streaming.runner import Batch, BatchStateTable, StreamJob

FINISHED_CANDLE_ANOMALIES = Table(
    "finished_candle_anomalies",
    {
        "symbol": "string",
        "ohlcv_ref": "timestamp",
        "anomaly_type": "string",
        "z_score": "double",
    },
    key=FLAGGED_CANDLE_KEY,
    time_column="ohlcv_ref",
)
_RECENT_CANDLES = Table(
    "recent_candles",
    {
        "symbol": "string",
        "window_start": "timestamp",
        "close_price": AMOUNT_TYPE,
        "volume": TOTAL_TYPE,
        "trade_timestamp": "timestamp",
        "id": "bigint",
    },
    key=CANDLE_KEY,
)


class LiveAnomalyDetector:
    """A post-upsert step that scores candles against the latest stored ones, logs anomalies and queues alerts.

    The candle table is scanned for each symbol's latest candles once per start. These are then updated
    incrementally from each batch, so the cost per batch does not grow with the table. This also holds with
    ``once_per_candle``, which looks up previous alerts only for the days covered by the batch's candles.

    ``clock`` names the column used as the detection timestamp. Both ``batch_time`` and the broker's
    ``last_appended_at`` are stable across replays, which is how a replayed batch is recognised.
    """

    def __init__(
        self,
        store: Store,
        rule: DetectionRule = DEFAULT_RULE,
        *,
        once_per_candle: bool = False,
        clock: str = "batch_time",
    ):
        self._store = store
        self._rule = rule
        self._alerted = AlertedCandleIndex(store) if once_per_candle else None
        self._clock = clock
        self._log = AnomalyLog(store)
        self._outbox = Outbox(store)
        self._scratch = unique_name("detector")
        self._newest: DataFrame | None = None

    def __call__(self, batch: Batch) -> dict[str, int]:
        changed = filter_scorable(
            extract_candles(batch), F.col(self._clock).alias("detected_at")
        )
        history = (
            upsert_candles(self._newest, changed)
            if batch.is_new
            else filter_scorable(self._store.read(CANDLES))
        )
        latest_candles = get_latest_candles(history, self._rule.lookback).select(
            *SCORED_COLUMNS
        )
        self._newest = materialize(
            latest_candles, f"{self._scratch}/newest-{batch.number % 2}"
        )
        scores = score_against_baselines(
            changed, latest_baselines(self._newest), self._rule
        )
        detections = anomalies(scores, self._rule, keep=["detected_at"])
        if self._alerted:
            if not batch.is_new:
                self._alerted.catch_up()
            detections = self._alerted.firsts(
                detections,
                list(count_rows_by_day(changed, "window_start")),
                known_new=batch.is_new,
            )
        return self._alert(detections, batch)

    def _alert(self, detections: DataFrame, batch: Batch) -> dict[str, int]:
        recorded = self._log.record(
            detections, known_new=batch.is_new, slot=f"{self._scratch}/entries"
        )
        if batch.is_new and not recorded.added:
            return {"anomalies": 0, "alerts": 0}
        if self._alerted:
            self._alerted.add(recorded.entries, known_new=batch.is_new)
        return {
            "anomalies": recorded.added,
            "alerts": self._outbox.queue(recorded.entries, known_new=batch.is_new),
        }


def build_alerting_job(
    messages: DataFrame,
    store: Store,
    progress: str,
    lateness: str | None = None,
    order: Sequence[str] = MESSAGE_ORDER,
    **detector_options,
) -> StreamJob:
    """Build the end-to-end job that upserts candles, logs anomalies and queues alerts.

    ``detector_options`` are passed to :class:`LiveAnomalyDetector`.
    """
    return build_candle_job(
        messages,
        store,
        progress,
        LiveAnomalyDetector(store, **detector_options),
        lateness=lateness,
        order=order,
    )


def build_delivery_job(store: Store, transport: Transport, progress: str) -> StreamJob:
    """Build a job that sends outbox alerts on every trigger. As a separate query, it cannot block the candle job."""
    relay = OutboxRelay(store, transport)
    triggers = (
        store.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    return StreamJob(triggers, progress, lambda _: asdict(relay.deliver()), cache=False)


def _drop_late_ticks(
    ticks: DataFrame, recent_candles: DataFrame, close_after_minutes: int, slot: str
) -> DataFrame:
    """Drop ticks that arrived after a tick for the same symbol in a window at least ``close_after_minutes`` later.

    This avoids an ordered scan of each symbol's ticks: a window is closed by the lowest id among those later
    windows, which is computed from one aggregated row per minute.
    """
    previous_arrivals = recent_candles.select(*CANDLE_KEY, F.lit(-(2**63)).alias("id"))
    first_arrivals = (
        ticks.select(*CANDLE_KEY, "id")
        .unionByName(previous_arrivals)
        .groupBy(*CANDLE_KEY)
        .agg(F.min("id").alias("id"))
    )
    window_spec = Window.partitionBy("symbol").orderBy(
        -bucket_number("window_start", MINUTE)
    )
    closed_by = F.min("id").over(
        window_spec.rangeBetween(Window.unboundedPreceding, -close_after_minutes)
    )
    cutoff_lookup = LookupTable(
        first_arrivals.select(*CANDLE_KEY, closed_by.alias("closed_by")), slot
    )
    return cutoff_lookup.joined_to(ticks, CANDLE_KEY).filter(
        F.col("closed_by").isNull() | (F.col("id") < F.col("closed_by"))
    )


def _merge_ticks_into_candles(ticks: DataFrame, recent_candles: DataFrame) -> DataFrame:
    """Merge ticks into the candles held in state. ``was_held`` flags candles that were already in state."""
    partial_candles = _RECENT_CANDLES.conform(
        ticks.withColumnsRenamed({"price": "close_price", "quantity": "volume"})
    )
    last_tick = F.max(F.struct(*TICK_ORDER, "close_price"))
    return (
        partial_candles.withColumn("was_held", F.lit(False))
        .unionByName(recent_candles.withColumn("was_held", F.lit(True)))
        .groupBy(*CANDLE_KEY)
        .agg(
            *(last_tick[name].alias(name) for name in (*TICK_ORDER, "close_price")),
            F.sum("volume").alias("volume"),
            F.max("was_held").alias("was_held"),
        )
    )


def _get_newly_finished_scores(
    scores: DataFrame, candles: DataFrame, close_after_minutes: int
) -> DataFrame:
    """Return the scores of candles that finished in this batch, based on each symbol's latest window."""
    latest_windows = candles.groupBy("symbol").agg(
        F.max("window_start").alias("front"),
        F.max(F.when(F.col("was_held"), F.col("window_start"))).alias("earlier_front"),
    )
    finishes_at = shift_timestamp("window_start", close_after_minutes * MINUTE)
    was_open = F.col("earlier_front").isNull() | (finishes_at > F.col("earlier_front"))
    return scores.join(latest_windows, "symbol").filter(
        was_open & (finishes_at <= F.col("front"))
    )


def finished_candle_detector(
    ticks: DataFrame,
    store: Store,
    progress: str,
    rule: DetectionRule = DEFAULT_RULE,
    lateness_minutes: int = 2,
) -> StreamJob:
    """Score each candle once against its rolling baseline, when a per-symbol watermark passes it.

    A candle finishes on the first tick for its symbol at least ``lateness_minutes`` past its end, and any
    ticks that arrive for it afterwards are dropped. Spark's watermark is global and advances only between
    batches, so the job keeps its own state of each symbol's open and recently finished candles. Within a
    batch, ticks are assumed to arrive in id order.
    """
    store.create(FINISHED_CANDLE_ANOMALIES)
    state_table = BatchStateTable(store.spark, progress, _RECENT_CANDLES)
    slot_prefix = unique_name("finished-candles")
    close_after_minutes = lateness_minutes + 1

    def write_batch(batch: Batch) -> dict[str, int]:
        recent_candles = state_table.before(batch)
        on_time_ticks = _drop_late_ticks(
            batch.rows, recent_candles, close_after_minutes, f"{slot_prefix}/closings"
        )
        candles = materialize(
            _merge_ticks_into_candles(on_time_ticks, recent_candles),
            f"{slot_prefix}/candles",
        )
        detections = anomalies(
            _get_newly_finished_scores(
                rolling_scores(candles, rule), candles, close_after_minutes
            ),
            rule,
        )
        detections, _ = run_concurrently(
            store.spark,
            lambda: materialize(detections, f"{slot_prefix}/found"),
            lambda: state_table.save(
                batch,
                get_latest_candles(candles, rule.lookback - 1 + close_after_minutes),
            ),
        )
        return {
            "anomalies": store.append(
                FINISHED_CANDLE_ANOMALIES, detections, known_new=batch.is_new
            )
        }

    stream = filter_complete_ticks(ticks).withColumn(
        "window_start", bucket_start("trade_timestamp", MINUTE)
    )
    return StreamJob(stream, progress, write_batch, cache=False)
