"""The candle stream: trade messages to one-minute candles that are kept current in a store.

Running candles live in Spark's state store. Every batch emits the whole current value of the candles it
touched, so writing them is a plain replacement and a replayed batch changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickspark.functions.clock import MINUTE, bucket_start, shift_timestamp
from tickspark.jobs.loading import quarantine_rejected_rows
from tickspark.operators.candles import build_candles
from tickspark.operators.messages import (
    MESSAGE_ORDER,
    filter_valid,
    decode_messages,
    find_invalid_messages,
)
from tickspark.sources.file_store import FileStore
from tickspark.sources.store import Store
from tickspark.sources.tables import (
    CANDLE_KEY,
    CANDLES,
    CANDLES_WITH_TRADE_COUNT,
    TRADE_MESSAGES,
    Table,
)
from tickspark.streaming.meter import WATERMARK_SHIFT, BatchMetrics
from tickspark.streaming.runner import (
    Batch,
    Step,
    StreamJob,
    count_late,
    build_parallel_step,
    union_with_deadlines,
    with_shifted_watermark,
)

CLOSED_CANDLES = CANDLES_WITH_TRADE_COUNT.named("closed_candles")
CANDLE_REVISIONS = Table(
    "candle_revisions",
    {**CANDLES_WITH_TRADE_COUNT.columns, "last_appended_at": "timestamp"},
    key=(*CANDLE_KEY, "trade_count", "last_appended_at"),
    time_column="last_appended_at",
)
BATCH_AUDIT = Table(
    "batch_audit",
    {
        "progress": "string",
        "batch": "bigint",
        "last_appended_at": "timestamp",
        **dict.fromkeys(
            (
                "message_count",
                "rejected",
                "candles_written",
                "candles_inserted",
                "table_rows",
            ),
            "bigint",
        ),
    },
    key=("progress", "batch", "last_appended_at"),
    time_column="last_appended_at",
)
_INITIAL_ROW_COUNT = Table(
    "opening_size", {"batch": "bigint", "table_rows": "bigint"}, key=("batch",)
)


class CandleJobHook:
    """Work of the candle job that needs all of a batch's messages beside its candles. See :func:`messages_of`."""

    wants_measurements = False

    def before_upsert(self, batch: Batch) -> dict[str, int]:
        return {}

    def after_upsert(self, batch: Batch) -> dict[str, int]:
        return {}

    def measured(self, figures: BatchMetrics) -> None:
        """Called after a batch's commit and before the next batch, if ``wants_measurements`` is set."""


class LateTradeCounter(CandleJobHook):
    """Counts the trades that came too late. A trade that counts makes its candle appear, and minutes close whole."""

    def after_upsert(self, batch: Batch) -> dict[str, int]:
        minutes = batch.rows.groupBy(
            F.coalesce("window_start", bucket_start("trade_timestamp", MINUTE))
        )
        counts = minutes.agg(
            F.count("window_start").alias("candles"),
            F.count("trade_timestamp").alias("trades"),
        )
        return {
            "late": counts.filter("candles = 0").agg(F.sum("trades")).first()[0] or 0
        }


def build_candle_stream(
    messages: DataFrame,
    lateness: str | None = None,
    order: Sequence[str] = MESSAGE_ORDER,
    seed: DataFrame | None = None,
) -> DataFrame:
    """The stream of candles. Without a ``lateness``, any trade counts and no candle's state is ever released.

    A ``seed`` is a stream of earlier trades, each of which ``stands_for`` a number of them. It enters the state,
    but a candle appears only once it has ``streamed_trades``.
    """
    trades = filter_valid(decode_messages(messages))
    extra = [F.max("appended_at").alias("last_appended_at")]
    if seed is not None:
        trades = trades.unionByName(seed, allowMissingColumns=True)
        extra += [
            F.count("appended_at").alias("streamed_trades"),
            F.sum("stands_for").alias("seeded_trades"),
        ]
    candles = build_candles(
        (
            with_shifted_watermark(trades, "trade_timestamp", lateness)
            if lateness
            else trades
        ),
        order,
        *extra,
    )
    if seed is not None:
        trade_count = F.col("streamed_trades") + F.coalesce("seeded_trades", F.lit(0))
        candles = candles.filter("streamed_trades > 0").withColumn(
            "trade_count", trade_count
        )
    return (
        candles.withColumn(
            "window_start", shift_timestamp("window_start", -WATERMARK_SHIFT)
        )
        if lateness
        else candles
    )


def union_with_messages(candles: DataFrame, messages: DataFrame) -> DataFrame:
    """Send decoded messages along in the candles' stream, so that a batch's rejects are written with its candles."""
    payload = F.when(F.col("reject_reason").isNotNull(), F.col("payload"))
    return candles.unionByName(
        messages.withColumn("payload", payload), allowMissingColumns=True
    )


def extract_candles(batch: Batch) -> DataFrame:
    """The candles of a batch that may hold messages too."""
    return batch.rows.filter(F.col("window_start").isNotNull())


def extract_messages(batch: Batch) -> DataFrame:
    """The decoded messages that a batch holds beside its candles. Only rejected ones still have their payload."""
    return batch.rows.filter(F.col("window_start").isNull())


def upsert_step(store: Store, table: Table = CANDLES) -> Step:
    """A step that replaces or inserts the batch's candles."""
    store.create(table)
    return lambda batch: {"candles": store.upsert(table, extract_candles(batch))}


def quarantine_step(store: Store) -> Step:
    """A step that keeps the batch's invalid messages, each with the reason."""
    return lambda batch: {
        "rejected": quarantine_rejected_rows(
            store, TRADE_MESSAGES, batch.rows, known_new=batch.is_new
        )
    }


def build_candle_job(
    messages: DataFrame,
    store: Store,
    progress: str,
    *later_steps: Step,
    lateness: str | None = None,
    order: Sequence[str] = MESSAGE_ORDER,
    table: Table = CANDLES,
    seed: DataFrame | None = None,
    companions: Sequence[CandleJobHook] = (),
) -> StreamJob:
    """Keep the candle table current. After each upsert, quarantine invalid messages and run any later steps.

    With a ``lateness``, a minute leaves the state once a trade that far past its end has been seen. Each batch then
    reports its watermark, the size of the state and the trades that it dropped as ``late``.
    """
    companions = [*companions, LateTradeCounter()] if lateness else companions
    candles = build_candle_stream(messages, lateness, order, seed).withColumn(
        "batch_time", F.current_timestamp()
    )
    return StreamJob(
        union_with_messages(
            candles,
            (
                decode_messages(messages)
                if companions
                else find_invalid_messages(messages)
            ),
        ),
        progress,
        *(companion.before_upsert for companion in companions),
        upsert_step(store, table),
        build_parallel_step(
            quarantine_step(store),
            *later_steps,
            *(companion.after_upsert for companion in companions),
        ),
        mode="update",
        measured=bool(lateness),
        watchers=[
            companion.measured
            for companion in companions
            if companion.wants_measurements
        ],
    )


def revision_logger(messages: DataFrame, store: Store, progress: str) -> StreamJob:
    """Append every revision of every candle to a change log."""
    store.create(CANDLE_REVISIONS)

    def write(batch: Batch) -> dict[str, int]:
        return {
            "revisions": store.append(
                CANDLE_REVISIONS, batch.rows, known_new=batch.is_new
            )
        }

    return StreamJob(build_candle_stream(messages), progress, write, mode="update")


def closed_candle_job(
    messages: DataFrame, store: Store, progress: str, lateness: str = "2 minutes"
) -> StreamJob:
    """Append each candle once, when the allowed lateness has passed, and release its state.

    Each batch reports the trades that came too late for their candle as ``late``.
    """
    store.create(CLOSED_CANDLES)

    def write(batch: Batch) -> dict[str, int]:
        return {
            "candles": store.append(
                CLOSED_CANDLES, extract_candles(batch), known_new=batch.is_new
            )
        }

    minute_end = shift_timestamp(bucket_start("trade_timestamp", MINUTE), MINUTE)
    stream = union_with_deadlines(
        build_candle_stream(messages, lateness),
        filter_valid(decode_messages(messages)),
        minute_end,
    )
    return StreamJob(
        stream, progress, write, count_late, idle_batches=True, measured=True
    )


class _BatchAuditor:
    """Two steps, before and after the upsert, that append one row per batch with what it read and wrote.

    New candles are those whose key the table lacks. The first batch after a start may be a replay, whose
    candles are there already, so it alone counts the table and takes the growth since the batch before.
    The size before the very first batch is kept with the progress.
    """

    def __init__(self, store: Store, progress: str):
        self._store = store
        self._progress = progress
        self._saved = FileStore(store.spark, progress)
        self._table_rows = self._inserted = 0
        store.create(BATCH_AUDIT)
        self._saved.create(_INITIAL_ROW_COUNT)
        if not self._saved.count(_INITIAL_ROW_COUNT):
            self._saved.append(
                _INITIAL_ROW_COUNT,
                store.read(CANDLES).selectExpr("-1 AS batch", "count(*) AS table_rows"),
            )

    def count_new(self, batch: Batch) -> dict[str, int]:
        self._inserted = self._store.missing(CANDLES, extract_candles(batch)).count()
        if batch.is_new:
            self._table_rows += self._inserted
        else:
            self._table_rows = self._store.count(CANDLES) + self._inserted
            self._inserted = self._table_rows - self._size_before(batch)
        return {"inserted": self._inserted}

    def record(self, batch: Batch) -> dict[str, int]:
        entry = batch.rows.selectExpr(
            "max(appended_at) AS last_appended_at",
            "count(appended_at) AS message_count",
            "count(reject_reason) AS rejected",
            "count(window_start) AS candles_written",
            f"{self._inserted} AS candles_inserted",
            f"{self._table_rows} AS table_rows",
            f"{batch.number} AS batch",
        )
        entry = entry.filter("message_count > 0").withColumn(
            "progress", F.lit(self._progress)
        )
        self._store.append(BATCH_AUDIT, entry, known_new=batch.is_new)
        return {"table_rows": self._table_rows}

    def _size_before(self, batch: Batch) -> int:
        audit = self._store.read(BATCH_AUDIT).filter(
            F.col("progress") == self._progress
        )
        sizes = audit.select(*_INITIAL_ROW_COUNT.columns).union(
            self._saved.read(_INITIAL_ROW_COUNT)
        )
        return (
            sizes.filter(F.col("batch") < batch.number)
            .agg(F.max_by("table_rows", "batch"))
            .first()[0]
        )


def audited_candle_job(
    messages: DataFrame, store: Store, progress: str, *later_steps: Step
) -> StreamJob:
    """The candle job, with one row per batch in an audit table."""
    upsert = upsert_step(store)
    audit = _BatchAuditor(store, progress)
    steps = (
        audit.count_new,
        upsert,
        build_parallel_step(quarantine_step(store), audit.record),
        *later_steps,
    )
    return StreamJob(
        union_with_messages(build_candle_stream(messages), decode_messages(messages)),
        progress,
        *steps,
        mode="update",
    )
