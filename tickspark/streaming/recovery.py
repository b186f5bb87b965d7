"""Recover the candle stream from the tick log after its checkpoint is lost.

Restarting without a checkpoint loses the aggregation state, so a later trade overwrites a complete candle with a
partial one. Re-reading the topic is not enough either, since older messages expire. The tick log stores every trade
with its partition and offset, so it can restore both the candle state and the offsets to resume from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickspark.functions.amounts import AMOUNT_TYPE, TOTAL_TYPE
from tickspark.functions.clock import MINUTE, bucket_start
from tickspark.jobs.tick_log import TickLog
from tickspark.operators.candles import build_candles
from tickspark.operators.messages import MESSAGE_ORDER, filter_valid
from tickspark.operators.ticks import filter_complete_ticks
from tickspark.session import materialize
from tickspark.sources.folders import HadoopDirectory
from tickspark.sources.store import SchemaMismatchError, Store, anti_join_on_key
from tickspark.sources.tables import (
    CANDLES,
    CANDLES_WITH_TRADE_COUNT,
    TICK_LOG,
    TOPIC_POSITION_COLUMNS,
    Table,
)
from tickspark.sources.topics import read_parquet_stream
from tickspark.streaming.candles import CandleJobHook, extract_messages
from tickspark.streaming.runner import Batch

RECOVERED_CANDLES = CANDLES_WITH_TRADE_COUNT.with_optional(streamed_trades="bigint")

_SEED_TRADES = Table(
    "trades",
    {
        "symbol": "string",
        "trade_timestamp": "timestamp",
        **dict.fromkeys(TOPIC_POSITION_COLUMNS, "bigint"),
        "price": AMOUNT_TYPE,
        "quantity": TOTAL_TYPE,
        "stands_for": "bigint",
    },
    key=TOPIC_POSITION_COLUMNS,
)
_LAST_OFFSETS = Table(
    "offsets",
    {"topic_partition": "bigint", "last_offset": "bigint"},
    key=("topic_partition",),
)
_READY_MARKER = "ready"


class TickLogger(CandleJobHook):
    """Appends each valid trade to the tick log with its partition and offset.

    Runs after the upsert, so the log is never ahead of the candle table.
    """

    def __init__(self, store: Store):
        self._log = TickLog(store)

    def after_upsert(self, batch: Batch) -> dict[str, int]:
        return {
            "ticks": self._log.append(
                filter_valid(extract_messages(batch)), known_new=batch.is_new
            )
        }


class RecoverySeed:
    """Initial state for a recovered stream, stored alongside its new checkpoint.

    The seed is built once from the tick log. The stream reads it as a second source, so Spark's file source log
    prevents a resumed stream from being seeded again.
    """

    def __init__(self, store: Store, progress: str):
        self._store = store
        self._progress = HadoopDirectory(store.spark, progress)
        self._folder = self._progress / "seed"

    def exists(self) -> bool:
        """Return whether the progress directory belongs to a recovered stream, even if seeding is incomplete."""
        return self._folder.exists()

    def prepare(self) -> RecoverySeed:
        """Build the seed from the tick log, unless it is already complete.

        Ticks without a partition and offset did not come from the topic and are excluded. If the log is ahead of
        the candle table, which can happen with a separate archiver, the table is backfilled to match.
        """
        if self._folder.read(_READY_MARKER) is not None:
            return self
        if (self._progress / "checkpoint").exists():
            raise ValueError(
                f"{self._progress.path} is in use already; recovery needs fresh progress."
            )
        if not TickLog(self._store).has_positions:
            raise SchemaMismatchError(
                f"{TICK_LOG.name} has no columns for the topic's positions to recover from."
            )
        self._folder.create()
        ticks = filter_complete_ticks(self._store.read(TICK_LOG)).dropna(
            subset=list(TOPIC_POSITION_COLUMNS)
        )
        last_offsets = ticks.groupBy("topic_partition").agg(
            F.max("topic_offset").alias("last_offset")
        )
        snapshot = ticks.join(
            self._saved(_LAST_OFFSETS, last_offsets), "topic_partition"
        ).filter("topic_offset <= last_offset")
        self._repair_table(self._saved(_SEED_TRADES, build_seed_trades(snapshot)))
        self._folder.write(_READY_MARKER, b"")
        return self

    def trades(self) -> DataFrame:
        """Return a stream of the seed trades that summarize all logged trades."""
        return read_parquet_stream(
            self._store.spark, (self._folder / _SEED_TRADES.name).path, _SEED_TRADES
        )

    def beyond(self, messages: DataFrame) -> DataFrame:
        """Return messages after their partition's last logged offset. Partitions without one are kept in full."""
        joined = messages.join(self._read(_LAST_OFFSETS), "topic_partition", "left")
        is_new = F.col("last_offset").isNull() | (
            F.col("topic_offset") > F.col("last_offset")
        )
        return joined.filter(is_new).drop("last_offset")

    def _repair_table(self, trades: DataFrame) -> None:
        self._store.create(CANDLES_WITH_TRADE_COUNT)
        candles = build_candles(
            trades, MESSAGE_ORDER, F.sum("stands_for").alias("seeded")
        )
        updates = anti_join_on_key(
            candles, self._store.read(CANDLES), list(CANDLES.columns)
        )
        self._store.upsert(
            CANDLES_WITH_TRADE_COUNT,
            materialize(updates.withColumn("trade_count", F.col("seeded"))),
        )

    def _saved(self, table: Table, df: DataFrame) -> DataFrame:
        table.conform(df).write.mode("overwrite").parquet(
            (self._folder / table.name).path
        )
        return self._read(table)

    def _read(self, table: Table) -> DataFrame:
        return self._store.spark.read.schema(table.schema).parquet(
            (self._folder / table.name).path
        )


def build_seed_trades(ticks: DataFrame) -> DataFrame:
    """Reduce each candle's ticks to at most four trades: its open, close, low and high.

    These aggregate to the same candle as the original ticks, even when more trades are added later. The opening
    trade carries the total volume and, in ``stands_for``, the total tick count.
    """
    time_key = F.struct(*MESSAGE_ORDER, "price")
    price_key = F.struct("price", *MESSAGE_ORDER)
    ohlc_trades = F.array(
        F.min(time_key),
        F.max(time_key),
        F.min_by(time_key, price_key),
        F.max_by(time_key, price_key),
    )
    candles = ticks.groupBy(
        "symbol", bucket_start("trade_timestamp", MINUTE).alias("window_start")
    ).agg(
        F.array_distinct(ohlc_trades).alias("corners"),
        F.sum("quantity").alias("quantity"),
        F.count("*").alias("stands_for"),
    )
    totals = (
        F.when(F.col("pos") == 0, F.col(name)).otherwise(0).alias(name)
        for name in ("quantity", "stands_for")
    )
    return candles.select("*", F.posexplode("corners")).select(
        "symbol", "col.*", *totals
    )
