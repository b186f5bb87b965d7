"""Append trades from the topic to the tick log and enforce its retention policy."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickspark.jobs.serial_log import AutoIncrementLog
from tickspark.operators.candles import build_candles
from tickspark.operators.messages import tick_id
from tickspark.operators.ticks import TICK_ORDER, filter_complete_ticks
from tickspark.session import unique_name
from tickspark.sources.store import Store, anti_join_on_key
from tickspark.sources.tables import (
    CANDLE_KEY,
    CANDLES,
    TICK_LOG,
    TOPIC_POSITION_COLUMNS,
)

_log = logging.getLogger(__name__)

# Including the timestamp in the key limits the duplicate check for a replayed tick to its own day partition.
ARCHIVED_TICKS = TICK_LOG.keyed(*TOPIC_POSITION_COLUMNS, "trade_timestamp")


class TickLog:
    """Streaming writer for a store's ``raw_ticks`` table. Assigns gapless sequential ids."""

    def __init__(self, store: Store):
        self._store = store
        self._serials = AutoIncrementLog(store, TICK_LOG)
        self._slot = unique_name("ticks")
        self.has_positions = (
            set(TOPIC_POSITION_COLUMNS) <= self._serials.declared.columns.keys()
        )

    def append(self, trades: DataFrame, *, known_new: bool = False) -> int:
        """Append decoded trades, skipping messages already logged. Return the number of rows inserted.

        Messages are deduplicated by topic position. Without position columns, only a replayed batch is detected.
        """
        trades = trades.select(*(name for name in TICK_LOG.columns if name != "id"))
        if not self.has_positions:
            return self._serials.append_once(
                trades, TOPIC_POSITION_COLUMNS, "topic", self._slot
            )
        new_trades = (
            trades if known_new else self._store.missing(ARCHIVED_TICKS, trades)
        )
        return self._serials.append(new_trades, slot=self._slot).count


def build_candles_from_log(ticks: DataFrame) -> DataFrame:
    """Build candles from complete ticks. Break timestamp ties by topic position, like the stream, falling back to id."""
    if set(TOPIC_POSITION_COLUMNS) <= set(ticks.columns):
        ticks = ticks.withColumn(
            "id",
            F.when(F.col("topic_offset").isNull(), F.col("id")).otherwise(tick_id()),
        )
    return build_candles(filter_complete_ticks(ticks), TICK_ORDER)


@dataclass(frozen=True)
class ExpiryResult:
    """Summary of one :func:`expire_ticks` run."""

    kept_days: Sequence[str]
    removed_days: Sequence[str]
    candles_added: int


def expire_ticks(store: Store, retention_days: int) -> ExpiryResult:
    """Retain and compact the latest ``retention_days`` UTC day partitions that have ticks, and drop all older ones.

    Missing candles for the expired days are backfilled first. Existing candles are never updated, so it is safe for
    a rerun after a crash to find a partially deleted day. Every step is idempotent.
    The job writes to both tables, so their streams must be paused while it runs.
    """
    if retention_days < 1:
        raise ValueError(f"At least one day must be kept, not {retention_days}.")
    store.create(CANDLES)
    AutoIncrementLog(store, TICK_LOG).save_mark()
    days = store.days(TICK_LOG)
    expired_days = days[:-retention_days]
    candles_added = 0
    if expired_days:
        candles = build_candles_from_log(store.read(TICK_LOG, expired_days))
        candles_added = store.append(
            CANDLES,
            anti_join_on_key(candles, store.read(CANDLES, expired_days), CANDLE_KEY),
            known_new=True,
        )
        store.drop_days(TICK_LOG, expired_days)
    store.compact(TICK_LOG)
    result = ExpiryResult(days[-retention_days:], expired_days, candles_added)
    _log.info("%s", result)
    return result
