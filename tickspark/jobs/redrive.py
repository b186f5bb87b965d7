"""Redrive quarantined messages: repair and re-ingest those rejected only for format errors."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickspark.functions.clock import MINUTE, bucket_start
from tickspark.jobs.tick_log import TickLog
from tickspark.operators.candles import build_candles
from tickspark.operators.messages import (
    MESSAGE_ORDER,
    filter_valid,
    decode_messages,
    repair_messages,
)
from tickspark.session import materialize, materialize_with_metrics
from tickspark.sources.store import (
    SchemaMismatchError,
    Store,
    count_rows_by_day,
    anti_join_on_key,
)
from tickspark.sources.tables import (
    CANDLE_KEY,
    CANDLES,
    CANDLES_WITH_TRADE_COUNT,
    TICK_LOG,
    TOPIC_POSITION_COLUMNS,
    TRADE_MESSAGES,
    Table,
    get_quarantine_table,
)

_log = logging.getLogger(__name__)

REJECTED_MESSAGES = get_quarantine_table(TRADE_MESSAGES)
SETTLED_MESSAGES = Table(
    "settled_trade_messages",
    {
        **dict.fromkeys(TOPIC_POSITION_COLUMNS, "bigint"),
        "appended_at": "timestamp",
        "settled_at": "timestamp",
    },
    key=REJECTED_MESSAGES.key,
    time_column="appended_at",
)
CORRECTED_CANDLES = CANDLES_WITH_TRADE_COUNT.with_optional(recovered_count="bigint")


@dataclass(frozen=True)
class RedriveResult:
    """Counts of recovered and remaining messages. Of the latter, ``unbacked`` were repairable but failed reconciliation."""

    recovered: int
    left: int
    unbacked: int = 0


def get_unsettled_messages(store: Store) -> DataFrame:
    """Return quarantined messages not yet marked as settled, with their reject reasons."""
    return anti_join_on_key(
        store.read(REJECTED_MESSAGES),
        store.read(SETTLED_MESSAGES),
        SETTLED_MESSAGES.key,
    )


def redrive_messages(store: Store) -> RedriveResult:
    """Reprocess the quarantine table: log repaired trades, upsert their candles and mark the messages as settled.

    Candles are recomputed from the tick log rather than updated incrementally, and messages are marked last, so an
    interrupted or repeated run never double-counts a trade. A message stays quarantined if its stored candle does not
    reconcile with the log, for example because that day's ticks have expired. The candle stream must be paused during
    a redrive and then recover from the tick log, or its in-progress candles could overwrite the corrections.
    """
    tick_log = TickLog(store)
    if not tick_log.has_positions:
        raise SchemaMismatchError(
            f"{TICK_LOG.name} has no columns for the topic's positions to order trades by."
        )
    for table in (REJECTED_MESSAGES, SETTLED_MESSAGES, CORRECTED_CANDLES):
        store.create(table)
    decoded_messages, counts = materialize_with_metrics(
        decode_messages(
            repair_messages(get_unsettled_messages(store).drop("reject_reason"))
        ),
        total=F.count("*"),
        broken=F.count("reject_reason"),
    )
    repaired_trades = _with_window_start(filter_valid(decoded_messages))
    days = list(count_rows_by_day(repaired_trades, "trade_timestamp"))

    def read_window_ticks(trades: DataFrame) -> DataFrame:
        return _with_window_start(store.read(TICK_LOG, days)).join(
            trades, list(CANDLE_KEY), "left_semi"
        )

    unreconciled_candles = _find_unreconciled_candles(
        store.read(CANDLES, days), read_window_ticks(repaired_trades), repaired_trades
    )
    recovered_trades = materialize(
        repaired_trades.join(unreconciled_candles, list(CANDLE_KEY), "left_anti")
    )
    tick_log.append(recovered_trades)
    recovered_positions = (
        store.read(SETTLED_MESSAGES)
        .select(*TOPIC_POSITION_COLUMNS)
        .union(recovered_trades.select(*TOPIC_POSITION_COLUMNS))
        .distinct()
    )
    ticks = read_window_ticks(recovered_trades).join(
        recovered_positions.withColumn("mark", F.lit(1)),
        list(TOPIC_POSITION_COLUMNS),
        "left",
    )
    candles = build_candles(
        ticks, MESSAGE_ORDER, F.count("mark").alias("recovered_count")
    )
    store.upsert(CORRECTED_CANDLES, materialize(candles))
    settled_count = store.append(
        SETTLED_MESSAGES,
        recovered_trades.withColumn("settled_at", F.current_timestamp()),
        known_new=True,
    )
    result = RedriveResult(
        settled_count,
        counts["total"] - settled_count,
        counts["total"] - counts["broken"] - settled_count,
    )
    _log.info("%s", result)
    return result


def _with_window_start(trades: DataFrame) -> DataFrame:
    return trades.withColumn("window_start", bucket_start("trade_timestamp", MINUTE))


def _find_unreconciled_candles(
    stored_candles: DataFrame, ticks: DataFrame, repaired_trades: DataFrame
) -> DataFrame:
    """Return affected stored candles that the logged ticks cannot reproduce, with or without the repaired trades."""
    original_ticks = ticks.join(
        repaired_trades, list(TOPIC_POSITION_COLUMNS), "left_anti"
    )
    rebuilt_candles = build_candles(ticks, MESSAGE_ORDER).unionByName(
        build_candles(original_ticks, MESSAGE_ORDER)
    )
    return anti_join_on_key(
        stored_candles.join(repaired_trades, list(CANDLE_KEY), "left_semi"),
        rebuilt_candles,
        list(CANDLES.columns),
    )
