"""Incrementally rescore only the range of the candle table that changed candles can affect.

The baseline window is row-based rather than time-based, so it can span weeks for a thinly traded symbol. Day
partitions on either side of a change are therefore read in doubling batches until every symbol has enough candles.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickspark.functions.clock import utc_day
from tickspark.operators.detector import (
    DEFAULT_RULE,
    DetectionRule,
    rolling_anomalies,
    filter_scorable,
)
from tickspark.operators.lookup import LookupTable
from tickspark.operators.series import top_n_per_key
from tickspark.session import materialize
from tickspark.sources.store import Store
from tickspark.sources.tables import CANDLES


def rescore_affected_candles(
    store: Store, changed_days: Sequence[str], rule: DetectionRule = DEFAULT_RULE
) -> DataFrame:
    """Return rolling anomalies for the stored candles that changes on the given UTC days can affect.

    This covers candles from the first changed day through the last, plus later candles whose baseline window
    overlaps that range. Scores match those of a full-table recompute.
    """
    if not changed_days:
        return rolling_anomalies(CANDLES.empty(store.spark), rule)
    first_day = min(changed_days)
    last_day = max(changed_days)
    stored_days = store.days(CANDLES)
    candles_in_range = filter_scorable(
        store.read(
            CANDLES, [day for day in stored_days if first_day <= day <= last_day]
        )
    )
    earlier_days = [day for day in reversed(stored_days) if day < first_day]
    later_days = [day for day in stored_days if day > last_day]
    symbols = candles_in_range.select("symbol").distinct()
    overlap_count = rule.lookback - 1
    overlap_dfs = (
        *_read_nearest_candles(
            store, symbols, earlier_days, F.desc("window_start"), overlap_count
        ),
        *_read_nearest_candles(
            store, symbols, later_days, F.asc("window_start"), overlap_count
        ),
    )
    anomalies = rolling_anomalies(
        reduce(DataFrame.unionByName, overlap_dfs, candles_in_range), rule
    )
    return anomalies.filter(utc_day("ohlcv_ref") >= F.lit(first_day).cast("date"))


def _read_nearest_candles(
    store: Store, symbols: DataFrame, days: Sequence[str], order_by: Column, limit: int
) -> Iterator[DataFrame]:
    """Yield each symbol's first ``limit`` scorable candles by ``order_by`` in batches. ``days`` must be in that order."""
    pending_symbols = symbols.withColumn("lacking", F.lit(limit))
    start = 0
    while (
        start < len(days)
        and not (
            pending_symbols := materialize(pending_symbols.filter("lacking > 0"))
        ).isEmpty()
    ):
        stop = 2 * start + 1
        candles = LookupTable(pending_symbols).joined_to(
            filter_scorable(store.read(CANDLES, days[start:stop])), ["symbol"]
        )
        batch_df = materialize(
            top_n_per_key(candles, ["symbol"], [order_by], limit).filter(
                "place <= lacking"
            )
        )
        yield batch_df.drop("place", "lacking")
        count_updates = pending_symbols.unionByName(
            batch_df.select("symbol", F.lit(-1).alias("lacking"))
        )
        pending_symbols = count_updates.groupBy("symbol").agg(
            F.sum("lacking").alias("lacking")
        )
        start = stop
