"""Append deduplicated detections to the anomaly log with sequential IDs."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickspark.functions.amounts import AMOUNT_TYPE
from tickspark.jobs.serial_log import AutoIncrementLog
from tickspark.operators.anomaly_reports import FLAGGED_CANDLE_KEY
from tickspark.sources.store import Store
from tickspark.sources.tables import ANOMALIES, Table

_log = logging.getLogger(__name__)

DETECTION_KEY = (*FLAGGED_CANDLE_KEY, "detected_at")
ALERTED_CANDLES = Table(
    "alerted_candles",
    {name: ANOMALIES.columns[name] for name in (*DETECTION_KEY, "id")},
    key=FLAGGED_CANDLE_KEY,
    time_column="ohlcv_ref",
)


@dataclass(frozen=True)
class LoggedAnomalies:
    """Result of a write to the anomaly log. Each entry has its log ``id`` and an ``already_logged`` flag."""

    entries: DataFrame
    added: int


class AnomalyLog:
    """Writer for a store's ``anomalies`` table. IDs are sequential with no gaps."""

    def __init__(self, store: Store):
        self._store = store
        self._serials = AutoIncrementLog(store, ANOMALIES)

    def record(
        self,
        anomalies_df: DataFrame,
        same: Sequence[str] = DETECTION_KEY,
        *,
        known_new: bool = False,
        slot: str | None = None,
    ) -> LoggedAnomalies:
        """Append anomalies, deduplicating against the log on the ``same`` columns.

        Set ``known_new`` to skip the lookup if none are logged yet. Entries are materialized, in ``slot`` if given.
        """
        score_cols = {
            "exact_score": F.col("z_score"),
            "z_score": F.col("z_score").try_cast(AMOUNT_TYPE),
        }
        matched_df = self._matched(anomalies_df, same, known_new).hint(
            "rebalance", *same
        )
        entries_df = matched_df.withColumns(
            {"already_logged": F.col("id").isNotNull(), **score_cols}
        )
        result = self._serials.append(entries_df, ~F.col("already_logged"), slot)
        _log.info("Logged %d anomalies.", result.count)
        return LoggedAnomalies(
            result.rows.withColumn("z_score", F.col("exact_score")).drop("exact_score"),
            result.count,
        )

    def _matched(
        self, anomalies_df: DataFrame, same: Sequence[str], known_new: bool
    ) -> DataFrame:
        """Add the ``id`` of each anomaly's first matching log row, or null if there is none."""
        if known_new:
            return anomalies_df.withColumn("id", F.lit(None).cast("bigint"))
        existing_df = self._store.read_matching(ANOMALIES.keyed(*same), anomalies_df)
        return anomalies_df.join(
            existing_df.groupBy(*same).agg(F.min("id").alias("id")), list(same), "left"
        )


class AlertedCandleIndex:
    """Index of the first log row per candle and anomaly type, partitioned by candle date.

    The log itself is partitioned by detection date, so looking up a candle there requires a full scan.
    """

    def __init__(self, store: Store):
        self._store = store
        store.create(ALERTED_CANDLES)

    def catch_up(self) -> int:
        """Index anomalies logged after the last indexed ID, such as by another job or just before a crash."""
        last_id = self._store.read(ALERTED_CANDLES).agg(F.max("id")).first()[0]
        logged_df = self._store.read(ANOMALIES).dropna(subset=list(FLAGGED_CANDLE_KEY))
        unindexed_df = (
            logged_df if last_id is None else logged_df.filter(F.col("id") > last_id)
        )
        first_row_aggs = F.min("id").alias("id"), F.min_by("detected_at", "id").alias(
            "detected_at"
        )
        return self.add(unindexed_df.groupBy(*FLAGGED_CANDLE_KEY).agg(*first_row_aggs))

    def add(self, entries_df: DataFrame, *, known_new: bool = False) -> int:
        return self._store.append(ALERTED_CANDLES, entries_df, known_new=known_new)

    def firsts(
        self, anomalies_df: DataFrame, days: Sequence[str], *, known_new: bool = False
    ) -> DataFrame:
        """Return the anomalies that have no earlier detection in the index for the given candle dates.

        Unless ``known_new`` is set, an anomaly indexed with the same detection time counts as a batch retry and is kept.
        """
        alerted_df = (
            self._store.read(ALERTED_CANDLES, days)
            .withColumnRenamed("detected_at", "first_at")
            .drop("id")
        )
        is_retry = (
            F.lit(False) if known_new else F.col("first_at") == F.col("detected_at")
        )
        joined_df = anomalies_df.join(alerted_df, list(FLAGGED_CANDLE_KEY), "left")
        return joined_df.filter(F.col("first_at").isNull() | is_retry).drop("first_at")
