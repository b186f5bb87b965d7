"""Join logged anomalies to the candles they reference for review."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickspark.operators.lookup import LookupTable
from tickspark.sources.store import Store, count_rows_by_day
from tickspark.sources.tables import ANOMALIES, CANDLES, OHLCV_COLUMNS, Table

_CANDLE_JOIN_KEYS = ["symbol", "ohlcv_ref"]


def list_days_between(
    store: Store, table: Table, first_day: date | None, last_day: date | None
) -> list[str] | None:
    """List the UTC days in an inclusive range. With one bound, list stored days; with neither, return None (all days)."""
    if first_day and last_day:
        return [
            str(first_day + timedelta(days=offset))
            for offset in range((last_day - first_day).days + 1)
        ]
    if first_day or last_day:
        return [
            day
            for day in store.days(table)
            if str(first_day or date.min) <= day <= str(last_day or date.max)
        ]
    return None


def review_anomalies(
    store: Store, first_day: date | None = None, last_day: date | None = None
) -> DataFrame:
    """Return every anomaly detected in a range of UTC days, with its candle's current values and a ``status``.

    The status is "no_reference" if ``symbol`` or ``ohlcv_ref`` is null, "no_candle" if no candle matches that key,
    and "found" otherwise. A late detection may reference a much older candle, so candles are read by referenced day.
    """
    anomalies = store.read(
        ANOMALIES, list_days_between(store, ANOMALIES, first_day, last_day)
    )
    has_reference = F.col("symbol").isNotNull() & F.col("ohlcv_ref").isNotNull()
    with_reference_df = anomalies.filter(has_reference)
    candles = store.read(
        CANDLES, list(count_rows_by_day(with_reference_df, "ohlcv_ref"))
    )
    candles = candles.withColumnRenamed("window_start", "ohlcv_ref").withColumn(
        "status", F.lit("found")
    )
    candle_lookup = LookupTable(
        candles.join(
            with_reference_df.select(*_CANDLE_JOIN_KEYS).distinct(),
            _CANDLE_JOIN_KEYS,
            "left_semi",
        )
    )
    joined_df = candle_lookup.joined_to(
        with_reference_df, _CANDLE_JOIN_KEYS, "left"
    ).fillna({"status": "no_candle"})
    no_reference_df = anomalies.filter(~has_reference).withColumn(
        "status", F.lit("no_reference")
    )
    return joined_df.unionByName(no_reference_df, allowMissingColumns=True).select(
        *ANOMALIES.columns, "status", *OHLCV_COLUMNS
    )
