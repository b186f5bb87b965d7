"""Explicit table schemas. The library never uses schema inference."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickspark.functions.amounts import AMOUNT_TYPE, TOTAL_TYPE


@dataclass(frozen=True)
class Table:
    """A table definition: name, columns with their Spark types, key, and the time column used for partitioning.

    The time and key columns are non-nullable, except for those listed in ``nullable_key``. The ``optional``
    columns hold the library's internal metadata and may be missing from externally created tables.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    time_column: str | None = None
    nullable_key: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()

    @property
    def schema(self) -> str:
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())

    @property
    def required(self) -> set[str]:
        """The names of the non-nullable columns."""
        return {
            name
            for name in (*self.key, self.time_column)
            if name and name not in self.nullable_key
        }

    def named(self, name: str) -> Table:
        return replace(self, name=name)

    def keyed(self, *key: str) -> Table:
        return replace(self, key=key)

    def with_columns(self, **columns: str) -> Table:
        """Return a copy with the given columns added, overriding the types of any that already exist."""
        return replace(self, columns={**self.columns, **columns})

    def with_optional(self, **columns: str) -> Table:
        return replace(
            self.with_columns(**columns), optional=(*self.optional, *columns)
        )

    def dated(self, rows: DataFrame) -> DataFrame:
        """Add the time column, set to the current timestamp, if it is missing from ``rows``."""
        is_missing = (
            self.time_column is not None and self.time_column not in rows.columns
        )
        return (
            rows.withColumn(self.time_column, F.current_timestamp())
            if is_missing
            else rows
        )

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select the declared columns in order and cast them to their declared types."""
        return rows.selectExpr(
            *(
                f"CAST(`{name}` AS {dtype}) AS `{name}`"
                for name, dtype in self.columns.items()
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        null_columns = ", ".join(
            f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in self.columns.items()
        )
        return spark.sql(f"SELECT {null_columns} LIMIT 0")


CANDLE_KEY = ("symbol", "window_start")
PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")
OHLCV_COLUMNS = (*PRICE_COLUMNS, "volume")
TOPIC_POSITION_COLUMNS = ("topic_partition", "topic_offset")

_CANDLE_COLUMNS = {
    "symbol": "string",
    "window_start": "timestamp",
    **dict.fromkeys(OHLCV_COLUMNS, AMOUNT_TYPE),
}

# Tables of captured data in a recording.

FEED_FRAMES = Table(
    "feed_frames",
    {"frame_id": "bigint", "received_at": "timestamp", "frame": "string"},
    key=("frame_id",),
    time_column="received_at",
)
TRADE_MESSAGES = Table(
    "trade_messages",
    {
        "topic_partition": "bigint",
        "topic_offset": "bigint",
        "appended_at": "timestamp",
        "payload": "string",
    },
    key=TOPIC_POSITION_COLUMNS,
    time_column="appended_at",
)
RAW_TICKS = Table(
    "raw_ticks",
    {
        "id": "bigint",
        "symbol": "string",
        "price": AMOUNT_TYPE,
        "quantity": AMOUNT_TYPE,
        "trade_timestamp": "timestamp",
    },
    key=("id",),
    time_column="trade_timestamp",
)
STORED_CANDLES = Table(
    "stored_candles", _CANDLE_COLUMNS, key=CANDLE_KEY, time_column="window_start"
)
CANDLE_UPDATES = Table(
    "candle_updates",
    {"batch_id": "bigint", "batch_time": "timestamp", **_CANDLE_COLUMNS},
    key=("batch_id", *CANDLE_KEY),
    time_column="batch_time",
    nullable_key=("symbol",),
)
ANOMALY_LOG = Table(
    "anomaly_log",
    {
        "id": "bigint",
        "symbol": "string",
        "detected_at": "timestamp",
        "anomaly_type": "string",
        "z_score": AMOUNT_TYPE,
        "ohlcv_ref": "timestamp",
    },
    key=("id",),
    time_column="detected_at",
)
TRADING_PAIRS = Table(
    "trading_pairs",
    {
        "symbol": "string",
        "base_asset": "string",
        "quote_asset": "string",
        "subscribed": "boolean",
    },
    key=("symbol",),
)

# Tables that jobs write to a store. Ticks consumed from the topic retain their partition and offset.

TICK_LOG = RAW_TICKS.with_optional(**dict.fromkeys(TOPIC_POSITION_COLUMNS, "bigint"))
CANDLES = STORED_CANDLES.named("ohlcv_1m").with_columns(volume=TOTAL_TYPE)
CANDLES_WITH_TRADE_COUNT = CANDLES.with_optional(trade_count="bigint")
ANOMALIES = ANOMALY_LOG.named("anomalies")
HOURLY_CANDLES = Table(
    "ohlcv_1h",
    {
        "symbol": "string",
        "hour_start": "timestamp",
        **dict.fromkeys(PRICE_COLUMNS, AMOUNT_TYPE),
        "volume": TOTAL_TYPE,
    },
    key=("symbol", "hour_start"),
    time_column="hour_start",
)
ANOMALY_SUMMARY = Table(
    "anomaly_summary",
    {
        "symbol": "string",
        "anomaly_type": "string",
        "day": "timestamp",
        "anomaly_count": "bigint",
        "avg_z_score": "double",
        "max_z_score": AMOUNT_TYPE,
    },
    key=("symbol", "anomaly_type", "day"),
    time_column="day",
    nullable_key=("symbol", "anomaly_type"),
)


def get_quarantine_table(table: Table) -> Table:
    """Return the quarantine table that holds a table's invalid rows and their rejection reasons."""
    # Including the time column in the key limits a row's duplicate check to a single day.
    key = dict.fromkeys((*table.key, table.time_column))
    return (
        table.named(f"rejected_{table.name}")
        .with_columns(reject_reason="string")
        .keyed(*key)
    )
