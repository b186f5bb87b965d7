"""Test helpers for building small tables and comparing results."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tickspark.functions.amounts import AMOUNT_TYPE, TOTAL_TYPE
from tickspark.sources import tables

START = datetime(2024, 1, 1, tzinfo=timezone.utc)
RECORDING_TABLES = (
    tables.FEED_FRAMES,
    tables.TRADE_MESSAGES,
    tables.RAW_TICKS,
    tables.STORED_CANDLES,
    tables.CANDLE_UPDATES,
    tables.ANOMALY_LOG,
    tables.TRADING_PAIRS,
)
_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    AMOUNT_TYPE: pa.decimal128(28, 8),
    TOTAL_TYPE: pa.decimal128(38, 8),
}


def at(minutes: float = 0, **timedelta_kwargs: float) -> datetime:
    return START + timedelta(minutes=minutes, **timedelta_kwargs)


def millis(timestamp: datetime) -> int:
    return (timestamp - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(
        milliseconds=1
    )


def make_arrow_table(table: tables.Table, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from tuples in schema order. Decimal values may be given as numbers or strings."""
    rows = list(rows)
    columns = {}
    for index, (name, data_type) in enumerate(table.columns.items()):
        values = [row[index] for row in rows]
        if data_type.startswith("decimal"):
            values = [
                None if value is None else Decimal(f"{Decimal(str(value)):.8f}")
                for value in values
            ]
        columns[name] = pa.array(values, _ARROW_TYPES[data_type])
    return pa.table(columns)


def frame(spark, table: tables.Table, rows: Iterable[Sequence]):
    rows = list(rows)
    return (
        spark.createDataFrame(make_arrow_table(table, rows))
        if rows
        else table.empty(spark)
    )


def write_recording(output_dir: Path, **rows: Iterable[Sequence]) -> str:
    """Write a Parquet recording from rows keyed by table name and return its path. Omitted tables are empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for table in RECORDING_TABLES:
        pq.write_table(
            make_arrow_table(table, rows.get(table.name, [])),
            output_dir / f"{table.name}.parquet",
        )
    return str(output_dir)


def make_flat_candles(
    symbol: str, closes: Iterable, volume=1, first_minute: int = 0
) -> list[tuple]:
    """Build one candle per minute, each with equal open, high, low and close prices."""
    return [
        (symbol, at(first_minute + index), close, close, close, close, volume)
        for index, close in enumerate(closes)
    ]


def make_message(
    offset: int,
    symbol: str,
    price,
    quantity,
    traded_at: datetime,
    appended_at: datetime | None = None,
) -> tuple:
    payload = f'{{"symbol": "{symbol}", "price": "{price}", "quantity": "{quantity}", "timestamp": {millis(traded_at)}}}'
    return 0, offset, appended_at or traded_at, payload


def collect_sorted_rows(df, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as sorted tuples, with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    sorted_table = table.sort_by([(name, "ascending") for name in table.column_names])
    return [tuple(row.values()) for row in sorted_table.to_pylist()]


def query_recording(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB with a recording's tables registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in RECORDING_TABLES:
            connection.execute(
                f"CREATE VIEW {table.name} AS FROM '{data_dir}/{table.name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables are equal, ignoring row order. Only floating-point columns use a tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if not pa.types.is_floating(field.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-7,
                atol=1e-9,
                err_msg=field.name,
            )
            assert actual_col.null_count == expected_col.null_count, field.name
        else:
            assert (
                pa.types.is_timestamp(field.type) or field.type == expected_col.type
            ), field.name
            assert actual_col.to_pylist() == expected_col.to_pylist(), field.name
