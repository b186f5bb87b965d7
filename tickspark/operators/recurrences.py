"""Recurrences over a symbol's full history, computed in parallel by week.

Each week of candles is packed into one row of arrays. For a linear recurrence ``state = decay * state +
input``, a week reduces to a decay factor and an additive term, so a sequential scan over the weekly
summaries yields the exact initial state of every week.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from copy import copy
from types import SimpleNamespace
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickspark.functions.clock import WEEK, bucket_number

WEEK_KEY = ("symbol", "week")
RESULT_BATCH_BYTES = 2 * 1024 * 1024


def pack_weeks(
    df: DataFrame, *value_cols: str, week: Column | None = None
) -> DataFrame:
    """Return one row per symbol and week, with time-ordered arrays of ``starts`` (epoch microseconds) and values."""
    week = bucket_number("window_start", WEEK) if week is None else week
    entry = F.struct(F.unix_micros("window_start").alias("starts"), *value_cols)
    packed = df.groupBy("symbol", week.alias("week")).agg(
        F.sort_array(F.collect_list(entry)).alias("entries")
    )
    return packed.select(
        *WEEK_KEY,
        *(F.col("entries")[name].alias(name) for name in ("starts", *value_cols)),
    )


def _unpack_rows(batch: pa.RecordBatch) -> Iterator[SimpleNamespace]:
    """Yield each row of a batch, exposing list columns as NumPy arrays (zero-copy where possible)."""

    def to_python(scalar: pa.Scalar) -> Any:
        return (
            scalar.values.to_numpy(zero_copy_only=False)
            if isinstance(scalar, pa.ListScalar)
            else scalar.as_py()
        )

    names = batch.schema.names
    for scalars in zip(*batch.columns):
        yield SimpleNamespace(**dict(zip(names, map(to_python, scalars))))


def map_weeks(
    weeks: DataFrame, func: Callable[[Any], Sequence], fields_ddl: str
) -> DataFrame:
    """Apply ``func`` to each packed week and return the week's key followed by the results, in ``fields_ddl`` order.

    Results are copied immediately, because a view would keep its entire base array in memory. They are
    emitted in batches of about ``RESULT_BATCH_BYTES``, regardless of Spark's input batch size.
    """
    schema = StructType.fromDDL(f"symbol string, week bigint, {fields_ddl}")
    arrow_schema = to_arrow_schema(schema)

    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = [
            pa.array(values, dtype, from_pandas=True)
            for values, dtype in zip(zip(*rows), arrow_schema.types)
        ]
        return pa.record_batch(columns, schema=arrow_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, buffered_bytes = [], 0
            for week in _unpack_rows(batch):
                rows.append((week.symbol, week.week, *map(copy, func(week))))
                buffered_bytes += sum(np.asarray(value).nbytes for value in rows[-1])
                if buffered_bytes >= RESULT_BATCH_BYTES:
                    yield to_record_batch(rows)
                    rows, buffered_bytes = [], 0
            if rows:
                yield to_record_batch(rows)

    return weeks.mapInArrow(process_batches, schema)


def linear_states(
    decays: np.ndarray, inputs: np.ndarray, initial_state: np.ndarray
) -> np.ndarray:
    """Compute the state after every step using a doubling prefix scan, with one recurrence per row of ``inputs``."""
    states = np.array(
        np.broadcast_to(inputs, (len(decays), inputs.shape[-1])), dtype=float
    )
    states[:, 0] += decays * initial_state
    stride = 1
    while stride < states.shape[1]:
        states[:, stride:] += decays[:, None] ** stride * states[:, :-stride]
        stride *= 2
    return states


def with_incoming_state(
    weeks: DataFrame, decays: np.ndarray, get_inputs: Callable[[Any], np.ndarray]
) -> DataFrame:
    """Add ``incoming``, the state of each linear recurrence at the start of the week (zero for the first week)."""

    def summarise_week(week) -> tuple[int, np.ndarray]:
        return (
            len(week.starts),
            linear_states(decays, get_inputs(week), np.zeros(len(decays)))[:, -1],
        )

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        symbol, state = None, None
        for batch in batches:
            incoming = []
            for summary in batch.itertuples():
                incoming.append(
                    state if summary.symbol == symbol else np.zeros(len(decays))
                )
                symbol = summary.symbol
                state = incoming[-1] * decays**summary.steps + summary.residue
            yield batch[list(WEEK_KEY)].assign(incoming=incoming)

    summaries = map_weeks(weeks, summarise_week, "steps bigint, residue array<double>")
    ordered = summaries.repartition("symbol").sortWithinPartitions(*WEEK_KEY)
    return weeks.join(
        ordered.mapInPandas(scan, "symbol string, week bigint, incoming array<double>"),
        list(WEEK_KEY),
    )
