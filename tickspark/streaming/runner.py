"""Run micro-batch streaming jobs and manage their checkpoints and state."""

from __future__ import annotations

import json
import logging
from collections import ChainMap
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickspark.functions.clock import shift_timestamp
from tickspark.session import cached, run_concurrently, overridden
from tickspark.sources.folders import HadoopDirectory
from tickspark.sources.tables import Table
from tickspark.streaming.meter import (
    WATERMARK_SHIFT,
    BatchMetrics,
    BatchMetricsListener,
)

_log = logging.getLogger(__name__)

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
_STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_TRACK_STATE_ROWS_KEY = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"

# RocksDB keeps state off the heap and spills it to disk; a commit uploads only the batch's changes.
STATE_SETTINGS = {
    _STATE_PROVIDER_KEY: f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    _TRACK_STATE_ROWS_KEY: "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


@dataclass(frozen=True)
class Batch:
    """A micro-batch. ``is_new`` is true only if no earlier attempt could have written any output.

    When metrics are enabled, ``late_until`` is the previous batch's watermark, which Spark uses to drop late rows.
    """

    rows: DataFrame
    number: int
    is_new: bool
    late_until: int | None = None


Step = Callable[[Batch], Mapping[str, int]]


def build_parallel_step(*steps: Step) -> Step:
    """Combine independent steps into a single step that runs them concurrently."""

    def run_steps(batch: Batch) -> Mapping[str, int]:
        return ChainMap(
            *run_concurrently(
                batch.rows.sparkSession, *(partial(step, batch) for step in steps)
            )
        )

    return run_steps


class StreamJob:
    """A streaming job that runs its steps in order on each batch. Each step writes output and returns counters.

    An error in a step stops the job before the batch is committed, so the batch is replayed on restart.
    Each batch is cached across steps unless ``cache`` is false. ``idle_batches`` enables no-data micro-batches
    when the watermark advances, which is only needed by jobs whose output is triggered by the watermark.

    A ``measured`` job adds each batch's :class:`BatchMetrics` to its report and passes them to the ``watchers``.
    """

    def __init__(
        self,
        stream: DataFrame,
        progress: str,
        *steps: Step,
        mode: str = "append",
        cache: bool = True,
        idle_batches: bool = False,
        measured: bool = False,
        watchers: Sequence[Callable[[BatchMetrics], None]] = (),
    ):
        self._stream = stream
        self._checkpoint = HadoopDirectory(stream.sparkSession, progress) / "checkpoint"
        self._reports = HadoopDirectory(stream.sparkSession, progress) / "reports"
        self._steps = steps
        self._mode = mode
        self._cache = cache
        self._idle_batches = idle_batches
        self._measured = measured or bool(watchers)
        self._watchers = watchers
        self._meter: BatchMetricsListener | None = None
        self._next_number: int | None = None

    def reports(self, *counter_names: str) -> DataFrame:
        """Return the given counters per ``batch``, read from the JSON reports stored alongside the checkpoint."""
        schema = ", ".join(f"{name} bigint" for name in ("batch", *counter_names))
        return self._stream.sparkSession.read.schema(schema).json(
            self._reports.create().path
        )

    def total(self, counter_name: str) -> int:
        """Return the sum of a counter over all batches so far."""
        return self.reports(counter_name).agg(F.sum(counter_name)).first()[0] or 0

    def start(self, **trigger) -> StreamingQuery:
        """Start the query or resume from its checkpoint. Without a trigger, batches run back to back indefinitely."""
        spark = self._stream.sparkSession
        writer = self._stream.writeStream.outputMode(self._mode).option(
            "checkpointLocation", self._checkpoint.path
        )
        writer = writer.trigger(**trigger) if trigger else writer
        if self._measured:
            self._meter = BatchMetricsListener(spark, self._record)
            writer = writer.queryName(self._meter.name)
        with overridden(spark, self._settings(spark)):
            query = writer.foreachBatch(self._process).start()
        if self._meter:
            self._meter.query = query
        return query

    @contextmanager
    def running(self, **trigger) -> Iterator[StreamingQuery]:
        """Run the query within a ``with`` block. On exit, stop it and flush pending metrics to the batch reports."""
        query = self.start(**trigger)
        try:
            yield query
        finally:
            query.stop()
            if self._meter:
                self._meter.close()

    def catch_up(self) -> StreamingQuery:
        """Process all data that has arrived since the last run, then stop."""
        with self.running(availableNow=True) as query:
            query.awaitTermination()
        return query

    def _settings(self, spark: SparkSession) -> dict[str, str]:
        """Return defaults for config keys not set on the session. A query keeps the config it was started with."""
        defaults = (
            {} if spark.conf.get(_STATE_PROVIDER_KEY, None) else dict(STATE_SETTINGS)
        )
        defaults["spark.sql.streaming.noDataMicroBatches.enabled"] = str(
            self._idle_batches
        ).lower()
        if self._measured:
            defaults[_TRACK_STATE_ROWS_KEY] = "true"
        # The number of state partitions is fixed on the first run and is never adjusted afterwards.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
        return {
            name: value
            for name, value in defaults.items()
            if spark.conf.get(name, None) is None
        }

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        batch = Batch(
            batch_df,
            batch_id,
            batch_id == self._next_number,
            self._meter and self._watermark_before(batch_id),
        )
        self._next_number = None
        report = {"batch": batch_id}
        # Stateful streams disable adaptive query execution. Re-enable it, since the steps are ordinary batch queries.
        with overridden(batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}):
            with cached(batch_df) if self._cache else nullcontext():
                for step in self._steps:
                    report.update(step(batch))
        self._reports.write(f"{batch_id}.json", json.dumps(report).encode())
        self._next_number = batch_id + 1
        _log.info("%s", report)

    def _report(self, batch_id: int) -> dict[str, int | None]:
        return json.loads(self._reports.read(f"{batch_id}.json") or "{}")

    def _record(self, metrics: BatchMetrics) -> None:
        self._reports.write(
            f"{metrics.batch}.json",
            json.dumps(self._report(metrics.batch) | asdict(metrics)).encode(),
        )
        for callback in self._watchers:
            callback(metrics)

    def _watermark_before(self, batch_id: int) -> int | None:
        """Return the previous batch's watermark, or an earlier one if a crash after commit lost its metrics."""
        self._meter.settle()
        previous_reports = map(self._report, reversed(range(batch_id)))
        return next(
            (
                report["watermark"]
                for report in previous_reports
                if "watermark" in report
            ),
            None,
        )


def with_shifted_watermark(df: DataFrame, time_column: str, lateness: str) -> DataFrame:
    """Shift the time column forward by ``WATERMARK_SHIFT`` and watermark it. Callers must shift results back."""
    return df.withColumn(
        time_column, shift_timestamp(time_column, WATERMARK_SHIFT)
    ).withWatermark(time_column, lateness)


def union_with_deadlines(
    results: DataFrame, inputs: DataFrame, deadline: Column
) -> DataFrame:
    """Union the results with each input row's deadline (the watermark that makes it late), for :func:`count_late`."""
    return results.unionByName(
        inputs.select(deadline.alias("deadline")), allowMissingColumns=True
    )


def count_late(batch: Batch) -> dict[str, int]:
    """Count the input rows that Spark dropped as late. Use as a step in a ``measured`` job.

    Spark's own metric counts rows reaching the stateful operator, so it can count many pre-aggregated trades as
    one row, or the same input row twice.
    """
    is_late = F.unix_micros("deadline") <= batch.late_until
    return {
        "late": 0 if batch.late_until is None else batch.rows.filter(is_late).count()
    }


class BatchStateTable:
    """State carried from one batch to the next, stored alongside the stream's checkpoint.

    Batches alternate between two directories, so a replayed batch can still read its original input state.
    """

    def __init__(self, spark: SparkSession, progress: str, table: Table):
        self._spark = spark
        self._table = table
        self._paths = [
            f"{progress}/{table.name}_{parity}" for parity in ("even", "odd")
        ]

    def before(self, batch: Batch) -> DataFrame:
        return (
            self._read(batch.number - 1)
            if batch.number
            else self._table.empty(self._spark)
        )

    def save(self, batch: Batch, df: DataFrame) -> DataFrame:
        self._table.conform(df).write.mode("overwrite").parquet(
            self._paths[batch.number % 2]
        )
        return self._read(batch.number)

    def _read(self, batch_id: int) -> DataFrame:
        reader = self._spark.read.schema(self._table.schema).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(self._paths[batch_id % 2])


def resolve_checkpoint_dir(
    spark: SparkSession, root: str, *, fresh: bool = False
) -> str:
    """Return the directory under ``root`` that holds a stream's current checkpoint, creating it if needed.

    With ``fresh=True``, create a new, empty directory. Earlier checkpoints are left in place but no longer read.
    """
    prefix = "run-"
    latest = max(
        (
            int(name.removeprefix(prefix))
            for name in HadoopDirectory(spark, root).names(prefix)
        ),
        default=0,
    )
    return (
        (
            HadoopDirectory(spark, root)
            / f"{prefix}{latest + 1 if fresh or not latest else latest}"
        )
        .create()
        .path
    )
