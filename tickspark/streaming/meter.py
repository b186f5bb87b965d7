"""Per-batch metrics from Spark's query progress: watermark, state size and duration."""

from __future__ import annotations

import threading
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryProgress,
)

from tickspark.functions.clock import MIN_EPOCH_MILLIS, MILLISECOND, WEEK
from tickspark.session import unique_name

# Spark's watermark starts at 1970 and would drop earlier rows, so event times are shifted past it by whole weeks.
WATERMARK_SHIFT = (1 - MIN_EPOCH_MILLIS * MILLISECOND // WEEK) * WEEK


@dataclass(frozen=True)
class BatchMetrics:
    """Metrics for a committed batch. ``watermark`` is in epoch microseconds and is derived from earlier batches."""

    batch: int
    watermark: int | None
    state_rows: int
    state_bytes: int
    duration_ms: int

    @classmethod
    def of(cls, progress: StreamingQueryProgress) -> BatchMetrics:
        shifted_watermark = int(
            np.datetime64(
                progress.eventTime.get("watermark", "1970").strip("+Z"), "us"
            ).astype("int64")
        )
        return cls(
            progress.batchId,
            shifted_watermark - WATERMARK_SHIFT if shifted_watermark else None,
            sum(state.numRowsTotal for state in progress.stateOperators),
            sum(state.memoryUsedBytes for state in progress.stateOperators),
            progress.batchDuration,
        )


class BatchMetricsListener(StreamingQueryListener):
    """Passes each batch's metrics to a callback once, for a single query run. The query must use this ``name``.

    Spark notifies listeners asynchronously and ignores their exceptions. The job therefore also calls :meth:`settle`
    before each batch and on shutdown, which flushes pending metrics and lets callback errors fail the job.
    """

    def __init__(self, spark: SparkSession, callback: Callable[[BatchMetrics], None]):
        self.name = unique_name("stream")
        self.query: StreamingQuery | None = None
        self._streams = spark.streams
        self._recipient = callback
        self._lock = threading.Lock()
        self._run_id = None
        self._last_batch = -1
        self._streams.addListener(self)

    def settle(self) -> None:
        if self.query and (progress := self.query.lastProgress):
            self._take(progress)

    def close(self) -> None:
        self._streams.removeListener(self)
        self.settle()

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        if event.name == self.name:
            self._run_id = event.runId

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        if event.progress.name == self.name:
            self._take(event.progress)

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if event.runId == self._run_id:
            self._streams.removeListener(self)

    def _take(self, progress: StreamingQueryProgress) -> None:
        with self._lock:
            # Skip progress updates from an idle query, which carry the ID of the next batch.
            if (
                "addBatch" in progress.durationMs
                and progress.batchId > self._last_batch
            ):
                self._recipient(BatchMetrics.of(progress))
                self._last_batch = progress.batchId
