"""Rate-limited processing of a topic's backlog.

Without a limit, a stream restarting after long downtime reads the whole backlog in one batch, which may exhaust
resources, emits no candles until it finishes, and must be fully reprocessed if it fails.
"""

from __future__ import annotations

from time import sleep

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickspark.functions.amounts import TOTAL_TYPE
from tickspark.functions.clock import floor_div
from tickspark.operators.lookup import LookupTable
from tickspark.operators.serials import add_row_numbers
from tickspark.session import unique_name
from tickspark.sources.folders import HadoopDirectory
from tickspark.sources.store import Store
from tickspark.sources.tables import (
    CANDLE_KEY,
    CANDLES,
    TOPIC_POSITION_COLUMNS,
    TRADE_MESSAGES,
    Table,
)
from tickspark.sources.topics import KafkaTopic, Topic, read_parquet_stream
from tickspark.streaming.candles import CandleJobHook, extract_candles, extract_messages
from tickspark.streaming.runner import Batch, StreamJob

CONSUMED_OFFSETS = Table(
    "consumed_offsets",
    {
        "progress": "string",
        **dict.fromkeys(
            ("batch", "topic_partition", "first_offset", "last_offset"), "bigint"
        ),
        **dict.fromkeys(("message_count", "rejected", "table_rows"), "bigint"),
        "table_volume": TOTAL_TYPE,
        "last_appended_at": "timestamp",
    },
    key=("progress", "batch", "topic_partition", "last_appended_at"),
    time_column="last_appended_at",
)

_CHUNK_COLUMN = "portion"


class RateLimitConflictError(ValueError):
    """A folder topic was checkpointed with a batch limit and is being resumed without one, or vice versa."""


class TopicFeed:
    """Exposes a topic's messages as a ``stream`` and runs the jobs that consume it."""

    def __init__(self, stream: DataFrame):
        self.stream = stream

    def work_off(self, job: StreamJob) -> None:
        job.catch_up()

    def follow(
        self, job: StreamJob, trigger_interval: str, *other_jobs: StreamJob
    ) -> None:
        """Run the jobs concurrently at a trigger interval such as "20 seconds" until any of them terminates."""
        for stream_job in (job, *other_jobs):
            stream_job.start(processingTime=trigger_interval)
        self.stream.sparkSession.streams.awaitAnyTermination()


def open_feed(
    topic: Topic, progress: str, limit: int | None = None, *, from_start: bool = False
) -> TopicFeed:
    """Open a streaming feed for a topic, optionally capped at ``limit`` messages per batch.

    The Kafka source enforces the limit natively. With a limit or ``from_start``, a new checkpoint starts from
    Kafka's earliest offsets.
    """
    if limit is not None and limit < 1:
        raise ValueError(f"A batch must hold at least one message, not {limit}.")
    if isinstance(topic, KafkaTopic):
        return TopicFeed(
            (topic.from_start(limit) if limit or from_start else topic).follow()
        )
    stream = topic.follow()
    progress_dir = HadoopDirectory(stream.sparkSession, progress)
    if (progress_dir / "checkpoint").exists() and (
        progress_dir / "backlog"
    ).exists() != bool(limit):
        raise RateLimitConflictError(
            f"{progress} was started {'without' if limit else 'with'} a batch limit; keep to that."
        )
    return (
        RateLimitedFolderFeed(stream, progress_dir / "backlog", limit)
        if limit
        else TopicFeed(stream)
    )


def assign_chunks(
    messages: DataFrame, limit: int, slot: str | None = None
) -> DataFrame:
    """Add a zero-based chunk index, ``portion``. Every chunk but the last has exactly ``limit`` messages.

    Messages are ranked by relative position in their partition's offset range. This preserves per-partition order
    and advances all partitions proportionally regardless of skew, so no partition's trades lag and become late data.
    """
    offset = F.col("topic_offset").cast("double")
    offset_ranges = messages.groupBy("topic_partition").agg(
        F.min(offset).alias("low"), F.max(offset).alias("high")
    )
    with_ranges = LookupTable(offset_ranges, slot and f"{slot}/spans").joined_to(
        messages, ["topic_partition"]
    )
    relative_offset = (offset - F.col("low")) / (F.col("high") - F.col("low") + 1)
    ranked = add_row_numbers(
        with_ranges.sort(relative_offset, *TOPIC_POSITION_COLUMNS),
        "place",
        slot=slot and f"{slot}/ranked",
    ).rows
    return ranked.select(
        *messages.columns, floor_div(F.col("place") - 1, limit).alias(_CHUNK_COLUMN)
    )


class RateLimitedFolderFeed(TopicFeed):
    """A folder feed that limits messages per batch, since Spark's file source can only limit whole files.

    A separate ingestion stream reads each new topic file once and splits the messages into chunks, staged in the
    job's progress directory. Each chunk is released to the job by a single rename after the previous one commits.
    No matter when the process stops, every message is therefore either not yet ingested, staged, or released.
    """

    def __init__(
        self, source_stream: DataFrame, backlog_dir: HadoopDirectory, limit: int
    ):
        self._waiting = backlog_dir / "waiting"
        self._released = backlog_dir / "released"
        self._limit = limit
        self._slot = unique_name("backlog")
        self._intake = StreamJob(
            source_stream, (backlog_dir / "intake").path, self._cut, cache=False
        )
        self._own_cuts: set[int] = set()
        super().__init__(
            read_parquet_stream(
                source_stream.sparkSession, self._released.path, TRADE_MESSAGES
            )
        )

    def work_off(self, job: StreamJob, max_batches: int | None = None) -> None:
        """Run the job on all available messages, or on at most ``max_batches`` more chunks, then stop it."""
        self._intake.catch_up()
        chunks = self.waiting()[:max_batches]
        with job.running() as query:
            query.processAllAvailable()
            for batch_id, chunk_id in chunks:
                (self._waiting / f"{batch_id}/{_CHUNK_COLUMN}={chunk_id}").move_to(
                    self._released / f"{batch_id}-{chunk_id}"
                )
                query.processAllAvailable()
        for batch_id, chunk_id in chunks:
            if batch_id in self._own_cuts:
                (self._released / f"{batch_id}-{chunk_id}").remove()
        for batch_id in self._own_cuts - {batch_id for batch_id, _ in self.waiting()}:
            (self._waiting / str(batch_id)).remove()
            self._own_cuts.remove(batch_id)

    def follow(
        self, job: StreamJob, trigger_interval: str, *other_jobs: StreamJob
    ) -> None:
        interval_expr = (
            F.unix_millis(
                F.timestamp_millis(F.lit(0)) + F.lit(trigger_interval).cast("interval")
            )
            / 1000
        )
        interval_seconds = (
            self.stream.sparkSession.range(1).select(interval_expr).first()[0]
        )
        queries = [
            other_job.start(processingTime=trigger_interval) for other_job in other_jobs
        ]
        while all(query.isActive for query in queries):
            self.work_off(job)
            sleep(interval_seconds)
        next(query for query in queries if not query.isActive).awaitTermination()

    def waiting(self) -> list[tuple[int, int]]:
        """Return the unreleased chunks as sorted (ingestion batch id, chunk id) pairs."""
        prefix = f"{_CHUNK_COLUMN}="
        chunks_by_batch = {
            int(name): (self._waiting / name).names(prefix)
            for name in self._waiting.names("")
        }
        return sorted(
            (batch_id, int(name.removeprefix(prefix)))
            for batch_id, names in chunks_by_batch.items()
            for name in names
        )

    def _cut(self, batch: Batch) -> dict[str, int]:
        staging_dir = self._waiting / str(batch.number)
        chunks = assign_chunks(batch.rows, self._limit, self._slot)
        writer = chunks.write.option("partitionOverwriteMode", "static").mode(
            "overwrite"
        )
        writer.partitionBy(_CHUNK_COLUMN).parquet(staging_dir.path)
        self._own_cuts.add(batch.number)
        return {"portions": len(staging_dir.names(_CHUNK_COLUMN))}


class OffsetTracker(CandleJobHook):
    """Records each batch's offset range per partition and the candle table's totals after the batch.

    The full table is aggregated once per start. Totals are then updated incrementally by adding each batch's
    candles and subtracting the rows they replace.
    """

    def __init__(self, store: Store, progress: str):
        self._store = store
        self._progress = HadoopDirectory(store.spark, progress).uri
        self._totals: dict = {}
        store.create(CONSUMED_OFFSETS)

    def before_upsert(self, batch: Batch) -> dict[str, int]:
        def to_deltas(candles: DataFrame, sign: str = "+") -> DataFrame:
            return candles.selectExpr(
                f"{sign}1 AS table_rows", f"{sign}volume AS table_volume"
            )

        changed = extract_candles(batch)
        replaced = self._store.read_matching(CANDLES, changed).join(
            changed, list(CANDLE_KEY), "left_semi"
        )
        previous_totals = (
            self._store.spark.range(1, numPartitions=1)
            .withColumns(self._totals)
            .drop("id")
        )
        partial_totals = (
            previous_totals if batch.is_new else to_deltas(self._store.read(CANDLES))
        ).union(to_deltas(changed))
        sum_exprs = (
            F.coalesce(F.sum(name), F.lit(0)).alias(name)
            for name in partial_totals.columns
        )
        totals = partial_totals.union(to_deltas(replaced, "-")).agg(*sum_exprs).first()
        self._totals = {name: F.lit(value) for name, value in totals.asDict().items()}
        return {"table_rows": totals.table_rows}

    def after_upsert(self, batch: Batch) -> dict[str, int]:
        offset_ranges = (
            extract_messages(batch)
            .groupBy("topic_partition")
            .agg(
                F.min("topic_offset").alias("first_offset"),
                F.max("topic_offset").alias("last_offset"),
                F.count("*").alias("message_count"),
                F.count("reject_reason").alias("rejected"),
                F.max("appended_at").alias("last_appended_at"),
            )
        )
        entries = offset_ranges.withColumns(
            {
                "progress": F.lit(self._progress),
                "batch": F.lit(batch.number),
                **self._totals,
            }
        )
        return {
            "partitions": self._store.append(
                CONSUMED_OFFSETS, entries, known_new=batch.is_new
            )
        }


def consumed_offsets(store: Store, progress: str) -> DataFrame:
    """Return a stream's :class:`OffsetTracker` records. ``absent_offsets`` counts the offsets missing from a range."""
    entries = store.read(CONSUMED_OFFSETS).filter(
        F.col("progress") == HadoopDirectory(store.spark, progress).uri
    )
    offset_span = F.try_subtract("last_offset", "first_offset")
    return entries.drop("progress").withColumn(
        "absent_offsets", offset_span - (F.col("message_count") - 1)
    )
