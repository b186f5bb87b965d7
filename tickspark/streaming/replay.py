"""Replay a stored table as a stream to test a job, simulate a restart or rebuild its output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickspark.functions.clock import DAY, bucket_number
from tickspark.session import new_scratch_path
from tickspark.sources.folders import HadoopDirectory
from tickspark.sources.tables import Table
from tickspark.sources.topics import read_parquet_stream
from tickspark.streaming.runner import StreamJob

# A task reads whole row groups, so small datasets are split into enough files to use all cores.
FILES_PER_CORE = 4
MIN_ROWS_PER_FILE = 25_000
MAX_ROWS_PER_FILE = 5_000_000

_DELIVERY_PREFIX = "delivery="


class TableReplay:
    """Splits a table into numbered partitions (deliveries) and moves them one by one into a stream's source directory.

    A delivery may span multiple files, depending on its size, and a job reads it as a single micro-batch.
    """

    def __init__(self, rows: DataFrame, table: Table, delivery_id: Column):
        self._spark = rows.sparkSession
        self._table = table
        self._staged = HadoopDirectory(
            self._spark, new_scratch_path(self._spark, "replay")
        )
        staging_df = rows.select(
            *table.columns, delivery_id.cast("bigint").alias("delivery")
        )
        target_rows_per_file = rows.count() // (
            FILES_PER_CORE * self._spark.sparkContext.defaultParallelism
        )
        rows_per_file = min(
            max(target_rows_per_file, MIN_ROWS_PER_FILE), MAX_ROWS_PER_FILE
        )
        staging_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
            "delivery"
        ).parquet(self._staged.path)
        self.waiting = sorted(
            int(name.removeprefix(_DELIVERY_PREFIX))
            for name in self._staged.names(_DELIVERY_PREFIX)
        )
        self.follow_anew()

    @classmethod
    def by_day(cls, rows: DataFrame, table: Table) -> TableReplay:
        """Create a replay with one delivery per UTC day of the table's time column."""
        return cls(rows, table, bucket_number(table.time_column, DAY))

    @classmethod
    def in_order(
        cls, rows: DataFrame, table: Table, sort_key: Column, deliveries: int = 2
    ) -> TableReplay:
        """Create a replay whose deliveries cover equal-width ranges of an integer sort key, in ascending order."""
        min_key, max_key = (
            bound or 0 for bound in rows.agg(F.min(sort_key), F.max(sort_key)).first()
        )
        boundaries = (
            min_key + (max_key - min_key) * i // deliveries
            for i in range(1, deliveries)
        )
        return cls(
            rows,
            table,
            sum(
                ((sort_key > boundary).cast("int") for boundary in boundaries), F.lit(0)
            ),
        )

    def follow_anew(self) -> None:
        """Reset ``stream`` to read only future deliveries, like a consumer starting at a topic's latest offsets."""
        self._landing = HadoopDirectory(
            self._spark, new_scratch_path(self._spark, "landing")
        )
        self.stream = read_parquet_stream(self._spark, self._landing.path, self._table)

    def deliver_next(self) -> None:
        """Move the next pending delivery into the stream's source directory."""
        delivery_id = self.waiting.pop(0)
        (self._staged / f"{_DELIVERY_PREFIX}{delivery_id}").move_to(
            self._landing / str(delivery_id)
        )

    def play(
        self, job: StreamJob, deliveries: int | None = None
    ) -> list[StreamingQuery]:
        """Run the job once per delivery in ``waiting[:deliveries]``, resuming from its checkpoint each time."""
        queries = []
        for _ in self.waiting[:deliveries]:
            self.deliver_next()
            queries.append(job.catch_up())
        return queries
