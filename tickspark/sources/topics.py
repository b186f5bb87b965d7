"""The trade topic, backed by either Kafka or a directory of Parquet files.

Both implementations read and write rows with the ``TRADE_MESSAGES`` schema.
"""

from __future__ import annotations

import copy
from abc import ABC, abstractmethod
from urllib.parse import urlsplit

import pyspark
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickspark.sources.file_store import FileStore
from tickspark.sources.folders import HadoopDirectory
from tickspark.sources.tables import TRADE_MESSAGES, Table

KAFKA_PACKAGE = f"org.apache.spark:spark-sql-kafka-0-10_2.13:{pyspark.__version__}"


def read_parquet_stream(
    spark: SparkSession, path: str, table: Table, **read_options: str
) -> DataFrame:
    """Stream Parquet files recursively from a directory, regardless of file age."""
    HadoopDirectory(spark, path).create()
    reader = spark.readStream.schema(table.schema).options(
        recursiveFileLookup="true", maxFileAge="36500d"
    )
    return reader.options(**read_options).parquet(path)


class Topic(ABC):
    @abstractmethod
    def follow(self) -> DataFrame:
        """Return the topic's messages as a streaming DataFrame."""

    @abstractmethod
    def publish(self, messages: DataFrame, *, known_new: bool = False) -> None:
        """Publish messages. With ``known_new``, the caller guarantees that no earlier attempt published any of them."""


class KafkaTopic(Topic):
    """A Kafka topic. Requires the ``spark-sql-kafka-0-10`` package.

    A new stream starts at the latest offsets and does not fail on expired offsets. Messages have no
    key, so a hot symbol is spread across all partitions; candle aggregation orders trades by event time.
    Publishing has at-least-once semantics.
    """

    def __init__(
        self, spark: SparkSession, brokers: str, name: str, **read_options: str
    ):
        self._spark = spark
        self._chosen = read_options
        self.write_options = {"kafka.bootstrap.servers": brokers, "topic": name}
        self.read_options = {
            "kafka.bootstrap.servers": brokers,
            "subscribe": name,
            "startingOffsets": "latest",
            "failOnDataLoss": "false",
            **read_options,
        }

    def from_start(self, limit: int | None = None) -> KafkaTopic:
        """Return a copy that reads from the earliest offsets, at most ``limit`` messages per micro-batch.

        Other explicitly set read options, including ``startingOffsets``, still apply.
        """
        topic = copy.copy(self)
        rate_limit = {"maxOffsetsPerTrigger": str(limit)} if limit else {}
        topic.read_options = {
            **self.read_options,
            "startingOffsets": "earliest",
            **self._chosen,
            **rate_limit,
        }
        return topic

    @staticmethod
    def as_messages(records: DataFrame) -> DataFrame:
        """Convert Kafka records to the ``TRADE_MESSAGES`` schema."""
        renamed_df = records.select("partition", "offset", "timestamp", "value").toDF(
            *TRADE_MESSAGES.columns
        )
        return TRADE_MESSAGES.conform(renamed_df)

    def follow(self) -> DataFrame:
        return self.as_messages(
            self._spark.readStream.format("kafka").options(**self.read_options).load()
        )

    def publish(self, messages: DataFrame, *, known_new: bool = False) -> None:
        messages.select(F.col("payload").alias("value")).write.format("kafka").options(
            **self.write_options
        ).save()


class FolderTopic(Topic):
    """A topic backed by Parquet files. Messages keep their publisher-assigned offsets, and publishing is idempotent."""

    def __init__(self, spark: SparkSession, path: str, **read_options: str):
        self._read_options = read_options
        root, _, name = path.rstrip("/").rpartition("/")
        self._store = FileStore(spark, root or ".")
        self._table = TRADE_MESSAGES.named(name).keyed(
            *TRADE_MESSAGES.key, "appended_at"
        )
        self._store.create(self._table)

    def read(self) -> DataFrame:
        """Read all messages published so far."""
        return self._store.read(self._table)

    def follow(self) -> DataFrame:
        return read_parquet_stream(
            self._store.spark,
            self._store.path(self._table),
            self._table,
            **self._read_options,
        )

    def publish(self, messages: DataFrame, *, known_new: bool = False) -> None:
        self._store.append(self._table, messages, known_new=known_new)


def open_topic(spark: SparkSession, address: str, **read_options: str) -> Topic:
    """Open ``kafka://host:port[,host:port]/name`` as a Kafka topic; treat any other address as a directory."""
    parts = urlsplit(address)
    if parts.scheme == "kafka":
        return KafkaTopic(spark, parts.netloc, parts.path.strip("/"), **read_options)
    return FolderTopic(spark, address, **read_options)
