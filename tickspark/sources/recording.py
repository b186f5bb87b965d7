"""Read recordings: directories with one ``<table>.parquet`` per captured table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickspark.sources.file_store import FileStore
from tickspark.sources.folders import HadoopDirectory
from tickspark.sources.tables import (
    ANOMALIES,
    ANOMALY_LOG,
    CANDLES,
    RAW_TICKS,
    STORED_CANDLES,
    Table,
)

# Pairs of (recorded table, equivalent store table).
RECORDED_TO_STORED_TABLES = (
    (RAW_TICKS, RAW_TICKS),
    (STORED_CANDLES, CANDLES),
    (ANOMALY_LOG, ANOMALIES),
)


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a recorded table by name with its declared schema. ``data_dir`` may also be a Parquet store's root."""
    path = f"{data_dir}/{table.name}.parquet"
    for recorded_table, stored_table in RECORDED_TO_STORED_TABLES:
        if table == recorded_table and not HadoopDirectory(spark, path).exists():
            return table.conform(FileStore(spark, data_dir).read(stored_table))
    return spark.read.schema(table.schema).parquet(path)
