"""Materialize intermediate tables in the shared scratch directory to truncate lineage and survive executor loss.

Aggregates are also materialized before being joined back to their source rows. Spark can split a skewed join key
across tasks only if both sides come directly from a shuffle, and it broadcasts a side only if its size is known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickspark.session import new_scratch_path, overridden, unique_name
from tickspark.sources.folders import HadoopDirectory

# Upstream shuffle files are never read again once a table is written, so they can be deleted immediately.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def _materialize_parquet(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    with overridden(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def saved(df: DataFrame) -> DataFrame:
    """Materialize a table that backs a result. It is retained until :func:`tickspark.session.cleanup_scratch`."""
    return _materialize_parquet(df, new_scratch_path(df.sparkSession, "corpus"))


class Workspace:
    """Context manager for temporary tables that are read only inside its ``with`` block and deleted on exit."""

    def __init__(self, spark: SparkSession):
        self._folder = HadoopDirectory(spark, new_scratch_path(spark, "work"))

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_: object) -> None:
        self._folder.remove()

    def table(self, df: DataFrame) -> DataFrame:
        return _materialize_parquet(df, f"{self._folder.path}/{unique_name('table')}")
