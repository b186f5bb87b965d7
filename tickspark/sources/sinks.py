"""Factory functions for opening stores."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from tickspark.session import new_scratch_path
from tickspark.sources.catalog_store import CatalogStore
from tickspark.sources.file_store import FORMAT_OPTIONS, FileStore
from tickspark.sources.jdbc_store import JdbcStore
from tickspark.sources.store import Store

SINK_NAMES = (*FORMAT_OPTIONS, "catalog", "jdbc")


def open_store(
    spark: SparkSession,
    sink: str,
    location: str,
    column_names: Mapping[str, str] | None = None,
    **jdbc_options,
) -> Store:
    """Open a store of type ``sink`` at a directory, catalog database or JDBC URL. Raise if the type is unknown."""
    if sink not in SINK_NAMES:
        raise ValueError(
            f"Unknown sink {sink!r}; choose one of {', '.join(SINK_NAMES)}."
        )
    if sink == "jdbc":
        return JdbcStore(spark, location, column_names=column_names, **jdbc_options)
    return (
        CatalogStore(spark, location, column_names)
        if sink == "catalog"
        else FileStore(spark, location, sink)
    )


def open_job_store(spark: SparkSession, out_dir: str | None) -> FileStore:
    """Open a job's Parquet store at ``out_dir``, defaulting to a new path in the shared scratch directory."""
    return FileStore(spark, out_dir or new_scratch_path(spark, "store"))


def open_job_catalog(
    spark: SparkSession,
    out_dir: str | None,
    column_names: Mapping[str, str] | None = None,
) -> CatalogStore:
    """Like :func:`open_job_store`, for a job whose tables must be registered in the Spark catalog."""
    return CatalogStore(
        spark, out_dir or new_scratch_path(spark, "store"), column_names
    )
