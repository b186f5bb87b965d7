"""SparkSession setup and the shared scratch space that jobs use to truncate lineage."""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tickspark.sources.folders import HadoopDirectory

T = TypeVar("T")

_RUN_FOLDER = f"tickspark/run-{uuid.uuid4().hex}"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A single micro-batch overflows the default codegen cache, evicting code that the next batch needs.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site for every column makes plan construction several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Unlike the default INT96, this encoding has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings. The library also works without them."""
    builder = SparkSession.builder.appName("tickspark").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def create_isolated_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same settings and catalog but separate temporary views and cached file listings."""
    new_session = spark.newSession()
    for name, value in spark.conf.getAll.items() - new_session.conf.getAll.items():
        if new_session.conf.isModifiable(name):
            new_session.conf.set(name, value)
    return new_session


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@functools.cache
def _local_scratch_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="tickspark-", ignore_cleanup_errors=True)


def shared_folder(spark: SparkSession) -> str:
    """Return the folder that every executor can reach: ``spark.checkpoint.dir``.

    Only a session on one machine may leave it unset. It then gets a temporary folder that lasts
    as long as the process.
    """
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return Path(_local_scratch_dir().name).as_uri()


def unique_name(prefix: str) -> str:
    """Generate a unique name for a directory or a :func:`materialize` slot."""
    return f"{prefix}-{uuid.uuid4().hex}"


def _run_scoped_path(spark: SparkSession, name: str) -> str:
    return f"{shared_folder(spark)}/{_RUN_FOLDER}/{name}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return an unused path under this process's scratch directory."""
    return _run_scoped_path(spark, unique_name(prefix))


def cleanup_scratch(spark: SparkSession) -> None:
    """Delete only this process's scratch directory. Results stored there can no longer be read."""
    HadoopDirectory(spark, _run_scoped_path(spark, "")).remove()


def materialize(rows: DataFrame, slot: str | None = None) -> DataFrame:
    """Write a DataFrame to this process's scratch directory and read it back.

    The result has no upstream lineage, survives executor loss and gives the planner accurate size statistics.
    Long-running jobs should pass a ``slot``, which is overwritten on each call so that tables don't accumulate.
    """
    spark = rows.sparkSession
    path = _run_scoped_path(spark, slot or unique_name("table"))
    rows.write.mode("overwrite").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, slot: str | None = None, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Call :func:`materialize` and also return the aggregate metrics observed during the write."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(expr.alias(name) for name, expr in metrics.items())
    )
    return materialize(observed_df, slot), observation.get


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within a ``with`` block and unpersist it on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently. Return their results in order, or raise the first error."""
    with ThreadPoolExecutor(len(actions)) as pool:
        return list(
            pool.map(inheritable_thread_target(spark)(lambda action: action()), actions)
        )
