"""Reporting layer: two derived models, published by name, and their not-null tests.

In a catalog store, a model is a persistent view that reflects its source table without a rebuild. In other stores,
it is a materialized table that is current as of its last build.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickspark.functions.amounts import TOTAL_TYPE
from tickspark.functions.clock import DAY, HOUR
from tickspark.operators.anomaly_reports import daily_summary
from tickspark.operators.candles import hourly_candles
from tickspark.operators.quality import null_counts
from tickspark.session import run_concurrently, materialize
from tickspark.sources.catalog_store import CatalogStore
from tickspark.sources.store import PARTITION, Store
from tickspark.sources.tables import (
    ANOMALIES,
    ANOMALY_SUMMARY,
    CANDLES,
    HOURLY_CANDLES,
    Table,
)

# These views are independent of the session time zone. They also group by the day partition to allow partition pruning.
HOURLY_CANDLES_VIEW = f"""
SELECT symbol, hour_start,
    min_by(open_price, window_start) AS open_price,
    max(high_price) AS high_price,
    min(low_price) AS low_price,
    max_by(close_price, window_start) AS close_price,
    CAST(sum(volume) AS {TOTAL_TYPE}) AS volume,
    {PARTITION}
FROM (
    SELECT *, timestamp_micros(unix_micros(window_start) - pmod(unix_micros(window_start), {HOUR})) AS hour_start
    FROM source
)
GROUP BY {PARTITION}, symbol, hour_start
"""
ANOMALY_SUMMARY_VIEW = f"""
SELECT symbol, anomaly_type, timestamp_micros(unix_date({PARTITION}) * {DAY}) AS day,
    count(*) AS anomaly_count,
    double(sum(z_score)) / nullif(count(z_score), 0) AS avg_z_score,
    max(abs(z_score)) AS max_z_score,
    {PARTITION}
FROM source
GROUP BY {PARTITION}, symbol, anomaly_type
"""


@dataclass(frozen=True)
class Model:
    """A derived table, its source table, and its transformation as both a function and SQL over ``source``."""

    table: Table
    source: Table
    derive: Callable[[DataFrame], DataFrame]
    view: str
    not_null: tuple[str, ...]


HOURLY_MODEL = Model(
    HOURLY_CANDLES,
    CANDLES,
    hourly_candles,
    HOURLY_CANDLES_VIEW,
    ("symbol", "hour_start"),
)
SUMMARY_MODEL = Model(
    ANOMALY_SUMMARY, ANOMALIES, daily_summary, ANOMALY_SUMMARY_VIEW, ("symbol", "day")
)
MODELS = {model.table.name: model for model in (HOURLY_MODEL, SUMMARY_MODEL)}


class ModelTestFailure(RuntimeError):
    """Raised when a published model fails a not-null test."""


def publish(
    store: Store, model: Table, df: DataFrame, days: Sequence[str] | None = None
) -> DataFrame:
    """Overwrite a model's table or the given day partitions. Register its temp view even if the write fails."""
    store.create(model)
    try:
        store.replace(model, df, days)
    finally:
        published_df = store.read(model)
        published_df.createOrReplaceTempView(model.name)
    return published_df


def build_hourly_model(store: Store, candles: DataFrame) -> DataFrame:
    """Publish ``ohlcv_1h`` as a table."""
    return publish(store, HOURLY_CANDLES, hourly_candles(candles))


def build_summary_model(store: Store, anomalies: DataFrame) -> DataFrame:
    """Publish ``anomaly_summary`` as a table."""
    return publish(store, ANOMALY_SUMMARY, daily_summary(anomalies))


def build_models(store: Store, candles: DataFrame, anomalies: DataFrame) -> None:
    """Publish both models as tables."""
    run_concurrently(
        store.spark,
        lambda: build_hourly_model(store, candles),
        lambda: build_summary_model(store, anomalies),
    )


def publish_model(store: Store, model: Model) -> DataFrame:
    """Publish a model from its stored source table: as a persistent view in a catalog store, otherwise as a table."""
    if not isinstance(store, CatalogStore):
        return publish(store, model.table, model.derive(store.read(model.source)))
    store.declare(model.source)
    store.publish_view(
        model.table, f"WITH source AS ({store.select_text(model.source)}){model.view}"
    )
    return store.read(model.table)


def refresh_model(store: Store, model: Model, days: Sequence[str]) -> DataFrame:
    """Like :func:`publish_model`, but for a table, rebuild only the given UTC days and any missing partitions."""
    if isinstance(store, CatalogStore):
        return publish_model(store, model)
    store.create(model.table)
    up_to_date_days = set(store.days(model.table)) - set(days)
    days_to_refresh = [
        day for day in store.days(model.source) if day not in up_to_date_days
    ]
    return publish(
        store,
        model.table,
        model.derive(store.read(model.source, days_to_refresh)),
        days_to_refresh,
    )


def publish_models(store: Store) -> None:
    """Publish both models from their stored source tables, replacing any existing versions."""
    run_concurrently(
        store.spark,
        *(partial(publish_model, store, model) for model in MODELS.values()),
    )


def register_models(store: Store, database: str) -> None:
    """Copy the models from a non-catalog store into a catalog database. A failed copy leaves existing rows intact."""
    catalog = CatalogStore(store.spark, database)
    for model in MODELS.values():
        catalog.replace(model.table, store.read(model.table))


def read_model(
    spark: SparkSession,
    database: str,
    model_name: str,
    days: Sequence[str] | None = None,
) -> DataFrame:
    """Read a model's current data from the catalog, optionally filtered to the given UTC days.

    Spark caches file listings per session, so the model and its source table are refreshed first.
    """
    model = MODELS[model_name]
    for table in (model.source, model.table):
        if spark.catalog.tableExists(f"`{database}`.`{table.name}`"):
            spark.catalog.refreshTable(f"`{database}`.`{table.name}`")
    df = spark.table(f"`{database}`.`{model_name}`")
    if days is not None:
        df = df.filter(F.col(PARTITION).cast("string").isin(*days))
    return model.table.conform(df)


def check_models(store: Store) -> DataFrame:
    """Run every not-null test on the published models. A failure does not stop the remaining tests."""
    hourly_results, summary_results = (
        null_counts(store.read(model.table), model.not_null).select(
            F.lit(name).alias("model"),
            "column_name",
            "row_count",
            F.col("null_count").alias("failures"),
        )
        for name, model in MODELS.items()
    )
    return materialize(
        hourly_results.unionByName(summary_results).withColumn(
            "passed", F.col("failures") == 0
        )
    )


def require_checks_passed(results: DataFrame) -> None:
    """Raise :class:`ModelTestFailure` listing the failed tests if :func:`check_models` reported any."""
    failures = [
        f"{row.model}.{row.column_name} ({row.failures} null)"
        for row in results.filter("not passed").collect()
    ]
    if failures:
        raise ModelTestFailure(f"Failed not-null tests: {', '.join(sorted(failures))}.")
