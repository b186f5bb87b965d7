"""Build the reporting layer from a recording."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tickspark.jobs import models
from tickspark.jobs.backfill import REVISED_CANDLES, merge_revisions
from tickspark.jobs.chain import run_incremental_pipeline
from tickspark.operators.anomaly_reports import daily_overview
from tickspark.session import run_concurrently, create_isolated_session
from tickspark.sources.recording import read_table
from tickspark.sources.sinks import open_job_catalog, open_job_store
from tickspark.sources.tables import (
    ANOMALIES,
    ANOMALY_LOG,
    CANDLE_UPDATES,
    CANDLES,
    FEED_FRAMES,
    STORED_CANDLES,
    TRADING_PAIRS,
)

_log = logging.getLogger(__name__)


def build_hourly_candles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate one-minute candles into hourly candles and publish them as ``ohlcv_1h``."""
    return models.build_hourly_model(
        open_job_store(spark, out_dir), read_table(spark, data_dir, STORED_CANDLES)
    )


def build_anomaly_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate anomaly counts and severity by symbol, type and day, and publish ``anomaly_summary``."""
    return models.build_summary_model(
        open_job_store(spark, out_dir), read_table(spark, data_dir, ANOMALY_LOG)
    )


def build_and_test_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Publish both models and return their test results. Failures are logged, or raised if ``strict`` is set."""
    store = open_job_store(spark, out_dir)
    models.build_models(
        store,
        read_table(spark, data_dir, STORED_CANDLES),
        read_table(spark, data_dir, ANOMALY_LOG),
    )
    results = models.check_models(store)
    try:
        models.require_checks_passed(results)
    except models.ModelTestFailure as exc:
        if strict:
            raise
        _log.warning("%s", exc)
    return results


def publish_lasting_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish both models as persistent views, update their base tables, and query the views for a daily overview.

    Publishing and writes run in an isolated session. The caller's session only looks up the views by name.
    """
    writer_session = create_isolated_session(spark)
    store = open_job_catalog(writer_session, out_dir)
    store.create(REVISED_CANDLES)
    store.append(CANDLES, read_table(writer_session, data_dir, STORED_CANDLES))
    models.publish_models(store)
    run_concurrently(
        writer_session,
        lambda: store.append(
            ANOMALIES, read_table(writer_session, data_dir, ANOMALY_LOG)
        ),
        lambda: merge_revisions(
            store, read_table(writer_session, data_dir, CANDLE_UPDATES)
        ),
    )
    return daily_overview(
        *(models.read_model(spark, store.database, name) for name in models.MODELS)
    )


def frames_to_hourly_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline on recorded feed frames and return hourly candles with their anomaly counts."""
    frames, pairs = (
        read_table(spark, data_dir, table) for table in (FEED_FRAMES, TRADING_PAIRS)
    )
    return run_incremental_pipeline(open_job_store(spark, out_dir), frames, pairs)
