"""Load data into a store and maintain its candle tables."""

from __future__ import annotations

import functools
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickspark.functions.amounts import AMOUNT_TYPE, TOTAL_TYPE
from tickspark.functions.clock import utc_day
from tickspark.jobs.backfill import (
    REVISED_CANDLES,
    backfill_candles,
    merge_revisions,
    refresh_hours,
)
from tickspark.jobs.loading import check_constraints
from tickspark.jobs.models import build_hourly_model
from tickspark.jobs.review import review_anomalies
from tickspark.jobs.serial_log import AutoIncrementLog
from tickspark.jobs.tick_log import expire_ticks
from tickspark.operators.candles import build_version_history
from tickspark.operators.quality import null_counts
from tickspark.plans.ingest import TOPIC_FOLDER
from tickspark.session import run_concurrently, new_scratch_path
from tickspark.sources.file_store import FORMAT_OPTIONS, FileStore
from tickspark.sources.recording import RECORDED_TO_STORED_TABLES, read_table
from tickspark.sources.sinks import open_job_catalog, open_job_store, open_store
from tickspark.sources.tables import (
    ANOMALIES,
    ANOMALY_LOG,
    CANDLE_KEY,
    CANDLE_UPDATES,
    CANDLES,
    PRICE_COLUMNS,
    RAW_TICKS,
    STORED_CANDLES,
    TRADE_MESSAGES,
    Table,
)
from tickspark.sources.topics import FolderTopic
from tickspark.streaming.ingest import build_tick_archive_job

# Legacy tables that predate the library: 32-bit IDs, short price column names and no audit columns.
SHORT_PRICE_NAMES = {name: name.removesuffix("_price") for name in PRICE_COLUMNS}
INSTALLED_TABLES = (
    RAW_TICKS.with_columns(id="int"),
    STORED_CANDLES.named(CANDLES.name),
    ANOMALIES.with_columns(id="int"),
)

CANDLE_HISTORY = Table(
    "candle_history",
    {
        "symbol": "string",
        "window_start": "timestamp",
        "version": "int",
        "valid_from_batch": "bigint",
        "valid_to_batch": "bigint",
        **dict.fromkeys(PRICE_COLUMNS, AMOUNT_TYPE),
        "volume": TOTAL_TYPE,
        "volume_added": TOTAL_TYPE,
    },
    key=(*CANDLE_KEY, "version"),
    time_column="window_start",
)


def _union_by_name(dfs: list[DataFrame]) -> DataFrame:
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )


def _now_micros(spark: SparkSession) -> int:
    return spark.sql("SELECT unix_micros(current_timestamp())").first()[0]


def create_store_with_candles(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> FileStore:
    """Open a job store and seed its candle table from the recording."""
    store = open_job_store(spark, out_dir)
    store.append(CANDLES, read_table(spark, data_dir, STORED_CANDLES))
    return store


def create_and_load_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Create the three store tables, load them twice to demonstrate idempotency, and profile their contents."""
    store = open_job_store(spark, out_dir)

    def load_twice(source: Table, target: Table) -> DataFrame:
        table = source.named(target.name)
        df = read_table(spark, data_dir, source)
        check_constraints(table, df)
        for _ in range(2):
            store.create(table)
            store.append(table, df)
        return null_counts(store.read(table), list(table.columns)).select(
            F.lit(table.name).alias("table_name"), "*"
        )

    return _union_by_name(
        run_concurrently(
            spark,
            *(
                functools.partial(load_twice, *tables)
                for tables in RECORDED_TO_STORED_TABLES
            ),
        )
    )


def export_to_selected_sink(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export candles and anomalies twice to each file sink format and summarize the contents of each sink."""
    root = out_dir or new_scratch_path(spark, "export")

    def export_twice(
        sink: str, source: Table, target: Table, value_column: str
    ) -> DataFrame:
        store = open_store(spark, sink, f"{root}/{sink}")
        write = store.upsert if target is CANDLES else store.append
        for _ in range(2):
            write(target, read_table(spark, data_dir, source))
        summary = (
            store.read(target)
            .groupBy("symbol")
            .agg(
                F.count("*").alias("row_count"),
                F.sum(value_column).alias("value_sum"),
                F.max(target.time_column).alias("latest_at"),
            )
        )
        return summary.select(
            F.lit(sink).alias("sink"), F.lit(target.name).alias("table_name"), "*"
        )

    exports = ((STORED_CANDLES, CANDLES, "volume"), (ANOMALY_LOG, ANOMALIES, "z_score"))
    return _union_by_name(
        run_concurrently(
            spark,
            *(
                functools.partial(export_twice, sink, *export)
                for sink in FORMAT_OPTIONS
                for export in exports
            ),
        )
    )


def write_into_existing_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ticks, candles and anomalies to legacy tables, preserving their schemas, and summarize their contents.

    Missing tables are created first and seeded with the recorded ticks and candles.
    """
    store = open_job_catalog(spark, out_dir, SHORT_PRICE_NAMES)
    start_micros = _now_micros(spark)
    for table in INSTALLED_TABLES:
        store.declare(table, by_day=False)

    def write_ticks() -> None:
        topic = FolderTopic(spark, f"{store.root}/{TOPIC_FOLDER}")
        historical_ticks = read_table(spark, data_dir, RAW_TICKS)
        run_concurrently(
            spark,
            lambda: AutoIncrementLog(store, RAW_TICKS).append_once(
                historical_ticks, ["id"], "recording"
            ),
            lambda: topic.publish(read_table(spark, data_dir, TRADE_MESSAGES)),
        )
        build_tick_archive_job(
            topic.follow(), store, f"{store.root}/progress"
        ).catch_up()

    def write_candles() -> None:
        store.append(CANDLES, read_table(spark, data_dir, STORED_CANDLES))
        merge_revisions(store, read_table(spark, data_dir, CANDLE_UPDATES))

    def write_anomalies() -> None:
        anomalies = read_table(spark, data_dir, ANOMALY_LOG).drop("detected_at")
        AutoIncrementLog(store, ANOMALIES).append_once(anomalies, ["id"], "recording")

    run_concurrently(spark, write_ticks, write_candles, write_anomalies)
    end_micros = _now_micros(spark)

    def summarize_table(table: Table, value_column: str) -> DataFrame:
        df = store.read(table)
        last_id = df.agg(F.max("id")).first()[0] if "id" in table.columns else None
        return df.groupBy(F.lit(table.name).alias("table_name"), "symbol").agg(
            F.count("*").alias("row_count"),
            F.sum(value_column).alias("value_sum"),
            F.count_if(
                F.unix_micros(table.time_column).between(start_micros, end_micros)
            ).alias("defaulted_count"),
            F.lit(last_id).cast("int").alias("last_id"),
        )

    return _union_by_name(
        list(map(summarize_table, INSTALLED_TABLES, ("quantity", "volume", "z_score")))
    )


def expire_old_ticks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, keep_days: int = 2
) -> DataFrame:
    """Apply retention to a copy of the tick log. Report ticks removed and kept and candles added per symbol and day."""
    store = open_job_catalog(spark, out_dir)
    ticks, candles = (
        read_table(spark, data_dir, table) for table in (RAW_TICKS, STORED_CANDLES)
    )
    run_concurrently(
        spark,
        lambda: store.append(RAW_TICKS, ticks),
        lambda: store.append(CANDLES, candles),
    )
    expire_ticks(store, keep_days)

    def tag_rows(
        df: DataFrame, time_column: str, kind: str, *value_columns: str
    ) -> DataFrame:
        return df.select(
            "symbol",
            utc_day(time_column).alias("trade_day"),
            F.lit(kind).alias("kind"),
            *value_columns,
        )

    def count_rows(kind: str) -> Column:
        return F.count_if(F.col("kind") == kind)

    tagged_df = _union_by_name(
        [
            tag_rows(ticks, "trade_timestamp", "ticks before"),
            tag_rows(store.read(RAW_TICKS), "trade_timestamp", "ticks after"),
            tag_rows(candles, "window_start", "candles before"),
            tag_rows(store.read(CANDLES), "window_start", "candles after", "volume"),
        ]
    )
    report = tagged_df.groupBy("symbol", "trade_day").agg(
        (count_rows("ticks before") - count_rows("ticks after")).alias("ticks_removed"),
        count_rows("ticks after").alias("ticks_left"),
        (count_rows("candles after") - count_rows("candles before")).alias(
            "candles_added"
        ),
        F.sum("volume").alias("candle_volume"),
    )
    return report.filter("ticks_removed + ticks_left > 0")


def review_anomalies_with_candles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Load candles and anomalies into catalog tables, merge candle revisions, and join each anomaly to its candle."""
    store = open_job_catalog(spark, out_dir)
    store.create(REVISED_CANDLES)
    run_concurrently(
        spark,
        lambda: store.append(CANDLES, read_table(spark, data_dir, STORED_CANDLES)),
        lambda: store.append(ANOMALIES, read_table(spark, data_dir, ANOMALY_LOG)),
    )
    merge_revisions(store, read_table(spark, data_dir, CANDLE_UPDATES))
    return review_anomalies(store, first_day, last_day)


def upsert_candle_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the latest recorded revision for each key into the candle table and return the table."""
    store = open_job_store(spark, out_dir)
    store.append(
        REVISED_CANDLES,
        read_table(spark, data_dir, STORED_CANDLES).withColumn(
            "last_batch_id", F.lit(None)
        ),
    )
    merge_revisions(store, read_table(spark, data_dir, CANDLE_UPDATES))
    return store.read(REVISED_CANDLES)


def backfill_minute_candles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild one-minute candles from the full tick log to backfill missing or incomplete stored candles."""
    return backfill_candles(
        create_store_with_candles(spark, data_dir, out_dir),
        read_table(spark, data_dir, RAW_TICKS),
    )


def refresh_hourly_candles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the hourly table, then refresh it incrementally by recomputing only the hours affected by revisions."""
    store = open_job_store(spark, out_dir)
    candles = read_table(spark, data_dir, STORED_CANDLES)
    build_hourly_model(store, candles)
    return refresh_hours(store, candles, read_table(spark, data_dir, CANDLE_UPDATES))


def candle_version_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store every candle version with its validity range (SCD Type 2) to support queries as of any batch."""
    store = open_job_store(spark, out_dir)
    store.replace(
        CANDLE_HISTORY,
        build_version_history(read_table(spark, data_dir, CANDLE_UPDATES)),
    )
    return store.read(CANDLE_HISTORY)
