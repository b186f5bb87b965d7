"""Tests for persistent catalog tables and models, externally defined tables, and anomaly reviews by date."""

from __future__ import annotations

import os
import re
import shutil
import subprocess
import sys
from dataclasses import replace
from datetime import date, datetime, timezone
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.support import assert_same_rows, at, frame, collect_sorted_rows
from tickspark.jobs import backfill, models
from tickspark.jobs.review import review_anomalies
from tickspark.plans.storage import SHORT_PRICE_NAMES, write_into_existing_tables
from tickspark.session import create_isolated_session, unique_name
from tickspark.sources.catalog_store import CatalogStore
from tickspark.sources.file_store import FileStore
from tickspark.sources.recording import read_table
from tickspark.sources.store import SchemaMismatchError
from tickspark.sources.tables import (
    ANOMALIES,
    ANOMALY_LOG,
    CANDLE_UPDATES,
    CANDLES,
    HOURLY_CANDLES,
    RAW_TICKS,
    STORED_CANDLES,
    TRADE_MESSAGES,
    get_quarantine_table,
)

MINUTES_PER_DAY = 24 * 60


@pytest.fixture
def folder(tmp_path) -> Path:
    return tmp_path / unique_name("market")


@pytest.fixture
def store(spark, folder):
    return CatalogStore(spark, str(folder))


def make_volume_candles(spark, *entries):
    return frame(
        spark,
        CANDLES,
        [
            (symbol, at(minute), 1, 4, 1, 2, volume)
            for symbol, minute, volume in entries
        ],
    )


def corrupt_part_files(folder: Path) -> None:
    for file in folder.glob("part-*"):
        file.write_bytes(b"spoilt on purpose")


def test_views_reflect_table_updates_in_existing_reader_session(spark, store):
    reader_session = create_isolated_session(spark)
    reader_session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    store.append(CANDLES, make_volume_candles(spark, ("A", 0, 1), ("A", 59, 2)))
    models.publish_models(store)
    assert collect_sorted_rows(
        models.read_model(reader_session, store.database, "ohlcv_1h"),
        "hour_start",
        "volume",
    ) == [(at(0), 3)]
    assert models.read_model(
        reader_session, store.database, "anomaly_summary"
    ).isEmpty()

    store.upsert(
        CANDLES, make_volume_candles(spark, ("A", 59, 10), ("A", MINUTES_PER_DAY, 5))
    )
    store.append(
        ANOMALIES, frame(spark, ANOMALIES, [(1, "A", at(5), "price", -3, None)])
    )
    hourly_df = models.read_model(reader_session, store.database, "ohlcv_1h")
    assert collect_sorted_rows(hourly_df, "hour_start", "volume") == [
        (at(0), 11),
        (at(MINUTES_PER_DAY), 5),
    ]
    assert collect_sorted_rows(
        models.read_model(reader_session, store.database, "anomaly_summary")
    ) == [("A", "price", at(0), 1, -3, 3)]


def test_each_view_matches_its_operator_output(spark, store, awkward_dir):
    store.append(CANDLES, read_table(spark, awkward_dir, STORED_CANDLES))
    store.append(ANOMALIES, read_table(spark, awkward_dir, ANOMALY_LOG))
    for model in models.MODELS.values():
        expected_df = model.derive(store.read(model.source))
        assert_same_rows(
            models.publish_model(store, model).toArrow(), expected_df.toArrow()
        )
        assert (
            spark.table(store.name(model.table)).drop("utc_day").dtypes
            == expected_df.dtypes
        )


def test_republish_replaces_view_only_on_success(spark, store, folder):
    def publish_modified_view(old: str, new: str):
        models.publish_model(
            store,
            replace(
                models.HOURLY_MODEL, view=models.HOURLY_CANDLES_VIEW.replace(old, new)
            ),
        )

    store.append(CANDLES, make_volume_candles(spark, ("A", 0, 4)))
    models.publish_models(store)
    publish_modified_view("sum(volume)", "sum(volume) * 2")
    with pytest.raises(AnalysisException, match="turnover"):
        publish_modified_view("sum(volume)", "sum(turnover)")
    with pytest.raises(SchemaMismatchError, match="no column for volume"):
        publish_modified_view("AS volume", "AS turnover")
    assert collect_sorted_rows(
        spark.newSession().table(store.name(HOURLY_CANDLES)), "volume"
    ) == [(8,)]

    copied_store = CatalogStore(
        spark, str(shutil.copytree(folder, folder.with_name(unique_name("copy"))))
    )
    copied_store.upsert(CANDLES, make_volume_candles(spark, ("A", 0, 5)))
    assert [
        collect_sorted_rows(source.read(HOURLY_CANDLES), "volume")
        for source in (store, copied_store)
    ] == [[(8,)], [(10,)]]


def test_model_is_readable_by_name_from_another_process(spark, store, folder, tmp_path):
    models.publish_models(store)
    store.upsert(
        CANDLES,
        make_volume_candles(spark, ("A", 0, 1), ("A", 1, 2), ("A", MINUTES_PER_DAY, 9)),
    )
    query = "SELECT volume FROM ohlcv_1h WHERE utc_day = '2024-01-01'"
    command = [
        sys.executable,
        "-m",
        "tickspark",
        "--master",
        "local[1]",
        "sql",
        query,
        "--store",
        str(folder),
    ]
    env = {**os.environ, "PYTHONPATH": str(Path(models.__file__).parents[2])}
    subprocess.run(
        [*command, "--result", "result"], cwd=tmp_path, env=env, check=True, timeout=300
    )
    assert pq.read_table(tmp_path / "result").to_pydict() == {"volume": [3]}


def test_day_filter_prunes_other_partitions(spark, store, folder):
    store.append(
        CANDLES, make_volume_candles(spark, ("A", 0, 1), ("A", MINUTES_PER_DAY, 2))
    )
    models.publish_models(store)
    corrupt_part_files(folder / "ohlcv_1m" / "utc_day=2024-01-01")
    store.upsert(CANDLES, make_volume_candles(spark, ("A", MINUTES_PER_DAY, 3)))
    for df in (
        spark.newSession().sql(
            f"SELECT * FROM {store.database}.ohlcv_1m WHERE utc_day = '2024-01-02'"
        ),
        store.read(CANDLES, ["2024-01-02"]),
        models.read_model(spark, store.database, "ohlcv_1h", ["2024-01-02"]),
    ):
        assert re.search(
            r"PartitionFilters: \[[^\]]*utc_day",
            df._jdf.queryExecution().executedPlan().toString(),
        )
        assert collect_sorted_rows(df, "volume") == [(3,)]


def test_next_writer_completes_interrupted_overwrite(spark, store, folder, monkeypatch):
    def corrupt_partition_and_fail(*_, **__):
        corrupt_part_files(folder / "ohlcv_1m" / "utc_day=2024-01-01")
        raise OSError("made to fail")

    store.append(
        CANDLES,
        make_volume_candles(spark, ("A", 0, 1), ("B", 0, 2), ("A", MINUTES_PER_DAY, 3)),
    )
    monkeypatch.setattr(store, "_overwrite", corrupt_partition_and_fail)
    with pytest.raises(OSError):
        store.upsert(CANDLES, make_volume_candles(spark, ("B", 0, 7)))
    CatalogStore(spark, str(folder)).append(
        CANDLES, make_volume_candles(spark, ("C", 0, 9))
    )
    assert collect_sorted_rows(store.read(CANDLES), "volume") == [
        (1,),
        (3,),
        (7,),
        (9,),
    ]


def test_rejects_database_name_registered_at_another_location(spark, store, folder):
    with pytest.raises(ValueError, match="already has a database"):
        CatalogStore(spark, str(folder.parent / "elsewhere" / folder.name))


def test_materialized_model_is_readable_by_both_names_after_failed_rebuild(
    spark, tmp_path, monkeypatch
):
    def corrupt_partition_and_fail(self, table, manifest):
        corrupt_part_files(Path(self.path(table), "utc_day=2024-01-01"))
        raise OSError("made to fail")

    file_store = FileStore(spark, str(tmp_path / "files"))
    database = unique_name("reports").replace("-", "_")
    models.build_models(
        file_store, make_volume_candles(spark, ("A", 0, 1)), ANOMALIES.empty(spark)
    )
    models.register_models(file_store, database)
    monkeypatch.setattr(FileStore, "_copy_staged", corrupt_partition_and_fail)
    with pytest.raises(OSError):
        models.build_hourly_model(file_store, make_volume_candles(spark, ("A", 0, 2)))
    assert collect_sorted_rows(
        spark.newSession().table(f"{database}.ohlcv_1h"), "volume"
    ) == [(1,)]
    assert collect_sorted_rows(spark.table("ohlcv_1h"), "volume") == [(2,)]


@pytest.fixture
def installation(spark):
    """Return a store over externally defined tables with an extra column and a different column order."""
    database = unique_name("installation").replace("-", "_")
    timestamp_ddl = "timestamp NOT NULL DEFAULT current_timestamp()"
    amount_type = "decimal(12,8)"
    ohlcv_ddl = ", ".join(
        f"{name} {amount_type}" for name in ("close", "low", "high", "open", "volume")
    )
    score_ddl = f"anomaly_type string, z_score {amount_type}, ohlcv_ref timestamp"
    spark.sql(f"CREATE DATABASE {database}")
    for name, columns in {
        "ohlcv_1m": f"venue string DEFAULT 'spot', window_start {timestamp_ddl}, symbol string, {ohlcv_ddl}",
        "anomalies": f"id int, symbol string, detected_at {timestamp_ddl}, {score_ddl}",
    }.items():
        spark.sql(f"CREATE TABLE {database}.{name} ({columns}) USING parquet")
    return CatalogStore(spark, database, SHORT_PRICE_NAMES)


def test_writes_conform_to_existing_schema_without_altering_it(spark, installation):
    table_name = installation.name(CANDLES)
    original_ddl = spark.sql(f"SHOW CREATE TABLE {table_name}").first()
    spark.sql(
        f"INSERT INTO {table_name} (venue, symbol, window_start) VALUES ('futures', 'B', TIMESTAMP '{at(0)}')"
    )
    backfill.merge_revisions(
        installation,
        frame(spark, CANDLE_UPDATES, [(7, at(1), "A", at(0), 1, 4, 0.5, 2, 9)]),
    )
    assert collect_sorted_rows(spark.table(table_name)) == [
        ("futures", at(0), "B", *[None] * 5),
        ("spot", at(0), "A", 2, 0.5, 4, 1, 9),
    ]
    assert collect_sorted_rows(
        installation.read(backfill.REVISED_CANDLES), "open_price", "last_batch_id"
    )[0] == (1, None)
    assert collect_sorted_rows(models.publish_model(installation, models.HOURLY_MODEL))[
        0
    ] == ("A", at(0), 1, 4, 0.5, 2, 9)
    assert spark.sql(f"SHOW CREATE TABLE {table_name}").first() == original_ddl


def test_omitted_timestamp_uses_column_default(spark, installation, store):
    started_at = datetime.now(timezone.utc)
    for target in (installation, store):
        target.append(
            ANOMALIES,
            frame(spark, ANOMALIES, [(1, "A", at(0), "price", 3, None)]).drop(
                "detected_at"
            ),
        )
        [(detected_at,)] = collect_sorted_rows(target.read(ANOMALIES), "detected_at")
        assert started_at <= detected_at <= datetime.now(timezone.utc)
        assert target.days(ANOMALIES) == [str(detected_at.date())]
    assert (
        "`detected_at` timestamp NOT NULL DEFAULT current_timestamp()"
        in store.definition(ANOMALIES)
    )


def test_schema_violations_raise_and_leave_existing_table_unchanged(
    spark, installation
):
    installation.append(CANDLES, make_volume_candles(spark, ("A", 0, 1)))
    with pytest.raises(Exception, match="ohlcv_1m.volume cannot hold 10000"):
        installation.upsert(CANDLES, make_volume_candles(spark, ("A", 0, 10_000)))
    with pytest.raises(Exception, match="ohlcv_1m.window_start may not be null"):
        installation.upsert(
            CANDLES,
            make_volume_candles(spark, ("A", 0, 2)).withColumn(
                "window_start", F.lit(None)
            ),
        )
    with pytest.raises(SchemaMismatchError, match="no column for open_price"):
        CatalogStore(spark, installation.database).upsert(
            CANDLES, make_volume_candles(spark, ("A", 0, 3))
        )
    assert collect_sorted_rows(installation.read(CANDLES), "volume") == [(1,)]


def test_review_flags_broken_references_and_daily_results_match_full_range(
    spark, store, folder
):
    store.append(
        CANDLES,
        make_volume_candles(
            spark,
            ("A", 0, None),
            ("A", MINUTES_PER_DAY, 1),
            ("A", 5 * MINUTES_PER_DAY, 1),
        ),
    )
    store.upsert(CANDLES, make_volume_candles(spark, ("A", MINUTES_PER_DAY, 8)))
    corrupt_part_files(folder / "ohlcv_1m" / "utc_day=2024-01-06")
    anomalies = [
        (1, "A", 0, at(0)),
        (2, "a", 0, at(0)),
        (3, None, 1, at(0)),
        (4, "A", 1, None),
        (5, "A", 2, at(days=1)),
        (6, "A", 2, at(days=1)),
    ]
    rows = [
        (anomaly_id, symbol, at(days=day), "price", 3, ohlcv_ref)
        for anomaly_id, symbol, day, ohlcv_ref in anomalies
    ]
    store.append(ANOMALIES, frame(spark, ANOMALIES, rows))

    def run_review(*days: int | None) -> list[tuple]:
        return collect_sorted_rows(
            review_anomalies(store, *(day and date(2024, 1, day) for day in days)),
            "id",
            "status",
            "volume",
        )

    assert (
        run_review()
        == run_review(None, 1) + run_review(2, 2) + run_review(3, None)
        == [
            (1, "found", None),
            (2, "no_candle", None),
            (3, "no_reference", None),
            (4, "no_reference", None),
            (5, "found", 8),
            (6, "found", 8),
        ]
    )


def test_write_into_existing_tables_is_idempotent(spark, folder, awkward_dir):
    first_run, second_run = (
        collect_sorted_rows(
            write_into_existing_tables(spark, awkward_dir, str(folder)).drop(
                "defaulted_count"
            )
        )
        for _ in range(2)
    )
    assert first_run == second_run
    store = CatalogStore(spark, str(folder), SHORT_PRICE_NAMES)
    for table in (RAW_TICKS, ANOMALIES):
        stored_df = spark.table(store.name(table))
        assert stored_df.dtypes == list(table.with_columns(id="int").columns.items())
        assert collect_sorted_rows(stored_df, "id") == [
            (index + 1,) for index in range(stored_df.count())
        ]
    assert store.count(get_quarantine_table(TRADE_MESSAGES)) and store.count(
        get_quarantine_table(CANDLE_UPDATES)
    )
