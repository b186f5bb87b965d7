"""Tests that all store backends behave consistently. JDBC tests use embedded Derby, which needs no server."""

from __future__ import annotations

from datetime import datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import at, make_flat_candles, frame, collect_sorted_rows
from tickspark.jobs import backfill, loading, models
from tickspark.jobs.anomaly_log import AnomalyLog
from tickspark.jobs.chain import run_incremental_pipeline
from tickspark.session import unique_name
from tickspark.sources.file_store import FileStore
from tickspark.sources.recording import read_table
from tickspark.sources.sinks import SINK_NAMES, open_store
from tickspark.sources.tables import (
    ANOMALIES,
    ANOMALY_SUMMARY,
    CANDLE_KEY,
    CANDLE_UPDATES,
    CANDLES,
    FEED_FRAMES,
    HOURLY_CANDLES,
    RAW_TICKS,
    TRADING_PAIRS,
    get_quarantine_table,
)

MINUTES_PER_DAY = 24 * 60


@pytest.fixture(params=SINK_NAMES)
def store(request, spark, tmp_path, derby_url):
    store_dir = str(tmp_path / unique_name("store"))
    return open_store(
        spark, request.param, derby_url if request.param == "jdbc" else store_dir
    )


@pytest.fixture
def files(spark, tmp_path):
    return FileStore(spark, str(tmp_path / "store"))


def candles(spark, *rows):
    return frame(
        spark,
        CANDLES,
        [(symbol, at(minute), 1, 1, 1, 1, volume) for symbol, minute, volume in rows],
    )


def test_upsert_overwrites_volume_and_is_idempotent(spark, store):
    assert (
        store.upsert(
            CANDLES,
            candles(spark, ("AAA", 0, 3), ("BBB", 0, 7), ("AAA", MINUTES_PER_DAY, 9)),
        )
        == 3
    )
    for _ in range(2):
        assert (
            store.upsert(CANDLES, candles(spark, ("AAA", 0, 5), ("AAA", 1, None))) == 2
        )
        stored_rows = collect_sorted_rows(store.read(CANDLES), *CANDLE_KEY, "volume")
        assert stored_rows == [
            ("AAA", at(0), 5),
            ("AAA", at(1), None),
            ("AAA", at(MINUTES_PER_DAY), 9),
            ("BBB", at(0), 7),
        ]
    assert collect_sorted_rows(
        store.read(CANDLES, ["2024-01-02", "2024-01-05"]), "volume"
    ) == [(9,)]


def test_append_preserves_values_and_skips_existing_keys(spark, store):
    rows = [
        (1, "", at(microseconds=1), "price", Decimal("0.00000050"), None),
        (
            2,
            ' Ａ"😀\n',
            at(MINUTES_PER_DAY),
            None,
            Decimal("-99999999999999999999.99999999"),
            at(3),
        ),
    ]
    assert store.append(ANOMALIES, frame(spark, ANOMALIES, rows[:1])) == 1
    assert (
        store.append(
            ANOMALIES,
            frame(
                spark, ANOMALIES, [(1, "other", at(9_999), None, None, None), rows[1]]
            ),
        )
        == 1
    )
    assert collect_sorted_rows(store.read(ANOMALIES)) == rows


def test_append_defaults_missing_detected_at_to_current_time(spark, store):
    started_at = datetime.now(timezone.utc)
    store.append(
        ANOMALIES,
        frame(spark, ANOMALIES, [(1, "A", at(0), "price", 3, None)]).drop(
            "detected_at"
        ),
    )
    [(detected_at,)] = collect_sorted_rows(store.read(ANOMALIES), "detected_at")
    assert started_at <= detected_at <= datetime.now(timezone.utc)


def test_stores_with_different_max_revisions_read_same_rows(spark, files):
    low_limit_store = FileStore(spark, files.root, max_revisions=2)
    for volume, writer in enumerate([low_limit_store] * 6 + [files] * 4):
        writer.upsert(CANDLES, candles(spark, ("A", 0, volume), ("B", volume, 0)))
        assert collect_sorted_rows(files.read(CANDLES), "volume") == [(0,)] * (
            volume + 1
        ) + [(volume,)]
    assert collect_sorted_rows(low_limit_store.read(CANDLES)) == collect_sorted_rows(
        files.read(CANDLES)
    )


def test_upsert_key_matching_is_null_safe(spark, store):
    for count in (1, 2):
        store.upsert(
            ANOMALY_SUMMARY,
            frame(spark, ANOMALY_SUMMARY, [(None, "price", at(0), count, None, None)]),
        )
    assert collect_sorted_rows(store.read(ANOMALY_SUMMARY), "anomaly_count") == [(2,)]


def test_replace_overwrites_only_specified_days(spark, store):
    store.replace(CANDLES, candles(spark, ("AAA", 0, 1), ("AAA", MINUTES_PER_DAY, 2)))
    store.replace(CANDLES, candles(spark, ("BBB", 5, 3)), ["2024-01-01"])
    assert collect_sorted_rows(store.read(CANDLES), "volume") == [(2,), (3,)]
    store.replace(CANDLES, candles(spark, ("CCC", 5, 4)))
    assert collect_sorted_rows(store.read(CANDLES), "volume") == [(4,)]


def test_failed_upsert_raises_and_leaves_table_unchanged(spark, store):
    store.upsert(CANDLES, candles(spark, ("AAA", 0, 3), ("BBB", 0, 7)))
    failing_df = (
        candles(spark, ("AAA", 0, 5), ("CCC", 0, 1))
        .repartition(2)
        .withColumn(
            "volume",
            F.when(F.col("symbol") == "CCC", F.raise_error("made to fail")).otherwise(
                F.col("volume")
            ),
        )
    )
    with pytest.raises(Exception, match="made to fail"):
        store.upsert(CANDLES, failing_df)
    assert collect_sorted_rows(store.read(CANDLES), "symbol", "volume") == [
        ("AAA", 3),
        ("BBB", 7),
    ]


def test_jdbc_store_supports_column_name_mapping(spark, derby_url):
    store = open_store(
        spark,
        "jdbc",
        derby_url,
        column_names={"open_price": "open", "close_price": "close"},
    )
    store.upsert(CANDLES, frame(spark, CANDLES, [("AAA", at(0), 1, 4, 1, 2, 9)]))
    assert collect_sorted_rows(
        spark.read.jdbc(derby_url, '"ohlcv_1m"'), "open", "close"
    ) == [(1, 2)]
    assert collect_sorted_rows(store.read(CANDLES), "open_price", "close_price") == [
        (1, 2)
    ]


def test_open_store_rejects_unknown_sink(spark):
    with pytest.raises(ValueError, match="Unknown sink 'warehouse'"):
        open_store(spark, "warehouse", "anywhere")


@pytest.mark.parametrize(
    "rows", [[(1, "A", 1, 1, at(0)), (1, "B", 1, 1, at(1))], [(1, "A", 1, 1, None)]]
)
def test_load_table_rejects_duplicate_keys_and_null_timestamps(spark, files, rows):
    with pytest.raises(loading.ConstraintViolation):
        loading.load_table(files, RAW_TICKS, frame(spark, RAW_TICKS, rows))
    assert files.count(RAW_TICKS) == 0


def test_older_revision_does_not_overwrite_newer_revision(spark, files):
    def make_update(batch_id, symbol, volume):
        return batch_id, at(batch_id), symbol, at(0), 1, 1, 1, 1, volume

    assert (
        backfill.merge_revisions(
            files,
            frame(
                spark,
                CANDLE_UPDATES,
                [make_update(9, "A", 5), *[make_update(9, None, 1)] * 2],
            ),
        )
        == 1
    )
    assert (
        backfill.merge_revisions(
            files, frame(spark, CANDLE_UPDATES, [make_update(3, "A", 2)])
        )
        == 0
    )
    assert collect_sorted_rows(
        files.read(backfill.REVISED_CANDLES), "volume", "last_batch_id"
    ) == [(5, 9)]
    assert collect_sorted_rows(
        files.read(get_quarantine_table(CANDLE_UPDATES)), "reject_reason"
    ) == [("missing_symbol",)]


def test_candle_backfill_quarantines_invalid_ticks_and_is_idempotent(spark, files):
    files.upsert(CANDLES, candles(spark, ("A", 0, 99), ("B", 0, 7)))
    ticks_df = frame(
        spark,
        RAW_TICKS,
        [(1, "A", 1, 2, at(0)), (2, "A", None, 2, at(0)), (3, "A", 1, 4, at(1))],
    )
    for _ in range(2):
        backfill.backfill_candles(files, ticks_df)
        assert collect_sorted_rows(files.read(CANDLES), *CANDLE_KEY, "volume") == [
            ("A", at(0), 2),
            ("A", at(1), 4),
            ("B", at(0), 7),
        ]
        assert collect_sorted_rows(
            files.read(get_quarantine_table(RAW_TICKS)), "id", "reject_reason"
        ) == [(2, "missing_price")]


def test_anomaly_backfill_assigns_new_ids_and_is_idempotent(spark, files):
    files.append(
        ANOMALIES, frame(spark, ANOMALIES, [(500, "S0", at(9), "price", 3, at(5))])
    )
    history_df = frame(
        spark,
        CANDLES,
        [
            row
            for index in range(40)
            for row in make_flat_candles(f"S{index}", [10] * 5 + [20])
        ],
    )
    assert [backfill.backfill_anomalies(files, history_df).added for _ in range(2)] == [
        39,
        0,
    ]
    ids = [
        anomaly_id for (anomaly_id,) in collect_sorted_rows(files.read(ANOMALIES), "id")
    ]
    assert ids[0] == 500
    assert len(set(ids)) == 40


def test_anomaly_is_logged_again_only_with_new_detection_time(spark, store):
    anomaly_log = AnomalyLog(store)
    detection_dfs = [
        frame(spark, ANOMALIES, [(0, "A", at(minute), "price", 3, at(0))]).drop("id")
        for minute in (1, 1, 2)
    ]
    assert [anomaly_log.record(df).added for df in detection_dfs] == [1, 0, 1]


def test_failed_model_check_raises_and_preserves_models(spark, files):
    anomalies_df = frame(
        spark,
        ANOMALIES,
        [(1, None, at(0), "price", 3, None), (2, "", at(0), "price", -4, None)],
    )
    models.build_models(files, candles(spark, ("A", 0, 1)), anomalies_df)
    with pytest.raises(
        models.ModelTestFailure, match=r"anomaly_summary\.symbol \(1 null\)\.$"
    ):
        models.require_checks_passed(models.check_models(files))
    assert spark.table("anomaly_summary").count() == 2

    models.build_models(
        files, CANDLES.empty(spark), anomalies_df.dropna(subset="symbol")
    )
    models.require_checks_passed(models.check_models(files))
    assert spark.table("ohlcv_1h").count() == 0


def test_incremental_pipeline_is_idempotent(spark, files, awkward_dir):
    feed_frames_df, pairs_df = (
        read_table(spark, awkward_dir, table) for table in (FEED_FRAMES, TRADING_PAIRS)
    )
    snapshots = []
    for _ in range(2):
        run_incremental_pipeline(files, feed_frames_df, pairs_df)
        tables = (
            CANDLES,
            ANOMALIES,
            HOURLY_CANDLES,
            ANOMALY_SUMMARY,
            get_quarantine_table(FEED_FRAMES),
        )
        snapshots.append([collect_sorted_rows(files.read(table)) for table in tables])
    assert all(snapshots[0])
    assert snapshots[0] == snapshots[1]
