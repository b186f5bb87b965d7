"""Hand-computed edge cases for the detector, decoders, streaming jobs and file store."""

from __future__ import annotations

import itertools
import random
import urllib.error
from decimal import Decimal
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import (
    at,
    make_flat_candles,
    frame,
    make_message,
    collect_sorted_rows,
)
from tickspark import cli
from tickspark.jobs import backfill, models
from tickspark.jobs.loading import create_tables, quarantine_rejected_rows
from tickspark.jobs.outbox import OutboxRelay, DispatchResult, Outbox
from tickspark.learning.density import rank_missed_outliers
from tickspark.operators import cooldown, detector, lookup, revision_scores
from tickspark.operators.candles import build_candles
from tickspark.operators.comovement import return_correlations
from tickspark.operators.messages import decode_messages, tick_id
from tickspark.operators.ticks import TICK_ORDER
from tickspark.session import new_scratch_path, overridden
from tickspark.sources.file_store import FileStore, SchemaMismatchError
from tickspark.sources.jdbc_store import JdbcStore
from tickspark.sources.tables import (
    ANOMALIES,
    CANDLE_UPDATES,
    CANDLES,
    HOURLY_CANDLES,
    RAW_TICKS,
    STORED_CANDLES,
    TRADE_MESSAGES,
    get_quarantine_table,
)
from tickspark.sources.topics import KAFKA_PACKAGE, open_topic
from tickspark.sources.transports import Webhook, WebhookTransport
from tickspark.streaming import alerting, candles
from tickspark.streaming.replay import TableReplay

MINUTES_PER_DAY = 24 * 60
TINY_STEP = ["61700.000001"] * 4 + ["61700", "0"]
BEFORE_1970 = -60 * 365 * MINUTES_PER_DAY


@pytest.fixture
def store(spark, tmp_path):
    return FileStore(spark, str(tmp_path / "store"), max_revisions=3)


def make_volume_candles(spark, *entries):
    return frame(
        spark,
        CANDLES,
        [
            (symbol, at(minute), 1, 1, 1, 1, volume)
            for symbol, minute, volume in entries
        ],
    )


def test_later_zero_close_does_not_push_earlier_score_over_threshold(spark):
    rows = make_flat_candles("A", TINY_STEP)
    scores_df = detector.rolling_scores(frame(spark, STORED_CANDLES, rows)).filter(
        "anomaly_type = 'price'"
    )
    assert collect_sorted_rows(scores_df, "window_start", "z_score")[4] == (
        at(4),
        pytest.approx(-2, abs=1e-12),
    )
    updates_df = frame(
        spark, CANDLE_UPDATES, [(10_000 * n, at(n), *row) for n, row in enumerate(rows)]
    )
    assert collect_sorted_rows(
        revision_scores.revision_anomalies(updates_df, STORED_CANDLES.empty(spark)),
        "ohlcv_ref",
    ) == [(at(5),)]


def test_appending_candles_does_not_change_earlier_scores(spark):
    rng = random.Random(7)
    closes = [
        Decimal(rng.choice([0, 61_700, 61_700, 61_700, 10**19]))
        + Decimal(rng.randrange(3)) / 10**8
        for _ in range(90)
    ]
    rows = [
        row
        for end in range(5, 91, 5)
        for row in make_flat_candles(f"to {end}", closes[:end], first_minute=-40)
    ]
    scores_df = detector.rolling_scores(frame(spark, STORED_CANDLES, rows))
    assert (
        scores_df.select("window_start", "anomaly_type", "z_score").distinct().count()
        == 2 * 90
    )
    assert scores_df.filter("abs(z_score) > sqrt(candle_count - 1) + 1e-9").isEmpty()


def test_revision_anomalies_match_reference_with_small_chunks_of_sparse_batches(
    spark, monkeypatch
):
    rng = random.Random(8)
    rows = [
        (
            10_000 * batch,
            at(batch),
            "A",
            at(minute),
            1,
            1,
            1,
            rng.choice([5, 5, 6, 30]),
            rng.randrange(9),
        )
        for batch in range(80)
        for minute in {batch, batch - rng.randrange(40)}
    ]
    close_by_window, expected = {}, []
    for batch_id, revisions in itertools.groupby(rows, lambda row: row[0]):
        updated_closes = {row[3]: row[7] for row in revisions}
        close_by_window |= updated_closes
        baseline = [close_by_window[start] for start in sorted(close_by_window)[-20:]]
        if len(baseline) >= 5:
            expected += [
                (batch_id, start)
                for start in sorted(updated_closes)
                if abs(updated_closes[start] - np.mean(baseline))
                > 2.000001 * np.std(baseline)
                > 0
            ]
    monkeypatch.setattr(revision_scores, "STRETCH_BATCHES", 7)
    anomalies_df = revision_scores.revision_anomalies(
        frame(spark, CANDLE_UPDATES, rows), STORED_CANDLES.empty(spark)
    )
    assert (
        collect_sorted_rows(
            anomalies_df.filter("anomaly_type = 'price'"), "batch_id", "ohlcv_ref"
        )
        == expected
        != []
    )


def test_trailing_content_after_valid_json_is_rejected_as_malformed(spark):
    valid_payload = (
        '{"price": 1, "symbol": "A", "quantity": 2, "timestamp": 5, "seal": [1]}'
    )
    # Synthetic suffixes that try to close the JSON array that wraps the payload during parsing.
    suffixes = [
        "",
        " \n",
        '],"complete":true} junk',
        ',{"seal":"0"}] junk',
        "]",
        ",{}",
        " {}",
        "}",
    ]
    messages_df = frame(
        spark,
        TRADE_MESSAGES,
        [(0, n, at(0), valid_payload + suffix) for n, suffix in enumerate(suffixes)],
    )
    reasons = [
        reason
        for _, reason in collect_sorted_rows(
            decode_messages(messages_df), "topic_offset", "reject_reason"
        )
    ]
    assert reasons == [None, None] + ["malformed_json"] * 6


def test_archived_tick_ids_do_not_collide_with_auto_increment_ids(spark):
    messages_df = frame(
        spark, TRADE_MESSAGES, [(0, 7, at(0), None), (1, 0, at(0), None)]
    )
    assert collect_sorted_rows(messages_df.select(tick_id().alias("id"))) == [
        (2**62 + 7,),
        (2**62 + 2**48,),
    ]


def test_returns_that_vary_only_by_rounding_still_correlate(spark):
    constant_growth_closes = [100 * 1.001**k for k in range(30)]
    partial_overlap_rows = make_flat_candles(
        "C", constant_growth_closes
    ) + make_flat_candles("C", [7] * 90, first_minute=100)
    rows = (
        make_flat_candles("A", constant_growth_closes)
        + make_flat_candles("B", constant_growth_closes)
        + partial_overlap_rows
    )
    assert (
        collect_sorted_rows(
            return_correlations(frame(spark, STORED_CANDLES, rows)), "correlation"
        )
        == [(pytest.approx(1),)] * 3
    )


def test_closed_candle_job_emits_pre_epoch_candles_and_counts_each_late_trade(
    spark, store
):
    batches = [[0], [10], [11], [0] * 50]
    rows = [
        make_message(100 * batch_id + n, "A", 1, 1, at(BEFORE_1970 + minute), at(0))
        for batch_id, minutes in enumerate(batches)
        for n, minute in enumerate(minutes)
    ]
    replay = TableReplay(
        frame(spark, TRADE_MESSAGES, rows),
        TRADE_MESSAGES,
        F.floor(F.col("topic_offset") / 100),
    )
    job = candles.closed_candle_job(
        replay.stream, store, new_scratch_path(spark, "progress")
    )
    replay.play(job)
    assert collect_sorted_rows(
        store.read(candles.CLOSED_CANDLES), "window_start", "trade_count"
    ) == [(at(BEFORE_1970), 1)]
    assert job.total("late") == 50


def test_confirmation_job_emits_pre_epoch_confirmations_and_counts_late_anomalies(
    spark, store
):
    events = [
        (0, "price", 0),
        (1, "volume", 1),
        (2, "price", 60),
        (3, "volume", 70),
        (10, "price", 80),
        (20, "volume", 2),
    ]
    anomalies_df = frame(
        spark,
        ANOMALIES,
        [
            (n, "A", at(BEFORE_1970 + minute), anomaly_type, 3, None)
            for n, anomaly_type, minute in events
        ],
    )
    replay = TableReplay(anomalies_df, ANOMALIES, F.floor(F.col("id") / 10))
    job = alerting.confirmation_job(
        replay.stream, store, new_scratch_path(spark, "progress")
    )
    replay.play(job)
    assert collect_sorted_rows(
        store.read(alerting.CONFIRMATIONS), "price_id", "volume_id", "confirmed_at"
    ) == [(0, 1, at(BEFORE_1970 + 1))]
    assert job.total("late") == 1


@pytest.mark.parametrize("chunk_rows", [1, 2, 100])
def test_cooldown_counts_suppressed_alerts_across_arrow_batches(chunk_rows):
    columns = ("symbol", "anomaly_type", "id", "at", "held_back")
    rows = [
        ("A", "price", None, 10, 4),
        ("A", "price", 1, 3, 0),
        ("A", "price", 2, 15, 2),
        ("A", "price", 3, 19, 0),
    ]
    rows += [
        ("A", "price", 4, 20, 0),
        ("A", "volume", 5, 0, 1),
        ("A", "volume", 6, 4, 0),
    ]
    events = pa.Table.from_pylist(
        [dict(zip(columns, row), last_at=row[3], passed=0) for row in rows]
    )
    throttled_batches = cooldown._throttle_batches(
        events.to_batches(chunk_rows), cooldown.CHANNEL_KEY, 5
    )
    actual = [
        tuple(row[column] for column in columns[1:])
        for batch in throttled_batches
        for row in batch.to_pylist()
    ]
    assert sorted(actual, key=str) == sorted(
        [
            ("price", 2, 15, 5),
            ("price", 4, 20, 3),
            ("price", None, 20, 0),
            ("volume", 5, 0, 0),
            ("volume", None, 0, 2),
        ],
        key=str,
    )


def test_upsert_does_not_rewrite_partition_until_compaction_threshold(spark, store):
    def list_data_files() -> set[Path]:
        return set(Path(store.path(CANDLES)).rglob("part-*"))

    store.upsert(
        CANDLES,
        make_volume_candles(spark, *(("A", minute, 1) for minute in range(500))),
    )
    initial_files = list_data_files()
    for volume in (2, 3):
        store.upsert(CANDLES, make_volume_candles(spark, ("A", 7, volume)))
        assert list_data_files() == initial_files
        assert collect_sorted_rows(
            store.read(CANDLES).agg(F.sum("volume").alias("total"))
        ) == [(499 + volume,)]
    store.upsert(CANDLES, make_volume_candles(spark, ("B", MINUTES_PER_DAY, 10)))
    assert collect_sorted_rows(
        spark.read.parquet(store.path(CANDLES)).agg(F.sum("volume").alias("total"))
    ) == [(512,)]


def test_failed_replace_or_compaction_loses_no_rows(spark, store, monkeypatch):
    store.replace(
        CANDLES, make_volume_candles(spark, ("A", 0, 1), ("A", MINUTES_PER_DAY, 2))
    )
    with pytest.raises(Exception, match="made to fail"):
        store.replace(
            CANDLES,
            make_volume_candles(spark, ("B", 0, 3)).withColumn(
                "volume", F.raise_error("made to fail")
            ),
        )
    assert collect_sorted_rows(store.read(CANDLES), "volume") == [(1,), (2,)]

    def corrupt_partition_and_fail(self, table, manifest):
        for file in Path(store.path(table), "utc_day=2024-01-01").glob("part-*"):
            file.write_bytes(b"made to fail")
        raise OSError("made to fail")

    store.upsert(CANDLES, make_volume_candles(spark, ("B", 0, 3)))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(FileStore, "_copy_staged", corrupt_partition_and_fail)
        store.compact(CANDLES)
    assert collect_sorted_rows(store.read(CANDLES), "volume") == [(1,), (2,), (3,)]
    store.create(CANDLES)
    assert collect_sorted_rows(spark.read.parquet(store.path(CANDLES)), "volume") == [
        (1,),
        (2,),
        (3,),
    ]


def test_merge_keeps_highest_batch_id_when_another_job_shares_the_table(spark, store):
    def merge_batch(batch_id: int) -> None:
        backfill.merge_revisions(
            store,
            frame(
                spark,
                CANDLE_UPDATES,
                [(batch_id, at(0), "A", at(0), 1, 1, 1, 1, batch_id)],
            ),
        )

    merge_batch(9)
    store.upsert(CANDLES, make_volume_candles(spark, ("B", 0, 1)))
    store.compact(CANDLES)
    merge_batch(3)
    assert collect_sorted_rows(
        store.read(backfill.REVISED_CANDLES), "symbol", "volume", "last_batch_id"
    ) == [("A", 9, 9), ("B", 1, None)]


def test_created_table_has_declared_schema_and_rejects_schema_mismatch(spark, store):
    create_tables(store)
    assert spark.read.parquet(store.path(CANDLES)).drop("utc_day").dtypes == list(
        CANDLES.columns.items()
    )
    with pytest.raises(SchemaMismatchError, match="ohlcv_1m.volume"):
        store.upsert(
            CANDLES.with_columns(volume="double"),
            make_volume_candles(spark, ("A", 0, 1)),
        )


def test_registered_models_are_visible_to_another_session(spark, store):
    for volume in (1, 2):
        models.build_models(
            store, make_volume_candles(spark, ("A", 0, volume)), ANOMALIES.empty(spark)
        )
        models.register_models(store, "reports")
        assert collect_sorted_rows(
            spark.newSession().table(f"reports.{HOURLY_CANDLES.name}"), "volume"
        ) == [(volume,)]


def test_relay_dead_letters_permanently_rejected_alerts_and_skips_old_partitions(
    spark, store
):
    def fake_post(url: str, body: str, timeout: float) -> None:
        if "Symbol: BAD" in body:
            raise urllib.error.HTTPError(url, 400, "Bad Request", None, None)

    outbox = Outbox(store)
    # Placeholder URL; no connection is made.
    relay = OutboxRelay(
        store, WebhookTransport(Webhook("https://chat.invalid/hook", post=fake_post))
    )
    outbox.queue(
        frame(
            spark,
            ANOMALIES,
            [
                (1, "BAD", at(0), "price", 3, at(0)),
                (2, "A", at(days=9), "price", 3, at(0)),
            ],
        )
    )
    assert relay.deliver() == DispatchResult(1, 0, 1)
    assert collect_sorted_rows(outbox.refused(), "id", "refusal") == [
        (1, "HTTP 400: Bad Request")
    ]
    assert relay.days[0] == "2024-01-09"
    outbox.queue(frame(spark, ANOMALIES, [(3, "A", at(days=12), "price", 3, at(0))]))
    assert relay.deliver() == DispatchResult(1, 0, 0)


def test_salted_join_spreads_hot_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(lookup, "ROWS_PER_SALT", 100)
    skewed_df = spark.range(3_000, numPartitions=12).select(
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overridden(spark, settings):
        joined_df = lookup.LookupTable(spark.range(3_000).toDF("key")).joined_to(
            skewed_df, ["key"]
        )
        joined_rows = collect_sorted_rows(
            joined_df.withColumn("task", F.spark_partition_id())
        )
    assert len(joined_rows) == 3_000
    assert len({partition_id for key, partition_id in joined_rows if key == 0}) > 1


def test_build_candles_uses_hash_aggregation_and_orders_extreme_ids(spark):
    ticks = [
        (2**63 - 1, "A", 1, 1, at(0)),
        (-(2**63), "A", 2, 1, at(microseconds=1)),
        (0, "A", 3, 1, at(0)),
    ]
    candles_df = build_candles(frame(spark, RAW_TICKS, ticks), TICK_ORDER)
    assert collect_sorted_rows(candles_df, "open_price", "close_price") == [(3, 2)]
    assert (
        "SortAggregate"
        not in candles_df._jdf.queryExecution().executedPlan().toString()
    )


def test_outlier_ranking_scores_all_candles_in_small_sparse_input_and_saves_model(
    spark, tmp_path
):
    rows = [
        ("A", at(5 * n), 10, 19 if n == 3 else 10 + n / 10, 10, 10, 1) for n in range(8)
    ]
    ranked_rows = collect_sorted_rows(
        rank_missed_outliers(frame(spark, STORED_CANDLES, rows), str(tmp_path)).rows,
        "place",
        "window_start",
    )
    assert [rank for rank, _ in ranked_rows] == list(range(1, 9))
    assert ranked_rows[0] == (1, at(15))
    assert (tmp_path / "mixture.json").exists()


def test_jdbc_store_accepts_long_payloads_and_defaults_to_current_timestamp(
    spark, derby_url
):
    store = JdbcStore(spark, derby_url)
    decoded_df = decode_messages(
        frame(spark, TRADE_MESSAGES, [(0, 1, at(0), "x" * 50_000)])
    )
    assert [
        quarantine_rejected_rows(store, TRADE_MESSAGES, decoded_df) for _ in range(2)
    ] == [1, 0]
    assert collect_sorted_rows(
        store.read(get_quarantine_table(TRADE_MESSAGES)), "payload"
    ) == [("x" * 50_000,)]
    # Placeholder URL; no connection is made.
    ddl = JdbcStore(spark, "jdbc:postgresql://db.invalid/trades").definition(ANOMALIES)
    assert '"detected_at" TIMESTAMPTZ DEFAULT CURRENT_TIMESTAMP NOT NULL' in ddl
    mysql_store = JdbcStore(
        spark, "jdbc:mysql://db.invalid/trades", column_types={"string": "LONGTEXT"}
    )
    assert '"payload" LONGTEXT, "reject_reason" LONGTEXT' in mysql_store.definition(
        get_quarantine_table(TRADE_MESSAGES)
    )


def test_cli_forwards_spark_conf_packages_and_reader_options(spark):
    # Placeholder broker; no connection is made.
    command = [
        "stream",
        "--topic",
        "kafka://one.invalid:9092/trades",
        "--store",
        "s",
        "--progress",
        "p",
    ]
    args = cli.build_parser().parse_args(
        ["--conf", "a=b=c", *command, "--read-option", "maxOffsetsPerTrigger=500"]
    )
    assert cli.build_session_settings(args) == {
        "spark.jars.packages": KAFKA_PACKAGE,
        "a": "b=c",
    }
    assert (
        open_topic(spark, args.topic, **dict(args.read_option)).read_options[
            "maxOffsetsPerTrigger"
        ]
        == "500"
    )
    assert cli.build_session_settings(
        cli.build_parser().parse_args(["--packages", "g:a:1", *command])
    ) == {"spark.jars.packages": "g:a:1"}
