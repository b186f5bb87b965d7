"""Tests for candle stream backlog processing, metrics, alert deduplication and recovery across stops and crashes."""

from __future__ import annotations

import random
import time
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support import (
    at,
    make_flat_candles,
    frame,
    make_message,
    collect_sorted_rows,
)
from tickspark.jobs.anomaly_log import ALERTED_CANDLES, AnomalyLog
from tickspark.jobs.outbox import OUTBOX
from tickspark.operators.candles import build_candles
from tickspark.operators.messages import MESSAGE_ORDER, filter_valid, decode_messages
from tickspark.sources.file_store import FileStore
from tickspark.sources.tables import (
    ANOMALIES,
    CANDLES,
    CANDLES_WITH_TRADE_COUNT,
    RAW_TICKS,
    TICK_LOG,
    TOPIC_POSITION_COLUMNS,
    TRADE_MESSAGES,
    get_quarantine_table,
)
from tickspark.sources.topics import FolderTopic, open_topic
from tickspark.streaming.backlog import (
    OffsetTracker,
    RateLimitConflictError,
    consumed_offsets,
    assign_chunks,
    open_feed,
)
from tickspark.streaming.candles import build_candle_job
from tickspark.streaming.detection import LiveAnomalyDetector
from tickspark.streaming.market import sliding_vwap_job
from tickspark.streaming.monitoring import StateMonitor, recorded_measurements
from tickspark.streaming.recovery import (
    RECOVERED_CANDLES,
    RecoverySeed,
    TickLogger,
    build_seed_trades,
)
from tickspark.streaming.replay import TableReplay
from tickspark.streaming.runner import Batch


@pytest.fixture
def store(spark, tmp_path):
    return FileStore(spark, str(tmp_path / "store"))


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, str(tmp_path / "topic"))


@pytest.fixture
def progress(tmp_path):
    return str(tmp_path / "progress")


def fail_on_batch(batch_id: int | None):
    """Return a step that raises on the given micro-batch. It runs alongside the post-upsert writes."""

    def step(batch: Batch) -> dict[str, int]:
        if batch.number == batch_id:
            raise RuntimeError("made to fail")
        return {}

    return step


def make_random_messages(
    seed: int, offsets_by_partition: dict[int, range]
) -> list[tuple]:
    """Generate trade messages spanning a few minutes, with many tied timestamps and occasional invalid prices."""
    rng = random.Random(seed)

    def make_trade(offset: int) -> tuple:
        price = rng.choice([*range(1, 12), "n/a"])
        return make_message(
            offset,
            rng.choice("AB"),
            price,
            rng.randint(1, 9),
            at(seconds=20 * rng.randrange(9)),
        )

    return [
        (partition, *make_trade(offset)[1:])
        for partition, offsets in offsets_by_partition.items()
        for offset in offsets
    ]


def build_expected_candles(spark, rows) -> list[tuple]:
    return collect_sorted_rows(
        build_candles(
            filter_valid(decode_messages(frame(spark, TRADE_MESSAGES, rows))),
            MESSAGE_ORDER,
        )
    )


def test_assign_chunks_fills_chunks_proportionally_and_preserves_offset_order(spark):
    offsets_by_partition = {
        0: range(900),
        1: range(2**62, 2**62 + 7),
        2: range(-50, 850, 10),
        3: [5],
        4: [0, 10**9],
    }
    messages_df = frame(
        spark,
        TRADE_MESSAGES,
        [
            (p, offset, at(0), None)
            for p, offsets in offsets_by_partition.items()
            for offset in offsets
        ],
    )
    assignments = collect_sorted_rows(
        assign_chunks(messages_df.repartition(5), 300),
        *TOPIC_POSITION_COLUMNS,
        "portion",
    )
    assert Counter(chunk for *_, chunk in assignments) == {
        0: 300,
        1: 300,
        2: 300,
        3: 100,
    }
    assert assignments == sorted(assignments, key=lambda row: (row[0], row[2], row[1]))
    counts_by_chunk = Counter(
        chunk for partition, _, chunk in assignments if partition == 2
    )
    assert all(26 <= counts_by_chunk[chunk] <= 28 for chunk in range(3))


def test_backlog_is_drained_across_stop_crash_and_new_messages(
    spark, store, topic, progress
):
    def drain_backlog(
        batch_limit: int, failing_batch_id: int | None = None, **options
    ) -> None:
        feed = open_feed(topic, progress, batch_limit)
        trackers = [OffsetTracker(store, progress)]
        feed.work_off(
            build_candle_job(
                feed.stream,
                store,
                progress,
                fail_on_batch(failing_batch_id),
                companions=trackers,
            ),
            **options,
        )

    backlog = make_random_messages(1, {0: range(0, 140, 2), 1: range(30)})
    new_messages = make_random_messages(2, {1: range(90, 120)})
    existing_candles = [
        ("A", at(0), 1, 1, 1, 1, 1_000),
        ("OLD", at(0), 1, 1, 1, 1, None),
        ("OLD", at(days=-9), 1, 1, 1, 1, 5),
    ]
    store.append(CANDLES, frame(spark, CANDLES, existing_candles))
    topic.publish(frame(spark, TRADE_MESSAGES, backlog))
    drain_backlog(40, max_batches=1)
    with pytest.raises(StreamingQueryException, match="made to fail"):
        drain_backlog(40, failing_batch_id=1)
    topic.publish(frame(spark, TRADE_MESSAGES, new_messages))
    drain_backlog(50)
    drain_backlog(50)

    offset_entries = consumed_offsets(store, progress).orderBy("batch").collect()
    decoded_messages = decode_messages(topic.read()).collect()
    consumed, batch_sizes = [], Counter()
    for entry in offset_entries:
        offset_range = range(entry.first_offset, entry.last_offset + 1)
        entry_messages = [
            msg
            for msg in decoded_messages
            if msg.topic_partition == entry.topic_partition
            and msg.topic_offset in offset_range
        ]
        assert (entry.message_count, entry.rejected) == (
            len(entry_messages),
            sum(bool(msg.reject_reason) for msg in entry_messages),
        )
        assert entry.absent_offsets == len(offset_range) - len(entry_messages)
        consumed += [(entry.batch, msg) for msg in entry_messages]
        batch_sizes[entry.batch] += len(entry_messages)
    assert batch_sizes == {0: 40, 1: 40, 2: 20, 3: 30}
    assert len({msg for _, msg in consumed}) == len(decoded_messages)
    for entry in offset_entries:
        expected_volumes = {
            (symbol, start.timestamp() // 60): volume or 0
            for symbol, start, *_, volume in existing_candles
        }
        streamed_volumes = Counter()
        for msg in (
            msg
            for batch_id, msg in consumed
            if batch_id <= entry.batch and not msg.reject_reason
        ):
            streamed_volumes[
                msg.symbol, msg.trade_timestamp.timestamp() // 60
            ] += msg.quantity
        expected_volumes.update(streamed_volumes)
        assert (entry.table_rows, entry.table_volume) == (
            len(expected_volumes),
            sum(expected_volumes.values()),
        )
    expected = [
        candle[:-1] for candle in build_expected_candles(spark, backlog + new_messages)
    ]
    assert (
        collect_sorted_rows(store.read(CANDLES).filter("symbol != 'OLD'")) == expected
    )
    assert (
        store.count(get_quarantine_table(TRADE_MESSAGES))
        == sum(entry.rejected for entry in offset_entries)
        > 0
    )
    assert not list(Path(progress, "backlog", "released").glob("1-*"))
    with pytest.raises(RateLimitConflictError, match="started with a batch limit"):
        open_feed(topic, progress)


def test_folder_feed_applies_batch_limit_to_new_messages(
    spark, store, topic, progress, monkeypatch
):
    def fake_sleep(seconds: float) -> None:
        sleep_calls.append(seconds)
        if len(sleep_calls) > 1:
            raise InterruptedError
        topic.publish(
            frame(
                spark,
                TRADE_MESSAGES,
                [make_message(offset, "A", 1, 1, at(offset)) for offset in range(3)],
            )
        )

    sleep_calls = []
    feed = open_feed(topic, progress, 2)
    job = build_candle_job(feed.stream, store, progress)
    monkeypatch.setattr("tickspark.streaming.backlog.sleep", fake_sleep)
    with pytest.raises(InterruptedError):
        feed.follow(job, "2 minutes")
    assert sleep_calls == [120, 120]
    assert collect_sorted_rows(job.reports("candles")) == [(0, 2), (1, 1)]


def test_kafka_backlog_starts_from_earliest_offsets_unless_overridden(spark):
    # The broker address is a placeholder; no connection is made.
    topic_url = "kafka://one.invalid:9092/trades"
    starting_offsets = '{"trades": {"0": 7}}'
    expected_options = {
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "500",
        "failOnDataLoss": "false",
    }
    assert (
        open_topic(spark, topic_url).from_start(500).read_options.items()
        >= expected_options.items()
    )
    assert (
        open_topic(spark, topic_url, startingOffsets=starting_offsets)
        .from_start()
        .read_options["startingOffsets"]
        == starting_offsets
    )
    with pytest.raises(ValueError, match="at least one message"):
        open_feed(open_topic(spark, topic_url), "unused", 0)


def test_watermark_permanently_evicts_closed_windows_and_metrics_are_recorded_once_per_batch(
    spark, store, topic, progress
):
    def build_job(failing_batch_id: int | None = None):
        options = {
            "lateness": "2 minutes",
            "table": CANDLES_WITH_TRADE_COUNT,
            "companions": [StateMonitor(store, progress)],
        }
        return build_candle_job(
            topic.follow(), store, progress, fail_on_batch(failing_batch_id), **options
        )

    for batch_id, minutes in enumerate(
        [[0, 0, 1, 3], [0, 10], [0, 0, 0, 1], [1, 1, 9]]
    ):
        rows = [
            make_message(10 * batch_id + n, "A", 1, 1, at(minute), at(20 + batch_id))
            for n, minute in enumerate(minutes)
        ]
        topic.publish(
            frame(spark, TRADE_MESSAGES, [*rows, (1, batch_id, at(20), None)])
        )
        if batch_id == 2:
            with pytest.raises(StreamingQueryException, match="made to fail"):
                build_job(failing_batch_id=2).catch_up()
        build_job().catch_up()

    metrics_df = recorded_measurements(store, progress)
    metric_columns = (
        "message_count",
        "oldest_trade_at",
        "newest_trade_at",
        "watermark",
        "held_candles",
        "lag_seconds",
    )
    assert collect_sorted_rows(metrics_df, "batch", *metric_columns) == [
        (0, 5, at(0), at(3), None, 3, None),
        (1, 3, at(0), at(10), at(1), 3, 20 * 60),
        (2, 5, at(0), at(1), at(8), 1, 14 * 60),
        (3, 4, at(1), at(9), at(8), 2, 15 * 60),
    ]
    assert metrics_df.filter("state_bytes > 0 AND duration_ms > 0").count() == 4
    assert collect_sorted_rows(build_job().reports("late", "state_rows")) == [
        (0, 0, 3),
        (1, 0, 3),
        (2, 3, 1),
        (3, 2, 2),
    ]
    trade_counts = collect_sorted_rows(
        store.read(CANDLES_WITH_TRADE_COUNT), "window_start", "trade_count"
    )
    assert trade_counts == [(at(0), 3), (at(1), 2), (at(3), 1), (at(9), 1), (at(10), 1)]


def test_metrics_are_readable_while_stream_is_idle(spark, store, topic, progress):
    topic.publish(frame(spark, TRADE_MESSAGES, [make_message(0, "A", 1, 1, at(0))]))
    initial_listener_count = len(spark.streams._jsqm.listListeners())
    with build_candle_job(
        topic.follow(), store, progress, companions=[StateMonitor(store, progress)]
    ).running() as query:
        query.processAllAvailable()
        deadline = time.monotonic() + 120
        while collect_sorted_rows(
            recorded_measurements(store, progress), "held_candles"
        ) != [(1,)]:
            assert query.isActive and time.monotonic() < deadline
    assert len(spark.streams._jsqm.listListeners()) == initial_listener_count


def test_sliding_vwap_counts_trade_as_late_if_it_misses_any_window(
    spark, store, progress
):
    arrivals = [(0, 10), (10, 10), (20, 2), (21, 7.5), (22, 8)]
    ticks_df = frame(
        spark,
        RAW_TICKS,
        [(tick_id, "A", 1, 1, at(minute)) for tick_id, minute in arrivals],
    )
    replay = TableReplay(ticks_df, RAW_TICKS, F.floor(F.col("id") / 10))
    job = sliding_vwap_job(replay.stream, store, progress, lateness="2 minutes")
    replay.play(job)
    assert collect_sorted_rows(job.reports("late")) == [(0, 0), (1, 0), (2, 2)]


def test_alert_deduplication_survives_crash_and_prunes_date_partitions(
    spark, store, topic, progress, monkeypatch
):
    def build_job():
        return build_candle_job(
            topic.follow(),
            store,
            progress,
            LiveAnomalyDetector(store, once_per_candle=True),
        )

    def publish_trades(first_offset: int, symbols: str, price: int) -> None:
        rows = [
            make_message(offset, symbol, price, 0, at(0))
            for offset, symbol in enumerate(symbols, first_offset)
        ]
        topic.publish(frame(spark, TRADE_MESSAGES, rows))

    def record_then_fail(*args, **kwargs):
        original_record(*args, **kwargs)
        raise RuntimeError("made to fail")

    original_record = AnomalyLog.record
    history = [
        candle
        for symbol in "ABC"
        for candle in make_flat_candles(symbol, [10] * 9, 0, first_minute=-9)
    ]
    existing_anomalies = [
        (1, "B", at(1), "price", 3, at(0)),
        (2, "A", at(days=-30), "price", 3, at(days=-30)),
    ]
    store.append(CANDLES, frame(spark, CANDLES, history))
    store.append(ANOMALIES, frame(spark, ANOMALIES, existing_anomalies))
    publish_trades(0, "AB", 20)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made to fail"
    ):
        patch.setattr(AnomalyLog, "record", record_then_fail)
        build_job().catch_up()
    resumed_job = build_job()
    resumed_job.catch_up()

    old_partition_dir = Path(store.path(ALERTED_CANDLES), "utc_day=2023-12-02")
    for file in [
        *Path(store.path(ANOMALIES)).rglob("part-*"),
        next(old_partition_dir.glob("part-*")),
    ]:
        file.write_bytes(b"spoilt on purpose")
    publish_trades(10, "ABC", 30)
    resumed_job.catch_up()
    assert collect_sorted_rows(store.read(OUTBOX), "id", "symbol", "ohlcv_ref") == [
        (3, "A", at(0)),
        (4, "C", at(0)),
    ]


def test_seed_trades_produce_same_candles_as_full_tick_history(spark):
    rows = make_random_messages(3, {0: range(200), 1: range(200)})
    trades_df = filter_valid(decode_messages(frame(spark, TRADE_MESSAGES, rows)))
    seed_df = build_seed_trades(trades_df.filter("topic_offset % 3 > 0"))
    merged_df = seed_df.unionByName(
        trades_df.filter("topic_offset % 3 = 0"), allowMissingColumns=True
    ).fillna({"stands_for": 1})
    candles_df = build_candles(merged_df, MESSAGE_ORDER, F.sum("stands_for")).drop(
        "trade_count"
    )
    assert seed_df.count() <= 4 * 6
    assert collect_sorted_rows(candles_df) == build_expected_candles(spark, rows)


def test_recovered_stream_produces_same_candles_as_uninterrupted_stream(
    spark, store, tmp_path, topic, progress
):
    def build_recovery_job(failing_batch_id: int | None = None):
        seed = RecoverySeed(store, progress).prepare()
        options = {
            "table": RECOVERED_CANDLES,
            "seed": seed.trades(),
            "companions": [TickLogger(store)],
        }
        return build_candle_job(
            seed.beyond(retained_topic.follow()),
            store,
            progress,
            fail_on_batch(failing_batch_id),
            **options,
        )

    rows = [
        *make_random_messages(4, {0: range(60), 1: range(60), 2: range(45, 60)}),
        make_message(-1, "ONCE", 1, 1, at(0)),
    ]
    topic.publish(frame(spark, TRADE_MESSAGES, [row for row in rows if row[1] < 30]))
    lost_checkpoint_dir = str(tmp_path / "lost")
    build_candle_job(
        topic.follow(),
        store,
        lost_checkpoint_dir,
        table=CANDLES_WITH_TRADE_COUNT,
        companions=[TickLogger(store)],
    ).catch_up()
    store.upsert(CANDLES, frame(spark, CANDLES, make_flat_candles("ONCE", [99])))
    with pytest.raises(ValueError, match="fresh progress"):
        RecoverySeed(store, lost_checkpoint_dir).prepare()

    retained_topic = FolderTopic(spark, str(tmp_path / "retained"))
    retained_topic.publish(
        frame(spark, TRADE_MESSAGES, [row for row in rows if 15 <= row[1] < 50])
    )
    with pytest.raises(StreamingQueryException, match="made to fail"):
        build_recovery_job(failing_batch_id=0).catch_up()
    build_recovery_job().catch_up()
    retained_topic.publish(
        frame(spark, TRADE_MESSAGES, [row for row in rows if row[1] >= 50])
    )
    build_recovery_job().catch_up()

    expected = build_expected_candles(spark, rows)
    assert collect_sorted_rows(store.read(CANDLES_WITH_TRADE_COUNT)) == expected
    assert collect_sorted_rows(store.read(TICK_LOG), "id") == [
        (n + 1,) for n in range(sum(candle[-1] for candle in expected))
    ]


def test_build_candles_uses_hash_aggregation_and_orders_extreme_partitions_and_offsets(
    spark,
):
    sort_keys = [
        (0, 2**31 - 1, 2**63 - 1),
        (1, -(2**31), 2**63 - 1),
        (1, 0, -(2**63)),
        (1, 0, 0),
        (1, 1, -(2**63)),
    ]
    sort_keys += [(59_999, 2**62, 0)]
    rows = [
        (
            partition,
            *make_message(
                offset, f"from {start_index}", price, 1, at(milliseconds=elapsed_ms)
            )[1:],
        )
        for start_index in range(len(sort_keys) - 1)
        for price, (elapsed_ms, partition, offset) in enumerate(
            sort_keys[start_index : start_index + 2]
        )
    ]
    candles_df = build_candles(
        filter_valid(decode_messages(frame(spark, TRADE_MESSAGES, rows[::-1]))),
        MESSAGE_ORDER,
    )
    assert collect_sorted_rows(candles_df, "open_price", "close_price") == [(0, 1)] * 5
    assert (
        "SortAggregate"
        not in candles_df._jdf.queryExecution().executedPlan().toString()
    )
