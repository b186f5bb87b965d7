"""Streaming tests for late data, varying micro-batch boundaries, and crashes between a batch's writes and its commit."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    at,
    make_flat_candles,
    frame,
    make_message,
    query_recording,
    collect_sorted_rows,
)
from tickspark.jobs.outbox import OUTBOX
from tickspark.operators.messages import APPEND_ORDER
from tickspark.plans import candle_streams
from tickspark.plans.catalog import all_plans
from tickspark.plans.specifications import load_specification
from tickspark.session import new_scratch_path
from tickspark.sources.file_store import FileStore
from tickspark.sources.sinks import open_store
from tickspark.sources.tables import (
    ANOMALIES,
    CANDLES,
    TRADE_MESSAGES,
    get_quarantine_table,
)
from tickspark.sources.topics import KafkaTopic, open_topic
from tickspark.streaming import candles
from tickspark.streaming.detection import build_alerting_job
from tickspark.streaming.replay import TableReplay
from tickspark.streaming.runner import StreamJob, resolve_checkpoint_dir

REPLAY_PLAN_OPTIONS = {
    "archive_raw_ticks": {"deliveries": 3},
    "monitor_stream_state": {},
    "publish_trade_feed": {"deliveries": 3},
    "stream_alert_cooldown": {"deliveries": 9},
    "stream_anomalies_to_alerts": {},
    "stream_anomaly_summary": {"deliveries": 3},
    "stream_candle_revisions": {},
    "stream_candles_to_store": {"deliveries": 3},
    "stream_candles_with_lateness": {},
    "stream_dedupe_feed_trades": {"deliveries": 3},
    "stream_finished_candle_anomalies": {"deliveries": 3},
    "stream_first_alerts": {},
    "stream_latest_ticker": {"deliveries": 3},
    "stream_price_volume_confirmations": {"deliveries": 9},
    "stream_sliding_vwap": {"deliveries": 3},
    "stream_trade_bursts": {"deliveries": 3},
}


@pytest.fixture
def store(spark, tmp_path):
    return FileStore(spark, str(tmp_path / "store"))


def make_replay(spark, *batches) -> TableReplay:
    """Build a replay with one micro-batch per list of (price, trade time) tuples."""
    rows = [
        make_message(100 * batch_id + index, "A", price, 1, trade_time)
        for batch_id, batch in enumerate(batches)
        for index, (price, trade_time) in enumerate(batch)
    ]
    return TableReplay(
        frame(spark, TRADE_MESSAGES, rows),
        TRADE_MESSAGES,
        F.floor(F.col("topic_offset") / 100),
    )


@pytest.fixture(scope="module")
def crashed_results(spark, awkward_dir, sample_dir):
    """Return a future per plan, crashing and restarting each job once after its second batch finishes writing."""
    original_process = StreamJob._process
    original_catch_up = StreamJob.catch_up

    def process_and_crash_once(job, batch_df, batch_id):
        original_process(job, batch_df, batch_id)
        if batch_id == 1 and not hasattr(job, "crashed"):
            job.crashed = True
            raise RuntimeError("made to fail")

    def catch_up_with_retry(job):
        try:
            return original_catch_up(job)
        except StreamingQueryException as error:
            assert "made to fail" in str(error)
            crashed_jobs.append(job)
            return original_catch_up(job)

    def run_plan(name: str):
        return all_plans()[name](
            spark.newSession(), awkward_dir, **REPLAY_PLAN_OPTIONS[name]
        ).toArrow()

    crashed_jobs = []
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(6) as pool:
        patch.setattr(StreamJob, "_process", process_and_crash_once)
        patch.setattr(StreamJob, "catch_up", catch_up_with_retry)
        futures = {name: pool.submit(run_plan, name) for name in REPLAY_PLAN_OPTIONS}
        pool.shutdown()
    assert len(crashed_jobs) == len(REPLAY_PLAN_OPTIONS)
    return futures


@pytest.mark.parametrize("name", REPLAY_PLAN_OPTIONS)
def test_results_are_unaffected_by_batch_boundaries_and_retries(
    crashed_results, awkward_dir, name
):
    assert_same_rows(
        crashed_results[name].result(),
        query_recording(awkward_dir, load_specification(name)),
    )


LATE_TRADES = (
    [(100, at(seconds=10))],
    [(90, at(seconds=5)), (110, at(10))],
    [(111, at(11))],
    [(120, at(seconds=50))],
)


def test_late_trades_revise_candles_without_watermark(spark, store):
    replay = make_replay(spark, *LATE_TRADES)
    replay.play(
        candles.revision_logger(
            replay.stream, store, new_scratch_path(spark, "progress")
        )
    )
    revisions_df = store.read(candles.CANDLE_REVISIONS)
    assert collect_sorted_rows(
        revisions_df, "window_start", "trade_count", "open_price", "close_price"
    ) == [
        (at(0), 1, 100, 100),
        (at(0), 2, 90, 100),
        (at(0), 3, 90, 120),
        (at(10), 1, 110, 110),
        (at(11), 1, 111, 111),
    ]


def test_watermark_stops_revisions_and_arrival_order_determines_open_price(
    spark, store
):
    arrivals = [
        (price, trade_time, batch_id)
        for batch_id, batch in enumerate(LATE_TRADES)
        for price, trade_time in batch
    ]
    rows = [
        make_message(index, "A", price, 1, trade_time, at(20 + batch_id))
        for index, (price, trade_time, batch_id) in enumerate(arrivals)
    ]
    replay = TableReplay(
        frame(spark, TRADE_MESSAGES, rows),
        TRADE_MESSAGES,
        F.unix_seconds("appended_at"),
    )
    checkpoint_dir = new_scratch_path(spark, "progress")
    replay.play(
        candles.build_candle_job(
            replay.stream,
            store,
            checkpoint_dir,
            lateness="2 minutes",
            order=APPEND_ORDER,
        )
    )
    assert collect_sorted_rows(
        store.read(CANDLES), "window_start", "open_price", "close_price"
    )[0] == (at(0), 100, 90)


def test_closed_candle_is_not_revised_and_dropped_late_trade_is_reported(spark, store):
    replay = make_replay(spark, *LATE_TRADES)
    job = candles.closed_candle_job(
        replay.stream, store, new_scratch_path(spark, "progress")
    )
    replay.play(job)
    assert collect_sorted_rows(
        store.read(candles.CLOSED_CANDLES),
        "window_start",
        "trade_count",
        "open_price",
        "close_price",
    ) == [(at(0), 2, 90, 100)]
    assert job.total("late") == 1


def test_closed_candles_include_at_least_their_on_time_trades(spark, sample_dir):
    closed_candles = (
        candle_streams.stream_closed_candles(spark, sample_dir, deliveries=3)
        .toArrow()
        .to_pylist()
    )
    bounds = query_recording(
        sample_dir,
        f"""
        SELECT symbol, window_start, count(*) FILTER (on_time) AS fewest, count(*) AS most,
            bool_or(on_time AND window_start + INTERVAL 3 MINUTES < newest) AS required
        FROM (
            SELECT *, max(trade_time) OVER () AS newest,
                max(trade_time) OVER (ORDER BY appended_at) < trade_time + INTERVAL 2 MINUTES AS on_time
            FROM ({load_specification("valid_trades")})
        )
        GROUP BY symbol, window_start
        """,
    ).to_pylist()
    trade_counts = {
        (row["symbol"], row["window_start"]): row["trade_count"]
        for row in closed_candles
    }
    assert len(trade_counts) == len(closed_candles)
    for bound in bounds:
        count = trade_counts.pop((bound["symbol"], bound["window_start"]), None)
        assert (
            not bound["required"]
            if count is None
            else bound["fewest"] <= count <= bound["most"]
        )
    assert not trade_counts


@pytest.mark.parametrize(
    ("sink", "once_per_candle", "detections"), [("jdbc", False, 2), ("json", True, 1)]
)
def test_revised_candle_alerts_again_unless_once_per_candle_is_set(
    spark, tmp_path, derby_url, sink, once_per_candle, detections
):
    store = open_store(spark, sink, derby_url if sink == "jdbc" else str(tmp_path))
    store.upsert(
        CANDLES,
        frame(spark, CANDLES, make_flat_candles("A", [10] * 9, first_minute=-9)),
    )
    replay = make_replay(spark, [(20, at(0)), ("n/a", at(0))], [(30, at(seconds=1))])
    job = build_alerting_job(
        replay.stream,
        store,
        new_scratch_path(spark, "progress"),
        once_per_candle=once_per_candle,
    )
    replay.play(job)

    price_anomalies = collect_sorted_rows(
        store.read(ANOMALIES).filter("anomaly_type = 'price'"),
        "id",
        "ohlcv_ref",
        "z_score",
    )
    assert [row[1:] for row in price_anomalies] == [(at(0), 3)] * detections
    assert collect_sorted_rows(store.read(OUTBOX), "id") == collect_sorted_rows(
        store.read(ANOMALIES), "id"
    )
    assert collect_sorted_rows(
        store.read(get_quarantine_table(TRADE_MESSAGES)), "reject_reason"
    ) == [("bad_price",)]
    assert collect_sorted_rows(job.reports("candles", "rejected")) == [
        (0, 1, 1),
        (1, 1, 0),
    ]


def test_live_job_posts_one_alert_per_logged_anomaly(spark, awkward_dir, store):
    posted_alerts_df = candle_streams.live_topic_to_webhook(
        spark, awkward_dir, store.root
    )
    assert (
        collect_sorted_rows(posted_alerts_df, "id")
        == collect_sorted_rows(store.read(ANOMALIES), "id")
        != []
    )
    assert_same_rows(
        store.read(CANDLES).toArrow(),
        query_recording(awkward_dir, load_specification("stream_candles_to_store")),
    )


def test_fresh_start_switches_to_new_checkpoint_dir_and_keeps_old_one(spark, tmp_path):
    checkpoint_dirs = [
        resolve_checkpoint_dir(spark, str(tmp_path), fresh=fresh)
        for fresh in (False, False, True, False)
    ]
    assert (
        checkpoint_dirs[0]
        == checkpoint_dirs[1]
        != checkpoint_dirs[2]
        == checkpoint_dirs[3]
    )
    assert len(list(tmp_path.iterdir())) == 2


def test_kafka_source_starts_from_latest_offsets_and_tolerates_data_loss(spark):
    # The broker addresses are placeholders; no connection is made.
    topic = open_topic(spark, "kafka://one.invalid:9092,two.invalid:9092/trades")
    assert topic.read_options == {
        "kafka.bootstrap.servers": "one.invalid:9092,two.invalid:9092",
        "subscribe": "trades",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
    }
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    records_df = spark.createDataFrame(
        [(None, "{é}".encode(), "trades", 3, 41, at(0))], schema
    )
    assert collect_sorted_rows(KafkaTopic.as_messages(records_df)) == [
        (3, 41, at(0), "{é}")
    ]
