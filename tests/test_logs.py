"""Tests for auto-increment IDs, tick log retention and quarantine redrive. Payload format errors are synthetic."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import at, frame, make_message, millis, collect_sorted_rows
from tickspark.jobs.anomaly_log import AnomalyLog
from tickspark.jobs.loading import quarantine_rejected_rows
from tickspark.jobs.redrive import (
    CORRECTED_CANDLES,
    SETTLED_MESSAGES,
    RedriveResult,
    redrive_messages,
    get_unsettled_messages,
)
from tickspark.jobs.serial_log import IdsExhausted, AutoIncrementLog
from tickspark.jobs.tick_log import (
    ExpiryResult,
    TickLog,
    expire_ticks,
    build_candles_from_log,
)
from tickspark.operators.messages import filter_valid, decode_messages, repair_messages
from tickspark.operators.serials import add_row_numbers
from tickspark.session import overridden, unique_name
from tickspark.sources.sinks import open_store
from tickspark.sources.tables import (
    ANOMALIES,
    CANDLES,
    RAW_TICKS,
    TICK_LOG,
    TRADE_MESSAGES,
)

INT_ID_TICKS = RAW_TICKS.with_columns(id="int")


@pytest.fixture
def new_store(spark, tmp_path, derby_url):
    return lambda sink: open_store(
        spark,
        sink,
        derby_url if sink == "jdbc" else str(tmp_path / unique_name("store")),
    )


def fail_once(monkeypatch, store, method_name: str, target_table) -> None:
    """Patch a store method to raise ``OSError`` on its next call for ``target_table``."""
    original_method = getattr(store, method_name)

    def fail_on_target_table(table, *args, **kwargs):
        if table.name != target_table.name:
            return original_method(table, *args, **kwargs)
        monkeypatch.setattr(store, method_name, original_method)
        raise OSError("made to fail")

    monkeypatch.setattr(store, method_name, fail_on_target_table)


def trades(spark, offsets):
    rows = [make_message(offset, "A", offset, 1, at(0)) for offset in offsets]
    return filter_valid(decode_messages(frame(spark, TRADE_MESSAGES, rows)))


def test_row_numbers_are_contiguous_across_partitions(spark):
    df = spark.range(0, 9_000, numPartitions=9).filter("id NOT BETWEEN 1000 AND 3500")
    odd_result = add_row_numbers(df, "place", only=F.col("id") % 2 == 1)
    assert len(odd_result.rows.inputFiles()) > 5
    assert collect_sorted_rows(odd_result.rows.filter("id % 2 = 1"), "place") == [
        (row_number,) for row_number in range(1, odd_result.count + 1)
    ]
    assert (
        odd_result.rows.filter("place IS NULL").count()
        == df.count() - odd_result.count
        == 3_249
    )
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        sorted_df = add_row_numbers(spark.range(5_000).sort(F.desc("id")), "place").rows
    assert len(sorted_df.inputFiles()) > 1
    assert sorted_df.filter("place + id != 5000").isEmpty()


def test_anomaly_ids_stay_sequential_across_writes_replays_and_restarts(
    spark, new_store
):
    def make_anomalies(*minutes: int):
        return frame(
            spark,
            ANOMALIES,
            [(0, "A", at(9), "price", 3, at(minute)) for minute in minutes],
        ).drop("id")

    store = new_store("parquet")
    log = AnomalyLog(store)
    assert [
        log.record(make_anomalies(*minutes)).added
        for minutes in ((1, 2, 3), (1, 2, 3), (3, 4))
    ] == [3, 0, 1]
    assert AnomalyLog(store).record(make_anomalies(4, 5)).added == 1
    assert collect_sorted_rows(store.read(ANOMALIES), "id") == [
        (1,),
        (2,),
        (3,),
        (4,),
        (5,),
    ]


@pytest.mark.parametrize("sink", ["catalog", "jdbc"])
def test_append_to_table_without_offsets_is_idempotent_after_partial_write(
    spark, new_store, monkeypatch, sink
):
    store = new_store(sink)
    store.append(INT_ID_TICKS, frame(spark, RAW_TICKS, [(40, "OLD", 1, 1, at(0))]))
    fail_once(monkeypatch, store, "append", TICK_LOG)
    with pytest.raises(OSError):
        TickLog(store).append(trades(spark, [1, 2, 3]))
    store.append(INT_ID_TICKS, frame(spark, RAW_TICKS, [(42, "A", 2, 1, at(0))]))
    log = TickLog(store)
    assert [
        log.append(trades(spark, offsets)) for offsets in ([3, 2, 1], [1, 2, 3], [4])
    ] == [2, 0, 1]
    assert collect_sorted_rows(store.read(RAW_TICKS), "id", "price") == [
        (40, 1),
        (41, 1),
        (42, 2),
        (43, 3),
        (44, 4),
    ]
    assert store.declared(TICK_LOG).columns == INT_ID_TICKS.columns


@pytest.mark.parametrize("sink", ["catalog", "jdbc"])
def test_int32_id_overflow_raises_before_writing(spark, new_store, sink):
    store = new_store(sink)
    store.append(
        INT_ID_TICKS, frame(spark, RAW_TICKS, [(2**31 - 3, "OLD", 1, 1, at(0))])
    )
    log = TickLog(store)
    with pytest.raises(IdsExhausted, match=r"raw_ticks.id \(int\)"):
        log.append(trades(spark, [1, 2, 3]))
    assert log.append(trades(spark, [1, 2])) == 2
    assert collect_sorted_rows(store.read(RAW_TICKS), "id") == [
        (2**31 - 3,),
        (2**31 - 2,),
        (2**31 - 1,),
    ]


def test_logged_ticks_break_ties_by_offset_not_batch_order(spark, new_store):
    store = new_store("parquet")
    log = TickLog(store)
    assert [log.append(trades(spark, offsets)) for offsets in ([7], [7, 3])] == [1, 1]
    assert collect_sorted_rows(store.read(TICK_LOG), "id", "topic_offset") == [
        (1, 7),
        (2, 3),
    ]
    assert collect_sorted_rows(
        build_candles_from_log(store.read(TICK_LOG)), "open_price", "close_price"
    ) == [(3, 7)]


EXPIRING_TICKS = [
    (90, "A", 5, 1, at(seconds=30)),
    (2, "A", 7, -3, at(seconds=30)),
    (3, "A", 0, 4, at(seconds=10)),
    (4, "A", 9, None, at(seconds=5)),
    (5, None, 9, 1, at(0)),
    (6, "A", 9, 1, at(days=1)),
]
RETAINED_TICKS = [
    (7, "A", 1, 1, at(days=4)),
    (8, "A", 1, 1, at(days=4)),
    (9, None, None, None, at(days=4)),
    (10, "B", 2, 2, at(days=9)),
]
EXISTING_CANDLE = ("A", at(days=1), None, None, None, None, 77)


def seed_store_with_old_ticks(spark, store):
    store.append(CANDLES, frame(spark, CANDLES, [EXISTING_CANDLE]))
    for rows in (EXPIRING_TICKS + RETAINED_TICKS[:1], RETAINED_TICKS[1:]):
        store.append(RAW_TICKS, frame(spark, RAW_TICKS, rows), known_new=True)
    return store


def assert_expired(store) -> None:
    assert collect_sorted_rows(store.read(RAW_TICKS)) == RETAINED_TICKS
    assert collect_sorted_rows(store.read(CANDLES)) == [
        ("A", at(0), 0, 7, 0, 5, 2),
        EXISTING_CANDLE,
    ]


@pytest.mark.parametrize("sink", ["parquet", "catalog", "jdbc"])
def test_expiry_backfills_missing_candles_and_prevents_id_reuse(spark, new_store, sink):
    store = seed_store_with_old_ticks(spark, new_store(sink))
    retained_days = ["2024-01-05", "2024-01-10"]
    assert expire_ticks(store, 2) == ExpiryResult(
        retained_days, ["2024-01-01", "2024-01-02"], 1
    )
    assert expire_ticks(store, 2) == ExpiryResult(retained_days, [], 0)
    assert_expired(store)
    assert collect_sorted_rows(
        AutoIncrementLog(store, RAW_TICKS)
        .append(frame(spark, RAW_TICKS, RETAINED_TICKS[:1]))
        .rows,
        "id",
    ) == [(91,)]


def test_expiry_reclaims_disk_space_and_rerun_leaves_files_unchanged(spark, new_store):
    def list_data_files() -> list[Path]:
        return sorted(
            Path(store.root.removeprefix("file:"), "raw_ticks").rglob("part-*")
        )

    store = seed_store_with_old_ticks(spark, new_store("catalog"))
    expire_ticks(store, 2)
    compacted_files = list_data_files()
    assert [file.parent.name for file in compacted_files] == [
        "utc_day=2024-01-05",
        "utc_day=2024-01-10",
    ]
    expire_ticks(open_store(spark, "catalog", store.root), 2)
    assert list_data_files() == compacted_files
    with pytest.raises(ValueError, match="At least one day"):
        expire_ticks(store, 0)


def test_expiry_recovers_from_failure_at_each_step(spark, new_store, monkeypatch):
    store = seed_store_with_old_ticks(spark, new_store("catalog"))
    for method_name in ("append", "drop_days", "compact", "_overwrite"):
        fail_once(
            monkeypatch,
            store,
            method_name,
            CANDLES if method_name == "append" else TICK_LOG,
        )
        with pytest.raises(OSError):
            expire_ticks(store, 2)
        assert (
            collect_sorted_rows(store.read(RAW_TICKS).filter("id BETWEEN 7 AND 10"))
            == RETAINED_TICKS
        )
        if method_name == "drop_days":
            store.replace(
                RAW_TICKS, frame(spark, RAW_TICKS, EXPIRING_TICKS[:1]), ["2024-01-01"]
            )
    for file in Path(
        store.root.removeprefix("file:"), "raw_ticks", "utc_day=2024-01-05"
    ).glob("part-*"):
        file.write_bytes(b"lost on purpose")
    expire_ticks(store, 2)
    assert_expired(store)


def test_repair_fixes_only_key_casing_decimal_commas_and_quoted_timestamps(spark):
    expected_by_payload = {
        '{"SYMBOL": "Ab", "Price": "1,5", "quantity": 2, "timestamp": "60000"}': (
            "Ab",
            1.5,
            2,
        ),
        '{"symbol": "A", "price": 1e2, "quantity": "0,25", "Timestamp": -5, "x": {"X": 1, "x": 2}}': (
            "A",
            100,
            0.25,
        ),
        '{"symbol": "A", "Symbol": "B", "price": "1,5", "quantity": "1", "timestamp": 5}': None,
        '{"symbol": "A", "price": "1,5", "quantity": "1", "timestamp": 5, "x": 1, "X": 1}': None,
        '{"symbol": "A", "price": "-1,5", "quantity": "1", "timestamp": 5}': None,
        '{"symbol": "A", "price": "1,000,5", "quantity": "1", "timestamp": 5}': None,
        '{"symbol": "A", "price": "1,5\\n", "quantity": "1", "timestamp": 5}': None,
        '{"symbol": "A", "price": "1", "quantity": "1", "timestamp": "-5"}': None,
        '{"symbol": "A", "price": "1", "quantity": "1", "timestamp": "５"}': None,
        '{"Symbol": "A", "price": "1", "quantity": "1", "timestamp": 5.0}': None,
        '{"Symbol": 7, "price": "1", "quantity": "1", "timestamp": 5}': None,
        '{"symbol": "A", "PRİCE": "1", "quantity": "1", "timestamp": 5}': None,
        '{"Symbol": "A", "price": "1", "quantity": "1", "timestamp": 5} and more': None,
        None: None,
    }
    messages_df = frame(
        spark,
        TRADE_MESSAGES,
        [
            (0, offset, at(0), payload)
            for offset, payload in enumerate(expected_by_payload)
        ],
    )
    decoded_rows = collect_sorted_rows(
        decode_messages(repair_messages(messages_df)),
        "topic_offset",
        "symbol",
        "price",
        "quantity",
    )
    assert [row[1:] for row in decoded_rows] == [
        trade or (None, None, None) for trade in expected_by_payload.values()
    ]


def test_interrupted_or_repeated_redrive_counts_each_trade_exactly_once(
    spark, new_store, monkeypatch
):
    def ingest_messages(*rows: tuple) -> None:
        decoded_df = decode_messages(frame(spark, TRADE_MESSAGES, rows))
        quarantine_rejected_rows(store, TRADE_MESSAGES, decoded_df)
        TickLog(store).append(filter_valid(decoded_df))

    store = new_store("parquet")
    prices = [("A", "3,5"), ("A", 5), ("B", "1,5"), ("C", "n/a"), ("C", 9)]
    ingest_messages(
        *(
            make_message(offset, symbol, price, 2, at(0))
            for offset, (symbol, price) in enumerate(prices)
        )
    )
    store.upsert(CANDLES, build_candles_from_log(store.read(TICK_LOG)))
    store.upsert(CANDLES, frame(spark, CANDLES, [("B", at(0), 1, 1, 1, 1, 500)]))
    for method_name, table in (("upsert", CANDLES), ("append", SETTLED_MESSAGES)):
        fail_once(monkeypatch, store, method_name, table)
        with pytest.raises(OSError):
            redrive_messages(store)
    assert redrive_messages(store) == RedriveResult(recovered=1, left=2, unbacked=1)
    ingest_messages(
        (
            0,
            9,
            at(3),
            f'{{"Symbol": "A", "price": "4", "quantity": "1", "timestamp": "{millis(at(0))}"}}',
        )
    )
    assert redrive_messages(store) == RedriveResult(recovered=1, left=2, unbacked=1)
    assert collect_sorted_rows(store.read(CORRECTED_CANDLES).drop("window_start")) == [
        ("A", 3.5, 5, 3.5, 4, 5, 3, 2),
        ("B", 1, 1, 1, 1, 500, None, None),
        ("C", 9, 9, 9, 9, 2, None, None),
    ]
    assert collect_sorted_rows(
        get_unsettled_messages(store), "topic_offset", "reject_reason"
    ) == [(2, "bad_price"), (3, "bad_price")]
