"""End-to-end tests that run CLI commands in sequence, as an operator would."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import DataFrame

from tests.support import (
    assert_same_rows,
    at,
    frame,
    make_message,
    query_recording,
    collect_sorted_rows,
)
from tickspark import cli
from tickspark.plans.specifications import load_specification
from tickspark.session import unique_name
from tickspark.sources.file_store import FileStore
from tickspark.sources.tables import (
    ANOMALIES,
    CANDLES,
    HOURLY_CANDLES,
    RAW_TICKS,
    TRADE_MESSAGES,
)
from tickspark.sources.topics import FolderTopic
from tickspark.sources.transports import FolderTransport
from tickspark.streaming.market import TICKER


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    monkeypatch.setenv(cli.STORE_ENV_VAR, str(tmp_path / "store"))
    monkeypatch.setenv(cli.WEBHOOK_ENV_VAR, str(tmp_path / "hook"))
    return lambda *args: cli.main([str(arg) for arg in args], spark)


def test_end_to_end_from_frames_to_alerts_and_validated_models(
    spark, run, tmp_path, awkward_dir
):
    store = FileStore(spark, str(tmp_path / "store"))
    topic_dir = tmp_path / "topic"
    frames_dir = tmp_path / "frames"
    frames_dir.mkdir()
    shutil.copy(f"{awkward_dir}/feed_frames.parquet", frames_dir)
    pairs_path = f"{awkward_dir}/trading_pairs.parquet"

    assert run("init") == 0
    assert (
        run(
            "publish",
            "--frames",
            frames_dir,
            "--pairs",
            pairs_path,
            "--topic",
            topic_dir,
            "--progress",
            tmp_path / "publish",
            "--once",
        )
        == 0
    )
    assert (
        run("stream", "--topic", topic_dir, "--progress", tmp_path / "stream", "--once")
        == 0
    )
    assert run("models", "all") == 0
    expected_hourly = query_recording(
        awkward_dir, load_specification("frames_to_hourly_report")
    ).select(list(HOURLY_CANDLES.columns))
    assert_same_rows(store.read(HOURLY_CANDLES).toArrow(), expected_hourly)
    assert run("deliver") == 0
    assert (
        collect_sorted_rows(
            FolderTransport(spark, str(tmp_path / "hook")).received(), "id"
        )
        == collect_sorted_rows(store.read(ANOMALIES), "id")
        != []
    )

    streamed_candles = collect_sorted_rows(store.read(CANDLES))
    assert (
        run(
            "archive",
            "--topic",
            topic_dir,
            "--progress",
            tmp_path / "archive",
            "--once",
        )
        == 0
    )
    assert run("backfill", "candles") == 0
    assert collect_sorted_rows(store.read(CANDLES)) == streamed_candles
    assert run("replay", "--topic", tmp_path / "again") == 0
    assert FolderTopic(spark, str(tmp_path / "again")).read().count() == store.count(
        RAW_TICKS
    )

    assert (
        run(
            "monitor",
            "ticker",
            "--source",
            store.path(RAW_TICKS),
            "--progress",
            tmp_path / "ticker",
            "--once",
        )
        == 0
    )
    assert collect_sorted_rows(store.read(TICKER), "symbol") == collect_sorted_rows(
        store.read(CANDLES).select("symbol").distinct()
    )


def test_failed_model_test_returns_nonzero_exit_code(run, awkward_dir):
    assert run("init", "--recording", awkward_dir) == 0
    assert [run("models", action) for action in ("build", "test")] == [0, 1]


def test_runs_named_plan_against_store(spark, run, tmp_path, awkward_dir):
    assert run("init", "--recording", awkward_dir) == 0
    assert (
        run(
            "run",
            "daily_top_movers",
            "--recording",
            tmp_path / "store",
            "--result",
            tmp_path / "result",
        )
        == 0
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "result")).toArrow(),
        query_recording(awkward_dir, load_specification("daily_top_movers")),
    )


def test_rejects_unknown_sink_in_env_var(run, monkeypatch):
    monkeypatch.setenv(cli.SINK_ENV_VAR, "warehouse")
    with pytest.raises(ValueError, match="Unknown sink"):
        run("init")


def test_catalog_sink_end_to_end_from_backlog_to_retention(
    spark, run, tmp_path, monkeypatch, capsys
):
    def run_and_read(*command) -> DataFrame:
        result_path = str(tmp_path / unique_name("result"))
        assert run(*command, "--result", result_path) == 0
        return spark.read.parquet(result_path)

    def publish_trades(*trades: tuple) -> None:
        rows = [
            make_message(offset, "A", price, 1, at(days=day))
            for offset, price, day in trades
        ]
        FolderTopic(spark, str(tmp_path / "topic")).publish(
            frame(spark, TRADE_MESSAGES, rows)
        )

    monkeypatch.setenv(cli.SINK_ENV_VAR, "catalog")
    monkeypatch.setenv(cli.STORE_ENV_VAR, str(tmp_path / unique_name("market")))
    monkeypatch.delenv(cli.WEBHOOK_ENV_VAR)
    progress_args = ("--progress", tmp_path / "progress")
    stream_args = (
        "stream",
        "--topic",
        tmp_path / "topic",
        *progress_args,
        "--log-ticks",
        "--once",
    )
    assert run("models", "build") == 0
    publish_trades((1, 5, 0), (2, 6, 1), (3, "7,5", 1))
    assert run(*stream_args, "--batch-limit", 2, "--measure") == 0
    assert collect_sorted_rows(
        run_and_read("status", "offsets", *progress_args), "first_offset", "last_offset"
    ) == [(1, 2), (3, 3)]
    assert collect_sorted_rows(
        run_and_read("status", "measurements", *progress_args), "batch", "held_candles"
    ) == [(0, 2), (1, 2)]
    assert run(*stream_args) == 1

    assert run("redrive") == 0
    assert "Recovered 1 messages and left 0." in capsys.readouterr().out
    publish_trades((4, 8, 1))
    assert run(*stream_args, "--fresh", "--recover") == 0
    assert run("expire", "--keep-days", 1) == 0
    assert collect_sorted_rows(
        run_and_read("show", "ohlcv_1h"), "open_price", "close_price", "volume"
    ) == [(5, 5, 1), (6, 8, 3)]
    assert run_and_read("show", "ohlcv_1h", "--last-day", "2024-01-01").count() == 1
    assert run_and_read(
        "review", "--first-day", "2024-01-01", "--last-day", "2024-01-02"
    ).isEmpty()
