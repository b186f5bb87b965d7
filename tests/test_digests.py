"""Tests for digest delivery after a webhook outage. The URL is fake and no network requests are made."""

from __future__ import annotations

import urllib.error

import pytest
from pyspark.sql import functions as F

from tests.support import at, frame, collect_sorted_rows
from tickspark import cli
from tickspark.jobs.digests import DIGESTED_ALERTS, deliver_digests
from tickspark.jobs.outbox import DispatchResult, Outbox
from tickspark.operators.alerts import body_content
from tickspark.sources.file_store import FileStore
from tickspark.sources.tables import ANOMALIES
from tickspark.sources.transports import FolderTransport, Webhook, WebhookTransport

ANOMALY_ROWS = [
    (1, "A", at(-1), "price", 2.5, at(-2)),
    (2, "A", at(1), "volume", -4.25, at(0)),
    (3, "A", at(2), "price", 3, at(1)),
    (4, "B", at(3), "price", -3, at(2)),
    (5, "B", at(3), "volume", 3, at(2)),
    (6, "C", at(4), "price", 3, at(3)),
    (7, "A", at(10), "price", 9, at(9)),
]


@pytest.fixture
def store(spark, tmp_path):
    file_store = FileStore(spark, str(tmp_path / "store"))
    Outbox(file_store).queue(frame(spark, ANOMALIES, ANOMALY_ROWS))
    return file_store


@pytest.fixture
def hook(spark, tmp_path):
    return FolderTransport(spark, str(tmp_path / "hook"))


def get_pending_ids(store) -> list[int]:
    return [
        alert_id for (alert_id,) in collect_sorted_rows(Outbox(store).pending(), "id")
    ]


def test_digests_are_resent_after_crash_but_not_after_success(store, hook, monkeypatch):
    def failing_append(*_, **__):
        raise ConnectionError("made to fail")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(store, "append", failing_append)
        deliver_digests(store, hook, F.lit(at(10)))
    assert len(get_pending_ids(store)) == len(ANOMALY_ROWS)
    assert [deliver_digests(store, hook, F.lit(at(10))) for _ in range(2)] == [
        DispatchResult(2, 0),
        DispatchResult(0, 0),
    ]
    assert get_pending_ids(store) == [6, 7]
    assert collect_sorted_rows(store.read(DIGESTED_ALERTS), "id", "digest_id") == [
        (1, 3),
        (2, 3),
        (3, 3),
        (4, 5),
        (5, 5),
    ]
    digest_a, duplicate_a, digest_b, _ = collect_sorted_rows(
        hook.received().select(body_content("body").alias("content"))
    )
    assert digest_a == duplicate_a
    assert digest_a[0].splitlines() == [
        "Symbol: A",
        "Missed Alerts: 3 (2 price, 1 volume)",
        "Strongest Z-Score: -4.250000",
        "First Window: 2023-12-31 23:58:00",
        "Last Window: 2024-01-01 00:01:00",
    ]
    assert "Strongest Z-Score: 3.000000" in digest_b[0]


def test_alerts_stay_pending_when_digest_fails_or_is_rejected(store):
    def failing_post(url: str, body: str, timeout: float) -> None:
        raise urllib.error.HTTPError(
            url, 400 if "Symbol: A" in body else 503, "made to fail", {}, None
        )

    transport = WebhookTransport(
        Webhook("https://chat.invalid/hook", attempts=1, post=failing_post)
    )
    assert deliver_digests(store, transport, F.lit(at(10))) == DispatchResult(0, 1, 1)
    assert len(get_pending_ids(store)) == len(ANOMALY_ROWS)


def test_deliver_command_sends_digests_then_remaining_alerts(
    spark, store, hook, tmp_path, monkeypatch
):
    monkeypatch.setenv(cli.WEBHOOK_ENV_VAR, str(tmp_path / "hook"))
    assert (
        cli.main(["deliver", "--store", store.root, "--digest-after", "60"], spark) == 0
    )
    assert collect_sorted_rows(hook.received(), "id") == [(5,), (6,), (7,)]
    assert get_pending_ids(store) == []
