"""Tests for the outbox and webhook delivery. The URLs are fake and no network requests are made."""

from __future__ import annotations

import io
import urllib.error
import urllib.request
from email.message import Message
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import at, frame, collect_sorted_rows
from tickspark.jobs.outbox import DispatchResult, Outbox
from tickspark.sources import transports
from tickspark.sources.file_store import FileStore
from tickspark.sources.tables import ANOMALIES
from tickspark.sources.transports import (
    FolderTransport,
    Transport,
    Webhook,
    WebhookTransport,
    open_transport,
)

WEBHOOK_URL = "https://chat.invalid/hook"


@pytest.fixture
def outbox(spark, tmp_path):
    alert_outbox = Outbox(FileStore(spark, str(tmp_path / "store")))
    anomalies_df = frame(
        spark,
        ANOMALIES,
        [
            (index, symbol, at(index), "price", 3, at(0))
            for index, symbol in enumerate("ABC")
        ],
    )
    assert [alert_outbox.queue(anomalies_df), alert_outbox.queue(anomalies_df)] == [
        3,
        0,
    ]
    return alert_outbox


class CrashAfterSending(Transport):
    def __init__(self, inner: Transport):
        self._inner = inner

    def send(self, alerts_df):
        self._inner.send(alerts_df.filter(F.col("id") == 0))
        raise ConnectionError("made to fail")


def test_delivers_at_least_once_after_crash_during_send(spark, outbox, tmp_path):
    transport = FolderTransport(spark, str(tmp_path / "hook"))
    with pytest.raises(ConnectionError):
        outbox.deliver(CrashAfterSending(transport))
    assert [outbox.deliver(transport), outbox.deliver(transport)] == [
        DispatchResult(3, 0),
        DispatchResult(0, 0),
    ]
    assert collect_sorted_rows(transport.received(), "id") == [(0,), (0,), (1,), (2,)]


def test_only_failed_alerts_stay_pending_and_are_retried(outbox, tmp_path):
    def fake_post(failing_symbol: str, url: str, body: str, timeout: float) -> None:
        symbol = body.split("Symbol: ")[1][0]
        if symbol == failing_symbol:
            raise ConnectionError("made to fail")
        with Path(tmp_path, symbol).open("a") as request_log:
            request_log.write(url)

    failing_webhook, healthy_webhook = (
        Webhook(WEBHOOK_URL, pause_seconds=0, post=partial(fake_post, symbol))
        for symbol in ("B", "")
    )
    assert outbox.deliver(WebhookTransport(failing_webhook)) == DispatchResult(2, 1)
    assert outbox.deliver(WebhookTransport(healthy_webhook)) == DispatchResult(1, 0)
    assert [(tmp_path / symbol).read_text() for symbol in "ABC"] == [WEBHOOK_URL] * 3


def test_webhook_respects_retry_after_when_rate_limited(monkeypatch):
    headers = Message()
    headers["Retry-After"] = "7.5"
    responses = [
        urllib.error.HTTPError(WEBHOOK_URL, 429, "slow down", headers, None),
        TimeoutError(),
        io.BytesIO(),
    ]
    requests, delays = [], []

    def fake_urlopen(request, timeout):
        requests.append(
            (
                request.get_method(),
                request.full_url,
                request.get_header("Content-type"),
                request.data,
            )
        )
        if isinstance(response := responses.pop(0), Exception):
            raise response
        return response

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    monkeypatch.setattr(transports.time, "sleep", delays.append)
    assert Webhook(WEBHOOK_URL).deliver('{"content":"é"}')
    assert (
        requests
        == [("POST", WEBHOOK_URL, "application/json", '{"content":"é"}'.encode())] * 3
    )
    assert delays == [0, 7.5, 2]


def test_open_transport_selects_transport_by_address(spark, tmp_path):
    assert open_transport(spark, WEBHOOK_URL).webhook == Webhook(WEBHOOK_URL)
    assert isinstance(open_transport(spark, str(tmp_path)), FolderTransport)
