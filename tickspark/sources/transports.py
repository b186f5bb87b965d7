"""Transports that deliver an alert's JSON body to a webhook or a directory."""

from __future__ import annotations

import logging
import time
import urllib.error
import urllib.request
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from http.client import HTTPException

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickspark.session import materialize, unique_name
from tickspark.sources.folders import HadoopDirectory

_log = logging.getLogger(__name__)

# Non-retryable HTTP status codes: the message itself is invalid.
_REJECTION_STATUS_CODES = (400, 413, 415, 422)


class MessageRejectedError(Exception):
    """The receiver permanently rejected the message."""


class Transport(ABC):
    @abstractmethod
    def send(self, alerts: DataFrame) -> DataFrame:
        """Eagerly send each alert's ``body`` and return the rows that were accepted or permanently rejected.

        Adds a ``refusal`` column with the rejection reason, or null if the alert was accepted.
        """


class FolderTransport(Transport):
    """A file-based substitute for a webhook that writes each alert's id and body as a JSON line."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = HadoopDirectory(spark, path).create().path

    def send(self, alerts: DataFrame) -> DataFrame:
        alerts.select("id", "body").write.mode("append").json(self._path)
        return alerts.withColumn("refusal", F.lit(None).cast("string"))

    def received(self) -> DataFrame:
        """Return the id and body of every alert received, including duplicates."""
        return self._spark.read.schema("id bigint, body string").json(self._path)


def post_json(url: str, body: str, timeout: float) -> None:
    """POST a JSON string and raise if the response is not successful."""
    headers = {"Content-Type": "application/json", "User-Agent": "tickspark"}
    urllib.request.urlopen(
        urllib.request.Request(url, body.encode(), headers), timeout=timeout
    ).close()


@dataclass(frozen=True)
class Webhook:
    """An endpoint that receives one POST per alert. The URL is a secret, so it is kept out of logs.

    Failed requests are retried with exponential backoff, or after the ``Retry-After`` delay if one is given.
    """

    url: str = field(repr=False)
    attempts: int = 3
    timeout_seconds: float = 10.0
    pause_seconds: float = 1.0
    post: Callable[[str, str, float], None] = post_json

    def deliver(self, body: str) -> bool:
        """POST a body and return whether it was accepted. Raise :class:`MessageRejectedError` if non-retryable."""
        delay_seconds = 0.0
        for attempt in range(self.attempts):
            time.sleep(delay_seconds)
            try:
                self.post(self.url, body, self.timeout_seconds)
                return True
            except (OSError, HTTPException) as error:
                if (
                    isinstance(error, urllib.error.HTTPError)
                    and error.code in _REJECTION_STATUS_CODES
                ):
                    raise MessageRejectedError(
                        f"HTTP {error.code}: {error.reason}"
                    ) from None
                _log.warning(
                    "Webhook attempt %d of %d failed: %s",
                    attempt + 1,
                    self.attempts,
                    error,
                )
                delay_seconds = (
                    _parse_retry_after(error) or self.pause_seconds * 2**attempt
                )
        return False


def _parse_retry_after(error: Exception) -> float | None:
    header = (
        error.headers.get("Retry-After", "")
        if isinstance(error, urllib.error.HTTPError)
        else ""
    )
    return float(header) if header.replace(".", "", 1).isdigit() else None


class WebhookTransport(Transport):
    """Posts to a webhook from at most ``connections`` concurrent tasks. Alerts with transient failures stay pending."""

    def __init__(self, webhook: Webhook, connections: int = 4):
        self.webhook = webhook
        self._connections = connections
        self._receipts = unique_name("receipts")

    def send(self, alerts: DataFrame) -> DataFrame:
        deliver = self.webhook.deliver

        def deliver_partition(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for chunk in chunks:
                results = []
                for alert_id, body in zip(chunk["id"], chunk["body"]):
                    try:
                        results += [(alert_id, None)] * deliver(body)
                    except MessageRejectedError as error:
                        results.append((alert_id, str(error)))
                yield pd.DataFrame(results, columns=["id", "refusal"])

        payloads = (
            alerts.select("id", "body")
            .repartition(self._connections, "id")
            .sortWithinPartitions("id")
        )
        return alerts.join(
            materialize(
                payloads.mapInPandas(deliver_partition, "id bigint, refusal string"),
                self._receipts,
            ),
            "id",
        )


def open_transport(spark: SparkSession, address: str) -> Transport:
    """Return a webhook transport for an HTTP(S) URL, or a folder transport for any other address."""
    if address.startswith(("http://", "https://")):
        return WebhookTransport(Webhook(address))
    return FolderTransport(spark, address)
