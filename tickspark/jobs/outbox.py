"""Alert outbox with at-least-once delivery: alerts are persisted before sending and marked as delivered afterwards."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickspark.operators.alerts import alert_body
from tickspark.session import materialize_with_metrics, unique_name
from tickspark.sources.store import Store, count_rows_by_day, anti_join_on_key
from tickspark.sources.tables import ANOMALIES, Table
from tickspark.sources.transports import Transport

_log = logging.getLogger(__name__)

OUTBOX = (
    ANOMALIES.named("alert_outbox")
    .with_columns(z_score="double", body="string")
    .keyed("id", "detected_at")
)
DELIVERIES = Table(
    "alert_deliveries",
    {
        "id": "bigint",
        "detected_at": "timestamp",
        "delivered_at": "timestamp",
        "refusal": "string",
    },
    key=OUTBOX.key,
    time_column="detected_at",
)


@dataclass(frozen=True)
class DispatchResult:
    """Counts of delivered, pending and permanently rejected alerts for one delivery attempt."""

    delivered: int
    pending: int
    refused: int = 0


class Outbox:
    """A store's queued alerts and their delivery log."""

    def __init__(self, store: Store):
        self._store = store
        store.create(OUTBOX)
        store.create(DELIVERIES)

    def queue(self, anomalies: DataFrame, *, known_new: bool = False) -> int:
        """Enqueue an alert for each complete logged anomaly not already queued. Return the number enqueued."""
        return self._store.append(
            OUTBOX, anomalies.withColumn("body", alert_body()), known_new=known_new
        )

    def pending(self, days: Sequence[str] | None = None) -> DataFrame:
        """Return alerts with no delivery record, optionally filtered to the given detection days."""
        alerts = self._store.read(OUTBOX, days).select(*OUTBOX.key, "body")
        return anti_join_on_key(alerts, self._store.read(DELIVERIES, days), OUTBOX.key)

    def refused(self) -> DataFrame:
        """Return permanently rejected alerts, with the reason in ``refusal``."""
        refusals = (
            self._store.read(DELIVERIES)
            .filter(F.col("refusal").isNotNull())
            .select(*OUTBOX.key, "refusal")
        )
        return self._store.read(OUTBOX).join(refusals, list(OUTBOX.key))

    def deliver(
        self,
        transport: Transport,
        days: Sequence[str] | None = None,
        slot: str | None = None,
    ) -> DispatchResult:
        """Send pending alerts and record those accepted or permanently rejected. The rest remain pending."""
        alerts, metrics = materialize_with_metrics(
            self.pending(days), slot, count=F.count("*")
        )
        receipt_count = refused_count = 0
        if metrics["count"]:
            receipts = transport.send(alerts)
            receipts = receipts.withColumn(
                "delivered_at", F.when(F.col("refusal").isNull(), F.current_timestamp())
            )
            receipt_count = self._store.append(DELIVERIES, receipts, known_new=True)
            refused_count = receipts.filter(F.col("refusal").isNotNull()).count()
        result = DispatchResult(
            receipt_count - refused_count,
            metrics["count"] - receipt_count,
            refused_count,
        )
        _log.log(
            logging.WARNING if result.pending or refused_count else logging.INFO,
            "Alerts: %s",
            result,
        )
        return result


class OutboxRelay:
    """Incrementally delivers alerts from an outbox while a detector writes to it.

    The first pass scans the whole outbox. Detection times are non-decreasing, so later passes scan only the day
    partitions that still had pending alerts, plus those from the day before the latest alert onwards.
    """

    def __init__(self, store: Store, transport: Transport):
        self._store = store
        self._outbox = Outbox(store)
        self._transport = transport
        self._slot = unique_name("pending")
        self.days: list[str] | None = None

    def deliver(self) -> DispatchResult:
        latest_day = max(
            count_rows_by_day(self._store.read(OUTBOX, self.days), "detected_at"),
            default=None,
        )
        result = self._outbox.deliver(self._transport, self.days, self._slot)
        if latest_day:
            pending_by_day = (
                count_rows_by_day(self._outbox.pending(self.days), "detected_at")
                if result.pending
                else {}
            )
            latest_date = date.fromisoformat(latest_day)
            today = datetime.now(timezone.utc).date()
            recent_dates = (
                latest_date + timedelta(offset)
                for offset in range(-1, max((today - latest_date).days, 0) + 2)
            )
            self.days = sorted({*pending_by_day, *map(str, recent_dates)})
        return result
