"""Clear the alert backlog after a webhook outage by sending one digest per symbol instead of every stale alert.

Alerts are marked delivered only after their digest is accepted, so a crash may duplicate a digest but loses no alerts.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickspark.jobs.outbox import DELIVERIES, OUTBOX, DispatchResult
from tickspark.operators.alerts import build_alert_digests
from tickspark.operators.lookup import LookupTable
from tickspark.session import materialize, materialize_with_metrics
from tickspark.sources.store import Store, anti_join_on_key
from tickspark.sources.tables import Table
from tickspark.sources.transports import Transport

_log = logging.getLogger(__name__)

DIGESTED_ALERTS = Table(
    "digested_alerts",
    {"id": "bigint", "detected_at": "timestamp", "digest_id": "bigint"},
    key=OUTBOX.key,
    time_column="detected_at",
)


def deliver_digests(
    store: Store, transport: Transport, cutoff: Column
) -> DispatchResult:
    """Send one digest per symbol for pending alerts detected before ``cutoff``. The result counts digests, not alerts.

    An alert stays pending if it is its symbol's only stale alert, or if its digest fails or is rejected.
    ``digested_alerts`` maps each of the other alerts to the digest that included it.
    """
    for table in (OUTBOX, DELIVERIES, DIGESTED_ALERTS):
        store.create(table)
    outbox_df, deliveries_df = (
        store.read(table).filter(F.col("detected_at") < cutoff)
        for table in (OUTBOX, DELIVERIES)
    )
    stale_df = materialize(
        anti_join_on_key(outbox_df.drop("body"), deliveries_df, OUTBOX.key)
    )
    digests_df, metrics = materialize_with_metrics(
        build_alert_digests(stale_df).filter("alert_count > 1"), count=F.count("*")
    )
    if not metrics["count"]:
        return DispatchResult(0, 0)
    receipts_df = transport.send(digests_df)
    accepted_digests = LookupTable(
        receipts_df.filter("refusal IS NULL").select(
            "symbol", F.col("id").alias("digest_id")
        )
    )
    if accepted_digests.count:
        digested_alerts_df = accepted_digests.joined_to(stale_df, ["symbol"])
        store.upsert(DIGESTED_ALERTS, digested_alerts_df)
        delivered_df = digested_alerts_df.withColumns(
            {"delivered_at": F.current_timestamp(), "refusal": F.lit(None)}
        )
        store.append(DELIVERIES, delivered_df, known_new=True)
    rejected_count = receipts_df.filter("refusal IS NOT NULL").count()
    result = DispatchResult(
        accepted_digests.count,
        metrics["count"] - accepted_digests.count - rejected_count,
        rejected_count,
    )
    _log.log(
        logging.WARNING if result.pending or rejected_count else logging.INFO,
        "Digests: %s",
        result,
    )
    return result
