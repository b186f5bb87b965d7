"""Message text and JSON bodies for alerts and alert digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickspark.functions.amounts import to_plain_string
from tickspark.functions.clock import format_utc

# The message template for the alert channel, and the JSON field that chat webhooks expect the message in.
ALERT_TEXT = "Symbol: %s\nAnomaly Type: %s\nZ-Score: %s\nWindow Start: %s"
BODY_FIELD = "content"

DIGEST_TEXT = "Symbol: %s\nMissed Alerts: %d (%d price, %d volume)\nStrongest Z-Score: %s\nFirst Window: %s\nLast Window: %s"

ALERT_FIELDS = ("symbol", "anomaly_type", "z_score", "ohlcv_ref")


def _format_body(template: str, *values: Column | str) -> Column:
    return F.to_json(F.struct(F.format_string(template, *values).alias(BODY_FIELD)))


def _format_score(score: Column) -> Column:
    return to_plain_string(score.cast("decimal(38,6)"))


def alert_body() -> Column:
    """Build the JSON body for an anomaly row, with the z-score rounded to six decimals and the time in UTC."""
    return _format_body(
        ALERT_TEXT,
        "symbol",
        "anomaly_type",
        _format_score(F.col("z_score")),
        format_utc("ohlcv_ref"),
    )


def build_alert_digests(alerts: DataFrame) -> DataFrame:
    """Aggregate alerts into one row per symbol, with the maximum ``id``, ``alert_count`` and a summary ``body``.

    The body reports the signed z-score with the largest magnitude, preferring the positive one on a tie.
    """
    count = F.count("*")
    max_score = F.max("z_score")
    min_score = F.min("z_score")
    type_counts = (
        F.count_if(F.col("anomaly_type") == anomaly_type)
        for anomaly_type in ("price", "volume")
    )
    peak_score = _format_score(
        F.when(max_score >= -min_score, max_score).otherwise(min_score)
    )
    window_bounds = (format_utc(agg_fn("ohlcv_ref")) for agg_fn in (F.min, F.max))
    body = _format_body(
        DIGEST_TEXT, "symbol", count, *type_counts, peak_score, *window_bounds
    )
    return alerts.groupBy("symbol").agg(
        F.max("id").alias("id"), count.alias("alert_count"), body.alias("body")
    )


def body_content(body: Column | str) -> Column:
    """Extract the message text from an alert's JSON body."""
    return F.from_json(body, f"{BODY_FIELD} string")[BODY_FIELD]


def validate_anomalies(anomalies: DataFrame) -> DataFrame:
    """Add a ``reject_reason`` for anomalies that are missing a required alert field."""
    reasons = (F.when(F.col(name).isNull(), f"missing_{name}") for name in ALERT_FIELDS)
    return anomalies.withColumn("reject_reason", F.coalesce(*reasons))
