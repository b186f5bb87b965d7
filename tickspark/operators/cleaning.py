"""Tick cleaning, and comparison of candle anomalies before and after cleaning."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickspark.functions.scores import exceeds_threshold
from tickspark.operators.detector import DEFAULT_RULE, DetectionRule, rolling_scores
from tickspark.operators.lookup import LookupTable
from tickspark.operators.messages import filter_valid, rejected
from tickspark.operators.quality import find_bad_prints
from tickspark.operators.ticks import validate_ticks
from tickspark.session import materialize
from tickspark.sources.tables import CANDLE_KEY

_TRADE_DEDUP_KEY = ("symbol", "price", "quantity", "trade_timestamp")


@dataclass(frozen=True)
class CleaningResult:
    """Valid ticks (``kept``) and rejected ticks (``set_aside``), the latter with a ``reject_reason``.

    Every input tick appears in exactly one of the two.
    """

    kept: DataFrame
    set_aside: DataFrame


def clean_ticks(ticks: DataFrame) -> CleaningResult:
    """Reject incomplete ticks, non-positive prices or quantities, duplicates and bad prints, in that order.

    Bad prints are detected in a single pass, using only the neighbouring ticks that passed the earlier checks.
    """
    non_positive_reason = F.when(F.col("price") <= 0, "non_positive_price").when(
        F.col("quantity") <= 0, "non_positive_quantity"
    )
    validated = validate_ticks(ticks).withColumn(
        "reject_reason", F.coalesce("reject_reason", non_positive_reason)
    )
    valid_ticks = filter_valid(validated)
    first_occurrences = materialize(
        valid_ticks.groupBy(*_TRADE_DEDUP_KEY).agg(
            F.min("id").alias("id"), F.count("*").alias("copies")
        )
    )
    duplicate_keys = LookupTable(
        first_occurrences.filter("copies > 1").select(
            *_TRADE_DEDUP_KEY, F.col("id").alias("first_id")
        )
    )
    duplicates = (
        duplicate_keys.joined_to(valid_ticks, _TRADE_DEDUP_KEY)
        .filter("id > first_id")
        .withColumn("reject_reason", F.lit("repeat"))
    )
    deduplicated = first_occurrences.select(*ticks.columns)
    bad_prints = LookupTable(
        find_bad_prints(deduplicated).select(
            "id", F.lit("bad_print").alias("reject_reason")
        )
    )
    labelled = bad_prints.joined_to(deduplicated, ["id"], "left")
    rejected_ticks = (
        rejected(validated)
        .unionByName(duplicates.drop("first_id"))
        .unionByName(rejected(labelled))
    )
    return CleaningResult(filter_valid(labelled), rejected_ticks)


def restated_anomalies(
    before: DataFrame, after: DataFrame, rule: DetectionRule = DEFAULT_RULE
) -> DataFrame:
    """Compare rolling anomalies in two versions of the candles, labelling each "retracted", "added" or "upheld"."""
    join_keys = [*CANDLE_KEY, "anomaly_type"]
    scores_before, scores_after = (
        rolling_scores(candles, rule).select(*join_keys, F.col("z_score").alias(name))
        for name, candles in (("z_before", before), ("z_after", after))
    )
    was_flagged = exceeds_threshold("z_before", rule.threshold)
    is_flagged = exceeds_threshold("z_after", rule.threshold)
    status = (
        F.when(was_flagged & is_flagged, "upheld")
        .when(was_flagged, "retracted")
        .when(is_flagged, "added")
    )
    compared = scores_before.join(scores_after, join_keys, "full").withColumn(
        "status", status
    )
    return compared.filter(F.col("status").isNotNull()).withColumnRenamed(
        "window_start", "ohlcv_ref"
    )
