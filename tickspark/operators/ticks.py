"""Validation and filtering of tick log rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TICK_ORDER = ("trade_timestamp", "id")
ARRIVAL_ORDER = ("id",)


def validate_ticks(ticks: DataFrame) -> DataFrame:
    """Add a ``reject_reason`` column, set for ticks with a null symbol, price or quantity."""
    reason = (
        F.when(F.col("symbol").isNull(), "missing_symbol")
        .when(F.col("price").isNull(), "missing_price")
        .when(F.col("quantity").isNull(), "missing_quantity")
    )
    return ticks.withColumn("reject_reason", reason)


def filter_complete_ticks(ticks: DataFrame) -> DataFrame:
    """Return ticks with a non-null symbol, price and quantity. Zero and negative amounts are kept."""
    return ticks.filter(
        F.col("symbol").isNotNull()
        & F.col("price").isNotNull()
        & F.col("quantity").isNotNull()
    )


def filter_positive_ticks(ticks: DataFrame) -> DataFrame:
    """Return ticks with a non-null symbol and a positive price and quantity."""
    return ticks.filter(
        F.col("symbol").isNotNull() & (F.col("price") > 0) & (F.col("quantity") > 0)
    )
