"""Initialize a store and load existing data into it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickspark.operators.messages import rejected
from tickspark.sources.store import Store
from tickspark.sources.tables import (
    ANOMALIES,
    CANDLES,
    TICK_LOG,
    Table,
    get_quarantine_table,
)

STORE_TABLES = (TICK_LOG, CANDLES, ANOMALIES)


class ConstraintViolation(ValueError):
    """Raised when rows have duplicate keys, or nulls in a key or required timestamp column."""


def create_tables(store: Store) -> None:
    """Create the tick log, candle table and anomaly log if they do not exist."""
    for table in STORE_TABLES:
        store.create(table)


def check_constraints(table: Table, df: DataFrame) -> None:
    """Raise :class:`ConstraintViolation` on duplicate keys or nulls in required columns."""
    is_incomplete = F.greatest(
        F.lit(False), *(F.col(name).isNull() for name in table.required)
    )
    key_counts = df.groupBy(*table.key).agg(
        F.count("*").alias("copies"), F.count_if(is_incomplete).alias("incomplete")
    )
    duplicate_count, incomplete_count = key_counts.agg(
        F.count_if(F.col("copies") > 1), F.count_if(F.col("incomplete") > 0)
    ).first()
    if duplicate_count or incomplete_count:
        raise ConstraintViolation(
            f"{table.name}: {duplicate_count} keys occur more than once, and {incomplete_count} lack one of {sorted(table.required)}."
        )


def load_table(store: Store, table: Table, df: DataFrame) -> int:
    """Validate constraints, then insert rows with new keys. Return the number of rows inserted."""
    store.create(table)
    check_constraints(table, df)
    return store.append(table, df)


def quarantine_rejected_rows(
    store: Store,
    source_table: Table,
    validated_df: DataFrame,
    *,
    known_new: bool = False,
) -> int:
    """Append rows with a ``reject_reason`` to the source's quarantine table. Return the number of rows inserted."""
    # Each task has only a few rejected rows, so rebalance to avoid writing many small files.
    return store.append(
        get_quarantine_table(source_table),
        rejected(validated_df).hint("rebalance"),
        known_new=known_new,
    )
