"""Skew-tolerant joins of per-group aggregates back to their detail rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from tickspark.session import materialize, materialize_with_metrics

BROADCAST_BYTES = 64 * 1024 * 1024
ROWS_PER_SALT = 1_000_000
_BYTES_PER_FIELD = 16


class LookupTable:
    """A materialized table of aggregates, such as one row per symbol and day, with a measured size.

    The table is broadcast only if it fits within ``BROADCAST_BYTES``. Otherwise, join keys with more than
    ``ROWS_PER_SALT`` rows on the other side are salted in proportion to their row count.
    """

    def __init__(self, rows: DataFrame, slot: str | None = None):
        self._slot = slot
        variable_width_columns = [
            field.name
            for field in rows.schema
            if isinstance(field.dataType, (StringType, BinaryType))
        ]
        variable_bytes = sum(
            (
                F.coalesce(F.octet_length(name), F.lit(0))
                for name in variable_width_columns
            ),
            F.lit(0),
        )
        self.rows, metrics = materialize_with_metrics(
            rows,
            slot,
            count=F.count("*"),
            bytes=F.sum(variable_bytes + _BYTES_PER_FIELD * len(rows.columns)),
        )
        self.count = metrics["count"]
        self._fits = (metrics["bytes"] or 0) <= BROADCAST_BYTES

    def joined_to(
        self, rows: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join ``rows`` to this table on ``keys``. Supports inner and left joins."""
        if self._fits:
            return rows.join(F.broadcast(self.rows), list(keys), how)
        salt_counts = rows.groupBy(*keys).agg(
            F.ceil(F.count("*") / ROWS_PER_SALT).alias("_salts")
        )
        # At most one hot key per million rows. Spark broadcasts them if their measured size allows, or splits the join.
        hot_keys = materialize(
            salt_counts.filter(F.col("_salts") > 1), self._slot and f"{self._slot}-hot"
        )
        n_salts = F.coalesce("_salts", F.lit(1))
        replicated = self.rows.join(hot_keys, list(keys), "left").withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
        )
        # Hash before any shuffle, so that the input partition id spreads identical rows across salts.
        hashed = rows.withColumn("_salt", F.hash(F.spark_partition_id(), *rows.columns))
        salted = hashed.join(hot_keys, list(keys), "left").withColumn(
            "_salt", F.pmod("_salt", n_salts)
        )
        return (
            salted.drop("_salts")
            .join(replicated.drop("_salts"), [*keys, "_salt"], how)
            .drop("_salt")
        )
