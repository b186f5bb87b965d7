"""Append to a table with gapless auto-increment ids, similar to a database's serial column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickspark.operators.serials import NumberedRows, add_row_numbers
from tickspark.sources.store import Store
from tickspark.sources.tables import Table

ID_BITS = {"smallint": 16, "int": 32, "bigint": 64}

_ID_RANGES = Table(
    "ids",
    {"source": "string", "content": "string", "after": "bigint", "last": "bigint"},
    key=("source",),
)
_HIGH_WATER_MARK_KEY = "high-water mark"


class IdsExhausted(OverflowError):
    """Raised when an append would overflow the table's id column. No rows are written."""


class AutoIncrementLog:
    """A table with an auto-increment ``id`` column of any declared integer width.

    New ids start after the highest id ever assigned. This high-water mark is persisted in a small metadata table,
    so ids are not reused after their rows expire, and only rows above it are scanned on startup.
    """

    def __init__(self, store: Store, table: Table):
        self._store = store
        self._table = table
        self._ranges = _ID_RANGES.named(f"{table.name}_ids")
        self._last_id: int | None = None
        store.create(table)
        store.create(self._ranges)
        self.declared = store.declared(table)
        self._id_type = self.declared.columns["id"]

    def save_mark(self) -> int:
        """Persist and return the high-water mark: the highest id assigned so far."""
        saved_max_id = self._store.read(self._ranges).agg(F.max("last")).first()[0] or 0
        new_max_id = (
            self._store.read(self._table)
            .filter(F.col("id") > saved_max_id)
            .agg(F.max("id"))
            .first()[0]
        )
        if new_max_id:
            self._save_range(_HIGH_WATER_MARK_KEY, None, saved_max_id, new_max_id)
        return new_max_id or saved_max_id

    def append(
        self, df: DataFrame, condition: Column | None = None, slot: str | None = None
    ) -> NumberedRows:
        """Assign ids to all rows, or only those matching ``condition``, and append them. The caller ensures they are new.

        Return all rows with ``id``; skipped rows keep their existing id. The result is materialized, in ``slot`` if given.
        """
        numbered = add_row_numbers(df, "place", condition, slot)
        id_offset = self._make_room(numbered.count)
        new_id = F.col("place") + id_offset
        with_ids_df = numbered.rows.withColumn(
            "id", new_id if condition is None else F.coalesce(new_id, "id")
        )
        if numbered.count:
            self._store.append(
                self._table,
                with_ids_df.filter(F.col("place").isNotNull()),
                known_new=True,
            )
        self._last_id = id_offset + numbered.count
        return NumberedRows(with_ids_df.drop("place"), numbered.count)

    def append_once(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        source: str,
        slot: str | None = None,
    ) -> int:
        """Append rows that the table cannot deduplicate by key. Idempotent only for the latest batch from ``source``.

        ``order_by`` lists columns that uniquely identify a row; they need not be in the table. Ids are assigned in
        that order, and their range is saved before the write. A retry therefore assigns the same ids and inserts
        only the missing rows. Return the number of rows inserted.
        """
        numbered = add_row_numbers(df.sort(*order_by), "place", slot=slot)
        if not numbered.count:
            return 0
        checksum = str(
            numbered.rows.agg(
                F.sum(F.xxhash64(*df.columns).cast("decimal(19,0)"))
            ).first()[0]
        )
        is_same_batch = (F.col("source") == source) & (F.col("content") == checksum)
        saved_range = self._store.read(self._ranges).filter(is_same_batch).first()
        id_offset = (
            saved_range.after if saved_range else self._make_room(numbered.count)
        )
        with_ids_df = numbered.rows.withColumn("id", F.col("place") + id_offset)
        if saved_range:
            existing_df = self._store.read(self._table).filter(
                F.col("id").between(id_offset + 1, saved_range.last)
            )
            return self._store.append(
                self._table,
                with_ids_df.join(existing_df, "id", "left_anti"),
                known_new=True,
            )
        self._save_range(source, checksum, id_offset, id_offset + numbered.count)
        self._last_id = id_offset + numbered.count
        return self._store.append(self._table, with_ids_df, known_new=True)

    def _make_room(self, row_count: int) -> int:
        """Check for overflow and return the id offset for new rows. Invalidate the cached id in case the write fails."""
        id_offset, self._last_id = (
            self.save_mark() if self._last_id is None else self._last_id
        ), None
        if id_offset + row_count >= 2 ** (ID_BITS.get(self._id_type, 64) - 1):
            raise IdsExhausted(
                f"{self._table.name}.id ({self._id_type}) has no room for {row_count} rows after {id_offset}."
            )
        return id_offset

    def _save_range(self, *values: str | int | None) -> None:
        range_df = (
            self._store.spark.range(1, numPartitions=1)
            .select(*map(F.lit, values))
            .toDF(*self._ranges.columns)
        )
        self._store.upsert(self._ranges, range_df)
