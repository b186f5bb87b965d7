"""The interface through which every job reads and writes its tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickspark.functions.clock import utc_day
from tickspark.sources.tables import Table

PARTITION = "utc_day"


class SchemaMismatchError(ValueError):
    """A column required by a job is missing from the table or has a different type."""


class Store(ABC):
    """A storage backend for keyed tables.

    All writes are idempotent, so micro-batch replays and reruns are safe. A write may evaluate its input
    more than once, so callers should cache or materialize expensive DataFrames. Keys must be unique
    within a write, and a table must have only one writer at a time.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def create(self, table: Table) -> None:
        """Create the table if it does not exist."""

    @abstractmethod
    def read(self, table: Table, days: Sequence[str] | None = None) -> DataFrame:
        """Read the table, optionally filtering its time column to the given UTC days (``YYYY-MM-DD``)."""

    @abstractmethod
    def upsert(self, table: Table, rows: DataFrame) -> int:
        """Insert the rows, fully replacing existing rows with the same key. Return the number of rows written."""

    @abstractmethod
    def append(self, table: Table, rows: DataFrame, *, known_new: bool = False) -> int:
        """Insert the rows whose keys are not already in the table. Return the number of rows inserted.

        With ``known_new``, the caller guarantees that all keys are new, so the store may skip the lookup. A missing
        time column defaults to the current timestamp.
        """

    @abstractmethod
    def replace(
        self, table: Table, rows: DataFrame, days: Sequence[str] | None = None
    ) -> None:
        """Overwrite the whole table, or only the given days, each of which must be present in ``rows``."""

    def drop_days(self, table: Table, days: Sequence[str]) -> None:
        """Delete the rows for the given UTC days. The default implementation rewrites the remaining days."""
        if days:
            stored_table = self.declared(table)
            self.replace(
                stored_table,
                self.read(stored_table, sorted(set(self.days(table)) - set(days))),
            )

    def compact(self, table: Table) -> None:
        """Optimize the table's layout for reads without changing its contents."""

    @abstractmethod
    def declared(self, table: Table) -> Table:
        """Return the table definition with the columns and types it has in this store."""

    def days(self, table: Table) -> list[str]:
        """Return the sorted UTC days that contain rows."""
        return sorted(count_rows_by_day(self.read(table), table.time_column))

    def count(self, table: Table) -> int:
        return self.read(table).count()

    def read_matching(self, table: Table, rows: DataFrame) -> DataFrame:
        """Read the table, pruning days that cannot contain the keys in ``rows``."""
        if table.time_column not in table.key:
            return self.read(table)
        return self.read(table, list(count_rows_by_day(rows, table.time_column)))

    def missing(self, table: Table, rows: DataFrame) -> DataFrame:
        """Return the rows whose keys are not in the table."""
        return anti_join_on_key(rows, self.read_matching(table, rows), table.key)


def resolve_table_schema(
    table: Table, schema: StructType, column_names: Mapping[str, str]
) -> Table:
    """Resolve a table definition against an existing schema, matching columns through ``column_names``.

    Use the existing types, omit missing optional columns, and raise if any other column is missing.
    """
    types = {field.name.lower(): field.dataType.simpleString() for field in schema}
    resolved_types = {
        name: types.get(column_names.get(name, name).lower()) for name in table.columns
    }
    if missing := [
        name
        for name, dtype in resolved_types.items()
        if dtype is None and name not in table.optional
    ]:
        raise SchemaMismatchError(
            f"{table.name} has no column for {', '.join(missing)}; it has {', '.join(types)}."
        )
    return replace(
        table, columns={name: dtype for name, dtype in resolved_types.items() if dtype}
    )


def count_rows_by_day(rows: DataFrame, time_column: str) -> dict[str, int]:
    """Count rows by UTC day. Only one entry per day is collected to the driver, regardless of input size."""
    return dict(rows.groupBy(utc_day(time_column).cast("string")).count().collect())


def anti_join_on_key(
    rows: DataFrame, other_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose keys are not in ``other_df``, using a null-safe left anti join."""
    keys_df = other_df.selectExpr(*(f"`{name}` AS `taken_{name}`" for name in key))
    return rows.join(
        keys_df,
        F.expr(" AND ".join(f"`{name}` <=> `taken_{name}`" for name in key)),
        "left_anti",
    )
