"""A store backed by a SQL database, such as PostgreSQL or Snowflake, accessed over JDBC."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from tickspark.functions.amounts import AMOUNT_TYPE, TOTAL_TYPE
from tickspark.functions.clock import DAY, bucket_number
from tickspark.sources.store import Store, resolve_table_schema
from tickspark.sources.tables import Table

# Spark-to-SQL type mappings: portable defaults and database-specific overrides.
PORTABLE_TYPES = {
    "string": "VARCHAR(8000)",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "boolean": "BOOLEAN",
    "double": "DOUBLE PRECISION",
    "date": "DATE",
    "timestamp": "TIMESTAMP",
    AMOUNT_TYPE: "DECIMAL(28,8)",
    TOTAL_TYPE: "DECIMAL(31,8)",
}
DATABASE_TYPES = {
    "postgresql": {
        "string": "TEXT",
        "timestamp": "TIMESTAMPTZ",
        TOTAL_TYPE: "DECIMAL(38,8)",
    },
    "snowflake": {
        "string": "VARCHAR",
        "timestamp": "TIMESTAMP_LTZ",
        TOTAL_TYPE: "DECIMAL(38,8)",
    },
}
JDBC_BATCH_SIZE = 10_000
# Columns that hold external text of unbounded length, and their portable SQL type.
LONG_TEXT_COLUMNS = ("payload", "frame", "body")
LONG_TEXT_TYPE = "CLOB"

_EPOCH = date(1970, 1, 1)
_TIME_RANGES = Table(
    "spans", {"first": "timestamp", "end": "timestamp"}, key=("first",)
)


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _to_epoch_days(days: Sequence[str]) -> list[int]:
    return [(date.fromisoformat(day) - _EPOCH).days for day in days]


class JdbcStore(Store):
    """Tables stored in a SQL database.

    Executors write rows to a staging table in parallel. A single transaction then moves them to the target
    table, so writes are atomic and task retries are safe. ``column_names`` maps the library's column names to
    those of existing tables. Existing tables are never altered; missing optional columns are skipped on write
    and read as null. ``column_types`` overrides the SQL type for a Spark type, such as
    ``{"string": "LONGTEXT"}``, where the portable type is too narrow.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        column_names: Mapping[str, str] | None = None,
        connections: int = 8,
        column_types: Mapping[str, str] | None = None,
    ):
        super().__init__(spark)
        self._url = url
        self._properties = dict(properties or {})
        self._column_names = dict(column_names or {})
        self._connections = connections
        type_overrides = DATABASE_TYPES.get(url.split(":")[1], {}) | dict(
            column_types or {}
        )
        self._types = PORTABLE_TYPES | type_overrides
        self._long_text = type_overrides.get("string", LONG_TEXT_TYPE)

    def create(self, table: Table) -> None:
        if not self._exists(table.name):
            self._transact(self.definition(table))

    def definition(self, table: Table) -> str:
        """Build the CREATE TABLE statement. The time column defaults to the current timestamp for external inserts."""
        definitions = [
            f"{self._column(name)} {self._type(table, name)}"
            + " DEFAULT CURRENT_TIMESTAMP" * (name == table.time_column)
            + " NOT NULL" * (name in table.required)
            for name in table.columns
        ]
        if table.required.issuperset(table.key):
            definitions.append(
                f"PRIMARY KEY ({', '.join(map(self._column, table.key))})"
            )
        return (
            f"CREATE TABLE {_quote_identifier(table.name)} ({', '.join(definitions)})"
        )

    def declared(self, table: Table) -> Table:
        schema = (
            self._reader()
            .option("dbtable", _quote_identifier(table.name))
            .load()
            .schema
        )
        return resolve_table_schema(table, schema, self._column_names)

    def read(self, table: Table, days: Sequence[str] | None = None) -> DataFrame:
        if days is not None and not days:
            return table.empty(self.spark)
        stored_df = (
            self._reader()
            .options(dbtable=_quote_identifier(table.name), **self._read_ranges(table))
            .load()
        )
        stored_columns = resolve_table_schema(
            table, stored_df.schema, self._column_names
        ).columns
        column_exprs = {
            name: F.col(self._column_names.get(name, name)) for name in stored_columns
        }
        rows = stored_df.select(
            *(column_exprs.get(name, F.lit(None)).alias(name) for name in table.columns)
        )
        if days is not None:
            epoch_days = _to_epoch_days(days)
            start, end = (
                F.timestamp_micros(F.lit(day * DAY))
                for day in (min(epoch_days), max(epoch_days) + 1)
            )
            # Push the range filter down to the database; Spark then drops unrequested days within the range.
            rows = rows.filter(
                (F.col(table.time_column) >= start) & (F.col(table.time_column) < end)
            )
            rows = rows.filter(bucket_number(table.time_column, DAY).isin(epoch_days))
        return table.conform(rows)

    def upsert(self, table: Table, rows: DataFrame) -> int:
        table = self._writable(table)
        with self._staged(table, rows) as staged:
            return self._transact(
                self._delete(table, staged), self._insert(table, staged)
            )

    def append(self, table: Table, rows: DataFrame, *, known_new: bool = False) -> int:
        table = self._writable(table)
        with self._staged(table, table.dated(rows)) as staged:
            match_query = f"SELECT 1 FROM {_quote_identifier(table.name)} held WHERE {self._same_key(table, 'held', 'incoming')}"
            return self._transact(
                f"{self._insert(table, staged)} WHERE NOT EXISTS ({match_query})"
            )

    def replace(
        self, table: Table, rows: DataFrame, days: Sequence[str] | None = None
    ) -> None:
        table = self._writable(table)
        if days is None:
            with self._staged(table, rows) as staged:
                self._transact(
                    f"DELETE FROM {_quote_identifier(table.name)}",
                    self._insert(table, staged),
                )
            return
        with self._staged(table, rows) as staged, self._staged(
            table, self.read(table, days)
        ) as staged_deletes:
            self._transact(
                self._delete(table, staged_deletes), self._insert(table, staged)
            )

    def drop_days(self, table: Table, days: Sequence[str]) -> None:
        """Delete the given days server-side, sending only their time ranges to the database."""
        days_df = self.spark.range(1).select(
            F.explode(F.lit(_to_epoch_days(days)).cast("array<bigint>")).alias("day")
        )
        ranges_df = days_df.select(
            *(F.timestamp_micros((F.col("day") + offset) * DAY) for offset in (0, 1))
        )
        time_col = f"{_quote_identifier(table.name)}.{self._column(table.time_column)}"
        with self._staged(
            _TIME_RANGES, ranges_df.toDF(*_TIME_RANGES.columns)
        ) as staged:
            match_query = f'SELECT 1 FROM {staged} WHERE {time_col} >= incoming."first" AND {time_col} < incoming."end"'
            self._transact(
                f"DELETE FROM {_quote_identifier(table.name)} WHERE EXISTS ({match_query})"
            )

    def _writable(self, table: Table) -> Table:
        """Create the table if needed and return its definition without the optional columns it lacks."""
        self.create(table)
        stored_columns = self.declared(table).columns
        return replace(
            table,
            columns={
                name: dtype
                for name, dtype in table.columns.items()
                if name in stored_columns
            },
        )

    def _column(self, name: str) -> str:
        return _quote_identifier(self._column_names.get(name, name))

    def _type(self, table: Table, name: str) -> str:
        return (
            self._long_text
            if name in LONG_TEXT_COLUMNS
            else self._types[table.columns[name]]
        )

    def _same_key(self, table: Table, left: str, right: str) -> str:
        conditions = []
        for name in table.key:
            left_col = f"{left}.{self._column(name)}"
            right_col = f"{right}.{self._column(name)}"
            both_null = (
                f" OR {left_col} IS NULL AND {right_col} IS NULL"
                if name in table.nullable_key
                else ""
            )
            conditions.append(f"({left_col} = {right_col}{both_null})")
        return " AND ".join(conditions)

    def _delete(self, table: Table, staged: str) -> str:
        key_condition = self._same_key(table, _quote_identifier(table.name), "incoming")
        return f"DELETE FROM {_quote_identifier(table.name)} WHERE EXISTS (SELECT 1 FROM {staged} WHERE {key_condition})"

    def _insert(self, table: Table, staged: str) -> str:
        columns = ", ".join(map(self._column, table.columns))
        select = "SELECT" if self._has_large_objects(table) else "SELECT DISTINCT"
        return f"INSERT INTO {_quote_identifier(table.name)} ({columns}) {select} {columns} FROM {staged}"

    def _has_large_objects(self, table: Table) -> bool:
        """Return whether the table has CLOB columns.

        They do not support DISTINCT, so duplicates from a task that ran twice fail the write, which is then retried.
        """
        return any(self._type(table, name) == LONG_TEXT_TYPE for name in table.columns)

    def _has_repeats(self, table: Table, staging_table: str) -> bool:
        counts = (
            self._reader()
            .option("dbtable", _quote_identifier(staging_table))
            .load()
            .groupBy(*table.key)
            .count()
        )
        return not counts.filter(F.col("count") > 1).isEmpty()

    @contextmanager
    def _staged(self, table: Table, rows: DataFrame) -> Iterator[str]:
        """Load rows into a temporary staging table and yield a subquery over it, aliased as ``incoming``."""
        staging_table = f"staging_{uuid.uuid4().hex}"
        total_types = {
            name: self._types[TOTAL_TYPE]
            for name, dtype in table.columns.items()
            if dtype == TOTAL_TYPE
        }
        writer = (
            table.with_columns(**total_types)
            .conform(rows)
            .write.format("jdbc")
            .options(**self._properties)
        )
        writer = writer.options(
            url=self._url, batchsize=JDBC_BATCH_SIZE, numPartitions=self._connections
        )
        casts = ", ".join(
            f"CAST({_quote_identifier(name)} AS {self._type(table, name)}) AS {self._column(name)}"
            for name in table.columns
        )
        try:
            writer.save(dbtable=_quote_identifier(staging_table))
            if self._has_large_objects(table) and self._has_repeats(
                table, staging_table
            ):
                raise RuntimeError(
                    f"A task staged its rows of {table.name} twice; nothing was written."
                )
            yield f"(SELECT {casts} FROM {_quote_identifier(staging_table)}) incoming"
        finally:
            if self._exists(staging_table):
                self._transact(f"DROP TABLE {_quote_identifier(staging_table)}")

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(
            **self._properties, url=self._url, fetchsize=JDBC_BATCH_SIZE
        )

    def _read_ranges(self, table: Table) -> dict[str, str]:
        """Return JDBC options for a parallel read partitioned by the time column."""
        if table.time_column is None:
            return {}
        time_col = self._column(table.time_column)
        query = f'SELECT MIN({time_col}) AS "first", MAX({time_col}) AS "last" FROM {_quote_identifier(table.name)}'
        lower, upper = (
            self._reader()
            .option("query", query)
            .load()
            .selectExpr("string(first)", "string(last)")
            .first()
        )
        if lower == upper:
            return {}
        return {
            "partitionColumn": time_col,
            "lowerBound": lower,
            "upperBound": upper,
            "numPartitions": self._connections,
        }

    @contextmanager
    def _connected(self):
        jdbc = self.spark._jvm.org.apache.spark.sql.execution.datasources.jdbc
        options = self.spark._jvm.PythonUtils.toScalaMap(
            {**self._properties, "url": self._url, "dbtable": "unused"}
        )
        dialect = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self._url)
        connection = dialect.createConnectionFactory(jdbc.JDBCOptions(options)).apply(
            -1
        )
        try:
            yield connection
        finally:
            connection.close()

    def _exists(self, name: str) -> bool:
        with self._connected() as connection:
            metadata = connection.getMetaData()
            pattern = name.replace("_", metadata.getSearchStringEscape() + "_")
            return metadata.getTables(
                None, connection.getSchema(), pattern, None
            ).next()

    def _transact(self, *statements: str) -> int:
        """Execute statements in one transaction and return the number of rows affected by the last one."""
        with self._connected() as connection:
            connection.setAutoCommit(False)
            try:
                row_counts = [
                    connection.createStatement().executeUpdate(statement)
                    for statement in statements
                ]
                connection.commit()
            except Exception:
                connection.rollback()
                raise
        return row_counts[-1]
