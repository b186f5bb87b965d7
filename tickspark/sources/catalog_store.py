"""A store that registers its tables and views in the Spark catalog, so any session can query them with SQL."""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tickspark.functions.clock import DAY, utc_day
from tickspark.session import unique_name
from tickspark.sources.folders import HadoopDirectory
from tickspark.sources.store import (
    PARTITION,
    Store,
    resolve_table_schema,
    count_rows_by_day,
    anti_join_on_key,
)
from tickspark.sources.tables import Table

_log = logging.getLogger(__name__)

SMALL_FILE_BYTES = 8 * 1024 * 1024

# Placeholder for the database name in view SQL, so views in a copied store directory resolve to the copy.
DATABASE_PLACEHOLDER = "{database}"

_OVERWRITE_MODE = "partitionOverwriteMode"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class CatalogStore(Store):
    """A store backed by one catalog database, identified by name or by a path whose last segment is the name.

    The store creates plain Parquet tables partitioned by ``utc_day``. Every write is an INSERT, so any engine
    querying a table by name sees the complete data. The trade-off is that an upsert rewrites the affected partitions.

    Existing table definitions are never altered. ``column_names`` maps the library's column names to the table's.
    Omitted columns get the table's defaults, and a value that cannot be cast to its column type fails the write.
    If the table is not partitioned by day, an upsert rewrites it entirely.

    A metastore persists table and view definitions, but Spark's default in-memory catalog loses them on exit. The
    store therefore also saves its DDL in its directory and replays it when opened with an in-memory catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        column_names: Mapping[str, str] | None = None,
    ):
        super().__init__(spark)
        self._column_names = dict(column_names or {})
        self._layouts: dict[str, bool] = {}
        requested_uri = (
            HadoopDirectory(spark, location).uri if "/" in location else None
        )
        self.database = re.sub(
            r"[^a-z0-9_]", "_", (requested_uri or location).rpartition("/")[2].lower()
        )
        location_clause = (
            f" LOCATION {_quote_literal(requested_uri)}" if requested_uri else ""
        )
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(self.database)}{location_clause}"
        )
        metadata = dict(
            spark.sql(f"DESCRIBE DATABASE {_quote_identifier(self.database)}").collect()
        )
        self._folder = HadoopDirectory(spark, metadata["Location"])
        self.root = self._folder.uri
        if requested_uri not in (None, self.root):
            raise ValueError(
                f"The catalog already has a database {self.database}, at {self.root}."
            )
        if spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
            self._restore_names()

    def name(self, table: Table) -> str:
        """Return the table's fully qualified SQL name."""
        return f"{_quote_identifier(self.database)}.{_quote_identifier(table.name)}"

    def exists(self, table: Table) -> bool:
        return self.spark.catalog.tableExists(self.name(table))

    def create(self, table: Table) -> None:
        self.declare(table)
        self._finish_rewrite(table)

    def declare(self, table: Table, *, by_day: bool = True) -> None:
        """Register the table if it does not exist. Unlike a write, this is safe to run concurrently with its writer."""
        if not self.exists(table):
            definition = self.definition(table, by_day=by_day)
            (self._folder / "_tables").write(f"{table.name}.sql", definition.encode())
            self._enter_table(table.name, definition)

    def definition(self, table: Table, *, by_day: bool = True) -> str:
        """Return the DDL that follows the table name. The time column defaults to the current timestamp."""
        columns = [
            f"{_quote_identifier(self._stored_name(name))} {data_type}"
            + " NOT NULL" * (name in table.required)
            + " DEFAULT current_timestamp()" * (name == table.time_column)
            for name, data_type in table.columns.items()
        ]
        if not (by_day and table.time_column):
            return f"({', '.join(columns)}) USING parquet"
        partition_clause = (
            f"OPTIONS ({_OVERWRITE_MODE} 'dynamic') PARTITIONED BY ({PARTITION})"
        )
        return (
            f"({', '.join(columns)}, {PARTITION} date) USING parquet {partition_clause}"
        )

    def publish_view(self, view: Table, query: str) -> None:
        """Create a persistent view or atomically replace its query. An invalid query leaves the view unchanged."""
        view_sql = self._resolved(query)
        resolve_table_schema(view, self.spark.sql(view_sql).schema, {})
        self.spark.sql(
            f"{'ALTER' if self.exists(view) else 'CREATE'} VIEW {self.name(view)} AS {view_sql}"
        )
        (self._folder / "_views").write(f"{view.name}.sql", query.encode())

    def select_text(self, table: Table) -> str:
        """Return view SQL that selects the table's columns under the library's names, plus ``utc_day``."""
        columns = [
            f"{_quote_identifier(self._stored_name(name))} AS {_quote_identifier(name)}"
            for name in self.declared(table).columns
        ]
        micros = (
            f"unix_micros({_quote_identifier(self._stored_name(table.time_column))})"
        )
        derived_day_expr = f"date_from_unix_date(int(({micros} - pmod({micros}, {DAY})) DIV {DAY})) AS {PARTITION}"
        day_expr = PARTITION if self._is_by_day(table) else derived_day_expr
        return f"SELECT {', '.join(columns)}, {day_expr} FROM {DATABASE_PLACEHOLDER}.{_quote_identifier(table.name)}"

    def declared(self, table: Table) -> Table:
        return resolve_table_schema(
            table, self.spark.table(self.name(table)).schema, self._column_names
        )

    def read(self, table: Table, days: Sequence[str] | None = None) -> DataFrame:
        if not self.exists(table):
            return table.empty(self.spark)
        df = self._stored(table, days).withColumnsRenamed(
            {stored: name for name, stored in self._column_names.items()}
        )
        existing_cols = resolve_table_schema(table, df.schema, {}).columns
        return table.conform(
            df.withColumns(
                {
                    name: F.lit(None)
                    for name in table.columns
                    if name not in existing_cols
                }
            )
        )

    def days(self, table: Table) -> list[str]:
        days_df = self._stored(table).select(self._day(table).cast("string")).distinct()
        return sorted(day for (day,) in days_df.collect())

    def append(self, table: Table, rows: DataFrame, *, known_new: bool = False) -> int:
        self.create(table)
        if not known_new and not self._stored(table).isEmpty():
            rows = self.missing(
                table, table.dated(rows) if table.time_column in table.key else rows
            )
        observation = Observation()
        self._shaped(table, rows).observe(
            observation, F.count("*").alias("added")
        ).write.insertInto(self.name(table))
        self.spark.catalog.refreshTable(self.name(table))
        return observation.get["added"]

    def upsert(self, table: Table, rows: DataFrame) -> int:
        self.create(table)
        can_prune_partitions = self._is_by_day(table) and table.time_column in table.key
        counts_by_day = (
            count_rows_by_day(rows, table.time_column) if can_prune_partitions else None
        )
        row_count = (
            rows.count() if counts_by_day is None else sum(counts_by_day.values())
        )
        if row_count:
            updates_df = self._shaped(table, rows)
            affected_days = counts_by_day and list(counts_by_day)
            unchanged_df = anti_join_on_key(
                self._stored(table, affected_days),
                updates_df,
                [self._stored_name(name) for name in table.key],
            )
            self._rewrite(table, unchanged_df.unionByName(updates_df), affected_days)
        return row_count

    def replace(
        self, table: Table, rows: DataFrame, days: Sequence[str] | None = None
    ) -> None:
        self.create(table)
        rows = self._shaped(table, rows)
        if days is not None and not self._is_by_day(table):
            rows = (
                self._stored(table)
                .filter(~self._is_among(table, days))
                .unionByName(rows)
            )
            days = None
        self._rewrite(table, rows, days)

    def drop_days(self, table: Table, days: Sequence[str]) -> None:
        """Delete the given days. If the table is partitioned by day, no other partition is read or written."""
        self.create(table)
        if self._is_by_day(table):
            self._drop_partitions(table, days)
        elif days:
            self.replace(table, table.empty(self.spark), days)

    def compact(self, table: Table) -> None:
        """Compact partitions in which appends have left multiple small files."""
        self.create(table)
        by_day = self._is_by_day(table)
        day_expr = F.col(PARTITION).cast("string") if by_day else F.lit("")
        small_files_df = self._stored(table).filter(
            F.col("_metadata.file_size") < SMALL_FILE_BYTES
        )
        file_counts = small_files_df.groupBy(day_expr.alias("day")).agg(
            F.count_distinct("_metadata.file_path").alias("files")
        )
        if fragmented_days := [
            row.day for row in file_counts.filter("files > 1").collect()
        ]:
            days = fragmented_days if by_day else None
            self._rewrite(table, self._stored(table, days), days)

    def _restore_names(self) -> None:
        for subdir in ("_tables", "_views"):
            ddl_dir = self._folder / subdir
            for filename in sorted(
                name for name in ddl_dir.names("") if name.endswith(".sql")
            ):
                name, definition = (
                    filename.removesuffix(".sql"),
                    ddl_dir.read(filename).decode(),
                )
                if subdir == "_tables":
                    self._enter_table(name, definition)
                else:
                    self.spark.sql(
                        self._resolved(
                            f"CREATE VIEW IF NOT EXISTS {DATABASE_PLACEHOLDER}.{_quote_identifier(name)} AS {definition}"
                        )
                    )

    def _enter_table(self, name: str, definition: str) -> None:
        full_name = f"{_quote_identifier(self.database)}.{_quote_identifier(name)}"
        table_dir = (self._folder / name).create()
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {full_name} {definition} LOCATION {_quote_literal(table_dir.uri)}"
        )
        if table_dir.names(f"{PARTITION}="):
            self.spark.catalog.recoverPartitions(full_name)

    def _resolved(self, query: str) -> str:
        return query.replace(DATABASE_PLACEHOLDER, _quote_identifier(self.database))

    def _stored_name(self, name: str) -> str:
        return self._column_names.get(name, name)

    def _is_by_day(self, table: Table) -> bool:
        """Return whether the table is partitioned by day and uses dynamic partition overwrite."""
        if table.name not in self._layouts:
            metadata = json.loads(
                self.spark.sql(f"DESCRIBE EXTENDED {self.name(table)} AS JSON").first()[
                    0
                ]
            )
            options = {
                name.lower(): value
                for name, value in metadata.get("storage_properties", {}).items()
            }
            is_dynamic = options.get(_OVERWRITE_MODE.lower()) == "dynamic"
            self._layouts[table.name] = is_dynamic and metadata.get(
                "partition_columns"
            ) == [PARTITION]
        return self._layouts[table.name]

    def _day(self, table: Table) -> Column:
        has_day_column = PARTITION in self.spark.table(self.name(table)).columns
        return (
            F.col(PARTITION)
            if has_day_column
            else utc_day(self._stored_name(table.time_column))
        )

    def _is_among(self, table: Table, days: Sequence[str]) -> Column:
        return (
            self._day(table).isin(*(F.lit(day).cast("date") for day in days))
            if days
            else F.lit(False)
        )

    def _stored(self, table: Table, days: Sequence[str] | None = None) -> DataFrame:
        """Read the table with its stored schema, refreshing it first to avoid a stale cached file listing."""
        self.spark.catalog.refreshTable(self.name(table))
        df = self.spark.table(self.name(table))
        return df if days is None else df.filter(self._is_among(table, days))

    def _shaped(self, table: Table, rows: DataFrame) -> DataFrame:
        """Align rows to the stored schema by column name and enforce NOT NULL, which Spark ignores for file sources."""
        source_cols = {
            self._stored_name(name).lower(): name
            for name in self.declared(table).columns
            if name in rows.columns
        }
        required_cols = {self._stored_name(name).lower() for name in table.required}

        def cast_and_validate(field: StructField) -> Column:
            name = field.name.lower()
            qualified_name = f"{table.name}.{field.name}"
            source = (
                F.col(source_cols[name])
                if name in source_cols
                else F.expr(field.metadata.get("CURRENT_DEFAULT", "NULL"))
            )
            cast_error = F.raise_error(
                F.concat(F.lit(f"{qualified_name} cannot hold "), source.cast("string"))
            )
            if_null = (
                F.raise_error(f"{qualified_name} may not be null.")
                if name in required_cols
                else F.lit(None)
            )
            error_or_null = F.when(source.isNotNull(), cast_error).otherwise(if_null)
            return F.coalesce(source.try_cast(field.dataType), error_or_null).alias(
                field.name
            )

        aligned_df = rows.select(
            *map(cast_and_validate, self.spark.table(self.name(table)).schema)
        )
        if PARTITION not in aligned_df.columns:
            return aligned_df
        return aligned_df.withColumn(
            PARTITION, utc_day(self._stored_name(table.time_column))
        )

    def _rewrite(
        self, table: Table, rows: DataFrame, days: Sequence[str] | None
    ) -> None:
        """Overwrite the given day partitions, or the whole table, with rows that may have been read from it.

        An interrupted overwrite can lose both the old and the new rows. The new rows are therefore fully staged
        first, so the table's next writer can retry an incomplete overwrite from the staging directory.
        """
        by_day = self._is_by_day(table)
        staging_name = unique_name(table.name)
        observation = Observation()
        replaced_days = [] if not by_day else self.days(table) if days is None else days
        rows = rows.hint("rebalance", *[PARTITION] * by_day)
        written_days = F.collect_set(
            F.col(PARTITION).cast("string") if by_day else F.lit("")
        )
        rows.observe(observation, written_days.alias("days")).write.parquet(
            (self._rewrites / staging_name).path
        )
        manifest = {
            "staged": staging_name,
            "emptied": sorted(set(replaced_days) - set(observation.get["days"])),
        }
        self._rewrites.write(f"{table.name}.json", json.dumps(manifest).encode())
        self._overwrite(table, **manifest)
        (self._rewrites / staging_name).remove()

    @property
    def _rewrites(self) -> HadoopDirectory:
        return self._folder / "rewrites.staged"

    def _finish_rewrite(self, table: Table) -> None:
        if pending_json := self._rewrites.read(f"{table.name}.json"):
            manifest = json.loads(pending_json)
            self._overwrite(table, **manifest)
            _log.warning(
                "Finished a rewrite; %s is no longer needed.",
                (self._rewrites / manifest["staged"]).path,
            )

    def _overwrite(self, table: Table, staged: str, emptied: Sequence[str]) -> None:
        staged_df = self.spark.read.schema(self._stored(table).schema).parquet(
            (self._rewrites / staged).path
        )
        staged_df.write.insertInto(self.name(table), overwrite=True)
        self._drop_partitions(table, emptied)
        self._rewrites.write(f"{table.name}.json", b"")

    def _drop_partitions(self, table: Table, days: Sequence[str]) -> None:
        """Truncate each partition before dropping it, since DROP PARTITION only removes metadata on external tables."""
        fields = self.spark.table(self.name(table)).drop(PARTITION).schema
        empty_query = f"SELECT {', '.join(['NULL'] * len(fields))} WHERE false"
        for day in days:
            partition_spec = f"PARTITION ({PARTITION} = {_quote_literal(day)})"
            self.spark.sql(
                f"INSERT OVERWRITE {self.name(table)} {partition_spec} {empty_query}"
            )
            self.spark.sql(
                f"ALTER TABLE {self.name(table)} DROP IF EXISTS {partition_spec}"
            )
