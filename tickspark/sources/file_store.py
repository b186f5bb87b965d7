"""A store of Parquet or JSON files, with one directory per table and one partition per UTC day."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickspark.functions.amounts import AMOUNT_TYPE, TOTAL_TYPE
from tickspark.functions.clock import utc_day
from tickspark.sources.folders import HadoopDirectory
from tickspark.sources.store import (
    PARTITION,
    SchemaMismatchError,
    Store,
    anti_join_on_key,
)
from tickspark.sources.tables import Table

UNDATED_PARTITION = "all"

FORMAT_OPTIONS = {
    "parquet": {},
    # Spark's default pattern would truncate timestamps to milliseconds.
    "json": {
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "timeZone": "UTC",
        "mode": "FAILFAST",
    },
}

# Hive's partition for null values. It holds a zero-row file from which any reader can get the schema.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_MANIFEST_FILE = "note.json"


@dataclass(frozen=True)
class _Manifest:
    """Table metadata. Writing the manifest atomically commits an upsert or a rewrite.

    ``revised`` lists the days affected by each uncompacted upsert; ``upserts`` is the latest revision number.
    ``staged`` is set while a rewrite is being copied into place: its days, or an empty list for the whole table.
    Upserts rotate through ``ring`` directories, twice as many as can be pending, so that in-flight reads can finish.
    """

    columns: Mapping[str, str]
    key: Sequence[str] = ()
    upserts: int = 0
    revised: Sequence[Sequence[str]] = field(default_factory=list)
    staged: Sequence[str] | None = None
    ring: int = 128


class FileStore(Store):
    """Tables stored as files under a root directory.

    Appends are written without a shuffle. Upserts are merge-on-read: each writes only its own rows to a separate
    revision directory. After ``max_revisions`` upserts, or on :meth:`compact`, the revisions are compacted into
    their day partitions. A rewrite is fully staged before it replaces anything, and reads use the staged data
    until it has been copied into place, so a failure at any point leaves either the old rows or the new ones.

    Each table has one stored schema. Jobs may add columns to it, which other jobs then preserve.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        file_format: str = "parquet",
        max_revisions: int = 64,
    ):
        super().__init__(spark)
        self.root = root.rstrip("/")
        self._folder = HadoopDirectory(spark, self.root)
        self._format = file_format
        self._options = FORMAT_OPTIONS[file_format]
        self._max_revisions = max_revisions

    def path(self, table: Table) -> str:
        """Return the table's path. Other engines can read it as a Hive-style table, complete after :meth:`compact`."""
        return f"{self.root}/{table.name}"

    def create(self, table: Table) -> None:
        self._writable(table)

    def declared(self, table: Table) -> Table:
        return replace(table, columns={**table.columns, **self._note(table).columns})

    def read(self, table: Table, days: Sequence[str] | None = None) -> DataFrame:
        manifest = self._note(table)
        stored_table = replace(table, columns={**table.columns, **manifest.columns})
        if manifest.staged is None:
            paths = (
                [self.path(table)]
                if days is None
                else self._day_paths(self._folder / table.name, days)
            )
        else:
            paths = self._day_paths(self._beside(table) / "staged", days)
            if manifest.staged:
                paths += self._day_paths(
                    self._folder / table.name, days, without=manifest.staged
                )
        rows = self._load(stored_table, paths)
        if (
            updates_df := self._newest_revisions(stored_table, manifest, days)
        ) is not None:
            rows = anti_join_on_key(rows, updates_df, manifest.key).unionByName(
                updates_df
            )
        return (
            rows
            if list(stored_table.columns.items()) == list(table.columns.items())
            else table.conform(rows)
        )

    def days(self, table: Table) -> list[str]:
        manifest = self._note(table)
        if manifest.staged is not None:
            return super().days(table)
        partition_days = (
            path.rpartition("=")[2]
            for path in self._day_paths(self._folder / table.name)
        )
        return sorted(set(partition_days).union(*manifest.revised))

    def read_matching(self, table: Table, rows: DataFrame) -> DataFrame:
        if self._is_blank(table, self._note(table)):
            return table.empty(self.spark)
        return super().read_matching(table, rows)

    def upsert(self, table: Table, rows: DataFrame) -> int:
        if table.time_column is not None and table.time_column not in table.key:
            raise ValueError(
                f"Rows of {table.name} could move between days; its key must include its time."
            )
        manifest = self._writable(table)
        rows = table.conform(rows)
        if self._is_blank(table, manifest):
            return self._add(table, self._clustered(table, rows))
        metrics = Observation()
        revision = manifest.upserts + 1
        observed_df = rows.observe(
            metrics,
            F.count("*").alias("count"),
            F.collect_set(self._day(table)).alias("days"),
        )
        revision_df = observed_df.withColumn("revision", F.lit(revision)).hint(
            "rebalance"
        )
        self._writer(revision_df).mode("overwrite").save(
            self._revision_path(table, manifest, revision)
        )
        if metrics.get["count"]:
            manifest = replace(
                manifest,
                key=table.key,
                upserts=revision,
                revised=[*manifest.revised, metrics.get["days"]],
            )
            self._save(table, manifest)
        if len(manifest.revised) >= min(self._max_revisions, manifest.ring // 2):
            self.compact(table)
        return metrics.get["count"]

    def append(self, table: Table, rows: DataFrame, *, known_new: bool = False) -> int:
        manifest = self._writable(table)
        rows = table.conform(table.dated(rows))
        if not known_new and not self._is_blank(table, manifest):
            rows = self.missing(table, rows)
        return self._add(table, rows.withColumn(PARTITION, self._day(table)))

    def replace(
        self, table: Table, rows: DataFrame, days: Sequence[str] | None = None
    ) -> None:
        manifest = self._writable(table)
        if days and (
            other_days := sorted(
                {day for revised in manifest.revised for day in revised} - set(days)
            )
        ):
            table = replace(table, columns=manifest.columns)
            rows = self.read(table, other_days).unionByName(
                rows, allowMissingColumns=True
            )
            days = [*days, *other_days]
        if self._is_blank(table, manifest):
            self._add(table, self._clustered(table, table.conform(rows)))
        elif days is None or days:
            self._rewrite(table, manifest, table.conform(rows), days or [])

    def compact(self, table: Table) -> None:
        """Merge pending upserts into the affected day partitions, preserving all stored columns."""
        manifest = self._writable(table)
        if days := sorted({day for revised in manifest.revised for day in revised}):
            stored_table = replace(table, columns=manifest.columns)
            self._rewrite(stored_table, manifest, self.read(stored_table, days), days)

    def _rewrite(
        self, table: Table, manifest: _Manifest, rows: DataFrame, days: Sequence[str]
    ) -> None:
        writer = self._writer(self._clustered(table, rows)).option(
            "partitionOverwriteMode", "static"
        )
        writer.mode("overwrite").partitionBy(PARTITION).save(
            (self._beside(table) / "staged").path
        )
        self._copy_staged(
            table, self._save(table, replace(manifest, revised=[], staged=days))
        )

    def _copy_staged(self, table: Table, manifest: _Manifest) -> _Manifest:
        stored_table = replace(table, columns=manifest.columns)
        rows = self._load(stored_table, self._day_paths(self._beside(table) / "staged"))
        writer = (
            self._writer(rows.withColumn(PARTITION, self._day(table)))
            .mode("overwrite")
            .partitionBy(PARTITION)
        )
        writer.option(
            "partitionOverwriteMode", "dynamic" if manifest.staged else "static"
        ).save(self.path(table))
        self._declare(stored_table)
        return self._save(table, replace(manifest, staged=None))

    def _writable(self, table: Table) -> _Manifest:
        """Finish any interrupted rewrite and evolve the stored schema to include the table's columns."""
        manifest = self._note(table)
        if manifest.staged is not None:
            manifest = self._copy_staged(table, manifest)
        columns = dict(manifest.columns)
        for name, dtype in table.columns.items():
            if {columns.setdefault(name, dtype), dtype} == {AMOUNT_TYPE, TOTAL_TYPE}:
                columns[name] = TOTAL_TYPE
            elif columns[name] != dtype:
                raise SchemaMismatchError(
                    f"{table.name}.{name} is stored as {columns[name]}, not as {dtype}."
                )
        if columns == manifest.columns:
            return manifest
        self._declare(replace(table, columns=columns))
        return self._save(table, replace(manifest, columns=columns))

    def _declare(self, table: Table) -> None:
        table_dir = (self._folder / table.name).create()
        if self._format == "parquet":
            buffer = pa.BufferOutputStream()
            pq.write_table(
                to_arrow_schema(StructType.fromDDL(table.schema)).empty_table(), buffer
            )
            (table_dir / f"{PARTITION}={_NULL_PARTITION}").write(
                "schema.parquet", buffer.getvalue().to_pybytes()
            )

    def _newest_revisions(
        self, table: Table, manifest: _Manifest, days: Sequence[str] | None
    ) -> DataFrame | None:
        pending = enumerate(
            manifest.revised, manifest.upserts - len(manifest.revised) + 1
        )
        matching_revisions = (
            revision
            for revision, revised in pending
            if days is None or set(days) & set(revised)
        )
        paths = [
            self._revision_path(table, manifest, revision)
            for revision in matching_revisions
        ]
        if not paths:
            return None
        rows = self._load(table.with_columns(revision="bigint"), paths)
        rows = rows if days is None else rows.where(self._day(table).isin(*days))
        if len(paths) > 1:
            agg_exprs = (
                F.max_by(name, "revision").alias(name)
                for name in table.columns
                if name not in manifest.key
            )
            rows = rows.groupBy(*manifest.key).agg(F.max("revision"), *agg_exprs)
        return rows.select(*table.columns)

    def _beside(self, table: Table) -> HadoopDirectory:
        return self._folder / f"{table.name}.changes"

    def _revision_path(self, table: Table, manifest: _Manifest, revision: int) -> str:
        return f"{self._beside(table).path}/revision-{revision % manifest.ring}"

    def _note(self, table: Table) -> _Manifest:
        content = self._beside(table).read(_MANIFEST_FILE)
        return (
            _Manifest(**json.loads(content))
            if content
            else _Manifest({}, ring=2 * self._max_revisions)
        )

    def _save(self, table: Table, manifest: _Manifest) -> _Manifest:
        self._beside(table).write(_MANIFEST_FILE, json.dumps(asdict(manifest)).encode())
        return manifest

    def _is_blank(self, table: Table, manifest: _Manifest) -> bool:
        return (
            not manifest.revised
            and manifest.staged is None
            and not self._day_paths(self._folder / table.name)
        )

    @staticmethod
    def _day_paths(
        directory: HadoopDirectory,
        days: Sequence[str] | None = None,
        without: Sequence[str] = (),
    ) -> list[str]:
        prefix = f"{PARTITION}="
        existing = {name.removeprefix(prefix) for name in directory.names(prefix)} - {
            _NULL_PARTITION,
            *without,
        }
        return [
            f"{directory.path}/{prefix}{day}"
            for day in sorted(existing if days is None else existing & set(days))
        ]

    @staticmethod
    def _day(table: Table) -> Column:
        return (
            utc_day(table.time_column).cast("string")
            if table.time_column
            else F.lit(UNDATED_PARTITION)
        )

    def _clustered(self, table: Table, rows: DataFrame) -> DataFrame:
        # Rebalancing writes a small day partition as one file and splits a large one across multiple tasks.
        partition_columns = [PARTITION] if table.time_column else []
        return rows.withColumn(PARTITION, self._day(table)).hint(
            "rebalance", *partition_columns
        )

    def _load(self, table: Table, paths: Sequence[str]) -> DataFrame:
        reader = self.spark.read.format(self._format).options(
            **self._options, recursiveFileLookup="true"
        )
        return (
            reader.schema(table.schema).load(paths)
            if paths
            else table.empty(self.spark)
        )

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return rows.write.format(self._format).options(**self._options)

    def _add(self, table: Table, df: DataFrame) -> int:
        metrics = Observation()
        writer = self._writer(df.observe(metrics, F.expr("count(*) AS added")))
        writer.mode("append").partitionBy(PARTITION).save(self.path(table))
        return metrics.get["added"]
