"""Skew-resistant ordered window operations that avoid processing all of a key's rows in one task.

A window partitioned only by symbol would send the hottest symbol's entire history to one task. A
``Series`` splits each key's rows into consecutive slices of bounded size and runs windows per slice.
The history a slice needs, either a few preceding rows or a running aggregate, is computed from per-slice
summaries and added as *overlap* rows. Results are identical to those of a single window per key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickspark.functions.clock import DAY, HOUR, MINUTE, SECOND, bucket_number
from tickspark.operators.lookup import LookupTable

OVERLAP_COLUMN = "_borrowed"
CROWDED_ROWS = 1_000_000
SERIAL_BLOCK_BITS = 16


@dataclass(frozen=True)
class Series:
    """A DataFrame with its partition keys, a total order within each key, and slice columns from coarse to fine."""

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    slices: tuple[str, ...] = ()

    @classmethod
    def of_minutes(
        cls,
        rows: DataFrame,
        keys: Sequence[str] = ("symbol",),
        order: Sequence[str] = ("window_start",),
        width: int = DAY,
    ) -> Series:
        """Create a series with fixed-width time slices, for data with few rows per key and minute, such as candles."""
        return cls(rows, tuple(keys), tuple(order)).cut(bucket_number(order[0], width))

    @classmethod
    def of_serials(
        cls, rows: DataFrame, keys: Sequence[str], sequence_col: str
    ) -> Series:
        """Create a series ordered and range-sliced by an integer column that is unique within each key."""
        return cls(rows, tuple(keys), (sequence_col,)).cut(
            F.shiftright(sequence_col, SERIAL_BLOCK_BITS)
        )

    @classmethod
    def of_ticks(
        cls,
        rows: DataFrame,
        keys: Sequence[str] = ("symbol",),
        order: Sequence[str] = ("trade_timestamp", "id"),
    ) -> Series:
        """Create an adaptively sliced series for data that may arrive at any rate.

        ``order`` must start with a timestamp and end with a unique sequence number. Slices start as hours.
        Those larger than ``CROWDED_ROWS`` are split as needed into minutes, then seconds, and finally
        ranges of sequence numbers within each timestamp.
        """
        time_col, *_, sequence_col = order
        series = cls(rows, tuple(keys), tuple(order)).cut(bucket_number(time_col, HOUR))
        sequence_bucket = F.struct(
            *order[:-1], F.shiftright(sequence_col, SERIAL_BLOCK_BITS).alias("block")
        )
        for bucket in (
            bucket_number(time_col, MINUTE),
            bucket_number(time_col, SECOND),
            sequence_bucket,
        ):
            sizes = series.rows.groupBy(*series.group).agg(F.count("*").alias("_size"))
            oversized = LookupTable(sizes.filter(F.col("_size") > CROWDED_ROWS))
            if not oversized.count:
                break
            flagged = replace(
                series, rows=oversized.joined_to(series.rows, series.group, "left")
            )
            series = flagged.cut(F.when(F.col("_size").isNotNull(), bucket))
            series = replace(series, rows=series.rows.drop("_size"))
        return series

    def cut(self, bucket: Column) -> Series:
        """Split each slice by ``bucket``, which must be non-decreasing in the series order."""
        name = f"_slice_{len(self.slices)}"
        return replace(
            self, rows=self.rows.withColumn(name, bucket), slices=(*self.slices, name)
        )

    @property
    def group(self) -> tuple[str, ...]:
        """The columns that identify a slice."""
        return (*self.keys, *self.slices)

    @property
    def window(self) -> WindowSpec:
        return Window.partitionBy(*self.group).orderBy(*self.order)

    def with_lead_in(self, count: int) -> DataFrame:
        """Return the rows plus copies of the ``count`` rows preceding each slice, flagged as overlap.

        A function over :attr:`window` that looks back at most ``count`` rows is then correct across slice boundaries.
        Pass the result to :meth:`own_rows` to remove the overlap.
        """
        rows = self.rows.withColumn(OVERLAP_COLUMN, F.lit(False))
        if not self.slices or not count:
            return rows
        tails = top_n_per_key(
            self.rows, self.group, [F.desc(name) for name in self.order], count
        ).drop("place")
        parent = Series(tails, self.keys, self.order, self.slices[:-1])
        entry = F.struct(
            *dict.fromkeys(
                name
                for name in (*self.order, *self.rows.columns)
                if name not in self.group
            )
        )
        packed = (
            parent.with_lead_in(count)
            .groupBy(*self.group, OVERLAP_COLUMN)
            .agg(F.sort_array(F.collect_list(entry)).alias("tail"))
        )
        frame = (
            Window.partitionBy(*parent.group)
            .orderBy(F.col("tail")[0])
            .rowsBetween(-count, -1)
        )
        with_history = self.own_rows(
            packed.withColumn("earlier", F.flatten(F.collect_list("tail").over(frame)))
        )
        lead_in = F.slice(
            "earlier", F.greatest(F.size("earlier") - (count - 1), F.lit(1)), count
        )
        overlap_rows = with_history.select(
            *self.group, F.inline(lead_in), F.lit(True).alias(OVERLAP_COLUMN)
        )
        return rows.unionByName(overlap_rows)

    def own_rows(self, rows: DataFrame) -> DataFrame:
        """Drop the overlap rows and the overlap flag column."""
        return rows.filter(~F.col(OVERLAP_COLUMN)).drop(OVERLAP_COLUMN)

    def with_previous(self, *columns: str) -> DataFrame:
        """Add ``previous_<column>``, the value from the preceding row, for each given column."""
        lags = {f"previous_{name}": F.lag(name).over(self.window) for name in columns}
        return self.own_rows(self.with_lead_in(1).withColumns(lags))

    def with_running(
        self,
        name: str,
        agg_func: Callable[[str], Column],
        value: Column,
        *,
        inclusive: bool = False,
    ) -> DataFrame:
        """Add a running aggregate of ``value`` over all preceding rows, including the current row if ``inclusive``.

        ``agg_func`` must be able to merge its own partial results, as ``F.sum`` and ``F.max`` can.
        """
        rows = self.rows.withColumns({name: value, OVERLAP_COLUMN: F.lit(False)})
        if self.slices:
            partial_aggs = rows.groupBy(*self.group).agg(agg_func(name).alias(name))
            parent = Series(
                partial_aggs, self.keys, order=self.slices[-1:], slices=self.slices[:-1]
            )
            prefix_aggs = parent.with_running(name, agg_func, F.col(name))
            rows = rows.unionByName(
                prefix_aggs.withColumn(OVERLAP_COLUMN, F.lit(True)),
                allowMissingColumns=True,
            )
        window = Window.partitionBy(*self.group).orderBy(
            F.desc(OVERLAP_COLUMN), *self.order
        )
        frame = window.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
        return self.own_rows(rows.withColumn(name, agg_func(name).over(frame)))


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first ``count`` rows per key in the given order, with a 1-based row number in ``place``.

    Spark also applies this limit before the shuffle, so a hot key shuffles only a few rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).filter(F.col("place") <= count)
