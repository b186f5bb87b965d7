"""Exact quantiles of groups that are too large to sort in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickspark.functions.amounts import as_double
from tickspark.functions.clock import floor_div
from tickspark.operators.lookup import LookupTable

SKETCH_ACCURACY = 10_000
_RANK_ERROR_MARGIN = 4 / SKETCH_ACCURACY


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    percentiles: Mapping[str, int],
    **aggregates: Column,
) -> DataFrame:
    """Return ``row_count``, the given aggregates and each named percentile (the value at rank ceil(p * n)) per key.

    The first pass finds lower and upper bounds for each percentile using a sketch with bounded error. The second
    counts the values below and within those bounds. Only the latter, under 0.1% of the group, are sorted.
    """
    bounds = [
        min(max(p / 100 + sign * _RANK_ERROR_MARGIN, 0.0), 1.0)
        for p in percentiles.values()
        for sign in (-1, 1)
    ]
    sketch = F.percentile_approx(as_double(column), bounds, SKETCH_ACCURACY)
    group_stats = LookupTable(
        df.groupBy(*keys).agg(
            F.count("*").alias("row_count"),
            sketch.alias("_brackets"),
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
    )
    targets = F.array(
        *(
            F.struct(
                F.lit(name).alias("_name"),
                floor_div(F.col("row_count") * percentile + 99, 100).alias("_rank"),
                F.col("_brackets")[2 * index].alias("_low"),
                F.col("_brackets")[2 * index + 1].alias("_high"),
            )
            for index, (name, percentile) in enumerate(percentiles.items())
        )
    )
    counts = (
        group_stats.joined_to(df.select(*keys, column), keys)
        .select(*keys, column, F.inline(targets))
        .filter(as_double(column) <= F.col("_high"))
        .groupBy(
            *keys,
            "_name",
            "_rank",
            F.when(as_double(column) >= F.col("_low"), F.col(column)).alias("_inside"),
        )
        .count()
    )
    rank_window = Window.partitionBy(*keys, "_name").orderBy(
        F.asc_nulls_first("_inside")
    )
    percentile_values = (
        counts.withColumn("_reached", F.sum("count").over(rank_window))
        .filter(
            F.col("_rank").between(
                F.col("_reached") - F.col("count") + 1, F.col("_reached")
            )
        )
        .groupBy(*keys)
        .agg(
            *(
                F.max(F.when(F.col("_name") == name, F.col("_inside"))).alias(name)
                for name in percentiles
            )
        )
    )
    out_of_bounds_error = F.raise_error(
        F.lit("A percentile lies outside its sketched bracket.")
    )
    validated_cols = {
        name: F.coalesce(name, out_of_bounds_error) for name in percentiles
    }
    return (
        group_stats.rows.drop("_brackets")
        .join(percentile_values, list(keys), "left")
        .withColumns(validated_cols)
    )
