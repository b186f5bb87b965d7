"""Symbol co-movement: pairwise return correlations and groups of correlated symbols."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickspark.functions.clock import DAY, bucket_number
from tickspark.functions.scores import COMPARISON_DECIMALS
from tickspark.operators.components import connected_components
from tickspark.operators.lookup import LookupTable
from tickspark.operators.returns import minute_returns, varies
from tickspark.session import materialize

# Each task multiplies the return matrices of two symbol tiles over one SPAN, in chunks of MINUTES_PER_PRODUCT.
TILE_SYMBOLS = 512
SPAN = 4 * DAY
MINUTES_PER_PRODUCT = 2_048

# At or below this ratio of variance to mean square, catastrophic cancellation makes the sum-based result unreliable.
VARIANCE_TOLERANCE = 1e-6

_SUM_COLUMNS = ("count", "sum_x", "sum_y", "sum_xx", "sum_yy", "sum_xy")


def _pair_sums(returns: pa.Table) -> pa.Table:
    """Compute sums over the common minutes of each symbol pair across two tiles, using matrix products."""
    symbols = pc.unique(returns["symbol"]).sort()
    row_idx = pc.index_in(returns["symbol"], symbols).to_numpy()
    col_idx = np.unique(returns["start"].to_numpy(), return_inverse=True)[1]
    log_returns = returns["log_return"].to_numpy()
    left, right = (
        np.unique(row_idx[pc.equal(returns["tile"], returns[side]).to_numpy()])
        for side in ("left", "right")
    )

    sums = np.zeros((len(_SUM_COLUMNS), len(left), len(right)))
    for chunk_start in range(0, col_idx.max() + 1, MINUTES_PER_PRODUCT):
        in_chunk = (col_idx >= chunk_start) & (
            col_idx < chunk_start + MINUTES_PER_PRODUCT
        )
        cells = row_idx[in_chunk], col_idx[in_chunk] - chunk_start
        present, values = np.zeros((2, len(symbols), cells[1].max() + 1))
        present[cells], values[cells] = 1.0, log_returns[in_chunk]
        has_x = present[left]
        x = values[left]
        has_y = present[right].T
        y = values[right].T
        sums += [
            has_x @ has_y,
            x @ has_y,
            has_x @ y,
            (x * x) @ has_y,
            has_x @ (y * y),
            x @ y,
        ]

    pair_mask = sums[0] > 0
    if returns["left"][0] == returns["right"][0]:
        pair_mask = np.triu(pair_mask, 1)
    x_idx, y_idx = np.nonzero(pair_mask)
    return pa.table(
        {
            "x": symbols.take(left[x_idx]),
            "y": symbols.take(right[y_idx]),
            **dict(zip(_SUM_COLUMNS, sums[:, x_idx, y_idx])),
        }
    )


def return_correlations(
    candles: DataFrame, min_minutes: int = 20, at_least: float | None = None
) -> DataFrame:
    """Compute the Pearson correlation of one-minute returns for each symbol pair over their common minutes.

    To avoid a row-level self-join, symbols are hashed into tiles. Each task multiplies two tiles' return
    matrices over a few days and emits only the sums per symbol pair. Returns are centred on their symbol's
    median to limit catastrophic cancellation; pairs that remain numerically unstable are recomputed directly
    from the returns. If ``at_least`` is set, pairs below that correlation are filtered out before materialization.
    """
    returns = materialize(minute_returns(candles))
    medians = LookupTable(
        returns.groupBy("symbol").agg(
            F.percentile_approx("log_return", 0.5, 100).alias("median")
        )
    )
    returns = medians.joined_to(returns, ["symbol"]).withColumn(
        "log_return", F.col("log_return") - F.col("median")
    )
    num_tiles = max(math.ceil(medians.count / TILE_SYMBOLS), 1)
    tiled = returns.select(
        "symbol",
        F.unix_micros("window_start").alias("start"),
        "log_return",
        bucket_number("window_start", SPAN).alias("span"),
        F.pmod(F.hash("symbol"), F.lit(num_tiles)).alias("tile"),
        F.explode(F.sequence(F.lit(0), F.lit(num_tiles - 1))).alias("partner"),
    )
    sums = (
        tiled.withColumns(
            {"left": F.least("tile", "partner"), "right": F.greatest("tile", "partner")}
        )
        .drop("partner")
        .groupBy("left", "right", "span")
        .applyInArrow(
            _pair_sums,
            "x string, y string, "
            + ", ".join(f"{name} double" for name in _SUM_COLUMNS),
        )
        .groupBy("x", "y")
        .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
        .filter(F.col("count") >= min_minutes)
    )
    count, x, y, xx, yy, xy = map(F.col, _SUM_COLUMNS)
    centred_xx = xx - x * x / count
    centred_yy = yy - y * y / count
    is_stable = (centred_xx > VARIANCE_TOLERANCE * xx) & (
        centred_yy > VARIANCE_TOLERANCE * yy
    )
    correlation = F.when(
        is_stable, (xy - x * y / count) / F.sqrt(centred_xx * centred_yy)
    )
    needs_recompute = ~is_stable & (xx > 0) & (yy > 0)
    meets_threshold = (
        F.lit(True)
        if at_least is None
        else F.round("correlation", COMPARISON_DECIMALS) >= at_least
    )
    pairs = sums.select(
        "x",
        "y",
        "count",
        correlation.alias("correlation"),
        needs_recompute.alias("doubtful"),
    )
    pairs = materialize(pairs.filter(F.col("doubtful") | meets_threshold))
    recomputed = _correlate_from_returns(pairs.filter("doubtful"), returns).filter(
        meets_threshold
    )
    pairs = pairs.filter("NOT doubtful").drop("doubtful").unionByName(recomputed)
    clamped = F.greatest(F.least("correlation", F.lit(1.0)), F.lit(-1.0))
    return pairs.select(
        F.least("x", "y").alias("symbol_a"),
        F.greatest("x", "y").alias("symbol_b"),
        count.cast("bigint").alias("common_minutes"),
        F.when(F.col("correlation").isNotNull(), clamped).alias("correlation"),
    )


def _correlate_from_returns(pairs: DataFrame, returns: DataFrame) -> DataFrame:
    """Compute each pair's correlation directly from its joined returns, or null if either series is constant."""
    left, right = (
        returns.select(
            F.col("symbol").alias(side),
            "window_start",
            F.col("log_return").alias(f"of_{side}"),
        )
        for side in "xy"
    )
    stddev_product = F.stddev_pop("of_x") * F.stddev_pop("of_y")
    correlation = F.when(
        varies("of_x") & varies("of_y"),
        F.try_divide(F.covar_pop("of_x", "of_y"), stddev_product),
    )
    paired_returns = pairs.join(left, "x").join(right, ["y", "window_start"])
    return paired_returns.groupBy("x", "y", "count").agg(
        correlation.alias("correlation")
    )


def find_comoving_groups(candles: DataFrame, min_correlation: float = 0.7) -> DataFrame:
    """Group symbols into connected components of the correlation graph, each labelled by its smallest symbol."""
    edges = materialize(
        return_correlations(candles, at_least=min_correlation).select(
            "symbol_a", "symbol_b"
        )
    )
    degrees = (
        edges.select(F.explode(F.array("symbol_a", "symbol_b")).alias("symbol"))
        .groupBy("symbol")
        .count()
    )
    members = (
        candles.select("symbol")
        .distinct()
        .join(connected_components(edges).toDF("symbol", "root"), "symbol", "left")
        .withColumn("group_symbol", F.coalesce("root", "symbol"))
    )
    group_sizes = members.groupBy("group_symbol").agg(F.count("*").alias("group_size"))
    return (
        members.join(group_sizes, "group_symbol")
        .join(degrees, "symbol", "left")
        .select(
            "symbol",
            "group_symbol",
            "group_size",
            F.coalesce("count", F.lit(0)).alias("link_count"),
        )
    )
