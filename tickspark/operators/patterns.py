"""Nearest-neighbour search for historical subsequences similar to each symbol's latest closes.

A pattern is a z-normalized subsequence of close prices. All patterns of the same length lie on a
sphere, so the nearest neighbours are those with the largest dot product.

The sphere is partitioned into Voronoi cells, and each subsequence is indexed by its nearest centroid. A query
searches its own cell first. The k-th match there bounds the distance to any better match, so the query then probes
only the cells within that radius.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tickspark.operators.detector import (
    get_latest_candles,
    offsets_from_last,
    deltas_in_window,
    with_deltas,
)
from tickspark.operators.lookup import LookupTable
from tickspark.operators.series import Series, top_n_per_key
from tickspark.session import run_concurrently, materialize, materialize_with_metrics
from tickspark.sources.tables import CANDLE_KEY

# Each task compares one query block with one candidate block of a cell, CANDIDATES_PER_PRODUCT candidates at a time.
QUERIES_PER_BLOCK = 4_096
CANDIDATES_PER_BLOCK = 100_000
CANDIDATES_PER_PRODUCT = 1_024

# Centroids are fitted on at most SAMPLE_ROWS queries, which caps the number of cells at 4,096.
SAMPLE_ROWS = 32_768
SAMPLES_PER_CELL = 8
CANDIDATES_PER_CELL = 2_048

_FIT_ROUNDS = 6
_NEIGHBOURS = 8
_ROUNDING_TOLERANCE = 1e-9
_BLOCK_KEY = ("query_block", "candidate_block")
_NEAREST_FIRST = ("distance", "match_symbol", "end")
_MATCH_SCHEMA = "symbol string, match_symbol string, end bigint, distance double"


def _extract_subsequences(series: Series, length: int) -> DataFrame:
    """Return the subsequence ending at each candle as ``closes``, skipping incomplete and constant ones."""
    df = with_deltas(series.with_lead_in(length - 1), series.window, ["price"])
    df = series.own_rows(
        df.withColumn("steps", deltas_in_window("price", series.window, length))
    )
    is_valid = (F.size("steps") == length - 1) & F.exists(
        "steps", lambda delta: delta != 0
    )
    closes = offsets_from_last(F.col("steps")).alias("closes")
    return df.filter(is_valid).select(
        "symbol", F.unix_micros("window_start").alias("end"), closes
    )


def _z_normalize(subsequences: pa.Table) -> np.ndarray:
    closes = (
        pc.list_flatten(subsequences["closes"])
        .to_numpy()
        .reshape(subsequences.num_rows, -1)
    )
    return (closes - closes.mean(axis=1, keepdims=True)) / closes.std(
        axis=1, keepdims=True
    )


def _find_nearest_neighbours(
    queries: pa.Table, candidates: pa.Table, top: int
) -> pa.Table:
    """Return each query's ``top`` nearest candidates within one tile, excluding those with the same symbol."""
    query_idx = candidate_idx = np.zeros(0, np.int64)
    distance = np.zeros(0)
    if len(queries) and len(candidates):
        query_patterns = _z_normalize(queries)
        candidate_patterns = _z_normalize(candidates)
        same_symbol_query = (
            pc.index_in(candidates["symbol"], queries["symbol"].combine_chunks())
            .fill_null(-1)
            .to_numpy()
        )
        best_scores = np.full((len(query_patterns), top), -np.inf)
        best_idx = np.zeros((len(query_patterns), top), np.int64)
        for start in range(0, len(candidate_patterns), CANDIDATES_PER_PRODUCT):
            chunk_idx = np.arange(
                start, min(start + CANDIDATES_PER_PRODUCT, len(candidate_patterns))
            )
            similarity = query_patterns @ candidate_patterns[chunk_idx].T
            excluded = np.flatnonzero(same_symbol_query[chunk_idx] >= 0)
            similarity[same_symbol_query[chunk_idx][excluded], excluded] = -np.inf
            improved = np.flatnonzero(similarity.max(axis=1) > best_scores.min(axis=1))
            merged_scores = np.hstack([best_scores[improved], similarity[improved]])
            selected = np.argpartition(merged_scores, -top, axis=1)[:, -top:]
            best_scores[improved] = np.take_along_axis(merged_scores, selected, axis=1)
            previous_idx = np.take_along_axis(
                best_idx[improved], np.minimum(selected, top - 1), axis=1
            )
            best_idx[improved] = np.where(
                selected < top, previous_idx, start + selected - top
            )
        query_idx = np.nonzero(np.isfinite(best_scores))[0]
        candidate_idx = best_idx[np.isfinite(best_scores)]
        distance = np.linalg.norm(
            query_patterns[query_idx] - candidate_patterns[candidate_idx], axis=1
        )
    matches = {
        "match_symbol": candidates["symbol"].take(candidate_idx),
        "end": candidates["end"].take(candidate_idx),
        "distance": distance,
    }
    return pa.table({"symbol": queries["symbol"].take(query_idx), **matches})


@dataclass(frozen=True)
class VoronoiCells:
    """A Voronoi partition of the pattern sphere, defined by unit-length centroids."""

    centres: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, count: int) -> VoronoiCells:
        """Fit at most ``count`` centroids with spherical k-means, seeded with distinct patterns from the sample."""
        sums = np.random.default_rng(0).permutation(np.unique(sample.round(6), axis=0))[
            :count
        ]
        for _ in range(_FIT_ROUNDS):
            cells = cls(sums / np.linalg.norm(sums, axis=1, keepdims=True))
            sums = cells.centres.copy()
            for chunk in np.array_split(
                sample, math.ceil(len(sample) / CANDIDATES_PER_PRODUCT)
            ):
                np.add.at(sums, cells.home(chunk), chunk)
        return cells

    def home(self, patterns: np.ndarray) -> np.ndarray:
        return (patterns @ self.centres.T).argmax(axis=1)

    def neighbours(self, patterns: np.ndarray) -> np.ndarray:
        """Return the cell indices of each pattern's ``_NEIGHBOURS`` nearest centroids."""
        return np.argsort(-patterns @ self.centres.T, axis=1)[:, :_NEIGHBOURS]

    def clearance(self, patterns: np.ndarray) -> np.ndarray:
        """Return a lower bound on the distance from each pattern to any point in each cell.

        A cell is bounded by the bisecting hyperplane with every other centroid. Only the pattern's nearest are checked.
        """
        similarity = patterns @ self.centres.T
        bounds = np.zeros_like(similarity)
        for neighbour_idx in self.neighbours(patterns).T:
            centroid_distances = np.sqrt(
                2
                - 2 * self.centres[neighbour_idx] @ self.centres.T
                + _ROUNDING_TOLERANCE
            )
            bounds = np.maximum(
                bounds,
                (
                    np.take_along_axis(similarity, neighbour_idx[:, None], axis=1)
                    - similarity
                )
                / centroid_distances,
            )
        return bounds

    def within(
        self, patterns: np.ndarray, radii: np.ndarray, reach: float
    ) -> np.ndarray:
        """Flag the cells that may lie within each pattern's radius, scaled by ``reach`` for non-neighbouring cells."""
        radius_factors = np.full((len(patterns), len(self.centres)), reach)
        np.put_along_axis(radius_factors, self.neighbours(patterns), 1, axis=1)
        return (
            self.clearance(patterns)
            <= radius_factors * radii[:, None] + _ROUNDING_TOLERANCE
        )


def _fit_cells(
    queries: DataFrame, n_queries: int, n_candidates: int, length: int
) -> VoronoiCells:
    if not n_queries:
        return VoronoiCells(np.eye(1, length))
    sample = (
        queries.select("closes")
        .sample(min(1.0, SAMPLE_ROWS / n_queries), seed=0)
        .limit(SAMPLE_ROWS)
        .toArrow()
    )
    n_cells = min(len(sample) / SAMPLES_PER_CELL, n_candidates / CANDIDATES_PER_CELL)
    return VoronoiCells.fit(_z_normalize(sample), math.ceil(n_cells))


def _assign_cells(
    subsequences: DataFrame,
    select_cells: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]],
) -> DataFrame:
    """Emit one copy of each subsequence per ``cell`` that ``select_cells`` assigns to it."""

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), CANDIDATES_PER_PRODUCT):
                chunk = batch.slice(start, CANDIDATES_PER_PRODUCT)
                row_idx, cell_ids = select_cells(chunk)
                yield chunk.select(["symbol", "end", "closes"]).take(
                    row_idx
                ).append_column("cell", pa.array(cell_ids))

    return materialize(
        subsequences.mapInArrow(
            assign_batches,
            "symbol string, end bigint, closes array<double>, cell bigint",
        )
    )


def _search(probes: DataFrame, index: DataFrame, top: int) -> DataFrame:
    """Find the nearest matches in the probed cells, splitting large cells into tiles to handle skew."""

    def count_blocks(df: DataFrame, block_col: str, block_size: int) -> DataFrame:
        return df.groupBy("cell").agg(
            F.ceil(F.count("*") / block_size).cast("int").alias(f"{block_col}s")
        )

    query_blocks, candidate_blocks = map(
        count_blocks,
        (probes, index),
        _BLOCK_KEY,
        (QUERIES_PER_BLOCK, CANDIDATES_PER_BLOCK),
    )
    block_counts = LookupTable(query_blocks.join(candidate_blocks, "cell"))

    def group_by_tile(
        subsequences: DataFrame, block_col: str, other_block_col: str
    ) -> GroupedData:
        hashed_block = F.pmod(F.hash("symbol", "end"), F.col(f"{block_col}s")).alias(
            block_col
        )
        exploded_blocks = F.explode(
            F.sequence(F.lit(0), F.col(f"{other_block_col}s") - 1)
        ).alias(other_block_col)
        columns = (F.col(name).alias(name) for name in subsequences.columns)
        return (
            block_counts.joined_to(subsequences, ["cell"])
            .select(*columns, hashed_block, exploded_blocks)
            .groupBy("cell", *_BLOCK_KEY)
        )

    tiles = group_by_tile(probes, *_BLOCK_KEY).cogroup(
        group_by_tile(index, *_BLOCK_KEY[::-1])
    )
    return tiles.applyInArrow(
        lambda left, right: _find_nearest_neighbours(left, right, top), _MATCH_SCHEMA
    )


def find_similar_patterns(
    candles: DataFrame, length: int = 20, top: int = 5, reach: float = 1.0
) -> DataFrame:
    """For each symbol's latest closes, find the ``top`` nearest subsequences in other symbols' history.

    A query probes cells within ``reach`` times the distance to the k-th match in its own cell, or all cells if that
    cell has too few matches. A reach of 1 is exact. Smaller values probe far fewer cells but may miss matches.
    """
    if not 0 < reach <= 1:
        raise ValueError(f"The reach must be above 0 and at most 1, not {reach}.")
    closes = candles.filter(F.col("close_price") > 0).select(*CANDLE_KEY, "close_price")
    latest_series = Series(
        get_latest_candles(closes, length).drop("recency"),
        ("symbol",),
        ("window_start",),
    )
    (queries, metrics), n_closes = run_concurrently(
        candles.sparkSession,
        lambda: materialize_with_metrics(
            _extract_subsequences(latest_series, length), count=F.count("*")
        ),
        closes.count,
    )
    cells = _fit_cells(queries, metrics["count"], n_closes, length)

    def select_nearest_cell(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return np.arange(len(batch)), cells.home(_z_normalize(batch))

    def select_cells_in_radius(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        should_probe = cells.within(
            _z_normalize(batch), batch["radius"].fill_null(math.inf).to_numpy(), reach
        )
        should_probe[np.arange(len(batch)), batch["cell"].to_numpy()] = False
        return np.nonzero(should_probe)

    index, initial_probes = run_concurrently(
        candles.sparkSession,
        lambda: _assign_cells(
            _extract_subsequences(Series.of_minutes(closes), length),
            select_nearest_cell,
        ),
        lambda: _assign_cells(queries, select_nearest_cell),
    )
    initial_matches = materialize(
        top_n_per_key(
            _search(initial_probes, index, top), ["symbol"], _NEAREST_FIRST, top
        )
    )
    radii = initial_matches.filter(F.col("place") == top).select(
        "symbol", F.col("distance").alias("radius")
    )
    extra_matches = _search(
        _assign_cells(
            initial_probes.join(radii, "symbol", "left"), select_cells_in_radius
        ),
        index,
        top,
    )
    ranked = top_n_per_key(
        initial_matches.drop("place").unionByName(extra_matches),
        ["symbol"],
        _NEAREST_FIRST,
        top,
    )
    return ranked.select(
        "symbol",
        "place",
        "match_symbol",
        F.timestamp_micros("end").alias("match_end"),
        "distance",
    )
