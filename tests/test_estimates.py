"""Check results that cannot be expressed in SQL against brute-force references, within tolerance."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    at,
    make_flat_candles,
    frame,
    query_recording,
    collect_sorted_rows,
    write_recording,
)
from tickspark.operators import comovement, factor, patterns, sketches
from tickspark.plans import cross_market, detection, learning
from tickspark.plans.specifications import load_specification
from tickspark.sources.recording import read_table
from tickspark.sources.tables import STORED_CANDLES


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_grouped_values(
    data_dir: str, subquery: str, group_keys: str, value_expr: str, order_by: str
) -> dict:
    table = query_recording(
        data_dir,
        f"SELECT {group_keys}, list({value_expr} ORDER BY {order_by}) FROM ({subquery}) GROUP BY ALL",
    )
    return {
        tuple(key): values
        for *key, values in (row.values() for row in table.to_pylist())
    }


def test_frequent_sizes_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(
    spark,
):
    size = (
        F.when(F.col("id") % 50 == 0, 7)
        .when(F.col("id") % 101 == 1, 8)
        .otherwise(F.col("id") + 100)
    )
    ticks_df = spark.range(200_000, numPartitions=5).select(
        F.lit("A").alias("symbol"),
        F.lit(1).alias("price"),
        size.cast("decimal(28,8)").alias("quantity"),
    )
    assert collect_sorted_rows(sketches.frequent_sizes(ticks_df)) == [
        ("A", 7, pytest.approx(4_000, abs=2_000), 200_000)
    ]


def query_returns_by_symbol(data_dir: str) -> dict[str, tuple[list, np.ndarray]]:
    rows_by_symbol = query_grouped_values(
        data_dir,
        load_specification("minute_returns"),
        "symbol",
        "{'at': epoch(window_start), 'r': log_return}",
        "window_start",
    )
    return {
        symbol: ([row["at"] for row in rows], np.array([row["r"] for row in rows]))
        for (symbol,), rows in rows_by_symbol.items()
    }


@pytest.fixture
def one_factor_dir(tmp_path):
    """Write a recording of symbols with positive or negative exposure to one factor and some null closes."""
    rng = np.random.default_rng(6)
    market_returns = rng.normal(size=200)
    rows = make_flat_candles("FLAT", [5] * 200)
    for index, exposure in enumerate([1, 2, -3, 1.5, -1, 2.5]):
        closes = 100 * np.exp(
            np.cumsum(exposure * market_returns + rng.normal(0, 0.3, 200)) / 1_000
        )
        rows += make_flat_candles(
            f"S{index}", [None if rng.random() < 0.02 else close for close in closes]
        )
    return write_recording(tmp_path, stored_candles=rows)


@pytest.fixture
def many_symbols_dir(tmp_path):
    """Write a recording of independent random walks with no dominant factor."""
    walks = 1_000 + np.random.default_rng(3).normal(size=(700, 45)).cumsum(axis=1)
    return write_recording(
        tmp_path,
        stored_candles=[
            row
            for index, walk in enumerate(walks)
            for row in make_flat_candles(f"S{index}", walk)
        ],
    )


@pytest.mark.parametrize(
    ("recording", "limits"),
    [
        ("sample_dir", {}),
        ("sample_dir", {"BLOCK_WIDTH": 3}),
        ("awkward_dir", {}),
        ("one_factor_dir", {"BLOCK_WIDTH": 1}),
        ("many_symbols_dir", {}),
    ],
)
def test_leading_factor_matches_principal_eigenvector(
    spark, request, monkeypatch, recording, limits
):
    data_dir = request.getfixturevalue(recording)
    for name, limit in limits.items():
        monkeypatch.setattr(factor, name, limit)
    eligible_series = {
        symbol: series
        for symbol, series in sorted(query_returns_by_symbol(data_dir).items())
        if len(series[1]) >= 20 and np.ptp(series[1])
    }
    minutes = sorted(
        {minute for timestamps, _ in eligible_series.values() for minute in timestamps}
    )
    z_scores = np.zeros((len(eligible_series), len(minutes)))
    for row, (timestamps, returns) in zip(z_scores, eligible_series.values()):
        row[np.searchsorted(minutes, timestamps)] = (
            returns - returns.mean()
        ) / returns.std()
    eigenvalues, eigenvectors = np.linalg.eigh(z_scores @ z_scores.T)
    expected_loadings = eigenvectors[:, -1] * np.sign(
        eigenvectors[np.abs(eigenvectors[:, -1]).argmax(), -1]
    )

    symbols, counts, loadings, explained_variance_ratios = zip(
        *collect_sorted_rows(cross_market.leading_market_factor(spark, data_dir))
    )
    assert list(zip(symbols, counts)) == [
        (symbol, len(returns)) for symbol, (_, returns) in eligible_series.items()
    ]
    assert loadings == pytest.approx(expected_loadings, abs=1e-7)
    assert explained_variance_ratios == pytest.approx(
        [eigenvalues[-1] / eigenvalues.sum()] * len(eligible_series)
    )


def reference_garch(returns: np.ndarray, alpha, beta) -> tuple:
    long_run_variance = np.mean(returns**2)
    variance, log_likelihood = long_run_variance, 0.0
    for log_return in returns:
        log_likelihood -= (np.log(variance) + log_return**2 / variance) / 2
        variance = (
            (1 - alpha - beta) * long_run_variance
            + alpha * log_return**2
            + beta * variance
        )
    return log_likelihood, np.sqrt(variance)


def test_garch_likelihood_matches_reference_and_is_no_worse_than_grid_search(
    spark, data_dir
):
    eligible_returns = {
        symbol: returns
        for symbol, (_, returns) in query_returns_by_symbol(data_dir).items()
        if len(returns) >= 50 and returns.any()
    }
    alphas, betas = (
        np.array([(alpha, beta) for alpha in range(20) for beta in range(20 - alpha)]).T
        / 20
    )
    fits = collect_sorted_rows(learning.garch_volatility_fit(spark, data_dir))
    assert [fit[0] for fit in fits] == sorted(eligible_returns)
    for symbol, count, mean_square, alpha, beta, log_likelihood, volatility in fits:
        assert (count, mean_square) == (
            len(eligible_returns[symbol]),
            pytest.approx(np.mean(eligible_returns[symbol] ** 2)),
        )
        assert min(alpha, beta) >= 0 and alpha + beta <= 0.999
        assert (log_likelihood, volatility) == pytest.approx(
            reference_garch(eligible_returns[symbol], alpha, beta), rel=1e-9
        )
        assert (
            log_likelihood
            >= reference_garch(eligible_returns[symbol], alphas, betas)[0].max() - 1e-6
        )


def compute_neighbour_precision(data_dir: str, matches: list[tuple]) -> float:
    """Assert that every query has five matches with correct distances, and return precision@5."""
    closes_by_symbol = query_grouped_values(
        data_dir,
        "FROM stored_candles WHERE close_price > 0",
        "symbol",
        "{'at': window_start, 'close': close_price::DOUBLE}",
        "window_start",
    )
    vectors, queries = {}, {}
    for (symbol,), rows in closes_by_symbol.items():
        windows = (
            sliding_window_view([row["close"] for row in rows], 20)
            if len(rows) >= 20
            else []
        )
        for row, window in zip(rows[19:], windows):
            if np.ptp(window):
                vectors[symbol, row["at"]] = (window - window.mean()) / window.std()
        if (symbol, rows[-1]["at"]) in vectors:
            queries[symbol] = vectors[symbol, rows[-1]["at"]]
    vector_symbols = np.array([symbol for symbol, _ in vectors])
    matrix = np.array(list(vectors.values()))
    fifth_nearest_distances = {
        symbol: np.sort(
            np.linalg.norm(matrix[vector_symbols != symbol] - query, axis=1)
        )[4]
        for symbol, query in queries.items()
    }

    assert [match[:2] for match in matches] == [
        (symbol, rank) for symbol in sorted(queries) for rank in range(1, 6)
    ]
    assert len(
        {
            (symbol, match_symbol, match_end)
            for symbol, _, match_symbol, match_end, _ in matches
        }
    ) == len(matches)
    for symbol, _, match_symbol, match_end, distance in matches:
        assert match_symbol != symbol
        assert distance == pytest.approx(
            np.linalg.norm(queries[symbol] - vectors[match_symbol, match_end]), abs=1e-6
        )
    return np.mean(
        [
            distance <= fifth_nearest_distances[symbol] + 1e-6
            for symbol, *_, distance in matches
        ]
    )


def test_pattern_search_is_exact_with_few_symbols(spark, data_dir):
    assert (
        compute_neighbour_precision(
            data_dir,
            collect_sorted_rows(cross_market.similar_price_patterns(spark, data_dir)),
        )
        == 1
    )


@pytest.mark.parametrize(
    "limits", [{}, {"QUERIES_PER_BLOCK": 300, "CANDIDATES_PER_BLOCK": 8_000}]
)
def test_pattern_search_is_exact_with_many_symbols(
    spark, many_symbols_dir, monkeypatch, limits
):
    for name, limit in limits.items():
        monkeypatch.setattr(patterns, name, limit)
    matches = collect_sorted_rows(
        patterns.find_similar_patterns(
            read_table(spark, many_symbols_dir, STORED_CANDLES)
        )
    )
    assert compute_neighbour_precision(many_symbols_dir, matches) == 1


@pytest.mark.parametrize(("reach", "recall"), [(1.0, 1.0), (0.4, 0.95)])
def test_pattern_search_with_small_cells_meets_recall_target(
    spark, many_symbols_dir, monkeypatch, reach, recall
):
    monkeypatch.setattr(patterns, "CANDIDATES_PER_CELL", 16)
    matches = collect_sorted_rows(
        cross_market.similar_price_patterns(spark, many_symbols_dir, reach)
    )
    assert compute_neighbour_precision(many_symbols_dir, matches) >= recall


def test_pattern_search_falls_back_to_all_cells_when_query_cell_has_too_few_matches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(patterns, "CANDIDATES_PER_CELL", 1)
    monkeypatch.setattr(patterns, "SAMPLES_PER_CELL", 1)
    rng = random.Random(3)
    rows = [
        row
        for symbol in "ABCDEFGH"
        for row in make_flat_candles(symbol, rng.choices(range(1, 50), k=20))
    ]
    data_dir = write_recording(tmp_path, stored_candles=rows)
    assert (
        compute_neighbour_precision(
            data_dir,
            collect_sorted_rows(
                cross_market.similar_price_patterns(spark, data_dir, 0.1)
            ),
        )
        == 1
    )


def test_cell_distance_lower_bound_holds_and_prunes_most_candidates():
    walks = np.random.default_rng(1).normal(size=(20_000, 20)).cumsum(axis=1)
    vectors = (walks - walks.mean(axis=1, keepdims=True)) / walks.std(
        axis=1, keepdims=True
    )
    queries, candidates = vectors[:100], vectors[100:]
    cells = patterns.VoronoiCells.fit(candidates[:2_000], 200)
    distances = np.array(
        [np.linalg.norm(candidates - query, axis=1) for query in queries]
    )
    lower_bounds = cells.clearance(queries)[:, cells.home(candidates)]
    assert (lower_bounds <= distances).all()
    assert np.mean(lower_bounds <= np.sort(distances)[:, 4:5]) < 0.5


def test_cusum_state_carries_across_sparse_weeks(spark, tmp_path):
    rng = random.Random(5)
    rows = make_flat_candles(
        "A", [100 * math.exp(rng.gauss(0, 0.001)) for _ in range(80)]
    )
    for week in range(1, 9):
        rows += make_flat_candles("A", [100, 100.3], first_minute=week * 7 * 24 * 60)
    data_dir = write_recording(tmp_path, stored_candles=rows)
    alarms = detection.cusum_price_drifts(spark, data_dir).toArrow()
    assert max(alarms["window_start"].to_pylist()) > at(days=14)
    assert_same_rows(
        alarms, query_recording(data_dir, load_specification("cusum_price_drifts"))
    )


def test_correlation_is_null_for_constant_returns(spark):
    rows = make_flat_candles(
        "DOUBLING", [2**step for step in range(30)]
    ) + make_flat_candles("MOVING", [5 + step % 3 for step in range(30)])
    assert collect_sorted_rows(
        comovement.return_correlations(frame(spark, STORED_CANDLES, rows))
    ) == [("DOUBLING", "MOVING", 29, None)]
