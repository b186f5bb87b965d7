"""The leading common factor (first principal component) of all symbols' returns.

The symbol-by-symbol matrix is never materialized. Multiplying it by a block of trial vectors takes two joins and
two aggregations over the returns, and a restarted block Lanczos iteration uses these products to find its leading
eigenvector. The vectors stay distributed, one row per symbol; only their small inner-product matrices are
collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickspark.operators.lookup import LookupTable
from tickspark.operators.returns import (
    minute_returns,
    return_statistics,
    standardised_return,
)
from tickspark.session import materialize, materialize_with_metrics, unique_name

# Number of trial vectors added per iteration. Each restart retains up to twice as many leading Ritz vectors.
BLOCK_WIDTH = 48

_BASIS_SCHEMA = "symbol string, basis array<double>, images array<double>"


class ConvergenceError(RuntimeError):
    """Raised when the leading factor does not converge within the iteration limit."""


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel()
    )


def _extend_images(scores: DataFrame, state: DataFrame, width: int) -> DataFrame:
    """Multiply the matrix by the last ``width`` (new) columns of ``basis`` and append the products to ``images``."""
    trial_cols = [f"trial_{index}" for index in range(width)]
    trial_vectors = state.selectExpr(
        "symbol",
        *(
            f"element_at(basis, {index - width}) AS {name}"
            for index, name in enumerate(trial_cols)
        ),
    )
    weighted_sums = [F.expr(f"sum(score * {name}) AS {name}") for name in trial_cols]
    factors = (
        scores.join(trial_vectors, "symbol").groupBy("window_start").agg(*weighted_sums)
    )
    products = (
        scores.join(factors, "window_start").groupBy("symbol").agg(*weighted_sums)
    )
    return state.join(products, "symbol").select(
        "symbol", "basis", F.concat("images", F.array(*trial_cols)).alias("images")
    )


def _inner_products(state: DataFrame) -> list[np.ndarray]:
    """Return the Gram matrix ``basis.T @ basis`` and the projected matrix ``basis.T @ images``."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            basis = _to_matrix(batch["basis"])
            products = basis.T @ np.hstack([basis, _to_matrix(batch["images"])])
            yield pa.record_batch(
                {"cell": np.arange(products.size), "value": products.ravel()}
            )

    partial_sums = state.mapInArrow(compute_partial_sums, "cell bigint, value double")
    sums = partial_sums.groupBy("cell").agg(F.sum("value").alias("value"))
    values = sums.toArrow().sort_by("cell")["value"].to_numpy()
    return np.hsplit(values.reshape(round((len(values) / 2) ** 0.5), -1), 2)


def _compute_ritz_pairs(
    gram: np.ndarray, projected: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return Rayleigh-Ritz eigenvalue estimates, largest first, and the basis coefficients of their Ritz vectors."""
    scale = 1 / np.sqrt(np.maximum(np.diag(gram), 1e-200))
    gram_eigvals, gram_eigvecs = np.linalg.eigh(gram * scale * scale[:, None])
    is_independent = gram_eigvals > 1e-8 * gram_eigvals[-1]
    whitening = (
        scale[:, None]
        * gram_eigvecs[:, is_independent]
        / np.sqrt(gram_eigvals[is_independent])
    )
    ritz_values, coefficients = np.linalg.eigh(
        whitening.T @ (projected + projected.T) @ whitening / 2
    )
    return ritz_values[::-1], whitening @ coefficients[:, ::-1]


def _restart_basis(
    state: DataFrame, values: np.ndarray, coefficients: np.ndarray, width: int
) -> DataFrame:
    """Restart from the Ritz vectors given by ``coefficients``, appending the first ``width`` residuals to the basis."""

    def restart_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            basis, images = (
                _to_matrix(batch[name]) @ coefficients for name in ("basis", "images")
            )
            residuals = images[:, :width] - basis[:, :width] * values[:width]
            yield pa.record_batch(
                {
                    "symbol": batch["symbol"],
                    "basis": _lists(np.hstack([basis, residuals])),
                    "images": _lists(images),
                }
            )

    return state.mapInArrow(restart_batches, _BASIS_SCHEMA)


def _leading_eigenpair(
    scores: DataFrame, symbols: DataFrame, max_iterations: int
) -> tuple[float, DataFrame]:
    scratch = unique_name("loadings")
    width = BLOCK_WIDTH
    initial_basis = F.transform(
        F.sequence(F.lit(1), F.lit(width)),
        lambda index: F.xxhash64("symbol", index) / 2.0**63,
    )
    state = symbols.select(
        "symbol",
        initial_basis.alias("basis"),
        F.array().cast("array<double>").alias("images"),
    )
    for _ in range(max_iterations):
        extended = materialize(
            _extend_images(scores, state, width), f"{scratch}/extended"
        )
        ritz_values, coefficients = _compute_ritz_pairs(*_inner_products(extended))
        width = min(BLOCK_WIDTH, len(ritz_values))
        loading = F.col("basis")[0]
        state, metrics = materialize_with_metrics(
            _restart_basis(
                extended, ritz_values, coefficients[:, : 2 * BLOCK_WIDTH], width
            ),
            f"{scratch}/restarted",
            residual=F.sqrt(F.sum(F.element_at("basis", -width) ** 2)),
            sign=F.signum(F.max_by(loading, F.abs(loading))),
        )
        # The eigenvector error is approximately the residual norm divided by the gap to the next eigenvalue.
        if metrics["residual"] <= max(
            1e-8 * (ritz_values[0] - ritz_values[:2][-1]), 1e-10 * ritz_values[0]
        ):
            return float(ritz_values[0]), state.select(
                "symbol", (loading * metrics["sign"]).alias("loading")
            )
    raise ConvergenceError(
        f"The residual is still {metrics['residual']:.3g} after {max_iterations} passes."
    )


def leading_factor(
    candles: DataFrame, min_returns: int = 20, max_iterations: int = 200
) -> DataFrame:
    """Compute each symbol's loading on the leading factor of standardised returns, and the explained variance ratio."""
    returns = materialize(minute_returns(candles))
    statistics = LookupTable(return_statistics(returns, min_returns))
    symbols = statistics.rows.select("symbol", "return_count")
    if not statistics.count:
        return symbols.withColumns(
            {"loading": F.lit(0.0), "explained_share": F.lit(0.0)}
        )
    scores = statistics.joined_to(returns, ["symbol"])
    scores = scores.select(
        "symbol", "window_start", standardised_return().alias("score")
    )
    eigenvalue, loadings = _leading_eigenpair(scores, symbols, max_iterations)
    # Standardised returns have a mean square of 1, so the matrix's trace is the number of returns.
    trace = symbols.agg(F.sum("return_count")).first()[0]
    return symbols.join(loadings, "symbol").withColumn(
        "explained_share", F.lit(eigenvalue / trace)
    )
