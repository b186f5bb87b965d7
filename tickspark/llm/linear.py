"""Bounded training samples and the lightweight logistic regression models used by the classifiers."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickspark.llm.columns import uniform


def bounded_sample(
    df: DataFrame, stratum_column: str, max_rows: int, by: str = "text"
) -> DataFrame:
    """Return a stratified sample with an expected size of at most ``max_rows``.

    Each stratum gets an equal quota, and strata below the quota are not downsampled. Adds a ``draw`` column
    derived only from the ``by`` column, so sampling is deterministic and values are deduplicated per stratum.
    """
    hashed_df = df.withColumn("draw", uniform(by))
    counts = (
        hashed_df.groupBy(stratum_column)
        .agg(F.count_distinct("draw").alias("n"))
        .limit(max_rows + 1)
        .collect()
    )
    if len(counts) > max_rows:
        raise ValueError(
            f"A sample of {max_rows} rows cannot cover all values of {stratum_column}."
        )
    fraction_entries = [
        F.lit(item)
        for stratum, n in counts
        for item in (stratum, max_rows / len(counts) / n)
    ]
    fraction = (
        F.create_map(*fraction_entries)[F.col(stratum_column)] if counts else F.lit(0.0)
    )
    return hashed_df.filter(F.col("draw") < fraction).dropDuplicates(
        [stratum_column, "draw"]
    )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class SparseRows:
    """Sparse matrix in coordinate (COO) format. Supports left and right multiplication by a dense matrix."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    # Make NumPy defer ``dense @ sparse`` to ``__rmatmul__``.
    __array_ufunc__ = None

    def __len__(self) -> int:
        return self.shape[0]

    def __matmul__(self, dense: np.ndarray) -> np.ndarray:
        sums = [
            np.bincount(self.rows, self.values * column[self.columns], len(self))
            for column in dense.T
        ]
        return np.column_stack(sums).astype(np.float64)

    def __rmatmul__(self, dense: np.ndarray) -> np.ndarray:
        return (
            SparseRows(self.columns, self.rows, self.values, self.shape[::-1]) @ dense.T
        ).T

    def __getitem__(self, row_mask: np.ndarray) -> SparseRows:
        entry_mask = row_mask[self.rows]
        rows = (np.cumsum(row_mask) - 1)[self.rows[entry_mask]]
        return SparseRows(
            rows,
            self.columns[entry_mask],
            self.values[entry_mask],
            (int(row_mask.sum()), self.shape[1]),
        )

    def with_column(self, values: np.ndarray) -> SparseRows:
        n_rows, n_columns = self.shape
        rows = np.append(self.rows, np.arange(n_rows))
        columns = np.append(self.columns, np.full(n_rows, n_columns))
        return SparseRows(
            rows, columns, np.append(self.values, values), (n_rows, n_columns + 1)
        )

    def unit_rows(self) -> SparseRows:
        norms = np.sqrt(np.bincount(self.rows, np.square(self.values), len(self)))
        return replace(self, values=self.values / norms[self.rows])


Features = np.ndarray | SparseRows


@dataclass(frozen=True)
class LogisticModel:
    """Independent logistic regressions on the same features, one per column of ``weights``."""

    weights: np.ndarray
    intercepts: np.ndarray

    def margins(self, features: Features) -> np.ndarray:
        return features @ self.weights + self.intercepts

    @classmethod
    def fit(
        cls, features: Features, targets: np.ndarray, penalty: float, steps: int
    ) -> LogisticModel:
        """Fit an L2-regularized model with Nesterov accelerated gradient descent.

        Minimizes mean log loss plus ``penalty`` / 2 times the squared weight norm. Features are mean-centred,
        and the learning rate is derived from the largest eigenvalue of their covariance matrix.
        """
        means = np.full((1, len(features)), 1 / len(features), np.float32) @ features
        targets = targets.astype(np.float32)
        learning_rate = 1 / (_estimate_top_eigenvalue(features, means) / 4 + penalty)
        base_rate = (targets.sum(axis=0) + 0.5) / (len(targets) + 1)
        params = np.vstack(
            [
                np.zeros((features.shape[1], targets.shape[1])),
                np.log(base_rate / (1 - base_rate)),
            ]
        )
        params = lookahead = params.astype(np.float32)
        for step in range(steps):
            errors = (
                sigmoid(
                    features @ lookahead[:-1] - means @ lookahead[:-1] + lookahead[-1]
                )
                - targets
            ) / len(targets)
            gradients = (errors.T @ features).T - means.T * errors.sum(axis=0)
            update = np.vstack(
                [
                    learning_rate * (gradients + penalty * lookahead[:-1]),
                    2 * errors.sum(axis=0),
                ]
            )
            previous_params = params
            params = lookahead - update
            lookahead = params + step / (step + 3) * (params - previous_params)
        return cls(params[:-1], params[-1] - means[0] @ params[:-1])


def _estimate_top_eigenvalue(features: Features, means: np.ndarray) -> float:
    """Estimate the largest covariance eigenvalue by power iteration, with a safety margin for underestimation."""
    eigenvector = (
        np.random.RandomState(0).standard_normal(means.T.shape).astype(np.float32)
    )
    eigenvalue = 0.0
    for _ in range(15):
        eigenvector = eigenvector / (np.linalg.norm(eigenvector) or 1)
        eigenvector = (
            (features @ eigenvector - means @ eigenvector).T @ features
        ).T / len(features)
        eigenvalue = float(np.linalg.norm(eigenvector))
    return 1.2 * eigenvalue
