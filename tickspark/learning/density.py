"""Multivariate outlier detection based on the joint density of candle return, range and volume."""

from __future__ import annotations

import json
import math

import numpy as np
from pyspark.ml.clustering import GaussianMixture
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickspark.functions.amounts import as_double, safe_divide
from tickspark.functions.clock import utc_day
from tickspark.functions.scores import exceeds_threshold
from tickspark.learning import FitResult
from tickspark.operators.detector import DEFAULT_RULE, DetectionRule, rolling_scores
from tickspark.operators.lookup import LookupTable
from tickspark.operators.returns import with_returns
from tickspark.operators.series import Series
from tickspark.session import materialize, materialize_with_metrics
from tickspark.sources.folders import HadoopDirectory
from tickspark.sources.tables import CANDLE_KEY

MEASURES = ("log_return", "log_range", "log_volume")
N_COMPONENTS = 3
# Prices move in discrete ticks, so many candles are identical. Adding uniform jitter to the training points
# keeps a mixture component from collapsing onto them.
JITTER = 0.3


def _build_features(candles: DataFrame) -> DataFrame:
    """Return each valid candle's three measures and ``features``, robust-scaled per symbol with asinh-compressed tails.

    A candle whose previous minute is missing has a null return.
    """
    is_valid = (
        (F.col("volume") > 0)
        & (F.col("low_price") > 0)
        & (F.col("high_price") >= F.col("low_price"))
    )
    measures_df = materialize(
        with_returns(candles)
        .filter(is_valid)
        .select(
            *CANDLE_KEY,
            "log_return",
            F.log(safe_divide("high_price", "low_price")).alias("log_range"),
            F.log(as_double("volume")).alias("log_volume"),
        )
    )
    deciles = (
        F.percentile_approx(name, [0.1, 0.5, 0.9], 1_000).alias(f"{name}_deciles")
        for name in MEASURES
    )
    decile_lookup = LookupTable(measures_df.groupBy("symbol").agg(*deciles))

    def scale_feature(name: str) -> Column:
        p10, median, p90 = (F.col(f"{name}_deciles")[index] for index in range(3))
        return F.coalesce(
            F.asinh(F.try_divide(2 * (F.col(name) - median), p90 - p10)), F.lit(0.0)
        )

    return decile_lookup.joined_to(measures_df, ["symbol"]).select(
        *measures_df.columns, F.array(*map(scale_feature, MEASURES)).alias("features")
    )


def _jitter_features() -> Column:
    """Return ``features`` with deterministic, hash-based jitter added to each element."""
    offsets = (F.hash(*CANDLE_KEY, F.lit(name)) / 2**32 * JITTER for name in MEASURES)
    return F.array(
        *(F.col("features")[index] + offset for index, offset in enumerate(offsets))
    )


def _negative_log_density(mixture: list[dict]) -> Column:
    """Return the negative log density of ``features`` under the mixture, as a column expression.

    The log return is whitened last, so it affects only the last term. When it is null, that term is imputed with
    its expected value of 1, so the score depends only on range and volume but stays on the same scale.
    """
    log_densities = []
    feature_order = list(range(len(MEASURES)))[::-1]
    for component in mixture:
        cholesky_factor = np.linalg.cholesky(
            np.array(component["covariance"])[np.ix_(feature_order, feature_order)]
        )
        centred = [
            F.col("features")[index] - component["mean"][index]
            for index in feature_order
        ]
        *squared_terms, return_term = (
            sum(float(entry) * value for entry, value in zip(row, centred)) ** 2
            for row in np.linalg.inv(cholesky_factor)
        )
        log_peak = (
            math.log(component["weight"])
            - np.log(np.diag(cholesky_factor)).sum()
            - len(MEASURES) * math.log(2 * math.pi) / 2
        )
        log_densities.append(
            float(log_peak)
            - sum(
                squared_terms,
                F.when(F.col("log_return").isNull(), 1.0).otherwise(return_term),
            )
            / 2
        )
    max_log_density = F.greatest(*log_densities, F.lit(-math.inf))
    return -max_log_density - F.log(
        sum(F.exp(value - max_log_density) for value in log_densities)
    )


def _fit_mixture(
    train_df: DataFrame, n_samples: int, max_iterations: int
) -> tuple[list[dict], dict[str, float | None]]:
    """Fit a Gaussian mixture, falling back to a standard normal if there are fewer samples than parameters."""
    n_features = len(MEASURES)
    if n_samples < N_COMPONENTS * (n_features + 1) * (n_features + 2) // 2:
        standard_normal = {
            "weight": 1.0,
            "mean": [0.0] * n_features,
            "covariance": np.eye(n_features).tolist(),
        }
        return [standard_normal], {
            "mean_log_likelihood": None,
            "converged": None,
            "fitted": 0.0,
        }
    estimator = GaussianMixture(
        k=N_COMPONENTS, seed=1, maxIter=max_iterations, tol=1e-3 * n_samples
    )
    model = estimator.fit(
        train_df.select(array_to_vector(_jitter_features()).alias("features"))
    )
    mixture = [
        {
            "weight": weight,
            "mean": gaussian.mean.toArray().tolist(),
            "covariance": gaussian.cov.toArray().tolist(),
        }
        for weight, gaussian in zip(model.weights, model.gaussians)
    ]
    converged = float(model.summary.numIter < max_iterations)
    return mixture, {
        "mean_log_likelihood": model.summary.logLikelihood / n_samples,
        "converged": converged,
        "fitted": 1.0,
    }


def rank_missed_outliers(
    candles: DataFrame,
    model_path: str,
    top: int | None = None,
    rule: DetectionRule = DEFAULT_RULE,
    max_iterations: int = 100,
) -> FitResult:
    """Fit and save a Gaussian mixture, then rank each UTC day's valid candles that no z-score flags.

    ``place`` 1 is the candle with the lowest density. If set, ``top`` limits the number of rows returned per day.
    """
    features_df, feature_metrics = materialize_with_metrics(
        _build_features(candles), count=F.count("log_return")
    )
    mixture, fit_metrics = _fit_mixture(
        features_df.filter(F.col("log_return").isNotNull()),
        feature_metrics["count"],
        max_iterations,
    )
    HadoopDirectory(candles.sparkSession, model_path).write(
        "mixture.json", json.dumps(mixture).encode()
    )
    flagged_df = rolling_scores(candles, rule).filter(
        exceeds_threshold("z_score", rule.threshold)
    )
    unflagged_df = features_df.join(flagged_df, list(CANDLE_KEY), "left_anti").select(
        utc_day("window_start").alias("trade_day"),
        *CANDLE_KEY,
        (-_negative_log_density(mixture)).alias("log_density"),
        *MEASURES,
    )
    density_bucket = F.floor(F.col("log_density") * 20)
    density_series = Series(
        materialize(unflagged_df), ("trade_day",), ("log_density", *CANDLE_KEY)
    ).cut(density_bucket)
    ranked_df = density_series.with_running(
        "place", F.sum, F.lit(1), inclusive=True
    ).select(
        "trade_day",
        F.col("place").cast("int"),
        *CANDLE_KEY,
        (-F.col("log_density")).alias("outlier_score"),
        *MEASURES,
    )
    return FitResult(
        ranked_df if top is None else ranked_df.filter(F.col("place") <= top),
        fit_metrics,
    )
