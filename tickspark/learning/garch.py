"""GARCH(1,1) with variance targeting (Bollerslev 1986; Engle and Mezrich 1996), fitted per symbol.

With ``v`` the mean squared return, the variance is ``v + alpha * s``, where ``s`` follows the linear
recurrence ``s' = beta * s + (r^2 - v)``. The log-likelihood of each candidate pair is therefore a sum over weeks,
so all weeks of all symbols are evaluated in parallel in a single pass.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickspark.operators.lookup import LookupTable
from tickspark.operators.recurrences import (
    linear_states,
    map_weeks,
    pack_weeks,
    with_incoming_state,
)
from tickspark.operators.returns import minute_returns
from tickspark.session import materialize

# (alpha, beta) search grid in hundredths: steps of 0.05 overall, and 0.01 in the range typical of market data.
_COARSE_GRID = {
    (alpha, beta) for alpha in range(0, 100, 5) for beta in range(0, 100 - alpha, 5)
}
_FINE_GRID = {
    (alpha, beta) for beta in range(80, 100) for alpha in range(1, 100 - beta)
}
ALPHAS, BETAS = np.array(sorted(_COARSE_GRID | _FINE_GRID)).T / 100


def fit_garch(candles: DataFrame, min_returns: int = 50) -> DataFrame:
    """Grid-search the maximum-likelihood parameters per symbol and return them with the volatility forecast."""
    squared_returns = minute_returns(candles).withColumn(
        "squares", F.col("log_return") ** 2
    )
    weekly_df = materialize(pack_weeks(squared_returns, "squares"))
    variance_targets = LookupTable(
        weekly_df.select("symbol", F.explode("squares").alias("square"))
        .groupBy("symbol")
        .agg(F.count("*").alias("return_count"), F.avg("square").alias("mean_square"))
        .filter((F.col("return_count") >= min_returns) & (F.col("mean_square") > 0))
    )
    unique_betas, beta_indices = np.unique(BETAS, return_inverse=True)

    def center_squared_returns(week) -> np.ndarray:
        return week.squares - week.mean_square

    def evaluate_candidates(week) -> tuple[np.ndarray, np.ndarray]:
        states = np.column_stack(
            [
                week.incoming,
                linear_states(
                    unique_betas, center_squared_returns(week), week.incoming
                ),
            ]
        )
        variances = week.mean_square + ALPHAS[:, None] * states[beta_indices]
        prior_variances = variances[:, :-1]
        return (
            -(np.log(prior_variances) + week.squares / prior_variances).sum(axis=1) / 2,
            variances[:, -1],
        )

    weeks_with_state = with_incoming_state(
        variance_targets.joined_to(weekly_df, ["symbol"]),
        unique_betas,
        center_squared_returns,
    )
    candidates = (
        map_weeks(
            weeks_with_state,
            evaluate_candidates,
            "likelihoods array<double>, variances array<double>",
        )
        .select(
            "symbol",
            "week",
            F.posexplode(F.arrays_zip("likelihoods", "variances")).alias(
                "candidate", "figures"
            ),
        )
        .groupBy("symbol", "candidate")
        .agg(
            F.sum("figures.likelihoods").alias("log_likelihood"),
            F.max_by("figures.variances", "week").alias("variance"),
        )
    )
    best_candidates = candidates.groupBy("symbol").agg(
        F.min(
            F.struct(
                -F.col("log_likelihood"), "candidate", "log_likelihood", "variance"
            )
        ).alias("best")
    )
    return best_candidates.join(variance_targets.rows, "symbol").select(
        "symbol",
        "return_count",
        "mean_square",
        F.lit(ALPHAS)[F.col("best.candidate")].alias("alpha"),
        F.lit(BETAS)[F.col("best.candidate")].alias("beta"),
        "best.log_likelihood",
        F.sqrt("best.variance").alias("next_volatility"),
    )
