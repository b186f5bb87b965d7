"""Train models on recorded candles. Each run saves a new model version and records its metrics."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickspark.learning import FitResult
from tickspark.learning.density import rank_missed_outliers
from tickspark.learning.forecasts import forecast_volume, warn_of_anomalies
from tickspark.learning.garch import fit_garch
from tickspark.learning.regimes import cluster_regimes
from tickspark.sources.recording import read_table
from tickspark.sources.sinks import open_job_store
from tickspark.sources.tables import STORED_CANDLES, Table

_log = logging.getLogger(__name__)

MODEL_METRICS = Table(
    "model_metrics",
    {
        "model_path": "string",
        "metric": "string",
        "value": "double",
        "fitted_at": "timestamp",
    },
    key=("model_path", "metric"),
)
GARCH_PARAMETERS = Table(
    "garch_parameters",
    {
        "symbol": "string",
        "return_count": "bigint",
        **dict.fromkeys(
            ("mean_square", "alpha", "beta", "log_likelihood", "next_volatility"),
            "double",
        ),
    },
    key=("symbol",),
)


def _fitted(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    name: str,
    fit: Callable[[DataFrame, str], FitResult],
) -> DataFrame:
    store = open_job_store(spark, out_dir)
    model_path = f"{store.root}/models/{name}/{uuid.uuid4().hex}"
    result = fit(read_table(spark, data_dir, STORED_CANDLES), model_path)
    _log.log(
        logging.INFO if result.metrics.get("converged", 1) else logging.WARNING,
        "Fitted %s: %s",
        model_path,
        result.metrics,
    )
    metric_structs = F.array(
        *(
            F.struct(F.lit(metric), F.lit(value).cast("double"))
            for metric, value in result.metrics.items()
        )
    )
    metrics_df = spark.range(1, numPartitions=1).select(
        F.lit(model_path).alias("model_path"),
        F.inline(metric_structs).alias("metric", "value"),
        F.current_timestamp().alias("fitted_at"),
    )
    store.append(MODEL_METRICS, metrics_df, known_new=True)
    return result.rows


def volume_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict each candle's volume from the preceding candles, as a baseline for the volume detector."""
    return _fitted(spark, data_dir, out_dir, "volume_forecast", forecast_volume)


def anomaly_early_warning(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate the probability that the next candle is a price anomaly, to warn one candle ahead."""
    return _fitted(spark, data_dir, out_dir, "anomaly_early_warning", warn_of_anomalies)


def market_regimes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster each symbol's 15-minute windows into four regimes by activity and volatility."""
    return _fitted(spark, data_dir, out_dir, "market_regimes", cluster_regimes)


def learned_outlier_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    top: int | None = None,
) -> DataFrame:
    """Rank candles that neither z-score flags, per day, by a joint outlier score over return, range and volume."""
    return _fitted(
        spark,
        data_dir,
        out_dir,
        "learned_outliers",
        partial(rank_missed_outliers, top=top),
    )


def garch_volatility_fit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save GARCH(1,1) parameters per symbol, and forecast the next minute's volatility."""
    store = open_job_store(spark, out_dir)
    store.replace(
        GARCH_PARAMETERS, fit_garch(read_table(spark, data_dir, STORED_CANDLES))
    )
    return store.read(GARCH_PARAMETERS)
