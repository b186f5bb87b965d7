"""Market regime detection: cluster each symbol's 15-minute buckets by activity and volatility."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickspark.functions.amounts import as_double, safe_divide
from tickspark.functions.clock import MINUTE, bucket_start
from tickspark.learning import FitResult, save_constant_model
from tickspark.operators.lookup import LookupTable
from tickspark.session import run_concurrently, materialize_with_metrics

FEATURES = ("candle_count", "mean_range", "volume_level")
# Cap the range so that an erroneous high or low cannot form its own cluster.
MAX_RANGE = 0.01
# K-means converges to a local optimum, so fit with several seeds and keep the model with the lowest cost.
SEEDS = (1, 2, 3)


def _build_quarter_hour_features(candles: DataFrame) -> DataFrame:
    is_valid = (
        (F.col("volume") > 0)
        & (F.col("low_price") > 0)
        & (F.col("high_price") >= F.col("low_price"))
    )
    valid_df = candles.filter(is_valid).withColumn(
        "log_volume", F.log(as_double("volume"))
    )
    buckets = valid_df.groupBy(
        "symbol", bucket_start("window_start", 15 * MINUTE).alias("bucket_start")
    ).agg(
        F.count("*").alias("candle_count"),
        F.avg(
            F.least(F.log(safe_divide("high_price", "low_price")), F.lit(MAX_RANGE))
        ).alias("mean_range"),
        F.avg("log_volume").alias("log_volume"),
    )
    volume_baselines = LookupTable(
        valid_df.groupBy("symbol").agg(F.avg("log_volume").alias("usual"))
    )
    volume_level = (F.col("log_volume") - F.col("usual")).alias("volume_level")
    return volume_baselines.joined_to(buckets, ["symbol"]).select(
        "symbol", "bucket_start", "candle_count", "mean_range", volume_level
    )


def cluster_regimes(
    candles: DataFrame, model_path: str, regimes: int = 4, max_iterations: int = 100
) -> FitResult:
    """Assign a regime to each 15-minute bucket, and save the scaler and k-means model as one pipeline."""
    buckets, bucket_stats = materialize_with_metrics(
        _build_quarter_hour_features(candles), count=F.count("*")
    )
    if bucket_stats["count"] < 2:
        regime = save_constant_model(candles.sparkSession, model_path, 0)
        return FitResult(
            buckets.withColumn("regime", regime),
            {"unexplained_share": None, "converged": 1.0},
        )
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True).fit(
        assembler.transform(buckets)
    )
    scaled_df = scaler.transform(assembler.transform(buckets))

    def make_fit_task(seed: int):
        estimator = KMeans(
            k=regimes,
            seed=seed,
            maxIter=max_iterations,
            tol=2e-3,
            predictionCol="regime",
        )
        return lambda: estimator.fit(scaled_df)

    best_model = min(
        run_concurrently(candles.sparkSession, *map(make_fit_task, SEEDS)),
        key=lambda model: model.summary.trainingCost,
    )
    pipeline = PipelineModel([assembler, scaler, best_model])
    pipeline.save(model_path)
    total_sum_squares = (bucket_stats["count"] - 1) * int(
        (scaler.std.toArray() > 0).sum()
    )
    unexplained_share = (
        best_model.summary.trainingCost / total_sum_squares
        if total_sum_squares
        else None
    )
    metrics = {
        "unexplained_share": unexplained_share,
        "converged": float(best_model.summary.numIter < max_iterations),
    }
    return FitResult(
        pipeline.transform(buckets).select(*buckets.columns, "regime"), metrics
    )
