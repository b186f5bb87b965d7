"""One-step-ahead forecasts of candle volume and price anomaly probability.

Both models are trained on the first 80% of the table's minutes and evaluated on the rest. Their features
are scale-invariant, so one model serves all symbols, and use only earlier candles to avoid look-ahead bias.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickspark.functions import evaluate_once
from tickspark.functions.amounts import as_double
from tickspark.functions.clock import DAY, MINUTE, WEEK, bucket_number, elapsed
from tickspark.functions.scores import exceeds_threshold, z_score
from tickspark.learning import FitResult, save_constant_model
from tickspark.operators.detector import (
    DEFAULT_RULE,
    DetectionRule,
    moments_from_last,
    filter_scorable,
    deltas_in_window,
    with_deltas,
)
from tickspark.operators.series import Series
from tickspark.session import run_concurrently, materialize, materialize_with_metrics
from tickspark.sources.tables import CANDLE_KEY

TRAINING_PERCENT = 80
MIN_HISTORY_CANDLES = 5
VOLUME_LOOKBACKS = (1, 2, 5, 20, 60)
# Keeps the fits well defined when a feature is constant or the classes are separable.
RIDGE_PENALTY = 1e-4


def _find_training_cutoff(candles: DataFrame) -> int:
    """Return the 80th percentile of the table's distinct minutes, in epoch microseconds.

    Per-day minute counts locate the cutoff day, so only that day needs to be sorted.
    """
    minutes = candles.select(
        bucket_number("window_start", DAY).alias("day"), "window_start"
    ).distinct()
    daily_counts = sorted(minutes.groupBy("day").count().collect())
    rank = -(-TRAINING_PERCENT * sum(count for _, count in daily_counts) // 100)
    for day, count in daily_counts:
        if rank <= count:
            training_minutes = (
                minutes.filter(F.col("day") == day).orderBy("window_start").limit(rank)
            )
            return training_minutes.agg(F.unix_micros(F.max("window_start"))).first()[0]
        rank -= count
    return 0


def _train_test_split(
    candles: DataFrame, examples: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Materialize the examples and split them chronologically into training and test sets."""
    spark = candles.sparkSession
    materialized_df, cutoff = run_concurrently(
        spark, lambda: materialize(examples), lambda: _find_training_cutoff(candles)
    )
    is_training = F.unix_micros("window_start") <= cutoff
    return materialized_df.filter(is_training).withColumn(
        "features", array_to_vector("features")
    ), materialized_df.filter(~is_training)


def _linear_predictor(model: LinearRegressionModel | LogisticRegressionModel) -> Column:
    """Return a fitted model's linear predictor as a column expression, avoiding conversion to ML vectors."""
    terms = (
        F.col("features")[index] * weight
        for index, weight in enumerate(model.coefficients.toArray().tolist())
    )
    return sum(terms, F.lit(model.intercept))


def _log_gap(series: Series) -> Column:
    return F.log1p(
        elapsed(F.lag("window_start").over(series.window), "window_start") / MINUTE
    )


def _build_volume_examples(candles: DataFrame) -> DataFrame:
    log_volumes = candles.filter(F.col("volume") > 0).select(
        *CANDLE_KEY, F.log(as_double("volume")).alias("actual")
    )
    series = Series.of_minutes(log_volumes, width=WEEK)
    rolling_means = {
        f"mean_{lookback}": F.avg("actual").over(
            series.window.rowsBetween(-lookback, -1)
        )
        for lookback in VOLUME_LOOKBACKS
    }
    has_history = F.lag("actual", MIN_HISTORY_CANDLES).over(series.window).isNotNull()
    df = series.with_lead_in(max(VOLUME_LOOKBACKS)).withColumns(
        {**rolling_means, "log_gap": _log_gap(series), "has_history": has_history}
    )
    *short_term_means, long_term_mean = map(F.col, rolling_means)
    return (
        series.own_rows(df)
        .filter("has_history")
        .select(
            *CANDLE_KEY,
            "actual",
            short_term_means[0].alias("naive"),
            long_term_mean.alias("level"),
            (F.col("actual") - long_term_mean).alias("label"),
            F.array(
                *(mean - long_term_mean for mean in short_term_means), "log_gap"
            ).alias("features"),
        )
    )


def forecast_volume(candles: DataFrame, model_path: str) -> FitResult:
    """Predict ln(volume) with a linear regression on rolling means of preceding candles, and save the model.

    ``naive`` is the previous candle's value. With no training data, the forecast falls back to the longest rolling mean.
    """
    train_df, test_df = _train_test_split(candles, _build_volume_examples(candles))
    if train_df.isEmpty():
        test_df = test_df.withColumn(
            "prediction", save_constant_model(candles.sparkSession, model_path, 0.0)
        )
    else:
        model = LinearRegression(regParam=RIDGE_PENALTY, solver="normal").fit(train_df)
        model.save(model_path)
        test_df = test_df.withColumn("prediction", _linear_predictor(model))
    forecasts = test_df.select(
        *CANDLE_KEY,
        "actual",
        "naive",
        (F.col("level") + F.col("prediction")).alias("predicted"),
    )
    rmse_exprs = {
        f"{name}_rmse": F.sqrt(F.avg((F.col(name) - F.col("actual")) ** 2))
        for name in ("predicted", "naive")
    }
    return FitResult(*materialize_with_metrics(forecasts, **rmse_exprs))


def _build_warning_examples(candles: DataFrame, rule: DetectionRule) -> DataFrame:
    series = Series.of_minutes(filter_scorable(candles))
    window = series.window
    history_window = window.rowsBetween(1 - rule.lookback, -1)
    df = with_deltas(series.with_lead_in(rule.lookback), window).withColumn(
        "step", F.abs("price_step")
    )
    df = df.withColumns(
        {
            "own": deltas_in_window("price", window, rule.lookback),
            "past": deltas_in_window("price", window, rule.lookback - 1, back=1),
            "earlier": F.count("*").over(history_window),
            "usual_step": F.avg("step").over(history_window),
            "recent_step": F.avg("step").over(window.rowsBetween(-3, -1)),
            "moving": F.avg((F.col("step") > 0).cast("double")).over(history_window),
            "log_gap": _log_gap(series),
        }
    )
    moments = (
        moments_from_last(F.col(deltas_col)).alias(f"{deltas_col}_moments")
        for deltas_col in ("own", "past")
    )
    current_moments = F.col("own_moments")
    past_moments = F.col("past_moments")
    df = df.select("*", evaluate_once(*moments)).withColumns(
        {
            "score": z_score(
                -current_moments["centre"],
                current_moments["deviation"],
                F.col("earlier") + 1,
                rule.min_history,
            ),
            "distance": F.abs(past_moments["centre"]),
            "deviation": past_moments["deviation"],
        }
    )
    # The next close is flagged if it is more than ``threshold_distance`` from the mean of the preceding closes.
    window_size = F.col("earlier") + 1
    threshold_distance = (
        rule.threshold
        * F.col("deviation")
        * F.sqrt(
            window_size / F.greatest(window_size - 1 - rule.threshold**2, F.lit(0.5))
        )
    )

    def scale_by_mean_abs_delta(value: Column) -> Column:
        return F.coalesce(F.try_divide(value, F.col("usual_step")), F.lit(0.0))

    margin = F.greatest(
        F.least(
            scale_by_mean_abs_delta(threshold_distance - F.col("distance")), F.lit(8.0)
        ),
        F.lit(-8.0),
    )
    features = [
        margin,
        F.tanh(margin / 2),
        F.coalesce(F.try_divide("distance", threshold_distance), F.lit(0.0)),
        F.log1p(scale_by_mean_abs_delta(F.col("deviation"))),
        F.log1p(scale_by_mean_abs_delta(F.col("recent_step"))),
        (F.col("deviation") == 0).cast("double"),
        F.col("moving"),
        F.log(window_size),
        F.col("log_gap"),
    ]
    is_anomaly = F.coalesce(exceeds_threshold("score", rule.threshold), F.lit(False))
    examples = series.own_rows(df).filter(F.col("earlier") >= MIN_HISTORY_CANDLES)
    return examples.select(
        *CANDLE_KEY,
        is_anomaly.cast("double").alias("label"),
        F.array(*features).alias("features"),
    )


def warn_of_anomalies(
    candles: DataFrame,
    model_path: str,
    rule: DetectionRule = DEFAULT_RULE,
    max_iterations: int = 100,
) -> FitResult:
    """Predict each candle's price anomaly probability with a logistic regression, and save the model.

    The main feature is the margin between the last close and the detection threshold, scaled by the mean absolute
    price change. If the training set has only one class, the probability is the smoothed anomaly rate.
    """
    train_df, test_df = _train_test_split(
        candles, _build_warning_examples(candles, rule)
    )
    total_count, positive_count = train_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if 0 < positive_count < total_count:
        model = LogisticRegression(
            regParam=RIDGE_PENALTY, family="binomial", maxIter=max_iterations, tol=1e-3
        ).fit(train_df)
        model.save(model_path)
        test_df = test_df.withColumn(
            "probability", 1 / (1 + F.exp(-_linear_predictor(model)))
        )
        converged = model.summary.totalIterations < max_iterations
    else:
        base_rate = save_constant_model(
            candles.sparkSession, model_path, (positive_count + 1) / (total_count + 2)
        )
        test_df = test_df.withColumn("probability", base_rate)
        converged = True
    predictions, label_metrics = materialize_with_metrics(
        test_df.select(
            *CANDLE_KEY, (F.col("label") == 1).alias("is_anomaly"), "probability"
        ),
        both=F.min("is_anomaly") != F.max("is_anomaly"),
    )
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", metricName="areaUnderROC"
    )
    roc_auc = (
        evaluator.evaluate(
            predictions.withColumn("label", F.col("is_anomaly").cast("double"))
        )
        if label_metrics["both"]
        else None
    )
    return FitResult(
        predictions, {"area_under_roc": roc_auc, "converged": float(converged)}
    )
