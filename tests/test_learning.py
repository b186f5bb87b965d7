"""Evaluate the fitted models on holdout data."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    at,
    make_flat_candles,
    frame,
    query_recording,
    collect_sorted_rows,
)
from tickspark.learning.density import rank_missed_outliers
from tickspark.learning.forecasts import forecast_volume, warn_of_anomalies
from tickspark.learning.regimes import FEATURES, cluster_regimes
from tickspark.plans import learning
from tickspark.plans.specifications import load_specification
from tickspark.sources.file_store import FileStore
from tickspark.sources.recording import read_table
from tickspark.sources.tables import OHLCV_COLUMNS, STORED_CANDLES

HOLDOUT_PREDICATE = """window_start > (
    SELECT list(window_start ORDER BY window_start)[(80 * count(*) + 99) // 100]
    FROM (SELECT DISTINCT window_start FROM stored_candles)
)"""


def test_volume_forecast_outperforms_naive_baseline(spark, sample_dir, tmp_path):
    forecasts = learning.volume_forecast(spark, sample_dir, str(tmp_path)).toArrow()
    holdout_sql = f"""
        SELECT symbol, window_start, ln(volume::DOUBLE) AS actual, lag(ln(volume::DOUBLE)) OVER history AS naive
        FROM stored_candles WHERE volume > 0
        WINDOW history AS (PARTITION BY symbol ORDER BY window_start)
        QUALIFY row_number() OVER history > 5 AND {HOLDOUT_PREDICATE}
    """
    assert_same_rows(
        forecasts.drop_columns("predicted"), query_recording(sample_dir, holdout_sql)
    )
    rmse = {
        name: np.sqrt(
            np.mean((forecasts[name].to_numpy() - forecasts["actual"].to_numpy()) ** 2)
        )
        for name in ("predicted", "naive")
    }
    assert rmse["predicted"] <= 0.9 * rmse["naive"]

    metrics = collect_sorted_rows(
        FileStore(spark, str(tmp_path)).read(learning.MODEL_METRICS),
        "metric",
        "value",
        "model_path",
    )
    assert [metric[:2] for metric in metrics] == [
        (f"{name}_rmse", pytest.approx(rmse[name])) for name in sorted(rmse)
    ]
    assert LinearRegressionModel.load(metrics[0][2]).numFeatures == 5


def test_early_warnings_rank_anomalies_above_other_candles(spark, sample_dir, tmp_path):
    result = warn_of_anomalies(
        read_table(spark, sample_dir, STORED_CANDLES), str(tmp_path / "model")
    )
    predictions = result.rows.toArrow()
    holdout_sql = f"""
        SELECT symbol, window_start, coalesce(round(abs(z_score), 6) > 2, false) AS is_anomaly
        FROM ({load_specification("rolling_zscores")})
        WHERE anomaly_type = 'price' AND candle_count > 5 AND {HOLDOUT_PREDICATE}
    """
    assert_same_rows(
        predictions.drop_columns("probability"),
        query_recording(sample_dir, holdout_sql),
    )
    probabilities = predictions["probability"].to_numpy()
    is_anomaly = predictions["is_anomaly"].to_numpy()
    auc = (
        np.mean(
            np.sign(probabilities[is_anomaly][:, None] - probabilities[~is_anomaly])
        )
        / 2
        + 0.5
    )
    assert 0 <= probabilities.min() and probabilities.max() <= 1
    assert auc >= 0.8
    assert result.metrics["area_under_roc"] == pytest.approx(auc, abs=0.01)


@pytest.mark.parametrize(
    ("fit", "estimate"),
    [(forecast_volume, "predicted"), (warn_of_anomalies, "probability")],
)
def test_predictions_do_not_leak_current_or_future_candles(
    spark, awkward_dir, tmp_path, fit, estimate
):
    candles_df = read_table(spark, awkward_dir, STORED_CANDLES)
    cutoff = F.timestamp_seconds(F.lit(1_710_460_800))
    perturbed_df = candles_df.withColumns(
        {
            name: F.when(F.col("window_start") >= cutoff, F.col(name) / 2).otherwise(
                F.col(name)
            )
            for name in OHLCV_COLUMNS
        }
    )
    before, after = (
        fit(STORED_CANDLES.conform(df), str(tmp_path / name))
        .rows.filter(F.col("window_start") <= cutoff)
        .select("symbol", "window_start", estimate)
        .toArrow()
        for name, df in (("before", candles_df), ("after", perturbed_df))
    )
    assert before.num_rows > 100
    assert_same_rows(before, after)


@pytest.mark.parametrize(
    ("fit", "estimate"), [(forecast_volume, 0.0), (warn_of_anomalies, 0.5)]
)
def test_empty_training_set_falls_back_to_baseline_prediction(
    spark, tmp_path, fit, estimate
):
    result = fit(
        frame(spark, STORED_CANDLES, make_flat_candles("A", [10] * 6)),
        str(tmp_path / "model"),
    )
    assert [(row[1], row[-1]) for row in collect_sorted_rows(result.rows)] == [
        (at(5), estimate)
    ]


def test_regime_clusters_are_compact_and_model_can_be_reloaded(
    spark, sample_dir, tmp_path
):
    regimes_df = cluster_regimes(
        read_table(spark, sample_dir, STORED_CANDLES), str(tmp_path / "model")
    ).rows
    buckets = regimes_df.toArrow()
    features_sql = """
        SELECT symbol, time_bucket(INTERVAL 15 MINUTES, window_start) AS bucket_start, count(*) AS candle_count,
            avg(least(ln(high_price::DOUBLE / low_price::DOUBLE), 0.01)) AS mean_range, avg(level) AS volume_level
        FROM (
            SELECT *, ln(volume::DOUBLE) - avg(ln(volume::DOUBLE)) OVER (PARTITION BY symbol) AS level
            FROM stored_candles WHERE volume > 0 AND low_price > 0 AND high_price >= low_price
        )
        GROUP BY 1, 2
    """
    assert_same_rows(
        buckets.drop_columns("regime"), query_recording(sample_dir, features_sql)
    )

    points, labels = (
        np.column_stack([buckets[name] for name in FEATURES]),
        buckets["regime"].to_numpy(),
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == labels) >= 0.98
    assert (
        squared_distances[np.arange(len(points)), labels].sum()
        <= 0.55 * (points**2).sum()
    )
    reloaded_df = PipelineModel.load(str(tmp_path / "model")).transform(
        regimes_df.drop("regime")
    )
    assert collect_sorted_rows(reloaded_df, *regimes_df.columns) == collect_sorted_rows(
        regimes_df
    )


def test_outlier_scores_are_finite_for_identical_candles(spark, tmp_path):
    ranked_df = rank_missed_outliers(
        frame(spark, STORED_CANDLES, make_flat_candles("A", [1] * 60)),
        str(tmp_path / "model"),
    ).rows
    assert np.isfinite(collect_sorted_rows(ranked_df, "outlier_score")).sum() == 60


def test_wide_range_candle_with_normal_close_and_volume_ranks_first(spark, tmp_path):
    rng = np.random.default_rng(4)
    closes = 100 + rng.normal(0, 0.1, 400)
    volumes = rng.lognormal(0, 0.3, 400)
    half_ranges = 0.1 * volumes * rng.lognormal(0, 0.1, 400)
    closes[250], volumes[250], half_ranges[250] = 100, 1, 5
    rows = [
        ("A", at(index), close, close + half_range, close - half_range, close, volume)
        for index, (close, half_range, volume) in enumerate(
            zip(closes, half_ranges, volumes)
        )
    ]
    ranked_df = rank_missed_outliers(
        frame(spark, STORED_CANDLES, rows), str(tmp_path / "model"), top=3
    ).rows
    assert collect_sorted_rows(ranked_df, "place", "window_start")[0] == (1, at(250))
    assert ranked_df.count() == 3
