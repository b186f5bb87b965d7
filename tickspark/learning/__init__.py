"""Models trained on the candle table. Features use window functions; training uses MLlib or plain aggregation."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickspark.sources.folders import HadoopDirectory


@dataclass(frozen=True)
class FitResult:
    """A fitted model's output rows and evaluation metrics.

    An iterative fit reports ``converged`` as 0 if it reached its iteration limit, and as 1 otherwise.
    """

    rows: DataFrame
    metrics: Mapping[str, float | None]


def save_constant_model(
    spark: SparkSession, model_path: str, prediction: float
) -> Column:
    """Save a constant model as the fallback for insufficient training data, and return its prediction as a literal."""
    HadoopDirectory(spark, model_path).write(
        "constant.json", json.dumps({"prediction": prediction}).encode()
    )
    return F.lit(prediction)
