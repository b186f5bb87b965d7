"""Z-scores and threshold checks for flagging anomalies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickspark.functions import as_column

COMPARISON_DECIMALS = 6


def z_score(
    diff_from_mean: Column | str,
    stddev: Column | str,
    count: Column | str,
    min_count: int,
) -> Column:
    """Return the z-score, or null if the baseline has fewer than ``min_count`` samples or zero variance."""
    stddev = as_column(stddev)
    return F.when(
        (as_column(count) >= min_count) & (stddev > 0),
        as_column(diff_from_mean) / stddev,
    )


def exceeds_threshold(
    score: Column | str, threshold: Column | float, decimals: int = COMPARISON_DECIMALS
) -> Column:
    """Return whether the rounded absolute score is strictly greater than the threshold.

    A series that moves between two prices can score exactly 2. Without rounding, floating-point error
    would decide whether it alerts. The first comparison is a short circuit that skips rounding for most rows.
    """
    abs_score = F.abs(score)
    return (abs_score > threshold) & (F.round(abs_score, decimals) > threshold)
