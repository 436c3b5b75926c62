"""Compute prediction intervals from the residuals of claims with similar predictions.

Uses split conformal prediction within each prediction bucket. For claims distributed like the
calibration set, every bucket has at least the requested coverage, whatever the error distribution.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    floor,
    greatest,
    lit,
    log2,
)

from tabfit.functions.values import is_finite
from tabfit.operators.running import running_sums


def add_intervals(
    scored_df: DataFrame, calibration_df: DataFrame, percent: int = 90
) -> DataFrame:
    """Add ``n_support``, ``loss_low`` and ``loss_high`` to rows with a ``prediction``.

    ``calibration_df`` holds the ``prediction`` and ``loss`` of claims held out from training. The
    bounds are null where a bucket has too few calibration rows to guarantee ``percent`` coverage.
    """
    if not isinstance(percent, int) or not 0 < percent < 100:
        raise ValueError(f"percent must be a whole number from 1 to 99, not {percent}")
    error = (col("loss") - col("prediction")).alias("error")
    errors_df = (
        calibration_df.filter(is_finite("loss"))
        .groupBy(_prediction_bucket(), error)
        .agg(count("*").alias("n"))
    )
    cumulative_df = running_sums(errors_df, ["band"], ["error"], "n")
    cumulative_df = cumulative_df.withColumn(
        "n_tail", expr(f"(total_n + 1) * {100 - percent} div 200")
    )
    trimmed_error = expr(
        "if(n_tail > 0 AND running_n >= n_tail AND total_n - running_n + n >= n_tail, error, NULL)"
    )
    bounds_df = cumulative_df.groupBy("band").agg(
        F.max("total_n").alias("n_support"),
        F.min(trimmed_error).alias("below"),
        F.max(trimmed_error).alias("above"),
    )
    # Safe to broadcast: doubles span at most about two thousand buckets.
    joined_df = scored_df.select("*", _prediction_bucket()).join(
        broadcast(bounds_df), "band", "left"
    )
    return joined_df.select(
        *scored_df.columns,
        coalesce("n_support", lit(0)).alias("n_support"),
        (col("prediction") + col("below")).alias("loss_low"),
        (col("prediction") + col("above")).alias("loss_high"),
    )


def _prediction_bucket() -> Column:
    """Bucket predictions on a log scale, two buckets per doubling, since errors grow with the prediction."""
    return floor(2 * log2(greatest("prediction", lit(1.0)))).alias("band")
