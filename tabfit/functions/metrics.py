"""Regression metrics as aggregate expressions, so all metrics for all groups are computed in a single pass."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, sqrt, try_divide, var_pop, when


def mse(label: str = "label", prediction: str = "prediction") -> Column:
    error = col(label) - col(prediction)
    return avg(error * error)


def rmse(label: str = "label", prediction: str = "prediction") -> Column:
    return sqrt(mse(label, prediction))


def mae(label: str = "label", prediction: str = "prediction") -> Column:
    return avg(F.abs(col(label) - col(prediction)))


def r2(label: str = "label", prediction: str = "prediction") -> Column:
    """Return R-squared (1 - MSE / label variance), or null if all labels are equal."""
    return when(
        F.max(label) > F.min(label),
        1 - try_divide(mse(label, prediction), var_pop(label)),
    )


def explained_variance(label: str = "label", prediction: str = "prediction") -> Column:
    """Return the mean squared deviation of the predictions from the mean label."""
    bias = avg(col(prediction) - col(label))
    return var_pop(prediction) + bias * bias


METRICS = {
    "mse": mse,
    "rmse": rmse,
    "mae": mae,
    "r2": r2,
    "explained_variance": explained_variance,
}
SWAPPED_METRICS = {"r2_swapped": r2, "explained_variance_swapped": explained_variance}


def all_metrics(label: str = "label", prediction: str = "prediction") -> list[Column]:
    """Return all five metric expressions, each aliased to its name."""
    return [metric(label, prediction).alias(name) for name, metric in METRICS.items()]


def swapped_metrics(
    label: str = "label", prediction: str = "prediction"
) -> list[Column]:
    """Return the two asymmetric metrics with label and prediction swapped, to match legacy reports."""
    return [
        metric(prediction, label).alias(name)
        for name, metric in SWAPPED_METRICS.items()
    ]
