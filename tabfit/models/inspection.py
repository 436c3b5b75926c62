"""Evaluate a stored model on current claims: error by number of trees, and feature importance."""

from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col, count, inline

from tabfit.functions.values import is_finite
from tabfit.models.stored import StoredModel
from tabfit.operators.array_sums import collect_sums
from tabfit.operators.effects import ROUNDING_TOLERANCE
from tabfit.operators.frames import create_small_dataframe


def error_by_trees(
    model: StoredModel, labelled: DataFrame, averaged: bool
) -> DataFrame:
    """Compute RMSE and MAE after each added tree. Set ``averaged`` for forests, to divide by the cumulative weight."""
    weights = np.array([tree.weight for tree in model.trees])
    divisors = np.cumsum(weights) if averaged else np.ones_like(weights)

    def sum_errors(rows: np.ndarray) -> np.ndarray:
        errors = np.cumsum(rows[:, :-1], axis=1) / divisors - rows[:, -1:]
        return np.column_stack(
            [
                np.full(len(divisors), len(rows)),
                (errors**2).sum(axis=0),
                abs(errors).sum(axis=0),
            ]
        )

    values = array_append(model.contributions(), col("loss").cast("double"))
    sums = collect_sums(labelled.filter(is_finite("loss")), values, sum_errors).get(
        0, np.zeros(3 * len(weights))
    )
    rows = [
        (
            model.name,
            n_trees,
            round(n),
            *(((sum_sq_error / n) ** 0.5, sum_abs_error / n) if n else (None, None)),
        )
        for n_trees, (n, sum_sq_error, sum_abs_error) in enumerate(
            sums.reshape(-1, 3), 1
        )
    ]
    schema = "model_name string, n_trees int, n_rows bigint, rmse double, mae double"
    return create_small_dataframe(labelled.sparkSession, rows, schema)


def split_importance(model: StoredModel, labelled: DataFrame) -> DataFrame:
    """Compute each feature's share of the squared error reduction on ``labelled``, averaged over the trees.

    Spark aggregates the losses per leaf; those totals are then rolled up to the internal nodes.
    """
    leaves_df = labelled.filter(is_finite("loss")).select(
        "loss", inline(model.leaves_reached())
    )
    totals = defaultdict(lambda: np.zeros(2))
    for tree, node_no, *count_and_sum in (
        leaves_df.groupBy("tree", "leaf").agg(count("*"), F.sum("loss")).collect()
    ):
        for level in range(node_no.bit_length()):
            totals[tree, node_no >> level] += count_and_sum

    shares, n_trees_with_gain = Counter(), 0
    for tree_idx, tree in enumerate(model.trees):
        gains = Counter()
        for node_no, node in tree.splits().items():
            gains[node.feature] += _compute_split_gain(
                *totals[tree_idx, 2 * node_no], *totals[tree_idx, 2 * node_no + 1]
            )
        if gains.total() > 0:
            n_trees_with_gain += 1
            shares.update(
                {feature: gain / gains.total() for feature, gain in gains.items()}
            )
    n_splits = Counter(node.feature for node in model.splits())
    rows = [
        (feature, n, shares[feature] / max(1, n_trees_with_gain))
        for feature, n in sorted(n_splits.items())
    ]
    return create_small_dataframe(
        labelled.sparkSession,
        rows,
        "feature string, n_splits bigint, importance double",
    )


def _compute_split_gain(
    n_left: float, sum_left: float, n_right: float, sum_right: float
) -> float:
    if (
        not n_left
        or not n_right
        or np.isclose(sum_left / n_left, sum_right / n_right, ROUNDING_TOLERANCE, 0)
    ):
        return 0.0
    return (
        n_left
        * n_right
        / (n_left + n_right)
        * (sum_left / n_left - sum_right / n_right) ** 2
    )
