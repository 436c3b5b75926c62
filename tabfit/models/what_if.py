"""Partial dependence and permutation importance, computed by perturbing one feature at a time.

A model distinguishes only a few levels of each feature. All perturbations are scored in a single
pass, without duplicating rows per perturbation, and tasks emit only partial sums.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Mapping
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_append, col, expr, lit

from tabfit import claims
from tabfit.functions import sql_text
from tabfit.functions.values import is_finite
from tabfit.models.stored import Node, StoredModel
from tabfit.operators.array_sums import collect_sums
from tabfit.operators.frames import create_small_dataframe

# Rows are scored in blocks, sized so that rows * nodes stays below this limit.
_VALUES_PER_BLOCK = 8_000_000

# A (feature, level) override, or None for the unperturbed baseline.
Perturbation = tuple[str, int] | None


def partial_dependence(
    model: StoredModel, frame: DataFrame, steps: int = 10
) -> DataFrame:
    """Compute the mean prediction with each numeric feature in turn set to ``grid_no / steps`` in every row."""
    levels = _levels_by_feature(model)
    grid = {
        (column, grid_no): (
            (column, levels[column].of_number(grid_no / steps))
            if column in levels
            else None
        )
        for column in claims.get_numeric_columns(frame.columns)
        for grid_no in range(steps + 1)
    }
    results = _evaluate_perturbations(model, levels, frame, lit(0), grid.values())
    rows = [
        (model.name, *point, results[perturbation].mean_prediction)
        for point, perturbation in grid.items()
    ]
    schema = (
        "model_name string, column_name string, grid_no int, mean_prediction double"
    )
    return create_small_dataframe(frame.sparkSession, rows, schema)


def permutation_importance(model: StoredModel, labelled_df: DataFrame) -> DataFrame:
    """Compute the baseline MAE and the expected MAE after permuting each feature.

    The expectation weights the error at each level by that level's relative frequency. Repeated
    random permutation converges to this value, but adds noise, a seed and data movement.
    """
    levels = _levels_by_feature(model)
    perturbations = [
        (feature, level) for feature in levels for level in range(len(levels[feature]))
    ]
    results = _evaluate_perturbations(
        model, levels, labelled_df.filter(is_finite("loss")), col("loss"), perturbations
    )
    baseline, rows = results[None], []
    for feature in levels:
        level_results = (
            results[feature, level] for level in range(len(levels[feature]))
        )
        shuffled_mae = (
            sum(result.share * result.mae for result in level_results)
            if baseline.n_rows
            else None
        )
        rows.append((feature, baseline.n_rows, baseline.mae, shuffled_mae))
    schema = "feature string, n_rows bigint, base_mae double, shuffled_mae double"
    return create_small_dataframe(labelled_df.sparkSession, rows, schema)


class _PerturbationResult(NamedTuple):
    """Metrics for one perturbation. ``share`` is the fraction of rows already at its level."""

    n_rows: int = 0
    share: float | None = None
    mean_prediction: float | None = None
    mae: float | None = None


class _FeatureLevels:
    """Maps a feature's values to the zero-based levels that a model's splits distinguish.

    A categorical feature has one level per code used in a split, plus level 0 for all other values.
    A numeric feature has one level per interval between thresholds; null and NaN map to the last.
    """

    def __init__(self, column: str, split_nodes: Iterable[Node]):
        self.column = column
        self.is_category = claims.is_category(column)
        self.marks = sorted(
            {
                v
                for node in split_nodes
                for v in (node.left_codes if self.is_category else [node.threshold])
            }
        )

    def __len__(self) -> int:
        return len(self.marks) + 1

    def sql(self) -> str:
        if self.is_category:
            return sql_text.position(self.column, self.marks)
        column_sql = sql_text.name(self.column)
        cases = (
            f"WHEN {column_sql} <= {sql_text.number(bound)} THEN {level}"
            for level, bound in enumerate(self.marks)
        )
        return f"CASE {' '.join(cases)} ELSE {len(self.marks)} END"

    def of_number(self, value: float) -> int:
        return bisect_left(self.marks, value)

    def going_left(self, node: Node) -> np.ndarray:
        if self.is_category:
            return np.array([False, *(code in node.left_codes for code in self.marks)])
        return np.arange(len(self)) <= self.of_number(node.threshold)


def _levels_by_feature(model: StoredModel) -> dict[str, _FeatureLevels]:
    splits = model.splits()
    return {
        feature: _FeatureLevels(feature, (n for n in splits if n.feature == feature))
        for feature in model.features()
    }


def _evaluate_perturbations(
    model: StoredModel,
    levels: Mapping[str, _FeatureLevels],
    frame: DataFrame,
    label: Column,
    perturbations: Iterable[Perturbation],
) -> dict[Perturbation, _PerturbationResult]:
    """Return metrics for each perturbation and for the baseline, keyed by ``None``."""
    perturbations = list(dict.fromkeys([None, *perturbations]))
    leaves, splits = {}, {}
    for tree_idx, tree in enumerate(model.trees):
        leaves |= {
            (tree_idx, node_no): tree.weight * tree.nodes[node_no].value
            for node_no in tree.leaves()
        }
        for node_no, node in tree.splits().items():
            splits[tree_idx, node_no] = node.feature, levels[node.feature].going_left(
                node
            )
    scorer = _BlockScorer(list(levels), leaves, splits, perturbations)

    values = expr(
        sql_text.array(
            (f"double({feature_levels.sql()})" for feature_levels in levels.values()),
            "DOUBLE",
        )
    )
    sums = collect_sums(
        frame, array_append(values, label.cast("double")), scorer.sum_rows
    )
    if not sums:
        return dict.fromkeys(perturbations, _PerturbationResult())
    by_perturbation = zip(
        perturbations, sums[0].reshape(len(perturbations), -1), strict=True
    )
    return {
        key: _PerturbationResult(round(totals[0]), *totals[1:] / totals[0])
        for key, totals in by_perturbation
    }


class _BlockScorer:
    """Scores level-encoded rows within a task. Nodes are keyed by (tree index, node number).

    A perturbation re-evaluates only the nodes that split on its feature, and their ancestors.
    """

    def __init__(
        self,
        features: list[str],
        leaves: dict,
        splits: dict,
        perturbations: list[Perturbation],
    ):
        self.features = features
        self.leaves = leaves
        self.splits = splits
        self.changes = perturbations
        self.roots = [key for key in leaves | splits if key[1] == 1]
        self.affected = defaultdict(set)
        for (tree_idx, node_no), (feature, _) in splits.items():
            self.affected[feature].update(
                (tree_idx, node_no >> shift) for shift in range(node_no.bit_length())
            )

    def sum_rows(self, rows: np.ndarray) -> np.ndarray:
        """Return, per perturbation, the row count, count at its level, prediction sum and absolute error sum."""
        block_size = max(1, _VALUES_PER_BLOCK // (len(self.splits) + 1))
        return sum(
            self._sum_block(rows[start : start + block_size])
            for start in range(0, len(rows), block_size)
        )

    def _sum_block(self, rows: np.ndarray) -> np.ndarray:
        levels = dict(
            zip(
                self.features,
                np.ascontiguousarray(rows[:, :-1].T, dtype=int),
                strict=True,
            )
        )
        left_masks = {
            key: left_levels[levels[feature]]
            for key, (feature, left_levels) in self.splits.items()
        }
        baseline = self._outputs(self.splits, self.leaves, left_masks, None)
        baseline_predictions = sum(
            (baseline[root] for root in self.roots), np.zeros(len(rows))
        )
        sums = []
        for perturbation in self.changes:
            predictions = baseline_predictions
            n_at_level = len(rows)
            if perturbation:
                feature, level = perturbation
                perturbed = self._outputs(
                    self.affected[feature], baseline, left_masks, perturbation
                )
                deltas = (
                    perturbed[root] - baseline[root]
                    for root in self.roots
                    if root in self.affected[feature]
                )
                predictions = sum(deltas, baseline_predictions)
                n_at_level = np.count_nonzero(levels[feature] == level)
            sums.append(
                [
                    len(rows),
                    n_at_level,
                    predictions.sum(),
                    abs(predictions - rows[:, -1]).sum(),
                ]
            )
        return np.array(sums)

    def _outputs(
        self,
        keys: Iterable[tuple[int, int]],
        cached: dict,
        left_masks: dict,
        perturbation: Perturbation,
    ) -> dict:
        """Evaluate the given nodes bottom-up and merge their per-row outputs into a copy of ``cached``."""
        outputs = dict(cached)
        for tree_idx, node_no in sorted(keys, reverse=True):
            feature, left_levels = self.splits[tree_idx, node_no]
            left = outputs[tree_idx, 2 * node_no]
            right = outputs[tree_idx, 2 * node_no + 1]
            if perturbation and perturbation[0] == feature:
                outputs[tree_idx, node_no] = (
                    left if left_levels[perturbation[1]] else right
                )
            else:
                outputs[tree_idx, node_no] = np.where(
                    left_masks[tree_idx, node_no], left, right
                )
        return outputs
