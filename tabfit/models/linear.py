"""Ridge and gamma regression with an intercept, numeric features and one-hot encoded categories.

Spark aggregates the Gram matrix of the terms, and the resulting small linear system is solved
directly. A single pass over the claims therefore covers every fold and penalty of a ridge regression.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from itertools import accumulate, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_append,
    col,
    exp,
    expr,
    lit,
    log,
    when,
    zip_with,
)

from tabfit.functions import draws, sql_text
from tabfit.models.examples import Model, feature_array
from tabfit.models.features import FeatureSpace
from tabfit.models.tuning import Scores
from tabfit.operators.array_sums import cross_products
from tabfit.operators.frames import create_small_dataframe
from tabfit.sources import files

DEFAULT_PENALTY = 0.01
_FILE_NAME = "linear.json"
_MAX_NEWTON_STEPS = 100
# Newton's method converges quadratically, so a final step this small leaves an error of about 1e-10.
_CONVERGENCE_TOLERANCE = 1e-5
_COEFFICIENT_SCHEMA = (
    "column_name string, code string, n_rows bigint, coefficient double"
)


class DesignTerms:
    """The columns of the design matrix: the intercept, then each feature's value or one-hot indicators."""

    def __init__(self, space: FeatureSpace):
        self.labels = [("intercept", "")]
        self.labels += [
            (column, code)
            for column in space.columns
            for code in space.codes.get(column, [""])
        ]
        bounds = list(
            accumulate(
                (len(space.codes.get(column, [""])) for column in space.columns),
                initial=1,
            )
        )
        self.spans = [slice(start, stop) for start, stop in pairwise(bounds)]
        self.starts = np.array(bounds[:-1])
        self.is_category = np.array([column in space.codes for column in space.columns])

    def __len__(self) -> int:
        return len(self.labels)

    def expand(self, rows: np.ndarray) -> np.ndarray:
        """Expand feature rows into design matrix rows, passing the last column through unchanged."""
        features = rows[:, :-1]
        design = np.zeros((len(rows), len(self) + 1))
        design[:, 0], design[:, -1] = 1, rows[:, -1]
        design[:, self.starts[~self.is_category]] = features[:, ~self.is_category]
        np.put_along_axis(
            design,
            features[:, self.is_category].astype(int) + self.starts[self.is_category],
            1,
            axis=1,
        )
        return design

    def fitted(self, gram: np.ndarray) -> np.ndarray:
        """Return the indexes of the terms to fit, excluding unobserved codes and reference (most frequent) levels."""
        counts = gram[0]
        mask = np.ones(len(self), dtype=bool)
        for span, is_category in zip(self.spans, self.is_category, strict=True):
            if is_category:
                mask[span] = counts[span] > 0
                mask[
                    min(
                        range(span.start, span.stop),
                        key=lambda i: (-counts[i], self.labels[i]),
                    )
                ] = False
        return np.flatnonzero(mask)


@dataclass(frozen=True)
class LinearModel(Model):
    """A linear model with one coefficient per design term. With ``log_link``, effects are multiplicative.

    Unseen codes map to a dedicated index that has no term and does not affect the prediction.
    """

    space: FeatureSpace
    coefficients: np.ndarray | None
    log_link: bool = False

    def __post_init__(self):
        object.__setattr__(self, "space", replace(self.space, unknown_index=-1))

    @property
    def is_fitted(self) -> bool:
        return self.coefficients is not None

    def transform(self, examples: DataFrame, output: str = "prediction") -> DataFrame:
        if self.coefficients is None:
            return examples.withColumn(output, lit(None).cast("double"))
        terms = DesignTerms(self.space)
        effects = [
            f"struct({sql_text.numbers(self.coefficients[span])} AS amounts, {is_category} AS by_code)"
            for span, is_category in zip(terms.spans, terms.is_category, strict=True)
        ]

        def compute_contribution(value: Column, effect: Column) -> Column:
            coefficients = effect["amounts"]
            code_coefficient = when(value < 0, 0.0).otherwise(
                coefficients[value.try_cast("int")]
            )
            return when(effect["by_code"], code_coefficient).otherwise(
                coefficients[0] * value
            )

        contributions = zip_with(
            feature_array(examples),
            expr(f"array({', '.join(effects)})"),
            compute_contribution,
        )
        total = aggregate(
            contributions, lit(float(self.coefficients[0])), lambda acc, x: acc + x
        )
        return examples.withColumn(output, exp(total) if self.log_link else total)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single JSON file in the directory ``path``, which must not already exist."""
        files.require_absent(spark, path)
        files.write_text(
            spark,
            f"{path}/{_FILE_NAME}",
            json.dumps(asdict(self), default=np.ndarray.tolist),
        )

    @classmethod
    def is_saved_in(cls, spark: SparkSession, path: str) -> bool:
        return files.exists(spark, f"{path}/{_FILE_NAME}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearModel:
        saved = json.loads(files.read_text(spark, f"{path}/{_FILE_NAME}"))
        coefficients = (
            None if saved["coefficients"] is None else np.array(saved["coefficients"])
        )
        return cls(FeatureSpace(**saved["space"]), coefficients, saved["log_link"])


def _compute_moments(
    terms: DesignTerms,
    examples: DataFrame,
    label: Column,
    group_key: Column | None = None,
) -> dict[int, np.ndarray]:
    """Compute the Gram matrix of the terms for each non-empty group, with the label in the last row and column."""
    return cross_products(
        examples,
        array_append(feature_array(examples), label),
        len(terms) + 1,
        terms.expand,
        group_key,
    )


def _solve_penalised(
    gram: np.ndarray, target: np.ndarray, active_idx: np.ndarray, penalty: float
) -> np.ndarray:
    """Solve for the terms in ``active_idx``, with an L2 penalty on all but the intercept. Other terms are 0."""
    system = gram[np.ix_(active_idx, active_idx)] + np.diag(penalty * (active_idx > 0))
    solution = np.zeros(len(target))
    solution[active_idx] = np.linalg.solve(system, target[active_idx])
    return solution


def _solve_ridge(terms: DesignTerms, gram: np.ndarray, penalty: float) -> np.ndarray:
    if penalty <= 0:
        raise ValueError(f"a penalty must be above 0, not {penalty}")
    means = gram / gram[0, 0]
    return _solve_penalised(means, means[:-1, -1], terms.fitted(gram), penalty)


def fit_ridge(
    space: FeatureSpace, examples: DataFrame, penalty: float = DEFAULT_PENALTY
) -> LinearModel:
    """Minimise the mean squared error plus ``penalty`` times the sum of squared coefficients."""
    terms = DesignTerms(space)
    moments = _compute_moments(terms, examples, col("label"))
    return LinearModel(
        space, _solve_ridge(terms, moments[0], penalty) if moments else None
    )


def ridge_coefficients(
    spark: SparkSession,
    space: FeatureSpace,
    examples: DataFrame,
    penalty: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Return the coefficient and supporting row count of each term fitted by :func:`fit_ridge`."""
    terms = DesignTerms(space)
    gram = _compute_moments(terms, examples, col("label")).get(0)
    if gram is None:
        rows = [
            (column, code, 0, None)
            for column, code in terms.labels
            if column not in space.codes
        ]
        return create_small_dataframe(spark, rows, _COEFFICIENT_SCHEMA)
    coefficients = _solve_ridge(terms, gram, penalty)
    rows = []
    for i in terms.fitted(gram):
        column, code = terms.labels[i]
        rows.append(
            (
                column,
                code,
                round(gram[0, i if column in space.codes else 0]),
                coefficients[i],
            )
        )
    return create_small_dataframe(spark, rows, _COEFFICIENT_SCHEMA)


def fit_best_ridge(
    space: FeatureSpace,
    examples: DataFrame,
    penalties: Sequence[float],
    num_folds: int,
    seed: int = draws.DEFAULT_SEED,
) -> tuple[LinearModel, Scores]:
    """Cross-validate the penalties and refit on all examples with the best one, in a single pass over the data."""
    terms = DesignTerms(space)
    fold_grams = _compute_moments(
        terms, examples, col("label"), draws.assign_random_fold(num_folds, seed)
    )
    total_gram = sum(fold_grams.values())

    def compute_rmse(penalty: float, fold: int) -> float | None:
        if fold not in fold_grams or len(fold_grams) == 1:
            return None
        residual_weights = np.append(
            _solve_ridge(terms, total_gram - fold_grams[fold], penalty), -1
        )
        return float(
            np.sqrt(
                max(0, residual_weights @ fold_grams[fold] @ residual_weights)
                / fold_grams[fold][0, 0]
            )
        )

    sizes = [
        round(fold_grams[fold][0, 0]) if fold in fold_grams else 0
        for fold in range(num_folds)
    ]
    scores = Scores(
        sizes,
        {
            penalty: [compute_rmse(penalty, fold) for fold in range(num_folds)]
            for penalty in penalties
        },
    )
    return (
        LinearModel(
            space, _solve_ridge(terms, total_gram, scores.best) if fold_grams else None
        ),
        scores,
    )


def fit_gamma(
    space: FeatureSpace, examples: DataFrame, penalty: float = 0.005
) -> LinearModel:
    """Fit a gamma regression with a log link to the examples with a positive loss.

    Minimises the mean of ``loss / p + ln p`` plus ``penalty`` times the sum of squared coefficients.
    Newton's method starts from a ridge fit to the log losses and takes one pass per step, halving
    any step that increases the objective.
    """
    terms = DesignTerms(space)
    positive_df = examples.filter(col("label") > 0)
    gram = _compute_moments(terms, positive_df, log("label")).get(0)
    if gram is None:
        return LinearModel(space, None, log_link=True)
    n_rows = gram[0, 0]
    active_idx = terms.fitted(gram)
    coefficients = _solve_ridge(terms, gram, 2 * penalty)
    best_objective = np.inf
    step = np.zeros(len(terms))
    for _ in range(_MAX_NEWTON_STEPS):
        candidate = coefficients + step
        hessian = _compute_gamma_hessian(terms, positive_df, candidate) / n_rows
        penalised = np.append(0, candidate[1:])
        # The intercept row of the Hessian holds the means of loss / p times each term.
        objective = (
            hessian[0, 0]
            + gram[0, :-1] @ candidate / n_rows
            + penalty * penalised @ penalised
        )
        if not objective <= best_objective + 1e-12:
            step /= 2
            continue
        coefficients = candidate
        best_objective = objective
        neg_gradient = hessian[0] - gram[0, :-1] / n_rows - 2 * penalty * penalised
        step = _solve_penalised(hessian, neg_gradient, active_idx, 2 * penalty)
        if abs(step).max() < _CONVERGENCE_TOLERANCE:
            return LinearModel(space, coefficients + step, log_link=True)
    raise ArithmeticError(
        f"the gamma regression did not converge in {_MAX_NEWTON_STEPS} steps"
    )


def _compute_gamma_hessian(
    terms: DesignTerms, examples: DataFrame, coefficients: np.ndarray
) -> np.ndarray:
    """Compute the Gram matrix of the terms, weighting each row by ``loss / prediction``."""

    def build_weighted_design(rows: np.ndarray) -> np.ndarray:
        design = terms.expand(rows)[:, :-1]
        return design * np.exp((rows[:, -1] - design @ coefficients) / 2)[:, None]

    return cross_products(
        examples,
        array_append(feature_array(examples), log("label")),
        len(terms),
        build_weighted_design,
    )[0]
