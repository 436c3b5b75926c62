"""Random forests and gradient-boosted trees, fitted by Spark ML."""

import logging
import math
from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, replace
from itertools import product
from typing import ClassVar

import numpy as np
from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_append,
    array_prepend,
    array_repeat,
    col,
    explode,
    lit,
)

from tabfit import claims
from tabfit.functions import metrics
from tabfit.functions.draws import DEFAULT_SEED
from tabfit.models.examples import Model
from tabfit.models.export import Ensemble, export_trees, get_truncated_leaf_values
from tabfit.models.features import FeatureSpace
from tabfit.models.stored import StoredModel
from tabfit.operators.array_sums import collect_sums
from tabfit.sources import files

log = logging.getLogger(__name__)

STEP_SIZE = 0.1
# From this depth on, caching each row's node id is faster than traversing from the root at every level.
_DEEP_TREE_THRESHOLD = 6
# Spark ML splits as many nodes per pass as it can hold statistics for in this memory, at four doubles per bin.
_STATISTICS_MB = 256
_BYTES_PER_BIN = 32
# The range that Spark ML accepts for each hyperparameter.
_PARAM_RANGES = {
    "num_trees": range(1, 2**31),
    "max_iter": range(1, 2**31),
    "max_depth": range(31),
    "max_bins": range(2, 2**31),
}


@dataclass(frozen=True)
class TreeModel(Model):
    """A fitted ensemble with its category indexes and feature order.

    ``ensemble`` is ``None`` if there were no training rows.
    """

    space: FeatureSpace
    ensemble: Ensemble | None

    @property
    def is_fitted(self) -> bool:
        return self.ensemble is not None

    def transform(
        self, examples: DataFrame, output_col: str = "prediction"
    ) -> DataFrame:
        if self.ensemble is None:
            return examples.withColumn(output_col, lit(None).cast("double"))
        return self.ensemble.transform(
            examples, {self.ensemble.predictionCol: output_col}
        )

    def importances(self) -> dict[str, float]:
        if self.ensemble is None:
            return dict.fromkeys(self.space.columns, 0.0)
        return dict(
            zip(
                self.space.columns,
                self.ensemble.featureImportances.toArray().tolist(),
                strict=True,
            )
        )

    def export(self, spark: SparkSession, name: str) -> StoredModel:
        """Export the trees using the original column names and category codes."""
        return StoredModel(
            name,
            (
                []
                if self.ensemble is None
                else export_trees(spark, self.ensemble, self.space)
            ),
        )

    def to_pipeline(self, spark: SparkSession) -> PipelineModel:
        """Build a standard pipeline (indexer, assembler, ensemble) that scores claims from any Spark language API."""
        return PipelineModel([*self.space.stages(spark), *self._fitted_stages()])

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a new folder. The feature file is written last, so a partial save cannot be loaded."""
        files.require_absent(spark, folder)
        PipelineModel(self._fitted_stages()).save(f"{folder}/ensemble")
        files.write_text(spark, f"{folder}/features.json", self.space.to_json())

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "TreeModel":
        if not files.exists(spark, f"{folder}/features.json"):
            raise FileNotFoundError(f"{folder} holds no saved model")
        space = FeatureSpace.from_json(
            files.read_text(spark, f"{folder}/features.json")
        )
        return cls(
            space, next(iter(PipelineModel.load(f"{folder}/ensemble").stages), None)
        )

    def _fitted_stages(self) -> list[Ensemble]:
        return [] if self.ensemble is None else [self.ensemble]


class Learner(ABC):
    """The hyperparameters of a tree ensemble: one candidate in a grid search.

    A fitted ensemble may contain the exact models of smaller candidates, so it can be reused to evaluate them.
    """

    def __post_init__(self):
        for name, value in asdict(self).items():
            allowed = _PARAM_RANGES[name]
            if not isinstance(value, int) or value not in allowed:
                raise ValueError(
                    f"{name} must be a whole number from {allowed[0]} to {allowed[-1]}, not {value}"
                )

    @classmethod
    def grid(cls, **param_grid: Iterable[int]) -> list["Learner"]:
        """Return every combination of the given hyperparameter values, in ascending order."""
        candidates = {
            cls(**dict(zip(param_grid, values, strict=True)))
            for values in product(*param_grid.values())
        }
        if not candidates:
            raise ValueError("every setting needs at least one value")
        return sorted(candidates)

    def reported_settings(self) -> list[str]:
        """Return the names of the hyperparameters to include in reports."""
        return list(asdict(self))

    def with_bins_for(self, space: FeatureSpace) -> "Learner":
        """Return a copy with ``max_bins`` raised, if needed, to the highest categorical feature cardinality."""
        return replace(self, max_bins=max(self.max_bins, space.most_indexes()))

    @abstractmethod
    def contains(self, other: "Learner", space: FeatureSpace) -> bool:
        """Return whether this learner's model contains the exact model ``other`` would fit with the same seed."""

    @abstractmethod
    def estimator(self) -> Estimator:
        """Build the Spark ML estimator with these hyperparameters."""

    @abstractmethod
    def nested_rmse(
        self,
        model: TreeModel,
        validation_df: DataFrame,
        candidates: Sequence["Learner"],
    ) -> list[float]:
        """Compute the RMSE of each candidate's sub-ensemble of ``model``, which was fitted by this learner."""

    def fit(
        self,
        space: FeatureSpace,
        examples: DataFrame,
        seed: int = DEFAULT_SEED,
        n_rows: int | None = None,
    ) -> TreeModel:
        """Fit on all the examples. Pass the row count as ``n_rows`` to avoid an extra Spark action."""
        if n_rows is None:
            n_rows = len(examples.select("id").take(space.most_indexes()))
        if not n_rows:
            log.warning(
                "No usable labelled claims are left to fit %s on; it will predict null.",
                self,
            )
            return TreeModel(space, None)
        return TreeModel(
            space, fit_trees(self.estimator().setSeed(seed), space, examples, n_rows)
        )


def fit_trees(
    estimator: Estimator, space: FeatureSpace, examples: DataFrame, n_rows: int
) -> Transformer:
    """Fit a tree estimator on ``n_rows`` examples, treating categories as unordered even on small datasets.

    Spark ML rejects a feature with more categories than there are rows, so the data is padded with zero-weight copies.
    """
    n_copies = math.ceil(space.most_indexes() / n_rows) - 1
    if not n_copies:
        return estimator.fit(examples)
    padded = examples.withColumn(
        "weight", explode(array_prepend(array_repeat(lit(0.0), n_copies), 1.0))
    )
    model = estimator.fit(
        padded,
        {estimator.weightCol: "weight", estimator.minWeightFractionPerNode: 1e-9},
    )
    model.clear(model.weightCol)
    return model


@dataclass(frozen=True, order=True)
class Forest(Learner):
    """A random forest. Trees grow level by level, so truncating them reproduces a fit with a smaller depth."""

    num_trees: int = 3
    max_depth: int = 4
    max_bins: int = claims.MAX_BINS

    def contains(self, other: "Forest", space: FeatureSpace) -> bool:
        is_truncation = (
            other.max_depth < self.max_depth
            and replace(other, max_depth=self.max_depth) == self
        )
        return other == self or (is_truncation and other.grows_by_levels(space))

    def features_per_node(self, space: FeatureSpace) -> int:
        """Return the number of features randomly sampled as split candidates at each node."""
        return (
            len(space.columns)
            if self.num_trees == 1
            else math.ceil(len(space.columns) / 3)
        )

    def grows_by_levels(self, space: FeatureSpace) -> bool:
        """Return whether the split statistics of each tree level fit in the memory budget.

        A level that does not fit is interleaved with deeper ones, which changes the random feature sampling.
        """
        last_level_nodes = self.num_trees * 2**self.max_depth // 2
        return (
            last_level_nodes
            * self.features_per_node(space)
            * self.max_bins
            * _BYTES_PER_BIN
            <= _STATISTICS_MB * 2**20
        )

    def estimator(self) -> Estimator:
        return RandomForestRegressor(
            numTrees=self.num_trees,
            maxDepth=self.max_depth,
            maxBins=self.max_bins,
            maxMemoryInMB=_STATISTICS_MB,
            cacheNodeIds=self.max_depth >= _DEEP_TREE_THRESHOLD,
        )

    def nested_rmse(
        self, model: TreeModel, validation_df: DataFrame, candidates: Sequence["Forest"]
    ) -> list[float]:
        if list(candidates) == [self]:
            return [model.transform(validation_df).agg(metrics.rmse()).first()[0]]
        depths = [candidate.max_depth for candidate in candidates]
        leaf_values = get_truncated_leaf_values(
            validation_df.sparkSession, model.ensemble, depths
        )

        def sum_squared_errors(rows: np.ndarray) -> np.ndarray:
            leaves = rows[:, :-1].astype(int)
            labels = rows[:, -1]
            errors = [
                leaf_values[depth][np.arange(leaves.shape[1]), leaves].mean(axis=1)
                - labels
                for depth in depths
            ]
            return np.array([len(rows), *(error @ error for error in errors)])

        with_leaves = model.ensemble.transform(
            validation_df, {model.ensemble.leafCol: "leaves"}
        )
        sums = collect_sums(
            with_leaves,
            array_append(vector_to_array("leaves"), col("label")),
            sum_squared_errors,
        )[0]
        return np.sqrt(sums[1:] / sums[0]).tolist()


@dataclass(frozen=True, order=True)
class Boosting(Learner):
    """Gradient-boosted trees for squared error. The first n trees are identical to a fit with n iterations."""

    max_iter: int = 30
    max_depth: int = 3
    max_bins: int = claims.MAX_BINS

    loss: ClassVar[str] = "squared"

    def reported_settings(self) -> list[str]:
        return (
            ["max_iter", "max_depth"]
            if self.max_bins == claims.MAX_BINS
            else super().reported_settings()
        )

    def contains(self, other: "Boosting", space: FeatureSpace) -> bool:
        return (
            other.max_iter <= self.max_iter
            and replace(other, max_iter=self.max_iter) == self
        )

    def estimator(self) -> Estimator:
        return GBTRegressor(
            maxIter=self.max_iter,
            maxDepth=self.max_depth,
            maxBins=self.max_bins,
            stepSize=STEP_SIZE,
            lossType=self.loss,
        )

    def nested_rmse(
        self,
        model: TreeModel,
        validation_df: DataFrame,
        candidates: Sequence["Boosting"],
    ) -> list[float]:
        mse_by_iteration = model.ensemble.evaluateEachIteration(
            validation_df, "squared"
        )
        return [
            mse_by_iteration[candidate.max_iter - 1] ** 0.5 for candidate in candidates
        ]


class AbsoluteErrorBoosting(Boosting):
    """Gradient-boosted trees for absolute error."""

    loss = "absolute"
