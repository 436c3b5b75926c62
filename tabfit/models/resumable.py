"""A grid search that checkpoints each result and runs only the missing fits after a restart."""

import hashlib
import json
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from tabfit.concurrency import run_concurrently
from tabfit.functions.draws import DEFAULT_SEED
from tabfit.models.ensembles import Learner
from tabfit.models.examples import get_fit_parallelism
from tabfit.models.tuning import Folds
from tabfit.sources import files


class StoredResult(NamedTuple):
    point: Learner
    fold: int
    n_rows: int
    rmse: float | None
    attempt: int


class ResumableSearch:
    """Cross-validates ``grid``, writing one small result file per fit to ``checkpoint_dir``.

    Each file name is a hash of the data, folds, hyperparameters and seed. A result is therefore
    reused by exactly those searches that would otherwise recompute it, including larger grids.
    """

    def __init__(
        self,
        folds: Folds,
        grid: Sequence[Learner],
        checkpoint_dir: str,
        seed: int = DEFAULT_SEED,
    ):
        self.spark = folds.examples.sparkSession
        self.folds = folds
        self.folder = checkpoint_dir
        self.seed = seed
        row_hash = xxhash64("id", "label", "features", folds.fold).cast(
            "decimal(20, 0)"
        )
        fingerprint = (
            folds.examples.agg(F.sum(row_hash)).first()[0],
            folds.examples.rdd.getNumPartitions(),
        )
        self._file_names = {
            (learner, fold): hashlib.sha256(
                repr((fingerprint, folds.space, learner, fold, seed)).encode()
            ).hexdigest()
            + ".json"
            for learner in grid
            for fold in range(len(folds.sizes))
        }

    def results(self) -> list[StoredResult]:
        """Load the results checkpointed so far."""
        existing_files = set(files.list_names(self.spark, self.folder))
        return [
            StoredResult(
                learner,
                fold,
                **json.loads(files.read_text(self.spark, f"{self.folder}/{name}")),
            )
            for (learner, fold), name in self._file_names.items()
            if name in existing_files
        ]

    def run(self, max_fits: int | None = None) -> list[StoredResult]:
        """Run up to ``max_fits`` pending fits as one attempt, and return all results so far."""
        stored = self.results()
        attempt = 1 + max((result.attempt for result in stored), default=0)
        completed = {(result.point, result.fold) for result in stored}
        pending = [fit for fit in self._file_names if fit not in completed]
        actions = [
            partial(self._fit_and_store, learner, fold, attempt)
            for learner, fold in pending[:max_fits]
        ]
        run_concurrently(self.spark, actions, get_fit_parallelism(self.folds.examples))
        return self.results()

    def _fit_and_store(self, learner: Learner, fold: int, attempt: int) -> None:
        [rmse] = self.folds.measure(fold, [learner], self.seed)
        result = {"n_rows": self.folds.sizes[fold], "rmse": rmse, "attempt": attempt}
        files.write_text(
            self.spark,
            f"{self.folder}/{self._file_names[learner, fold]}",
            json.dumps(result),
        )
