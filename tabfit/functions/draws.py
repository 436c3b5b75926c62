"""Deterministic sampling, splitting and fold assignment based only on the claim id and a seed.

Random values are hash-based, so they need no shuffle, are identical for duplicates of a claim, and
are stable across task retries, repartitioning and the addition of other claims.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, pmod, shiftrightunsigned, when, xxhash64

DEFAULT_SEED = 42
SPLITS = ("training", "validation")
TRAINING_FRACTION = 0.7


def uniform(salt: str, seed: int = DEFAULT_SEED) -> Column:
    """Hash the id to a uniform value in [0, 1). Different salts give independent values."""
    id_hash = xxhash64(lit(seed).cast("long"), lit(salt), col("id").cast("long"))
    return shiftrightunsigned(id_hash, 11) / float(2**53)


def check_fraction(fraction: float, description: str = "a sample fraction") -> None:
    if not 0 <= fraction <= 1:
        raise ValueError(f"{description} must lie between 0 and 1, not {fraction}")


def check_folds(num_folds: int) -> None:
    if not isinstance(num_folds, int) or num_folds < 2:
        raise ValueError(
            f"num_folds must be a whole number of at least 2, not {num_folds}"
        )


def in_sample(fraction: float, seed: int = DEFAULT_SEED) -> Column:
    """Return true with probability ``fraction``. For a given seed, smaller samples are subsets of larger ones."""
    check_fraction(fraction)
    return uniform("sample", seed) < fraction


def in_training(seed: int = DEFAULT_SEED) -> Column:
    return uniform("split", seed) < TRAINING_FRACTION


def assign_split(seed: int = DEFAULT_SEED) -> Column:
    """Assign about 70% of claims to ``training`` and the rest to ``validation``."""
    return when(in_training(seed), "training").otherwise("validation")


def assign_random_fold(num_folds: int, seed: int = DEFAULT_SEED) -> Column:
    check_folds(num_folds)
    return (uniform("fold", seed) * num_folds).cast("int")


def assign_modulo_fold(num_folds: int) -> Column:
    """Assign folds by ``pmod(id, num_folds)``, which is easy to reproduce in other tools."""
    check_folds(num_folds)
    return pmod(col("id"), lit(num_folds)).cast("int")
