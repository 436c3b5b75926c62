"""Encode claims as training examples with ``id``, ``label`` and ``features`` columns.

Encoding runs once and is reused across all folds and hyperparameter combinations.
"""

import math
from abc import ABC, abstractmethod
from functools import partial

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tabfit.functions.values import all_finite, is_complete
from tabfit.models.features import FeatureSpace
from tabfit.operators.frames import filter_without_pushdown
from tabfit.operators.layout import repartition_by_id
from tabfit.sources.scratch import checkpointed

# Session config key for the number of partitions per tree fit; the default is derived from the row count.
FIT_PARTITIONS_SETTING = "spark.tabfit.fitPartitions"
ROWS_PER_PARTITION = 20_000
# Each tree level triggers an all-to-all shuffle, so beyond this count, increase partition size before adding more.
MANY_PARTITIONS = 4_000
MAX_ROWS_PER_PARTITION = 500_000
MAX_CONCURRENT_FITS = 16


class Model(ABC):
    """Base class for models over a feature space. A model fitted on an empty dataset predicts null."""

    space: FeatureSpace

    @property
    def is_fitted(self) -> bool:
        """Whether the model was fitted on at least one row."""
        return True

    @abstractmethod
    def transform(
        self, examples: DataFrame, output_col: str = "prediction"
    ) -> DataFrame:
        """Add the prediction for each encoded row."""

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the total variance reduction, if the model supports it."""
        return {}


def pack_examples(
    space: FeatureSpace, df: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    """Select ``id``, ``label`` (if there is a loss column) and the feature values, packed for shuffling.

    A task holds all of its shuffle data in memory, and claims as doubles take about 20 times their Parquet size.
    """
    return _with_id_and_label(
        df,
        *(value.alias(name) for name, value in space.packed_values().items()),
        *extra_cols,
    )


def _with_id_and_label(df: DataFrame, *columns: Column | str) -> DataFrame:
    label = [col("loss").cast("double").alias("label")] if "loss" in df.columns else []
    return df.select(col("id").cast("long"), *label, *columns)


def encode(space: FeatureSpace, df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Encode batch or streaming rows as ``id``, an optional ``label``, a ``values`` array and a ``features`` vector.

    ``usable`` flags the rows that are valid for training or, if unlabelled, for scoring.
    """
    return _vectorise(
        space, _with_id_and_label(df, space.values().alias("values"), *extra_cols)
    )


def encode_valid_rows(
    space: FeatureSpace, df: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    """Apply :func:`encode` and keep only the usable rows."""
    return filter_without_pushdown(encode(space, df, *extra_cols), col("usable"))


def feature_array(examples: DataFrame) -> Column:
    """Return the features as an array column, converting them for staged examples, which store only the vector."""
    return (
        col("values")
        if "values" in examples.columns
        else vector_to_array(col("features"))
    )


def stage_examples(space: FeatureSpace, labelled: DataFrame) -> DataFrame:
    """Encode all rows, repartition them for training, and checkpoint them to survive executor loss."""
    return stage_packed(space, pack_examples(space, labelled))


def stage_packed(space: FeatureSpace, packed: DataFrame) -> DataFrame:
    """Like :func:`stage_examples`, but for rows already packed by :func:`pack_examples`."""
    repartitioned = repartition_by_id(
        packed, partial(partitions_for, packed.sparkSession)
    )
    unpacked = repartitioned.withColumn("values", space.unpacked_values()).drop(
        *space.packed_values()
    )
    dense = _vectorise(space, unpacked).withColumnRenamed("features", "dense")
    # Most category indexes are 0, so the assembler emits sparse vectors, which learners read much faster.
    sparse = VectorAssembler(
        inputCols=["dense"], outputCol="features", handleInvalid="keep"
    ).transform(dense)
    return checkpointed(
        sparse.drop("values", "dense").withMetadata("features", space.vector_metadata())
    )


def _vectorise(space: FeatureSpace, df: DataFrame) -> DataFrame:
    is_usable = is_complete(
        [column for column in ("id", "label") if column in df.columns]
    ) & all_finite("values")
    features = array_to_vector(col("values")).alias(
        "features", metadata=space.vector_metadata()
    )
    return df.select("*", is_usable.alias("usable"), features)


def prepare(labelled: DataFrame) -> tuple[FeatureSpace, DataFrame]:
    """Fit the default feature space on a labelled table and return it with the complete rows staged as examples."""
    space = FeatureSpace.learn([labelled])
    return space, stage_examples(space, labelled).filter("usable")


def partitions_for(spark: SparkSession, n_rows: int, fits: int = 1) -> int:
    """Return the partition count for each of ``fits`` concurrent fits on ``n_rows`` rows.

    Unless set in the session config, the count scales with the number of rows and is lower when fits
    run concurrently. It is independent of cluster size, so the model is reproducible across clusters.
    """
    configured = spark.conf.get(FIT_PARTITIONS_SETTING, None)
    if configured is not None:
        if not configured.isdecimal() or int(configured) < 1:
            raise ValueError(
                f"{FIT_PARTITIONS_SETTING} must be a positive whole number, not {configured}"
            )
        return int(configured)
    target_partitions = math.ceil(n_rows / (ROWS_PER_PARTITION * math.sqrt(fits)))
    return max(
        1,
        min(target_partitions, MANY_PARTITIONS),
        math.ceil(n_rows / MAX_ROWS_PER_PARTITION),
    )


def get_fit_parallelism(examples: DataFrame) -> int:
    """Return the number of concurrent fits: just enough to saturate the cluster, since each caches its own data."""
    cores = examples.sparkSession.sparkContext.defaultParallelism
    return min(
        MAX_CONCURRENT_FITS,
        math.ceil(2 * cores / max(1, examples.rdd.getNumPartitions())),
    )
