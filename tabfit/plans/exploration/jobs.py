"""Jobs that profile claim attributes and their relationship to the loss."""

from pyspark.sql import DataFrame, SparkSession

from tabfit import claims
from tabfit.operators import associations, effects, profiling
from tabfit.operators.frames import union_with_origin
from tabfit.sources.tables import read_table, read_tables


def _read_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "claims_train")


def _read_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "claims_train", "claims_test")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of both claim tables: missing values, distinct count, range and most frequent code."""
    train, test = _read_inputs(spark, data_dir)
    return union_with_origin(
        train=profiling.profile_columns(train), test=profiling.profile_columns(test)
    )


def approx_cardinality_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each attribute's approximate cardinality and flag those that exceed the bin limit."""
    return profiling.estimate_cardinalities(_read_inputs(spark, data_dir))


def approx_numeric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the edges of 32 approximate quantile bins for each numeric column and the loss."""
    labelled = _read_labelled(spark, data_dir)
    return profiling.quantile_edges(
        labelled, [*claims.get_numeric_columns(labelled.columns), "loss"]
    )


def train_test_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each attribute's distribution shift between the training and test claims."""
    return profiling.distribution_shift(*_read_inputs(spark, data_dir))


def loss_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, spread and range of the loss for each code of every categorical column."""
    return effects.loss_by_code(_read_labelled(spark, data_dir))


def approx_loss_quantiles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of the loss for each code of the high-cardinality columns."""
    return effects.loss_quantiles_by_code(
        _read_labelled(spark, data_dir), claims.HIGH_CARDINALITY_COLUMNS
    )


def loss_by_numeric_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric column's histogram and mean loss per bin to show the shape of its effect."""
    return effects.loss_by_bin(_read_labelled(spark, data_dir))


def category_effect_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of loss variance explained by each categorical column."""
    return effects.compute_effect_sizes(_read_labelled(spark, data_dir))


def best_split_per_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best decision stump split and its gain for each attribute."""
    return effects.find_best_splits(_read_labelled(spark, data_dir))


def numeric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson and Spearman correlations among the numeric columns and the loss."""
    labelled = _read_labelled(spark, data_dir)
    return associations.compute_correlations(
        labelled, [*claims.get_numeric_columns(labelled.columns), "loss"]
    )


def category_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Cramer's V for each pair of categorical features to identify redundant ones."""
    labelled = _read_labelled(spark, data_dir)
    return associations.cramers_v(
        labelled, claims.get_categorical_columns(claims.features(labelled.columns))
    )
