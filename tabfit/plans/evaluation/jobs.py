"""Jobs that evaluate ``loss_estimates``, the predictions submitted by external sources."""

from pyspark.sql import DataFrame, SparkSession

from tabfit.claims import HIGH_CARDINALITY_COLUMNS
from tabfit.operators import estimates, submissions
from tabfit.sources.scratch import create_scratch_folder
from tabfit.sources.tables import read_tables


def _read_inputs(spark: SparkSession, data_dir: str, *more: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "loss_estimates", "claims_train", *more)


def _read_estimate_pairs(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return estimates.join_actual_losses(*_read_inputs(spark, data_dir), *columns)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five metrics per source, plus R-squared and explained variance with loss and estimate swapped."""
    return estimates.compute_source_metrics(_read_estimate_pairs(spark, data_dir))


def metrics_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each source's error per high-cardinality category code to detect segment-level bias."""
    return estimates.compute_segment_metrics(
        _read_estimate_pairs(spark, data_dir, *HIGH_CARDINALITY_COLUMNS),
        HIGH_CARDINALITY_COLUMNS,
    )


def mae_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sources by MAE on the claims they all estimated, and report the uncertainty of each difference."""
    return estimates.build_leaderboard(
        estimates.get_common_claims(*_read_inputs(spark, data_dir))
    )


def mae_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each source's mean absolute error."""
    return estimates.bootstrap_mae_interval(_read_estimate_pairs(spark, data_dir))


def calibration_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare estimated and actual losses in each decile of a source's estimates."""
    return estimates.compute_calibration(_read_estimate_pairs(spark, data_dir))


def ranking_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each source's normalised Gini, which measures ranking quality for triage regardless of bias."""
    return estimates.normalised_gini(_read_estimate_pairs(spark, data_dir))


def largest_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 estimates with the largest errors for each source."""
    return estimates.get_largest_errors(*_read_inputs(spark, data_dir))


def blend_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit least-squares weights for a linear blend of the sources."""
    return estimates.fit_least_squares_blend(
        estimates.get_common_claims(*_read_inputs(spark, data_dir))
    )


def submission_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each source's submission for missing, duplicate, unknown or invalid entries."""
    return submissions.check_submissions(*_read_inputs(spark, data_dir, "claims_test"))


def submission_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each unlabelled claim's mean estimate across sources to one ``id,loss`` file and return its rows."""
    path = f"{output or create_scratch_folder(spark, 'submission')}/predictions"
    return submissions.export_average(
        *_read_inputs(spark, data_dir, "claims_test"), path
    )
