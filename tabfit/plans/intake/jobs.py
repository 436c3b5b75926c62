"""Jobs that validate delivered claims and prepare them for training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tabfit import claims
from tabfit.functions.values import pack_features
from tabfit.operators.deliveries import audit_files, infer_types
from tabfit.operators.sampling import assign_splits, sample_inputs
from tabfit.operators.settlements import merge_into_training_table, settled_claims
from tabfit.operators.validation import quarantine_invalid_rows, require_columns
from tabfit.sources.scratch import create_scratch_folder
from tabfit.sources.tables import read_table, read_tables


def _read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "claim_csv_lines").withColumn(
        "is_header", col("line_no") == 1
    )


def csv_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivered file's header and count its invalid lines by reason."""
    return audit_files(_read_csv_lines(spark, data_dir))


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each delivered file's column types to detect non-numeric text in numeric columns."""
    return infer_types(_read_csv_lines(spark, data_dir))


def claims_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write valid and invalid claims separately, and report the failing columns of each invalid claim."""
    train, test = read_tables(spark, data_dir, "claims_train", "claims_test")
    require_columns(train, claims.LABELLED_SCHEMA.names, "claims_train")
    require_columns(test, claims.UNLABELLED_SCHEMA.names, "claims_test")
    return quarantine_invalid_rows(
        {"train": train, "test": test},
        output or create_scratch_folder(spark, "validation"),
    )


def training_table_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert newly settled claims into the stored training table, and return it with each claim's outcome."""
    train, feed, settlements = read_tables(
        spark, data_dir, "claims_train", "claim_feed", "claim_settlements"
    )
    path = output or create_scratch_folder(spark, "training-table")
    merged = merge_into_training_table(path, train, settled_claims(feed, settlements))
    return merged.select("id", "outcome", *pack_features(train.columns), "loss")


def sample_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 1% sample of both the labelled and unlabelled claims for quick experiments."""
    train, test = read_tables(spark, data_dir, "claims_train", "claims_test")
    return sample_inputs(train, test, train_fraction=0.01, test_fraction=0.01).select(
        "origin", "id", "loss"
    )


def split_and_fold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the split and cross-validation fold that the training jobs assign to each labelled claim."""
    return assign_splits(read_table(spark, data_dir, "claims_train"))
