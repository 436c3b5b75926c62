"""Validate input schemas and quarantine rows that would make a model fail."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, size
from pyspark.sql.types import NumericType, StringType

from tabfit import claims
from tabfit.concurrency import run_concurrently
from tabfit.functions.values import is_complete, find_invalid_columns
from tabfit.operators.frames import union_with_origin
from tabfit.sources import files


def require_columns(
    df: DataFrame, required_cols: Sequence[str], input_name: str
) -> None:
    """Raise ``ValueError`` if a required column is missing or has the wrong data type."""
    types = {field.name: field.dataType for field in df.schema}
    missing = [column for column in required_cols if column not in types]
    if missing:
        raise ValueError(f"{input_name} lacks the columns {', '.join(missing)}")
    for column in required_cols:
        expected_type, type_label = (
            (StringType, "text")
            if claims.is_category(column)
            else (NumericType, "numbers")
        )
        if not isinstance(types[column], expected_type):
            raise ValueError(
                f"column {column} of {input_name} must hold {type_label}, not {types[column].simpleString()}"
            )


def split_valid_invalid(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the rows that are valid model input, and the invalid rows with their ``bad_columns``."""
    required_cols = {*claims.features(df.columns), "loss"}
    cols_to_check = [column for column in df.columns if column in required_cols]
    is_valid = is_complete(cols_to_check)
    return df.filter(is_valid), df.filter(~is_valid).withColumn(
        "bad_columns", find_invalid_columns(cols_to_check)
    )


def quarantine_invalid_rows(
    inputs: Mapping[str, DataFrame], output_dir: str
) -> DataFrame:
    """Write each input's rows to ``usable/<origin>`` or ``quarantine/<origin>`` under ``output_dir``.

    Returns one row per quarantined claim, with its row count and invalid columns.
    """
    spark = next(iter(inputs.values())).sparkSession
    dfs_by_path = {}
    for origin, df in inputs.items():
        (
            dfs_by_path[f"{output_dir}/usable/{origin}"],
            dfs_by_path[f"{output_dir}/quarantine/{origin}"],
        ) = split_valid_invalid(df)
    for path in dfs_by_path:
        files.require_absent(spark, path)
    run_concurrently(
        spark,
        [
            partial(output_df.write.parquet, path)
            for path, output_df in dfs_by_path.items()
        ],
    )

    reader = spark.read.schema("id bigint, bad_columns array<string>")
    quarantined = {
        origin: reader.parquet(f"{output_dir}/quarantine/{origin}") for origin in inputs
    }
    invalid_claims = (
        union_with_origin(**quarantined)
        .groupBy("origin", "id", "bad_columns")
        .agg(count("*").alias("n_copies"))
    )
    return invalid_claims.select(
        "origin", "id", "n_copies", size("bad_columns").alias("n_bad"), "bad_columns"
    )
