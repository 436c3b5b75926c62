"""Batch and streaming readers for Parquet tables, each a file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabfit.session import WIDE_TABLE_SETTINGS, set_if_missing

# Cap the micro-batch size to limit how much of a backlog is reprocessed after a failure.
BYTES_PER_BATCH = 64 * 2**30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    set_if_missing(spark, WIDE_TABLE_SETTINGS)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: StructType,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Read the table's existing and newly arriving files as a stream with an explicit schema."""
    set_if_missing(spark, WIDE_TABLE_SETTINGS)
    # The file source requires a directory or a glob. Using a glob also supports single-file tables.
    path_glob = f"{data_dir}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(path_glob)
    )
