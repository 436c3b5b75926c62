"""Read and write claims and predictions as CSV files with a header."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tabfit import claims
from tabfit.functions.csv_fields import count_fields
from tabfit.sources import files
from tabfit.sources.scratch import written

# Escape quotes by doubling them and preserve whitespace, so category codes round-trip exactly.
CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
MANY_FILES_SETTING = "spark.tabfit.manyFiles"

_RAW_LINE = "_raw_line"


class ParsedClaims(NamedTuple):
    """Parsed claims, plus the raw ``line_text`` of lines whose wrong field count would misalign values."""

    rows: DataFrame
    malformed: DataFrame


def read_claims(
    spark: SparkSession, path: str, infer_schema: bool = False
) -> ParsedClaims:
    """Parse a CSV file or folder once and stage it as shared Parquet, taking column names from the header.

    Types are derived from column names, and unparseable numbers become null. ``infer_schema``
    instead makes an extra pass over the data to infer the types of non-categorical columns. If headers
    differ between files, the read fails rather than misaligning columns.
    """

    def create_reader():
        return spark.read.options(header=True, enforceSchema=False, **CSV_OPTIONS)

    csv_schema = create_reader().csv(path, inferSchema=infer_schema).schema
    schema = claims.build_schema(csv_schema.names)
    if infer_schema:
        schema = StructType(
            [
                (schema if claims.is_category(name) else csv_schema)[name]
                for name in csv_schema.names
            ]
        )
    # The parser keeps raw text only for corrupt records, so only those need their field count checked.
    # The check is deferred to read time, since a step between parser and writer would copy every row.
    is_malformed = col(_RAW_LINE).isNotNull() & (
        count_fields(col(_RAW_LINE)) != len(csv_schema)
    )
    parsed = written(
        create_reader().csv(
            path,
            schema=schema.add(_RAW_LINE, "string"),
            columnNameOfCorruptRecord=_RAW_LINE,
        )
    )
    malformed = parsed.filter(is_malformed).select(col(_RAW_LINE).alias("line_text"))
    return ParsedClaims(parsed.filter(~is_malformed).drop(_RAW_LINE), malformed)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame to a new folder as CSV files with headers."""
    files.require_absent(df.sparkSession, path)
    df.write.options(header=True, **CSV_OPTIONS).csv(path)


def write_predictions(
    scored: DataFrame, path: str | None, single_file: bool = True
) -> DataFrame:
    """Write ``id`` and ``prediction`` as CSV with the header ``id,loss`` and return the rows read back.

    Without a path, the predictions are returned without being written. A single file is written by one task,
    but the preceding shuffle keeps scoring and number formatting distributed. Disable ``single_file`` if
    the consumer accepts multiple part files; ``spark.tabfit.manyFiles`` disables it for the whole session.
    """
    if not path:
        return scored.select("id", "prediction")
    formatted = scored.select(
        col("id").cast("string"), col("prediction").cast("string").alias("loss")
    )
    many_files = (
        not single_file
        or scored.sparkSession.conf.get(MANY_FILES_SETTING, "false").lower() == "true"
    )
    write_csv(formatted if many_files else formatted.repartition(1), path)
    return read_predictions(scored.sparkSession, path)


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read an ``id,loss`` file as ``id`` and ``prediction``."""
    df = spark.read.csv(
        path, schema="id bigint, loss double", header=True, mode="FAILFAST"
    )
    return df.withColumnRenamed("loss", "prediction")
