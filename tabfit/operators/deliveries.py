"""Validate delivered CSV files, parsing valid lines into typed claims and quarantining invalid ones.

The operators take ``lines_df`` with columns ``file_name``, ``line_text`` and ``is_header``. Each line
is validated within its own partition, so files can be of any size.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    exists,
    expr,
    from_csv,
    lit,
    posexplode,
    sha2,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from tabfit import claims
from tabfit.functions import csv_fields, sql_text
from tabfit.operators.lookup import join_lookup
from tabfit.sources.csv_files import CSV_OPTIONS
from tabfit.sources.scratch import checkpointed

LABELLED_PREFIX = "train/"
# In order of precedence: each non-header line gets the first matching status.
LINE_STATUSES = ("empty", "wrong_width", "bad_id", "bad_number", "valid")


class ParsedLines(NamedTuple):
    labelled: DataFrame
    unlabelled: DataFrame
    quarantine: DataFrame


def _is_labelled() -> Column:
    return col("file_name").startswith(LABELLED_PREFIX)


def expected_header() -> Column:
    labelled, unlabelled = (
        ",".join(schema.names)
        for schema in (claims.LABELLED_SCHEMA, claims.UNLABELLED_SCHEMA)
    )
    return when(_is_labelled(), labelled).otherwise(unlabelled)


def line_status() -> Column:
    """Classify ``line_text`` as one of ``LINE_STATUSES``, using the schema implied by ``file_name``."""
    expected_width = when(_is_labelled(), len(claims.LABELLED_SCHEMA)).otherwise(
        len(claims.UNLABELLED_SCHEMA)
    )

    def validate_fields(fields: Column) -> Column:
        numbers = F.slice(
            fields, len(claims.CATEGORICAL_COLUMNS) + 2, len(claims.NUMERIC_COLUMNS) + 1
        )
        return (
            when(col("line_text") == "", "empty")
            .when(size(fields) != expected_width, "wrong_width")
            .when(~fields[0].rlike(csv_fields.ID_PATTERN), "bad_id")
            .when(
                exists(
                    numbers,
                    lambda field: (field != "") & ~csv_fields.is_finite_decimal(field),
                ),
                "bad_number",
            )
            .otherwise("valid")
        )

    # Bind the fields in a lambda so the line is split only once, wherever the optimiser moves this expression.
    return transform(array(csv_fields.split_fields(col("line_text"))), validate_fields)[
        0
    ]


def audit_files(lines_df: DataFrame) -> DataFrame:
    """Validate each file's header and, if it is valid, count the file's lines by status."""
    validated_df = lines_df.select(
        "file_name",
        (col("is_header") & (col("line_text") == expected_header())).alias("header_ok"),
        when(~col("is_header"), line_status()).alias("verdict"),
    )
    header_ok = bool_or("header_ok")
    return validated_df.groupBy("file_name").agg(
        header_ok.alias("header_ok"),
        count("verdict").alias("n_lines"),
        *(
            when(header_ok, count_if(col("verdict") == status)).alias(f"n_{status}")
            for status in LINE_STATUSES
        ),
    )


def infer_types(lines_df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each header column in each file.

    Repeated headers and lines whose field count differs from the header's are ignored.
    """
    fields = csv_fields.split_fields(col("line_text"))
    digest = sha2("line_text", 256)
    headers_df = checkpointed(
        lines_df.filter("is_header").select("file_name", "line_text")
    )
    header_info = struct(size(fields).alias("width"), digest.alias("digest"))
    lookup_df = headers_df.select(lit("file_name"), "file_name", header_info).toDF(
        "column_name", "code", "entry"
    )
    split_df = join_lookup(
        lines_df, lookup_df, {"file_name": "header"}, entry_bytes=96
    ).withColumn("fields", fields)

    data_fields = when(
        (size("fields") == col("header.width")) & (digest != col("header.digest")),
        col("fields"),
    )
    cells = split_df.select(
        "file_name", posexplode(data_fields).alias("before", "field")
    )
    typed_df = cells.select(
        "file_name", "before", csv_fields.infer_type_index(col("field")).alias("rung")
    )
    stats_df = typed_df.groupBy("file_name", "before").agg(
        count("rung").alias("n_values"), F.max("rung").alias("rung")
    )

    columns_df = headers_df.select(
        "file_name", posexplode(fields).alias("before", "column_name")
    )
    return columns_df.join(stats_df, ["file_name", "before"], "left").select(
        "file_name",
        (col("before") + 1).alias("column_no"),
        "column_name",
        coalesce("n_values", lit(0)).alias("n_values"),
        expr(
            f"coalesce(get({sql_text.texts(csv_fields.TYPE_PROMOTION_ORDER)}, rung), 'string')"
        ).alias("inferred_type"),
    )


def parse_and_quarantine_lines(lines_df: DataFrame) -> ParsedLines:
    """Parse valid lines with their declared schema, and quarantine invalid non-empty lines with a ``reason``.

    ``lines_df`` must also have ``header_ok`` and a ``verdict`` column from :func:`line_status`. An
    invalid header quarantines the entire file.
    """
    header_ok = col("header_ok")
    is_header = col("is_header")
    status = col("verdict")

    def parse(condition: Column, schema: StructType) -> DataFrame:
        valid_df = lines_df.filter(
            condition & header_ok & ~is_header & (status == "valid")
        )
        parsed_df = valid_df.select(
            "file_name",
            from_csv("line_text", schema.toDDL(), CSV_OPTIONS).alias("claim"),
        )
        return parsed_df.select("file_name", "claim.*")

    reason = (
        when(~header_ok & (is_header | (col("line_text") != "")), "wrong_header")
        .when(is_header, "valid")
        .otherwise(status)
    )
    validated_df = lines_df.select("file_name", reason.alias("reason"), "line_text")
    return ParsedLines(
        labelled=parse(_is_labelled(), claims.LABELLED_SCHEMA),
        unlabelled=parse(~_is_labelled(), claims.UNLABELLED_SCHEMA),
        quarantine=validated_df.filter(~col("reason").isin("valid", "empty")),
    )


def compute_control_totals(ingested_df: DataFrame) -> DataFrame:
    """Compute per-file control totals of ingested claims for reconciliation with the sender's totals."""
    return ingested_df.groupBy("file_name").agg(
        count("*").alias("n_rows"),
        count_distinct("id").alias("n_ids"),
        count("loss").alias("n_labelled"),
        F.sum("loss").alias("total_loss"),
    )
