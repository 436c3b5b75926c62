"""Skew-tolerant joins to lookup tables of any size, broadcasting only data whose size has been measured."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    struct,
    when,
    xxhash64,
)

from tabfit.functions import sql_text
from tabfit.operators.frames import null_safe_join_condition, union_all
from tabfit.sources.scratch import written

# Session config key and default for the broadcast threshold, in bytes per join.
BROADCAST_BYTES_SETTING = "spark.tabfit.broadcastBytes"
BROADCAST_BYTES = 32 * 2**20

_ENTRY_OVERHEAD_BYTES = 32


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if a narrow DataFrame's measured size is within the threshold, or else a sort-merge join.

    Spark estimates a projection's size from its share of the row width, which is far too low for wide tables.
    """
    row_bytes = octet_length(struct("*").cast("string")) + _ENTRY_OVERHEAD_BYTES
    n_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return df.hint("broadcast" if n_bytes <= _get_broadcast_threshold(df) else "merge")


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    output_cols: Mapping[str, str],
    entry_bytes: int = 8,
) -> DataFrame:
    """Look up the code in each input column of ``output_cols`` and add its entry as the mapped output column.

    ``lookup_df`` is a materialised DataFrame of ``column_name``, ``code`` and an ``entry`` of about
    ``entry_bytes``. The join is null-safe, and unmatched codes produce null.

    A column's entries are broadcast if their measured size is within the threshold. Otherwise, a code
    is broadcast only when its fraction of the rows is at least its fraction of the threshold. These
    codes fit by construction and include every hot key, with or without an entry. Only rows with a
    less frequent code are then shuffled.
    """
    code_type = lookup_df.schema["code"].dataType
    code_bytes = (
        coalesce(octet_length("code"), lit(0))
        if code_type.typeName() == "string"
        else lit(8)
    )
    size_fraction = (
        code_bytes + entry_bytes + _ENTRY_OVERHEAD_BYTES
    ) / _get_broadcast_threshold(df)
    column_sizes = (
        lookup_df.filter(col("column_name").isin(*output_cols))
        .groupBy("column_name")
        .agg(F.sum(size_fraction))
    )
    oversized_cols = sorted(
        column for column, fraction in column_sizes.collect() if fraction > 1
    )

    joined = df
    for column, output_col in output_cols.items():
        if column not in oversized_cols:
            joined = _join_entries(
                joined,
                col(column),
                broadcast(_get_column_entries(lookup_df, column)),
                output_col,
            )
    if not oversized_cols:
        return joined

    cells = df.unpivot([], oversized_cols, "column_name", "code")
    hot_keys = (
        cells.groupBy("column_name", "code")
        .count()
        .filter(col("count") >= df.count() * size_fraction)
    )
    matched = hot_keys.join(
        lookup_df.hint("merge"),
        null_safe_join_condition(hot_keys, lookup_df, ["column_name", "code"]),
        "left",
    )
    # Wrap the entry in a struct to distinguish a hot key with no entry from a key that is not hot.
    hot_keys = written(
        matched.select(
            hot_keys["column_name"], hot_keys["code"], struct("entry").alias("entry")
        )
    )
    struct_cols = {column: f"_common_{column}" for column in oversized_cols}
    for column, struct_col in struct_cols.items():
        joined = _join_entries(
            joined,
            col(column),
            broadcast(_get_column_entries(hot_keys, column)),
            struct_col,
        )

    all_keys_hot = expr(
        " AND ".join(
            f"{sql_text.name(struct_col)} IS NOT NULL"
            for struct_col in struct_cols.values()
        )
    )
    pending = joined.filter(~all_keys_hot)
    output_exprs = {}
    for column, struct_col in struct_cols.items():
        # Rows that only need another column's lookup get a hashed dummy join key, so hot keys do not cause skew.
        is_rare = col(struct_col).isNull()
        join_key = when(is_rare, col(column)).otherwise(
            xxhash64(*oversized_cols).cast(code_type)
        )
        pending = _join_entries(
            pending,
            join_key,
            _get_column_entries(lookup_df, column).hint("merge"),
            f"_rare_{column}",
        )
        output_exprs[output_cols[column]] = when(
            is_rare, col(f"_rare_{column}")
        ).otherwise(col(struct_col)["entry"])
    return (
        union_all([joined.filter(all_keys_hot), pending])
        .withColumns(output_exprs)
        .select(*df.columns, *output_cols.values())
    )


def _get_broadcast_threshold(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(BROADCAST_BYTES)))


def _get_column_entries(lookup_df: DataFrame, column: str) -> DataFrame:
    return lookup_df.filter(col("column_name") == column).select(
        col("code").alias("_code"), "entry"
    )


def _join_entries(
    df: DataFrame, join_key: Column, entries: DataFrame, output_col: str
) -> DataFrame:
    return df.join(
        entries.withColumnRenamed("entry", output_col),
        join_key.eqNullSafe(col("_code")),
        "left",
    ).drop("_code")
