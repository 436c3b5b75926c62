"""Common DataFrame helpers: unions, deduplication, and collecting or creating small DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc_nulls_last,
    explode,
    lit,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_origin(**dfs: DataFrame) -> DataFrame:
    """Union DataFrames, recording each input's keyword name in a leading ``origin`` column."""
    return union_all(
        df.select(lit(origin).alias("origin"), "*") for origin, df in dfs.items()
    )


def null_safe_join_condition(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> list[Column]:
    """Build a null-safe equality condition on ``join_keys``."""
    return [left[column].eqNullSafe(right[column]) for column in join_keys]


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive columns without predicate pushdown, which would compute them twice."""
    return df.withColumn("_kept", explode(when(condition, array(lit(True))))).drop(
        "_kept"
    )


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], count: int
) -> DataFrame:
    """Return the first ``count`` rows of each group, with a 1-based row number in ``place``.

    For counts up to 1,000, each task limits its rows to ``count`` per group before the
    shuffle, so large groups do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("place", row_number).where(col("place") <= count)


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order`` values for each key, treating null as lowest."""
    return top_per_group(
        df, key_cols, [desc_nulls_last(column) for column in order], 1
    ).drop("place")


def deduplicate_by_key(df: DataFrame, *key_cols: str) -> DataFrame:
    """Keep one row per key, assuming rows with equal keys are identical. Faster than aggregating on wide rows."""
    return latest_per_key(df, key_cols, key_cols)


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect all rows, raising ``ValueError`` rather than truncating if there are more than ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"more than {max_rows:,} {description}")
    return rows


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as a report, through Arrow to avoid starting Python tasks."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def reindex_by_column_name(summary: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return each column's row in ``summary``, or nulls if it has none. ``column_name`` must be unique in ``summary``."""
    names_df = create_small_dataframe(
        summary.sparkSession, zip(columns), "column_name string"
    )
    return names_df.join(broadcast(summary), "column_name", "left")
