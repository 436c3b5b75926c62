"""DataFrame transformations shared by several operators."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bitwise_not,
    coalesce,
    col,
    desc,
    explode,
    lit,
    make_valid_utf8,
    row_number,
    struct,
    transform,
    xxhash64,
)

from tabfit.session import set_if_missing

# Spark limits Arrow batches by row count, which does not bound memory when the rows are documents.
BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 * 2**20)}

Batches = Iterator[pa.RecordBatch]


def sanitise_text(column: str = "text") -> Column:
    """Replace invalid UTF-8 bytes in a text column and convert nulls to empty strings."""
    return coalesce(make_valid_utf8(column), lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often ``body`` references it, even inside array functions."""
    return transform(array(value), lambda bound: body(bound))[0]


def unused_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    return "_" * (1 + max(map(len, df.columns)))


def with_struct_fields(df: DataFrame, fields: Column) -> DataFrame:
    """Add an expensive struct's fields as columns. Exploding it prevents downstream filters from recomputing it."""
    temp_col = unused_column_name(df)
    exploded = df.withColumn(temp_col, explode(array(fields)))
    return exploded.withColumns(
        {name: col(temp_col)[name] for name in exploded.schema[temp_col].dataType.names}
    ).drop(temp_col)


def apply_arrow_udf(
    df: DataFrame,
    func: Callable[..., pa.Array],
    return_type: str,
    *columns: Column | str
) -> Column:
    """Return a column that applies ``func`` as an Arrow UDF, in batches of a few megabytes."""
    set_if_missing(df.sparkSession, BATCH_SETTINGS)

    def apply(*arrays: pa.Array) -> pa.Array:
        return func(*arrays)

    # Mark as non-deterministic, or Spark would inline the UDF into every expression that uses its result.
    return arrow_udf(apply, return_type).asNondeterministic()(*columns)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` over batches of a few megabytes."""
    set_if_missing(df.sparkSession, BATCH_SETTINGS)
    return df.mapInArrow(func, schema)


def skew_join(
    df: DataFrame, lookup_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join on integer keys that may be arbitrarily skewed.

    Spark splits a skewed join partition only if both sides are shuffled for that join and no downstream
    step relies on the partitioning. Joining on the keys' bitwise complements guarantees both.
    """
    key_aliases = {
        key: unused_column_name(df) + key
        for key in ([on] if isinstance(on, str) else on)
    }
    join_conditions = [
        bitwise_not(key) == bitwise_not(alias) for key, alias in key_aliases.items()
    ]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", value: str = "text"
) -> DataFrame:
    """Keep the row with the greatest ``value`` for each ``key``. All rows with a null key are preserved.

    If there are no duplicates, only the key column is shuffled.
    """
    non_null_df = df.filter(col(key).isNotNull())
    if non_null_df.select(key).groupBy(key).count().filter(col("count") > 1).isEmpty():
        return df
    rank_col = unused_column_name(df)
    window = Window.partitionBy(key).orderBy(
        desc(value), xxhash64(struct("*").cast("string"))
    )
    deduplicated = (
        non_null_df.withColumn(rank_col, row_number().over(window))
        .filter(col(rank_col) == 1)
        .drop(rank_col)
    )
    return deduplicated.union(df.filter(col(key).isNull()))


def join_array_column(
    docs: DataFrame, annotations: DataFrame, column: str
) -> DataFrame:
    """Left join the array ``column`` from ``annotations`` (at most one row per ``doc_id``), defaulting to empty."""
    join_key = unused_column_name(docs)
    # Never broadcast: annotations grow with the corpus, and their compressed size is a poor estimate.
    right_df = annotations.select(col("doc_id").alias(join_key), column).hint("merge")
    joined = (
        docs.drop(column)
        .join(right_df, col("doc_id") == col(join_key), "left")
        .drop(join_key)
    )
    return joined.withColumn(
        column, coalesce(column, array().cast(annotations.schema[column].dataType))
    )


def bounded_sample(df: DataFrame, key: str, n_rows: int, size: int) -> DataFrame:
    """Sample at most ``size`` of the ``n_rows`` input rows by hashing their unique key. Return all rows if they fit."""
    if n_rows <= size:
        return df
    uniform_hash = xxhash64(key, lit("sample")) / 2.0**64 + 0.5
    return (
        df.filter(uniform_hash < 2 * size / n_rows)
        .orderBy(uniform_hash, key)
        .limit(size)
    )
