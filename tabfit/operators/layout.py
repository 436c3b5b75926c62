"""Deterministic partitioning and row ordering.

Random sampling in tree learners depends on partition and row position. With this layout, a seed gives
the same model regardless of task retries and of the input's order or partitioning.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
)

from tabfit.operators.lookup import broadcast_if_small
from tabfit.operators.running import running_sums
from tabfit.sources.scratch import checkpointed

# Up to this many rows of a claim stay in one partition, which is too few to cause significant skew.
MAX_RUN_LENGTH = 1_000
# Spark streams shuffle output to disk for up to this many partitions. Above that, a task first buffers its rows in memory.
STREAMED_PARTITIONS = 200


def repartition_by_id(
    df: DataFrame, get_partition_count: Callable[[int], int]
) -> DataFrame:
    """Repartition evenly into ``get_partition_count(n_rows)`` partitions, each sorted by id and then the other columns.

    A claim's first run of rows is hash-partitioned by id, and each subsequent run goes to the next partition.
    """
    id_counts = df.groupBy("id").count()
    n_rows, max_rows_per_id = (
        n or 0 for n in id_counts.agg(F.sum("count"), F.max("count")).first()
    )
    runs = df.withColumns({"_run": lit(0), "_length": lit(1)})
    if max_rows_per_id > MAX_RUN_LENGTH:
        skewed_ids = broadcast_if_small(
            checkpointed(
                id_counts.filter(col("count") > MAX_RUN_LENGTH).selectExpr("id AS _id")
            )
        )
        join_condition = col("id").eqNullSafe(col("_id"))
        skewed_runs = _run_length_encode(
            df.join(skewed_ids, join_condition, "left_semi")
        )
        runs = runs.join(skewed_ids, join_condition, "left_anti").unionByName(
            skewed_runs
        )
    n_partitions = get_partition_count(n_rows)
    partition_id = pmod(
        F.hash("id").cast("long") + col("_run"), lit(n_partitions)
    ).cast("int")
    if n_partitions > STREAMED_PARTITIONS > df.rdd.getNumPartitions():
        # A highly compressed input split holds millions of rows. Pre-shuffle so each task buffers only a few partitions' worth.
        runs = runs.repartitionById(STREAMED_PARTITIONS, partition_id)
    partitioned_df = runs.withColumn("_partition", partition_id).repartitionById(
        n_partitions, "_partition"
    )
    sorted_df = partitioned_df.sortWithinPartitions("id", *df.drop("id").columns)
    return sorted_df.withColumn("_copy", explode(sequence(lit(1), "_length"))).select(
        *df.columns
    )


def _run_length_encode(df: DataFrame) -> DataFrame:
    """Return each distinct row once per ``_run`` it appears in, with its count in that run as ``_length``."""
    cumulative = running_sums(
        df.groupBy(*df.columns).agg(count("*").alias("_n")), ["id"], df.columns, "_n"
    )
    runs = expr(
        f"explode(sequence((running__n - _n) DIV {MAX_RUN_LENGTH}, (running__n - 1) DIV {MAX_RUN_LENGTH}))"
    )
    length = expr(
        f"least(running__n, (_run + 1) * {MAX_RUN_LENGTH}) - greatest(running__n - _n, _run * {MAX_RUN_LENGTH})"
    )
    return cumulative.withColumn("_run", runs).select(
        *df.columns, "_run", length.alias("_length")
    )


def merge_partitions(df: DataFrame, n_partitions: int) -> DataFrame:
    """Merge materialised partitions down to ``n_partitions``. Unlike ``coalesce``, this ignores data locality."""
    if n_partitions >= df.rdd.getNumPartitions():
        return df
    indexed = df.withColumns(
        {"_partition": spark_partition_id(), "_place": monotonically_increasing_id()}
    )
    merged = indexed.repartitionById(n_partitions, "_partition")
    return merged.sortWithinPartitions("id", "_place").select(*df.columns)
