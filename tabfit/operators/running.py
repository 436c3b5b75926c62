"""Running sums and maxima within groups of any size.

These are the basis for exact ranks, medians, deciles, distribution distances and as-of joins.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    greatest,
    spark_partition_id,
)

from tabfit.operators.frames import null_safe_join_condition
from tabfit.sources.scratch import checkpointed

# Session config key and default for the maximum rows per group that a single task may sort.
WINDOW_ROWS_SETTING = "spark.tabfit.windowRows"
WINDOW_ROWS = 2_000_000

Aggregate = Callable[[str], Column]
Merge = Callable[[Column, Column], Column]


def running_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    *columns: str,
) -> DataFrame:
    """Add each column's cumulative sum including the current row (``running_*``) and its group total (``total_*``).

    ``order`` should be unique within a group, so aggregate ties first.
    """
    return _running_aggregate(
        df, group_cols, order, columns, F.sum, lambda a, b: coalesce(a + b, a, b)
    )


def running_maxima(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    *columns: str,
) -> DataFrame:
    """Like :func:`running_sums`, but compute the maximum non-null value instead of the sum."""
    return _running_aggregate(df, group_cols, order, columns, F.max, greatest)


def _running_aggregate(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    columns: Sequence[str],
    aggregate: Aggregate,
    merge: Merge,
) -> DataFrame:
    """Use a plain window if every group fits in one task; otherwise range-partition the rows into slices.

    Each slice is aggregated independently and then merged with the aggregates of the group's other slices.
    """
    spark = df.sparkSession
    max_window_rows = int(spark.conf.get(WINDOW_ROWS_SETTING, str(WINDOW_ROWS)))
    df = checkpointed(df)
    n_rows, max_group_size = (
        df.groupBy(*group_cols).count().agg(F.sum("count"), F.max("count")).first()
    )
    if not n_rows or max_group_size <= max_window_rows:
        return _add_window_aggregates(
            df, Window.partitionBy(*group_cols).orderBy(*order), columns, aggregate
        )

    # Range boundaries are sampled, so checkpoint the slices to keep them consistent across both reads.
    n_slices = max(
        math.ceil(2 * n_rows / max_window_rows), spark.sparkContext.defaultParallelism
    )
    partitioned_df = df.repartitionByRange(n_slices, *group_cols, *order)
    sliced_df = checkpointed(partitioned_df.withColumn("_slice", spark_partition_id()))
    slice_keys = [*group_cols, "_slice"]
    partial_df = _add_window_aggregates(
        sliced_df, Window.partitionBy(*slice_keys).orderBy(*order), columns, aggregate
    )
    offsets = _compute_slice_offsets(sliced_df, group_cols, columns, aggregate)
    joined = partial_df.join(
        broadcast(offsets),
        null_safe_join_condition(partial_df, offsets, slice_keys),
        "left",
    )
    merged_exprs = []
    for column in columns:
        before = col(f"_before_{column}")
        after = col(f"_after_{column}")
        merged_exprs.append(
            merge(before, col(f"running_{column}")).alias(f"running_{column}")
        )
        merged_exprs.append(
            merge(merge(before, col(f"total_{column}")), after).alias(f"total_{column}")
        )
    return joined.select(*(partial_df[column] for column in df.columns), *merged_exprs)


def _add_window_aggregates(
    df: DataFrame, window: WindowSpec, columns: Sequence[str], aggregate: Aggregate
) -> DataFrame:
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    agg_exprs = {}
    for column in columns:
        agg_exprs[f"running_{column}"] = aggregate(column).over(running_window)
        agg_exprs[f"total_{column}"] = aggregate(column).over(total_window)
    return df.withColumns(agg_exprs)


def _compute_slice_offsets(
    sliced_df: DataFrame,
    group_cols: Sequence[str],
    columns: Sequence[str],
    aggregate: Aggregate,
) -> DataFrame:
    """Aggregate a group's rows before and after each of its slices, for groups that span multiple slices.

    Only the first and last group of a slice can cross its boundaries, so the result has at most two rows per slice.
    """
    slice_totals = sliced_df.groupBy(*group_cols, "_slice").agg(
        *(aggregate(column).alias(f"_in_{column}") for column in columns)
    )
    window = Window.partitionBy(*group_cols).orderBy("_slice")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    following = (
        Window.partitionBy(*group_cols)
        .orderBy(desc("_slice"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return slice_totals.select(
        *(col(column).alias(column) for column in [*group_cols, "_slice"]),
        *(
            aggregate(f"_in_{column}").over(preceding).alias(f"_before_{column}")
            for column in columns
        ),
        *(
            aggregate(f"_in_{column}").over(following).alias(f"_after_{column}")
            for column in columns
        ),
        count("*").over(Window.partitionBy(*group_cols)).alias("_n_slices"),
    ).filter(col("_n_slices") > 1)
