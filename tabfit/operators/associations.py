"""Pairwise correlation and association measures.

All column pairs are computed at once from a cross-product matrix, so rows are not duplicated per pair.
"""

import math
from collections.abc import Sequence
from itertools import accumulate, combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    monotonically_increasing_id,
    posexplode,
    when,
    zip_with,
)

from tabfit.functions import sql_text
from tabfit.functions.values import is_complete, numbers_array
from tabfit.operators.array_sums import MAX_TERMS, cross_products
from tabfit.operators.frames import collect_bounded, create_small_dataframe
from tabfit.operators.running import running_sums
from tabfit.operators.vocabulary import count_codes
from tabfit.session import shuffling_into
from tabfit.sources.scratch import written

# Ranking shuffles one row per cell, so parallelism is based on cell count rather than file size.
CELLS_PER_TASK = 1_000_000


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute pairwise Pearson and exact Spearman correlations over rows where all columns are finite."""
    complete_df = df.filter(is_complete(columns))
    # Materialise the row IDs so that they are stable across task retries.
    rows_df = written(
        complete_df.select(monotonically_increasing_id(), numbers_array(columns)).toDF(
            "row_no", "row"
        )
    )
    spark = df.sparkSession
    n_tasks = max(
        math.ceil(rows_df.count() * len(columns) / CELLS_PER_TASK),
        rows_df.rdd.getNumPartitions(),
        1,
    )
    cells = rows_df.repartition(n_tasks, "row_no").select(
        "row_no", posexplode("row").alias("column_no", "value")
    )
    with shuffling_into(spark, n_tasks):
        ranks_df = written(compute_centred_ranks(cells))
    mean = F.sum(col("value") * col("count")) / F.sum("count")
    column_stats = (
        ranks_df.groupBy("column_no")
        .agg(F.sum("count"), count("*") > 1, mean)
        .collect()
    )

    n_rows, correlations = 0, {}
    if column_stats:
        _, (n_rows, *_), has_variance, means = zip(*sorted(column_stats), strict=True)
        centred = zip_with(
            "row",
            expr(sql_text.numbers(means)),
            lambda value, column_mean: value - column_mean,
        )
        value_gram = cross_products(rows_df, centred, len(columns))[0]
        with shuffling_into(spark, n_tasks):
            rank_gram = cross_products(
                ranked_rows(cells, ranks_df, len(columns)), col("ranks"), len(columns)
            )[0]
        for a, b in combinations(np.flatnonzero(has_variance), 2):
            correlations[columns[a], columns[b]] = [
                _compute_correlation(gram, a, b) for gram in (value_gram, rank_gram)
            ]
    return create_small_dataframe(
        spark,
        [
            (*pair, n_rows, *correlations.get(pair, (None, None)))
            for pair in combinations(columns, 2)
        ],
        "column_a string, column_b string, n_rows bigint, pearson double, spearman double",
    )


def compute_centred_ranks(cells: DataFrame) -> DataFrame:
    """Return the ``count`` and mean-centred ``rank`` per ``column_no`` and ``value``, averaging ranks for ties."""
    cumulative_df = running_sums(
        cells.groupBy("column_no", "value").count(), ["column_no"], ["value"], "count"
    )
    rank = col("running_count") - (col("count") + col("total_count")) / 2
    return cumulative_df.select("column_no", "value", "count", rank.alias("rank"))


def ranked_rows(cells: DataFrame, ranks_df: DataFrame, width: int) -> DataFrame:
    """Build each row's ``ranks`` array with one join and one aggregation, regardless of column count.

    Both sides are shuffled solely for the join, which lets Spark split skewed partitions.
    The join spreads a row's cells across tasks, so partial aggregation before the shuffle would only widen them.
    """
    rank_exprs = (
        F.max(when(col("column_no") == column_no, col("rank")))
        for column_no in range(width)
    )
    ranked_df = cells.join(ranks_df.hint("merge"), ["column_no", "value"]).drop("value")
    return (
        ranked_df.repartition("row_no")
        .groupBy("row_no")
        .agg(array(*rank_exprs).alias("ranks"))
    )


def _compute_correlation(gram: np.ndarray, a: int, b: int) -> float:
    return float(np.clip(gram[a, b] / np.sqrt(gram[a, a]) / np.sqrt(gram[b, b]), -1, 1))


def cramers_v(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Cramer's V and the number of observed code combinations for each pair of categorical columns.

    Null counts as a code. The cross products of the one-hot encoding contain every pair's contingency table.
    """
    codes = {column: [] for column in columns}
    code_counts = collect_bounded(
        count_codes([df], columns), MAX_TERMS, "codes in the columns to associate"
    )
    for row in sorted(code_counts, key=lambda row: -row.n_rows):
        codes[row.column_name].append(row.code)
    *offsets, width = accumulate(
        (len(codes[column]) + 1 for column in columns), initial=0
    )
    slices = {
        c: slice(offset, offset + len(codes[c]) + 1)
        for c, offset in zip(columns, offsets, strict=True)
    }
    index_exprs = (
        f"smallint({slices[column].start} + {sql_text.position(column, codes[column])})"
        for column in columns
    )

    def one_hot_encode(active_indexes: np.ndarray) -> np.ndarray:
        # Single precision is twice as fast, and counts are exact for up to 2**24 rows per batch.
        matrix = np.zeros((len(active_indexes), width), np.float32)
        np.put_along_axis(matrix, active_indexes, 1, axis=1)
        return matrix

    cooccurrences = cross_products(
        df, expr(sql_text.array(index_exprs, "SMALLINT")), width, one_hot_encode
    )
    cooccurrences = cooccurrences.get(0, np.zeros((width, width)))
    return create_small_dataframe(
        df.sparkSession,
        [
            (a, b, *_compute_cramers_v(cooccurrences[slices[a], slices[b]]))
            for a, b in combinations(columns, 2)
        ],
        "column_a string, column_b string, n_combinations bigint, cramers_v double",
    )


def _compute_cramers_v(table: np.ndarray) -> tuple[int, float | None]:
    """Return the non-zero cell count and Cramer's V for a contingency table."""
    table = table[table.any(axis=1)][:, table.any(axis=0)]
    n_nonzero = int(np.count_nonzero(table))
    min_cardinality = min(table.shape)
    if min_cardinality < 2:
        return n_nonzero, None
    expected = np.outer(table.sum(axis=1), table.sum(axis=0)) / table.sum()
    chi_squared = ((table - expected) ** 2 / expected).sum()
    return n_nonzero, min(
        1.0, float(np.sqrt(chi_squared / (table.sum() * (min_cardinality - 1))))
    )
