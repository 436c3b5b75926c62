"""Column profiling: missing values, cardinality, quantiles, and distribution shift between two tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    posexplode,
    stddev_pop,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tabfit import claims
from tabfit.functions.values import finite_or_null, is_finite
from tabfit.operators.cells import count_cells, summarise_codes, summarise_numbers
from tabfit.operators.frames import reindex_by_column_name, union_all
from tabfit.operators.running import running_sums

# 2**15 HyperLogLog registers give distinct counts a standard error of about 0.6%.
SKETCH_BITS = 15
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile every column except ``id``: missing values, exact distinct count, numeric statistics and most frequent code."""
    columns = [column for column in df.columns if column != "id"]
    categorical_cols = claims.get_categorical_columns(columns)

    def profile_categorical(cells: DataFrame) -> DataFrame:
        has_code = col("code").isNotNull()
        mode = F.min(when(has_code, struct((-col("count")).alias("rarity"), "code")))
        counts = cells.groupBy("column_no", "code").count()
        return counts.groupBy("column_no").agg(
            F.sum("count").alias("n_rows"),
            F.sum(when(~has_code, col("count"))).alias("n_null"),
            count("code").alias("n_distinct"),
            mode["code"].alias("top_code"),
            (-mode["rarity"]).alias("top_rows"),
        )

    def profile_numeric(cells: DataFrame) -> DataFrame:
        cells = cells.withColumn("finite", finite_or_null("value"))
        return cells.groupBy("column_no").agg(
            count("*").alias("n_rows"),
            (count("*") - count("value")).alias("n_null"),
            (count("value") - count("finite")).alias("n_nonfinite"),
            count_distinct("finite").alias("n_distinct"),
            F.min("finite").alias("min_value"),
            F.max("finite").alias("max_value"),
            avg("finite").alias("mean_value"),
            stddev_pop("finite").alias("std_value"),
        )

    numeric_profile = summarise_numbers(
        df, [c for c in columns if c not in categorical_cols], profile_numeric
    )
    profile = union_all(
        [numeric_profile, summarise_codes(df, categorical_cols, profile_categorical)]
    )
    return reindex_by_column_name(profile, columns).fillna(
        0, ["n_rows", "n_null", "n_nonfinite", "n_distinct"]
    )


def estimate_cardinalities(
    dfs: Sequence[DataFrame], max_bins: int = claims.MAX_BINS
) -> DataFrame:
    """Estimate each feature's number of distinct codes or finite values across all the DataFrames.

    Only HyperLogLog sketches are shuffled, one per column and task.
    """

    def build_sketches(cells: DataFrame, value_col: str) -> DataFrame:
        return cells.groupBy("column_no").agg(
            hll_sketch_agg(xxhash64(value_col), SKETCH_BITS).alias("sketch")
        )

    def sketch_categorical(cells: DataFrame) -> DataFrame:
        return build_sketches(cells.filter("code IS NOT NULL"), "code")

    def sketch_numeric(cells: DataFrame) -> DataFrame:
        return build_sketches(cells.filter(is_finite("value")), "value")

    columns = claims.get_feature_columns(dfs[0].columns)
    categorical_sketches = [
        summarise_codes(df, claims.get_categorical_columns(columns), sketch_categorical)
        for df in dfs
    ]
    numeric_sketches = [
        summarise_numbers(df, claims.get_numeric_columns(columns), sketch_numeric)
        for df in dfs
    ]
    estimate = hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_distinct")
    estimates = reindex_by_column_name(
        union_all(categorical_sketches + numeric_sketches)
        .groupBy("column_name")
        .agg(estimate),
        columns,
    ).fillna(0)
    return estimates.withColumn("over_bins", col("approx_distinct") > max_bins)


def quantile_edges(
    df: DataFrame, columns: Sequence[str], n_bins: int = claims.MAX_BINS
) -> DataFrame:
    """Compute approximate edges that split each column's finite values into ``n_bins`` equal-frequency bins."""

    def compute_edges(cells: DataFrame) -> DataFrame:
        edges = percentile_approx(
            "value", [edge / n_bins for edge in range(1, n_bins)], QUANTILE_ACCURACY
        )
        finite = cells.filter(is_finite("value"))
        return finite.groupBy("column_no").agg(
            count("*").alias("n_values"), edges.alias("edges")
        )

    exploded = summarise_numbers(df, columns, compute_edges).select(
        "*", posexplode("edges").alias("before", "edge")
    )
    return exploded.select(
        "column_name", (col("before") + 1).alias("edge_no"), "n_values", "edge"
    )


def distribution_shift(train: DataFrame, test: DataFrame) -> DataFrame:
    """Measure each feature's distribution shift between two tables, from 0 to 1.

    Categorical features use the total variation distance, treating null as its own code. Numeric
    features use the exact Kolmogorov-Smirnov distance of their finite values.
    """
    columns = claims.get_feature_columns(train.columns)
    code_counts = _count_train_test_values(
        train, test, summarise_codes, claims.get_categorical_columns(columns)
    )
    frequency_diff = try_divide("train", lit(train.count())) - try_divide(
        "test", lit(test.count())
    )
    categorical_shift = code_counts.groupBy("column_name").agg(
        F.sum("train").alias("n_train"),
        F.sum("test").alias("n_test"),
        (F.sum(F.abs(frequency_diff)) / 2).alias("distance"),
    )

    value_counts = _count_train_test_values(
        train, test, summarise_numbers, claims.get_numeric_columns(columns)
    ).filter(is_finite("value"))
    cumulative = running_sums(value_counts, ["column_name"], ["value"], "train", "test")
    cdf_diff = try_divide("running_train", "total_train") - try_divide(
        "running_test", "total_test"
    )
    numeric_shift = cumulative.groupBy("column_name").agg(
        F.sum("train").alias("n_train"),
        F.sum("test").alias("n_test"),
        F.max(F.abs(cdf_diff)).alias("distance"),
    )

    shift = reindex_by_column_name(
        categorical_shift.unionByName(numeric_shift), columns
    ).fillna(0, ["n_train", "n_test"])
    return shift.withColumn(
        "distance", when(col("distance") > 1, 1.0).otherwise(col("distance"))
    )


def _count_train_test_values(
    train: DataFrame, test: DataFrame, summarise: Callable, columns: Sequence[str]
) -> DataFrame:
    """Count the occurrences of each column's codes or values in ``train`` and ``test``."""
    counts = union_all(
        summarise(df, columns, count_cells).withColumnRenamed("n", name)
        for name, df in {"train": train, "test": test}.items()
    )
    totals = (coalesce(F.sum(name), lit(0)).alias(name) for name in ("train", "test"))
    return counts.groupBy(*counts.drop("train", "test").columns).agg(*totals)
