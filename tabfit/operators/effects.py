"""Univariate analysis of each feature's effect on the loss."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    lit,
    percentile_approx,
    stddev_pop,
    try_divide,
    when,
)

from tabfit import claims
from tabfit.functions.values import (
    finite_or_null,
    is_finite,
    rounded_sort_key,
    bucketize_unit_interval,
)
from tabfit.operators.cells import summarise_codes, summarise_numbers
from tabfit.operators.frames import top_per_group, union_all
from tabfit.operators.profiling import QUANTILE_ACCURACY
from tabfit.operators.running import running_sums

# Relative tolerance below which a difference between two means is treated as rounding error.
ROUNDING_TOLERANCE = 1e-10


def _mean_loss(labelled_df: DataFrame) -> Column:
    """Return the mean of the finite losses as a literal. Triggers a single-column scan."""
    return lit(labelled_df.agg(avg(finite_or_null("loss"))).first()[0]).cast("double")


def _aggregate_loss_by_code(
    labelled_df: DataFrame, columns: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Count and aggregate finite losses by column and code, treating null as a code."""

    def aggregate(cells: DataFrame) -> DataFrame:
        return cells.groupBy("column_no", "code").agg(
            count("*").alias("n_rows"), *agg_exprs
        )

    return summarise_codes(
        labelled_df.filter(is_finite("loss")), columns, aggregate, keep=["loss"]
    )


def _loss_moments(labelled_df: DataFrame) -> DataFrame:
    return _aggregate_loss_by_code(
        labelled_df,
        claims.get_categorical_columns(labelled_df.columns),
        avg("loss").alias("mean_loss"),
        stddev_pop("loss").alias("std_loss"),
        F.min("loss").alias("min_loss"),
        F.max("loss").alias("max_loss"),
    )


def loss_by_code(labelled_df: DataFrame) -> DataFrame:
    """Compute loss statistics and ``lift`` (mean loss divided by the global mean) per category code."""
    return _loss_moments(labelled_df).withColumn(
        "lift", try_divide("mean_loss", _mean_loss(labelled_df))
    )


def loss_quantiles_by_code(
    labelled_df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Compute approximate loss percentiles ``p<percentile>`` per code using mergeable sketches."""
    quantiles = percentile_approx(
        "loss", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    quantiles_df = _aggregate_loss_by_code(
        labelled_df, columns, quantiles.alias("points")
    )
    percentile_columns = {
        f"p{percentile}": col("points")[idx]
        for idx, percentile in enumerate(percentiles)
    }
    return quantiles_df.withColumns(percentile_columns).drop("points")


def loss_by_bin(labelled_df: DataFrame, num_bins: int = claims.MAX_BINS) -> DataFrame:
    """Compute row counts and mean loss in equal-width bins over [0, 1] for each numeric feature.

    Values below 0 go to bin -1, values above 1 to bin ``num_bins``, and non-finite values to the null bin.
    """

    def compute_histogram(cells: DataFrame) -> DataFrame:
        out_of_range_offset = (col("value") > 1).cast("int") - (col("value") < 0).cast(
            "int"
        )
        loss = finite_or_null("loss")
        return cells.groupBy(
            "column_no",
            (bucketize_unit_interval("value", num_bins) + out_of_range_offset).alias(
                "band"
            ),
        ).agg(
            count("*").alias("n_rows"),
            count(loss).alias("n_labelled"),
            avg(loss).alias("mean_loss"),
        )

    return summarise_numbers(
        labelled_df,
        claims.get_numeric_columns(labelled_df.columns),
        compute_histogram,
        keep=["loss"],
    )


def compute_effect_sizes(labelled_df: DataFrame) -> DataFrame:
    """Compute eta squared and the F ratio from a one-way ANOVA of the loss for each categorical feature."""
    moments_df = _loss_moments(labelled_df)
    anova_df = moments_df.groupBy("column_name").agg(
        count("*").alias("n_codes"),
        F.sum("n_rows").alias("n_rows"),
        F.sum(col("n_rows") * (col("mean_loss") - _mean_loss(labelled_df)) ** 2).alias(
            "between"
        ),
        F.sum(col("n_rows") * col("std_loss") ** 2).alias("within"),
        (F.max("max_loss") > F.min("min_loss")).alias("varies"),
        bool_or(col("max_loss") > col("min_loss")).alias("varies_within"),
    )
    ss_between = col("between")
    ss_within = col("within")
    n_codes = col("n_codes")
    f_ratio = try_divide(
        ss_between * (col("n_rows") - n_codes), ss_within * (n_codes - 1)
    )
    return anova_df.select(
        "column_name",
        "n_codes",
        when(
            (n_codes > 1) & col("varies"),
            try_divide(ss_between, ss_between + ss_within),
        ).alias("eta_squared"),
        when((n_codes > 1) & col("varies_within"), f_ratio).alias("f_ratio"),
    )


def find_best_splits(labelled_df: DataFrame) -> DataFrame:
    """Find the exact binary split of each feature that most reduces the squared error.

    Numeric values are sorted ascending and codes by mean loss, an ordering known to contain the
    optimal categorical split. Ties are broken by the earliest split point.
    """
    valid_df = labelled_df.filter(is_finite("loss"))
    agg_exprs = [count("*").alias("n"), F.sum("loss").alias("s")]
    categorical_df = summarise_codes(
        valid_df,
        claims.get_categorical_columns(labelled_df.columns),
        lambda cells: cells.filter(col("code").isNotNull())
        .groupBy("column_no", "code")
        .agg(*agg_exprs),
        keep=["loss"],
    )
    numeric_df = summarise_numbers(
        valid_df,
        claims.get_numeric_columns(labelled_df.columns),
        lambda cells: cells.filter(is_finite("value"))
        .groupBy("column_no", "value")
        .agg(*agg_exprs),
        keep=["loss"],
    )
    categorical_df = categorical_df.withColumns(
        {"value": rounded_sort_key(col("s") / col("n")), "codes": lit(1)}
    )
    cumulative_df = running_sums(
        union_all([numeric_df, categorical_df]),
        ["column_name"],
        ["value", "code"],
        "n",
        "s",
        "codes",
    )

    n_left = col("running_n")
    n_right = col("total_n") - col("running_n")
    mean_left = col("running_s") / n_left
    mean_right = (col("total_s") - col("running_s")) / n_right
    gain = n_left / col("total_n") * n_right * (mean_left - mean_right) ** 2
    gain_tolerance = col("total_n") * (ROUNDING_TOLERANCE * mean_left) ** 2
    splits_df = cumulative_df.filter(n_right > 0).select(
        "column_name",
        n_left.alias("n_left"),
        n_right.alias("n_right"),
        mean_left.alias("mean_left"),
        mean_right.alias("mean_right"),
        when(gain > gain_tolerance, gain).otherwise(0.0).alias("gain"),
        when(col("code").isNull(), col("value")).alias("threshold"),
        col("running_codes").alias("n_left_codes"),
    )
    return top_per_group(
        splits_df,
        ["column_name"],
        [rounded_sort_key(col("gain")).desc(), col("n_left")],
        1,
    ).drop("place")
