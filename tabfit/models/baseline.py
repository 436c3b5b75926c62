"""Baseline model for absolute error: predict the exact median loss per category of a single column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, grouping, lit, struct, when

from tabfit.functions.values import is_finite
from tabfit.operators.lookup import join_lookup
from tabfit.operators.running import running_sums
from tabfit.sources.scratch import checkpointed


def compute_median_losses(labelled: DataFrame, column: str) -> DataFrame:
    """Compute ``n_rows`` and ``median`` of the finite losses per ``code``, plus a global row flagged ``overall``."""
    losses = labelled.filter(is_finite("loss")).select(
        col(column).alias("code"), "loss"
    )
    counts = losses.groupingSets([["code", "loss"], ["loss"]], "code", "loss").agg(
        (grouping("code") == 1).alias("overall"), count("*").alias("n")
    )
    cumulative_counts = running_sums(counts, ["overall", "code"], ["loss"], "n")
    # A middle value has at most half of the rows on either side; each group has one or two such values.
    middle_values = cumulative_counts.filter(
        "2 * (running_n - n) <= total_n AND 2 * running_n >= total_n"
    )
    return middle_values.groupBy("overall", "code").agg(
        F.max("total_n").alias("n_rows"), avg("loss").alias("median")
    )


def predict_medians(
    labelled: DataFrame, unlabelled: DataFrame, column: str, min_support: int = 30
) -> DataFrame:
    """Predict each claim's category median, falling back to the global median below ``min_support`` rows."""
    medians = checkpointed(compute_median_losses(labelled, column))
    lookup = medians.filter("NOT overall").select(
        lit(column).alias("column_name"),
        "code",
        struct("n_rows", "median").alias("entry"),
    )
    joined = join_lookup(
        unlabelled.select("id", column).distinct(),
        lookup,
        {column: "own"},
        entry_bytes=32,
    )
    global_median = medians.filter("overall").select("median").scalar()
    return joined.select(
        "id",
        coalesce("own.n_rows", lit(0)).alias("n_support"),
        when(col("own.n_rows") >= min_support, col("own.median"))
        .otherwise(global_median)
        .alias("prediction"),
    )
