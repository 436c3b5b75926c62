"""Validate and combine submitted predictions for the test claims."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    when,
)

from tabfit.functions.values import finite_or_null, is_finite
from tabfit.operators.estimates import mean_estimates
from tabfit.operators.frames import union_with_origin
from tabfit.sources.csv_files import write_predictions


def check_submissions(
    estimates: DataFrame, train: DataFrame, test: DataFrame
) -> DataFrame:
    """Count each source's rows with unknown ids or invalid losses, and its missing, duplicate or conflicting claims."""
    valid_loss = when(is_finite("loss") & (col("loss") >= 0), col("loss"))
    claim_stats = estimates.groupBy("source_name", "id").agg(
        count("*").alias("n"),
        count(valid_loss).alias("n_usable"),
        (F.max(valid_loss) > F.min(valid_loss)).alias("differs"),
    )
    ids = union_with_origin(train=train.select("id"), test=test.select("id"))
    known_ids = (
        ids.groupBy("id")
        .agg(bool_or(col("origin") == "test").alias("wanted"))
        .hint("merge")
    )

    is_test_claim = col("wanted")
    counts = claim_stats.join(known_ids, "id", "left").groupBy("source_name")
    counts = counts.agg(
        F.sum("n").alias("n_rows"),
        F.sum(when(is_test_claim.isNull(), col("n")).otherwise(0)).alias("n_unknown"),
        F.sum(col("n") - col("n_usable")).alias("n_unusable"),
        count_if(is_test_claim & (col("n_usable") > 0)).alias("n_covered"),
        count_if(is_test_claim & (col("n_usable") > 1)).alias("n_repeated"),
        count_if(is_test_claim & col("differs")).alias("n_conflicting"),
    )
    n_missing = (test.select(count_distinct("id")).scalar() - col("n_covered")).alias(
        "n_missing"
    )
    return counts.select(
        "source_name",
        "n_rows",
        "n_unknown",
        "n_unusable",
        "n_covered",
        n_missing,
        "n_repeated",
        "n_conflicting",
    )


def average_sources(
    estimates: DataFrame, train: DataFrame, test: DataFrame
) -> DataFrame:
    """Return a ``prediction`` for each test claim: the mean across its sources, falling back to the mean training loss."""
    averages = (
        mean_estimates(estimates).groupBy("id").agg(avg("estimate").alias("average"))
    )
    fallback = train.select(avg(finite_or_null("loss"))).scalar()
    test_averages = (
        test.select("id").distinct().join(averages.hint("merge"), "id", "left")
    )
    return test_averages.select("id", coalesce("average", fallback).alias("prediction"))


def export_average(
    estimates: DataFrame, train: DataFrame, test: DataFrame, path: str | None = None
) -> DataFrame:
    """Write :func:`average_sources` to a single new ``id,loss`` file and read it back. Without a path, nothing is written."""
    return write_predictions(
        average_sources(estimates, train, test), path
    ).withColumnRenamed("prediction", "loss")
