"""Evaluate loss estimates from external sources against actual losses.

``estimates`` has ``id``, ``source_name`` and the estimate in ``loss``. Joins on the claim id
match one labelled row per claim, and adaptive query execution handles skewed ids in the estimates.
"""

import zlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_sort,
    avg,
    col,
    collect_list,
    count_distinct,
    desc,
    expr,
    greatest,
    lit,
    percentile,
    pmod,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tabfit.functions import metrics, sql_text
from tabfit.functions.draws import DEFAULT_SEED
from tabfit.functions.values import is_finite, rounded_sort_key
from tabfit.operators.array_sums import MAX_TERMS, cross_products
from tabfit.operators.cells import summarise_codes
from tabfit.operators.frames import (
    collect_bounded,
    create_small_dataframe,
    top_per_group,
)
from tabfit.operators.running import running_sums
from tabfit.sources.scratch import checkpointed

# Approximate number of distinct errors per bucket when sampling bootstrap weights.
_ERRORS_PER_DRAW = 10_000


def select_actual_losses(labelled: DataFrame, *columns: str) -> DataFrame:
    """Return one row per claim with a finite loss, with a merge hint to prevent broadcasting.

    Spark estimates a projection's size from its share of the row width, which is far too low for wide tables.
    """
    return (
        labelled.filter(is_finite("loss"))
        .select("id", "loss", *columns)
        .distinct()
        .hint("merge")
    )


def select_valid_estimates(estimates: DataFrame) -> DataFrame:
    return estimates.filter(is_finite("loss")).select(
        "id", "source_name", col("loss").alias("estimate")
    )


def mean_estimates(estimates: DataFrame) -> DataFrame:
    """Average the finite estimates into one ``estimate`` per claim and source."""
    return (
        select_valid_estimates(estimates)
        .groupBy("id", "source_name")
        .agg(avg("estimate").alias("estimate"))
    )


def join_actual_losses(
    estimates: DataFrame, labelled: DataFrame, *columns: str
) -> DataFrame:
    """Join each finite ``estimate`` to its claim's actual ``loss`` and any additional ``columns``."""
    return select_valid_estimates(estimates).join(
        select_actual_losses(labelled, *columns), "id"
    )


def compute_source_metrics(pairs: DataFrame) -> DataFrame:
    """Compute the five metrics per source, plus the two asymmetric ones with loss and estimate swapped."""
    return pairs.groupBy("source_name").agg(
        F.count("*").alias("n_pairs"),
        *metrics.all_metrics("loss", "estimate"),
        *metrics.swapped_metrics("loss", "estimate"),
    )


def compute_segment_metrics(pairs: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each source's bias and error for every code in ``columns``, treating null as its own code."""

    def aggregate_metrics(cells: DataFrame) -> DataFrame:
        return cells.groupBy("source_name", "column_no", "code").agg(
            F.count("*").alias("n_pairs"),
            avg("loss").alias("mean_loss"),
            avg("estimate").alias("mean_estimate"),
            metrics.mae("loss", "estimate").alias("mae"),
            metrics.rmse("loss", "estimate").alias("rmse"),
        )

    segments = summarise_codes(
        pairs,
        columns,
        aggregate_metrics,
        keep=["source_name", "loss", "estimate"],
        one_scan=True,
    )
    return segments.select(
        "source_name",
        *(column for column in segments.columns if column != "source_name"),
    )


def compute_calibration(pairs: DataFrame) -> DataFrame:
    """Summarise estimates and losses by exact decile of each source's estimates. Ties share a decile."""
    by_estimate = pairs.groupBy("source_name", "estimate").agg(
        F.count("*").alias("n"),
        F.sum("loss").alias("losses"),
        F.sum(F.abs(col("loss") - col("estimate"))).alias("errors"),
    )
    cumulative = running_sums(by_estimate, ["source_name"], ["estimate"], "n")
    decile = expr("int(1 + 10 * (running_n - n) div total_n)")
    return cumulative.groupBy("source_name", decile.alias("decile")).agg(
        F.sum("n").alias("n_pairs"),
        F.min("estimate").alias("min_estimate"),
        F.max("estimate").alias("max_estimate"),
        (F.sum(col("estimate") * col("n")) / F.sum("n")).alias("mean_estimate"),
        (F.sum("losses") / F.sum("n")).alias("mean_loss"),
        (F.sum("errors") / F.sum("n")).alias("mae"),
    )


def normalised_gini(pairs: DataFrame) -> DataFrame:
    """Compute each source's normalised Gini coefficient: 1 for a perfect ranking, 0 for a random one.

    This is the covariance of the losses with their rank by estimate, divided by the covariance with
    their rank by loss. Ties get their average rank. The result is null if all losses are equal.
    """
    cells = pairs.withColumn("ideal", col("loss"))
    cells = cells.unpivot(
        ["source_name", "loss"], ["estimate", "ideal"], "ranking", "amount"
    )
    by_amount = cells.groupBy("source_name", "ranking", "amount")
    by_amount = by_amount.agg(F.count("*").alias("n"), F.sum("loss").alias("losses"))
    cumulative = running_sums(by_amount, ["source_name", "ranking"], ["amount"], "n")

    def covariance(ranking: str) -> Column:
        centred_rank = col("running_n") - (col("n") + col("total_n")) / 2
        return F.sum(when(col("ranking") == ranking, col("losses") * centred_rank))

    gini = try_divide(covariance("estimate"), covariance("ideal"))
    return cumulative.groupBy("source_name").agg(
        F.max("total_n").alias("n_pairs"), gini.alias("gini")
    )


def get_largest_errors(
    estimates: DataFrame, labelled: DataFrame, count: int = 100
) -> DataFrame:
    """Return each source's ``count`` distinct estimates with the largest absolute error."""
    candidates = join_actual_losses(
        estimates.select("id", "source_name", "loss").distinct(), labelled
    )
    candidates = candidates.withColumn(
        "abs_error", F.abs(col("estimate") - col("loss"))
    )
    top_errors = top_per_group(
        candidates,
        ["source_name"],
        [desc("abs_error"), col("id"), col("estimate")],
        count,
    )
    return top_errors.select(
        "source_name", "place", "id", "estimate", "loss", "abs_error"
    )


def bootstrap_mae_interval(
    pairs: DataFrame,
    n_resamples: int = 400,
    confidence: float = 0.95,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute each source's MAE with a percentile confidence interval from a Poisson bootstrap.

    Each pair gets a Poisson(1) weight per resample, so k equal errors have a combined Poisson(k)
    weight. Errors are hashed into small buckets, each with its own random generator, which makes
    the samples independent of how the data is partitioned.
    """
    error = F.abs(col("loss") - col("estimate")).alias("error")
    error_counts = checkpointed(
        pairs.groupBy("source_name", error).agg(F.count("*").alias("n"))
    )
    bucket = pmod(xxhash64("error"), lit(error_counts.count() // _ERRORS_PER_DRAW + 1))

    def resample_bucket(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        source, bucket_id = (part.as_py() for part in key)
        table = table.sort_by("error")
        rng = np.random.default_rng(
            [seed % 2**64, zlib.crc32(source.encode()), bucket_id]
        )
        weights = rng.poisson(table["n"].to_numpy(), (n_resamples, len(table)))
        return pa.table(
            {
                "source_name": [source] * n_resamples,
                "resample": np.arange(n_resamples),
                "n": weights.sum(axis=1),
                "errors": weights @ table["error"].to_numpy(),
            }
        )

    buckets = error_counts.withColumn("bucket", bucket).groupBy("source_name", "bucket")
    resampled = buckets.applyInArrow(
        resample_bucket, "source_name string, resample long, n long, errors double"
    )
    means = resampled.groupBy("source_name", "resample").agg(
        try_divide(F.sum("errors"), F.sum("n")).alias("mae")
    )
    intervals = means.groupBy("source_name").agg(
        percentile("mae", (1 - confidence) / 2).alias("mae_low"),
        percentile("mae", (1 + confidence) / 2).alias("mae_high"),
    )
    observed_mae = error_counts.groupBy("source_name").agg(
        F.sum("n").alias("n_pairs"),
        (F.sum(col("error") * col("n")) / F.sum("n")).alias("mae"),
    )
    return observed_mae.join(intervals, "source_name")


def get_common_claims(estimates: DataFrame, labelled: DataFrame) -> DataFrame:
    """Return ``id``, ``source_name``, ``estimate`` and ``loss`` for the labelled claims that every source estimated."""
    n_sources = estimates.select(count_distinct("source_name")).scalar()
    pairs = mean_estimates(estimates).join(select_actual_losses(labelled), "id")
    with_counts = pairs.withColumn(
        "n_sources", F.count("*").over(Window.partitionBy("id"))
    )
    return checkpointed(
        with_counts.filter(col("n_sources") == n_sources).drop("n_sources")
    )


def build_leaderboard(common_claims: DataFrame) -> DataFrame:
    """Rank the sources by MAE, with each one's paired difference from the best source and its standard error."""
    errors = common_claims.withColumn("error", F.abs(col("loss") - col("estimate")))
    scores = errors.groupBy("source_name").agg(
        F.count("*").alias("n_claims"), avg("error").alias("mae")
    )
    order = [rounded_sort_key(col("mae")), "source_name"]
    # All sources have the same n_claims, so grouping by it gives a global ranking.
    ranked = running_sums(
        scores.withColumn("sources", lit(1)), ["n_claims"], order, "sources"
    )
    ranked = ranked.select(
        *scores.columns, col("running_sources").cast("int").alias("place")
    )

    is_leader = (
        col("source_name")
        == ranked.filter(col("place") == 1).select("source_name").scalar()
    )
    leader_error = F.max(when(is_leader, col("error"))).over(Window.partitionBy("id"))
    gaps = errors.withColumn("behind", col("error") - leader_error).groupBy(
        "source_name"
    )
    std_error = stddev_samp("behind") / sqrt(F.count("*"))
    gaps = gaps.agg(avg("behind").alias("gap"), std_error.alias("gap_std_error"))
    return ranked.join(gaps, "source_name").withColumn("gap", greatest("gap", lit(0.0)))


def fit_least_squares_blend(common_claims: DataFrame) -> DataFrame:
    """Fit the minimum-norm least-squares weights for a linear blend of the sources."""
    schema = "source_name string, n_claims bigint, weight double, source_rmse double, blend_rmse double"
    scores = common_claims.groupBy("source_name").agg(
        F.count("*").alias("n"), metrics.rmse("loss", "estimate").alias("rmse")
    )
    sources = sorted(collect_bounded(scores, MAX_TERMS - 1, "sources to blend"))
    if not sources:
        return create_small_dataframe(common_claims.sparkSession, [], schema)

    sorted_estimates = array_sort(collect_list(struct("source_name", "estimate")))[
        "estimate"
    ]
    by_claim = checkpointed(
        common_claims.groupBy("id", "loss").agg(sorted_estimates.alias("estimates"))
    )
    products = cross_products(
        by_claim, array_append("estimates", col("loss")), len(sources) + 1
    )[0]
    weights = _solve_min_norm(products[:-1, :-1], products[:-1, -1])

    blend_sql = f"aggregate(zip_with(estimates, {sql_text.numbers(weights)}, (e, w) -> e * w), 0D, (total, x) -> total + x)"
    blend_rmse = (
        by_claim.withColumn("blend", expr(blend_sql))
        .agg(metrics.rmse("loss", "blend"))
        .first()[0]
    )
    blend_rmse = min(blend_rmse, *(source.rmse for source in sources))
    source_weights = zip(sources, weights, strict=True)
    return create_small_dataframe(
        common_claims.sparkSession,
        [(s.source_name, s.n, w, s.rmse, blend_rmse) for s, w in source_weights],
        schema,
    )


def _solve_min_norm(gram: np.ndarray, moments: np.ndarray) -> np.ndarray:
    """Return the minimum-norm solution of the normal equations, using a scale-invariant rank test."""
    scale = np.sqrt(gram.diagonal())
    scale[scale == 0] = 1
    eigvals, eigvecs = np.linalg.eigh(gram / np.outer(scale, scale))
    eigvecs /= scale[:, None]
    is_nonzero = eigvals > 1e-12 * eigvals.max()
    solution = eigvecs[:, is_nonzero] @ (
        eigvecs[:, is_nonzero].T @ moments / eigvals[is_nonzero]
    )
    null_space = np.linalg.qr(eigvecs[:, ~is_nonzero])[0]
    return solution - null_space @ (null_space.T @ solution)
