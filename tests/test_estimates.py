"""Tests for blend weights (checked against NumPy) and bootstrap confidence intervals."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, sqrt, stddev_pop

from tabfit.operators.estimates import (
    get_common_claims,
    fit_least_squares_blend,
    bootstrap_mae_interval,
)
from tabfit.plans.evaluation import jobs
from tests.support import (
    assert_same_rows,
    read_prediction_file,
    sample_data_dir,
    settings,
)


def assert_best_blend(
    blend_df, estimates: pd.DataFrame, labelled: pd.DataFrame
) -> None:
    losses = labelled[np.isfinite(labelled.loss)].groupby("id").loss.first()
    pivoted = (
        estimates[np.isfinite(estimates.loss)]
        .pivot_table("loss", "id", "source_name")
        .dropna()
    )
    pivoted = pivoted[pivoted.index.isin(losses.index)]
    target = losses[pivoted.index].to_numpy()
    weights = np.linalg.lstsq(pivoted, target, rcond=1e-10)[0]
    actual = blend_df.toPandas().set_index("source_name").loc[pivoted.columns]
    assert set(actual.n_claims) == {len(pivoted)}
    assert actual.weight.tolist() == pytest.approx(weights, rel=1e-7, abs=1e-9)
    assert actual.source_rmse.tolist() == pytest.approx(
        np.sqrt((pivoted.sub(target, axis=0) ** 2).mean()).tolist()
    )
    assert actual.blend_rmse.to_numpy() == pytest.approx(
        np.sqrt(np.mean((pivoted @ weights - target) ** 2))
    )


def test_blend_weights_match_least_squares_solution(spark, odd_tables):
    for data_dir in (odd_tables, sample_data_dir("sf0.01")):
        tables = (
            pd.read_parquet(f"{data_dir}/{table}.parquet")
            for table in ("loss_estimates", "claims_train")
        )
        assert_best_blend(jobs.blend_weights(spark, data_dir), *tables)


@pytest.mark.parametrize("n_claims", [1, 40])
def test_collinear_sources_get_minimum_norm_weights(spark, n_claims):
    losses, first, second = np.random.default_rng(3).uniform(1, 900, (3, n_claims))
    wide_estimates = pd.DataFrame(
        {"first": first, "tripled": 3 * first, "second": second, "zero": 0.0}
    )
    estimates = wide_estimates.reset_index(names="id").melt(
        "id", var_name="source_name", value_name="loss"
    )
    labelled = pd.DataFrame({"id": range(n_claims), "loss": losses})
    blend_df = fit_least_squares_blend(
        get_common_claims(
            spark.createDataFrame(estimates), spark.createDataFrame(labelled)
        )
    )
    assert_best_blend(blend_df, estimates, labelled)


def test_blend_is_empty_without_common_claims(spark):
    estimates_df = spark.sql(
        "SELECT * FROM VALUES (1L, 'one', 5D), (1L, 'other', NULL) AS t(id, source_name, loss)"
    )
    assert fit_least_squares_blend(
        get_common_claims(estimates_df, spark.sql("SELECT 1L AS id, 4D AS loss"))
    ).isEmpty()


def test_bootstrap_interval_matches_normal_approximation_regardless_of_partitioning(
    spark,
):
    pairs_df = spark.range(30_000).selectExpr(
        "if(id < 2000, 'tied', 'distinct') AS source_name",
        "if(id < 2000, id % 3, 1000 * sin(id)) AS loss",
        "0D AS estimate",
    )
    intervals = bootstrap_mae_interval(pairs_df).toArrow()
    std_errors = pairs_df.groupBy("source_name").agg(
        stddev_pop(F.abs("loss")) / sqrt(count("*"))
    )
    std_errors = dict(std_errors.collect())
    for row in intervals.to_pylist():
        std_error = std_errors[row["source_name"]]
        assert row["mae_low"] == pytest.approx(
            row["mae"] - 1.96 * std_error, abs=0.6 * std_error
        )
        assert row["mae_high"] == pytest.approx(
            row["mae"] + 1.96 * std_error, abs=0.6 * std_error
        )
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        assert_same_rows(bootstrap_mae_interval(pairs_df.repartition(5)), intervals)


def test_bootstrap_interval_contains_exact_mae(spark, odd_tables):
    intervals_df = jobs.mae_bootstrap_interval(spark, odd_tables).where(
        "mae BETWEEN mae_low AND mae_high"
    )
    columns = "source_name", "n_pairs", "mae"
    assert_same_rows(
        intervals_df.select(*columns),
        jobs.regression_metrics(spark, odd_tables).select(*columns),
    )


def test_export_writes_single_file_and_never_overwrites(spark, odd_tables, tmp_path):
    exported = dict(jobs.submission_export(spark, odd_tables, str(tmp_path)).collect())
    assert (
        read_prediction_file(tmp_path / "predictions").set_index("id").loss.to_dict()
        == exported
    )
    with pytest.raises(FileExistsError):
        jobs.submission_export(spark, odd_tables, str(tmp_path))
