"""Tests that sketch-based approximations are within tolerance of the exact results."""

import numpy as np
import pandas as pd
import pytest

from tabfit import claims
from tabfit.operators.profiling import estimate_cardinalities, quantile_edges
from tabfit.plans.exploration import jobs
from tests.support import sample_data_dir


@pytest.fixture(params=["odd", "sample"])
def data_dir(request, odd_tables):
    return odd_tables if request.param == "odd" else sample_data_dir("sf0.1")


def filter_finite(values: pd.Series) -> pd.Series:
    return values[np.isfinite(values)]


def assert_near_quantile(
    value: float, values: np.ndarray, probability: float, tolerance: float
) -> None:
    assert value in values
    assert (values < value).sum() <= (probability + tolerance) * len(values) + 1
    assert (values <= value).sum() >= (probability - tolerance) * len(values) - 1


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    pdf = pd.concat(
        pd.read_parquet(f"{data_dir}/claims_{table}.parquet")
        for table in ("train", "test")
    )
    estimates = jobs.approx_cardinality_screen(spark, data_dir).collect()
    assert sorted(row.column_name for row in estimates) == sorted(
        claims.get_feature_columns(pdf.columns)
    )
    for column, estimate, exceeds_max_bins in estimates:
        exact = (
            pdf[column] if claims.is_category(column) else filter_finite(pdf[column])
        ).nunique()
        assert estimate == pytest.approx(exact, rel=0.03)
        assert exceeds_max_bins == (estimate > 32)


def test_approx_bin_edges_are_within_tolerance(spark, data_dir):
    pdf = pd.read_parquet(
        f"{data_dir}/claims_train.parquet", columns=[*claims.NUMERIC_COLUMNS, "loss"]
    )
    edges = jobs.approx_numeric_quantiles(spark, data_dir).collect()
    assert len(edges) == 15 * 31
    for column, edge_no, n_values, edge in edges:
        values = filter_finite(pdf[column]).to_numpy()
        assert n_values == len(values)
        assert_near_quantile(edge, values, edge_no / 32, 0.001)


def test_approx_loss_quantiles_by_category_are_within_tolerance(spark, data_dir):
    pdf = pd.read_parquet(
        f"{data_dir}/claims_train.parquet",
        columns=[*claims.HIGH_CARDINALITY_COLUMNS, "loss"],
    )
    melted_pdf = pdf[np.isfinite(pdf.loss)].melt("loss").fillna({"value": ""})
    groups = {
        key: losses.to_numpy()
        for key, losses in melted_pdf.groupby(["variable", "value"]).loss
    }
    for row in jobs.approx_loss_quantiles_by_category(spark, data_dir).collect():
        losses = groups.pop((row.column_name, row.code or ""))
        assert row.n_rows == len(losses)
        for percentile in (50, 90, 99):
            assert_near_quantile(row[f"p{percentile}"], losses, percentile / 100, 0.002)
    assert not groups


def test_handles_all_null_and_all_nan_columns(spark):
    df = spark.sql("SELECT string(NULL) AS cat1, double('NaN') AS cont1")
    assert sorted(estimate_cardinalities([df]).collect()) == [
        ("cat1", 0, False),
        ("cont1", 0, False),
    ]
    assert quantile_edges(df, ["cont1"]).isEmpty()
