"""Tests for stored-model jobs, checked against a row-by-row reference tree scorer."""

from collections import Counter
from math import floor, log2
from statistics import fmean

import pytest

from tabfit import claims
from tabfit.models import stored
from tabfit.models.intervals import add_intervals
from tabfit.models.reasons import compute_top_contributions
from tabfit.plans.stored_models import jobs
from tabfit.sources.tables import read_table, read_tables
from tests.support import (
    assert_same_rows,
    is_finite,
    load_rows,
    read_prediction_file,
    make_reference_tree_scorer,
)


def test_partial_dependence(spark, odd_tables):
    test_rows = load_rows(odd_tables, "claims_test")
    nodes = load_rows(odd_tables, "tree_nodes")
    scorers = {
        name: make_reference_tree_scorer(nodes, name) for name in ("forest", "boosted")
    }
    expected = {
        (name, column, step): fmean(
            predict(claim | {column: step / 10}) for claim in test_rows
        )
        for name, predict in scorers.items()
        for column in claims.NUMERIC_COLUMNS
        for step in range(11)
    }
    actual = jobs.partial_dependence(spark, odd_tables).collect()
    assert len(actual) == len(expected)
    assert {row[:3]: row.mean_prediction for row in actual} == pytest.approx(
        expected, rel=1e-10
    )


def test_permutation_importance_averages_over_all_replacement_values(spark, odd_tables):
    valid_claims = [
        claim
        for claim in load_rows(odd_tables, "claims_train")
        if is_finite(claim["loss"])
    ]
    nodes = load_rows(odd_tables, "tree_nodes")
    predict = make_reference_tree_scorer(nodes, "boosted")

    def compute_mae(**overrides) -> float:
        return fmean(
            abs(predict(claim | overrides) - claim["loss"]) for claim in valid_claims
        )

    actual = jobs.permutation_importance(spark, odd_tables).collect()
    split_features = {
        node["feature"]
        for node in nodes
        if node["model_name"] == "boosted" and node["kind"] != "leaf"
    }
    assert sorted(row.feature for row in actual) == sorted(split_features)
    for feature, *metrics in actual:
        value_counts = Counter(claim[feature] for claim in valid_claims)
        permuted_mae = fmean(
            [compute_mae(**{feature: value}) for value in value_counts],
            list(value_counts.values()),
        )
        assert metrics == pytest.approx(
            [len(valid_claims), compute_mae(), permuted_mae], rel=1e-10
        )


def test_intervals_use_exact_order_statistics_of_residuals_per_band(spark, odd_tables):
    def get_band(claim: dict) -> int:
        return floor(2 * log2(max(predict(claim), 1)))

    predict = make_reference_tree_scorer(load_rows(odd_tables, "tree_nodes"), "boosted")
    train, test = (
        {row["id"]: row for row in load_rows(odd_tables, f"claims_{split}")}
        for split in ("train", "test")
    )
    residuals = [
        (get_band(row), row["loss"] - predict(row))
        for row in train.values()
        if is_finite(row["loss"])
    ]
    actual = jobs.prediction_intervals(spark, odd_tables).collect()
    assert sorted(row.id for row in actual) == sorted(test)
    for claim_id, *actual_values in actual:
        prediction = predict(test[claim_id])
        losses = sorted(
            prediction + residual
            for band, residual in residuals
            if band == get_band(test[claim_id])
        )
        n_tail = (len(losses) + 1) // 20
        bounds = [losses[n_tail - 1], losses[-n_tail]] if n_tail else [None, None]
        assert actual_values == pytest.approx([prediction, len(losses), *bounds])


def test_interval_requires_at_least_19_residuals_per_band(spark):
    calibration_df = spark.range(37).selectExpr(
        "if(id < 19, 10D, 100D) AS prediction", "double(id) AS loss"
    )
    intervals_df = add_intervals(
        spark.sql("SELECT explode(array(10D, 100D, 1000D)) AS prediction"),
        calibration_df,
    )
    assert sorted(intervals_df.collect()) == [
        (10, 19, 0, 18),
        (100, 18, None, None),
        (1000, 0, None, None),
    ]


def test_intervals_cover_90_percent_of_holdout_losses(spark):
    df = spark.range(40_000).selectExpr(
        "id", "100D + id % 997 AS prediction", "prediction * exp(randn(1)) AS loss"
    )
    intervals_df = add_intervals(df.where("id >= 20000"), df.where("id < 20000"))
    assert intervals_df.where(
        "loss BETWEEN loss_low AND loss_high"
    ).count() == pytest.approx(18_000, rel=0.015)


def test_contributions_sum_to_difference_from_mean_prediction(spark, odd_tables):
    train_df, test_df, nodes_df = read_tables(
        spark, odd_tables, "claims_train", "claims_test", "tree_nodes"
    )
    contributions_df = compute_top_contributions(
        stored.load_model(nodes_df, "boosted"), train_df, test_df, count=99
    )
    predict = make_reference_tree_scorer(load_rows(odd_tables, "tree_nodes"), "boosted")
    mean_prediction = fmean(map(predict, load_rows(odd_tables, "claims_train")))
    expected = {
        claim["id"]: predict(claim) - mean_prediction
        for claim in load_rows(odd_tables, "claims_test")
    }
    assert dict(
        contributions_df.groupBy("id").sum("effect").collect()
    ) == pytest.approx(expected)
    assert_same_rows(
        jobs.prediction_reasons(spark, odd_tables), contributions_df.where("place <= 3")
    )


def test_contributions_are_attributed_to_split_features(spark):
    splits = {
        1: stored.Node("cat", 0, "cat1", left_codes=("A",)),
        3: stored.Node("cont", 0, "cont1", 0.5),
    }
    leaves = {
        2: stored.Node("leaf", 100),
        6: stored.Node("leaf", 0),
        7: stored.Node("leaf", 400),
    }
    model = stored.StoredModel("small", [stored.Tree(1.0, splits | leaves)])
    df = spark.sql(
        "FROM VALUES (1, 'A', 0D), (2, 'A', 1D), (3, 'B', 0D), (4, 'B', 1D) AS claims(id, cat1, cont1)"
    )
    assert compute_top_contributions(model, df, df.where("id = 3")).collect() == [
        (3, 1, "cont1", -200),
        (3, 2, "cat1", 50),
    ]


def test_scoring_writes_one_file_per_model_and_never_overwrites(
    spark, odd_tables, tmp_path
):
    scored_pdf = jobs.score_stored_models(spark, odd_tables, str(tmp_path)).toPandas()
    for name, model_pdf in scored_pdf.groupby("model_name"):
        written_pdf = read_prediction_file(tmp_path / name)
        assert (
            written_pdf.set_index("id").loss.to_dict()
            == model_pdf.set_index("id").prediction.to_dict()
        )
    with pytest.raises(FileExistsError):
        jobs.score_stored_models(spark, odd_tables, str(tmp_path))


def test_loading_missing_or_oversized_model_raises(spark, odd_tables, monkeypatch):
    nodes_df = read_table(spark, odd_tables, "tree_nodes")
    with pytest.raises(ValueError, match="no model 'other'"):
        stored.load_model(nodes_df, "other")
    monkeypatch.setattr(stored, "MAX_NODES", 10)
    with pytest.raises(ValueError, match="more than 10 tree nodes"):
        stored.load_models(nodes_df)
