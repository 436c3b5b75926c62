"""Tests for random forests and boosted trees: exact results on small inputs and round trips for each model format."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from tabfit.functions import metrics
from tabfit.models.ensembles import Boosting, Forest, TreeModel
from tabfit.models.examples import (
    FIT_PARTITIONS_SETTING,
    partitions_for,
    prepare,
    stage_examples,
)
from tabfit.models.stored import StoredModel, load_model
from tabfit.severity.scoring import score_claims
from tests.made_up import make_narrow_claims
from tests.support import assert_same_rows, settings


@pytest.fixture(scope="module")
def labelled(spark):
    return spark.createDataFrame(make_narrow_claims(1_000))


@pytest.fixture(
    scope="module", params=[Forest(5, 6), Boosting(4, 3)], ids=["forest", "boosted"]
)
def model(request, labelled):
    return request.param.fit(*prepare(labelled))


def best_stump(categories: pd.Series, target: pd.Series) -> pd.Series:
    """Return each row's leaf mean for the binary split of the four categories that minimizes squared error."""
    stumps = [
        target.groupby(categories.isin(list(left))).transform("mean")
        for left in "A B C D AB AC AD".split()
    ]
    return min(stumps, key=lambda stump: ((stump - target) ** 2).sum())


def fitted_values(spark, estimator, train_pdf: pd.DataFrame) -> list[float]:
    df = spark.createDataFrame(train_pdf)
    return [
        prediction
        for _, prediction in sorted(
            score_claims(estimator.fit(*prepare(df)), df).collect()
        )
    ]


def test_boosted_stumps_treat_categories_as_unordered(spark):
    train_pdf = make_narrow_claims(400)[["id", "cat2", "loss"]]
    first_stump = best_stump(train_pdf.cat2, train_pdf.loss)
    assert set(train_pdf.cat2[first_stump == first_stump.max()]) == {"A", "C"}
    expected = first_stump + 0.1 * best_stump(
        train_pdf.cat2, 2 * (train_pdf.loss - first_stump)
    )
    assert fitted_values(
        spark, Boosting(max_iter=2, max_depth=1), train_pdf
    ) == pytest.approx(expected.tolist())


def test_seeded_forest_is_independent_of_row_order(spark):
    train_pdf = make_narrow_claims(400)
    assert fitted_values(spark, Forest(), train_pdf) == fitted_values(
        spark, Forest(), train_pdf.iloc[::-1]
    )


def test_importances_rank_informative_features_highest(model):
    importances = model.importances()
    assert list(importances) == ["cat1", "cat2", "cat3", "cont1", "cont2"]
    assert sum(importances.values()) == pytest.approx(1)
    assert min(importances["cat1"], importances["cat2"], importances["cont1"]) > max(
        importances["cat3"], importances["cont2"]
    )


def test_save_load_round_trip_preserves_predictions(spark, model, labelled, tmp_path):
    model_path = str(tmp_path / "model")
    model.save(spark, model_path)
    assert_same_rows(
        score_claims(TreeModel.load(spark, model_path), labelled),
        score_claims(model, labelled),
    )
    with pytest.raises(FileExistsError):
        model.save(spark, model_path)
    with pytest.raises(FileNotFoundError):
        TreeModel.load(spark, str(tmp_path))


def test_node_table_matches_model_predictions_including_unseen_categories(
    spark, model, labelled
):
    stored_model = load_model(model.export(spark, "mine").to_frame(spark), "mine")
    test_df = labelled.replace("D", "unseen")
    assert_same_rows(
        test_df.select("id", stored_model.prediction().alias("prediction")),
        score_claims(model, test_df),
    )


def test_spark_ml_pipeline_matches_model_predictions(spark, model, labelled, tmp_path):
    pipeline_path = str(tmp_path / "pipeline")
    model.to_pipeline(spark).save(pipeline_path)
    scored_df = PipelineModel.load(pipeline_path).transform(labelled)
    assert_same_rows(
        scored_df.select("id", "prediction"), score_claims(model, labelled)
    )


def test_fit_succeeds_with_fewer_rows_than_categories(spark, labelled):
    feature_space, examples_df = prepare(labelled)
    model = Boosting(2, 2).fit(feature_space, examples_df.where("id < 3"))
    exported_predictions_df = labelled.select(
        "id", model.export(spark, "tiny").prediction().alias("prediction")
    )
    assert_same_rows(exported_predictions_df, score_claims(model, labelled))


def test_categories_stay_unordered_with_fewer_rows_than_categories(spark, labelled):
    feature_space, _ = prepare(labelled.select("id", "cat2", "loss"))
    assert feature_space.codes["cat2"] == ["A", "B", "C", "D"]
    train_df = spark.createDataFrame(
        pd.DataFrame(
            {"id": [1, 2, 3], "cat2": ["A", "B", "C"], "loss": [9.0, 1.0, 9.0]}
        )
    )
    model = Boosting(max_iter=1, max_depth=1).fit(
        feature_space, stage_examples(feature_space, train_df)
    )
    assert sorted(score_claims(model, train_df).collect()) == [(1, 9), (2, 1), (3, 9)]


def test_forest_is_independent_of_input_partitioning_with_skewed_ids(spark):
    train_pdf = make_narrow_claims(400)
    skewed_df = spark.createDataFrame(
        pd.concat([train_pdf, *[train_pdf.head(3).assign(id=7)] * 900])
    )
    with settings(spark, {FIT_PARTITIONS_SETTING: 3}):
        prepared = [prepare(skewed_df.repartition(n)) for n in (1, 7)]
    assert [
        (examples_df.rdd.getNumPartitions(), examples_df.count())
        for _, examples_df in prepared
    ] == [(3, 3_100)] * 2
    assert_same_rows(
        *(score_claims(Forest().fit(*inputs), skewed_df) for inputs in prepared)
    )


def test_partition_count_scales_linearly_with_rows_unless_configured(spark):
    assert [
        partitions_for(spark, n_rows) for n_rows in (0, 10**5, 10**6, 10**7)
    ] == [1, 5, 50, 500]
    assert [partitions_for(spark, n_rows, fits=4) for n_rows in (10**6, 10**7)] == [
        25,
        250,
    ]
    with settings(spark, {FIT_PARTITIONS_SETTING: 0}), pytest.raises(
        ValueError, match="positive whole number"
    ):
        partitions_for(spark, 1)


@pytest.mark.parametrize(
    "options",
    [{"num_trees": 0}, {"max_depth": 31}, {"max_bins": 1}, {"num_trees": 2.5}],
)
def test_invalid_hyperparameters_are_rejected(options):
    with pytest.raises(ValueError, match="must be a whole number"):
        Forest(**options)
