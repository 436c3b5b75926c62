"""Tests that ridge and gamma regression reach the optimum NumPy computes from the full design matrix."""

import numpy as np
import pandas as pd
import pytest

from tabfit import claims
from tabfit.functions import draws
from tabfit.models.ensembles import Forest
from tabfit.models.examples import prepare
from tabfit.models.linear import fit_best_ridge, fit_gamma, fit_ridge
from tabfit.severity.scoring import score_claims, score_with_saved_model
from tests.made_up import make_narrow_claims
from tests.support import sample_data_dir


@pytest.fixture(params=["odd", "sample"])
def data_dir(request, odd_tables):
    return odd_tables if request.param == "odd" else sample_data_dir("sf0.001")


def get_model_terms(pdf: pd.DataFrame) -> list[tuple[str, str]]:
    terms = [("intercept", "")]
    for column in claims.features(pdf.columns):
        if claims.is_category(column):
            counts = pdf[column].value_counts()
            terms += [
                (column, code)
                for _, code in sorted(zip(-counts, counts.index, strict=True))[1:]
            ]
        else:
            terms.append((column, ""))
    return terms


def build_design_matrix(pdf: pd.DataFrame, terms: list[tuple[str, str]]) -> np.ndarray:
    return np.column_stack(
        [
            np.ones(len(pdf)),
            *(pdf[c] == code if code else pdf[c] for c, code in terms[1:]),
        ]
    )


def solve_ridge(matrix: np.ndarray, target: np.ndarray, penalty: float) -> np.ndarray:
    penalty_matrix = np.sqrt(penalty * len(matrix)) * np.eye(matrix.shape[1])[1:]
    return np.linalg.lstsq(
        np.vstack([matrix, penalty_matrix]),
        np.append(target, np.zeros(len(penalty_matrix))),
    )[0]


def test_single_pass_cross_validation_matches_per_fold_fits(spark):
    labelled_df = spark.createDataFrame(
        make_narrow_claims(300).assign(cat4=["only here", *["A"] * 299])
    )
    space, examples_df = prepare(labelled_df)
    model, scores = fit_best_ridge(space, examples_df, [0.001, 5.0], num_folds=3)

    pdf = labelled_df.toPandas()
    folds = labelled_df.select(draws.assign_random_fold(3)).toPandas().iloc[:, 0]
    for penalty, fold_rmses in scores.rmse.items():
        for fold, rmse in enumerate(fold_rmses):
            holdout = pdf[folds == fold]
            train = pdf[folds != fold]
            terms = get_model_terms(train)
            predicted = build_design_matrix(holdout, terms) @ solve_ridge(
                build_design_matrix(train, terms), train.loss, penalty
            )
            assert rmse == pytest.approx(
                np.sqrt(np.mean((predicted - holdout.loss) ** 2))
            )
    assert scores.best == 0.001
    matrix = build_design_matrix(pdf, get_model_terms(pdf))
    predicted = (
        model.transform(examples_df)
        .orderBy("id")
        .select("prediction")
        .toPandas()
        .prediction
    )
    assert predicted.tolist() == pytest.approx(
        matrix @ solve_ridge(matrix, pdf.loss, 0.001)
    )


def test_gamma_regression_handles_extreme_loss_magnitudes(spark):
    pdf = make_narrow_claims(200)
    pdf.loc[:2, "loss"] = [1e12, 1e-9, 1e9]
    space, examples_df = prepare(spark.createDataFrame(pdf))
    scored_df = fit_gamma(space, examples_df).transform(examples_df)
    # The intercept is not penalised, so the mean ratio of loss to prediction is 1 at the optimum.
    assert scored_df.selectExpr("avg(label / prediction)").first()[0] == pytest.approx(
        1
    )


@pytest.mark.parametrize(
    ("fit", "unusable_loss"), [(fit_gamma, 0.0), (fit_ridge, np.nan)]
)
def test_unseen_code_scores_as_baseline_when_most_frequent_code_has_coefficient(
    spark, tmp_path, fit, unusable_loss
):
    pdf = pd.DataFrame(
        {
            "cat1": [*"A" * 205, *"B" * 195],
            "loss": [unusable_loss] * 20 + [3e3] * 185 + [1e3] * 195,
        }
    )
    model = fit(*prepare(spark.createDataFrame(pdf.assign(id=range(400)))))
    model.save(spark, str(tmp_path / "model"))
    test_df = spark.createDataFrame(
        pd.DataFrame({"id": [1, 2, 3], "cat1": ["A", "B", "ZZ"]})
    )
    for scored_df in (
        score_claims(model, test_df),
        score_with_saved_model(str(tmp_path / "model"), test_df),
    ):
        a, b, unseen = (prediction for _, prediction in sorted(scored_df.collect()))
        assert unseen == b < a / 2


@pytest.mark.parametrize("fit", [fit_ridge, Forest().fit], ids=["ridge", "forest"])
def test_scoring_raises_and_writes_nothing_when_training_set_was_empty(
    spark, tmp_path, fit
):
    labelled_df = spark.createDataFrame(make_narrow_claims(20))
    space, examples_df = prepare(labelled_df)
    fit(space, examples_df.where("id < 0")).save(spark, str(tmp_path / "model"))
    with pytest.raises(ValueError, match="no usable labelled claims"):
        score_with_saved_model(
            str(tmp_path / "model"), labelled_df, str(tmp_path / "out")
        )
    assert not (tmp_path / "out").exists()
