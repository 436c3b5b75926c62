"""Tests for rule extraction from trees, lasso rule selection, and scoring with native Spark expressions."""

import math
import re
from random import Random

import pytest
from pyspark.sql.functions import col

from tabfit.llm.quality_classifier import (
    Condition,
    RuleEnsemble,
    compute_text_statistics,
    extract_tree_rules,
)
from tabfit.operators.frames import create_small_dataframe
from tests.llm.made_up import EDGE_CASE_TEXTS, make_corpus, make_sentence
from tests.support import final_plan


def examples(seed: int) -> list[tuple[int, str]]:
    """Generate synthetic texts, corrupting each one with an odd id in one of three ways."""
    rng = Random(seed)
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", "### "),
        lambda text: text[:9] * 40,
    ]
    texts = [make_sentence(rng, rng.randint(20, 90)) for _ in range(400)]
    return [
        (doc_id, rng.choice(corruptions)(text) if doc_id % 2 else text)
        for doc_id, text in enumerate(texts)
    ]


def labels(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def model(spark):
    docs = make_corpus(
        spark,
        [*examples(1), *examples(1)[:9], (None, "no id"), (400, None)],
        "label",
        "statistics",
    )
    label_rows = [(doc_id, 1 - doc_id % 2) for doc_id in [*range(400), 0, 0, 777]]
    return RuleEnsemble.fit(
        docs,
        labels(spark, [*label_rows, (None, 1), (2, None), (400, 0)]),
        max_examples=300,
    )


def test_extracts_one_rule_per_tree_path_with_tightest_bounds():
    debug_string = """
  Tree 0 (weight 1.0):
    If (feature 0 <= 2.5)
     If (feature 0 <= 1.0E-4)
      Predict: 1.0
     Else (feature 0 > 1.0E-4)
      Predict: 0.0
    Else (feature 0 > 2.5)
     Predict: 1.0
"""
    root_left = Condition("x", False, 2.5)
    child_left = Condition("x", False, 1e-4)
    range_rule = (root_left, Condition("x", True, 1e-4))
    assert extract_tree_rules(debug_string, ["x"]) == {
        (root_left,),
        (child_left,),
        range_rule,
        (Condition("x", True, 2.5),),
    }


def test_sparse_model_classifies_held_out_documents(spark, model):
    predictions = model.predict(make_corpus(spark, examples(2))).collect()
    assert sum(row.predicted != row.doc_id % 2 for row in predictions) >= 0.97 * 400
    assert 0 < len(model.weights) < 30
    assert " if " in str(model)


def test_score_is_sigmoid_of_intercept_plus_matched_rule_weights(spark, model):
    rows = [
        *examples(3)[:30],
        *enumerate([*EDGE_CASE_TEXTS, make_sentence(Random(4), 100_000)]),
        (None, "one"),
        (4, "one"),
    ]
    docs = make_corpus(spark, rows, "score", "words").withColumn(
        "numbers", compute_text_statistics(col("text"))
    )
    predictions = model.predict(docs).collect()
    assert [(row.doc_id, row.text, row.words) for row in predictions] == [
        (*row, "mine") for row in rows
    ]
    for row in predictions:
        if not (row.text or "").strip():
            assert (row.score, row.predicted) == (0, 0)
            continue
        matched_rules = [
            rule
            for rule in model.weights
            if all(
                (row.numbers[name] > threshold) == above
                for name, above, threshold in rule
            )
        ]
        assert row.score == pytest.approx(
            1
            / (
                1
                + math.exp(
                    -model.intercept - sum(map(model.weights.get, matched_rules))
                )
            )
        )
        assert row.predicted == (row.score >= 0.5)


def test_scoring_plan_has_no_python_udf_or_shuffle(spark, model):
    plan = final_plan(model.predict(spark.range(3).selectExpr("string(id) AS text")))
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)


@pytest.mark.parametrize(
    ("known", "score"),
    [([], 0.5), ([(1, 1), (2, 1), (3, 0), (3, 1)], 0.75), ([(1, 1), (2, 0)], 0.5)],
)
def test_predicts_prior_when_features_are_uninformative(spark, known, score):
    docs = make_corpus(spark, [(doc_id, "same") for doc_id in (1, 2, 3)])
    model = RuleEnsemble.fit(docs, labels(spark, known))
    assert (
        model.predict(docs).select("score", "predicted").collect()
        == [(pytest.approx(score), 1)] * 3
    )
    assert model.predict(make_corpus(spark, [])).collect() == []
