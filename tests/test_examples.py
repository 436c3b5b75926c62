"""Tests that claims are packed compactly for the shuffle, preserving their values and sort order."""

from itertools import product

import numpy as np
import pytest

from tabfit.models.examples import encode, pack_examples, stage_examples
from tabfit.models.features import FeatureSpace
from tabfit.operators.frames import create_small_dataframe
from tests.support import final_plan


def test_packs_100_categorical_columns_into_four_bigints(spark):
    codes = {f"cat{i}": ["A", "B"] for i in range(1, 101)}
    df = spark.range(20).selectExpr(
        "id", *(f"if(hash(id, '{name}') > 0, 'A', 'B') AS {name}" for name in codes)
    )
    space = FeatureSpace(list(codes), codes)
    packed_df = pack_examples(space, df)
    assert [dtype for _, dtype in packed_df.drop("id").dtypes] == ["bigint"] * 4
    assert (
        packed_df.select(space.unpacked_values()).collect()
        == df.select(space.values()).collect()
    )


@pytest.mark.parametrize("pooled", [False, True])
def test_packs_categories_without_floating_point_operations(spark, pooled):
    df = spark.range(3).selectExpr("id", "string(id) AS cat1")
    assert "double" not in final_plan(
        pack_examples(FeatureSpace(["cat1"], {"cat1": ["0", "1"]}, pooled), df)
    )


@pytest.mark.parametrize(
    "options", [{}, {"pooled": True}, {"unknown_index": -1}], ids=str
)
def test_staging_preserves_and_sorts_by_feature_values(spark, options):
    combinations = product(
        ["B", "A", "unseen", None],
        [0.5, -1.0, float("inf"), None],
        ["C", "A", None],
        ["A", None],
    )
    schema = "id long, cat1 string, cont1 double, cat2 string, cat3 string, loss double"
    df = create_small_dataframe(
        spark, [(7, *combination, 1.0) for combination in combinations], schema
    )
    space = FeatureSpace(
        df.columns[1:-1],
        {"cat1": ["A", "B"], "cat2": ["A", "B", "C"], "cat3": []},
        **options,
    )
    expected = [
        [row.usable, *row["values"]]
        for row in encode(space, df).orderBy("values").collect()
    ]
    actual = [
        [row.usable, *row.features.toArray()]
        for row in stage_examples(space, df).collect()
    ]
    np.testing.assert_array_equal(actual, expected)
