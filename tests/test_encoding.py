"""Tests for category indexing, feature encoding and handling of unseen codes."""

import pytest
from pyspark.errors import PySparkException
from pyspark.ml import Pipeline
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array

from tabfit.models.examples import encode, stage_examples
from tabfit.models.features import (
    MISSING_VALUE_SENTINEL,
    FeatureSpace,
    CardinalityError,
)
from tabfit.operators.encoding import CategoryIndexer
from tabfit.operators.frames import create_small_dataframe
from tabfit.operators.vocabulary import extend_vocabulary, initialise_vocabulary
from tabfit.sources.committed import CommittedTable
from tests.made_up import make_narrow_claims
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def indexer(spark):
    return CategoryIndexer.fit(
        create_small_dataframe(
            spark, zip("baccabd", "xxxxxxy", strict=True), "cat1 string, cat2 string"
        )
    )


@pytest.fixture(scope="module")
def arrivals(spark):
    return create_small_dataframe(
        spark,
        [(1, "c", "y"), (2, "d", "new"), (3, None, "x")],
        "id bigint, cat1 string, cat2 string",
    )


@pytest.mark.parametrize(
    ("policy", "expected"),
    [
        ("null", [(1, [2, 1], 0), (2, [3, None], 1), (3, [None, 0], 1)]),
        ("keep", [(1, [2, 1], 0), (2, [3, 2], 1), (3, [4, 0], 1)]),
        ("skip", [(1, [2, 1], 0)]),
    ],
)
def test_policies_for_unknown_codes(indexer, arrivals, policy, expected):
    assert sorted(indexer.index(arrivals, ["id"], policy).collect()) == expected


def test_error_policy_reports_column_name(indexer, arrivals):
    assert indexer.index(arrivals.filter("id = 1"), ["id"], "error").collect() == [
        (1, [2, 1], 0)
    ]
    for claim_id, column in [(2, "cat2"), (3, "cat1")]:
        with pytest.raises(PySparkException, match=f"unknown code in column {column}"):
            indexer.index(
                arrivals.filter(f"id = {claim_id}"), ["id"], "error"
            ).collect()


def test_rejects_unknown_policy(indexer, arrivals):
    with pytest.raises(ValueError, match="must be one of"):
        indexer.index(arrivals, ["id"], "guess")


def test_features_match_spark_ml_pipeline(spark):
    claims_df = spark.createDataFrame(make_narrow_claims(200))
    space = FeatureSpace.learn([claims_df])
    assert space.names == ["idx_cat1", "idx_cat2", "idx_cat3", "cont1", "cont2"]
    indexer = StringIndexer(inputCols=space.columns[:3], outputCols=space.names[:3])
    pipeline = Pipeline(
        stages=[indexer, VectorAssembler(inputCols=space.names, outputCol="features")]
    )
    staged_df = stage_examples(space, claims_df)
    expected_df = pipeline.fit(claims_df).transform(claims_df)
    assert_same_rows(
        *(
            df.select("id", vector_to_array("features").alias("values"))
            for df in (staged_df, expected_df)
        )
    )
    nominal_attrs = staged_df.schema["features"].metadata["ml_attr"]["attrs"]["nominal"]
    assert [(attr["idx"], attr["num_vals"]) for attr in nominal_attrs] == [
        (0, 2),
        (1, 4),
        (2, 3),
    ]


def test_overflow_policies_when_cardinality_exceeds_max_bins(spark):
    df = spark.createDataFrame(make_narrow_claims(500))
    with pytest.raises(CardinalityError, match="more than 3 codes in cat2"):
        FeatureSpace.learn([df], max_bins=3)
    assert FeatureSpace.learn([df], max_bins=3, overflow="drop").columns == [
        "cat1",
        "cat3",
        "cont1",
        "cont2",
    ]
    assert FeatureSpace.learn([df], max_bins=3, overflow="trim").codes["cat2"] == [
        "A",
        "B",
        "C",
    ]
    assert FeatureSpace.learn([df], max_bins=3, overflow="pool").codes["cat2"] == [
        "A",
        "B",
    ]


def test_only_pooled_feature_space_accepts_missing_values(spark):
    claims = [
        (1, "B", 0.5, 9.0),
        (2, "new", 0.5, 9.0),
        (3, None, 0.5, 9.0),
        (4, "A", None, 9.0),
        (5, "A", 0.5, None),
    ]
    claims += [(6, "A", float("-inf"), 9.0)]
    df = create_small_dataframe(
        spark, claims, "id bigint, cat1 string, cont1 double, loss double"
    )
    unpooled, pooled = (
        encode(
            FeatureSpace(["cat1", "cont1"], {"cat1": ["A", "B"]}, is_pooled), df
        ).collect()
        for is_pooled in (False, True)
    )
    assert {row.id: row["values"] for row in unpooled if row.usable} == {
        1: [1, 0.5],
        2: [0, 0.5],
    }
    imputed = [0, MISSING_VALUE_SENTINEL]
    assert [row["values"] for row in pooled if row.usable] == [
        [1, 0.5],
        [2, 0.5],
        [2, 0.5],
        imputed,
        imputed,
    ]


def test_extend_vocabulary_preserves_indexes_and_is_idempotent(spark, tmp_path):
    def make_feed(codes: str):
        return create_small_dataframe(
            spark, enumerate(codes), "message_id bigint, cat1 string"
        )

    table = CommittedTable(spark, str(tmp_path))
    initialise_vocabulary(table, [make_feed("mmn")])
    first_result = extend_vocabulary(table, make_feed("nnnzza")).toArrow()
    assert_same_rows(extend_vocabulary(table, make_feed("nnnzza")), first_result)
    extended_df = extend_vocabulary(table, make_feed("bbbbba"))
    assert dict(extended_df.select("code", "idx").collect()) == {
        "m": 0,
        "n": 1,
        "z": 2,
        "a": 3,
        "b": 4,
    }
