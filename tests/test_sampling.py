"""Tests that samples, splits and folds have the expected sizes and are reproducible."""

from math import sqrt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, spark_partition_id

from tabfit.operators.layout import repartition_by_id, merge_partitions
from tabfit.plans.intake.jobs import sample_claims, split_and_fold_assignment
from tabfit.sources.scratch import checkpointed
from tests.support import (
    assert_same_rows,
    final_plan,
    load_rows,
    run_sql,
    sample_data_dir,
)


def assert_binomial(count: int, trials: int, probability: float) -> None:
    assert abs(count - trials * probability) < 5 * sqrt(
        trials * probability * (1 - probability)
    )


def ids_by_partition(df) -> dict[int, list[int]]:
    pdf = df.select(spark_partition_id().alias("partition"), "id").toPandas()
    return pdf.groupby("partition").id.apply(list).to_dict()


def test_sample_job_maintains_fraction_with_skewed_ids(spark, tmp_path):
    df = spark.range(40_000).selectExpr("if(id % 2 = 0, -1, id) AS id", "1D AS loss")
    df.write.parquet(str(tmp_path / "claims_train.parquet"))
    df.drop("loss").write.parquet(str(tmp_path / "claims_test.parquet"))
    sizes = (
        sample_claims(spark, str(tmp_path))
        .groupBy("origin", col("id") < 0)
        .count()
        .collect()
    )
    assert len(sizes) == 4
    for *_, size in sizes:
        assert_binomial(size, 20_000, 0.01)


def test_sample_job_is_deterministic_and_preserves_values(spark):
    data_dir = sample_data_dir("sf0.01")
    assert_same_rows(sample_claims(spark, data_dir), sample_claims(spark, data_dir))
    losses = {
        row["id"]: repr(row["loss"]) for row in load_rows(data_dir, "claims_train")
    }
    sampled_rows = sample_claims(spark, data_dir).where("origin = 'train'").collect()
    assert_binomial(len(sampled_rows), len(losses), 0.01)
    assert all(repr(row.loss) == losses[row.id] for row in sampled_rows)


def test_duplicate_ids_share_split_and_fold_assignment(spark, odd_tables):
    expected = run_sql(
        "SELECT id, count(*) AS n_copies FROM claims_train GROUP BY id", odd_tables
    )
    assert_same_rows(
        split_and_fold_assignment(spark, odd_tables).select("id", "n_copies"), expected
    )


def test_repartition_is_independent_of_input_partitioning(spark):
    first_df, second_df = (
        checkpointed(repartition_by_id(spark.range(900).repartition(n), lambda _: 4))
        for n in (1, 7)
    )
    assert ids_by_partition(first_df) == ids_by_partition(second_df)
    merged = ids_by_partition(merge_partitions(first_df, 2))
    assert merged == ids_by_partition(merge_partitions(second_df, 2))
    assert sorted(merged[0] + merged[1]) == list(range(900))


def test_repartition_from_few_to_many_partitions_uses_intermediate_shuffle(spark):
    df = spark.range(0, 5_000, numPartitions=2)
    repartitioned_df = repartition_by_id(df, lambda _: 230)
    shuffles = [
        line for line in final_plan(repartitioned_df).splitlines() if "Exchange" in line
    ]
    assert [", 200)" in line for line in shuffles] == [False, True]
    expected_df = df.repartitionById(
        230, pmod(F.hash("id"), lit(230))
    ).sortWithinPartitions("id")
    assert ids_by_partition(repartitioned_df) == ids_by_partition(expected_df)


def test_repartition_spreads_hot_key_across_partitions(spark):
    df = spark.range(0, 60_000, numPartitions=40).selectExpr(
        "if(id % 3 = 0, 7, id) AS id"
    )
    sizes = [
        len(ids)
        for ids in ids_by_partition(repartition_by_id(df, lambda _: 10)).values()
    ]
    assert sum(sizes) == 60_000
    assert max(sizes) < 10_000
