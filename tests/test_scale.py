"""Tests for scalability and skew handling, using small tables."""

import re

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from tabfit.operators import array_sums, associations
from tabfit.operators.associations import compute_centred_ranks, ranked_rows
from tabfit.operators.estimates import join_actual_losses
from tabfit.operators.frames import deduplicate_by_key
from tabfit.operators.lookup import (
    BROADCAST_BYTES_SETTING,
    broadcast_if_small,
    join_lookup,
)
from tabfit.operators.running import WINDOW_ROWS_SETTING, running_sums
from tabfit.plans.catalog import ready_made_jobs
from tabfit.sources.scratch import written
from tests.support import assert_same_rows, final_plan, settings

JOBS = ready_made_jobs()
MANY_PARTITIONS_SETTINGS = {
    "spark.sql.shuffle.partitions": 32,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


def max_partition_rows(df) -> int:
    return (
        df.select(spark_partition_id().alias("partition"), "*")
        .toPandas()
        .partition.value_counts()
        .max()
    )


def test_running_sums_split_skewed_group_across_partitions(spark):
    df = spark.range(6_000).selectExpr(
        "id",
        "if(id % 2 = 0, NULL, id % 7) AS kind",
        "if(id % 5 = 0, NULL, id % 11) AS amount",
    )
    window = Window.partitionBy("kind")
    expected_df = df.withColumns(
        {
            "running_amount": F.sum("amount").over(window.orderBy("id")),
            "total_amount": F.sum("amount").over(window),
        }
    )
    with settings(spark, {WINDOW_ROWS_SETTING: 200, **MANY_PARTITIONS_SETTINGS}):
        actual_df = running_sums(df, ["kind"], ["id"], "amount")
        assert_same_rows(actual_df, expected_df)
        assert max_partition_rows(actual_df) < 1_000


def test_lookup_join_avoids_skew_when_too_large_to_broadcast(spark):
    code_expr = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN 'hot and unknown' ELSE nullif(string(id % 900), '2') END"
    df = spark.range(0, 9_000, numPartitions=16).withColumn("cat1", expr(code_expr))
    lookup_df = (
        df.where("cat1 IS DISTINCT FROM 'hot and unknown'")
        .select(col("cat1").alias("code"))
        .distinct()
    )
    lookup_df = lookup_df.withColumns(
        {"column_name": lit("cat1"), "entry": F.hash("code")}
    )
    expected_df = df.withColumn(
        "found", expr("if(cat1 = 'hot and unknown', NULL, hash(cat1))")
    )
    with settings(spark, {BROADCAST_BYTES_SETTING: 1_000, **MANY_PARTITIONS_SETTINGS}):
        actual_df = join_lookup(df, lookup_df, {"cat1": "found"})
        assert_same_rows(actual_df, expected_df)
        assert "SortMergeJoin" in final_plan(actual_df)
        assert max_partition_rows(actual_df) < 1_000


@pytest.mark.parametrize(
    ("n_keys", "join"), [(10, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_broadcasts_keys_only_within_size_threshold(spark, n_keys, join):
    with settings(spark, {BROADCAST_BYTES_SETTING: 1_000}):
        assert join in final_plan(
            spark.range(500).join(
                broadcast_if_small(spark.range(n_keys)), "id", "left_anti"
            )
        )


def test_join_actual_losses_splits_hot_key_across_partitions(spark):
    estimates_df = spark.range(0, 30_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 7, id) AS id", "'one' AS source_name", "sqrt(id) AS loss"
    )
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 20_000,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 20_000,
    }
    with settings(spark, low_skew_thresholds | MANY_PARTITIONS_SETTINGS):
        pairs_df = join_actual_losses(
            estimates_df, spark.range(30_000).selectExpr("id", "sqrt(id) AS loss")
        )
        assert max_partition_rows(pairs_df) < 3_000


def test_drops_duplicates_before_shuffle(spark):
    plan = final_plan(
        deduplicate_by_key(spark.range(100).selectExpr("id % 3 AS id"), "id")
    )
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit .*Partial", plan)


def test_cross_products_aggregate_per_group_across_chunks_and_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(array_sums, "CHUNK", 4)
    df = spark.range(0, 50, numPartitions=3)
    products = array_sums.cross_products(
        df, expr("array(1D, id, id % 7, sqrt(id))"), 4, part=col("id") % 2
    )
    for part in (0, 1):
        ids = np.arange(part, 50, 2)
        matrix = np.column_stack([np.ones(25), ids, ids % 7, np.sqrt(ids)])
        assert products[part] == pytest.approx(matrix.T @ matrix)


@pytest.mark.parametrize(
    "name",
    ["sample_claims", "assemble_features", "index_categories", "pool_wide_categories"],
)
def test_sampling_and_encoding_jobs_do_not_shuffle(spark, odd_tables, name):
    assert "ShuffleQueryStage" not in final_plan(JOBS[name](spark, odd_tables))


def test_cardinality_screen_shuffles_only_hll_sketches(spark, odd_tables):
    plan = final_plan(JOBS["approx_cardinality_screen"](spark, odd_tables))
    shuffles = re.findall(r"Exchange hashpartitioning\((\w+)#\d+, \d+\).*\n(.*)", plan)
    assert len(shuffles) == plan.count("Exchange hashpartitioning") > 0
    assert all(
        key in ("column_no", "column_name") and "partial_hll_" in child_node
        for key, child_node in shuffles
    )


@pytest.mark.parametrize("width", [2, 15])
def test_ranking_uses_three_shuffles_regardless_of_column_count(spark, width):
    cells_df = spark.range(300).selectExpr(
        f"id DIV {width} AS row_no", f"id % {width} AS column_no", "id % 7 AS value"
    )
    plan = final_plan(
        ranked_rows(cells_df, written(compute_centred_ranks(cells_df)), width)
    )
    assert plan.count("Exchange") == 3


def test_ranking_scales_partitions_with_cell_count_and_preserves_session_config(
    spark, monkeypatch
):
    partition_counts = []

    def ranked_rows_spy(cells_df, ranks_df, width):
        ranked_df = ranked_rows(cells_df, ranks_df, width)
        partition_counts.extend(
            df.rdd.getNumPartitions() for df in (cells_df, ranked_df)
        )
        return ranked_df

    monkeypatch.setattr(associations, "ranked_rows", ranked_rows_spy)
    monkeypatch.setattr(associations, "CELLS_PER_TASK", 100, raising=False)
    input_df = spark.range(0, 500, numPartitions=1).selectExpr(
        "id DIV 2 AS cont1", "-sqrt(id DIV 2) AS cont2"
    )
    with settings(
        spark, MANY_PARTITIONS_SETTINGS | {"spark.sql.shuffle.partitions": 2}
    ):
        assert associations.compute_correlations(
            input_df, input_df.columns
        ).first().spearman == pytest.approx(-1)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "2"
    assert partition_counts == [10, 10]


def test_regression_metrics_prunes_claim_columns_and_avoids_broadcast(
    spark, odd_tables
):
    plan = final_plan(JOBS["regression_metrics"](spark, odd_tables))
    assert "ReadSchema: struct<id:bigint,loss:double>" in plan
    assert "Broadcast" not in plan
