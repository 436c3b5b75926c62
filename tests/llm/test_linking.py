"""Tests that connected components and large-bucket linking preserve all edges without enumerating all pairs."""

from random import Random

import numpy as np
from pyspark.sql.functions import col

from tabfit.llm import components
from tabfit.llm.components import connected_components
from tabfit.llm.linking import linked_groups
from tabfit.llm.steps import skew_join
from tabfit.llm.storage import stored
from tabfit.operators.frames import create_small_dataframe
from tests.llm.made_up import least_reachable
from tests.support import final_plan, settings


def test_connected_components_of_path_star_cycle_and_self_loop(spark):
    path = Random(1).sample(range(-20, 20), 40)
    edges = [
        *zip(path, path[1:], strict=False),
        *((999, leaf) for leaf in range(100, 400)),
    ]
    edges += [(50, 51), (51, 52), (52, 50), (50, 51), (60, 60)]
    expected = least_reachable({node for edge in edges for node in edge}, edges)
    actual = connected_components(
        create_small_dataframe(spark, edges, "a long, b long")
    ).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_converged_components_are_not_rematerialised_every_iteration(
    spark, monkeypatch
):
    tables = []
    monkeypatch.setattr(
        components, "stored", lambda df: tables.append(stored(df)) or tables[-1]
    )
    edges = [
        *((node, node + 1) for node in range(16)),
        *((node, node + 1) for node in range(100, 2_100, 2)),
    ]
    actual = connected_components(
        create_small_dataframe(spark, edges, "a long, b long")
    ).collect()
    assert sorted(actual) == [(b, 0 if a < 100 else a) for a, b in edges]
    assert sum(table.count() for table in tables) < 3 * len(edges)


def test_new_edges_merge_existing_components(spark):
    existing = create_small_dataframe(
        spark, [(2, 1), (4, 3), (5, 3), (8, 7)], "node long, component long"
    )
    merged = components.merge_components(
        existing,
        create_small_dataframe(spark, [(3, 6), (6, 1), (9, 0)], "a long, b long"),
    )
    assert sorted(merged.collect()) == [
        (2, 1),
        (3, 1),
        (4, 1),
        (5, 1),
        (6, 1),
        (8, 7),
        (9, 0),
    ]


def test_large_bucket_uses_linear_comparisons_and_still_links_outliers(spark):
    n_comparisons = spark.sparkContext.accumulator(0)

    class SameKindVerifier:
        def __init__(self, tile):
            assert len(tile) < 300
            self.kinds = tile["kind"].to_numpy()

        def screen(self, row: int, candidates: np.ndarray) -> np.ndarray:
            return candidates

        def confirm(self, row: int, candidate: int) -> bool:
            n_comparisons.add(1)
            return self.kinds[row] == self.kinds[candidate]

    members = spark.range(3_000).selectExpr("7L AS bucket", "id AS node", "1 AS size")
    kind = col("node").isin(1_000, 2_000).cast("int")
    actual = dict(
        linked_groups(
            members, lambda nodes: nodes.withColumn("kind", kind), SameKindVerifier, 100
        ).collect()
    )
    assert actual == {node: 0 for node in range(1, 3_000) if node != 1_000} | {
        2_000: 1_000
    }
    assert n_comparisons.value < 4 * 3_000


def test_skew_join_splits_hot_key_when_joined_to_own_aggregate(spark):
    df = spark.range(0, 60_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 7, id) AS key", "sqrt(id) AS value"
    )
    skew_conf = {
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 20_000,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 20_000,
    }
    with settings(spark, skew_conf):
        assert "skew=true" in final_plan(
            skew_join(df, df.groupBy("key").count(), "key")
        )
