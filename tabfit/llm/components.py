"""Distributed connected components for graphs of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from tabfit.llm.steps import skew_join
from tabfit.llm.storage import stored


def connected_components(pairs: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node reachable over the edges ``a``-``b``.

    The root (smallest node) of each component is omitted from the result.

    Each node's parent is the minimum of its smaller neighbours. An iteration points every node at its
    grandparent and moves its other edges to the parents, halving path lengths until only stars remain
    (Liu and Tarjan, "Simple concurrent connected components algorithms", 2022). The edge count never
    grows, no task collects a node's neighbours, and every iteration is materialised. Components that are
    already stars, as most duplicate groups are, skip the iterations.
    """
    edges = stored(_canonicalise_edges(pairs))
    inner_nodes = stored(_find_inner_nodes(edges))
    if inner_nodes.isEmpty():
        return edges.withColumnRenamed("neighbour", "component")
    star_edges, edges = _split_star_edges(edges, inner_nodes)
    while not inner_nodes.isEmpty():
        parents = edges.groupBy("node").agg(F.min("neighbour").alias("parent"))
        neighbour_parents = parents.select(
            col("node").alias("neighbour"), col("parent").alias("beyond")
        )
        joined = skew_join(
            skew_join(edges, parents, "node"), neighbour_parents, "neighbour", "left"
        )
        src = when(col("neighbour") == col("parent"), col("node")).otherwise(
            col("parent")
        )
        edges = stored(
            _canonicalise_edges(
                joined.select(
                    src.alias("a"), coalesce("beyond", "neighbour").alias("b")
                )
            )
        )
        inner_nodes = _find_inner_nodes(edges)
    return star_edges.union(edges).withColumnRenamed("neighbour", "component")


def merge_components(components: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Update the components with new edges ``a``-``b``, which must connect only roots or isolated nodes."""
    merges = connected_components(new_edges)
    root_mapping = merges.selectExpr("node AS component", "component AS merged").hint(
        "merge"
    )
    joined = skew_join(components, root_mapping, "component", "left")
    return stored(
        joined.select("node", coalesce("merged", "component").alias("component")).union(
            merges
        )
    )


def _canonicalise_edges(pairs: DataFrame) -> DataFrame:
    """Orient edges from the larger ``node`` to the smaller ``neighbour``, dropping self-loops and duplicates."""
    return (
        pairs.filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS neighbour")
        .distinct()
    )


def _find_inner_nodes(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with a smaller neighbour and degree above 1. If there are none, all components are stars."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, neighbour, false) AS (node, is_greater)"
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_greater").alias("has_smaller"), count("*").alias("degree")
    )
    return degrees.filter("has_smaller AND degree > 1").select("node")


def _split_star_edges(edges: DataFrame, inner_nodes: DataFrame) -> list[DataFrame]:
    """Split the edges into those of components that are already stars around their root, and the rest."""
    smaller_neighbours = edges.join(inner_nodes.hint("merge"), "node").select(
        "neighbour"
    )
    non_star_nodes = (
        smaller_neighbours.union(inner_nodes)
        .distinct()
        .withColumn("unsettled", lit(True))
    )
    flagged_edges = stored(
        skew_join(edges, non_star_nodes.hint("merge"), "neighbour", "left")
    )
    return [
        flagged_edges.filter(condition).drop("unsettled")
        for condition in ("unsettled IS NULL", "unsettled")
    ]
