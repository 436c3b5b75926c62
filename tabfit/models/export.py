"""Extract the trees from a fitted Spark ML ensemble."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import GBTRegressionModel, RandomForestRegressionModel
from pyspark.sql import SparkSession

from tabfit.models.features import FeatureSpace
from tabfit.models.stored import Node, Tree
from tabfit.sources.scratch import create_scratch_folder

Ensemble = RandomForestRegressionModel | GBTRegressionModel


def export_trees(
    spark: SparkSession, ensemble: Ensemble, space: FeatureSpace
) -> list[Tree]:
    """Export the ensemble's trees, mapping feature and category indexes back to column names and codes."""
    if space.pooled:
        raise ValueError(
            "a node table cannot send gaps and rare codes left, as a model with pooled codes may"
        )
    rows_by_id = {
        (row["treeID"], row["id"]): row
        for row in _read_saved_nodes(spark, ensemble, "split.*").to_pylist()
    }
    weights = ensemble.treeWeights
    if isinstance(ensemble, RandomForestRegressionModel):
        weights = [1 / len(weights)] * len(weights)
    trees = []
    for tree_id, weight in enumerate(weights):
        nodes, stack = {}, [(1, 0)]
        while stack:
            node_no, saved_id = stack.pop()
            row = rows_by_id[tree_id, saved_id]
            nodes[node_no], children = _decode_node(row, space)
            stack += enumerate(children, 2 * node_no)
        trees.append(Tree(weight, nodes))
    return trees


def get_truncated_leaf_values(
    spark: SparkSession, ensemble: Ensemble, depths: Iterable[int]
) -> dict[int, np.ndarray]:
    """Return, for each depth, the predictions of the trees truncated at that depth, by tree and original leaf."""
    nodes = _read_saved_nodes(spark, ensemble).sort_by(
        [("treeID", "ascending"), ("id", "ascending")]
    )
    tree_ids, node_ids, predictions, left, right = (
        column.to_numpy() for column in nodes.columns
    )
    root_offsets = np.arange(len(nodes)) - node_ids
    # Nodes are numbered depth first, so the leaf order matches Spark's leaf indices.
    leaves = np.flatnonzero(left < 0)
    leaf_ids = np.arange(len(leaves)) - np.searchsorted(leaves, root_offsets[leaves])

    values_by_depth = {}
    for depth in depths:
        truncated_values = predictions.copy()
        level_nodes = np.unique(root_offsets)
        current_depth = 0
        while len(parents := level_nodes[left[level_nodes] >= 0]):
            level_nodes = np.concatenate(
                [
                    root_offsets[parents] + left[parents],
                    root_offsets[parents] + right[parents],
                ]
            )
            current_depth += 1
            if current_depth > depth:
                truncated_values[level_nodes] = np.tile(truncated_values[parents], 2)
        values_by_depth[depth] = np.zeros((tree_ids.max() + 1, leaf_ids.max() + 1))
        values_by_depth[depth][tree_ids[leaves], leaf_ids] = truncated_values[leaves]
    return values_by_depth


def _read_saved_nodes(
    spark: SparkSession, ensemble: Ensemble, *columns: str
) -> pa.Table:
    """Save the model and read back one row per node, since PySpark exposes nodes only in the saved format."""
    path = f"{create_scratch_folder(spark, 'export')}/model"
    ensemble.save(path)
    nodes = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*")
    return nodes.select(
        "treeID", "id", "prediction", "leftChild", "rightChild", *columns
    ).toArrow()


def _decode_node(row: dict, space: FeatureSpace) -> tuple[Node, list[int]]:
    """Decode a saved node to column names and category codes, and return it with its saved left and right child ids."""
    children = [row["leftChild"], row["rightChild"]]
    if row["leftChild"] < 0:
        return Node("leaf", row["prediction"]), []
    column = space.columns[row["featureIndex"]]
    split_values = row["leftCategoriesOrThreshold"]
    if column not in space.codes:
        return (
            Node("cont", row["prediction"], column, threshold=split_values[0]),
            children,
        )
    codes = space.codes[column]
    left_codes = {codes[int(index)] for index in split_values}
    # A node table routes unseen codes right. The model treats them as the most frequent code, so it must go right too.
    if codes[0] in left_codes:
        left_codes = set(codes) - left_codes
        children = children[::-1]
    return (
        Node("cat", row["prediction"], column, left_codes=tuple(sorted(left_codes))),
        children,
    )
