"""Explain each claim's prediction as feature contributions relative to the mean prediction.

Every node has an expected output over the claims that reach it. The change in that expectation from
a node to its child is attributed to the node's split feature. A claim's contributions therefore
sum to its prediction minus the mean prediction.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline

from tabfit.models.stored import StoredModel, Tree
from tabfit.operators.frames import deduplicate_by_key


def compute_top_contributions(
    model: StoredModel, background_df: DataFrame, df: DataFrame, count: int = 3
) -> DataFrame:
    """Return the ``count`` features with the largest absolute ``effect`` for each claim in ``df``.

    Effects are relative to the mean prediction over ``background_df``.
    """
    features = model.features()
    leaf_counts = [{} for _ in model.trees]
    leaves_df = background_df.select(inline(model.leaves_reached()))
    for tree_idx, leaf, n_rows in leaves_df.groupBy("tree", "leaf").count().collect():
        leaf_counts[tree_idx][leaf] = n_rows
    lookups = [
        _compute_leaf_contributions(tree, counts, features)
        for tree, counts in zip(model.trees, leaf_counts, strict=True)
    ]
    count = min(count, len(features))

    def explain_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            leaves = batch["leaves"].flatten().to_numpy().reshape(len(batch), -1)
            effects = sum(
                rows[np.searchsorted(leaf_ids, leaves[:, i])]
                for i, (leaf_ids, rows) in enumerate(lookups)
            )
            top_idx = np.argsort(-abs(effects), axis=1, kind="stable")[:, :count]
            yield pa.record_batch(
                {
                    "id": np.repeat(batch["id"].to_numpy(), count),
                    "place": np.tile(
                        np.arange(1, count + 1, dtype=np.int32), len(batch)
                    ),
                    "feature": pa.array(features, pa.string()).take(top_idx.ravel()),
                    "effect": np.take_along_axis(effects, top_idx, axis=1).ravel(),
                }
            )

    claims_df = deduplicate_by_key(
        df.select(
            col("id").cast("long"), model.leaves_reached()["leaf"].alias("leaves")
        ),
        "id",
    )
    return claims_df.mapInArrow(
        explain_batches, "id bigint, place int, feature string, effect double"
    )


def _compute_leaf_contributions(
    tree: Tree, leaf_counts: dict[int, int], features: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted leaf numbers and, for each leaf, the feature contributions along its decision path."""
    n_rows = {leaf: leaf_counts.get(leaf, 0) for leaf in tree.leaves()}
    expected = {leaf: tree.weight * tree.nodes[leaf].value for leaf in n_rows}
    for node_no in sorted(tree.splits(), reverse=True):
        left, right = 2 * node_no, 2 * node_no + 1
        n_rows[node_no] = n_rows[left] + n_rows[right]
        left_share = n_rows[left] / n_rows[node_no] if n_rows[node_no] else 0.5
        expected[node_no] = (
            left_share * expected[left] + (1 - left_share) * expected[right]
        )

    leaves = sorted(tree.leaves())
    effects = np.zeros((len(leaves), len(features)))
    for row, node_no in zip(effects, leaves, strict=True):
        while parent := node_no // 2:
            row[features.index(tree.nodes[parent].feature)] += (
                expected[node_no] - expected[parent]
            )
            node_no = parent
    return np.array(leaves), effects
