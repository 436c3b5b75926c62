"""A forest of random-projection trees over unit vectors."""

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class ProjectionForest(NamedTuple):
    """Complete binary trees, indexed by tree and node. The root is node 1, and node n has children 2n and 2n + 1.

    A vector goes to the right child if its projection onto the node's direction exceeds the threshold.
    Leaf ids are unique across the forest.
    """

    directions: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def grow(
        cls, sample: np.ndarray, n_trees: int, depth: int, seed: int
    ) -> "ProjectionForest":
        """Build a forest, splitting each node at the median along the line through two random vectors in it."""
        rng = np.random.default_rng(seed)
        directions = np.zeros((n_trees, 2**depth, sample.shape[1]), np.float32)
        thresholds = np.zeros((n_trees, 2**depth))
        for tree in range(n_trees):
            rows_by_node = {1: np.arange(len(sample))}
            for node in range(1, 2**depth):
                rows = rows_by_node.pop(node)
                direction = (
                    np.subtract(*sample[rng.choice(rows, 2, replace=False)])
                    if len(rows) > 1
                    else 0
                )
                if not np.any(direction):
                    direction = rng.normal(size=sample.shape[1])
                directions[tree, node] = direction / np.linalg.norm(direction)
                projections = sample[rows] @ directions[tree, node]
                thresholds[tree, node] = np.median(projections) if len(rows) else 0
                is_above = projections > thresholds[tree, node]
                rows_by_node[2 * node], rows_by_node[2 * node + 1] = (
                    rows[~is_above],
                    rows[is_above],
                )
        return cls(directions, thresholds)

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf id of each vector in each tree."""
        n_trees, n_leaves = self.thresholds.shape
        leaf_ids = np.empty((len(vectors), n_trees), np.int32)
        for tree, (directions, thresholds) in enumerate(
            zip(self.directions, self.thresholds, strict=True)
        ):
            nodes = np.ones(len(vectors), int)
            for _ in range(n_leaves.bit_length() - 1):
                nodes = 2 * nodes + (
                    (vectors * directions[nodes]).sum(axis=1) > thresholds[nodes]
                )
            leaf_ids[:, tree] = (tree - 1) * n_leaves + nodes
        return leaf_ids

    def search(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids in best-first order.

        The trees share one priority queue. A node's cost is the sum of the squared distances from
        the query to the hyperplanes that must be crossed to reach it.
        """
        n_trees, n_leaves = self.thresholds.shape
        queue = [(0.0, tree, 1) for tree in range(n_trees)]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            while node < n_leaves:
                margin = float(
                    query @ self.directions[tree, node] - self.thresholds[tree, node]
                )
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield (tree - 1) * n_leaves + node
