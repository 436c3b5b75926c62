"""Tree models stored as a table with one row per node.

The root of a tree is node 1, and node n has the children 2n (left) and 2n + 1 (right). A claim goes
left if its code is in ``left_codes`` or its numeric value is at most ``threshold``. All other values,
including null and NaN, go right. A prediction is the weighted sum of the trees' leaf values.

A model compiles to a single Spark expression, so scoring needs no join, shuffle or Python UDF.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, array, col, expr, lit, struct

from tabfit.functions import sql_text
from tabfit.operators.frames import collect_bounded, create_small_dataframe

# Models are serialised with every scoring task, so their size is checked at load time.
MAX_NODES = 250_000
NODE_SCHEMA = (
    "node_id bigint, model_name string, tree_no int, tree_weight double, node_no int, kind string, "
    "feature string, threshold double, left_codes array<string>, node_value double"
)


class Node(NamedTuple):
    kind: str
    value: float
    feature: str = ""
    threshold: float = 0.0
    left_codes: tuple[str, ...] = ()

    def goes_left_sql(self) -> str:
        column = sql_text.name(self.feature)
        if self.kind == "cont":
            return f"{column} <= {sql_text.number(self.threshold)}"
        return (
            f"{column} IN ({', '.join(map(sql_text.text, self.left_codes))})"
            if self.left_codes
            else "false"
        )


@dataclass(frozen=True)
class Tree:
    weight: float
    nodes: dict[int, Node]

    def splits(self) -> dict[int, Node]:
        return {
            node_no: node for node_no, node in self.nodes.items() if node.kind != "leaf"
        }

    def leaves(self, root: int = 1) -> list[int]:
        """Return the leaf numbers of the subtree at ``root``, from left to right."""
        return (
            [root]
            if self.nodes[root].kind == "leaf"
            else self.leaves(2 * root) + self.leaves(2 * root + 1)
        )

    def walk_sql(
        self, render_leaf: Callable[[int, Node], str], node_no: int = 1
    ) -> str:
        """Build SQL that traverses the tree, using ``render_leaf`` to generate the expression for each leaf."""
        node = self.nodes[node_no]
        if node.kind == "leaf":
            return render_leaf(node_no, node)
        left, right = (
            self.walk_sql(render_leaf, child)
            for child in (2 * node_no, 2 * node_no + 1)
        )
        return f"if({node.goes_left_sql()}, {left}, {right})"


@dataclass(frozen=True)
class StoredModel:
    name: str
    trees: list[Tree]

    def splits(self) -> list[Node]:
        return [node for tree in self.trees for node in tree.splits().values()]

    def features(self) -> list[str]:
        """Return the sorted names of the columns that the model splits on."""
        return sorted({node.feature for node in self.splits()})

    def contributions(self) -> Column:
        """Return an array of each tree's weighted leaf value, in tree order.

        Inside a higher-order function, Spark evaluates only a claim's decision path and skips code
        generation. Generated code for a whole ensemble would exceed the JVM's compilation limits.
        """
        values = (
            tree.walk_sql(lambda _, leaf: sql_text.number(leaf.value))
            for tree in self.trees
        )
        weights = sql_text.numbers(tree.weight for tree in self.trees)
        return expr(
            f"zip_with({sql_text.array(values, 'DOUBLE')}, {weights}, (leaf, weight) -> leaf * weight)"
        )

    def prediction(self) -> Column:
        return aggregate(
            self.contributions(),
            lit(0.0),
            lambda total, contribution: total + contribution,
        )

    def leaves_reached(self) -> Column:
        """Return an array of (``tree``, ``leaf``) structs: the zero-based tree index and the leaf the claim reaches."""
        leaves = sql_text.array(
            (tree.walk_sql(lambda node_no, _: str(node_no)) for tree in self.trees),
            "INT",
        )
        return expr(f"transform({leaves}, (leaf, tree) -> struct(tree, leaf))")

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Convert the model to the node table that :func:`load_models` reads."""
        rows = [
            (self.name, tree_no, tree.weight, node_no, kind, *split_fields, value)
            for tree_no, tree in enumerate(self.trees, 1)
            for node_no, (kind, value, *split_fields) in sorted(tree.nodes.items())
        ]
        return create_small_dataframe(
            spark, [(node_id, *row) for node_id, row in enumerate(rows, 1)], NODE_SCHEMA
        )


def load_models(tree_nodes: DataFrame) -> list[StoredModel]:
    """Load all models from a node table, sorted by name."""
    columns = ["model_name", "tree_no", "tree_weight", "node_no"]
    columns += ["kind", "node_value", "feature", "threshold", "left_codes"]
    rows = sorted(collect_bounded(tree_nodes.select(*columns), MAX_NODES, "tree nodes"))
    trees_by_model = {}
    for (name, _, weight), group in groupby(rows, key=lambda row: row[:3]):
        nodes = {row.node_no: Node(*row[4:-1], tuple(row.left_codes)) for row in group}
        trees_by_model.setdefault(name, []).append(Tree(weight, nodes))
    return [StoredModel(name, trees) for name, trees in trees_by_model.items()]


def load_model(tree_nodes: DataFrame, name: str) -> StoredModel:
    models = load_models(tree_nodes.filter(col("model_name") == name))
    if not models:
        raise ValueError(f"the node table has no model {name!r}")
    return models[0]


def predictions_by_model(models: list[StoredModel]) -> Column:
    """Return an array of (``model_name``, ``prediction``) structs, to score with all models in one scan."""
    return array(
        *(
            struct(lit(m.name).alias("model_name"), m.prediction().alias("prediction"))
            for m in models
        )
    )
