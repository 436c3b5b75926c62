"""Approximate nearest neighbour search by cosine similarity, using a random-projection forest and exact re-ranking.

The trees are built on a sample and broadcast. Each vector is assigned to one leaf per tree, each
query probes the first leaves from its priority queue, and candidates are scored exactly within each leaf.
The number of probes is calibrated against brute-force search, so the target recall holds for any data,
while runtime depends on how clustered the data are. Trees are processed in rounds, so only two
shuffled copies of the vectors are on disk at a time, regardless of the number of trees.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    count,
    dense_rank,
    desc,
    explode,
    lit,
    mode,
    pmod,
    sequence,
    shiftright,
    size,
    xxhash64,
)

from tabfit.llm.arrays import to_list_array
from tabfit.llm.projection_forest import ProjectionForest
from tabfit.llm.steps import (
    Batches,
    bounded_sample,
    map_batches,
    deduplicate_by_key,
    apply_arrow_udf,
)
from tabfit.llm.storage import stored, materialise_with_cleanup
from tabfit.operators.frames import create_small_dataframe, top_per_group

RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"

_SCORE_SCHEMA = "query_id long, vec_id long, score double"
# Minimum number of sample vectors used to estimate a leaf's bounds.
_SAMPLE_PER_LEAF = 8
_TREES_PER_ROUND = 2
# Generous upper bound on the rounding difference between the matrix-product cosine and the final score.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class NeighbourSearch:
    """Finds each query's ``k`` nearest vectors.

    The trees are built on at most ``sample_size`` vectors. Up to ``trial_queries`` queries are run by
    brute force to calibrate how many leaves must be probed to reach the target ``recall``. A task
    compares about ``cell_rows`` vectors with as many queries at a time, regardless of leaf size.
    """

    k: int = 5
    n_trees: int = 8
    recall: float = 0.97
    sample_size: int = 32_768
    trial_queries: int = 256
    cell_rows: int = 2_048
    seed: int = 0

    def __post_init__(self):
        counts = (
            self.k,
            self.n_trees,
            self.sample_size,
            self.trial_queries,
            self.cell_rows,
        )
        if min(counts) < 1 or not 0 < self.recall <= 1:
            raise ValueError(
                "all counts must be positive, and recall above 0 and at most 1"
            )

    def find(self, vectors: DataFrame, queries: DataFrame) -> DataFrame:
        """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` (double-precision cosine similarity).

        Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. A query never matches
        its own id, and ties go to the smaller id. Rows with a null id are dropped, as are vectors that are
        null, zero, contain a null or non-finite value, or differ from the most common dimension. Duplicate
        ids are resolved by keeping the greatest vector. The result is empty if either input is empty.
        """
        return materialise_with_cleanup(
            vectors.sparkSession, partial(self._search, vectors, queries)
        )

    def _search(self, vectors: DataFrame, queries: DataFrame) -> DataFrame:
        spark = vectors.sparkSession
        vectors, queries = _filter_valid_vectors(vectors, queries)
        # Only the first k copies of a vector can be neighbours. Keep one extra in case the query is among them.
        candidates = stored(_limit_duplicate_vectors(vectors, self.k + 1))
        queries = stored(queries)
        n_rows = candidates.count()
        n_queries = queries.count()
        if not (n_rows and n_queries):
            return create_small_dataframe(spark, [], RESULT_SCHEMA)

        sample = (
            bounded_sample(candidates, "vec_id", n_rows, self.sample_size)
            .toArrow()
            .sort_by("vec_id")
        )
        n_leaves = min(
            math.sqrt(n_rows) / 2, len(sample) / _SAMPLE_PER_LEAF, n_rows / (4 * self.k)
        )
        depth = int(math.log2(max(n_leaves, 1)))
        forest = ProjectionForest.grow(
            _l2_normalise(sample["embedding"]), self.n_trees, depth, self.seed
        )
        query_sample = bounded_sample(
            queries, "vec_id", n_queries, self.trial_queries
        ).toArrow()
        n_probes = self._visits_needed(forest, candidates, query_sample)
        broadcast_forest = spark.sparkContext.broadcast(tuple(forest))

        def assign_leaves(embeddings: pa.Array) -> pa.Array:
            return _matrix_to_list_array(
                ProjectionForest(*broadcast_forest.value).leaves(
                    _l2_normalise(embeddings)
                )
            )

        def probe_leaves(embeddings: pa.Array) -> pa.Array:
            search = ProjectionForest(*broadcast_forest.value).search
            return _matrix_to_list_array(
                np.array(
                    [
                        list(islice(search(query), n_probes))
                        for query in _l2_normalise(embeddings)
                    ],
                    np.int32,
                )
            )

        indexed = stored(
            candidates.withColumn(
                "leaves",
                apply_arrow_udf(candidates, assign_leaves, "array<int>", "embedding"),
            )
        )
        routed = stored(
            queries.withColumn(
                "leaves",
                apply_arrow_udf(queries, probe_leaves, "array<int>", "embedding"),
            )
        )
        block_counts = stored(
            self._parts_per_leaf(indexed, "row").join(
                self._parts_per_leaf(routed, "query"), "leaf"
            )
        )
        top_k = create_small_dataframe(spark, [], RESULT_SCHEMA)
        for tree in range(0, self.n_trees, _TREES_PER_ROUND):
            leaves = block_counts.filter(
                shiftright("leaf", depth).between(tree, tree + _TREES_PER_ROUND - 1)
            )
            top_k = stored(
                _select_top_k(
                    _score_leaves(indexed, routed, leaves, self.k).union(
                        top_k.drop("rank")
                    ),
                    self.k,
                )
            )
        return top_k

    def _visits_needed(
        self, forest: ProjectionForest, vectors: DataFrame, queries: pa.Table
    ) -> int:
        """Return the number of leaves the sampled queries must probe to reach the target ``recall``."""
        scores = map_batches(
            vectors,
            partial(_search_brute_force, queries=queries, k=self.k),
            _SCORE_SCHEMA,
        )
        # Safe to broadcast and collect: at most k rows per sampled query.
        ground_truth = vectors.join(
            broadcast(_select_top_k(scores, self.k)), "vec_id"
        ).toArrow()
        if not len(ground_truth):
            return self.n_trees
        neighbour_leaves = forest.leaves(_l2_normalise(ground_truth["embedding"]))
        query_ids = ground_truth["query_id"].to_numpy()
        first_hit_ranks = [
            np.argsort(list(forest.search(query)))[
                neighbour_leaves[query_ids == query_id]
            ].min(axis=1)
            for query_id, query in zip(
                queries["vec_id"].to_numpy(),
                _l2_normalise(queries["embedding"]),
                strict=True,
            )
        ]
        return max(
            int(
                np.quantile(
                    np.concatenate(first_hit_ranks), self.recall, method="higher"
                )
            )
            + 1,
            self.n_trees,
        )

    def _parts_per_leaf(self, df: DataFrame, name: str) -> DataFrame:
        n_blocks = ceil(count("*") / self.cell_rows).alias(f"n_{name}_parts")
        return df.select(explode("leaves").alias("leaf")).groupBy("leaf").agg(n_blocks)


def _score_leaves(
    vectors: DataFrame, queries: DataFrame, block_counts: DataFrame, k: int
) -> DataFrame:
    """Split the vectors and queries of each leaf in ``block_counts`` into blocks, and score every block pair."""

    def group_by_block(df: DataFrame, salt_col: str, other_salt_col: str):
        # Safe to broadcast: block_counts has one row per leaf, so it is bounded by the sample size.
        exploded = df.select(
            "vec_id", "embedding", explode("leaves").alias("leaf")
        ).join(broadcast(block_counts), "leaf")
        salted = exploded.withColumn(
            salt_col, pmod(xxhash64("vec_id"), col(f"n_{salt_col}s"))
        )
        replicated = salted.withColumn(
            other_salt_col, explode(sequence(lit(0), col(f"n_{other_salt_col}s") - 1))
        )
        return replicated.drop("n_row_parts", "n_query_parts").groupBy(
            "leaf", "row_part", "query_part"
        )

    cogrouped = group_by_block(queries, "query_part", "row_part").cogroup(
        group_by_block(vectors, "row_part", "query_part")
    )
    return cogrouped.applyInArrow(
        lambda query_block, vector_block: pa.table(
            _find_nearest(query_block, vector_block, k)
        ),
        _SCORE_SCHEMA,
    )


def _filter_valid_vectors(
    vectors: DataFrame, queries: DataFrame
) -> tuple[DataFrame, DataFrame]:
    def add_square(acc: Column, value: Column) -> Column:
        return acc + value.cast("double") * value

    # A null component makes the sum null, and Spark sorts NaN above infinity.
    has_valid_norm = aggregate("embedding", lit(0.0), add_square).between(
        math.ulp(0), np.finfo(float).max.item()
    )
    inputs = [
        df.select(col("vec_id").cast("long"), "embedding").dropna()
        for df in (vectors, queries)
    ]
    dimension = (
        inputs[0]
        .filter(has_valid_norm)
        .agg(mode(size("embedding"), deterministic=True))
        .first()[0]
        or 0
    )
    is_valid = has_valid_norm & (size("embedding") == dimension)
    return tuple(
        deduplicate_by_key(df.filter(is_valid), "vec_id", "embedding") for df in inputs
    )


def _limit_duplicate_vectors(vectors: DataFrame, max_copies: int) -> DataFrame:
    """Keep the smallest ids per distinct vector. The key starts with a hash so that sorting rarely compares arrays."""
    hashed = vectors.withColumn("hash", xxhash64("embedding"))
    return top_per_group(
        hashed, ["hash", "embedding"], [col("vec_id")], max_copies
    ).drop("hash", "place")


def _select_top_k(scores: DataFrame, k: int) -> DataFrame:
    """Return the top k matches per query. A pair found in several leaves has identical scores, so it gets one rank."""
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        scores.select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(col("rank") <= k)
        .distinct()
    )


def _search_brute_force(batches: Batches, queries: pa.Table, k: int) -> Batches:
    for batch in filter(len, batches):
        yield pa.record_batch(_find_nearest(queries, batch, k))


def _find_nearest(
    queries: pa.Table, vectors: pa.Table | pa.RecordBatch, k: int
) -> dict[str, np.ndarray]:
    """Return each query's k nearest vectors. A matrix product selects candidates, which are then rescored pairwise."""
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = vectors["vec_id"].to_numpy()
    if not (len(queries) and len(vectors)):
        return {"query_id": query_ids[:0], "vec_id": vec_ids[:0], "score": np.zeros(0)}
    query_matrix = _to_matrix(queries["embedding"])
    vec_matrix = _to_matrix(vectors["embedding"])
    query_norms = _row_norms(query_matrix)
    vec_norms = _row_norms(vec_matrix)
    approx_scores = (query_matrix / query_norms[:, None]) @ (
        vec_matrix / vec_norms[:, None]
    ).T
    approx_scores[query_ids[:, None] == vec_ids] = -np.inf
    cutoff_idx = max(len(vec_matrix) - k, 0)
    cutoffs = np.maximum(
        np.partition(approx_scores, cutoff_idx, axis=1)[:, cutoff_idx], -2.0
    )
    query_idx, vec_idx = np.nonzero(
        approx_scores >= cutoffs[:, None] - _ROUNDING_TOLERANCE
    )
    scores = np.zeros(len(query_idx))
    for left, right in zip(query_matrix.T, vec_matrix.T, strict=True):
        scores += left[query_idx] * right[vec_idx]
    scores /= query_norms[query_idx] * vec_norms[vec_idx]
    order = np.lexsort((vec_ids[vec_idx], -scores, query_idx))
    top_k = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
    return {
        "query_id": query_ids[query_idx[top_k]],
        "vec_id": vec_ids[vec_idx[top_k]],
        "score": scores[top_k],
    }


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = pc.list_flatten(embeddings).to_numpy()
    return values.astype(np.float64).reshape(len(embeddings), -1)


def _row_norms(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt(np.cumsum(matrix * matrix, axis=1)[:, -1])


def _l2_normalise(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = _to_matrix(embeddings)
    return matrix / _row_norms(matrix)[:, None]


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
