"""Cluster items that share a hash bucket and pass a similarity check, without materialising the pairs.

Only connectivity matters, so pairs already in the same component are skipped. A bucket of a million
near-duplicates therefore takes about a million comparisons, without missing any edge that affects the result.

1. Each bucket selects a *hub*: the member with the most bucket overlap with other items. Buckets with the
   same hub merge into one *candidate group*, so an item is usually shuffled once, however many buckets it is in.
2. Each group is split into *tiles* that fit in a task, each including the hub. Items are linked within each tile.
3. In a group with several tiles, the members outside its largest component are then compared with
   all other members, again tile by tile.

Dissimilar items that share a bucket still require all pairwise comparisons. A *prefilter* handles those in bulk.
"""

from collections.abc import Callable
from functools import partial
from itertools import accumulate, pairwise
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tabfit.llm.arrays import run_offsets, rebatch_by_key
from tabfit.llm.components import connected_components, merge_components
from tabfit.llm.steps import Batches, skew_join, map_batches
from tabfit.llm.storage import stored

# Approximate item and byte limits per tile; whichever is reached first applies.
TILE_ITEMS = 512
TILE_BYTES = 2**20
# Maximum number of rows per tile whose candidate pairs are passed to the prefilter in one call.
_ROWS_PER_ROUND = 96
_TILES_PER_TASK = 32

# Takes pairs as two arrays of row indices and returns False only for pairs that the exact check would reject.
PairPrefilter = Callable[[np.ndarray, np.ndarray], np.ndarray]


class SimilarityVerifier(Protocol):
    """Determines which rows in a tile are similar."""

    def screen(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates that pass a cheap check against ``row``."""

    def confirm(self, row: int, candidate: int) -> bool:
        """Return whether the pair passes the exact similarity check."""


def linked_groups(
    members: DataFrame,
    details_of: Callable[[DataFrame], DataFrame],
    judge_for: Callable[[pa.RecordBatch], SimilarityVerifier],
    tile_items: int = TILE_ITEMS,
    sieve_for: Callable[[pa.RecordBatch], PairPrefilter] | None = None,
) -> DataFrame:
    """Return each non-root ``node`` with its ``component``, the smallest node id in its connected component.

    ``members`` has one row per ``node`` and ``bucket``, with the node's ``size`` in bytes.
    ``details_of`` maps a DataFrame of nodes to one with the columns that the verifier needs.
    ``sieve_for`` builds a prefilter for the rows of several tiles; it does not affect the result.
    """
    weight = least(
        greatest(col("size") * (tile_items / TILE_BYTES), lit(1.0)), lit(tile_items)
    )
    groups = stored(
        _build_candidate_groups(members).select(
            "hub", "node", ceil(weight).alias("weight")
        )
    )
    details = stored(details_of(groups.select("node").distinct()))

    def find_edges(tiles: DataFrame, n_partitions: int | None = None) -> DataFrame:
        enriched = skew_join(tiles, details, "node")
        enriched = (
            enriched.repartition(n_partitions, "tile")
            if n_partitions
            else enriched.repartition("tile")
        )
        ordered = enriched.sortWithinPartitions(
            "tile", "passive", col("node") != col("hub"), "node"
        )
        return map_batches(
            ordered,
            partial(_link_tiles, judge_for=judge_for, sieve_for=sieve_for),
            "a long, b long",
        )

    tile_counts = groups.groupBy("hub").agg(
        ceil(F.sum("weight") / tile_items).alias("n_tiles")
    )
    components = connected_components(
        find_edges(_build_hub_tiles(skew_join(groups, tile_counts, "hub")))
    )
    multi_tile_groups = skew_join(
        groups, tile_counts.filter(col("n_tiles") > 1), "hub", "left_semi"
    )
    if multi_tile_groups.isEmpty():
        return components
    labelled = multi_tile_groups.join(components, "node", "left").withColumn(
        "label", coalesce("component", "node")
    )
    unmatched_tiles = stored(_build_unmatched_tiles(stored(labelled), tile_items))
    if not (n_rows := unmatched_tiles.count()):
        return components
    # These tiles are small but compute-heavy, so Spark's size-based partitioning would create too few tasks.
    n_partitions = max(
        n_rows // (_TILES_PER_TASK * TILE_ITEMS),
        2 * members.sparkSession.sparkContext.defaultParallelism,
    )
    return merge_components(components, find_edges(unmatched_tiles, n_partitions))


def _build_candidate_groups(members: DataFrame) -> DataFrame:
    bucket_sizes = members.groupBy("bucket").count().filter(col("count") > 1)
    total_bucket_size = F.sum("count").over(Window.partitionBy("node"))
    candidates = stored(
        skew_join(members, bucket_sizes, "bucket").withColumn(
            "reach", total_bucket_size
        )
    )
    hubs = candidates.groupBy("bucket").agg(
        F.min(struct(-col("reach"), "node"))["node"].alias("hub")
    )
    return (
        skew_join(candidates, hubs, "bucket").select("hub", "node", "size").distinct()
    )


def _build_hub_tiles(groups: DataFrame) -> DataFrame:
    tile_id = xxhash64("hub", pmod(xxhash64("node"), col("n_tiles")))
    tiles = groups.select(
        tile_id.alias("tile"), "hub", explode(array("node", "hub")).alias("node")
    ).distinct()
    return tiles.withColumns({"label": col("node"), "passive": lit(False)})


def _build_unmatched_tiles(groups: DataFrame, tile_items: int) -> DataFrame:
    """Build tiles that compare the nodes outside each group's largest component with all other members.

    Each group is split into chunks, with the unmatched nodes' chunks first. Each of those is paired with itself
    and all later chunks. Rows of the later chunk are ``passive``: they are not compared with each other.
    """
    component_sizes = groups.groupBy("hub", "label").count()
    largest = component_sizes.groupBy("hub").agg(
        F.max(struct("count", "label"))["label"].alias("largest")
    )
    flagged = skew_join(groups, largest, "hub").withColumn(
        "outside", col("label") != col("largest")
    )

    def count_chunks(condition: Column) -> Column:
        return ceil(F.sum(when(condition, col("weight")).otherwise(0)) / tile_items)

    is_outside = col("outside")
    n_outside = col("n_outside")
    n_inside = col("n_inside")
    chunk_counts = flagged.groupBy("hub").agg(
        count_chunks(is_outside).alias("n_outside"),
        count_chunks(~is_outside).alias("n_inside"),
    )
    node_hash = xxhash64("node", "hub")
    chunk = when(is_outside, pmod(node_hash, n_outside)).otherwise(
        n_outside + pmod(node_hash, n_inside)
    )
    partner_chunks = sequence(
        lit(0), when(is_outside, n_outside + n_inside).otherwise(n_outside) - 1
    )
    paired = skew_join(flagged, chunk_counts.filter(n_outside > 0), "hub").withColumn(
        "partner", explode(partner_chunks)
    )
    tile_id = xxhash64("hub", least(chunk, "partner"), greatest(chunk, "partner"))
    return paired.select(
        tile_id.alias("tile"),
        "hub",
        "node",
        "label",
        (chunk > col("partner")).alias("passive"),
    )


class _Tile:
    """A slice of a batch beginning at ``start``. Linking rows updates their ``labels`` in place to the smallest one."""

    def __init__(
        self,
        verifier: SimilarityVerifier,
        start: int,
        labels: np.ndarray,
        passive: np.ndarray,
    ):
        self.judge = verifier
        self.start = start
        self.labels = labels
        self.active = np.flatnonzero(~passive).tolist()
        self.first_partner = int(passive.argmax())

    def partners(self, row: int) -> np.ndarray:
        """Return the later rows still to be compared with ``row``, limited to passive rows if the tile has any."""
        start = max(row + 1, self.first_partner)
        candidates = start + np.flatnonzero(self.labels[start:] != self.labels[row])
        return self.judge.screen(row, candidates) if len(candidates) else candidates

    def link(self, row: int, candidates: np.ndarray) -> None:
        labels = self.labels
        for candidate in candidates.tolist():
            if labels[candidate] != labels[row] and self.judge.confirm(row, candidate):
                low, high = sorted((labels[row], labels[candidate]))
                labels[labels == high] = low


def _link_tiles(
    batches: Batches,
    judge_for: Callable[[pa.RecordBatch], SimilarityVerifier],
    sieve_for: Callable[[pa.RecordBatch], PairPrefilter] | None,
) -> Batches:
    for batch in rebatch_by_key(batches, "tile"):
        initial_labels = batch["label"].to_numpy()
        labels, passive = initial_labels.copy(), batch["passive"].to_numpy(
            zero_copy_only=False
        )
        bounds = pairwise(run_offsets(batch["tile"].to_numpy()).tolist())
        tiles = (
            _Tile(
                judge_for(batch[start:end]),
                start,
                labels[start:end],
                passive[start:end],
            )
            for start, end in bounds
        )
        if sieve_for:
            _link_in_rounds(list(tiles), sieve_for(batch))
        else:
            for tile in tiles:
                for row in tile.active:
                    tile.link(row, tile.partners(row))
        yield pa.record_batch({"a": initial_labels, "b": labels}).filter(
            initial_labels != labels
        )


def _link_in_rounds(tiles: list[_Tile], prefilter: PairPrefilter) -> None:
    """Link a slice of each tile's rows per round. Early rounds are small because their links prune most later pairs."""
    n_processed = 0
    while tiles := [
        tile
        for tile in tiles
        if len(tile.active) > n_processed and (tile.labels != tile.labels[0]).any()
    ]:
        row_slice = slice(
            n_processed, n_processed + min(3 * n_processed + 1, _ROWS_PER_ROUND)
        )
        comparisons = [
            (tile, row, tile.partners(row))
            for tile in tiles
            for row in tile.active[row_slice]
        ]
        counts = [len(candidates) for _, _, candidates in comparisons]
        rows = np.repeat([tile.start + row for tile, row, _ in comparisons], counts)
        passed = prefilter(
            rows,
            np.concatenate(
                [tile.start + candidates for tile, _, candidates in comparisons]
            ),
        )
        for (tile, row, candidates), end in zip(
            comparisons, accumulate(counts), strict=True
        ):
            tile.link(row, candidates[passed[end - len(candidates) : end]])
        n_processed = row_slice.stop
