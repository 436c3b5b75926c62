"""Aggregations with hundreds to millions of sums, such as a cross-product matrix.

SQL aggregates would need a column or an exploded row per sum. Instead, each task accumulates one
NumPy array over its Arrow batches, and the partial arrays are shuffled and merged in chunks. Shuffle
and result sizes depend on the array length rather than the row count.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

# Sums per shuffled row. Kept small so that merging a large array is spread across many tasks.
CHUNK = 512
# Maximum design matrix width. Cross products are held in memory, at 64 MB per group.
MAX_TERMS = 4_096

_CHUNK_SCHEMA = "part int, first_position long, sums array<double>"

# Maps a matrix of input rows to a fixed-length array. Must be additive over rows.
Summary = Callable[[np.ndarray], np.ndarray]


def collect_sums(
    df: DataFrame, values: Column, summarise: Summary, part: Column | None = None
) -> dict[int, np.ndarray]:
    """Collect the summed array for each ``part``, a small integer group key such as a fold (default 0).

    ``values`` must be a numeric array of the same length in every row. Empty groups are omitted.
    """
    chunks = _aggregate_chunks(
        df, values, summarise, lit(0) if part is None else part
    ).toArrow()
    sorted_chunks = chunks.sort_by(
        [("part", "ascending"), ("first_position", "ascending")]
    )
    chunks_by_part = {}
    for part_id, sums in zip(
        sorted_chunks["part"].to_pylist(), sorted_chunks["sums"], strict=True
    ):
        chunks_by_part.setdefault(part_id, []).append(sums.values.to_numpy())
    return {
        part_id: np.concatenate(arrays) for part_id, arrays in chunks_by_part.items()
    }


def cross_products(
    df: DataFrame,
    values: Column,
    width: int,
    design_fn: Callable[[np.ndarray], np.ndarray] = np.asarray,
    part: Column | None = None,
) -> dict[int, np.ndarray]:
    """Compute ``X'X`` per ``part``, where ``design_fn`` maps row values to the ``width`` columns of X."""
    check_width(width)

    def compute_upper_triangle(rows: np.ndarray) -> np.ndarray:
        design_matrix = design_fn(rows)
        return (design_matrix.T @ design_matrix)[np.tri(width, dtype=bool).T]

    matrices = {}
    for part_id, sums in collect_sums(df, values, compute_upper_triangle, part).items():
        upper = np.zeros((width, width))
        upper[np.tri(width, dtype=bool).T] = sums
        matrices[part_id] = upper + np.triu(upper, 1).T
    return matrices


def check_width(width: int) -> None:
    if width > MAX_TERMS:
        raise ValueError(
            f"{width:,} terms are more than the {MAX_TERMS:,} that a cross-product matrix may have"
        )


def _aggregate_chunks(
    df: DataFrame, values: Column, summarise: Summary, part: Column
) -> DataFrame:
    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in filter(len, batches):
            part_ids = batch["part"].to_numpy()
            rows = (
                batch["values"]
                .flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(len(batch), -1)
            )
            for part_id in np.unique(part_ids).tolist():
                totals[part_id] = (
                    totals.get(part_id, 0.0)
                    + summarise(rows[part_ids == part_id]).astype(float).ravel()
                )
        for part_id, sums in totals.items():
            yield _chunks(part_id, 0, sums)

    partial_df = df.select(
        part.cast("int").alias("part"), values.alias("values")
    ).mapInArrow(sum_partition, _CHUNK_SCHEMA)
    return partial_df.repartition("part", "first_position").mapInArrow(
        _sum_chunks, _CHUNK_SCHEMA
    )


def _sum_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = {}
    for batch in batches:
        keys = zip(
            batch["part"].to_pylist(), batch["first_position"].to_pylist(), strict=True
        )
        for key, sums in zip(keys, batch["sums"], strict=True):
            totals[key] = totals.get(key, 0.0) + sums.values.to_numpy()
    if totals:
        yield pa.concat_batches(
            [_chunks(part_id, start, sums) for (part_id, start), sums in totals.items()]
        )


def _chunks(part: int, first_position: int, sums: np.ndarray) -> pa.RecordBatch:
    offsets = np.arange(0, len(sums), CHUNK)
    return pa.record_batch(
        {
            "part": np.full(len(offsets), part, np.int32),
            "first_position": first_position + offsets,
            "sums": pa.ListArray.from_arrays(np.append(offsets, len(sums)), sums),
        }
    )
