"""Deduplicate exact substrings across a corpus using suffix sorting, keeping the first occurrence.

A *window* is the ``min_bytes`` bytes starting at a position, and its *anchor* (minimizer) is the n-gram
inside it with the smallest hash. Identical windows have identical anchors, so partitioning by anchor
sends all duplicates to the same task. Adjacent windows usually share an anchor and are shuffled
together as one *segment* of text.

1. Shuffle only the anchor hashes. A window whose anchor occurs once is unique; the others are
   duplicate candidates.
2. Shuffle the candidate segments. Identical segments are first deduplicated to the earliest one, and
   segments with a skewed anchor are split again using a longer anchor.
3. Each task sorts the suffixes of its segments, block by block, and emits the first occurrence of
   each distinct window. Every other candidate is a duplicate.

Hashes are only used for pruning and partitioning. Windows are compared byte by byte, so the result is exact.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    length,
    lit,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from tabfit.llm import arrays
from tabfit.llm.steps import (
    Batches,
    skew_join,
    let,
    map_batches,
    deduplicate_by_key,
    apply_arrow_udf,
    join_array_column,
)
from tabfit.llm.storage import stored, materialise_with_cleanup
from tabfit.llm.suffix_array import iter_sorted_suffixes
from tabfit.operators.frames import union_all

# Anchor lengths as percentages of the window size. The last is the full window, which cannot be skewed.
ANCHOR_PERCENTAGES = (32, 64, 88, 100)

_SPANS_TYPE = "array<struct<start:int,end:int>>"
# A batch row index and a byte offset are packed into one integer, with the offset in the low bits.
_ROW_STRIDE = 2**32
_SEGMENTS_PER_CHUNK = 2**12


def find_repeats(
    docs: DataFrame, min_bytes: int = 100, crowd: int = 1_000
) -> DataFrame:
    """Add ``repeats``: the maximal byte ranges ``[start, end)`` covered by duplicates of earlier windows.

    Windows are ordered by ``doc_id``, then by start offset. They may overlap, never cross document
    boundaries, and are all evaluated against the original input. ``crowd`` is the skew threshold:
    an anchor with more distinct segments than this is split, which does not affect the result.

    Null, empty or short texts and rows with a null id have no repeats. Rows are deduplicated by id,
    keeping the maximum text. An existing ``repeats`` column is overwritten.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    docs = deduplicate_by_key(docs)
    texts = docs.select(
        col("doc_id").cast("long"), col("text").cast("binary").alias("bytes")
    ).dropna()
    return join_array_column(
        docs,
        materialise_with_cleanup(
            docs.sparkSession, partial(_repeats, texts, min_bytes, crowd)
        ),
        "repeats",
    )


def remove_repeats(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Run :func:`find_repeats` and remove the ranges from ``text``, including any partially covered characters."""

    def slice_whole_chars(data: Column, start: Column, end: Column) -> Column:
        return _slice_bytes(
            data,
            _align_to_char_boundary(data, start, 1),
            _align_to_char_boundary(data, end, -1),
        )

    deduplicated_text = when(
        col("text").isNotNull(),
        _extract_outside_spans(col("text"), col("repeats"), slice_whole_chars),
    )
    return find_repeats(docs, min_bytes).withColumn("text", deduplicated_text)


def remove_byte_ranges(text: Column, repeats: Column) -> Column:
    """Remove exactly the given byte ranges, even if that splits a multi-byte character."""
    return _extract_outside_spans(text, repeats, _slice_bytes).cast("binary")


def _extract_outside_spans(
    text: Column, spans: Column, slice_fn: Callable[[Column, Column, Column], Column]
) -> Column:
    def concat_slices(data: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], length(data))
        return array_join(
            zip_with(
                starts,
                ends,
                lambda start, end: slice_fn(data, start, end).cast("string"),
            ),
            "",
        )

    return let(text.cast("binary"), concat_slices)


def _slice_bytes(data: Column, start: Column, end: Column) -> Column:
    return substring(data, start + 1, end - start)


def _align_to_char_boundary(data: Column, position: Column, step: int) -> Column:
    """Return the nearest UTF-8 character boundary from ``position`` in the direction of ``step``."""
    offsets = [position + step * distance for distance in range(4)]
    continuation_flags = [
        substring(data, offset + 1, 1).between(lit(b"\x80"), lit(b"\xbf"))
        for offset in offsets
    ]
    return coalesce(
        *(
            when(~is_continuation, offset)
            for is_continuation, offset in zip(continuation_flags, offsets, strict=True)
        ),
        position,
    )


def _repeats(texts: DataFrame, size: int, crowd: int) -> DataFrame:
    widths = [size * percentage // 100 for percentage in ANCHOR_PERCENTAGES]
    candidates = stored(_find_candidate_spans(texts, size, widths[0]))
    segments = _partition_segments(
        _extract_passages(texts, candidates, size), size, widths, crowd
    )
    sorted_segments = segments.repartition("anchor").sortWithinPartitions("anchor")
    first_occurrences = map_batches(
        sorted_segments,
        partial(_find_first_occurrences, size=size),
        "doc_id long, start int, end int",
    )
    joined = candidates.join(
        _group_spans_by_document(first_occurrences).withColumnRenamed(
            "spans", "firsts"
        ),
        "doc_id",
        "left",
    )
    repeats = apply_arrow_udf(
        joined,
        partial(_compute_repeat_spans, size=size),
        _SPANS_TYPE,
        "spans",
        "firsts",
    )
    return joined.select("doc_id", repeats.alias("repeats"))


def _find_candidate_spans(texts: DataFrame, size: int, width: int) -> DataFrame:
    """Return, per document, the start offset ranges of windows whose anchor occurs more than once."""
    schema = "anchor long, doc_id long, start int, end int, repeated boolean"
    # The output depends on which rows share a batch, so sort to keep batches deterministic across task retries.
    anchors = map_batches(
        texts.sortWithinPartitions("doc_id"),
        partial(_extract_anchor_rows, size=size, width=width),
        schema,
    )
    anchor_counts = anchors.withColumn(
        "n", count("*").over(Window.partitionBy("anchor"))
    )
    candidates = _group_spans_by_document(
        anchor_counts.filter(col("repeated") | (col("n") > 1))
    )
    merged_spans = apply_arrow_udf(
        candidates,
        lambda spans: _to_span_lists(*_merged(*_pack_spans(spans)), len(spans)),
        _SPANS_TYPE,
        "spans",
    )
    return candidates.withColumn("spans", merged_spans)


def _group_spans_by_document(spans: DataFrame) -> DataFrame:
    return spans.groupBy("doc_id").agg(
        collect_list(struct("start", "end")).alias("spans")
    )


def _extract_passages(texts: DataFrame, suspects: DataFrame, size: int) -> DataFrame:
    """Extract the text covered by each range of candidate windows."""

    def build_passage(data: Column, span: Column) -> Column:
        passage_bytes = _slice_bytes(data, span["start"], span["end"] + size - 1)
        return struct(span["start"].alias("start"), passage_bytes.alias("bytes"))

    passages = let(
        col("bytes"),
        lambda data: transform("spans", lambda span: build_passage(data, span)),
    )
    return texts.join(suspects.hint("merge"), "doc_id").select(
        "doc_id", inline(passages)
    )


def _partition_segments(
    passages: DataFrame, size: int, widths: list[int], crowd: int
) -> DataFrame:
    """Return the first occurrence of each segment, keyed by an anchor shared by at most ``crowd`` segments."""
    unskewed_segments = []
    for width in widths:
        schema = "anchor long, bytes binary, doc_id long, start int"
        raw_segments = map_batches(
            passages, partial(_extract_segment_rows, size=size, width=width), schema
        )
        deduplicated = raw_segments.groupBy("anchor", "bytes").agg(
            F.min(struct("doc_id", "start")).alias("place")
        )
        segments = stored(deduplicated.select("anchor", "bytes", "place.*"))
        skewed_anchors = stored(
            segments.groupBy("anchor")
            .count()
            .filter(col("count") > crowd)
            .select("anchor")
        )
        if width == size or skewed_anchors.isEmpty():
            break
        unskewed_segments.append(
            skew_join(segments, skewed_anchors, "anchor", "left_anti")
        )
        passages = skew_join(segments, skewed_anchors, "anchor", "left_semi")
    return union_all([*unskewed_segments, segments])


def _find_segments(
    data: np.ndarray, offsets: np.ndarray, size: int, width: int
) -> tuple[np.ndarray, ...]:
    """Return the anchor hash, row index and start offset range of each run of windows sharing an anchor in a text."""
    anchor_hashes = [np.empty(0, np.uint64)]
    run_starts = [np.empty(0, np.int64)]
    # Force a run boundary at the start of each text and where its windows would cross into the next text.
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[
        np.maximum(offsets[1:] - size + 1, offsets[:-1])
    ] = True
    prev_anchor_position = -1
    for chunk_start in range(0, len(data) - size + 1, arrays.SLICE_BYTES):
        ngram_hashes = arrays.hash_ngrams(
            data[chunk_start : chunk_start + arrays.SLICE_BYTES + size - 1], width
        )
        anchor_indices = _sliding_argmin(ngram_hashes, size - width + 1)
        anchor_changed = arrays.run_start_mask(anchor_indices)
        anchor_changed[0], prev_anchor_position = chunk_start + int(
            anchor_indices[0]
        ) != prev_anchor_position, chunk_start + int(anchor_indices[-1])
        local_starts = np.flatnonzero(
            anchor_changed
            | is_boundary[chunk_start : chunk_start + len(anchor_indices)]
        )
        anchor_hashes.append(ngram_hashes[anchor_indices[local_starts]])
        run_starts.append(chunk_start + local_starts)
    starts = np.concatenate(run_starts)
    ends = np.append(starts, len(data) - size + 1)[1:]
    rows = np.searchsorted(offsets, starts, side="right") - 1
    in_bounds = starts + size <= offsets[rows + 1]
    columns = (
        np.concatenate(anchor_hashes).view(np.int64),
        rows,
        starts - offsets[rows],
        ends - offsets[rows],
    )
    return tuple(column[in_bounds] for column in columns)


def _sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the first minimum in each sliding window, comparing only the upper 32 bits."""
    minima = hashes & ~np.uint64(_ROW_STRIDE - 1) | np.arange(
        len(hashes), dtype=np.uint64
    )
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return minima.astype(np.uint32)


def _extract_anchor_rows(batches: Batches, size: int, width: int) -> Batches:
    """Yield one row per distinct anchor in each batch, plus the ranges whose anchor repeats within that batch."""
    for batch in batches:
        anchors, rows, starts, ends = _find_segments(
            *arrays.to_byte_buffer(batch["bytes"]), size, width
        )
        doc_ids = batch["doc_id"].to_numpy()
        starts = rows * _ROW_STRIDE + starts
        ends = rows * _ROW_STRIDE + ends
        unique_anchors, first_indices, inverse, counts = np.unique(
            anchors, return_index=True, return_inverse=True, return_counts=True
        )
        first_spans = _to_span_columns(
            doc_ids, starts[first_indices], ends[first_indices]
        )
        yield pa.record_batch(
            {
                "anchor": unique_anchors,
                **first_spans,
                "repeated": np.zeros(len(first_indices), bool),
            }
        )
        candidate_spans = _to_span_columns(
            doc_ids, *_merged(starts[counts[inverse] > 1], ends[counts[inverse] > 1])
        )
        synthetic_keys = (
            arrays.mix64(candidate_spans["doc_id"].view(np.uint64)).view(np.int64)
            ^ candidate_spans["start"]
        )
        yield pa.record_batch(
            {
                "anchor": synthetic_keys,
                **candidate_spans,
                "repeated": np.ones(len(synthetic_keys), bool),
            }
        )


def _extract_segment_rows(batches: Batches, size: int, width: int) -> Batches:
    for batch in batches:
        data, offsets = arrays.to_byte_buffer(batch["bytes"])
        anchors, rows, starts, ends = _find_segments(data, offsets, size, width)
        doc_ids = batch["doc_id"].to_numpy()[rows]
        doc_offsets = (batch["start"].to_numpy()[rows] + starts).astype(np.int32)
        starts, lengths = offsets[rows] + starts, ends - starts + size - 1
        for chunk_start in range(0, len(rows), _SEGMENTS_PER_CHUNK):
            chunk = slice(chunk_start, chunk_start + _SEGMENTS_PER_CHUNK)
            segment_bytes = data[arrays.concat_ranges(starts[chunk], lengths[chunk])]
            segments = arrays.to_binary_array(
                segment_bytes, arrays.lengths_to_offsets(lengths[chunk])
            ).cast(pa.binary())
            columns = {
                "anchor": anchors[chunk],
                "bytes": segments,
                "doc_id": doc_ids[chunk],
                "start": doc_offsets[chunk],
            }
            yield pa.record_batch(columns)


def _find_first_occurrences(batches: Batches, size: int) -> Batches:
    """Yield the start offset ranges of the first occurrence of each distinct window."""
    for block in arrays.rebatch_by_key(batches, "anchor"):
        data, offsets = arrays.to_byte_buffer(block["bytes"])
        doc_ids, rows = np.unique(block["doc_id"].to_numpy(), return_inverse=True)
        packed_positions = arrays.concat_ranges(
            rows * _ROW_STRIDE + block["start"].to_numpy(), np.diff(offsets)
        )
        windows = arrays.sliding_windows(data, f"S{size}")
        first_positions = [
            np.minimum.reduceat(
                packed_positions[bucket], arrays.run_offsets(windows[bucket])[:-1]
            )
            for bucket in iter_sorted_suffixes(
                data, arrays.concat_ranges(offsets[:-1], np.diff(offsets) - size + 1)
            )
        ]
        starts = np.concatenate(first_positions)
        yield pa.record_batch(_to_span_columns(doc_ids, *_merged(starts, starts + 1)))


def _compute_repeat_spans(
    suspects: pa.ListArray, firsts: pa.ListArray, size: int
) -> pa.ListArray:
    """Return the byte ranges covered by candidate windows that are not first occurrences.

    The ranges in ``firsts`` must be contained in those in ``suspects``.
    """
    (candidate_starts, candidate_ends), (first_starts, first_ends) = _pack_spans(
        suspects
    ), _pack_spans(firsts)
    starts = np.sort(np.concatenate([candidate_starts, first_ends]))
    ends = np.sort(np.concatenate([first_starts, candidate_ends]))
    return _to_span_lists(
        *_merged(starts[starts < ends], ends[starts < ends] + size - 1), len(suspects)
    )


def _merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    has_gap = np.ones(len(starts) + 1, bool)
    has_gap[1:-1] = starts[1:] > ends[:-1]
    return starts[has_gap[:-1]], ends[has_gap[1:]]


def _pack_spans(spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    row_offsets = np.repeat(
        np.arange(len(spans)) * _ROW_STRIDE,
        spans.value_lengths().fill_null(0).to_numpy(),
    )
    starts, ends = spans.flatten().flatten()
    return row_offsets + starts.to_numpy(), row_offsets + ends.to_numpy()


def _to_span_lists(starts: np.ndarray, ends: np.ndarray, n_rows: int) -> pa.ListArray:
    spans = pa.StructArray.from_arrays(
        [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
    )
    return arrays.to_list_array(
        spans, np.searchsorted(starts, np.arange(n_rows + 1) * _ROW_STRIDE)
    )


def _to_span_columns(
    doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> dict[str, np.ndarray]:
    return {
        "doc_id": doc_ids[starts // _ROW_STRIDE],
        "start": starts.astype(np.int32),
        "end": ends.astype(np.int32),
    }
