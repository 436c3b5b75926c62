"""Blocking keys that an edited line shares with its original, even when their SimHashes are far apart.

A single contiguous edit leaves a long prefix or suffix unchanged, so affix keys always detect it.
Edits in several places are usually detected by MinHash bands: lines whose shingles have a
Jaccard similarity of ``j`` share no band with probability ``(1 - j**HASHES_PER_BAND)**N_BANDS``.
"""

from functools import cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set

from tabfit.llm import arrays
from tabfit.llm.steps import Batches, map_batches

SHINGLE_BYTES = 8
N_BANDS, HASHES_PER_BAND = 32, 4
LINES_PER_SHARD, MIN_SHARDS = 16_384, 1_024
# Each line has dozens of keys, so they are shuffled as arrays rather than one row per key.
KEY_GROUP_SCHEMA = (
    "shard long, home long, shared boolean, keys array<int>, nodes array<long>"
)


def compute_blocking_keys(lines: list[bytes], min_percent: int) -> np.ndarray:
    """Return one row of blocking keys for each normalised line."""
    return np.hstack(
        [_compute_affix_keys(lines, min_percent), _compute_band_keys(lines)]
    )


def group_keys_by_shard(
    lines: list[bytes], nodes: np.ndarray, min_percent: int, n_lines: int
) -> Batches:
    """Group the keys of a batch of distinct lines by ``home`` shard. ``n_lines`` is the corpus-wide distinct count.

    A key that occurs in several lines of this batch is marked ``shared``. Only one of those lines is sent to
    the home shard. The rest are salted across shards so that a hot key does not overload one task.
    """
    n_shards = max(n_lines // LINES_PER_SHARD, MIN_SHARDS)
    keys = np.sort(
        compute_blocking_keys(lines, min_percent) % np.uint64(n_shards << 32), axis=1
    ).view(np.int64)
    is_distinct = np.diff(keys, prepend=-1) != 0
    keys = keys[is_distinct]
    nodes = np.repeat(nodes, is_distinct.sum(axis=1))
    order = np.argsort(keys)
    keys, nodes = keys[order], nodes[order]
    is_run_start = arrays.run_start_mask(keys)
    is_duplicate = _duplicate_mask(is_run_start)
    for is_shared, use_home_shard, mask in (
        (False, True, ~is_duplicate),
        (True, True, is_duplicate & is_run_start),
        (True, False, ~is_run_start),
    ):
        home_shards = keys[mask] >> 32
        offsets = arrays.run_offsets(home_shards)
        starts = offsets[:-1]
        yield pa.record_batch(
            {
                "shard": (
                    home_shards[starts]
                    if use_home_shard
                    else (home_shards[starts] ^ nodes[mask][starts]) % n_shards
                ),
                "home": home_shards[starts],
                "shared": np.full(len(starts), is_shared),
                "keys": arrays.to_list_array(keys[mask].astype(np.int32), offsets),
                "nodes": arrays.to_list_array(nodes[mask], offsets),
            }
        )


def find_shared_keys(key_groups: DataFrame) -> DataFrame:
    """Return each ``node`` with a shared key. Two nodes' ``buckets`` overlap if and only if they share a key.

    Near-duplicates share dozens of keys. When all members of a bucket are known, its id is derived from them,
    so those keys collapse into a single bucket.
    """
    by_shard = key_groups.repartition("shard").sortWithinPartitions("shard")
    members = map_batches(
        by_shard, _find_shared_keys_in_shards, "bucket long, node long"
    )
    return members.groupBy("node").agg(collect_set("bucket").alias("buckets"))


def _find_shared_keys_in_shards(batches: Batches) -> Batches:
    for batch in arrays.rebatch_by_key(batches, "shard"):
        sizes = batch["keys"].value_lengths().to_numpy()
        keys = np.repeat(batch["home"].to_numpy() << 32, sizes) | batch[
            "keys"
        ].flatten().to_numpy().view(np.uint32)
        is_shared = np.repeat(batch["shared"].to_numpy(zero_copy_only=False), sizes)
        order = np.argsort(keys)
        order = order[
            is_shared[order] | _duplicate_mask(arrays.run_start_mask(keys[order]))
        ]
        keys = keys[order]
        nodes = batch["nodes"].flatten().to_numpy()[order]
        offsets = arrays.run_offsets(keys)
        has_multiple_nodes = np.minimum.reduceat(
            nodes, offsets[:-1]
        ) != np.maximum.reduceat(nodes, offsets[:-1])
        is_salted = np.repeat(
            np.logical_or.reduceat(is_shared[order], offsets[:-1]), np.diff(offsets)
        )
        buckets = np.where(is_salted, keys, arrays.run_hashes(nodes, offsets))
        mask = is_salted | np.repeat(has_multiple_nodes, np.diff(offsets))
        yield pa.record_batch({"bucket": buckets[mask], "node": nodes[mask]})


def _duplicate_mask(is_run_start: np.ndarray) -> np.ndarray:
    """Flag values that belong to a run of two or more."""
    return ~(is_run_start & np.append(is_run_start[1:], True))


def _compute_affix_keys(lines: list[bytes], min_percent: int) -> np.ndarray:
    """Hash each line's prefixes and suffixes, with lengths measured in words and in characters.

    Editing one word leaves at least half of the other words intact at one end. Editing one span within the
    limit leaves at least half of ``min_percent`` percent of the characters intact at one end. Each affix is
    hashed at two lengths, so that a longer near-duplicate uses one of the same lengths.
    """
    text = b" ".join([b"", *lines, b""])
    data = np.frombuffer(text, np.uint8)
    byte_offsets = arrays.lengths_to_offsets(
        np.fromiter(map(len, lines), np.int64, len(lines)) + 1
    )
    starts = byte_offsets[:-1] + 1
    ends = byte_offsets[1:]
    spans = []

    spaces = np.flatnonzero(data == ord(" "))
    word_offsets = np.searchsorted(spaces, byte_offsets)
    for size in (
        np.maximum((np.diff(word_offsets) - 1) // 2, 1),
        (np.diff(word_offsets) + 1) // 2,
    ):
        spans += [
            (starts, spaces[word_offsets[:-1] + size]),
            (spaces[word_offsets[1:] - size] + 1, ends),
        ]

    continuation_bytes = np.flatnonzero(data & 0xC0 == 0x80)
    char_offsets = byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)
    continuation_char_offsets = continuation_bytes - np.arange(len(continuation_bytes))
    thresholds = np.array(_compute_length_thresholds(min_percent))
    upper_indices = np.searchsorted(thresholds, np.diff(char_offsets) - 1, "right")
    for threshold in (thresholds[upper_indices - 1], thresholds[upper_indices]):
        size = np.minimum(-(-threshold * min_percent // 200), np.diff(char_offsets) - 1)
        affix_bounds = np.array([char_offsets[:-1] + 1 + size, char_offsets[1:] - size])
        affix_bounds += np.searchsorted(
            continuation_char_offsets, affix_bounds, "right"
        )
        spans += [(starts, affix_bounds[0]), (affix_bounds[1], ends)]

    keys = np.empty((len(spans), len(lines)), np.uint64)
    for row, (span_starts, span_ends), seed in zip(
        keys, spans, (1, 2) * 4, strict=True
    ):
        affixes = [
            text[start:end]
            for start, end in zip(span_starts.tolist(), span_ends.tolist(), strict=True)
        ]
        row[:] = np.fromiter(
            map(xxhash.xxh3_64_intdigest, affixes, repeat(seed)), np.uint64, len(lines)
        )
    return keys.T


@cache
def _compute_length_thresholds(min_percent: int) -> list[int]:
    """Return thresholds spaced so that the lengths of two similar lines round down to the same or adjacent ones."""
    thresholds = [1]
    while thresholds[-1] < 2**31:
        thresholds.append(thresholds[-1] * 100 // min_percent + 1)
    return thresholds


def _compute_band_keys(lines: list[bytes]) -> np.ndarray:
    padding = bytes(SHINGLE_BYTES - 1)
    offsets = arrays.lengths_to_offsets(
        np.fromiter(map(len, lines), np.int64, len(lines)) + len(padding)
    )
    data = np.frombuffer(padding.join([b"", *lines, b""]), np.uint8)
    multipliers = (
        arrays.mix64(
            np.arange(1, N_BANDS * HASHES_PER_BAND + 1, dtype=np.uint64)
        ).astype(np.uint32)
        | 1
    )
    min_hashes = np.empty((len(multipliers), len(lines)), np.uint32)
    for start_row, end_row in arrays.iter_row_slices(offsets):
        shingles = arrays.hash_ngrams(
            data[offsets[start_row] : offsets[end_row] + len(padding)], SHINGLE_BYTES
        ).astype(np.uint32)
        starts = offsets[start_row:end_row] - offsets[start_row]
        permuted = np.empty_like(shingles)
        for multiplier, row in zip(
            multipliers, min_hashes[:, start_row:end_row], strict=True
        ):
            np.minimum.reduceat(
                np.multiply(shingles, multiplier, out=permuted), starts, out=row
            )
    keys = np.arange(N_BANDS, dtype=np.uint64)[:, None] << np.uint64(32)
    for hashes in min_hashes.reshape(HASHES_PER_BAND, N_BANDS, len(lines)):
        keys = arrays.mix64(keys ^ hashes)
    return keys.T
