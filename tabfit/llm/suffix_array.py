"""Blockwise suffix sorting with a difference cover (Kärkkäinen, "Fast BWT in small space", 2007).

For any two positions, there is an offset smaller than ``PERIOD`` that shifts both into the cover sample.
Once the sampled suffixes are ranked, two suffixes that share their first ``PERIOD`` bytes can be ordered
with a single rank comparison, regardless of the length of their common prefix. The suffix array can
then be built one bucket at a time, keeping only the ranks between buckets.
"""

from collections.abc import Iterator

import numpy as np

from tabfit.llm.arrays import run_offsets, run_start_mask, sliding_windows

PERIOD = 64
# Every residue modulo PERIOD is the difference of two of these values.
DIFFERENCE_COVER = np.array([0, 1, 2, 5, 14, 16, 34, 42, 59])
SUFFIXES_PER_BUCKET = 2**13

_COVER_MASK = np.isin(
    np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD, DIFFERENCE_COVER
)
# For each pair of residues, the smallest offset that shifts both into the cover.
_COVER_OFFSETS = (_COVER_MASK[:, None, :] & _COVER_MASK[None, :, :]).argmax(axis=2)


def iter_sorted_suffixes(
    data: np.ndarray, starts: np.ndarray, bucket_size: int = SUFFIXES_PER_BUCKET
) -> Iterator[np.ndarray]:
    """Yield the start offsets in lexicographic suffix order, one bucket at a time.

    Suffixes with the same first eight bytes share a bucket.
    """
    prefixes = sliding_windows(data, f"S{PERIOD}")
    ranks = _rank_sample_suffixes(prefixes)
    bucket_keys = sliding_windows(data, ">u8")[starts].astype(np.uint64)
    splitters = np.unique(np.sort(bucket_keys)[bucket_size::bucket_size])
    bucket_ids = np.searchsorted(splitters, bucket_keys, side="right").astype(
        np.min_scalar_type(len(splitters))
    )
    for bucket_id in np.flatnonzero(np.bincount(bucket_ids)).tolist():
        order, is_run_start = _sort_by_prefix(
            prefixes, starts[np.flatnonzero(bucket_ids == bucket_id)]
        )
        # Vectorised quicksort: each pass partitions every run of tied suffixes, using its middle element as the pivot.
        while len(tied := _find_ties(is_run_start)):
            suffixes = order[tied]
            bounds = run_offsets(np.cumsum(is_run_start[tied]))
            pivots = np.repeat(
                suffixes[(bounds[:-1] + bounds[1:]) // 2], np.diff(bounds)
            )
            offsets = _COVER_OFFSETS[suffixes % PERIOD, pivots % PERIOD]
            _break_ties(
                order,
                is_run_start,
                tied,
                np.sign(
                    ranks[_sample_index(suffixes + offsets)]
                    - ranks[_sample_index(pivots + offsets)]
                ),
            )
        yield order


def _rank_sample_suffixes(prefixes: np.ndarray) -> np.ndarray:
    """Rank the sampled suffixes using prefix doubling and return the ranks by sample index.

    Positions past the end of the data get decreasing negative ranks.
    """
    sample = np.add.outer(
        np.arange(0, len(prefixes) + 2 * PERIOD, PERIOD), DIFFERENCE_COVER
    ).ravel()
    ranks = -1 - np.arange(len(sample))
    order, is_run_start = _sort_by_prefix(prefixes, sample[sample < len(prefixes)])
    order = _sample_index(order)
    stride = len(DIFFERENCE_COVER)
    while True:
        ranks[order] = np.cumsum(is_run_start)
        if not len(tied := _find_ties(is_run_start)):
            return ranks
        lookahead = order[tied] + stride
        _break_ties(
            order,
            is_run_start,
            tied,
            np.where(
                lookahead < len(order),
                ranks.take(lookahead, mode="clip"),
                -1 - lookahead,
            ),
        )
        stride *= 2


def _sample_index(positions: np.ndarray) -> np.ndarray:
    return positions // PERIOD * len(DIFFERENCE_COVER) + np.searchsorted(
        DIFFERENCE_COVER, positions % PERIOD
    )


def _sort_by_prefix(
    prefixes: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets sorted by their ``PERIOD``-byte prefix, and a mask marking where the prefix changes."""
    keys = prefixes[starts]
    order = np.argsort(keys)
    return starts[order], run_start_mask(keys.take(order))


def _find_ties(is_run_start: np.ndarray) -> np.ndarray:
    return np.flatnonzero(~(is_run_start & np.append(is_run_start[1:], True)))


def _break_ties(
    order: np.ndarray, is_run_start: np.ndarray, tied: np.ndarray, keys: np.ndarray
) -> None:
    """Sort each run of tied entries by a secondary key, in place."""
    sort_indices = np.lexsort((keys, np.cumsum(is_run_start[tied])))
    order[tied] = order[tied][sort_indices]
    is_run_start[tied] |= run_start_mask(keys[sort_indices])
