"""NumPy and Arrow steps that several operators take inside their tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Arrays with one 64-bit number per byte of this much text stay in the processor's cache.
SLICE_BYTES = 2**15


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the offsets that bound each. A null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of :func:`byte_view`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its length, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    heads = np.ones(len(values), bool)
    heads[1:] = values[1:] != values[:-1]
    return heads


def run_offsets(values: np.ndarray) -> np.ndarray:
    """The offsets that bound each run of equal values."""
    return np.append(np.flatnonzero(run_start_mask(values)), len(values))


def sliding_windows(data: np.ndarray, dtype: str) -> np.ndarray:
    """The value of the given type that starts at each byte, with zeros beyond the end."""
    padded = np.concatenate([data, np.zeros(np.dtype(dtype).itemsize, np.uint8)])
    return np.ndarray(len(data), dtype, padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one."""
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(29)
    return values


def run_hashes(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each 64-bit value, a hash of all the values in its run, whatever their order."""
    sums = np.add.reduceat(mix64(values.view(np.uint64)), bounds[:-1])
    return np.repeat(sums.view(np.int64), np.diff(bounds))


def hash_ngrams(data: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every string of ``width`` bytes, built from those of its two halves."""
    covered = min(width, 8)
    hashes = mix64(sliding_windows(data, "<u8") & np.uint64(2 ** (8 * covered) - 1))
    while covered < width:
        step = min(covered, width - covered)
        hashes = mix64(hashes[:-step]) + hashes[step:]
        covered += step
    return hashes[: max(len(data) - width + 1, 0)]


def iter_row_slices(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about ``SLICE_BYTES`` each, or one longer row."""
    return pairwise(run_offsets(offsets[:-1] // SLICE_BYTES).tolist())


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Recut batches that are sorted by ``key`` so that no key spans two of them."""
    pending, last_key = [], None
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if keys[-1] != last_key and (cut or pending):
            yield pa.concat_batches([*pending, batch[:cut]])
            pending = []
        pending.append(batch[cut:])
        last_key = keys[-1]
    if pending:
        yield pa.concat_batches(pending)
