"""Vectorised prefilter that rejects pairs of lines whose edit distance exceeds their limit.

Uses Myers' bit-parallel algorithm ("A fast bit-vector algorithm for approximate string matching based on
dynamic programming", 1999) with one machine word per pair. It fills the distance matrix one block of rows at a
time, only within the band of diagonals reachable under the limit. Distances never decrease along a diagonal,
so a pair is pruned as soon as the distance on its final cell's diagonal exceeds the limit.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tabfit.llm import arrays

_WORD, _BLOCK = np.uint64, 64
# Characters are bucketed into this many classes. Collisions can only reduce a distance.
_NUM_CHAR_CLASSES = 32
# Below this many pairs, it is faster to check each pair individually.
_FEWEST_PAIRS = 48
_CELLS_PER_CHUNK = 2**19


class EditDistancePrefilter:
    """Encodes lines once so that any pairs of them can be compared in bulk."""

    def __init__(self, lines: list[str]):
        self.lengths = np.fromiter(map(len, lines), np.int64, len(lines))
        # Identical trailing padding does not affect the distance. The margins keep every band within bounds.
        margin = int(self.lengths.max(initial=0)) // _BLOCK + 2
        self.first_blocks = margin + arrays.lengths_to_offsets(
            self.lengths // _BLOCK + 2
        )
        low_bytes = (
            line.encode("utf-32-le")[::4].ljust((len(line) // _BLOCK + 2) * _BLOCK)
            for line in lines
        )
        padded = b"".join([bytes(margin * _BLOCK), *low_bytes, bytes(margin * _BLOCK)])
        self.codes = (
            np.frombuffer(padded, np.uint8).reshape(-1, _BLOCK) & _NUM_CHAR_CLASSES - 1
        )
        self.places = np.zeros(len(self.codes) * _NUM_CHAR_CLASSES, _WORD)
        for code in range(_NUM_CHAR_CLASSES):
            self.places[code::_NUM_CHAR_CLASSES] = np.packbits(
                self.codes == code, bitorder="little"
            ).view("<u8")

    def may_be_within(
        self, left_idx: np.ndarray, right_idx: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return a mask over pairs of line indices, false only if the Levenshtein distance must exceed the limit."""
        limits = np.minimum(
            limits, np.maximum(self.lengths[left_idx], self.lengths[right_idx])
        )
        candidates = np.flatnonzero(
            abs(self.lengths[left_idx] - self.lengths[right_idx]) <= limits
        )
        candidates = candidates[np.argsort(limits[candidates], kind="stable")]
        log_widths = np.log2(limits[candidates] + _BLOCK).astype(int)
        passed = np.zeros(len(left_idx), bool)
        for log_width in np.unique(log_widths).tolist():
            bucket = candidates[log_widths == log_width]
            for pairs in np.array_split(
                bucket, (len(bucket) << log_width) // _CELLS_PER_CHUNK + 1
            ):
                passed[
                    pairs[
                        self._survivors(
                            left_idx[pairs], right_idx[pairs], limits[pairs]
                        )
                    ]
                ] = True
        return passed

    def _survivors(
        self, left_idx: np.ndarray, right_idx: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Like :meth:`may_be_within`, for pairs whose lengths differ by no more than their limits."""
        passed = np.ones(len(left_idx), bool)
        active = np.arange(len(left_idx))
        if len(active) < _FEWEST_PAIRS:
            return passed
        row_block = self.first_blocks[left_idx]
        col_block = self.first_blocks[right_idx]
        last_block = row_block + np.maximum(self.lengths[left_idx] - 1, 0) // _BLOCK
        matching = active
        while len(matching):
            matching = matching[
                (row_block[matching] < last_block[matching])
                & (
                    self.codes[row_block[matching]] == self.codes[col_block[matching]]
                ).all(axis=1)
            ]
            row_block[matching] += 1
            col_block[matching] += 1

        length_diff = self.lengths[right_idx] - self.lengths[left_idx]
        # A band starts this many columns left of the main diagonal. ``corner_dist`` is the distance at its top left.
        band_offset = (limits - length_diff) // 2
        corner_dist = band_offset
        deltas = np.where(
            np.arange(limits.max())[:, None] < band_offset, np.int8(-1), np.int8(1)
        )
        while len(active) >= _FEWEST_PAIRS:
            deltas = np.vstack(
                [
                    deltas[: limits[active].max()],
                    np.ones((_BLOCK, len(active)), np.int8),
                ]
            )
            columns = sliding_window_view(self.codes.ravel(), len(deltas))[
                col_block[active] * _BLOCK - band_offset[active]
            ]
            deltas = self._steps_below(
                row_block[active], np.ascontiguousarray(columns.T), deltas
            )
            before_diagonal = (
                np.arange(len(deltas))[:, None]
                < _BLOCK + band_offset[active] + length_diff[active]
            )
            passed[active] = (
                corner_dist
                + _BLOCK
                + (deltas * before_diagonal).sum(axis=0, dtype=np.int32)
                <= limits[active]
            )
            corner_dist = (
                corner_dist + _BLOCK + deltas[:_BLOCK].sum(axis=0, dtype=np.int32)
            )
            still_active = passed[active] & (row_block[active] < last_block[active])
            active = active[still_active]
            corner_dist = corner_dist[still_active]
            deltas = deltas[_BLOCK:].compress(still_active, axis=1)
            row_block = row_block + 1
            col_block = col_block + 1
        return passed

    def _steps_below(
        self, blocks: np.ndarray, columns: np.ndarray, deltas: np.ndarray
    ) -> np.ndarray:
        """Propagate the horizontal deltas from the row above each pair's block to the block's last row.

        ``vp``/``vn`` and ``hp``/``hn`` are the bit vectors of positive/negative vertical and horizontal deltas.
        """
        table_offsets = blocks * _NUM_CHAR_CLASSES
        one = _WORD(1)
        high_bit = _WORD(1 << _BLOCK - 1)
        pos_deltas, neg_deltas = deltas > 0, deltas < 0
        vn = np.zeros(len(blocks), _WORD)
        vp = ~vn
        for codes, is_pos, is_neg in zip(columns, pos_deltas, neg_deltas, strict=True):
            hp_carry = is_pos.astype(_WORD)
            hn_carry = is_neg.astype(_WORD)
            eq = self.places.take(table_offsets + codes) | vn | hn_carry
            diag_zero = ((eq & vp) + vp ^ vp) | eq
            hp, hn = vn | ~(diag_zero | vp), vp & diag_zero
            np.greater_equal(hp, high_bit, out=is_pos)
            np.greater_equal(hn, high_bit, out=is_neg)
            hp = hp << one | hp_carry
            hn = hn << one | hn_carry
            vp, vn = hn | ~(diag_zero | hp), hp & diag_zero
        return pos_deltas.view(np.int8) - neg_deltas.view(np.int8)
