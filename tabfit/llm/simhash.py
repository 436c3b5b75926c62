"""64-bit SimHashes in which a small edit flips only a few bits, even for short lines.

Each bit records which side of a random hyperplane the line's shingle vector lies on (Charikar,
"Similarity estimation techniques from rounding algorithms", 2002). With equally weighted shingles,
Hamming distance grows as the square root of the fraction of changed shingles, and one typo in a
ten-word line flips seven bits. This module uses heavy-tailed hyperplanes (Li, Samorodnitsky and Hopcroft,
"Sign Cauchy projections and chi-square kernel", 2013). A few shingles then dominate each bit, so the
distance grows only linearly with that fraction, while unrelated lines stay just as far apart.
"""

from functools import cache

import numpy as np

from tabfit.llm import arrays

SHINGLE_BYTES = 4
# Size of the count vector used for signed feature hashing of shingles.
DIMENSIONS = 1_024


def compute_simhashes(lines: list[bytes]) -> np.ndarray:
    """Compute the SimHash of each line's distinct shingles.

    Without deduplication, a language's most common syllables would make all its long lines look similar.
    """
    shingle_counts = (
        np.fromiter(map(len, lines), np.int64, len(lines)) + SHINGLE_BYTES - 1
    )
    order = np.argsort(shingle_counts)
    result = np.zeros(len(lines), np.uint64)
    for start, end in arrays.iter_row_slices(
        arrays.lengths_to_offsets(shingle_counts[order])
    ):
        # Lines are padded to the longest in their batch, so bucket them by length to limit padding.
        length_buckets = np.log2(shingle_counts[order[start:end]]).astype(int)
        for rows in np.split(
            order[start:end], arrays.run_offsets(length_buckets)[1:-1]
        ):
            vectors = _build_shingle_vectors(
                [lines[row] for row in rows.tolist()], shingle_counts[rows]
            )
            result[rows] = (
                np.packbits(vectors @ hyperplanes() > 0, axis=1, bitorder="little")
                .view("<u8")
                .ravel()
            )
    return result


@cache
def hyperplanes() -> np.ndarray:
    """Return one column of weights per bit. Weights have random signs and decay with the cube of a random rank.

    They are integers up to 2**30, so their sums are exact in any order and on any machine.
    """
    random_bits = arrays.mix64(
        np.arange(1, 64 * DIMENSIONS + 1, dtype=np.uint64)
    ).reshape(DIMENSIONS, 64)
    ranks = random_bits.argsort(axis=0).argsort(axis=0) + 1
    return DIMENSIONS**3 // ranks**3 * np.where(random_bits & np.uint64(1), 1.0, -1.0)


def _build_shingle_vectors(
    lines: list[bytes], shingle_counts: np.ndarray
) -> np.ndarray:
    """Return one row of signed counts per line, given the number of shingles in each line."""
    width = int(shingle_counts.max())
    data = b"".join(
        [bytes(SHINGLE_BYTES - 1), *(line.ljust(width, b"\0") for line in lines)]
    )
    shingles = arrays.sliding_windows(
        np.frombuffer(data, np.uint8), f"<u{SHINGLE_BYTES}"
    )[: len(lines) * width].copy()
    matrix = shingles.reshape(-1, width)
    padding = width - shingle_counts
    shingles[
        arrays.concat_ranges(np.arange(len(lines)) * width + shingle_counts, padding)
    ] = matrix[:, 0].repeat(padding)
    matrix.sort(axis=1)
    distinct_mask = arrays.run_start_mask(shingles)
    distinct_mask[::width] = True
    hashes = arrays.mix64(shingles).view(np.int64)
    bins = (hashes & DIMENSIONS - 1).reshape(-1, width) + np.arange(len(lines))[
        :, None
    ] * DIMENSIONS
    return np.bincount(
        bins.ravel(), (hashes >> 63 | 1) * distinct_mask, len(lines) * DIMENSIONS
    ).reshape(-1, DIMENSIONS)
