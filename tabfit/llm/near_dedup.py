"""Find near-duplicate documents using MinHash, with sequential Bayesian pruning before exact verification.

Documents whose signatures match on a whole band are candidates. A candidate pair's signatures are
compared one batch at a time, and the pair is pruned as soon as the posterior probability that it
reaches the threshold is negligible (Satuluri and Parthasarathy, "Bayesian locality sensitive hashing",
2012). The remaining pairs are verified on their actual shingle sets, so there are no false positives.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, substring, when, xxhash64

from tabfit.llm.arrays import mix64, run_start_mask
from tabfit.llm.linking import TILE_ITEMS, linked_groups
from tabfit.llm.steps import Batches, skew_join, map_batches, deduplicate_by_key
from tabfit.llm.storage import stored, materialise_with_cleanup
from tabfit.operators.lookup import broadcast_if_small

HASHES_PER_BATCH = 32

_SKETCH_SCHEMA = "doc_id long, size int, n_shingles long, set_high long, set_low long, signature binary"
_SHINGLES_PER_CHUNK = 512


@dataclass(frozen=True)
class NearDuplicateMatcher:
    """Matches documents whose shingle sets have a Jaccard similarity of at least ``min_percent`` percent.

    Text is split into words on ASCII whitespace, with A to Z lowercased. A shingle is ``shingle_words``
    consecutive words, or all the words of a shorter text. The false negative rate for a pair at the
    threshold is at most about ``miss_probability``, split evenly between banding and pruning. More
    similar pairs are missed far less often, and identical sets are never missed.
    """

    shingle_words: int = 5
    min_percent: int = 80
    n_hashes: int = 256
    miss_probability: float = 1e-6
    seed: int = 0
    tile_items: int = TILE_ITEMS

    def __post_init__(self):
        if not (
            self.shingle_words >= 1
            and 0 < self.min_percent <= 100
            and 0 < self.miss_probability < 1
        ):
            raise ValueError(
                "shingle_words must be positive, min_percent in 1..100 and miss_probability inside 0..1"
            )
        self.banding()

    def find(self, docs: DataFrame) -> DataFrame:
        """Return one row per document with ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

        ``component_id`` is the smallest id in the connected component, and only that document is kept.
        Null, empty or blank text has no shingles and matches nothing. A row with a null id also matches
        nothing; it is kept and has no component. Rows with the same id are deduplicated, keeping the
        greatest text. Other columns are ignored.
        """
        texts = deduplicate_by_key(
            docs.select(col("doc_id").cast("long"), col("text").cast("binary"))
        )
        return materialise_with_cleanup(docs.sparkSession, partial(self._groups, texts))

    def drop(self, docs: DataFrame) -> DataFrame:
        """Return the documents that :meth:`find` keeps, with all their columns."""
        duplicate_ids = self.find(docs).filter(~col("kept")).select("doc_id")
        return skew_join(
            deduplicate_by_key(docs),
            broadcast_if_small(duplicate_ids),
            "doc_id",
            "left_anti",
        )

    def sketcher(self) -> Callable[[Batches], Batches]:
        """Return a function that computes MinHash signatures for batches of ``doc_id`` and binary ``text``."""
        multipliers = (
            np.random.default_rng(self.seed).integers(
                2**32, size=self.n_hashes, dtype=np.uint32
            )
            | 1
        )
        return partial(
            _compute_sketches, width=self.shingle_words, multipliers=multipliers
        )

    def banding(self) -> tuple[int, int]:
        """Return the band count and rows per band that meet the miss probability, preferring longer, then fewer bands."""
        for n_rows in range(self.n_hashes, 0, -1):
            for n_bands in range(1, self.n_hashes // n_rows + 1):
                if (
                    1 - (self.min_percent / 100) ** n_rows
                ) ** n_bands <= self.miss_probability / 2:
                    return n_bands, n_rows
        raise ValueError(
            f"{self.n_hashes} hashes are too few for this threshold and miss probability"
        )

    def least_matches(self) -> list[int]:
        """Return the minimum cumulative matches a pair needs after each batch of hashes to avoid being pruned.

        With a uniform prior, m matches in n hashes give a Beta(m + 1, n - m + 1) posterior for the similarity.
        Its mass above t is the probability of at most m successes in n + 1 trials with success probability t.
        """
        hash_counts = [
            min(start + HASHES_PER_BATCH, self.n_hashes)
            for start in range(0, self.n_hashes, HASHES_PER_BATCH)
        ]
        threshold = self.min_percent / 100
        epsilon = self.miss_probability / 2 / len(hash_counts)
        min_matches = []
        for n in hash_counts:
            tail_mass = np.cumsum(
                [
                    math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
                    for m in range(n + 1)
                ]
            )
            # One match of slack makes the bound hold for a pair exactly at the threshold, not only on average.
            min_matches.append(int(np.searchsorted(tail_mass, epsilon)) - 1)
        return min_matches

    def _groups(self, texts: DataFrame) -> DataFrame:
        sketches = stored(map_batches(texts, self.sketcher(), _SKETCH_SCHEMA))
        # Collapse documents with identical shingle sets into one node, identified by their smallest id.
        is_comparable = col("doc_id").isNotNull() & (col("n_shingles") > 0)
        by_shingle_set = sketches.filter(is_comparable).groupBy(
            "set_high", "set_low", "signature"
        )
        distinct_sets = stored(
            by_shingle_set.agg(
                F.min("doc_id").alias("node"), F.max("size").alias("size")
            )
        )

        def attach_signature_and_text(nodes: DataFrame) -> DataFrame:
            signatures = distinct_sets.select("node", "signature").join(
                nodes.hint("merge"), "node"
            )
            return signatures.hint("merge").join(
                texts.withColumnRenamed("doc_id", "node"), "node"
            )

        n_bands, n_rows = self.banding()
        band = explode(lit(list(range(n_bands))))
        bucket = xxhash64(
            "band", substring("signature", 2 * n_rows * col("band") + 1, 2 * n_rows)
        )
        members = distinct_sets.withColumn("band", band).select(
            bucket.alias("bucket"), "node", "size"
        )
        make_verifier = partial(
            JaccardVerifier,
            self.shingle_words,
            self.min_percent,
            (n_bands, n_rows),
            self.least_matches(),
        )
        components = linked_groups(
            members, attach_signature_and_text, make_verifier, self.tile_items
        )

        set_components = distinct_sets.select("set_high", "set_low", "node").join(
            components, "node", "left"
        )
        component = when(is_comparable, coalesce("component", "node")).otherwise(
            col("doc_id")
        )
        return skew_join(
            sketches, set_components, ["set_high", "set_low"], "left"
        ).select(
            "doc_id",
            "n_shingles",
            component.alias("component_id"),
            col("doc_id").eqNullSafe(component).alias("kept"),
        )


class JaccardVerifier:
    """Verifies candidate pairs in a tile whose rows have a ``signature`` and a ``text``."""

    def __init__(
        self,
        width: int,
        min_percent: int,
        banding: tuple[int, int],
        min_matches: list[int],
        tile: pa.RecordBatch,
    ):
        self.width = width
        self.min_percent = min_percent
        self.banding = banding
        self.least_matches = min_matches
        self.signatures = np.frombuffer(
            b"".join(tile["signature"].to_pylist()), "<u2"
        ).reshape(len(tile), -1)
        self.texts = tile["text"]
        self.numbers: dict[bytes, int] = {}
        self.sets: dict[int, tuple[int, int]] = {}

    def screen(self, row: int, candidates: np.ndarray) -> np.ndarray:
        signature = self.signatures[row]
        matches = np.zeros(len(candidates), int)
        for batch, min_matches in enumerate(self.least_matches):
            hash_slice = slice(batch * HASHES_PER_BATCH, (batch + 1) * HASHES_PER_BATCH)
            matches += (
                self.signatures[candidates, hash_slice] == signature[hash_slice]
            ).sum(axis=1)
            candidates = candidates[matches >= min_matches]
            matches = matches[matches >= min_matches]
            if not len(candidates):
                return candidates
        # A tile may hold rows from several buckets; requiring a shared band keeps the result independent of tiling.
        n_band_hashes = math.prod(self.banding)
        is_equal = (
            self.signatures[candidates, :n_band_hashes] == signature[:n_band_hashes]
        )
        return candidates[is_equal.reshape(-1, *self.banding).all(axis=2).any(axis=1)]

    def confirm(self, row: int, candidate: int) -> bool:
        (first, n_first), (second, n_second) = self._shingle_set(
            row
        ), self._shingle_set(candidate)
        n_shared = (first & second).bit_count()
        return 100 * n_shared >= self.min_percent * (n_first + n_second - n_shared)

    def _shingle_set(self, row: int) -> tuple[int, int]:
        """Return the row's shingle set as an integer bitset, along with its cardinality."""
        if row not in self.sets:
            words = self.texts[row].as_py().lower().split()
            shifted = (words[shift:] for shift in range(min(self.width, len(words))))
            shingles = map(b" ".join, zip(*shifted, strict=False))
            shingle_ids = [
                self.numbers.setdefault(shingle, len(self.numbers))
                for shingle in shingles
            ]
            is_present = np.zeros(len(self.numbers), bool)
            is_present[shingle_ids] = True
            bitset = int.from_bytes(
                np.packbits(is_present, bitorder="little"), "little"
            )
            self.sets[row] = bitset, bitset.bit_count()
        return self.sets[row]


def _compute_sketches(batches: Batches, width: int, multipliers: np.ndarray) -> Batches:
    """Compute each text's shingle count, 128-bit shingle set fingerprint and MinHash signature."""
    for batch in batches:
        texts = batch["text"].fill_null(b"").to_pylist()
        shingle_sets = [_hash_shingles(text, width) for text in texts]
        high, low = (
            np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, shingle_sets)), np.int64)
            .reshape(-1, 2)
            .T
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "size": pa.array(map(len, texts), pa.int32()),
                "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                "set_high": high,
                "set_low": low,
                "signature": pa.array(
                    [
                        _compute_minhash_signature(hashes, multipliers)
                        for hashes in shingle_sets
                    ],
                    pa.binary(),
                ),
            }
        )


def _hash_shingles(text: bytes, width: int) -> np.ndarray:
    # On bytes, lower() and split() are ASCII-only, which matches the definition of a word.
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
    )
    hashes = word_hashes
    for shift in range(1, min(width, len(word_hashes))):
        hashes = mix64(hashes[:-1]) + word_hashes[shift:]
    hashes = np.sort(hashes)
    return hashes[run_start_mask(hashes)]


def _compute_minhash_signature(hashes: np.ndarray, multipliers: np.ndarray) -> bytes:
    """Return 16 bits of the minimum hash under each permutation. Odd multipliers permute the odd 32-bit integers."""
    values = hashes.astype(np.uint32) | 1
    min_hashes = np.full(len(multipliers), 2**32 - 1, np.uint32)
    for start in range(0, len(values), _SHINGLES_PER_CHUNK):
        min_hashes = np.minimum(
            min_hashes,
            np.outer(values[start : start + _SHINGLES_PER_CHUNK], multipliers).min(
                axis=0
            ),
        )
    return (min_hashes >> 1).astype("<u2").tobytes()
