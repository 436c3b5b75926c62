"""Remove exact and near-duplicate lines across the corpus, keeping the first line of each group.

Each distinct normalised line gets a 64-bit SimHash. Two hashes within Hamming distance ``d`` match on
one of any ``d + 1`` blocks, again on one of ``d + 1`` blocks of the remaining bits, and so on (Manku,
Jain and Das Sarma, "Detecting near-duplicates for web crawling", 2007). Hashes are partitioned by the
outer blocks and sorted by the inner ones. Changing one word of a short line moves its hash beyond any
radius that blocks can search, so the blocking keys from :mod:`line_keys` also generate candidates. Text
is fetched for the edit distance check only for lines with a close hash or a shared key.
"""

import string
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    inline,
    lit,
    min_by,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tabfit.llm import arrays
from tabfit.llm.edit_sieve import EditDistancePrefilter
from tabfit.llm.line_keys import KEY_GROUP_SCHEMA, group_keys_by_shard, find_shared_keys
from tabfit.llm.linking import TILE_ITEMS, PairPrefilter, linked_groups
from tabfit.llm.simhash import compute_simhashes
from tabfit.llm.steps import (
    Batches,
    skew_join,
    let,
    map_batches,
    deduplicate_by_key,
    apply_arrow_udf,
    sanitise_text,
    join_array_column,
)
from tabfit.llm.storage import stored, materialise_with_cleanup

_KEPT_ASCII = (string.ascii_lowercase + "\n").encode()
_NORMALISATION_TABLE = bytes(
    b if b >= 0x80 or b in _KEPT_ASCII else 0x30 if chr(b).isdigit() else 0x20
    for b in range(256)
)
_LINES_PER_OUTER_KEY = 200_000
_LINES_PER_INNER_KEY = 32
# Maximum number of hashes per inner key to compare pairwise; larger buckets pass through unfiltered.
_MAX_PREFILTER_SIZE = 65_536
# Buckets up to this size are prefiltered together; larger ones are processed individually.
_SMALL_BUCKET_SIZE = 64
# Lines longer than _PIECE_CHARS are first aligned piecewise, split at common substrings of _LANDMARK_CHARS.
_PIECE_CHARS, _LANDMARK_CHARS = 2_048, 24
# Lines within this Hamming distance are usually similar, so prefiltering them is rarely worth the cost.
_LIKELY_BITS = 8
# Word offsets to try when realigning two lines after a mismatch, smallest total first.
_REALIGN_OFFSETS = [
    (skip, total - skip) for total in range(1, 7) for skip in range(total + 1)
]
_LINE_SCHEMA = (
    "doc_id long, line_no int, first_no int, node long, simhash long, size int"
)


@dataclass(frozen=True)
class FuzzyLineMatcher:
    """Matches lines that share a key or have SimHashes within ``max_bits`` bits, verified by edit similarity.

    Edit similarity is one minus the Levenshtein distance divided by the longer length, and must be at
    least ``min_percent`` percent. Both checks use normalised lines: lowercased, with the digits 0 to 9
    mapped to 0 and each run of whitespace and punctuation collapsed to one space. Lines that are equal
    after normalisation always match. So do similar lines that differ in only one of several words, or in
    one contiguous span no longer than the edit limit. For lines edited in several places, the match
    probability decreases as edit density increases.

    Skewed blocks with more than ``crowd`` lines are spread across tasks. This does not affect the result.
    """

    max_bits: int = 4
    min_percent: int = 80
    crowd: int = 2_000_000
    tile_items: int = TILE_ITEMS

    def __post_init__(self):
        if not (0 <= self.max_bits < 16 and 0 < self.min_percent <= 100):
            raise ValueError(
                "max_bits must be from 0 to 15, and min_percent from 1 to 100"
            )

    def remove(self, docs: DataFrame) -> DataFrame:
        """Remove the lines reported by :meth:`find` from ``text`` and record their numbers in ``removed_lines``.

        Every document is returned, even if all its lines are removed, and null text stays null. An existing
        ``removed_lines`` column is overwritten.
        """
        docs = deduplicate_by_key(docs)
        duplicates = materialise_with_cleanup(
            docs.sparkSession, partial(self._repeats, docs)
        )
        removed_by_doc = duplicates.groupBy("doc_id").agg(
            sort_array(collect_list("line_no")).alias("removed_lines")
        )

        def join_remaining_lines(lines: Column) -> Column:
            line_nos = array_except(
                sequence(lit(0), array_size(lines) - 1), "removed_lines"
            )
            return array_join(
                transform(line_nos, lambda line_no: get(lines, line_no)), "\n"
            )

        joined = join_array_column(docs, stored(removed_by_doc), "removed_lines")
        return joined.withColumn("text", let(split("text", "\n"), join_remaining_lines))

    def find(self, docs: DataFrame) -> DataFrame:
        """Return one row per duplicate line: ``doc_id``, zero-based ``line_no``, ``kept_doc_id`` and ``kept_line_no``.

        In each connected component of matching lines, the first by ``doc_id`` and then line number is
        kept. Lines without a letter or digit are always kept, as are the lines of rows with a null id.
        Null text has no lines. Rows with the same id are deduplicated, keeping the greatest text.
        """
        return materialise_with_cleanup(
            docs.sparkSession,
            partial(self._repeats, deduplicate_by_key(docs.select("doc_id", "text"))),
        )

    def _repeats(self, docs: DataFrame) -> DataFrame:
        texts = docs.select(
            col("doc_id").cast("long"), sanitise_text().alias("text")
        ).dropna(subset="doc_id")
        lines = stored(map_batches(texts, _extract_line_rows, _LINE_SCHEMA))
        position = struct("doc_id", "line_no")
        distinct = stored(_aggregate_distinct_lines(lines))
        make_verifier = partial(
            LineJudge, max_bits=self.max_bits, min_percent=self.min_percent
        )
        shard_keys = partial(
            _shard_line_keys, min_percent=self.min_percent, n_lines=distinct.count()
        )
        keyed = stored(
            find_shared_keys(map_batches(texts, shard_keys, KEY_GROUP_SCHEMA))
        )
        key_members = keyed.join(distinct.hint("merge"), "node").select(
            explode("buckets").alias("bucket"), "node", "size"
        )
        details_of = partial(
            _attach_line_text, distinct=distinct, texts=texts, keyed=keyed
        )
        members = stored(self._close_hashes(distinct).union(key_members).distinct())
        make_prefilter = partial(line_sieve, min_percent=self.min_percent)
        components = linked_groups(
            members, details_of, make_verifier, self.tile_items, make_prefilter
        )

        roots = components.select(
            col("component").alias("node"), "component"
        ).distinct()
        grouped = distinct.join(components.union(roots).hint("merge"), "node", "left")
        grouped = grouped.filter(col("component").isNotNull() | (col("n") > 1))
        grouped = stored(
            grouped.select(
                "node", "first", coalesce("component", "node").alias("component")
            )
        )
        canonical = skew_join(
            grouped,
            grouped.groupBy("component").agg(F.min("first").alias("kept")),
            "component",
        )
        duplicates = skew_join(
            lines, canonical.select("node", "kept").hint("merge"), "node"
        ).filter(position != col("kept"))
        return duplicates.selectExpr(
            "doc_id",
            "line_no",
            "kept.doc_id AS kept_doc_id",
            "kept.line_no AS kept_line_no",
        )

    def _close_hashes(self, distinct: DataFrame) -> DataFrame:
        """Return the lines that may have a close SimHash, with one ``bucket`` per matching block key."""
        outer_masks, inner_masks = build_block_masks(self.max_bits, distinct.count())
        masks = array(
            *(lit(mask).cast("long") for mask in outer_masks.view(np.int64).tolist())
        )
        rows = distinct.select(
            "node", "simhash", "size", posexplode(masks).alias("table", "mask")
        )
        block = xxhash64("table", col("simhash").bitwiseAND(col("mask")))
        rows = rows.withColumn("block", block).drop("mask")
        skewed_blocks = stored(
            rows.groupBy("block").count().filter(col("count") > self.crowd)
        )
        is_skewed = col("count").isNotNull()
        rekeyed = skew_join(rows, skewed_blocks, "block", "left").withColumns(
            {
                "crowded": is_skewed,
                "block": when(is_skewed, col("node")).otherwise(col("block")),
            }
        )
        by_block = (
            rekeyed.drop("count").repartition("block").sortWithinPartitions("block")
        )
        prefilter = partial(
            _prefilter_blocks, masks=inner_masks, max_bits=self.max_bits
        )
        return map_batches(by_block, prefilter, "bucket long, node long, size int")


class LineJudge:
    """Verifies candidate pairs in a tile whose rows have a ``simhash``, shared ``buckets`` and a normalised ``line``."""

    def __init__(self, tile: pa.RecordBatch, max_bits: int, min_percent: int):
        self.hashes = tile["simhash"].to_numpy().view(np.uint64)
        self.lines = tile["line"].to_pylist()
        self.tile = tile
        self.max_bits = max_bits
        self.min_percent = min_percent

    @cached_property
    def _memberships(self) -> tuple[list[list[int]], dict[int, int]]:
        """The buckets of each row, and a bitset of the rows in each bucket."""
        buckets = [
            row_buckets or [] for row_buckets in self.tile["buckets"].to_pylist()
        ]
        bucket_bitsets = {}
        for row, row_buckets in enumerate(buckets):
            for bucket in row_buckets:
                bucket_bitsets[bucket] = bucket_bitsets.get(bucket, 0) | 1 << row
        return buckets, bucket_bitsets

    def screen(self, row: int, candidates: np.ndarray) -> np.ndarray:
        is_close = (
            np.bitwise_count(self.hashes[candidates] ^ self.hashes[row])
            <= self.max_bits
        )
        if is_close.all():
            return candidates
        buckets, bucket_bitsets = self._memberships
        neighbour_bits = reduce(or_, map(bucket_bitsets.get, buckets[row]), 0).to_bytes(
            len(buckets) // 8 + 1, "little"
        )
        return candidates[
            is_close
            | np.unpackbits(
                np.frombuffer(neighbour_bits, np.uint8), bitorder="little"
            ).view(bool)[candidates]
        ]

    def confirm(self, row: int, candidate: int) -> bool:
        first = self.lines[row]
        second = self.lines[candidate]
        return is_within_edit_distance(
            first,
            second,
            (100 - self.min_percent) * max(len(first), len(second)) // 100,
        )


def line_sieve(rows: pa.RecordBatch, min_percent: int) -> PairPrefilter:
    """Build a vectorised prefilter that rejects row pairs whose normalised ``line`` values are too dissimilar.

    Each row may bypass the check once, in a pair whose ``simhash`` values make a match likely.
    """
    edit_filter = EditDistancePrefilter(rows["line"].to_pylist())
    hashes = rows["simhash"].to_numpy().view(np.uint64)
    can_bypass = np.ones(len(rows), bool)

    def prefilter_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_close = np.bitwise_count(hashes[left] ^ hashes[right]) <= _LIKELY_BITS
        likely_matches = np.flatnonzero(is_close & can_bypass[right])
        passed = np.zeros(len(left), bool)
        passed[
            likely_matches[np.unique(right[likely_matches], return_index=True)[1]]
        ] = True
        can_bypass[right[passed]] = False
        left, right = left[~passed], right[~passed]
        max_lengths = np.maximum(edit_filter.lengths[left], edit_filter.lengths[right])
        passed[~passed] = edit_filter.may_be_within(
            left, right, (100 - min_percent) * max_lengths // 100
        )
        return passed

    return prefilter_pairs


def normalise_lines(texts: pa.Array) -> list[list[bytes]]:
    """Return the normalised lines of each text as UTF-8 bytes."""
    cleaned = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    data, offsets = arrays.to_byte_buffer(cleaned)
    translated = np.frombuffer(data.tobytes().translate(_NORMALISATION_TABLE), np.uint8)
    is_space = translated == ord(" ")
    extra_spaces = np.flatnonzero(is_space[:-1] & is_space[1:])
    collapsed = arrays.to_binary_array(
        np.delete(translated, extra_spaces),
        offsets - np.searchsorted(extra_spaces, offsets),
    )
    return [
        [line.strip() for line in text.split(b"\n")] for text in collapsed.to_pylist()
    ]


def build_block_masks(max_bits: int, n_lines: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the outer masks to partition by and, for each one, the inner masks to sort by.

    Any two hashes within ``max_bits`` match under at least one inner mask. Larger inputs use more levels
    of blocks to keep chance key collisions rare. This does not affect the result.
    """
    bits = np.uint64(1) << np.arange(64, dtype=np.uint64)

    def refine_masks(masks: np.ndarray, max_lines_per_key: int) -> np.ndarray:
        splits = (
            np.array_split(bits[bits & mask == 0], max_bits + 1) for mask in masks
        )
        masks = np.array(
            [
                mask | block.sum()
                for mask, blocks in zip(masks, splits, strict=True)
                for block in blocks
            ]
        )
        expected_per_key = n_lines / 2 ** int(np.bitwise_count(masks).min())
        return (
            masks
            if expected_per_key <= max_lines_per_key
            else refine_masks(masks, max_lines_per_key)
        )

    outer_masks = refine_masks(np.zeros(1, np.uint64), _LINES_PER_OUTER_KEY)
    return outer_masks, refine_masks(outer_masks, _LINES_PER_INNER_KEY).reshape(
        len(outer_masks), -1
    )


def is_within_edit_distance(first: str, second: str, limit: int) -> bool:
    """Return whether the Levenshtein distance is at most ``limit``, trying cheap upper bounds before the exact value."""
    if abs(len(first) - len(second)) > limit:
        return False
    piecewise = [_piecewise_distance] if len(first) > _PIECE_CHARS else []
    bounds = (
        _wordwise_distance,
        partial(_realigned_distance, limit=limit),
        *piecewise,
        edit_distance,
    )
    return any(bound(first, second) <= limit for bound in bounds)


def edit_distance(first: str, second: str) -> int:
    """Compute the Levenshtein distance with Myers' bit-parallel algorithm, skipping the common prefix and suffix."""
    a, b = sorted(
        (np.frombuffer(text.encode("utf-32-le"), "<u4") for text in (first, second)),
        key=len,
    )
    for _ in ("start", "end"):
        n_common = int(np.append(a != b[: len(a)], True).argmax())
        a, b = a[n_common:][::-1], b[n_common:][::-1]
    char_masks = {
        code: int.from_bytes(np.packbits(b == code, bitorder="little"), "little")
        for code in set(a.tolist())
    }
    # The bit vectors mark the +1 and -1 vertical deltas in the current column of the distance matrix.
    all_ones = 2 ** len(b) - 1
    v_pos, v_neg = all_ones, 0
    for code in a.tolist():
        matches = char_masks[code] | v_neg
        diagonal = ((matches & v_pos) + v_pos ^ v_pos) | matches
        h_pos = (v_neg | all_ones ^ (diagonal | v_pos)) << 1 | 1
        h_neg = (v_pos & diagonal) << 1
        v_pos = (h_neg | all_ones ^ (diagonal | h_pos)) & all_ones
        v_neg = h_pos & diagonal & all_ones
    return len(a) + v_pos.bit_count() - v_neg.bit_count()


def _wordwise_distance(first: str, second: str) -> int:
    """Upper-bound the edit distance by deleting extra words at the first mismatch and replacing those that differ."""
    shorter, longer = sorted((first.split(" "), second.split(" ")), key=len)
    start = next(
        (i for i, word in enumerate(shorter) if word != longer[i]), len(shorter)
    )
    end = start + len(longer) - len(shorter)
    substitution_cost = sum(
        max(len(a), len(b))
        for a, b in zip(shorter[start:], longer[end:], strict=True)
        if a != b
    )
    return substitution_cost + sum(len(word) + 1 for word in longer[start:end])


def _realigned_distance(first: str, second: str, limit: int) -> int:
    """Upper-bound the edit distance by replacing words from each mismatch up to the next two matching words.

    Once the bound exceeds ``limit``, all remaining words count as edits.
    """
    a, b = first.split(" "), second.split(" ")
    i = j = distance = 0
    while i < len(a) and j < len(b) and distance <= limit:
        if a[i] == b[j]:
            i, j = i + 1, j + 1
            continue
        x, y = next(
            (
                (x, y)
                for x, y in _REALIGN_OFFSETS
                if a[i + x : i + x + 2] == b[j + y : j + y + 2]
            ),
            (1, 1),
        )
        old, new = a[i : i + x], b[j : j + y]
        distance += max(len(" ".join(old)), len(" ".join(new))) + (not old or not new)
        i, j = i + x, j + y
    return distance + sum(len(word) + 1 for word in a[i:] + b[j:])


def _piecewise_distance(first: str, second: str) -> int:
    """Upper-bound the edit distance by splitting both lines at a common substring near the middle of ``first``."""
    if len(first) > _PIECE_CHARS:
        for split_pos in range(
            len(first) // 2, len(first) // 2 + _PIECE_CHARS // 4, _LANDMARK_CHARS
        ):
            search_start = max(
                split_pos * len(second) // len(first) - _PIECE_CHARS // 2, 0
            )
            match_pos = second.find(
                first[split_pos : split_pos + _LANDMARK_CHARS], search_start
            )
            if match_pos >= 0:
                pieces = (first[:split_pos], second[:match_pos]), (
                    first[split_pos:],
                    second[match_pos:],
                )
                return sum(_piecewise_distance(*piece) for piece in pieces)
    return edit_distance(first, second)


def _extract_line_rows(batches: Batches) -> Batches:
    """Emit one row for each line that contains a letter or digit.

    ``node`` is a 64-bit fingerprint of the normalised line, and ``first_no`` is its first line number in the document.
    """
    for batch in batches:
        records, line_to_index = [], {}
        for row, doc_lines in enumerate(normalise_lines(batch["text"])):
            first_seen = {}
            records += [
                (
                    row,
                    line_no,
                    first_seen.setdefault(line, line_no),
                    line_to_index.setdefault(line, len(line_to_index)),
                )
                for line_no, line in enumerate(doc_lines)
                if line
            ]
        if records:
            (rows, line_nos, first_line_nos, line_indices), lines = np.array(
                records, np.int32
            ).T, list(line_to_index)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "line_no": line_nos,
                    "first_no": first_line_nos,
                    "node": _fingerprint_lines(lines)[line_indices],
                    "simhash": compute_simhashes(lines).view(np.int64)[line_indices],
                    "size": np.fromiter(map(len, lines), np.int32)[line_indices],
                }
            )


def _aggregate_distinct_lines(lines: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``first`` occurrence and count ``n``. Aggregating numeric columns avoids a sort."""
    first_occurrence = struct(
        F.min("doc_id").alias("doc_id"), min_by("first_no", "doc_id").alias("line_no")
    )
    return lines.groupBy("node", "simhash", "size").agg(
        first_occurrence.alias("first"), count("*").alias("n")
    )


def _fingerprint_lines(lines: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, lines), np.uint64).view(np.int64)


def _shard_line_keys(batches: Batches, min_percent: int, n_lines: int) -> Batches:
    for batch in batches:
        if lines := list(
            dict.fromkeys(
                line
                for doc_lines in normalise_lines(batch["text"])
                for line in doc_lines
                if line
            )
        ):
            yield from group_keys_by_shard(
                lines, _fingerprint_lines(lines), min_percent, n_lines
            )


def _prefilter_blocks(batches: Batches, masks: np.ndarray, max_bits: int) -> Batches:
    for batch in arrays.rebatch_by_key(batches, "block"):
        hashes = batch["simhash"].to_numpy().view(np.uint64)
        tables = batch["table"].to_numpy()
        is_skewed = batch["crowded"].to_numpy(zero_copy_only=False)
        nodes, candidates = batch["node"].to_numpy(), []
        for table_masks in masks.T:
            buckets = arrays.mix64(hashes & table_masks[tables]) ^ table_masks[tables]
            order = np.argsort(buckets)
            close_rows = order[
                _may_have_close_hash(buckets[order], hashes[order], max_bits)
                & ~is_skewed[order]
            ]
            # Derive bucket ids from their members so that buckets with identical members are deduplicated.
            member_hashes = arrays.run_hashes(
                nodes[close_rows], arrays.run_offsets(buckets[close_rows])
            )
            candidates += [
                (close_rows, member_hashes),
                (np.flatnonzero(is_skewed), buckets[is_skewed].view(np.int64)),
            ]
        row_indices, bucket_ids = np.hstack(candidates)
        yield batch.select(["node", "size"]).take(row_indices).add_column(
            0, "bucket", pa.array(bucket_ids)
        )


def _may_have_close_hash(
    buckets: np.ndarray, hashes: np.ndarray, max_bits: int
) -> np.ndarray:
    """Flag rows whose bucket contains another close hash or is too large to check. Rows must be sorted by bucket."""
    offsets = arrays.run_offsets(buckets)
    sizes = np.diff(offsets)
    has_close = np.repeat(sizes > _SMALL_BUCKET_SIZE, sizes)
    ends = np.repeat(offsets[1:], sizes)
    rows, shift = np.flatnonzero(~has_close), 1
    while len(rows := rows[rows + shift < ends[rows]]):
        matches = rows[
            np.bitwise_count(hashes[rows] ^ hashes[rows + shift]) <= max_bits
        ]
        has_close[matches] = has_close[matches + shift] = True
        shift += 1
    for bucket in np.flatnonzero(
        (sizes > _SMALL_BUCKET_SIZE) & (sizes <= _MAX_PREFILTER_SIZE)
    ).tolist():
        members = slice(offsets[bucket], offsets[bucket + 1])
        has_close[members] = _has_close_hash(hashes[members], max_bits)
    return has_close


def _has_close_hash(hashes: np.ndarray, max_bits: int) -> np.ndarray:
    """Flag hashes within ``max_bits`` of another. Already matched hashes are skipped, so near-duplicates are cheap."""
    has_close = np.zeros(len(hashes), bool)
    pending = np.arange(len(hashes))
    chunk_size = _MAX_PREFILTER_SIZE // len(hashes)
    while len(pending := pending[~has_close[pending]]):
        rows = pending[:chunk_size]
        pending = pending[chunk_size:]
        close_pairs = np.bitwise_count(hashes[rows, None] ^ hashes) <= max_bits
        close_pairs[np.arange(len(rows)), rows] = False
        has_close[rows] = close_pairs.any(axis=1)
        has_close |= close_pairs.any(axis=0)
    return has_close


def _attach_line_text(
    nodes: DataFrame, distinct: DataFrame, texts: DataFrame, keyed: DataFrame
) -> DataFrame:
    """Return each node's ``simhash``, ``buckets`` and normalised ``line``, read from its first occurrence."""
    line_refs = distinct.join(nodes.hint("merge"), "node").groupBy("first.doc_id")
    line_refs = line_refs.agg(
        collect_list(struct("node", "simhash", "first.line_no")).alias("wanted")
    )

    def select_lines(lines: Column) -> Column:
        return transform(
            "wanted", lambda ref: ref.withField("line", get(lines, ref["line_no"]))
        )

    def normalise(lines: pa.Array) -> pa.Array:
        return pa.array([line for (line,) in normalise_lines(lines)], pa.string())

    raw_lines = texts.join(line_refs.hint("merge"), "doc_id").select(
        inline(let(split("text", "\n"), select_lines))
    )
    normalised = raw_lines.select(
        "node",
        "simhash",
        apply_arrow_udf(raw_lines, normalise, "string", "line").alias("line"),
    )
    return normalised.join(keyed.hint("merge"), "node", "left")
