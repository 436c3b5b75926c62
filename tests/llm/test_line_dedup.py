"""Tests for line deduplication: SimHash, pigeonhole blocking, edit distance, and a brute-force comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tabfit.llm import edit_sieve, line_dedup
from tabfit.llm.arrays import mix64
from tabfit.llm.line_dedup import (
    FuzzyLineMatcher,
    build_block_masks,
    edit_distance,
    normalise_lines,
    is_within_edit_distance,
)
from tabfit.llm.line_keys import N_BANDS, compute_blocking_keys
from tabfit.llm.simhash import DIMENSIONS, SHINGLE_BYTES, hyperplanes, compute_simhashes
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    max_text_by_id,
    make_corpus,
    least_reachable,
    make_sentence,
    replace_random_words,
)


def levenshtein(first: str, second: str) -> int:
    row = list(range(len(second) + 1))
    for i, a in enumerate(first, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(second):
            row.append(min(row[j] + 1, prev_row[j + 1] + 1, prev_row[j] + (a != b)))
    return row[-1]


def brute_force_line_dedup(
    texts: dict[int, str | None], matcher: FuzzyLineMatcher
) -> tuple[dict[int, str | None], int]:
    """Return the texts deduplicated by all-pairs edit distance, and the number of non-exact duplicates removed."""
    normalised = dict(
        zip(
            texts,
            normalise_lines(pa.array([text or "" for text in texts.values()])),
            strict=True,
        )
    )
    first_seen = {}
    for doc_id, lines in normalised.items():
        for line_no, line in enumerate(lines):
            first_seen.setdefault(line, (doc_id, line_no))

    def is_similar(a: str, b: str) -> bool:
        return is_within_edit_distance(
            a, b, (100 - matcher.min_percent) * max(len(a), len(b)) // 100
        )

    edges = [
        (first_seen[a], first_seen[b])
        for a, b in combinations(first_seen, 2)
        if is_similar(a.decode(), b.decode())
    ]
    canonical = least_reachable(first_seen.values(), edges)

    def drop_duplicate_lines(doc_id: int, text: str) -> str:
        pairs = enumerate(zip(text.split("\n"), normalised[doc_id], strict=True))
        return "\n".join(
            raw
            for line_no, (raw, line) in pairs
            if not line or canonical[first_seen[line]] == (doc_id, line_no)
        )

    n_fuzzy = len(first_seen) - len(set(canonical.values()))
    return {
        doc_id: text and drop_duplicate_lines(doc_id, text)
        for doc_id, text in texts.items()
    }, n_fuzzy


def test_normalises_case_digits_punctuation_and_whitespace():
    [lines] = normalise_lines(pa.array([" «ÉTÉ» 2031,  No.7\r\n-- \n日本。"]))
    assert [line.decode() for line in lines] == ["été 0000 no 0", "", "日本"]


def test_leading_and_trailing_whitespace_does_not_affect_adjacent_texts():
    rng = Random(6)
    texts = ["".join(rng.choices("a  .\n", k=rng.randrange(7))) for _ in range(3_000)]
    expected = [
        [
            b" ".join(line.split())
            for line in text.replace(".", " ").encode().split(b"\n")
        ]
        for text in texts
    ]
    assert normalise_lines(pa.array(texts)) == expected
    assert normalise_lines(pa.array([""])) == [[b""]]
    assert normalise_lines(pa.array([], pa.string())) == []


def test_simhash_bits_are_weighted_majority_of_distinct_shingles():
    rng, padding = Random(1), bytes(SHINGLE_BYTES - 1)
    lines = [
        b"a",
        b"ab" * 400,
        *(make_sentence(rng, n_words).encode() for n_words in (1, 50, 9_000, 3, 60)),
    ]
    for line, simhash in zip(lines, compute_simhashes(lines).tolist(), strict=True):
        padded = padding + line + padding
        shingles = {
            padded[start : start + SHINGLE_BYTES]
            for start in range(len(padding + line))
        }
        hashes = mix64(
            np.array(
                [int.from_bytes(shingle, "little") for shingle in shingles], np.uint64
            )
        )
        votes = (
            hyperplanes().astype(np.int64)[hashes % DIMENSIONS]
            * np.where(hashes >> 63, -1, 1)[:, None]
        )
        assert simhash == sum(1 << bit for bit in range(64) if votes[:, bit].sum() > 0)


@pytest.mark.parametrize(
    ("n_words", "least_share"), [(10, 0.45), (30, 0.9), (150, 0.95)]
)
def test_hamming_radius_matches_most_typos_and_no_unrelated_lines(n_words, least_share):
    rng = Random(5)
    radius = FuzzyLineMatcher().max_bits
    lines = [make_sentence(rng, n_words).encode() for _ in range(1_000)]
    positions = [rng.randrange(len(line)) for line in lines]
    mistyped = [
        line[:pos] + b"q" + line[pos + 1 :]
        for line, pos in zip(lines, positions, strict=True)
    ]
    hashes = compute_simhashes(lines)
    assert (
        np.mean(np.bitwise_count(hashes ^ compute_simhashes(mistyped)) <= radius)
        >= least_share
    )
    assert np.sum(np.bitwise_count(hashes[:, None] ^ hashes) <= radius) == len(lines)


@pytest.mark.parametrize(
    ("max_bits", "n_lines", "shape"),
    [(0, 9, (1, 1)), (3, 10**6, (4, 4)), (3, 10**11, (16, 4))],
)
def test_flipping_max_bits_leaves_at_least_one_mask_unaffected(
    max_bits, n_lines, shape
):
    outer_masks, masks = build_block_masks(max_bits, n_lines)
    assert (
        masks.shape == shape
        and (masks & outer_masks[:, None] == outer_masks[:, None]).all()
    )
    flips = np.array(
        [sum(1 << bit for bit in bits) for bits in combinations(range(64), max_bits)],
        np.uint64,
    )
    assert (flips[:, None] & masks.ravel() == 0).any(axis=1).all()


def test_chance_collisions_in_large_buckets_are_filtered_out():
    rng = np.random.default_rng(13)
    bucket_sizes = [1, 64, 3_000, 2, 65]
    hashes = rng.integers(2**40, size=sum(bucket_sizes), dtype=np.uint64)
    hashes[[10, 3_064, 3_131]] = hashes[[20, 70, 3_067]] ^ np.array(
        [0, 0b1111, 0b11111], np.uint64
    )
    hashes[1_000:1_200] = hashes[100] ^ rng.integers(2**10, size=200, dtype=np.uint64)
    buckets = np.repeat(np.arange(len(bucket_sizes)), bucket_sizes)
    is_close = (np.bitwise_count(hashes[:, None] ^ hashes) <= 4) & (
        buckets[:, None] == buckets
    )
    np.testing.assert_array_equal(
        line_dedup._may_have_close_hash(buckets, hashes, 4), is_close.sum(axis=1) > 1
    )


@pytest.mark.parametrize("letters", ["ab\U0001f697", "a  b"])
def test_edit_distance_check_is_exact_at_threshold(letters):
    rng = Random(2)
    for _ in range(1_500):
        first, second = (
            "".join(rng.choices(letters, k=rng.choice([0, 1, 5, 9, 70])))
            for _ in range(2)
        )
        distance = levenshtein(first, second)
        assert is_within_edit_distance(first, second, distance)
        assert not is_within_edit_distance(first, second, distance - 1)


@pytest.mark.parametrize("fewest_pairs", [1, 500])
def test_prefilter_has_no_false_negatives(monkeypatch, fewest_pairs):
    monkeypatch.setattr(edit_sieve, "_FEWEST_PAIRS", fewest_pairs)
    rng, letters = Random(9), "abé "
    common = "".join(rng.choices(letters, k=130))
    middles = (
        "".join(rng.choices(letters, k=size))
        for size in [0, 1, 5, 63, 64, 65, 128, 190] * 8
    )
    lines = [
        "",
        *(
            common[: rng.choice([0, 64, 130])] + middle + common[: rng.choice([0, 70])]
            for middle in middles
        ),
    ]
    left_indices, right_indices = np.indices((len(lines), len(lines))).reshape(2, -1)
    distances = np.array(
        [edit_distance(first, second) for first in lines for second in lines]
    )
    prefilter = edit_sieve.EditDistancePrefilter(lines)
    assert all(
        prefilter.may_be_within(left_indices, right_indices, distances + slack).all()
        for slack in (0, 1, 999)
    )
    assert prefilter.may_be_within(
        left_indices, right_indices, distances - 1
    ).any() == (fewest_pairs > 1)


def test_shared_prefix_does_not_cause_all_pairs_comparison(spark, monkeypatch):
    n_comparisons = spark.sparkContext.accumulator(0)

    class CountingVerifier(line_dedup.LineJudge):
        def confirm(self, row: int, candidate: int) -> bool:
            n_comparisons.add(1)
            return super().confirm(row, candidate)

    monkeypatch.setattr(line_dedup, "LineJudge", CountingVerifier)
    rng = Random(10)
    prefix = make_sentence(rng, 20)
    lines = [f"{prefix} {make_sentence(rng, 20)}" for _ in range(200)]
    lines.append(replace_random_words(rng, lines[150], 1))
    assert FuzzyLineMatcher().find(make_corpus(spark, enumerate(lines))).collect() == [
        (200, 0, 150, 0)
    ]
    assert 0 < n_comparisons.value < 3 * len(lines)


def test_near_duplicates_sharing_many_keys_do_not_create_redundant_buckets(
    spark, monkeypatch
):
    member_counts = []
    original_linked_groups = line_dedup.linked_groups

    def spy_linked_groups(members, *args):
        member_counts.append(members.count())
        return original_linked_groups(members, *args)

    monkeypatch.setattr(line_dedup, "linked_groups", spy_linked_groups)
    rng = Random(11)
    lines = [make_sentence(rng, 100) for _ in range(30)]
    near_duplicates = [replace_random_words(rng, line, 1) for line in lines]
    docs = make_corpus(spark, [(0, "\n".join(lines))]).union(
        make_corpus(spark, [(1, "\n".join(near_duplicates))])
    )
    assert sorted(FuzzyLineMatcher().find(docs).collect()) == [
        (1, line_no, 0, line_no) for line_no in range(30)
    ]
    assert member_counts == [60]


def test_distant_word_insertion_and_deletion_skip_exact_edit_distance(monkeypatch):
    words = make_sentence(Random(12), 100).split()
    edited = [*words[:5], "added", *words[5:90], *words[91:]]
    monkeypatch.setattr(
        line_dedup,
        "edit_distance",
        lambda *lines: pytest.fail("the exact distance was computed"),
    )
    assert is_within_edit_distance(
        " ".join(words), " ".join(edited), len("added ") + len(words[90]) + 1
    )


def test_long_lines_with_scattered_edits_are_compared_in_chunks():
    line = make_sentence(Random(4), 300_000)
    edited = "".join(
        f"#{line[start + 1 : start + 50_000]}" for start in range(0, len(line), 50_000)
    )
    assert is_within_edit_distance(line, edited, edited.count("#"))
    assert not is_within_edit_distance(line[:60_000], edited[:60_000], 1)


@pytest.mark.parametrize(
    "settings",
    [FuzzyLineMatcher(), FuzzyLineMatcher(max_bits=5, crowd=5, tile_items=8)],
    ids=["usual", "crowded"],
)
def test_keeps_first_line_of_each_duplicate_group(spark, settings):
    rng = Random(3)
    common = make_sentence(rng, 120)
    long_line = make_sentence(rng, 20_000)
    words = make_sentence(rng, 200).split()
    lines = [
        *(replace_random_words(rng, common, rng.randint(1, 3)) for _ in range(80)),
        *[common] * 60,
        "",
        "* * *",
        "* * *",
    ]
    lines += [
        "Page 12 of 40.",
        "PAGE 13 OF 40",
        long_line,
        long_line + " more",
        *(make_sentence(rng, 9) for _ in range(100)),
    ]
    # These two lines have nearly identical shingles but a large edit distance.
    lines += [" ".join(words), " ".join(words[100:] + words[:100])]
    rng.shuffle(lines)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *("\n".join(lines[start::60]) for start in range(60)),
    ]
    rows = [*enumerate(texts, -5), (None, common), (30, texts[35]), (31, None)]

    actual = settings.remove(
        make_corpus(spark, rows, "removed_lines", "node")
    ).collect()
    expected, n_fuzzy = brute_force_line_dedup(max_text_by_id(rows), settings)
    assert n_fuzzy > 15
    assert len(actual) == len(expected) + 1
    assert {row.doc_id: row.text for row in actual} == expected | {None: common}
    assert {row.node for row in actual} == {"mine"}


def test_short_line_dedup_matches_brute_force(spark):
    rng, lines = Random(7), []
    for n_words, n_edits in [(5, 1), (10, 1), (30, 1), (30, 2)] * 15:
        line = make_sentence(rng, n_words)
        lines += [line, replace_random_words(rng, line, n_edits)]
    rng.shuffle(lines)
    texts = {doc_id: "\n".join(lines[doc_id::20]) for doc_id in range(20)}
    expected, n_fuzzy = brute_force_line_dedup(texts, FuzzyLineMatcher())
    assert n_fuzzy > 45
    assert {
        row.doc_id: row.text
        for row in FuzzyLineMatcher()
        .remove(make_corpus(spark, texts.items()))
        .collect()
    } == expected


@pytest.mark.parametrize("min_percent", [60, 80, 95])
def test_single_contiguous_edit_preserves_a_prefix_or_suffix_key(min_percent):
    rng = Random(8)
    for _ in range(1_000):
        words = make_sentence(rng, rng.randint(2, 40)).split()
        pos = rng.randrange(len(words))
        variants = [
            [*words[:pos], *replacement, *words[pos + 1 :]]
            for replacement in ([], ["zz"], ["zz", words[pos]])
        ]
        pairs = [(" ".join(words), " ".join(variant)) for variant in variants]
        text = "".join(rng.choices("abcdé日本語", k=rng.randint(1, 200)))
        max_edits = (100 - min_percent) * len(text) // 100
        start = rng.randint(0, len(text) - max_edits)
        pairs.append(
            (
                text,
                text[:start]
                + "z" * rng.randint(0, max_edits)
                + text[start + max_edits :],
            )
        )
        for pair in pairs:
            first_keys, second_keys = compute_blocking_keys(
                [line.encode() for line in pair], min_percent
            )[:, :-N_BANDS]
            assert set(first_keys) & set(second_keys)


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], []), ([(2, "a\nb\nA"), (1, "c\nB!")], [(2, 1, 1, 1), (2, 2, 2, 0)])],
)
def test_find_maps_each_duplicate_to_its_canonical_line(spark, rows, expected):
    assert (
        sorted(FuzzyLineMatcher().find(make_corpus(spark, rows)).collect()) == expected
    )
