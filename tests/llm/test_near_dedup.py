"""Tests for near-duplicate grouping against a brute-force reference, and for the pruning bounds."""

import math
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tabfit.llm.near_dedup import (
    HASHES_PER_BATCH,
    NearDuplicateMatcher,
    JaccardVerifier,
)
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    max_text_by_id,
    make_corpus,
    least_reachable,
    make_sentence,
    replace_random_words,
)


def shingles(text: str | None, width: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_near_dedup(
    texts: dict[int, str | None], width: int, min_percent: int
) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}

    def is_similar(first: set, second: set) -> bool:
        if (
            not 100 * min(len(first), len(second))
            >= min_percent * max(len(first), len(second))
            > 0
        ):
            return False
        n_shared = len(first & second)
        return 100 * n_shared >= min_percent * (len(first) + len(second) - n_shared)

    canonical = least_reachable(
        shingle_sets,
        [
            (a, b)
            for a, b in combinations(shingle_sets, 2)
            if is_similar(shingle_sets[a], shingle_sets[b])
        ],
    )
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            canonical[doc_id],
            doc_id == canonical[doc_id],
        )
        for doc_id in shingle_sets
    ]


def make_signature_batch(
    texts: list[str], matcher: NearDuplicateMatcher
) -> pa.RecordBatch:
    batch = pa.record_batch(
        {"doc_id": range(len(texts)), "text": pa.array(texts, pa.binary())}
    )
    return batch.append_column(
        "signature", next(matcher.sketcher()([batch]))["signature"]
    )


@pytest.mark.parametrize("percent", [50, 80, 85, 100])
def test_false_negative_rate_at_threshold_is_within_miss_probability(percent):
    matcher = NearDuplicateMatcher(min_percent=percent)
    similarity = percent / 100
    n_bands, n_rows = matcher.banding()
    prune_probability = sum(
        math.comb(n, m) * similarity**m * (1 - similarity) ** (n - m)
        for n, min_matches in zip(
            range(HASHES_PER_BATCH, 257, HASHES_PER_BATCH),
            matcher.least_matches(),
            strict=True,
        )
        for m in range(min_matches)
    )
    assert (
        1 - similarity**n_rows
    ) ** n_bands + prune_probability <= matcher.miss_probability


def test_minhash_estimates_jaccard_with_binomial_mean_and_variance():
    rng = Random(1)
    matcher = NearDuplicateMatcher(shingle_words=3)
    z_scores = []
    for _ in range(300):
        texts = [text := make_sentence(rng, 80), replace_random_words(rng, text, 3)]
        first, second = (shingles(text, 3) for text in texts)
        similarity = len(first & second) / len(first | second)
        matches = np.equal(
            *(
                np.frombuffer(signature, "<u2")
                for signature in make_signature_batch(texts, matcher)[
                    "signature"
                ].to_pylist()
            )
        )
        z_scores.append(
            (matches.mean() - similarity)
            / math.sqrt(similarity * (1 - similarity) / 256)
        )
    assert (np.mean(z_scores), np.std(z_scores)) == pytest.approx((0, 1), abs=0.2)


def test_dissimilar_candidates_are_pruned_without_reading_their_texts():
    rng, matcher = Random(2), NearDuplicateMatcher()
    text = make_sentence(rng, 300)
    batch = make_signature_batch(
        [text, replace_random_words(rng, text, 2), replace_random_words(rng, text, 25)],
        matcher,
    )
    verifier = JaccardVerifier(5, 80, (256, 1), matcher.least_matches(), batch)
    assert verifier.screen(0, np.array([1, 2])).tolist() == [1]
    assert not verifier.sets


@pytest.mark.parametrize(("width", "percent", "tile_items"), [(3, 85, 8), (5, 80, 512)])
def test_duplicate_groups_match_brute_force(spark, width, percent, tile_items):
    rng = Random(width)
    common = make_sentence(rng, 120)
    long_text = make_sentence(rng, 30_000)
    words = make_sentence(rng, 99 + width).split()
    chain = [make_sentence(rng, 200)]
    for _ in range(8):
        chain.append(replace_random_words(rng, chain[-1], 3))
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[
            "TWO\tWORDS",
            "É",
            "é",
            long_text,
            replace_random_words(rng, long_text, 50),
            *chain,
            *[common] * 40,
        ],
        *(replace_random_words(rng, common, rng.randint(1, 5)) for _ in range(60)),
        # A 100-shingle text, plus variants exactly at and just below the similarity threshold.
        *(
            " ".join(part)
            for part in (words, words[: percent + width - 1], words[101 - percent :])
        ),
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts, -5), (None, common), (0, texts[5]), (1, None)]
    actual = (
        NearDuplicateMatcher(width, percent, tile_items=tile_items)
        .find(make_corpus(spark, rows, "kept", "node"))
        .collect()
    )
    expected = [
        *brute_force_near_dedup(max_text_by_id(rows), width, percent),
        (None, len(shingles(common, width)), None, True),
    ]
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize(
    "rows", [[], [(1, "same"), (2, None), (None, "same"), (3, "Same")]]
)
def test_drop_preserves_other_columns(spark, rows):
    deduplicated = (
        NearDuplicateMatcher().drop(make_corpus(spark, rows, "kept")).collect()
    )
    assert sorted(map(tuple, deduplicated), key=repr) == [
        (*row, "mine") for row in rows[:3]
    ]


@pytest.mark.parametrize(
    "settings", [{"min_percent": 0}, {"shingle_words": 0}, {"n_hashes": 4}]
)
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        NearDuplicateMatcher(**settings)
