"""Tests for suffix sorting and substring deduplication against brute-force references."""

from itertools import groupby
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from tabfit.llm.substring_dedup import find_repeats, remove_byte_ranges, remove_repeats
from tabfit.llm.suffix_array import DIFFERENCE_COVER, PERIOD, iter_sorted_suffixes
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    max_text_by_id,
    make_corpus,
    make_sentence,
    replace_random_words,
)


def brute_force_substring_dedup(
    texts: dict[int, str | None], size: int
) -> dict[int, tuple[list[tuple[int, int]], bytes]]:
    """Return the removed byte ranges and the remaining bytes for each text."""
    seen, results = set(), {}
    for doc_id, text in texts.items():
        data = (text or "").encode()
        removed = np.zeros(len(data), bool)
        for start in range(len(data) - size + 1):
            if data[start : start + size] in seen:
                removed[start : start + size] = True
            seen.add(data[start : start + size])
        runs = [
            list(run)
            for is_removed, run in groupby(
                range(len(data)), removed.tolist().__getitem__
            )
            if is_removed
        ]
        results[doc_id] = [(run[0], run[-1] + 1) for run in runs], np.frombuffer(
            data, np.uint8
        )[~removed].tobytes()
    return results


def test_difference_cover_generates_every_residue():
    assert set(
        np.subtract.outer(DIFFERENCE_COVER, DIFFERENCE_COVER).ravel() % PERIOD
    ) == set(range(PERIOD))


@pytest.mark.parametrize("seed", range(40))
def test_suffix_buckets_are_in_lexicographic_order(seed):
    rng = Random(seed)
    chunks = [
        bytes(rng.choices(b"\x00a\xff", k=rng.choice([1, 3, 70, 300])))
        for _ in range(rng.randint(1, 3))
    ]
    data = b"".join(rng.choices(chunks, k=rng.randint(1, 12))) + bytes(
        rng.choice([0, 200])
    )
    starts = np.array(rng.sample(range(len(data)), rng.randint(1, len(data))))
    buckets = list(
        iter_sorted_suffixes(np.frombuffer(data, np.uint8), starts, bucket_size=50)
    )
    assert np.concatenate(buckets).tolist() == sorted(
        starts.tolist(), key=lambda start: data[start:]
    )


def test_suffix_sort_respects_bucket_size():
    data = np.random.default_rng(1).integers(256, size=5_000, dtype=np.uint8)
    assert (
        max(map(len, iter_sorted_suffixes(data, np.arange(5_000), bucket_size=100)))
        == 100
    )


@pytest.mark.parametrize(("size", "crowd"), [(100, 2), (9, 1_000)])
def test_removed_byte_ranges_match_brute_force(spark, size, crowd):
    rng = Random(size)
    passage = make_sentence(rng, 60)
    long_text = make_sentence(rng, 20_000)
    split_window = make_sentence(rng, 40)[:size]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{make_sentence(rng, rng.randrange(30))} {passage} {make_sentence(rng, rng.randrange(30))}"
            for _ in range(40)
        ),
        *(replace_random_words(rng, passage, 2) for _ in range(10)),
        *[
            long_text,
            long_text[70_000:70_400],
            "z" * 40_000,
            "né " * 300,
            passage,
            passage,
        ],
        # Boundary cases: one byte below the window size, exactly the window size, and a window split across two texts.
        *[
            long_text[500 : 499 + size],
            long_text[900 : 900 + size],
            split_window[:5],
            split_window[5:],
            split_window,
        ],
    ]
    rows = [
        *enumerate(texts, -3),
        (2**62, passage),
        (None, passage),
        (20, texts[23]),
        (21, ""),
    ]
    rng.shuffle(rows)
    actual = find_repeats(
        make_corpus(spark, rows, "repeats", "spans", "bytes", "start"), size, crowd
    )
    actual = actual.withColumn(
        "left", remove_byte_ranges(col("text"), col("repeats"))
    ).collect()
    expected = brute_force_substring_dedup(max_text_by_id(rows), size) | {
        None: ([], passage.encode())
    }
    assert len(actual) == len(expected)
    assert {
        row.doc_id: (list(map(tuple, row.repeats)), row.left) for row in actual
    } == expected
    assert {(row.spans, row.bytes, row.start) for row in actual} == {("mine",) * 3}


def test_removal_respects_utf8_boundaries_and_preserves_null_texts(spark):
    passage = make_sentence(Random(3), 30)
    rows = [
        (1, f"é{passage}\U0001f697"),
        (2, f"x©{passage}\U0001f698y"),
        (3, None),
        (4, passage),
    ]
    assert dict(
        remove_repeats(make_corpus(spark, rows)).drop("repeats").collect()
    ) == dict(rows) | {2: "xy", 4: ""}


def test_handles_empty_input_and_rejects_window_below_minimum(spark):
    assert find_repeats(make_corpus(spark, [])).collect() == []
    with pytest.raises(ValueError, match="at least 8"):
        find_repeats(make_corpus(spark, []), 7)
