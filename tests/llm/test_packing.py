"""Tests that bucket boundaries are optimal and each token is assigned to exactly one batch within the token budget."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest

from tabfit.llm.packing import (
    find_optimal_boundaries,
    pack,
    build_padded_batches,
    plan_batches,
)
from tabfit.operators.frames import create_small_dataframe
from tests.support import assert_same_rows


def count_padded_tokens(histogram: dict[int, int], boundaries) -> int:
    return sum(
        n * min(bound for bound in boundaries if bound >= length)
        for length, n in histogram.items()
    )


@pytest.mark.parametrize("seed", range(30))
def test_boundaries_minimise_padding(seed):
    rng = Random(seed)
    histogram = {
        rng.randint(1, 60): rng.choice([1, 2, 50]) for _ in range(rng.randint(1, 11))
    }
    n_buckets = rng.randint(1, 5)
    boundaries = find_optimal_boundaries(histogram, n_buckets)
    candidates = combinations(histogram, min(n_buckets, len(histogram)) - 1)
    assert len(boundaries) <= n_buckets
    assert count_padded_tokens(histogram, boundaries) == min(
        count_padded_tokens(histogram, [*c, max(histogram)]) for c in candidates
    )


def test_tie_break_prefers_smaller_boundary():
    assert find_optimal_boundaries({1: 1, 2: 1, 3: 1}, 2) == [1, 3]


def test_plan_covers_all_tokens_and_fills_batches_regardless_of_partitioning(spark):
    rng = Random(1)
    lengths = {
        doc_id: rng.choice([7, rng.randint(1, 50), rng.randint(1, 150)])
        for doc_id in range(900)
    }
    lengths |= {-1: 10_001, -2: 50}
    edge_cases = [(None, 9), (1_000, 0), (1_001, None), (5, lengths[5]), (6, 0)]
    schema = "doc_id long, n_tokens int, bucket string"
    docs = create_small_dataframe(
        spark, [(*row, "mine") for row in [*lengths.items(), *edge_cases]], schema
    )
    settings = {"max_length": 50, "n_buckets": 4, "token_budget": 200}
    table = plan_batches(docs, **settings).toArrow()
    assert_same_rows(plan_batches(docs.repartition(5), **settings), table)

    rows = table.to_pandas()
    assert sorted(rows[rows.batch_id.isna()].n_tokens) == [0, 0, 9]
    rows = rows.dropna()
    expected = [
        (doc_id, start, min(50, n - start))
        for doc_id, n in lengths.items()
        for start in range(0, n, 50)
    ]
    assert sorted(zip(rows.doc_id, rows.start, rows.n_tokens, strict=True)) == sorted(
        expected
    )
    histogram = Counter(rows.n_tokens)
    assert (rows.n_tokens <= rows.padded_length).all()
    assert rows.padded_length.sum() == count_padded_tokens(
        histogram, find_optimal_boundaries(histogram, 4)
    )
    assert sorted(set(rows.batch_id)) == list(range(rows.batch_id.nunique()))
    assert rows.groupby("batch_id").bucket.nunique().max() == 1
    for length, bucket in rows.groupby("padded_length"):
        positions = zip(
            bucket.batch_id - bucket.batch_id.min(), bucket.slot, strict=True
        )
        assert sorted(positions) == [
            divmod(index, 200 // length) for index in range(len(bucket))
        ]


def test_batches_contain_original_tokens_and_padding(spark):
    rows = [
        (1, [1, 2, 3, 4, 5, 6, 7]),
        (2, [8]),
        (2, [8]),
        (3, None),
        (4, []),
        (None, [9]),
    ]
    docs = create_small_dataframe(spark, rows, "doc_id long, token_ids array<int>")
    packed = pack(docs, max_length=4, n_buckets=2, token_budget=8)
    assert packed.where("batch_id IS NULL").count() == 3
    short_batch, long_batch = sorted(build_padded_batches(packed, pad_id=-1).collect())
    assert (short_batch.doc_ids, short_batch.token_ids) == ([2], [[8]])
    assert sorted(zip(long_batch.token_ids, long_batch.lengths, strict=True)) == [
        ([1, 2, 3, 4], 4),
        ([5, 6, 7, -1], 3),
    ]


def test_handles_empty_input_and_rejects_budget_below_max_length(spark):
    docs = create_small_dataframe(spark, [], "doc_id long, n_tokens int")
    assert plan_batches(docs).collect() == []
    with pytest.raises(ValueError, match="token_budget"):
        plan_batches(docs, max_length=10, token_budget=9)
