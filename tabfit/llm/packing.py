"""Group sequences of similar length into batches, using bucket boundaries that minimise padding."""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tabfit.llm.steps import deduplicate_by_key
from tabfit.llm.storage import stored

MAX_BUCKETS = 64
# Row numbers are assigned in 2**SHARD_BITS independent shards per bucket, so large buckets are not a bottleneck.
SHARD_BITS = 12


def plan_batches(
    docs: DataFrame,
    max_length: int = 4_096,
    n_buckets: int = 16,
    token_budget: int = 65_536,
    seed: int = 0,
) -> DataFrame:
    """Assign all tokens of documents with ``doc_id`` and ``n_tokens`` to batches, returning one row per sequence.

    Documents are split into sequences of at most ``max_length`` tokens, given by ``start`` and ``n_tokens``.
    Each is padded to ``padded_length``, the upper boundary of its ``bucket``. Within a bucket, sequences are
    shuffled using ``seed`` and assigned consecutive ``slot`` positions in batches of at most
    ``token_budget`` tokens, including padding. Only a bucket's last batch can be partial. ``batch_id`` is
    contiguous from 0, and the result is independent of input partitioning.

    A document with no tokens, a null count or a null id gets one row with nulls in the last four
    columns. Duplicate ids are resolved by keeping the longest document. Other columns are ignored.
    """
    if not (1 <= max_length <= token_budget and 1 <= n_buckets <= MAX_BUCKETS):
        raise ValueError(
            f"max_length must be from 1 to token_budget, and n_buckets from 1 to {MAX_BUCKETS}"
        )
    length = greatest(col("n_tokens").cast("int"), lit(0))
    doc_lengths = deduplicate_by_key(
        stored(docs.select("doc_id", length.alias("n_tokens"))), value="n_tokens"
    )
    is_valid = col("doc_id").isNotNull() & (col("n_tokens") > 0)
    starts = explode(F.sequence(lit(0), col("n_tokens") - 1, lit(max_length)))
    sequences = (
        doc_lengths.filter(is_valid)
        .select("doc_id", starts.alias("start"), "n_tokens")
        .withColumn("n_tokens", least(col("n_tokens") - col("start"), lit(max_length)))
    )
    # Safe to collect: the histogram has at most max_length rows.
    histogram = dict(sequences.groupBy("n_tokens").count().collect())
    boundaries = lit(find_optimal_boundaries(histogram, n_buckets) or [max_length])
    bucket = size(F.filter(boundaries, lambda boundary: boundary < col("n_tokens")))
    bucketed = sequences.withColumn("bucket", bucket).withColumn(
        "padded_length", get(boundaries, "bucket")
    )
    unassigned = doc_lengths.filter(~is_valid).withColumn("start", lit(0))
    return _assign_batches(bucketed, token_budget, seed).unionByName(
        unassigned, allowMissingColumns=True
    )


def pack(docs: DataFrame, **options: int) -> DataFrame:
    """Run :func:`plan_batches` on documents with ``token_ids`` and add each sequence's slice of ``token_ids``.

    The input is computed once. Duplicate ids are resolved by keeping the row with the greatest ``token_ids``.
    """
    encoded = stored(
        docs.select("doc_id", "token_ids", array_size("token_ids").alias("n_tokens"))
    )
    encoded = deduplicate_by_key(encoded, value="token_ids")
    plan = plan_batches(encoded.filter(col("doc_id").isNotNull()), **options)
    assignments = plan.groupBy("doc_id").agg(
        collect_list(struct(*plan.columns[1:])).alias("places")
    )

    def with_token_ids(sequence: Column) -> Column:
        return sequence.withField(
            "token_ids",
            F.slice("token_ids", sequence["start"] + 1, sequence["n_tokens"]),
        )

    packed = encoded.join(assignments, "doc_id").select(
        "doc_id", inline(transform("places", with_token_ids))
    )
    unassigned = encoded.filter(col("doc_id").isNull()).withColumn("start", lit(0))
    return packed.unionByName(unassigned, allowMissingColumns=True)


def build_padded_batches(packed: DataFrame, pad_id: int) -> DataFrame:
    """Aggregate the output of :func:`pack` into one row per batch.

    ``doc_ids``, the unpadded ``lengths`` and the padded ``token_ids`` matrix are ordered by slot.
    """
    padding = array_repeat(lit(pad_id), col("padded_length") - col("n_tokens"))
    sequence = struct(
        "slot", "doc_id", "n_tokens", concat("token_ids", padding).alias("token_ids")
    )
    batches = packed.filter(col("batch_id").isNotNull()).groupBy(
        "batch_id", "bucket", "padded_length"
    )
    return batches.agg(sort_array(collect_list(sequence)).alias("rows")).select(
        "batch_id",
        "bucket",
        "padded_length",
        col("rows.doc_id").alias("doc_ids"),
        col("rows.n_tokens").alias("lengths"),
        "rows.token_ids",
    )


def find_optimal_boundaries(histogram: dict[int, int], n_buckets: int) -> list[int]:
    """Return up to ``n_buckets`` boundaries that minimise padding when each sequence is padded to the next boundary.

    Ties are broken in favour of smaller boundaries.
    """
    lengths = sorted(histogram)
    n_buckets = min(n_buckets, len(lengths))
    cumulative_counts = np.cumsum([0.0, *(histogram[length] for length in lengths)])
    # min_cost[b, i] is the minimum token count, including padding, for the i shortest lengths in b buckets.
    min_cost = np.full((n_buckets + 1, len(lengths) + 1), np.inf)
    min_cost[0, 0] = 0
    backpointers = np.zeros(min_cost.shape, int)
    for end, length in enumerate(lengths, 1):
        costs = min_cost[:-1, :end] + length * (
            cumulative_counts[end] - cumulative_counts[:end]
        )
        backpointers[1:, end] = costs.argmin(axis=1)
        min_cost[1:, end] = costs[np.arange(n_buckets), backpointers[1:, end]]
    boundaries, end = [], len(lengths)
    for bucket in range(n_buckets, 0, -1):
        boundaries.append(lengths[end - 1])
        end = backpointers[bucket, end]
    return boundaries[::-1]


def _assign_batches(sequences: DataFrame, token_budget: int, seed: int) -> DataFrame:
    """Number each bucket's sequences in hash order, shard by shard, and derive batch ids and slots from the numbers."""
    hashed = sequences.withColumn("draw", xxhash64("doc_id", "start", lit(seed)))
    hashed = hashed.withColumn("shard", shiftright("draw", 64 - SHARD_BITS))
    batch_size = f"({token_budget} DIV padded_length)"

    # At most MAX_BUCKETS * 2**SHARD_BITS rows, regardless of corpus size.
    shards = hashed.groupBy("bucket", "padded_length", "shard").count()
    running_count = F.sum("count").over(Window.partitionBy("bucket").orderBy("shard"))
    shards = shards.withColumn("before", running_count - col("count"))
    n_new_batches = expr(
        f"(before + count + {batch_size} - 1) DIV {batch_size} - (before + {batch_size} - 1) DIV {batch_size}"
    )
    preceding_buckets = Window.orderBy("bucket").rangeBetween(
        Window.unboundedPreceding, -1
    )
    first_batch = coalesce(F.sum(n_new_batches).over(preceding_buckets), lit(0))
    shards = shards.select(
        "bucket", "shard", "before", first_batch.alias("first_batch")
    )

    row_number = F.row_number().over(
        Window.partitionBy("bucket", "shard").orderBy("draw", "doc_id", "start")
    )
    numbered = hashed.join(broadcast(shards), ["bucket", "shard"]).withColumn(
        "number", col("before") + row_number - 1
    )
    return numbered.select(
        *sequences.columns,
        expr(f"first_batch + number DIV {batch_size}").alias("batch_id"),
        expr(f"number % {batch_size}").cast("int").alias("slot"),
    )
