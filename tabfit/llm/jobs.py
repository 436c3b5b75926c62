"""Predefined jobs that each apply one operator to a full table in a data directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality),
``embeddings`` (vec_id, embedding) and ``conversations`` (conv_id, turn, role, text). Where an operator
returns full texts, its job reports their SHA-256 digests, which are small enough to store and compare.
"""

import hashlib
from collections.abc import Iterable
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
    unhex,
    when,
)

from tabfit.llm import bpe, chat_trees, packing, substring_dedup
from tabfit.llm.language_id import LanguageModel
from tabfit.llm.line_dedup import FuzzyLineMatcher
from tabfit.llm.near_dedup import NearDuplicateMatcher
from tabfit.llm.neighbours import NeighbourSearch
from tabfit.llm.quality_classifier import RuleEnsemble
from tabfit.llm.quality_rules import QualityRules
from tabfit.llm.steps import Batches, map_batches
from tabfit.llm.storage import stored
from tabfit.sources.tables import read_table

# Every vector whose id is a multiple of this is a query.
QUERY_STRIDE = 50


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning a single-file table so that it does not run as a single task."""
    docs = read_table(spark, data_dir, "documents")
    return (
        docs.repartition(spark.sparkContext.defaultParallelism)
        if len(docs.inputFiles()) == 1
        else docs
    )


def held_out() -> Column:
    """Flag the holdout set, the third of the documents excluded from training. Rows with a null id are held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(True)).alias(
        "held_out"
    )


def fit_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> RuleEnsemble:
    """Fit a rule ensemble on the ``labels`` table, excluding the holdout set."""
    return RuleEnsemble.fit(
        docs, read_table(spark, data_dir, "labels").filter(~held_out())
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded bytes."""
    codec = bpe.BytePairCodec.from_ranks()
    # Materialise the token ids so that no task runs two Python workers that block on each other.
    encoded = stored(
        bpe.encode(read_documents(spark, data_dir), codec).select("doc_id", "token_ids")
    )
    return bpe.decode(encoded, codec).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for removing every 100-byte substring that has occurred before."""
    n_removed = aggregate(
        "repeats",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return substring_dedup.find_repeats(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("repeats").cast("long").alias("n_spans"),
        sha2(
            substring_dedup.remove_byte_ranges(col("text"), col("repeats")), 256
        ).alias("kept_sha256"),
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, the lines removed by each rule, and whether it is kept."""
    results = QualityRules().apply(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return results.withColumn("clean_sha256", sha2("clean_text", 256)).drop(
        "text", "clean_text"
    )


def length_bucket_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split documents into sequences of up to 4,096 tokens and return their bucket, batch, slot and token id digest."""
    packed = packing.pack(
        bpe.encode(read_documents(spark, data_dir), bpe.BytePairCodec.from_ranks())
    )
    digest = sha2(concat_ws(",", col("token_ids").cast("array<string>")), 256)
    return packed.withColumn("ids_sha256", digest).drop("token_ids")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every fiftieth vector among all vectors, by cosine similarity."""
    vectors = read_table(spark, data_dir, "embeddings")
    return NeighbourSearch(k=5).find(
        vectors, vectors.filter(col("vec_id") % QUERY_STRIDE == 0)
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, returning each document's text and the number of lines removed."""
    deduplicated = FuzzyLineMatcher().remove(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id", "text", size("removed_lines").cast("long").alias("n_removed_lines")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, linking those that share 85% of their three-word shingles."""
    return NearDuplicateMatcher(shingle_words=3, min_percent=85).find(
        read_documents(spark, data_dir)
    )


def identified_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using models trained on all documents outside the holdout set."""
    docs = read_documents(spark, data_dir)
    model = LanguageModel.fit(docs.filter(~held_out()))
    return model.predict(docs).select(
        "doc_id", held_out(), "lang_pred", "score", "bits_per_byte"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality, using rules trained on labels outside the holdout set."""
    docs = read_documents(spark, data_dir)
    return (
        fit_quality_model(spark, docs, data_dir)
        .predict(docs)
        .select("doc_id", held_out(), "score", "predicted")
    )


def compute_conversation_digests(
    turns: DataFrame, turns_per_part: int = chat_trees.TURNS_PER_PART
) -> DataFrame:
    """Round-trip the turns through prefix trees, then hash each conversation's turns and loss text.

    Single-part conversations are hashed in the task that decodes them. Only the texts of longer ones are
    shuffled again.
    """
    codec = bpe.BytePairCodec.from_ranks()
    parts = chat_trees.decode_conversations(
        chat_trees.build_trees(turns, codec, turns_per_part=turns_per_part), codec
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    texts = array(concat_ws("", lines), "loss_text").cast("array<binary>")
    is_single_part = (col("part") == 0) & (size("turns") < turns_per_part)
    part_summaries = parts.select(
        "conv_id",
        "part",
        array(size("turns"), length("loss_text"), length("formatted")).alias("counts"),
        when(
            is_single_part, transform(texts, lambda text: unhex(sha2(text, 256)))
        ).alias("digests"),
        when(~is_single_part, texts).alias("texts"),
    )
    sorted_parts = part_summaries.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    schema = """
        conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long
    """
    return map_batches(sorted_parts, _digest_conversations, schema)


def _digest_conversations(batches: Batches) -> Batches:
    rows = (row for batch in batches for row in batch.to_pylist())
    digests = (
        _digest_parts(conv_id, parts)
        for conv_id, parts in groupby(rows, lambda row: row["conv_id"])
    )
    while chunk := list(islice(digests, 4_096)):
        yield pa.RecordBatch.from_pylist(chunk)


def _digest_parts(conv_id: int | None, parts: Iterable[dict]) -> dict:
    """Hash a conversation one part at a time, so that it is never fully loaded into memory."""
    turns_hasher = hashlib.sha256()
    loss_hasher = hashlib.sha256()
    totals = (0, 0, 0)
    precomputed = None
    for part in parts:
        totals = tuple(map(sum, zip(totals, part["counts"], strict=True)))
        if not (precomputed := part["digests"]):
            turns_hasher.update(part["texts"][0])
            loss_hasher.update(part["texts"][1])
    n_turns, loss_chars, formatted_chars = totals
    turns_digest, loss_digest = precomputed or (
        turns_hasher.digest(),
        loss_hasher.digest(),
    )
    return {
        "conv_id": pa.scalar(conv_id, pa.int64()),
        "n_turns": n_turns,
        "turns_sha256": turns_digest.hex(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_digest.hex(),
        "formatted_chars": formatted_chars,
    }
