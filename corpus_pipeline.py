"""Build token batches from raw documents: filter by quality, run three deduplication stages, and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All but the last
return the columns of ``docs``. Documents left blank by a stage are dropped. Edge cases are handled as
described in :mod:`tabfit.llm`; null and blank texts are dropped in the first stage.

    python corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, size, struct

from tabfit.llm import bpe, packing
from tabfit.llm.jobs import fit_quality_model, read_documents
from tabfit.llm.line_dedup import FuzzyLineMatcher
from tabfit.llm.near_dedup import NearDuplicateMatcher
from tabfit.llm.steps import sanitise_text
from tabfit.llm.storage import stored
from tabfit.llm.substring_dedup import remove_repeats
from tabfit.session import build_session
from tabfit.sources.files import require_absent


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a rule ensemble trained on the labels in ``sf_dir``."""
    return docs.filter(
        fit_quality_model(spark, docs, sf_dir).score(sanitise_text()) >= 0.5
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicate lines, keeping the first occurrence in each group."""
    return _apply_cleaned_text(
        FuzzyLineMatcher().remove(_nest_metadata(docs)), col("removed_lines"), docs
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the lowest id per group."""
    return NearDuplicateMatcher(shingle_words=5, min_percent=80).drop(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings of at least 100 bytes, keeping the first occurrence."""
    return _apply_cleaned_text(
        remove_repeats(_nest_metadata(docs), min_bytes=100), col("repeats"), docs
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack documents into one row per sequence, with its ``doc_id``, token ids and batch position."""
    return packing.pack(bpe.encode(docs, bpe.BytePairCodec.from_ranks()))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token batches."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    options = parser.parse_args()
    spark = build_session("corpus pipeline")
    require_absent(spark, options.output)
    run_pipeline(spark, options.tables).write.parquet(options.output)


def _nest_metadata(docs: DataFrame) -> DataFrame:
    """Select the id and text, nesting the other columns in a struct so output columns cannot overwrite them."""
    return docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )


def _apply_cleaned_text(
    cleaned_df: DataFrame, removals: Column, docs: DataFrame
) -> DataFrame:
    """Unnest the rows and update their text and length, dropping any that the removals left blank."""
    row = col("row").withField("text", col("text"))
    result_df = (
        cleaned_df.filter((size(removals) == 0) | col("text").rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )
    return (
        result_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else result_df
    )


if __name__ == "__main__":
    main()
