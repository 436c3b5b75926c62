"""Integration tests for the built-in jobs and the corpus pipeline on sample data."""

from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256
from pathlib import Path
from random import Random
from zlib import crc32

import duckdb
import pandas as pd
import pyarrow as pa
import pytest

import corpus_pipeline
from tabfit.llm import jobs
from tests.llm import test_near_dedup, test_substring_dedup
from tests.llm.made_up import make_sentence, replace_random_words
from tests.support import assert_same_rows, final_plan, load_rows, sample_data_dir

JOBS = (
    jobs.quality_scores,
    jobs.deduplicated_lines,
    jobs.repeated_passages,
    jobs.near_duplicate_groups,
    jobs.nearest_neighbours,
    jobs.identified_languages,
    jobs.length_bucket_batches,
    jobs.token_round_trip,
    jobs.rule_verdicts,
)


@pytest.fixture(scope="module")
def data_dir():
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="module")
def texts(data_dir):
    return dict(
        sorted((row["doc_id"], row["text"]) for row in load_rows(data_dir, "documents"))
    )


@pytest.fixture(scope="module")
def result_of(spark, data_dir):
    with ThreadPoolExecutor(4) as pool:
        futures = {
            job: pool.submit(lambda job: job(spark, data_dir).toArrow(), job)
            for job in JOBS
        }
    return lambda job: futures[job].result()


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(
            Path(jobs.__file__).with_name(f"{name}.sql").read_text()
        ).to_arrow_table()


def sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(tuple(row.values()) for row in table.to_pylist())


def digest(data: bytes) -> str:
    return sha256(data).hexdigest()


def test_tokens_match_tiktoken_and_batches_cover_all_tokens(
    result_of, texts, tiktoken_ids
):
    encoded = {doc_id: tiktoken_ids(text) for doc_id, text in texts.items()}
    assert sorted_rows(result_of(jobs.token_round_trip)) == [
        (
            doc_id,
            len(ids),
            digest(",".join(map(str, ids)).encode()),
            digest(texts[doc_id].encode()),
        )
        for doc_id, ids in encoded.items()
    ]
    batch_plan = result_of(jobs.length_bucket_batches).to_pandas()
    assert batch_plan.groupby("doc_id").n_tokens.sum().tolist() == list(
        map(len, encoded.values())
    )
    assert batch_plan.n_tokens.sum() > 0.9 * batch_plan.padded_length.sum()


def test_token_round_trip_does_not_chain_python_workers(spark):
    assert (
        final_plan(jobs.token_round_trip(spark, sample_data_dir("sf0.001"))).count(
            "ArrowEvalPython"
        )
        == 1
    )


def test_batched_sequences_match_source_token_slices(result_of, texts, tiktoken_ids):
    sequences = result_of(jobs.length_bucket_batches).to_pylist()
    assert any(row["start"] for row in sequences)
    for row in sequences:
        ids = tiktoken_ids(texts[row["doc_id"]])[
            row["start"] : row["start"] + row["n_tokens"]
        ]
        assert row["ids_sha256"] == digest(",".join(map(str, ids)).encode())


def test_repeated_passages_match_brute_force(result_of, texts):
    byte_lengths = {doc_id: len(text.encode()) for doc_id, text in texts.items()}
    assert sorted_rows(result_of(jobs.repeated_passages)) == [
        (
            doc_id,
            byte_lengths[doc_id],
            byte_lengths[doc_id] - len(remaining),
            len(spans),
            digest(remaining),
        )
        for doc_id, (
            spans,
            remaining,
        ) in test_substring_dedup.brute_force_substring_dedup(texts, 100).items()
    ]


def test_near_duplicate_groups_match_brute_force(result_of, texts):
    assert sorted_rows(
        result_of(jobs.near_duplicate_groups)
    ) == test_near_dedup.brute_force_near_dedup(texts, 3, 85)


def test_line_dedup_removes_duplicates_and_retains_most_distinct_lines(
    result_of, texts
):
    input_lines = {line for text in texts.values() for line in text.split("\n")}
    deduplicated = result_of(jobs.deduplicated_lines)["text"].to_pylist()
    output_lines = [line for text in deduplicated for line in text.split("\n") if line]
    assert set(output_lines) <= input_lines
    assert len(output_lines) == len(set(output_lines)) > 0.95 * len(input_lines)


def test_quality_rules_match_reference_sql_and_labels(result_of, data_dir):
    expected = run_reference_sql("text_measures", data_dir)
    assert_same_rows(
        result_of(jobs.rule_verdicts).select(expected.column_names), expected
    )
    rows = (
        result_of(jobs.rule_verdicts)
        .to_pandas()
        .merge(pd.read_parquet(f"{data_dir}/labels.parquet"))
    )
    assert rows.kept[(rows.quality == 1) & ~rows.base_failed].mean() > 0.98
    assert rows.kept[rows.quality == 0].mean() < 0.1


def test_nearest_neighbours_meet_recall_target(result_of, data_dir):
    expected = run_reference_sql("exact_neighbours", data_dir).to_pandas()
    actual = result_of(jobs.nearest_neighbours).to_pandas()
    matched = expected.merge(actual, on=["query_id", "vec_id"])
    assert len(actual) == len(expected) <= len(matched) / 0.9
    assert matched.score_x.tolist() == pytest.approx(
        matched.score_y.tolist(), abs=1e-14
    )


@pytest.mark.parametrize(
    ("job", "table", "truth", "guess"),
    [
        (jobs.identified_languages, "documents", "lang", "lang_pred"),
        (jobs.quality_scores, "labels", "quality", "predicted"),
    ],
)
def test_held_out_accuracy(result_of, data_dir, texts, job, table, truth, guess):
    rows = result_of(job).to_pandas().sort_values("doc_id")
    assert rows.held_out.tolist() == [
        crc32(str(doc_id).encode()) % 3 == 1 for doc_id in texts
    ]
    assert rows.score.between(0, 1).all()
    held_out = rows[rows.held_out].merge(pd.read_parquet(f"{data_dir}/{table}.parquet"))
    assert (held_out[truth] == held_out[guess]).mean() > 0.97


def write_tables(folder: Path, rows: list[tuple], labels: list[tuple]) -> str:
    docs = pd.DataFrame(rows, columns=["doc_id", "text"]).astype(
        {"doc_id": "Int64", "text": "string"}
    )
    docs.assign(n_chars=docs.text.str.len(), repeats=1, row=2, score=3).to_parquet(
        folder / "documents.parquet"
    )
    pd.DataFrame(labels, columns=["doc_id", "quality"], dtype="Int64").to_parquet(
        folder / "labels.parquet"
    )
    return str(folder)


def test_pipeline_removes_only_low_quality_and_duplicate_content(
    spark, codec, tmp_path
):
    rng = Random(1)
    clean = {
        doc_id: f"{make_sentence(rng, 200)}\n{make_sentence(rng, 30)}"
        for doc_id in range(60)
    } | {3: make_sentence(rng, 700)}
    # Synthetic cases: all-caps spam, an exact duplicate, a duplicate line, a near duplicate,
    # a duplicate passage, and null and empty texts.
    low_quality = {
        doc_id: make_sentence(rng, 200).upper().replace(" ", "!! ")
        for doc_id in range(60, 100)
    }
    unique_line = make_sentence(rng, 200)
    unique_prefix = make_sentence(rng, 200)
    injected = {
        100: clean[1],
        101: f"{unique_line}\n{clean[2].splitlines()[1]}",
        102: replace_random_words(rng, clean[3], 14),
    }
    injected |= {103: f"{unique_prefix}_{clean[4][300:800]}_", 104: None, 105: ""}
    labels = [(doc_id, int(doc_id in clean)) for doc_id in range(100)]
    data_dir = write_tables(
        tmp_path, [*(clean | low_quality | injected).items(), (5, clean[5])], labels
    )

    docs = original = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == original.dtypes
        assert docs.where(
            "n_chars != length(text) OR repeats + row + score != 6"
        ).isEmpty()
        stage(spark, docs, data_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
    sequences = docs.toArrow().sort_by("doc_id")
    decoded = (
        codec.decode(sequences["token_ids"].combine_chunks())
        .cast(pa.string())
        .to_pylist()
    )
    expected = clean | {101: unique_line, 103: f"{unique_prefix}__"}
    assert list(zip(sequences["doc_id"].to_pylist(), decoded, strict=True)) == list(
        expected.items()
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run_pipeline(spark, write_tables(tmp_path, [], [])).collect()
        == []
    )
