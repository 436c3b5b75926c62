"""Tests for CSV I/O, committed tables and scratch storage."""

from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tabfit.operators.frames import create_small_dataframe
from tabfit.sources import files
from tabfit.sources.committed import CommittedTable, KeyedTable
from tabfit.sources.csv_files import read_claims, write_csv, write_predictions
from tabfit.sources.scratch import (
    checkpointed,
    create_scratch_folder,
    get_scratch_root,
    written,
)
from tabfit.sources.tables import read_table
from tests.support import assert_same_rows, final_plan, read_prediction_file


def test_csv_round_trip_preserves_edge_case_claims(spark, odd_tables, tmp_path):
    claims_df = read_table(spark, odd_tables, "claims_train")
    write_csv(claims_df, str(tmp_path / "claims"))
    assert_same_rows(read_claims(spark, str(tmp_path / "claims")).rows, claims_df)


def test_categorical_columns_stay_strings_with_declared_or_inferred_schema(
    spark, tmp_path
):
    (tmp_path / "claims.csv").write_text("id,cat1,cont1,cont2,loss\n1,007,0.5,n/a,20\n")
    assert read_claims(spark, str(tmp_path)).rows.collect() == [
        (1, "007", 0.5, None, 20.0)
    ]
    inferred_df = read_claims(spark, str(tmp_path), infer_schema=True).rows
    assert [dtype for _, dtype in inferred_df.dtypes] == [
        "int",
        "string",
        "double",
        "string",
        "int",
    ]


def test_lines_with_wrong_field_count_are_returned_as_malformed(spark, tmp_path):
    # Synthetic bad records: a decimal comma and a truncated line.
    (tmp_path / "claims.csv").write_text(
        'id,cat1,cont1,loss\n1,"A,B",n/a,20\n2,A,0,75,2000\n3,A\n'
    )
    valid_df, malformed_df = read_claims(spark, str(tmp_path))
    assert valid_df.collect() == [(1, "A,B", None, 20.0)]
    assert malformed_df.collect() == [("2,A,0,75,2000",), ("3,A",)]


def test_parsed_rows_are_materialized_without_projection(spark, tmp_path, monkeypatch):
    written_dfs = []
    monkeypatch.setattr(
        "tabfit.sources.csv_files.written",
        lambda df: written_dfs.append(df) or written(df),
    )
    # Synthetic bad records: an unparseable number and an extra field after a quoted field.
    (tmp_path / "claims.csv").write_text(
        'id,cat1,loss\n1,A,20\n2,Ä,n/a\n3,"A,""B""",20,\n', encoding="utf-8"
    )
    valid_df, malformed_df = read_claims(spark, str(tmp_path))
    assert valid_df.collect() == [(1, "A", 20.0), (2, "Ä", None)]
    assert malformed_df.collect() == [('3,"A,""B""",20,',)]
    assert ["Project" in final_plan(df) for df in written_dfs] == [False]


def test_read_fails_on_mismatched_headers(spark, tmp_path):
    (tmp_path / "one.csv").write_text("id,cont1,cont2\n1,0.1,0.2\n")
    (tmp_path / "other.csv").write_text("id,cont2,cont1\n2,0.2,0.1\n")
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        read_claims(spark, str(tmp_path))


def test_predictions_are_written_losslessly_to_single_or_multiple_files(
    spark, tmp_path
):
    scored_df = spark.range(0, 40, numPartitions=4).selectExpr(
        "id", "exp(id - 20) / 3 AS prediction"
    )
    for name, single_file, n_files in [("one", True, 1), ("many", False, 4)]:
        assert (
            sorted(
                write_predictions(
                    scored_df, str(tmp_path / name), single_file
                ).collect()
            )
            == scored_df.collect()
        )
        assert len(list((tmp_path / name).glob("*.csv"))) == n_files
    assert write_predictions(scored_df, "").collect() == scored_df.collect()


def test_empty_predictions_write_header_only_file(spark, tmp_path):
    write_predictions(
        spark.range(0).withColumn("prediction", lit(1.0)), str(tmp_path / "out")
    )
    assert read_prediction_file(tmp_path / "out").empty


def test_write_interrupted_before_commit_leaves_table_unchanged(
    spark, tmp_path, monkeypatch
):
    def interrupt_write(*_):
        raise InterruptedError

    table = CommittedTable(spark, str(tmp_path))
    table.append(spark.range(3))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "write_text", interrupt_write)
        table.replace(spark.range(10))
    assert table.read().count() == 3
    table.replace(spark.range(10))
    assert table.read().count() == 10


def test_append_is_idempotent_per_version(spark, tmp_path):
    table = CommittedTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    for version in (0, 0, 1, 0, 1):
        table.append(spark.range(3), version)
    assert table.read().count() == 6


def test_upsert_results_are_unchanged_by_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_parts=3)
    expected = {}
    for value, keys in enumerate(
        [["a", "b", None], ["b", "c"], ["c", None], ["a"], ["d", None]]
    ):
        table.upsert(
            create_small_dataframe(
                spark, [(key, value) for key in keys], "key string, value int"
            )
        )
        expected |= dict.fromkeys(keys, value)
        assert sorted(map(tuple, table.read().collect()), key=str) == sorted(
            expected.items(), key=str
        )
    assert len(table.live_commits()) == 2


def test_aggregated_rows_count_once_across_compactions_and_replayed_versions(
    spark, tmp_path
):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    table = KeyedTable(spark, str(tmp_path), ["id"], sum_by_id, max_parts=2)
    for version in (0, 1, 2, 2, 3, 3, 4):
        table.upsert(spark.range(version + 1).withColumn("n", lit(1)), version)
    assert sorted(table.read().collect()) == [(0, 5), (1, 4), (2, 3), (3, 2), (4, 1)]
    assert table.read_commit(3).count() == 4


def test_small_upserts_keep_part_count_bounded_without_rewriting_bulk_load(
    spark, tmp_path
):
    KeyedTable(spark, str(tmp_path), ["id"]).upsert(
        spark.range(50_000).withColumn("batch", lit(0))
    )
    table = KeyedTable(spark, str(tmp_path), ["id"], max_parts=7)
    [bulk_commit] = table.live_commits()
    for batch in range(1, 41):
        table.upsert(
            create_small_dataframe(spark, [(batch % 10, batch)], "id long, batch int")
        )
        assert len(table.live_commits()) <= 8
        assert (
            len(list(tmp_path.glob("parts/*")))
            == len(list(tmp_path.glob("commits/[0-9]*")))
            <= 16
        )
    assert table.live_commits()[0] == bulk_commit
    assert dict(table.read("id <= 10").collect()) == {
        batch % 10: batch for batch in range(31, 41)
    } | {10: 0}


def test_parts_from_previous_run_are_compacted_but_not_deleted(spark, tmp_path):
    for run in range(2):
        previous_parts = set(tmp_path.glob("parts/*"))
        table = CommittedTable(spark, str(tmp_path), max_parts=1)
        for batch in range(4):
            table.append(create_small_dataframe(spark, [(4 * run + batch,)], "id long"))
    assert previous_parts <= set(tmp_path.glob("parts/*"))
    assert sorted(row.id for row in table.read().collect()) == list(range(8))


def test_scratch_folders_and_checkpoints_use_shared_session_directory(spark):
    root = files.absolute_path(spark, get_scratch_root(spark))
    assert root.startswith(
        files.absolute_path(spark, spark.conf.get("spark.checkpoint.dir", root))
    )
    assert files.absolute_path(spark, create_scratch_folder(spark, "test")).startswith(
        root
    )
    existing_checkpoints = set(Path(root).glob("rdd-*"))
    checkpointed_df = checkpointed(spark.range(5))
    assert set(Path(root).glob("rdd-*")) - existing_checkpoints
    assert checkpointed_df.count() == 5
