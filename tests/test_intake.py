"""Tests for the output of the claims validation and training table merge jobs."""

import pandas as pd
import pytest

from tabfit import claims
from tabfit.operators.frames import union_all
from tabfit.plans.intake.jobs import claims_validation, training_table_merge
from tabfit.sources.committed import KeyedTable
from tabfit.sources.tables import read_table
from tests.support import (
    FEATURES,
    assert_same_rows,
    load_complete_claims,
    is_finite,
    load_rows,
)


def test_validation_reports_invalid_columns_and_preserves_all_rows(
    spark, odd_tables, tmp_path
):
    actual = claims_validation(spark, odd_tables, str(tmp_path)).collect()
    expected = {}
    for origin in ("train", "test"):
        for row in load_rows(odd_tables, f"claims_{origin}"):
            values = {
                column: row[column] for column in (*FEATURES, "loss") if column in row
            }
            bad_columns = [
                column
                for column, value in values.items()
                if not (isinstance(value, str) or is_finite(value))
            ]
            if bad_columns:
                expected.setdefault(
                    (origin, row["id"]), [0, len(bad_columns), bad_columns]
                )[0] += 1

        valid_df, quarantine_df = (
            spark.read.parquet(str(tmp_path / subdir / origin))
            for subdir in ("usable", "quarantine")
        )
        assert valid_df.count() == len(
            load_complete_claims(odd_tables, f"claims_{origin}")
        )
        stored_df = union_all([valid_df, quarantine_df.drop("bad_columns")])
        assert_same_rows(stored_df, read_table(spark, odd_tables, f"claims_{origin}"))
    assert sorted(map(list, actual)) == sorted(
        [*claim_key, *details] for claim_key, details in expected.items()
    )


@pytest.mark.parametrize(
    ("spoil", "complaint"),
    [
        (
            lambda pdf: pdf.drop(columns="cat110"),
            "claims_test lacks the columns cat110",
        ),
        (lambda pdf: pdf.assign(cont3="n/a"), "cont3 of claims_test must hold numbers"),
    ],
)
def test_validation_rejects_invalid_schema(
    spark, odd_tables, tmp_path, spoil, complaint
):
    pd.read_parquet(f"{odd_tables}/claims_train.parquet").to_parquet(
        tmp_path / "claims_train.parquet"
    )
    spoil(pd.read_parquet(f"{odd_tables}/claims_test.parquet")).to_parquet(
        tmp_path / "claims_test.parquet"
    )
    with pytest.raises(ValueError, match=complaint):
        claims_validation(spark, str(tmp_path))


def test_training_table_merge_is_idempotent(spark, odd_tables, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    training_table_merge(spark, odd_tables, str(tmp_path))
    first_snapshot = table.read().toArrow()
    rerun_df = training_table_merge(spark, odd_tables, str(tmp_path))
    assert first_snapshot.column_names == claims.LABELLED_SCHEMA.names
    assert_same_rows(table.read(), first_snapshot)
    assert {row.outcome for row in rerun_df.select("outcome").collect()} == {
        "kept",
        "updated",
    }
