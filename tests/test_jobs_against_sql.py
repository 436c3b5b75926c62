"""Tests that every job with a reference SQL statement matches DuckDB's result for that statement."""

import pytest

from tabfit.operators.lookup import BROADCAST_BYTES_SETTING
from tabfit.operators.running import WINDOW_ROWS_SETTING
from tests.support import (
    SQL_STATEMENTS,
    assert_same_rows,
    run_jobs,
    run_sql,
    sample_data_dir,
)

# These settings force the jobs onto the code paths intended for billions of rows.
LARGE_SCALE_SETTINGS = {
    WINDOW_ROWS_SETTING: 30,
    BROADCAST_BYTES_SETTING: 400,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@pytest.fixture(scope="module", params=["odd", "sample"])
def data_dir(request, odd_tables):
    return odd_tables if request.param == "odd" else sample_data_dir("sf0.001")


@pytest.fixture(scope="module")
def runs(spark, data_dir):
    return run_jobs(spark, dict.fromkeys(SQL_STATEMENTS, [data_dir]))


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_job_matches_reference_sql(runs, data_dir, name):
    expected = run_sql(SQL_STATEMENTS[name], data_dir)
    assert len(expected)
    assert_same_rows(runs[name].result(), expected)
