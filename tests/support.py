"""Shared test helpers: DuckDB and pure Python reference implementations, data loaders and row assertions."""

import math
import os
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tabfit import claims, plans
from tabfit.plans.catalog import ready_made_jobs

TABLES = (
    "claims_train",
    "claims_test",
    "claim_csv_lines",
    "claim_feed",
    "claim_settlements",
    "loss_estimates",
    "tree_nodes",
)
FEATURES = claims.features(claims.LABELLED_SCHEMA.names)
SQL_STATEMENTS = {
    path.stem: path.read_text("utf-8")
    for path in sorted(Path(plans.__file__).parent.glob("*/*.sql"))
}


def sample_data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_jobs(
    spark: SparkSession, job_args: Mapping[str, Sequence[str]]
) -> dict[str, Future[pa.Table]]:
    """Run built-in jobs concurrently with the given arguments, since they are mostly idle on small tables."""
    jobs = ready_made_jobs()
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(
                lambda name: jobs[name](spark, *job_args[name]).toArrow(), name
            )
            for name in job_args
        }


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(data_dir) / f"{table}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
        return connection.sql(statement).to_arrow_table()


def load_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def is_finite(value: float | None) -> bool:
    return value is not None and math.isfinite(value)


def make_reference_tree_scorer(
    nodes: list[dict], model_name: str
) -> Callable[[dict], float]:
    """Return a function that scores one claim by traversing the named model's trees in a node table."""
    nodes_by_key = {
        (node["tree_no"], node["node_no"]): node
        for node in nodes
        if node["model_name"] == model_name
    }

    def find_leaf(node: dict, claim: dict) -> dict:
        while node["kind"] != "leaf":
            value = claim[node["feature"]]
            if node["kind"] == "cat":
                go_left = value in node["left_codes"]
            else:
                go_left = value is not None and value <= node["threshold"]
            node = nodes_by_key[node["tree_no"], 2 * node["node_no"] + (not go_left)]
        return node

    roots = [node for node in nodes_by_key.values() if node["node_no"] == 1]
    return lambda claim: sum(
        root["tree_weight"] * find_leaf(root, claim)["node_value"] for root in roots
    )


def read_prediction_file(output_dir: Path | str) -> pd.DataFrame:
    """Read the directory's only CSV file, which must have the header ``id,loss``."""
    [path] = Path(output_dir).glob("*.csv")
    assert path.read_text().startswith("id,loss\n")
    return pd.read_csv(path, float_precision="round_trip")


def load_complete_claims(data_dir: str, table: str) -> pd.DataFrame:
    """Load the rows whose categorical features are all non-null and whose numeric values are all finite."""
    pdf = pd.read_parquet(f"{data_dir}/{table}.parquet")
    numeric_pdf = pdf[
        [column for column in (*claims.NUMERIC_COLUMNS, "loss") if column in pdf]
    ]
    return pdf[
        pdf[claims.get_categorical_columns(FEATURES)].notna().all(axis=1)
        & np.isfinite(numeric_pdf).all(axis=1)
    ]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats to about eight digits."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    assert len(actual) == len(expected), (len(actual), len(expected))
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"


def _sorted_rows(table: pa.Table) -> list[list]:
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    rows = [
        list(row)
        for row in zip(*(column.to_pylist() for column in columns), strict=True)
    ]
    return sorted(
        rows,
        key=lambda row: (
            [_format_value(v) for v in row if not isinstance(v, float)],
            _format_value(row),
        ),
    )


def _format_value(value) -> str:
    if isinstance(value, list):
        return " ".join(map(_format_value, value))
    return f"{value + 0.0:.6g}" if isinstance(value, float) else repr(value)


def _values_match(got, wanted) -> bool:
    if isinstance(got, list) and isinstance(wanted, list):
        return got == wanted or (
            len(got) == len(wanted) and all(map(_values_match, got, wanted))
        )
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-8, abs_tol=1e-7) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def rows_scanned(df: DataFrame) -> int:
    """Execute the DataFrame and count the rows output by its scans. Adaptive query execution must be disabled."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )
