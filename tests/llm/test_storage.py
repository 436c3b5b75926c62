"""Tests that intermediate tables are deleted once the result is materialised."""

from pathlib import Path
from urllib.parse import urlparse

from tabfit.llm.storage import SHUFFLE_CLEANUP_SETTING, stored, materialise_with_cleanup
from tabfit.sources.scratch import get_scratch_root


def input_file_paths(df) -> list[Path]:
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_cleanup_deletes_intermediate_tables_and_keeps_input_and_result_in_scratch_root(
    spark,
):
    source = stored(spark.range(10))
    intermediate_paths = []

    def compute():
        intermediate = stored(source.selectExpr("id DIV 2 AS half").distinct())
        intermediate_paths.extend(input_file_paths(intermediate))
        return intermediate.filter("half > 0")

    result = materialise_with_cleanup(spark, compute)
    assert intermediate_paths and not any(path.exists() for path in intermediate_paths)
    assert (source.count(), result.count()) == (10, 4)
    assert all(
        path.is_relative_to(urlparse(get_scratch_root(spark)).path)
        for path in input_file_paths(result)
    )
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "false"
