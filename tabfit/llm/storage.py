"""Materialise intermediate tables in the cluster's shared storage, so they survive executor loss.

Leftover intermediate data is costly at corpus scale. Shuffle files are deleted as soon as their
output table is written, and intermediate tables as soon as the operator's result is written.
"""

import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tabfit.sources.files import ManagedPaths
from tabfit.sources.scratch import create_scratch_folder

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_working_folder: ContextVar[str | None] = ContextVar("working_folder", default=None)
_setting_lock = threading.Lock()


def stored(df: DataFrame) -> DataFrame:
    """Materialise the DataFrame as Parquet and read it back, so it is computed only once."""
    spark = df.sparkSession
    path = _new_scratch_path(spark)
    with _enable_shuffle_cleanup(spark):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def materialise_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialise the result of ``compute``, then delete the intermediate tables it wrote."""
    managed_paths = ManagedPaths(spark)
    folder = managed_paths.claim(_new_scratch_path(spark))
    token = _working_folder.set(folder)
    try:
        df = compute()
    finally:
        _working_folder.reset(token)
    result = stored(df)
    managed_paths.remove_if_own(folder)
    return result


def _new_scratch_path(spark: SparkSession) -> str:
    return f"{_working_folder.get() or create_scratch_folder(spark, 'corpus')}/{uuid.uuid4().hex}"


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    # With concurrent threads, only the one that found the setting disabled restores it.
    with _setting_lock:
        was_disabled = spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "false"
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if was_disabled:
            with _setting_lock:
                spark.conf.set(SHUFFLE_CLEANUP_SETTING, "false")
