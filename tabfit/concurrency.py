"""Submit independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], Result]],
    max_workers: int | None = None,
) -> list[Result]:
    """Run the actions in a thread pool and return their results in input order.

    The threads inherit the caller's job group and scheduler pool. The first exception is re-raised,
    and any actions still pending at that point are cancelled.
    """
    targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max(1, max_workers or len(targets))) as pool:
        return list(pool.map(lambda target: target(), targets))
