"""Submit independent Spark actions concurrently, so the cluster is not idle while one is planned or committed.

A DataFrame shared by concurrent actions must not use ``regexp_replace`` or a map constructor with only literal inputs.
These expressions hold a mutable buffer, so constant folding the same one in two threads at once corrupts the result.
"""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 8


@contextmanager
def action_pool(
    spark: SparkSession, size: int = MAX_CONCURRENT_ACTIONS
) -> Iterator[Callable[[Callable], Future]]:
    """Yield a function that submits actions in FIFO order, inheriting the caller's job group and scheduler pool.

    On exit, cancel pending actions and wait for running ones to finish.
    """
    thread_pool = ThreadPoolExecutor(size)
    try:
        yield lambda action: thread_pool.submit(
            inheritable_thread_target(spark)(action)
        )
    finally:
        thread_pool.shutdown(cancel_futures=True)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run the actions concurrently and return their results in input order, or raise the first error in that order."""
    with action_pool(spark) as submit:
        return [future.result() for future in list(map(submit, actions))]
