"""Run independent Spark actions concurrently so that small writes don't leave the cluster idle."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import cache
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run actions in a thread pool and return their results in order. Errors are raised only after all finish."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def run_once(action: Callable[[], Result]) -> Callable[[], Result]:
    """Memoize an action shared between threads. The first caller runs it and the others block until it finishes."""
    lock, cached_action = Lock(), cache(action)

    def get_result() -> Result:
        with lock:
            return cached_action()

    return get_result
