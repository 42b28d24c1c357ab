"""Run independent Spark jobs concurrently, so that straggler tasks do not idle the cluster."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

_MAX_CONCURRENT_JOBS = 4


def run_together(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run ``jobs`` concurrently and return their results in input order.

    All jobs finish before this returns or raises. Each inherits the caller's job group and scratch
    scope.
    """
    # Wrap each job separately: a wrapper holds one copy of Spark's mutable thread-local properties.
    wrapped_jobs = [inheritable_thread_target(spark)(job) for job in jobs]
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(copy_context().run, job) for job in wrapped_jobs]
    return [future.result() for future in futures]
