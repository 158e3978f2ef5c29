"""Helpers for submitting independent Spark jobs concurrently."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

PARALLELISM = 8


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    parallelism: int = PARALLELISM,
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool and return the results in input order.

    An iterative fit leaves the cluster idle between its short jobs; running several at once improves
    utilization. The threads inherit the caller's job group, so cancelling it cancels all their jobs.
    """
    pool = ThreadPoolExecutor(parallelism)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def max_concurrent_jobs(
    spark: SparkSession,
    n_partitions: int,
    limit: int = PARALLELISM,
    tasks_per_core: int = 2,
) -> int:
    """Return how many jobs of ``n_partitions`` tasks to run concurrently.

    Two tasks per core saturate the cluster; additional jobs would only increase memory and disk usage.
    With one task per core, no job has to wait for another.
    """
    return max(
        min(
            tasks_per_core * spark.sparkContext.defaultParallelism // n_partitions,
            limit,
        ),
        1,
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently and return their results in input order."""
    return map_concurrently(spark, operator.call, steps)
