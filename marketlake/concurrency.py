"""Helpers for submitting independent Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8


def run_each(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `job` on all items concurrently, so small tables can use cores a large one leaves idle.

    Results are returned in the order of `items`. Exceptions propagate after all jobs finish.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]


def once(job: Callable[[], Result]) -> Callable[[], Result]:
    """Memoize `job` across threads: the first caller runs it while others wait for the result."""
    lock, cached_job = Lock(), cache(job)

    def get_result() -> Result:
        with lock:
            return cached_job()

    return get_result
