"""Run independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# A single job leaves the cluster idle between stages; running a few at once improves utilization.
_MAX_CONCURRENT_JOBS = 3


def run_concurrently(spark: SparkSession, task: Callable, arguments: Iterable) -> list:
    """Map ``task`` over the arguments in threads that inherit the job group and scratch scope."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(task), argument
            )
            for argument in arguments
        ]
        return [future.result() for future in futures]
