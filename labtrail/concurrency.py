"""Submit independent Spark jobs concurrently so straggler tasks don't leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(
    spark: SparkSession, tasks: Iterable[Callable], max_workers: int = 8
) -> list:
    """Run `tasks` on up to `max_workers` threads and return their results in order.

    The threads inherit the caller's job group, scheduler pool and scratch directory. On failure,
    pending tasks are cancelled and the exception is raised once the running tasks finish.
    """
    pool = ThreadPoolExecutor(max_workers)
    try:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(task))
            for task in tasks
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
