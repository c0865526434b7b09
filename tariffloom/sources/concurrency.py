"""Helpers for running independent Spark actions concurrently."""

import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from threading import Thread
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

_CANCEL_INTERVAL_SECONDS = 0.2
_GRACE_SECONDS = 2


def run_concurrently(
    spark: SparkSession,
    actions: Sequence[Callable[[], Result]],
    max_workers: int | None = None,
) -> list[Result]:
    """Run up to ``max_workers`` actions at a time and return their results in order.

    One action's tasks keep the cluster busy while another plans or commits. The threads inherit the
    caller's job group and tags, so cancelling the caller cancels them too.
    """
    if len(actions) == 1:
        return [actions[0]()]
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def run_in_pool(
    spark: SparkSession,
    action: Callable[[], Result],
    pool: str,
    timeout: float | None = None,
) -> Result:
    """Run an action in a scheduler pool, raising ``TimeoutError`` after ``timeout`` seconds.

    When ``spark.scheduler.mode`` is FAIR, pools share cores equally, so an action with many tasks
    cannot starve the others. On timeout, the action's jobs are cancelled by tag, including any it
    submits later. If the action hangs outside Spark, its daemon thread is left running.
    """
    sc = spark.sparkContext
    job_tag = f"tariffloom-{uuid.uuid4().hex}"
    future: Future[Result] = Future()

    def run_action() -> None:
        sc.setLocalProperty("spark.scheduler.pool", pool)
        sc.setInterruptOnCancel(True)
        sc.addJobTag(job_tag)
        try:
            future.set_result(action())
        except BaseException as error:
            future.set_exception(error)

    def cancel_jobs_until_stopped() -> None:
        while worker.is_alive() and sc._jsc:
            sc.cancelJobsWithTag(job_tag)
            worker.join(_CANCEL_INTERVAL_SECONDS)

    worker = Thread(target=inheritable_thread_target(spark)(run_action), daemon=True)
    worker.start()
    worker.join(timeout)
    if future.done():
        return future.result()
    Thread(target=cancel_jobs_until_stopped, daemon=True).start()
    worker.join(_GRACE_SECONDS)
    raise TimeoutError(f"Cancelled after {timeout} seconds.")
