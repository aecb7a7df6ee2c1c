"""Submit independent Spark jobs concurrently, so straggler tasks do not leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_concurrent_actions: ContextVar[int] = ContextVar("side_by_side", default=1)


def get_concurrent_action_count() -> int:
    """Return the number of `run_concurrently` actions in the current batch, including the caller.

    Batch sizes are multiplied across nested calls.
    """
    return _concurrent_actions.get()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]], max_workers: int = 8
) -> list[Any]:
    """Run `actions` on up to `max_workers` threads and return their results in input order.

    The threads inherit the caller's context, job group and scheduler pool. On failure,
    pending actions are cancelled and the exception is re-raised.
    """
    make_inheritable = inheritable_thread_target(spark)
    actions = list(actions)

    def run_action(index: int) -> Any:
        batch_size = min(max_workers, len(actions) - index // max_workers * max_workers)
        _concurrent_actions.set(get_concurrent_action_count() * batch_size)
        return actions[index]()

    pool = ThreadPoolExecutor(max_workers)
    try:
        indices = range(len(actions))
        futures = [
            pool.submit(copy_context().run, make_inheritable(run_action), index)
            for index in indices
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
