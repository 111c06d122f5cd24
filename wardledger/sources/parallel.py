"""Run independent Spark writes side by side, and count rows while writing them.

Writing several tables or report sections is a set of independent jobs.
Submitting them from a few driver threads lets the scheduler fill idle task
slots of one job with tasks of another instead of running them one after the
other; any failure is raised once all submitted jobs have finished.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

T = TypeVar("T")

DEFAULT_PARALLEL_JOBS = 4


def run_all(tasks: Sequence[Callable[[], T]], max_parallel: int = DEFAULT_PARALLEL_JOBS) -> list[T]:
    """Run every task, at most ``max_parallel`` at a time, and return results in task order."""
    if max_parallel <= 1 or len(tasks) <= 1:
        return [task() for task in tasks]
    with ThreadPoolExecutor(max_workers=max_parallel) as pool:
        futures = [pool.submit(task) for task in tasks]
        return [f.result() for f in futures]


def counted_write(df: DataFrame, write: Callable[[DataFrame], None]) -> int:
    """Run ``write`` on ``df`` and return the number of rows it wrote.

    The count is an observed metric of the write job itself, so no second job
    reads the output back; metrics of failed or retried task attempts are not
    counted.
    """
    observation = Observation()
    write(df.observe(observation, F.count(F.lit(1)).alias("rows")))
    return int(observation.get["rows"])
