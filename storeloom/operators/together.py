"""Running independent Spark jobs at the same time."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_together(steps: Sequence[Callable[[], Result]]) -> list[Result]:
    """Call functions that each start Spark jobs at once, so that short jobs share the cluster.

    Returns their results in order; the first error is raised once all have ended.
    """
    in_session = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(max(1, len(steps))) as pool:
        return [f.result() for f in [pool.submit(in_session(step)) for step in steps]]
