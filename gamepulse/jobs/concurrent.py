"""Run independent Spark actions side by side.

Jobs submitted from several driver threads share the cluster's executors, so
small independent writes overlap instead of leaving cores idle in turn.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")


def run_all(*actions: Callable[[], T], max_workers: int = 4) -> list[T]:
    """Call each action in its own driver thread; results in the given order.

    The first failure is raised after every action has finished.
    """
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = [pool.submit(action) for action in actions]
        return [f.result() for f in futures]
