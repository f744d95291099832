"""Running independent Spark jobs of one application side by side."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")


def run_together(*steps: Callable[[], T], max_parallel: int = 4) -> list[T]:
    """Run independent steps (each one or more Spark actions) from a thread
    pool and return their results in order. The scheduler interleaves their
    tasks, so a step with few tasks does not leave the cluster idle while
    the next one waits. The first failure is raised after all steps end."""
    if len(steps) <= 1:
        return [step() for step in steps]
    with ThreadPoolExecutor(max_workers=min(max_parallel, len(steps))) as pool:
        futures = [pool.submit(step) for step in steps]
        return [future.result() for future in futures]
