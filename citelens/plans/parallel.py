"""Submit independent Spark actions together."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

MAX_CONCURRENT_JOBS = 8


def run_concurrently(tasks: dict[str, Callable[[], object]],
                     max_workers: int = MAX_CONCURRENT_JOBS) -> dict[str, object]:
    """Run independent actions (writes of different outputs) from a small pool of driver
    threads, so the scheduler can interleave their stages; small jobs alone cannot fill a
    cluster.  Results come back by name; the first failure is raised."""
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: f.result() for name, f in futures.items()}
