"""Submit independent Spark jobs concurrently so that small jobs do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Mapping
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from graphlib import TopologicalSorter
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 8


def run_jobs(
    spark: SparkSession,
    jobs: Mapping[Hashable, Callable[[], Any]],
    dependencies: Mapping[Hashable, Iterable[Hashable]] | None = None,
) -> dict[Hashable, Any]:
    """Run each job once its ``dependencies`` have succeeded, and return the results by job key.

    A failure blocks only downstream jobs, and is raised after all other jobs have finished.
    """
    sorter = TopologicalSorter({key: (dependencies or {}).get(key, ()) for key in jobs})
    sorter.prepare()
    results, failures, running = {}, [], {}
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        while True:
            for key in sorter.get_ready():
                running[pool.submit(inheritable_thread_target(spark)(jobs[key]))] = key
            if not running:
                break
            for future in wait(running, return_when=FIRST_COMPLETED).done:
                key = running.pop(future)
                if future.exception():
                    failures.append(future.exception())
                else:
                    results[key] = future.result()
                    sorter.done(key)
    if failures:
        raise (
            failures[0]
            if len(failures) == 1
            else BaseExceptionGroup("several jobs failed", failures)
        )
    return results
