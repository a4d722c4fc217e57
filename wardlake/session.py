"""Recommended Spark session settings and concurrent execution of independent Spark jobs."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

# These only affect performance: results are the same on any session, in any time zone.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Avoids a sort when writing a table as two partitions, such as loaded and rejected rows.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Building the ICU case tables stalls every new executor for seconds on its first lower().
    "spark.sql.icu.caseMappings.enabled": "false",
    # Recording Python call sites costs several JVM round trips for every Column operation.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs over all fourteen tables generate more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. ``master`` defaults to the spark-submit value."""
    builder = SparkSession.builder.appName("wardlake").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    dependencies: Mapping[Item, Iterable[Item]] | None = None,
) -> dict[Item, Result]:
    """Call ``func`` on each item concurrently, so that small tables do not leave the cluster idle.

    ``dependencies`` maps an item to the items that must finish first. These must precede it in ``items``.
    """
    futures: dict[Item, Future[Result]] = {}

    def run_after_dependencies(item: Item) -> Result:
        for dependency in (dependencies or {}).get(item, ()):
            futures[dependency].result()
        return func(item)

    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        for item in items:
            futures[item] = pool.submit(
                inheritable_thread_target(spark)(run_after_dependencies), item
            )
        return {item: future.result() for item, future in futures.items()}
