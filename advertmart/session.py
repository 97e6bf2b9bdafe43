"""Spark session configuration and helpers for running actions concurrently."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession

SETTINGS = {
    "spark.app.name": "advertmart",
    # Joins on company, title or URL rely on adaptive execution to split skewed keys.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A low open cost packs many small landing files into a task. It is also the minimum split
    # size, and pages compress so well that even a small split justifies a task.
    "spark.sql.files.openCostInBytes": "64k",
    # One load generates several hundred classes; keep them compiled for the next.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The settings affect only performance, never results."""
    builder = SparkSession.builder.config(map={**SETTINGS, **(settings or {})})
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def pack_small_files(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily pack small files into tasks by size instead of the default 32 per task."""
    key = "spark.sql.files.openCostInBytes"
    return default_settings(spark, {key: SETTINGS[key]})


def limit_listing_tasks(spark: SparkSession) -> None:
    """Limit file listing to one task per core instead of one per file, unless already configured.

    The setting is not reverted, because a file stream reads it from this session every micro-batch.
    """
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, spark.sparkContext.defaultParallelism)


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows, raising ``ValueError`` rather than truncating if they exceed ``limit``."""
    limited_df = df.limit(limit + 1)
    # Without this Spark would try one task, then four, and so on, each time in a separate job.
    with default_settings(
        df.sparkSession, {"spark.sql.limit.initialNumPartitions": "1000"}
    ):
        rows = limited_df.collect()
    if len(rows) > limit:
        raise ValueError(f"There are more than {limit:,} {description}")
    return rows


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that small ones do not leave the cluster idle.

    Returns their results in order. A failure is raised only after all actions have finished.
    """
    inherit_job_settings = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_job_settings(a)) for a in actions
        ]
    return [future.result() for future in futures]
