"""Spark session helpers tuned for these jobs. Results do not depend on the tuning."""

import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split join partitions skewed by a hot ticker, even if this adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Window functions and neural networks are compute-heavy, so even small shuffle partitions justify a task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "512k",
    # The default INT96 encoding has no statistics, which prevents row group skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every expression makes wide projections several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The feature plan alone generates more classes than the default limit of 100, and every micro-batch reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``settings`` override the defaults; omit ``master`` to let spark-submit set it."""
    builder = SparkSession.builder.appName("tickloom").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession) -> SparkSession:
    """Return a session with the same SparkContext and settings but isolated session state."""
    return SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())


def with_settings(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Bind ``df`` to a cloned session so that ``settings`` apply only to queries derived from the result.

    ``df`` must not itself be cached: it is transferred through a global temp view, and dropping the view uncaches it.
    """
    cloned_session = clone_session(df.sparkSession)
    view_name = f"tickloom_{uuid.uuid4().hex}"
    for key, value in settings.items():
        cloned_session.conf.set(key, value)
    df.createGlobalTempView(view_name)
    try:
        return cloned_session.table(
            f"{cloned_session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        cloned_session.catalog.dropGlobalTempView(view_name)


def fit_in_parallel(
    spark: SparkSession, fit_fns: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Fit models concurrently in the caller's job group, using the idle time between each fit's short Spark jobs."""
    with ThreadPoolExecutor(len(fit_fns)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(fit_fn))
            for fit_fn in fit_fns
        ]
        return [future.result() for future in futures]
