"""Store intermediate results in the cluster's shared checkpoint directory so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tickloom.sources import files
from tickloom.sources.tables import write_parquet

_scoped_tables: ContextVar[list[str] | None] = ContextVar(
    "tables_written_in_scope", default=None
)


@cache
def _get_local_root() -> tempfile.TemporaryDirectory:
    """Return the fallback scratch directory for local mode. It is deleted when the process exits."""
    return tempfile.TemporaryDirectory(prefix="tickloom-", ignore_cleanup_errors=True)


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return f"file://{_get_local_root().name}"


def new_scratch_path(spark: SparkSession) -> str:
    """A new, unused path under ``spark.checkpoint.dir``."""
    return f"{_get_shared_root(spark)}/tickloom-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, **layout: object) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads from it.

    Unlike caching, this truncates the lineage and holds no memory. Later reads benefit from column pruning, and the
    planner uses the table's actual size to choose a join strategy. ``layout`` is passed to ``write_parquet``.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    if (scratch_paths := _scoped_tables.get()) is not None:
        scratch_paths.append(path)
    write_parquet(rows, path, **layout)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within the context, e.g. for an iterative fit. Lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that ``materialize`` created in this scope, invalidating DataFrames built on them."""
    scratch_paths: list[str] = []
    token = _scoped_tables.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_tables.reset(token)
        for path in scratch_paths:
            file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
            file_system.delete(hadoop_path, True)
