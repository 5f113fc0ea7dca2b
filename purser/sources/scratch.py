"""Scratch storage in the cluster's shared checkpoint directory."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from purser.sources.files import TemporaryFolder
from purser.sources.tables import write_parquet_table

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


@cache
def _get_local_scratch_dir() -> tempfile.TemporaryDirectory:
    """Return the local-mode scratch directory, readable only by this user and deleted on exit."""
    return tempfile.TemporaryDirectory(prefix="purser-", ignore_cleanup_errors=True)


def _get_shared_scratch_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"file:{_get_local_scratch_dir().name}"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories created in the block when it exits.

    Works as a context manager or decorator. The wrapped code must not return a DataFrame that
    reads from those directories.
    """
    with ExitStack() as cleanup:
        cleanup.callback(_scope.reset, _scope.set(cleanup))
        yield


@contextmanager
def outside_scopes() -> Iterator[None]:
    """Keep the scratch directories created in the block until the application exits."""
    token = _scope.set(None)
    try:
        yield
    finally:
        _scope.reset(token)


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return an unused path that all executors can access.

    It is deleted when the enclosing ``scratch_scope`` exits, or on application exit if unscoped.
    """
    temp_dir = TemporaryFolder(spark, _get_shared_scratch_dir(spark))
    if cleanup := _scope.get():
        cleanup.callback(temp_dir.remove)
    return f"{temp_dir.path}/{name}"


def application_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a ``scratch_path`` that is kept until the application exits, regardless of scope."""
    with outside_scopes():
        return scratch_path(spark, name)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Materialise the DataFrame as a scratch Parquet table and read it back.

    Unlike a cache, the table survives executor loss, has no lineage to recompute and supports
    column pruning.
    """
    return write_parquet_table(df, scratch_path(df.sparkSession, name))
