"""Scratch storage for intermediate results in the cluster's shared checkpoint directory."""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from revmatch.session import run_concurrently
from revmatch.sources.files import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[TemporaryFolder]] = ContextVar("made_in_scope")


def create_scratch_folder(
    spark: SparkSession, purpose: str, scoped: bool = True
) -> str:
    """Create a scratch directory accessible to all executors and return its path.

    It is deleted on application exit or, if `scoped`, when the enclosing `scratch_scope` exits.
    """
    folder = TemporaryFolder(spark, _shared_root(spark), f"revmatch-{purpose}")
    if scoped:
        _scoped_folders.get([]).append(folder)
    return str(folder)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories created in a `with` block or decorated function on exit.

    All results must be persisted to a store before the scope exits.
    """
    created_folders: list[TemporaryFolder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def materialize(table: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage as Parquet and read it back.

    Use this when several steps reuse an expensive result. Unlike a cache, the copy survives
    executor loss and gives the query planner accurate size statistics.
    """
    spark = table.sparkSession
    path = create_scratch_folder(spark, "step")
    table.write.mode("append").parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def materialize_all(tables: Sequence[DataFrame]) -> list[DataFrame]:
    """Materialize several DataFrames concurrently."""
    if not tables:
        return []
    return run_concurrently(
        tables[0].sparkSession, [partial(materialize, table) for table in tables]
    )


def _shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return _local_root().name


@cache
def _local_root() -> tempfile.TemporaryDirectory:
    """Return the scratch root for local mode, which is deleted when Python exits."""
    return tempfile.TemporaryDirectory(prefix="revmatch-", ignore_cleanup_errors=True)
