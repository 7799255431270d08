"""Materialize intermediate results to the cluster's shared storage so that they survive executor loss."""

import atexit
import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from newssift.sources.paths import SharedPath

_SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this process's workspace, which is deleted when the process exits."""
    return (
        f"{_get_workspace_dir(_get_shared_dir(spark))}/{label}-{uuid.uuid4().hex[:12]}"
    )


def materialize(
    rows: DataFrame, label: str = "rows", compression: str | None = None
) -> DataFrame:
    """Compute the rows once, write them to the workspace and read them back.

    Unlike caching, this never recomputes model outputs, truncates the lineage, and gives the optimizer the actual size.
    ``compression`` overrides the session's Parquet codec.
    """
    return _write_and_read_back(
        rows, scratch_path(rows.sparkSession, label), compression
    )


@contextmanager
def steps(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a ``materialize`` function for iterative algorithms, and delete its files when the block exits."""
    steps_dir = SharedPath.of(
        spark, _get_workspace_dir(_get_shared_dir(spark))
    ).new_folder("steps")
    try:
        yield lambda rows: _write_and_read_back(rows, str(steps_dir.new_folder("step")))
    finally:
        steps_dir.remove()


@contextmanager
def saved_for_retry(
    rows: DataFrame, folder: str, label: str
) -> Iterator[tuple[DataFrame, bool]]:
    """Materialize rows for a block that may fail and be retried, possibly by another process.

    Yields ``(df, is_new)``. If an earlier attempt left complete output with this label in ``folder``, that output is
    reused and ``rows`` is not computed. Output written by this call is deleted once the block succeeds.
    """
    reader = rows.sparkSession.read.schema(rows.schema)
    parent_dir = SharedPath.of(rows.sparkSession, folder)
    if success_markers := parent_dir.glob(f"{label}-*/_SUCCESS"):
        yield reader.parquet(str(success_markers[0].parent)), False
        return
    staging_dir = parent_dir.new_folder(label)
    rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
        str(staging_dir)
    )
    yield reader.parquet(str(staging_dir)), True
    staging_dir.remove()


def _write_and_read_back(
    rows: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_shared_dir(spark: SparkSession) -> str:
    shared_dir = (
        spark.conf.get(_SHARED_DIR_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir
    if spark.sparkContext.master.split("[")[0] != "local":
        raise ValueError(
            f"set {_SHARED_DIR_CONFIG_KEY} to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


@functools.cache
def _get_workspace_dir(shared_folder: str) -> str:
    workspace_dir = SharedPath.of(SparkSession.active(), shared_folder).new_folder(
        "newssift"
    )
    atexit.register(workspace_dir.remove)
    return str(workspace_dir)
