"""Intermediate tables in the cluster's shared folder, ``spark.checkpoint.dir``.

A written table survives the loss of any executor, cuts the lineage of a loop, and gives the
optimizer a measured size in place of an estimate.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from gradatlas.runtime.files import resolve_hadoop_path
from gradatlas.runtime.sizing import is_broadcastable

_current_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="gradatlas-")
    sc.setCheckpointDir(temp_dir)
    _remove_on_exit(spark, temp_dir)
    return sc.getCheckpointDir()


def make_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path. Data written there lasts as long as the scratch directory."""
    return f"{get_scratch_dir(spark)}/gradatlas/{label}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[str]:
    """Yield a directory for the tables materialized inside the block, and delete it on exit."""
    folder = make_scratch_path(spark, "scratch")
    token = _current_scope.set(folder)
    try:
        yield folder
    finally:
        _current_scope.reset(token)
        _remove(spark, folder)


def materialize(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame until its scope exits or, if unscoped, until the application ends."""
    return _write(frame, _current_scope.get())


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate tables."""
    outer_scope = _current_scope.get()
    with scratch_scope(spark):
        return _write(compute(), outer_scope)


def materialize_if_large(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame for reuse if it is too large to broadcast; otherwise recompute it."""
    return frame if is_broadcastable(frame) else materialize(frame)


def release(*tables: DataFrame) -> None:
    """Delete tables returned by ``materialize``. Call only once they are no longer read."""
    for table in tables:
        _remove(table.sparkSession, _materialized_paths.pop(table))


def _write(frame: DataFrame, scope: str | None) -> DataFrame:
    spark = frame.sparkSession
    folder = f"{scope}/{uuid4().hex}" if scope else make_scratch_path(spark, "scratch")
    frame.write.parquet(folder)
    if not scope:
        _remove_on_exit(spark, folder)
    table = spark.read.schema(frame.schema).parquet(folder)
    _materialized_paths[table] = folder
    return table


def _remove(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    fs.cancelDeleteOnExit(hadoop_path)
    fs.delete(hadoop_path, True)


def _remove_on_exit(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    fs.deleteOnExit(hadoop_path)
