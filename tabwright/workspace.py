"""Shared storage for intermediate results that must survive executor failure."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

from tabwright.filesystem import resolve_hadoop_path, make_directory

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# A row group is the smallest unit a task can read, so small ones help balance downstream stages.
_ROW_GROUP_BYTES = 16 * 2**20

_setup_lock = threading.Lock()
_scoped_paths: ContextVar[list | None] = ContextVar("made_in_scope", default=None)


def get_shared_root(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``.

    Only a single-machine session may do without the setting. It gets a temporary folder, which
    is removed when Python exits.
    """
    sc = spark.sparkContext
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(
                spark.conf.get(_CHECKPOINT_DIR_KEY, None) or _get_local_root(sc.master)
            )
        return sc.getCheckpointDir()


def _get_local_root(master: str) -> str:
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="tabwright-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_folder_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique directory path in the shared workspace."""
    return f"{get_shared_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a directory in the shared workspace with the same lifetime as a materialized table."""
    path = new_folder_path(spark, purpose)
    make_directory(spark, path)
    _register_cleanup(spark, path)
    return path


def _register_cleanup(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    cleanup_paths = _scoped_paths.get()
    if cleanup_paths is None:
        fs.deleteOnExit(hadoop_path)
    else:
        cleanup_paths.append((fs, hadoop_path))


def materialize(
    df: DataFrame, purpose: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``df`` to a Parquet table in the shared workspace and read it back.

    Like a checkpoint, this truncates the lineage. It also allows column pruning downstream and
    gives the optimizer the table's actual size. The table is deleted when the enclosing
    :func:`scratch_scope` exits or, outside a scope, when the application ends.
    """
    spark = df.sparkSession
    path = new_folder_path(spark, purpose)
    df.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
        path, partitionBy=partition_by
    )
    _register_cleanup(spark, path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """On exit, delete the tables that :func:`materialize` created inside the block.

    Use it around work whose results are persisted elsewhere, such as a micro-batch. It yields
    a variant of :func:`materialize` for results that must outlive the block.
    """
    materialize_in_outer_scope = partial(copy_context().run, materialize)
    cleanup_paths = []
    token = _scoped_paths.set(cleanup_paths)
    try:
        yield materialize_in_outer_scope
    finally:
        _scoped_paths.reset(token)
        for fs, hadoop_path in cleanup_paths:
            fs.delete(hadoop_path, True)


def discard_checkpoint(spark: SparkSession, rdd: RDD) -> None:
    """Delete the files written by ``rdd.checkpoint()``. Call only once nothing depends on them."""
    fs, hadoop_path = resolve_hadoop_path(spark, rdd.getCheckpointFile())
    fs.delete(hadoop_path, True)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of the block; lost partitions are recomputed.

    Spark does not rebalance the last stage of a cached plan, so prefer :func:`materialize` for
    the result of a join whose key may be skewed.
    """
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
