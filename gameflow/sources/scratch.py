"""Intermediate tables staged in the cluster's shared storage, where they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from gameflow.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_staged_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def new_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder that is deleted when the enclosing ``scope`` or application exits."""
    parent = _scope.get()
    folder = f"{parent or _shared_folder(spark)}/gameflow-{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    if parent is None:
        fs.deleteOnExit(hadoop_path)
    return folder


def stage(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Materialize ``df`` to Parquet and read it back with ``spark``, or its own session by default.

    This truncates the lineage, lets several plans share one computation, and gives the optimizer
    accurate size statistics for choosing broadcast joins.
    """
    spark = spark or df.sparkSession
    return _materialize(df, spark, new_folder(spark, "stage"))


def stage_result(spark: SparkSession, compute: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of ``compute`` and delete any intermediate tables that it staged."""
    folder = new_folder(spark, "stage")
    with scope(spark):
        return _materialize(compute(), spark, folder)


def restage(
    staged_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Stage ``transform(staged_df)`` and release the input, so a loop retains only one table."""
    next_df = stage(transform(staged_df))
    release(staged_df)
    return next_df


def release(*staged_dfs: DataFrame) -> None:
    """Delete tables returned by ``stage``. They must not be read afterwards."""
    for df in staged_dfs:
        _remove(df.sparkSession, _staged_folders.pop(df))


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """Delete everything staged in the block on exit, so streams do not leak temporary files."""
    folder = new_folder(spark, "scope")
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        _remove(spark, folder)


def _materialize(df: DataFrame, spark: SparkSession, folder: str) -> DataFrame:
    df.write.mode("append").parquet(folder)
    staged_df = spark.read.schema(df.schema).parquet(folder)
    _staged_folders[staged_df] = folder
    return staged_df


def _remove(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
    fs.delete(hadoop_path, True)
    fs.cancelDeleteOnExit(hadoop_path)


def _shared_folder(spark: SparkSession) -> str:
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise ValueError(
        f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
    )
