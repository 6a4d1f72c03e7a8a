"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from sheetfold.storage.files import TemporaryFolder, escape_glob

_SCOPE: ContextVar[list[TemporaryFolder]] = ContextVar("scratch_scope")


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="sheetfold-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path, deleted when the enclosing ``scratch_scope`` or application exits."""
    folder = TemporaryFolder(spark, _get_shared_root(spark))
    _SCOPE.get([]).append(folder)
    return f"{folder.uri}/{label}"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit, so long-running applications do not leak them."""
    temp_folders: list[TemporaryFolder] = []
    token = _SCOPE.set(temp_folders)
    try:
        yield
    finally:
        _SCOPE.reset(token)
        for folder in temp_folders:
            folder.remove()


def stage(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame as a temporary Parquet table and read it back.

    Unlike cached blocks, the table survives executor loss. It also allows column pruning in
    downstream steps and gives the optimizer accurate size statistics.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(escape_glob(path))
