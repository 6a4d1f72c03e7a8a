"""Versioned outputs with atomic commits.

Every write goes to a new ``version=N`` folder and is visible only once its commit marker exists.
An interrupted job therefore leaves the previous state intact and is safe to rerun. Nothing is
renamed, which suits object stores, and nothing is deleted. Each output allows one writer at a time.
"""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sheetfold.storage.files import Folder, escape_glob

SNAPSHOT = "snapshot"
_COMMIT_MARKER = "_COMMITTED_"


class Version(NamedTuple):
    """The path of a committed version and a label identifying the type of write.

    A snapshot supersedes all earlier versions; a label ending in ``-from-N``, those from N onward.
    """

    path: str
    label: str

    @property
    def first(self) -> int:
        """The earliest version number that this version covers."""
        if self.label == SNAPSHOT:
            return 0
        return int(self.label.partition("-from-")[2] or self.path.rpartition("=")[2])


class VersionStore:
    """Manages the version folders of a single output."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)
        self._span: list[int] = []

    def _listed(self) -> list[int]:
        matches = (
            re.fullmatch(r"version=(\d+)", name) for name in self._folder.names()
        )
        return sorted(int(match[1]) for match in matches if match)

    def _bounds(self) -> tuple[int, int]:
        """Return the min and max version numbers, listing once and then probing for newer ones."""
        if not self._span or not self._folder.has(f"version={self._span[-1]}"):
            numbers = self._listed()
            self._span = numbers[:1] + numbers[-1:] or [1, 0]
        while self._folder.has(f"version={self._span[-1] + 1}"):
            self._span[-1] += 1
        return self._span[0], self._span[-1]

    def newest_first(self) -> Iterator[Version]:
        """Yield the active versions, newest first, skipping uncommitted folders."""
        min_number, number = self._bounds()
        while number >= min_number:
            child = f"version={number}"
            for marker in self._folder.matching(child, f"{_COMMIT_MARKER}*"):
                version = Version(
                    f"{self._folder.uri}/{child}", marker.removeprefix(_COMMIT_MARKER)
                )
                yield version
                number = version.first
            number -= 1

    def in_force(self) -> list[Version]:
        """Return the active (committed and not superseded) versions, newest first."""
        return list(self.newest_first())

    def obsolete(self) -> list[str]:
        """Return the folders that will never be read again, which a retention job may delete."""
        paths = [
            f"{self._folder.uri}/version={number}"
            for number in reversed(self._listed())
        ]
        active_paths = [version.path for version in self.newest_first()]
        candidate_paths = paths[paths.index(active_paths[0]) :] if active_paths else []
        return [path for path in candidate_paths if path not in active_paths]

    def current(self) -> str:
        """Return the path of the latest committed version."""
        latest = next(self.newest_first(), None)
        if latest is None:
            raise FileNotFoundError(f"nothing has been published at {self._folder.uri}")
        return latest.path

    @contextmanager
    def writing(self, label: str = SNAPSHOT) -> Iterator[str]:
        """Yield a new version path to write to, and commit it if the block succeeds."""
        child = f"version={self._bounds()[1] + 1}"
        yield f"{self._folder.uri}/{child}"
        self._folder.touch(f"{child}/{_COMMIT_MARKER}{label}")

    def read(self, versions: Sequence[Version], schema: str) -> DataFrame:
        """Read the given versions in a single scan, including the ``version`` partition column."""
        reader = self.spark.read.schema(f"{schema}, version bigint")
        if not versions:
            return reader.parquet().limit(0)
        paths = [escape_glob(version.path) for version in versions]
        return reader.option("basePath", self._folder.uri).parquet(*paths)


def publish(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Commit a DataFrame as a new version of the Parquet table at ``path`` and read it back."""
    spark = df.sparkSession
    with VersionStore(spark, path).writing() as folder:
        df.write.partitionBy(*partition_by).parquet(folder)
    return read_published(spark, path, df.schema)


def read_published(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read the current version of a table written by ``publish``."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(escape_glob(VersionStore(spark, path).current()))
