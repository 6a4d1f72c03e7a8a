"""File system utilities for I/O outside Spark's readers and writers.

The driver uses the Hadoop FileSystem API, so it can access any path that Spark can. Tasks have no
JVM handle and use Arrow's file systems, which support local, HDFS, S3, GCS and Azure paths.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class Folder:
    """A folder on any file system that the Spark session can write to."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._new_path(str(path))
        self._fs = hadoop_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self._location = self._fs.makeQualified(hadoop_path)
        self.uri: str = self._location.toString()

    def names(self) -> list[str]:
        """Return the names of the folder's entries, or an empty list if it does not exist."""
        entries = (
            self._fs.listStatus(self._location)
            if self._fs.exists(self._location)
            else ()
        )
        return [status.getPath().getName() for status in entries]

    def matching(self, child: str, pattern: str) -> list[str]:
        """Return the names in a subfolder that match a glob pattern, filtering in the JVM."""
        entries = self._fs.globStatus(
            self._new_path(f"{escape_glob(self.uri)}/{child}/{pattern}")
        )
        return [status.getPath().getName() for status in entries or ()]

    def has(self, child: str) -> bool:
        """Return whether the given file or subfolder exists."""
        return self._fs.exists(self._new_path(self._location, child))

    def touch(self, child: str) -> None:
        """Create an empty file, failing if it already exists."""
        self._fs.create(self._new_path(self._location, child), False).close()

    def create(self) -> "Folder":
        """Create the folder if it does not exist."""
        self._fs.mkdirs(self._location)
        return self


class TemporaryFolder(Folder):
    """A new, uniquely named folder that is deleted on application exit unless removed earlier.

    This is the only kind of folder that the library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/sheetfold-{uuid.uuid4().hex}")
        self.create()
        self._fs.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._fs.delete(self._location, True)
        self._fs.cancelDeleteOnExit(self._location)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def get_arrow_file_system(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Return the Arrow file system and path for a ``Folder.uri``."""
    scheme, location = uri.split(":", 1)
    scheme = _ARROW_SCHEMES.get(scheme, scheme)
    return arrow_fs.FileSystem.from_uri(f"{scheme}:{quote(location, safe='/:@')}")


@contextmanager
def whole_file(system: arrow_fs.FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically via a temporary file, so that a failed task is safe to retry."""
    folder = path.rpartition("/")[0]
    temp_path = f"{folder}/.{uuid.uuid4().hex}.partial"
    system.create_dir(folder)
    stream = system.open_output_stream(temp_path, compression=None)
    try:
        with stream:
            yield stream
    except BaseException:
        system.delete_file(temp_path)
        raise
    system.move(temp_path, path)
