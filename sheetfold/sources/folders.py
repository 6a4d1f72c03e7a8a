"""Read and write folder trees as DataFrames of files.

Spark's built-in file sources skip names that start with '_' or '.', which would silently drop a
folder such as ``_old``. The tree is therefore listed and read with PyArrow in regular Spark tasks.
"""

from collections import deque
from collections.abc import Iterable, Iterator
from contextlib import suppress
from functools import partial
from itertools import batched

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import from_arrow_schema

from sheetfold.storage.files import Folder, get_arrow_file_system, whole_file
from sheetfold.storage.scratch import stage

ENTRIES_PER_TASK = 20_000
BYTES_PER_TASK = 16 << 20

# Listing starts in a single task. After this many entries, pending subfolders are redistributed.
_INITIAL_ENTRY_BUDGET = 100
_ENTRIES_PER_BATCH = 10_000
_ENTRY_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "received_at": pa.timestamp("us", "UTC"),
        "size_bytes": pa.int64(),
        "is_folder": pa.bool_(),
    }
)


def _entries(uri: str, start_paths: Iterable[str], budget: int) -> Iterator[tuple]:
    """Yield files breadth-first until ``budget`` entries are exceeded, then unvisited folders."""
    fs, root = get_arrow_file_system(uri)
    prefix = root.rstrip("/") + "/"
    queue, entry_count = deque(start_paths), 0
    while queue and entry_count <= budget:
        for entry in fs.get_file_info(arrow_fs.FileSelector(prefix + queue.popleft())):
            entry_count += 1
            path = entry.path.removeprefix(prefix)
            if entry.is_file:
                yield path, entry.mtime, entry.size, False
            elif entry.type == arrow_fs.FileType.Directory:
                queue.append(path)
    yield from ((path, None, None, True) for path in queue)


def _walk(
    uri: str, budget: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        entries = _entries(uri, batch["file_path"].to_pylist(), budget)
        for chunk in batched(entries, _ENTRIES_PER_BATCH):
            yield pa.record_batch(list(zip(*chunk)), schema=_ENTRY_SCHEMA)


def list_files(
    spark: SparkSession, root: str, budget: int = ENTRIES_PER_TASK
) -> DataFrame:
    """List files recursively with their relative ``file_path``, ``received_at`` and ``size_bytes``.

    ``received_at`` is the modification time. A task stops opening folders once it has listed more
    than ``budget`` entries, and the remaining folders are redistributed across tasks.
    """
    uri = Folder(spark, root).uri
    folders = spark.range(1, numPartitions=1).select(lit("").alias("file_path"))
    files = None
    walk = partial(_walk, uri, min(budget, _INITIAL_ENTRY_BUDGET))
    while True:
        entries = stage(
            folders.mapInArrow(walk, from_arrow_schema(_ENTRY_SCHEMA)), "listing"
        )
        new_files = entries.where("NOT is_folder").drop("is_folder")
        files = new_files if files is None else files.union(new_files)
        folders = entries.where("is_folder").select("file_path")
        if folders.isEmpty():
            return files
        folders = folders.repartition(
            spark.sparkContext.defaultParallelism, "file_path"
        )
        walk = partial(_walk, uri, budget)


def repartition_by_size(listing: DataFrame) -> DataFrame:
    """Repartition a file listing based on its total ``size_bytes``, and drop that column."""
    total_bytes = listing.agg(F.sum("size_bytes")).first()[0] or 0
    num_partitions = max(
        listing.sparkSession.sparkContext.defaultParallelism,
        total_bytes // BYTES_PER_TASK,
    )
    return listing.drop("size_bytes").repartition(num_partitions)


def read_files(listing: DataFrame, root: str, missing_ok: bool = False) -> DataFrame:
    """Read the listed files, replacing ``size_bytes`` with ``file_bytes``.

    File contents are never shuffled. With ``missing_ok``, a file deleted after it was listed is
    read as empty.
    """
    spark = listing.sparkSession
    uri = Folder(spark, root).uri
    ignored_errors = FileNotFoundError if missing_ok else ()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, folder = get_arrow_file_system(uri)
        for batch in batches:
            for i, path in enumerate(batch["file_path"].to_pylist()):
                content = b""
                with suppress(ignored_errors), fs.open_input_file(
                    f"{folder}/{path}"
                ) as stream:
                    content = stream.read()
                yield batch.slice(i, 1).append_column("file_bytes", pa.array([content]))

    paths = repartition_by_size(listing)
    return paths.mapInArrow(
        read_partition, f"{paths.schema.toDDL()}, file_bytes binary"
    )


def repartition_if_small(files: DataFrame) -> DataFrame:
    """Repartition files across all cores if there are fewer than two partitions per core."""
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    is_small = files.rdd.getNumPartitions() < 2 * parallelism
    return files.repartition(parallelism, "file_path") if is_small else files


def write_files(files: DataFrame, root: str) -> None:
    """Write a DataFrame of ``file_path`` and ``file_bytes`` as a folder tree under ``root``."""
    uri = Folder(files.sparkSession, root).create().uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, folder = get_arrow_file_system(uri)
        for batch in batches:
            for path, content in zip(
                batch["file_path"].to_pylist(), batch["file_bytes"]
            ):
                if {"", ".", ".."}.intersection(path.split("/")):
                    raise ValueError(f"{path!r} is not a plain relative path")
                with whole_file(fs, f"{folder}/{path}") as stream:
                    stream.write(content.as_py())
        return iter(())

    contents = repartition_if_small(files.select("file_path", "file_bytes"))
    contents.mapInArrow(write_partition, "done boolean").write.format("noop").mode(
        "append"
    ).save()
