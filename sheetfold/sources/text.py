"""Read and write UTF-8 text files as DataFrames of numbered lines.

A large file may be split into part files named ``<name>.from-<n>.txt``, where n is the part's
first line number. Tasks can then write the parts in parallel, and they read back as one file.
"""

import codecs
from collections.abc import Iterator
from itertools import chain, count, groupby
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    ltrim,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    row_number,
    substring_index,
    translate,
    url_decode,
    when,
)

from sheetfold.functions.text import null_if_empty
from sheetfold.storage.files import (
    Folder,
    get_arrow_file_system,
    escape_glob,
    whole_file,
)

_PART_NAME_PATTERN = r"\A(.*)\.from-(-?[0-9]+)\.txt\z"
_EMPTY_NAME = "="


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or a folder of files as ``text_name``, ``line_no`` and ``line_text``.

    Spark splits a large file into blocks. Lines are numbered within each block and offset by the
    line counts of the preceding blocks, so no task needs to process a whole file.
    """
    block_keys = ["file_path", "file_block_start"]
    lines = spark.read.text(escape_glob(str(path))).select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("read_order"),
        col("value").alias("line_text"),
    )
    if not lines.inputFiles() and Folder(spark, path).names():
        raise ValueError(
            f"no text at {path}: Spark passes over names that start with '_' or '.'"
        )

    # Spark returns the path as a URI. Escape plus signs so they are not decoded as spaces.
    escaped = replace(substring_index("file_path", "/", -1), lit("+"), lit("%2B"))
    file_name = url_decode(escaped)
    first_line_no = null_if_empty(
        regexp_extract(file_name, _PART_NAME_PATTERN, 2)
    ).cast("long")
    base_name = ltrim(
        regexp_extract(file_name, _PART_NAME_PATTERN, 1), lit(_EMPTY_NAME)
    )
    text_name = when(first_line_no.isNull(), file_name).otherwise(url_decode(base_name))

    running_total = F.sum("count").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    )
    line_offset = running_total - col("count") + coalesce(first_line_no - 1, lit(0))
    counts = lines.groupBy(*block_keys).count()
    blocks = counts.select(
        *block_keys, text_name.alias("text_name"), line_offset.alias("skipped")
    )

    block_line_no = row_number().over(
        Window.partitionBy(*block_keys).orderBy("read_order")
    )
    numbered_lines = lines.withColumn("place", block_line_no).join(blocks, block_keys)
    return numbered_lines.selectExpr(
        "text_name", "skipped + place AS line_no", "line_text"
    )


def _build_part_file_name(text_name: str, first_line_no: int) -> str:
    """Build a part file name, escaped so it is path-safe and Spark does not treat it as hidden."""
    escaped = quote(text_name, safe="").replace(".", "%2E").replace("_", "%5F")
    return f"{escaped or _EMPTY_NAME}.from-{first_line_no}.txt"


def write_lines(lines: DataFrame, name_col: str, path: str) -> None:
    """Write ``line_no`` and ``line_text`` rows to a folder, one logical file per ``name_col`` value.

    Each task writes its runs of consecutive lines as part files. Line breaks within a line are
    replaced with spaces.
    """
    uri = Folder(lines.sparkSession, path).create().uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, folder = get_arrow_file_system(uri)
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        # Gaps and islands: line number minus row index is constant across consecutive lines.
        counter = count()
        for _, group in groupby(
            rows, lambda row: (row[name_col], row["line_no"] - next(counter))
        ):
            first = next(group)
            with whole_file(
                fs,
                f"{folder}/{_build_part_file_name(first[name_col], first['line_no'])}",
            ) as out:
                out.write(codecs.BOM_UTF8)
                out.writelines(
                    f"{row['line']}\n".encode() for row in chain([first], group)
                )
        return iter(())

    sanitized_lines = lines.select(
        col(name_col).cast("string"),
        "line_no",
        translate("line_text", "\r\n", "  ").alias("line"),
    )
    sorted_lines = sanitized_lines.repartitionByRange(
        name_col, "line_no"
    ).sortWithinPartitions(name_col, "line_no")
    sorted_lines.mapInArrow(write_partition, "done boolean").write.format("noop").mode(
        "append"
    ).save()
