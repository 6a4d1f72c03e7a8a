"""Export sorted tables as sequences of XLSX workbooks.

Spark sorts the rows and renders each as worksheet XML. Each task only compresses its partition
into files, so an export of any size is written in parallel and in constant memory.
"""

import posixpath
import re
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, groupby, islice
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    lower,
    ltrim,
    regexp_replace,
    sha2,
    substring,
)
from pyspark.sql.pandas.types import from_arrow_schema

from sheetfold.functions.wide import literal, quoted
from sheetfold.sources.workbooks import data_rows, decode_listed_workbooks
from sheetfold.storage.files import get_arrow_file_system, escape_glob, whole_file
from sheetfold.storage.versions import VersionStore

# A worksheet has 1,048,576 rows, the first of which is the header.
MAX_DATA_ROWS = 1_048_575
INDEX_FOLDER = "index"

# Also roll over to a new file at this sheet size, well before ZIP64 would be required.
_MAX_SHEET_BYTES = 1 << 30
_ROWS_PER_WRITE = 256
_INDEX_ENTRY = pa.schema(
    {
        "folder_name": pa.string(),
        "group_value": pa.string(),
        "file_path": pa.string(),
        "size_bytes": pa.int64(),
        "row_count": pa.int64(),
        "first_key": pa.string(),
        "last_key": pa.string(),
    }
)
_INDEX_SCHEMA = from_arrow_schema(_INDEX_ENTRY)

# Static package parts of a single-sheet workbook, as defined by ECMA-376.
_XML = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
_SCHEMAS = "http://schemas.openxmlformats.org"
_MAIN = f"{_SCHEMAS}/spreadsheetml/2006/main"
_LINKS = f"{_SCHEMAS}/officeDocument/2006/relationships"
_TYPES = "application/vnd.openxmlformats-"
_LINK = (
    f'<Relationships xmlns="{_SCHEMAS}/package/2006/relationships">'
    f'<Relationship Id="rId1" Type="{_LINKS}/{{}}" Target="{{}}"/></Relationships>'
)
_SHEET_PART = "xl/worksheets/sheet1.xml"
_FIXED_PARTS = {
    "[Content_Types].xml": (
        f'<Types xmlns="{_SCHEMAS}/package/2006/content-types">'
        f'<Default Extension="rels" ContentType="{_TYPES}package.relationships+xml"/>'
        '<Default Extension="xml" ContentType="application/xml"/>'
        '<Override PartName="/xl/workbook.xml" '
        f'ContentType="{_TYPES}officedocument.spreadsheetml.sheet.main+xml"/>'
        f'<Override PartName="/{_SHEET_PART}" '
        f'ContentType="{_TYPES}officedocument.spreadsheetml.worksheet+xml"/></Types>'
    ),
    "_rels/.rels": _LINK.format("officeDocument", "xl/workbook.xml"),
    "xl/workbook.xml": (
        f'<workbook xmlns="{_MAIN}" xmlns:r="{_LINKS}">'
        '<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>'
    ),
    "xl/_rels/workbook.xml.rels": _LINK.format("worksheet", "worksheets/sheet1.xml"),
}

# Characters that are invalid in XML, and underscores that would start an _xHHHH_ escape sequence.
_NEEDS_ESCAPE = re.compile(
    "[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff_](?<!_(?!x[0-9A-Fa-f]{4}))"
)
_XML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}
_CELL_START = '<c t="inlineStr"><is><t xml:space="preserve">'
_CELL_END = "</t></is></c>"


def _build_row_xml(columns: Iterable[str]) -> Column:
    """Render a worksheet row as inline strings, preserving values such as '007' and '=1+1'."""
    cells = []
    for value in map(quoted, columns):
        for character, entity in _XML_ENTITIES.items():
            value = f"replace({value}, {literal(character)}, '{entity}')"
        cells.append(
            f"coalesce(concat('{_CELL_START}', {value}, '{_CELL_END}'), '<c/>')"
        )
    return expr(f"concat('<row>', {', '.join(cells)}, '</row>')")


def _build_header_xml(headers: Iterable[str]) -> str:
    entities = str.maketrans(_XML_ENTITIES)
    cells = (_CELL_START + header.translate(entities) + _CELL_END for header in headers)
    return f"<row>{''.join(cells)}</row>"


def _build_folder_name(value: Column) -> Column:
    """Build a slug that is safe on any file system, with a hash suffix to avoid collisions."""
    slug = substring(regexp_replace(lower(value), "[^a-z0-9]+", "-"), 1, 40)
    name = concat(slug, lit("-"), substring(sha2(value, 256), 1, 32))
    return coalesce(ltrim(name, lit("-")), lit("unassigned"))


class _RenderedRow(NamedTuple):
    """A row rendered as XML, as received by a write task."""

    folder_name: str
    group_value: str | None
    key: str
    xml: str


def _encode_xml(xml: str) -> bytes:
    return _NEEDS_ESCAPE.sub(lambda match: f"_x{ord(match[0]):04X}_", xml).encode()


def _write_sheet(
    stream: pa.NativeFile, header: str, rows: Iterator[_RenderedRow]
) -> dict:
    """Write rows to a workbook up to the sheet size limit; return the row count and key range."""
    stats, size = {"row_count": 0}, 0
    with zipfile.ZipFile(stream, "w", zipfile.ZIP_DEFLATED, compresslevel=3) as archive:
        for name, content in _FIXED_PARTS.items():
            archive.writestr(name, _XML + content)
        with archive.open(_SHEET_PART, "w") as sheet:
            sheet.write(
                _encode_xml(f'{_XML}<worksheet xmlns="{_MAIN}"><sheetData>{header}')
            )
            while size < _MAX_SHEET_BYTES and (
                chunk := list(islice(rows, _ROWS_PER_WRITE))
            ):
                size += sheet.write(_encode_xml("".join(row.xml for row in chunk)))
                stats["row_count"] += len(chunk)
                stats.setdefault("first_key", chunk[0].key)
                stats["last_key"] = chunk[-1].key
            sheet.write(b"</sheetData></worksheet>")
    return stats


def _write_workbook(
    uri: str,
    header: str,
    folder: str,
    value: str | None,
    part: int,
    rows: Iterator[_RenderedRow],
) -> pa.RecordBatch:
    """Write one workbook and return its index entry. File names sort in row order."""
    fs, root = get_arrow_file_system(uri)
    path = posixpath.join(
        folder, f"part-{TaskContext.get().partitionId():07d}-{part:05d}.xlsx"
    )
    entry = {"folder_name": folder, "group_value": value, "file_path": path}
    with whole_file(fs, f"{root}/{path}") as stream:
        entry |= _write_sheet(stream, header, rows)
        entry["size_bytes"] = stream.tell()
    return pa.RecordBatch.from_pylist([entry], _INDEX_ENTRY)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[_RenderedRow]:
    """Yield rows from Arrow batches, converting them to Python objects in small chunks."""
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_WRITE):
            yield from map(
                _RenderedRow, *batch.slice(start, _ROWS_PER_WRITE).to_pydict().values()
            )


def _write_partition(
    uri: str, header: str, max_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for group, rows in groupby(
        _iter_rows(batches), attrgetter("folder_name", "group_value")
    ):
        # The workbooks consume a shared iterator, so each resumes where the previous one stopped.
        for part, first in enumerate(rows):
            yield _write_workbook(
                uri, header, *group, part, islice(chain([first], rows), max_rows)
            )


def _write_header_only(uri: str, header: str, _: Iterator) -> Iterator[pa.RecordBatch]:
    yield _write_workbook(uri, header, folder="", value=None, part=0, rows=iter(()))


def export_workbooks(
    df: DataFrame,
    headers: Sequence[str],
    order: Sequence[str],
    path: str,
    group_by: str | None = None,
    files: int | None = None,
    max_rows: int = MAX_DATA_ROWS,
) -> None:
    """Export a DataFrame of string columns to ``path``, superseding the previous export.

    Rows are sorted within and across files by ``order``, whose last column is the row key. With
    ``group_by``, each value of that column gets its own folder; a large group is still written
    by many tasks. Without it, an empty DataFrame produces a single header-only workbook.

    Spark chooses the number of files unless ``files`` is set. A full sheet always rolls over.
    """
    spark = df.sparkSession
    header = _build_header_xml(headers)
    group_col = col(group_by) if group_by else lit(None).cast("string")
    keys = [group_by, *order] if group_by else order
    repartitioned = (
        df.repartitionByRange(files, *keys) if files else df.repartitionByRange(*keys)
    )
    rows = repartitioned.sortWithinPartitions(*keys).select(
        (_build_folder_name(group_col) if group_by else lit("")).alias("folder_name"),
        group_col.alias("group_value"),
        col(order[-1]).alias("key"),
        _build_row_xml(df.columns).alias("xml"),
    )
    with VersionStore(spark, path).writing() as uri:
        entries = rows.mapInArrow(
            partial(_write_partition, uri, header, max_rows), _INDEX_SCHEMA
        )
        entries.write.parquet(f"{uri}/{INDEX_FOLDER}")
        if not group_by and _read_index(spark, uri).isEmpty():
            dummy_df = spark.range(1, numPartitions=1)
            entries = dummy_df.mapInArrow(
                partial(_write_header_only, uri, header), _INDEX_SCHEMA
            )
            entries.write.mode("append").parquet(f"{uri}/{INDEX_FOLDER}")


def _read_index(spark: SparkSession, uri: str) -> DataFrame:
    return spark.read.schema(_INDEX_SCHEMA).parquet(
        escape_glob(f"{uri}/{INDEX_FOLDER}")
    )


def read_export_index(spark: SparkSession, path: str) -> DataFrame:
    """Return the folder, row count and key range of each workbook in the current export."""
    return _read_index(spark, VersionStore(spark, path).current())


def read_export(spark: SparkSession, path: str, fields: Sequence[str]) -> DataFrame:
    """Read back the current export. ``report_row`` is the 1-based row number within each folder."""
    uri = VersionStore(spark, path).current()
    running_total = F.sum("row_count").over(
        Window.partitionBy("folder_name").orderBy("file_path")
    )
    row_offset = (running_total - col("row_count")).alias("skipped")
    listing = _read_index(spark, uri).select("file_path", "size_bytes", row_offset)
    rows = data_rows(decode_listed_workbooks(listing, uri))
    cell_exprs = [
        f"get(cells, {index}) AS {quoted(field)}" for index, field in enumerate(fields)
    ]
    return rows.selectExpr("skipped + row_no - 1 AS report_row", *cell_exprs)
