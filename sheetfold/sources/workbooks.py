"""Decode workbooks into DataFrames of raw sheet rows."""

import lzma
import pickle
import shutil
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched, chain, islice
from tempfile import SpooledTemporaryFile
from typing import BinaryIO
from xml.etree.ElementTree import ParseError

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from sheetfold.functions.wide import pack_fields
from sheetfold.schema import exclude_fields
from sheetfold.sources.folders import repartition_by_size, list_files, read_files
from sheetfold.sources.xlsx import Workbook
from sheetfold.storage.files import Folder, get_arrow_file_system

UNREADABLE_SHEET_INDEX = -1

_ROWS_PER_BATCH = 1_024
_MAX_BYTES_IN_MEMORY = 1 << 20
_STRING_LIST_TYPE = pa.list_(pa.string())
_ROW_TYPE = pa.struct({"row_no": pa.int64(), "cells": _STRING_LIST_TYPE})
_SHEET_TYPE = pa.struct(
    {
        "sheet_index": pa.int64(),
        "sheet_name": pa.string(),
        "headers": _STRING_LIST_TYPE,
        "problem": pa.string(),
    }
)

# Exceptions raised by corrupt workbooks. MemoryError is excluded, so it still fails the task.
_CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    ParseError,
    ArithmeticError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


def filter_workbooks(files: DataFrame) -> DataFrame:
    """Return the files whose path ends in '.xlsx' (case-sensitive)."""
    return files.where(col("file_path").endswith(".xlsx"))


def read_workbook_files(spark: SparkSession, root: str) -> DataFrame:
    """Recursively read the workbooks under ``root`` into a DataFrame of files."""
    return read_files(filter_workbooks(list_files(spark, root)), root)


def _iter_chunks(content: bytes | BinaryIO) -> Iterator[tuple[tuple, pa.StructArray]]:
    """Yield a workbook's rows in compact Arrow chunks, each paired with its sheet metadata.

    If the workbook is corrupt, the final chunk reports the error type.
    """
    try:
        for index, (name, rows) in enumerate(Workbook(content).sheets()):
            head = list(islice(rows, 1))
            headers = head.pop()[1] if head and head[0][0] == 1 else []
            for chunk in batched(chain([(1, None)], head, rows), _ROWS_PER_BATCH):
                yield (index, name, headers, None), pa.array(chunk, _ROW_TYPE)
    except _CORRUPT_WORKBOOK_ERRORS as error:
        # Record only the exception type, because the message may contain patient data.
        yield (UNREADABLE_SHEET_INDEX, None, None, type(error).__name__), pa.array(
            [{}], _ROW_TYPE
        )


def _iter_validated_chunks(
    content: bytes | BinaryIO,
) -> Iterator[tuple[tuple, pa.StructArray]]:
    """Yield a workbook's chunks if every sheet is readable, otherwise only the error chunk.

    Chunks are buffered until the whole workbook is decoded. Large workbooks spill to local disk.
    """
    with SpooledTemporaryFile(_MAX_BYTES_IN_MEMORY) as buffer:
        for sheet, rows in _iter_chunks(content):
            if sheet[0] == UNREADABLE_SHEET_INDEX:
                yield sheet, rows
                return
            pickle.dump((sheet, rows), buffer)
        end_offset = buffer.tell()
        buffer.seek(0)
        while buffer.tell() < end_offset:
            yield pickle.load(buffer)


def _iter_row_batches(
    file: pa.StructScalar, content: bytes | BinaryIO
) -> Iterator[pa.RecordBatch]:
    for sheet, rows in _iter_validated_chunks(content):
        metadata = [
            pa.repeat(value, len(rows))
            for value in (file, pa.scalar(sheet, _SHEET_TYPE))
        ]
        yield pa.record_batch([*metadata, rows], ["file", "sheet", "row"])


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file, content in zip(batch["file"], batch["file_bytes"]):
            yield from _iter_row_batches(file, content.as_py() or b"")


def _fetch_and_decode(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, folder = get_arrow_file_system(uri)
    for file in chain.from_iterable(batch["file"] for batch in batches):
        # Copy the file first so that a storage error is not mistaken for a corrupt workbook.
        with SpooledTemporaryFile(_MAX_BYTES_IN_MEMORY) as content:
            with fs.open_input_file(f"{folder}/{file['file_path'].as_py()}") as stream:
                shutil.copyfileobj(stream, content, _MAX_BYTES_IN_MEMORY)
            yield from _iter_row_batches(file, content)


def _apply_decoder(
    files: DataFrame, decoder: Callable, *content_cols: str
) -> DataFrame:
    file_struct = pack_fields(exclude_fields(files.columns, *content_cols)).alias(
        "file"
    )
    workbooks = filter_workbooks(files).select(file_struct, *content_cols)
    decoded_fields = from_arrow_schema(
        pa.schema({"sheet": _SHEET_TYPE, "row": _ROW_TYPE})
    )
    decoded = workbooks.mapInArrow(
        decoder, StructType([workbooks.schema["file"], *decoded_fields])
    )
    return decoded.select("file.*", "sheet.*", "row.*")


def decode_workbooks(files: DataFrame) -> DataFrame:
    """Decode every sheet of every workbook in a DataFrame of files, with all cells as strings.

    Each sheet, even an empty one, produces a row with ``row_no`` 1 and no cells, followed by its
    non-empty rows. An invalid workbook, or one with a corrupt sheet, produces a single row with
    the error type in ``problem``. Every row keeps its file's columns except ``file_bytes``.

    Decoding is the most expensive step of a run, and the optimizer cannot estimate its output
    size. Write the result to storage before joining or reusing it.
    """
    return _apply_decoder(files, _decode, "file_bytes")


def decode_listed_workbooks(listing: DataFrame, root: str) -> DataFrame:
    """Decode as in ``decode_workbooks``, from a listing of files too large for a binary column."""
    uri = Folder(listing.sparkSession, root).uri
    return _apply_decoder(repartition_by_size(listing), partial(_fetch_and_decode, uri))


def data_rows(decoded: DataFrame) -> DataFrame:
    """Return the rows below the header of each decoded sheet."""
    return decoded.where("row_no > 1").drop("problem")


def get_unreadable_files(decoded: DataFrame) -> DataFrame:
    """Return the ``file_path`` and ``problem`` of each file that could not be decoded."""
    return decoded.where("problem IS NOT NULL").select("file_path", "problem")
