"""Read and write web pages as WARC 1.1 archives with deduplicated payloads.

A collection is a folder. Tasks write archives with one gzip member per record, each with a sorted
CDXJ index as a sidecar file. The ``manifest`` table is committed last and lists the valid archives,
so orphaned files from a failed task are never read.
"""

import base64
import gzip
import hashlib
import io
import json
import uuid
import zlib
from collections.abc import Callable, Iterator
from itertools import batched, chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    date_format,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    reverse,
    sha2,
    sort_array,
    split,
    struct,
    timestamp_add,
    trim,
    unhex,
    unix_seconds,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from sheetfold.llm.expressions import text_or_empty
from sheetfold.operators.joins import lookup
from sheetfold.storage.files import (
    Folder,
    get_arrow_file_system,
    escape_glob,
    whole_file,
)
from sheetfold.storage.scratch import stage

RUN_SUFFIX = ".cdxj"

_RECORDS_PER_ARCHIVE = 100_000
_ROWS_PER_BATCH = 256
_COMPRESSION_LEVEL = 4
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_VISIBLE_ASCII = bytes(range(0x21, 0x7F))
_MANIFEST_SCHEMA = pa.schema(
    {"archive": pa.string(), "n_records": pa.int64(), "n_bytes": pa.int64()}
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "captured_at": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "archive": pa.string(),
        "offset": pa.int64(),
    }
)


def url_key(url: Column) -> Column:
    """A URL in sortable form: 'http://www.Example.org/A/?b=1&a=2' is 'org,example)/a?a=2&b=1'."""
    pattern = r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\d*\.)?([^/?#:]*)([^?#]*)\??([^#]*)"
    host, path, query = (
        regexp_extract(lower(trim(url)), pattern, group) for group in (1, 2, 3)
    )
    port = regexp_extract(path, r"^(?!:(?:80|443)(?:/|$))(:\d+)", 1)
    sorted_query = array_join(sort_array(array_remove(split(query, "&"), "")), "&")
    base_key = concat(
        array_join(reverse(array_remove(split(host, r"\."), "")), ","),
        port,
        lit(")/"),
        regexp_replace(path, r"^(?::\d*)?/*|/$", ""),
    )
    return concat_ws("?", base_key, nullif(sorted_query, lit("")))


def _percent_encode(text: str) -> str:
    """Percent-encode all but visible ASCII, so the text is safe in a header or an index line."""
    return quote(text, safe=_VISIBLE_ASCII)


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _make_record_id(capture: dict, digest: str) -> str:
    name = f"{capture['url']} {capture['date']} {capture['page_id']} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _serialize_record(
    capture: dict, original: dict | None, payload: bytes, digest: str
) -> bytes:
    """Serialize a response record, or a revisit record with no payload if ``original`` is set."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    block += b"Content-Length: %d\r\n\r\n%b" % (
        len(payload),
        b"" if original else payload,
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(capture, digest),
        "WARC-Date": capture["date"],
        "WARC-Target-URI": _percent_encode(capture["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": capture["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(original, digest),
            "WARC-Refers-To-Target-URI": _percent_encode(original["url"]),
            "WARC-Refers-To-Date": original["date"],
            "Refers-To-Page-ID": original["page_id"],
        }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)


def _format_index_line(row: dict, **extra_fields: object) -> bytes:
    """Format a CDXJ line that sorts by URL key, timestamp and then padded page ID."""
    capture = row["capture"]
    timestamp = "".join(filter(str.isdigit, capture["date"]))
    json_block = f'{{"page_id":{json.dumps(capture["page_id"]):>20}, {json.dumps(extra_fields)[1:]}'
    return f"{_percent_encode(row['url_key'])} {timestamp} {json_block}\n".encode()


def _write_archive(
    uri: str, filename: str, rows: Iterator[dict], target_bytes: int
) -> dict:
    """Write rows until the archive is full, then write its index and return its manifest entry."""
    fs, folder = get_arrow_file_system(uri)
    index_lines, offset = [], 0
    with whole_file(fs, f"{folder}/{filename}") as stream:
        for row in rows:
            digest = _digest(row["payload"])
            record = _serialize_record(
                row["capture"], row["original"], row["payload"], digest
            )
            length = stream.write(gzip.compress(record, _COMPRESSION_LEVEL, mtime=0))
            location = {"filename": filename, "offset": offset, "length": length}
            index_lines.append(_format_index_line(row, digest=digest, **location))
            offset += length
            if offset >= target_bytes or len(index_lines) >= _RECORDS_PER_ARCHIVE:
                break
    with whole_file(fs, f"{folder}/{filename}{RUN_SUFFIX}") as stream:
        stream.write(b"".join(sorted(index_lines)))
    return {"archive": filename, "n_records": len(index_lines), "n_bytes": offset}


def _iter_gzip_members(stream: BinaryIO) -> Iterator[tuple[int, bytes]]:
    """Yield the offset and decompressed content of each gzip member."""
    offset, pending = 0, b""
    while pending := pending or stream.read(io.DEFAULT_BUFFER_SIZE):
        decompressor = zlib.decompressobj(wbits=31)
        parts = []
        start = offset
        while not decompressor.eof:
            if not (pending := pending or stream.read(io.DEFAULT_BUFFER_SIZE)):
                raise ValueError(
                    f"the archive ends within the record at offset {start}"
                )
            parts.append(decompressor.decompress(pending))
            offset += len(pending) - len(decompressor.unused_data)
            pending = decompressor.unused_data
        yield start, b"".join(parts)


def _parse_message(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(b"\r\n\r\n")
    fields = (line.partition(":") for line in header.decode().split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in fields}, body


def _read_archive(archive: str, stream: BinaryIO) -> Iterator[dict]:
    for offset, record in _iter_gzip_members(stream):
        warc_headers, body = _parse_message(record)
        http_headers, payload = _parse_message(
            body[: int(warc_headers["content-length"])]
        )
        digest = warc_headers["warc-payload-digest"].removeprefix("sha1:")
        is_response = warc_headers["warc-type"] == "response"
        if is_response and _digest(payload) != digest:
            raise ValueError(
                f"the payload at offset {offset} of {archive} fails its digest"
            )
        page_id = warc_headers.get("page-id")
        refers_to = warc_headers.get("refers-to-page-id")
        yield {
            "page_id": page_id and int(page_id),
            "url": warc_headers["warc-target-uri"],
            "captured_at": warc_headers["warc-date"],
            "record_type": warc_headers["warc-type"],
            "refers_to": refers_to and int(refers_to),
            "payload_bytes": int(http_headers["content-length"]),
            "payload_digest": digest,
            "payload": payload if is_response else None,
            "archive": archive,
            "offset": offset,
        }


def _with_originals(rows: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``original``, the capture that a row revisits. Groups by digest rather than payload."""
    hashed = rows.withColumn("content", unhex(sha2("payload", 256)))
    eligible = hashed.where(F.length("payload") >= min_revisit_bytes)
    by_digest = eligible.where("capture.page_id IS NOT NULL").groupBy("content")
    first_captures = by_digest.agg(
        F.min("capture").alias("first"), count("*").alias("copies")
    )
    duplicate_groups = stage(first_captures.where("copies > 1"), "originals")
    joined = lookup(hashed, duplicate_groups, "content", load="copies")
    original = when(col("first.page_id") < col("capture.page_id"), col("first"))
    return joined.select(*rows.columns, original.alias("original"))


class Collection:
    """A collection of WARC archives stored in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.uri = Folder(spark, folder).uri

    def write(
        self,
        pages: DataFrame,
        captured_at: Column | None = None,
        min_revisit_bytes: int = 0,
        archive_bytes: int = 128 << 20,
    ) -> "Collection":
        """Write a new collection with one record per row of ``page_id``, ``url`` and ``html``.

        Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
        lowest ID is written as the response record, and the others as revisits of it.

        Null HTML becomes an empty payload, and payloads are never truncated. A null URL becomes
        ``about:blank``, and a missing timestamp defaults to the Unix epoch. A page with a null ID
        is written as a response that no revisit refers to. Duplicate rows each get a record of the
        same type. Other columns are ignored. Empty input produces a collection with no archives.
        """
        epoch_seconds = (
            lit(0) if captured_at is None else zeroifnull(unix_seconds(captured_at))
        )
        utc_timestamp = timestamp_add(
            "SECOND", epoch_seconds, lit("1970-01-01").cast("timestamp_ntz")
        )
        url = coalesce("url", lit("about:blank"))
        capture = struct(
            col("page_id").cast("long").alias("page_id"),
            date_format(utc_timestamp, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
            url.alias("url"),
        )
        rows = pages.select(
            capture.alias("capture"),
            url_key(url).alias("url_key"),
            text_or_empty("html").cast("binary").alias("payload"),
        )
        uri = self.uri

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            task = TaskContext.get()
            remaining_rows = chain.from_iterable(batch.to_pylist() for batch in batches)
            for file_index, first_row in enumerate(remaining_rows):
                filename = f"part-{task.partitionId():06}-{task.taskAttemptId()}-{file_index:04}.warc.gz"
                entry = _write_archive(
                    uri, filename, chain([first_row], remaining_rows), archive_bytes
                )
                yield pa.RecordBatch.from_pylist([entry], _MANIFEST_SCHEMA)

        records = _with_originals(rows, min_revisit_bytes)
        records.mapInArrow(
            write_partition, from_arrow_schema(_MANIFEST_SCHEMA)
        ).write.parquet(f"{uri}/manifest")
        return self

    def manifest(self) -> DataFrame:
        """Read the manifest, which lists each ``archive`` with ``n_records`` and ``n_bytes``."""
        reader = self.spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA))
        return reader.parquet(escape_glob(f"{self.uri}/manifest"))

    def scan(
        self,
        read_file: Callable[[str, BinaryIO], Iterator[dict]],
        schema: pa.Schema,
        suffix: str = "",
    ) -> DataFrame:
        """Parse each archive with ``read_file``, or its sidecar file if ``suffix`` is given."""
        uri = self.uri

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fs, folder = get_arrow_file_system(uri)
            for archive in chain.from_iterable(
                batch["archive"].to_pylist() for batch in batches
            ):
                raw_stream = fs.open_input_stream(
                    f"{folder}/{archive}{suffix}", compression=None
                )
                with io.BufferedReader(raw_stream, 1 << 20) as stream:
                    for rows in batched(read_file(archive, stream), _ROWS_PER_BATCH):
                        yield pa.RecordBatch.from_pylist(list(rows), schema)

        archives = self.manifest().select("archive")
        partitioned = archives.repartitionByRange(max(archives.count(), 1), "archive")
        # Hint a sort-merge join, or Spark would size the output from the manifest and broadcast it.
        return partitioned.mapInArrow(read_partition, from_arrow_schema(schema)).hint(
            "merge"
        )

    def records(self, with_payloads: bool = True) -> DataFrame:
        """Read all records, failing if one is truncated or does not match its digest.

        The columns are ``page_id``, ``url``, ``captured_at``, ``record_type``, ``refers_to`` (a
        revisit's original page ID), ``payload_bytes`` and ``payload_digest`` of the full payload,
        ``payload`` (responses only), and the record's ``archive`` and ``offset``.
        """
        schema = (
            _RECORD_SCHEMA
            if with_payloads
            else _RECORD_SCHEMA.remove(_RECORD_SCHEMA.get_field_index("payload"))
        )
        rows = self.scan(_read_archive, schema)
        return rows.withColumn("captured_at", col("captured_at").cast("timestamp"))
