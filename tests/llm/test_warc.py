"""Tests for WARC round trips and the sort order of the merged index. All pages are synthetic."""

import base64
import gzip
import hashlib
import random
import re
from collections import Counter
from datetime import UTC, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import col, timestamp_seconds

from sheetfold.llm.capture_index import build_capture_index, merge_runs
from sheetfold.llm.warc import Collection, url_key
from tests.llm.support import add_conflicting_columns
from tests.support.compare import to_row_multiset, rows

PAGE_SCHEMA = "page_id long, url string, html string"


def sha1(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def test_round_trip_of_edge_case_pages(spark, tmp_path, tiny_broadcasts):
    warc_like_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
    long_page = random.Random(16).randbytes(200_000).hex()
    pages_with_original_ids = [
        (9, "http://a.example/ü x\r\nInjected: 1", warc_like_html, 3),
        (3, None, warc_like_html, None),
        (3, None, warc_like_html, None),
        (None, "http://b.example", warc_like_html, None),
        (4, "", None, 0),
        (0, "http://c.example", "", None),
        (-5, "http://d.example", long_page, None),
        (6, "http://d.example", long_page, -5),
    ]
    pages_df = spark.createDataFrame(
        [page[:3] for page in pages_with_original_ids], PAGE_SCHEMA
    )
    records_df = (
        Collection(spark, str(tmp_path / "a [1]"))
        .write(add_conflicting_columns(pages_df))
        .records()
    )
    columns = (
        "page_id record_type refers_to payload_bytes payload_digest payload".split()
    )
    expected = Counter()
    for page_id, _, html, original_id in pages_with_original_ids:
        payload = (html or "").encode()
        record_type, stored_payload = (
            ("response", payload) if original_id is None else ("revisit", None)
        )
        expected[
            page_id, record_type, original_id, len(payload), sha1(html), stored_payload
        ] += 1
    assert to_row_multiset(records_df.select(columns)) == expected

    warc_bytes = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.rglob("*.warc.gz")
    )
    assert (
        b"WARC-Target-URI: http://a.example/%C3%BC%20x%0D%0AInjected:%201\r\n"
        in warc_bytes
    )
    referenced_ids = set(re.findall(rb"WARC-Refers-To: (\S+)", warc_bytes))
    assert len(referenced_ids) == 3 and referenced_ids < set(
        re.findall(rb"WARC-Record-ID: (\S+)", warc_bytes)
    )


def test_small_payloads_are_not_deduplicated_and_truncation_is_detected(
    spark, tmp_path
):
    pages_df = spark.createDataFrame(
        [(n, "u", "x" * (n // 2 + 1)) for n in range(4)], PAGE_SCHEMA
    )
    collection = Collection(spark, str(tmp_path)).write(
        pages_df.coalesce(1), min_revisit_bytes=2
    )
    assert rows(collection.records().select("refers_to")) == [
        (None,),
        (None,),
        (None,),
        (2,),
    ]
    (archive,) = tmp_path.glob("*.warc.gz")
    (tmp_path / "left-by-a-lost-task.warc.gz").write_bytes(archive.read_bytes())
    assert collection.records().count() == 4
    archive.write_bytes(archive.read_bytes()[:-9])
    with pytest.raises(PythonException, match="ends within"):
        collection.records().collect()


def test_index_sorts_and_numbers_captures_per_url(spark, tmp_path):
    rng = random.Random(17)
    captures = [
        (rng.choice([0, 0, 0, rng.randrange(40)]), rng.randrange(50) * 86_400, page_id)
        for page_id in rng.sample(range(5000), 900)
    ]
    data = [
        (page_id, f"s{site:02}.example/", f"<p>{page_id % 50}", ts)
        for site, ts, page_id in captures
    ]
    pages_df = spark.createDataFrame(data, f"{PAGE_SCHEMA}, at long")
    collection = Collection(spark, str(tmp_path))
    collection.write(pages_df, timestamp_seconds("at"), archive_bytes=30_000)
    assert collection.manifest().count() > 10
    index = (
        build_capture_index(collection, 100, block_lines=3)
        .orderBy("position")
        .toArrow()
        .to_pylist()
    )

    capture_counts = Counter()
    for position, (entry, (site, ts, page_id)) in enumerate(
        zip(index, sorted(captures), strict=True)
    ):
        capture_counts[site] += 1
        assert (entry["position"], entry["capture_no"]) == (
            position,
            capture_counts[site],
        )
        assert (entry["url_key"], entry["page_id"]) == (
            f"example,s{site:02})/",
            page_id,
        )
        assert entry["captured_at"] == datetime.fromtimestamp(ts, UTC)
        compressed_record = (tmp_path / entry["archive"]).read_bytes()[
            entry["offset"] :
        ][: entry["length"]]
        assert b"\r\nPage-ID: %d\r\n" % page_id in gzip.decompress(compressed_record)


@given(st.lists(st.lists(st.sampled_from([b"", b"a", b"ab", b"b", b"c"])), max_size=11))
def test_loser_tree_merges_any_number_of_sorted_runs(runs):
    assert list(merge_runs([iter(sorted(run)) for run in runs])) == sorted(
        sum(runs, [])
    )


def test_url_keys(spark):
    expected_keys = {
        "http://www.Example.org/A/?b=1&a=2#top": "org,example)/a?a=2&b=1",
        "https://user@blog.example.org:443": "org,example,blog)/",
        "example.org:8080/a/b": "org,example:8080)/a/b",
        "": ")/",
    }
    urls_df = spark.createDataFrame([(url,) for url in expected_keys], "url string")
    assert dict(rows(urls_df.select("url", url_key(col("url"))))) == expected_keys


def test_empty_table(spark, tmp_path):
    collection = Collection(spark, str(tmp_path)).write(
        spark.createDataFrame([], PAGE_SCHEMA)
    )
    assert rows(collection.records()) == rows(build_capture_index(collection)) == []
