"""Test workbook and directory reads against a reference decoder and reference SQL."""

import tracemalloc

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from sheetfold.queries import incremental, sql, streams, workbooks
from sheetfold.queries.dataset import Dataset
from sheetfold.sources.folders import list_files, read_files, write_files
from sheetfold.sources.workbooks import (
    _decode,
    data_rows,
    decode_workbooks,
    get_unreadable_files,
)
from sheetfold.sources.xlsx import Workbook
from tests.support.compare import assert_frame_equal, to_row_multiset, rows, run_sql
from tests.support.odd_tables import table
from tests.support.records import make_march_timestamp
from tests.support.workbooks import archive, build_raw_workbook, read_workbook, workbook

STYLES_XML = (
    '<numFmts><numFmt numFmtId="164" formatCode="[$-409]d\\-mmm\\-yy"/>'
    '<numFmt numFmtId="165" formatCode="[Red]0.0&quot; days&quot;\\m"/></numFmts>'
    '<cellXfs><xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/>'
    "</cellXfs>"
)
SHARED_STRINGS_XML = (
    "<si><r><t>Sto</t></r><r><t>ne </t></r><rPh><t>guide</t></rPh></si><si><t/></si>"
)


def decoded(xml, **options):
    ((_, sheet),) = Workbook(
        build_raw_workbook({"Tab": xml}, SHARED_STRINGS_XML, STYLES_XML, **options)
    ).sheets()
    return list(sheet)


def create_workbook_files_df(spark, content_by_path):
    file_rows = [
        (path, make_march_timestamp(1), content)
        for path, content in content_by_path.items()
    ]
    return spark.createDataFrame(table("workbook_files", file_rows))


@pytest.mark.parametrize(
    ("cell", "text"),
    [
        ('<c t="s"><v>0</v></c>', "Stone "),
        ('<c t="s"><v>1</v></c>', None),
        (
            '<c t="inlineStr"><is><t>N/A_x000D__x005F_x0041_</t></is></c>',
            "N/A\r_x0041_",
        ),
        ('<c t="str"><f>A1</f><v>007</v></c>', "007"),
        ("<c><f>A1</f></c>", None),
        ('<c t="e"><v>#REF!</v></c>', None),
        ('<c t="b"><v>0</v></c>', "False"),
        ("<c><v>7.0</v></c>", "7"),
        ("<c><v>1.5E3</v></c>", "1500"),
        ("<c><v>12345678901234567891</v></c>", "12345678901234567891"),
        ('<c s="3"><v>0.10000000000000001</v></c>', "0.1"),
        ('<c s="2"><v>44201</v></c>', "2021-01-05 00:00:00"),
        ('<c s="1"><v>44201.999999</v></c>', "2021-01-06 00:00:00"),
        ('<c s="1"><v>59.5</v></c>', "1900-02-28 12:00:00"),
        ('<c s="1"><v>5550100001</v></c>', None),
        ('<c t="d"><v>2021-01-05T10:00:00Z</v></c>', "2021-01-05 10:00:00"),
    ],
)
def test_decodes_all_cell_types_as_strings(cell, text):
    assert decoded(f"<row>{cell}</row>") == ([(1, [text])] if text else [])


def test_dates_use_workbook_epoch():
    decoded_rows = decoded('<row><c s="1"><v>42739</v></c></row>', from_1904=True)
    assert decoded_rows == [(1, ["2021-01-05 00:00:00"])]


def test_sparse_sheet_preserves_row_and_column_positions():
    xml = '<row r="3"><c r="AA3"><v>1</v></c><c><v>2</v></c><c/></row><row><c><v>3</v></c></row>'
    assert decoded(xml) == [(3, [None] * 26 + ["1", "2"]), (4, ["3"])]


def test_corrupt_files_are_reported_and_yield_no_rows(spark):
    # All of these corrupt files are synthetic.
    valid_bytes = workbook([["ID"], ["T1"]])
    valid_xml = "<row/><row><c><v>1</v></c></row>"
    corrupt_files = {
        "empty.xlsx": b"",
        "cut.xlsx": valid_bytes[:-30],
        "letter.xlsx": archive({"xl/workbook.xml": "<document/>"}),
        "open-tag.xlsx": build_raw_workbook({"Good": valid_xml, "Bad": "<row>"}),
        "no-text.xlsx": build_raw_workbook(
            {"Good": valid_xml, "Bad": '<row><c t="s"><v>9</v></c></row>'}
        ),
        "too-wide.xlsx": build_raw_workbook(
            {"Bad": '<row><c r="ZZZZZZZ1"><v>1</v></c></row>'}
        ),
    }
    result_df = decode_workbooks(
        create_workbook_files_df(
            spark,
            {"good.xlsx": valid_bytes, "other.XLSX": valid_bytes, **corrupt_files},
        )
    )
    assert rows(data_rows(result_df).select("file_path", "cells")) == [
        ("good.xlsx", ["T1"])
    ]
    assert {path for path, _ in rows(get_unreadable_files(result_df))} == set(
        corrupt_files
    )


def test_single_byte_corruption_does_not_fail_job(spark):
    # Simulate corruption by inverting one byte in each copy.
    valid_bytes = workbook([["ID"], ["T1"]])
    corrupt_files = {
        f"{offset}.xlsx": valid_bytes[:offset]
        + bytes([valid_bytes[offset] ^ 0xFF])
        + valid_bytes[offset + 1 :]
        for offset in range(len(valid_bytes))
    }
    paths_df = (
        decode_workbooks(create_workbook_files_df(spark, corrupt_files))
        .select("file_path")
        .distinct()
    )
    assert paths_df.count() == len(corrupt_files)


def decode_large_workbook(ending=""):
    """Decode 30,000 rows of 1 KB each, the same way a Spark task does."""
    sheet_xml = '<row><c t="s"><v>0</v></c></row>' * 30_000 + ending
    content = build_raw_workbook({"Tab": sheet_xml}, f"<si><t>{'x' * 1_000}</t></si>")
    return _decode(
        [pa.record_batch({"file": [{"file_path": "a.xlsx"}], "file_bytes": [content]})]
    )


def test_large_workbook_decodes_with_bounded_memory():
    batches = decode_large_workbook()
    baseline_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        row_counts, arrow_bytes = zip(
            *[(len(batch), pa.total_allocated_bytes()) for batch in batches]
        )
        _, peak_python_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert sum(row_counts) == 30_000
    assert max(arrow_bytes) - baseline_bytes + peak_python_bytes < 12_000_000


def test_corruption_at_end_of_large_workbook_yields_no_rows():
    # Simulate corruption with an unclosed tag.
    (batch,) = decode_large_workbook(ending="<row>")
    assert [sheet["problem"] for sheet in batch["sheet"].to_pylist()] == ["ParseError"]


@pytest.mark.parametrize("budget", [0, 1_000])
def test_directory_tree_round_trips(spark, odd_tables, tmp_path, budget):
    files_df = Dataset(spark, odd_tables).table("workbook_files")
    root = str(tmp_path / "in [1] 5%")
    write_files(files_df, root)
    result_df = read_files(list_files(spark, root, budget), root)
    assert to_row_multiset(result_df.drop("received_at")) == to_row_multiset(
        files_df.drop("received_at")
    )


def test_wide_directory_tree_is_listed_in_parallel(spark, tmp_path):
    for dir_index in range(500):
        (tmp_path / str(dir_index)).mkdir()
        for file_index in range(6):
            (tmp_path / f"{dir_index}/{file_index}.xlsx").touch()
    # Each task writes its own part file, so the file name identifies the task.
    counts_by_task = to_row_multiset(
        list_files(spark, str(tmp_path)).selectExpr("input_file_name()")
    )
    assert counts_by_task.total() == 3_000
    assert len(counts_by_task) == spark.sparkContext.defaultParallelism


def test_write_files_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(PythonException, match="not a plain relative path"):
        write_files(
            create_workbook_files_df(spark, {"../outside.xlsx": b""}),
            str(tmp_path / "root"),
        )


@pytest.fixture(params=["odd_tables", "medium_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def read_workbooks(folder):
    files = pq.read_table(f"{folder}/workbook_files.parquet").to_pylist()
    return [
        (file["file_path"], file["received_at"], read_workbook(file["file_bytes"]))
        for file in files
        if file["file_path"].endswith(".xlsx")
    ]


def read_expected_sheet_rows(folder):
    sheet_rows = [
        (path, sheet_index, sheet_name, row_no, received_at, sheet.get(1, []), cells)
        for path, received_at, sheets in read_workbooks(folder)
        for sheet_index, (sheet_name, sheet) in enumerate(sheets or [])
        for row_no, cells in sheet.items()
        if row_no > 1
    ]
    return table("sheet_rows", sheet_rows)


def merge_with_sql(folder, sheet_order, result_sql, source_relation="cleaned"):
    statement = f"""{sql.WITH_CATALOGS}, cleaned AS {sql.normalized(sql.align_to_catalog("decoded"))},
        merged AS {sql.merged(source_relation, sheet=sheet_order)} {result_sql}"""
    expected = run_sql(folder, statement, decoded=read_expected_sheet_rows(folder))
    assert len(expected) > 0
    return expected


BY_PATH = "file_path, sheet_index"
BY_ARRIVAL = "received_at, file_path, sheet_index"
REPORT_SQL = f"FROM {sql.select_report('merged')}"


def test_scan_matches_reference_decoder(spark, folder):
    expected = read_expected_sheet_rows(folder).drop_columns("received_at")
    assert_frame_equal(workbooks.scan_workbooks(spark, folder), expected)


def test_validation_reports_sheet_status_and_counts(spark, folder):
    catalog = Dataset(spark, folder).catalog()
    expected = set()
    for path, _, sheets in read_workbooks(folder):
        if sheets is None:
            expected.add((path, -1, None, "unreadable", None, None, None, None))
        for sheet_index, (sheet_name, sheet) in enumerate(sheets or []):
            headers = [header for header in sheet.pop(1, []) if header]
            matched = [
                catalog.markers[header]
                for header in headers
                if header in catalog.markers
            ]
            status = (
                "accepted"
                if set(headers) & set(catalog.key_aliases)
                else "no_key_header"
            )
            counts = (
                len(set(matched)),
                len(matched) - len(set(matched)),
                len(headers) - len(matched),
            )
            expected.add(
                (
                    path,
                    sheet_index,
                    sheet_name,
                    status if sheet else "empty",
                    len(sheet),
                    *counts,
                )
            )
    assert to_row_multiset(
        workbooks.validate_workbooks(spark, folder)
    ) == dict.fromkeys(expected, 1)


def test_folder_report_matches_sql(spark, folder):
    assert_frame_equal(
        workbooks.folder_report(spark, folder),
        merge_with_sql(folder, BY_PATH, REPORT_SQL),
    )


def test_folder_search_matches_sql(spark, odd_tables):
    filtered_sql = (
        f"(FROM cleaned SEMI JOIN {sql.PARSED_REQUESTS} USING (first_name, last_name))"
    )
    expected = merge_with_sql(odd_tables, BY_PATH, REPORT_SQL, filtered_sql)
    assert_frame_equal(workbooks.folder_name_search(spark, odd_tables), expected)


def test_incremental_ingest_matches_sql(spark, odd_tables):
    result_sql = f"SELECT {sql.RECORD_KIND} AS kind, {sql.ALL_FIELDS} FROM merged"
    expected = merge_with_sql(odd_tables, BY_ARRIVAL, result_sql)
    assert_frame_equal(
        incremental.incremental_workbook_ingest(spark, odd_tables), expected
    )


def test_streaming_ingest_matches_sql(spark, odd_tables):
    expected = merge_with_sql(odd_tables, BY_ARRIVAL, REPORT_SQL)
    assert_frame_equal(streams.streaming_workbook_ingest(spark, odd_tables), expected)


def test_empty_folder_yields_empty_report(spark, empty_tables):
    assert workbooks.folder_report(spark, empty_tables).isEmpty()
