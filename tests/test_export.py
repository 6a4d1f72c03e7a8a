"""Tests for exporting DataFrames to Excel workbooks."""

from pathlib import Path

import pytest
from pyspark import TaskContext

from sheetfold.plans.export import run_location_export
from sheetfold.queries.dataset import Dataset
from sheetfold.queries.reports import SORT_REPORT_SQL
from sheetfold.storage import xlsx
from sheetfold.storage.versions import VersionStore
from sheetfold.storage.xlsx import export_workbooks, read_export
from tests.support.compare import rows, run_sql
from tests.support.workbooks import read_workbook

SCHEMA = "id string, note string"
HEADERS = ["ID", "Notes <&>"]


def current(spark, path) -> Path:
    return Path(VersionStore(spark, str(path)).current().removeprefix("file:"))


def read_exported_sheets(folder: Path):
    return [
        read_workbook(file.read_bytes())[0] for file in sorted(folder.glob("*.xlsx"))
    ]


@pytest.mark.usefixtures("many_partitions")
def test_export_splits_sorted_rows_at_max_rows(spark, tmp_path):
    expected = [[f"{number:03}", "=1+1"] for number in range(100)]
    df = spark.createDataFrame(expected[::-1], SCHEMA)
    export_workbooks(df, HEADERS, ["id"], str(tmp_path), max_rows=5)
    sheets = read_exported_sheets(current(spark, tmp_path))
    assert all(name == "Sheet1" and sheet[1] == HEADERS for name, sheet in sheets)
    assert max(len(sheet) for _, sheet in sheets) == 1 + 5
    assert [
        cells for _, sheet in sheets for cells in list(sheet.values())[1:]
    ] == expected


@pytest.mark.usefixtures("many_partitions")
def test_export_writes_single_workbook_when_requested(spark, tmp_path):
    df = spark.createDataFrame([(str(number), "x") for number in range(100)], SCHEMA)
    export_workbooks(df, HEADERS, ["id"], str(tmp_path), files=1)
    assert [
        len(sheet) for _, sheet in read_exported_sheets(current(spark, tmp_path))
    ] == [101]


@pytest.mark.usefixtures("many_partitions")
def test_task_retries_do_not_drop_or_duplicate_rows(spark, tmp_path, monkeypatch):
    write_sheet = xlsx._write_sheet
    failure_marker = tmp_path / "deaths"

    def write_sheet_with_failure(stream, header, sheet_rows):
        contents = write_sheet(stream, header, sheet_rows)
        if TaskContext.get().attemptNumber() == 0 and contents["row_count"] < 5:
            failure_marker.touch()
            raise OSError("a failure that is made up for the test")
        return contents

    monkeypatch.setattr(xlsx, "_write_sheet", write_sheet_with_failure)
    input_rows = [(f"{number:03}", "x") for number in range(101)]
    df = spark.createDataFrame(input_rows, SCHEMA)
    export_workbooks(df, HEADERS, ["id"], str(tmp_path), max_rows=5)
    assert failure_marker.exists() and not any(
        current(spark, tmp_path).glob(".*.partial")
    )
    sheets = read_exported_sheets(current(spark, tmp_path))
    assert [
        (*cells,) for _, sheet in sheets for cells in list(sheet.values())[1:]
    ] == input_rows


def test_text_round_trips_unchanged(spark, tmp_path):
    notes = [
        chr(code) + "x0041_" for code in [*range(0xA1), 0x2028, 0xFFFE, 0xFFFF, 0x1F642]
    ]
    notes += [
        None,
        " padded\t",
        "a\r\nb",
        "_x005F_",
        "_x0041\x01",
        "]]>&amp;",
        "w" * 32_000,
    ]
    input_rows = [(f"{number:03}", note) for number, note in enumerate(notes)]
    export_workbooks(
        spark.createDataFrame(input_rows, SCHEMA), HEADERS, ["id"], str(tmp_path)
    )
    result_df = read_export(spark, str(tmp_path), ["id", "note"]).orderBy("report_row")
    assert rows(result_df) == [
        (number, *row) for number, row in enumerate(input_rows, start=1)
    ]


def test_rerun_with_empty_input_overwrites_export(spark, tmp_path):
    df = spark.createDataFrame([("1", "a"), ("2", "b")], SCHEMA)
    export_workbooks(df, HEADERS, ["id"], str(tmp_path), max_rows=1)
    export_workbooks(df.limit(0), HEADERS, ["id"], str(tmp_path))
    assert read_exported_sheets(current(spark, tmp_path)) == [("Sheet1", {1: HEADERS})]
    assert read_export(spark, str(tmp_path), ["id", "note"]).isEmpty()


@pytest.mark.usefixtures("many_partitions")
def test_export_is_partitioned_by_location_and_sorted(spark, odd_tables, tmp_path):
    expected = {}
    for row in run_sql(odd_tables, SORT_REPORT_SQL).to_pylist():
        expected.setdefault(row["test_location"], []).append(row["order_id"])
    dataset = Dataset(spark, odd_tables)
    index = rows(
        run_location_export(dataset.report(), dataset.catalog(), str(tmp_path))
    )

    assert len({folder.lower() for *_, folder in index}) == len(index) == len(expected)
    for location, count, first_id, last_id, folder in index:
        sheets = read_exported_sheets(current(spark, tmp_path / "workbooks") / folder)
        order_ids = [
            cells[0] for _, sheet in sheets for cells in list(sheet.values())[1:]
        ]
        assert order_ids == expected[location]
        assert (count, first_id, last_id) == (
            len(order_ids),
            order_ids[0],
            order_ids[-1],
        )
