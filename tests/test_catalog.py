"""Tests for column catalogs, request files and the underlying text file I/O."""

import pytest

from sheetfold.operators.align import align_sheets
from sheetfold.plans.headers import catalog_change_impact
from sheetfold.plans.report import run_sheets_report, build_sheets_report
from sheetfold.sources.catalog import Catalog, CatalogError
from sheetfold.sources.requests import read_requests
from sheetfold.sources.text import read_lines, write_lines
from sheetfold.storage.versions import read_published
from tests.support.compare import to_row_multiset, rows
from tests.support.odd_tables import table
from tests.support.records import make_march_timestamp

KEY_CATALOG_ENTRIES = [
    ("tube-number", ["ID"]),
    ("first-name", ["First"]),
    ("last-name", ["Last"]),
]


def create_sheet_rows_df(spark, *sheets):
    data = [
        ("a.xlsx", index, "Tab", 2, make_march_timestamp(1), *sheet)
        for index, sheet in enumerate(sheets)
    ]
    return spark.createDataFrame(table("sheet_rows", data))


def test_catalog_preserves_line_order_and_maps_duplicate_alias_to_last_entry(
    spark, tmp_path
):
    path = tmp_path / "my [1] catalog.txt"
    lines = [
        "last-name: Last,Name",
        "",
        "first-name:First ,Name\t",
        "tube-number:ID",
        "ins-ID:Ins",
    ]
    path.write_bytes("\r\n".join(lines).encode("utf-8-sig"))
    catalog = Catalog.read(spark, str(path)).checked()
    assert catalog.fields == ["last_name", "first_name", "order_id", "ins_id"]
    assert catalog.headers == ["Last", "First", "ID", "Ins"]
    assert catalog.markers["Name"] == "first-name"


def test_colliding_field_and_column_names_are_disambiguated():
    colliding_entries = [
        ("order-id", ["id"]),
        ("a-b", [""]),
        ("A b", ["X"]),
        ("row-no", ["Y"]),
    ]
    catalog = Catalog(KEY_CATALOG_ENTRIES + colliding_entries)
    assert catalog.fields[3:] == ["order_id_", "a_b", "a_b_", "row_no_"]
    assert catalog.table_columns[3:5] == ["id (order_id_)", "(a_b)"]


def test_invalid_catalog_publishes_errors_and_skips_report(spark, tmp_path):
    catalog = Catalog([*KEY_CATALOG_ENTRIES[:2], ("phone", ["A"]), ("phone", ["B"])])
    sheets_df = create_sheet_rows_df(
        spark, (["ID", "First", "Last"], ["T1", "Ada", "Stone"])
    )
    with pytest.raises(
        CatalogError, match="'last-name' is missing.*'phone' is repeated"
    ):
        catalog.checked()
    assert run_sheets_report(sheets_df, catalog, str(tmp_path)) is None
    assert read_published(spark, f"{tmp_path}/catalog_problems").count() == 2
    impact = rows(
        catalog_change_impact(sheets_df, Catalog(KEY_CATALOG_ENTRIES), catalog)
    )
    assert impact == [(marker, 0, 1, 0, 0) for marker, _ in KEY_CATALOG_ENTRIES] + [
        ("phone", 0, 0, 0, 0)
    ]


def test_alignment_uses_leftmost_exact_header_match(spark):
    catalog = Catalog([*KEY_CATALOG_ENTRIES, ("born", ["DOB", "Born"])])
    sheets_df = create_sheet_rows_df(
        spark,
        (["Born", "DOB", "Last"], [None, "1990", "stone "]),
        (["id", "ID ", "DOB"], ["T1", "T1", "1990"]),
        ([None, "ID", "ID", "DOB"], ["x", "T2", "T3"]),
        (["ID", "DOB"], ["N/A", "1990"]),
    )
    aligned_df = align_sheets(sheets_df, catalog).select(catalog.fields)
    assert rows(aligned_df) == [(None, None, "stone ", None), ("T2", None, None, None)]


def test_many_key_aliases_do_not_stall_query_planning(spark):
    catalog = Catalog(
        (key, [f"{name}{n}" for n in range(25)]) for key, (name,) in KEY_CATALOG_ENTRIES
    )
    sheets_df = create_sheet_rows_df(
        spark, (["ID24", "First0", "Last7"], ["T1", "ada", "stone"])
    )
    assert rows(build_sheets_report(sheets_df.repartition(2), catalog)) == [
        ("T1", "Ada", "Stone")
    ]


def test_line_numbers_are_preserved_across_input_splits(spark, configure, tmp_path):
    lines = [
        "" if line_no % 7 == 0 else f"line {line_no}" for line_no in range(1, 2_000)
    ]
    (tmp_path / "a+b c.txt").write_text("\n".join(lines))
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    assert sorted(rows(read_lines(spark, str(tmp_path)))) == [
        ("a+b c.txt", line_no, line) for line_no, line in enumerate(lines, start=1)
    ]


def test_partitioned_text_round_trip(spark, many_partitions, tmp_path):
    names = ["", "=", "_a", ".b/c %2F+"]
    texts = ["", "\N{ZERO WIDTH NO-BREAK SPACE}x", "y\x85z"]
    data = [(name, n, texts[n % 3]) for name in names for n in (-1, 1, 2, 3, 4, 9, 10)]
    lines_df = spark.createDataFrame(
        data, "name string, line_no bigint, line_text string"
    )
    write_lines(lines_df, "name", str(tmp_path))
    assert to_row_multiset(read_lines(spark, str(tmp_path))) == to_row_multiset(
        lines_df
    )


def test_request_name_key_uses_first_two_words(spark, tmp_path):
    (tmp_path / "wanted.txt").write_text("bo\t REED\n\nSolo\n mary ANN frost")
    requests_df = read_requests(spark, str(tmp_path / "wanted.txt")).orderBy("line_no")
    assert rows(requests_df.select("word_count", "name_key")) == [
        (2, "Bo Reed"),
        (0, None),
        (1, None),
        (3, "Mary Ann"),
    ]


def test_rejects_request_file_that_spark_treats_as_hidden(spark, tmp_path):
    (tmp_path / "_wanted.txt").write_text("bo reed")
    with pytest.raises(ValueError, match="passes over"):
        read_requests(spark, str(tmp_path / "_wanted.txt"))
