"""Test the merge rules against a worked example and a sequential reference implementation."""

from itertools import groupby

import pytest
from pyspark.sql.functions import col

from sheetfold.functions.text import MISSING_TOKENS
from sheetfold.operators.align import Source
from sheetfold.operators.clean import clean_records
from sheetfold.plans import report, search
from sheetfold.queries.dataset import Dataset
from sheetfold.queries.reports import project_report_columns
from sheetfold.schema import FIELDS, KEY_FIELDS, NAME_FIELDS
from sheetfold.storage.versions import VersionStore, read_published
from tests.support import odd_tables as odd
from tests.support.compare import to_row_multiset, rows
from tests.support.records import make_record, records, requests

REPORTED_FIELDS = [
    *KEY_FIELDS,
    "test_result",
    "test_location",
    "date_of_birth",
    "phone",
]


@pytest.fixture(scope="module")
def example(spark):
    # All names and phone numbers are synthetic.
    return records(
        spark,
        make_record(1, 1, "T1", (" ada ", "STONE")),
        make_record(1, 2, "T1", ("ada", "stone"), test_location="Dup"),
        make_record(
            1, 3, "T2", ("Ada", "Stone"), test_location="North", phone="555-0100"
        ),
        make_record(1, 4, "T3", ("MARY ANN", "frost"), test_location="East"),
        make_record(1, 5, "T4", ("Bo", "  "), test_location="West"),
        make_record(2, 1, "T1", test_result="Negative", test_location="Lab"),
        make_record(2, 2, "T2", test_result="Positive", test_location="Lab"),
        make_record(2, 3, "T9", test_result="Negative", test_location="Lab"),
        make_record(3, 1, "T2", ("Cy", "Vale"), test_location="South"),
        make_record(4, 1, None, ("ADA", "stone"), date_of_birth="1990-01-02"),
        make_record(
            4, 2, None, ("Ada", "Stone"), date_of_birth="1970-07-07", phone="555-0177"
        ),
        make_record(4, 3, None, ("Di", "Lark"), date_of_birth="1985-05-05"),
        make_record(
            5, 1, "N/A", ("Ada", "Stone"), date_of_birth="2000-12-31", phone="555-0199"
        ),
        make_record(5, 2, test_location="Nowhere"),
    )


def test_report_keeps_earliest_values_and_fills_nulls_from_person_records(example):
    assert rows(
        report.sort_report(report.build_report(clean_records(example))).select(
            REPORTED_FIELDS
        )
    ) == [
        ("T1", "Ada", "Stone", "Negative", "Lab", "1990-01-02", "555-0199"),
        ("T2", "Ada", "Stone", "Positive", "North", "1990-01-02", "555-0100"),
        ("T3", "Mary ann", "Frost", None, "East", None, None),
    ]


def test_search_filters_before_merging_and_reports_malformed_requests(
    spark, example, tmp_path
):
    requests_df = requests(spark, "ada stone", "CY\tVALE", "Mary Ann Frost", "Solo", "")
    assert sorted(
        rows(
            search.run_search(example, requests_df, str(tmp_path)).select(
                REPORTED_FIELDS
            )
        )
    ) == [
        ("T1", "Ada", "Stone", None, None, "1990-01-02", "555-0199"),
        ("T2", "Ada", "Stone", None, "North", "1990-01-02", "555-0100"),
    ]
    malformed_df = read_published(spark, f"{tmp_path}/malformed_requests")
    assert sorted(rows(malformed_df.select("line_no", "word_count"))) == [
        (4, 1),
        (5, 0),
    ]


def test_search_can_reassign_order_owner_but_complete_records_cannot(spark, example):
    cleaned_df = clean_records(example)
    requests_df = requests(spark, "CY VALE")
    result_df = search.build_search_report(cleaned_df, requests_df, REPORTED_FIELDS)
    assert rows(result_df) == [("T2", "Cy", "Vale", None, "South", None, None)]
    assert search.get_complete_records(cleaned_df, requests_df).isEmpty()


def test_missing_value_tokens_are_configurable(spark):
    raw_df = records(spark, make_record(1, 1, "{?}", ("Li", "NA")))
    assert rows(clean_records(raw_df).select(*KEY_FIELDS)) == [("{?}", "Li", None)]
    assert rows(clean_records(raw_df, tokens=["{?}"]).select(*KEY_FIELDS)) == [
        (None, "Li", "Na")
    ]


def map_fields_per_sheet(raw_rows):
    merged = {}
    for _, sheet in groupby(
        sorted(raw_rows, key=lambda row: row[:2]), lambda row: row[0]
    ):
        first_by_key = {}
        for row in sheet:
            cells = {
                f: v
                for f, v in zip(FIELDS, row[3:])
                if v not in (None, *MISSING_TOKENS)
            }
            cells |= {
                field: cells.get(field, "").strip().capitalize()
                for field in NAME_FIELDS
            }
            key = cells.get("order_id") or tuple(cells[field] for field in NAME_FIELDS)
            first_by_key.setdefault(
                key, {field: value for field, value in cells.items() if value}
            )
        merged |= {
            key: cells | merged.get(key, {}) for key, cells in first_by_key.items()
        }
    orders = [
        cells for cells in merged.values() if all(key in cells for key in KEY_FIELDS)
    ]
    enriched_orders = [
        merged.get((o["first_name"], o["last_name"]), {}) | o for o in orders
    ]
    enriched_orders.sort(
        key=lambda cells: [cells[key] for key in report.REPORT_SORT_COLUMNS]
    )
    return [tuple(map(cells.get, FIELDS)) for cells in enriched_orders]


@pytest.mark.parametrize("seed", [2, 3])
def test_written_report_matches_sequential_merge(
    spark, many_partitions, tmp_path, seed
):
    raw_rows = odd.generate_tables(seed)["intake_records"]
    report.run_report(records(spark, *raw_rows).repartition(5), str(tmp_path))
    written_df = spark.read.parquet(VersionStore(spark, str(tmp_path)).current())
    file_ordered_df = written_df.orderBy("_metadata.file_name", "_metadata.row_index")
    assert len(written_df.inputFiles()) > 1
    assert rows(file_ordered_df) == map_fields_per_sheet(raw_rows)


def test_search_writes_one_sorted_partition_per_request_list(
    spark, odd_tables, tmp_path
):
    dataset = Dataset(spark, odd_tables)
    reports_df = search.run_search_per_list(
        dataset.records(), dataset.requests(), str(tmp_path)
    )
    partition_df = spark.read.parquet(
        f"{VersionStore(spark, str(tmp_path)).current()}/list_id=1"
    )
    expected = rows(
        report.sort_report(reports_df.filter("list_id = 1")).select(*FIELDS)
    )
    assert len(expected) > 5
    assert (
        rows(partition_df.orderBy("_metadata.file_name", "_metadata.row_index"))
        == expected
    )


def test_redelivered_sheets_do_not_change_report(example):
    duplicated_df = example.union(
        example.withColumn("sheet_seq", 100 - col("sheet_seq"))
    )
    expected_df, actual_df = (
        report.build_report(clean_records(df), REPORTED_FIELDS)
        for df in (example, duplicated_df)
    )
    assert to_row_multiset(expected_df) == to_row_multiset(actual_df)


def test_supports_per_source_column_names_types_and_row_order(spark, tmp_path):
    front_desk_df = spark.createDataFrame(
        [(2, 7, "bo", "reed", "x"), (1, 7, "ada", "stone", "x")],
        "`line.no` int, Tube int, first_name string, last_name string, TEST_RESULT string",
    )
    lab_df = spark.createDataFrame(
        [(1, "7", "Negative")], "entry_id int, id string, says string"
    )
    sources = [
        Source("front", front_desk_df, {"Tube": "order_id"}, row_order="line.no"),
        Source("lab", lab_df, {"id": "order_id", "says": "test_result"}),
    ]
    result_df = report.run_sources_report(
        sources, [*KEY_FIELDS, "test_result"], str(tmp_path)
    )
    assert rows(result_df) == [("7", "Ada", "Stone", "Negative")]


def test_report_columns_use_canonical_names(spark, odd_tables):
    result_df = project_report_columns(spark, odd_tables)
    assert result_df.columns == [field.upper() for field in FIELDS]
    assert set(to_row_multiset(result_df)) == set(
        map_fields_per_sheet(odd.generate_tables(1)["intake_records"])
    )
