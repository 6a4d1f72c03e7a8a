"""Test audits, analyses and report variants against hand-computed results for a small dataset.

All names and personal details are synthetic.
"""

from collections import Counter
from datetime import date

import pytest

from sheetfold.operators import align
from sheetfold.operators.clean import clean_records
from sheetfold.operators.merge import coalesce_merge
from sheetfold.plans import analysis, audits, identity, incremental, profiling, report
from sheetfold.sources.catalog import Catalog
from sheetfold.storage.scratch import stage
from tests.support.compare import to_row_multiset
from tests.support.odd_tables import table
from tests.support.records import make_march_timestamp, make_record, records

ADA = ("Ada", "Stone")
ADDA = ("Adda", "Stone")
BO = ("Bo", "Reed")
CY = ("Cy", "Reed")
PHONE = "555-010-0001"


def assert_rows_equal(df, columns: str, *expected: tuple) -> None:
    """Assert that the selected columns contain exactly the expected rows, in any order."""
    assert to_row_multiset(df.selectExpr(*columns.split())) == Counter(expected)


@pytest.fixture(scope="module")
def intake(spark):
    rows = [
        # Sheet 1, 1 March: front desk entries. T1 is duplicated, and the last row has no key.
        make_record(1, 1, "T1", ADA, collection_date="2021-03-01", test_location="Gym"),
        make_record(1, 2, "T1", ADA, email="lost@example.org"),
        make_record(1, 3, "T2", ADA, collection_date="3/5/2021", test_location="Gym"),
        make_record(1, 4, "007", BO, collection_date="soon"),
        make_record(1, 5, city="Nowhere"),
        # Sheet 2, 3 March: lab results, with the leading zeros of 007 stripped.
        make_record(2, 1, "T1", day=3, test_result="Positive ", test_date="2021-03-02"),
        make_record(2, 2, "T2", day=3, test_result="NEGATIVE", test_date="2021-03-09"),
        make_record(2, 3, "7", day=3, test_result="Negative"),
        # Sheet 3, 4 March: a roster.
        make_record(
            3,
            1,
            None,
            ADA,
            day=4,
            date_of_birth="1/2/1960",
            city="Elm",
            patient_id="P1",
        ),
        make_record(3, 2, None, ADDA, day=4, zip="12345", patient_id="P1"),
        make_record(3, 3, None, BO, day=4, phone=PHONE),
        make_record(3, 4, None, CY, day=4, phone="(555) 010 0001"),
        # Sheet 4, 9 March: corrections. T2 belongs to a younger person with the same name.
        make_record(4, 1, "T1", day=9, test_result="Invalid"),
        make_record(4, 2, "T2", ADA, day=9, date_of_birth="2011-07-08"),
    ]
    return stage(records(spark, *rows), "intake")


@pytest.fixture(scope="module")
def cleaned(intake):
    return stage(clean_records(intake), "cleaned")


@pytest.fixture(scope="module")
def typed(cleaned):
    return stage(analysis.cast_report_columns(report.build_report(cleaned)), "typed")


def test_coalesce_merge(spark):
    existing_rows = [("T1", "Gym", "Ada"), ("T2", None, "Bo"), ("T3", None, None)]
    new_rows = [
        ("T1", "Lab", "Positive"),
        ("T2", "Lab", None),
        ("t3", "Lab", "Negative"),
    ]
    assert_rows_equal(
        coalesce_merge(
            spark.createDataFrame(
                existing_rows, "order_id string, place string, name string"
            ),
            spark.createDataFrame(
                new_rows, "order_id string, place string, result string"
            ),
        ),
        "*",
        ("T1", "both", "Gym", "Ada", "Positive"),
        ("T2", "both", "Lab", "Bo", None),
        ("T3", "existing", None, None, None),
        ("t3", "new", "Lab", None, "Negative"),
    )


def test_schema_alignment_steps(spark):
    name_aliases = [("first-name", ["First"]), ("last-name", ["Last"])]
    catalog = Catalog(
        [("tube-number", ["ID", "Tube"]), ("city", ["City"]), *name_aliases]
    )
    sheet_rows = [
        (
            "b.xlsx",
            0,
            "Tab",
            2,
            make_march_timestamp(1),
            ["Tube", "tube", None, "City"],
            ["T1", "x", "y"],
        ),
        (
            "a.xlsx",
            10,
            "Tab",
            2,
            make_march_timestamp(2),
            ["ID", "Tube"],
            ["T2", "shadowed", "beyond"],
        ),
        ("a.xlsx", 9, "Tab", 2, make_march_timestamp(2), ["City", "ID"], ["Elm", "T3"]),
    ]
    sheet_rows_df = spark.createDataFrame(table("sheet_rows", sheet_rows))
    assert_rows_equal(
        align.standardize_headers(sheet_rows_df, catalog),
        "sheet_index headers",
        (0, ("ID", "tube", None, "City")),
        (10, ("ID", "ID")),
        (9, ("City", "ID")),
    )
    assert_rows_equal(
        align.drop_unknown_columns(sheet_rows_df, catalog),
        "headers cells",
        (("Tube", "City"), ("T1", None)),
        (("ID", "Tube"), ("T2", "shadowed")),
        (("City", "ID"), ("Elm", "T3")),
    )
    aligned_df = align.number_sheets(align.align_sheets(sheet_rows_df, catalog))
    assert_rows_equal(
        aligned_df,
        "sheet_seq order_id city",
        (1, "T3", "Elm"),
        (2, "T2", None),
        (3, "T1", None),
    )


def test_latest_value_report(cleaned):
    assert_rows_equal(
        report.build_latest_value_report(cleaned),
        "order_id test_result corrected_fields",
        ("T1", "Invalid", 1),
        ("T2", "NEGATIVE", 0),
        ("007", None, 0),
    )


def test_birth_date_disambiguates_people_with_same_name(cleaned):
    assert_rows_equal(
        report.build_birth_date_report(cleaned),
        "order_id city phone person_matched",
        ("T1", "Elm", None, True),
        ("T2", None, None, False),
        ("007", None, PHONE, True),
    )


def test_normalized_id_report_uses_canonical_ids_and_flags_name_conflicts(
    spark, cleaned
):
    mistyped_df = records(
        spark, make_record(0, 1, " t1", ADA), make_record(0, 2, "t2", CY)
    )
    assert_rows_equal(
        report.build_normalized_id_report(cleaned.union(mistyped_df)),
        "order_id first_name test_result names_disagree",
        ("T1", "Ada", "Positive ", False),
        ("T2", "Cy", "NEGATIVE", True),
        ("007", "Bo", "Negative", False),
    )


def test_order_history(cleaned):
    march_1, march_3, march_9 = (
        make_march_timestamp(day).timestamp() for day in (1, 3, 9)
    )
    assert_rows_equal(
        incremental.order_history(cleaned).filter("order_id LIKE 'T_'"),
        "order_id version_no valid_from valid_to test_result date_of_birth",
        ("T1", 1, march_1, march_3, None, None),
        ("T1", 2, march_3, None, "Positive ", None),
        ("T2", 1, march_1, march_3, None, None),
        ("T2", 2, march_3, march_9, "NEGATIVE", None),
        ("T2", 3, march_9, None, "NEGATIVE", "2011-07-08"),
    )


def test_deduplication_keeps_first_row_and_reports_lost_values(cleaned):
    deduplicated_df = audits.dedup_keep_first(cleaned).filter("sheet_seq = 1")
    assert_rows_equal(
        deduplicated_df,
        "row_no entry_count email",
        (1, 2, None),
        (3, 1, None),
        (4, 1, None),
    )
    lost_values_df = audits.values_lost_to_duplicates(cleaned)
    assert_rows_equal(
        lost_values_df, "*", (1, 2, "email", "lost@example.org", "order", "T1", *ADA)
    )


def test_lineage(cleaned):
    assert_rows_equal(
        audits.report_lineage(cleaned).filter("order_id = '007'"),
        "field_name cell_value origin sheet_seq row_no",
        ("first_name", "Bo", "order", 1, 4),
        ("last_name", "Reed", "order", 1, 4),
        ("collection_date", "soon", "order", 1, 4),
        ("phone", PHONE, "person", 3, 3),
    )


def test_order_and_birth_date_conflicts(cleaned):
    order_conflicts_df = audits.order_conflicts(cleaned)
    assert_rows_equal(
        order_conflicts_df, "*", ("T1", "test_result", 2, "Positive ", "Invalid", 4, 1)
    )
    birth_date_conflicts_df = audits.birth_date_conflicts(cleaned)
    assert_rows_equal(
        birth_date_conflicts_df,
        "*",
        (*ADA, 2, date(1960, 1, 2), date(2011, 7, 8), 2, 2),
    )


def test_unreported_orders_and_people_without_orders(cleaned):
    assert_rows_equal(
        audits.unreported_orders(cleaned),
        "order_id reason test_result fragment_count first_sheet_seq first_row_no",
        ("7", "no_name", "Negative", 1, 2, 3),
    )
    assert_rows_equal(
        audits.people_without_orders(cleaned), "first_name last_name", ADDA, CY
    )


def test_row_reconciliation(intake):
    assert_rows_equal(
        audits.row_reconciliation(intake),
        "sheet_seq total_rows keyless_rows duplicate_rows reported_order_rows "
        "unreported_order_rows matched_person_rows unmatched_person_rows",
        (1, 5, 1, 1, 3, 0, 0, 0),
        (2, 3, 0, 0, 2, 1, 0, 0),
        (3, 4, 0, 0, 0, 0, 2, 2),
        (4, 2, 0, 0, 2, 0, 0, 0),
    )


def test_field_completeness(cleaned):
    assert_rows_equal(
        audits.field_completeness(cleaned).filter(
            "field_name RLIKE 'location|birth|email'"
        ),
        "field_name report_rows from_first_row from_later_sheets from_person still_null",
        ("test_location", 3, 2, 0, 0, 1),
        ("date_of_birth", 3, 0, 1, 1, 1),
        ("email", 3, 0, 0, 0, 3),
    )


def test_report_diff(cleaned):
    old_df = report.build_report(cleaned.filter("sheet_seq < 3 AND order_id != 'T2'"))
    new_df = report.build_report(cleaned.filter("NOT order_id <=> '007'"))
    assert_rows_equal(
        audits.diff_reports(old_df, new_df),
        "*",
        ("T1", "changed", "patient_id,date_of_birth,city", "Positive ", "Positive "),
        ("T2", "added", None, None, "NEGATIVE"),
        ("007", "removed", None, None, None),
    )


def test_typed_report_and_derived_metrics(typed):
    monday = date(2021, 3, 1)
    friday = date(2021, 3, 5)
    assert_rows_equal(
        typed,
        "order_id collected_on born_on outcome unreadable_dates",
        ("T1", monday, date(1960, 1, 2), "positive", 0),
        ("T2", friday, date(2011, 7, 8), "negative", 0),
        ("007", None, None, None, 1),
    )
    assert_rows_equal(
        analysis.positivity_by_location(typed),
        "test_location week_start order_count name_count no_result int(100*positivity)",
        ("Gym", monday, 2, 1, 0, 50),
        (None, None, 1, 1, 1, None),
    )
    assert_rows_equal(analysis.turnaround_quantiles(typed), "*", ("Gym", 2, 1, 4, 4))
    assert_rows_equal(
        analysis.person_test_history(typed),
        "order_id test_no days_since_previous previous_outcome last_positive_on",
        ("T1", 1, None, None, None),
        ("T2", 2, 4, "positive", monday),
    )


def test_orders_awaiting_results(intake):
    assert_rows_equal(
        analysis.orders_awaiting_results(intake),
        "order_id days_waiting likely_order_id likely_result",
        ("007", 8, "7", "Negative"),
    )


def test_identity_resolution_and_household_grouping(cleaned):
    assert_rows_equal(
        identity.identity_clusters(cleaned),
        "*",
        (*ADA, *ADA, 2),
        (*ADDA, *ADA, 2),
        (*BO, *BO, 1),
        (*CY, *CY, 1),
    )
    assert_rows_equal(
        identity.build_identity_report(cleaned),
        "order_id zip extra_fields",
        ("T1", "12345", 1),
        ("T2", "12345", 1),
        ("007", None, 0),
    )
    assert_rows_equal(
        identity.build_household_groups(cleaned),
        "*",
        (*ADA, *ADA, 1, 1),
        (*ADDA, *ADDA, 1, 0),
        (*BO, *BO, 2, 0),
        (*CY, *BO, 2, 0),
    )


def test_detects_column_shifted_down_one_row(spark):
    people = list(enumerate((first_name, "Reed") for first_name in "ABCDE"))
    aligned_rows = [
        make_record(1, n, None, name, ssn=f"S{n}", phone=f"P{n}") for n, name in people
    ]
    shifted_rows = [
        make_record(2, n, None, name, ssn=f"S{n - 1}", phone=f"P{n}")
        for n, name in people
    ]
    # Without a third sheet to break the tie, the first would look just as shifted as the second.
    tiebreaker_rows = [
        make_record(3, 2 * n, None, name, ssn=f"S{n}") for n, name in people
    ]
    misaligned_df = profiling.find_misaligned_columns(
        records(spark, *aligned_rows, *shifted_rows, *tiebreaker_rows)
    )
    assert_rows_equal(misaligned_df, "*", (2, "ssn", 0, 4, 0))
