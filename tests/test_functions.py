"""Tests that column expressions match Python's string and date semantics."""

import sys
import unicodedata
from datetime import UTC, date, datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from sheetfold.functions import dates, shapes, text, wide
from sheetfold.operators.clean import normalize_names


def apply_column_function(spark, function, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function(col("value"))).collect()]


def normalize_last_names(spark, names):
    df = spark.createDataFrame(zip(names, names), "first_name string, last_name string")
    return [row.last_name for row in normalize_names(df).collect()]


def assert_function_outputs(spark, function, cases, data_type="string"):
    assert (
        dict(zip(cases, apply_column_function(spark, function, cases, data_type)))
        == cases
    )


def test_whitespace_characters_match_python_isspace():
    assert set(text.WHITE_SPACE) == {
        c for c in map(chr, range(sys.maxunicode + 1)) if c.isspace()
    }


def test_names_are_stripped_and_capitalized(spark):
    cases = {
        "  mary ANN ": "Mary ann",
        "McDONALD": "Mcdonald",
        "jean-LUC": "Jean-luc",
        "\tO'BRIEN\N{NO-BREAK SPACE}": "O'brien",
        "éLODIE": "Élodie",
        "ßa": "Ssa",
        "ǆa": "ǅa",
        "ΑΣ": "Ας",
        "İX": "İx",
        " ": None,
        "": None,
        None: None,
    }
    assert normalize_last_names(spark, cases) == list(cases.values())


def test_capitalization_matches_python_for_all_cased_letters(spark):
    letters = [c for c in map(chr, range(sys.maxunicode + 1)) if c.lower() != c.upper()]
    names = [f"{letter}A{letter}" for letter in letters]
    assert normalize_last_names(spark, names) == [name.capitalize() for name in names]


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.text("aB'Σİß\N{ZERO WIDTH SPACE}" + text.WHITE_SPACE, max_size=8),
        min_size=50,
    )
)
def test_normalization_matches_python_for_arbitrary_whitespace(spark, lines):
    names = [line.strip().capitalize() or None for line in lines]
    assert normalize_last_names(spark, lines) == names
    assert apply_column_function(spark, text.fold_text, lines) == [
        " ".join(x.lower().split()) for x in lines
    ]


def test_full_name_keeps_separator_and_composite_keys_are_unique(spark):
    parts = [None, "", "-", "a", "1:a", "a b", "b"]
    pairs_df = spark.createDataFrame(
        [(a, b) for a in parts for b in parts], "a string, b string"
    )
    actual = pairs_df.select(
        "*", text.full_name("a", "b"), text.build_composite_key("a", "b")
    ).collect()
    assert all(name == f"{a or ''} {b or ''}" for a, b, name, _ in actual)
    assert len({key for *_, key in actual}) == len(actual)


def test_order_id_case_folding_is_ascii_only(spark):
    assert_function_outputs(
        spark,
        text.fold_order_id,
        {" 00tk10 ": "TK10", "é1": "é1", "000": None, " ": None},
    )


def test_parse_date_requires_supported_format_and_valid_date(spark):
    valid_dates = ["2021-03-04", " 2021-03-04 25:61:00\t", "3/4/2021", "03/04/2021"]
    fullwidth_date = "2021-03-0" + unicodedata.lookup("FULLWIDTH DIGIT FOUR")
    invalid_dates = [
        "2021-02-29",
        "2021-3-4",
        "1899-12-31",
        "2100-01-01",
        "0/4/2021",
        fullwidth_date,
    ]
    cases = dict.fromkeys(valid_dates, date(2021, 3, 4)) | dict.fromkeys(invalid_dates)
    assert_function_outputs(spark, dates.parse_date, cases)


def test_utc_day_ignores_session_time_zone(spark):
    timestamps = [
        datetime(year, 12, 31, 23, 59, 59, 999_999, UTC) for year in (1969, 2020)
    ]
    assert_function_outputs(
        spark, dates.utc_day, {ts: ts.date() for ts in timestamps}, "timestamp"
    )


def test_named_shape_requires_full_match(spark):
    cases = {
        "2021-13-45": "date",
        "(555) 010-0001": "phone",
        "5550100001\n": None,
        "a\n@b": "email",
        "a@b@c": None,
        "00501": "zip",
        " 00501": None,
        " " * 30_000: None,
    }
    assert_function_outputs(spark, shapes.named_shape, cases)


def test_outline_handles_long_strings(spark):
    assert_function_outputs(
        spark, shapes.outline, {"DX-100": "a-999", "word " * 6_000 + "7": "a 9"}
    )


def test_string_literals_round_trip_through_sql_parser(spark):
    values = [
        "it's",
        "back\\slash",
        "${env:HOME}",
        "{c}",
        "\\u0041",
        "line\nbreak",
        "🙂",
    ]
    assert spark.range(1).select(wide.string_array_literal(values)).first()[0] == values
