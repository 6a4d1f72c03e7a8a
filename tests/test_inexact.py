"""Tests for queries with no SQL equivalent, checked by brute force over the SQL report."""

from collections import Counter

import pytest

from sheetfold.queries import quality, search, sql
from tests.support.compare import to_row_multiset, edit_distance, rows, run_sql


@pytest.fixture(params=["odd_tables", "medium_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def select(folder, statement):
    return list(
        to_row_multiset(run_sql(folder, f"{sql.WITH_REPORT} {statement}")).elements()
    )


def test_fuzzy_search_finds_all_names_within_one_edit(spark, folder):
    def normalize(*parts):
        return " ".join(" ".join(parts).lower().split())

    lines = select(folder, "SELECT list_id, line_no, line_text FROM name_requests")
    lines = [(list_id, line_no, normalize(text)) for list_id, line_no, text in lines]
    expected = Counter()
    for order in select(
        folder, "SELECT order_id, first_name, last_name, test_result FROM report"
    ):
        name_variants = normalize(order[1], order[2]), normalize(order[2], order[1])
        for *line_key, text in lines:
            if (
                distance := min(
                    edit_distance(text, variant) for variant in name_variants
                )
            ) <= 1:
                expected[*line_key, *order, distance] += 1
    assert {row[-1] for row in expected} == {0, 1}
    assert to_row_multiset(search.tolerant_name_search(spark, folder)) == expected


def test_suggests_roster_names_that_are_swapped_or_one_edit_away(spark, folder):
    roster = set(
        select(
            folder,
            f"SELECT first_name, last_name FROM people WHERE {sql.HAS_FULL_NAME}",
        )
    )
    name_counts = Counter(select(folder, "SELECT first_name, last_name FROM report"))
    expected = Counter()
    for name in name_counts.keys() - roster:
        for candidate in roster:
            if name == candidate[::-1]:
                expected[*name, *candidate, "swapped", name_counts[name]] += 1
            elif sum(map(edit_distance, name, candidate)) == 1:
                expected[*name, *candidate, "one_edit", name_counts[name]] += 1
    assert expected
    assert to_row_multiset(search.unmatched_name_suggestions(spark, folder)) == expected


def test_cardinality_estimates_are_within_tolerance_and_counts_are_exact(spark, folder):
    month_expr = f"strftime({sql.to_utc_date('received_at')}, '%Y-%m') AS arrived"
    statement = f"""SELECT coalesce(arrived, 'all'), field_name, count(*), count(cell_value),
        count(DISTINCT cell_value) FROM {sql.unpivot_cells("cleaned", month_expr)}
        GROUP BY field_name, ROLLUP (arrived)"""
    exact = {row[:-1]: row[-1] for row in select(folder, statement)}
    estimates = {
        row[:-1]: row[-1]
        for row in rows(quality.approx_field_cardinality(spark, folder))
    }
    assert estimates == pytest.approx(exact, rel=0.05, abs=2)
    assert all(
        (estimate == 0) == (counts[-1] == 0) for counts, estimate in estimates.items()
    )
