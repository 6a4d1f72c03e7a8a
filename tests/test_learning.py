"""Tests for the ML models, using holdout data and injected errors."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct

from sheetfold.learning import dislocation, headers, matching, people, repair
from sheetfold.learning.people import (
    generate_candidate_pairs,
    build_resolved_people_report,
)
from sheetfold.plans.headers import find_unknown_headers
from sheetfold.plans.report import build_report, get_reportable_orders
from sheetfold.queries import learned, sql
from sheetfold.queries.dataset import Dataset
from sheetfold.sources.catalog import KEY_MARKERS, Catalog
from sheetfold.storage.scratch import stage
from sheetfold.storage.versions import read_published
from tests.support.compare import assert_frame_equal, to_row_multiset, rows, run_sql
from tests.support.odd_tables import table
from tests.support.records import make_march_timestamp, make_record, records

SYNTHETIC_FIELDS = [
    "order_id",
    "last_name",
    "date_of_birth",
    "phone",
    "test_result",
    "zip",
]


@pytest.fixture(scope="module")
def data(spark, medium_tables):
    return Dataset(spark, medium_tables)


def test_header_mapping_is_accurate_on_holdout_sheets(
    spark, data, medium_tables, tmp_path
):
    sheets_df = data.table("sheet_rows")
    cutoff = learned.SHEETS_HOLDOUT_START
    predictions_df = headers.run_header_mapping(
        sheets_df, data.catalog(), cutoff, str(tmp_path)
    )
    metrics = read_published(spark, f"{tmp_path}/quality").first()
    assert metrics.columns > 200 and metrics.accuracy > 0.85
    assert (
        predictions_df.filter("confidence BETWEEN 0 AND 1").count()
        == predictions_df.count()
    )

    populated_columns_sql = f"""SELECT DISTINCT file_path, sheet_index, column_no
        FROM (SELECT *, generate_subscripts(cells, 1) AS column_no FROM sheet_rows)
        WHERE cells[column_no] NOT IN ({sql.MISSING_TOKEN_LITERALS})"""
    assert_frame_equal(
        predictions_df.select(*headers.COLUMN_KEY),
        run_sql(medium_tables, populated_columns_sql),
    )

    marker_by_header = dict(
        rows(headers.suggest_aliases(predictions_df).select("header_text", "marker"))
    )
    misspelled = find_unknown_headers(sheets_df, data.catalog()).dropna().collect()
    matches = [
        row
        for row in misspelled
        if marker_by_header.get(row.header_text) == row.suggested_marker
    ]
    assert len(matches) > 0.7 * len(misspelled) > 5


def test_column_features_normalize_each_cell_once_and_shuffle_once(spark, capsys):
    cells = [[" Yes", "yes", "12"], ["N/A", "YES\t", None]]
    input_rows = [
        ("a.xlsx", 0, "Tab", n, make_march_timestamp(1), [], row)
        for n, row in enumerate(cells)
    ]
    features_df = headers.build_column_features(
        spark.createDataFrame(table("sheet_rows", input_rows))
    )
    features_df.explain()
    plan = capsys.readouterr().out
    assert [plan.count(step) for step in ("lower(", "regexp_replace(", "Exchange")] == [
        1,
        1,
        1,
    ]
    features = {row.column_no: row.features for row in features_df.collect()}
    assert features[1] == features[2]
    assert [features[column].numNonzeros() for column in (1, 3)] == [5, 3]


def test_header_predictions_are_null_without_training_columns(spark, odd_tables):
    dataset = Dataset(spark, odd_tables)
    predictions_df = headers.predict_markers(
        dataset.table("sheet_rows"), dataset.catalog(), make_march_timestamp(1)
    )
    assert set(
        to_row_multiset(predictions_df.select("predicted_marker", "confidence"))
    ) == {(None, None)}


def test_pair_scores_are_accurate_symmetric_and_ignore_holdout_labels(
    spark, data, tmp_path
):
    pairs_df = data.table("reviewed_pairs")
    cutoff = learned.PAIRS_HOLDOUT_START
    scores_df = matching.run_pair_scoring(pairs_df, cutoff, str(tmp_path))
    metrics = read_published(spark, f"{tmp_path}/quality").first()
    assert (
        metrics.pairs > 100
        and min(metrics.precision, metrics.recall, metrics.accuracy) > 0.9
    )

    flipped_label = col("same_person") == (col("queued_at") < cutoff)
    changes = {
        "record_a": col("record_b"),
        "record_b": col("record_a"),
        "same_person": flipped_label,
    }
    rescored_df = matching.score_pairs(pairs_df.withColumns(changes), cutoff)
    assert to_row_multiset(rescored_df.drop("same_person")) == to_row_multiset(
        scores_df.drop("same_person")
    )


def test_pair_scores_are_null_with_single_class_training_data(data):
    pairs_df = data.table("reviewed_pairs").filter("same_person")
    scores_df = matching.score_pairs(pairs_df, learned.PAIRS_HOLDOUT_START)
    assert set(to_row_multiset(scores_df.select("match_score", "predicted_same"))) == {
        (None, None)
    }


def test_missing_values_never_match(spark):
    entries = [
        dict.fromkeys(matching.PROFILE_FIELDS, value) for value in (None, "N/A", " ")
    ]
    pairs = table(
        "reviewed_pairs",
        [(1, make_march_timestamp(1), entry, entry, None) for entry in entries],
    )
    profiles_df = matching.with_profiles(spark.createDataFrame(pairs))
    assert not any(
        map(any, rows(profiles_df.selectExpr(*matching.MATCH_FEATURES.values())))
    )


def test_entity_resolution_separates_same_name_people_and_links_misspellings(
    spark, data
):
    # All personal data is synthetic.
    elder, younger, other = (
        {"date_of_birth": dob} for dob in ("1/2/1960", "7/8/2011", "5/6/1984")
    )
    cleaned_df = records(
        spark,
        make_record(
            1, 1, None, ("Ada", "Stone"), **elder, phone="555-010-0001", city="Elder"
        ),
        make_record(
            1,
            2,
            None,
            ("Ada", "Stone"),
            **younger,
            phone="555-019-9992",
            city="Younger",
        ),
        make_record(
            1, 3, None, ("Bruno", "Reed"), **other, phone="555-014-4443", city="Other"
        ),
        make_record(2, 1, "elder", ("Ada", "Stone"), date_of_birth="1960-01-02"),
        make_record(2, 2, "younger", ("Ada", "Stone"), **younger),
        make_record(2, 3, "either", ("Ada", "Stone")),
        make_record(2, 4, "typo", ("Bruno", "Reeed"), **other),
        make_record(2, 5, "bare", ("Bruno", "Reed")),
        make_record(2, 6, "stranger", ("Bruno", "Valentine"), **other),
    )
    report_df = build_resolved_people_report(
        cleaned_df, matching.Matcher.fit(data.table("reviewed_pairs"))
    )
    assert dict(rows(report_df.select("order_id", "city"))) == {
        "elder": "Elder",
        "younger": "Younger",
        "either": None,
        "typo": "Other",
        "bare": "Other",
        "stranger": None,
    }


@pytest.mark.parametrize("namesakes", [1, 300])
def test_records_with_typos_match_despite_more_complete_same_name_records(
    spark, data, namesakes
):
    # All personal data is synthetic.
    name = ("Ada", "Stone")
    same_name_records = [
        make_record(
            3,
            n,
            None,
            name,
            date_of_birth=f"{1900 + n % 59}-11-{20 + n % 9}",
            phone=f"777-{n:03}-{n * 31:04}",
            email=f"other{n}@example.org",
            zip=f"{20_000 + n}",
        )
        for n in range(namesakes)
    ]
    cleaned_df = records(
        spark,
        make_record(
            1,
            1,
            None,
            name,
            date_of_birth="1960-01-02",
            phone="555-010-0001",
            city="Own",
        ),
        make_record(
            2, 1, "typos", name, date_of_birth="1960-01-03", phone="555-010-0007"
        ),
        *same_name_records,
    )
    report_df = build_resolved_people_report(
        cleaned_df, matching.Matcher.fit(data.table("reviewed_pairs"))
    )
    assert rows(report_df.select("order_id", "city")) == [("typos", "Own")]


def create_profiles_df(spark, profiles):
    """Create a profiles DataFrame from a mapping of node ID to field values."""
    fields = ", ".join(f"{field}: string" for field in matching.PROFILE_FIELDS)
    return spark.createDataFrame(
        list(profiles.items()), f"node string, profile struct<{fields}>"
    )


def find_brute_force_matches(profiles_df, matcher):
    pairs_df = profiles_df.toDF("node", "a").crossJoin(
        broadcast(profiles_df.toDF("leader", "b"))
    )
    matches_df = pairs_df.filter("node < leader").filter(
        people._has_supporting_match() & (matcher.score() >= 0.5)
    )
    return set(map(frozenset, rows(matches_df.select("node", "leader"))))


def test_blocking_pairs_mistyped_or_swapped_names_without_birth_date(spark, data):
    # All personal data and typos are synthetic.
    profiles = {}
    for n, (first, last) in enumerate(
        [("adelaide", "stone"), ("bruno", "reed"), ("cleo", "park")]
    ):
        contacts = {
            "phone": f"{n}" * 10,
            "email": f"{last}@example.org",
            "street_1": f"{n} {last}",
        }
        name = {"first_name": first, "last_name": last}
        profiles[f"{n} roster"] = name | contacts | {"date_of_birth": f"19{n}0-01-02"}
        del contacts[list(contacts)[n]]
        profiles[f"{n} typo"] = name | contacts | {"first_name": f"{first}x"}
        profiles[f"{n} swapped"] = contacts | {"first_name": last, "last_name": first}
    profiles["phone only"] = {
        "first_name": "dorian",
        "last_name": "winters",
        "phone": "5550100001",
    }
    profiles["zip only"] = {
        "first_name": "dorian",
        "last_name": "wintars",
        "zip": "20001",
    }
    profiles_df = create_profiles_df(spark, profiles)
    matches = find_brute_force_matches(
        profiles_df, matching.Matcher.fit(data.table("reviewed_pairs"))
    )
    for error_type in ("typo", "swapped"):
        assert any({f"{n} roster", f"{n} {error_type}"} in matches for n in range(3))
    candidates = set(map(frozenset, rows(generate_candidate_pairs(profiles_df))))
    assert matches <= candidates and {"phone only", "zip only"} in candidates


def test_birth_date_typo_matches_among_many_profiles_with_same_name_and_year(spark):
    # All personal data and the typo are synthetic.
    name = {"first_name": "ada", "last_name": "stone"}
    profiles = {
        f"other {n}": name
        | {"date_of_birth": f"1960-{10 + n % 3}-{10 + n // 3}", "zip": f"{n}"}
        for n in range(2 * people.CROWD)
    }
    profiles["own"] = name | {"date_of_birth": "1960-01-02"}
    profiles["typo"] = name | {"date_of_birth": "1960-01-03"}
    features = ("first_name_same", "last_name_same", "date_of_birth_near")
    matcher = matching.Matcher(-5.0, dict.fromkeys(features, 2.0))
    profiles_df = create_profiles_df(spark, profiles)
    person_ids = dict(rows(people.resolve_people(profiles_df, matcher)))
    assert person_ids["own"] == person_ids["typo"] != person_ids["other 0"]
    candidates = set(
        map(frozenset, rows(generate_candidate_pairs(profiles_df, matcher)))
    )
    assert find_brute_force_matches(profiles_df, matcher) <= candidates


def test_candidate_pairs_are_bounded_for_placeholder_name(spark):
    # Comparing all pairs of these synthetic profiles would take five billion comparisons.
    field_exprs = dict.fromkeys(matching.PROFILE_FIELDS, "string(NULL)") | {
        "first_name": "'anonymous'",
        "last_name": "'walkin'",
        "date_of_birth": "string(date_add('1930-01-01', pmod(hash(id), 30000)))",
        "phone": "string(5550000000 + pmod(hash(id, 1), 10000000))",
    }
    profile = struct(
        *[F.expr(expr).alias(field) for field, expr in field_exprs.items()]
    )
    profiles_df = spark.range(100_000).select(col("id").cast("string"), profile)
    assert (
        generate_candidate_pairs(profiles_df.toDF("node", "profile")).count()
        < 20 * 100_000
    )


def test_entity_resolution_avoids_broadcast_joins(spark, monkeypatch, capsys):
    def explain_and_stage(df, label):
        df.explain()
        return stage(df, label)

    # Synthetic data, with enough same-name records to create an oversized block.
    name = ("Ada", "Stone")
    same_name_records = [
        make_record(
            1, n, None, name, date_of_birth=f"{1900 + n}-01-02", city=f"City {n}"
        )
        for n in range(2 * people.CROWD)
    ]
    cleaned_df = records(
        spark,
        *same_name_records,
        make_record(2, 1, "T1", name, date_of_birth="1907-01-02"),
    )
    monkeypatch.setattr(people, "stage", explain_and_stage)
    report_df = explain_and_stage(
        build_resolved_people_report(cleaned_df, matching.CONSERVATIVE_MATCHER),
        "report",
    )
    plans = capsys.readouterr().out
    assert "Join" in plans and "Broadcast" not in plans
    assert rows(report_df.select("order_id", "city")) == [("T1", "City 7")]


def test_entity_resolution_recovers_masked_patient_ids_better_than_name_join(data):
    orders_df = get_reportable_orders(data.cleaned()).filter("patient_id RLIKE '[0-9]'")
    true_ids = dict(rows(orders_df.select("order_id", "patient_id")))
    masked_df = data.cleaned().withColumn(
        "patient_id", F.expr("nvl2(order_id, NULL, patient_id)")
    )

    def count_by_correctness(report_df):
        predictions = rows(report_df.select("order_id", "patient_id").dropna())
        return Counter(
            true_ids[order] == patient
            for order, patient in predictions
            if order in true_ids
        )

    matcher = matching.Matcher.fit(data.table("reviewed_pairs"))
    by_name = count_by_correctness(build_report(masked_df))
    by_person = count_by_correctness(build_resolved_people_report(masked_df, matcher))
    assert by_person[True] >= by_name[True] and by_person[False] < by_name[False]


def generate_aligned_rows(count):
    """Generate synthetic rows with values in ``SYNTHETIC_FIELDS`` order."""
    rng = random.Random(3)
    return [
        [
            f"TK{number:05}",
            "".join(rng.choices("abcdefgh", k=7)),
            f"19{rng.randint(10, 99)}-03-1{rng.randint(0, 9)}",
            f"555-010-{number:04}",
            rng.choice(["Negative", "Positive"]),
            f"{rng.randint(10_000, 99_999)}",
        ]
        for number in range(count)
    ]


def test_shifted_rows_rank_as_most_anomalous(spark):
    cells = generate_aligned_rows(400)
    dropped_column_by_row = {7: 1, 90: 2, 300: 3}
    for row_index, column_index in dropped_column_by_row.items():
        del cells[row_index][column_index]
    row_dicts = [dict(zip(SYNTHETIC_FIELDS, row)) for row in cells]
    input_rows = [
        make_record(1, n, name=(None, row.pop("last_name")), **row)
        for n, row in enumerate(row_dicts)
    ]
    ranked_df = dislocation.rank_misaligned_rows(records(spark, *input_rows)).orderBy(
        "anomaly_rank"
    )
    actual = ranked_df.collect()
    assert [row.anomaly_rank for row in actual] == list(range(1, 401))
    assert {row.row_no for row in actual[:3]} == set(dropped_column_by_row)
    assert [row.misfit_cells > 0 for row in actual] == [True] * 3 + [False] * 397


def test_misplaced_values_are_flagged_in_high_cardinality_fields(spark):
    def generate_cells(field, count, word_id_expr):
        value_expr = f"translate(string({word_id_expr}), '0123456789', 'abcdefghij') AS cell_value"
        return spark.range(count).selectExpr(f"'{field}' AS field_name", value_expr)

    misplaced_df = generate_cells("last_name", 6_000, "id")
    cities_df = generate_cells("city", 180_000, "id % 6000")
    surnames_df = generate_cells("last_name", 180_000, "id + 6000")
    model = dislocation.CellModel(cities_df.union(surnames_df).union(misplaced_df))
    flagged_df = model.judge(misplaced_df).filter(
        col("fit") < dislocation.UNUSUAL_FIT_THRESHOLD
    )
    assert to_row_multiset(flagged_df.select("likely_field")) == {("city",): 6_000}


def test_repair_realigns_shifted_cells_and_flags_swaps_as_doubtful(spark):
    cells = generate_aligned_rows(400)
    expected = [(row.copy(), "intact") for row in cells]
    cells[1] = [*cells[1][:2], None, *cells[1][2:]]
    expected[1] = ([*expected[1][0], None], "repaired")
    del cells[2][2]
    expected[2] = ([*cells[2][:2], None, *cells[2][2:]], "repaired")
    cells[3][2:4] = cells[3][3], cells[3][2]
    expected[3] = (cells[3], "doubtful")
    cells[4].insert(5, None)
    expected[4] = ([*expected[4][0], None], "repaired")
    cells[5] += [None] * 16_000 + ["a note far out in the margin"]
    expected[5] = (cells[5], "intact")

    input_rows = [
        ("a.xlsx", 0, "Tab", n, make_march_timestamp(1), SYNTHETIC_FIELDS, row)
        for n, row in enumerate(cells)
    ]
    sheet_df = spark.createDataFrame(table("sheet_rows", input_rows))
    repaired_df = repair.repair_shifted_rows(
        sheet_df, Catalog((f, [f]) for f in SYNTHETIC_FIELDS)
    )
    assert rows(repaired_df.orderBy("row_no").select("cells", "status")) == expected


def test_repaired_report_skips_doubtful_rows_and_detects_headers_below_titles(spark):
    header = ["ID", "First", "Last"]
    input_rows = [
        (
            "a.xlsx",
            0,
            "repaired",
            2,
            make_march_timestamp(1),
            header,
            ["T1", "ada", "stone"],
        ),
        (
            "a.xlsx",
            0,
            "doubtful",
            3,
            make_march_timestamp(1),
            header,
            ["T2", "555-010-0001", "reed"],
        ),
        ("b.xlsx", 0, "intact", 2, make_march_timestamp(1), ["A title"], header),
        (
            "b.xlsx",
            0,
            "intact",
            3,
            make_march_timestamp(1),
            ["A title"],
            ["T2", "bo", "reed"],
        ),
    ]
    repaired_df = spark.createDataFrame(table("sheet_rows", input_rows))
    repaired_df = repaired_df.withColumnRenamed("sheet_name", "status")
    report_df = repair.build_repaired_report(
        repaired_df, Catalog(zip(KEY_MARKERS, zip(header)))
    )
    assert sorted(rows(report_df)) == [("T1", "Ada", "Stone"), ("T2", "Bo", "Reed")]


def test_repair_preserves_all_rows_and_values(spark, medium_tables):
    def collect_cell_values(df):
        values_expr = f"sort_array(filter(cells, cell -> cell NOT IN ({sql.MISSING_TOKEN_LITERALS})))"
        return to_row_multiset(
            df.selectExpr(
                "file_path", "sheet_index", "row_no", f"{values_expr} AS cells"
            )
        )

    repaired_df = learned.repair_shifted_rows(spark, medium_tables)
    assert collect_cell_values(repaired_df) == collect_cell_values(
        Dataset(spark, medium_tables).table("sheet_rows")
    )
    assert (
        0
        < repaired_df.filter("status != 'intact'").count()
        < 0.02 * repaired_df.count()
    )
