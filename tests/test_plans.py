"""Tests for the physical plan properties needed to scale to large inputs."""

import random
import re
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, expr, lit, sha2, when

from sheetfold.operators.merge import enrich_orders
from sheetfold.operators.similar_sets import digest, find_similar_sets
from sheetfold.plans import search
from sheetfold.plans.search import search_per_list
from sheetfold.queries import get_named_queries
from sheetfold.schema import NAME_FIELDS
from sheetfold.session import DEFAULT_SPARK_CONF, apply_default_conf
from sheetfold.streaming.alerts import NameWatch
from tests.support.compare import to_row_multiset
from tests.support.records import make_record, records, requests


def get_query_plan(df, capsys, mode="formatted"):
    capsys.readouterr()
    df.explain(mode)
    return capsys.readouterr().out


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("clean_records", 0),
        ("align_sheets", 0),
        ("dedup_keep_first", 1),
        ("consolidate_orders", 2),
        ("sort_report", 7),
        ("report_lineage", 6),
    ],
)
def test_core_plans_stay_in_jvm_with_expected_shuffle_count(
    spark, small_tables, many_partitions, capsys, name, shuffles
):
    plan = get_query_plan(get_named_queries()[name](spark, small_tables), capsys)
    assert not re.search(
        "Python|InArrow|InPandas|Cartesian|NestedLoop|SinglePartition", plan
    )
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == shuffles


def test_both_merge_steps_reduce_before_shuffle(spark, small_tables, capsys):
    plan = get_query_plan(
        get_named_queries()["consolidate_orders"](spark, small_tables), capsys
    )
    assert "row_number(), 1, Partial" in plan and "partial_min" in plan


def test_columns_are_pruned_through_the_merge(spark, small_tables, capsys):
    plan = get_query_plan(
        get_named_queries()["turnaround_quantiles"](spark, small_tables), capsys
    )
    scans = re.findall("ReadSchema: (.*)", plan)
    assert scans and all(scan.count(":") == 8 for scan in scans)


def test_sets_sharing_only_frequent_elements_are_not_paired(spark):
    # Comparing all pairs of these sets would take five billion comparisons.
    unique_element = col("id").cast("string")
    elements = explode(array(unique_element, *map(lit, "wxyz"))).alias("element")
    members_df = spark.range(100_000).select(col("id").alias("set_id"), elements)
    members_df = members_df.withColumn("element", digest(col("element")))
    assert find_similar_sets(members_df, Fraction(4, 5), 3).isEmpty()


@pytest.fixture
def one_order_on_every_list(spark):
    # Joining every record to every list would produce a billion rows.
    record_df = records(spark, make_record(1, 2, "PENDING", ("Anonymous", "Walkin")))
    request_df = requests(spark, "anonymous walkin")
    return (
        record_df.withColumn("sheet_seq", expr("explode(sequence(1L, 100000L))")),
        request_df.withColumn("list_id", expr("explode(sequence(1L, 10000L))")),
    )


def test_placeholder_order_rows_are_pruned_before_list_join(one_order_on_every_list):
    assert search_per_list(*one_order_on_every_list).count() == 10_000


def test_placeholder_order_rows_with_two_names_are_pruned(spark):
    # Each list requests both names plus a unique one, so no two lists select the same rows.
    names = [("Anonymous", "Walkin"), ("Ada", "Stone")]
    pair_df = records(
        spark, *[make_record(1, n, "PENDING", name) for n, name in enumerate(names)]
    )
    shared_names_df = pair_df.withColumn(
        "sheet_seq", expr("explode(sequence(1L, 100000L))")
    )
    sheet_seq = col("sheet_seq")
    unique_names_df = shared_names_df.where(
        "row_no = 1 AND sheet_seq <= 10000"
    ).withColumns(
        {
            "sheet_seq": sheet_seq + 100_000,
            "last_name": sheet_seq.cast("string"),
            "city": lit("Own"),
        }
    )
    requests_df = requests(spark, "anonymous walkin", "ada stone", "ada own")
    requests_df = requests_df.withColumn(
        "list_id", expr("explode(sequence(1L, 10000L))")
    )
    requests_df = requests_df.withColumn(
        "last_name", expr("if(line_no = 3, string(list_id), last_name)")
    )
    result_df = search_per_list(
        shared_names_df.union(unique_names_df), requests_df
    ).select("first_name", "city")
    assert to_row_multiset(result_df) == {("Anonymous", "Own"): 10_000}


def test_search_handles_placeholder_name_after_another_name_in_every_sheet(spark):
    # List n requests the placeholder and the name preceding it in sheet n, so deduplication
    # drops that sheet's placeholder row for that list.
    sheet_seq = col("sheet_seq").cast("string")
    names = [("Ada", None), ("Anonymous", "Walkin")]
    pair_df = records(
        spark, *[make_record(1, n, "PENDING", name) for n, name in enumerate(names)]
    )
    sheets_df = pair_df.withColumn(
        "sheet_seq", expr("explode(sequence(1L, 20000L))")
    ).withColumns(
        {
            "last_name": coalesce("last_name", sheet_seq),
            "city": when(col("row_no") == 1, sheet_seq),
        }
    )
    requests_df = requests(spark, "anonymous walkin", "ada own")
    requests_df = requests_df.withColumn(
        "list_id", expr("explode(sequence(1L, 20000L))")
    )
    requests_df = requests_df.withColumn(
        "last_name", expr("if(line_no = 2, string(list_id), last_name)")
    )
    result_df = search_per_list(sheets_df, requests_df).select("first_name", "city")
    assert to_row_multiset(result_df) == {("Ada", "2"): 1, ("Anonymous", "1"): 19_999}


def test_pruning_rows_of_frequent_name_preserves_results(spark, monkeypatch):
    rng, input_rows = random.Random(4), []
    surnames = [f"Name{number}" for number in range(12)]
    for sheet in range(80):
        sheet_surnames = rng.sample(["Walkin", *rng.sample(surnames, 2)], 3)
        for row, surname in enumerate([rng.choice(surnames), *sheet_surnames]):
            values = {
                field: f"{sheet}/{row}"
                for field in ("city", "zip")
                if rng.random() < 0.4
            }
            input_rows.append(
                make_record(sheet, row, "PENDING", ("Ada", surname), **values)
            )
    requests_df = requests(
        spark, *[f"ada {surname}" for surname in ["Walkin", *surnames]]
    )
    requests_df = requests_df.withColumn("list_id", expr("explode(sequence(1L, 200L))"))
    requests_df = requests_df.where(
        "line_no = 1 OR pmod(hash(list_id, line_no), 8) = 0"
    )
    unpruned = to_row_multiset(
        search_per_list(records(spark, *input_rows), requests_df)
    )
    monkeypatch.setattr(search, "FEW_ROWS", 0)
    assert (
        to_row_multiset(search_per_list(records(spark, *input_rows), requests_df))
        == unpruned
    )


def test_redundant_row_still_suppresses_later_duplicates_in_sheet(spark):
    ada, bo = ("Ada", "Stone"), ("Bo", "Reed")
    input_rows = [
        make_record(1, 1, "T1", ada),
        make_record(2, 1, "T1", ada),
        make_record(2, 2, "T1", bo, city="Elm"),
    ]
    result_df = search_per_list(
        records(spark, *input_rows), requests(spark, "ada stone", "bo reed")
    )
    assert to_row_multiset(result_df.select("first_name", "city")) == {("Ada", None): 1}


def test_placeholder_order_alerts_once_per_watchlist(one_order_on_every_list, tmp_path):
    batch_df, watchlists_df = one_order_on_every_list
    job = NameWatch(str(tmp_path), watchlists_df)
    job.process(job.prepare(batch_df), 0)
    assert job.alerts.read().where("sheet_seq = 1").count() == 10_000


def test_default_conf_preserves_explicit_settings(spark):
    explicit_key, default_key = list(DEFAULT_SPARK_CONF)[-2:]
    session = spark.newSession()
    session.conf.set(explicit_key, "7")
    assert [
        apply_default_conf(session).conf.get(key) for key in (explicit_key, default_key)
    ] == ["7", DEFAULT_SPARK_CONF[default_key]]


def test_placeholder_name_triggers_adaptive_skew_join(
    spark, configure, many_partitions, capsys
):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    name = when(col("id") % 3 == 0, "Walkin").otherwise(
        (col("id") % 500).cast("string")
    )
    orders_df = spark.range(30_000, numPartitions=8).withColumns(
        {
            "first_name": name,
            "last_name": name,
            "city": sha2(col("id").cast("string"), 256),
        }
    )
    report_df = enrich_orders(
        orders_df, orders_df.groupBy(*NAME_FIELDS).agg(F.min("city").alias("city"))
    )
    assert len(report_df.collect()) == 30_000
    assert "skew=true" in get_query_plan(report_df, capsys, "simple")
