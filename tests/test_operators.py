"""Tests comparing the generic operators with brute-force results on multi-partition input."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, groupby

import pytest
from pyspark.sql.functions import col, spark_partition_id

from sheetfold.operators import joins
from sheetfold.operators.components import connected_components
from sheetfold.operators.joins import (
    anti_join,
    many_to_many_join,
    equi_join,
    lookup,
    semi_join,
)
from sheetfold.operators.near_text import join_within_one_edit
from sheetfold.operators.ordered import (
    forward_asof_join,
    with_row_number_and_previous_values,
    with_preceding_totals,
)
from sheetfold.operators.similar_sets import digest, find_similar_sets
from tests.support.compare import to_row_multiset, edit_distance, rows
from tests.support.records import make_march_timestamp

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def dice():
    return random.Random(7)


def test_null_join_keys_match_only_in_same_column(spark):
    left_df = spark.createDataFrame(
        [("a", None), (None, "a"), ("", None)], "x string, y string"
    )
    right_df = spark.createDataFrame(
        [("a", None, 1), ("a", None, 2)], "x string, y string, n int"
    )
    assert to_row_multiset(equi_join(left_df, right_df, ["x", "y"])) == to_row_multiset(
        right_df
    )
    assert rows(semi_join(left_df, right_df, ["x", "y"])) == [("a", None)]
    assert anti_join(left_df, right_df, ["x", "y"]).count() == 2


def test_row_numbers_and_previous_values_span_partitions(spark, dice):
    input_rows = [
        (
            dice.choice(["hot"] * 8 + ["a", None]),
            index,
            index if dice.random() < 0.01 else None,
        )
        for index in range(600)
    ]
    expected = []
    for _, group in groupby(
        sorted(input_rows, key=lambda row: str(row[0])), lambda row: row[0]
    ):
        last_non_null = None
        for row_number, row in enumerate(group, start=1):
            expected.append((*row, last_non_null, row_number))
            last_non_null = last_non_null if row[2] is None else row[2]
    df = spark.createDataFrame(input_rows, "key string, at int, mark int")
    assert to_row_multiset(
        with_row_number_and_previous_values(df, ["key"], ["at"], "n", last=col("mark"))
    ) == Counter(expected)


def test_asof_join_selects_first_event_by_time_and_tiebreaker(spark, dice):
    def generate_rows():
        return [
            (dice.choice("aaab"), make_march_timestamp(dice.randint(1, 30)), n - 50)
            for n in range(100)
        ]

    probes = generate_rows()
    events = generate_rows()
    schema = "key string, at timestamp, id bigint"
    expected = {
        probe_id: min(
            [e[1:] for e in events if e[0] == key and e[1] >= ts], default=(None, None)
        )[1]
        for key, ts, probe_id in probes
    }
    dfs = [spark.createDataFrame(side, schema) for side in (probes, events)]
    joined_df = forward_asof_join(*dfs, ["key"], col("at"), "at", "id")
    assert dict(rows(joined_df.select("id", "event.id"))) == expected


def test_fuzzy_join_finds_all_pairs_within_one_edit(spark, dice):
    def apply_random_edits(text):
        for _ in range(dice.randint(0, 2)):
            pos = dice.randint(0, len(text))
            text = (
                text[:pos]
                + dice.choice(["", "a", "🙂"])
                + text[pos + dice.randint(0, 1) :]
            )
        return text

    base_strings = [
        "".join(dice.choices("abé🙂 ", k=size))
        for size in (0, 1, 2, 7, 15, 16, 17, 33, 90)
    ]
    probes, targets = (
        {apply_random_edits(base) for base in base_strings for _ in range(25)}
        for _ in range(2)
    )
    pairs = [(a, b, edit_distance(a, b)) for a in probes for b in targets]
    joined_df = join_within_one_edit(
        spark.createDataFrame(zip(probes), "a string"),
        "a",
        spark.createDataFrame(zip(targets), "b string"),
        "b",
    )
    assert to_row_multiset(joined_df) == Counter(pair for pair in pairs if pair[2] <= 1)


def test_running_totals_span_partitions_of_hot_key(spark):
    input_rows = [
        (["hot", "hot", None, f"k{n % 7}"][n % 4], n, n % 5) for n in range(400)
    ]
    df = spark.createDataFrame(input_rows, "key string, n long, amount long")
    totals_df = with_preceding_totals(df, ["key"], ["n"], before=col("amount"))
    totals, expected = Counter(), Counter()
    for key, n, amount in input_rows:
        expected[key, n, amount, totals[key]] += 1
        totals[key] += amount
    rows_with_partition = to_row_multiset(
        totals_df.withColumn("task", spark_partition_id())
    )
    assert Counter(row[:-1] for row in rows_with_partition) == expected
    assert len({row[-1] for row in rows_with_partition if row[0] == "hot"}) > 1


@pytest.mark.parametrize("limit", [2, 100])
def test_lookup_matches_left_join_above_and_below_broadcast_threshold(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", limit)
    lookup_df = spark.createDataFrame(
        [("a", 9), (None, 8), ("b", 2), ("c", 1)], "key string, n long"
    )
    keys_df = spark.createDataFrame(
        [("a",), ("a",), (None,), ("b",), ("z",)], "key string"
    )
    expected = {("a", 9): 2, (None, 8): 1, ("b", 2): 1, ("z", None): 1}
    assert to_row_multiset(lookup(keys_df, lookup_df, "key", load="n")) == expected


def test_many_to_many_join_spreads_hot_key_across_partitions(spark):
    key_expr = "CASE WHEN id % 4 > 0 THEN 'hot' WHEN id % 3 > 0 THEN string(id % 40) END AS key"
    left_df = spark.range(200, numPartitions=1).selectExpr(key_expr, "id AS line")
    right_df = spark.range(100, numPartitions=1).selectExpr(
        key_expr, "id div 2 AS answer"
    )
    joined_df = many_to_many_join(left_df, right_df, ["key"], block_rows=10)
    assert to_row_multiset(joined_df) == to_row_multiset(
        equi_join(left_df, right_df, ["key"])
    )
    partition_sizes = to_row_multiset(joined_df.select(spark_partition_id()))
    assert (
        len(partition_sizes) == 8
        and max(partition_sizes.values()) < partition_sizes.total() / 4
    )


@pytest.mark.parametrize("block_size", [100, 10_000])
def test_connected_components_handles_long_chains_and_large_stars(
    spark, dice, block_size
):
    nodes = dice.sample([f"{number:04}" for number in range(900)], 900)
    chain = nodes[:500]
    star = nodes[500:800]
    paired_nodes = nodes[800:]
    groups = [chain, star, *zip(paired_nodes[::2], paired_nodes[1::2])]
    edges = [*zip(chain, chain[1:]), *[(star[0], node) for node in star], *groups[2:]]
    edges_df = spark.createDataFrame(edges + edges[:9], "a string, b string")
    components_df = connected_components(edges_df, block_size)
    labels = [
        (node, min(group)) for group in groups for node in group if node != min(group)
    ]
    assert to_row_multiset(components_df) == Counter(labels)


def test_find_similar_sets_is_exact_with_duplicates_and_common_element(spark, dice):
    sets = []
    for size in (2, 3, 4, 5, 9, 10, 20, 40):
        base = dice.sample(range(1, 80), size)
        sets += [
            {0, *base[dice.randint(0, 3) :], dice.choice([0, 0, 81, 82])}
            for _ in range(9)
        ]
    sets += [sets[-1]] * 150
    expected = [
        (a, b, len(set_a & set_b), len(set_a | set_b))
        for (a, set_a), (b, set_b) in combinations(enumerate(sets), 2)
        if len(set_a & set_b) >= max(3, Fraction(4, 5) * len(set_a | set_b))
    ]
    members = [
        (set_id, str(element))
        for set_id, elements in enumerate(sets)
        for element in elements
    ]
    members_df = spark.createDataFrame(members, "set_id bigint, element string")
    pairs_df = find_similar_sets(
        members_df.withColumn("element", digest(col("element"))), Fraction(4, 5), 3
    )
    assert to_row_multiset(pairs_df) == Counter(expected)
