"""Tests for near-duplicate grouping, using a brute-force pairwise comparison as the reference."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col

from sheetfold.llm.near_duplicates import (
    BottomK,
    drop_near_duplicates,
    group_near_duplicates,
)
from sheetfold.llm.tiles import find_edges_within_groups
from sheetfold.operators.components import connected_components, union_roots
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    lowered_words,
    generate_text,
)
from tests.support.compare import to_row_multiset, rows


def compute_brute_force_groups(texts, method):
    shingle_sets = []
    for words in map(lowered_words, texts):
        shingle_size = min(method.shingle_words, len(words))
        shingle_sets.append(set(zip(*[words[i:] for i in range(shingle_size)])))
    groups = list(range(len(texts)))
    for (left_id, left), (right_id, right) in combinations(enumerate(shingle_sets), 2):
        if left and len(left & right) >= method.threshold * len(left | right):
            low, high = sorted((groups[left_id], groups[right_id]))
            groups = [low if group == high else group for group in groups]
    return [
        (i, len(shingle_sets[i]), group, i == group) for i, group in enumerate(groups)
    ]


def make_edge_case_texts():
    rng = random.Random(2)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "two words"]
    for n_words in (12, 40, 150, 900):
        base_text = generate_text(rng, n_words)
        texts += [
            edited(rng, base_text, rng.randint(0, n_words // 9)) for _ in range(25)
        ]
    edit_chain = [generate_text(rng, 300)]
    for _ in range(15):
        edit_chain.append(edited(rng, edit_chain[-1], 6))
    shared_prefix = generate_text(rng, 70)
    texts += edit_chain + [
        f"{shared_prefix} {generate_text(rng, rng.randint(5, 60))}" for _ in range(40)
    ]
    for size in (5, 10, 100, 2000):
        words = [f"w{size}x{i}" for i in range(size + 1)]
        texts += [" ".join(words), " ".join(words[: size * 4 // 5 + 1])]
        texts.append(" ".join(words[size // 5 + 1 :]))
    rng.shuffle(texts)
    return texts


def assert_matches_brute_force(spark, method):
    texts = make_edge_case_texts()
    actual = group_near_duplicates(documents(spark, list(enumerate(texts))), method)
    assert sorted(rows(actual)) == compute_brute_force_groups(texts, method)


@pytest.mark.parametrize("method", [BottomK(), BottomK(3, Fraction(1, 2))])
def test_groups_match_brute_force(spark, method):
    assert_matches_brute_force(spark, method)


def test_groups_spanning_many_tiles_match_brute_force(
    spark, tiny_broadcasts, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    assert_matches_brute_force(spark, BottomK(2, block_sketches=4, block_bytes=9000))


def test_large_fully_connected_group_takes_linear_work(spark):
    rows_processed = spark.sparkContext.accumulator(0)

    def link_all(tile_rows, bounds, labels):
        rows_processed.add(len(labels))
        assert np.diff(bounds).max() < 100
        first_labels = np.repeat(labels[bounds[:-1]], np.diff(bounds))
        return union_roots(np.arange(labels.max() + 1), first_labels, labels)

    members = spark.range(20_000).selectExpr("0L AS group", "id AS node", "1 AS weight")
    edges = find_edges_within_groups(
        members, members.select("node"), link_all, block_weight=20
    )
    assert to_row_multiset(connected_components(edges).select("component")) == {
        (0,): 19_999
    }
    assert rows_processed.value <= 3 * 20_000


def test_null_and_duplicate_ids(spark):
    text_a, text_b, text_c = (
        generate_text(random.Random(seed), 50) for seed in range(3)
    )
    edge_cases = [
        (None, text_a),
        (5, text_a),
        (7, text_a),
        (7, text_b),
        (9, text_b),
        (3, text_c),
        (3, text_c),
    ]
    docs = documents(spark, [*edge_cases, (4, None)])
    groups = group_near_duplicates(docs).select("doc_id", "component_id", "kept")
    assert to_row_multiset(groups) == {
        (None, None, True): 1,
        (5, 5, True): 1,
        (7, 5, False): 2,
        (9, 5, False): 1,
        (3, 3, True): 2,
        (4, 4, True): 1,
    }
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert rows(deduplicated.select("doc_id").orderBy(col("doc_id"))) == [
        (None,),
        (3,),
        (4,),
        (5,),
    ]


def test_empty_table(spark):
    assert rows(group_near_duplicates(documents(spark, []))) == []
