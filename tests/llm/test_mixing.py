"""Tests for computing per-source word budgets and mixing documents to meet them exactly."""

import random
from collections import Counter

import pytest

from sheetfold.llm.mixing import (
    cycled_weights,
    mix_documents,
    named_weights,
    plan_mix,
    compute_source_targets,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, split_words
from tests.support.compare import to_row_multiset, rows


def make_corpus():
    rng = random.Random(10)
    sources = ["hot"] * 150 + ["B"] * 3 + ["a"] * 30 + ["é"] * 20 + [None] * 20
    data = [
        (i, generate_text(rng, rng.randint(1, 60)), source)
        for i, source in enumerate(sources)
    ]
    data += [(300 + i, text, "a") for i, text in enumerate(EDGE_CASE_TEXTS)]
    return [*data, data[151], (None, "no id", "B"), (400, None, "wordless")]


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    sources = [
        ("a", 10, 5.0),
        ("b", 100, 2.0),
        ("c", 490, 2.0),
        (None, 300, 1.0),
        ("e", 100, None),
    ]
    df = spark.createDataFrame(
        sources, "source string, source_size long, weight double"
    )
    targets = dict(rows(compute_source_targets(df, 1.0, 3).select("source", "target")))
    assert targets == pytest.approx(
        {"a": 30, "b": 300, "c": 1340 / 3, None: 670 / 3, "e": 0}
    )
    capped_targets = dict(
        rows(compute_source_targets(df, 9.0, 2).select("source", "target"))
    )
    assert capped_targets == {"a": 20, "b": 200, "c": 980, None: 600, "e": 0}


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    sources = spark.createDataFrame(
        [(None,), ("é",), ("a",), ("B",), ("",)], "source string"
    )
    assert dict(rows(cycled_weights(5, 2, 1)(sources))) == {
        "": 5,
        "B": 2,
        "a": 1,
        "é": 5,
        None: 2,
    }


def test_meets_budgets_exactly_regardless_of_partitioning(spark, tiny_broadcasts):
    docs = documents(spark, make_corpus())
    plan = plan_mix(docs, cycled_weights(5, 2, 1))
    plan_rows = plan.collect()
    expected_sizes = Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in make_corpus()
    )
    assert Counter((row.doc_id, row.size) for row in plan_rows) == expected_sizes
    targets = {row.source: row.target for row in plan_rows}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in plan_rows))
    for source, target in targets.items():
        source_rows = [row for row in plan_rows if row.source == source]
        assert sum(row.taken for row in source_rows) == round(target)
        epochs = [row.taken / row.size for row in source_rows if row.size] or [0]
        assert max(epochs) <= 3 and max(epochs) - min(epochs) <= 1
        assert sum(epoch % 1 > 0 for epoch in epochs) <= 1
    assert to_row_multiset(
        plan_mix(docs.repartition(5), cycled_weights(5, 2, 1))
    ) == to_row_multiset(plan)


def test_mix_repeats_and_truncates_documents(spark):
    docs = documents(spark, make_corpus())
    mixed = mix_documents(
        docs, named_weights({"hot": 1, "B": 1, None: 1}), share=0.3
    ).collect()
    input_word_counts = Counter()
    output_word_counts = Counter()
    for _, text, source in make_corpus():
        input_word_counts[source] += len(split_words(text))
    originals = {doc_id: text for doc_id, text, _ in make_corpus()}
    for row in mixed:
        output_word_counts[row.source] += len(split_words(row.text))
        assert originals[row.doc_id].startswith(row.text) and row.size == "clash"
        assert row.is_cut == (row.text != originals[row.doc_id])
    uncapped_target = round(
        (0.3 * input_word_counts.total() - 3 * input_word_counts["B"]) / 2
    )
    assert output_word_counts == {
        "B": 3 * input_word_counts["B"],
        "hot": uncapped_target,
        None: uncapped_target,
    }


def test_empty_table(spark):
    assert rows(mix_documents(documents(spark, []), cycled_weights(1))) == []
