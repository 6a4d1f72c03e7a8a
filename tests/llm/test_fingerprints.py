"""Tests comparing fingerprint similarity with exact weighted Jaccard similarity."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from sheetfold.llm import fingerprints
from sheetfold.llm.fingerprints import fingerprint_texts, fingerprint_similarity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    generate_text,
    split_words,
)
from tests.support.compare import rows


def weighted_jaccard(left, right):
    left = Counter(split_words(left))
    right = Counter(split_words(right))
    return (left & right).total() / (left | right).total()


def test_similarity_approximates_weighted_jaccard(spark):
    rng = random.Random(1)
    text = generate_text(rng, 300)
    long_text = generate_text(rng, 6000)
    text_pairs = [
        ("a " * 9 + "b", "a " + "b " * 9),
        ("a " * 1000, "a " * 300),
        ("a a b c", "a b b d"),
        (text, f"{text} {text} {text}"),
        (text, edited(rng, text, 30)),
        (text, generate_text(rng, 300)),
        (long_text, long_text[: len(long_text) // 2]),
    ]
    docs = documents(
        spark, list(enumerate(text for pair in text_pairs for text in pair))
    )
    fingerprint_by_id = dict(rows(fingerprint_texts(docs, samples=4000)))
    fingerprint_pairs = [
        (fingerprint_by_id[2 * i], fingerprint_by_id[2 * i + 1])
        for i in range(len(text_pairs))
    ]
    estimated = spark.createDataFrame(fingerprint_pairs, "a string, b string").select(
        fingerprint_similarity("a", "b")
    )
    exact = [weighted_jaccard(*pair) for pair in text_pairs]
    assert [similarity for (similarity,) in rows(estimated)] == pytest.approx(
        exact, abs=0.025
    )


def test_edge_case_rows(spark):
    edge_cases = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "one"),
        (3, "one"),
        (50, "WORDS\nTwo"),
    ]
    edge_cases += [(51, "a"), (51, "b")]
    actual = rows(fingerprint_texts(documents(spark, edge_cases)))
    fingerprint_by_id = dict(actual)
    assert len(actual) == len(set(edge_cases))
    assert {len(value) for value in fingerprint_by_id.values()} == {256}
    assert (
        fingerprint_by_id[0]
        == fingerprint_by_id[1]
        == fingerprint_by_id[2]
        == "0" * 256
    )
    assert (
        fingerprint_by_id[None] == fingerprint_by_id[3]
        and fingerprint_by_id[50] == fingerprint_by_id[4]
    )
    assert (
        len({fingerprint_by_id[i] for i in range(2, len(EDGE_CASE_TEXTS))})
        == len(EDGE_CASE_TEXTS) - 2
    )


def test_sample_beyond_horizon_does_not_shift_other_samples(spark, monkeypatch):
    docs = documents(spark, [(1, generate_text(random.Random(3), 500))])

    def compute_fingerprint(horizon):
        monkeypatch.setattr(fingerprints, "_HORIZON", horizon)
        return fingerprint_texts(docs, samples=500).first().fingerprint

    exact = compute_fingerprint(10**9)
    approximate = compute_fingerprint(3)
    assert len(approximate) == len(exact) == 2000
    assert (
        0.9
        < spark.range(1)
        .select(fingerprint_similarity(lit(exact), lit(approximate)))
        .first()[0]
        < 1
    )


def test_empty_table_and_null_fingerprint(spark):
    assert rows(fingerprint_texts(documents(spark, []))) == []
    missing = lit(None).cast("string")
    valid = lit("00ab")
    similarities = spark.range(1).select(
        fingerprint_similarity(missing, valid), fingerprint_similarity(valid, missing)
    )
    assert rows(similarities) == [(None, None)]
