"""Tests for quality signals against a pure-Python reference, and for host-level filtering."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from sheetfold.llm.quality import SIGNALS, BetaPrior, extract_host, evaluate_documents
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, split_words
from tests.support.compare import to_row_multiset, rows


def compute_expected_signals(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_starts = [i for i, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1]
    repeated_positions = {
        start + offset for start in repeated_starts for offset in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    n_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines),
        n_duplicate_lines,
        len(repeated_positions),
    )


def test_signals_match_reference(spark):
    rng = random.Random(11)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text(rng, 100_000, "bd")]
    texts += [
        "".join(rng.choices(["a ", "b ", "a\n", "#\t"], k=n_words))
        for n_words in range(80)
    ]
    docs = documents(spark, [(None, text) for text in texts])
    actual = evaluate_documents(docs, col("source"), ["text", "kept"]).select(
        "text", *SIGNALS
    )
    assert to_row_multiset(actual) == Counter(
        (text, *compute_expected_signals(text)) for text in texts
    )


def test_rejects_low_quality_host_but_keeps_host_with_small_sample(
    spark, tiny_broadcasts
):
    rng = random.Random(12)
    hosts = {f"good{i}": (27, 3) for i in range(15)}
    hosts |= {"farm": (10, 40), "small": (1, 2), None: (2, 30)}
    data = [
        (None, generate_text(rng, n_words), host)
        for host, (passing, failing) in hosts.items()
        for n_words in [30] * passing + [3] * failing
    ]
    evaluated = evaluate_documents(
        documents(spark, data), col("source"), ["source"]
    ).collect()
    assert {row.source for row in evaluated if row.host_rejected} == {"farm"}
    expected = {host: passing for host, (passing, _) in hosts.items() if host != "farm"}
    assert Counter(row.source for row in evaluated if row.kept) == expected
    failure_rates = {row.source: row.host_failure_rate for row in evaluated}
    assert (
        0.1
        < failure_rates["good0"]
        < failure_rates["small"]
        < 0.5
        < failure_rates["farm"]
        < 0.8
    )
    assert failure_rates[None] is None


def test_beta_prior_recovers_host_failure_rate_distribution(spark):
    rng = random.Random(13)
    sizes = [rng.randint(1, 40) for _ in range(5000)]
    hosts = [(size, rng.binomialvariate(size, rng.betavariate(2, 8))) for size in sizes]
    prior = BetaPrior.fit(spark.createDataFrame(hosts, "documents long, failures long"))
    assert (prior.mean, prior.strength) == pytest.approx((0.2, 10), rel=0.2)


def test_extracts_host_from_url(spark):
    urls = [
        "https://WWW.Example.org:8080/a",
        "http://m.example.net.",
        "not a url",
        None,
    ]
    hosts = spark.createDataFrame([(url,) for url in urls], "url string").select(
        extract_host("url")
    )
    assert rows(hosts) == [("example.org",), ("m.example.net",), (None,), (None,)]


def test_empty_table(spark):
    assert rows(evaluate_documents(documents(spark, []), col("source"))) == []
