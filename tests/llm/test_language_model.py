"""Tests for language model token counts, normalisation and training."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from sheetfold.llm.language_model import score_texts, train_language_model
from sheetfold.llm.log_bilinear import LogBilinear, get_context_symbols
from tests.llm.support import EDGE_CASE_TEXTS, documents, lowered_words, generate_text
from tests.support.compare import rows


def counting_text(rng):
    """Generate synthetic text in which each word determines the next."""
    start = rng.randrange(30)
    return " ".join(f"n{(start + step) % 30}" for step in range(60))


@pytest.fixture(scope="module")
def training_texts():
    rng = random.Random(4)
    texts = [
        generate(rng)
        for generate in (counting_text, lambda rng: generate_text(rng, 40))
        for _ in range(300)
    ]
    return [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *texts]


@pytest.fixture(scope="module")
def model(spark, training_texts):
    docs = documents(spark, list(enumerate(training_texts)))
    return train_language_model(docs, own_symbols=100, listed_words=150)


def test_counts_cover_frequent_and_rare_words(spark, model, training_texts):
    counts = Counter(
        token for text in training_texts for token in [*lowered_words(text), None]
    )
    assert (model.n_tokens, model.n_types) == (counts.total(), len(counts))
    texts = [
        *EDGE_CASE_TEXTS,
        *training_texts[-5:],
        "unseen ONE unseen",
        generate_text(random.Random(9), 20_000),
    ]
    docs = documents(spark, [(None, text) for text in texts * 2])
    actual = rows(score_texts(model, docs, ["text"]))
    assert len(actual) == 2 * len(texts)
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    for text, n_tokens, n_known, base_score, score in actual:
        token_counts = [counts[token] for token in [*lowered_words(text), None]]
        assert (n_tokens, n_known) == (len(token_counts), sum(map(bool, token_counts)))
        assert base_score == pytest.approx(
            sum(math.log10((count + 0.1) / smoothed_total) for count in token_counts)
        )
        assert -math.inf < score < 0


def test_held_out_text_scores_higher_than_shuffled_text(spark, model):
    rng = random.Random(5)
    text = counting_text(rng)
    docs = documents(spark, [(0, text), (1, " ".join(rng.sample(text.split(), 60)))])
    ordered, shuffled = sorted(score_texts(model, docs).collect())
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert ordered.score > 0.6 * ordered.base_score
    assert ordered.score > shuffled.score + 30


def test_probabilities_sum_to_one(model):
    symbols = np.arange(len(model.symbol_masses))
    for prev1, prev2 in [(0, 0), (5, 0), (3, 7), (200, 400)]:
        log_probs = model.network.log10(
            np.full_like(symbols, prev1), np.full_like(symbols, prev2), symbols
        )
        assert (10**log_probs).sum() == pytest.approx(1, abs=1e-4)
    word_counts = model.counts.filter("word != '\\n'").toArrow()
    word_symbols = model.frequent.read(word_counts["word"].combine_chunks())[2][::2]
    masses = np.bincount(
        word_symbols, word_counts["count"].to_numpy() + 0.1, len(symbols)
    )
    masses[model.frequent.own :] += 0.1
    assert masses[1:] == pytest.approx(model.symbol_masses[1:])


def test_predicts_next_word_in_large_vocabulary_with_shared_suffix(spark):
    # These synthetic words cannot be distinguished by their suffix.
    pairs = [f"a{n}ing b{n}ing" for n in range(1000)]
    texts = [*pairs * 150, *["enough"] * 5, *["scarce"] * 4]
    random.Random(7).shuffle(texts)
    corpus = [" ".join(texts[i : i + 50]) for i in range(0, len(texts), 50)]
    large_model = train_language_model(
        documents(spark, list(enumerate(corpus))).coalesce(2)
    )
    docs = documents(spark, [(0, "a998ing b998ing"), (1, "a998ing b997ing")])
    correct, incorrect = sorted(score_texts(large_model, docs).collect())
    assert correct.base_score == pytest.approx(incorrect.base_score)
    assert correct.score > incorrect.score + 1

    vocabulary = large_model.frequent.words[: large_model.frequent.own].to_pylist()
    assert set(vocabulary) == {"\n", "enough", *" ".join(pairs).split()}
    symbols = np.arange(len(large_model.symbol_masses))
    prev1 = np.full_like(symbols, vocabulary.index("a998ing"))
    log_probs = large_model.network.log10(prev1, np.zeros_like(symbols), symbols)
    assert (10**log_probs).sum() == pytest.approx(1, abs=1e-4)


def test_network_learns_second_order_dependency():
    rng = np.random.default_rng(6)
    prev1, prev2 = rng.integers(1, 10, (2, 500))
    network = LogBilinear.untrained(np.full(10, 0.1), width=16, seed=0)
    for _ in range(100):
        network.learn(prev1, prev2, prev2, rng)
    assert (10 ** network.normalised().log10(prev1, prev2, prev2)).min() > 0.9


def test_contexts_do_not_cross_document_boundaries():
    prev1, prev2 = get_context_symbols(np.array([1, 2, 3, 0, 0, 4, 0]))
    assert (prev1.tolist(), prev2.tolist()) == (
        [0, 1, 2, 3, 0, 0, 4],
        [0, 0, 1, 2, 0, 0, 0],
    )


def test_empty_tables(spark, model):
    assert rows(score_texts(model, documents(spark, []))) == []
    untrained = train_language_model(documents(spark, []))
    (scored,) = score_texts(untrained, documents(spark, [(1, "two words")])).collect()
    assert (scored.n_tokens, scored.n_known) == (3, 0)
    assert scored.base_score == pytest.approx(0)
    assert scored.score == pytest.approx(-3 * math.log10(len(untrained.symbol_masses)))
