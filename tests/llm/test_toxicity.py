"""Toxicity features, trees and held-out accuracy. All abuse here is made up for the tests."""

import random

import numpy as np
import pyarrow as pa
import pytest

from sheetfold.llm.boosting import (
    BoostedTrees,
    CalibratedTrees,
    fit_isotonic_regression,
)
from sheetfold.llm.toxic_features import (
    FEATURES,
    Lexicon,
    extract_features,
    normalize_words,
)
from sheetfold.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support.compare import rows

LABEL_SCHEMA = "doc_id long, toxic int"


def extract_feature_dicts(*texts):
    empty_lexicon = Lexicon(pa.array([], pa.string()), np.zeros((1, 0)))
    matrix = extract_features(pa.array(texts), empty_lexicon, np.zeros(len(texts), int))
    return [dict(zip(FEATURES, row)) for row in matrix]


def test_normalizes_obfuscated_words():
    words = ["1d10t!", "I.D.I.O.T", "idiooooot", '"Idiot",', "$tupid", "You're", "..."]
    normalized, is_obfuscated = normalize_words(pa.array(words))
    assert normalized.to_pylist() == ["idiot"] * 4 + ["stupid", "youre", ""]
    assert is_obfuscated.tolist() == [True, True, True, False, True, False, False]


def test_extract_features():
    near_pronoun, far_pronoun, no_pronoun, shouting, empty = extract_feature_dicts(
        "you idiot a b c",
        "idiot a b c you",
        "idiot a b c d",
        "SHUT UP!!! 1d10t a b",
        "",
    )
    assert (
        near_pronoun["insult_density"]
        == far_pronoun["insult_density"]
        == shouting["insult_density"]
        == 1 / 25
    )
    proximities = [
        row["second_person_proximity"]
        for row in (near_pronoun, far_pronoun, no_pronoun)
    ]
    assert proximities == [1 / 25, 1 / 4 / 25, 0]
    assert (shouting["capitals_rate"], shouting["exclamation_rate"]) == (2 / 25, 1 / 25)
    assert (shouting["obfuscated_hit_rate"], near_pronoun["obfuscated_hit_rate"]) == (
        1 / 25,
        0,
    )
    assert set(empty.values()) == {0}


def test_trees_learn_feature_interaction_and_are_calibrated():
    rng = np.random.default_rng(7)
    features = rng.random((6000, 4))
    true_probs = np.where((features[:, 0] > 0.5) & (features[:, 1] < 0.5), 0.8, 0.1)
    labels = (rng.random(6000) < true_probs).astype(int)
    model = CalibratedTrees.fit(
        features[:4000], labels[:4000], np.arange(4000) % 3, trees=30
    )
    assert abs(model.probabilities(features[4000:]) - true_probs[4000:]).mean() < 0.04


def test_monotonic_trees_ignore_negatively_correlated_feature():
    features = np.linspace(0, 1, 200)[:, None]
    for labels, expected_sign_count in [
        (features[:, 0] > 0.5, 2),
        (features[:, 0] < 0.5, 1),
    ]:
        model = BoostedTrees.fit(features, labels.astype(int), trees=1, rising=True)
        assert len(set(np.sign(model.margins(features)))) == expected_sign_count


def test_isotonic_regression_pools_adjacent_violators():
    margins, probs = fit_isotonic_regression(
        np.array([1.0, 2, 3, 4, 4]), np.array([0, 1, 0, 1, 1])
    )
    assert (margins.tolist(), probs.tolist()) == ([1, 2.5, 4], [0, 0.5, 1])


def test_held_out_accuracy_with_unlisted_toxic_words(spark):
    rng = random.Random(8)
    texts = []
    for i in range(500):
        words = generate_text(rng, rng.randint(30, 300)).split()
        if i % 7 == 0:
            for word_index in rng.sample(range(len(words)), 2 + len(words) // 50):
                words[word_index] = rng.choice(["zworf", "quxx"]) + rng.choice(
                    ["", "en", "ish", "o!"]
                )
        texts.append(" ".join(words))
    docs_df = documents(
        spark, [*enumerate([*texts, *EDGE_CASE_TEXTS]), (None, texts[0]), (1, texts[1])]
    )
    label_rows = [(i, int(i % 7 == 0)) for i in range(350)] + [
        (1, 0),
        (2, None),
        (None, 1),
    ]
    label_rows += [(500 + i, 0) for i in range(len(EDGE_CASE_TEXTS))]
    labels_df = add_conflicting_columns(
        spark.createDataFrame(label_rows, "doc_id long, mark int")
    )
    labels_df = labels_df.withColumn("toxic", labels_df["mark"])
    scored_rows = rows(
        score_toxicity(
            train_toxicity_model(docs_df, labels_df, max_examples=300), docs_df
        )
    )
    scores = dict(scored_rows)
    assert len(scored_rows) == docs_df.count() and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    assert sum((scores[i] >= 0.3) != (i % 7 == 0) for i in range(350, 500)) <= 2
    assert scores[None] == scores[0] and scores[500] == scores[501] < 0.3


@pytest.mark.parametrize("known", [[], [(1, 0)]])
def test_scores_are_zero_without_toxic_examples(spark, known):
    docs_df = documents(spark, [(1, None), (2, "you idiot")])
    model = train_toxicity_model(docs_df, spark.createDataFrame(known, LABEL_SCHEMA))
    assert sorted(rows(score_toxicity(model, docs_df))) == [(1, 0), (2, 0)]
    assert rows(score_toxicity(model, documents(spark, []))) == []
