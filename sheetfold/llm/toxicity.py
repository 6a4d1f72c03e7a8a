"""Score texts for toxicity with calibrated gradient-boosted trees over dense features.

Spark learns a lexicon from the labelled texts and turns each into a small feature vector. Only
these vectors are collected to the driver, where the trees are fitted. Training features are
out-of-fold: each text uses a lexicon variant learned without its fold, so target leakage does not
make the trees rely on the lexicon more than unseen texts would justify.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, avg, col, lit, pmod, struct, xxhash64

from sheetfold.llm.batches import (
    Words,
    chunks,
    map_texts,
    broadcast_model,
    prepare_text_rows,
)
from sheetfold.llm.boosting import CalibratedTrees
from sheetfold.llm.frames import join_ids, unpack_passthrough_columns
from sheetfold.llm.toxic_features import (
    FEATURES,
    WEIGHT_TIERS,
    Lexicon,
    extract_features,
    normalize_words,
    extract_terms,
)
from sheetfold.storage.scratch import stage

# A larger lexicon raises an error instead of being truncated.
MAX_TERMS = 1_000_000

_FOLDS = 5
_VOTE_COLUMNS = [
    f"{label}_{fold}" for label in ("clean", "toxic") for fold in range(_FOLDS)
]
# Relative term frequency at which a text gives a term a full vote. Rarer terms get a partial vote.
_FULL_VOTE_DENSITY = 0.01


@dataclass(frozen=True)
class ToxicityModel:
    """A single-variant lexicon and the trees that score the features derived from it."""

    lexicon: Lexicon
    trees: CalibratedTrees


def _count_term_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum each chunk's votes per term, with a column per fold for clean and then toxic texts."""
    for chunk in chunks(batches):
        words = Words.of(chunk["text"])
        terms, word_ids_by_type = extract_terms(normalize_words(words.vocabulary)[0])
        terms = terms.dictionary_encode()
        num_terms = len(terms.dictionary)
        token_text_ids = np.repeat(np.arange(len(chunk)), words.lengths)
        vote_col_indices = chunk["toxic"].to_numpy() * _FOLDS + chunk["fold"].to_numpy()
        votes = np.zeros((2 * _FOLDS, num_terms), np.float32)
        term_ids_by_type = np.split(
            terms.indices.to_numpy(), np.cumsum([len(ids) for ids in word_ids_by_type])
        )
        for type_term_ids, type_word_ids in zip(term_ids_by_type, word_ids_by_type):
            word_to_term = np.full(len(words.vocabulary), -1)
            word_to_term[type_word_ids] = type_term_ids
            token_term_ids = word_to_term[words.codes]
            pairs, counts = np.unique(
                (token_text_ids * num_terms + token_term_ids)[token_term_ids >= 0],
                return_counts=True,
            )
            text_ids, term_ids = np.divmod(pairs, max(num_terms, 1))
            pair_votes = np.minimum(
                counts / (_FULL_VOTE_DENSITY * words.lengths[text_ids]), 1
            )
            np.add.at(
                votes.ravel(),
                vote_col_indices[text_ids] * num_terms + term_ids,
                pair_votes.astype(np.float32),
            )
        yield pa.record_batch(
            [terms.dictionary, *votes], names=["term", *_VOTE_COLUMNS]
        )


def _learn_lexicon(examples: DataFrame, base_rate: float) -> Lexicon:
    """Learn one lexicon variant per held-out fold, plus a final variant from all folds.

    A term's weight is its share of toxic votes in excess of the base rate. One vote is subtracted,
    so that no single text can add a term to the lexicon.
    """
    schema = ", ".join(["term string", *(f"{name} float" for name in _VOTE_COLUMNS)])
    vote_sums = [F.sum(name).alias(name) for name in _VOTE_COLUMNS]
    votes = (
        examples.mapInArrow(_count_term_votes, schema).groupBy("term").agg(*vote_sums)
    )

    def build_weight_sql(held_out_fold: int) -> str:
        clean, toxic = (
            "("
            + " + ".join(
                f"{label}_{fold}" for fold in range(_FOLDS) if fold != held_out_fold
            )
            + ")"
            for label in ("clean", "toxic")
        )
        total = f"({clean} + {toxic})"
        return f"({toxic} - 1 - {base_rate!r}D * {total}) / ({1 - base_rate!r}D * {total} + 1)"

    weights_sql = ", ".join(map(build_weight_sql, range(_FOLDS + 1)))
    term_weights = votes.selectExpr("term", f"array({weights_sql}) AS weights")
    selected_terms = stage(
        term_weights.filter(array_max("weights") >= WEIGHT_TIERS[0]), "lexicon"
    )
    if selected_terms.count() > MAX_TERMS:
        raise ValueError(
            f"the labels yield over {MAX_TERMS} toxic terms; lower max_examples"
        )
    table = selected_terms.toArrow()
    weights = (
        table["weights"].combine_chunks().flatten().to_numpy().reshape(-1, _FOLDS + 1).T
    )
    return Lexicon(
        table["term"].combine_chunks(), np.where(weights >= WEIGHT_TIERS[0], weights, 0)
    )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    text_col: str = "text",
    max_examples: int = 50_000,
    num_trees: int = 50,
    seed: int = 0,
) -> ToxicityModel:
    """Train on the documents whose ``doc_id`` has a ``toxic`` label of 1 or 0 in ``labels``.

    At most ``max_examples`` labelled documents are sampled, by a hash of the ID. Null labels and
    IDs are ignored. An ID with several labels is toxic if any of them is, and an ID with several
    texts counts as one example. With no examples, the model scores every text 0.
    """
    binary_labels = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).cast("int").alias("toxic")
    )
    doc_labels = (
        binary_labels.dropna().groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    matched_labels = doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = matched_labels.orderBy(
        xxhash64(lit(seed), "doc_id"), "doc_id"
    ).limit(max_examples)
    sampled_labels = stage(sampled_labels, "labels")
    texts = prepare_text_rows(docs, ["doc_id"], text_col).select("row.doc_id", "text")
    examples = join_ids(texts, sampled_labels, "doc_id", "inner").withColumn(
        "fold", pmod(xxhash64("text"), _FOLDS)
    )
    lexicon = _learn_lexicon(
        examples, sampled_labels.agg(avg("toxic")).first()[0] or 0.0
    )
    lexicon_broadcast = broadcast_model(docs.sparkSession, lexicon)

    def featurize_chunk(chunk: pa.RecordBatch) -> list:
        folds = chunk["row"].field("fold").to_numpy()
        return list(extract_features(chunk["text"], lexicon_broadcast.value, folds).T)

    rows = examples.select(struct("doc_id", "toxic", "fold").alias("row"), "text")
    features = map_texts(
        rows, featurize_chunk, ", ".join(f"{name} double" for name in FEATURES)
    )
    deduplicated = features.groupBy("row.doc_id").agg(
        F.max(struct(*FEATURES, "row.toxic", "row.fold")).alias("example")
    )
    table = deduplicated.select("doc_id", "example.*").toArrow().sort_by("doc_id")
    feature_matrix = np.stack([table[name].to_numpy() for name in FEATURES], axis=1)
    targets = table["toxic"].to_numpy()
    folds = table["fold"].to_numpy()
    classifier = CalibratedTrees.fit(
        feature_matrix, targets, folds, trees=num_trees, seed=seed, rising=True
    )
    return ToxicityModel(Lexicon(lexicon.terms, lexicon.weights[-1:]), classifier)


def score_toxicity(
    model: ToxicityModel,
    docs: DataFrame,
    keep_cols: Sequence[str] = ("doc_id",),
    text_col: str = "text",
) -> DataFrame:
    """Compute each row's ``score``, the probability that it is toxic, using only its full text.

    Null text is scored as an empty string. Identical texts get the same score, duplicate rows are
    preserved, and empty input returns an empty result. No shuffle is needed.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)

    def score_chunk(chunk: pa.RecordBatch) -> list:
        features = extract_features(
            chunk["text"], model_broadcast.value.lexicon, np.zeros(len(chunk), int)
        )
        return [model_broadcast.value.trees.probabilities(features)]

    return unpack_passthrough_columns(
        map_texts(
            prepare_text_rows(docs, keep_cols, text_col), score_chunk, "score double"
        ),
        "score",
    )
