"""Score texts with a neural language model trained on the corpus itself.

Each text is tokenized into ASCII-lowercased words plus an end token. The network predicts symbols:
every word seen at least ``MIN_COUNT`` times gets a dedicated symbol, with no vocabulary size limit,
and rarer words are hashed to shared symbols by suffix. A symbol's probability is split among its
words in proportion to their smoothed counts, and each shared symbol reserves mass for an unseen
word, so probabilities sum to 1 over the whole vocabulary. Token counts remain in a Spark table,
while each task holds a full copy of the network.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from sheetfold.llm.batches import (
    Words,
    lengths_to_offsets,
    chunks,
    build_list_array,
    map_texts,
    lookup_indices,
    broadcast_model,
    get_string_buffers,
    prepare_text_rows,
)
from sheetfold.llm.frames import unpack_passthrough_columns
from sheetfold.llm.log_bilinear import (
    BOUNDARY,
    LogBilinear,
    NormalisedModel,
    get_context_symbols,
)
from sheetfold.storage.scratch import stage

# Additive smoothing pseudocount, applied to both seen and unseen tokens.
SMOOTHING = 0.1
# Words below this count have too few examples to learn embeddings from.
MIN_COUNT = 5

# Words never contain whitespace, so a newline is safe as the end-of-text token.
_END_TOKEN = "\n"
_NUM_SUFFIX_CLASSES = 512
# Hash bucket boundaries (out of 16) that split one epoch into rounds. The first round is a short
# warm-up, so that all tasks continue from aligned embeddings.
_ROUNDS = (0, 1, 4, 16)
# Mini-batches start small, since a task may have few texts, and grow to this many tokens.
_STEP_TOKENS = 8192
_FIRST_STEP_TOKENS = 256
_SCORING_BATCH_SIZE = 1 << 18
# Weights are averaged in fixed point at this resolution, so summation order does not matter.
_WEIGHT_UNIT = 2.0**-20
# Weight deltas are serialized as float16, in blocks of this many consecutive rows.
_BLOCK_ROWS = 2048
_DELTA_SCHEMA = "block long, tokens long, rows binary, change binary"


def _hash_suffixes(words: pa.Array) -> np.ndarray:
    """Assign each word to a suffix class by hashing its last three bytes."""
    offsets, data = get_string_buffers(words)
    word_bytes = np.frombuffer(data, np.uint8)
    suffixes = np.zeros(len(words), np.int64)
    for from_end in (3, 2, 1):
        suffixes = (
            suffixes << 8 | word_bytes[np.maximum(offsets[1:] - from_end, offsets[:-1])]
        )
    return (suffixes * 0x9E3779B1 >> 23) % _NUM_SUFFIX_CLASSES


@dataclass(frozen=True)
class FrequentWords:
    """The end token and the most frequent words, with their counts.

    The first ``own`` entries have dedicated symbols.
    """

    words: pa.Array
    counts: np.ndarray
    own: int

    def read(self, texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
        """Tokenize texts and encode them as symbols.

        Returns the words, the rank of each distinct word (-1 if not listed), and the symbol
        sequence including end tokens.
        """
        words = Words.of(pc.ascii_lower(texts))
        ranks = lookup_indices(words.vocabulary, self.words)
        suffix_symbols = self.own + _hash_suffixes(words.vocabulary)
        symbols = np.where((ranks >= 0) & (ranks < self.own), ranks, suffix_symbols)
        return words, ranks, np.insert(symbols[words.codes], words.bounds[1:], BOUNDARY)


@dataclass(frozen=True)
class LanguageModel:
    """A trained network with its symbol tables, training token ``counts`` and corpus totals."""

    counts: DataFrame
    n_tokens: int
    n_types: int
    frequent: FrequentWords
    symbol_masses: np.ndarray
    network: NormalisedModel


def _count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        words = Words.of(pc.ascii_lower(chunk["text"]))
        tokens = pa.concat_arrays(
            [words.vocabulary, pa.array([_END_TOKEN], words.vocabulary.type)]
        )
        counts = np.append(np.bincount(words.codes), len(chunk))
        yield pa.record_batch(
            {"word": tokens, "ending": _hash_suffixes(tokens), "count": counts}
        )


def _collect_frequent_words(
    counts_df: DataFrame, min_count: int, max_symbols: int | None, n_listed: int
) -> FrequentWords:
    is_eligible = (col("count") >= min_count) | (col("word") == _END_TOKEN)
    n_eligible = counts_df.filter(is_eligible).count()
    if not n_eligible:
        return FrequentWords(pa.array([_END_TOKEN]), np.zeros(1, np.int64), 1)
    ranked_df = counts_df.orderBy(col("word") != _END_TOKEN, desc("count"), "word")
    top_df = (
        ranked_df.filter(is_eligible)
        if n_eligible > n_listed
        else ranked_df.limit(n_listed)
    )
    table = top_df.select("word", "count").toArrow()
    words = table["word"].combine_chunks()
    return FrequentWords(
        words, table["count"].to_numpy(), min(n_eligible, max_symbols or n_eligible)
    )


def _serialize_delta(block_id: int, n_tokens: int, delta: np.ndarray) -> pa.RecordBatch:
    """Serialize the nonzero rows of one block's weight delta as a ``_DELTA_SCHEMA`` record."""
    row_indices = np.flatnonzero(delta.any(axis=1))
    float16_max = np.finfo(np.float16).max
    values = delta[row_indices].clip(-float16_max, float16_max).astype(np.float16)
    payload = {
        "rows": [row_indices.astype(np.uint16).tobytes()],
        "change": [values.tobytes()],
    }
    return pa.record_batch({"block": [block_id], "tokens": [n_tokens], **payload})


def _deserialize_delta(record: dict, n_cols: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the block-relative indices of the updated rows and their weight deltas."""
    values = np.frombuffer(record["change"], np.float16).astype(np.float32)
    return np.frombuffer(record["rows"], np.uint16), values.reshape(-1, n_cols)


def _run_training_round(
    model: LogBilinear, texts_df: DataFrame, frequent_words: FrequentWords, seed: int
) -> LogBilinear:
    """Train a copy of the model on each partition and average the deltas, weighted by token count.

    Each row is averaged only over the tasks that updated it, to avoid diluting rare-word updates.
    """
    model_bc = broadcast_model(texts_df.sparkSession, (model, frequent_words))
    n_cols = model.state.shape[1]

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base_model, vocabulary = model_bc.value
        local_model = replace(base_model, state=base_model.state.copy())
        n_tokens = 0
        rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
        for chunk in chunks(batches):
            symbols = vocabulary.read(chunk["text"])[2]
            examples = np.stack([*get_context_symbols(symbols), symbols])
            examples = examples.take(rng.permutation(len(symbols)), axis=1)
            while examples.size:
                batch_size = min(_STEP_TOKENS, _FIRST_STEP_TOKENS + n_tokens // 128)
                minibatch, examples = np.hsplit(examples, [batch_size])
                local_model.learn(*minibatch, rng)
                n_tokens += minibatch.shape[1]
        for block_id, i in enumerate(range(0, len(base_model.state), _BLOCK_ROWS)):
            delta = (
                local_model.state[i : i + _BLOCK_ROWS]
                - base_model.state[i : i + _BLOCK_ROWS]
            )
            if delta.any():
                yield _serialize_delta(block_id, n_tokens, delta)

    def average_deltas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (record for batch in batches for record in batch.to_pylist())
        for block_id, block_records in groupby(records, lambda record: record["block"]):
            sums = np.zeros((_BLOCK_ROWS, n_cols), np.int64)
            total_weights = np.zeros((_BLOCK_ROWS, 1), np.int64)
            for record in block_records:
                row_indices, delta = _deserialize_delta(record, n_cols)
                # Count tokens in units of the initial mini-batch size to avoid overflow.
                weight = -(-record["tokens"] // _FIRST_STEP_TOKENS)
                sums[row_indices] += (
                    np.rint(delta / _WEIGHT_UNIT).astype(np.int64) * weight
                )
                total_weights[row_indices] += weight
            yield _serialize_delta(
                block_id, 0, sums / np.maximum(total_weights, 1) * _WEIGHT_UNIT
            )

    # Each task can emit a delta as large as the network, so cap tasks at the available parallelism.
    coalesced_df = texts_df.coalesce(
        texts_df.sparkSession.sparkContext.defaultParallelism
    )
    deltas_df = (
        coalesced_df.mapInArrow(train_partition, _DELTA_SCHEMA)
        .repartition("block")
        .sortWithinPartitions("block")
    )
    mean_deltas = deltas_df.mapInArrow(average_deltas, _DELTA_SCHEMA).toArrow()
    model_bc.destroy()
    state = model.state.copy()
    for batch in mean_deltas.to_batches():
        for record in batch.to_pylist():
            row_indices, delta = _deserialize_delta(record, n_cols)
            state[record["block"] * _BLOCK_ROWS :][row_indices] += delta
    return replace(model, state=state)


def train_language_model(
    docs_df: DataFrame,
    text: str = "text",
    own_symbols: int | None = None,
    embedding_dim: int = 16,
    listed_words: int = 1 << 16,
    seed: int = 0,
    min_count: int = MIN_COUNT,
) -> LanguageModel:
    """Count the tokens in all texts and train the network for one epoch.

    The end token and all words seen at least ``min_count`` times get dedicated context and target
    embeddings, optionally limited to the ``own_symbols`` most frequent. Counts are broadcast for
    those words and for at least the top ``listed_words``. The remaining counts are looked up with
    a join, which gives the same results.

    A null text is treated as empty and contributes only an end token. Duplicate texts are counted
    each time. With empty input, all symbols are equally likely.
    """
    texts_df = prepare_text_rows(docs_df, [text], text).select("text")
    partial_df = texts_df.mapInArrow(
        _count_chunks, "word string, ending long, count long"
    )
    counts_df = stage(
        partial_df.groupBy("word", "ending").agg(F.sum("count").alias("count")),
        "counts",
    )
    frequent_words = _collect_frequent_words(
        counts_df, min_count, own_symbols, listed_words
    )

    token_counts, type_counts = np.zeros((2, _NUM_SUFFIX_CLASSES), np.int64)
    for suffix, *totals in (
        counts_df.groupBy("ending").agg(F.sum("count"), count("*")).collect()
    ):
        token_counts[suffix], type_counts[suffix] = totals
    n_tokens = int(token_counts.sum())
    n_types = int(type_counts.sum())
    dedicated_counts = frequent_words.counts[: frequent_words.own]
    dedicated_suffixes = _hash_suffixes(frequent_words.words[: frequent_words.own])
    np.subtract.at(token_counts, dedicated_suffixes, dedicated_counts)
    np.subtract.at(type_counts, dedicated_suffixes, dedicated_counts > 0)
    masses = (
        np.concatenate([dedicated_counts, token_counts + SMOOTHING * type_counts])
        + SMOOTHING
    )

    model = LogBilinear.untrained(masses / masses.sum(), embedding_dim, seed)
    bucket = pmod(xxhash64("text"), _ROUNDS[-1])
    for start, stop in pairwise(_ROUNDS):
        round_df = texts_df.filter(bucket.between(start, stop - 1))
        model = _run_training_round(model, round_df, frequent_words, seed + start)
    return LanguageModel(
        counts_df, n_tokens, n_types, frequent_words, masses, model.normalised()
    )


def score_texts(
    model: LanguageModel,
    docs_df: DataFrame,
    keep: Sequence[str] = ("doc_id",),
    text: str = "text",
) -> DataFrame:
    """Compute the log10 probability of each row's full text as ``score``.

    It is preceded by ``n_tokens``, ``n_known`` (tokens seen in training) and ``base_score`` (the
    log10 probability under the smoothed unigram counts). A null text is treated as empty and has
    only an end token. Duplicate rows are preserved, and empty input produces an empty result.
    """
    scoring_state = model.frequent, model.network, np.log10(model.symbol_masses)
    model_bc = broadcast_model(docs_df.sparkSession, scoring_state)

    def score_chunk(chunk: pa.RecordBatch) -> list:
        frequent_words, network, log_masses = model_bc.value
        words, ranks, symbols = frequent_words.read(chunk["text"])
        examples = np.stack([*get_context_symbols(symbols), symbols])
        batches = np.hsplit(
            examples, range(_SCORING_BATCH_SIZE, len(symbols), _SCORING_BATCH_SIZE)
        )
        symbol_log_probs = np.concatenate([network.log10(*batch) for batch in batches])
        # P(token) is its smoothed count scaled by P(symbol) / symbol mass.
        log_scales = symbol_log_probs - log_masses[symbols]

        word_ranks = ranks[words.codes]
        rare_idx = np.flatnonzero(word_ranks < 0)
        token_ranks = np.insert(word_ranks, words.bounds[1:], BOUNDARY)
        log_counts = np.append(np.log10(frequent_words.counts + SMOOTHING), 0)[
            token_ranks
        ]
        is_known = np.append(frequent_words.counts > 0, 0)[token_ranks]
        offsets = lengths_to_offsets(words.lengths + 1)[:-1]
        return [
            words.lengths + 1,
            *[
                np.add.reduceat(values, offsets)
                for values in (is_known, log_counts, log_scales)
            ],
            build_list_array(
                words.vocabulary.take(words.codes[rare_idx]), words.count(rare_idx)
            ),
        ]

    schema = "n_tokens long, known long, log_counts double, per_count double, rare array<string>"
    partial_df = map_texts(prepare_text_rows(docs_df, keep, text), score_chunk, schema)
    partial_df = stage(
        partial_df.withColumn("line", monotonically_increasing_id()), "scores"
    )
    rare_words_df = partial_df.select("line", explode("rare").alias("word"))
    rare_counts_df = rare_words_df.join(model.counts, "word", "left")
    rare_sums_df = rare_counts_df.groupBy("line").agg(
        count("count").alias("rare_known"),
        F.sum(log10(coalesce("count", lit(0)) + SMOOTHING)).alias("rare_log_counts"),
    )
    log_counts = col("log_counts") + coalesce("rare_log_counts", lit(0.0))
    log_total = float(np.log10(model.n_tokens + SMOOTHING * (model.n_types + 1)))
    score_cols = {
        "n_known": col("known") + coalesce("rare_known", lit(0)),
        "base_score": log_counts - col("n_tokens") * log_total,
        "score": log_counts + col("per_count"),
    }
    scored_df = partial_df.join(rare_sums_df, "line", "left").withColumns(score_cols)
    return unpack_passthrough_columns(scored_df, "n_tokens", *score_cols)
