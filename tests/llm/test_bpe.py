"""Tests for the BPE prefix encoder, using tiktoken as the reference implementation."""

import random

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from sheetfold.llm.bpe import PRETOKENIZE_PATTERN, Tokenizer, Vocabulary
from sheetfold.llm.queries import VOCABULARY_FILE
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support.compare import rows

FRAGMENTS = [*"aeinst01=-. \n\t'éß\xa0\x1c🙂", "  ", "'s", "'ll", "the", "日本"]
BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read(VOCABULARY_FILE)


@pytest.fixture(scope="module")
def library(vocabulary):
    ranks = vocabulary.ranks
    return tiktoken.Encoding(
        "test", pat_str=PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def tokenizer(spark, vocabulary):
    return Tokenizer(spark, vocabulary)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS), min_size=1, max_size=40), st.integers(0, 40)
)
def test_extending_truncated_prefix_table_matches_tiktoken(
    vocabulary, library, fragments, prefix_length
):
    piece = "".join(fragments).encode()
    prefix_table = vocabulary.extend([], piece[:prefix_length] + b"other")[
        : len(piece[:prefix_length])
    ]
    assert vocabulary.unwind(
        vocabulary.extend(prefix_table, piece)
    ) == library._encode_single_piece(piece)


def test_encoding_matches_tiktoken_and_round_trips(spark, tokenizer, library):
    rng = random.Random(14)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(rng, 20_000),
        "".join(map(chr, range(0x800))),
    ]
    texts += ["".join(rng.choices(FRAGMENTS, k=200)) for _ in range(100)]
    docs = documents(spark, [(None, text) for text in texts])
    encoded = tokenizer.encode(docs, ["text", "ids"], round_trip=True)
    actual = rows(encoded.withColumn("again", tokenizer.decode(col("ids"))))
    assert len(actual) == len(texts)
    for text, ids, round_tripped, decoded in actual:
        assert ids == library.encode_ordinary(text or "")
        assert round_tripped == decoded == (text or "").encode()


def test_edits_and_appends_match_full_reencoding(spark, tokenizer, library):
    rng = random.Random(15)
    edits = [("it", None, None, "'s"), ("", 5, 5, "new"), ("gone", 0, 9, None)]
    for _ in range(1000):
        text, inserted = (
            "".join(rng.choices(FRAGMENTS, k=rng.randrange(k))) for k in (30, 4)
        )
        edits.append((text, rng.randint(0, len(text)), rng.randrange(4), inserted))
    data = [(library.encode_ordinary(text), *edit) for text, *edit in edits]
    df = spark.createDataFrame(
        data, "ids array<int>, start long, length long, inserted string"
    )
    actual = rows(df.select(tokenizer.edit(*map(col, df.columns))))
    for (text, start, length, inserted), (ids,) in zip(edits, actual, strict=True):
        start = len(text) if start is None else start
        edited_text = text[:start] + (inserted or "") + text[start + (length or 0) :]
        assert ids == library.encode_ordinary(edited_text)


def test_unknown_ids_and_empty_tables(spark, tokenizer):
    edge_cases = [(None,), ([],), ([-1],), ([10**6],), ([None],)]
    df = spark.createDataFrame(edge_cases, "ids array<int>")
    decoded = rows(df.select(tokenizer.decode(col("ids"))))
    assert decoded == [(None,), (b"",), (None,), (None,), (None,)]
    assert rows(tokenizer.encode(documents(spark, []))) == []


def test_rejects_invalid_vocabularies():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})
    with pytest.raises(ValueError, match="lower rank"):
        Vocabulary(BYTE_VOCAB | {b"abc": 256, b"ab": 257})
