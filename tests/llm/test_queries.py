"""Tests for the built-in corpus queries on realistic tables and on tables with null or empty text."""

import base64
import hashlib
import zlib
from collections import Counter

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken

from sheetfold.llm import queries
from sheetfold.llm.bpe import PRETOKENIZE_PATTERN, Vocabulary
from tests.llm.support import make_document_table, split_words
from tests.support.compare import assert_frame_equal, run_sql


@pytest.fixture
def beside(spark, medium_tables):
    """Return a function that runs a query and joins its result to one of its input tables."""

    def run_and_join(query, table_name="documents"):
        result_pdf = query(spark, medium_tables).toArrow().to_pandas()
        input_pdf = pd.read_parquet(f"{medium_tables}/{table_name}.parquet")
        joined_pdf = result_pdf.merge(
            input_pdf, on=input_pdf.columns[0], suffixes=("", "_given")
        )
        assert len(joined_pdf) == len(input_pdf)
        return joined_pdf

    return run_and_join


def fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


def test_near_duplicates(spark, medium_tables):
    expected = run_sql(medium_tables, queries.NEAR_DUPLICATES_SQL)
    assert not all(expected["kept"].to_pylist())
    assert_frame_equal(queries.near_duplicates(spark, medium_tables), expected)


def test_hilbert_shards(beside):
    docs = beside(queries.hilbert_shards)
    assert list(docs["size"]) == [len(text.encode()) + 1 for text in docs.text]
    assert list(docs.text_crc32) == [zlib.crc32(text.encode()) for text in docs.text]
    counts = Counter(docs.shard)
    assert (
        sorted(counts) == list(range(8))
        and max(counts.values()) - min(counts.values()) <= 1
    )


def test_language_model_beats_unigram_baseline_on_held_out_texts(beside):
    docs = beside(queries.language_scores)
    assert list(docs.held_out) == [fold(doc_id, 10) == 0 for doc_id in docs.doc_id]
    assert set(docs.train_tokens) == {docs[~docs.held_out].n_tokens.sum()}
    held_out = docs[docs.held_out]
    assert (held_out.score - held_out.base_score).sum() > 0.2 * held_out.n_tokens.sum()


def test_toxicity_on_held_out_labels(beside):
    docs = beside(queries.toxicity_scores, "labels")
    assert list(docs.held_out) == [fold(doc_id, 4) == 2 for doc_id in docs.doc_id]
    held_out = docs[docs.held_out]
    assert (held_out.predicted == held_out.toxic).mean() > 0.93
    assert held_out[held_out.toxic == 1].predicted.mean() > 0.7


def test_source_mix_preserves_corpus_size(beside):
    docs = beside(queries.source_mix)
    assert list(docs["size"]) == [len(split_words(text)) for text in docs.text]
    assert abs(docs.taken.sum() - docs["size"].sum()) <= docs.source.nunique() / 2


def test_quality_filter_agrees_with_labels(beside):
    docs = beside(queries.host_quality, "labels")
    too_short = docs.n_words < 10
    repetitive = docs.n_repeat_words * 5 > docs.n_words
    assert list(docs.base_failed) == list(too_short | repetitive)
    assert (docs.kept == (docs.quality == 1)).mean() > 0.95


def test_token_digests(beside):
    ranks = Vocabulary.read(queries.VOCABULARY_FILE).ranks
    tokenizer = tiktoken.Encoding(
        "test", pat_str=PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    for doc in beside(queries.token_round_trip).itertuples():
        serialized_ids = ",".join(map(str, tokenizer.encode_ordinary(doc.text)))
        assert doc.ids_sha256 == hashlib.sha256(serialized_ids.encode()).hexdigest()
        assert doc.decoded_sha256 == hashlib.sha256(doc.text.encode()).hexdigest()


def test_every_licence_line_is_recognised(beside):
    docs = beside(queries.document_licences)
    mentions_licence = docs.text.str.contains(
        "licensed? |license[.,]|rights reserved", case=False
    )
    assert mentions_licence.any() and list(docs.licences.map(len) > 0) == list(
        mentions_licence
    )


def test_archived_pages(beside):
    pages = beside(queries.archived_pages, "pages").sort_values("position")
    digests = [
        base64.b32encode(hashlib.sha1(html.encode()).digest()) for html in pages.html
    ]
    assert [digest.encode() for digest in pages.payload_digest] == digests
    assert list(pages.url_key) == sorted(pages.url_key)


@pytest.mark.parametrize(
    ("query", "condition"),
    [
        (queries.near_duplicates, "n_shingles = 0 AND kept"),
        (queries.hilbert_shards, "size = 1 AND text_crc32 = 0 AND slot = 0"),
        (
            queries.language_scores,
            "n_tokens = 1 AND n_known = 1 AND score BETWEEN -9 AND 0",
        ),
        (queries.toxicity_scores, "score = 0 AND predicted = 0"),
        (queries.source_mix, "size = 0 AND target = 0 AND taken = 0"),
        (queries.host_quality, "n_words = 0 AND base_failed AND NOT kept"),
        (queries.token_round_trip, "n_tokens = 0 AND decoded_sha256 = sha2('', 256)"),
        (queries.document_licences, "size(licences) = 0"),
        (
            queries.archived_pages,
            "payload_bytes = 0 AND refers_to <=> nullif(page_id - 1, 0)",
        ),
    ],
)
def test_queries_handle_null_and_empty_text(spark, tmp_path, query, condition):
    null_strings = pa.nulls(2, pa.string())
    tables = {
        "documents": make_document_table([(1, None), (2, "")]),
        "labels": pa.table({"doc_id": [1, 2], "toxic": [0, None]}),
        "pages": pa.table(
            {"page_id": [1, 2], "url": null_strings, "html": null_strings}
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, tmp_path / f"{name}.parquet")
    assert query(spark, str(tmp_path)).where(condition).count() == 2
