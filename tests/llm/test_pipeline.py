"""End-to-end pipeline tests on a synthetic corpus with one injected defect per stage."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from sheetfold.llm.bpe import Vocabulary
from sheetfold.llm.queries import VOCABULARY_FILE
from sheetfold.storage.scratch import stage
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_document_table,
    edited,
    generate_text,
    split_words,
    add_conflicting_columns,
)


def write_tables(data_dir, data, toxic_ids):
    doc_ids = sorted({row[0] for row in data} - {None})
    labels = {
        "doc_id": pa.array(doc_ids, pa.int64()),
        "toxic": pa.array([int(doc_id in toxic_ids) for doc_id in doc_ids], pa.int32()),
    }
    pq.write_table(make_document_table(data), data_dir / "documents.parquet")
    pq.write_table(pa.table(labels), data_dir / "labels.parquet")
    return str(data_dir)


def test_each_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(18)
    clean = [(i, generate_text(rng, 200), ["a", "b", None][i % 3]) for i in range(120)]
    clean += [
        (120, generate_text(rng, 6000), "b"),
        (None, generate_text(rng, 200), "a"),
    ]
    toxic = [
        (200 + i, f"you moron {generate_text(rng, 100)} stupid idiot", "a")
        for i in range(30)
    ]
    duplicates = [
        (300 + i, edited(rng, clean[i][1], i % 3), "b") for i in range(12)
    ] + clean[:2]
    low_quality = [
        (400 + i, text, "ab"[i % 2]) for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    data_dir = write_tables(
        tmp_path, clean + toxic + duplicates + low_quality, {row[0] for row in toxic}
    )

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    stage_outputs = {}
    input_dtypes = docs.dtypes
    for stage_name, transform in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = stage(
            transform(spark, add_conflicting_columns(docs), data_dir), stage_name
        )
        stage_outputs[stage_name] = docs.collect()

    def count_ids(rows):
        return Counter(row[0] for row in rows)

    assert count_ids(stage_outputs["quality_rules"]) == count_ids(
        clean + toxic + duplicates
    )
    assert count_ids(stage_outputs["toxicity"]) == count_ids(clean + duplicates)
    assert count_ids(stage_outputs["near_dedup"]) == count_ids(clean)
    word_counts = Counter()
    for row in stage_outputs["source_mix"]:
        assert row.n_chars == len(row.text)
        word_counts[row.source] += len(split_words(row.text))
    assert word_counts == {
        "a": 30_200 * 5 // 8,
        "b": 30_200 * 2 // 8,
        None: 30_200 // 8,
    }
    tokens = Vocabulary.read(VOCABULARY_FILE).tokens
    decoded = [
        b"".join(tokens[token_id] for token_id in row.ids).decode()
        for row in stage_outputs["byte_bpe"]
    ]
    assert Counter(decoded) == Counter(row.text for row in stage_outputs["source_mix"])


def test_empty_corpus(spark, tmp_path):
    corpus_pipeline.main([write_tables(tmp_path, [], set()), str(tmp_path / "tokens")])
    tokens = spark.read.parquet(str(tmp_path / "tokens"))
    assert tokens.columns == ["doc_id", "lang", "source", "ids", "n_tokens"]
    assert tokens.isEmpty()
