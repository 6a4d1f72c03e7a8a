"""End-to-end tests for the corpus CLI on synthetic Parquet tables."""

import os
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sheetfold.llm.cli import main
from sheetfold.llm.licence_texts import LICENCES
from sheetfold.llm.queries import VOCABULARY_FILE
from tests.llm.support import make_document_table, generate_text

TEXTS = [generate_text(random.Random(seed), 60) for seed in (0, 0, 1, 2)] + [
    LICENCES["MIT"],
    "too short",
]


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a function that runs a CLI command on a table and returns the printed output directory."""

    def run_command(command, table, *args):
        pq.write_table(table, tmp_path / "input.parquet")
        main(
            [
                command,
                str(tmp_path / "input.parquet"),
                *map(str, args),
                str(tmp_path / command),
            ]
        )
        return Path(capsys.readouterr().out.strip())

    return run_command


@pytest.fixture
def corpus():
    return make_document_table([(i, text, "ab"[i % 2]) for i, text in enumerate(TEXTS)])


def read_column(path, column, order="doc_id"):
    return pq.read_table(path).sort_by(order)[column].to_pylist()


def test_document_selection_commands(run, corpus):
    assert read_column(run("quality", corpus), "doc_id") == [0, 1, 2, 3, 4]
    assert read_column(run("deduplicate", corpus), "doc_id") == [0, 2, 3, 4, 5]
    assert read_column(run("mix", corpus[:4], '{"a": 1}'), "doc_id") == [0, 0, 2, 2]
    shards = read_column(run("shard", corpus, "source", 2), "shard")
    assert shards == [0, 1] * 3


def test_document_annotation_commands(run, corpus, tmp_path):
    fingerprints = read_column(run("fingerprint", corpus), "fingerprint")
    assert fingerprints[0] == fingerprints[1] != fingerprints[2]
    assert read_column(run("licences", corpus), "text_licence") == [None] * 4 + [
        "MIT",
        None,
    ]
    vocabulary_path = Path(os.environ["TOKENIZER_DIR"]) / VOCABULARY_FILE
    assert len(read_column(run("tokenize", corpus, vocabulary_path), "ids")[-1]) == 2
    assert (
        read_column(run("score", corpus, tmp_path / "input.parquet"), "n_tokens")[:4]
        == [61] * 4
    )
    pq.write_table(
        pa.table({"doc_id": range(6), "toxic": [0] * 6}), tmp_path / "labels.parquet"
    )
    assert (
        max(read_column(run("toxicity", corpus, tmp_path / "labels.parquet"), "score"))
        < 0.3
    )


def test_custom_licence_directory_extends_built_in_licences(run, tmp_path):
    # The licence text is fictional.
    custom_licence = "Use this freely within the house."
    licence_dir = tmp_path / "known"
    licence_dir.mkdir()
    (licence_dir / "House-1.0.txt").write_text(custom_licence)
    docs = make_document_table([(0, custom_licence, "a"), (1, LICENCES["MIT"], "a")])
    assert read_column(
        run("licences", docs, "--known", licence_dir), "text_licence"
    ) == ["House-1.0", "MIT"]


def test_archive_writes_warc_files_and_index(run):
    urls = ["https://b.example/", "https://a.example/", "https://b.example/"]
    output_dir = run(
        "archive",
        pa.table({"page_id": [1, 2, 3], "url": urls, "html": ["x", "y", "x"]}),
    )
    assert list(output_dir.glob("*.warc.gz"))
    assert read_column(output_dir / "index", "page_id", order="position") == [2, 1, 3]
