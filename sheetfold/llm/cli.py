"""Command-line interface: ``python -m sheetfold.llm COMMAND ...``, one command per corpus operator.

``documents`` is a Parquet table with ``doc_id`` and ``text`` columns, plus ``source`` for commands
that use it. Results are written as Parquet tables to a path that must not already exist.
"""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sheetfold.cli import command_parser
from sheetfold.llm.bpe import Tokenizer, Vocabulary
from sheetfold.llm.capture_index import build_capture_index
from sheetfold.llm.fingerprints import fingerprint_texts
from sheetfold.llm.language_model import score_texts, train_language_model
from sheetfold.llm.licences import (
    load_builtin_licences,
    read_licence_files,
    scan_licences,
)
from sheetfold.llm.mixing import mix_documents, named_weights
from sheetfold.llm.near_duplicates import drop_near_duplicates
from sheetfold.llm.quality import evaluate_documents
from sheetfold.llm.sharding import assign_shards, write_shards
from sheetfold.llm.toxicity import score_toxicity, train_toxicity_model
from sheetfold.llm.warc import Collection
from sheetfold.session import build_session


def _write_result(result_df: DataFrame, output: str) -> str:
    result_df.write.parquet(output)
    return output


def quality(spark: SparkSession, documents: str, output: str) -> str:
    """Keep the documents that pass the quality rules and come from an accepted source."""
    docs_df = spark.read.parquet(documents)
    evaluated_df = evaluate_documents(docs_df, col("source"), docs_df.columns)
    return _write_result(evaluated_df.filter("kept").drop("kept"), output)


def toxicity(spark: SparkSession, documents: str, labels: str, output: str) -> str:
    """Train on a table of (doc_id, toxic) labels and predict each document's toxicity."""
    docs_df = spark.read.parquet(documents)
    model = train_toxicity_model(docs_df, spark.read.parquet(labels))
    return _write_result(score_toxicity(model, docs_df), output)


def deduplicate(spark: SparkSession, documents: str, output: str) -> str:
    """Keep one document from each group of near duplicates."""
    return _write_result(drop_near_duplicates(spark.read.parquet(documents)), output)


def fingerprint(spark: SparkSession, documents: str, output: str) -> str:
    """Compute a weighted MinHash fingerprint from each document's word counts."""
    return _write_result(fingerprint_texts(spark.read.parquet(documents)), output)


def licences(
    spark: SparkSession, documents: str, output: str, known: str | None = None
) -> str:
    """Detect full licence texts and licence notices in each document."""
    licences_df = load_builtin_licences(spark)
    if known is not None:
        licences_df = licences_df.unionByName(read_licence_files(spark, known))
    return _write_result(
        scan_licences(spark.read.parquet(documents), licences_df), output
    )


def score(spark: SparkSession, training: str, documents: str, output: str) -> str:
    """Fit a language model to the training data and compute each document's log-probability."""
    model = train_language_model(spark.read.parquet(training))
    return _write_result(score_texts(model, spark.read.parquet(documents)), output)


def mix(spark: SparkSession, documents: str, weights: str, output: str) -> str:
    """Mix sources by weight, e.g. '{"books": 3, "forums": 1}'; unlisted sources are dropped."""
    weight_fn = named_weights(json.loads(weights))
    return _write_result(
        mix_documents(spark.read.parquet(documents), weight_fn), output
    )


def tokenize(spark: SparkSession, documents: str, ranks: str, output: str) -> str:
    """Tokenize each document using a local file of byte-level BPE ranks."""
    tokenizer = Tokenizer(spark, Vocabulary.read(ranks, folder="."))
    return _write_result(tokenizer.encode(spark.read.parquet(documents)), output)


def shard(
    spark: SparkSession, documents: str, columns: str, shards: int, output: str
) -> str:
    """Split the documents into balanced shards clustered by columns such as 'source,lang'."""
    docs_df = spark.read.parquet(documents)
    cluster_cols = columns.split(",")
    write_shards(
        assign_shards(docs_df, cluster_cols, shards, docs_df.columns),
        cluster_cols,
        output,
    )
    return output


def archive(spark: SparkSession, pages: str, output: str) -> str:
    """Write a table of page_id, url and html as WARC archives, with their merged index."""
    collection = Collection(spark, output).write(spark.read.parquet(pages))
    build_capture_index(collection).orderBy("position").write.parquet(f"{output}/index")
    return output


_COMMANDS = (
    quality,
    toxicity,
    deduplicate,
    fingerprint,
    licences,
    score,
    mix,
    tokenize,
    shard,
    archive,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print its output path."""
    parser = command_parser(
        "sheetfold.llm", "Prepare a text corpus on Spark.", _COMMANDS
    )
    arguments = vars(parser.parse_args(argv))
    print(arguments.pop("run")(build_session(), **arguments))
