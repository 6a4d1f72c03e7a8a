"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
All but the last return the ``documents`` columns; extra input columns are ignored. Null text is
treated as empty, and empty input produces empty output at every stage.

Run it as ``python corpus_pipeline.py TABLES OUTPUT``, or under ``spark-submit``.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from sheetfold.llm.bpe import Tokenizer, Vocabulary
from sheetfold.llm.mixing import cycled_weights, mix_documents
from sheetfold.llm.near_duplicates import drop_near_duplicates
from sheetfold.llm.quality import evaluate_documents
from sheetfold.llm.queries import (
    SOURCE_WEIGHTS,
    TOXICITY_THRESHOLD,
    VOCABULARY_FILE,
    build_toxicity_model,
)
from sheetfold.llm.toxicity import score_toxicity
from sheetfold.queries.dataset import Dataset
from sheetfold.session import build_session, apply_default_conf
from sheetfold.storage.files import escape_glob
from sheetfold.storage.scratch import new_scratch_path, scratch_scope

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    apply_default_conf(spark)
    return docs.select(*DOCUMENT_COLUMNS)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a rejected source.

    Empty text fails the minimum length rule. Documents with a null source are checked against the
    rules only. Duplicate rows are all kept or all dropped.
    """
    evaluated_df = evaluate_documents(
        _documents(spark, docs), col("source"), DOCUMENT_COLUMNS
    )
    return evaluated_df.filter("kept").select(*DOCUMENT_COLUMNS)


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled data in ``sf_dir``.

    The score depends only on the text, so duplicate rows are all kept or all dropped. If there are
    no labels, nothing is dropped.
    """
    model = build_toxicity_model(spark, sf_dir)
    scored_df = score_toxicity(model, _documents(spark, docs), DOCUMENT_COLUMNS)
    return scored_df.filter(col("score") < TOXICITY_THRESHOLD).select(*DOCUMENT_COLUMNS)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicate documents, keeping the lowest ID in each cluster.

    Documents are linked when they share 80% of their five-word shingles. Duplicate rows are kept
    once. Rows with no ID or no words never match another row and are always kept.
    """
    return drop_near_duplicates(_documents(spark, docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight, preserving the total word count.

    Upsampled documents keep their ID, and one document per source may be truncated. The null source
    sorts last. Documents with no words are excluded, and duplicate rows count separately.
    """
    mixed_df = mix_documents(_documents(spark, docs), cycled_weights(*SOURCE_WEIGHTS))
    n_chars = when(col("is_cut"), length("text")).otherwise(col("n_chars"))
    return mixed_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its token ``ids`` and token count. Empty text has no tokens."""
    tokenizer = Tokenizer(spark, Vocabulary.read(VOCABULARY_FILE))
    encoded_df = tokenizer.encode(_documents(spark, docs), ["doc_id", "lang", "source"])
    return encoded_df.withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("quality_rules", filter_quality),
    ("toxicity", filter_toxicity),
    ("near_dedup", deduplicate),
    ("source_mix", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is written as Parquet to the shared scratch folder and read back, so losing
    an executor does not recompute earlier stages. A stage's temporary data is released when it ends.
    """
    docs = Dataset(spark, sf_dir).table("documents")
    for stage_name, stage_fn in STAGES:
        path = new_scratch_path(spark, stage_name)
        with scratch_scope():
            stage_fn(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(escape_glob(path))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and save its output, since scratch data is deleted on application exit."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new path for the Parquet table of token IDs")
    args = parser.parse_args(argv)
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
