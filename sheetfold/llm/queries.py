"""Queries that run the corpus operators with production parameters on a folder of Parquet tables.

- ``documents``: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``.
- ``labels``: ``doc_id`` and ``toxic`` (0 or 1) for a subset of the documents.
- ``pages``: ``page_id``, ``url`` and ``html``.
"""

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
)

from sheetfold.llm.bpe import Tokenizer, Vocabulary
from sheetfold.llm.capture_index import build_capture_index
from sheetfold.llm.expressions import WORD_PATTERN, assign_fold, text_or_empty
from sheetfold.llm.language_model import score_texts, train_language_model
from sheetfold.llm.licences import scan_licences
from sheetfold.llm.mixing import cycled_weights, plan_mix
from sheetfold.llm.near_duplicates import BottomK, group_near_duplicates
from sheetfold.llm.quality import BASE_RULES, evaluate_documents
from sheetfold.llm.sharding import assign_shards
from sheetfold.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from sheetfold.llm.warc import Collection
from sheetfold.queries.dataset import Dataset
from sheetfold.storage.scratch import new_scratch_path

SHARDS = 8
SOURCE_WEIGHTS = (5, 2, 1)
TOXICITY_THRESHOLD = 0.3
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

# The number of folds, and the index of the fold held out from training.
_LANGUAGE_HOLD_OUT = (10, 0)
_TOXICITY_HOLD_OUT = (4, 2)


def _load_documents(spark: SparkSession, folder: str) -> DataFrame:
    return Dataset(spark, folder).table("documents")


def _with_holdout_flag(df: DataFrame, n_folds: int, holdout_fold: int) -> DataFrame:
    return df.withColumn(
        "held_out", assign_fold(col("doc_id"), n_folds).eqNullSafe(holdout_fold)
    )


def build_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train a toxicity model on the folder's labels, holding out 25% for evaluation."""
    labels = _with_holdout_flag(
        Dataset(spark, folder).table("labels"), *_TOXICITY_HOLD_OUT
    )
    return train_toxicity_model(
        _load_documents(spark, folder), labels.filter("NOT held_out")
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.8 on word bigrams."""
    return group_near_duplicates(
        _load_documents(spark, folder), BottomK(shingle_words=2)
    )


NEAR_DUPLICATES_SQL = f"""WITH RECURSIVE
    texts AS (SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''),
        '{string.ascii_uppercase}', '{string.ascii_lowercase}'), '{WORD_PATTERN}') AS w FROM documents),
    sets AS (SELECT doc_id, len(shingles) AS n_shingles, shingles FROM (SELECT doc_id,
        if(len(w) < 2, w, list_distinct([w[i] || ' ' || w[i + 1] FOR i IN range(1, len(w))]))
        AS shingles FROM texts)),
    postings AS (SELECT doc_id, n_shingles, unnest(shingles) AS shingle FROM sets),
    links AS (SELECT a.doc_id, b.doc_id AS other FROM postings a JOIN postings b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
        HAVING 100 * count(*) >= 80 * (a.n_shingles + b.n_shingles - count(*))),
    reach AS (SELECT doc_id, doc_id AS reached FROM documents
        UNION SELECT r.doc_id, other FROM reach r JOIN links ON reached = links.doc_id)
    SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
    FROM sets JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles"""


def hilbert_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to shards of equal row counts, clustered by source, language and size."""
    text = text_or_empty("text")
    docs = _load_documents(spark, folder).withColumns(
        {"size": octet_length(text).cast("long") + 1, "text_crc32": crc32(text)}
    )
    keep_cols = ["doc_id", "size", "text_crc32"]
    sharded = assign_shards(
        docs,
        ["source", "lang", "size"],
        SHARDS,
        keep_cols,
        ties=["text_crc32", "doc_id"],
    )
    return sharded.selectExpr(
        *keep_cols,
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
        "curve_index",
    )


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log-probability under a model trained on 90% of the corpus."""
    docs = _with_holdout_flag(_load_documents(spark, folder), *_LANGUAGE_HOLD_OUT)
    model = train_language_model(docs.filter("NOT held_out"))
    return score_texts(model, docs, ["doc_id", "held_out"]).select(
        *"doc_id held_out n_tokens n_known".split(),
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability and whether it meets the rejection threshold."""
    docs = _with_holdout_flag(_load_documents(spark, folder), *_TOXICITY_HOLD_OUT)
    scored = score_toxicity(
        build_toxicity_model(spark, folder), docs, ["doc_id", "held_out"]
    )
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the words sampled per document for a corpus-sized mix, capped at three epochs."""
    plan = plan_mix(_load_documents(spark, folder), cycled_weights(*SOURCE_WEIGHTS))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def host_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality signals and filter result, using its source as the host."""
    evaluated = evaluate_documents(_load_documents(spark, folder), col("source"))
    return evaluated.select(
        *"doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words".split(),
        arrays_overlap("failed_rules", lit(list(BASE_RULES))).alias("base_failed"),
        *"kept failed_rules host_failure_rate host_rejected".split(),
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and the digests of its token IDs and decoded text."""
    tokenizer = Tokenizer(spark, Vocabulary.read(VOCABULARY_FILE))
    return tokenizer.encode(_load_documents(spark, folder), round_trip=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's canonical digest and the licences matched by full text or notice."""
    return scan_licences(_load_documents(spark, folder))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip pages through WARC archives and join their merged capture index positions."""
    pages = Dataset(spark, folder).table("pages")
    collection = Collection(spark, new_scratch_path(spark, "archives")).write(pages)
    capture_cols = ["url_key", "capture_no", "position"]
    index = build_capture_index(collection).select("archive", "offset", *capture_cols)
    records = collection.records(with_payloads=False).join(index, ["archive", "offset"])
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        *capture_cols,
    )
