"""Helpers for building small test corpora. All words and texts are synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  WORDS",
    "no\u00a0break\u2003em\x1cfile\x85next ÉÈ İ ß \U0001f600 e\u0301",
    "\x00 nul \x00",
    "it's we'll 12345 <|endoftext|> #*$%&|<>  \n\n  trailing  ",
    "line\r\nline\r\nline\n\nline\n \n",
    "a " * 40,
    "x" * 30_000,
]

# Column names that the operators use internally.
_CONFLICTING_COLUMNS = (
    "row size count weight score kept ids node group tile label line word words host failed digest "
    "digests licence shard slot rank before target taken epoch fingerprint term sample content "
    "payload capture original _slice _key toxic fold n_words component identity random_key"
).split()


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered_words(text: str | None) -> list[str]:
    """Split text into words, lowercasing ASCII letters only."""
    return split_words((text or "").encode().lower().decode())


def generate_text(
    rng: random.Random, n_words: int, consonants: str = "bdgklmnprst"
) -> str:
    """Generate ``n_words`` random words of one to three syllables; short words repeat often."""
    return " ".join(
        "".join(
            rng.choice(consonants) + rng.choice("aeiou")
            for _ in range(rng.randint(1, 3))
        )
        for _ in range(n_words)
    )


def edited(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced by new ones."""
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def make_document_table(rows: list[tuple]) -> pa.Table:
    """Build an Arrow table of documents from ``(doc_id, text[, source[, lang]])`` tuples."""
    columns = ("doc_id", "text", "source", "lang")
    records = [
        dict(zip(columns, row), n_chars=row[1] and len(row[1]) or 0) for row in rows
    ]
    return pa.Table.from_pylist(records, DOCUMENT_SCHEMA)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names conflict with the operators' internal columns."""
    return df.withColumns(dict.fromkeys([*_CONFLICTING_COLUMNS, "a.b"], lit("clash")))


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from ``make_document_table`` and add conflicting columns."""
    return add_conflicting_columns(
        spark.createDataFrame(make_document_table(rows)).repartition(3)
    )
