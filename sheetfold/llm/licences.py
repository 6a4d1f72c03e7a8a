"""Detect licences by matching digests of normalised text.

Normalisation removes differences that do not affect a licence: case, punctuation, layout, list
numbers, copyright lines and spelling variants. Known licences and documents are normalised with the
same expressions and hash-joined on digest. Matching is exact, so changing a single word of the
terms prevents a match.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    left,
    length,
    lit,
    lower,
    nullif,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    substring_index,
    transform,
    when,
)

from sheetfold.functions.wide import string_map_literal
from sheetfold.llm.expressions import let, text_or_empty
from sheetfold.llm.frames import pack_passthrough_columns, unpack_passthrough_columns
from sheetfold.llm.licence_texts import get_known_licence_texts
from sheetfold.operators import joins
from sheetfold.storage.files import escape_glob
from sheetfold.storage.scratch import stage

# Maps spelling variants found in licences to their canonical spelling.
SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authorisation": "authorization",
    "authorised": "authorized",
    "behaviour": "behavior",
    "centre": "center",
    "favour": "favor",
    "fulfil": "fulfill",
    "https": "http",
    "judgement": "judgment",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "licencing": "licensing",
    "merchantibility": "merchantability",
    "offence": "offense",
    "organisation": "organization",
    "owner": "holder",
    "owners": "holders",
    "programme": "program",
    "recognised": "recognized",
    "sublicence": "sublicense",
    "whilst": "while",
    "wilful": "willful",
}

_LINE_PREFIX = r"^[^\p{L}\p{N}©(]*+"
_COPYRIGHT_LINE = r"(?:copyright\s*+(?:\(c\)|©|\d{4}|[<\[{])|©|\(c\)\s*+\d{4}).*"
_LIST_NUMBER = r"\(?(?:\d{1,2}|[a-z]|[ivx]{1,4})[.)]\s++(?!\d)"
# Phrases in normalised form. The third BSD clause contains the copyright holder's name.
_RIGHTS_RESERVED = "allrightsreserved"
_END_OF_TERMS = "endoftermsandconditions"
_NAMED_HOLDER = "(neitherthenameof).{1,80}?(northenamesof)"


def _canonical_lines(text: Column) -> Column:
    """Normalise each line to its letters and digits. Copyright lines become empty strings."""

    def normalise_spelling(word: Column) -> Column:
        return when(
            word.isin(*SPELLINGS), string_map_literal(SPELLINGS)[word]
        ).otherwise(word)

    def normalise_line(line: Column) -> Column:
        stripped = regexp_replace(
            line, f"{_LINE_PREFIX}(?:{_COPYRIGHT_LINE}|{_LIST_NUMBER})", ""
        )
        words = regexp_extract_all(stripped, lit(r"[\p{L}\p{N}]+|&"), 0)
        return concat_ws("", transform(words, normalise_spelling))

    lf_text = replace(
        replace(lower(text), lit("\r\n"), lit("\n")), lit("\r"), lit("\n")
    )
    return transform(split(lf_text, "\n"), normalise_line)


def _canonical_units(text: Column) -> Column:
    """Return the normalised units to match: the full text, then its paragraphs, then its lines.

    An "All rights reserved" line is treated as part of the copyright notice, so it is excluded
    from longer units.
    """

    def build_units(lines: Column) -> Column:
        body = array_remove(lines, _RIGHTS_RESERVED)
        full_text = coalesce(nullif(concat_ws("", body), lit("")), concat_ws("", lines))
        paragraphs = transform(
            split(concat_ws("\n", body), "\n\n"), lambda part: replace(part, lit("\n"))
        )
        return concat(
            array(regexp_replace(full_text, _NAMED_HOLDER, "$1$2")), paragraphs, lines
        )

    return let(_canonical_lines(text), build_units)


def load_builtin_licences(spark: SparkSession) -> DataFrame:
    """Load the built-in licence texts and common notices as ``licence`` and ``text`` columns."""
    licences, texts = zip(*get_known_licence_texts())
    return spark.createDataFrame(pa.table({"licence": licences, "text": texts}))


def read_licence_files(spark: SparkSession, directory: str) -> DataFrame:
    """Read each file in a directory as ``text``, with its name minus ``.txt`` as ``licence``."""
    files_df = spark.read.text(escape_glob(directory), wholetext=True)
    licence_id = regexp_replace("_metadata.file_name", r"\.txt$", "")
    return files_df.select(licence_id.alias("licence"), col("value").alias("text"))


def compute_licence_digests(licences_df: DataFrame) -> DataFrame:
    """Return one row per ``digest`` of the known texts, keeping the minimum ``licence`` for each.

    A licence with an end-of-terms marker is also indexed without the appendix that follows it.
    """
    texts_df = licences_df.select(
        "licence", _canonical_units(text_or_empty("text"))[0].alias("entire")
    )
    terms = substring_index("entire", _END_OF_TERMS, 1)
    variants = array(
        "entire", terms, left("entire", length(terms) + len(_END_OF_TERMS))
    )
    variants_df = texts_df.select(
        "licence", explode(array_distinct(variants)).alias("form")
    )
    by_digest = variants_df.filter("form != ''").groupBy(
        sha2("form", 256).alias("digest")
    )
    return by_digest.agg(F.min("licence").alias("licence"))


def _with_licence(units_df: DataFrame, digests_df: DataFrame) -> DataFrame:
    """Add the ``licence`` matching each unit's ``digest``, or null if there is none.

    If the known digests are too large to broadcast, they are joined to the distinct unit digests.
    Results for the most frequent digests are then broadcast to avoid skew from common lines.
    """
    if digests_df.count() <= joins.BROADCAST_ROWS:
        return units_df.join(broadcast(digests_df), "digest", "left")
    units_df = stage(units_df, "units")
    lookup_df = stage(
        units_df.groupBy("digest").count().join(digests_df, "digest", "left"), "answers"
    )
    return joins.lookup(units_df, lookup_df, "digest", load="count")


def scan_licences(
    docs_df: DataFrame,
    licences_df: DataFrame | None = None,
    keep: Sequence[str] = ("doc_id",),
    text: str = "text",
) -> DataFrame:
    """Match each text against ``licences_df`` (``licence``, ``text``) or the built-in licences.

    Returns the ``keep`` columns followed by ``text_digest`` (the SHA-256 of the normalised full
    text), ``text_licence`` (the licence matching the full text, or null) and ``licences`` (a sorted
    list of licences matching the full text, a whole paragraph or a whole line). Paragraph and line
    matches detect notices embedded in ordinary documents.

    A null text is treated as empty, and a text without letters or digits matches nothing. Texts are
    never truncated. Rows are deduplicated on ``keep`` and digest. Empty input produces an empty
    result.
    """
    licences_df = (
        load_builtin_licences(docs_df.sparkSession)
        if licences_df is None
        else licences_df
    )
    digests_df = stage(compute_licence_digests(licences_df), "licences")
    hashes = transform(
        _canonical_units(text_or_empty(text)), lambda unit: sha2(unit, 256)
    )
    hashed_df = docs_df.select(pack_passthrough_columns(keep), hashes.alias("digests"))
    units_df = hashed_df.withColumn("text_digest", col("digests")[0]).select(
        "row", "text_digest", posexplode_outer("digests").alias("unit", "digest")
    )
    matches_df = _with_licence(units_df, digests_df).filter(
        "unit = 0 OR licence IS NOT NULL"
    )
    result_df = matches_df.groupBy("row", "text_digest").agg(
        F.min(when(col("unit") == 0, col("licence"))).alias("text_licence"),
        sort_array(collect_set("licence")).alias("licences"),
    )
    return unpack_passthrough_columns(
        result_df, "text_digest", "text_licence", "licences"
    )
