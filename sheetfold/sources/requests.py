"""Read and parse name requests: text with one first and last name per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, get, lit, size, when

from sheetfold.functions.text import capitalize, words
from sheetfold.sources.text import read_lines


def parse_requests(lines: DataFrame) -> DataFrame:
    """Replace ``line_text`` with ``word_count``, ``first_name``, ``last_name`` and ``name_key``.

    The first two words are capitalized and used as the first and last name; further words are
    ignored. Lines with fewer than two words get null names.
    """
    word_count = size("_words")
    first, last = (when(word_count >= 2, capitalize(get("_words", i))) for i in (0, 1))
    return (
        lines.withColumn("_words", words(col("line_text")))
        .withColumns({"word_count": word_count, "first_name": first, "last_name": last})
        .withColumn("name_key", concat("first_name", lit(" "), "last_name"))
        .drop("_words", "line_text")
    )


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read and parse requests from a file or folder, including ``text_name`` and ``line_no``."""
    return parse_requests(read_lines(spark, path))


def filter_valid_requests(requests: DataFrame) -> DataFrame:
    """Return the parsed requests that have both a first and last name."""
    return requests.filter("word_count >= 2")


def malformed_requests(requests: DataFrame) -> DataFrame:
    """Return the parsed requests with fewer than two words, without the name columns."""
    return requests.filter("word_count < 2").drop("first_name", "last_name", "name_key")
