"""Document-level quality rules and host-level filtering.

Rules reject the lowest-quality documents individually. A host with a high failure rate is likely to
serve low-quality content that the rules miss, so its other documents are rejected too. Failure
rates of small hosts are noisy, so they are shrunk towards the mean using a beta prior fitted to
all hosts.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    avg,
    col,
    concat_ws,
    count_if,
    expr,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_parse_url,
    var_pop,
    when,
)

from sheetfold.llm.expressions import WORD_PATTERN, let, text_or_empty, words
from sheetfold.llm.frames import pack_passthrough_columns, unpack_passthrough_columns
from sheetfold.operators.joins import lookup
from sheetfold.storage.scratch import stage

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

# Each rule is a SQL predicate on the signals that is true when a document fails.
BASE_RULES = {
    "too_short": "n_words < 10",
    "repeated_phrases": "100 * n_repeat_words > 20 * n_words",
}
RULES = BASE_RULES | {
    "symbols": "100 * n_symbols > 30 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
}

_SYMBOL = "[#*$%&|<>]"
_PHRASE_WORDS = 5
# Minimum and maximum prior strength, as a pseudo-count of documents.
_PRIOR_STRENGTHS = (2.0, 1000.0)


def extract_host(url: Column) -> Column:
    """Extract the lower-case host of a URL without a leading ``www.``, or null if there is none."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\d*\.|\.$", "")


def _repeated_phrase_positions(phrases: Column) -> Column:
    """Return the sorted positions of the phrases that occur more than once."""

    def find_duplicates(entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry.phrase.isin(
                get(entries, i - 1).phrase, get(entries, i + 1).phrase
            )

        return F.filter(entries, is_duplicate)

    def add_position(phrase: Column, i: Column) -> Column:
        return struct(phrase.alias("phrase"), i.alias("at"))

    return sort_array(
        let(sort_array(transform(phrases, add_position)), find_duplicates)["at"]
    )


def _count_covered_words(starts: Column) -> Column:
    new_word_counts = transform(
        starts, lambda start, i: least(start - get(starts, i - 1), lit(_PHRASE_WORDS))
    )
    return aggregate(new_word_counts, lit(0), lambda total, count: total + count)


def _count_repeated_words(tokens: Column) -> Column:
    def count_covered(phrases: Column) -> Column:
        all_unique = size(array_distinct(phrases)) == size(phrases)
        return when(all_unique, 0).otherwise(
            let(_repeated_phrase_positions(phrases), _count_covered_words)
        )

    def build_phrase(first: Column, i: Column) -> Column:
        return concat_ws(
            " ", first, *[tokens[i + offset] for offset in range(1, _PHRASE_WORDS)]
        )

    start_tokens = F.slice(
        tokens, 1, greatest(size(tokens) - (_PHRASE_WORDS - 1), lit(0))
    )
    return let(transform(start_tokens, build_phrase), count_covered)


def _with_signals(df: DataFrame) -> DataFrame:
    """Replace the ``text`` column with its quality signals."""
    tokenized = df.withColumns(
        {
            "words": words(col("text")),
            "lines": F.filter(
                split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    )
    signals = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count("text", lit(_SYMBOL)),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": let(col("words"), _count_repeated_words),
    }
    result = tokenized.withColumns(
        {name: count.cast("long") for name, count in signals.items()}
    )
    return result.drop("text", "words", "lines")


@dataclass(frozen=True)
class BetaPrior:
    """Beta prior on a host's failure rate, with a pseudo-count of ``strength`` documents."""

    mean: float
    strength: float

    @classmethod
    def fit(cls, hosts: DataFrame) -> "BetaPrior":
        """Fit a beta-binomial to per-host ``failures`` and ``documents`` by the method of moments.

        Hosts are weighted equally, so a very large host does not dominate the prior.
        """
        rate = col("failures") / col("documents")
        moments = hosts.agg(avg(rate), var_pop(rate), avg(1 / col("documents")))
        mean, variance, mean_inverse_size = moments.first()
        min_strength, max_strength = _PRIOR_STRENGTHS
        if not variance or mean_inverse_size == 1:
            return cls(mean or 0.0, max_strength)
        correlation = (variance / (mean * (1 - mean)) - mean_inverse_size) / (
            1 - mean_inverse_size
        )
        strength = 1 / correlation - 1 if correlation > 0 else max_strength
        return cls(mean, min(max(strength, min_strength), max_strength))


def evaluate_hosts(outcomes: DataFrame, min_relative_yield: float = 0.5) -> DataFrame:
    """Evaluate host quality from one row of ``host`` and ``failed`` per document.

    Returns one row per non-null host: ``documents``, ``failures``, the smoothed
    ``host_failure_rate`` and ``host_rejected``, which is true if the host's pass rate is below
    ``min_relative_yield`` times the mean. If all hosts have similar rates, none is rejected.
    """
    by_host = outcomes.filter("host IS NOT NULL").groupBy("host")
    hosts = stage(
        by_host.agg(
            F.count("*").alias("documents"), count_if("failed").alias("failures")
        ),
        "hosts",
    )
    prior = BetaPrior.fit(hosts)
    rate = (col("failures") + prior.mean * prior.strength) / (
        col("documents") + prior.strength
    )
    is_rejected = 1 - rate < min_relative_yield * (1 - prior.mean)
    return hosts.withColumns({"host_failure_rate": rate, "host_rejected": is_rejected})


def evaluate_documents(
    docs: DataFrame,
    host: Column,
    keep_cols: Sequence[str] = ("doc_id",),
    text_col: str = "text",
    rules: Mapping[str, str] = RULES,
    min_relative_yield: float = 0.5,
) -> DataFrame:
    """Apply the quality rules to every row and join the host-level results.

    Returns ``keep_cols`` followed by the signals: ``n_words``, ``word_chars`` (code points in
    words), ``n_symbols``, ``n_lines`` (lines containing a word), ``n_dup_lines`` (duplicates of an
    earlier line) and ``n_repeat_words`` (words in repeated five-word phrases). The last columns are
    ``failed_rules``, ``host_failure_rate``, ``host_rejected`` and ``kept``, which is true if no
    rule fails and the host is not rejected.

    A null text is treated as empty, so all its signals are zero. A text of n words takes O(n log n)
    time. Rows with a null host are evaluated on the rules alone. Duplicate rows are each evaluated,
    counted and returned. Empty input produces an empty result.
    """
    df = docs.select(
        pack_passthrough_columns(keep_cols),
        host.cast("string"),
        text_or_empty(text_col),
    )
    df = df.toDF("row", "host", "text")
    failures = array(
        *[when(expr(predicate), name) for name, predicate in rules.items()]
    )
    outcomes = stage(
        _with_signals(df).withColumn("failed_rules", array_compact(failures)), "signals"
    ).withColumn("failed", size("failed_rules") > 0)
    result = (
        lookup(
            outcomes,
            evaluate_hosts(outcomes, min_relative_yield),
            "host",
            load="documents",
        )
        .fillna({"host_rejected": False})
        .withColumn("kept", ~col("failed") & ~col("host_rejected"))
    )
    return unpack_passthrough_columns(
        result, *SIGNALS, "failed_rules", "host_failure_rate", "host_rejected", "kept"
    )
