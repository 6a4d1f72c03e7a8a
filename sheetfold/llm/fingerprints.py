"""Document fingerprinting with consistent weighted sampling (weighted MinHash).

Each text is a bag of words weighted by term frequency. The probability that two fingerprints match
in a given sample equals the generalised Jaccard similarity of their bags: the sum of the minimum
weights divided by the sum of the maximum weights.

The sampler follows Ioffe, "Improved Consistent Sampling, Weighted Minhash and L1 Sketching"
(2010). For each word and sample it draws r and c from Gamma(2, 1) and a uniform b, sets
t = floor(ln(weight) / r + b), and selects the (word, t) that minimises a = c / exp(r (t + 1 - b)).
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    expr,
    get,
    inline_outer,
    length,
    lit,
    lower,
    lpad,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from sheetfold.functions.wide import quoted
from sheetfold.llm.expressions import array_literal, let, text_or_empty, words

# Hex digits stored per sample; different samples collide with probability 1 in 65,536.
_DIGITS = 4
_CODES = 16**_DIGITS
# Pruning threshold, as a multiple of the mean. A text's minimum a is exponentially distributed with
# mean 1 / word count. It exceeds the threshold once in 160,000 samples, below the collision rate.
_HORIZON = 12
# Bit fields (offset, width) used to derive four uniform variates from one hash.
_UNIFORMS = {"u": (36, 28), "v": (24, 12), "x": (12, 12), "y": (0, 12)}


def _weighted_terms(terms: Column) -> Column:
    """Run-length encode a sorted array into structs of ``term``, ``weight`` and ``horizon``.

    ``horizon`` is the text's pruning threshold. It is infinite for the first term, so every sample
    has at least one candidate and keeps its position in the fingerprint.
    """

    def encode_runs(run_ends: Column) -> Column:
        def encode_run(end: Column, index: Column) -> Column:
            weight = end - coalesce(get(run_ends, index - 1), lit(-1))
            return struct(
                terms[end].alias("term"),
                weight.cast("double").alias("weight"),
                when(index == 0, math.inf)
                .otherwise(_HORIZON / size(terms))
                .alias("horizon"),
            )

        return transform(run_ends, encode_run)

    def mark_run_end(term: Column, index: Column) -> Column:
        return when(~term.eqNullSafe(get(terms, index + 1)), index)

    return let(array_compact(transform(terms, mark_run_end)), encode_runs)


def _entries(terms_df: DataFrame, samples: int) -> DataFrame:
    """Compute a candidate ``entry`` for each term and ``sample``.

    An entry packs a into the high bits and a hash code of (term, t) into the low bits.

    Given the uniform variates, r = -ln(u v) and c = -ln(x y) are Gamma(2, 1), and
    b = ln(v) / ln(u v) is uniform and independent of r, so a = c u (u v) ** t. Logarithms are
    expensive, so candidates are first pruned by comparing a lower bound on a with ``horizon``.
    """
    hash_bits = xxhash64(col("term").bitwiseXOR(col("sample")))
    uniforms = {
        name: (shiftright(hash_bits, offset).bitwiseAND(2**width - 1) + 0.5)
        * 2.0**-width
        for name, (offset, width) in _UNIFORMS.items()
    }
    candidates_df = terms_df.withColumn(
        "sample", explode(array_literal(range(samples), "int"))
    )
    # Lower bounds: with p = x y, c >= 2 (1 - p) / (1 + p), and (u v) ** t >= v / weight.
    below_threshold = "2 * (1 - x * y) * u * if(weight * u < 1, weight, v) < horizon * weight * (1 + x * y)"
    a = "-ln(x * y) * u * pow(u * v, t)"
    return (
        candidates_df.withColumns(uniforms)
        .filter(f"term IS NULL OR {below_threshold}")
        .withColumn("t", expr("if(weight * u < 1, 0L, floor(log(u * v, v / weight)))"))
        .withColumn(
            "entry",
            expr(f"floor({a} * {2**42}D) * {_CODES} + pmod(term ^ t, {_CODES})"),
        )
    )


def fingerprint_texts(
    docs_df: DataFrame,
    keep: Sequence[str] = ("doc_id",),
    text: str = "text",
    samples: int = 64,
    seed: int = 0,
) -> DataFrame:
    """Compute a ``fingerprint`` for each text, with four hex digits per sample.

    Words are matched exactly, word order is ignored, and texts are never truncated. Texts that are
    null or have no words get an all-zero fingerprint. Rows are deduplicated on ``keep`` and text.
    Empty input produces an empty result.

    Terms are counted within each row and aggregated map-side, so only one row per text and sample
    is shuffled. Input already partitioned by a subset of ``keep`` needs no shuffle.
    """
    keys = {
        f"key_{i}": name for i, name in enumerate(keep) if name.lower() != "fingerprint"
    }
    hashes = transform(
        words(text_or_empty(text)), lambda word: xxhash64(lit(seed), word)
    )
    hashed_df = docs_df.select(
        *[col(quoted(name)).alias(key) for key, name in keys.items()],
        xxhash64(text_or_empty(text)).alias("content"),
        sort_array(hashes).alias("terms"),
    )
    terms_df = hashed_df.select(
        *keys, "content", inline_outer(_weighted_terms(col("terms")))
    )
    code = coalesce(F.min("entry") % _CODES, lit(0))
    minhash_df = (
        _entries(terms_df, samples)
        .groupBy(*keys, "content", "sample")
        .agg(code.alias("code"))
    )
    ordered_codes = sort_array(collect_list(col("sample") * _CODES + col("code")))
    hex_codes = transform(
        ordered_codes, lambda x: lpad(F.hex(x % _CODES), _DIGITS, "0")
    )
    fingerprints_df = minhash_df.groupBy(*keys, "content").agg(
        lower(concat_ws("", hex_codes))
    )
    return fingerprints_df.drop("content").toDF(*keys.values(), "fingerprint")


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching samples in two fingerprints, or null if either is null."""

    def compute_match_rate(pair: Column) -> Column:
        def is_match(start: Column) -> Column:
            return substring(pair[0], start, _DIGITS) == substring(
                pair[1], start, _DIGITS
            )

        starts = sequence(lit(1), length(pair[0]), lit(_DIGITS))
        return (
            size(F.filter(starts, is_match))
            * _DIGITS
            * 2
            / length(concat(pair[0], pair[1]))
        )

    return let(array(left, right), compute_match_rate)
