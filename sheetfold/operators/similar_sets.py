"""Exact set similarity self-join using Jaccard similarity.

Identical sets are deduplicated before comparison. Candidate pairs of distinct sets come from
prefix filtering (Bayardo et al., "Scaling Up All Pairs Similarity Search", 2007): with elements
ordered by ascending frequency, two sufficiently similar sets share one of their first few
elements. Very frequent elements sort last, so they generate no candidates.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    collect_list,
    conv,
    least,
    pmod,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from sheetfold.operators.joins import equi_join
from sheetfold.operators.ordered import with_row_number_and_previous_values
from sheetfold.storage.scratch import stage

_COPIES_PER_BLOCK = 128


def digest(value: Column) -> Column:
    """Return the first 128 bits of a value's SHA-256 hash, for use as a set element."""
    return unhex(substring(sha2(value, 256), 1, 32))


def group_equal_sets(members: DataFrame) -> DataFrame:
    """Group identical sets, given distinct rows of ``set_id`` and ``element`` (a ``digest``).

    Returns one row per set with ``set_id``, ``size``, ``original`` (the minimum ID in its group)
    and ``copies`` (the number of sets in its group).
    """
    digest_halves = [
        conv(F.hex(substring("element", start, 8)), 16, -10) for start in (1, 9)
    ]
    sets = members.groupBy("set_id").agg(
        F.count("*").alias("size"),
        struct(*[bit_xor(half.cast("long")) for half in digest_halves]).alias(
            "content"
        ),
    )
    groups = sets.groupBy("size", "content").agg(
        F.min("set_id").alias("original"), F.count("*").alias("copies")
    )
    return equi_join(sets, groups, ["size", "content"]).drop("content")


def _reaches(count: Column, total: Column, threshold: Fraction) -> Column:
    return count * threshold.denominator >= total * threshold.numerator


def _generate_candidate_set_pairs(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the pairs ``a < b`` that could meet the threshold, with the sum of their ``sizes``.

    ``place`` is an element's rank within its set, most frequent first. The overlap of two sets
    is bounded by the lower of the two ranks of their rarest shared element. This bound is checked
    once per element, size and rank, so sets that only share a template are never paired.
    """
    frequencies = (
        members.groupBy("element")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    shared = equi_join(members, frequencies, ["element"]).withColumn(
        "rarity", -col("holders")
    )
    ranked = with_row_number_and_previous_values(
        shared, ["set_id"], ["rarity", "element"], "place"
    )
    prefixes = stage(
        ranked.filter(_reaches(col("place"), col("size"), threshold)), "prefixes"
    )
    a, b = (
        prefixes.selectExpr(
            "element", f"size AS {x}_size", f"place AS {x}_place", f"set_id AS {x}"
        )
        for x in "ab"
    )
    max_overlap = least("a_place", "b_place")
    rank_pairs = a.drop("a").distinct().join(b.drop("b").distinct(), "element")
    candidates = rank_pairs.filter(
        _reaches(max_overlap, col("a_size") + col("b_size") - max_overlap, threshold)
    )
    for side in (a, b):
        candidates = equi_join(candidates, side, side.columns[:-1])
    return (
        candidates.filter("a < b")
        .selectExpr("a", "b", "a_size + b_size AS sizes")
        .distinct()
    )


def _find_similar_distinct_sets(
    members: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return distinct-set pairs ``a < b`` meeting the threshold, with ``shared`` and ``union``."""
    sizes = sets.filter("set_id = original").select("set_id", "size")
    candidates = _generate_candidate_set_pairs(
        equi_join(members, sizes, ["set_id"]), threshold
    )
    a_elements = equi_join(
        candidates, members.selectExpr("set_id AS a", "element"), ["a"]
    )
    intersection = a_elements.join(
        members.selectExpr("set_id AS b", "element"), ["b", "element"]
    )
    pairs = intersection.groupBy("a", "b", "sizes").agg(F.count("*").alias("shared"))
    pairs = pairs.selectExpr("a", "b", "shared", "sizes - shared AS union")
    return pairs.filter(_reaches(col("shared"), col("union"), threshold))


def _expand_pairs_to_duplicates(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Expand pairs of canonical sets to their duplicates, in blocks to avoid skewed tasks."""
    block_id = pmod(xxhash64("set_id"), ceil(col("copies") / _COPIES_PER_BLOCK))
    blocks = sets.groupBy("original", block_id).agg(collect_list("set_id").alias("ids"))
    num_partitions = pairs.sparkSession.sparkContext.defaultParallelism
    for side in ("a", "b"):
        ids = blocks.selectExpr(f"original AS {side}", f"ids AS {side}_ids")
        pairs = equi_join(pairs, ids, [side]).repartition(num_partitions)
    return (
        pairs.selectExpr(
            "a = b AS alike", "shared", "union", "b_ids", "explode(a_ids) AS one"
        )
        .selectExpr("alike", "shared", "union", "one", "explode(b_ids) AS other")
        .filter("NOT alike OR one < other")
        .selectExpr(
            "least(one, other) AS a", "greatest(one, other) AS b", "shared", "union"
        )
    )


def find_similar_sets(
    members: DataFrame, min_jaccard: Fraction, min_overlap: int
) -> DataFrame:
    """Find all pairs of sets that meet both a minimum Jaccard similarity and a minimum overlap.

    ``members`` has the columns ``set_id`` and ``element`` (a ``digest``). The result has the
    set IDs ``a < b`` and the exact intersection and union sizes, ``shared`` and ``union``.
    """
    members = stage(members.select("set_id", "element").distinct(), "members")
    sets = stage(group_equal_sets(members).filter(col("size") >= min_overlap), "sets")
    duplicate_pairs = sets.filter("set_id = original AND copies > 1").selectExpr(
        "set_id AS a", "set_id AS b", "size AS shared", "size AS union"
    )
    similar_pairs = _find_similar_distinct_sets(members, sets, min_jaccard).filter(
        col("shared") >= min_overlap
    )
    return _expand_pairs_to_duplicates(similar_pairs.unionByName(duplicate_pairs), sets)
