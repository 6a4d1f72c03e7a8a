"""Exact similarity join for strings with an edit distance of at most one."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    greatest,
    least,
    left,
    levenshtein,
    lit,
    right,
    sequence,
    xxhash64,
)

SEGMENTS = 16


def compute_edit_signatures(
    texts: DataFrame, column: str, length_deltas: list[int], keep: Sequence[str] = ()
) -> DataFrame:
    """Hash each string once per segment, with that segment omitted.

    Segment boundaries are based on the target string's length. The prefix is measured from the
    start and the suffix from the end, so an edit within the segment leaves both unchanged.
    """
    text = col(column)
    length = col("_length")
    segment = col("_segment")
    target_lengths = array(
        *[F.length(text).cast("long") + delta for delta in length_deltas]
    )
    num_segments = greatest(least(length, lit(SEGMENTS)), lit(1))
    prefix_len = floor(segment * length / num_segments).cast("int")
    suffix_len = (length - floor((segment + 1) * length / num_segments)).cast("int")
    signature = xxhash64(
        length, segment, left(text, prefix_len), right(text, suffix_len)
    )
    return (
        texts.select(*keep, column)
        .distinct()
        .withColumn("_length", explode(target_lengths))
        .withColumn("_segment", explode(sequence(lit(0), num_segments - 1)))
        .select(*keep, column, signature.alias("_signature"))
    )


def join_within_one_edit(
    probes: DataFrame, probe_col: str, targets: DataFrame, target_col: str
) -> DataFrame:
    """Return all distinct pairs of probe and target strings with ``edit_distance`` 0 or 1.

    A single edit falls within one of a string's ``SEGMENTS`` segments, so both strings share the
    signature that omits it and no pair is missed. Candidates must match outside that segment, so
    a common first name does not create a large candidate block, and the cost per string is linear
    in its length. Probes get three times as many signatures, so pass the smaller side as
    ``probes``.
    """
    # Force a sort-merge join: size estimates ignore exploded rows and could trigger a broadcast.
    index = compute_edit_signatures(targets, target_col, [0]).hint("merge")
    candidates = compute_edit_signatures(probes, probe_col, [-1, 0, 1]).join(
        index, "_signature"
    )
    return (
        candidates.select(probe_col, target_col)
        .distinct()
        .withColumn("edit_distance", levenshtein(probe_col, target_col, 1))
        .filter(col("edit_distance") >= 0)
    )
