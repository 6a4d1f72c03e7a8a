"""Mix sources according to target weights, with exact word budgets.

Each source's documents are ordered pseudo-randomly by a deterministic hash. A source whose budget
exceeds its size is repeated for as many full epochs as fit. The remaining budget is filled from the
start of that order, using prefix sums of the document sizes.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    floor,
    greatest,
    isnull,
    least,
    lit,
    split,
    struct,
    try_divide,
    when,
    xxhash64,
)

from sheetfold.llm.expressions import text_or_empty, words
from sheetfold.llm.frames import pack_passthrough_columns, unpack_passthrough_columns
from sheetfold.operators.joins import lookup
from sheetfold.operators.ordered import with_preceding_totals
from sheetfold.storage.scratch import stage

# Adds ``weight`` to a table with one row per ``source`` and its ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]

_WORD_END = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Assign weights by source name; the ``None`` key matches documents with a null source."""
    cases = [
        when(col("source").eqNullSafe(name), weight) for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn("weight", coalesce(*cases, lit(default)))


def cycled_weights(*weights: float) -> Weighting:
    """Assign weights round-robin to the sources in code-point order, with null last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        flagged = sources.withColumn("unnamed", col("source").isNull())
        ranked = with_preceding_totals(flagged, [], ["unnamed", "source"], rank=lit(1))
        weight_index = (col("rank") % len(weights)).cast("int")
        return ranked.select(
            *sources.columns, lit(list(weights))[weight_index].alias("weight")
        )

    return assign_weights


def compute_source_targets(
    sources: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Add a ``target`` word count to rows of ``source``, ``source_size`` and ``weight``.

    A budget of ``share`` times the total size is allocated by weight. Each source is capped at
    ``max_epochs`` times its size, and the excess is redistributed to the others by weight. A null
    or non-positive weight gives a target of zero.

    Sources are sorted by the order in which they reach their cap. Each yields a candidate number of
    words per unit of weight, assuming that all preceding sources are capped. Incorrect assumptions
    underestimate the true value, so the maximum is the solution and no iteration is needed.
    """
    weight = greatest(col("weight").cast("double"), lit(0.0))
    capacity = col("source_size") * float(max_epochs)
    sources = stage(sources.withColumn("weight", weight), "weights")
    total_size, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    active = sources.filter("weight > 0").withColumn("lasts", capacity / col("weight"))
    ranked = with_preceding_totals(
        active, [], ["lasts", "source"], given=capacity, spent=weight
    )
    words_left = share * (total_size or 0) - col("given")
    weight_left = (total_weight or 0) - col("spent")
    words_per_weight = (
        ranked.agg(F.max(try_divide(words_left, weight_left))).first()[0] or 0.0
    )
    return sources.withColumn(
        "target", least(capacity, col("weight") * words_per_weight)
    )


def _random_key(seed: int) -> Column:
    key = xxhash64(
        lit(seed), "doc_id", isnull("source"), "source", text_or_empty("text")
    )
    return key.alias("random_key")


def plan_mix(
    docs: DataFrame,
    weight_fn: Weighting,
    share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how many words to sample from each row of ``doc_id``, ``source`` and ``text``.

    Returns one row per input row: ``doc_id``, ``source``, ``random_key``, ``size`` in words,
    ``source_size``, the source's ``target`` (see ``compute_source_targets``) and ``taken``, the
    sampled word count including repeats. Per source, ``taken`` sums to the rounded target and at
    most one document is truncated. The result depends on the seed, but not on row order or
    partitioning.

    A null text has no words and is never sampled. Null sources and IDs are treated as ordinary
    values. Duplicate rows are counted separately. Other columns are ignored, and empty input
    produces an empty plan.
    """
    size = F.size(words(text_or_empty("text"))).cast("long").alias("size")
    doc_sizes = stage(docs.select("doc_id", "source", _random_key(seed), size), "sizes")
    sources = stage(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "sources"
    )
    targets = compute_source_targets(weight_fn(sources), share, max_epochs)
    ordered = with_preceding_totals(
        doc_sizes, ["source"], ["random_key", "doc_id"], before=col("size")
    )

    budget = least(
        F.round("target").cast("long"), floor(col("source_size") * max_epochs)
    )
    budgeted = lookup(ordered, targets, "source", load="source_size").withColumns(
        {"budget": budget, "epoch_size": greatest("source_size", lit(1))}
    )
    return budgeted.selectExpr(
        *"doc_id source random_key size source_size target".split(),
        "budget div epoch_size * size"
        " + least(greatest(budget % epoch_size - before, 0), size) AS taken",
    )


def mix_documents(
    docs: DataFrame,
    weight_fn: Weighting,
    share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Build the mix from ``plan_mix``, with one row per sampled copy and a zero-based ``epoch``.

    All columns are passed through. If a budget ends within a document, the last copy's ``text`` is
    truncated at a word boundary and ``is_cut`` is true. Rows with the same ID, source and text are
    emitted as copies of one of them. Rows without words are excluded.
    """
    plan = plan_mix(docs, weight_fn, share, max_epochs, seed).filter("taken > 0")
    join_key = struct("doc_id", "random_key").alias("identity")
    totals = plan.groupBy(join_key).agg(
        F.sum("taken").alias("taken"), F.max("size").alias("size")
    )
    rows = docs.select(
        pack_passthrough_columns(docs.columns), "doc_id", _random_key(seed)
    )
    distinct_rows = rows.select("row", join_key).dropDuplicates(["identity"])
    copies = distinct_rows.join(totals, "identity").selectExpr(
        "*", "explode(sequence(0, (taken - 1) div size)) AS epoch"
    )
    words_left = col("taken") - col("epoch") * col("size")
    truncated = concat_ws(
        "", F.slice(split("row.text", _WORD_END), 1, words_left.cast("int"))
    )
    is_truncated = words_left < col("size")
    text = when(is_truncated, truncated).otherwise(col("row.text"))
    mixed = copies.withColumns(
        {"row": col("row").withField("text", text), "is_cut": is_truncated}
    )
    return unpack_passthrough_columns(mixed, "epoch", "is_cut")
