"""Cluster rows into shards by several columns, so that a filter on any of them can skip files.

Each column is quantised by rank, the cells are ordered along a Hilbert curve, and the curve is
split into ranges of equal weight. The curve follows Hamilton, "Compact Hilbert Indices" (2006).
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    count,
    expr,
    floor,
    get,
    getbit,
    greatest,
    lit,
    sequence,
    struct,
    when,
)
from pyspark.sql.types import NumericType, TimestampType

from sheetfold.functions.wide import quoted
from sheetfold.llm.expressions import array_literal, bucketize, let
from sheetfold.llm.frames import pack_passthrough_columns, unpack_passthrough_columns
from sheetfold.operators.ordered import with_preceding_totals
from sheetfold.storage.files import escape_glob
from sheetfold.storage.scratch import stage

MAX_DIMENSIONS = 6


def _build_hilbert_transitions(num_dims: int) -> list[int]:
    """Build the Hilbert curve's state transition table. Each step reads one bit per coordinate.

    A state encodes the corner at which the curve enters a cube and the axis along which it exits.
    Entry ``state << num_dims | corner`` holds ``next_state << num_dims | position``, where
    ``position`` is the corner's index in the traversal order.
    """
    num_corners = 1 << num_dims

    def gray_code(number: int) -> int:
        return number ^ number >> 1

    def rotate_left(bits: int, shift: int) -> int:
        return (bits << shift | bits >> num_dims - shift) % num_corners

    transitions = [0] * (num_dims * num_corners * num_corners)
    for axis, entry, position in product(
        range(num_dims), range(num_corners), range(num_corners)
    ):
        corner = entry ^ rotate_left(gray_code(position), axis + 1)
        next_entry = entry ^ rotate_left(gray_code(max(position - 1, 0) & ~1), axis + 1)
        odd_position = (position - 1) | 1
        direction = (
            (odd_position ^ odd_position + 1).bit_length() - 1 if position else 0
        )
        next_state = (axis + direction + 1) % num_dims * num_corners + next_entry
        transitions[(axis * num_corners + entry) * num_corners + corner] = (
            next_state * num_corners + position
        )
    return transitions


def hilbert_index(coordinates: Sequence[Column], bits: int) -> Column:
    """Return the Hilbert index of a cell with integer coordinates from 0 to ``2 ** bits - 1``."""
    num_dims = len(coordinates)
    if not 0 < num_dims <= MAX_DIMENSIONS or not 0 < bits * num_dims < 64:
        raise ValueError(
            f"a curve has 1 to {MAX_DIMENSIONS} dimensions and at most 63 bits in all"
        )
    num_corners = 1 << num_dims
    transitions = array_literal(_build_hilbert_transitions(num_dims), "int")

    def encode_cell(cell: Column) -> Column:
        def apply_transition(acc: Column, level: Column) -> Column:
            corner = sum(
                getbit(cell[axis], level) * (1 << axis) for axis in range(num_dims)
            )
            transition = transitions[acc["state"] + corner]
            return struct(
                (transition - transition % num_corners).alias("state"),
                (acc["index"] * num_corners + transition % num_corners).alias("index"),
            )

        initial = struct(lit(0).alias("state"), lit(0).cast("long").alias("index"))
        return aggregate(sequence(lit(bits - 1), lit(0)), initial, apply_transition)[
            "index"
        ]

    return let(array(*coordinates), encode_cell)


def _to_comparable_value(docs: DataFrame, col_name: str) -> Column:
    """Wrap a column in a ``number``/``label`` struct, so that mixed types can share one array."""
    value = col(quoted(col_name))
    is_numeric = isinstance(docs.schema[col_name].dataType, NumericType | TimestampType)
    number, label = (value, lit(None)) if is_numeric else (lit(None), value)
    return struct(
        number.cast("double").alias("number"), label.cast("string").alias("label")
    )


def _quantise_by_rank(
    points: DataFrame, num_dims: int, bits: int, row_count: int
) -> list[Column]:
    """Map each element of ``point`` to the grid cell that contains the midrank of its value.

    Ranks are exact and computed over all rows. Only each cell's upper bound is collected to the
    driver.
    """
    values = points.selectExpr("posexplode(point) AS (axis, value)")
    value_counts = values.groupBy("axis", "value").count()
    ranked = with_preceding_totals(
        value_counts, ["axis"], ["value"], before=col("count")
    )
    cell = floor((col("before") + col("count") / 2) / max(row_count, 1) * (1 << bits))
    non_null = ranked.filter("value.number IS NOT NULL OR value.label IS NOT NULL")
    upper_bounds = (
        non_null.groupBy("axis", cell.alias("cell"))
        .agg(F.max("value").alias("top"))
        .collect()
    )

    def quantise_axis(axis: int) -> Column:
        axis_bounds = sorted(
            (row for row in upper_bounds if row.axis == axis), key=lambda row: row.cell
        )
        is_string = bool(axis_bounds) and axis_bounds[0].top.label is not None
        field, data_type = ("label", "string") if is_string else ("number", "double")
        value = col("point")[axis][field]
        bucket = bucketize(value, [row.top[field] for row in axis_bounds], data_type)
        cells = array_literal([row.cell for row in axis_bounds], "long")
        return when(value.isNull(), 0).otherwise(get(cells, bucket))

    return [quantise_axis(axis) for axis in range(num_dims)]


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    keep_cols: Sequence[str] = ("doc_id",),
    weight_col: str | None = None,
    ties: Sequence[str] = ("doc_id",),
    bits: int = 8,
) -> DataFrame:
    """Assign each row a ``curve_index``, a zero-based ``shard`` and a gapless ``slot`` within it.

    Without ``weight_col``, shard row counts differ by at most one. With that integer column, each
    shard's total weight is within one row's weight of the mean. The ``ties`` columns break ties
    within a cell, so a heavily skewed cell is spread across tasks and shards like any other rows.

    Nulls sort first in each dimension, and a weight that is null or below 1 counts as 1. Duplicate
    rows get consecutive slots. With too few rows some shards stay empty, and empty input returns
    an empty result.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    row_weight = greatest(col(quoted(weight_col)), lit(1)) if weight_col else lit(1)
    projected = docs.select(
        pack_passthrough_columns(keep_cols),
        array(*[_to_comparable_value(docs, name) for name in dimensions]).alias(
            "point"
        ),
        struct(*map(quoted, ties)).alias("tie"),
        row_weight.cast("long").alias("weight"),
    )
    points = stage(projected, "points")
    row_count, total_weight = points.agg(count("*"), F.sum("weight")).first()
    curve_index = hilbert_index(
        _quantise_by_rank(points, len(dimensions), bits, row_count), bits
    )
    indexed = points.withColumn("curve_index", curve_index).drop("point")
    ranked = with_preceding_totals(
        indexed, [], ["curve_index", "tie"], rank=lit(1), before=col("weight")
    )
    doubled_midpoint = "CAST(2 * before + weight AS DECIMAL(25))"
    sharded = ranked.selectExpr(
        "*",
        f"int({doubled_midpoint} * {num_shards} div {2 * (total_weight or 1)}) AS shard",
    )
    shard_starts = sharded.groupBy("shard").agg(F.min("rank").alias("start"))
    with_slots = sharded.join(broadcast(shard_starts), "shard").withColumn(
        "slot", expr("rank - start")
    )
    return unpack_passthrough_columns(with_slots, "curve_index", "shard", "slot")


def compute_shard_bounds(sharded: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute ``n_rows`` and each dimension's ``min`` and ``max`` per ``shard``, for pruning."""
    bounds = [
        struct(
            F.min(quoted(name)).alias("min"), F.max(quoted(name)).alias("max")
        ).alias(name)
        for name in dimensions
    ]
    return sharded.groupBy("shard").agg(count("*").alias("n_rows"), *bounds)


def write_shards(sharded: DataFrame, dimensions: Sequence[str], path: str) -> DataFrame:
    """Write Parquet partitioned by shard to a new path and return its ``compute_shard_bounds``.

    A large shard is written by multiple tasks. Each file covers a contiguous range of the curve,
    so file-level min/max statistics are tight too.
    """
    partitioned = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    partitioned.write.partitionBy("shard").parquet(path)
    written = sharded.sparkSession.read.schema(sharded.schema).parquet(
        escape_glob(path)
    )
    return compute_shard_bounds(written, dimensions)
