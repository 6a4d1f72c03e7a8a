"""Window calculations over groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    broadcast,
    coalesce,
    count,
    last,
    lit,
    max_by,
    row_number,
    spark_partition_id,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from sheetfold.functions.wide import pack_fields
from sheetfold.operators.joins import equi_join
from sheetfold.schema import exclude_fields
from sheetfold.storage.scratch import stage


def with_row_number_and_previous_values(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    row_number_col: str,
    **lag_exprs: Column,
) -> DataFrame:
    """Add a 1-based row number and previous values within each key, ordered by ``order_by``.

    Each keyword adds a column with the last non-null value of its expression on a preceding row.

    A plain window would sort all of a key's rows in one task. Instead, the data is
    range-partitioned, the window runs per partition, and keys that span partitions carry over
    their totals. Only a partition's first key can continue from an earlier one, so at most one
    row per partition is broadcast.
    """
    partitioned = stage(
        df.withColumns(lag_exprs)
        .repartitionByRange(*keys, *order_by)
        .withColumn("_slice", spark_partition_id()),
        "slices",
    )
    group_cols = ["_slice", *keys]

    def last_non_null(name: str) -> Column:
        return max_by(name, when(F.col(name).isNotNull(), struct(*order_by))).alias(
            name
        )

    totals = partitioned.groupBy(*group_cols).agg(
        count("*").alias("_rows"), *map(last_non_null, lag_exprs)
    )
    carry_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_struct = struct(
        F.sum("_rows").over(carry_window).alias("_rows"),
        *[
            last(name, ignorenulls=True).over(carry_window).alias(name)
            for name in lag_exprs
        ],
    )
    carry = totals.select(*group_cols, carry_struct.alias("_carry")).filter(
        "_carry._rows IS NOT NULL"
    )

    local_window = Window.partitionBy(*group_cols).orderBy(*order_by)
    preceding_rows = local_window.rowsBetween(Window.unboundedPreceding, -1)
    columns = {
        row_number_col: row_number().over(local_window)
        + coalesce("_carry._rows", lit(0))
    }
    for name in lag_exprs:
        columns[name] = coalesce(
            last(name, ignorenulls=True).over(preceding_rows), f"_carry.{name}"
        )
    joined = equi_join(partitioned, broadcast(carry), group_cols, "left")
    return joined.withColumns(columns).drop("_slice", "_carry")


def with_preceding_totals(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **amounts: Column
) -> DataFrame:
    """Add a running total per key for each keyword, by ``order_by``, excluding the current row.

    As in ``with_row_number_and_previous_values``, range partitions are summed separately and
    their totals carried over. Range partitioning reads ``df`` twice.
    """
    ranged = df.repartitionByRange(*keys, *order_by).withColumn(
        "_slice", spark_partition_id()
    )
    partitioned = stage(ranged, "slices")
    group_cols = ["_slice", *keys]
    frame = (Window.unboundedPreceding, -1)

    totals = partitioned.groupBy(*group_cols).agg(
        *[F.sum(col).alias(name) for name, col in amounts.items()]
    )
    carry_window = Window.partitionBy(*keys).orderBy("_slice")
    carry_sums = [
        F.sum(name).over(carry_window.rowsBetween(*frame)).alias(name)
        for name in amounts
    ]
    carry_struct = when(row_number().over(carry_window) > 1, struct(*carry_sums))
    carry = totals.select(*group_cols, carry_struct.alias("_carry")).filter(
        "_carry IS NOT NULL"
    )

    preceding_rows = (
        Window.partitionBy(*group_cols).orderBy(*order_by).rowsBetween(*frame)
    )
    running_totals = {
        name: coalesce(F.sum(amount).over(preceding_rows), lit(0))
        + coalesce(F.col("_carry")[name], lit(0))
        for name, amount in amounts.items()
    }
    joined = equi_join(partitioned, broadcast(carry), group_cols, "left")
    return joined.withColumns(running_totals).drop("_slice", "_carry")


def forward_asof_join(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    since: Column,
    time_col: str,
    *tiebreakers: str,
) -> DataFrame:
    """Join each probe to the first event for its key with ``time_col`` at or after ``since``.

    Events with equal timestamps are ordered by the integer columns ``tiebreakers``. The match is
    returned as the struct ``event``, or null if there is none. Probes and events are unioned and
    sorted by descending time, and each probe takes the nearest preceding event. This avoids a
    many-to-many join for keys that are hot on both sides.
    """
    tagged_probes = probes.select(
        *keys,
        (-unix_micros(since)).alias("_ago"),
        lit(True).alias("_is_probe"),
        array(xxhash64(*probes.columns)).alias("_tie"),
        pack_fields(exclude_fields(probes.columns, *keys)).alias("_probe"),
    )
    tagged_events = events.select(
        *keys,
        (-unix_micros(time_col)).alias("_ago"),
        lit(False).alias("_is_probe"),
        array(*map(bitwise_not, tiebreakers)).alias("_tie"),
        pack_fields(exclude_fields(events.columns, *keys)).alias("event"),
    )
    timeline = tagged_probes.unionByName(tagged_events, allowMissingColumns=True)
    filled = with_row_number_and_previous_values(
        timeline, keys, ["_ago", "_is_probe", "_tie"], "_place", event=F.col("event")
    )
    return filled.filter("_is_probe").select(*keys, "_probe.*", "event")
