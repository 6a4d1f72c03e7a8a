"""Null-safe equi-joins that spread skewed keys across tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from sheetfold.functions.wide import quoted
from sheetfold.schema import exclude_fields
from sheetfold.storage.scratch import stage

# Maximum number of rows to broadcast from a narrow table.
BROADCAST_ROWS = 200_000


def equi_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Null-safe join on ``keys``, which appear once in the result. ``how`` is inner or a left type.

    Adaptive query execution (AQE) splits a skewed partition only if both inputs come directly
    from a shuffle. If one side was just aggregated by the join keys, as the person table is,
    Spark reuses its partitioning and sends every row with a placeholder name to one task. Adding
    a hash of the keys to the join condition forces a shuffle on both sides, and lets the join's
    sorts compare a number before comparing strings.

    Skew is measured in compressed bytes, which undercounts duplicate rows. Aggregate those first.
    """
    hash_sql = f"xxhash64({', '.join(map(quoted, keys))})"
    key_aliases = {key: f"_right_key_{position}" for position, key in enumerate(keys)}
    left = left.selectExpr("*", f"{hash_sql} AS _left_hash")
    right = right.selectExpr(
        f"{hash_sql} AS _right_hash",
        *[f"{quoted(key)} AS {alias}" for key, alias in key_aliases.items()],
        *map(quoted, exclude_fields(right.columns, *keys)),
    )
    conditions = [f"{quoted(key)} <=> {alias}" for key, alias in key_aliases.items()]
    joined = left.join(
        right, expr(" AND ".join(["_left_hash = _right_hash", *conditions])), how
    )
    return joined.drop("_left_hash", "_right_hash", *key_aliases.values())


def shuffle_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run ``equi_join`` as a sort-merge join, for when both sides grow with the input.

    Spark estimates size from compressed files and ignores rows added by explode, so a side
    estimated at a few megabytes can reach hundreds when collected for a broadcast.
    """
    return equi_join(left, right.hint("merge"), keys, how)


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the left rows with at least one matching key on the right."""
    return equi_join(left, right.select(*keys).distinct(), keys, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the left rows with no matching key on the right."""
    return equi_join(left, right.select(*keys).distinct(), keys, "left_anti")


def lookup(rows: DataFrame, table: DataFrame, key: str, load: str) -> DataFrame:
    """Left-join a staged lookup table that has one row per ``key``.

    ``load`` names the column of ``table`` that measures each key's volume in ``rows``. The top
    ``BROADCAST_ROWS`` keys by load are broadcast to avoid shuffling their rows. Only rows with
    the remaining keys are shuffled, and none of those keys can be hot.
    """
    table = table.withColumnRenamed(key, "_key")
    condition = col(key).eqNullSafe(col("_key"))
    if table.count() <= BROADCAST_ROWS:
        return rows.join(broadcast(table), condition, "left").drop("_key")
    hot_keys = stage(
        table.orderBy(desc(load), "_key").limit(BROADCAST_ROWS), "heavy_keys"
    )
    hot_rows = rows.join(broadcast(hot_keys), condition)
    remaining_rows = rows.join(
        broadcast(hot_keys.select("_key")), condition, "left_anti"
    )
    return hot_rows.unionByName(remaining_rows.join(table, condition, "left")).drop(
        "_key"
    )


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], block_rows: int = 500
) -> DataFrame:
    """Inner-join on keys that can have many rows on both sides. Each input is read twice.

    AQE splits partitions by input size, not output size. This join salts each key's rows into
    blocks on both sides and distributes the block pairs (tiles) across tasks.
    """
    key_hash = xxhash64(*map(quoted, keys)).alias("_digest")
    sides = {"_left": left, "_right": right}
    tagged_keys = [
        side.select(key_hash, lit(name).alias("side")) for name, side in sides.items()
    ]
    block_counts = [
        ceil(count_if(col("side") == name) / block_rows).alias(name) for name in sides
    ]
    grids = DataFrame.union(*tagged_keys).groupBy("_digest").agg(*block_counts)
    grids = stage(
        grids.selectExpr("*", "_left * _right AS _tiles").filter("_tiles > 1"), "grids"
    )
    if grids.isEmpty():
        return equi_join(left, right, keys)
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def salt_side(side: str, other_side: str) -> DataFrame:
        columns = list(map(quoted, sides[side].columns))
        salted = lookup(
            sides[side].select("*", key_hash), grids, "_digest", load="_tiles"
        ).select(
            *columns,
            pmod(xxhash64(*columns), coalesce(side, lit(1))).alias(side),
            explode(sequence(lit(0), coalesce(other_side, lit(1)) - 1)).alias(
                other_side
            ),
        )
        tile_id = xxhash64(*map(quoted, keys), *sides)
        return (
            salted.withColumn("_tile", tile_id)
            .repartition(num_partitions, "_tile")
            .alias(side)
        )

    predicates = [
        expr(f"_left.{quoted(name)} <=> _right.{quoted(name)}")
        for name in (*keys, *sides)
    ]
    # Use the tile as the only join key so that the join reuses the existing partitioning.
    condition = expr("_left._tile = _right._tile") & least(*predicates)
    return (
        salt_side("_left", "_right")
        .join(salt_side("_right", "_left"), condition)
        .select(
            *[f"_left.{quoted(name)}" for name in left.columns],
            *[
                f"_right.{quoted(name)}"
                for name in exclude_fields(right.columns, *keys)
            ],
        )
    )
