"""Find the linked members of each group without materializing all pairs.

Each task compares the members of a tile of bounded weight and returns only enough edges to connect
the linked ones. A small group fits in one tile. In a large group, each member is first assigned to
two random tiles, which connects a cluster of near-duplicates in linear time. Only the members
outside the group's largest component are then compared with all others, block by block, so no link
is missed.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from sheetfold.operators.components import connected_components, build_star_edges
from sheetfold.operators.joins import lookup
from sheetfold.storage.scratch import stage

# Takes a batch of complete tiles, the tile boundaries, and each row's zero-based label.
# Returns the lowest label linked to each label. Rows with the same label are already linked.
Linker = Callable[[pa.RecordBatch, np.ndarray, np.ndarray], np.ndarray]


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup batches sorted by ``tile`` so that no tile is split across batches."""
    buffered = []
    for batch in batches:
        tiles = batch["tile"].to_numpy()
        last_tile_start = np.searchsorted(tiles, tiles[-1])
        if last_tile_start or buffered and buffered[0]["tile"][0].as_py() != tiles[0]:
            yield pa.concat_batches([*buffered, batch.slice(0, last_tile_start)])
            buffered = []
        buffered.append(batch.slice(last_tile_start))
    if buffered:
        yield pa.concat_batches(buffered)


def _compare_within_tiles(
    assignments: DataFrame, payloads: DataFrame, linker: Linker
) -> DataFrame:
    """Return edges between the ``label`` values that are linked within any ``tile``."""

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            tile_starts = np.unique(batch["tile"].to_numpy(), return_index=True)[1]
            labels, label_indices = np.unique(
                batch["label"].to_numpy(), return_inverse=True
            )
            yield build_star_edges(
                pa.array(labels),
                linker(batch, np.append(tile_starts, len(batch)), label_indices),
            )

    with_payloads = (
        assignments.select("tile", "label", "node").join(payloads, "node").drop("node")
    )
    partitioned = with_payloads.repartition("tile").sortWithinPartitions("tile")
    return partitioned.mapInArrow(link_partition, "node long, parent long")


def _random_block(num_blocks: Column, seed: int) -> Column:
    return pmod(xxhash64("group", "node", lit(seed)), num_blocks)


def _assign_remaining_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Assign tiles that pair each member outside its group's heaviest ``label`` with all others."""
    label_weights = members.groupBy("group", "label").agg(
        F.sum("weight").alias("weight")
    )
    block_counts = label_weights.groupBy("group").agg(
        F.max(struct("weight", "label"))["label"].alias("main"),
        ceil(F.max("weight") / block_weight).alias("inner"),
        ceil((F.sum("weight") - F.max("weight")) / block_weight).alias("outer"),
    )
    block_counts = stage(
        block_counts.filter("outer > 0").withColumn("blocks", expr("inner + outer")),
        "split",
    )
    in_main_component = col("label") == col("main")
    inner_block = col("outer") + _random_block(col("inner"), 0)
    block = when(in_main_component, inner_block).otherwise(
        _random_block(col("outer"), 0)
    )
    num_paired_blocks = when(in_main_component, col("outer")).otherwise(col("blocks"))
    tile = xxhash64("group", least(block, "other"), greatest(block, "other"))
    return (
        lookup(members, block_counts, "group", load="blocks")
        .filter("blocks IS NOT NULL")
        .withColumn("other", explode(sequence(lit(0), num_paired_blocks - 1)))
        .withColumn("tile", tile)
    )


def find_edges_within_groups(
    members: DataFrame, payloads: DataFrame, linker: Linker, block_weight: int
) -> DataFrame:
    """Return ``node``/``parent`` edges with the same connectivity as all links within groups.

    ``members`` has ``group``, ``node`` and ``weight``. ``payloads`` has ``node`` and the columns
    that ``linker`` needs. Both are read several times. A tile's total weight is about twice
    ``block_weight``.
    """
    group_totals = members.groupBy("group").agg(
        count("*").alias("size"), F.sum("weight").alias("total")
    )
    fits_one_tile = col("total") <= 2 * block_weight
    num_tiles = when(fits_one_tile, 1).otherwise(ceil(col("total") / block_weight))
    groups = stage(
        group_totals.filter("size > 1").select("group", num_tiles.alias("tiles")),
        "groups",
    )
    candidates = lookup(members, groups, "group", load="tiles").filter(
        "tiles IS NOT NULL"
    )
    random_tiles = [
        xxhash64("group", _random_block(col("tiles"), seed)) for seed in (1, 2)
    ]
    tile = explode(array_distinct(array(random_tiles))).alias("tile")
    assignments = candidates.select("node", col("node").alias("label"), tile)
    edges = _compare_within_tiles(assignments, payloads, linker)
    large_groups = groups.filter("tiles > 1")
    if large_groups.isEmpty():
        return edges

    components = connected_components(edges)
    large_group_members = lookup(members, large_groups, "group", load="tiles").filter(
        "tiles IS NOT NULL"
    )
    labelled = large_group_members.join(components, "node", "left").select(
        "group", "node", "weight", coalesce("component", "node").alias("label")
    )
    remaining_assignments = _assign_remaining_tiles(
        stage(labelled, "labelled"), block_weight
    )
    return _compare_within_tiles(remaining_assignments, payloads, linker).union(
        components
    )
