"""Connected components of an undirected graph.

Implements the alternating large-star and small-star algorithm of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014), whose iteration count grows logarithmically with path
length. Before each iteration, tasks contract their local edges, which eliminates most iterations.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, least

from sheetfold.operators.joins import equi_join
from sheetfold.storage.scratch import stage

EDGES_PER_BLOCK = 500_000


def union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union pairs of node indices. ``roots`` maps each node to its component's minimum index."""
    while not np.array_equal(left_roots := roots[left], right_roots := roots[right]):
        np.minimum.at(
            roots,
            np.maximum(left_roots, right_roots),
            np.minimum(left_roots, right_roots),
        )
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots


def build_star_edges(nodes: pa.Array, roots: np.ndarray) -> pa.RecordBatch:
    """Build a (``node``, ``parent``) edge from each non-root node to its root."""
    children = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch(
        {"node": nodes.take(children), "parent": nodes.take(roots[children])}
    )


def _contract_block(edges: pa.Table) -> pa.RecordBatch:
    """Contract a block of edges so that each node points to its minimum reachable node."""
    nodes = pc.unique(
        pa.chunked_array(edges["node"].chunks + edges["parent"].chunks)
    ).sort()
    left, right = (pc.index_in(column, nodes).to_numpy() for column in edges.columns)
    return build_star_edges(nodes, union_roots(np.arange(len(nodes)), left, right))


def _contract_in_blocks(edges: DataFrame, block_size: int) -> tuple[DataFrame, bool]:
    """Contract edges in as few blocks as possible, and return whether they all fit in one."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        block = []
        for batch in batches:
            block.append(batch)
            if sum(map(len, block)) >= block_size:
                yield _contract_block(pa.Table.from_batches(block))
                block = []
        if block:
            yield _contract_block(pa.Table.from_batches(block))

    edges = stage(edges, "edges")
    num_blocks = edges.count() // block_size + 1
    star_edges = edges.coalesce(num_blocks).mapInArrow(contract_partition, edges.schema)
    return stage(star_edges, "stars"), num_blocks == 1


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add ``lowest`` to each edge: the minimum of its node and that node's neighbours."""
    min_neighbours = edges.groupBy("node").agg(
        least("node", F.min("parent")).alias("lowest")
    )
    return equi_join(edges, min_neighbours, ["node"])


def _large_star(edges: DataFrame) -> DataFrame:
    symmetric_edges = edges.unionByName(edges.toDF("parent", "node"))
    larger_neighbours = _with_min_neighbour(symmetric_edges).filter("parent > node")
    return larger_neighbours.selectExpr("parent AS node", "lowest AS parent").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    relinked_edges = _with_min_neighbour(edges).selectExpr(
        "if(parent = lowest, node, parent) AS node", "lowest AS parent"
    )
    return relinked_edges.distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Check whether the edges form stars: no node has two parents, or a parent and a child."""
    endpoints = edges.selectExpr(
        "stack(2, node, 1, 0, parent, 0, 1) AS (node, up, down)"
    )
    role_counts = endpoints.groupBy("node").agg(
        (F.sum("up") + F.max("down")).alias("roles")
    )
    return role_counts.filter("roles > 1").isEmpty()


def connected_components(
    edges: DataFrame, block_size: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Label nodes with the minimum node ID in their connected component.

    ``edges`` must have two columns of the same type. The result has the columns ``node`` and
    ``component``, and omits each component's minimum node. Each task holds about ``block_size``
    edges in memory at a time.
    """
    edges = edges.toDF("node", "parent").filter("node != parent")
    while True:
        edges, is_single_block = _contract_in_blocks(edges, block_size)
        if is_single_block or _has_converged(edges):
            return edges.toDF("node", "component")
        edges = _small_star(_large_star(edges))


def with_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``. An isolated node is its own component."""
    labelled = equi_join(nodes, connected_components(edges), ["node"], "left")
    return labelled.withColumn("component", coalesce("component", "node"))


def build_shared_value_edges(node_values: DataFrame) -> DataFrame:
    """Build edges between nodes that share a value, given ``node`` and ``value`` columns.

    Each node links to the minimum node with that value, so n nodes need n - 1 edges rather than
    all pairs.
    """
    node_values = (
        node_values.select("node", "value").filter("value IS NOT NULL").distinct()
    )
    hubs = node_values.groupBy("value").agg(
        F.min("node").alias("hub"), count("*").alias("holders")
    )
    return equi_join(node_values, hubs.filter("holders > 1"), ["value"]).select(
        "node", "hub"
    )
