"""Tests for Hilbert curve indexing and shard assignment."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import pytest
from pyspark.sql.functions import shiftright

from sheetfold.llm.sharding import assign_shards, hilbert_index, write_shards
from tests.llm.support import EDGE_CASE_TEXTS, documents
from tests.support.compare import rows


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 4), (3, 3), (4, 2), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, dimensions, bits):
    axes = [shiftright("id", axis * bits) % 2**bits for axis in range(dimensions)]
    cells_df = spark.range(2 ** (dimensions * bits)).select(
        hilbert_index(axes, bits), *axes
    )
    sorted_cells = sorted(rows(cells_df))
    assert [cell[0] for cell in sorted_cells] == list(range(len(sorted_cells)))
    for prev, curr in pairwise(sorted_cells):
        assert sum(abs(a - b) for a, b in zip(prev[1:], curr[1:])) == 1


@pytest.mark.parametrize("weight", [None, "n_chars"])
def test_shards_are_balanced_and_contiguous_with_skewed_data(
    spark, many_partitions, weight
):
    rng = random.Random(3)
    data = [(i, "same", "hot", "en") for i in range(200)] + [(None, "é", "", None)] * 3
    data += [(200 + i, text, None, "de") for i, text in enumerate(EDGE_CASE_TEXTS[:-1])]
    data += [(300 + i, "x" * rng.randrange(90), f"s{i % 9}", "fr") for i in range(300)]
    keep_columns = ["doc_id", "n_chars"]
    sharded_df = assign_shards(
        documents(spark, data), ["source", "lang", "n_chars"], 8, keep_columns, weight
    )
    sorted_rows = sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot))
    assert Counter(row.doc_id for row in sorted_rows) == Counter(row[0] for row in data)
    assert all(
        prev.curve_index <= curr.curve_index for prev, curr in pairwise(sorted_rows)
    )
    weights_by_shard = defaultdict(list)
    for row in sorted_rows:
        assert row.slot == len(weights_by_shard[row.shard])
        weights_by_shard[row.shard].append(max(row.n_chars, 1) if weight else 1)
    totals = [sum(weights_by_shard[shard]) for shard in range(8)]
    assert all(abs(total - sum(totals) / 8) < (90 if weight else 1) for total in totals)


def test_filter_on_either_dimension_prunes_most_shards(spark, tmp_path):
    grid_df = spark.range(4096).selectExpr(
        "id AS doc_id", "pow(id % 64, 3) AS x", "lpad(id div 64, 2, '0') AS y"
    )
    sharded_df = assign_shards(grid_df, ["x", "y"], 16, grid_df.columns)
    shard_stats = write_shards(
        sharded_df, ["x", "y"], str(tmp_path / "shards")
    ).collect()
    assert [shard.n_rows for shard in shard_stats] == [256] * 16
    assert sum(shard.x.min <= 20**3 <= shard.x.max for shard in shard_stats) == 4
    assert sum(shard.y.min <= "20" <= shard.y.max for shard in shard_stats) == 4


def test_empty_and_single_row_inputs(spark):
    assert rows(assign_shards(documents(spark, []), ["source", "n_chars"], 8)) == []
    single_row_df = assign_shards(
        documents(spark, [(1, EDGE_CASE_TEXTS[-1])]), ["source", "lang"], 8
    )
    assert rows(single_row_df.select("doc_id", "curve_index", "slot")) == [(1, 0, 0)]
