"""Build a globally sorted capture index by merging the sorted runs of a collection's archives.

Lines are range-partitioned evenly on sampled boundaries, so a frequently captured URL can span
several partitions. Each task performs a k-way merge of one partition using a loser tree. Runs
arrive in small blocks, sorted by the last line of the preceding block (Knuth's forecasting), so a
task buffers only one block per run.
"""

import zlib
from bisect import bisect_right
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, chain, groupby, islice, pairwise
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    from_json,
    max_by,
    split,
    struct,
    when,
)

from sheetfold.llm.expressions import array_literal
from sheetfold.llm.warc import RUN_SUFFIX, Collection
from sheetfold.storage.scratch import stage

_SAMPLES_PER_PART = 32
_LINES_PER_BATCH = 10_000
# Index lines are ASCII, so this sorts after all of them.
_END_OF_RUN_SENTINEL = b"\xff"
_BLOCK_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "after": pa.binary(),
        "run": pa.string(),
        "number": pa.int32(),
        "is_last": pa.bool_(),
        "lines": pa.binary(),
    }
)


def merge_runs(runs: Sequence[Iterator[bytes]]) -> Iterator[bytes]:
    """Merge k sorted runs of ASCII lines using a loser tree.

    Each internal node stores the run that lost its comparison, so advancing a run only replays
    its leaf-to-root path. This costs one comparison per tree level for each line.
    """
    k = len(runs)
    heads = [next(run, _END_OF_RUN_SENTINEL) for run in runs]
    winners = [0] * k + list(range(k))
    losers = [0] * k
    for node in range(k - 1, 0, -1):
        children = winners[2 * node : 2 * node + 2]
        winners[node], losers[node] = sorted(children, key=heads.__getitem__)
    winner = winners[1] if k else None
    while k and heads[winner] != _END_OF_RUN_SENTINEL:
        yield heads[winner]
        heads[winner] = next(runs[winner], _END_OF_RUN_SENTINEL)
        node = (winner + k) // 2
        while node:
            if heads[losers[node]] < heads[winner]:
                losers[node], winner = winner, losers[node]
            node //= 2


def _build_run_iterators(blocks: Iterator[dict]) -> list[Iterator[bytes]]:
    """Return one line iterator per run. Blocks must arrive in the order the merge consumes them."""
    buffers = defaultdict(deque)

    def iter_lines(run: str) -> Iterator[bytes]:
        while True:
            while not buffers[run]:
                next_block = next(blocks)
                buffers[next_block["run"]].append(next_block)
            block = buffers[run].popleft()
            yield from block["lines"].splitlines()
            if block["is_last"]:
                return

    for block in blocks:
        buffers[block["run"]].append(block)
        if block["number"]:
            break
    return [iter_lines(run) for run in buffers]


def _sample_range_boundaries(
    collection: Collection, num_parts: int, num_lines: int
) -> list[bytes]:
    step = max(num_lines // (num_parts * _SAMPLES_PER_PART), 1)

    def sample_run(archive: str, run: BinaryIO) -> Iterator[dict]:
        start = zlib.crc32(archive.encode()) % step
        return ({"line": line} for line in islice(run, start, None, step))

    sample_df = collection.scan(
        sample_run, pa.schema({"line": pa.binary()}), RUN_SUFFIX
    )
    lines = sorted(sample_df.toArrow()["line"].to_pylist())
    return [
        lines[len(lines) * part // num_parts] for part in range(1, num_parts) if lines
    ]


def _number_lines(
    partition_id: int, lines: Iterable[bytes]
) -> Iterator[pa.RecordBatch]:
    """Number a partition's merged lines overall (``place``) and within each URL key (``nth``)."""
    url_groups = groupby(lines, key=lambda line: line[: line.index(b" ")])
    ranked_lines = chain.from_iterable(enumerate(group, 1) for _, group in url_groups)
    rows = (
        (partition_id, index, rank, line)
        for index, (rank, line) in enumerate(ranked_lines)
    )
    for batch in batched(rows, _LINES_PER_BATCH):
        yield pa.record_batch(
            list(map(pa.array, zip(*batch))), ["part", "place", "nth", "line"]
        )


def _merge_partitions(
    collection: Collection, boundaries: list[bytes], block_lines: int
) -> DataFrame:
    boundaries_bc = collection.spark.sparkContext.broadcast(boundaries)

    def split_run(archive: str, run: BinaryIO) -> Iterator[dict]:
        for part, lines in groupby(
            run, key=lambda line: bisect_right(boundaries_bc.value, line)
        ):
            prev_line = b""
            blocks = chain(batched(lines, block_lines), [None])
            for block_no, (block, next_block) in enumerate(pairwise(blocks)):
                fields = (
                    part,
                    prev_line,
                    archive,
                    block_no,
                    next_block is None,
                    b"".join(block),
                )
                yield dict(zip(_BLOCK_SCHEMA.names, fields))
                prev_line = block[-1]

    def merge_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = chain.from_iterable(batch.to_pylist() for batch in batches)
        for part, part_blocks in groupby(blocks, key=itemgetter("part")):
            yield from _number_lines(
                part, merge_runs(_build_run_iterators(part_blocks))
            )

    blocks_df = collection.scan(split_run, _BLOCK_SCHEMA, RUN_SUFFIX).repartitionById(
        len(boundaries) + 1, "part"
    )
    sorted_df = blocks_df.sortWithinPartitions("part", "after", "number")
    return sorted_df.mapInArrow(
        merge_blocks, "part long, place long, nth long, line binary"
    )


def _apply_partition_offsets(merged_df: DataFrame, num_parts: int) -> DataFrame:
    """Convert partition-local numbering to global numbering using one summary row per partition."""
    last_row = max_by(struct("url_key", "nth"), "place")
    summaries = (
        merged_df.groupBy("part").agg(count("*"), F.min("url_key"), last_row).collect()
    )
    row_offsets = [0] * num_parts
    rank_offsets = [0] * num_parts
    total, prev_key, prev_count = 0, None, 0
    for part, num_rows, first_key, (last_key, last_count) in sorted(summaries):
        row_offsets[part], rank_offsets[part] = total, (
            prev_count if first_key == prev_key else 0
        )
        total, prev_key = total + num_rows, last_key
        prev_count = last_count + (rank_offsets[part] if last_key == first_key else 0)
    part = col("part").cast("int")
    rank_offset = when(
        expr("nth = place + 1"), array_literal(rank_offsets, "long")[part]
    ).otherwise(0)
    numbering_cols = {
        "position": array_literal(row_offsets, "long")[part] + col("place"),
        "capture_no": col("nth") + rank_offset,
    }
    return merged_df.withColumns(numbering_cols).drop("part", "place", "nth")


def build_capture_index(
    collection: Collection, lines_per_part: int = 1_000_000, block_lines: int = 64
) -> DataFrame:
    """Build an index of all captures, ordered by ``url_key``, ``captured_at`` and ``page_id``.

    Each row includes the ``payload_digest``, the record's ``archive``, ``offset`` and ``length``,
    a 0-based global ``position``, and a 1-based ``capture_no`` within its URL. Ties are broken by
    digest and archive location. An empty collection produces an empty index.
    """
    num_lines = collection.manifest().agg(F.sum("n_records")).first()[0] or 0
    num_parts = max(
        collection.spark.sparkContext.defaultParallelism,
        -(-num_lines // lines_per_part),
    )
    lines_df = _merge_partitions(
        collection,
        _sample_range_boundaries(collection, num_parts, num_lines),
        block_lines,
    )
    json_schema = (
        "page_id long, digest string, filename string, offset long, length long"
    )
    split_df = lines_df.withColumn("fields", split(col("line").cast("string"), " ", 3))
    parsed_df = split_df.withColumn(
        "details", from_json(col("fields")[2], json_schema)
    ).selectExpr(
        *"part place nth".split(),
        "fields[0] AS url_key",
        "to_timestamp(fields[1] || 'Z', 'yyyyMMddHHmmssX') AS captured_at",
        "details.page_id",
        "details.digest AS payload_digest",
        "details.filename AS archive",
        "details.offset",
        "details.length",
    )
    return _apply_partition_offsets(stage(parsed_df, "captures"), num_parts)
