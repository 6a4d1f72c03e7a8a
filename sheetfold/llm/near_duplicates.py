"""Near-duplicate detection using bottom-k MinHash sketches.

Word shingles are hashed with a single function, and a sketch retains a text's k lowest hashes. The
k lowest hashes of the union of two sets are contained in their sketches and form a random sample of
that union (Broder, "On the Resemblance and Containment of Documents", 1997). Texts that meet the
similarity threshold therefore share a known minimum number of retained hashes. The steps are:

1. Deduplicate texts with identical shingle sets by linking them to one representative.
2. Generate candidates from an inverted index of retained hashes. With prefix filtering, a text that
   must share m hashes is omitted from the posting lists of its m - 1 most frequent ones, which
   removes boilerplate without losing any pair. Texts in a posting list whose sketches overlap
   enough form a candidate group.
3. Within each group, filter pairs by the union-sketch estimate and verify them by exact Jaccard
   similarity, computed over the 64-bit hashes of all shingles in both texts.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    isnotnull,
    min_by,
    monotonically_increasing_id,
    octet_length,
    row_number,
    struct,
    when,
)

from sheetfold.functions.wide import quoted
from sheetfold.llm.batches import (
    Words,
    lengths_to_offsets,
    chunks,
    build_list_array,
    map_texts,
    prepare_text_rows,
)
from sheetfold.llm.frames import join_ids
from sheetfold.llm.tiles import find_edges_within_groups
from sheetfold.operators.components import connected_components, union_roots
from sheetfold.operators.joins import BROADCAST_ROWS, lookup
from sheetfold.storage.scratch import stage

_BITMAP_BITS = 1024
_LONG_POSTING_LIST_SIZE = 128
# Per-row overhead added to a text's byte length, which bounds both a tile's row count and its size.
_ROW_WEIGHT = 2048


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's shingles of ``width`` words.

    ASCII letters are lower-cased. A shorter text has one shingle, and one without words has none.
    """
    words = Words.of(pc.ascii_lower(texts))
    vocab_bytes = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64)[
        words.codes
    ]
    ngrams = [hashes]
    for offset in range(1, width):
        ngrams.append(
            _splitmix64_finalize(
                _splitmix64_finalize(ngrams[-1][:-1]) + hashes[offset:]
            )
        )
    sets = []
    for start, stop in pairwise(words.bounds.tolist()):
        last_offset = max(min(width, stop - start) - 1, 0)
        values = np.sort(ngrams[last_offset][start : stop - last_offset].view(np.int64))
        sets.append(np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]]))
    return sets


def _binomial_lower_bound(n_trials: int, prob: float, alpha: float) -> int:
    """Return the largest k with P(successes < k) <= ``alpha``, clamped to at least 1."""
    pmf = (
        math.comb(n_trials, k) * prob**k * (1 - prob) ** (n_trials - k)
        for k in range(n_trials)
    )
    return max(1, sum(tail <= alpha for tail in accumulate(pmf)))


class _ShingleTile:
    """Dictionary-encoded shingle sets for one-to-many comparisons through a lookup table."""

    def __init__(self, sets: Sequence[np.ndarray], sketch_size: int):
        self.sizes = np.array([len(values) for values in sets])
        distinct, codes = np.unique(np.concatenate(sets), return_inverse=True)
        self._sets = np.split(codes, np.cumsum(self.sizes)[:-1])
        self._places = np.full(len(distinct) + 1, -1, np.int32)
        self._retained = sketch_size
        self._sketches = np.full(
            (len(sets), min(sketch_size, self.sizes.max())), len(distinct)
        )
        for sketch, values in zip(self._sketches, self._sets):
            sketch[: len(values)] = values[:sketch_size]

    def _places_in(self, query: int, codes: np.ndarray) -> np.ndarray:
        query_codes = self._sets[query]
        self._places[query_codes] = np.arange(len(query_codes))
        positions = self._places.take(codes)
        self._places[query_codes] = -1
        return positions

    def union_sketch_hits(self, query: int, candidates: np.ndarray) -> np.ndarray:
        """Count the bottom-k hashes of each pair's union that occur in both sets."""
        positions = self._places_in(query, self._sketches[candidates])
        shared = positions >= 0
        rank_in_union = positions + np.cumsum(~shared, axis=1, dtype=np.int32)
        return np.count_nonzero(shared & (rank_in_union < self._retained), axis=1)

    def intersections(self, query: int, candidates: np.ndarray) -> np.ndarray:
        """Return the exact intersection size of the query set with each candidate set."""
        shared = (
            self._places_in(query, np.concatenate([self._sets[i] for i in candidates]))
            >= 0
        )
        return np.add.reduceat(
            shared, lengths_to_offsets(self.sizes[candidates])[:-1], dtype=np.int64
        )


@dataclass(frozen=True)
class BottomK:
    """Similarity settings and sketch operations for near-duplicate detection.

    A sketch holds ``retained`` hashes, of which the lowest ``indexed`` go into the inverted index.
    Each of these two filters has a false-negative rate of at most ``risk`` at the ``threshold``,
    and far less above it. Tasks compare blocks of ``block_sketches`` or ``block_bytes``.
    """

    shingle_words: int = 5
    threshold: Fraction = Fraction(4, 5)
    retained: int = 256
    indexed: int = 64
    risk: float = 1e-9
    block_sketches: int = 256
    block_bytes: int = 2 << 20

    @cached_property
    def _likely_hits(self) -> dict[int, int]:
        prob = float(self.threshold)
        return {
            k: _binomial_lower_bound(k, prob, self.risk)
            for k in (self.retained, self.indexed)
        }

    def least_overlap(self, sizes: np.ndarray, k: int) -> np.ndarray:
        """Return how many of the union's bottom-k hashes a set must share with a near duplicate."""
        numerator, denominator = self.threshold.as_integer_ratio()
        max_unshared = sizes * (denominator - numerator) // numerator
        sketch_bound = np.maximum(self._likely_hits[k], k - max_unshared)
        return np.minimum(-(-sizes * numerator // denominator), sketch_bound)

    def _reaches(self, count: np.ndarray, total: np.ndarray) -> np.ndarray:
        return count * self.threshold.denominator >= total * self.threshold.numerator

    def _sizes_fit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._reaches(np.minimum(left, right), np.maximum(left, right))

    def describe(self, batch: pa.RecordBatch) -> list:
        """Compute each text's set size, set digest, indexed hashes, minimum overlap and bitmap.

        Each retained hash flips one bit, so the Hamming distance between two bitmaps is at most the
        number of hashes in which their sketches differ. This bounds the overlap using a sixteenth
        of a sketch's bytes.
        """
        sets = compute_shingle_sets(batch["text"], self.shingle_words)
        sizes = np.array([len(values) for values in sets], np.int64)
        row_indices = np.repeat(np.arange(len(sets)), np.minimum(sizes, self.retained))
        bit_indices = (
            np.concatenate([values[: self.retained] for values in sets]) % _BITMAP_BITS
        )
        flip_counts = np.zeros(len(sets) * _BITMAP_BITS, np.uint8)
        np.add.at(flip_counts, row_indices * _BITMAP_BITS + bit_indices, np.uint8(1))
        indexed_hashes = np.concatenate([values[: self.indexed] for values in sets])
        return [
            sizes,
            [xxhash.xxh3_128_digest(values) for values in sets],
            build_list_array(indexed_hashes, np.minimum(sizes, self.indexed)),
            self.least_overlap(sizes, self.indexed).astype(np.int32),
            [
                bitmap.tobytes()
                for bitmap in np.packbits(flip_counts & 1).reshape(len(sets), -1)
            ],
        ]

    def link_overlaps(
        self, batch: pa.RecordBatch, bounds: np.ndarray, labels: np.ndarray
    ):
        """Link the texts in each posting list whose sketches could meet the minimum overlap."""
        sizes = batch["n_shingles"].to_numpy()
        bitmaps = np.frombuffer(
            b"".join(batch["bitmap"].to_numpy(zero_copy_only=False)), np.uint64
        )
        bitmaps = bitmaps.reshape(len(batch), -1)
        n_hashes = np.minimum(sizes, self.retained)
        min_overlap = self.least_overlap(sizes, self.retained)
        group_ends = np.repeat(bounds[1:], np.diff(bounds))
        roots = np.arange(labels.max() + 1)
        indices = np.arange(len(batch))
        for offset in range(1, np.diff(bounds).max()):
            indices = indices[indices + offset < group_ends[indices]]
            left = indices[self._sizes_fit(sizes[indices], sizes[indices + offset])]
            left = left[roots[labels[left]] != roots[labels[left + offset]]]
            right = left + offset
            hamming = np.bitwise_count(bitmaps[left] ^ bitmaps[right]).sum(
                axis=1, dtype=np.int64
            )
            max_overlap = (n_hashes[left] + n_hashes[right] - hamming) // 2
            is_candidate = max_overlap >= np.maximum(
                min_overlap[left], min_overlap[right]
            )
            roots = union_roots(
                roots, labels[left[is_candidate]], labels[right[is_candidate]]
            )
        return roots

    def link_duplicates(
        self, batch: pa.RecordBatch, bounds: np.ndarray, labels: np.ndarray
    ):
        """Link the pairs in each group that pass the sketch filter and the exact Jaccard check."""
        width = self.shingle_words
        sets = [
            values
            for chunk in chunks([batch])
            for values in compute_shingle_sets(chunk["text"], width)
        ]
        roots = np.arange(labels.max() + 1)
        for start, stop in pairwise(bounds):
            tile = _ShingleTile(sets[start:stop], self.retained)
            nodes = labels[start:stop]
            sizes = tile.sizes
            min_overlap = self.least_overlap(tile.sizes, self.retained)
            for i in np.flatnonzero(sizes)[1:]:
                unlinked = roots[nodes[:i]] != roots[nodes[i]]
                candidates = np.flatnonzero(
                    unlinked & self._sizes_fit(sizes[i], sizes[:i])
                )
                if len(candidates):
                    hits = tile.union_sketch_hits(i, candidates)
                    candidates = candidates[
                        hits >= np.maximum(min_overlap[i], min_overlap[candidates])
                    ]
                if len(candidates):
                    shared = tile.intersections(i, candidates)
                    matches = nodes[
                        candidates[
                            self._reaches(shared, sizes[i] + sizes[candidates] - shared)
                        ]
                    ]
                    roots = union_roots(roots, np.full_like(matches, nodes[i]), matches)
        return roots


def _with_posting_counts(postings: DataFrame) -> DataFrame:
    """Add the exact ``count`` of each posting's ``value``.

    To avoid skew, the lengths of the longest posting lists are broadcast and their postings are
    salted by node. All other lists are counted within their window partition.
    """
    lengths = postings.groupBy("value").agg(F.count("*").alias("length"))
    longest = lengths.filter(col("length") > _LONG_POSTING_LIST_SIZE).orderBy(
        desc("length"), "value"
    )
    hot_keys = broadcast(stage(longest.limit(BROADCAST_ROWS), "long_lists"))
    salted_window = Window.partitionBy("value", when(isnotnull("length"), col("node")))
    count = coalesce("length", F.count("*").over(salted_window))
    return postings.join(hot_keys, "value", "left").withColumn("count", count)


def _build_inverted_index(sketches: DataFrame) -> DataFrame:
    """Index each ``node`` by its shared hashes (as ``group``), skipping the most frequent ones."""
    postings = sketches.select("node", "overlap", explode("indexed").alias("value"))
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "value")
    shared = _with_posting_counts(postings).filter("count > 1")
    ranked = shared.withColumn("rank", row_number().over(frequency_window))
    index = ranked.filter("rank >= overlap").selectExpr(
        "value AS group", "node", "1 AS weight"
    )
    return stage(index, "lists")


def _find_verified_edges(
    texts: DataFrame, sketches: DataFrame, method: BottomK
) -> DataFrame:
    """Return edges that connect the near duplicates among texts with distinct shingle sets."""
    candidate_edges = find_edges_within_groups(
        _build_inverted_index(sketches),
        sketches.select("node", "n_shingles", "bitmap"),
        method.link_overlaps,
        method.block_sketches,
    )
    candidate_groups = connected_components(candidate_edges).selectExpr(
        "explode(array(node, component)) AS node", "component AS group"
    )
    candidate_groups = stage(candidate_groups.distinct(), "neighbours")
    candidates = join_ids(texts, candidate_groups, "node", "inner").distinct()
    weight = octet_length("text").cast("long") + _ROW_WEIGHT
    candidates = stage(candidates.withColumn("weight", weight), "candidates")
    return find_edges_within_groups(
        candidates.drop("text"),
        candidates.select("node", "text"),
        method.link_duplicates,
        method.block_bytes,
    )


def group_near_duplicates(
    docs: DataFrame,
    method: BottomK = BottomK(),
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group documents into connected components of pairs that meet the Jaccard threshold.

    Returns one row per input row: the integer ``key_col``, ``n_shingles``, ``component_id`` (the
    lowest key in the component) and ``kept`` (true if that is the row's own key).

    Texts that are null or have no words are never linked. Neither are rows with a null key, which
    are kept with a null component. Rows that share a key form one document with the edges of all
    their texts. Texts are compared in full, other columns are ignored, and empty input produces an
    empty result.
    """
    rows = prepare_text_rows(docs, [key_col], text_col)
    node = col("row")[key_col].cast("long").alias("node")
    schema = "n_shingles long, digest binary, indexed array<long>, overlap int, bitmap binary"
    sketched = (
        map_texts(rows, method.describe, schema).withColumn("node", node).drop("row")
    )
    sketched = stage(
        sketched.withColumn("line", monotonically_increasing_id()), "sketches"
    )

    valid = sketched.filter("n_shingles > 0 AND node IS NOT NULL")
    first = F.min(struct("node", "line")).alias("first")
    sets = valid.groupBy("digest").agg(first, F.count("*").alias("size"))
    duplicate_sets = stage(sets.filter("size > 1"), "repeated_sets")
    duplicates = lookup(valid, duplicate_sets, "digest", load="size").filter(
        "line != first.line"
    )
    duplicates = stage(
        duplicates.selectExpr("line", "node", "first.node AS parent"), "copies"
    )
    representatives = join_ids(valid, duplicates.select("line"), "line", "left_anti")

    edges = _find_verified_edges(rows.select(node, "text"), representatives, method)
    components = connected_components(edges.union(duplicates.drop("line")))
    component = coalesce("component", "node")
    return join_ids(sketched, components, "node", "left").select(
        col("node").alias(key_col),
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("node")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    method: BottomK = BottomK(),
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one row per group from ``group_near_duplicates``, preserving all columns.

    The row with the lowest key is kept, with ties broken by the text that sorts first.
    """
    key = quoted(key_col)
    groups = group_near_duplicates(docs, method, key_col, text_col).filter(
        f"{key} IS NOT NULL"
    )
    stats = groups.groupBy(key).agg(
        bool_and("kept").alias("kept"), F.count("*").alias("rows")
    )
    affected_keys = stage(stats.filter("NOT kept OR rows > 1"), "touched")
    result = join_ids(docs, affected_keys.select(key), key_col, "left_anti")
    tied_keys = affected_keys.filter("kept").select(key)
    if not tied_keys.isEmpty():
        first = min_by(struct(*map(quoted, docs.columns)), struct(quoted(text_col)))
        deduped = (
            join_ids(docs, tied_keys, key_col, "left_semi")
            .groupBy(key)
            .agg(first.alias("row"))
        )
        result = result.unionByName(deduped.select("row.*"))
    return result.select(*map(quoted, docs.columns))
