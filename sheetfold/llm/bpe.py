"""Byte-level BPE by dynamic programming over prefixes.

A token sequence is the encoding of its bytes if and only if every adjacent pair, encoded on its
own, yields the same two tokens. Of the tokens that end a prefix, only one can therefore follow the
last token of the preceding bytes. Storing that token for every prefix allows single-pass encoding,
appending bytes without backtracking, and reusing the results that precede an edit.
"""

import base64
import os
from array import array
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, lit, struct

from sheetfold.llm.batches import (
    lengths_to_offsets,
    build_list_array,
    map_texts,
    broadcast_model,
    get_string_buffers,
    prepare_text_rows,
)
from sheetfold.llm.frames import unpack_passthrough_columns

# Splits text into pre-tokens that are encoded separately, as the public 50k vocabularies expect.
PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# With that pattern, whitespace after non-whitespace starts a new pre-token regardless of context.
_SPAN_BOUNDARY_PATTERN = r"(?<=\S)\s"

# Per-worker cache limits, about 70 MB in total. Evicted entries are recomputed on demand.
_MAX_CACHED_PAIRS = 300_000
_MAX_CACHED_SPANS = 170_000
_MAX_CACHED_SPAN_LENGTH = 40
# Encoding uses about twenty times as much memory as the input text.
_BYTES_PER_CHUNK = 2 << 20


class Vocabulary:
    """BPE vocabulary of ranked byte strings. Lower ranks merge first; a token's rank is its ID."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must hold all 256 bytes")
        self.ranks = dict(ranks)
        self._longest = max(map(len, ranks))
        self._valid_pairs: dict[int, bool] = {}
        self.tokens: list[bytes | None] = [None] * (max(ranks.values()) + 1)
        # Each token's merge rank (-1 for a single byte) and the two tokens merged to form it.
        self._origins: list[tuple[int, int, int] | None] = [None] * len(self.tokens)
        # Maps each token prefix to its own ID if it is reachable by merging, and otherwise to -1.
        self._beginnings = {
            token[:end]: -1 for token in ranks for end in range(1, len(token) + 1)
        }
        for token in sorted(ranks, key=lambda token: (len(token) > 1, ranks[token])):
            rank = ranks[token]
            self.tokens[rank], self._origins[rank] = token, self._origin(token, rank)
            if self._origins[rank]:
                self._beginnings[token] = rank

    @classmethod
    def read(cls, filename: str, folder: str | None = None) -> "Vocabulary":
        """Read one base64 token and its rank per line; ``folder`` defaults to ``$TOKENIZER_DIR``."""
        with open(
            os.path.join(folder or os.environ["TOKENIZER_DIR"], filename), "rb"
        ) as lines:
            pairs = (line.split() for line in lines if line.strip())
            return cls({base64.b64decode(token): int(rank) for token, rank in pairs})

    def _origin(self, token: bytes, rank: int) -> tuple[int, int, int] | None:
        if len(token) == 1:
            return -1, rank, rank
        splits = [(token[:i], token[i:]) for i in range(1, len(token))]
        for prefix, suffix in splits:
            left = self._beginnings[prefix]
            right = self._beginnings.get(suffix, -1)
            if left >= 0 and right >= 0 and self._stay_apart(left, right, rank):
                return rank, left, right
        if any(
            prefix in self.ranks and suffix in self.ranks for prefix, suffix in splits
        ):
            raise ValueError(f"token {rank} is not a merge of two tokens of lower rank")
        return None

    def _stay_apart(self, left: int, right: int, until: int) -> bool:
        """Check that no merge with rank below ``until`` crosses the boundary between two tokens.

        Their merges are undone in reverse order. At each step, the pair at the boundary must not
        take priority over the merge just undone. Rank ties go to the leftmost merge.
        """
        tokens = self.tokens
        merges = self._origins
        get_rank = self.ranks.get
        while get_rank(tokens[left] + tokens[right], until) >= until:
            left_rank, _, left_suffix = merges[left]
            right_rank, right_prefix, _ = merges[right]
            if left_rank > right_rank:
                until, left = left_rank, left_suffix
            elif right_rank >= 0:
                until, right = right_rank + 1, right_prefix
            else:
                return True
        return False

    def extend(self, last_tokens: list[int], pretoken: bytes) -> list[int]:
        """Append the last token of each prefix of ``pretoken`` not yet covered by ``last_tokens``.

        After an edit, truncate the list to the unchanged prefix and extend it again.
        """
        lookup_prefix = self._beginnings.get
        vocab_size = len(self.tokens)
        pair_cache = self._valid_pairs
        if len(pair_cache) > _MAX_CACHED_PAIRS:
            pair_cache.clear()
        min_start = max(len(last_tokens) - self._longest, 0)
        for end in range(len(last_tokens) + 1, len(pretoken) + 1):
            while (token := lookup_prefix(pretoken[min_start:end])) is None:
                min_start += 1
            start = min_start
            while start or token < 0:
                if token >= 0:
                    pair_key = last_tokens[start - 1] * vocab_size + token
                    if (valid := pair_cache.get(pair_key)) is None:
                        valid = pair_cache[pair_key] = self._stay_apart(
                            *divmod(pair_key, vocab_size), until=vocab_size
                        )
                    if valid:
                        break
                start += 1
                token = lookup_prefix(pretoken[start:end], -1)
            last_tokens.append(token)
        return last_tokens

    def unwind(self, last_tokens: Sequence[int]) -> list[int]:
        """Backtrack through ``last_tokens`` to recover the token IDs of the longest prefix."""
        ids, end = [], len(last_tokens)
        while end:
            ids.append(last_tokens[end - 1])
            end -= len(self.tokens[ids[-1]])
        return ids[::-1]


def _split_into_spans(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at pre-token boundaries, returning zero-copy spans and each text's span offset.

    Only boundaries identifiable from the two preceding bytes are used: a space or newline after a
    visible ASCII character or after a character from U+00C0 to U+07FF.
    """
    text_offsets, data = get_string_buffers(texts)
    raw_bytes = np.frombuffer(data, np.uint8)[text_offsets[0] : text_offsets[-1]]
    spaces = (
        np.flatnonzero((raw_bytes[2:] == ord(" ")) | (raw_bytes[2:] == ord("\n"))) + 2
    )
    last = raw_bytes[spaces - 1]
    second_last = raw_bytes[spaces - 2]
    boundaries = spaces[
        (last > 0x20) & (last < 0x7F) | (second_last >= 0xC3) & (second_last <= 0xDF)
    ]
    boundaries += text_offsets[0]
    insert_positions = np.searchsorted(boundaries, text_offsets)
    span_offsets = np.insert(boundaries, insert_positions, text_offsets)
    spans = pa.LargeStringArray.from_buffers(
        len(span_offsets) - 1, pa.py_buffer(span_offsets), data
    )
    return spans, insert_positions + np.arange(len(text_offsets))


class _Codec(dict):
    """Worker-side encoder and decoder that caches the packed token IDs of text spans."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._bytes = pa.array(vocabulary.tokens, pa.binary())
        self._pieces = regex.compile(PRETOKENIZE_PATTERN)

    def __missing__(self, span: str) -> bytes:
        vocabulary = self._vocabulary
        pretokens = self._pieces.findall(span)
        if len(pretokens) == 1:
            token_id = vocabulary.ranks.get(data := span.encode())
            ids = (
                vocabulary.unwind(vocabulary.extend([], data))
                if token_id is None
                else [token_id]
            )
            packed = array("i", ids).tobytes()
        else:
            packed = b"".join(map(self.__getitem__, pretokens))
        if len(self) >= _MAX_CACHED_SPANS:
            # Evict the newest entries, since the spans seen first tend to be the most frequent.
            for _ in range(_MAX_CACHED_SPANS // 10):
                self.popitem()
        if len(span) <= _MAX_CACHED_SPAN_LENGTH:
            self[span] = packed
        return packed

    def encode(self, texts: pa.Array) -> pa.Array:
        spans, starts = _split_into_spans(texts)
        dict_encoded = spans.dictionary_encode()
        packed = list(
            map(
                self.__getitem__, dict_encoded.dictionary.to_numpy(zero_copy_only=False)
            )
        )
        ids = np.frombuffer(b"".join(packed), np.int32)
        lengths = np.fromiter(map(len, packed), np.int64) // ids.itemsize
        ids_by_span = build_list_array(ids, lengths).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            ids_by_span.offsets.take(starts), ids_by_span.values
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._bytes))
        )
        tokens = self._bytes.take(pc.if_else(in_range, flat_ids, None))
        lengths = pc.list_value_length(ids).fill_null(0).to_numpy()
        return pc.if_else(
            ids.is_valid(), pc.binary_join(build_list_array(tokens, lengths), b""), None
        )

    def splice(
        self, ids: list[int], start: int, length: int, inserted: str
    ) -> np.ndarray:
        """Apply an edit, re-encoding only between the nearest span boundaries on either side."""
        tokens = [self._vocabulary.tokens[token] for token in ids]
        text = b"".join(tokens).decode()
        start = min(max(start, 0), len(text))
        stop = min(start + max(length, 0), len(text))
        prev_boundary = regex.search(
            f"(?r){_SPAN_BOUNDARY_PATTERN}", text, endpos=start
        )
        next_boundary = regex.search(_SPAN_BOUNDARY_PATTERN, text[stop:])
        left = prev_boundary.start() if prev_boundary else 0
        right = stop + next_boundary.start() if next_boundary else len(text)
        byte_offsets = [len(text[:end].encode()) for end in (left, right)]
        prefix_end, suffix_start = np.searchsorted(
            lengths_to_offsets([len(token) for token in tokens]), byte_offsets
        )
        reencoded = np.frombuffer(
            self[text[left:start] + inserted + text[stop:right]], np.int32
        )
        return np.concatenate(
            [np.int32(ids[:prefix_end]), reencoded, np.int32(ids[suffix_start:])]
        )


class Tokenizer:
    """Spark tokenization operators backed by a broadcast vocabulary."""

    def __init__(self, spark: SparkSession, vocabulary: Vocabulary):
        self._codec = broadcast_model(spark, _Codec(vocabulary))

    def encode(
        self,
        docs: DataFrame,
        keep: Sequence[str] = ("doc_id",),
        text: str = "text",
        round_trip: bool = False,
    ) -> DataFrame:
        """Encode each row's full text as token ``ids``, without special tokens or a shuffle.

        ``round_trip`` adds the bytes that these IDs decode to as ``decoded``. Null text is treated
        as empty and yields no IDs. Runtime is linear in text length, even for a single long word.
        Duplicate rows are preserved, and empty input gives an empty result.
        """
        codec = self._codec

        def encode_chunk(chunk: pa.RecordBatch) -> list:
            ids = codec.value.encode(chunk["text"])
            return [ids, codec.value.decode(ids)] if round_trip else [ids]

        result_ddl = (
            "ids array<int>, decoded binary" if round_trip else "ids array<int>"
        )
        encoded = map_texts(
            prepare_text_rows(docs, keep, text),
            encode_chunk,
            result_ddl,
            _BYTES_PER_CHUNK,
        )
        return unpack_passthrough_columns(encoded, *encoded.columns[1:])

    def decode(self, ids: Column) -> Column:
        """Decode token IDs to bytes, or null if the array is null or has a null or unknown ID."""
        codec = self._codec

        @arrow_udf("binary")
        def decode(batch: pa.Array) -> pa.Array:
            return codec.value.decode(batch)

        return decode(ids)

    def edit(
        self, ids: Column, start: Column, length: Column, inserted: Column
    ) -> Column:
        """Return token IDs after replacing ``length`` code points at ``start`` with ``inserted``.

        Only the words around the edit are re-encoded, but the result matches encoding the full
        edited text. ``start`` is zero-based; if it is null or past the end, the text is appended.
        Null IDs or text are treated as empty, and a null length as 0.
        """
        codec = self._codec

        @arrow_udf("array<int>")
        def edit(edits: pa.Array) -> pa.Array:
            spliced = [codec.value.splice(**edit) for edit in edits.to_pylist()]
            return pa.array(spliced, pa.list_(pa.int32()))

        return edit(
            struct(
                coalesce(ids, F.array()).alias("ids"),
                coalesce(start, lit(2**31)).alias("start"),
                coalesce(length, lit(0)).alias("length"),
                coalesce(inserted, lit("")).alias("inserted"),
            )
        )
