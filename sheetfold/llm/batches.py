"""Process text as Arrow and NumPy arrays inside Spark tasks, a few megabytes at a time."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import make_valid_utf8
from pyspark.sql.types import StructType

from sheetfold.llm.expressions import text_or_empty
from sheetfold.llm.frames import pack_passthrough_columns

_CHUNK_BYTES = 5 << 20


class _PickleByValue:
    """Wrapper that pickles an object with its class definition and unpickles as that object."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self):
        return cloudpickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size without requiring its code to be installed on workers."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def chunks(
    batches: Iterable[pa.RecordBatch], size: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of about ``size`` bytes of ``text``.

    ``size`` defaults to a few megabytes.
    """
    for batch in batches:
        chunk_ids = np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // (
            size or _CHUNK_BYTES
        )
        for start, stop in pairwise(
            [*np.unique(chunk_ids, return_index=True)[1], len(batch)]
        ):
            yield batch.slice(start, stop - start)


def prepare_text_rows(docs: DataFrame, keep: Sequence[str], text: str) -> DataFrame:
    """Select the passthrough columns as ``row``, and ``text`` as non-null, valid UTF-8."""
    return docs.select(
        pack_passthrough_columns(keep),
        make_valid_utf8(text_or_empty(text)).alias("text"),
    )


def map_texts(
    rows: DataFrame,
    compute: Callable[[pa.RecordBatch], Sequence],
    result_ddl: str,
    chunk_size: int | None = None,
) -> DataFrame:
    """Apply ``compute`` to each chunk of the output of ``prepare_text_rows``.

    Returns ``row`` and the columns declared in ``result_ddl``.
    """
    schema = StructType([rows.schema["row"], *StructType.fromDDL(result_ddl)])

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, chunk_size):
            yield pa.record_batch([chunk["row"], *compute(chunk)], names=schema.names)

    return rows.mapInArrow(process_batches, schema)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def build_list_array(
    values: np.ndarray | pa.Array, lengths: Sequence[int] | np.ndarray
) -> pa.Array:
    """Build an Arrow list array from flat values and the length of each list."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, pa.Buffer]:
    """Return a string array's byte offsets, including the final end offset, and its data buffer."""
    large_strings = strings.cast(pa.large_string())
    _, offsets, data = large_strings.buffers()
    return (
        np.frombuffer(offsets, np.int64)[large_strings.offset :][
            : len(large_strings) + 1
        ],
        data,
    )


def lookup_indices(values: pa.Array, table: pa.Array) -> np.ndarray:
    """Return each string's index in ``table``, or -1 if it is missing."""
    return pc.index_in(values, table.cast(values.type)).fill_null(-1).to_numpy()


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: text ``i`` is ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``.

    Values that depend only on the word are computed once per ``vocabulary`` entry.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace and dictionary-encode the words."""
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        offsets = token_lists.offsets.to_numpy()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.filter(is_word).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            lengths_to_offsets(is_word)[offsets],
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given position in ``codes``."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def count(
        self, positions: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        """Count the given positions per text, or sum their ``weights`` if provided."""
        return np.bincount(self.owners(positions), weights, len(self.bounds) - 1)
