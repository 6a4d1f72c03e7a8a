"""Column expressions shared by the corpus operators."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    crc32,
    from_json,
    get,
    lit,
    regexp_extract_all,
    transform,
    when,
)

from sheetfold.functions.wide import quoted

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(col_name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(quoted(col_name)).cast("string"), lit(""))


def words(text: Column) -> Column:
    """Split text into an array of words, preserving order."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def assign_fold(id_col: Column, num_folds: int) -> Column:
    """Hash an ID to a 0-based fold that is stable across runs and engines; null for a null ID."""
    return crc32(id_col.cast("string")) % num_folds


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Otherwise the optimizer may inline the column into a lambda and re-evaluate it per element.
    """
    return transform(array(value), lambda x: body(x))[0]


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal, passing all values to the JVM in one call regardless of length."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def bucketize(value: Column, boundaries: Sequence, element_type: str) -> Column:
    """Count the ascending ``boundaries`` below ``value`` using binary search; 0 for null."""
    bounds_array = array_literal(boundaries, element_type)
    strides = [1 << power for power in reversed(range(len(boundaries).bit_length()))]

    def advance(acc: Column, stride: Column) -> Column:
        return when(
            get(bounds_array, acc + stride - 1) < value, acc + stride
        ).otherwise(acc)

    return aggregate(array_literal(strides, "int"), lit(0), advance)
