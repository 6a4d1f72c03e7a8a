"""Column catalogs, which define a report's columns and the sheet headers that map to them.

A catalog is a text file with one line per report column::

    tube-number: Order ID, Barcode

The marker before the colon identifies the column, the first value is its canonical name, and all
values are accepted as header aliases.
"""

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    col,
    count,
    explode,
    get,
    max_by,
    row_number,
    size,
    split,
    transform,
    when,
)

from sheetfold.functions.text import strip
from sheetfold.schema import KEY_FIELDS
from sheetfold.sources.text import read_lines

# Markers that identify the order ID, first name and last name, regardless of their headers.
KEY_MARKERS = {
    "tube-number": "order_id",
    "first-name": "first_name",
    "last-name": "last_name",
}

# The worksheet column limit. Caps the catalog rows collected to the driver to build a schema.
MAX_COLUMNS = 16_384

# Internal column names that fields derived from markers must not collide with.
_RESERVED_COLUMNS = frozenset(
    "cells deleted effect file_path header_row_no headers kind problem record_key received_at "
    "row_no sheet_index sheet_name sheet_seq stamp stored version".split()
)


class CatalogError(ValueError):
    """Raised when a catalog does not define a valid report schema."""


class CatalogColumn(NamedTuple):
    """A column defined by one catalog line. ``field`` is its DataFrame column name."""

    marker: str
    canonical: str
    aliases: tuple[str, ...]
    field: str


class Catalog:
    """A report schema built from ``(marker, aliases)`` pairs."""

    def __init__(self, lines: Iterable[tuple[str, Sequence[str]]]):
        field_by_marker = dict(KEY_MARKERS)
        self.columns: list[CatalogColumn] = []
        for marker, aliases in lines:
            if marker not in field_by_marker:
                field = (
                    re.sub("[^a-z0-9]+", "_", marker.lower()).strip("_") or "unnamed"
                )
                while field in _RESERVED_COLUMNS or field in field_by_marker.values():
                    field += "_"
                field_by_marker[marker] = field
            self.columns.append(
                CatalogColumn(
                    marker, aliases[0], tuple(aliases), field_by_marker[marker]
                )
            )

    @classmethod
    def from_lines(cls, lines: DataFrame) -> "Catalog":
        """Parse one catalog from ``line_no`` and ``line_text``, skipping lines without a colon."""
        entries = _entries(lines).filter("marker IS NOT NULL").orderBy("line_no")
        rows = entries.select("marker", "aliases").limit(MAX_COLUMNS + 1).collect()
        if len(rows) > MAX_COLUMNS:
            raise CatalogError(f"a catalog can define at most {MAX_COLUMNS} columns")
        return cls(rows)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Catalog":
        """Read a catalog from a text file."""
        return cls.from_lines(read_lines(spark, path))

    @cached_property
    def fields(self) -> list[str]:
        """The distinct field names in catalog order."""
        return list(dict.fromkeys(column.field for column in self.columns))

    @cached_property
    def headers(self) -> list[str]:
        """The canonical header for each field in ``fields``."""
        return list(
            {column.field: column.canonical for column in self.columns}.values()
        )

    @cached_property
    def table_columns(self) -> list[str]:
        """``headers`` as unique column names, with the field appended to empty or duplicate ones."""
        names: dict[str, str] = {}
        for field, name in zip(self.fields, self.headers):
            while not name or name.lower() in names:
                name = f"{name} ({field})".lstrip()
            names[name.lower()] = name
        return list(names.values())

    @cached_property
    def by_alias(self) -> dict[str, CatalogColumn]:
        """Mapping of header alias to column. A duplicate alias resolves to its last definition."""
        return {
            alias: column
            for column in self.columns
            for alias in column.aliases
            if alias
        }

    @property
    def markers(self) -> dict[str, str]:
        """Mapping of header alias to marker."""
        return {alias: column.marker for alias, column in self.by_alias.items()}

    def aliases_of(self, *fields: str) -> list[str]:
        """Return the header aliases that map to any of the given fields."""
        return [
            alias for alias, column in self.by_alias.items() if column.field in fields
        ]

    @property
    def key_aliases(self) -> list[str]:
        """The header aliases for the order ID, first name and last name."""
        return self.aliases_of(*KEY_FIELDS)

    @property
    def problems(self) -> list[str]:
        """Validation errors for missing key markers and duplicate markers; empty if valid."""
        counts = Counter(column.marker for column in self.columns)
        missing = [
            f"key marker {key!r} is missing" for key in KEY_MARKERS if key not in counts
        ]
        return missing + [
            f"marker {key!r} is repeated" for key in counts if counts[key] > 1
        ]

    def checked(self) -> "Catalog":
        """Return the catalog if valid, otherwise raise a ``CatalogError`` listing its errors."""
        if self.problems:
            raise CatalogError("; ".join(self.problems))
        return self


def _entries(lines: DataFrame) -> DataFrame:
    """Drop blank lines and add ``colons``, ``marker``, ``canonical`` and ``aliases``."""
    parts = split("line_text", ":")
    aliases = transform(split(get(parts, 1), ","), lambda value: strip(value))
    return lines.filter(strip(col("line_text")) != "").withColumns(
        {
            "colons": size(parts) - 1,
            "marker": when(size(parts) > 1, parts[0]),
            "canonical": aliases[0],
            "aliases": aliases,
        }
    )


def parse_catalogs(lines: DataFrame) -> DataFrame:
    """Parse each non-blank catalog line, recording its first validation error in ``problem``.

    ``lines`` must have ``catalog_name``, ``line_no`` and ``line_text``. Window partitions span at
    most one catalog, which has only one line per report column.
    """
    catalog_window = Window.partitionBy("catalog_name").orderBy("line_no")
    marker = col("marker")

    def is_duplicate(key: str) -> Column:
        return (
            row_number().over(
                Window.partitionBy("catalog_name", key).orderBy("line_no")
            )
            > 1
        )

    error_code = (
        when(col("colons") == 0, "no_colon")
        .when(col("colons") > 1, "extra_colon")
        .when((marker == "") | (marker != strip(marker)), "bad_marker")
        .when(is_duplicate("marker"), "repeated_marker")
        .when(is_duplicate("canonical"), "repeated_canonical")
        .when(array_contains("aliases", ""), "empty_value")
    )
    column_no = when(marker.isNotNull(), count(marker).over(catalog_window)).cast("int")
    return _entries(lines.repartition("catalog_name")).select(
        "catalog_name",
        "line_no",
        column_no.alias("column_no"),
        "marker",
        "canonical",
        "aliases",
        error_code.alias("problem"),
    )


def alias_lookup(lines: DataFrame) -> DataFrame:
    """Map each catalog's header aliases to columns and count the lines that define each alias."""
    aliases = _entries(lines).withColumn("alias", explode(array_distinct("aliases")))
    return (
        aliases.filter(col("alias") != "")
        .groupBy("catalog_name", "alias")
        .agg(
            max_by("marker", "line_no").alias("marker"),
            max_by("canonical", "line_no").alias("canonical"),
            count("*").alias("claims"),
        )
    )
