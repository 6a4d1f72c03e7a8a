"""Align sheets and tables with arbitrary headers to a common schema.

A raw sheet row holds its sheet's first row in ``headers`` and its own values in ``cells``, so one
projection aligns any number of different layouts without a shuffle. Headers are matched exactly.
If several headers map to the same field, the leftmost is used.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    arrays_overlap,
    coalesce,
    col,
    get,
    lit,
    transform,
    when,
)

from sheetfold.functions.wide import (
    literal,
    quoted,
    string_array_literal,
    string_map_literal,
)
from sheetfold.operators.clean import drop_keyless_rows, null_tokens
from sheetfold.operators.joins import equi_join
from sheetfold.operators.ordered import with_row_number_and_previous_values
from sheetfold.schema import exclude_fields
from sheetfold.sources.catalog import Catalog

SHEET_KEY = ("file_path", "sheet_index")

_OUT_OF_RANGE_INDEX = 2**31 - 1


def contains_key_header(headers: Column | str, catalog: Catalog) -> Column:
    """Check whether an array contains an alias of the order ID, first name or last name."""
    return coalesce(
        arrays_overlap(headers, string_array_literal(catalog.key_aliases)), lit(False)
    )


def header_markers(catalog: Catalog) -> Column:
    """Map each element of ``headers`` to its marker, or to null if it is not in the catalog."""
    markers = string_map_literal(catalog.markers)
    return transform("headers", lambda header: markers[header])


def skip_invalid_sheets(rows: DataFrame, catalog: Catalog) -> DataFrame:
    """Drop the rows of sheets that have none of the three key headers."""
    return rows.filter(contains_key_header("headers", catalog))


def standardize_headers(rows: DataFrame, catalog: Catalog) -> DataFrame:
    """Replace each known header with its canonical name and leave the others unchanged."""
    canonical_names = string_map_literal(
        {alias: column.canonical for alias, column in catalog.by_alias.items()}
    )
    standardized = transform(
        "headers", lambda header: coalesce(canonical_names[header], header)
    )
    return rows.withColumn("headers", standardized)


def drop_unknown_columns(rows: DataFrame, catalog: Catalog) -> DataFrame:
    """Filter ``headers`` and ``cells`` to the positions whose header is in the catalog."""
    known_headers = string_array_literal(catalog.by_alias)
    indices = transform(
        "headers",
        lambda header, index: when(array_contains(known_headers, header), index),
    )

    def select_known(col_name: str) -> Column:
        return transform("_places", lambda index: get(col_name, index))

    with_indices = rows.withColumn("_places", array_compact(indices))
    filtered_cols = {
        col_name: select_known(col_name) for col_name in ("headers", "cells")
    }
    return with_indices.withColumns(filtered_cols).drop("_places")


def _first_matching_cell_sql(aliases: Sequence[str]) -> str:
    """Build SQL for the cell under the leftmost header in ``aliases``, or null if none matches.

    The bitmask turns "not found" into an out-of-range index. The equivalent ``nullif`` expression
    doubles optimizer time with every alias of a key field.
    """
    index_exprs = [
        f"(array_position(headers, {literal(alias)}) - 1) & {_OUT_OF_RANGE_INDEX}"
        for alias in aliases
    ]
    return (
        f"get(cells, int(least({', '.join(index_exprs)}, {_OUT_OF_RANGE_INDEX})))"
        if index_exprs
        else "string(NULL)"
    )


def cells_to_fields(rows: DataFrame, catalog: Catalog) -> DataFrame:
    """Replace ``headers`` and ``cells`` with one column per field, null where a sheet lacks it."""
    field_exprs = [
        f"{_first_matching_cell_sql(catalog.aliases_of(f))} AS {quoted(f)}"
        for f in catalog.fields
    ]
    return rows.selectExpr(
        *map(quoted, exclude_fields(rows.columns, "headers", "cells")), *field_exprs
    )


def align_sheets(rows: DataFrame, catalog: Catalog) -> DataFrame:
    """Convert raw sheet rows into records with the catalog's fields.

    Unknown columns are dropped, missing ones are null, missing-value tokens become null and rows
    without a key are dropped. Names are not normalized.
    """
    records = cells_to_fields(skip_invalid_sheets(rows, catalog), catalog)
    return drop_keyless_rows(null_tokens(records, catalog.fields))


def number_sheets(records: DataFrame) -> DataFrame:
    """Add ``sheet_seq``, a one-based sheet number ordered by file path and then sheet index."""
    sheets = with_row_number_and_previous_values(
        records.select(*SHEET_KEY).distinct(), [], SHEET_KEY, "sheet_seq"
    )
    return equi_join(records, sheets, SHEET_KEY)


def rename_columns(
    df: DataFrame, renames: Mapping[str, str], keep_cols: Sequence[str]
) -> DataFrame:
    """Rename columns by exact name, then drop those that are not in ``keep_cols``."""
    new_names = [renames.get(name, name) for name in df.columns]
    positional_df = df.toDF(*[f"_{position}" for position in range(len(new_names))])
    selected_cols = [
        col(f"_{new_names.index(name)}").alias(name)
        for name in keep_cols
        if name in new_names
    ]
    return positional_df.select(*selected_cols)


def pad_missing_columns(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Select ``fields`` as strings, in order after the other columns. Missing fields are null."""
    field_exprs = [
        f"string({quoted(name) if name in df.columns else 'NULL'}) AS {quoted(name)}"
        for name in fields
    ]
    return df.selectExpr(
        *map(quoted, exclude_fields(df.columns, *fields)), *field_exprs
    )


def project_report_columns(report: DataFrame, catalog: Catalog) -> DataFrame:
    """Select exactly the catalog's columns, in catalog order and with their canonical names."""
    projected = pad_missing_columns(report, catalog.fields).select(*catalog.fields)
    return projected.toDF(*catalog.table_columns)


@dataclass(frozen=True)
class Source:
    """A regular table used as input in place of one sheet.

    ``renames`` maps its column names to fields, and ``row_order`` names the column that orders
    and identifies its rows.
    """

    name: str
    table: DataFrame
    renames: Mapping[str, str] = field(default_factory=dict)
    row_order: str = "entry_id"

    def records(self, keep_cols: Sequence[str]) -> DataFrame:
        """Return the renamed columns in ``keep_cols``, with the row order as ``entry_id``."""
        with_entry_id = self.table.withColumn("entry_id", col(quoted(self.row_order)))
        return rename_columns(with_entry_id, self.renames, ["entry_id", *keep_cols])


def union_sources(
    sources: Sequence[Source], fields: Sequence[str], carry: Sequence[str] = ()
) -> DataFrame:
    """Union the sources under a common schema, with a one-based ``source_rank`` in input order.

    ``carry`` names passthrough columns, which must exist in every source and keep their types.
    """
    aligned_dfs = [
        pad_missing_columns(source.records([*carry, *fields]), fields).select(
            lit(source.name).alias("source_table"), lit(rank).alias("source_rank"), "*"
        )
        for rank, source in enumerate(sources, start=1)
    ]
    return reduce(DataFrame.unionByName, aligned_dfs)
