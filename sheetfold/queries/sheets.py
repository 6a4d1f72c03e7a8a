"""Queries for parsing column catalogs and aligning raw sheets to them."""

from pyspark.sql import DataFrame, SparkSession

from sheetfold.operators import align
from sheetfold.plans import headers
from sheetfold.plans.report import unpivot_report, run_sheets_report
from sheetfold.queries import sql
from sheetfold.queries.dataset import Dataset
from sheetfold.queries.sql import ALL_FIELDS, WITH_CATALOGS
from sheetfold.schema import FIELDS, build_string_schema
from sheetfold.sources import catalog
from sheetfold.sources.text import read_lines
from sheetfold.storage.scratch import new_scratch_path

_ROW_KEY = (*align.SHEET_KEY, "row_no")
_KEY_MARKERS = "('tube-number', 'first-name', 'last-name')"
_WITH_STANDARD = f"""{WITH_CATALOGS},
    standard AS (FROM lookup WHERE catalog_name = 'standard'),
    known AS (SELECT map(list(alias), list(canonical)) AS canonical_of,
        list(alias) FILTER (marker IN {_KEY_MARKERS}) AS key_aliases FROM standard)"""


def load_column_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the catalog files into markers and aliases, flagging invalid lines."""
    dataset = Dataset(spark, sf_dir)
    lines = read_lines(
        spark, dataset.restore_texts(dataset.table("column_catalogs"), "catalog_name")
    )
    return catalog.parse_catalogs(lines.withColumnRenamed("text_name", "catalog_name"))


LOAD_COLUMN_CATALOG_SQL = f"""{WITH_CATALOGS}
    SELECT catalog_name, line_no,
        if(colons > 0, row_number() OVER (PARTITION BY catalog_name, colons > 0 ORDER BY line_no),
            NULL)::INT AS column_no,
        marker, canonical, aliases,
        CASE WHEN colons = 0 THEN 'no_colon' WHEN colons > 1 THEN 'extra_colon'
            WHEN marker = '' OR marker <> {sql.strip_whitespace("marker")} THEN 'bad_marker'
            WHEN line_no > min(line_no) OVER (PARTITION BY catalog_name, marker)
                THEN 'repeated_marker'
            WHEN line_no > min(line_no) OVER (PARTITION BY catalog_name, canonical)
                THEN 'repeated_canonical'
            WHEN list_contains(aliases, '') THEN 'empty_value' END AS problem
    FROM entries"""


def alias_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a lookup table from header alias to report column for each catalog."""
    return catalog.alias_lookup(Dataset(spark, sf_dir).table("column_catalogs"))


ALIAS_LOOKUP_SQL = f"{WITH_CATALOGS} SELECT * FROM lookup"


def standardize_headers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rename recognized headers in the raw sheet rows to their canonical names."""
    dataset = Dataset(spark, sf_dir)
    rows = align.standardize_headers(dataset.table("sheet_rows"), dataset.catalog())
    return rows.select(*_ROW_KEY, "headers", "cells")


STANDARDIZE_HEADERS_SQL = f"""{_WITH_STANDARD}
    SELECT file_path, sheet_index, row_no,
        [coalesce(canonical_of[h], h) FOR h IN headers] AS headers, cells
    FROM (SELECT *, (SELECT canonical_of FROM known) AS canonical_of FROM sheet_rows)"""


def skip_invalid_sheets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the raw rows of sheets that have at least one key column header."""
    dataset = Dataset(spark, sf_dir)
    rows = align.skip_invalid_sheets(dataset.table("sheet_rows"), dataset.catalog())
    return rows.select(*_ROW_KEY, "headers", "cells")


SKIP_INVALID_SHEETS_SQL = f"""{_WITH_STANDARD}
    SELECT file_path, sheet_index, row_no, headers, cells FROM sheet_rows
    WHERE list_has_any(headers, (SELECT key_aliases FROM known))"""


def drop_unknown_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop raw sheet columns that are not in the catalog."""
    dataset = Dataset(spark, sf_dir)
    rows = align.drop_unknown_columns(dataset.table("sheet_rows"), dataset.catalog())
    return rows.select(*_ROW_KEY, "headers", "cells")


DROP_UNKNOWN_COLUMNS_SQL = f"""{_WITH_STANDARD},
    placed AS (
        SELECT *, [i FOR i IN range(1, len(headers) + 1) IF canonical_of[headers[i]] IS NOT NULL]
            AS places
        FROM (SELECT *, (SELECT canonical_of FROM known) AS canonical_of FROM sheet_rows))
    SELECT file_path, sheet_index, row_no, [placed.headers[i] FOR i IN places] AS headers,
        [placed.cells[i] FOR i IN places] AS cells FROM placed"""


def align_sheets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Align raw sheet rows to the standard schema, dropping rows with no key."""
    dataset = Dataset(spark, sf_dir)
    records = align.align_sheets(dataset.table("sheet_rows"), dataset.catalog())
    return align.pad_missing_columns(records, FIELDS).select(*_ROW_KEY, *FIELDS)


ALIGN_SHEETS_SQL = f"""{WITH_CATALOGS}
    SELECT file_path, sheet_index, row_no, {ALL_FIELDS} FROM {sql.align_to_catalog("sheet_rows")}"""


def union_sheets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Union all raw sheets into one table of records, with ``sheet_seq`` as the read order.

    The result is valid input for any job that consumes records.
    """
    dataset = Dataset(spark, sf_dir)
    records = align.align_sheets(dataset.table("sheet_rows"), dataset.catalog())
    numbered_records = align.number_sheets(align.pad_missing_columns(records, FIELDS))
    return numbered_records.select("sheet_seq", "row_no", "received_at", *FIELDS)


UNION_SHEETS_SQL = f"""{WITH_CATALOGS}
    SELECT dense_rank() OVER (ORDER BY file_path, sheet_index) AS sheet_seq, row_no, received_at,
        {ALL_FIELDS} FROM {sql.align_to_catalog("sheet_rows")}"""


def unknown_headers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find headers missing from the standard catalog and count the values dropped as a result."""
    dataset = Dataset(spark, sf_dir)
    return headers.find_unknown_headers(dataset.table("sheet_rows"), dataset.catalog())


_NORMALIZED_HEADER_TEMPLATE = (
    "nullif(lower(regexp_replace({}, '[^A-Za-z0-9]', '', 'g')), '')"
)
UNKNOWN_HEADERS_SQL = f"""{_WITH_STANDARD}
    SELECT header_text, count(DISTINCT (file_path, sheet_index)) AS sheet_count,
        count(*) FILTER (cells[place] NOT IN ({sql.MISSING_TOKEN_LITERALS})) AS lost_cells,
        min(received_at) AS first_received_at,
        (SELECT min(marker) FROM standard
            WHERE {_NORMALIZED_HEADER_TEMPLATE.format("alias")} = {_NORMALIZED_HEADER_TEMPLATE.format("header_text")}) AS suggested_marker
    FROM (SELECT *, unnest(headers) AS header_text, generate_subscripts(headers, 1) AS place
        FROM sheet_rows)
    WHERE header_text IS NOT NULL AND header_text NOT IN (SELECT alias FROM standard)
    GROUP BY header_text"""


def recover_buried_headers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recover records from sheets that are skipped because a title precedes the header row."""
    dataset = Dataset(spark, sf_dir)
    records = headers.recover_headers_below_titles(
        dataset.table("sheet_rows"), dataset.catalog()
    )
    return align.pad_missing_columns(records, FIELDS).select(
        *_ROW_KEY, "header_row_no", *FIELDS
    )


RECOVER_BURIED_HEADERS_SQL = f"""{_WITH_STANDARD},
    skipped AS (SELECT * EXCLUDE (headers) FROM sheet_rows
        WHERE NOT list_has_any(headers, (SELECT key_aliases FROM known))),
    buried AS (SELECT file_path, sheet_index, row_no AS header_row_no, cells AS headers FROM skipped
        WHERE list_has_any(cells, (SELECT key_aliases FROM known))
        QUALIFY row_no = min(row_no) OVER (PARTITION BY file_path, sheet_index)),
    below AS (FROM skipped JOIN buried USING (file_path, sheet_index) WHERE row_no > header_row_no)
    SELECT file_path, sheet_index, row_no, header_row_no, {ALL_FIELDS}
    FROM {sql.align_to_catalog("below")} JOIN buried USING (file_path, sheet_index)"""


def custom_catalog_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build an unpivoted report from raw sheets with the revised catalog, or return no rows if it is unusable."""
    dataset = Dataset(spark, sf_dir)
    revised_catalog = dataset.catalog("revised")
    report = run_sheets_report(
        dataset.table("sheet_rows"), revised_catalog, new_scratch_path(spark, "report")
    )
    if report is None:
        columns = ["order_id", "marker", "column_name", "cell_value"]
        return spark.createDataFrame([], build_string_schema(columns))
    return unpivot_report(report, revised_catalog)


def _report_cells_sql(catalog_name: str) -> str:
    """Build SQL that merges raw sheets cell by cell using a catalog and selects the non-null report cells."""
    return f"""(
    WITH lines AS (FROM entries WHERE catalog_name = '{catalog_name}' AND colons > 0),
    typed AS (SELECT * REPLACE (if(marker IN ('first-name', 'last-name'),
            nullif({sql.capitalize(sql.strip_whitespace("cell"))}, ''), cell) AS cell)
        FROM {sql.map_cells_to_markers("sheet_rows", catalog_name)}),
    keyed AS (SELECT file_path, sheet_index, row_no,
        max(cell) FILTER (marker = 'tube-number') AS order_id,
        max(cell) FILTER (marker = 'first-name') AS first_name,
        max(cell) FILTER (marker = 'last-name') AS last_name FROM typed GROUP BY ALL),
    winners AS (SELECT merge_key, order_id, marker, arg_min(cell, (file_path, sheet_index)) AS cell
        FROM {sql.counted("keyed", "file_path, sheet_index")} NATURAL JOIN typed
        WHERE cell IS NOT NULL GROUP BY ALL),
    owners AS (SELECT merge_key, order_id, max(cell) FILTER (marker = 'first-name') AS first_name,
        max(cell) FILTER (marker = 'last-name') AS last_name FROM winners GROUP BY ALL),
    suppliers AS (
        SELECT order_id, merge_key, 1 AS turn FROM owners WHERE order_id IS NOT NULL AND {sql.HAS_FULL_NAME}
        UNION ALL
        SELECT o.order_id, p.merge_key, 2 FROM owners o JOIN owners p USING (first_name, last_name)
        WHERE o.order_id IS NOT NULL AND p.order_id IS NULL)
    SELECT suppliers.order_id, marker, canonical AS column_name, arg_min(cell, turn) AS cell_value
    FROM suppliers JOIN winners USING (merge_key) JOIN lines USING (marker)
    WHERE (SELECT count(*) = count(DISTINCT marker) FROM lines) GROUP BY ALL)"""


CUSTOM_CATALOG_REPORT_SQL = (
    f"{WITH_CATALOGS} SELECT * FROM {_report_cells_sql('revised')}"
)


def catalog_change_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize per-column report changes from replacing the standard catalog with the revised one."""
    dataset = Dataset(spark, sf_dir)
    standard_catalog = dataset.catalog("standard")
    revised_catalog = dataset.catalog("revised")
    return headers.catalog_change_impact(
        dataset.table("sheet_rows"), standard_catalog, revised_catalog
    )


CATALOG_CHANGE_IMPACT_SQL = f"""{WITH_CATALOGS},
    compared AS (SELECT marker, b.cell_value AS was, a.cell_value AS becomes
        FROM {_report_cells_sql("standard")} b
        FULL JOIN {_report_cells_sql("revised")} a USING (order_id, marker))
    SELECT marker, count(becomes) FILTER (was IS NULL) AS gained_cells,
        count(was) FILTER (becomes IS NULL) AS lost_cells,
        count(*) FILTER (was <> becomes) AS changed_cells,
        count(*) FILTER (was = becomes) AS same_cells
    FROM (SELECT DISTINCT marker FROM entries
        WHERE catalog_name IN ('standard', 'revised') AND colons > 0)
    LEFT JOIN compared USING (marker) GROUP BY marker"""
