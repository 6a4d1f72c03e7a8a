"""Jobs that process folder trees of workbooks. ``input_files`` holds file paths and contents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_compact,
    array_distinct,
    array_size,
    col,
    count,
    substring_index,
    when,
)

from sheetfold.operators.align import (
    SHEET_KEY,
    cells_to_fields,
    header_markers,
    contains_key_header,
)
from sheetfold.operators.clean import clean_records
from sheetfold.operators.joins import equi_join
from sheetfold.operators.merge import BY_PATH
from sheetfold.operators.ordered import with_row_number_and_previous_values
from sheetfold.plans.export import export_report
from sheetfold.plans.report import build_staged_report
from sheetfold.plans.search import build_search_report
from sheetfold.sources.catalog import Catalog
from sheetfold.sources.folders import list_files
from sheetfold.sources.requests import malformed_requests, read_requests
from sheetfold.sources.workbooks import (
    UNREADABLE_SHEET_INDEX,
    data_rows,
    decode_workbooks,
    filter_workbooks,
    read_workbook_files,
    get_unreadable_files,
)
from sheetfold.storage.scratch import stage
from sheetfold.storage.versions import publish


def discover_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """List the workbooks that a run over ``root`` would read, with their sizes and read order."""
    listing = filter_workbooks(list_files(spark, root)).select(
        "file_path",
        substring_index("file_path", "/", -1).alias("file_name"),
        "size_bytes",
    )
    return with_row_number_and_previous_values(listing, [], ["file_path"], "read_order")


def stage_workbooks(input_files: DataFrame, catalog: Catalog) -> DataFrame:
    """Decode workbooks, map their headers to fields and stage the result for downstream reuse.

    Header rows and unreadable files are retained as keyless records, which cleaning drops.
    """
    return stage(cells_to_fields(decode_workbooks(input_files), catalog), "records")


def _load_folder_records(
    spark: SparkSession, root: str, catalog: Catalog, output_dir: str
) -> DataFrame:
    """Load cleaned records from a folder's workbooks and publish the list of unreadable files."""
    staged_df = stage_workbooks(read_workbook_files(spark, root), catalog)
    publish(get_unreadable_files(staged_df), f"{output_dir}/unreadable")
    return clean_records(staged_df, catalog.fields)


def run_folder_report(
    spark: SparkSession,
    root: str,
    catalog_file: str,
    output_dir: str,
    files: int | None = None,
) -> None:
    """Consolidate all workbooks under ``root`` into the sorted XLSX export ``output_dir/report``.

    Unreadable workbooks do not fail the run and are listed in ``output_dir/unreadable``.
    With ``files=1``, a report that fits on one sheet is written as a single workbook.
    """
    catalog = Catalog.read(spark, catalog_file).checked()
    report = build_staged_report(
        _load_folder_records(spark, root, catalog, output_dir), catalog.fields, BY_PATH
    )
    export_report(report, catalog, f"{output_dir}/report", files=files)


def run_folder_search(
    spark: SparkSession,
    root: str,
    catalog_file: str,
    request_file: str,
    output_dir: str,
    files: int | None = None,
) -> None:
    """Export a report like ``run_folder_report``, using only rows that match a requested name.

    Request lines with fewer than two words are listed in ``output_dir/malformed_requests``.
    """
    catalog = Catalog.read(spark, catalog_file).checked()
    requests = stage(read_requests(spark, request_file), "requests")
    publish(malformed_requests(requests), f"{output_dir}/malformed_requests")
    cleaned_df = _load_folder_records(spark, root, catalog, output_dir)
    report = build_search_report(cleaned_df, requests, catalog.fields, BY_PATH)
    export_report(report, catalog, f"{output_dir}/report", files=files)


def run_scan(input_files: DataFrame, output_dir: str) -> DataFrame:
    """Publish the decoded workbooks as ``sheets``, so that downstream jobs can skip decoding.

    Unreadable workbooks are listed in ``unreadable``. Returns the raw sheet rows.
    """
    decoded_df = publish(decode_workbooks(input_files), f"{output_dir}/sheets")
    publish(get_unreadable_files(decoded_df), f"{output_dir}/unreadable")
    return data_rows(decoded_df)


def validate_workbooks(decoded_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the validation status and column match counts of each sheet or unreadable file."""
    is_header = col("row_no") == 1
    rows = decoded_df.withColumn("headers", when(is_header, array_compact("headers")))
    sheets = rows.groupBy(*SHEET_KEY, "sheet_name").agg(
        any_value("headers", True).alias("headers"),
        F.sum((col("row_no") > 1).cast("long")).alias("data_rows"),
    )
    status = (
        when(col("sheet_index") == UNREADABLE_SHEET_INDEX, "unreadable")
        .when(col("data_rows") == 0, "empty")
        .when(~contains_key_header("headers", catalog), "no_key_header")
        .otherwise("accepted")
    )
    matched_count = array_size("markers")
    known_count = array_size(array_distinct("markers"))
    return sheets.withColumn("markers", array_compact(header_markers(catalog))).select(
        *SHEET_KEY,
        "sheet_name",
        status.alias("status"),
        "data_rows",
        known_count.alias("known_columns"),
        (matched_count - known_count).alias("shadowed_columns"),
        (array_size("headers") - matched_count).alias("unknown_columns"),
    )


def run_validation(
    input_files: DataFrame, catalog: Catalog, output_dir: str
) -> DataFrame:
    """Publish all validation results as ``sheets`` and the rejected subset as ``skipped``."""
    sheets = publish(
        validate_workbooks(decode_workbooks(input_files), catalog),
        f"{output_dir}/sheets",
    )
    publish(sheets.filter("status != 'accepted'"), f"{output_dir}/skipped")
    return sheets


def find_duplicate_workbooks(input_files: DataFrame) -> DataFrame:
    """Find non-empty workbooks that are byte-identical to one whose path sorts earlier.

    Contents are read once and only their digests are shuffled.
    """
    content_keys = ["size_bytes", "digest"]
    digests = filter_workbooks(input_files).selectExpr(
        "file_path",
        "bigint(length(file_bytes)) AS size_bytes",
        "sha2(file_bytes, 256) AS digest",
    )
    digests = stage(digests.filter("size_bytes > 0"), "digests")
    groups = digests.groupBy(*content_keys).agg(
        F.min("file_path").alias("original_path"), count("*").alias("group_size")
    )
    return (
        equi_join(digests, groups.filter("group_size > 1"), content_keys)
        .filter("file_path != original_path")
        .select("file_path", "original_path", "size_bytes", "group_size")
    )
