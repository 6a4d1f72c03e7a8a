"""Queries over the archived folder tree of workbooks."""

from pyspark.sql import DataFrame, SparkSession

from sheetfold.plans import folders
from sheetfold.queries.dataset import Dataset
from sheetfold.schema import FIELDS
from sheetfold.sources.folders import repartition_if_small
from sheetfold.storage.scratch import new_scratch_path
from sheetfold.storage.xlsx import read_export

_WORKBOOKS = "(FROM workbook_files WHERE ends_with(file_path, '.xlsx'))"


def folder_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the report from a folder tree of workbooks and read back its XLSX export."""
    dataset = Dataset(spark, sf_dir)
    output_dir = new_scratch_path(spark, "output")
    catalog_path = dataset.restore_texts(dataset.catalog_lines(), "catalog_name")
    folders.run_folder_report(spark, dataset.restore_folder(), catalog_path, output_dir)
    return read_export(spark, f"{output_dir}/report", FIELDS).drop("report_row")


def folder_name_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the report as in ``folder_report``, using only rows that match a requested name."""
    dataset = Dataset(spark, sf_dir)
    output_dir = new_scratch_path(spark, "output")
    catalog_path = dataset.restore_texts(dataset.catalog_lines(), "catalog_name")
    request_path = dataset.restore_texts(dataset.table("name_requests"), "list_id")
    folders.run_folder_search(
        spark, dataset.restore_folder(), catalog_path, request_path, output_dir
    )
    return read_export(spark, f"{output_dir}/report", FIELDS).drop("report_row")


def discover_workbooks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the workbooks a run would read from the folder tree, with sizes and read order."""
    return folders.discover_workbooks(spark, Dataset(spark, sf_dir).restore_folder())


DISCOVER_WORKBOOKS_SQL = f"""
    SELECT file_path, string_split(file_path, '/')[-1] AS file_name,
        octet_length(file_bytes) AS size_bytes, row_number() OVER (ORDER BY file_path) AS read_order
    FROM {_WORKBOOKS}"""


def scan_workbooks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage every sheet of every readable workbook as rows of strings and return them."""
    files = repartition_if_small(Dataset(spark, sf_dir).table("workbook_files"))
    rows = folders.run_scan(files, new_scratch_path(spark, "scan"))
    return rows.select(
        "file_path", "sheet_index", "sheet_name", "row_no", "headers", "cells"
    )


def validate_workbooks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report unreadable files, sheets that would be skipped and columns that would be dropped."""
    dataset = Dataset(spark, sf_dir)
    files = repartition_if_small(dataset.table("workbook_files"))
    return folders.run_validation(
        files, dataset.catalog(), new_scratch_path(spark, "validation")
    )


def duplicate_workbooks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find workbooks that are exact duplicates of earlier ones and can be skipped."""
    return folders.find_duplicate_workbooks(
        Dataset(spark, sf_dir).table("workbook_files")
    )


DUPLICATE_WORKBOOKS_SQL = f"""
    SELECT file_path, min(file_path) OVER alike AS original_path,
        octet_length(file_bytes) AS size_bytes, count(*) OVER alike AS group_size
    FROM {_WORKBOOKS} WHERE size_bytes > 0 WINDOW alike AS (PARTITION BY file_bytes)
    QUALIFY file_path <> original_path"""
