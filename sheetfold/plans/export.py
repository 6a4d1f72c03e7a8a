"""Export reports as XLSX workbooks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by

from sheetfold.operators.align import pad_missing_columns
from sheetfold.plans.report import REPORT_SORT_COLUMNS
from sheetfold.sources.catalog import Catalog
from sheetfold.storage.versions import publish
from sheetfold.storage.xlsx import read_export_index, export_workbooks


def export_report(
    report: DataFrame,
    catalog: Catalog,
    path: str,
    group_by: str | None = None,
    files: int | None = None,
) -> None:
    """Write a report as sorted workbooks with the catalog's columns under their canonical names."""
    aligned_df = pad_missing_columns(report, catalog.fields).select(*catalog.fields)
    export_workbooks(
        aligned_df, catalog.headers, REPORT_SORT_COLUMNS, path, group_by, files
    )


def run_location_export(
    report: DataFrame, catalog: Catalog, output_dir: str
) -> DataFrame:
    """Export ``workbooks`` partitioned by exact location, and publish the ``folders`` summary."""
    export_report(report, catalog, f"{output_dir}/workbooks", group_by="test_location")
    folder_summary = (
        read_export_index(report.sparkSession, f"{output_dir}/workbooks")
        .groupBy(col("group_value").alias("test_location"))
        .agg(
            F.sum("row_count").alias("order_count"),
            min_by("first_key", "file_path").alias("first_order_id"),
            max_by("last_key", "file_path").alias("last_order_id"),
            F.min("folder_name").alias("folder_name"),
        )
    )
    return publish(folder_summary, f"{output_dir}/folders")
