"""Input tables for a testing programme, stored as ``<table>.parquet`` in one directory.

- ``intake_records``: raw rows from sheets that follow the standard template.
- ``sheet_rows``: rows from archived sheets, each with its ``cells`` and its sheet's ``headers``.
- ``workbook_files``: an archived directory tree, one row per file.
- ``column_catalogs`` and ``name_requests``: lines from archived text files.
- ``order_manifests``, ``lab_results`` and ``patient_rosters``: records from three source systems.
- ``reviewed_pairs``: pairs of person records, manually labelled as matches or non-matches.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sheetfold.operators.align import Source
from sheetfold.operators.clean import clean_records
from sheetfold.plans.report import build_report
from sheetfold.session import apply_default_conf
from sheetfold.sources.catalog import Catalog
from sheetfold.sources.folders import write_files
from sheetfold.sources.requests import parse_requests
from sheetfold.sources.text import write_lines
from sheetfold.storage.scratch import new_scratch_path

# Queries that load in two batches use the first quarter's deliveries as the initial load.
FIRST_LOAD_END = datetime(2021, 4, 1, tzinfo=UTC)

# Source systems in priority order, each mapping its column names to canonical field names.
SOURCE_RENAMES = {
    "order_manifests": {},
    "lab_results": {
        "tube_number": "order_id",
        "outcome": "test_result",
        "run_date": "test_date",
        "test_site": "test_location",
    },
    "patient_rosters": {
        "forename": "first_name",
        "surname": "last_name",
        "birth_date": "date_of_birth",
        "mobile": "phone",
        "campus": "school",
    },
}
SOURCE_FIELDS = tuple(
    "order_id collection_date test_result test_location test_date school first_name last_name "
    "date_of_birth phone email".split()
)


def split_loads(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into those received before ``FIRST_LOAD_END`` and those at or after it."""
    is_first_load = col("received_at") < FIRST_LOAD_END
    return df.filter(is_first_load), df.filter(~is_first_load)


class Dataset:
    """Loads job inputs from a directory of Parquet tables."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = apply_default_conf(spark)
        self._folder = folder

    def table(self, name: str) -> DataFrame:
        """Read a Parquet table by name."""
        return self.spark.read.parquet(f"{self._folder}/{name}.parquet")

    def records(self) -> DataFrame:
        """Read the raw rows from sheets that follow the standard template."""
        return self.table("intake_records")

    def cleaned(self) -> DataFrame:
        """Return the cleaned records."""
        return clean_records(self.records())

    def report(self) -> DataFrame:
        """Build the unsorted report from all records."""
        return build_report(self.cleaned())

    def requests(self) -> DataFrame:
        """Read and parse the lines of all request lists."""
        return parse_requests(self.table("name_requests"))

    def source(self, name: str) -> Source:
        """Return a source system's table with its column mapping."""
        return Source(name, self.table(name), SOURCE_RENAMES[name])

    def sources(self) -> list[Source]:
        """Return all sources in priority order."""
        return [self.source(name) for name in SOURCE_RENAMES]

    def catalog_lines(self, name: str = "standard") -> DataFrame:
        """Read the lines of the named catalog."""
        return self.table("column_catalogs").filter(col("catalog_name") == name)

    def catalog(self, name: str = "standard") -> Catalog:
        """Load a catalog by name."""
        return Catalog.from_lines(self.catalog_lines(name))

    def restore_folder(self) -> str:
        """Extract the archived files to scratch storage and return the root directory."""
        root = new_scratch_path(self.spark, "files")
        write_files(self.table("workbook_files"), root)
        return root

    def restore_texts(self, lines: DataFrame, name: str) -> str:
        """Write archived lines to one scratch text file per ``name`` and return the directory."""
        folder = new_scratch_path(self.spark, "texts")
        write_lines(lines, name, folder)
        return folder
