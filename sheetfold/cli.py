"""CLI: ``python -m sheetfold COMMAND ...``. Arguments come from each command's function signature."""

import argparse
import inspect
import time
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import SparkSession

from sheetfold.plans.export import export_report
from sheetfold.plans.folders import (
    run_folder_report,
    run_folder_search,
    run_scan,
    run_validation,
)
from sheetfold.plans.incremental import WorkbookStore, run_folder_ingest
from sheetfold.plans.report import run_report, sort_report
from sheetfold.plans.search import run_search
from sheetfold.queries import get_named_queries
from sheetfold.schema import RECORD_SCHEMA
from sheetfold.session import build_session
from sheetfold.sources.catalog import Catalog, CatalogError
from sheetfold.sources.requests import read_requests
from sheetfold.sources.workbooks import read_workbook_files
from sheetfold.storage.versions import VersionStore, publish
from sheetfold.streaming.ingest import RecordIngest, WorkbookIngest
from sheetfold.streaming.job import read_parquet_stream

_OPTIONS = {
    "files": {
        "type": int,
        "help": "number of workbooks to write (default: by the report's size)",
    },
    "every": {
        "help": "keep running at an interval such as '5 minutes' (default: catch up, stop)"
    },
    "known": {
        "help": "folder of further licence texts, each in a file named after its licence"
    },
}


def report(
    spark: SparkSession, root: str, catalog: str, output: str, files: int | None = None
) -> str:
    """Consolidate a folder tree of workbooks into a sorted XLSX report."""
    run_folder_report(spark, root, catalog, output, files)
    return VersionStore(spark, f"{output}/report").current()


def search(
    spark: SparkSession,
    root: str,
    catalog: str,
    requests: str,
    output: str,
    files: int | None = None,
) -> str:
    """Build the XLSX report for only the people named in a request file."""
    run_folder_search(spark, root, catalog, requests, output, files)
    return VersionStore(spark, f"{output}/report").current()


def validate(spark: SparkSession, root: str, catalog: str, output: str) -> str:
    """List the files, sheets and columns that a report would leave out."""
    run_validation(
        read_workbook_files(spark, root), Catalog.read(spark, catalog), output
    )
    return VersionStore(spark, f"{output}/sheets").current()


def scan(spark: SparkSession, root: str, output: str) -> str:
    """Parse a folder tree of workbooks into a Parquet table of text rows."""
    run_scan(read_workbook_files(spark, root), output)
    return VersionStore(spark, f"{output}/sheets").current()


def ingest(spark: SparkSession, root: str, catalog: str, store: str) -> str:
    """Merge a folder's new and modified workbooks into the stored order and person tables."""
    WorkbookStore(spark, store, Catalog.read(spark, catalog)).fold_in_folder(root)
    return store


def export(
    spark: SparkSession, store: str, catalog: str, output: str, files: int | None = None
) -> str:
    """Export the stored order and person tables as an XLSX report."""
    workbook_store = WorkbookStore(spark, store, Catalog.read(spark, catalog))
    export_report(workbook_store.report(), workbook_store.catalog, output, files=files)
    return VersionStore(spark, output).current()


def refresh(
    spark: SparkSession,
    root: str,
    catalog: str,
    store: str,
    output: str,
    files: int | None = None,
) -> str:
    """Ingest a folder into the store and export the report in one run."""
    run_folder_ingest(spark, root, catalog, store, output, files)
    return VersionStore(spark, f"{output}/report").current()


def table_report(spark: SparkSession, records: str, output: str) -> str:
    """Consolidate a Parquet table of records into a sorted Parquet report."""
    run_report(spark.read.parquet(records), output)
    return VersionStore(spark, output).current()


def table_search(spark: SparkSession, records: str, requests: str, output: str) -> str:
    """Build the Parquet report for only the people named in a request file."""
    run_search(spark.read.parquet(records), read_requests(spark, requests), output)
    return VersionStore(spark, f"{output}/report").current()


def stream_records(
    spark: SparkSession, feed: str, store: str, every: str | None = None
) -> str:
    """Update the stored tables from a Parquet stream of records, then publish the report."""
    job = RecordIngest(spark, store)
    job.start(
        read_parquet_stream(spark, feed, RECORD_SCHEMA), every=every
    ).awaitTermination()
    publish(sort_report(job.store.report()), f"{store}/report")
    return VersionStore(spark, f"{store}/report").current()


def stream_workbooks(
    spark: SparkSession, root: str, catalog: str, store: str, every: str | None = None
) -> str:
    """Update the stored tables as workbooks arrive in a folder, then publish the report."""
    job = WorkbookIngest(spark, store, Catalog.read(spark, catalog), root)
    job.catch_up()
    while every:
        time.sleep(pd.Timedelta(every).total_seconds())
        job.catch_up()
    publish(sort_report(job.store.report()), f"{store}/report")
    return VersionStore(spark, f"{store}/report").current()


def query(spark: SparkSession, name: str, tables: str, output: str) -> str:
    """Run a named query over a folder of tables and publish its result."""
    publish(get_named_queries()[name](spark, tables), output)
    return VersionStore(spark, output).current()


def obsolete(spark: SparkSession, output: str) -> str:
    """List the superseded version folders of an output, for a retention job to remove."""
    return "\n".join(VersionStore(spark, output).obsolete())


_COMMANDS = (
    report,
    search,
    validate,
    scan,
    ingest,
    export,
    refresh,
    table_report,
    table_search,
    stream_records,
    stream_workbooks,
    query,
    obsolete,
)


def command_parser(
    program: str, description: str, handlers: Sequence[Callable[..., str]]
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per handler. Parsed args expose the handler as ``run``."""
    parser = argparse.ArgumentParser(program, description=description)
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for handler in handlers:
        command_name = handler.__name__.replace("_", "-")
        help_text = handler.__doc__
        subparser = subparsers.add_parser(
            command_name, help=help_text, description=help_text
        )
        subparser.set_defaults(run=handler)
        for name, parameter in list(inspect.signature(handler).parameters.items())[1:]:
            if name in _OPTIONS:
                subparser.add_argument(f"--{name}", **_OPTIONS[name])
            else:
                choices = sorted(get_named_queries()) if name == "name" else None
                arg_type = parameter.annotation
                subparser.add_argument(
                    name, metavar=name.upper(), type=arg_type, choices=choices
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print its output path."""
    parser = command_parser(
        "sheetfold", "Consolidate spreadsheets on Spark.", _COMMANDS
    )
    args = vars(parser.parse_args(argv))
    try:
        print(args.pop("run")(build_session(), **args))
    except CatalogError as error:
        parser.error(f"unusable catalog: {error}")
