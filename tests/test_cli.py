"""End-to-end CLI tests against the local filesystem."""

import os
import time
from pathlib import Path

import pytest

from sheetfold.cli import main
from sheetfold.storage.versions import read_published
from tests.support.compare import rows
from tests.support.records import make_record, records
from tests.support.workbooks import read_workbook, workbook

HEADER = ["Order ID", "Result", "First Name", "Last Name", "DOB"]
ADA = ["007", "Negative", "Ada", "Stone", "1990-01-02"]
BO = ["T2", None, "Bo", "Reed"]


@pytest.fixture
def site(tmp_path):
    # The personal data and the lock file are synthetic.
    (tmp_path / "in/_lab").mkdir(parents=True)
    orders = [
        ["Tube", "First Name", "Last Name"],
        ["T2", "BO", "reed"],
        ["007", "ada", "stone"],
    ]
    roster = [["Last Name", "First Name", "Born"], ["Stone", "Ada", "1990-01-02"]]
    files = {
        "in/front.xlsx": workbook(orders, roster, [["City", "Total"], ["North", "2"]]),
        "in/_lab/results.xlsx": workbook([["Tube", "Result"], ["007", "Negative"]]),
        "in/~$front.xlsx": b"locked",
        "columns.txt": b"tube-number: Order ID, Tube\nresult: Result\nfirst-name: First Name\n"
        b"last-name: Last Name\ndate-of-birth: DOB, Born",
        "wanted.txt": b"bo\tREED\nsolo\n",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    return tmp_path


@pytest.fixture
def run(spark, site, capsys):
    def run_command(command, *paths):
        main([command, *[str(site / path) for path in paths]])
        return Path(capsys.readouterr().out.strip().removeprefix("file:"))

    return run_command


def read_single_sheet(output_dir):
    (path,) = output_dir.glob("*.xlsx")
    return list(read_workbook(path.read_bytes())[0][1].values())


def test_report(spark, site, run):
    assert read_single_sheet(run("report", "in", "columns.txt", "out")) == [
        HEADER,
        ADA,
        BO,
    ]
    assert rows(read_published(spark, f"{site}/out/unreadable")) == [
        ("~$front.xlsx", "BadZipFile")
    ]


def test_search(spark, site, run):
    assert read_single_sheet(
        run("search", "in", "columns.txt", "wanted.txt", "out")
    ) == [HEADER, BO]
    assert rows(read_published(spark, f"{site}/out/malformed_requests")) == [
        ("wanted.txt", 2, 1)
    ]


def test_ingest_and_export(run):
    run("ingest", "in", "columns.txt", "store")
    assert read_single_sheet(run("export", "store", "columns.txt", "out")) == [
        HEADER,
        ADA,
        BO,
    ]


def test_refresh(spark, site, run):
    (site / "in/_lab").rename(site / "held back")
    assert (
        read_single_sheet(run("refresh", "in", "columns.txt", "store", "out"))[1][1]
        is None
    )
    (site / "held back").rename(site / "in/_lab")
    assert read_single_sheet(run("refresh", "in", "columns.txt", "store", "out")) == [
        HEADER,
        ADA,
        BO,
    ]
    assert rows(read_published(spark, f"{site}/out/unreadable")) == [
        ("~$front.xlsx", "BadZipFile")
    ]


def backdate_files(*files):
    for file in files:
        os.utime(file, (time.time() - 60 * 86_400,) * 2)


def test_stream_workbooks_processes_old_hidden_and_empty_files_after_restart(
    spark, site, run
):
    (site / "in/_lab").rename(site / "held back")
    run("stream-workbooks", "in", "columns.txt", "store")
    (site / "held back").rename(site / "in/_old [5%]")
    (site / "in/.b.xlsx").write_bytes(workbook([["Tube", "DOB"], ["T2", "2001-02-03"]]))
    (site / "in/empty.xlsx").touch()
    backdate_files(site / "in/_old [5%]/results.xlsx", site / "in/.b.xlsx")
    run("stream-workbooks", "in", "columns.txt", "store")
    report_df = read_published(spark, f"{site}/store/report")
    assert sorted(rows(report_df)) == [(*ADA,), (*BO, "2001-02-03")]
    assert dict(rows(read_published(spark, f"{site}/store/files").drop("stamp"))) == {
        "_old [5%]/results.xlsx": None,
        ".b.xlsx": None,
        "empty.xlsx": "BadZipFile",
    }


def test_stream_records_processes_old_files_after_restart(spark, site, run):
    records(spark, make_record(1, 2, "T1", ADA[2:4])).write.parquet(str(site / "feed"))
    run("stream-records", "feed", "store")
    initial_files = set((site / "feed").iterdir())
    records(spark, make_record(2, 2, "T2", BO[2:])).write.mode("append").parquet(
        str(site / "feed")
    )
    backdate_files(*set((site / "feed").iterdir()) - initial_files)
    assert spark.read.parquet(str(run("stream-records", "feed", "store"))).count() == 2


def test_validate(spark, site, run):
    run("validate", "in", "columns.txt", "out")
    skipped_df = read_published(spark, f"{site}/out/skipped").select(
        "sheet_index", "status"
    )
    assert sorted(rows(skipped_df)) == [(-1, "unreadable"), (2, "no_key_header")]


def test_commands_on_parquet_tables(spark, site, run):
    intake_df = records(
        spark,
        make_record(1, 2, "T1", ("ada", "stone")),
        make_record(1, 3, "T2", BO[2:]),
    )
    intake_df.write.parquet(str(site / "records"))
    output_paths = [
        run("table-report", "records", "report"),
        run("table-search", "records", "wanted.txt", "search"),
        run("stream-records", "records", "store"),
    ]
    assert [spark.read.parquet(str(path)).count() for path in output_paths] == [2, 1, 2]


def test_query_rerun_makes_previous_version_obsolete(site, run, odd_tables, capsys):
    for _ in range(2):
        main(["query", "alias_lookup", odd_tables, str(site / "out")])
    assert capsys.readouterr().out.endswith("version=2\n")
    assert run("obsolete", "out") == site / "out/version=1"


def test_invalid_catalog_exits_with_validation_errors(run, capsys):
    with pytest.raises(SystemExit):
        run("report", "in", "wanted.txt", "out")
    assert "'tube-number' is missing" in capsys.readouterr().err
