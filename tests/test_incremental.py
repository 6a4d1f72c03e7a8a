"""Tests for incremental loads: reruns, failure recovery, late-arriving data and withdrawals."""

import os
from datetime import date

import pytest

from sheetfold.plans.incremental import (
    RecordLedger,
    RecordStore,
    WorkbookStore,
    classify_load_effects,
)
from sheetfold.sources.catalog import Catalog
from sheetfold.storage.versions import VersionStore
from tests.support.compare import rows
from tests.support.faults import InjectedFailure, stop_at_commit
from tests.support.records import make_record, records
from tests.support.workbooks import workbook

ADA = ("Ada", "Stone")


def collect_by_order_id(df, *columns):
    return {row[0]: row[1:] for row in rows(df.select("order_id", *columns))}


def compute_load_effects(update_method, batch_df):
    store = update_method.__self__
    before_df = store.read()
    update_method(batch_df)
    return classify_load_effects(before_df, store.read())


def test_load_only_fills_nulls_and_is_atomic_and_idempotent(spark, tmp_path):
    store = RecordStore(spark, str(tmp_path))
    store.fold_in(
        records(
            spark, make_record(5, 1, "T1", city="Old"), make_record(5, 2, "T2", ADA)
        )
    )
    batch_df = records(
        spark,
        make_record(1, 1, "T1", ADA, city="New"),
        make_record(1, 2, None, ADA, zip="1"),
    )
    with stop_at_commit(), pytest.raises(InjectedFailure):
        store.fold_in(batch_df)
    assert collect_by_order_id(store.report(), "city", "zip") == {"T2": (None, None)}

    effects = collect_by_order_id(
        compute_load_effects(store.fold_in, batch_df), "effect"
    )
    assert effects == {"T1": ("filled",), "T2": ("unchanged",), None: ("inserted",)}
    assert (
        spark.read.parquet(VersionStore(spark, f"{tmp_path}/merged").current()).count()
        == 2
    )
    assert set(
        collect_by_order_id(
            compute_load_effects(store.fold_in, batch_df), "effect"
        ).values()
    ) == {("unchanged",)}
    assert collect_by_order_id(store.report(), "city", "zip") == {
        "T1": ("Old", "1"),
        "T2": (None, "1"),
    }


def test_folder_load_reads_only_new_or_modified_workbooks(spark, tmp_path):
    catalog = Catalog(
        [("tube-number", ["ID"]), ("first-name", ["F"]), ("last-name", ["L"])]
    )
    store = WorkbookStore(spark, str(tmp_path / "store"), catalog)
    root = tmp_path / "in"
    root.mkdir()
    (root / "a.xlsx").write_bytes(b"made up: an upload that has not finished")
    (root / "b.xlsx").write_bytes(
        workbook([["ID", "F"], ["T1", "ada"], ["Gone", "cy"]])
    )
    (root / "c.xlsx").write_bytes(workbook([["ID"], ["Unchanged"]]))
    store.fold_in_folder(str(root))
    assert rows(store.unreadable()) == [("a.xlsx", "BadZipFile")]

    (root / "a.xlsx").write_bytes(workbook([["ID", "F", "L"], ["T1", "bo", "stone"]]))
    (root / "b.xlsx").write_bytes(
        workbook([["ID", "F"], ["T1", "edited"], ["Appended", "di"]])
    )
    # Corrupt the file but preserve its size and mtime, so it fails only if it is read again.
    original_stat = (root / "c.xlsx").stat()
    (root / "c.xlsx").write_bytes(bytes(original_stat.st_size))
    os.utime(root / "c.xlsx", ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    with stop_at_commit("files"), pytest.raises(InjectedFailure):
        store.fold_in_folder(str(root))
    store.fold_in_folder(str(root))
    assert collect_by_order_id(store.orders(), "first_name", "last_name") == {
        "T1": ("Ada", "Stone"),
        "Gone": ("Cy", None),
        "Appended": ("Di", None),
        "Unchanged": (None, None),
    }
    assert store.unreadable().isEmpty() and store.unseen(str(root)).isEmpty()


def test_late_rows_merge_by_precedence_after_failure_between_commits(spark, tmp_path):
    ledger = RecordLedger(spark, str(tmp_path))
    ledger.add(
        records(spark, *[make_record(5, 5 + n, f"T{n}", city="Old") for n in range(4)])
    )
    late_df = records(
        spark,
        make_record(1, 1, "T0", city="New"),
        make_record(5, 1, "T1"),
        make_record(9, 1, "T2", city="New", zip="1"),
        make_record(9, 2, "T4"),
    )
    with stop_at_commit("merged"), pytest.raises(InjectedFailure):
        ledger.add(late_df)
    assert set(collect_by_order_id(ledger.orders(), "city").values()) == {("Old",)}

    assert collect_by_order_id(
        compute_load_effects(ledger.add, late_df), "effect", "city"
    ) == {
        "T0": ("overridden", "New"),
        "T1": ("overridden", None),
        "T2": ("filled", "Old"),
        "T3": ("unchanged", "Old"),
        "T4": ("inserted", None),
    }
    assert set(
        collect_by_order_id(
            compute_load_effects(ledger.add, late_df), "effect"
        ).values()
    ) == {("unchanged",)}


def test_withdrawals_can_be_retried_and_are_cumulative(spark, tmp_path):
    ledger = RecordLedger(spark, str(tmp_path))
    daily_records = [
        make_record(day, 1, "T1", day=day, city=f"Day {day}") for day in (1, 2, 3)
    ]
    ledger.add(
        records(
            spark,
            *daily_records,
            make_record(1, 2, "T2", ADA),
            make_record(3, 2, "T3", day=3),
        )
    )
    with stop_at_commit("rows"), pytest.raises(InjectedFailure):
        ledger.withdraw(date(2021, 3, 1))

    retry_effects = collect_by_order_id(
        ledger.withdraw(date(2021, 3, 1)), "effect", "first_name"
    )
    assert retry_effects == {"T1": ("unchanged", None), "T2": ("deleted", None)}
    assert collect_by_order_id(ledger.withdraw(date(2021, 3, 2)), "effect") == {
        "T1": ("changed",)
    }
    assert collect_by_order_id(ledger.read(), "city") == {
        "T1": ("Day 3",),
        "T3": (None,),
    }
