"""Test versioned outputs, keyed tables and scratch space."""

from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pyarrow.parquet as pq
import pytest

from sheetfold.storage.files import Folder
from sheetfold.storage.scratch import new_scratch_path, scratch_scope, stage
from sheetfold.storage.tables import BatchLog, FillNullsTable, KeyedTable
from sheetfold.storage.versions import VersionStore, publish, read_published
from tests.support.compare import to_row_multiset, rows
from tests.support.faults import InjectedFailure, stop_at_commit

SCHEMA = "key string, value int"


def test_failed_write_keeps_previous_version_active(spark, tmp_path):
    path = str(tmp_path / "out [1]")
    publish(spark.range(1), path)
    with stop_at_commit(), pytest.raises(InjectedFailure):
        publish(spark.range(2), path)
    assert read_published(spark, path).count() == 1
    assert VersionStore(spark, path).obsolete() == []

    assert publish(spark.range(3), path).count() == 3
    assert [old_path[-9:] for old_path in VersionStore(spark, path).obsolete()] == [
        "version=2",
        "version=1",
    ]


def test_read_before_publish_raises_clear_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nothing has been published"):
        read_published(spark, str(tmp_path))


@pytest.mark.parametrize("lookup_by", [[], ["key"]])
def test_keyed_table_applies_upserts_and_deletes_across_compactions(
    spark, tmp_path, lookup_by
):
    path, expected = str(tmp_path / "table {a}"), {}
    table = KeyedTable(
        spark, path, ["key"], SCHEMA, compact_after=2, lookup_by=lookup_by
    )
    assert table.read().isEmpty()
    for changes in [
        {"a": 1, "b": 2, "c": 0},
        {"a": 3, None: 4},
        {"b": 0},
        {"b": 5, None: 0},
    ]:
        change_rows = [(key, value, value == 0) for key, value in changes.items()]
        table.upsert(spark.createDataFrame(change_rows, f"{SCHEMA}, deleted boolean"))
        expected = {key: value for key, value in (expected | changes).items() if value}
        assert to_row_multiset(table.read()) == dict.fromkeys(expected.items(), 1)
    lookup_keys_df = spark.createDataFrame([("b",), ("b",), (None,)], "key string")
    assert rows(table.lookup(lookup_keys_df)) == [("b", 5)]
    assert len(VersionStore(spark, path).in_force()) == 2


def test_single_key_lookup_prunes_other_buckets(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], SCHEMA, lookup_by=["key"])
    table.upsert(spark.range(500).selectExpr("string(id) AS key", "int(id) AS value"))
    keys_by_file = {
        file: pq.read_table(file)["key"].to_pylist()
        for file in tmp_path.rglob("*.parquet")
    }
    other_files = [file for file, keys in keys_by_file.items() if "7" not in keys]
    assert len(other_files) >= 7
    for file in other_files:
        file.write_bytes(b"made up: damage that any read of this file would meet")
    assert rows(table.lookup(spark.createDataFrame([("7",)], "key string"))) == [
        ("7", 7)
    ]


def test_fill_nulls_table_aggregates_only_updated_keys(spark, tmp_path):
    # The duplicate key would be deduplicated if it went through the aggregation.
    table = FillNullsTable(spark, str(tmp_path), ["key"], SCHEMA)
    table.upsert(
        spark.createDataFrame([("a", None), ("untouched", 1), ("untouched", 1)], SCHEMA)
    )
    table.upsert(spark.createDataFrame([("a", 2)], SCHEMA))
    assert to_row_multiset(table.read()) == {("a", 2): 1, ("untouched", 1): 2}


def test_fill_nulls_table_keeps_first_non_null_values_across_compactions(
    spark, tmp_path
):
    table = FillNullsTable(spark, str(tmp_path), ["key"], SCHEMA, compact_after=2)
    for changes in [
        {"a": 1, "b": None},
        {"a": 2, None: 3},
        {None: 4},
        {"a": None, "b": 5},
    ]:
        table.upsert(spark.createDataFrame(list(changes.items()), SCHEMA))
    assert dict(rows(table.read())) == {"a": 1, "b": 5, None: 3}


def test_batch_log_appends_idempotently_and_compacts_versions(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), "id bigint", merge_after=3)
    for batch_id in (0, 1, 1, 2):
        log.append(spark.range(batch_id, batch_id + 1), batch_id)
    with stop_at_commit(after=True), pytest.raises(InjectedFailure):
        log.append(spark.range(3, 4), 3)
    with mock.patch.object(
        Folder, "names", side_effect=AssertionError("listed all versions")
    ):
        for batch_id in (3, *range(3, 11)):
            assert rows(log.append(spark.range(batch_id, batch_id + 1), batch_id)) == [
                (batch_id,)
            ]
    assert sorted(rows(log.read())) == [(batch_id,) for batch_id in range(11)]
    versions = VersionStore(spark, str(tmp_path))
    assert (len(versions.in_force()), len(versions.obsolete())) == (3, 12)


def test_scratch_space_uses_session_checkpoint_dir(spark):
    staged_df = stage(spark.range(1), "probe")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in file for file in staged_df.inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_files(spark):
    outer_df = stage(spark.range(1), "kept")
    with scratch_scope():
        scoped_files = stage(spark.range(1), "passing").inputFiles()
    assert not any(Path(file.removeprefix("file:")).exists() for file in scoped_files)
    assert outer_df.count() == 1


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=spark_context, conf={}), "probe")
