"""Queries for incremental loads and change tracking on persisted tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sheetfold.operators.clean import order_rows
from sheetfold.plans import audits, incremental
from sheetfold.plans.report import build_report
from sheetfold.queries import sql
from sheetfold.queries.dataset import Dataset, split_loads
from sheetfold.queries.sql import WITH_REPORT
from sheetfold.schema import FIELDS, KEY_FIELDS, ORDER_ID, exclude_fields
from sheetfold.sources.folders import repartition_if_small
from sheetfold.storage.scratch import new_scratch_path
from sheetfold.storage.versions import publish

FAULTY_DAY = date(2021, 3, 30)

_WITH_FIRST_LOAD = f"{WITH_REPORT}, first_load AS {sql.merged(f'(FROM cleaned WHERE {sql.IN_FIRST_LOAD})')}"
_HAS_FILLED_FIELDS = sql.listed("(s.{c} IS NULL AND n.{c} IS NOT NULL)", FIELDS, " OR ")


def incremental_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert two loads and return orders and people with the second load's effect on each row."""
    first_load, second_load = split_loads(Dataset(spark, sf_dir).cleaned())
    store = incremental.RecordStore(spark, new_scratch_path(spark, "store"))
    store.fold_in(first_load)
    return store.fold_in_with_effects(second_load)


INCREMENTAL_INGEST_SQL = f"""{_WITH_FIRST_LOAD}
    SELECT {sql.RECORD_KIND} AS kind, * FROM (
        SELECT CASE WHEN s.merge_key IS NULL THEN 'inserted' WHEN {_HAS_FILLED_FIELDS} THEN 'filled'
            ELSE 'unchanged' END AS effect, {sql.listed("coalesce(s.{c}, n.{c}) AS {c}")}
        FROM first_load s
        FULL JOIN {sql.merged(f"(FROM cleaned WHERE NOT {sql.IN_FIRST_LOAD})")} n USING (merge_key))"""


def incremental_workbook_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the order and person tables after two runs that each ingest only new workbooks."""
    dataset = Dataset(spark, sf_dir)
    store = incremental.WorkbookStore(
        spark, new_scratch_path(spark, "store"), dataset.catalog()
    )
    for files in split_loads(dataset.table("workbook_files")):
        store.fold_in_workbooks(repartition_if_small(files))
    return store.read()


def late_sheet_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill late-arriving sheets by precedence and return the orders with the effect on each."""
    first_load, late_rows = split_loads(order_rows(Dataset(spark, sf_dir).cleaned()))
    ledger = incremental.RecordLedger(spark, new_scratch_path(spark, "ledger"))
    ledger.add(first_load)
    return ledger.add_with_effects(late_rows).drop("kind")


_HAS_OVERRIDDEN_FIELDS = sql.listed(
    "(s.{c} IS NOT NULL AND s.{c} IS DISTINCT FROM n.{c})", FIELDS, " OR "
)
LATE_SHEET_BACKFILL_SQL = f"""{_WITH_FIRST_LOAD}
    SELECT CASE WHEN s.merge_key IS NULL THEN 'inserted' WHEN {_HAS_OVERRIDDEN_FIELDS} THEN 'overridden'
        WHEN {_HAS_FILLED_FIELDS} THEN 'filled' ELSE 'unchanged' END AS effect, {sql.listed("n.{c}")}
    FROM merged_orders n LEFT JOIN first_load s USING (merge_key)"""


def rollback_deliveries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll back the rows received on ``FAULTY_DAY`` and return the affected orders and people."""
    ledger = incremental.RecordLedger(spark, new_scratch_path(spark, "ledger"))
    ledger.add(Dataset(spark, sf_dir).cleaned())
    return ledger.withdraw(FAULTY_DAY)


_IS_FAULTY_DELIVERY = f"{sql.to_utc_date('received_at')} = DATE '{FAULTY_DAY}'"
ROLLBACK_DELIVERIES_SQL = f"""{WITH_REPORT}
    SELECT {sql.RECORD_KIND} AS kind, effect, {sql.ALL_FIELDS} FROM (
        SELECT CASE WHEN n.merge_key IS NULL THEN 'deleted'
                WHEN {sql.count_differing_fields("s", "n")} > 0 THEN 'changed' ELSE 'unchanged' END AS effect,
            s.order_id, if(s.order_id IS NULL, s.first_name, n.first_name) AS first_name,
            if(s.order_id IS NULL, s.last_name, n.last_name) AS last_name,
            {sql.listed("n.{c}", exclude_fields(FIELDS, *KEY_FIELDS))}
        FROM merged s
        LEFT JOIN {sql.merged(f"(FROM cleaned WHERE NOT {_IS_FAULTY_DELIVERY})")} n USING (merge_key)
        WHERE merge_key IN (SELECT {sql.MERGE_KEY} FROM cleaned WHERE {_IS_FAULTY_DELIVERY}))"""


def report_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Diff the first load's report against the report built from all records."""
    cleaned_df = Dataset(spark, sf_dir).cleaned()
    first_load, _ = split_loads(cleaned_df)
    return audits.diff_reports(build_report(first_load), build_report(cleaned_df))


_CHANGED_FIELDS = sql.listed("if(s.{c} IS DISTINCT FROM n.{c}, '{c}', NULL)")
REPORT_CHANGES_SQL = f"""{_WITH_FIRST_LOAD}
    SELECT order_id, CASE WHEN s.order_id IS NULL THEN 'added' WHEN n.order_id IS NULL
            THEN 'removed' ELSE 'changed' END AS change_type,
        if(change_type = 'changed', concat_ws(',', {_CHANGED_FIELDS}), NULL) AS changed_fields,
        s.test_result AS old_result, n.test_result AS new_result
    FROM {sql.select_report("first_load")} s FULL JOIN report n USING (order_id)
    WHERE {sql.count_differing_fields("s", "n")} > 0"""


def order_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish and read back the history table containing every version of each order."""
    history = incremental.order_history(Dataset(spark, sf_dir).cleaned())
    return publish(history, new_scratch_path(spark, "history"))


_RUNNING_FIRST_VALUES = sql.listed(
    "first_value({c} IGNORE NULLS) OVER so_far AS {c}", exclude_fields(FIELDS, ORDER_ID)
)
ORDER_HISTORY_SQL = f"""{WITH_REPORT},
    states AS (SELECT received_at, order_id, {_RUNNING_FIRST_VALUES}
        FROM {sql.counted("cleaned", "received_at, sheet_seq")} WHERE order_id IS NOT NULL
        WINDOW so_far AS (PARTITION BY order_id ORDER BY received_at, sheet_seq)
        QUALIFY sheet_seq = max(sheet_seq) OVER (PARTITION BY order_id, received_at))
    SELECT (row_number() OVER in_time)::INT AS version_no, valid_from,
        lead(valid_from) OVER in_time AS valid_to, {sql.ALL_FIELDS}
    FROM (SELECT min(received_at) AS valid_from, {sql.ALL_FIELDS} FROM states GROUP BY ALL)
    WINDOW in_time AS (PARTITION BY order_id ORDER BY valid_from)"""
