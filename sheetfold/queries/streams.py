"""Queries that replay historical data through the streaming jobs, with a restart partway."""

from pyspark.sql import DataFrame, SparkSession

from sheetfold.plans.report import run_report, sort_report
from sheetfold.queries import sql
from sheetfold.queries.dataset import SOURCE_FIELDS, Dataset, split_loads
from sheetfold.queries.sql import WITH_REPORT
from sheetfold.schema import (
    LAB_RESULT_SCHEMA,
    MANIFEST_SCHEMA,
    RECORD_SCHEMA,
    REQUEST_SCHEMA,
)
from sheetfold.sources.folders import write_files
from sheetfold.storage.scratch import new_scratch_path
from sheetfold.storage.versions import publish
from sheetfold.streaming.alerts import NameWatch, OrderReadiness
from sheetfold.streaming.ingest import RecordIngest, WorkbookIngest
from sheetfold.streaming.job import ReplaySource, replay
from sheetfold.streaming.lookup import RequestLookup
from sheetfold.streaming.monitor import IntakeCounts
from sheetfold.streaming.results import ResultMatching

_DELIVERY_ORDER = "received_at, sheet_seq"


def _load_record_replay_sources(spark: SparkSession, sf_dir: str) -> list[ReplaySource]:
    return [ReplaySource(Dataset(spark, sf_dir).records(), RECORD_SCHEMA)]


def streaming_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream records into the order and person tables and return the resulting report."""
    job = RecordIngest(spark, new_scratch_path(spark, "ingest"))
    replay(job.start, _load_record_replay_sources(spark, sf_dir))
    return publish(sort_report(job.store.report()), f"{job.path}/report")


STREAMING_INGEST_SQL = f"""{WITH_REPORT}, arrived AS {sql.merged("cleaned", sheet=_DELIVERY_ORDER)}
    SELECT * FROM {sql.select_report("arrived")}"""


def streaming_workbook_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream workbooks into the order and person tables and return the resulting report."""
    dataset = Dataset(spark, sf_dir)
    inbox_dir = new_scratch_path(spark, "inbox")
    job = WorkbookIngest(
        spark, new_scratch_path(spark, "ingest"), dataset.catalog(), inbox_dir
    )
    for files in split_loads(dataset.table("workbook_files")):
        write_files(files, inbox_dir)
        job.catch_up(deliveries=files)
    return publish(sort_report(job.store.report()), f"{job.path}/report")


def streaming_name_watch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one alert per request list and incoming order matching an already requested name."""
    job = NameWatch(new_scratch_path(spark, "watch"), Dataset(spark, sf_dir).requests())
    replay(job.start, _load_record_replay_sources(spark, sf_dir))
    return job.alerts.read()


STREAMING_NAME_WATCH_SQL = f"""{WITH_REPORT}
    SELECT list_id, order_id, first_name, last_name, received_at AS alerted_at, sheet_seq, row_no
    FROM cleaned JOIN {sql.PARSED_REQUESTS} USING (first_name, last_name)
    WHERE order_id IS NOT NULL AND requested_at <= received_at
    QUALIFY row_number() OVER (PARTITION BY list_id, order_id ORDER BY {_DELIVERY_ORDER}, row_no) = 1"""


def streaming_request_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Look up each request line in the stored report as it arrives and return the results."""
    dataset = Dataset(spark, sf_dir)
    report = run_report(dataset.records(), new_scratch_path(spark, "report"))
    job = RequestLookup(new_scratch_path(spark, "lookup"), report)
    replay(
        job.start,
        [ReplaySource(dataset.table("name_requests"), REQUEST_SCHEMA, "requested_at")],
    )
    return job.answers.read()


STREAMING_REQUEST_LOOKUP_SQL = f"""{WITH_REPORT}
    SELECT list_id, line_no, first_name, last_name, CASE WHEN word_count < 2 THEN 'malformed'
            WHEN order_id IS NULL THEN 'not_found' ELSE 'found' END AS status,
        order_id, collection_date, test_location, test_result
    FROM {sql.PARSED_REQUESTS} LEFT JOIN report USING (first_name, last_name)"""


def streaming_result_matching(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich lab results with patient names by joining the manifest and lab result streams."""
    dataset = Dataset(spark, sf_dir)
    job = ResultMatching(spark, new_scratch_path(spark, "matching"))
    manifests = ReplaySource(dataset.table("order_manifests"), MANIFEST_SCHEMA)
    replay(
        job.start,
        [manifests, ReplaySource(dataset.table("lab_results"), LAB_RESULT_SCHEMA)],
    )
    return job.matches.read()


STREAMING_RESULT_MATCHING_SQL = f"""
    WITH entries AS {sql.cleaned(sql.SOURCE_ROWS, SOURCE_FIELDS)}
    SELECT r.entry_id AS result_entry_id, m.entry_id AS manifest_entry_id, order_id, m.first_name,
        m.last_name, r.test_result, greatest(r.received_at, m.received_at) AS matched_at
    FROM (FROM entries WHERE source_table = 'lab_results' AND test_result IS NOT NULL) r
    JOIN (FROM entries WHERE source_table = 'order_manifests' AND {sql.HAS_FULL_NAME}) m USING (order_id)
    WHERE abs(epoch_us(r.received_at) - epoch_us(m.received_at)) <= 336 * 3600000000
    QUALIFY row_number() OVER (PARTITION BY r.entry_id ORDER BY m.received_at, m.entry_id) = 1"""


def streaming_order_readiness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the event emitted for each order when it first had a full name and a result."""
    job = OrderReadiness(spark, new_scratch_path(spark, "readiness"))
    replay(job.start, _load_record_replay_sources(spark, sf_dir))
    return job.ready.read()


_FIRST_RECEIVED_AT = sql.listed(
    "min(received_at) FILTER ({c} IS NOT NULL)", OrderReadiness.NEEDED
)
STREAMING_ORDER_READINESS_SQL = f"""{WITH_REPORT}
    SELECT * FROM (
        SELECT order_id,
            {sql.listed(f"arg_min({{c}}, ({_DELIVERY_ORDER})) AS {{c}}", OrderReadiness.NEEDED)},
            min(received_at) AS first_seen_at, greatest({_FIRST_RECEIVED_AT}) AS ready_at
        FROM {sql.counted("cleaned", _DELIVERY_ORDER)} WHERE order_id IS NOT NULL GROUP BY order_id)
    WHERE {sql.HAS_FULL_NAME} AND test_result IS NOT NULL"""


def streaming_intake_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily row counts and data quality metrics aggregated from the record stream."""
    job = IntakeCounts(spark, new_scratch_path(spark, "counts"))
    replay(job.start, _load_record_replay_sources(spark, sf_dir))
    return job.days.read()


STREAMING_INTAKE_COUNTS_SQL = f"""{WITH_REPORT}
    SELECT {sql.to_utc_date("raw.received_at")} AS received_on, count(*) AS total_rows,
        count(*) - count(c.row_no) AS keyless_rows, count(order_id) AS order_rows,
        count(c.row_no) - count(order_id) AS person_rows,
        count(order_id) FILTER (NOT ({sql.HAS_FULL_NAME})) AS nameless_order_rows,
        count(order_id) FILTER (test_result IS NOT NULL) AS result_rows
    FROM (SELECT sheet_seq, row_no, received_at FROM intake_records) raw
    LEFT JOIN cleaned c USING (sheet_seq, row_no) GROUP BY ALL"""
