"""Test that micro-batch boundaries, failures and replayed files do not affect streaming results."""

import pytest
from pyspark.errors import StreamingQueryException

from sheetfold.plans.report import run_report
from sheetfold.queries import streams
from sheetfold.queries.dataset import Dataset, split_loads
from sheetfold.schema import (
    LAB_RESULT_SCHEMA,
    MANIFEST_SCHEMA,
    RECORD_SCHEMA,
    REQUEST_SCHEMA,
)
from sheetfold.streaming.alerts import NameWatch, OrderReadiness
from sheetfold.streaming.ingest import RecordIngest
from sheetfold.streaming.job import ReplaySource, read_parquet_stream, replay
from sheetfold.streaming.lookup import RequestLookup
from sheetfold.streaming.monitor import IntakeCounts
from sheetfold.streaming.results import ResultMatching
from tests.support.compare import assert_frame_equal, run_sql
from tests.support.faults import stop_at_commit


@pytest.fixture
def data(spark, odd_tables):
    return Dataset(spark, odd_tables)


@pytest.fixture
def arrivals(data):
    return ReplaySource(data.records(), RECORD_SCHEMA)


def replay_with_failures(job, table_name, source):
    """Replay a source, failing each batch just after it commits to the table, then restarting."""

    def fail_and_restart(stream_df):
        with stop_at_commit(table_name, after=True), pytest.raises(
            StreamingQueryException
        ):
            job.start(stream_df).awaitTermination()
        return job.start(stream_df)

    replay(fail_and_restart, [source], steps=3)


def test_ingest_recovers_from_failures(spark, arrivals, odd_tables, tmp_path):
    job = RecordIngest(spark, str(tmp_path))
    replay_with_failures(job, "merged", arrivals)
    assert_frame_equal(
        job.store.report(), run_sql(odd_tables, streams.STREAMING_INGEST_SQL)
    )


def test_name_watch_recovers_from_failures(data, arrivals, odd_tables, tmp_path):
    job = NameWatch(str(tmp_path), data.requests())
    replay_with_failures(job, "alerts", arrivals)
    assert_frame_equal(
        job.alerts.read(), run_sql(odd_tables, streams.STREAMING_NAME_WATCH_SQL)
    )


@pytest.mark.parametrize("table", ["ready", "known"])
def test_order_readiness_recovers_from_failures(
    spark, arrivals, odd_tables, tmp_path, table
):
    job = OrderReadiness(spark, str(tmp_path))
    replay_with_failures(job, table, arrivals)
    assert_frame_equal(
        job.ready.read(), run_sql(odd_tables, streams.STREAMING_ORDER_READINESS_SQL)
    )


def test_request_lookup_recovers_from_failures(data, odd_tables, tmp_path):
    job = RequestLookup(str(tmp_path), run_report(data.records(), f"{tmp_path}/report"))
    request_source = ReplaySource(
        data.table("name_requests"), REQUEST_SCHEMA, "requested_at"
    )
    replay_with_failures(job, "answers", request_source)
    assert_frame_equal(
        job.answers.read(), run_sql(odd_tables, streams.STREAMING_REQUEST_LOOKUP_SQL)
    )


def test_intake_counts_recover_from_failures(spark, arrivals, odd_tables, tmp_path):
    job = IntakeCounts(spark, str(tmp_path))
    replay_with_failures(job, "days", arrivals)
    assert_frame_equal(
        job.days.read(), run_sql(odd_tables, streams.STREAMING_INTAKE_COUNTS_SQL)
    )


def test_intake_counts_include_late_arriving_rows(spark, data, odd_tables, tmp_path):
    job = IntakeCounts(spark, str(tmp_path))
    feed_path = str(tmp_path / "feed")
    for predicate in ("row_no > 3", "row_no <= 3"):
        data.records().filter(predicate).write.mode("append").parquet(feed_path)
        job.start(
            read_parquet_stream(spark, feed_path, RECORD_SCHEMA)
        ).awaitTermination()
    assert_frame_equal(
        job.days.read(), run_sql(odd_tables, streams.STREAMING_INTAKE_COUNTS_SQL)
    )


def test_result_matching_handles_late_and_duplicate_data(
    spark, data, odd_tables, tmp_path
):
    job = ResultMatching(spark, str(tmp_path))
    results_df = data.table("lab_results")
    early_df, late_df = split_loads(data.table("order_manifests"))
    feeds = {
        f"{tmp_path}/manifests": MANIFEST_SCHEMA,
        f"{tmp_path}/results": LAB_RESULT_SCHEMA,
    }
    for batches in [
        (early_df.limit(0), results_df),
        (late_df, results_df),
        (early_df, results_df.limit(0)),
    ]:
        for batch_df, feed_path in zip(batches, feeds):
            batch_df.write.mode("append").parquet(feed_path)
        job.start(
            *[read_parquet_stream(spark, *feed) for feed in feeds.items()]
        ).awaitTermination()
    assert_frame_equal(
        job.matches.read(), run_sql(odd_tables, streams.STREAMING_RESULT_MATCHING_SQL)
    )
