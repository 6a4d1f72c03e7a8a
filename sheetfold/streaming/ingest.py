"""Streaming ingestion into the order and person tables.

Arrival sets precedence, so input must be ordered by ``received_at``, with ties in the same batch.
Keys never expire. Merges only fill nulls and are therefore idempotent, which makes restarts safe.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from sheetfold.operators.clean import clean_records
from sheetfold.operators.merge import BY_ARRIVAL
from sheetfold.plans.incremental import RecordStore, WorkbookStore
from sheetfold.sources.catalog import Catalog
from sheetfold.sources.folders import read_files
from sheetfold.storage.files import Folder
from sheetfold.storage.scratch import scratch_scope
from sheetfold.streaming.job import StreamJob, read_parquet_stream

_ARRIVAL_SCHEMA = (
    "file_path string, received_at timestamp, size_bytes bigint, stamp string"
)


class RecordIngest(StreamJob):
    """Merges a stream of records that follow the standard template into ``store``."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(path)
        self.store = RecordStore(spark, path)

    def prepare(self, records: DataFrame) -> DataFrame:
        return clean_records(records)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store.fold_in(batch_df, BY_ARRIVAL)


class WorkbookIngest(StreamJob):
    """Merges new and modified workbooks under ``root`` into ``store``.

    Spark's file source skips empty files and names that start with '_' or '.'. Files are therefore
    discovered by a recursive listing and appended to an arrivals feed, which the job streams.
    Unreadable workbooks are recorded and do not fail the stream.
    """

    def __init__(self, spark: SparkSession, path: str, catalog: Catalog, root: str):
        super().__init__(path)
        self.store = WorkbookStore(spark, path, catalog)
        self._spark, self._root = spark, root
        self._feed = Folder(spark, f"{path}/arrivals").create().uri

    def catch_up(self, deliveries: DataFrame | None = None) -> None:
        """Append unprocessed workbooks to the feed and run the stream until all are ingested.

        A file's ``received_at`` defaults to its modification time. An entry for its ``file_path``
        in the ``deliveries`` log overrides that.
        """
        with scratch_scope():
            arrivals = self.store.unseen(self._root)
            if deliveries is not None:
                logged = deliveries.groupBy("file_path").agg(
                    F.max("received_at").alias("logged")
                )
                arrivals = arrivals.join(logged, "file_path", "left")
                arrivals = arrivals.withColumn(
                    "received_at", coalesce("logged", "received_at")
                )
            if not arrivals.isEmpty():
                arrivals.drop("logged").write.mode("append").parquet(self._feed)
        self.start(
            read_parquet_stream(self._spark, self._feed, _ARRIVAL_SCHEMA)
        ).awaitTermination()

    def prepare(self, arrivals: DataFrame) -> DataFrame:
        return arrivals

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store.fold_in_workbooks(read_files(batch_df, self._root, missing_ok=True))
