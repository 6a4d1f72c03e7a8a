"""The base class for streaming jobs, and utilities to backfill them from historical data."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from sheetfold.storage.files import escape_glob
from sheetfold.storage.scratch import new_scratch_path, scratch_scope

# By default, Spark ignores files more than a week older than the latest file it has seen.
_NO_AGE_LIMIT = "1000000d"


def read_parquet_stream(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a folder of Parquet files as a stream with the given schema, regardless of file age."""
    reader = spark.readStream.schema(schema).option("maxFileAge", _NO_AGE_LIMIT)
    return reader.parquet(escape_glob(path))


class StreamJob(ABC):
    """Base class for streaming jobs that update tables through ``foreachBatch``.

    Processing whole micro-batches lets a job use the batch operators, which reduce and split hot
    keys; per-key stateful functions would send all rows of a placeholder key through one task.
    """

    def __init__(self, path: str):
        self.path = path

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Transform the input streams before they reach ``foreachBatch``."""

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. The last batch may be reprocessed after a restart."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the job. Without a trigger interval, it stops once it has caught up."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                self.process(batch_df, batch_id)

        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(*streams)
            .writeStream.option("checkpointLocation", f"{self.path}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(process_batch)
            .start()
        )


class ReplaySource(NamedTuple):
    """A historical table, the schema to stream it with, and its arrival timestamp column."""

    table: DataFrame
    schema: str
    arrival: str = "received_at"


def replay(
    start_query: Callable[..., StreamingQuery],
    sources: Sequence[ReplaySource],
    steps: int = 2,
) -> None:
    """Backfill a job by replaying tables as streams in arrival order, keeping ties together.

    Rows are split into ``steps`` batches of roughly equal size. After each batch is written, the
    job resumes from its checkpoint, processes the available data and stops.
    """
    spark = sources[0].table.sparkSession
    time_dfs = [
        src.table.select(unix_micros(src.arrival).alias("at")) for src in sources
    ]
    probs = [step / steps for step in range(1, steps)]
    quantiles = (
        reduce(DataFrame.union, time_dfs).approxQuantile("at", probs, 0.01)
        if probs
        else []
    )
    boundaries = [timestamp_micros(lit(int(quantile))) for quantile in quantiles]
    feeds = [(src, new_scratch_path(spark, "feed")) for src in sources]

    for lower_bound, upper_bound in zip([None, *boundaries], [*boundaries, None]):
        streams = []
        for (df, schema, arrival_col), folder in feeds:
            if lower_bound is not None:
                df = df.filter(col(arrival_col) > lower_bound)
            if upper_bound is not None:
                df = df.filter(col(arrival_col) <= upper_bound)
            df.write.mode("append").parquet(folder)
            streams.append(read_parquet_stream(spark, folder, schema))
        start_query(*streams).awaitTermination()
