"""Daily volume and data quality metrics for incoming rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, lit

from sheetfold.functions.dates import utc_day
from sheetfold.operators.clean import (
    has_full_name,
    has_key,
    normalize_names,
    null_tokens,
)
from sheetfold.operators.joins import semi_join
from sheetfold.schema import ORDER_ID
from sheetfold.storage.tables import BatchLog, KeyedTable
from sheetfold.streaming.job import StreamJob


def _build_count_conditions() -> dict[str, Column]:
    is_order = isnotnull(ORDER_ID)
    is_keyed = col("kept")
    return {
        "total_rows": lit(True),
        "keyless_rows": ~is_keyed,
        "order_rows": is_order,
        "person_rows": is_keyed & ~is_order,
        "nameless_order_rows": is_order & ~has_full_name(),
        "result_rows": is_order & isnotnull("test_result"),
    }


class IntakeCounts(StreamJob):
    """Maintains row counts per UTC arrival date in ``days``.

    Each micro-batch's counts are logged once, and totals for the affected dates are recomputed from
    that log. There is no watermark, so late rows are never dropped.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(path)
        schema = ", ".join(
            [
                "received_on date",
                *[f"{name} bigint" for name in _build_count_conditions()],
            ]
        )
        self._batches = BatchLog(spark, f"{path}/batches", schema)
        self.days = KeyedTable(spark, f"{path}/days", ["received_on"], schema)

    def prepare(self, records: DataFrame) -> DataFrame:
        normalized = normalize_names(null_tokens(records).withColumn("kept", has_key()))
        flags = [
            condition.alias(name)
            for name, condition in _build_count_conditions().items()
        ]
        return normalized.select(utc_day("received_at").alias("received_on"), *flags)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        metric_names = list(_build_count_conditions())
        counts = batch.groupBy("received_on").agg(
            *[count_if(name).alias(name) for name in metric_names]
        )
        logged_counts = self._batches.append(counts, batch_id)
        affected_days = semi_join(
            self._batches.read(), logged_counts, ["received_on"]
        ).groupBy("received_on")
        self.days.upsert(
            affected_days.agg(*[F.sum(name).alias(name) for name in metric_names])
        )
