"""Enrich streaming lab results with names from manifests, regardless of which arrives first."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    isnotnull,
    lit,
    timestamp_micros,
    unix_micros,
)

from sheetfold.operators.clean import clean_records, null_tokens, require_complete_keys
from sheetfold.operators.ordered import forward_asof_join
from sheetfold.schema import KEY_FIELDS, NAME_FIELDS, ORDER_ID, build_string_schema
from sheetfold.storage.tables import KeyedTable
from sheetfold.streaming.job import StreamJob

MATCH_WINDOW = timedelta(days=14)

_WINDOW_MICROS = MATCH_WINDOW // timedelta(microseconds=1)
_ENTRY_COLUMNS = ("entry_id", "received_at")
_VALUE_SCHEMA = build_string_schema([*KEY_FIELDS, "test_result"])


def match_results(results: DataFrame, manifests: DataFrame) -> DataFrame:
    """Join each result to its order's earliest manifest entry within ``MATCH_WINDOW`` of the result."""
    received_micros = unix_micros("received_at")
    joined = forward_asof_join(
        results.select(*_ENTRY_COLUMNS, ORDER_ID, "test_result"),
        manifests.select(*_ENTRY_COLUMNS, *KEY_FIELDS),
        [ORDER_ID],
        timestamp_micros(received_micros - _WINDOW_MICROS),
        "received_at",
        "entry_id",
    )
    return joined.filter(
        unix_micros("event.received_at") <= received_micros + _WINDOW_MICROS
    ).selectExpr(
        "entry_id AS result_entry_id",
        "event.entry_id AS manifest_entry_id",
        ORDER_ID,
        *[f"event.{field}" for field in NAME_FIELDS],
        "test_result",
        "greatest(received_at, event.received_at) AS matched_at",
    )


class ResultMatching(StreamJob):
    """Incrementally updates ``matches`` from a manifest stream and a lab result stream.

    A stream-stream join would produce the Cartesian product of the results and manifest entries
    that share a placeholder ID. Instead, each micro-batch stores its entries and rematches only the
    results it can affect, which also stays correct when one stream lags. Entries are partitioned
    into periods of one ``MATCH_WINDOW``, and each batch reads only the partitions it needs.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(path)
        self._entries = KeyedTable(
            spark,
            f"{path}/entries",
            [ORDER_ID, "is_result", *_ENTRY_COLUMNS, "period"],
            f"is_result boolean, entry_id bigint, received_at timestamp, {_VALUE_SCHEMA}, "
            "period bigint",
            partition_by=["period"],
        )
        self.matches = KeyedTable(
            spark,
            f"{path}/matches",
            ["result_entry_id"],
            f"result_entry_id bigint, manifest_entry_id bigint, {_VALUE_SCHEMA}, "
            "matched_at timestamp",
        )

    def prepare(self, manifests: DataFrame, results: DataFrame) -> DataFrame:
        manifests = clean_records(
            manifests.select(*_ENTRY_COLUMNS, *KEY_FIELDS), KEY_FIELDS
        )
        results = results.selectExpr(
            *_ENTRY_COLUMNS, "tube_number AS order_id", "outcome AS test_result"
        )
        entries = require_complete_keys(manifests).unionByName(
            null_tokens(results, [ORDER_ID, "test_result"]).dropna(),
            allowMissingColumns=True,
        )
        return entries.withColumn("is_result", isnotnull("test_result"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        received_micros = unix_micros("received_at")
        min_micros, max_micros = batch.agg(
            F.min(received_micros), F.max(received_micros)
        ).first()
        if min_micros is None:
            return
        batch_entries = batch.distinct().withColumn(
            "period", floor(received_micros / _WINDOW_MICROS)
        )
        self._entries.upsert(batch_entries.hint("rebalance", "period"))
        partition_filter = col("period").between(
            min_micros // _WINDOW_MICROS - 2, max_micros // _WINDOW_MICROS + 2
        )
        entries = self._entries.lookup(batch.select(ORDER_ID), among=partition_filter)

        def get_entries_within(margin_micros: int) -> DataFrame:
            bounds = [
                timestamp_micros(lit(ts))
                for ts in (min_micros - margin_micros, max_micros + margin_micros)
            ]
            return entries.filter(col("received_at").between(*bounds))

        results = get_entries_within(_WINDOW_MICROS).filter("is_result")
        manifests = get_entries_within(2 * _WINDOW_MICROS).filter("NOT is_result")
        self.matches.upsert(match_results(results, manifests))
