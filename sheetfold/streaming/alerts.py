"""Streaming jobs that emit each alert exactly once. Input must arrive in ``received_at`` order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from sheetfold.functions.wide import (
    count_matching_fields,
    build_field_exprs,
    build_aliased_field_exprs,
    pack_fields,
)
from sheetfold.operators.clean import clean_records, order_rows, require_complete_keys
from sheetfold.operators.joins import equi_join, semi_join
from sheetfold.operators.merge import (
    BY_ARRIVAL,
    deduplicate_per_sheet,
    top_ranked_cells,
)
from sheetfold.operators.ordered import forward_asof_join
from sheetfold.schema import KEY_FIELDS, NAME_FIELDS, ORDER_ID, build_string_schema
from sheetfold.sources.requests import filter_valid_requests
from sheetfold.storage.scratch import stage
from sheetfold.storage.tables import BatchLog, KeyedTable
from sheetfold.streaming.job import StreamJob

_ARRIVAL_ORDER = ("received_at", "sheet_seq", "row_no")


class NameWatch(StreamJob):
    """Appends a row to ``alerts`` the first time an order arrives with a name on a watchlist.

    Each parsed request watches its name from ``requested_at`` onward.
    """

    def __init__(self, path: str, requests: DataFrame):
        super().__init__(path)
        watches = filter_valid_requests(requests).groupBy("list_id", *NAME_FIELDS)
        self._watches = stage(
            watches.agg(F.min("requested_at").alias("since")), "watches"
        )
        spark = requests.sparkSession
        key_ddl = "list_id bigint, order_id string"
        match_ddl = f"{build_string_schema(NAME_FIELDS)}, alerted_at timestamp, sheet_seq bigint, row_no bigint"
        self._sent = KeyedTable(
            spark, f"{path}/sent", ["list_id", ORDER_ID], key_ddl, lookup_by=[ORDER_ID]
        )
        self.alerts = BatchLog(spark, f"{path}/alerts", f"{key_ddl}, {match_ddl}")

    def prepare(self, records: DataFrame) -> DataFrame:
        return require_complete_keys(clean_records(records)).select(
            *_ARRIVAL_ORDER, *KEY_FIELDS
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        keys = self._sent.keys
        # Aggregate per order before joining: a placeholder order can have any number of rows.
        rows = semi_join(batch_df, self._watches, NAME_FIELDS)
        orders = rows.groupBy(*KEY_FIELDS).agg(F.max("received_at").alias("last_at"))
        candidates = equi_join(orders, self._watches, NAME_FIELDS).filter(
            "since <= last_at"
        )
        matches = forward_asof_join(
            candidates, rows, KEY_FIELDS, col("since"), *_ARRIVAL_ORDER
        )
        earliest = matches.groupBy(*keys).agg(
            F.min(struct("event.*", *NAME_FIELDS)).alias("hit")
        )
        sent = self._sent.lookup(batch_df.select(ORDER_ID))
        unsent = earliest.join(sent, keys, "left_anti").select(*keys, "hit.*")
        added = self.alerts.append(
            unsent.withColumnRenamed("received_at", "alerted_at"), batch_id
        )
        self._sent.upsert(added.select(*keys))


class OrderReadiness(StreamJob):
    """Appends an order to ``ready`` when its merged records first have a full name and a result.

    State for incomplete orders never expires.
    """

    NEEDED = (*NAME_FIELDS, "test_result")

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(path)
        schema = (
            f"{build_string_schema([ORDER_ID, *self.NEEDED])}, first_seen_at timestamp"
        )
        self._known = KeyedTable(
            spark, f"{path}/known", [ORDER_ID], schema, lookup_by=[ORDER_ID]
        )
        self.ready = BatchLog(spark, f"{path}/ready", f"{schema}, ready_at timestamp")

    def prepare(self, records: DataFrame) -> DataFrame:
        return order_rows(clean_records(records)).select(
            *_ARRIVAL_ORDER, ORDER_ID, *self.NEEDED
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming = (
            deduplicate_per_sheet(batch_df, [ORDER_ID], BY_ARRIVAL)
            .groupBy(ORDER_ID)
            .agg(
                F.min("received_at").alias("seen_at"),
                *top_ranked_cells(self.NEEDED, BY_ARRIVAL),
            )
        )
        state = self._known.lookup(batch_df.select(ORDER_ID))
        state = state.select(ORDER_ID, pack_fields(state.columns).alias("known"))
        filled_at_exprs = build_field_exprs(
            "if(known.{c} IS NULL, {c}.received_at, NULL)", self.NEEDED
        )
        updates = stage(
            incoming.join(state, ORDER_ID, "left")
            .filter(count_matching_fields("known.{c} IS NULL", self.NEEDED) > 0)
            .selectExpr(
                ORDER_ID,
                *build_aliased_field_exprs(
                    "coalesce(known.{c}, {c}.value)", self.NEEDED
                ),
                "least(known.first_seen_at, seen_at) AS first_seen_at",
                f"greatest({', '.join(filled_at_exprs)}) AS ready_at",
            ),
            "advanced",
        )
        # Append before updating state: a retried batch skips orders already stored as complete.
        self.ready.append(updates.dropna(subset=list(self.NEEDED)), batch_id)
        self._known.upsert(updates.drop("ready_at"))
