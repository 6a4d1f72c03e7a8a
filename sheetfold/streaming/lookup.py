"""Streaming lookup of name requests against a stored report."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, lit, when

from sheetfold.operators.joins import anti_join, many_to_many_join
from sheetfold.schema import KEY_FIELDS, NAME_FIELDS, ORDER_ID, build_string_schema
from sheetfold.sources.requests import parse_requests, filter_valid_requests
from sheetfold.storage.scratch import new_scratch_path, stage
from sheetfold.storage.tables import BatchLog, KeyedTable
from sheetfold.streaming.job import StreamJob

ANSWER_FIELDS = (ORDER_ID, "collection_date", "test_location", "test_result")


def answer_requests(requests: DataFrame, orders: DataFrame) -> DataFrame:
    """Join parsed requests to orders by name. Each unmatched request gets one row with the reason in ``status``."""
    request_names = requests.select("list_id", "line_no", *NAME_FIELDS)
    matched = many_to_many_join(request_names, orders, NAME_FIELDS).withColumn(
        "status", lit("found")
    )
    unmatched_status = when(isnull("first_name"), "malformed").otherwise("not_found")
    unmatched = anti_join(request_names, orders, NAME_FIELDS).withColumn(
        "status", unmatched_status
    )
    return matched.unionByName(unmatched, allowMissingColumns=True)


class RequestLookup(StreamJob):
    """Looks up each line of a request stream and appends the results to ``answers``.

    The report is indexed by name once at startup, so each micro-batch reads only the requested names.
    """

    def __init__(self, path: str, report: DataFrame):
        super().__init__(path)
        spark = report.sparkSession
        order_columns = [*NAME_FIELDS, *ANSWER_FIELDS]
        self._orders = KeyedTable(
            spark,
            new_scratch_path(spark, "orders"),
            KEY_FIELDS,
            build_string_schema(order_columns),
            lookup_by=NAME_FIELDS,
        )
        self._orders.upsert(report.select(*order_columns))
        schema = f"list_id bigint, line_no bigint, {build_string_schema([*NAME_FIELDS, 'status', *ANSWER_FIELDS])}"
        self.answers = BatchLog(spark, f"{path}/answers", schema)

    def prepare(self, lines: DataFrame) -> DataFrame:
        return parse_requests(lines)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        orders = stage(
            self._orders.lookup(filter_valid_requests(batch).select(*NAME_FIELDS)),
            "asked_for",
        )
        self.answers.append(answer_requests(batch, orders), batch_id)
