"""Record builders for tests with explicit input rows. All personal names are fictional."""

from datetime import UTC, datetime

from sheetfold.schema import FIELDS
from sheetfold.sources.requests import parse_requests
from tests.support.odd_tables import table


def make_march_timestamp(day: int) -> datetime:
    return datetime(2021, 3, day, tzinfo=UTC)


def make_record(
    sheet: int, row: int, order_id=None, name=(None, None), day: int = 1, **values
) -> tuple:
    """Build an intake record with the standard schema, received on the given day of March 2021."""
    values |= {"order_id": order_id, "first_name": name[0], "last_name": name[1]}
    return sheet, row, make_march_timestamp(day), *map(values.get, FIELDS)


def records(spark, *rows: tuple):
    return spark.createDataFrame(table("intake_records", list(rows)))


def requests(spark, *lines: str):
    request_rows = [
        (1, line_no, make_march_timestamp(1), line)
        for line_no, line in enumerate(lines, start=1)
    ]
    return parse_requests(spark.createDataFrame(table("name_requests", request_rows)))
