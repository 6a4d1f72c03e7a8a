"""The typed report and the testing programme metrics derived from it."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    isnotnull,
    isnull,
    lower,
    min_by,
    struct,
    when,
)

from sheetfold.functions.dates import parse_date, utc_day, week_start
from sheetfold.functions.text import fold_order_id, strip
from sheetfold.functions.wide import count_matching_fields
from sheetfold.operators.clean import clean_records, has_full_name, order_rows
from sheetfold.operators.joins import equi_join
from sheetfold.operators.merge import (
    consolidate_people,
    enrich_orders,
    aggregate_per_sheet,
    top_ranked_values,
)
from sheetfold.operators.ordered import with_row_number_and_previous_values
from sheetfold.schema import KEY_FIELDS, NAME_FIELDS, ORDER_ID
from sheetfold.storage.scratch import stage

OUTCOMES = ("positive", "negative", "inconclusive", "invalid")
TYPED_DATES = {
    "collected_on": "collection_date",
    "tested_on": "test_date",
    "born_on": "date_of_birth",
}
PERCENTILES = (50, 90, 99)


def outcome(result: Column) -> Column:
    """Normalize a free-text result to one of ``OUTCOMES`` or 'other', preserving nulls."""
    normalized = lower(strip(result))
    return when(normalized.isin(*OUTCOMES), normalized).when(
        result.isNotNull(), "other"
    )


def cast_report_columns(report: DataFrame) -> DataFrame:
    """Parse the report's date columns and normalize its result to an ``outcome``.

    Unparseable dates become null and are counted in ``unreadable_dates``. No rows are dropped.
    """
    dates = {target: parse_date(col(source)) for target, source in TYPED_DATES.items()}
    not_null = "{c} IS NOT NULL"
    invalid_count = count_matching_fields(
        not_null, TYPED_DATES.values()
    ) - count_matching_fields(not_null, TYPED_DATES)
    return report.withColumns(dates).select(
        *KEY_FIELDS,
        "test_location",
        *dates,
        outcome(col("test_result")).alias("outcome"),
        invalid_count.alias("unreadable_dates"),
    )


def positivity_by_location(typed_report: DataFrame) -> DataFrame:
    """Compute test counts, distinct names and positivity rate per location and collection week."""
    weekly = typed_report.groupBy(
        "test_location", week_start("collected_on").alias("week_start")
    ).agg(
        count("*").alias("order_count"),
        count_distinct(*NAME_FIELDS).alias("name_count"),
        count_if(col("outcome") == "positive").alias("positives"),
        count_if(col("outcome") == "negative").alias("negatives"),
        count_if(isnull("outcome")).alias("no_result"),
    )
    return weekly.withColumn(
        "positivity", expr("try_divide(positives, positives + negatives)")
    )


def turnaround_quantiles(typed_report: DataFrame) -> DataFrame:
    """Compute the ``PERCENTILES`` of days from collection to test for each location.

    Turnaround times are whole days, so each location's histogram stays small regardless of order
    volume and gives exact quantiles.
    """
    days = datediff("tested_on", "collected_on").alias("days")
    histogram = typed_report.groupBy("test_location", days).count().filter("days >= 0")
    location_window = Window.partitionBy("test_location")
    cumulative_counts = histogram.withColumns(
        {
            "so_far": F.sum("count").over(location_window.orderBy("days")),
            "order_count": F.sum("count").over(location_window),
        }
    )
    quantile_template = (
        "min(days) FILTER (WHERE 100 * so_far >= {0} * order_count) AS p{0}_days"
    )
    quantiles = [
        expr(quantile_template.format(percentile)) for percentile in PERCENTILES
    ]
    return cumulative_counts.groupBy("test_location", "order_count").agg(*quantiles)


def person_test_history(typed_report: DataFrame) -> DataFrame:
    """Number each name's dated tests, adding the previous test and last prior positive date."""
    output_cols = [*KEY_FIELDS, "collected_on", "outcome"]
    return with_row_number_and_previous_values(
        typed_report.select(*output_cols).filter("collected_on IS NOT NULL"),
        NAME_FIELDS,
        ["collected_on", ORDER_ID],
        "test_no",
        previous=struct("collected_on", "outcome"),
        last_positive_on=when(col("outcome") == "positive", col("collected_on")),
    ).selectExpr(
        *output_cols,
        "test_no",
        "datediff(collected_on, previous.collected_on) AS days_since_previous",
        "previous.outcome AS previous_outcome",
        "last_positive_on",
    )


def orders_awaiting_results(records: DataFrame) -> DataFrame:
    """Find reported orders with no result, and how many days they have waited, from raw records.

    ``likely_order_id`` identifies an order that has a result but no full name, and whose ID
    matches after normalizing data entry variations.
    """
    cleaned = clean_records(records)
    fields = [*NAME_FIELDS, "test_location", "test_result"]
    rows = order_rows(cleaned).select(
        ORDER_ID, "sheet_seq", "row_no", "received_at", *fields
    )
    orders = stage(
        aggregate_per_sheet(rows, [ORDER_ID], seen_at=F.min("received_at"))
        .groupBy(ORDER_ID)
        .agg(*top_ranked_values(fields), F.min("seen_at").alias("first_seen_at"))
        .filter(has_full_name() == isnull("test_result"))
        .withColumn("folded_id", fold_order_id(col(ORDER_ID))),
        "unpaired",
    )
    orphan_results = (
        orders.filter(~has_full_name() & isnotnull("folded_id"))
        .groupBy("folded_id")
        .agg(
            F.min(ORDER_ID).alias("likely_order_id"),
            min_by("test_result", ORDER_ID).alias("likely_result"),
        )
    )
    pending = enrich_orders(
        orders.filter(has_full_name()), consolidate_people(cleaned, fields)
    )
    as_of_date = utc_day(records.select(F.max("received_at")).scalar())
    return equi_join(
        pending.filter("test_result IS NULL"), orphan_results, ["folded_id"], "left"
    ).select(
        *KEY_FIELDS,
        "test_location",
        "first_seen_at",
        datediff(as_of_date, utc_day("first_seen_at")).alias("days_waiting"),
        "likely_order_id",
        "likely_result",
    )
