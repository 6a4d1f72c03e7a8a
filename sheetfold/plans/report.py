"""Build the report: one consolidated record for each order that has a full name."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    explode,
    isnotnull,
    length,
    lit,
    min_by,
    struct,
    when,
)

from sheetfold.functions.dates import parse_date
from sheetfold.functions.text import fold_order_id, strip, build_composite_key
from sheetfold.functions.wide import (
    count_matching_fields,
    literal,
    pack_fields,
    quoted,
    string_array_literal,
)
from sheetfold.operators.align import (
    Source,
    align_sheets,
    project_report_columns,
    union_sources,
)
from sheetfold.operators.clean import (
    RECORD_KEY,
    clean_records,
    has_full_name,
    normalize_names,
    order_rows,
    person_rows,
    require_complete_keys,
    with_record_key,
)
from sheetfold.operators.joins import equi_join
from sheetfold.operators.merge import (
    BY_LATEST_SHEET,
    BY_PATH,
    BY_SHEET,
    BY_SOURCE,
    Precedence,
    consolidate,
    consolidate_orders,
    consolidate_people,
    enrich_orders,
    deduplicate_per_sheet,
    top_ranked_values,
)
from sheetfold.schema import FIELDS, NAME_FIELDS, ORDER_ID, exclude_fields
from sheetfold.sources.catalog import Catalog
from sheetfold.storage.scratch import stage
from sheetfold.storage.versions import publish

REPORT_SORT_COLUMNS = (*NAME_FIELDS, ORDER_ID)

logger = logging.getLogger(__name__)


def get_reportable_orders(
    cleaned_df: DataFrame,
    fields: Sequence[str] = FIELDS,
    precedence: Precedence = BY_SHEET,
) -> DataFrame:
    """Return consolidated orders with a full name, before enrichment with person data."""
    return require_complete_keys(consolidate_orders(cleaned_df, fields, precedence))


def get_named_people(
    cleaned_df: DataFrame,
    fields: Sequence[str] = FIELDS,
    precedence: Precedence = BY_SHEET,
) -> DataFrame:
    """Return consolidated person records with a full name; only these can enrich an order."""
    return consolidate_people(cleaned_df, fields, precedence).filter(has_full_name())


def build_report(
    cleaned_df: DataFrame,
    fields: Sequence[str] = FIELDS,
    precedence: Precedence = BY_SHEET,
) -> DataFrame:
    """Consolidate orders and people, then fill each order's nulls from the matching person.

    Orders without a name are dropped before the join, where they would all share one join key.
    """
    orders = get_reportable_orders(cleaned_df, fields, precedence)
    return enrich_orders(orders, consolidate_people(cleaned_df, fields, precedence))


def build_staged_report(
    cleaned_df: DataFrame,
    fields: Sequence[str] = FIELDS,
    precedence: Precedence = BY_SHEET,
) -> DataFrame:
    """Build the same report as ``build_report``, for jobs that sort it and write all columns.

    Orders and people are consolidated in one pass and staged, so the input is read once and the
    sort recomputes only the join when sampling for range partitioning.
    """
    merged = consolidate(
        with_record_key(cleaned_df), RECORD_KEY, fields, precedence
    ).select(*fields)
    named_records = stage(merged.filter(has_full_name()), "merged")
    return enrich_orders(
        order_rows(named_records), person_rows(named_records).drop(ORDER_ID)
    )


def sort_report(report: DataFrame) -> DataFrame:
    """Sort by first name, last name and order ID, each in code point order."""
    return report.orderBy(*REPORT_SORT_COLUMNS)


def run_report(
    records: DataFrame, output: str, precedence: Precedence = BY_SHEET
) -> DataFrame:
    """Build and publish the sorted report from records that follow the standard template."""
    return publish(
        sort_report(build_staged_report(clean_records(records), FIELDS, precedence)),
        output,
    )


def run_sources_report(
    sources: Sequence[Source], fields: Sequence[str], output: str
) -> DataFrame:
    """Build and publish the sorted report from source tables; earlier sources take precedence."""
    cleaned_df = clean_records(union_sources(sources, fields), fields)
    return publish(
        sort_report(build_staged_report(cleaned_df, fields, BY_SOURCE)), output
    )


def build_sheets_report(rows: DataFrame, catalog: Catalog) -> DataFrame:
    """Build the report from raw sheet rows, ranking sheets by path and then by position."""
    cleaned_df = normalize_names(align_sheets(rows, catalog.checked()))
    return build_report(cleaned_df, catalog.fields, BY_PATH)


def run_sheets_report(
    rows: DataFrame, catalog: Catalog, output: str
) -> DataFrame | None:
    """Publish the sorted report of raw sheet rows as ``report``, with canonical column names.

    Catalog validation errors are published as ``catalog_problems``. If there are any, skip the
    report and return None.
    """
    problems = explode(string_array_literal(catalog.problems)).alias("problem")
    one_row = rows.sparkSession.range(1, numPartitions=1)
    publish(one_row.select(problems), f"{output}/catalog_problems")
    if catalog.problems:
        logger.error(
            "the catalog cannot define a report: %s", "; ".join(catalog.problems)
        )
        return None
    report = sort_report(build_sheets_report(rows, catalog))
    return publish(project_report_columns(report, catalog), f"{output}/report")


def unpivot_report(report: DataFrame, catalog: Catalog) -> DataFrame:
    """Unpivot a report to one row per non-null cell, with the same schema for any catalog."""
    stack_args = [
        f"{literal(column.marker)}, {literal(column.canonical)}, {quoted(column.field)}"
        for column in catalog.columns
    ]
    stack_expr = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (marker, column_name, cell_value)"
    renamed_df = report.toDF(*catalog.fields)
    return renamed_df.selectExpr(ORDER_ID, stack_expr).filter("cell_value IS NOT NULL")


def build_latest_value_report(cleaned_df: DataFrame) -> DataFrame:
    """Build the report using each field's latest non-null value across sheets.

    ``corrected_fields`` counts the fields that differ from the standard report. The earliest and
    latest values are computed in a single aggregation.
    """
    value_fields = exclude_fields(FIELDS, ORDER_ID)
    orders = (
        deduplicate_per_sheet(order_rows(cleaned_df), [ORDER_ID])
        .groupBy(ORDER_ID)
        .agg(
            *top_ranked_values(value_fields),
            struct(*top_ranked_values(value_fields, BY_LATEST_SHEET)).alias("latest"),
        )
    )
    standard_report = enrich_orders(
        require_complete_keys(orders), consolidate_people(cleaned_df)
    )
    latest_report = enrich_orders(
        standard_report.select(
            ORDER_ID, "latest.*", pack_fields(value_fields).alias("usual")
        ),
        consolidate_people(cleaned_df, FIELDS, BY_LATEST_SHEET),
    )
    corrected_count = count_matching_fields("NOT {c} <=> usual.{c}", value_fields)
    return latest_report.select(*FIELDS, corrected_count.alias("corrected_fields"))


def build_normalized_id_report(cleaned_df: DataFrame) -> DataFrame:
    """Build the report, merging orders whose IDs differ only in padding, case or leading zeros.

    This recovers lab results filed under a mistyped ID. Each order keeps its preferred ID variant:
    unpadded, then uppercase, then with the most zeros. ``names_disagree`` flags a possible false
    merge, where multiple ID variants have full names and those names differ.
    """
    order_id = col(ORDER_ID)
    normalized_id = coalesce(fold_order_id(order_id), order_id)
    rows = order_rows(cleaned_df).withColumn("folded_id", normalized_id)
    id_sort_key = struct(
        order_id != strip(order_id),
        order_id.rlike("[a-z]"),
        -length(order_id),
        order_id,
    )
    named_row_values = [
        when(has_full_name(), value)
        for value in (order_id, build_composite_key(*NAME_FIELDS))
    ]
    has_multiple_ids, has_multiple_names = (
        F.min(value) != F.max(value) for value in named_row_values
    )
    canonical_ids = rows.groupBy("folded_id").agg(
        min_by(order_id, id_sort_key).alias(ORDER_ID),
        (has_multiple_ids & has_multiple_names)
        .eqNullSafe(True)
        .alias("names_disagree"),
    )
    merged = consolidate(rows, ["folded_id"], exclude_fields(FIELDS, ORDER_ID))
    orders = require_complete_keys(merged.join(canonical_ids, "folded_id"))
    return enrich_orders(
        orders.select(*FIELDS, "names_disagree"), consolidate_people(cleaned_df)
    )


def build_birth_date_report(cleaned_df: DataFrame) -> DataFrame:
    """Build the report, joining on name and birth date to distinguish people who share a name.

    If the rosters have exactly one birth date for a name, rows without a parseable date default to
    it. If they have several, an order without a date stays unmatched. ``person_matched`` indicates
    whether the order matched a person record.
    """
    join_keys = [*NAME_FIELDS, "born"]
    birth_date = parse_date(col("date_of_birth"))
    rows = person_rows(cleaned_df).withColumn("born", birth_date)
    birth_date_stats = rows.groupBy(*NAME_FIELDS).agg(
        F.min("born").alias("first_day"),
        (F.min("born") < F.max("born")).alias("several_days"),
    )
    imputed_date = when(col("several_days"), col("born")).otherwise(col("first_day"))
    imputed_rows = equi_join(rows, birth_date_stats, NAME_FIELDS).withColumn(
        "born", imputed_date
    )
    people = consolidate(
        imputed_rows, [*join_keys, "several_days"], exclude_fields(FIELDS, ORDER_ID)
    )

    # Explode each person to one row per matching order birth date so a single equi-join suffices.
    exact_date = array_compact(array("born"))
    date_or_null = array_distinct(array("born", lit(None)))
    matching_dates = when(col("several_days"), exact_date).otherwise(date_or_null)
    people = people.withColumn("born", explode(matching_dates)).withColumn(
        "found", lit(True)
    )
    report = enrich_orders(
        get_reportable_orders(cleaned_df).withColumn("born", birth_date),
        people,
        join_keys,
    )
    return report.select(*FIELDS, isnotnull("found").alias("person_matched"))
