"""Catalog maintenance: data lost to unmapped headers, and impact analysis for catalog changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    explode,
    expr,
    get,
    inline,
    lit,
    map_contains_key,
    min_by,
    posexplode,
)

from sheetfold.functions.text import normalize_header, is_present
from sheetfold.functions.wide import literal, quoted, string_map_literal
from sheetfold.operators.align import SHEET_KEY, align_sheets, contains_key_header
from sheetfold.operators.joins import equi_join
from sheetfold.operators.merge import full_outer_join_as_structs
from sheetfold.plans.report import build_sheets_report
from sheetfold.schema import ORDER_ID
from sheetfold.sources.catalog import Catalog


def find_unknown_headers(rows: DataFrame, catalog: Catalog) -> DataFrame:
    """Find headers missing from the catalog, with counts of affected sheets and lost values.

    ``suggested_marker`` names a column with an alias that differs only in case or punctuation.
    """
    marker_map = string_map_literal(catalog.markers)
    header = col("header_text")
    exploded_df = rows.select("*", posexplode("headers").alias("place", "header_text"))
    unknown_headers = (
        exploded_df.filter(~map_contains_key(marker_map, header))
        .groupBy("header_text")
        .agg(
            count_distinct(*SHEET_KEY).alias("sheet_count"),
            count_if(is_present(get("cells", "place"))).alias("lost_cells"),
            F.min("received_at").alias("first_received_at"),
        )
    )
    suggestions = (
        rows.sparkSession.range(1)
        .select(explode(marker_map).alias("alias", "marker"))
        .groupBy(normalize_header(col("alias")).alias("folded"))
        .agg(F.min("marker").alias("suggested_marker"))
    )
    normalized_df = unknown_headers.withColumn("folded", normalize_header(header))
    return normalized_df.join(suggestions, "folded", "left").drop("folded")


def recover_headers_below_titles(rows: DataFrame, catalog: Catalog) -> DataFrame:
    """Align the rows of sheets that are skipped because a title precedes their header row.

    The first row containing a key header is used as the header and recorded in ``header_row_no``.
    """
    skipped_df = rows.filter(~contains_key_header("headers", catalog)).drop("headers")
    detected_headers = (
        skipped_df.filter(contains_key_header("cells", catalog))
        .groupBy(*SHEET_KEY)
        .agg(
            F.min("row_no").alias("header_row_no"),
            min_by("cells", "row_no").alias("headers"),
        )
    )
    data_rows = equi_join(skipped_df, detected_headers, SHEET_KEY).filter(
        "row_no > header_row_no"
    )
    return align_sheets(data_rows, catalog)


def catalog_change_impact(
    rows: DataFrame, old_catalog: Catalog, new_catalog: Catalog
) -> DataFrame:
    """Count, per marker, the report cells gained, lost, changed and unchanged by a catalog change.

    An invalid catalog is treated as producing an empty report.
    """
    empty_report = rows.limit(0).select(lit(None).cast("string").alias(ORDER_ID))
    reports, column_refs = {}, {}
    for side, catalog in {"before": old_catalog, "after": new_catalog}.items():
        reports[side] = (
            empty_report if catalog.problems else build_sheets_report(rows, catalog)
        )
        valid_columns = [] if catalog.problems else catalog.columns
        column_refs[side] = {
            column.marker: f"{side}.{quoted(column.field)}" for column in valid_columns
        }

    def build_change_counts_expr(marker: str) -> str:
        old, new = (
            column_refs[side].get(marker, "string(NULL)") for side in column_refs
        )
        return (
            f"struct({literal(marker)}, count_if({old} IS NULL AND {new} IS NOT NULL), "
            f"count_if({old} IS NOT NULL AND {new} IS NULL), "
            f"count_if({old} != {new}), count_if({old} = {new}))"
        )

    markers = dict.fromkeys(
        column.marker for column in old_catalog.columns + new_catalog.columns
    )
    result_schema = (
        "marker string, gained_cells bigint, lost_cells bigint, changed_cells bigint, "
        "same_cells bigint"
    )
    totals_expr = f"cast(array({', '.join(map(build_change_counts_expr, markers))}) AS array<struct<{result_schema}>>) AS totals"
    return (
        full_outer_join_as_structs(ORDER_ID, **reports)
        .agg(expr(totals_expr))
        .select(inline("totals"))
    )
