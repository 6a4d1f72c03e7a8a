"""Merge audits: value lineage, silently resolved conflicts and data excluded from the report."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrays_zip,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    getbit,
    inline,
    isnull,
    lit,
    min_by,
    posexplode,
    struct,
    when,
)

from sheetfold.functions.dates import parse_date
from sheetfold.functions.wide import (
    unpivot_non_null_cells,
    non_null_bitmask,
    concat_matching_field_names,
    string_array_literal,
)
from sheetfold.operators.clean import (
    ORDER,
    PERSON,
    RECORD_KEY,
    clean_records,
    has_full_name,
    order_rows,
    person_rows,
    require_complete_keys,
    with_record_key,
)
from sheetfold.operators.joins import anti_join, equi_join
from sheetfold.operators.merge import (
    deduplicate_per_sheet,
    full_outer_join_as_structs,
    aggregate_per_sheet,
    top_ranked_cells,
    top_ranked_values,
)
from sheetfold.plans.report import get_named_people, get_reportable_orders
from sheetfold.schema import FIELDS, KEY_FIELDS, NAME_FIELDS, ORDER_ID, exclude_fields
from sheetfold.storage.scratch import stage

CONTACT_FIELDS = (
    *NAME_FIELDS,
    "date_of_birth",
    "school",
    "grade_department",
    "phone",
    "email",
)


def dedup_keep_first(cleaned_df: DataFrame) -> DataFrame:
    """Keep the first row per order or person in each sheet; ``entry_count`` is the group size."""
    keyed_df = with_record_key(cleaned_df.select("sheet_seq", "row_no", *FIELDS))
    deduplicated_df = aggregate_per_sheet(keyed_df, RECORD_KEY, entry_count=count("*"))
    return deduplicated_df.select("sheet_seq", "row_no", "kind", "entry_count", *FIELDS)


def report_lineage(cleaned_df: DataFrame) -> DataFrame:
    """Return the source sheet, source row and ``origin`` of each value in the report."""
    detail_fields = exclude_fields(FIELDS, *KEY_FIELDS)
    lineage_fields = [*detail_fields, *NAME_FIELDS]
    orders = (
        deduplicate_per_sheet(order_rows(cleaned_df), [ORDER_ID])
        .groupBy(ORDER_ID)
        .agg(
            array(*top_ranked_cells(lineage_fields)).alias("own"),
            *top_ranked_values(NAME_FIELDS),
        )
    )
    people = (
        deduplicate_per_sheet(person_rows(cleaned_df), NAME_FIELDS)
        .groupBy(*NAME_FIELDS)
        .agg(array(*top_ranked_cells(detail_fields)).alias("lent"))
    )
    cells = equi_join(
        require_complete_keys(orders), people, NAME_FIELDS, "left"
    ).select(ORDER_ID, "lent", posexplode("own").alias("place", "own"))
    source_cell = coalesce("own", get("lent", "place"))
    return cells.filter(source_cell.isNotNull()).select(
        ORDER_ID,
        get(string_array_literal(lineage_fields), "place").alias("field_name"),
        source_cell["value"].alias("cell_value"),
        when(isnull("own"), PERSON).otherwise(ORDER).alias("origin"),
        source_cell["sheet_seq"].alias("sheet_seq"),
        source_cell["row_no"].alias("row_no"),
    )


def _with_duplicate_flag(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``is_repeat``: whether the row's sheet has an earlier row with the same key."""
    group_keys = ["sheet_seq", *keys]
    key_stats = df.groupBy(*group_keys).agg(
        F.min("row_no").alias("top"), count("*").alias("entries")
    )
    joined_df = equi_join(
        df, key_stats.filter("entries > 1").drop("entries"), group_keys, "left"
    )
    return joined_df.withColumn(
        "is_repeat", F.expr("row_no > coalesce(top, row_no)")
    ).drop("top")


def order_conflicts(cleaned_df: DataFrame) -> DataFrame:
    """Return each order's conflicting fields, with the kept value and the first discarded one."""
    cell_keys = [ORDER_ID, "field_name"]
    flagged_df = _with_duplicate_flag(order_rows(cleaned_df), [ORDER_ID])
    id_cols = [ORDER_ID, "sheet_seq", "row_no", "is_repeat"]
    candidate_values = (
        unpivot_non_null_cells(flagged_df, id_cols, exclude_fields(FIELDS, ORDER_ID))
        .groupBy(*cell_keys, "cell_value")
        .agg(
            F.min(struct("sheet_seq", "row_no")).alias("first_at"),
            F.min(when(~col("is_repeat"), col("sheet_seq"))).alias("counted_at"),
        )
    )
    candidate_values = stage(candidate_values, "offers")
    value_stats = candidate_values.groupBy(*cell_keys).agg(
        count("*").alias("distinct_values"),
        min_by("cell_value", "counted_at").alias("kept_value"),
    )
    return (
        equi_join(
            candidate_values, value_stats.filter("distinct_values > 1"), cell_keys
        )
        .filter("NOT cell_value <=> kept_value")
        .groupBy(*cell_keys, "distinct_values", "kept_value")
        .agg(
            min_by("cell_value", "first_at").alias("rival_value"),
            F.min("first_at")["sheet_seq"].alias("rival_sheet_seq"),
            F.min("first_at")["row_no"].alias("rival_row_no"),
        )
    )


def _aggregate_field_masks(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``non_null_bitmask`` of each key's merged row as ``merged_mask``."""
    first_row_mask = min_by(non_null_bitmask(FIELDS), "row_no").alias("mask")
    sheet_masks = df.groupBy("sheet_seq", *keys).agg(first_row_mask)
    return sheet_masks.groupBy(*keys).agg(bit_or("mask").alias("merged_mask"))


def _has_field(mask: Column | str) -> Column:
    """Check whether the bit for the row's ``field_name`` is set in ``mask``."""
    bit_index = array_position(string_array_literal(FIELDS), col("field_name")) - 1
    return getbit(mask, bit_index.cast("int")) == 1


def values_lost_to_duplicates(cleaned_df: DataFrame) -> DataFrame:
    """Return values missing from the merged tables only because their row was a duplicate."""
    keyed_df = with_record_key(cleaned_df)
    duplicates = _with_duplicate_flag(keyed_df, RECORD_KEY).filter("is_repeat")
    joined_df = equi_join(
        duplicates, _aggregate_field_masks(keyed_df, RECORD_KEY), RECORD_KEY
    )
    id_cols = ["sheet_seq", "row_no", "kind", *KEY_FIELDS, "merged_mask"]
    lost_cells = unpivot_non_null_cells(joined_df, id_cols, FIELDS).filter(
        ~_has_field("merged_mask")
    )
    return lost_cells.selectExpr(
        "sheet_seq",
        "row_no",
        "field_name",
        "cell_value AS lost_value",
        "kind",
        *KEY_FIELDS,
    )


def _compute_field_coverage(cleaned_df: DataFrame) -> DataFrame:
    """Count reported orders by name and by the bitmasks of the fields each source populated."""
    rows = order_rows(cleaned_df).withColumn("mask", non_null_bitmask(FIELDS))
    orders = (
        deduplicate_per_sheet(rows, [ORDER_ID])
        .groupBy(ORDER_ID)
        .agg(
            *top_ranked_values(NAME_FIELDS),
            min_by("mask", "sheet_seq").alias("from_first_row"),
            bit_or("mask").alias("own"),
        )
    )
    mask_counts = (
        require_complete_keys(orders)
        .groupBy(*NAME_FIELDS, "from_first_row", "own")
        .count()
    )
    return equi_join(
        mask_counts,
        _aggregate_field_masks(person_rows(cleaned_df), NAME_FIELDS),
        NAME_FIELDS,
        "left",
    ).selectExpr(
        *NAME_FIELDS,
        "count",
        "from_first_row",
        "own & ~from_first_row AS from_later_sheets",
        "coalesce(merged_mask, 0) & ~own AS from_person",
    )


def field_completeness(cleaned_df: DataFrame) -> DataFrame:
    """Count, per report column, the orders filled from their first row, later sheets or a person."""
    origins = ["from_first_row", "from_later_sheets", "from_person"]
    totals = (
        _compute_field_coverage(cleaned_df)
        .groupBy(*origins)
        .agg(F.sum("count").alias("count"))
    )

    def build_field_counts_expr(origin: str) -> str:
        sum_exprs = [
            f"coalesce(sum(count * getbit({origin}, {bit})), 0)"
            for bit in range(len(FIELDS))
        ]
        return f"array({', '.join(sum_exprs)}) AS {origin}"

    filled_count_expr = " + ".join(origins)
    return (
        totals.selectExpr(
            "coalesce(sum(count), 0) AS report_rows",
            *map(build_field_counts_expr, origins),
        )
        .withColumn("field_name", string_array_literal(FIELDS))
        .select("report_rows", inline(arrays_zip("field_name", *origins)))
        .selectExpr(
            "field_name",
            "report_rows",
            *origins,
            f"report_rows - ({filled_count_expr}) AS still_null",
            f"try_divide({filled_count_expr}, report_rows) AS fill_rate",
        )
    )


def birth_date_conflicts(cleaned_df: DataFrame) -> DataFrame:
    """Return names with multiple birth dates, with their total and person-enriched order counts."""
    birth_dates = cleaned_df.select(
        *NAME_FIELDS, parse_date(col("date_of_birth")).alias("born")
    ).distinct()
    birth_date_stats = birth_dates.groupBy(*NAME_FIELDS).agg(
        count("born").alias("birth_days"),
        F.min("born").alias("earliest_birth"),
        F.max("born").alias("latest_birth"),
    )
    orders_by_name = _compute_field_coverage(cleaned_df).groupBy(*NAME_FIELDS)
    order_counts = orders_by_name.agg(
        F.sum("count").alias("order_count"),
        F.sum(when(col("from_person") != 0, col("count"))).alias("filled_orders"),
    )
    conflicts = birth_date_stats.filter(has_full_name() & (col("birth_days") > 1))
    return conflicts.join(order_counts, list(NAME_FIELDS), "left").fillna(
        0, ["order_count", "filled_orders"]
    )


def unreported_orders(cleaned_df: DataFrame) -> DataFrame:
    """Return merged orders excluded from the report for lacking a full name, with the reason."""
    output_fields = [*NAME_FIELDS, "test_result", "test_date", "test_location"]
    rows = order_rows(cleaned_df).select(
        ORDER_ID, "sheet_seq", "row_no", *output_fields
    )
    orders = (
        aggregate_per_sheet(rows, [ORDER_ID], entries=count("*"))
        .groupBy(ORDER_ID)
        .agg(
            *top_ranked_values(output_fields),
            F.sum("entries").alias("fragment_count"),
            F.min("sheet_seq").alias("first_sheet_seq"),
            min_by("row_no", "sheet_seq").alias("first_row_no"),
        )
    )
    reason = (
        when(coalesce(*NAME_FIELDS).isNull(), "no_name")
        .when(isnull("first_name"), "no_first_name")
        .otherwise("no_last_name")
    )
    other_cols = exclude_fields(orders.columns, ORDER_ID)
    return orders.filter(~has_full_name()).select(
        ORDER_ID, reason.alias("reason"), *other_cols
    )


def people_without_orders(cleaned_df: DataFrame) -> DataFrame:
    """Return the contact details of people on rosters whose name matches no reported order."""
    reported_orders = get_reportable_orders(cleaned_df, KEY_FIELDS)
    return anti_join(
        get_named_people(cleaned_df, CONTACT_FIELDS), reported_orders, NAME_FIELDS
    )


def row_reconciliation(raw_df: DataFrame) -> DataFrame:
    """Count the dropped, unused and reported rows in each sheet of uncleaned records."""
    cleaned_df = clean_records(raw_df, KEY_FIELDS)
    orders = get_reportable_orders(cleaned_df, KEY_FIELDS)
    # A reported order uses two record keys: its order ID, and its name as a person key.
    exploded_df = orders.withColumn(ORDER_ID, explode(array(ORDER_ID, lit(None))))
    used_keys = (
        with_record_key(exploded_df)
        .select(*RECORD_KEY, lit(True).alias("used"))
        .distinct()
    )
    key_counts = with_record_key(cleaned_df).groupBy("sheet_seq", *RECORD_KEY).count()

    is_order = col("kind") == ORDER
    is_used = col("used").isNotNull()
    count_exprs = {
        "duplicate_rows": F.sum(col("count") - 1),
        "reported_order_rows": count_if(is_order & is_used),
        "unreported_order_rows": count_if(is_order & ~is_used),
        "matched_person_rows": count_if(~is_order & is_used),
        "unmatched_person_rows": count_if(~is_order & ~is_used),
    }
    category_counts = (
        equi_join(key_counts, used_keys, RECORD_KEY, "left")
        .groupBy("sheet_seq")
        .agg(*[expr.alias(name) for name, expr in count_exprs.items()])
    )
    sheet_totals = raw_df.groupBy("sheet_seq").agg(count("*").alias("total_rows"))
    keyless_expr = f"total_rows - ({' + '.join(count_exprs)}) AS keyless_rows"
    reconciled_df = sheet_totals.join(category_counts, "sheet_seq", "left").fillna(
        0, list(count_exprs)
    )
    return reconciled_df.selectExpr(
        "sheet_seq", "total_rows", keyless_expr, *count_exprs
    )


def diff_reports(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the orders that were added, removed or changed between two reports."""
    changed_fields = concat_matching_field_names(
        "NOT old.{c} <=> new.{c}", new_df.columns
    )
    change_type = when(isnull("old"), "added").when(isnull("new"), "removed")
    return (
        full_outer_join_as_structs(
            ORDER_ID, old=old_df.select(*new_df.columns), new=new_df
        )
        .filter("NOT old <=> new")
        .select(
            ORDER_ID,
            change_type.otherwise("changed").alias("change_type"),
            when(change_type.isNull(), changed_fields).alias("changed_fields"),
            col("old.test_result").alias("old_result"),
            col("new.test_result").alias("new_result"),
        )
    )
