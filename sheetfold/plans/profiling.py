"""Profiling and data quality checks on cleaned records before they are merged."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    sequence,
    to_json,
    when,
)

from sheetfold.functions.dates import to_utc_month
from sheetfold.functions.shapes import named_shape
from sheetfold.functions.text import full_name, build_composite_key
from sheetfold.functions.wide import (
    build_field_exprs,
    unpivot_non_null_cells,
    pack_fields,
    string_map_literal,
)
from sheetfold.operators.clean import has_full_name
from sheetfold.operators.joins import equi_join
from sheetfold.operators.similar_sets import digest, group_equal_sets, find_similar_sets
from sheetfold.schema import FIELDS, NAME_FIELDS, ORDER_ID
from sheetfold.storage.scratch import stage

EXPECTED_SHAPES = {
    "collection_date": "date",
    "test_date": "date",
    "date_of_birth": "date",
    "phone": "phone",
    "email": "email",
    "zip": "zip",
}

# Fields that identify the person a row belongs to.
PERSONAL_FIELDS = tuple(
    "order_id patient_id student_employee_id date_of_birth phone email ins_id state_id ssn".split()
)
# Row offsets, relative to a cell, of the candidate names it is compared against.
_NEIGHBOUR_OFFSETS = {"own_fits": 0, "above_fits": -1, "below_fits": 1}

# 2**14 HyperLogLog registers give a standard error of 0.8% in 8 KB.
_SKETCH_BITS = 14


def find_misplaced_cells(cleaned_df: DataFrame) -> DataFrame:
    """Find cells that do not match their column's expected format, with the detected format."""
    cells = unpivot_non_null_cells(
        cleaned_df, ["sheet_seq", "row_no"], list(EXPECTED_SHAPES)
    )
    classified_df = cells.withColumn("looks_like", named_shape(col("cell_value")))
    expected_format = string_map_literal(EXPECTED_SHAPES)[col("field_name")]
    return classified_df.filter(~col("looks_like").eqNullSafe(expected_format))


def find_misaligned_columns(cleaned_df: DataFrame, min_matches: int = 3) -> DataFrame:
    """Find sheet columns whose values are shifted one row up or down relative to the names.

    A cell matches a name if another sheet has that name with the same value in the same field. A
    column is flagged if ``above_fits`` or ``below_fits`` is at least ``min_matches`` and more than
    twice its ``own_fits``. Only rows with a full name are considered.
    """
    row_keys = ["sheet_seq", "row_no"]
    match_keys = ["name", "field_name", "cell_value"]
    named_df = cleaned_df.filter(has_full_name())
    # Explode each name to its own and adjacent row numbers to avoid a window over a whole sheet.
    candidate_names = named_df.select(
        "sheet_seq",
        explode(sequence(col("row_no") - 1, col("row_no") + 1)).alias("to"),
        "row_no",
        build_composite_key(*NAME_FIELDS).alias("name"),
    ).selectExpr("sheet_seq", "to AS row_no", "row_no - to AS offset", "name")
    candidate_pairs = named_df.select(*row_keys, *PERSONAL_FIELDS).join(
        candidate_names, row_keys
    )

    count_exprs = [
        count_if(col("offset") == offset).alias(col_name)
        for col_name, offset in _NEIGHBOUR_OFFSETS.items()
    ]
    cells = unpivot_non_null_cells(
        candidate_pairs, ["sheet_seq", "offset", "name"], PERSONAL_FIELDS
    )
    pair_counts = stage(
        cells.groupBy("sheet_seq", *match_keys).agg(*count_exprs), "claims"
    )
    same_row_pairs = pair_counts.filter("own_fits > 0").groupBy(*match_keys)
    sheet_ranges = same_row_pairs.agg(
        F.min("sheet_seq").alias("first"), F.max("sheet_seq").alias("last")
    )
    shifted_matches = greatest("above_fits", "below_fits")
    return (
        equi_join(pair_counts, sheet_ranges, match_keys)
        .filter("first != sheet_seq OR last != sheet_seq")
        .groupBy("sheet_seq", "field_name")
        .agg(*[F.sum(col_name).alias(col_name) for col_name in _NEIGHBOUR_OFFSETS])
        .filter(
            (shifted_matches >= min_matches) & (shifted_matches > 2 * col("own_fits"))
        )
    )


def estimate_field_cardinality(cleaned_df: DataFrame) -> DataFrame:
    """Return non-null and approximate distinct counts per field, by arrival month and overall.

    The records are read once and only sketches are shuffled; 'all' is the union of the months.
    """
    profile_template = (
        "struct({name} AS field_name, count({c}) AS filled, "
        f"hll_sketch_agg({{c}}, {_SKETCH_BITS}) AS sketch)"
    )
    monthly_profiles = cleaned_df.groupBy(
        to_utc_month("received_at").alias("month")
    ).agg(
        count("*").alias("rows"),
        expr(
            f"array({', '.join(build_field_exprs(profile_template, FIELDS))}) AS profiles"
        ),
    )
    return (
        monthly_profiles.select("month", "rows", inline("profiles"))
        .withColumn("month_label", explode(array("month", lit("all"))))
        .groupBy("month_label", "field_name")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("filled").alias("filled_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_estimate"),
        )
    )


def placeholder_keys(cleaned_df: DataFrame, inverse_support: int = 200) -> DataFrame:
    """Find order IDs and full names that occur in at least ``1 / inverse_support`` of the rows.

    A frequent-items pass, with no false negatives, yields at most ``2 * inverse_support`` candidates
    per key type. A second pass counts only these exactly, so rare keys are never shuffled.
    """
    keys = cleaned_df.select(ORDER_ID, when(has_full_name(), full_name()).alias("name"))
    candidates = keys.freqItems(keys.columns, 1 / (2 * inverse_support)).first()
    candidate_exprs = [
        when(col(key_col).isin(candidates[f"{key_col}_freqItems"]), col(key_col)).alias(
            key_col
        )
        for key_col in keys.columns
    ]
    key_counts = (
        keys.select(*candidate_exprs)
        .unpivot([], keys.columns, "key_kind", "key_value")
        .groupBy("key_kind", "key_value")
        .agg(count("*").alias("row_estimate"))
        .withColumn(
            "total_rows", expr("sum(row_estimate) OVER (PARTITION BY key_kind)")
        )
    )
    return key_counts.filter(
        f"key_value IS NOT NULL AND row_estimate * {inverse_support} >= total_rows"
    )


def _build_sheet_row_sets(cleaned_df: DataFrame) -> DataFrame:
    row_hash = digest(to_json(pack_fields(FIELDS)))
    return cleaned_df.select(
        col("sheet_seq").alias("set_id"), row_hash.alias("element")
    )


def find_near_duplicate_sheets(
    cleaned_df: DataFrame,
    min_similarity: Fraction = Fraction(4, 5),
    min_shared_rows: int = 3,
) -> DataFrame:
    """Find near-duplicate sheet pairs by the Jaccard similarity of their distinct rows.

    The earlier sheet takes precedence in the merge, so it masks edits made in the later one.
    """
    return find_similar_sets(
        _build_sheet_row_sets(cleaned_df), min_similarity, min_shared_rows
    ).selectExpr(
        "a AS earlier_sheet_seq",
        "b AS later_sheet_seq",
        "shared AS shared_rows",
        "union AS union_rows",
        "shared / union AS overlap_share",
    )


def find_duplicate_sheets(cleaned_df: DataFrame) -> DataFrame:
    """Find sheets with the same row set as an earlier one: one row per duplicate, not per pair."""
    duplicates = group_equal_sets(_build_sheet_row_sets(cleaned_df).distinct()).filter(
        "set_id != original"
    )
    return duplicates.selectExpr(
        "set_id AS sheet_seq",
        "original AS original_sheet_seq",
        "size AS distinct_rows",
        "copies AS group_size",
    )
