"""Merge the partial records of an order or a person.

Two rules resolve all conflicts. Within a sheet, only the first row per key is kept, including its
nulls. Across sheets, each field takes the non-null value from the top-ranked sheet that has one.

Both steps reduce on the map side and hold one row of state per group, so even a placeholder key
on a third of all rows reaches a reducer as one row per map task.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, min_by, row_number, struct

from sheetfold.functions.wide import build_aliased_field_exprs, pack_fields, quoted
from sheetfold.operators.clean import order_rows, person_rows
from sheetfold.operators.joins import equi_join
from sheetfold.schema import FIELDS, NAME_FIELDS, ORDER_ID, exclude_fields


@dataclass(frozen=True)
class Precedence:
    """The ordering columns used to resolve conflicts between rows.

    ``sheet`` both identifies a sheet and ranks it, ascending unless ``latest_wins`` is set.
    ``row`` orders the rows within a sheet.
    """

    sheet: tuple[str, ...]
    row: str = "row_no"
    latest_wins: bool = False


BY_SHEET = Precedence(("sheet_seq",))
BY_LATEST_SHEET = Precedence(("sheet_seq",), latest_wins=True)
BY_PATH = Precedence(("file_path", "sheet_index"))
BY_ARRIVAL = Precedence(("received_at", "sheet_seq"))
BY_FILE_ARRIVAL = Precedence(("received_at", "file_path", "sheet_index"))
BY_SOURCE = Precedence(("source_rank",), "entry_id")


def deduplicate_per_sheet(
    records: DataFrame, keys: Sequence[str], precedence: Precedence = BY_SHEET
) -> DataFrame:
    """Keep the first row for each key in each sheet.

    Spark plans this as a group limit on both sides of the shuffle, and prunes columns through it.
    """
    window = Window.partitionBy(*precedence.sheet, *keys).orderBy(precedence.row)
    ranked = records.withColumn("_place", row_number().over(window))
    return ranked.filter(col("_place") == 1).drop("_place")


def aggregate_per_sheet(
    records: DataFrame,
    keys: Sequence[str],
    precedence: Precedence = BY_SHEET,
    **aggs: Column,
) -> DataFrame:
    """Like ``deduplicate_per_sheet``, but add named aggregates over all rows per key and sheet.

    Columns are not pruned through this step, so select the ones needed beforehand.
    """
    group_cols = [*precedence.sheet, *keys]
    first_row = min_by(
        pack_fields(exclude_fields(records.columns, *group_cols)), precedence.row
    ).alias("_first")
    aggregated = records.groupBy(*group_cols).agg(
        first_row, *[agg.alias(name) for name, agg in aggs.items()]
    )
    return aggregated.select(*group_cols, "_first.*", *aggs)


def _top_ranked_cell_sql(order_by: Sequence[str], latest_wins: bool) -> str:
    cell = f"struct({', '.join(map(quoted, order_by))}, {{c}} AS value)"
    return f"{'max' if latest_wins else 'min'}(if({{c}} IS NULL, NULL, {cell}))"


def top_ranked_values(
    fields: Sequence[str], precedence: Precedence = BY_SHEET
) -> list[Column]:
    """Build one aggregate per field that selects the first non-null value by sheet precedence."""
    template = _top_ranked_cell_sql(precedence.sheet, precedence.latest_wins) + ".value"
    return [expr(sql) for sql in build_aliased_field_exprs(template, fields)]


def top_ranked_cells(
    fields: Sequence[str], precedence: Precedence = BY_SHEET
) -> list[Column]:
    """Like ``top_ranked_values``, but return structs of the precedence columns and ``value``."""
    template = _top_ranked_cell_sql(
        [*precedence.sheet, precedence.row], precedence.latest_wins
    )
    return [expr(sql) for sql in build_aliased_field_exprs(template, fields)]


def consolidate(
    records: DataFrame,
    keys: Sequence[str],
    fields: Sequence[str] = FIELDS,
    precedence: Precedence = BY_SHEET,
) -> DataFrame:
    """Merge records into one row per key (null-safe), taking each field's top-ranked value."""
    aggs = top_ranked_values(exclude_fields(fields, *keys), precedence)
    if not aggs:
        return records.select(*keys).distinct()
    return deduplicate_per_sheet(records, keys, precedence).groupBy(*keys).agg(*aggs)


def consolidate_orders(
    cleaned: DataFrame,
    fields: Sequence[str] = FIELDS,
    precedence: Precedence = BY_SHEET,
) -> DataFrame:
    """Build the order table: one row per exact order ID, with or without a name."""
    return consolidate(order_rows(cleaned), [ORDER_ID], fields, precedence).select(
        *fields
    )


def consolidate_people(
    cleaned: DataFrame,
    fields: Sequence[str] = FIELDS,
    precedence: Precedence = BY_SHEET,
) -> DataFrame:
    """Build the person table from rows without an order ID: one row per full or partial name."""
    fields = exclude_fields(fields, ORDER_ID)
    return consolidate(person_rows(cleaned), NAME_FIELDS, fields, precedence).select(
        *fields
    )


def enrich_orders(
    orders: DataFrame, people: DataFrame, keys: Sequence[str] = NAME_FIELDS
) -> DataFrame:
    """Fill each order's nulls from its single matching person record, never from other orders.

    Columns found only in ``people`` are added, and are null for unmatched orders.
    """
    order_cols = orders.columns
    aliases = {
        name: f"_person_{name}"
        for name in exclude_fields(people.columns, *keys)
        if name in order_cols
    }
    aliased_people = people.toDF(*[aliases.get(name, name) for name in people.columns])
    select_exprs = [
        (
            f"coalesce({quoted(name)}, {quoted(aliases[name])}) AS {quoted(name)}"
            if name in aliases
            else quoted(name)
        )
        for name in [*order_cols, *exclude_fields(people.columns, *order_cols)]
    ]
    return equi_join(orders, aliased_people, keys, "left").selectExpr(*select_exprs)


def full_outer_join_as_structs(key: str, **sides: DataFrame) -> DataFrame:
    """Full outer join two tables that have one row per non-null key.

    Each side becomes a struct column named after its keyword, null if that side has no match.
    """
    left, right = (
        side.select(key, struct("*").alias(name)) for name, side in sides.items()
    )
    return left.join(right, key, "full")


def coalesce_merge(
    existing: DataFrame, new: DataFrame, key: str = ORDER_ID
) -> DataFrame:
    """Merge two tables, keeping all keys and filling only the nulls in ``existing`` from ``new``.

    ``found_in`` is 'both', 'existing' or 'new'.
    """
    sides = {"existing": existing, "new": new}
    select_exprs = []
    for field in exclude_fields(dict.fromkeys(existing.columns + new.columns), key):
        source_cols = [
            f"{name}.{quoted(field)}" for name in sides if field in sides[name].columns
        ]
        select_exprs.append(f"coalesce({', '.join(source_cols)}) AS {quoted(field)}")
    found_in = (
        "if(new IS NULL, 'existing', if(existing IS NULL, 'new', 'both')) AS found_in"
    )
    return full_outer_join_as_structs(key, **sides).selectExpr(
        quoted(key), found_in, *select_exprs
    )
