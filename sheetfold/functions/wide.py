"""Helpers for applying one expression to many columns.

Records are dozens of columns wide. Writing a repeated expression as a SQL template, with ``{c}``
as the column placeholder, takes one JVM call per field instead of dozens.
"""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, map_from_arrays

MASK_BITS = 63


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Format text as a SQL literal. Also escapes ``$`` to prevent Spark's ``${...}`` substitution."""
    return "'" + re.sub(r"[\\'$]", lambda match: f"\\u{ord(match[0]):04x}", text) + "'"


def to_sql_literals(values: Iterable[str]) -> str:
    """Format strings as a comma-separated list of SQL literals."""
    return ", ".join(map(literal, values))


def string_array_literal(values: Iterable[str]) -> Column:
    """Build an ``array<string>`` literal that keeps its type even when empty."""
    return expr(f"cast(array({to_sql_literals(values)}) AS array<string>)")


def string_map_literal(mapping: dict[str, str]) -> Column:
    """Build a ``map<string, string>`` literal."""
    return map_from_arrays(
        string_array_literal(mapping), string_array_literal(mapping.values())
    )


def build_field_exprs(template: str, fields: Iterable[str]) -> list[str]:
    """Render the template per field; ``{c}`` is the column and ``{name}`` its name as a literal."""
    return [template.format(c=quoted(field), name=literal(field)) for field in fields]


def build_aliased_field_exprs(template: str, fields: Sequence[str]) -> list[str]:
    """Like ``build_field_exprs``, but alias each expression to its field name."""
    return build_field_exprs(template + " AS {c}", fields)


def transform_fields(df: DataFrame, template: str, fields: Iterable[str]) -> DataFrame:
    """Apply the template to the given fields, preserving other columns and column order."""
    fields = list(fields)
    exprs_by_field = dict(zip(fields, build_aliased_field_exprs(template, fields)))
    return df.selectExpr(
        *[exprs_by_field.get(name, quoted(name)) for name in df.columns]
    )


def pack_fields(fields: Sequence[str]) -> Column:
    """Pack fields into a struct to avoid collisions with columns of the same names."""
    return expr(f"struct({', '.join(map(quoted, fields))})")


def count_matching_fields(condition: str, fields: Iterable[str]) -> Column:
    """Count the fields that satisfy the condition template."""
    return expr(" + ".join(build_field_exprs(f"if({condition}, 1, 0)", fields)) or "0")


def concat_matching_field_names(condition: str, fields: Iterable[str]) -> Column:
    """Return the comma-separated names of the fields that satisfy the condition template."""
    name_exprs = build_field_exprs(f"if({condition}, {{name}}, NULL)", fields)
    return expr(f"concat_ws(',', {', '.join(name_exprs)})")


def unpivot_non_null_cells(
    df: DataFrame, id_cols: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per non-null cell, with ``id_cols``, ``field_name`` and ``cell_value``."""
    cells = df.unpivot(list(id_cols), list(fields), "field_name", "cell_value")
    return cells.filter("cell_value IS NOT NULL")


def non_null_bitmask(fields: Sequence[str]) -> Column:
    """Build a bigint bitmask in which bit ``i`` is set if ``fields[i]`` is not null.

    Jobs that only need to know which fields are populated shuffle the mask instead of the values.
    """
    if len(fields) > MASK_BITS:
        raise ValueError(f"a mask holds at most {MASK_BITS} fields, not {len(fields)}")
    bits = [
        f"if({quoted(field)} IS NULL, 0L, {1 << i}L)" for i, field in enumerate(fields)
    ]
    return expr(" | ".join(bits))
