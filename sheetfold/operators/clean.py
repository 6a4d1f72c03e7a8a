"""Row-level cleaning of records. None of these transformations shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, when

from sheetfold.functions.text import (
    MISSING_TOKENS,
    capitalize,
    strip,
    build_composite_key,
)
from sheetfold.functions.wide import to_sql_literals, transform_fields
from sheetfold.schema import FIELDS, KEY_FIELDS, NAME_FIELDS, ORDER_ID

ORDER = "order"
PERSON = "person"
RECORD_KEY = ("kind", "record_key")


def null_tokens(
    records: DataFrame,
    fields: Sequence[str] = FIELDS,
    tokens: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """Replace values that exactly match a missing-value token with null."""
    if not tokens:
        return records
    tokens_sql = to_sql_literals(tokens).replace("{", "{{").replace("}", "}}")
    return transform_fields(
        records, f"if({{c}} IN ({tokens_sql}), NULL, {{c}})", fields
    )


def drop_keyless_rows(records: DataFrame) -> DataFrame:
    """Drop rows where the order ID and both name fields are null."""
    return records.filter(has_key())


def normalize_names(records: DataFrame) -> DataFrame:
    """Strip and capitalize first and last names, replacing blank names with null."""
    name_cols = {field: F.col(field) for field in NAME_FIELDS}
    stripped = records.withColumns(
        {field: strip(col) for field, col in name_cols.items()}
    )
    return stripped.withColumns(
        {field: when(col != "", capitalize(col)) for field, col in name_cols.items()}
    )


def clean_records(
    records: DataFrame,
    fields: Sequence[str] = FIELDS,
    tokens: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """Replace missing-value tokens with null, drop keyless rows, then normalize names.

    The order matters: ' NA' does not match a token and becomes the surname 'Na', and a row whose
    only key is a blank name is kept, with a null name.
    """
    return normalize_names(drop_keyless_rows(null_tokens(records, fields, tokens)))


def has_key() -> Column:
    """Return whether a row has an order ID, a first name or a last name."""
    return coalesce(*KEY_FIELDS).isNotNull()


def has_full_name() -> Column:
    """Return whether a row has both a first and a last name."""
    return F.col("first_name").isNotNull() & F.col("last_name").isNotNull()


def order_rows(records: DataFrame) -> DataFrame:
    """Return the rows with an order ID, each a partial record of that order."""
    return records.filter(F.col(ORDER_ID).isNotNull())


def person_rows(records: DataFrame) -> DataFrame:
    """Return the rows without an order ID, which are treated as person records."""
    return records.filter(F.col(ORDER_ID).isNull())


def require_complete_keys(orders: DataFrame) -> DataFrame:
    """Keep rows with an order ID and both names. Reports apply this filter only after merging."""
    return order_rows(orders).filter(has_full_name())


def with_kind(records: DataFrame) -> DataFrame:
    """Add a ``kind`` column that classifies each row as an order or a person."""
    return records.withColumn(
        "kind", when(F.col(ORDER_ID).isNull(), PERSON).otherwise(ORDER)
    )


def with_record_key(records: DataFrame) -> DataFrame:
    """Add the ``RECORD_KEY`` columns used to merge orders and people in a single pass."""
    return with_kind(records).withColumn(
        "record_key", coalesce(ORDER_ID, build_composite_key(*NAME_FIELDS))
    )
