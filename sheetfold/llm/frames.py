"""Helpers for passthrough columns and for joining operator results back to documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, struct

from sheetfold.functions.wide import quoted
from sheetfold.operators import joins

# Maximum row count for broadcasting an ID-only table.
BROADCAST_IDS = 4_000_000


def pack_passthrough_columns(keep: Sequence[str]) -> Column:
    """Pack the caller's columns into a ``row`` struct to avoid collisions with operator columns."""
    return struct(*map(quoted, keep)).alias("row")


def unpack_passthrough_columns(df: DataFrame, *result_cols: str) -> DataFrame:
    """Select the passthrough columns, then the result columns, which override any of the same name."""
    reserved = {name.lower() for name in result_cols}
    fields = [
        name for name in df.schema["row"].dataType.names if name.lower() not in reserved
    ]
    return df.select(*[col("row")[name].alias(name) for name in fields], *result_cols)


def join_ids(docs_df: DataFrame, ids_df: DataFrame, key: str, how: str) -> DataFrame:
    """Join documents to a narrow staged table, broadcasting it if small to avoid shuffling text."""
    is_small = ids_df.count() <= (
        BROADCAST_IDS if len(ids_df.columns) == 1 else joins.BROADCAST_ROWS
    )
    return docs_df.join(broadcast(ids_df) if is_small else ids_df, key, how)
