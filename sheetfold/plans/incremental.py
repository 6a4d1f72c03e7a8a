"""Update the order and person tables incrementally, without a full merge.

``RecordStore`` ranks by arrival: stored values are preserved, and new batches only fill nulls.
``RecordLedger`` ranks by sheet number and retains the source rows, so that a late-arriving sheet
gets the correct precedence and a bad delivery can be rolled back.

Both store orders and people as two partitions of one table, so a single commit updates both.
"""

from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, time
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    expr,
    format_string,
    isnull,
    lit,
    max_by,
    posexplode,
    sort_array,
    struct,
    unix_micros,
    when,
)

from sheetfold.functions.wide import (
    count_matching_fields,
    build_field_exprs,
    build_aliased_field_exprs,
    pack_fields,
    transform_fields,
)
from sheetfold.operators.align import pad_missing_columns
from sheetfold.operators.clean import (
    ORDER,
    PERSON,
    RECORD_KEY,
    clean_records,
    order_rows,
    require_complete_keys,
    with_record_key,
)
from sheetfold.operators.joins import anti_join, semi_join
from sheetfold.operators.merge import (
    BY_ARRIVAL,
    BY_FILE_ARRIVAL,
    BY_PATH,
    BY_SHEET,
    Precedence,
    consolidate,
    enrich_orders,
    deduplicate_per_sheet,
    top_ranked_cells,
)
from sheetfold.plans.export import export_report
from sheetfold.plans.folders import stage_workbooks
from sheetfold.schema import (
    FIELDS,
    KEY_FIELDS,
    NAME_FIELDS,
    ORDER_ID,
    RECORD_SCHEMA,
    build_string_schema,
    exclude_fields,
)
from sheetfold.sources.catalog import Catalog
from sheetfold.sources.folders import list_files, read_files
from sheetfold.sources.workbooks import filter_workbooks, get_unreadable_files
from sheetfold.storage.scratch import stage
from sheetfold.storage.tables import DELETED, FillNullsTable, KeyedTable
from sheetfold.storage.versions import publish

_KEY_SCHEMA = build_string_schema(RECORD_KEY)


class _MergedTables:
    """Base class for persisted order and person tables and the report built from them."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fields: Sequence[str],
        table_factory: Callable,
    ):
        self.fields = list(fields)
        schema = f"{_KEY_SCHEMA}, {build_string_schema(fields)}"
        self._merged = table_factory(
            spark, f"{path}/merged", RECORD_KEY, schema, ["kind"]
        )

    def read(self) -> DataFrame:
        """Return a snapshot of both tables, tagged by ``kind``. Later updates do not affect it."""
        return self._merged.read().select("kind", *self.fields)

    def orders(self) -> DataFrame:
        """Return the order table, including unnamed orders whose name may arrive later."""
        return self.read().filter(col("kind") == ORDER).drop("kind")

    def people(self) -> DataFrame:
        """Return the person table."""
        return self.read().filter(col("kind") == PERSON).drop("kind", ORDER_ID)

    def report(self) -> DataFrame:
        """Build the report from the current state of the tables."""
        return enrich_orders(require_complete_keys(self.orders()), self.people())


class RecordStore(_MergedTables):
    """Order and person tables in which non-null values are never overwritten.

    Loads are idempotent, so an interrupted load can safely be retried.
    """

    def __init__(self, spark: SparkSession, path: str, fields: Sequence[str] = FIELDS):
        super().__init__(spark, path, fields, FillNullsTable)

    def fold_in(
        self, cleaned_df: DataFrame, precedence: Precedence = BY_SHEET
    ) -> DataFrame:
        """Upsert cleaned records, inserting new keys and filling nulls; return the merged batch."""
        batch = consolidate(
            with_record_key(cleaned_df), RECORD_KEY, self.fields, precedence
        )
        return self._merged.upsert(batch).drop("version")

    def fold_in_with_effects(self, cleaned_df: DataFrame) -> DataFrame:
        """Upsert a batch and label rows as in ``classify_load_effects``, comparing only its keys."""
        before_df = self._merged.read()
        batch = self.fold_in(cleaned_df)
        fills_nulls = (
            count_matching_fields("stored.{c} IS NULL AND {c} IS NOT NULL", self.fields)
            > 0
        )
        effect = when(isnull("stored"), "inserted").when(fills_nulls, "filled")
        affected_df = (
            _join_stored_rows(batch, semi_join(before_df, batch, RECORD_KEY))
            .withColumn("effect", effect.otherwise("unchanged"))
            .selectExpr(
                "kind",
                "effect",
                *build_aliased_field_exprs("coalesce(stored.{c}, {c})", self.fields),
            )
        )
        return _union_untouched_rows(affected_df, before_df, batch)


class WorkbookStore(RecordStore):
    """A ``RecordStore`` that ingests workbooks and tracks which files it has processed."""

    def __init__(self, spark: SparkSession, path: str, catalog: Catalog):
        super().__init__(spark, path, catalog.checked().fields)
        self.catalog = catalog
        self._spark = spark
        schema = "file_path string, problem string, stamp string"
        self._files = KeyedTable(spark, f"{path}/files", ["file_path"], schema)

    def fold_in_workbooks(
        self, input_files: DataFrame, precedence: Precedence = BY_FILE_ARRIVAL
    ) -> None:
        """Ingest files, ranked by arrival and then path by default. Unreadable ones add no records.

        Files are marked as processed only after the upsert, so an interrupted run loses none.
        """
        staged_df = stage_workbooks(
            pad_missing_columns(input_files, ["stamp"]), self.catalog
        )
        self.fold_in(clean_records(staged_df, self.fields), precedence)
        latest_status = max_by(struct("problem", "stamp"), "received_at").alias(
            "latest"
        )
        self._files.upsert(
            staged_df.groupBy("file_path")
            .agg(latest_status)
            .select("file_path", "latest.*")
        )

    def unseen(self, root: str) -> DataFrame:
        """List the new or modified workbooks under ``root`` without opening them.

        A file counts as modified if its ``stamp`` (size and modification time) has changed.
        """
        fingerprint = format_string("%d@%d", "size_bytes", unix_micros("received_at"))
        listing = filter_workbooks(list_files(self._spark, root)).withColumn(
            "stamp", fingerprint
        )
        return stage(
            anti_join(listing, self._files.read(), ["file_path", "stamp"]), "unseen"
        )

    def fold_in_folder(self, root: str) -> None:
        """Ingest the ``unseen`` workbooks in path order. Rows deleted from a file remain stored."""
        self.fold_in_workbooks(
            read_files(self.unseen(root), root, missing_ok=True), BY_PATH
        )

    def unreadable(self) -> DataFrame:
        """Return the ``file_path`` and ``problem`` of each unreadable workbook."""
        return get_unreadable_files(self._files.read())


def run_folder_ingest(
    spark: SparkSession,
    root: str,
    catalog_file: str,
    store_path: str,
    output_dir: str,
    files: int | None = None,
) -> None:
    """Ingest new and modified workbooks into ``store_path`` and re-export ``output_dir/report``.

    Unreadable workbooks do not fail the run and are listed in ``output_dir/unreadable``.
    """
    store = WorkbookStore(spark, store_path, Catalog.read(spark, catalog_file))
    store.fold_in_folder(root)
    publish(store.unreadable(), f"{output_dir}/unreadable")
    export_report(store.report(), store.catalog, f"{output_dir}/report", files=files)


class RecordLedger(_MergedTables):
    """Order and person tables that always equal a full merge of the rows added and not withdrawn.

    An update recomputes only the affected keys. Each of its two commits leaves the tables usable,
    and they are ordered so that retrying an interrupted update completes it.
    """

    def __init__(self, spark: SparkSession, path: str):
        table_factory = partial(KeyedTable, lookup_by=RECORD_KEY)
        super().__init__(spark, path, FIELDS, table_factory)
        row_key = [*RECORD_KEY, "sheet_seq", "row_no"]
        self._rows = table_factory(
            spark, f"{path}/rows", row_key, f"{_KEY_SCHEMA}, {RECORD_SCHEMA}"
        )

    def add(self, cleaned_df: DataFrame) -> DataFrame:
        """Upsert cleaned records by sheet precedence, which can overwrite stored values.

        Returns the merged rows for the affected keys.
        """
        is_first_load = not self._rows.exists()
        added_df = self._rows.upsert(with_record_key(cleaned_df))
        source_rows = (
            added_df
            if is_first_load
            else self._rows.lookup(added_df.select(*RECORD_KEY))
        )
        return self._merged.upsert(consolidate(source_rows, RECORD_KEY)).select(
            *RECORD_KEY, *FIELDS
        )

    def add_with_effects(self, cleaned_df: DataFrame) -> DataFrame:
        """Upsert a batch and label rows with ``classify_load_effects``, comparing only its keys."""
        before_df = self._merged.read()
        merged_df = self.add(cleaned_df)
        affected_df = classify_load_effects(
            semi_join(before_df, merged_df, RECORD_KEY), merged_df.drop("record_key")
        )
        return _union_untouched_rows(affected_df, before_df, merged_df)

    def withdraw(self, received_date: date) -> DataFrame:
        """Roll back the rows received on a UTC date, and return one row per affected key.

        ``effect`` is 'deleted' (only the key is left in the result), 'changed' or 'unchanged'.
        """
        start, end = (
            datetime.combine(received_date, bound, UTC)
            for bound in (time.min, time.max)
        )
        is_withdrawn = col("received_at").between(start, end)
        withdrawn_df = stage(self._rows.read().filter(is_withdrawn), "withdrawn")
        keys = withdrawn_df.select(*RECORD_KEY)
        before_df = self._merged.lookup(keys)
        merged_df = consolidate(
            self._rows.lookup(keys).filter(~is_withdrawn), RECORD_KEY
        )

        key_exprs = [
            ORDER_ID,
            *build_aliased_field_exprs(
                f"if(kind = '{PERSON}', {{c}}, NULL)", NAME_FIELDS
            ),
        ]
        affected_keys = withdrawn_df.selectExpr(
            *RECORD_KEY, f"struct({', '.join(key_exprs)}) AS own"
        ).distinct()
        after_df = affected_keys.join(
            merged_df.withColumn(DELETED, lit(False)), list(RECORD_KEY), "left"
        )
        after_df = transform_fields(
            after_df.fillna(True, DELETED), "coalesce({c}, own.{c})", KEY_FIELDS
        )
        upserted_df = self._merged.upsert(after_df.drop("own"))
        self._rows.upsert(withdrawn_df.withColumn(DELETED, lit(True)))

        effect = when(col(DELETED), "deleted").when(col("_differs"), "changed")
        return _join_stored_rows(upserted_df, before_df).select(
            "kind", effect.otherwise("unchanged").alias("effect"), *FIELDS
        )


def _join_stored_rows(after_df: DataFrame, before_df: DataFrame) -> DataFrame:
    """Add each key's previous row as ``stored`` (null for new keys) and a ``_differs`` flag."""
    value_struct = pack_fields(exclude_fields(before_df.columns, *RECORD_KEY))
    stored_df = before_df.select(*RECORD_KEY, value_struct.alias("stored"))
    joined_df = after_df.join(stored_df, list(RECORD_KEY), "left")
    return joined_df.withColumn("_differs", value_struct != col("stored"))


def _union_untouched_rows(
    affected_df: DataFrame, before_df: DataFrame, batch: DataFrame
) -> DataFrame:
    untouched_df = anti_join(before_df, batch, RECORD_KEY).withColumn(
        "effect", lit("unchanged")
    )
    return affected_df.unionByName(untouched_df.select(affected_df.columns))


def classify_load_effects(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Compare ``read`` snapshots from before and after a load, adding ``effect`` to the latter.

    Effects are 'inserted', 'overridden' (a stored value changed or nulled), 'filled' or 'unchanged'.
    """
    fields = exclude_fields(after_df.columns, "kind")
    is_overridden = (
        count_matching_fields(
            "stored.{c} IS NOT NULL AND NOT stored.{c} <=> {c}", fields
        )
        > 0
    )
    effect = (
        when(isnull("stored"), "inserted")
        .when(~col("_differs"), "unchanged")
        .when(is_overridden, "overridden")
        .otherwise("filled")
    )
    joined_df = _join_stored_rows(with_record_key(after_df), with_record_key(before_df))
    return joined_df.select("kind", effect.alias("effect"), *fields)


def order_history(cleaned_df: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each order from the arrival times of its partial records.

    A field keeps its first value, so the full history can be derived from when each field was
    first populated. This needs one aggregation and no window over an order's rows.
    """
    value_fields = exclude_fields(FIELDS, ORDER_ID)
    orders = (
        deduplicate_per_sheet(order_rows(cleaned_df), [ORDER_ID], BY_ARRIVAL)
        .groupBy(ORDER_ID)
        .agg(
            F.min("received_at").alias("first_seen_at"),
            *top_ranked_cells(value_fields, BY_ARRIVAL),
        )
    )
    change_times = expr(
        f"array(first_seen_at, {', '.join(build_field_exprs('{c}.received_at', value_fields))})"
    )
    version_starts = sort_array(array_distinct(array_compact(change_times)))
    return (
        orders.withColumn("starts", version_starts)
        .select("*", posexplode("starts").alias("earlier_versions", "valid_from"))
        .selectExpr(
            "earlier_versions + 1 AS version_no",
            "valid_from",
            "get(starts, earlier_versions + 1) AS valid_to",
            ORDER_ID,
            *build_aliased_field_exprs(
                "if({c}.received_at <= valid_from, {c}.value, NULL)", value_fields
            ),
        )
    )
