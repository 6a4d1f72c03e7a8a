"""Standalone queries for each step from raw records to merged tables."""

from pyspark.sql import DataFrame, SparkSession

from sheetfold.functions.text import full_name
from sheetfold.operators import align, clean, merge
from sheetfold.plans import audits
from sheetfold.plans.report import get_named_people, get_reportable_orders
from sheetfold.queries import sql
from sheetfold.queries.dataset import SOURCE_FIELDS, Dataset
from sheetfold.queries.sql import ALL_FIELDS, WITH_REPORT
from sheetfold.schema import FIELDS, KEY_FIELDS, NAME_FIELDS, ORDER_ID, exclude_fields
from sheetfold.storage.scratch import new_scratch_path
from sheetfold.storage.versions import publish

_ROW_KEY = ("sheet_seq", "row_no")


def null_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace missing-value tokens with null in every record."""
    return clean.null_tokens(Dataset(spark, sf_dir).records()).select(
        *_ROW_KEY, *FIELDS
    )


NULL_TOKENS_SQL = f"""
    SELECT sheet_seq, row_no, {ALL_FIELDS} FROM {sql.nullify_missing_tokens("intake_records")}"""


def drop_keyless_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Nullify missing-value tokens, then keep records with an order ID, first name or last name."""
    return clean.drop_keyless_rows(null_tokens(spark, sf_dir))


DROP_KEYLESS_ROWS_SQL = f"{NULL_TOKENS_SQL} WHERE {sql.HAS_ANY_KEY}"


def normalize_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each record's raw and normalized first and last names."""
    raw_name_exprs = [f"{field} AS typed_{field}" for field in NAME_FIELDS]
    names = (
        Dataset(spark, sf_dir)
        .records()
        .selectExpr(*_ROW_KEY, *raw_name_exprs, *NAME_FIELDS)
    )
    return clean.normalize_names(clean.null_tokens(names, NAME_FIELDS))


NORMALIZE_NAMES_SQL = f"""
    WITH typed AS (SELECT sheet_seq, row_no, first_name AS typed_first_name,
        last_name AS typed_last_name, first_name, last_name FROM intake_records)
    SELECT * FROM {sql.normalized(sql.nullify_missing_tokens("typed", NAME_FIELDS))}"""


def full_name_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the full-name key used to match each cleaned record against requests."""
    return (
        Dataset(spark, sf_dir)
        .cleaned()
        .select(*_ROW_KEY, *NAME_FIELDS, full_name().alias("full_name"))
    )


FULL_NAME_KEY_SQL = f"""{WITH_REPORT}
    SELECT sheet_seq, row_no, first_name, last_name, concat(first_name, ' ', last_name) AS full_name
    FROM cleaned"""


def clean_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the cleaned records, each labeled as an order row or a person row."""
    return clean.with_kind(Dataset(spark, sf_dir).cleaned()).select(
        *_ROW_KEY, "kind", *FIELDS
    )


CLEAN_RECORDS_SQL = f"""{WITH_REPORT}
    SELECT sheet_seq, row_no, {sql.RECORD_KIND} AS kind, {ALL_FIELDS} FROM cleaned"""


def split_orders_people(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the cleaned record keys partitioned by kind (order or person) and read them back."""
    keys = clean.with_kind(
        Dataset(spark, sf_dir).cleaned().select(*_ROW_KEY, *KEY_FIELDS)
    )
    return publish(keys, new_scratch_path(spark, "split"), partition_by=["kind"])


SPLIT_ORDERS_PEOPLE_SQL = f"""{WITH_REPORT}
    SELECT sheet_seq, row_no, order_id, first_name, last_name, {sql.RECORD_KIND} AS kind FROM cleaned"""


def dedup_keep_first(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate within each sheet, keeping the entire first row for each order or person."""
    return audits.dedup_keep_first(Dataset(spark, sf_dir).cleaned())


DEDUP_KEEP_FIRST_SQL = f"""{WITH_REPORT}
    SELECT sheet_seq, row_no, {sql.RECORD_KIND} AS kind, count(*) OVER entry AS entry_count, {ALL_FIELDS}
    FROM cleaned WINDOW entry AS (PARTITION BY sheet_seq, {sql.MERGE_KEY})
    QUALIFY row_no = min(row_no) OVER entry"""


def consolidate_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge partial order records into one row per order, including orders without a name."""
    return merge.consolidate_orders(Dataset(spark, sf_dir).cleaned())


CONSOLIDATE_ORDERS_SQL = f"{WITH_REPORT} SELECT {ALL_FIELDS} FROM merged_orders"


def consolidate_people(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge overlapping rosters into a person table with one row per name."""
    return merge.consolidate_people(Dataset(spark, sf_dir).cleaned())


CONSOLIDATE_PEOPLE_SQL = (
    f"{WITH_REPORT} SELECT * EXCLUDE (merge_key, order_id) FROM people"
)


def require_complete_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return merged orders with both a first and last name, before enrichment from person records."""
    return get_reportable_orders(Dataset(spark, sf_dir).cleaned())


REQUIRE_COMPLETE_KEYS_SQL = f"{CONSOLIDATE_ORDERS_SQL} WHERE {sql.HAS_FULL_NAME}"


def enrich_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all merged orders, filling nulls from person records matched on full name."""
    cleaned = Dataset(spark, sf_dir).cleaned()
    return merge.enrich_orders(
        merge.consolidate_orders(cleaned), get_named_people(cleaned)
    )


ENRICH_ORDERS_SQL = (
    f"{CONSOLIDATE_ORDERS_SQL} WHERE NOT ({sql.HAS_FULL_NAME}) UNION ALL FROM report"
)


def pad_missing_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Align lab results to the standard schema, adding missing columns as null."""
    lab_results = Dataset(spark, sf_dir).source("lab_results").records(FIELDS)
    return align.pad_missing_columns(lab_results, FIELDS)


PAD_MISSING_COLUMNS_SQL = f"""
    SELECT entry_id, {ALL_FIELDS} FROM (
        SELECT entry_id, tube_number AS order_id, outcome AS test_result, run_date AS test_date,
            test_site AS test_location FROM lab_results
        UNION ALL BY NAME SELECT * FROM intake_records WHERE false)"""


def union_source_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Union all source tables under a common schema and drop exact duplicates."""
    sources = Dataset(spark, sf_dir).sources()
    return align.union_sources(sources, SOURCE_FIELDS, carry=["received_at"]).distinct()


UNION_SOURCE_TABLES_SQL = f"""
    SELECT source_table, source_rank, entry_id, received_at, {sql.listed("{c}", SOURCE_FIELDS)}
    FROM {sql.SOURCE_ROWS}"""


def fill_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Full outer join manifests and lab results on order ID, preferring non-null manifest values."""
    dataset = Dataset(spark, sf_dir)
    fields = [
        *KEY_FIELDS,
        "phone",
        "collection_date",
        "test_location",
        "test_result",
        "test_date",
    ]

    def load_deduplicated_orders(source_name: str) -> DataFrame:
        records = dataset.source(source_name).records(fields)
        records = clean.order_rows(
            clean.null_tokens(records, exclude_fields(records.columns, "entry_id"))
        )
        entry_precedence = merge.Precedence((), "entry_id")
        return merge.deduplicate_per_sheet(records, [ORDER_ID], entry_precedence).drop(
            "entry_id"
        )

    return merge.coalesce_merge(
        load_deduplicated_orders("order_manifests"),
        load_deduplicated_orders("lab_results"),
    )


FILL_MERGE_SQL = f"""
    WITH firsts AS (
        FROM {sql.nullify_missing_tokens(sql.SOURCE_ROWS, SOURCE_FIELDS)} WHERE order_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY source_rank, order_id ORDER BY entry_id) = 1)
    SELECT order_id,
        CASE sum(source_rank) WHEN 1 THEN 'existing' WHEN 2 THEN 'new' ELSE 'both' END AS found_in,
        {sql.listed("max({c}) AS {c}", [*NAME_FIELDS, "phone", "collection_date"])},
        arg_min(test_location, source_rank) AS test_location,
        max(test_result) AS test_result, max(test_date) AS test_date
    FROM firsts GROUP BY order_id"""
