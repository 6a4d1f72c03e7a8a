"""Queries for parsing name requests and searching records by name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from sheetfold.functions.text import full_name
from sheetfold.operators.clean import with_kind
from sheetfold.plans import search
from sheetfold.queries import sql
from sheetfold.queries.dataset import Dataset
from sheetfold.queries.sql import ALL_FIELDS
from sheetfold.schema import FIELDS, NAME_FIELDS
from sheetfold.sources.requests import read_requests, filter_valid_requests
from sheetfold.storage.scratch import new_scratch_path

_WITH_SEARCH = f"""{sql.WITH_REPORT},
    requests AS {sql.PARSED_REQUESTS},
    kept AS (FROM cleaned SEMI JOIN requests USING (first_name, last_name)),
    kept_merged AS {sql.merged("kept")},
    found AS {sql.select_report("kept_merged")},
    complete AS (FROM report SEMI JOIN requests USING (first_name, last_name))"""


def load_name_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the request files and parse the requested name from each line."""
    dataset = Dataset(spark, sf_dir)
    requests = read_requests(
        spark, dataset.restore_texts(dataset.table("name_requests"), "list_id")
    )
    list_id = col("text_name").cast("long").alias("list_id")
    return requests.select(list_id, "line_no", "word_count", *NAME_FIELDS, "name_key")


LOAD_NAME_REQUESTS_SQL = f"""
    SELECT * EXCLUDE (requested_at), first_name || ' ' || last_name AS name_key
    FROM {sql.PARSED_REQUESTS}"""


def request_name_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the valid request lines for each distinct search key."""
    requests = filter_valid_requests(Dataset(spark, sf_dir).requests())
    return requests.groupBy("name_key").agg(count("*").alias("line_count"))


REQUEST_NAME_KEY_SQL = f"""
    SELECT name_key, count(*) AS line_count FROM ({LOAD_NAME_REQUESTS_SQL})
    WHERE name_key IS NOT NULL GROUP BY name_key"""


def filter_by_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the cleaned, unmerged rows that match a requested name, for manual review."""
    dataset = Dataset(spark, sf_dir)
    matched_rows = with_kind(
        search.filter_by_names(dataset.cleaned(), dataset.requests())
    )
    return matched_rows.select(
        "sheet_seq", "row_no", "kind", full_name().alias("full_name"), *FIELDS
    )


FILTER_BY_NAMES_SQL = f"""{_WITH_SEARCH}
    SELECT sheet_seq, row_no, {sql.RECORD_KIND} AS kind, concat(first_name, ' ', last_name) AS full_name,
        {ALL_FIELDS}
    FROM cleaned WHERE full_name IN (SELECT first_name || ' ' || last_name FROM requests)"""


def search_by_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a report from only the records that match a requested name."""
    dataset = Dataset(spark, sf_dir)
    return search.run_search(
        dataset.records(), dataset.requests(), new_scratch_path(spark, "search")
    )


SEARCH_BY_NAMES_SQL = f"{_WITH_SEARCH} SELECT * FROM found"


def complete_records_by_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter the full report to the requested names, retaining values from lab results with no name."""
    dataset = Dataset(spark, sf_dir)
    return search.get_complete_records(dataset.cleaned(), dataset.requests())


COMPLETE_RECORDS_BY_NAMES_SQL = f"{_WITH_SEARCH} SELECT * FROM complete"


def search_per_request_list(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a separate search report for each request list in a single run."""
    dataset = Dataset(spark, sf_dir)
    output_path = new_scratch_path(spark, "lists")
    reports = search.run_search_per_list(
        dataset.records(), dataset.requests(), output_path
    )
    return reports.select("list_id", *FIELDS)


SEARCH_PER_REQUEST_LIST_SQL = f"""{_WITH_SEARCH},
    per_list AS (FROM cleaned JOIN (SELECT DISTINCT list_id, first_name, last_name FROM requests)
        USING (first_name, last_name)),
    lists AS {sql.merged("per_list", ["list_id", *FIELDS], key=f"(list_id, {sql.MERGE_KEY})")}
    SELECT list_id, {sql.listed("coalesce(o.{c}, p.{c}) AS {c}")}
    FROM (FROM lists WHERE order_id IS NOT NULL) o
    LEFT JOIN (FROM lists WHERE order_id IS NULL) p USING (list_id, first_name, last_name)"""


def request_match_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each request line's match status, including the reason if no orders were found."""
    dataset = Dataset(spark, sf_dir)
    return search.get_request_match_status(dataset.cleaned(), dataset.requests())


REQUEST_MATCH_STATUS_SQL = f"""{_WITH_SEARCH}
    SELECT list_id, line_no, first_name, last_name,
        CASE WHEN word_count < 2 THEN 'malformed' WHEN hits > 0 THEN 'found'
            WHEN seen > 0 THEN 'no_orders' ELSE 'unknown_name' END AS status,
        coalesce(seen, 0) AS source_rows, coalesce(hits, 0) AS order_count
    FROM requests
    NATURAL LEFT JOIN (SELECT first_name, last_name, count(*) AS seen FROM cleaned GROUP BY ALL)
    NATURAL LEFT JOIN (SELECT first_name, last_name, count(*) AS hits FROM found GROUP BY ALL)"""


def search_loss_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare search results with the full report to find missing data or misattributed orders."""
    dataset = Dataset(spark, sf_dir)
    return search.audit_search_losses(dataset.cleaned(), dataset.requests())


SEARCH_LOSS_AUDIT_SQL = f"""{_WITH_SEARCH}
    SELECT order_id,
        CASE WHEN s.order_id IS NULL THEN 'missed' WHEN r.order_id IS NULL THEN 'search_only'
            WHEN {sql.count_differing_fields("s", "r", NAME_FIELDS)} > 0 THEN 'other_owner'
            WHEN {sql.count_differing_fields("s", "r")} > 0 THEN 'differs' ELSE 'same' END AS status,
        if(s.order_id = r.order_id, {sql.count_differing_fields("s", "r")}, NULL) AS differing_fields,
        s.test_result AS search_result, r.test_result AS report_result
    FROM (SELECT order_id FROM found UNION SELECT order_id FROM complete)
    LEFT JOIN found s USING (order_id) LEFT JOIN report r USING (order_id)"""


def tolerant_name_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fuzzy-match requests to orders, allowing one typo, swapped first/last names or multi-word names."""
    dataset = Dataset(spark, sf_dir)
    return search.fuzzy_search(dataset.report(), dataset.table("name_requests"))


def unmatched_name_suggestions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Suggest roster names within one typo or swap of each report name that has no roster match."""
    return search.suggest_roster_names(Dataset(spark, sf_dir).cleaned())
