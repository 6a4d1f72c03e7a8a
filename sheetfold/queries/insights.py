"""Queries for report analytics and identity resolution."""

from pyspark.sql import DataFrame, SparkSession

from sheetfold.plans import analysis, identity
from sheetfold.queries import sql
from sheetfold.queries.dataset import Dataset
from sheetfold.storage.scratch import new_scratch_path
from sheetfold.storage.versions import publish

_WITH_TYPED = f"""{sql.WITH_REPORT},
    typed AS (SELECT order_id, first_name, last_name, test_location,
        {sql.parse_date("collection_date")} AS collected_on,
        {sql.parse_date("test_date")} AS tested_on,
        {sql.parse_date("date_of_birth")} AS born_on,
        CASE WHEN said IN ('positive', 'negative', 'inconclusive', 'invalid') THEN said
            WHEN said IS NOT NULL THEN 'other' END AS outcome,
        (list_count([collection_date, test_date, date_of_birth])
            - list_count([collected_on, tested_on, born_on]))::INT AS unreadable_dates
        FROM (SELECT *, lower({sql.strip_whitespace("test_result")}) AS said FROM report))"""


def _load_typed_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    return analysis.cast_report_columns(Dataset(spark, sf_dir).report())


def typed_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish and read back the report with parsed dates and normalized results."""
    return publish(_load_typed_report(spark, sf_dir), new_scratch_path(spark, "typed"))


TYPED_REPORT_SQL = f"{_WITH_TYPED} SELECT * FROM typed"


def positivity_by_location(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute test counts, person counts and the positivity rate per location and week."""
    return analysis.positivity_by_location(_load_typed_report(spark, sf_dir))


POSITIVITY_BY_LOCATION_SQL = f"""{_WITH_TYPED}
    SELECT test_location, date_trunc('week', collected_on)::DATE AS week_start,
        count(*) AS order_count, count(DISTINCT (first_name, last_name)) AS name_count,
        count(*) FILTER (outcome = 'positive') AS positives,
        count(*) FILTER (outcome = 'negative') AS negatives,
        count(*) FILTER (outcome IS NULL) AS no_result,
        positives / nullif(positives + negatives, 0) AS positivity
    FROM typed GROUP BY 1, 2"""


def turnaround_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the p50, p90 and p99 days from collection to lab test, per location."""
    return analysis.turnaround_quantiles(_load_typed_report(spark, sf_dir))


_QUANTILE_TEMPLATE = "waits[(len(waits) * {c} + 99) // 100]::INT AS p{c}_days"
TURNAROUND_QUANTILES_SQL = f"""{_WITH_TYPED}
    SELECT test_location, len(waits) AS order_count, {sql.listed(_QUANTILE_TEMPLATE, ["50", "90", "99"])}
    FROM (SELECT test_location, list_sort(list(tested_on - collected_on)) AS waits
        FROM typed WHERE tested_on >= collected_on GROUP BY test_location)"""


def person_test_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number each person's tests, adding days since the prior test and the last positive date."""
    return analysis.person_test_history(_load_typed_report(spark, sf_dir))


PERSON_TEST_HISTORY_SQL = f"""{_WITH_TYPED}
    SELECT order_id, first_name, last_name, collected_on, outcome,
        row_number() OVER tests AS test_no,
        (collected_on - lag(collected_on) OVER tests)::INT AS days_since_previous,
        lag(outcome) OVER tests AS previous_outcome,
        max(collected_on) FILTER (outcome = 'positive')
            OVER (tests ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_positive_on
    FROM typed WHERE collected_on IS NOT NULL
    WINDOW tests AS (PARTITION BY first_name, last_name ORDER BY collected_on, order_id)"""


def orders_awaiting_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return reported orders that have no result, with likely matches among orphaned results."""
    return analysis.orders_awaiting_results(Dataset(spark, sf_dir).records())


ORDERS_AWAITING_RESULTS_SQL = f"""{sql.WITH_REPORT},
    orphans AS (SELECT {sql.NORMALIZED_ORDER_ID} AS folded_id, min(order_id) AS likely_order_id,
            arg_min(test_result, order_id) AS likely_result
        FROM merged_orders WHERE test_result IS NOT NULL AND NOT ({sql.HAS_FULL_NAME}) GROUP BY ALL)
    SELECT order_id, first_name, last_name, test_location, first_seen_at,
        ((SELECT {sql.to_utc_date("max(received_at)")} FROM intake_records)
            - {sql.to_utc_date("first_seen_at")})::INT AS days_waiting, likely_order_id, likely_result
    FROM (SELECT *, {sql.NORMALIZED_ORDER_ID} AS folded_id FROM report WHERE test_result IS NULL)
    NATURAL JOIN (SELECT order_id, min(received_at) AS first_seen_at FROM cleaned GROUP BY ALL)
    LEFT JOIN orphans USING (folded_id)"""


def _connected_components_sql(links_sql: str) -> str:
    """Build CTEs that label each ``names`` row with the lowest ``node`` reachable via shared values."""
    return f"""holdings AS (SELECT DISTINCT node, link FROM ({links_sql})
        JOIN names USING (first_name, last_name) WHERE link IS NOT NULL),
    reach(node, other) AS (SELECT node, node FROM names UNION SELECT reach.node, b.node
        FROM reach JOIN holdings a ON a.node = other JOIN holdings b USING (link)),
    components AS (FROM names
        JOIN (SELECT node, min(other) AS component FROM reach GROUP BY node) USING (node))"""


_SHARED_IDS = r"""FROM (SELECT first_name, last_name,
    unnest(['patient ' || patient_id, 'insurance ' || ins_id]) AS link FROM cleaned)
    WHERE regexp_matches(link, '\d')"""
_WITH_CLUSTERS = f"""{sql.WITH_REPORT},
    names AS (SELECT first_name, last_name,
            row_number() OVER (ORDER BY count(*) DESC, first_name, last_name) AS node
        FROM cleaned WHERE {sql.HAS_FULL_NAME} GROUP BY first_name, last_name),
    {_connected_components_sql(_SHARED_IDS)},
    clusters AS (SELECT first_name, last_name, component,
            arg_min(first_name, node) OVER linked AS cluster_first_name,
            arg_min(last_name, node) OVER linked AS cluster_last_name,
            count(*) OVER linked AS cluster_size
        FROM components WINDOW linked AS (PARTITION BY component))"""


def identity_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster each person's name variants and name changes by shared patient and insurance IDs."""
    return identity.identity_clusters(Dataset(spark, sf_dir).cleaned())


IDENTITY_CLUSTERS_SQL = f"{_WITH_CLUSTERS} SELECT * EXCLUDE (component) FROM clusters"


def report_by_identity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the report, filling nulls from roster records under the same person's other names."""
    return identity.build_identity_report(Dataset(spark, sf_dir).cleaned())


REPORT_BY_IDENTITY_SQL = f"""{_WITH_CLUSTERS},
    debuts AS (SELECT first_name, last_name, min([sheet_seq, row_no]) AS debut
        FROM cleaned WHERE order_id IS NULL GROUP BY ALL),
    donated AS (SELECT component, {sql.listed("arg_min({c}, debut) AS {c}")}
        FROM people NATURAL JOIN debuts NATURAL JOIN clusters
        WHERE cluster_size <= 5 GROUP BY component)
    SELECT {sql.listed("coalesce(r.{c}, d.{c}) AS {c}")},
        {sql.listed("(r.{c} IS NULL AND d.{c} IS NOT NULL)::INT", joint=" + ")} AS extra_fields
    FROM report r NATURAL LEFT JOIN clusters LEFT JOIN donated d USING (component)"""


def household_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group roster people into households by shared phone or address and count positive tests."""
    return identity.build_household_groups(Dataset(spark, sf_dir).cleaned())


_SHARED_CONTACTS = r"""
    SELECT first_name, last_name, regexp_replace(phone, '\D', '', 'g') AS link
    FROM people WHERE length(link) = 10
    UNION ALL SELECT first_name, last_name, to_json([street_1, zip])::VARCHAR
    FROM people WHERE regexp_matches(street_1, '\d') AND regexp_matches(zip, '\d')"""
HOUSEHOLD_GROUPS_SQL = f"""{_WITH_TYPED},
    names AS (SELECT first_name, last_name,
        row_number() OVER (ORDER BY first_name, last_name) AS node FROM people WHERE {sql.HAS_FULL_NAME}),
    {_connected_components_sql(_SHARED_CONTACTS)}
    SELECT first_name, last_name, arg_min(first_name, node) OVER home AS household_first_name,
        arg_min(last_name, node) OVER home AS household_last_name,
        count(*) OVER home AS household_size,
        coalesce(sum(positives) OVER home, 0)::BIGINT AS positive_orders
    FROM components NATURAL LEFT JOIN (SELECT first_name, last_name, count(*) AS positives
        FROM typed WHERE outcome = 'positive' GROUP BY ALL)
    WINDOW home AS (PARTITION BY component)"""
