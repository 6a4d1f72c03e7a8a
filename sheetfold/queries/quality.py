"""Merge audits and data quality checks on the input records."""

from pyspark.sql import DataFrame, SparkSession

from sheetfold.plans import audits, profiling
from sheetfold.queries import sql
from sheetfold.queries.dataset import Dataset
from sheetfold.queries.sql import WITH_REPORT
from sheetfold.schema import FIELDS, ORDER_ID, exclude_fields
from sheetfold.storage.scratch import new_scratch_path
from sheetfold.storage.versions import publish

_VALUE_FIELDS = exclude_fields(FIELDS, ORDER_ID)


def report_lineage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trace each report value to its source sheet and row."""
    return audits.report_lineage(Dataset(spark, sf_dir).cleaned())


REPORT_LINEAGE_SQL = f"""{WITH_REPORT},
    suppliers AS (
        SELECT order_id, '#' || order_id AS merge_key, 'order' AS origin FROM report
        UNION ALL SELECT r.order_id, merge_key, 'person'
        FROM report r JOIN people USING (first_name, last_name)),
    winners AS (FROM {sql.unpivot_cells("counted", "merge_key, sheet_seq, row_no", _VALUE_FIELDS)}
        WHERE cell_value IS NOT NULL
        QUALIFY sheet_seq = min(sheet_seq) OVER (PARTITION BY merge_key, field_name))
    SELECT order_id, field_name, cell_value, origin, sheet_seq, row_no
    FROM suppliers JOIN winners USING (merge_key)
    QUALIFY origin = min(origin) OVER (PARTITION BY order_id, field_name)"""


def order_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find field conflicts between records of the same order, which the merge resolves silently."""
    return audits.order_conflicts(Dataset(spark, sf_dir).cleaned())


ORDER_CONFLICTS_SQL = f"""{WITH_REPORT},
    offers AS (SELECT *, count(DISTINCT cell_value) OVER (PARTITION BY order_id, field_name)
            AS distinct_values
        FROM {sql.unpivot_cells("cleaned", "order_id, sheet_seq, row_no", _VALUE_FIELDS)}
        WHERE order_id IS NOT NULL AND cell_value IS NOT NULL)
    SELECT order_id, field_name, distinct_values, k.cell_value AS kept_value,
        o.cell_value AS rival_value, sheet_seq AS rival_sheet_seq, row_no AS rival_row_no
    FROM offers o JOIN {sql.unpivot_cells("merged_orders", "order_id")} k USING (order_id, field_name)
    WHERE distinct_values > 1 AND o.cell_value IS DISTINCT FROM k.cell_value
    QUALIFY row_number() OVER (PARTITION BY order_id, field_name ORDER BY sheet_seq, row_no) = 1"""


def namesake_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find names with multiple birth dates (likely different people) and count the affected orders."""
    return audits.birth_date_conflicts(Dataset(spark, sf_dir).cleaned())


NAMESAKE_CONFLICTS_SQL = f"""{WITH_REPORT},
    births AS (SELECT first_name, last_name, count(DISTINCT born) AS birth_days,
            min(born) AS earliest_birth, max(born) AS latest_birth
        FROM (SELECT *, {sql.parse_date("date_of_birth")} AS born FROM cleaned WHERE {sql.HAS_FULL_NAME})
        GROUP BY ALL HAVING birth_days > 1),
    tests AS (SELECT r.first_name, r.last_name, {sql.count_differing_fields("r", "o")} AS filled
        FROM report r JOIN merged_orders o USING (order_id))
    SELECT births.*, count(filled) AS order_count, count(*) FILTER (filled > 0) AS filled_orders
    FROM births LEFT JOIN tests USING (first_name, last_name) GROUP BY ALL"""


def values_lost_to_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find values missing from the merged tables only because deduplication dropped their rows."""
    return audits.values_lost_to_duplicates(Dataset(spark, sf_dir).cleaned())


VALUES_LOST_TO_DUPLICATES_SQL = f"""{WITH_REPORT},
    dropped AS (SELECT *, {sql.MERGE_KEY} AS merge_key
        FROM cleaned ANTI JOIN counted USING (sheet_seq, row_no))
    SELECT sheet_seq, row_no, field_name, d.cell_value AS lost_value, {sql.RECORD_KIND} AS kind, order_id,
        first_name, last_name
    FROM {sql.unpivot_cells("dropped", "*")} d
    JOIN {sql.unpivot_cells("merged", "merge_key")} m USING (merge_key, field_name)
    WHERE d.cell_value IS NOT NULL AND m.cell_value IS NULL"""


def unreported_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write orders excluded for lacking a full name to a quarantine table and read it back."""
    orders = audits.unreported_orders(Dataset(spark, sf_dir).cleaned())
    return publish(orders, new_scratch_path(spark, "quarantine"))


UNREPORTED_ORDERS_SQL = f"""{WITH_REPORT}
    SELECT order_id, CASE WHEN first_name IS NOT NULL THEN 'no_last_name'
            WHEN last_name IS NOT NULL THEN 'no_first_name' ELSE 'no_name' END AS reason,
        first_name, last_name, test_result, test_date, test_location, fragment_count,
        top[1] AS first_sheet_seq, top[2] AS first_row_no
    FROM merged_orders ANTI JOIN report USING (order_id)
    JOIN (SELECT order_id, count(*) AS fragment_count, min([sheet_seq, row_no]) AS top
        FROM cleaned GROUP BY order_id) USING (order_id)"""


def people_without_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find people on rosters who have no matching order in the report."""
    return audits.people_without_orders(Dataset(spark, sf_dir).cleaned())


PEOPLE_WITHOUT_ORDERS_SQL = f"""{WITH_REPORT}
    SELECT first_name, last_name, date_of_birth, school, grade_department, phone, email
    FROM people ANTI JOIN report USING (first_name, last_name) WHERE {sql.HAS_FULL_NAME}"""


def row_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rows in each sheet that were dropped, left unused or merged into the report."""
    return audits.row_reconciliation(Dataset(spark, sf_dir).records())


_ROW_OUTCOMES = "keyless duplicate reported_order unreported_order matched_person unmatched_person".split()
ROW_RECONCILIATION_SQL = f"""{WITH_REPORT},
    tested AS (SELECT merge_key FROM people SEMI JOIN report USING (first_name, last_name)),
    fates AS (SELECT sheet_seq, CASE WHEN c.row_no IS NULL THEN 'keyless'
            WHEN k.row_no IS NULL THEN 'duplicate'
            WHEN k.order_id IN (SELECT order_id FROM report) THEN 'reported_order'
            WHEN k.order_id IS NOT NULL THEN 'unreported_order'
            WHEN merge_key IN (FROM tested) THEN 'matched_person'
            ELSE 'unmatched_person' END AS fate
        FROM intake_records LEFT JOIN cleaned c USING (sheet_seq, row_no)
        LEFT JOIN counted k USING (sheet_seq, row_no))
    SELECT sheet_seq, count(*) AS total_rows,
        {sql.listed("count(*) FILTER (fate = '{c}') AS {c}_rows", _ROW_OUTCOMES)}
    FROM fates GROUP BY sheet_seq"""


def field_completeness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each report column's fill rate and the contributions of later sheets and person records."""
    return audits.field_completeness(Dataset(spark, sf_dir).cleaned())


_VALUE_ORIGINS = ("from_first_row", "from_later_sheets", "from_person", "still_null")
FIELD_COMPLETENESS_SQL = f"""{WITH_REPORT},
    tops AS (FROM cleaned
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY sheet_seq, row_no) = 1),
    origins AS (SELECT field_name, CASE WHEN t.cell_value IS NOT NULL THEN 'from_first_row'
            WHEN o.cell_value IS NOT NULL THEN 'from_later_sheets'
            WHEN r.cell_value IS NOT NULL THEN 'from_person' ELSE 'still_null' END AS origin
        FROM {sql.unpivot_cells("report", "order_id")} r
        JOIN {sql.unpivot_cells("merged_orders", "order_id")} o USING (order_id, field_name)
        JOIN {sql.unpivot_cells("tops", "order_id")} t USING (order_id, field_name))
    SELECT field_name, count(origin) AS report_rows,
        {sql.listed("count(*) FILTER (origin = '{c}') AS {c}", _VALUE_ORIGINS)},
        (report_rows - still_null) / nullif(report_rows, 0) AS fill_rate
    FROM (SELECT unnest([{sql.listed("'{c}'")}]) AS field_name)
    LEFT JOIN origins USING (field_name) GROUP BY field_name"""


def misplaced_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write cells that do not match their column's expected format to a review table and read it back."""
    cells = profiling.find_misplaced_cells(Dataset(spark, sf_dir).cleaned())
    return publish(cells, new_scratch_path(spark, "misplaced"))


MISPLACED_CELLS_SQL = rf"""{WITH_REPORT}
    SELECT *, CASE
        WHEN regexp_full_match(cell_value, '\d{{4}}-\d\d-\d\d( \d\d:\d\d:\d\d)?') THEN 'date'
        WHEN regexp_full_match(cell_value, '\d\d?/\d\d?/\d{{4}}') THEN 'date'
        WHEN regexp_full_match(translate(cell_value, ' -()', ''), '\d{{10}}') THEN 'phone'
        WHEN len(string_split(cell_value, '@')) = 2 AND cell_value LIKE '_%@%_' THEN 'email'
        WHEN regexp_full_match(cell_value, '\d{{5}}') THEN 'zip' END AS looks_like
    FROM {sql.unpivot_cells("cleaned", "sheet_seq, row_no", list(profiling.EXPECTED_SHAPES))}
    WHERE cell_value IS NOT NULL
        AND looks_like IS DISTINCT FROM if(field_name LIKE '%date%', 'date', field_name)"""


def mispasted_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find sheet columns shifted by one row, which assigns identifiers to the wrong person."""
    return profiling.find_misaligned_columns(Dataset(spark, sf_dir).cleaned())


MISPASTED_COLUMNS_SQL = f"""{WITH_REPORT},
    named AS (FROM cleaned WHERE {sql.HAS_FULL_NAME}),
    cells AS {
        sql.unpivot_cells("named", "sheet_seq, row_no, first_name, last_name", profiling.PERSONAL_FIELDS)
    }
    SELECT sheet_seq, field_name, count(*) FILTER (n.row_no = c.row_no) AS own_fits,
        count(*) FILTER (n.row_no < c.row_no) AS above_fits,
        count(*) FILTER (n.row_no > c.row_no) AS below_fits
    FROM cells c JOIN named n USING (sheet_seq)
    WHERE abs(n.row_no - c.row_no) <= 1 AND EXISTS (FROM cells e
        WHERE e.sheet_seq <> c.sheet_seq AND e.field_name = c.field_name
            AND e.cell_value = c.cell_value AND e.first_name = n.first_name
            AND e.last_name = n.last_name)
    GROUP BY ALL HAVING greatest(above_fits, below_fits) > greatest(2, 2 * own_fits)"""


def approx_field_cardinality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each field's non-null count and approximate cardinality, by month received and overall."""
    return profiling.estimate_field_cardinality(Dataset(spark, sf_dir).cleaned())


def placeholder_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find order IDs and names on at least 0.5% of rows; such placeholders merge unrelated records."""
    return profiling.placeholder_keys(Dataset(spark, sf_dir).cleaned())


PLACEHOLDER_KEYS_SQL = f"""{WITH_REPORT}
    SELECT key_kind, key_value, count(*) AS row_estimate,
        (SELECT count(*) FROM cleaned) AS total_rows
    FROM (SELECT 'order_id' AS key_kind, order_id AS key_value FROM cleaned
        UNION ALL SELECT 'name', first_name || ' ' || last_name FROM cleaned)
    WHERE key_value IS NOT NULL GROUP BY key_kind, key_value
    HAVING 200 * count(*) >= (SELECT count(*) FROM cleaned)"""


def near_duplicate_sheets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find pairs of sheets with identical or nearly identical sets of rows."""
    return profiling.find_near_duplicate_sheets(Dataset(spark, sf_dir).cleaned())


_WITH_CONTENTS = f"""{WITH_REPORT},
    contents AS (SELECT *, count(*) OVER (PARTITION BY sheet_seq) AS distinct_rows
        FROM (SELECT DISTINCT sheet_seq, to_json([{sql.ALL_FIELDS}])::VARCHAR AS line
            FROM cleaned))"""
NEAR_DUPLICATE_SHEETS_SQL = f"""{_WITH_CONTENTS}
    SELECT *, shared_rows / union_rows AS overlap_share FROM (
        SELECT a.sheet_seq AS earlier_sheet_seq, b.sheet_seq AS later_sheet_seq,
            count(*) AS shared_rows, max(a.distinct_rows + b.distinct_rows) - count(*) AS union_rows
        FROM contents a JOIN contents b USING (line) WHERE a.sheet_seq < b.sheet_seq GROUP BY ALL)
    WHERE shared_rows >= 3 AND 5 * shared_rows >= 4 * union_rows"""


def resent_sheets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find sheets with the same distinct rows as an earlier sheet and pair each with its original."""
    return profiling.find_duplicate_sheets(Dataset(spark, sf_dir).cleaned())


RESENT_SHEETS_SQL = f"""{_WITH_CONTENTS}
    SELECT sheet_seq, min(sheet_seq) OVER alike AS original_sheet_seq, distinct_rows,
        count(*) OVER alike AS group_size
    FROM (SELECT sheet_seq, distinct_rows, list(line ORDER BY line) AS lines
        FROM contents GROUP BY ALL)
    WINDOW alike AS (PARTITION BY lines) QUALIFY sheet_seq > original_sheet_seq"""
