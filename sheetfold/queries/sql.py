"""Pieces of the DuckDB statements that stand beside the queries.

Each ``..._SQL`` constant says in plain SQL what its query returns, without regard for scale. The
tests compare the two.
"""

from collections.abc import Iterable, Sequence

from sheetfold.functions.text import MISSING_TOKENS
from sheetfold.queries.dataset import FIRST_LOAD_END
from sheetfold.schema import FIELDS, NAME_FIELDS

WHITESPACE_CHARS = r"\x09-\x0D\x1C-\x1F\x85\p{Z}"
MISSING_TOKEN_LITERALS = ", ".join(f"'{token}'" for token in MISSING_TOKENS)
HAS_FULL_NAME = "first_name IS NOT NULL AND last_name IS NOT NULL"
HAS_ANY_KEY = "coalesce(order_id, first_name, last_name) IS NOT NULL"
RECORD_KIND = "if(order_id IS NULL, 'person', 'order')"
MERGE_KEY = (
    "if(order_id IS NULL, to_json([first_name, last_name])::VARCHAR, '#' || order_id)"
)
IN_FIRST_LOAD = f"received_at < TIMESTAMPTZ '{FIRST_LOAD_END}'"


def listed(
    template: str = "{c}", fields: Iterable[str] = FIELDS, joint: str = ", "
) -> str:
    """The template once per field."""
    return joint.join(template.replace("{c}", field) for field in fields)


def count_differing_fields(
    left: str, right: str, fields: Iterable[str] = FIELDS
) -> str:
    """The number of fields in which two rows differ."""
    return listed(f"({left}.{{c}} IS DISTINCT FROM {right}.{{c}})::INT", fields, " + ")


def strip_whitespace(text: str) -> str:
    """Text without outer white space."""
    return f"regexp_replace({text}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')"


def capitalize(text: str) -> str:
    """Capitalized text. DuckDB cases a few letters, such as sharp s, unlike full Unicode rules."""
    return f"upper(left({text}, 1)) || lower(substr({text}, 2))"


def to_utc_date(instant: str) -> str:
    """The UTC day of a timestamp."""
    return f"make_timestamp(epoch_us({instant}))::DATE"


def parse_date(text: str) -> str:
    """Typed text as a day, or null."""
    text = strip_whitespace(text)
    return rf"""CASE
        WHEN regexp_full_match({text}, '(19|20)\d\d-\d\d-\d\d( \d\d:\d\d:\d\d)?')
            THEN try_cast(left({text}, 10) AS DATE)
        WHEN regexp_full_match({text}, '\d\d?/\d\d?/(19|20)\d\d')
            THEN try_strptime({text}, '%m/%d/%Y')::DATE END"""


def nullify_missing_tokens(source: str, fields: Sequence[str] = FIELDS) -> str:
    """Rows with null in place of missing-value tokens."""
    nulled = listed(
        f"if({{c}} IN ({MISSING_TOKEN_LITERALS}), NULL, {{c}}) AS {{c}}", fields
    )
    return f"(SELECT * REPLACE ({nulled}) FROM {source})"


def normalized(source: str) -> str:
    """Rows with stripped and capitalized names."""
    names = listed(
        f"nullif({capitalize(strip_whitespace('{c}'))}, '') AS {{c}}", NAME_FIELDS
    )
    return f"(SELECT * REPLACE ({names}) FROM {source})"


def cleaned(source: str, fields: Sequence[str] = FIELDS) -> str:
    """Cleaned rows."""
    return normalized(f"{nullify_missing_tokens(source, fields)} WHERE {HAS_ANY_KEY}")


def counted(
    source: str, sheet: str = "sheet_seq", row: str = "row_no", key: str = MERGE_KEY
) -> str:
    """Each key's first row in each sheet, with its ``merge_key``."""
    return f"""(SELECT *, {key} AS merge_key FROM {source}
        QUALIFY row_number() OVER (PARTITION BY {key}, {sheet} ORDER BY {row}) = 1)"""


def merged(
    source: str,
    fields: Sequence[str] = FIELDS,
    sheet: str = "sheet_seq",
    row: str = "row_no",
    key: str = MERGE_KEY,
) -> str:
    """The order and person tables together, with their ``merge_key``."""
    values = listed("arg_min({c}, sheet_rank) AS {c}", fields)
    return f"""(SELECT merge_key, {values} FROM (
        SELECT *, dense_rank() OVER (ORDER BY {sheet}) AS sheet_rank
        FROM {counted(source, sheet, row, key)}) GROUP BY merge_key)"""


def select_report(tables: str, fields: Sequence[str] = FIELDS) -> str:
    """The report of a named table of merged orders and people."""
    return f"""(SELECT {listed("coalesce(o.{c}, p.{c}) AS {c}", fields)}
        FROM (FROM {tables} WHERE order_id IS NOT NULL AND {HAS_FULL_NAME}) o
        LEFT JOIN (FROM {tables} WHERE order_id IS NULL) p USING (first_name, last_name))"""


def unpivot_cells(source: str, ids: str, fields: Sequence[str] = FIELDS) -> str:
    """One row per cell, null ones included."""
    return f"""(SELECT {ids}, unnest([{listed("'{c}'", fields)}]) AS field_name,
        unnest([{listed("{c}", fields)}]) AS cell_value FROM {source})"""


def map_cells_to_markers(source: str, catalog: str) -> str:
    """Per raw row and marker, the cell under the leftmost header; needs ``WITH_CATALOGS``."""
    return f"""(SELECT * REPLACE (if(cell IN ({MISSING_TOKEN_LITERALS}), NULL, cell) AS cell) FROM (
        SELECT file_path, sheet_index, row_no, received_at, marker, cells[place] AS cell
        FROM (SELECT *, unnest(headers) AS alias, generate_subscripts(headers, 1) AS place
              FROM {source})
        JOIN (FROM lookup WHERE catalog_name = '{catalog}') USING (alias)
        QUALIFY place = min(place) OVER (PARTITION BY file_path, sheet_index, row_no, marker)))"""


def align_to_catalog(source: str) -> str:
    """Raw rows as records under the standard catalog; needs ``WITH_CATALOGS``."""
    field = "if(marker = 'tube-number', 'order_id', replace(marker, '-', '_'))"
    return f"""(FROM (SELECT file_path, sheet_index, row_no, received_at,
            {listed("max(if(field = '{c}', cell, NULL)) AS {c}")}
        FROM (SELECT *, {field} AS field FROM {map_cells_to_markers(source, "standard")})
        GROUP BY ALL) WHERE {HAS_ANY_KEY})"""


ALL_FIELDS = listed()

NORMALIZED_ORDER_ID = f"""nullif(ltrim(translate({strip_whitespace("order_id")},
    'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '0'), '')"""

WITH_REPORT = f"""WITH RECURSIVE cleaned AS {cleaned("intake_records")},
    counted AS {counted("cleaned")},
    merged AS {merged("cleaned")},
    merged_orders AS (FROM merged WHERE order_id IS NOT NULL),
    people AS (FROM merged WHERE order_id IS NULL),
    report AS {select_report("merged")}"""

PARSED_REQUESTS = f"""(SELECT list_id, line_no, requested_at, len(words)::INT AS word_count,
        if(len(words) > 1, {capitalize("words[1]")}, NULL) AS first_name,
        if(len(words) > 1, {capitalize("words[2]")}, NULL) AS last_name
    FROM (SELECT *, regexp_extract_all(line_text, '[^{WHITESPACE_CHARS}]+') AS words FROM name_requests))"""

WITH_CATALOGS = f"""WITH entries AS (
        SELECT catalog_name, line_no, len(parts) - 1 AS colons,
            if(len(parts) > 1, parts[1], NULL) AS marker,
            [{strip_whitespace("value")} FOR value IN string_split(parts[2], ',')] AS aliases,
            {strip_whitespace("split_part(parts[2], ',', 1)")} AS canonical
        FROM (SELECT *, string_split(line_text, ':') AS parts FROM column_catalogs)
        WHERE {strip_whitespace("line_text")} <> ''),
    lookup AS (
        SELECT catalog_name, alias, arg_max(marker, line_no) AS marker,
            arg_max(canonical, line_no) AS canonical, count(DISTINCT line_no) AS claims
        FROM (SELECT *, unnest(aliases) AS alias FROM entries) WHERE alias <> '' GROUP BY ALL)"""

SOURCE_ROWS = """(
    SELECT 'order_manifests' AS source_table, 1 AS source_rank, entry_id, received_at, order_id,
        first_name, last_name, test_location, collection_date, phone FROM order_manifests
    UNION BY NAME
    SELECT 'lab_results' AS source_table, 2 AS source_rank, entry_id, received_at,
        tube_number AS order_id, outcome AS test_result, run_date AS test_date,
        test_site AS test_location FROM lab_results
    UNION BY NAME
    SELECT 'patient_rosters' AS source_table, 3 AS source_rank, entry_id, received_at,
        forename AS first_name, surname AS last_name, birth_date AS date_of_birth,
        mobile AS phone, email, campus AS school FROM patient_rosters)"""
