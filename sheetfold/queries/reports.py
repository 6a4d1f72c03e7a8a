"""Queries that build the report and its variants as tables or workbooks."""

from pyspark.sql import DataFrame, SparkSession

from sheetfold.operators import align
from sheetfold.plans import report
from sheetfold.plans.export import export_report, run_location_export
from sheetfold.queries import sql
from sheetfold.queries.dataset import SOURCE_FIELDS, Dataset
from sheetfold.queries.sql import WITH_REPORT
from sheetfold.schema import FIELDS
from sheetfold.storage.scratch import new_scratch_path
from sheetfold.storage.xlsx import read_export

_REPORT_ORDER_BY = "ORDER BY first_name, last_name, order_id"


def consolidated_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the merged, enriched orders that have a full name to a sorted table and read it back."""
    return report.run_report(
        Dataset(spark, sf_dir).records(), new_scratch_path(spark, "report")
    )


CONSOLIDATED_REPORT_SQL = f"{WITH_REPORT} SELECT * FROM report"


def sort_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sort the report by first name, last name and order ID."""
    return report.sort_report(Dataset(spark, sf_dir).report())


SORT_REPORT_SQL = f"{CONSOLIDATED_REPORT_SQL} {_REPORT_ORDER_BY}"


def project_report_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the standard catalog's columns from the report, using their canonical names."""
    dataset = Dataset(spark, sf_dir)
    return align.project_report_columns(dataset.report(), dataset.catalog())


def source_tables_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the report from the three source systems, using source priority instead of sheet order."""
    sources = Dataset(spark, sf_dir).sources()
    return report.run_sources_report(
        sources, SOURCE_FIELDS, new_scratch_path(spark, "report")
    )


SOURCE_TABLES_REPORT_SQL = f"""
    WITH cleaned AS {sql.cleaned(sql.SOURCE_ROWS, SOURCE_FIELDS)},
        merged AS {sql.merged("cleaned", SOURCE_FIELDS, "source_rank", "entry_id")}
    SELECT * FROM {sql.select_report("merged", SOURCE_FIELDS)}"""


def latest_value_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the report with sheet precedence reversed, so that corrections override earlier values."""
    return report.build_latest_value_report(Dataset(spark, sf_dir).cleaned())


LATEST_VALUE_REPORT_SQL = f"""{WITH_REPORT},
    backwards AS {sql.merged("cleaned", sheet="-sheet_seq")}
    SELECT latest.*, {sql.count_differing_fields("latest", "report")} AS corrected_fields
    FROM {sql.select_report("backwards")} latest JOIN report USING (order_id)"""


def report_by_name_and_birth_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the report with birth date in the person key to avoid merging people with the same name."""
    return report.build_birth_date_report(Dataset(spark, sf_dir).cleaned())


REPORT_BY_NAME_AND_BIRTH_DATE_SQL = f"""{WITH_REPORT},
    roster AS (SELECT *, {sql.parse_date("date_of_birth")} AS born
        FROM cleaned WHERE order_id IS NULL AND {sql.HAS_FULL_NAME}),
    births AS (SELECT first_name, last_name, count(DISTINCT born) AS known,
        if(known = 1, min(born), NULL) AS sole FROM roster GROUP BY first_name, last_name),
    dated AS (SELECT * REPLACE (coalesce(born, sole) AS born)
        FROM roster JOIN births USING (first_name, last_name)),
    persons AS {sql.merged("dated", [*FIELDS, "born"], key="(first_name, last_name, born)")},
    tests AS (SELECT *, coalesce({sql.parse_date("date_of_birth")}, sole) AS born
        FROM merged_orders LEFT JOIN births USING (first_name, last_name) WHERE {sql.HAS_FULL_NAME})
    SELECT {sql.listed("coalesce(o.{c}, p.{c}) AS {c}")}, p.first_name IS NOT NULL AS person_matched
    FROM tests o LEFT JOIN persons p ON o.first_name = p.first_name AND o.last_name = p.last_name
        AND if(o.known > 0, o.born::VARCHAR, coalesce(o.born::VARCHAR, '?'))
            = coalesce(p.born::VARCHAR, '?')"""


def report_by_folded_order_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the report on normalized order IDs, so that mistyped variants merge into one order."""
    return report.build_normalized_id_report(Dataset(spark, sf_dir).cleaned())


REPORT_BY_FOLDED_ORDER_ID_SQL = f"""{WITH_REPORT},
    folded AS {sql.merged("cleaned", key=f"coalesce('#' || {sql.NORMALIZED_ORDER_ID}, {sql.MERGE_KEY})")},
    spellings AS (SELECT coalesce({sql.NORMALIZED_ORDER_ID}, order_id) AS folded_id,
            first(order_id ORDER BY order_id <> {sql.strip_whitespace("order_id")},
                regexp_matches(order_id, '[a-z]'), length(order_id) DESC, order_id) AS best,
            least(count(DISTINCT order_id) FILTER ({sql.HAS_FULL_NAME}),
                count(DISTINCT (first_name, last_name)) FILTER ({sql.HAS_FULL_NAME})) > 1 AS names_disagree
        FROM cleaned GROUP BY folded_id)
    SELECT r.* REPLACE (best AS order_id), names_disagree FROM {sql.select_report("folded")} r
    JOIN spellings ON folded_id = coalesce({sql.NORMALIZED_ORDER_ID}, order_id)"""


def write_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the report to sorted workbooks and read it back."""
    dataset = Dataset(spark, sf_dir)
    output_path = new_scratch_path(spark, "export")
    catalog = dataset.catalog()
    export_report(report.build_staged_report(dataset.cleaned()), catalog, output_path)
    return read_export(spark, output_path, catalog.fields)


WRITE_REPORT_SQL = f"""{WITH_REPORT}
    SELECT row_number() OVER ({_REPORT_ORDER_BY}) AS report_row, * FROM report"""


def export_reports_by_location(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export workbooks to one directory per test location and return the export index."""
    dataset = Dataset(spark, sf_dir)
    staged_report = report.build_staged_report(dataset.cleaned())
    return run_location_export(
        staged_report, dataset.catalog(), new_scratch_path(spark, "export")
    )
