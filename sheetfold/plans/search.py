"""Search for orders by person name. ``requests`` is the output of ``parse_requests``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    levenshtein,
    lit,
    min_by,
    sequence,
    when,
    xxhash64,
)

from sheetfold.functions.text import fold_text, full_name
from sheetfold.functions.wide import count_matching_fields, non_null_bitmask
from sheetfold.operators.clean import clean_records, has_full_name, order_rows
from sheetfold.operators.joins import anti_join, many_to_many_join, equi_join, semi_join
from sheetfold.operators.merge import (
    BY_SHEET,
    Precedence,
    consolidate,
    consolidate_people,
    enrich_orders,
    full_outer_join_as_structs,
)
from sheetfold.operators.near_text import join_within_one_edit
from sheetfold.operators.ordered import with_preceding_totals
from sheetfold.plans.report import (
    REPORT_SORT_COLUMNS,
    build_report,
    get_named_people,
    get_reportable_orders,
    sort_report,
)
from sheetfold.schema import FIELDS, KEY_FIELDS, NAME_FIELDS, ORDER_ID
from sheetfold.sources.requests import malformed_requests, filter_valid_requests
from sheetfold.storage.scratch import stage
from sheetfold.storage.versions import publish

# Skew threshold: up to this many rows per order and name are replicated to each name set unpruned.
FEW_ROWS = 256


def filter_by_names(records: DataFrame, requests: DataFrame) -> DataFrame:
    """Return rows with a requested name. Duplicate requests do not duplicate rows."""
    return semi_join(
        records.filter(has_full_name()), filter_valid_requests(requests), NAME_FIELDS
    )


def build_search_report(
    cleaned_df: DataFrame,
    requests: DataFrame,
    fields: Sequence[str] = FIELDS,
    precedence: Precedence = BY_SHEET,
) -> DataFrame:
    """Build the report from only the rows with a requested name.

    Rows are filtered before consolidation, so results without a name are lost, and an order with
    conflicting names may be assigned to a different person. ``get_complete_records`` avoids both.
    """
    return build_report(filter_by_names(cleaned_df, requests), fields, precedence)


def run_search(records: DataFrame, requests: DataFrame, output: str) -> DataFrame:
    """Publish the sorted search ``report`` of a table of records, and ``malformed_requests``."""
    publish(malformed_requests(requests), f"{output}/malformed_requests")
    return publish(
        sort_report(build_search_report(clean_records(records), requests)),
        f"{output}/report",
    )


def get_complete_records(cleaned_df: DataFrame, requests: DataFrame) -> DataFrame:
    """Return full-report rows for the requested names, filtering orders after consolidation."""
    orders = filter_by_names(get_reportable_orders(cleaned_df), requests)
    return enrich_orders(
        orders, consolidate_people(filter_by_names(cleaned_df, requests))
    )


def _name_code() -> Column:
    """Return a name hash that can be summed to fingerprint a set of names."""
    return xxhash64(*NAME_FIELDS).cast("decimal(19)")


def _select_candidate_rows(rows: DataFrame) -> DataFrame:
    """Return order rows that can supply a value for some name set, or shadow a row that can.

    A row applies to request lists that include its name but none of its ``rivals``: the names on
    earlier rows for the same order and sheet. Among rows with the same order, name and non-null
    fields, a row is redundant if an earlier sheet has one with the same ``rivals`` or with none.
    """
    sheet_order_keys = ["sheet_seq", ORDER_ID]
    pattern_keys = [*KEY_FIELDS, "filled"]
    first_rows = rows.groupBy(*sheet_order_keys, *NAME_FIELDS).agg(
        F.min("row_no").alias("row_no"),
        min_by(non_null_bitmask(FIELDS), "row_no").alias("filled"),
    )
    fingerprinted_rows = with_preceding_totals(
        first_rows, sheet_order_keys, ["row_no"], rivals=_name_code()
    )
    earliest_rows = fingerprinted_rows.groupBy(*pattern_keys, "rivals").agg(
        F.min("sheet_seq").alias("sheet_seq"),
        min_by("row_no", "sheet_seq").alias("row_no"),
    )
    sheet_cutoffs = earliest_rows.filter("rivals = 0").selectExpr(
        *pattern_keys, "sheet_seq AS settled_at"
    )
    required_rows = equi_join(
        earliest_rows, sheet_cutoffs, pattern_keys, "left"
    ).filter("sheet_seq <= coalesce(settled_at, sheet_seq)")
    row_cutoffs = required_rows.groupBy(*sheet_order_keys).agg(
        F.max("row_no").alias("depth")
    )
    candidates = equi_join(first_rows, row_cutoffs, sheet_order_keys).filter(
        "row_no <= depth"
    )
    return semi_join(rows, candidates, ["sheet_seq", "row_no"])


def _select_rows_per_name_set(rows: DataFrame, name_sets: DataFrame) -> DataFrame:
    """Return the order rows for each name set (``choice``), pruning redundant rows of skewed names.

    A name is skewed if its row count exceeds both ``FEW_ROWS`` and ``others``, the row count of the
    set's other names. Those names can shadow it in at most ``others`` sheets, so only its first
    ``others + 1`` rows per null pattern are needed, plus its rows in sheets shared with the other
    names, where it may shadow them.
    """
    row_counts = rows.groupBy(*KEY_FIELDS).agg(count("*").alias("size"))
    if row_counts.filter(col("size") > FEW_ROWS).isEmpty():
        return equi_join(rows, name_sets, KEY_FIELDS)
    version_keys = [ORDER_ID, "choice"]
    member_keys = [*KEY_FIELDS, "choice"]
    member_counts = equi_join(name_sets, row_counts, KEY_FIELDS)
    totals = member_counts.groupBy(*version_keys).agg(F.sum("size").alias("total"))
    member_counts = equi_join(member_counts, totals, version_keys).withColumn(
        "others", expr("total - size")
    )
    member_counts = stage(member_counts, "sizes")
    is_skewed = col("size") > greatest("others", lit(FEW_ROWS))
    non_skewed_rows = equi_join(
        rows, member_counts.filter(~is_skewed).select(*member_keys), KEY_FIELDS
    )
    skewed_names = member_counts.filter(is_skewed)

    skewed_rows = semi_join(rows, skewed_names, KEY_FIELDS).withColumn(
        "filled", non_null_bitmask(FIELDS)
    )
    ranked_rows = with_preceding_totals(
        skewed_rows, [*KEY_FIELDS, "filled"], ["sheet_seq"], turn=lit(1)
    )
    required_ranks = skewed_names.select(
        *member_keys, explode(sequence(lit(0), "others")).alias("turn")
    )
    earliest_rows = equi_join(ranked_rows, required_ranks, [*KEY_FIELDS, "turn"]).drop(
        "filled", "turn"
    )
    sheets = non_skewed_rows.select(*version_keys, "sheet_seq").distinct()
    shared_sheets = equi_join(sheets, skewed_names.select(*member_keys), version_keys)
    shared_sheet_rows = equi_join(rows, shared_sheets, [*KEY_FIELDS, "sheet_seq"])
    return non_skewed_rows.unionByName(earliest_rows).unionByName(shared_sheet_rows)


def search_per_list(cleaned_df: DataFrame, requests: DataFrame) -> DataFrame:
    """Build an independent search report for each ``list_id`` in the requests.

    A list's version of an order depends only on ``choice``, the subset of the order's names that
    it requests. Each order is consolidated and enriched once per name set, then replicated per list.
    """
    requested_names = stage(
        filter_valid_requests(requests).select("list_id", *NAME_FIELDS).distinct(),
        "wanted",
    )
    rows = stage(semi_join(cleaned_df, requested_names, NAME_FIELDS), "requested")
    candidates = stage(_select_candidate_rows(order_rows(rows)), "fragments")

    matches = many_to_many_join(
        candidates.select(*KEY_FIELDS).distinct(), requested_names, NAME_FIELDS
    )
    fingerprints = matches.groupBy("list_id", ORDER_ID).agg(
        F.sum(_name_code()).alias("choice")
    )
    fingerprints = stage(fingerprints, "choices")
    version_keys = [ORDER_ID, "choice"]
    representative_lists = fingerprints.groupBy(*version_keys).agg(
        F.min("list_id").alias("list_id")
    )
    name_sets = equi_join(matches, representative_lists, ["list_id", ORDER_ID]).drop(
        "list_id"
    )

    orders = consolidate(_select_rows_per_name_set(candidates, name_sets), version_keys)
    reports = stage(enrich_orders(orders, consolidate_people(rows)), "versions")
    return equi_join(fingerprints, reports, version_keys).select("list_id", *FIELDS)


def run_search_per_list(
    records: DataFrame, requests: DataFrame, output: str
) -> DataFrame:
    """Publish sorted reports partitioned by ``list_id``, so each can be shared separately."""
    reports = search_per_list(clean_records(records), requests)
    return publish(
        reports.orderBy("list_id", *REPORT_SORT_COLUMNS),
        output,
        partition_by=["list_id"],
    )


def get_request_match_status(cleaned_df: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the matched row count, order count and ``status`` for each request line."""
    matched_orders = get_reportable_orders(
        filter_by_names(cleaned_df, requests), KEY_FIELDS
    )
    rows = cleaned_df.filter(has_full_name()).select(
        *NAME_FIELDS, lit(False).alias("is_order")
    )
    occurrences = rows.unionByName(
        matched_orders.select(*NAME_FIELDS, lit(True).alias("is_order"))
    )
    counts = occurrences.groupBy(*NAME_FIELDS).agg(
        count_if(~col("is_order")).alias("source_rows"),
        count_if("is_order").alias("order_count"),
    )
    status = (
        when(col("word_count") < 2, "malformed")
        .when(col("order_count") > 0, "found")
        .when(col("source_rows") > 0, "no_orders")
        .otherwise("unknown_name")
    )
    return (
        equi_join(requests, counts, NAME_FIELDS, "left")
        .fillna(0, ["source_rows", "order_count"])
        .select(
            "list_id",
            "line_no",
            *NAME_FIELDS,
            status.alias("status"),
            "source_rows",
            "order_count",
        )
    )


def audit_search_losses(cleaned_df: DataFrame, requests: DataFrame) -> DataFrame:
    """Compare the search result with the full report for each order that matches a request."""
    requested_names = (
        filter_valid_requests(requests)
        .select(*NAME_FIELDS, lit(True).alias("requested"))
        .distinct()
    )
    full_report = equi_join(
        build_report(cleaned_df), requested_names, NAME_FIELDS, "left"
    )
    pairs = full_outer_join_as_structs(
        ORDER_ID, search=build_search_report(cleaned_df, requests), report=full_report
    )

    mismatch = "NOT search.{c} <=> report.{c}"
    in_search = col("search").isNotNull()
    in_report = col("report").isNotNull()
    status = (
        when(~in_search, "missed")
        .when(~in_report, "search_only")
        .when(count_matching_fields(mismatch, NAME_FIELDS) > 0, "other_owner")
        .when(col("differing_fields") > 0, "differs")
        .otherwise("same")
    )
    return (
        pairs.filter(in_search | col("report.requested"))
        .withColumn(
            "differing_fields",
            when(in_search & in_report, count_matching_fields(mismatch, FIELDS)),
        )
        .select(
            ORDER_ID,
            status.alias("status"),
            "differing_fields",
            col("search.test_result").alias("search_result"),
            col("report.test_result").alias("report_result"),
        )
    )


def fuzzy_search(report: DataFrame, lines: DataFrame) -> DataFrame:
    """Match whole request lines to orders, allowing one edit, swapped names and multi-word names.

    ``lines`` holds unparsed ``line_text``. Matching runs on distinct texts and names, and only the
    matches are joined back to their lines and orders.
    """
    orders = stage(report.select(*KEY_FIELDS, "test_result"), "orders")
    name_variants = array(
        fold_text(full_name()), fold_text(full_name("last_name", "first_name"))
    )
    names = (
        orders.select(*NAME_FIELDS)
        .distinct()
        .withColumn("spelling", explode(name_variants))
    )
    lines = lines.withColumn("line_text", fold_text(col("line_text"))).filter(
        "line_text != ''"
    )

    matches = (
        equi_join(
            join_within_one_edit(lines, "line_text", names, "spelling"),
            names,
            ["spelling"],
        )
        .groupBy("line_text", *NAME_FIELDS)
        .agg(F.min("edit_distance").alias("edit_distance"))
    )
    results = many_to_many_join(
        orders, stage(equi_join(lines, matches, ["line_text"]), "matches"), NAME_FIELDS
    )
    return results.select(
        "list_id", "line_no", *KEY_FIELDS, "test_result", "edit_distance"
    )


def suggest_roster_names(cleaned_df: DataFrame) -> DataFrame:
    """Suggest roster names for unmatched report names, allowing one edit or a first/last swap."""
    roster = stage(get_named_people(cleaned_df, NAME_FIELDS), "roster")
    order_counts = (
        get_reportable_orders(cleaned_df, KEY_FIELDS).groupBy(*NAME_FIELDS).count()
    )
    unmatched = stage(
        anti_join(order_counts, roster, NAME_FIELDS), "unmatched"
    ).withColumn("own", full_name())
    candidates = roster.select(*NAME_FIELDS, full_name()).toDF(
        "its_first", "its_last", "other"
    )

    fuzzy_matches = join_within_one_edit(unmatched, "own", candidates, "other")
    # Recheck first and last names separately: either can contain the space used as the separator.
    edit_distances = [
        levenshtein("first_name", "its_first", 1),
        levenshtein("last_name", "its_last", 1),
    ]
    typo_matches = (
        fuzzy_matches.join(unmatched, "own")
        .join(candidates, "other")
        .filter((least(*edit_distances) == 0) & (greatest(*edit_distances) == 1))
        .withColumn("reason", lit("one_edit"))
    )
    is_swapped = expr("first_name = its_last AND last_name = its_first")
    swapped_matches = unmatched.join(candidates, is_swapped).withColumn(
        "reason", lit("swapped")
    )
    return typo_matches.unionByName(
        swapped_matches, allowMissingColumns=True
    ).selectExpr(
        *NAME_FIELDS,
        "its_first AS person_first_name",
        "its_last AS person_last_name",
        "reason",
        "count AS order_count",
    )
