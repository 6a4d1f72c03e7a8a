"""Entity resolution: cluster the name variants of a person and the members of a household."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    struct,
    when,
)

from sheetfold.functions.text import has_digit, normalize_phone, build_composite_key
from sheetfold.functions.wide import count_matching_fields, build_aliased_field_exprs
from sheetfold.operators.clean import has_full_name, person_rows
from sheetfold.operators.components import build_shared_value_edges, with_component
from sheetfold.operators.joins import equi_join
from sheetfold.operators.merge import (
    Precedence,
    enrich_orders,
    deduplicate_per_sheet,
    top_ranked_values,
)
from sheetfold.plans.analysis import outcome
from sheetfold.plans.report import get_named_people, get_reportable_orders
from sheetfold.schema import FIELDS, KEY_FIELDS, NAME_FIELDS, exclude_fields
from sheetfold.storage.scratch import stage

IDENTIFIERS = ("patient_id", "ins_id")

# A larger cluster of names with shared IDs suggests a copy-paste error rather than one person.
MAX_NAMES_PER_PERSON = 5


def _with_name_components(
    names: DataFrame, records: DataFrame, match_keys: dict[str, Column]
) -> DataFrame:
    """Add a connected ``component`` ID that groups names linked transitively by match keys."""
    key_values = array(
        *[concat(lit(f"{key_type}:"), value) for key_type, value in match_keys.items()]
    )
    node_values = records.select(
        build_composite_key(*NAME_FIELDS).alias("node"),
        explode(key_values).alias("value"),
    )
    return with_component(
        names.withColumn("node", build_composite_key(*NAME_FIELDS)),
        build_shared_value_edges(node_values),
    )


def identity_clusters(cleaned_df: DataFrame) -> DataFrame:
    """Cluster full names by shared ``IDENTIFIERS``; the most frequent name labels each cluster."""
    name_id_counts = (
        cleaned_df.filter(has_full_name()).groupBy(*NAME_FIELDS, *IDENTIFIERS).count()
    )
    name_id_counts = stage(name_id_counts, "sightings")
    name_counts = name_id_counts.groupBy(*NAME_FIELDS).agg(F.sum("count").alias("rows"))
    match_keys = {field: when(has_digit(field), col(field)) for field in IDENTIFIERS}
    members = _with_name_components(name_counts, name_id_counts, match_keys)
    clusters = members.groupBy("component").agg(
        F.min(struct(-col("rows"), *NAME_FIELDS)).alias("head"),
        count("*").alias("cluster_size"),
    )
    return equi_join(members, clusters, ["component"]).selectExpr(
        *NAME_FIELDS,
        "head.first_name AS cluster_first_name",
        "head.last_name AS cluster_last_name",
        "cluster_size",
    )


def build_identity_report(cleaned_df: DataFrame) -> DataFrame:
    """Build the report, filling remaining nulls from person records in the same identity cluster.

    The record seen first on a roster takes precedence. ``extra_fields`` counts the nulls filled.
    """
    detail_fields = exclude_fields(FIELDS, *KEY_FIELDS)
    cluster_keys = ["cluster_first_name", "cluster_last_name"]
    clustered_names = identity_clusters(cleaned_df)
    aliases = stage(
        clustered_names.filter(col("cluster_size").between(2, MAX_NAMES_PER_PERSON)),
        "aliases",
    )
    people = stage(
        deduplicate_per_sheet(person_rows(cleaned_df), NAME_FIELDS)
        .groupBy(*NAME_FIELDS)
        .agg(
            *top_ranked_values(detail_fields),
            F.min(struct("sheet_seq", "row_no")).alias("first_row"),
        ),
        "people",
    )
    fallback_struct = struct(
        *top_ranked_values(detail_fields, Precedence(("first_row",)))
    ).alias("donated")
    fallbacks_by_cluster = (
        equi_join(people, aliases, NAME_FIELDS)
        .groupBy(*cluster_keys)
        .agg(fallback_struct)
    )
    fallbacks_by_name = aliases.join(fallbacks_by_cluster, cluster_keys).select(
        *NAME_FIELDS, "donated"
    )

    # Join the two small tables first so that the orders are joined only once.
    report = enrich_orders(
        get_reportable_orders(cleaned_df),
        people.join(fallbacks_by_name, list(NAME_FIELDS), "full"),
    )
    filled_count = count_matching_fields(
        "{c} IS NULL AND donated.{c} IS NOT NULL", detail_fields
    )
    filled_df = report.withColumn("extra_fields", filled_count).selectExpr(
        *KEY_FIELDS,
        *build_aliased_field_exprs("coalesce({c}, donated.{c})", detail_fields),
        "extra_fields",
    )
    return filled_df.select(*FIELDS, "extra_fields")


def build_household_groups(cleaned_df: DataFrame) -> DataFrame:
    """Group people on rosters by shared phone or address, and count positive tests per group."""
    person_fields = [*NAME_FIELDS, "test_result", "phone", "street_1", "zip"]
    people = stage(get_named_people(cleaned_df, person_fields), "people")
    result_counts = (
        get_reportable_orders(cleaned_df).groupBy(*NAME_FIELDS, "test_result").count()
    )
    positive_counts = (
        enrich_orders(result_counts, people)
        .filter(outcome(col("test_result")) == "positive")
        .groupBy(*NAME_FIELDS)
        .agg(F.sum("count").alias("count"))
    )
    match_keys = {
        "phone": normalize_phone(col("phone")),
        "address": when(
            has_digit("street_1") & has_digit("zip"),
            build_composite_key("street_1", "zip"),
        ),
    }
    members = _with_name_components(people.select(*NAME_FIELDS), people, match_keys)
    households = (
        members.join(positive_counts, list(NAME_FIELDS), "left")
        .groupBy("component")
        .agg(
            F.min(struct(*NAME_FIELDS)).alias("head"),
            count("*").alias("household_size"),
            coalesce(F.sum("count"), lit(0)).alias("positive_orders"),
        )
    )
    return equi_join(members, households, ["component"]).selectExpr(
        *NAME_FIELDS,
        "head.first_name AS household_first_name",
        "head.last_name AS household_last_name",
        "household_size",
        "positive_orders",
    )
