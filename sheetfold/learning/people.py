"""Model-based entity resolution that separates people with the same name and links misspellings.

Identical records are deduplicated into one profile. Profiles are grouped by blocking key and
compared pairwise within each block. An oversized block, such as a placeholder name's, is split by
substrings of other fields until its sub-blocks are small, and by their one-edit signatures, so the
work per profile stays bounded. Each profile then links only to its best match, which is always a
more complete profile. A sparse record that matches two people can therefore link to one of them but
never merge the two.
"""

from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode_outer,
    isnotnull,
    left,
    levenshtein,
    lit,
    posexplode,
    right,
    sha2,
    sort_array,
    struct,
    substring,
    substring_index,
    to_json,
    when,
    xxhash64,
)

from sheetfold.functions.text import full_name, build_composite_key
from sheetfold.functions.wide import count_matching_fields, pack_fields
from sheetfold.learning.matching import (
    CONSERVATIVE_MATCHER,
    PROFILE_FIELDS,
    Matcher,
    profile,
)
from sheetfold.operators.clean import person_rows
from sheetfold.operators.components import with_component
from sheetfold.operators.joins import shuffle_join
from sheetfold.operators.merge import consolidate, enrich_orders
from sheetfold.operators.near_text import compute_edit_signatures
from sheetfold.plans.report import get_reportable_orders
from sheetfold.schema import FIELDS, NAME_FIELDS, ORDER_ID, exclude_fields
from sheetfold.storage.scratch import stage

_CONTACTS = ("phone", "email", "street_1")

# Two records for the same person nearly always share at least one of these blocking keys, where
# "names" is the first and last name in either order. The longer keys keep two records in the same
# block when a shorter key's block is oversized.
BLOCKS = (
    ("names",),
    *[(contact,) for contact in _CONTACTS],
    *product(("names", *NAME_FIELDS), ("date_of_birth", *_CONTACTS, "zip")),
    *product(("date_of_birth",), _CONTACTS),
)

# A block with more profiles than this is split.
CROWD = 24

_DETAILS = exclude_fields(PROFILE_FIELDS, *NAME_FIELDS)


def _with_profile(records: DataFrame) -> DataFrame:
    """Add each record's ``profile``, and ``node`` as the profile's ID."""
    profiled = records.withColumn("profile", profile(pack_fields(PROFILE_FIELDS)))
    return profiled.withColumn("node", substring(sha2(to_json("profile"), 256), 1, 32))


def _has_supporting_match() -> Column:
    """Check whether two profiles have nearly the same name or share a contact field.

    Manual reviewers only see pairs that already look similar, so the matcher trusts a matching
    first name and birth date. Among millions of people, those alone can match by chance.
    """
    name_a, name_b = (
        full_name(f"{side}.first_name", f"{side}.last_name") for side in "ab"
    )
    return (
        (levenshtein(name_a, name_b, 2) >= 0)
        | (name_a == full_name("b.last_name", "b.first_name"))
        | (count_matching_fields("a.{c} = b.{c}", _CONTACTS) > 0)
    )


def _completeness_rank() -> Column:
    """Build a sort key that orders profiles by completeness."""
    return struct(
        col("profile.date_of_birth").isNotNull().alias("born"),
        count_matching_fields("profile.{c} IS NOT NULL", PROFILE_FIELDS).alias(
            "fields"
        ),
        "node",
    ).alias("rank")


def _assign_initial_blocks(profiles: DataFrame) -> DataFrame:
    """Return one row per profile and ``block``, with the profile's ``rank``."""
    profile_col = col("profile")
    names = [profile_col[field] for field in NAME_FIELDS]
    columns = {field: [profile_col[field]] for field in PROFILE_FIELDS}
    columns["names"] = [sort_array(array(*names))[i] for i in range(len(names))]
    keys = [
        [column for field in block for column in columns[field]] for block in BLOCKS
    ]
    block_ids = [
        when(concat(*key_cols).isNotNull(), xxhash64(lit(key_index), *key_cols))
        for key_index, key_cols in enumerate(keys)
    ]
    keyed = profiles.select(array(*block_ids).alias("blocks"), _completeness_rank())
    return keyed.select(explode_outer("blocks").alias("block"), "rank").filter(
        "block IS NOT NULL"
    )


def _parts() -> Column:
    """Build sub-blocking keys from the prefix and suffix of each non-name field.

    A typo usually affects only one of the two.
    """
    values = [substring_index(f"profile.{field}", "@", 1) for field in _DETAILS]
    affixes = [extract(value, lit(5)) for value in values for extract in (left, right)]
    return array(*affixes).alias("parts")


def _pair_within_blocks(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the candidate pairs and the members of oversized blocks.

    Small blocks yield all pairs. Oversized blocks pair each member only with the top-ranked one.
    """
    blocks = members.groupBy("block").agg(
        count("*").alias("size"), F.max("rank").alias("top")
    )
    members = stage(
        shuffle_join(members, blocks.filter("size > 1"), ["block"]), "blocks"
    )
    small = members.filter(col("size") <= CROWD)
    oversized = members.filter(col("size") > CROWD)
    ranks = small.select("block", "rank")
    small_pairs = ranks.join(ranks.toDF("block", "top").hint("merge"), "block")
    pairs = small_pairs.unionByName(oversized.select(*small_pairs.columns))
    return (
        pairs.filter("rank < top").selectExpr("rank.node", "top.node AS leader"),
        oversized,
    )


def _find_similar_name_pairs(profiles: DataFrame) -> DataFrame:
    """Find pairs by blocking on one-edit name signatures, so no other field has to match.

    Signatures unique to one name all cover the same profiles, so they collapse into one block.
    """
    name = concat("profile.first_name", lit(" "), "profile.last_name")
    named = profiles.select(_completeness_rank(), name.alias("name")).filter(
        "name IS NOT NULL"
    )
    signatures = compute_edit_signatures(named, "name", [0, 1])
    shared = (
        signatures.groupBy("_signature")
        .agg(count("*").alias("names"))
        .filter("names > 1")
    )
    blocks = signatures.join(shared.hint("merge"), "_signature", "left").selectExpr(
        "name", "if(names IS NULL, xxhash64(name), _signature) AS block"
    )
    return _pair_within_blocks(
        shuffle_join(named, stage(blocks.distinct(), "names"), ["name"]).drop("name")
    )[0]


def _filter_matching_pairs(
    pairs: DataFrame, profiles: DataFrame, matcher: Matcher
) -> DataFrame:
    """Return the ``node`` and ``leader`` pairs classified as matches, with their ``score``."""
    for join_key, side in {"node": "a", "leader": "b"}.items():
        pairs = shuffle_join(
            pairs, profiles.select("node", "profile").toDF(join_key, side), [join_key]
        )
    scored = pairs.filter(_has_supporting_match()).select(
        "node", "leader", matcher.score().alias("score")
    )
    return scored.filter("score >= 0.5")


def _find_one_edit_pairs(oversized: DataFrame) -> DataFrame:
    """Find pairs by splitting oversized blocks on each non-name field's one-edit signatures."""
    field_values = oversized.select(
        "block",
        "rank",
        posexplode(array(*[f"profile.{field}" for field in _DETAILS])).alias(
            "at", "detail"
        ),
    )
    non_null = field_values.filter("detail IS NOT NULL")
    signatures = compute_edit_signatures(
        non_null, "detail", [0, 1], keep=["block", "rank", "at"]
    )
    return _pair_within_blocks(
        signatures.selectExpr("xxhash64(block, at, _signature) AS block", "rank")
    )[0]


def generate_candidate_pairs(
    profiles: DataFrame, matcher: Matcher = CONSERVATIVE_MATCHER
) -> DataFrame:
    """Pair each ``node`` with every more complete ``leader`` that shares a small block with it.

    An oversized block is split once on each sub-blocking key after those already used, so two of
    its profiles stay together in every sub-block whose keys they share. A typo can corrupt the only
    key that distinguishes a pair from the rest, so the block is also split on one-edit signatures.
    Most of those pairs are similar by chance, and are returned only if ``matcher`` accepts them.
    Members of any oversized block are also paired with its most complete profile.
    """
    block_pairs, oversized = _pair_within_blocks(_assign_initial_blocks(profiles))
    pair_dfs = [block_pairs, _find_similar_name_pairs(profiles)]
    if not oversized.isEmpty():
        members = oversized.select("*", "rank.node")
        profile_lookup = profiles.select("node", "profile")
        oversized = stage(shuffle_join(members, profile_lookup, ["node"]), "crowded")
        fuzzy_pairs = _find_one_edit_pairs(oversized).distinct()
        pair_dfs.append(
            _filter_matching_pairs(fuzzy_pairs, profiles, matcher).drop("score")
        )
        oversized = oversized.select("block", "rank", "size", _parts())
    while not oversized.isEmpty():
        exploded = oversized.select("*", posexplode("parts").alias("at", "part"))
        members = exploded.filter("part IS NOT NULL").selectExpr(
            "xxhash64(block, at, part) AS block",
            "rank",
            "slice(parts, at + 2, size(parts)) AS parts",
            "size AS outer_size",
        )
        block_pairs, oversized = _pair_within_blocks(members)
        pair_dfs.append(block_pairs)
        # Splitting a sub-block as large as its parent would only duplicate its sibling sub-blocks.
        oversized = oversized.filter("size != outer_size")
    return reduce(DataFrame.union, pair_dfs).distinct()


def _select_best_matches(profiles: DataFrame, matcher: Matcher) -> DataFrame:
    """Return an edge from each profile to its highest-scoring match, if it has one."""
    return (
        _filter_matching_pairs(
            generate_candidate_pairs(profiles, matcher), profiles, matcher
        )
        .groupBy("node")
        .agg(F.max(struct("score", "leader")).alias("best"))
        .select("node", "best.leader")
    )


def resolve_people(profiles: DataFrame, matcher: Matcher) -> DataFrame:
    """Assign a ``person_id`` to each distinct profile ``node``.

    A name-only profile gives the matcher nothing to score. It links to the person with that name
    if there is exactly one, and otherwise gets its own ID.
    """
    profiles = profiles.withColumn(
        "name", build_composite_key(*[f"profile.{field}" for field in NAME_FIELDS])
    )
    is_name_only = count_matching_fields("profile.{c} IS NOT NULL", _DETAILS) == 0
    detailed = profiles.filter(~is_name_only)
    nodes = detailed.select("node", "name").hint("merge")
    resolved = with_component(nodes, _select_best_matches(detailed, matcher))

    person_by_name = resolved.groupBy("name").agg(
        when(F.min("component") == F.max("component"), F.min("component")).alias("sole")
    )
    name_only = profiles.filter(is_name_only).join(
        person_by_name.hint("merge"), "name", "left"
    )
    return resolved.selectExpr("node", "component AS person_id").unionByName(
        name_only.selectExpr("node", "coalesce(sole, node) AS person_id")
    )


def build_resolved_people_report(cleaned: DataFrame, matcher: Matcher) -> DataFrame:
    """Build the report, enriching each order from the roster rows of its resolved ``person_id``.

    ``person_matched`` indicates whether that person has a roster row. Orders keep their own names.
    """
    orders = stage(_with_profile(get_reportable_orders(cleaned)), "orders")
    rosters = stage(_with_profile(person_rows(cleaned)), "rosters")
    profiles = (
        orders.select("node", "profile")
        .union(rosters.select("node", "profile"))
        .distinct()
    )
    person_ids = stage(resolve_people(stage(profiles, "profiles"), matcher), "people")

    rosters = shuffle_join(rosters, person_ids, ["node"])
    people = consolidate(rosters, ["person_id"], exclude_fields(FIELDS, ORDER_ID))
    report = enrich_orders(
        shuffle_join(orders, person_ids, ["node"]),
        people.withColumn("found", lit(True)).hint("merge"),
        ["person_id"],
    )
    return report.select(
        *FIELDS, "person_id", isnotnull("found").alias("person_matched")
    )
