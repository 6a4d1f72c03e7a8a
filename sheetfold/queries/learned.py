"""Queries that train ML models and apply them to the input tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sheetfold.learning.dislocation import rank_misaligned_rows
from sheetfold.learning.headers import run_header_mapping, suggest_aliases
from sheetfold.learning.matching import CONSERVATIVE_MATCHER, Matcher, run_pair_scoring
from sheetfold.learning.people import build_resolved_people_report
from sheetfold.learning.repair import build_repaired_report, run_repair
from sheetfold.queries.dataset import Dataset
from sheetfold.storage.scratch import new_scratch_path

# Models are trained on data before these cutoffs and evaluated on later data.
SHEETS_HOLDOUT_START = datetime(2021, 5, 1, tzinfo=UTC)
PAIRS_HOLDOUT_START = datetime(2021, 6, 1, tzinfo=UTC)


def learned_header_mapping(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the field for each sheet column from its cell values."""
    dataset = Dataset(spark, sf_dir)
    output = new_scratch_path(spark, "headers")
    rows = dataset.table("sheet_rows")
    return run_header_mapping(rows, dataset.catalog(), SHEETS_HOLDOUT_START, output)


def suggested_aliases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Suggest a marker for each header missing from the standard catalog, based on cell values."""
    return suggest_aliases(learned_header_mapping(spark, sf_dir))


def learned_person_matching(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the match probability for each pair of person records in the review queue."""
    pairs = Dataset(spark, sf_dir).table("reviewed_pairs")
    return run_pair_scoring(
        pairs, PAIRS_HOLDOUT_START, new_scratch_path(spark, "pairs")
    )


def learned_person_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate people with a matcher and build the report with each order's ``person_id``.

    ``matcher`` is 'learned', or 'cautious' if the reviewed pairs do not include both label classes.
    """
    dataset = Dataset(spark, sf_dir)
    trained_matcher = Matcher.fit(dataset.table("reviewed_pairs"))
    report = build_resolved_people_report(
        dataset.cleaned(), trained_matcher or CONSERVATIVE_MATCHER
    )
    return report.withColumn(
        "matcher", lit("learned" if trained_matcher else "cautious")
    )


def learned_row_anomalies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank records by the likelihood that their values are in the wrong columns."""
    return rank_misaligned_rows(Dataset(spark, sf_dir).cleaned())


def repair_shifted_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Realign shifted cells and label each raw sheet row as intact, repaired or doubtful."""
    dataset = Dataset(spark, sf_dir)
    return run_repair(
        dataset.table("sheet_rows"),
        dataset.catalog(),
        new_scratch_path(spark, "repair"),
    )


def repaired_sheets_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the report from raw sheets after realigning cells and detecting embedded header rows."""
    return build_repaired_report(
        repair_shifted_rows(spark, sf_dir), Dataset(spark, sf_dir).catalog()
    )
