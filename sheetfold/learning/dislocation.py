"""Detect misaligned rows, whose values are in the wrong columns.

Most values are in the correct column, so each field's distribution can be learned from the data
itself. A cell's fit score is the pointwise mutual information (PMI) of its value category and its
field, i.e. the log ratio of observed to expected frequency. For example, a phone number scores high
in the phone column and very low in the birth date column.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnull,
    least,
    length,
    lit,
    log,
    lower,
    struct,
    when,
    xxhash64,
)

from sheetfold.functions.shapes import outline
from sheetfold.functions.text import has_digit, strip
from sheetfold.functions.wide import unpivot_non_null_cells
from sheetfold.operators.joins import equi_join
from sheetfold.operators.ordered import with_row_number_and_previous_values
from sheetfold.schema import FIELDS
from sheetfold.storage.scratch import stage

# A word that appears in at least this many cells gets its own category.
MIN_WORD_COUNT = 20

# A cell is unusual if its category is 3x rarer in its field than expected, and a misfit at 10x.
UNUSUAL_FIT_THRESHOLD = -math.log(3)
MISFIT_THRESHOLD = -math.log(10)

# Longer values get separate categories, which distinguishes free-text notes from names.
_LONG_TEXT_LENGTH = 30

# Smoothing pseudocount for the prior that category and field are independent. It keeps scores for
# rare categories close to zero.
_PRIOR_CELLS = 5


def _with_value_features(cells: DataFrame) -> DataFrame:
    text = lower(strip(col("cell_value")))
    word_hash = when(~has_digit("cell_value"), xxhash64(lit("word"), text))
    format_hash = xxhash64(outline(text), length(text) > _LONG_TEXT_LENGTH)
    return cells.withColumns({"word": word_hash, "outline": format_hash})


class CellModel:
    """Distribution of value categories across fields, learned from ``field_name`` and ``cell_value``.

    A value's category (``value_kind``) is the value itself if it is a frequent word, and otherwise
    its format mask (see ``outline``).
    """

    def __init__(self, cells: DataFrame):
        counts = stage(
            _with_value_features(cells)
            .groupBy("field_name", "word", "outline")
            .count(),
            "forms",
        )
        word_counts = (
            counts.groupBy("word").agg(F.sum("count").alias("word_cells")).dropna()
        )
        self._words = stage(
            word_counts.filter(col("word_cells") >= MIN_WORD_COUNT), "words"
        )

        total_cells = counts.select(F.sum("count")).scalar()
        field_stats = counts.groupBy("field_name").agg(F.sum("count").alias("cells"))
        field_stats = field_stats.select(
            "field_name", (col("cells") / total_cells).alias("chance")
        )
        grouped_counts = self._with_kind(counts).groupBy("value_kind", "field_name")
        category_stats = (
            grouped_counts.agg(F.sum("count").alias("cells"))
            .join(field_stats, "field_name")
            .groupBy("value_kind")
            .agg(
                F.sum("cells").alias("kind_cells"),
                F.max(struct("cells", "field_name"))["field_name"].alias(
                    "likely_field"
                ),
                expr(
                    "map_from_entries(collect_list((field_name, cells / chance))) AS weights"
                ),
            )
        )
        self._kinds = stage(category_stats, "kinds")

    def _with_kind(self, features_df: DataFrame) -> DataFrame:
        category = when(isnull("word_cells"), col("outline")).otherwise(col("word"))
        return equi_join(features_df, self._words, ["word"], "left").withColumn(
            "value_kind", category
        )

    def recall(self, cells: DataFrame) -> DataFrame:
        """Join each ``cell_value`` to the category statistics that ``fit_in`` requires."""
        joined_df = equi_join(
            self._with_kind(_with_value_features(cells)),
            self._kinds,
            ["value_kind"],
            "left",
        )
        return joined_df.select(*cells.columns, "kind_cells", "weights", "likely_field")

    @staticmethod
    def fit_in(field: Column) -> Column:
        """Score how well a cell from ``recall`` fits the given field. Unseen categories score 0."""
        weight = coalesce(col("weights")[field], lit(0.0))
        return log(
            (weight + _PRIOR_CELLS) / (coalesce("kind_cells", lit(0)) + _PRIOR_CELLS)
        )

    def judge(self, cells: DataFrame) -> DataFrame:
        """Add each cell's ``fit`` score for its current field and its category's ``likely_field``."""
        fit_score = self.fit_in(col("field_name")).alias("fit")
        return self.recall(cells).select(*cells.columns, fit_score, "likely_field")


def to_exact_decimal(score: Column) -> Column:
    """Cast a fit score to decimal so that sums do not depend on aggregation order."""
    return score.cast("decimal(8, 4)")


def rank_misaligned_rows(cleaned_df: DataFrame) -> DataFrame:
    """Rank all non-empty records by anomaly score, highest first.

    ``anomaly_score`` is the absolute sum of the negative fit scores. Rows with ``misfit_cells`` also
    report their ``worst_field``, its value and the most likely field for that value.
    """
    row_key = ["sheet_seq", "row_no"]
    cells = unpivot_non_null_cells(cleaned_df, row_key, FIELDS)
    fit_score = col("fit")
    misfit = when(
        fit_score < MISFIT_THRESHOLD,
        struct("fit", "field_name", "cell_value", "likely_field"),
    )
    row_scores = (
        CellModel(cells)
        .judge(cells)
        .groupBy(*row_key)
        .agg(
            F.sum(to_exact_decimal(least(fit_score, lit(0.0)))).alias("strain"),
            count(misfit).cast("int").alias("misfit_cells"),
            F.min(misfit).alias("worst"),
        )
    )
    return with_row_number_and_previous_values(
        row_scores, [], ["strain", *row_key], "anomaly_rank"
    ).selectExpr(
        *row_key,
        "anomaly_rank",
        "double(-strain) AS anomaly_score",
        "misfit_cells",
        "worst.field_name AS worst_field",
        "worst.cell_value AS worst_value",
        "worst.likely_field",
    )
