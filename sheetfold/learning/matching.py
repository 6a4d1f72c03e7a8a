"""Record linkage: predict whether two records are the same person, using clerical review labels.

Each field of a pair is assigned a comparison level such as 'same', 'near' or 'differs', and a
logistic regression weights the levels. All comparisons are symmetric, and nulls match no level.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull, lit, ltrim, struct, when

from sheetfold.functions.dates import parse_date
from sheetfold.functions.text import (
    fold_text,
    has_digit,
    is_present,
    null_if_empty,
    normalize_phone,
)
from sheetfold.schema import NAME_FIELDS
from sheetfold.storage.scratch import stage
from sheetfold.storage.versions import publish

PROFILE_FIELDS = (*NAME_FIELDS, "date_of_birth", "phone", "email", "zip", "street_1")

# SQL predicates comparing profiles ``a`` and ``b``. Each becomes a binary model feature.
_COMPARISON_LEVELS = {
    "same": "a.{0} = b.{0}",
    "near": "levenshtein(a.{0}, b.{0}, 2) = 1",
    "two_edits": "levenshtein(a.{0}, b.{0}, 2) = 2",
    "differs": "levenshtein(a.{0}, b.{0}, 2) < 0",
}
MATCH_FEATURES = {
    f"{field}_{level}": condition.format(field)
    for field in PROFILE_FIELDS
    for level, condition in _COMPARISON_LEVELS.items()
} | {
    "names_swapped": "a.first_name = b.last_name OR a.last_name = b.first_name",
    "first_name_shortened": (
        "a.first_name != b.first_name "
        "AND (startswith(a.first_name, b.first_name) OR startswith(b.first_name, a.first_name))"
    ),
    "first_name_and_birth": "a.first_name = b.first_name AND a.date_of_birth = b.date_of_birth",
}


def profile(record: Column) -> Column:
    """Build a struct of normalized ``PROFILE_FIELDS``. Missing or invalid values become null."""
    normalized = {
        field: when(is_present(record[field]), null_if_empty(fold_text(record[field])))
        for field in PROFILE_FIELDS
    }
    normalized |= {
        "date_of_birth": parse_date(record["date_of_birth"]).cast("string"),
        "phone": normalize_phone(record["phone"]),
        "email": when(record["email"].contains("@"), normalized["email"]),
        "zip": when(has_digit(record["zip"]), ltrim(normalized["zip"], lit("0"))),
        "street_1": when(has_digit(record["street_1"]), normalized["street_1"]),
    }
    return struct(*[value.alias(field) for field, value in normalized.items()])


def with_profiles(pairs: DataFrame) -> DataFrame:
    """Add the normalized profiles of ``record_a`` and ``record_b`` as columns ``a`` and ``b``."""
    return pairs.withColumns({side: profile(col(f"record_{side}")) for side in "ab"})


@dataclass(frozen=True)
class Matcher:
    """Logistic regression match model holding the log-odds weights for ``MATCH_FEATURES``."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(cls, pairs: DataFrame) -> "Matcher | None":
        """Train on pairs with a ``same_person`` label. Return None unless both classes are present.

        Pairs with identical features are aggregated into weighted rows first, so the table scanned
        in each iteration is bounded by the number of level combinations, not the number of pairs.
        """
        labelled_pairs = pairs.filter("same_person IS NOT NULL")
        if labelled_pairs.select("same_person").distinct().count() < 2:
            return None
        feature_exprs = [
            f"if({condition}, 1, 0) AS {name}"
            for name, condition in MATCH_FEATURES.items()
        ]
        patterns = with_profiles(labelled_pairs).selectExpr(
            "double(same_person) AS label", *feature_exprs
        )
        counts = (
            patterns.groupBy(*patterns.columns)
            .count()
            .sortWithinPartitions(*patterns.columns)
        )
        assembler = VectorAssembler(
            inputCols=list(MATCH_FEATURES), outputCol="features"
        )
        classifier = LogisticRegression(weightCol="count", regParam=0.003, maxIter=30)
        model = classifier.fit(assembler.transform(stage(counts, "patterns")))
        return cls(
            model.intercept,
            dict(zip(MATCH_FEATURES, model.coefficients.toArray().tolist())),
        )

    def score(self) -> Column:
        """Return the probability that profiles ``a`` and ``b`` are the same person."""
        terms = [
            f"if({MATCH_FEATURES[name]}, {weight:.6f}D, 0D)"
            for name, weight in self.weights.items()
        ]
        return expr(f"1 / (1 + exp(-({self.intercept:.6f}D + {' + '.join(terms)})))")


# Fallback until both matches and non-matches are labelled. Requires equal names and dates of birth.
CONSERVATIVE_MATCHER = Matcher(
    -5.0, {f"{field}_same": 2.0 for field in (*NAME_FIELDS, "date_of_birth")}
)


def score_pairs(pairs: DataFrame, holdout_start: datetime) -> DataFrame:
    """Score all pairs with a matcher trained only on labelled pairs queued before ``holdout_start``."""
    split = (
        when(isnull("same_person"), "unreviewed")
        .when(col("queued_at") < holdout_start, "train")
        .otherwise("test")
    )
    pairs = pairs.withColumn("split", split)
    matcher = Matcher.fit(pairs.filter("split = 'train'"))
    score = matcher.score() if matcher else lit(None).cast("double")
    return (
        with_profiles(pairs)
        .select("pair_id", "split", "same_person", score.alias("match_score"))
        .withColumn("predicted_same", col("match_score") >= 0.5)
    )


def compute_holdout_metrics(scores: DataFrame) -> DataFrame:
    """Return a single row with the precision, recall and accuracy on the holdout pairs."""
    true_positives = "count_if(predicted_same AND same_person)"
    return scores.filter("split = 'test'").selectExpr(
        "count(*) AS pairs",
        f"try_divide({true_positives}, count_if(predicted_same)) AS precision",
        f"try_divide({true_positives}, count_if(same_person)) AS recall",
        "try_divide(count_if(predicted_same = same_person), count(*)) AS accuracy",
    )


def run_pair_scoring(
    pairs: DataFrame, holdout_start: datetime, output_path: str
) -> DataFrame:
    """Publish all pair scores to ``scores`` and the holdout metrics to ``quality``."""
    scores = publish(score_pairs(pairs, holdout_start), f"{output_path}/scores")
    publish(compute_holdout_metrics(scores), f"{output_path}/quality")
    return scores
