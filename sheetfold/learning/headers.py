"""Predict the field for a column with an unknown header from its cell values.

Each column is represented by the normalized frequencies of its cell features, such as format masks,
suffixes and common values. A multinomial logistic regression is trained on the columns whose header
is in the catalog. Headers, paths and sheet names are never used as features.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    expr,
    from_json,
    get,
    isnull,
    length,
    lower,
    min_by,
    pmod,
    posexplode,
    sort_array,
    struct,
    substring,
    to_json,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from sheetfold.functions.shapes import outline
from sheetfold.functions.text import has_digit, is_present, strip
from sheetfold.functions.wide import (
    build_field_exprs,
    string_array_literal,
    string_map_literal,
)
from sheetfold.operators.align import SHEET_KEY
from sheetfold.operators.joins import shuffle_join
from sheetfold.sources.catalog import Catalog
from sheetfold.storage.scratch import stage
from sheetfold.storage.versions import publish

COLUMN_KEY = (*SHEET_KEY, "column_no")

# Number of buckets for feature hashing, which bounds the feature vector's size regardless of how
# many rows the column has.
NUM_FEATURES = 8_192


def _extract_cell_features(text: Column) -> dict[str, Column]:
    return {
        "outline": outline(text),
        "word": when(~has_digit(text), text),
        "start": substring(text, 1, 3),
        "initial": concat(substring(text, 1, 1), length(text).cast("string")),
        "ending": when(~has_digit(substring(text, -2, 2)), substring(text, -2, 2)),
    }


def _with_hash(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``_hash`` as a leading grouping key; it sorts faster than paths with a common prefix."""
    return df.withColumn("_hash", xxhash64(*keys))


def build_column_features(rows: DataFrame) -> DataFrame:
    """Return one row per non-empty sheet column, with normalized feature counts as ``features``."""
    cells = rows.select(*SHEET_KEY, posexplode("cells").alias("place", "cell"))
    # Project the text and its features as columns so Spark does not recompute them at every use.
    normalized_cells = cells.filter(is_present(col("cell"))).select(
        *SHEET_KEY,
        (col("place") + 1).alias("column_no"),
        lower(strip(col("cell"))).alias("text"),
    )
    # One shuffle serves both aggregations and spreads a long sheet's columns across partitions.
    keys = ["_hash", *COLUMN_KEY]
    feature_exprs = _extract_cell_features(col("text"))
    partitioned_df = _with_hash(normalized_cells, COLUMN_KEY).repartition("_hash")
    stack_expr = f"stack({len(feature_exprs)}, {', '.join(build_field_exprs('{name}, {c}', feature_exprs))}) AS (kind, trait)"
    cell_features = partitioned_df.withColumns(feature_exprs).selectExpr(
        *keys, stack_expr
    )
    feature_index = pmod(xxhash64("kind", "trait"), NUM_FEATURES).alias("feature")
    counts = (
        cell_features.filter("trait IS NOT NULL").groupBy(*keys, feature_index).count()
    )
    column_features = counts.groupBy(*keys).agg(
        sort_array(collect_list(struct("feature", "count"))).alias("traits")
    )
    # A JSON round trip is the only way to build a sparse vector from arrays without leaving the JVM.
    sparse_struct = expr(
        f"struct(struct(0 AS type, {NUM_FEATURES} AS size, traits.feature AS indices, "
        "traits.count AS values) AS counts)"
    )
    vector = from_json(to_json(sparse_struct), StructType().add("counts", VectorUDT()))[
        "counts"
    ]
    vectors_df = column_features.select(*COLUMN_KEY, vector.alias("counts"))
    return (
        Normalizer(inputCol="counts", outputCol="features")
        .transform(vectors_df)
        .drop("counts")
    )


def _build_labelled_columns(
    rows: DataFrame, catalog: Catalog, holdout_start: datetime
) -> DataFrame:
    rows = rows.dropna(subset=SHEET_KEY)
    first_row = min_by(struct("received_at", "headers"), "row_no").alias("top")
    sheet_metadata = (
        _with_hash(rows, SHEET_KEY)
        .groupBy("_hash", *SHEET_KEY)
        .agg(first_row)
        .drop("_hash")
    )
    split = (
        when(isnull("known_marker"), "unknown")
        .when(col("top.received_at") < holdout_start, "train")
        .otherwise("test")
    )
    return (
        shuffle_join(build_column_features(rows), sheet_metadata, SHEET_KEY)
        .withColumn("header_text", try_element_at("top.headers", "column_no"))
        .withColumn(
            "known_marker", string_map_literal(catalog.markers)[col("header_text")]
        )
        .select(
            *COLUMN_KEY, "header_text", "known_marker", split.alias("split"), "features"
        )
    )


def predict_markers(
    rows: DataFrame, catalog: Catalog, holdout_start: datetime
) -> DataFrame:
    """Predict each column's marker, training on labelled columns received before ``holdout_start``."""
    columns_df = stage(_build_labelled_columns(rows, catalog, holdout_start), "columns")
    is_training = col("split") == "train"
    markers = sorted(
        columns_df.filter(is_training).agg(collect_set("known_marker")).first()[0]
    )
    if len(markers) < 2:
        only_marker = get(string_array_literal(markers), 0)
        constant_prediction = {
            "predicted_marker": only_marker,
            "confidence": when(only_marker.isNotNull(), 1.0),
        }
        return columns_df.withColumns(constant_prediction).drop("features")

    label = array_position(string_array_literal(markers), col("known_marker")) - 1
    classifier = LogisticRegression(
        family="multinomial", standardization=False, regParam=1e-5, maxIter=40
    )
    # Use one partition per core: in each iteration every task sends a full gradient, and the
    # iteration waits for the slowest task.
    num_partitions = rows.sparkSession.sparkContext.defaultParallelism
    train_df = columns_df.filter(is_training).select("features", label.alias("label"))
    model = classifier.fit(
        train_df.repartition(num_partitions).sortWithinPartitions("label")
    )
    return model.transform(columns_df).select(
        *columns_df.drop("features").columns,
        get(string_array_literal(markers), col("prediction").cast("int")).alias(
            "predicted_marker"
        ),
        array_max(vector_to_array(col("probability"))).alias("confidence"),
    )


def suggest_aliases(predictions: DataFrame) -> DataFrame:
    """Suggest the best-matching marker for each unknown header as a candidate alias.

    ``support`` is the confidence given to that marker, averaged over all the header's columns.
    """
    votes = (
        predictions.filter("split = 'unknown' AND header_text IS NOT NULL")
        .groupBy("header_text", "predicted_marker")
        .agg(count("*").alias("columns"), F.sum("confidence").alias("weight"))
    )
    return votes.groupBy("header_text").agg(
        F.max(struct("weight", "predicted_marker"))["predicted_marker"].alias("marker"),
        F.sum("columns").alias("column_count"),
        (F.max("weight") / F.sum("columns")).alias("support"),
    )


def compute_holdout_accuracy(predictions: DataFrame) -> DataFrame:
    """Return a single row with the marker prediction accuracy on the holdout columns."""
    return predictions.filter("split = 'test'").selectExpr(
        "count(*) AS columns", "avg(int(predicted_marker = known_marker)) AS accuracy"
    )


def run_header_mapping(
    rows: DataFrame, catalog: Catalog, holdout_start: datetime, output_path: str
) -> DataFrame:
    """Publish all column predictions to ``proposals`` and the holdout accuracy to ``quality``."""
    predictions = publish(
        predict_markers(rows, catalog, holdout_start), f"{output_path}/proposals"
    )
    publish(compute_holdout_accuracy(predictions), f"{output_path}/quality")
    return predictions
