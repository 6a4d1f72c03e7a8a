"""Tests for the shared column expressions."""

from pyspark.sql.functions import col

from sheetfold.llm.expressions import bucketize
from tests.support.compare import rows


def test_bucketize_counts_boundaries_below_value(spark):
    df = spark.createDataFrame([(n,) for n in (None, 0, 2, 3, 5, 8, 9)], "n long")
    buckets = df.select(
        *[bucketize(col("n"), boundaries, "long") for boundaries in ([2, 5, 5, 8], [])]
    )
    assert rows(buckets) == [(n, 0) for n in (0, 0, 0, 1, 1, 3, 4)]
