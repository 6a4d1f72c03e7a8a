"""Spark session setup and default configuration for the jobs."""

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    # Joins rely on adaptive query execution to split partitions skewed by placeholder keys.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Sparse records compress about 20x, so each input byte takes much more work than usual.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "200k",
    # For a table partitioned by request list, Spark defaults to one listing task per partition.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # HotSpot does not JIT-compile methods over 8,000 bytes, which a 41-column stage can exceed.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A Python worker needs several times its batch size, and whole files or texts make large rows.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def apply_default_conf(spark: SparkSession) -> SparkSession:
    """Apply each ``DEFAULT_SPARK_CONF`` entry that is not already set on the session."""
    for key, value in DEFAULT_SPARK_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a tuned session. ``master`` defaults to the one passed to ``spark-submit``."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.session.timeZone": "UTC",
        # One run generates more classes than the default cache size of 100, and most are reused.
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Recording a call site costs several calls into the JVM per column expression.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName("sheetfold").config(
        map=defaults | (conf or {})
    )
    return apply_default_conf(
        (builder.master(master) if master else builder).getOrCreate()
    )
