"""Create a Spark session tuned for mail data. The library works in any session; these settings only make it faster."""

from pyspark import SparkConf
from pyspark.sql import SparkSession

# Static configs, which must be set before the session starts.
STARTUP_SETTINGS = {
    # Query plans in the Spark UI would expose users' search terms.
    "spark.ui.enabled": "false",
    # One backup run generates more classes than the default of 100, so a stream would recompile them every batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site of every expression multiplies the JVM calls needed to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Mail is mostly text and base64.
    "spark.sql.parquet.compression.codec": "zstd",
    # Unlike the default, this type has column statistics, so timestamp filters can skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Keep batches small, because a single row can contain a message of many megabytes.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}


def create_session() -> SparkSession:
    """Return a session with the recommended settings, except those already set by the cluster or ``spark-submit``."""
    spark = (
        SparkSession.builder.appName("mailcellar")
        .config(map=STARTUP_SETTINGS)
        .getOrCreate()
    )
    existing_conf = SparkConf()
    for name, value in RECOMMENDED_SETTINGS.items():
        if not existing_conf.contains(name):
            spark.conf.set(name, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local or local-cluster mode."""
    return spark.sparkContext.master.partition("[")[0] in ("local", "local-cluster")
