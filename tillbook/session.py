"""Spark session configuration for the CLI."""

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Parquet keeps no statistics for the default INT96, so timestamp filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column triples the JVM calls needed to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A micro-batch has more codegen stages than the default 100 entries, so every trigger would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Delete checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def session_builder(app_name: str = "tillbook") -> SparkSession.Builder:
    """Return a session builder tuned for performance. None of the settings affect results."""
    return SparkSession.builder.appName(app_name).config(map=SPARK_CONF)
