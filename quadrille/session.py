"""Recommended Spark session settings for these jobs. The library does not require them."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site costs several JVM calls per column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs run many similar stages, whose generated code would overflow the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def session_builder(app_name: str = "quadrille") -> SparkSession.Builder:
    """Return a builder with SETTINGS applied; the caller configures the master and resources."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS)
