"""Recommended SparkSession settings. The library's results do not depend on them."""

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # Clean up unreferenced checkpoints. Long-running streams depend on this.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Every level and micro-batch reuses the same plans, which exceed the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder() -> SparkSession.Builder:
    """Return a builder with the recommended settings, leaving master and cluster sizing unset."""
    return SparkSession.builder.appName("cobasket").config(map=RECOMMENDED_SETTINGS)
