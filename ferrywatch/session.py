"""SparkSession configuration for the CLI. The library's results do not depend on these settings."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Adaptive execution splits join partitions skewed by a hot site and broadcasts inputs that are small at runtime.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A rebuild or a few micro-batches compile more distinct stages than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression increases planning time by 50%.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder() -> SparkSession.Builder:
    """Return a builder with the recommended settings; the deployment sets master, memory and shuffle partitions."""
    return SparkSession.builder.appName("ferrywatch").config(map=SETTINGS)
