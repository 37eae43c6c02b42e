"""SparkSession defaults tuned for this library. Results are the same with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Long-running streams checkpoint in every batch; let Spark clean up those files.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streams and job batches reuse query plans; the default codegen cache is too small for them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to spark-submit.

    ``settings`` override ``DEFAULT_SETTINGS``, and both override the spark-submit configuration.
    """
    builder = SparkSession.builder.appName("shelfscope")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()
