"""SparkSession setup for the CLI. The library itself accepts any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One job exceeds the default of 100 generated classes, and streams reuse them every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site adds a millisecond per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "cohortlens", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session. Master, memory and `spark.checkpoint.dir` are left to the cluster."""
    options = {**SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()
