"""Build a Spark session with the configuration that the jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    # AQE regenerates the full plan description after every stage, even with the UI disabled.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # An update has more distinct codegen stages than the default cache size of 100, and would recompile them per file.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The jobs ship no classes. With isolation enabled, codegen makes a network request for every class name lookup.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every column expression takes longer than planning the query for a small file.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and ``spark.checkpoint.dir`` come from the cluster or ``settings``."""
    return (
        SparkSession.builder.appName("feedmend")
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )
