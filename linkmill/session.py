"""Spark session configuration tuned for the jobs. These settings affect performance, not correctness."""

from pyspark.sql import SparkSession

# Optimise skewed joins even when doing so introduces an extra shuffle.
SPLIT_SKEWED_JOINS = "spark.sql.adaptive.forceOptimizeSkewedJoin"

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    SPLIT_SKEWED_JOINS: "true",
    # A single matching run compiles more than the 100 classes that Spark caches by default.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Adaptive query execution regenerates the full plan description after every stage.
    "spark.sql.ui.explainMode": "simple",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def enable_skew_join_optimization(spark: SparkSession) -> None:
    """Enable splitting of hot keys in many-to-one joins on the caller's session, unless explicitly configured."""
    if spark.conf.get(SPLIT_SKEWED_JOINS, None) is None:
        spark.conf.set(SPLIT_SKEWED_JOINS, "true")


def build_session(
    app_name: str = "linkmill", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. The master, memory and checkpoint directory come from the deployment."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )
