"""Build a Spark session tuned for these jobs.

No job depends on these settings for correctness, and every job leaves its session's SQL configuration unchanged.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_STARTUP_SETTINGS = {
    # Disable the Spark UI by default.
    "spark.ui.enabled": "false",
    # Streams checkpoint intermediate results in every micro-batch; let Spark remove them once unreferenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One micro-batch can generate more classes than the default codegen cache holds, forcing recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# For small tables on a single machine, where task setup takes longer than execution.
SMALL_DATA_SETTINGS = {
    "spark.buffer.pageSize": "4m",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Telemetry compresses well, so even a few megabytes of Parquet are worth splitting across tasks.
    "spark.sql.files.openCostInBytes": "262144",
    # Listing a year of daily partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "400",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``settings`` and SQL settings passed to ``spark-submit`` override the defaults."""
    startup_settings = {**_STARTUP_SETTINGS, **(settings or {})}
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=startup_settings)
        .getOrCreate()
    )
    spark_conf = spark.sparkContext.getConf()
    for name, value in _SQL_DEFAULTS.items():
        if name not in startup_settings and not spark_conf.contains(name):
            spark.conf.set(name, value)
    return spark
