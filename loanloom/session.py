"""SparkSession builders and the default configuration that the jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every Column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single job over the wide feature matrix generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Training runs thousands of short Python tasks, and over TCP each one waits for a delayed ACK.
    "spark.python.unix.domain.socket.enabled": "true",
}


def start_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Master, memory and checkpoint directory come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SPARK_CONF, **(settings or {})})
        .getOrCreate()
    )


def start_local_session(
    app_name: str, cores: int = 8, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode SparkSession for tests and trial runs on small tables."""
    local_conf = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
    }
    return start_session(
        app_name, {"spark.driver.memory": "8g", **local_conf, **(settings or {})}
    )
