"""SparkSession setup with defaults tuned for this package's jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings do not affect results, so an externally created session also works.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Recording a Python call site per expression doubles the time spent planning wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming queries keep state for every key seen, so the state store must not be limited by heap size.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, conf_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("tracegrade").config(
        map={**DEFAULT_SPARK_CONF, **(conf_overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
