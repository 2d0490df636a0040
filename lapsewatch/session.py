"""Spark session setup for command-line runs. Library functions work with any session."""

from collections.abc import Mapping

from pyspark import cloudpickle
from pyspark.sql import SparkSession

import lapsewatch

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A run reuses more distinct stages than fit in the default codegen cache of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a Python call site for every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# These apply unless the cluster or the caller has set them.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Calendars are compact in the shuffle but expand later, so even a small partition needs a task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Allow adaptive query execution to resize the partitions of cached results too.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # The JVM does not JIT-compile larger methods; chained per-bucket expressions can exceed this.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Streaming state grows with the number of shippers, so store it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def create_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and parallelism come from ``spark-submit``."""
    options = {**STARTUP_SETTINGS, **(overrides or {})}
    spark = SparkSession.builder.appName("lapsewatch").config(map=options).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in SQL_DEFAULTS.items():
        if key not in options and not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def register_pickle_by_value() -> None:
    """Pickle the library's task functions by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(lapsewatch)
