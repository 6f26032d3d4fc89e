"""SparkSession creation and configuration."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

# The jobs depend on these settings, so they are also applied to externally created sessions.
REQUIRED_SETTINGS = {
    # Optimize skewed joins even if that adds an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # JSON objects may contain duplicate keys; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

SETTINGS = {
    **REQUIRED_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Shuffled text expands significantly when it is exploded into terms, so even small
    # partitions benefit from running as separate tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Avoid recompiling generated code for the repeated plans of streaming and iterative jobs.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column takes longer than building the column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

LOCAL_MODE_SETTINGS = {
    "spark.sql.shuffle.partitions": str(os.cpu_count() or 8),
    # Listing a local directory on the driver is faster than launching a task for it.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    # A single-user JVM doesn't need per-session class loaders for generated classes.
    "spark.sql.artifact.isolation.enabled": "false",
}


def is_local_mode(master: str) -> bool:
    """Return whether the master URL runs Spark in local mode."""
    return master.startswith("local")


def configure_session(spark: SparkSession) -> None:
    """Apply the required settings to an existing session, which may be externally created."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("threadtally").config(map=SETTINGS)
    if master:
        builder = builder.master(master)
        if is_local_mode(master):
            builder = builder.config(map=LOCAL_MODE_SETTINGS)
    return builder.config(map=dict(settings or {})).getOrCreate()
