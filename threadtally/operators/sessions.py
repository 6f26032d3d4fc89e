"""Sessionization and inactivity gap detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag

from threadtally.functions.dates import floor_seconds


def find_inactivity_gaps(
    events: DataFrame, keys: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Return ``gap_start_utc`` and ``gap_end_utc`` for each group's gaps over ``gap_seconds``."""
    return (
        _aggregate_time_buckets(events, keys, gap_seconds)
        .filter("after_silence")
        .selectExpr(*keys, "previous_utc AS gap_start_utc", "first_utc AS gap_end_utc")
    )


def sessionize(events: DataFrame, keys: Sequence[str], gap_seconds: int) -> DataFrame:
    """Aggregate each group's events into sessions, split at gaps longer than ``gap_seconds``."""
    window = Window.partitionBy(*keys).orderBy("first_utc")
    return (
        _aggregate_time_buckets(events, keys, gap_seconds)
        .withColumn("session", count_if("after_silence").over(window))
        .groupBy(*keys, "session")
        .agg(
            F.min("first_utc").alias("session_start_utc"),
            F.max("last_utc").alias("session_end_utc"),
            F.sum("events").alias("events"),
        )
        .drop("session")
    )


def _aggregate_time_buckets(
    events: DataFrame, keys: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Aggregate events into ``created_utc`` buckets and flag those that follow an inactivity gap.

    Buckets are too short to contain a gap. The window sees one row per bucket, so its size is
    bounded by the time span even for a hot key.
    """
    buckets = events.groupBy(
        *keys, floor_seconds("created_utc", gap_seconds).alias("bucket")
    ).agg(
        F.min("created_utc").alias("first_utc"),
        F.max("created_utc").alias("last_utc"),
        count("*").alias("events"),
    )
    previous_utc = lag("last_utc").over(Window.partitionBy(*keys).orderBy("first_utc"))
    buckets = buckets.withColumn("previous_utc", previous_utc)
    return buckets.withColumn(
        "after_silence", col("first_utc") - col("previous_utc") > gap_seconds
    )
