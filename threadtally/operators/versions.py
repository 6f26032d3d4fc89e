"""Build a version history (SCD Type 2) from repeated captures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lag,
    lead,
    max_by,
    min_by,
    struct,
)

from threadtally.functions.dates import HOUR, floor_seconds
from threadtally.operators.reuse import materialize


def build_version_history(captures: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return one row per ``id`` and run of consecutive captures with identical ``fields``.

    A version is valid from its first ``retrieved_utc`` until the next version's. Captures are
    compared within hourly buckets, each holding at most one capture per second. The buckets are
    then linked using one row per hour, so no task has to sort all captures of a hot key.
    """
    state = struct(*fields).alias("state")
    hour_window = Window.partitionBy("id", "hour").orderBy("retrieved_utc")
    runs = materialize(
        captures.select("id", "retrieved_utc", *fields)
        .distinct()
        .select(
            "id",
            "retrieved_utc",
            state,
            floor_seconds("retrieved_utc", HOUR).alias("hour"),
        )
        .withColumn("changed", lag("state").over(hour_window) != col("state"))
        .withColumn("next_utc", lead("retrieved_utc").over(hour_window))
        .withColumn("run", count_if("changed").over(hour_window))
    )
    next_capture_utc = coalesce("next_utc", "next_hour_utc")
    return (
        runs.join(_link_hour_buckets(runs), ["id", "hour"])
        .groupBy("id", (col("first_version") + col("run")).alias("number"), "state")
        .agg(
            F.min("retrieved_utc").alias("valid_from_utc"),
            max_by(next_capture_utc, "retrieved_utc").alias("valid_to_utc"),
            count("*").alias("captures"),
        )
        .withColumn("version_number", col("number").cast("int"))
        .select(
            "id",
            "version_number",
            "state.*",
            "valid_from_utc",
            "valid_to_utc",
            "captures",
        )
    )


def _link_hour_buckets(runs: DataFrame) -> DataFrame:
    """Return each hourly bucket's first version number and the next bucket's first capture time."""
    buckets = runs.groupBy("id", "hour").agg(
        F.min("retrieved_utc").alias("first_utc"),
        min_by("state", "retrieved_utc").alias("first_state"),
        max_by("state", "retrieved_utc").alias("last_state"),
        F.max("run").alias("changes"),
    )
    window = Window.partitionBy("id").orderBy("hour")
    is_new_version = (
        ~lag("last_state").over(window).eqNullSafe(col("first_state"))
    ).cast("int")
    last_version = F.sum(col("opens") + col("changes")).over(window)
    return buckets.withColumn("opens", is_new_version).select(
        "id",
        "hour",
        (last_version - col("changes")).alias("first_version"),
        lead("first_utc").over(window).alias("next_hour_utc"),
    )
